"""Reference SQL (DuckDB dialect) for the keyed-table jobs, over tables registered by name."""

from tidemark.plans.market_sql import ORDER_DECODE_CTE
from tidemark.plans.sensor_sql import SENSOR_WINDOW_STATS_CTE

SENSOR_AVERAGES_LATEST_SQL = r"""
SELECT sensor_uuid, start_time, end_time, temp_avg, humidity_avg, max_radiation_level, batch_id
FROM sensor_averages
QUALIFY row_number() OVER (PARTITION BY sensor_uuid, start_time, end_time ORDER BY batch_id DESC) = 1
"""

MARKET_ORDER_AGG_LATEST_SQL = r"""
SELECT symbol, trade_type, start_time, end_time, avg_bid_price, max_bid_price, min_bid_price,
       avg_order_qty, max_order_qty, min_order_qty, batch_id
FROM market_order_agg
QUALIFY row_number() OVER (PARTITION BY symbol, trade_type, start_time, end_time ORDER BY batch_id DESC) = 1
"""

SENSOR_AVERAGES_LAYOUT_SQL = (
    "SELECT sensor_uuid, start_time, end_time, "
    "row_number() OVER (PARTITION BY sensor_uuid ORDER BY start_time DESC, end_time ASC) AS position "
    "FROM (" + SENSOR_AVERAGES_LATEST_SQL + ")"
)

MARKET_ORDER_AGG_LAYOUT_SQL = (
    "SELECT symbol, trade_type, start_time, end_time, "
    "row_number() OVER (PARTITION BY symbol, trade_type ORDER BY start_time DESC, end_time ASC) AS position "
    "FROM (" + MARKET_ORDER_AGG_LATEST_SQL + ")"
)

# Fresh rows replace the latest stored version of their key; other keys keep theirs.
SENSOR_AVERAGES_UPSERT_SQL = (
    "WITH "
    + SENSOR_WINDOW_STATS_CTE
    + r""",
fresh AS (
  SELECT sensor_uuid, start_time, end_time,
         CAST(temp_avg AS DECIMAL(38,18)) AS temp_avg,
         CAST(humidity_avg AS DECIMAL(38,18)) AS humidity_avg,
         CAST(trunc(max_radiation_level) AS INTEGER) AS max_radiation_level
  FROM sensor_windows
),
latest AS ("""
    + SENSOR_AVERAGES_LATEST_SQL
    + r""")
SELECT * FROM fresh
UNION ALL
SELECT l.sensor_uuid, l.start_time, l.end_time, l.temp_avg, l.humidity_avg, l.max_radiation_level
FROM latest l ANTI JOIN fresh f USING (sensor_uuid, start_time, end_time)
"""
)

SENSOR_BATCH_RETRY_SQL = SENSOR_AVERAGES_UPSERT_SQL

MARKET_ORDER_AGG_UPSERT_SQL = (
    "WITH "
    + ORDER_DECODE_CTE
    + r""",
latest AS ("""
    + MARKET_ORDER_AGG_LATEST_SQL
    + r""")
SELECT * FROM market_windows
UNION ALL
SELECT l.symbol, l.trade_type, l.start_time, l.end_time, l.avg_bid_price, l.max_bid_price, l.min_bid_price,
       l.avg_order_qty, l.max_order_qty, l.min_order_qty
FROM latest l ANTI JOIN market_windows f USING (symbol, trade_type, start_time, end_time)
"""
)

MARKET_BATCH_RETRY_SQL = MARKET_ORDER_AGG_UPSERT_SQL

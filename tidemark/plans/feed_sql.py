"""Reference SQL (DuckDB dialect) for the feed jobs, over tables registered by name."""

from tidemark.plans.market_sql import ORDER_DECODE_CTE
from tidemark.plans.sensor_sql import SENSOR_WINDOW_STATS_CTE

FEED_RELAY_SQL = r"""
SELECT CAST(NULL AS BLOB) AS key, encode(payload) AS value,
       CASE channel WHEN 'probe-telemetry' THEN 'iot-sensor' ELSE 'market-orders' END AS topic
FROM feed_landing WHERE channel IN ('probe-telemetry', 'order-flow')
"""

# The sensor rollup over the relayed sensor-feed payloads instead of the sensor log.
_FEED_SENSOR_CTE = SENSOR_WINDOW_STATS_CTE.replace(
    """SELECT topic, "partition", "offset", "timestamp" AS broker_time, value, decode(value) AS s FROM sensor_messages""",
    """SELECT NULL AS topic, 0 AS "partition", row_number() OVER () AS "offset", NULL AS broker_time, NULL AS value, payload AS s
  FROM feed_landing WHERE channel = 'probe-telemetry'""",
)

FEED_TO_SENSOR_TABLE_SQL = (
    "WITH "
    + _FEED_SENSOR_CTE
    + r"""SELECT sensor_uuid, start_time, end_time,
       CAST(temp_avg AS DECIMAL(38,18)) AS temp_avg,
       CAST(humidity_avg AS DECIMAL(38,18)) AS humidity_avg,
       CAST(trunc(max_radiation_level) AS INTEGER) AS max_radiation_level
FROM sensor_windows"""
)

_FEED_ORDER_CTE = ORDER_DECODE_CTE.replace(
    """SELECT topic, "partition", "offset", "timestamp" AS broker_time, value, decode(value) AS s FROM order_messages""",
    """SELECT NULL AS topic, 0 AS "partition", row_number() OVER () AS "offset", NULL AS broker_time, NULL AS value, payload AS s
  FROM feed_landing WHERE channel = 'order-flow'""",
)

FEED_TO_MARKET_TABLE_SQL = "WITH " + _FEED_ORDER_CTE + "SELECT * FROM market_windows"

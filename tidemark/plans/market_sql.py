"""Reference SQL (DuckDB dialect) for the market jobs, over tables registered by name."""

# Lenient decode of every order: fields that do not fit their type are null.
ORDER_DECODE_CTE = r"""
order_src AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_time, value, decode(value) AS s FROM order_messages
),
order_json AS (
  SELECT *,
         CASE WHEN json_valid(s) THEN CASE WHEN json_type(s) = 'OBJECT' THEN s END END AS js
  FROM order_src
),
orders AS (
  SELECT topic, "partition", "offset", broker_time, value,
    CASE WHEN json_type(js, '$.bid_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN CAST(json_extract_string(js, '$.bid_price') AS DOUBLE) END AS bid_price,
    CASE WHEN json_type(js, '$.order_quantity') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(js, '$.order_quantity') AS BIGINT) END AS order_quantity,
    CASE WHEN json_type(js, '$.symbol') <> 'NULL' THEN json_extract_string(js, '$.symbol') END AS symbol,
    CASE WHEN json_type(js, '$.timestamp') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(js, '$.timestamp') AS BIGINT) END AS "timestamp",
    CASE WHEN json_type(js, '$.trade_type') <> 'NULL' THEN json_extract_string(js, '$.trade_type') END AS trade_type
  FROM order_json
),
used_orders AS (
  SELECT *, to_timestamp("timestamp") AS event_time
  FROM orders
  WHERE symbol IS NOT NULL AND trade_type IS NOT NULL AND "timestamp" IS NOT NULL
),
market_windows AS (
  SELECT symbol, trade_type,
         to_timestamp(("timestamp" // 300 - k) * 300) AS start_time,
         to_timestamp(("timestamp" // 300 - k) * 300 + 900) AS end_time,
         avg(bid_price) AS avg_bid_price,
         max(bid_price) AS max_bid_price,
         min(bid_price) AS min_bid_price,
         avg(CAST(order_quantity AS DOUBLE)) AS avg_order_qty,
         max(order_quantity) AS max_order_qty,
         min(order_quantity) AS min_order_qty
  FROM used_orders, range(3) r(k)
  GROUP BY ALL
)
"""

ORDER_DECODE_SQL = (
    "WITH "
    + ORDER_DECODE_CTE
    + 'SELECT "partition", "offset", bid_price, order_quantity, symbol, "timestamp", trade_type FROM orders'
)

ORDER_KEY_REJECTS_SQL = (
    "WITH "
    + ORDER_DECODE_CTE
    + r"""SELECT "partition", "offset",
  CASE WHEN symbol IS NULL THEN 'no_symbol' WHEN trade_type IS NULL THEN 'no_trade_type' ELSE 'no_time' END AS reason
FROM orders WHERE symbol IS NULL OR trade_type IS NULL OR "timestamp" IS NULL"""
)

EVENT_TIME_FROM_EPOCH_SQL = (
    "WITH " + ORDER_DECODE_CTE + r"""SELECT "partition", "offset", to_timestamp("timestamp") AS event_time
FROM orders WHERE "timestamp" IS NOT NULL"""
)

MARKET_WINDOW_STATS_SQL = "WITH " + ORDER_DECODE_CTE + "SELECT * FROM market_windows"

MARKET_WINDOW_CLOSED_SQL = (
    "WITH "
    + ORDER_DECODE_CTE
    + "SELECT * FROM market_windows WHERE end_time <= (SELECT max(event_time) FROM used_orders) - INTERVAL 5 MINUTE"
)

MARKET_ROLLUP_BACKFILL_SQL = MARKET_WINDOW_STATS_SQL

# The streamed rollup fed the whole log at once emits the closed windows.
MARKET_ROLLUP_STREAM_SQL = MARKET_WINDOW_CLOSED_SQL

MARKET_PRICE_BARS_SQL = (
    "WITH "
    + ORDER_DECODE_CTE
    + r""",
ordered AS (
  SELECT DISTINCT ON (topic, "partition", "offset") *, "timestamp" // 900 * 900 AS bar
  FROM orders WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL AND bid_price IS NOT NULL
)
SELECT symbol, to_timestamp(bar) AS start_time, to_timestamp(bar + 900) AS end_time,
       first(bid_price ORDER BY "timestamp", broker_time, "partition", "offset") AS open_price,
       max(bid_price) AS high_price, min(bid_price) AS low_price,
       last(bid_price ORDER BY "timestamp", broker_time, "partition", "offset") AS close_price,
       CAST(sum(order_quantity) AS BIGINT) AS volume,
       CASE WHEN sum(order_quantity) <> 0 THEN sum(bid_price * order_quantity) / sum(order_quantity) END AS vwap
FROM ordered GROUP BY symbol, bar"""
)

MARKET_DECODE_QUARANTINE_SQL = (
    "WITH "
    + ORDER_DECODE_CTE
    + r""",
lost AS (
  SELECT "partition", "offset", list_filter([
    CASE WHEN bid_price IS NULL THEN 'bid_price' END, CASE WHEN order_quantity IS NULL THEN 'order_quantity' END,
    CASE WHEN symbol IS NULL THEN 'symbol' END, CASE WHEN "timestamp" IS NULL THEN 'timestamp' END,
    CASE WHEN trade_type IS NULL THEN 'trade_type' END], lambda x: x IS NOT NULL) AS lost_fields, value
  FROM orders
)
SELECT * FROM lost WHERE len(lost_fields) > 0"""
)

MARKET_LATE_ORDERS_SQL = (
    "WITH "
    + ORDER_DECODE_CTE
    + r""",
gaps AS (
  SELECT *, "timestamp" * CAST(1000000 AS HUGEINT) - epoch_us(broker_time) AS gap FROM orders WHERE "timestamp" IS NOT NULL
)
SELECT "partition", "offset", symbol, "timestamp", broker_time, gap / 1000000 AS gap_seconds
FROM gaps WHERE abs(gap) > 300000000"""
)

# Every window so far, without the orders whose event time is far ahead of their broker time.
MARKET_LIVE_TABLE_SQL = "WITH " + ORDER_DECODE_CTE.replace(
    'AND "timestamp" IS NOT NULL\n)',
    'AND "timestamp" IS NOT NULL\n    AND "timestamp" * CAST(1000000 AS HUGEINT) - epoch_us(broker_time) <= 900000000\n)',
) + "SELECT * FROM market_windows"

"""Reference SQL (DuckDB dialect) for the price jobs, over tables registered by name."""

# Data lines of the price files split by position, trimmed of code points up to 32.
PRICE_LINES_CTE = r"""
price_parts AS (
  SELECT file_name, line_no, string_split(line, ',') AS parts FROM price_files WHERE line_no > 0
),
price_fields AS (
  SELECT file_name, line_no, len(parts) AS n,
         regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d,
         regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a,
         regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b
  FROM price_parts
),
price_judged AS (
  SELECT *,
    CASE WHEN n < 3 THEN 'short_row'
         WHEN NOT coalesce(regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]+)?'), false)
           OR NOT coalesce(regexp_full_match(b, '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN 'not_numeric'
    END AS reason
  FROM price_fields
),
price_clean AS (
  SELECT file_name, line_no, d AS date, CAST(a AS DOUBLE) AS first_price, CAST(b AS DOUBLE) AS second_price
  FROM price_judged WHERE reason IS NULL
),
price_gate AS (
  SELECT f.file_name,
         count(j.line_no) AS data_lines,
         count(j.reason) AS bad_lines,
         count(j.reason) = 0 AS accepted
  FROM (SELECT DISTINCT file_name FROM price_files) f LEFT JOIN price_judged j USING (file_name)
  GROUP BY f.file_name
),
price_long AS (
  SELECT file_name, line_no, date, 'AAPL' AS symbol, first_price AS price, 0 AS symbol_pos FROM price_clean
  UNION ALL
  SELECT file_name, line_no, date, 'MSFT' AS symbol, second_price AS price, 1 AS symbol_pos FROM price_clean
),
price_published AS (
  SELECT l.*, CASE WHEN symbol = 'AAPL' THEN 0 ELSE 1 END AS "partition"
  FROM price_long l SEMI JOIN (SELECT file_name FROM price_gate WHERE accepted) g USING (file_name)
)
"""

PRICE_CSV_SCAN_SQL = r"""
SELECT file_name, line_no, parts[1] AS date_text, parts[2] AS first_text, parts[3] AS second_text
FROM (SELECT file_name, line_no, string_split(line, ',') AS parts FROM price_files WHERE line_no > 0)
"""

PRICE_CSV_CLEAN_SQL = "WITH " + PRICE_LINES_CTE + "SELECT * FROM price_clean"

PRICE_CSV_REJECTS_SQL = (
    "WITH " + PRICE_LINES_CTE + "SELECT file_name, line_no, reason FROM price_judged WHERE reason IS NOT NULL"
)

PRICE_FILE_GATE_SQL = "WITH " + PRICE_LINES_CTE + "SELECT * FROM price_gate"

PRICE_WIDE_TO_LONG_SQL = "WITH " + PRICE_LINES_CTE + "SELECT file_name, line_no, date, symbol, price FROM price_long"

PRICE_ENCODE_SQL = (
    "WITH "
    + PRICE_LINES_CTE
    + r"""SELECT file_name, line_no, symbol,
  '{"date":' || to_json(date) || ',"symbol":' || to_json(symbol) || ',"price":' || CAST(price AS VARCHAR) || '}' AS value
FROM price_long"""
)

PRICE_PUBLISH_SQL = (
    "WITH "
    + PRICE_LINES_CTE
    + r"""SELECT encode(symbol) AS key,
  encode('{"date":' || to_json(date) || ',"symbol":' || to_json(symbol) || ',"price":' || CAST(price AS VARCHAR) || '}') AS value,
  'stock-prices' AS topic, "partition"
FROM price_published"""
)

PRICE_PUBLISH_ORDER_SQL = (
    "WITH "
    + PRICE_LINES_CTE
    + r"""SELECT "partition",
  row_number() OVER (PARTITION BY "partition" ORDER BY file_name, line_no, symbol_pos) - 1 AS position,
  file_name, line_no, symbol
FROM price_published"""
)

PRICE_PUBLISH_READBACK_SQL = (
    "WITH " + PRICE_LINES_CTE + r"""SELECT "partition", date, symbol, price FROM price_published"""
)

PRICE_ROUTE_SQL = r"""
SELECT "partition", "offset", decode(key) AS key_text,
       CASE WHEN decode(key) = 'AAPL' THEN 0 ELSE 1 END AS route
FROM price_messages
"""

PRICE_PARTITION_READ_SQL = r"""
SELECT "partition", "offset", decode(key) AS key, decode(value) AS value
FROM price_messages WHERE "partition" IN (0, 1)
"""

# Strict decode of price records: the first reject reason, or the typed fields.
PRICE_VERDICT_CTE = r"""
price_src AS (
  SELECT "partition", "offset", "timestamp" AS broker_time, decode(value) AS s FROM price_messages
),
price_json AS (
  SELECT "partition", "offset", broker_time,
         CASE WHEN json_valid(s) THEN CASE WHEN json_type(s) = 'OBJECT' THEN s END END AS js,
         coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false) AS is_obj
  FROM price_src
),
price_verdict AS (
  SELECT "partition", "offset", broker_time,
    json_extract_string(js, '$.date') AS date,
    json_extract_string(js, '$.symbol') AS symbol,
    CAST(json_extract_string(js, '$.price') AS DOUBLE) AS price_value,
    CASE
      WHEN NOT is_obj THEN 'not_object'
      WHEN coalesce(json_type(js, '$.date'), 'NULL') = 'NULL' OR coalesce(json_type(js, '$.symbol'), 'NULL') = 'NULL'
        OR coalesce(json_type(js, '$.price'), 'NULL') = 'NULL' THEN 'missing_field'
      WHEN json_type(js, '$.date') <> 'VARCHAR' OR json_type(js, '$.symbol') <> 'VARCHAR'
        OR json_type(js, '$.price') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN 'wrong_type'
    END AS reason
  FROM price_json
)
"""

PRICE_DECODE_STRICT_SQL = (
    "WITH "
    + PRICE_VERDICT_CTE
    + r"""SELECT "partition", "offset", date, symbol, price_value AS price FROM price_verdict WHERE reason IS NULL"""
)

PRICE_DECODE_REJECTS_SQL = (
    "WITH " + PRICE_VERDICT_CTE + r"""SELECT "partition", "offset", reason FROM price_verdict WHERE reason IS NOT NULL"""
)

PRICE_DAILY_CHANGE_SQL = (
    "WITH "
    + PRICE_VERDICT_CTE
    + r""",
current AS (
  SELECT symbol, date, last(price_value ORDER BY broker_time, "partition", "offset") AS price
  FROM price_verdict WHERE reason IS NULL GROUP BY symbol, date
),
dated AS (
  SELECT *, lag(date) OVER w AS previous_date, lag(price) OVER w AS previous_price
  FROM current WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT *, CASE WHEN previous_price <> 0 THEN price / previous_price - 1 END AS change FROM dated"""
)

# New records follow the largest offset that the topic has in their partition.
PRICE_PUBLISH_INCREMENTAL_SQL = (
    "WITH "
    + PRICE_LINES_CTE
    + r"""SELECT "partition",
  row_number() OVER (PARTITION BY "partition" ORDER BY file_name, line_no, symbol_pos) - 1
    + coalesce((SELECT max("offset") + 1 FROM price_messages m WHERE m."partition" = p."partition"), 0) AS "offset",
  file_name, line_no, date, symbol, price
FROM price_published p"""
)

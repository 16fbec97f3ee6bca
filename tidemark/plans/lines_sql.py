"""Reference SQL (DuckDB dialect) for the text-line jobs, over tables registered by name."""

READING_LINES_CTE = r"""
line_parts AS (
  SELECT file_name, line_no, string_split(value, ',') AS parts FROM reading_lines
),
line_fields AS (
  SELECT file_name, line_no, len(parts) AS n,
         trim(parts[1], ' ') AS sid, trim(parts[2], ' ') AS ts,
         trim(parts[3], ' ') AS temp, trim(parts[4], ' ') AS hum
  FROM line_parts
),
line_timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN to_timestamp(epoch(try_strptime(ts, '%Y-%m-%d %H:%M:%S')))
         WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
           THEN to_timestamp(epoch(try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ')))
    END AS event_time
  FROM line_fields
),
line_judged AS (
  SELECT *,
    CASE WHEN n <> 4 THEN 'field_count'
         WHEN sid = '' THEN 'no_sensor'
         WHEN event_time IS NULL THEN 'bad_time'
         WHEN NOT coalesce(regexp_full_match(temp, '[+-]?[0-9]+(\.[0-9]+)?'), false)
           OR NOT coalesce(regexp_full_match(hum, '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN 'bad_number'
    END AS reason
  FROM line_timed
),
readings AS (
  SELECT file_name, line_no, sid AS sensor_id, event_time,
         CAST(temp AS DOUBLE) AS temperature, CAST(hum AS DOUBLE) AS humidity
  FROM line_judged WHERE reason IS NULL
)
"""

READING_LINES_PARSE_SQL = "WITH " + READING_LINES_CTE + "SELECT * FROM readings"

READING_LINES_REJECTS_SQL = (
    "WITH " + READING_LINES_CTE + "SELECT file_name, line_no, reason FROM line_judged WHERE reason IS NOT NULL"
)

SENSOR_TUMBLING_AVG_SQL = (
    "WITH "
    + READING_LINES_CTE
    + r"""SELECT sensor_id,
       to_timestamp(CAST(epoch(event_time) AS BIGINT) // 900 * 900) AS start_time,
       to_timestamp(CAST(epoch(event_time) AS BIGINT) // 900 * 900 + 900) AS end_time,
       avg(temperature) AS temp_avg, avg(humidity) AS humidity_avg
FROM readings GROUP BY ALL"""
)

# The live view read as its latest versions equals the batch tumbling averages.
LIVE_SENSOR_AVERAGES_SQL = SENSOR_TUMBLING_AVG_SQL
LIVE_VIEW_LATEST_SQL = SENSOR_TUMBLING_AVG_SQL

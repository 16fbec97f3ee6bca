"""Reference SQL (DuckDB dialect) for the audit jobs, over tables registered by name."""

from tidemark.plans.keyed_sql import SENSOR_AVERAGES_LATEST_SQL
from tidemark.plans.sensor_sql import SENSOR_SENT_CTE, SENSOR_WINDOW_STATS_CTE

SENSOR_TABLE_AUDIT_SQL = (
    "WITH "
    + SENSOR_WINDOW_STATS_CTE
    + ", stored AS ("
    + SENSOR_AVERAGES_LATEST_SQL
    + r"""),
sides AS (
  SELECT sensor_uuid, start_time, end_time, e.sensor_uuid IS NOT NULL AS is_expected, s.sensor_uuid IS NOT NULL AS is_stored,
         e.temp_avg AS expected_temp_avg, CAST(s.temp_avg AS DOUBLE) AS stored_temp_avg,
         e.humidity_avg AS expected_humidity_avg, CAST(s.humidity_avg AS DOUBLE) AS stored_humidity_avg,
         CAST(trunc(e.max_radiation_level) AS INTEGER) AS expected_max_radiation_level,
         s.max_radiation_level AS stored_max_radiation_level
  FROM sensor_windows e FULL JOIN stored s USING (sensor_uuid, start_time, end_time)
)
SELECT sensor_uuid, start_time, end_time,
       CASE WHEN NOT is_stored THEN 'missing' WHEN NOT is_expected THEN 'unexplained' ELSE 'differs' END AS problem,
       expected_temp_avg, stored_temp_avg, expected_humidity_avg, stored_humidity_avg,
       expected_max_radiation_level, stored_max_radiation_level
FROM sides
WHERE NOT (is_stored AND is_expected
  AND coalesce(abs(expected_temp_avg - stored_temp_avg) <= 0.000001, false)
  AND coalesce(abs(expected_humidity_avg - stored_humidity_avg) <= 0.000001, false)
  AND expected_max_radiation_level IS NOT DISTINCT FROM stored_max_radiation_level)"""
)

WATERMARK_DELAY_REPORT_SQL = (
    "WITH "
    + SENSOR_SENT_CTE
    + r""",
newest AS (
  SELECT broker_time,
         max(max(seconds)) OVER (ORDER BY broker_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM sensor_sent GROUP BY broker_time
),
numbered AS (SELECT row_number() OVER () AS id, sensor_uuid, seconds, newest FROM sensor_sent JOIN newest USING (broker_time)),
delays AS (SELECT CAST(unnest([0, 5, 10, 15, 30, 60, 120, 1440]) AS INTEGER) AS delay_minutes),
late AS (
  SELECT delay_minutes, id, sensor_uuid, (seconds // 300 - k) * 300 AS start
  FROM numbered, range(3) r(k), delays
  WHERE (seconds // 300 - k) * 300 + 900 <= newest - delay_minutes * 60
),
per_reading AS (SELECT delay_minutes, id, count(*) AS windows FROM late GROUP BY ALL),
counts AS (SELECT delay_minutes,
       (SELECT count(*) FROM per_reading p WHERE p.delay_minutes = d.delay_minutes) AS late_readings,
       (SELECT count(*) FROM per_reading p WHERE p.delay_minutes = d.delay_minutes AND windows = 3) AS lost_readings,
       (SELECT count(DISTINCT (sensor_uuid, start)) FROM late l WHERE l.delay_minutes = d.delay_minutes) AS short_windows
FROM delays d)
SELECT *, late_readings / nullif((SELECT count(*) FROM numbered), 0) AS late_share FROM counts"""
)

TOPIC_LOG_AUDIT_SQL = r"""
WITH records AS (
  SELECT topic, "partition", "offset", count(*) - 1 AS copies, min("timestamp") AS first_time, max("timestamp") AS last_time
  FROM (
    SELECT topic, "partition", "offset", "timestamp" FROM sensor_messages
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM order_messages
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM price_messages
  )
  GROUP BY ALL
),
runs AS (
  SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
         CAST(sum(copies) AS BIGINT) AS copies, min(first_time) AS first_time, max(last_time) AS last_time
  FROM (SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS step FROM records)
  GROUP BY topic, "partition", step
)
SELECT topic, "partition", first_offset, last_offset,
       coalesce(first_offset - lag(last_offset) OVER (PARTITION BY topic, "partition" ORDER BY first_offset) - 1, 0) AS missing_before,
       copies, first_time, last_time
FROM runs
"""

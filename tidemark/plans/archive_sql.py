"""Reference SQL (DuckDB dialect) for the jobs over distinct sensor readings, over tables registered by name."""

from tidemark.plans.registry_sql import REGISTRY_LATEST_CTE
from tidemark.plans.sensor_sql import SENSOR_VERDICT_CTE

# Adding zero turns a negative zero into a plain one.
SENSOR_ARCHIVE_CTE = SENSOR_VERDICT_CTE + r""",
archive AS (
  SELECT s_uuid AS sensor_uuid, CAST(CAST(s_ts AS DOUBLE) AS BIGINT) AS "timestamp",
         CAST(s_photo AS DOUBLE) + 0 AS photosensor, CAST(s_rad AS DOUBLE) + 0 AS radiation_level,
         CAST(s_hum AS DOUBLE) + 0 AS humidity, CAST(s_temp AS DOUBLE) + 0 AS ambient_temperature,
         to_timestamp(CAST(CAST(s_ts AS DOUBLE) AS BIGINT)) AS event_time,
         CAST(to_timestamp(CAST(CAST(s_ts AS DOUBLE) AS BIGINT)) AS DATE) AS event_date,
         min(broker_time) AS first_received_at, count(DISTINCT (topic, "partition", "offset")) AS times_sent
  FROM sensor_verdict WHERE reason IS NULL
  GROUP BY ALL
)
"""

SENSOR_ARCHIVE_SQL = "WITH " + SENSOR_ARCHIVE_CTE + "SELECT * FROM archive"

SENSOR_TEMPERATURE_ALERTS_SQL = (
    "WITH "
    + SENSOR_ARCHIVE_CTE
    + r""",
usual AS (
  SELECT sensor_uuid, date_trunc('hour', event_time) AS hour, median(ambient_temperature) AS usual_temperature
  FROM archive GROUP BY ALL
)
SELECT DISTINCT a.sensor_uuid, event_time, ambient_temperature, usual_temperature
FROM archive a JOIN usual u
  ON a.sensor_uuid = u.sensor_uuid AND date_trunc('hour', event_time) = u.hour + INTERVAL 1 HOUR
WHERE abs(round(ambient_temperature - usual_temperature, 6)) > 5"""
)

SITE_CLIMATE_REPORT_SQL = (
    "WITH "
    + SENSOR_ARCHIVE_CTE
    + ","
    + REGISTRY_LATEST_CTE
    + r""",
placed AS (
  SELECT a.*, nullif(trim(site, ' '), '') AS site, model
  FROM archive a LEFT JOIN registry_latest r ON a.sensor_uuid = r.sensor_uuid
),
levels AS (
  SELECT 'model' AS level, * FROM placed
  UNION ALL SELECT 'site', * REPLACE (NULL AS model) FROM placed
  UNION ALL SELECT 'day', * REPLACE (NULL AS site, NULL AS model) FROM placed
)
SELECT level, event_date, site, model, count(DISTINCT sensor_uuid) AS sensors,
       count(*) AS readings, avg(ambient_temperature) AS temp_avg, min(ambient_temperature) AS temp_min,
       max(ambient_temperature) AS temp_max, avg(humidity) AS humidity_avg
FROM levels GROUP BY ALL"""
)

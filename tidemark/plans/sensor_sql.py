"""Reference SQL (DuckDB dialect) for the sensor jobs, over tables registered by name.

Each constant states independently what one sensor job returns; the tests run
it in DuckDB over the same tables and compare it with the Spark job.
"""

# Strict decode of every sensor message: typed fields and the first reject reason.
SENSOR_VERDICT_CTE = r"""
sensor_src AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_time, value, decode(value) AS s FROM sensor_messages
),
sensor_json AS (
  SELECT *,
         CASE WHEN s IS NOT NULL AND json_valid(s) THEN s END AS js
  FROM sensor_src
),
sensor_facts AS (
  SELECT topic, "partition", "offset", broker_time, value,
         js IS NOT NULL AND json_type(js) = 'OBJECT' AS is_obj,
         json_type(js, '$.sensor_uuid') AS t_uuid,
         json_type(js, '$.photosensor') AS t_photo,
         json_type(js, '$.radiation_level') AS t_rad,
         json_type(js, '$.humidity') AS t_hum,
         json_type(js, '$.ambient_temperature') AS t_temp,
         json_type(js, '$.timestamp') AS t_ts,
         json_extract_string(js, '$.sensor_uuid') AS s_uuid,
         json_extract_string(js, '$.photosensor') AS s_photo,
         json_extract_string(js, '$.radiation_level') AS s_rad,
         json_extract_string(js, '$.humidity') AS s_hum,
         json_extract_string(js, '$.ambient_temperature') AS s_temp,
         json_extract_string(js, '$.timestamp') AS s_ts
  FROM sensor_json
),
sensor_verdict AS (
  SELECT *,
    CASE
      WHEN NOT is_obj THEN 'not_object'
      WHEN coalesce(t_uuid, 'NULL') = 'NULL' OR coalesce(t_photo, 'NULL') = 'NULL'
        OR coalesce(t_rad, 'NULL') = 'NULL' OR coalesce(t_hum, 'NULL') = 'NULL'
        OR coalesce(t_temp, 'NULL') = 'NULL' OR coalesce(t_ts, 'NULL') = 'NULL' THEN 'missing_field'
      WHEN t_uuid <> 'VARCHAR' OR t_photo <> 'VARCHAR' OR t_rad <> 'VARCHAR' OR t_hum <> 'VARCHAR'
        OR t_temp <> 'VARCHAR' OR t_ts NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'wrong_type'
      WHEN NOT regexp_full_match(s_photo, '[+-]?[0-9]+(\.[0-9]+)?')
        OR NOT regexp_full_match(s_rad, '[+-]?[0-9]+(\.[0-9]+)?')
        OR NOT regexp_full_match(s_hum, '[+-]?[0-9]+(\.[0-9]+)?')
        OR NOT regexp_full_match(s_temp, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'not_numeric'
      WHEN t_ts = 'DOUBLE' AND CAST(s_ts AS DOUBLE) <> floor(CAST(s_ts AS DOUBLE)) THEN 'not_whole'
    END AS reason
  FROM sensor_facts
),
sensor AS (
  SELECT "partition", "offset",
         s_uuid AS sensor_uuid,
         CAST(s_photo AS DOUBLE) AS photosensor,
         CAST(s_rad AS DOUBLE) AS radiation_level,
         CAST(s_hum AS DOUBLE) AS humidity,
         CAST(s_temp AS DOUBLE) AS ambient_temperature,
         CAST(CAST(s_ts AS DOUBLE) AS BIGINT) AS "timestamp",
         to_timestamp(CAST(CAST(s_ts AS DOUBLE) AS BIGINT)) AS event_time
  FROM sensor_verdict WHERE reason IS NULL
)
"""

SENSOR_DECODE_SQL = "WITH " + SENSOR_VERDICT_CTE + "SELECT * FROM sensor"

SENSOR_DECODE_REJECTS_SQL = (
    "WITH " + SENSOR_VERDICT_CTE + 'SELECT "partition", "offset", reason FROM sensor_verdict WHERE reason IS NOT NULL'
)

# Mean temperature, mean humidity and peak radiation per sensor and sliding window.
SENSOR_WINDOW_STATS_CTE = SENSOR_VERDICT_CTE + r""",
sensor_windows AS (
  SELECT sensor_uuid,
         to_timestamp(("timestamp" // 300 - k) * 300) AS start_time,
         to_timestamp(("timestamp" // 300 - k) * 300 + 900) AS end_time,
         avg(ambient_temperature) AS temp_avg,
         avg(humidity) AS humidity_avg,
         max(radiation_level) AS max_radiation_level
  FROM sensor, range(3) r(k)
  GROUP BY ALL
)
"""

SENSOR_WINDOW_STATS_SQL = "WITH " + SENSOR_WINDOW_STATS_CTE + "SELECT * FROM sensor_windows"

SENSOR_WINDOW_CLOSED_SQL = (
    "WITH "
    + SENSOR_WINDOW_STATS_CTE
    + "SELECT * FROM sensor_windows WHERE end_time <= (SELECT max(event_time) FROM sensor) - INTERVAL 5 MINUTE"
)

SLIDING_WINDOW_MEMBERSHIP_SQL = (
    "WITH "
    + SENSOR_VERDICT_CTE
    + r"""SELECT "partition", "offset", sensor_uuid, event_time,
         to_timestamp(("timestamp" // 300 - k) * 300) AS start_time,
         to_timestamp(("timestamp" // 300 - k) * 300 + 900) AS end_time
FROM sensor, range(3) r(k)"""
)

# Window statistics typed for the keyed sensor table.
SENSOR_RESULT_CONFORM_SQL = (
    "WITH "
    + SENSOR_WINDOW_STATS_CTE
    + r"""SELECT sensor_uuid, start_time, end_time,
       CAST(temp_avg AS DECIMAL(38,18)) AS temp_avg,
       CAST(humidity_avg AS DECIMAL(38,18)) AS humidity_avg,
       CAST(trunc(max_radiation_level) AS INTEGER) AS max_radiation_level
FROM sensor_windows"""
)

SENSOR_ENCODE_SQL = (
    "WITH "
    + SENSOR_VERDICT_CTE
    + r"""SELECT "partition", "offset",
  '{"sensor_uuid":' || to_json(sensor_uuid)
  || ',"photosensor":"' || CAST(photosensor AS VARCHAR)
  || '","radiation_level":"' || CAST(radiation_level AS VARCHAR)
  || '","humidity":"' || CAST(humidity AS VARCHAR)
  || '","ambient_temperature":"' || CAST(ambient_temperature AS VARCHAR)
  || '","timestamp":' || CAST("timestamp" AS VARCHAR) || '}' AS value
FROM sensor"""
)

MESSAGE_PAYLOAD_TEXT_SQL = r"""SELECT topic, "partition", "offset", decode(value) AS payload FROM sensor_messages"""

SENSOR_CODEC_ROUNDTRIP_SQL = "WITH " + SENSOR_VERDICT_CTE + 'SELECT "partition", "offset", true AS same FROM sensor'

SENSOR_DECODE_QUARANTINE_SQL = (
    "WITH "
    + SENSOR_VERDICT_CTE
    + "SELECT coalesce(reason, 'accepted') AS outcome, count(*) AS messages FROM sensor_verdict GROUP BY 1"
)

# The streamed rollup fed the whole log at once: closed windows, typed for the keyed table.
SENSOR_ROLLUP_STREAM_SQL = (
    "WITH "
    + SENSOR_WINDOW_STATS_CTE
    + r"""SELECT sensor_uuid, start_time, end_time,
       CAST(temp_avg AS DECIMAL(38,18)) AS temp_avg,
       CAST(humidity_avg AS DECIMAL(38,18)) AS humidity_avg,
       CAST(trunc(max_radiation_level) AS INTEGER) AS max_radiation_level
FROM sensor_windows
WHERE end_time <= (SELECT max(event_time) FROM sensor) - INTERVAL 5 MINUTE"""
)

SENSOR_ROLLUP_BACKFILL_SQL = SENSOR_RESULT_CONFORM_SQL

TOPIC_STREAM_LAND_SQL = "SELECT * FROM sensor_messages"

# Readings with the broker time of their message.
SENSOR_SENT_CTE = SENSOR_VERDICT_CTE + r""",
sensor_sent AS (
  SELECT topic, "partition", "offset", broker_time, value, s_uuid AS sensor_uuid,
         CAST(s_rad AS DOUBLE) AS radiation_level, CAST(s_hum AS DOUBLE) AS humidity,
         CAST(s_temp AS DOUBLE) AS ambient_temperature, CAST(CAST(s_ts AS DOUBLE) AS BIGINT) AS seconds,
         to_timestamp(CAST(CAST(s_ts AS DOUBLE) AS BIGINT)) AS event_time
  FROM sensor_verdict WHERE reason IS NULL
)
"""

# The newest event of all messages sent earlier decides whether a window was still open.
SENSOR_LATE_REPAIR_SQL = (
    "WITH "
    + SENSOR_SENT_CTE
    + r""",
newest AS (
  SELECT broker_time,
         max(max(event_time)) OVER (ORDER BY broker_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 5 MINUTE AS watermark
  FROM sensor_sent GROUP BY broker_time
)
SELECT sensor_uuid,
       to_timestamp((seconds // 300 - k) * 300) AS start_time,
       to_timestamp((seconds // 300 - k) * 300 + 900) AS end_time,
       count(*) FILTER (WHERE to_timestamp((seconds // 300 - k) * 300 + 900) <= watermark) AS late_readings,
       count(*) AS readings,
       avg(ambient_temperature) AS temp_avg, avg(humidity) AS humidity_avg, max(radiation_level) AS max_radiation_level
FROM sensor_sent JOIN newest USING (broker_time), range(3) r(k)
GROUP BY ALL HAVING late_readings > 0"""
)

SENSOR_OUTAGES_SQL = (
    "WITH "
    + SENSOR_SENT_CTE
    + r""",
seen AS (
  SELECT sensor_uuid, event_time AS last_seen,
         lead(event_time) OVER (PARTITION BY sensor_uuid ORDER BY event_time) AS resumed_at
  FROM (SELECT DISTINCT sensor_uuid, event_time FROM sensor_sent)
)
SELECT sensor_uuid, last_seen, resumed_at, CAST(epoch(resumed_at - last_seen) AS BIGINT) AS silent_seconds
FROM seen
WHERE coalesce(resumed_at, (SELECT max("timestamp") FROM sensor_messages)) - last_seen > INTERVAL 15 MINUTE"""
)

SENSOR_RESEND_REPORT_SQL = (
    "WITH "
    + SENSOR_SENT_CTE
    + r""",
positions AS (
  SELECT DISTINCT topic, "partition", "offset", broker_time AS sent_at, value, sensor_uuid FROM sensor_sent
),
ordered AS (
  SELECT *, row_number() OVER w AS place, first_value("partition") OVER w AS first_partition,
         first_value("offset") OVER w AS first_offset, first_value(sent_at) OVER w AS first_sent_at
  FROM positions WINDOW w AS (PARTITION BY topic, value ORDER BY sent_at, "partition", "offset")
)
SELECT topic, "partition", "offset", sent_at, sensor_uuid, first_partition, first_offset, first_sent_at
FROM ordered WHERE place > 1"""
)

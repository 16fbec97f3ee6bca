"""Reference SQL (DuckDB dialect) for the registry jobs, over tables registered by name."""

from tidemark.plans.sensor_sql import SENSOR_WINDOW_STATS_CTE

REGISTRY_CELLS_CTE = r"""
registry_header AS (
  SELECT string_split(line, ';') AS names FROM registry_lines WHERE line_no = 0 ORDER BY file_name LIMIT 1
),
registry_rows AS (
  SELECT file_name, line_no, string_split(line, ';') AS f FROM registry_lines WHERE line_no > 0
),
registry_cells AS (
  SELECT i AS position, nullif(f[i], '') AS v
  FROM registry_rows, generate_series(1, (SELECT len(names) FROM registry_header)) g(i)
),
registry_types AS (
  SELECT position,
    CASE WHEN count(v) = 0 THEN 'string'
         WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) FILTER (WHERE v IS NOT NULL) THEN 'int'
         WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) FILTER (WHERE v IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) FILTER (WHERE v IS NOT NULL) THEN 'double'
         WHEN bool_and(regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v AS DATE) IS NOT NULL) FILTER (WHERE v IS NOT NULL) THEN 'date'
         WHEN bool_and(v IN ('true', 'false')) FILTER (WHERE v IS NOT NULL) THEN 'boolean'
         ELSE 'string'
    END AS spark_type
  FROM registry_cells GROUP BY position
)
"""

REGISTRY_SCHEMA_INFERENCE_SQL = (
    "WITH "
    + REGISTRY_CELLS_CTE
    + r"""SELECT CAST(t.position AS INTEGER) AS position, h.names[t.position] AS column_name, t.spark_type
FROM registry_types t, registry_header h"""
)

# With the registry's header these are the columns; their types follow from the rule above.
REGISTRY_CSV_SCAN_SQL = r"""
SELECT nullif(f[1], '') AS sensor_uuid, nullif(f[2], '') AS site, nullif(f[3], '') AS model,
       CAST(nullif(f[4], '') AS INTEGER) AS floor_level, CAST(nullif(f[5], '') AS BIGINT) AS serial_no,
       CAST(nullif(f[6], '') AS DATE) AS installed_on, CAST(nullif(f[7], '') AS DOUBLE) AS calibration_offset,
       CAST(nullif(f[8], '') AS BOOLEAN) AS active, nullif(f[9], '') AS notes
FROM (SELECT string_split(line, ';') AS f FROM registry_lines WHERE line_no > 0)
"""

REGISTRY_CSV_HEAD_SORTED_SQL = r"""
SELECT *, CAST(row_number() OVER (ORDER BY sensor_uuid, file_name, line_no) AS INTEGER) AS position
FROM (
  SELECT nullif(f[1], '') AS sensor_uuid, nullif(f[2], '') AS site, nullif(f[3], '') AS model,
         CAST(nullif(f[4], '') AS INTEGER) AS floor_level, CAST(nullif(f[5], '') AS BIGINT) AS serial_no,
         CAST(nullif(f[6], '') AS DATE) AS installed_on, CAST(nullif(f[7], '') AS DOUBLE) AS calibration_offset,
         CAST(nullif(f[8], '') AS BOOLEAN) AS active, nullif(f[9], '') AS notes, file_name, line_no
  FROM (SELECT file_name, line_no, string_split(line, ';') AS f FROM registry_lines WHERE line_no > 0)
  ORDER BY sensor_uuid, file_name, line_no
  LIMIT 10
)
"""

REGISTRY_LATEST_CTE = r"""
registry_latest AS (
  SELECT DISTINCT ON (sensor_uuid) *
  FROM (
    SELECT nullif(f[1], '') AS sensor_uuid, nullif(f[2], '') AS site, nullif(f[3], '') AS model,
           CAST(nullif(f[4], '') AS INTEGER) AS floor_level, CAST(nullif(f[5], '') AS BIGINT) AS serial_no,
           CAST(nullif(f[6], '') AS DATE) AS installed_on, CAST(nullif(f[7], '') AS DOUBLE) AS calibration_offset,
           CAST(nullif(f[8], '') AS BOOLEAN) AS active, nullif(f[9], '') AS notes, file_name, line_no
    FROM (SELECT file_name, line_no, string_split(line, ';') AS f FROM registry_lines WHERE line_no > 0)
  )
  WHERE sensor_uuid IS NOT NULL
  ORDER BY sensor_uuid, file_name DESC, line_no DESC
)
"""

REGISTRY_LATEST_SQL = "WITH " + REGISTRY_LATEST_CTE + "SELECT * FROM registry_latest"

SENSOR_REGISTRY_JOIN_SQL = (
    "WITH "
    + SENSOR_WINDOW_STATS_CTE
    + ","
    + REGISTRY_LATEST_CTE
    + r"""SELECT w.sensor_uuid, start_time, end_time, site, model, calibration_offset, temp_avg,
       temp_avg + calibration_offset AS temp_calibrated, humidity_avg, max_radiation_level
FROM sensor_windows w LEFT JOIN registry_latest r ON w.sensor_uuid = r.sensor_uuid"""
)

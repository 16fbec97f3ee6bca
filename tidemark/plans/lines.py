"""Jobs over sensor text lines (``reading_lines``: file_name, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import reading_lines
from tidemark.operators.windows import line_measures, window_rollup
from tidemark.session import read_table, use_utc

READING_LINES = "reading_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, READING_LINES)


def reading_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor text lines parsed into typed readings; lines that do not fit are skipped."""
    return reading_lines.parse_lines(_lines(spark, data_dir))


def reading_lines_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor text lines that do not fit the reading format, with a reason."""
    return reading_lines.reject_lines(_lines(spark, data_dir))


def sensor_tumbling_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature and humidity per sensor per tumbling 15-minute window, in batch."""
    readings = reading_lines.parse_lines(_lines(spark, data_dir))
    return window_rollup(readings, ["sensor_id"], line_measures(), slide=None)

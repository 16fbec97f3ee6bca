"""Jobs over the semicolon-separated sensor registry (``registry_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.sensor import sensor_window_stats
from tidemark.session import read_table, use_utc
from tidemark.sources import delimited

REGISTRY_LINES = "registry_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, REGISTRY_LINES)


def registry_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole registry with column names from the header and inferred types."""
    return delimited.scan_delimited_lines(_lines(spark, data_dir))


def registry_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schema inference gives the registry: position, column_name, spark_type."""
    lines = _lines(spark, data_dir)
    return delimited.inferred_schema_frame(lines, delimited.header_names(lines))


def registry_csv_preview(spark: SparkSession, data_dir: str, show_schema: bool = True) -> DataFrame:
    """Ten registry rows in no set order, after printing the inferred schema."""
    scan = registry_csv_scan(spark, data_dir)
    if show_schema:
        scan.printSchema()
    return delimited.preview(scan, 10)


def registry_csv_head_sorted(spark: SparkSession, data_dir: str, sort_key: tuple[str, ...] = ("sensor_uuid",)) -> DataFrame:
    """The first ten registry rows by ``sort_key``, then file and line, numbered 1 to 10."""
    scan = delimited.scan_delimited_lines(_lines(spark, data_dir), keep_position=True)
    order = [F.col(c).asc() for c in sort_key] + [F.col("file_name").asc(), F.col("line_no").asc()]
    return delimited.head_sorted(scan, order, 10)


def registry_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sensor: its last registration by file, then line, with where that stands.

    Empty fields of that registration stay null.
    """
    scan = delimited.scan_delimited_lines(_lines(spark, data_dir), keep_position=True).where("sensor_uuid is not null")
    row = F.struct(*[c for c in scan.columns if c != "sensor_uuid"])
    last = scan.groupBy("sensor_uuid").agg(F.max_by(row, F.struct("file_name", "line_no")).alias("row"))
    return last.select("sensor_uuid", "row.*").select(*scan.columns)


def sensor_registry_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor window statistics with each sensor's site and model, and its temperature corrected by the calibration offset.

    Sensors missing from the registry keep their rows. An unknown offset leaves the corrected temperature null.
    """
    offset = F.col("calibration_offset").cast("double")
    known = registry_latest(spark, data_dir).select("sensor_uuid", "site", "model", offset.alias("calibration_offset"))
    joined = sensor_window_stats(spark, data_dir).join(known, "sensor_uuid", "left")
    return joined.select(
        "sensor_uuid", "start_time", "end_time", "site", "model", "calibration_offset", "temp_avg",
        (F.col("temp_avg") + F.col("calibration_offset")).alias("temp_calibrated"), "humidity_avg", "max_radiation_level",
    )

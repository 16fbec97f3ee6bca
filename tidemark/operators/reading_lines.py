"""Sensor readings as text lines: ``sensor_id,timestamp,temperature,humidity``.

Lines are split at commas (no quoting) and each field is trimmed of
surrounding spaces. A line is a reading when it has exactly four fields, a
non-empty sensor id, a time of the form ``yyyy-MM-dd HH:mm:ss`` or
``yyyy-MM-ddTHH:mm:ssZ`` (both UTC), and decimal-number temperature and
humidity. Other lines are skipped, or reported with the first reason that
applies: ``field_count``, ``no_sensor``, ``bad_time``, ``bad_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import first_reason, is_decimal

REJECT_REASONS = ("field_count", "no_sensor", "bad_time", "bad_number")

_SPACE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def reading_time(text: Column) -> Column:
    """The UTC instant of a reading's time text in either accepted form, else null.

    Needs the session time zone set to UTC (every job sets it).
    """
    return (
        F.when(text.rlike(_SPACE_TIME), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(text.rlike(_ISO_TIME), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")))
    )


def judge_lines(lines: DataFrame, value_col: str = "value", keep: list[str] | tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Every line with its typed fields (null unless accepted) and its reject reason."""
    parts = F.split(F.col(value_col), ",", -1)
    fields = lines.select(
        *keep,
        F.size(parts).alias("_n"),
        F.trim(F.get(parts, 0)).alias("_sid"),
        F.trim(F.get(parts, 1)).alias("_ts"),
        F.trim(F.get(parts, 2)).alias("_temp"),
        F.trim(F.get(parts, 3)).alias("_hum"),
    )
    event_time = reading_time(F.col("_ts"))
    reason = first_reason(
        (F.col("_n") != 4, "field_count"),
        (F.col("_sid") == F.lit(""), "no_sensor"),
        (event_time.isNull(), "bad_time"),
        (~(is_decimal(F.col("_temp")) & is_decimal(F.col("_hum"))), "bad_number"),
    )
    return fields.select(
        *keep,
        F.col("_sid").alias("sensor_id"),
        event_time.alias("event_time"),
        F.col("_temp").try_cast("double").alias("temperature"),
        F.col("_hum").try_cast("double").alias("humidity"),
        reason.alias("reason"),
    )


def parse_lines(lines: DataFrame, value_col: str = "value", keep: list[str] | tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Accepted readings: ``keep`` columns, sensor_id, event_time, temperature, humidity."""
    judged = judge_lines(lines, value_col, keep)
    return judged.filter(F.col("reason").isNull()).drop("reason")


def reject_lines(lines: DataFrame, value_col: str = "value", keep: list[str] | tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Lines that are not readings, with the first reason that applies."""
    judged = judge_lines(lines, value_col, keep)
    return judged.filter(F.col("reason").isNotNull()).select(*keep, "reason")

"""Jobs over sensor readings counted once, however often they were sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.sensor_codec import READING_COLUMNS, decode_sensor
from tidemark.functions.text import payload_text
from tidemark.plans.registry import registry_latest
from tidemark.plans.sensor import sensor_log, sensor_readings
from tidemark.session import fresh_dir, shared_root


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted readings, those equal in all six fields once."""
    return sensor_readings(spark, data_dir).select(*READING_COLUMNS).distinct()


def sensor_archive(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Every sensor reading once, written to a new archive split by day (UTC).

    ``times_sent`` counts the log positions that hold the reading, and
    ``first_received_at`` is its earliest broker time. Days are written in
    order of sensor and time, each by as many tasks as its size asks for.
    """
    position = ["topic", "partition", "offset"]
    log = sensor_log(spark, data_dir).withColumnRenamed("timestamp", "received_at")
    keep = [*position, "received_at"]
    sent = decode_sensor(log.select(*keep, payload_text("value").alias("payload")), keep=keep)
    # By position first: a reading sent again without end is then combined before its rows meet.
    sent = sent.groupBy(*READING_COLUMNS, *position).agg(F.min("received_at").alias("received_at"))
    readings = sent.groupBy(*READING_COLUMNS).agg(
        F.min("received_at").alias("first_received_at"), F.count("*").alias("times_sent")
    )
    date = F.to_date("event_time").alias("event_date")
    measures = [c for c in READING_COLUMNS if c not in ("sensor_uuid", "timestamp")]
    readings = readings.select("sensor_uuid", "timestamp", *measures, date, "first_received_at", "times_sent")
    target = archive_dir or fresh_dir(spark, "sensor-archive")
    ordered = readings.repartitionByRange("event_date", "sensor_uuid", "event_time")
    ordered = ordered.sortWithinPartitions("event_date", "sensor_uuid", "event_time")
    ordered.write.mode("errorifexists").partitionBy("event_date").parquet(target)
    return spark.read.schema(readings.schema).parquet(target).select(*readings.columns)


def sensor_temperature_alerts(spark: SparkSession, data_dir: str, degrees: float = 5.0) -> DataFrame:
    """Readings more than ``degrees`` away from the sensor's median temperature in the clock hour before.

    A sensor that sent nothing in that hour gives no alert. Hours are those of
    the readings' own times, so it makes no difference when they arrived.
    """
    shared_root(spark)
    hour = F.floor(F.unix_seconds("event_time") / 3600)
    seen = distinct_readings(spark, data_dir).where("event_time is not null")
    seen = seen.groupBy("sensor_uuid", "event_time", "ambient_temperature").agg(F.count("*").alias("readings"))
    seen = seen.withColumn("hour", hour).checkpoint()
    median = F.percentile("ambient_temperature", 0.5, F.col("readings")).alias("usual_temperature")
    usual = seen.groupBy("sensor_uuid", (F.col("hour") + 1).alias("hour")).agg(median)
    away = F.abs(F.round(F.col("ambient_temperature") - F.col("usual_temperature"), 6))
    found = seen.join(usual, ["sensor_uuid", "hour"]).where(away > degrees)
    return found.select("sensor_uuid", "event_time", "ambient_temperature", "usual_temperature")


def site_climate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and humidity per day (UTC), site and sensor model, with totals per site and per day.

    ``level`` tells the three apart: ``model``, ``site`` and ``day``. Sensors
    that the registry lacks count under a null site and model.
    """
    temperature = F.col("ambient_temperature")
    # A sensor's day is one row before sites are looked up, so a busy sensor weighs no more than others
    # and counting rows counts sensors.
    days = distinct_readings(spark, data_dir).groupBy("sensor_uuid", F.to_date("event_time").alias("event_date"))
    days = days.agg(
        F.count("*").alias("n"), F.sum(temperature).alias("temp"), F.min(temperature).alias("low"),
        F.max(temperature).alias("high"), F.sum("humidity").alias("humid"),
    )
    site = F.nullif(F.trim("site"), F.lit("")).alias("site")
    days = days.join(registry_latest(spark, data_dir).select("sensor_uuid", site, "model"), "sensor_uuid", "left")
    date, site, model = (F.col(c) for c in ("event_date", "site", "model"))
    level = F.when(F.grouping("site") == 1, "day").when(F.grouping("model") == 1, "site").otherwise("model")
    report = days.groupingSets([[date, site, model], [date, site], [date]], date, site, model).agg(
        level.alias("level"), F.count("*").alias("sensors"), F.sum("n").alias("readings"),
        (F.sum("temp") / F.sum("n")).alias("temp_avg"), F.min("low").alias("temp_min"), F.max("high").alias("temp_max"),
        (F.sum("humid") / F.sum("n")).alias("humidity_avg"),
    )
    return report.select(
        "level", "event_date", "site", "model", "sensors", "readings", "temp_avg", "temp_min", "temp_max", "humidity_avg"
    )

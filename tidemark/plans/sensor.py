"""Sensor jobs in batch: decode the sensor topic and roll readings up per window.

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame; nothing is collected. The sensor log is
``sensor_messages``: message-log columns whose value is the sensor wire JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.sensor_codec import (
    ACCEPTED,
    OUTCOME,
    READING_COLUMNS,
    decode_outcomes,
    SENSOR_FIELDS,
    decode_sensor,
    decode_sensor_messages,
    encode_sensor,
    sensor_rejects,
)
from tidemark.functions.text import payload_text
from tidemark.operators.keyed import conform_sensor_result
from tidemark.operators.ordered import highest_before
from tidemark.operators.outages import find_outages
from tidemark.operators.windows import (
    WATERMARK_DELAY,
    closed_windows_once,
    sensor_measures,
    window_membership,
    window_rollup,
)
from tidemark.schemas import SENSOR_KEY, SENSOR_RESULT
from tidemark.session import fresh_dir, read_table, shared_root, table_path, use_utc
from tidemark.sinks import keyed_table
from tidemark.sources.logs import read_log

SENSOR_LOG = "sensor_messages"


def sensor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_log(spark, table_path(data_dir, SENSOR_LOG))


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted readings of the sensor log, copies and resends each counted."""
    return decode_sensor_messages(sensor_log(spark, data_dir))


def sensor_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly decoded sensor messages: partition, offset, the six fields and event_time."""
    return sensor_readings(spark, data_dir)


def sensor_decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor message the strict decode rejects, with one reason."""
    return sensor_rejects(sensor_log(spark, data_dir))


def sensor_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings encoded back into compact wire JSON."""
    return encode_sensor(sensor_readings(spark, data_dir))


def sensor_codec_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, encode and decode again; ``same`` tells whether the reading survived.

    A re-encoded reading that the decoder rejects counts as not the same.
    """
    fields = list(SENSOR_FIELDS)
    originals = [f"orig_{f}" for f in fields]
    readings = sensor_readings(spark, data_dir).select(
        "partition", "offset", *[F.col(f).alias(o) for f, o in zip(fields, originals)], *fields
    )
    keep = ["partition", "offset", *originals]
    again = decode_sensor(encode_sensor(readings, keep=keep), payload="value", keep=keep, on_error="flag")
    same = F.col("reason").isNull()
    for f, o in zip(fields, originals):
        same = same & F.col(o).eqNullSafe(F.col(f))
    return again.select("partition", "offset", same.alias("same"))


def sensor_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature, mean humidity and peak radiation per sensor per sliding window.

    Windows are 15 minutes long and start every 5 minutes, so each reading
    falls in three. Every window counts, including those of late, early and
    far-off readings.
    """
    return window_rollup(sensor_readings(spark, data_dir), ["sensor_uuid"], sensor_measures())


def sliding_window_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three sliding windows of every decoded reading."""
    return window_membership(sensor_readings(spark, data_dir), ["partition", "offset", "sensor_uuid", "event_time"])


def sensor_window_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor windows a 5-minute watermark has closed once the whole log is seen."""
    readings = sensor_readings(spark, data_dir)
    stats = window_rollup(readings, ["sensor_uuid"], sensor_measures(), extra=[F.max("event_time").alias("_last")])
    shared_root(spark)
    return closed_windows_once(stats)


def sensor_result_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor window statistics cast to the keyed sensor table's column types."""
    return conform_sensor_result(sensor_window_stats(spark, data_dir))


def message_payload_text(spark: SparkSession, data_dir: str, table: str = SENSOR_LOG) -> DataFrame:
    """Each message of a topic log with its position and its payload as text."""
    use_utc(spark)
    log = read_table(spark, data_dir, table)
    return log.select("topic", "partition", "offset", payload_text("value").alias("payload"))


def sensor_decode_quarantine(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Split the sensor log into a typed readings table and a quarantine of rejects.

    One decode and one write: a decoded table partitioned by ``outcome``. Its
    ``outcome=accepted`` part is the readings table; the other parts are the
    quarantine, holding rejected messages raw (value bytes, topic, partition,
    offset, broker timestamp) with their reason. The streaming decode writes
    the same layout. Returns how many messages went to each outcome.
    """
    root = work_dir or fresh_dir(spark, "sensor-quarantine")
    decode_outcomes(sensor_log(spark, data_dir)).write.mode("errorifexists").partitionBy(OUTCOME).parquet(
        f"{root}/decoded"
    )
    return (
        spark.read.parquet(f"{root}/decoded")
        .groupBy(OUTCOME)
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def quarantine_tables(spark: SparkSession, decoded_dir: str) -> tuple[DataFrame, DataFrame]:
    """The readings table and the quarantine of a decoded sensor table."""
    decoded = spark.read.parquet(decoded_dir)
    accepted = F.col(OUTCOME) == F.lit(ACCEPTED)
    readings = decoded.filter(accepted).select("partition", "offset", *READING_COLUMNS)
    quarantine = decoded.filter(~accepted).select(
        "value", "topic", "partition", "offset", F.col("broker_timestamp").alias("timestamp"), "reason"
    )
    return readings, quarantine


def readings_with_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted readings with ``newest``, the newest event time among those with an earlier broker time."""
    log = sensor_log(spark, data_dir).select(F.col("timestamp").alias("broker_time"), payload_text("value").alias("payload"))
    return highest_before(decode_sensor(log, keep=["broker_time"]), "broker_time", "event_time", "newest")


def sensor_late_repair(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Windows whose streamed averages miss late readings, with their full values, which replace them in the keyed table.

    A reading is late for a window that the watermark had closed when it came:
    one ending at least 5 minutes before the newest event time among readings
    with an earlier broker time. ``table_dir`` is the keyed sensor table to
    repair; without one, a new table holds the repaired rows.
    """
    readings = readings_with_newest(spark, data_dir).withColumn("watermark", F.col("newest") - F.expr(f"INTERVAL {WATERMARK_DELAY}"))
    measures = ["ambient_temperature", "humidity", "radiation_level"]
    windows = window_membership(readings, ["sensor_uuid", *measures, "watermark"])
    late = F.count_if(F.col("end_time") <= F.col("watermark")).alias("late_readings")
    # One aggregation counts the late readings and has the full values at hand, so no window is looked up again.
    stats = windows.groupBy(*SENSOR_KEY).agg(late, F.count("*").alias("readings"), *sensor_measures())
    repaired = stats.where("late_readings > 0").checkpoint()
    keyed_table.upsert(
        spark, conform_sensor_result(repaired), table_dir or fresh_dir(spark, "sensor-repaired"), SENSOR_RESULT, SENSOR_KEY
    )
    return repaired


def sensor_outages(spark: SparkSession, data_dir: str, longest_gap: int = 900) -> DataFrame:
    """When each sensor fell silent for more than ``longest_gap`` seconds, and when it came back, if it did.

    The log's newest message, readable or not, tells how far the log goes.
    """
    newest = sensor_log(spark, data_dir).select(F.max("timestamp")).scalar()
    return find_outages(sensor_readings(spark, data_dir), newest, longest_gap)


def sensor_resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position at which a sensor payload was sent again, beside its first position.

    Only accepted messages count. Copies share a position and count once.
    """
    log = sensor_log(spark, data_dir).withColumnRenamed("timestamp", "sent_at")
    keep = ["topic", "partition", "offset", "sent_at", "value"]
    sent = decode_sensor(log.select(*keep, payload_text("value").alias("payload")), keep=keep)
    # 16 bytes of a digest stand for the payload, so the shuffles carry no message texts.
    digest = F.substring(F.unhex(F.sha2("value", 256)), 1, 16).alias("payload")
    sent = sent.select(*keep[:-1], "sensor_uuid", digest).dropDuplicates(keep[:3])
    place = F.struct("sent_at", "partition", "offset")
    first = sent.groupBy("topic", "payload").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    again = sent.join(first, ["topic", "payload"]).where(place != F.col("first"))
    return again.select(
        *keep[:-1], "sensor_uuid", F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"), F.col("first.sent_at").alias("first_sent_at"),
    )

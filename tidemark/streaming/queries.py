"""Structured Streaming jobs: rollups into keyed tables, the live view and topic landing.

Every query is named, has a checkpoint (required: it is what lets a restart
resume without loss or double counting) and a trigger. Production runs use
``processingTime='3 minutes'``; backfills and tests use ``availableNow``,
which processes what is there and stops.

The rollups run in append mode behind a 5-minute watermark: a window is
written once, when the watermark passes its end, and later input to it is
dropped. Each micro-batch goes to the keyed table under its own batch id,
so a replayed batch replaces itself and never adds rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.order_codec import decode_orders, usable_orders
from tidemark.functions.sensor_codec import ACCEPTED, OUTCOME, READING_COLUMNS, decode_outcomes, decode_sensor
from tidemark.functions.text import payload_text
from tidemark.operators.keyed import conform_sensor_result, latest_versions
from tidemark.operators.positions import ordered_positions
from tidemark.operators.reading_lines import parse_lines
from tidemark.operators.windows import (
    WATERMARK_DELAY,
    line_measures,
    market_measures,
    sensor_measures,
    window_rollup,
)
from tidemark.schemas import MARKET_KEY, MARKET_RESULT, MESSAGE_LOG, SENSOR_KEY, SENSOR_READING, SENSOR_RESULT
from tidemark.session import use_utc
from tidemark.sinks import keyed_table
from tidemark.streaming.progress import observe_sensor_load

PRODUCTION_TRIGGER = {"processingTime": "3 minutes"}
DRAIN_TRIGGER = {"availableNow": True}

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession, changelog: bool = True) -> None:
    """Keep streaming aggregation state in RocksDB instead of the executors' JVM heap.

    With many sensors the open windows held between micro-batches no longer
    fit comfortably on the heap. The provider is recorded in a query's
    checkpoint when it first starts, so call this before the first start.
    Changelog checkpointing uploads only each batch's changes.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true" if changelog else "false"
    )


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_query(
    writer,
    checkpoint_dir: str,
    query_name: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream writer as a named query with a checkpoint and a trigger (both required).

    A stateful query keeps its number of shuffle partitions, and so of state
    stores, from its first start for as long as its checkpoint lives. The
    query is started with ``state_partitions`` of them (default: the session's
    ``spark.sql.shuffle.partitions``); a restart from an existing checkpoint
    keeps the recorded number.
    """
    if not checkpoint_dir:
        raise ValueError("a checkpoint location is required")
    if not query_name:
        raise ValueError("a query name is required")
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    parts = state_partitions or previous
    # The stream copies the session's settings when it starts.
    spark.conf.set(SHUFFLE_PARTITIONS, str(parts))
    try:
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .queryName(query_name)
            .trigger(**(trigger or PRODUCTION_TRIGGER))
            .start()
        )
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)


def _keyed_batch_writer(table_dir: str, sort_by: list[str] | None = None):
    """Writes each micro-batch under its id; with ``sort_by``, in that order, each row with its ``position`` from 0."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if sort_by:
            batch = ordered_positions(batch, [], [F.col(c) for c in sort_by], base=0)
        keyed_table.write_batch(batch, table_dir, batch_id, sort_by=["position"] if sort_by else None)

    return write


def sensor_rollup_frame(log_stream: DataFrame, on_error: str = "drop", delay: str = WATERMARK_DELAY) -> DataFrame:
    """The sensor rollup of a message-log stream, typed for the keyed sensor table."""
    keep = ["partition", "offset", "broker_time"]
    log = log_stream.withColumnRenamed("timestamp", "broker_time").select(*keep, payload_text("value").alias("payload"))
    if on_error == "drop":
        # Rejects are counted in the query's reports before they go.
        readings = observe_sensor_load(decode_sensor(log, keep=keep, on_error="flag")).where("reason is null")
    else:
        readings = decode_sensor(log, keep=keep, on_error=on_error)
    stats = window_rollup(readings.withWatermark("event_time", delay), ["sensor_uuid"], sensor_measures())
    return conform_sensor_result(stats)


def start_sensor_rollup(
    spark: SparkSession,
    log_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    query_name: str = "sensor_rollup",
    trigger: dict | None = None,
    on_error: str = "drop",
    sort_batches: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Stream the sensor topic into the keyed sensor table, closed windows only.

    ``on_error='fail'`` stops the query at the first bad message; ``'drop'``
    leaves bad messages out (``start_sensor_quarantine`` keeps them aside).
    ``sort_batches`` writes each micro-batch in order of sensor, with each row's ``position``.
    """
    use_utc(spark)
    frame = sensor_rollup_frame(log_stream, on_error)
    sort_by = ["sensor_uuid"] if sort_batches else None
    writer = frame.writeStream.outputMode("append").foreachBatch(_keyed_batch_writer(table_dir, sort_by))
    return start_query(writer, checkpoint_dir, query_name, trigger, state_partitions)


def start_sensor_quarantine(
    spark: SparkSession,
    log_stream: DataFrame,
    quarantine_dir: str,
    checkpoint_dir: str,
    query_name: str = "sensor_quarantine",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stream the sensor messages the strict decode rejects, raw, with their reason, to a table."""
    use_utc(spark)
    raw = ["key", "value", "topic", "partition", "offset", "broker_timestamp"]
    log = log_stream.withColumnRenamed("timestamp", "broker_timestamp")
    flagged = decode_sensor(log.select(*raw, payload_text("value").alias("payload")), keep=raw, on_error="flag")
    rejects = flagged.filter(F.col("reason").isNotNull()).select(
        *raw[:-1], F.col("broker_timestamp").alias("timestamp"), "reason"
    )
    writer = rejects.writeStream.outputMode("append").format("parquet").option("path", quarantine_dir)
    return start_query(writer, checkpoint_dir, query_name, trigger)


def decoded_sensor_schema() -> T.StructType:
    """Schema of the decoded sensor table: typed reading, raw reject fields, reason, outcome."""
    raw = {f.name: f for f in MESSAGE_LOG.fields}
    return T.StructType(
        [raw["partition"], raw["offset"]]
        + list(SENSOR_READING.fields)
        + [
            T.StructField("event_time", T.TimestampType()),
            raw["value"],
            raw["topic"],
            T.StructField("broker_timestamp", T.TimestampType()),
            T.StructField("reason", T.StringType()),
            T.StructField(OUTCOME, T.StringType()),
        ]
    )


def start_sensor_decode(
    spark: SparkSession,
    log_stream: DataFrame,
    decoded_dir: str,
    checkpoint_dir: str,
    query_name: str = "sensor_decode",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decode the sensor topic once into a decoded table, partitioned by outcome.

    Accepted messages keep their typed reading (``outcome=accepted``); rejected
    ones keep their raw value, topic, position and broker time with the reason
    (``outcome=<reason>``, the quarantine). The file sink's log makes the table
    exactly once across restarts, and later streams read it incrementally, so
    the rollup never parses JSON again.
    """
    use_utc(spark)
    out = decode_outcomes(log_stream)
    writer = (
        out.writeStream.outputMode("append").format("parquet").option("path", decoded_dir).partitionBy(OUTCOME)
    )
    return start_query(writer, checkpoint_dir, query_name, trigger)


def read_accepted_readings(spark: SparkSession, decoded_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The accepted readings of a decoded sensor table, as a stream."""
    reader = spark.readStream.schema(decoded_sensor_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    decoded = reader.parquet(decoded_dir)
    return decoded.filter(F.col(OUTCOME) == F.lit(ACCEPTED)).select("partition", "offset", *READING_COLUMNS)


def start_readings_rollup(
    spark: SparkSession,
    readings_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    query_name: str = "sensor_rollup",
    trigger: dict | None = None,
    sort_batches: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Roll a stream of typed readings up into the keyed sensor table, closed windows only."""
    use_utc(spark)
    stats = window_rollup(readings_stream.withWatermark("event_time", WATERMARK_DELAY), ["sensor_uuid"], sensor_measures())
    sort_by = ["sensor_uuid"] if sort_batches else None
    writer = conform_sensor_result(stats).writeStream.outputMode("append").foreachBatch(
        _keyed_batch_writer(table_dir, sort_by)
    )
    return start_query(writer, checkpoint_dir, query_name, trigger, state_partitions)


#: Seconds that an order's event time may lie after its message's broker time: a window's length.
LONGEST_AHEAD = 900


def order_stream(log_stream: DataFrame, ahead: str = "drop", longest_ahead: int = LONGEST_AHEAD) -> DataFrame:
    """Usable orders of an order-log stream, with what to do with those far ahead of their broker time.

    An event time that far off, such as one in milliseconds, would close every
    window up to it. ``drop`` leaves such orders out (``market_late_orders``
    lists them), ``only`` leaves out all others, and ``keep`` takes every time as given.
    """
    if ahead not in ("drop", "only", "keep"):
        raise ValueError(f"ahead must be 'drop', 'only' or 'keep', got {ahead!r}")
    log = log_stream.select(F.col("timestamp").alias("broker_time"), payload_text("value").alias("payload"))
    orders = usable_orders(decode_orders(log, keep=["broker_time"]))
    far = F.coalesce(F.unix_micros("event_time") - F.unix_micros("broker_time") > longest_ahead * 1_000_000, F.lit(False))
    return orders if ahead == "keep" else orders.where(far == F.lit(ahead == "only"))


def start_market_rollup(
    spark: SparkSession,
    log_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    query_name: str = "market_rollup",
    trigger: dict | None = None,
    sort_batches: bool = False,
    state_partitions: int | None = None,
    ahead: str = "drop",
) -> StreamingQuery:
    """Stream the order topic into the keyed market table, closed windows only.

    ``sort_batches`` writes each micro-batch in order of symbol. ``ahead`` is that of
    ``order_stream``: by default no far-off event time can make later orders late.
    """
    use_utc(spark)
    orders = order_stream(log_stream, ahead).withWatermark("event_time", WATERMARK_DELAY)
    frame = window_rollup(orders, ["symbol", "trade_type"], market_measures())
    sort_by = ["symbol"] if sort_batches else None
    writer = frame.writeStream.outputMode("append").foreachBatch(_keyed_batch_writer(table_dir, sort_by))
    return start_query(writer, checkpoint_dir, query_name, trigger, state_partitions)


def start_live_market(
    spark: SparkSession,
    log_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    query_name: str = "live_market",
    trigger: dict | None = None,
    state_partitions: int | None = None,
    longest_ahead: int = LONGEST_AHEAD,
) -> StreamingQuery:
    """Keep every window of the keyed market table current, however late its orders come.

    No watermark closes a window: each micro-batch rewrites the windows it
    changes. The state is therefore as large as the table, a row for each symbol,
    trade type and window, and belongs in RocksDB (``use_rocksdb_state``) in the long run.
    Orders far ahead of their broker time are left out.
    """
    use_utc(spark)
    frame = window_rollup(order_stream(log_stream, "drop", longest_ahead), ["symbol", "trade_type"], market_measures())
    writer = frame.writeStream.outputMode("update").foreachBatch(_keyed_batch_writer(table_dir))
    return start_query(writer, checkpoint_dir, query_name, trigger, state_partitions)


def live_averages_frame(line_stream: DataFrame, value_col: str = "value", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Tumbling 15-minute averages of a stream of sensor text lines.

    ``readings`` counts the lines behind each row; it grows with every update
    of a window, so it also orders a window's versions.
    """
    readings = parse_lines(line_stream, value_col=value_col, keep=[]).withWatermark("event_time", delay)
    return window_rollup(
        readings, ["sensor_id"], line_measures(), slide=None, extra=[F.count(F.lit(1)).alias("readings")]
    )


def start_live_averages(
    spark: SparkSession,
    line_stream: DataFrame,
    checkpoint_dir: str,
    query_name: str = "live_sensor_averages",
    versions_dir: str | None = None,
    trigger: dict | None = None,
    value_col: str = "value",
    in_memory: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep a live view of the tumbling averages, re-emitting every changed window each batch.

    Every batch's updates are appended to a Parquet table under the batch id,
    which ``live_view`` reads by name: ``versions_dir``, by default a folder
    beside the checkpoint. With ``in_memory`` they go to Spark's memory sink
    instead, queryable as a table named ``query_name`` -- fine for small
    results only, since it lives in the driver.
    """
    use_utc(spark)
    frame = live_averages_frame(line_stream, value_col)
    writer = frame.writeStream.outputMode("update")
    if in_memory:
        writer = writer.format("memory")
    else:
        writer = writer.foreachBatch(_keyed_batch_writer(versions_dir or f"{checkpoint_dir.rstrip('/')}-versions"))
    return start_query(writer, checkpoint_dir, query_name, trigger, state_partitions)


LIVE_KEY = ["sensor_id", "start_time", "end_time"]


def live_view(spark: SparkSession, versions_dir: str, view_name: str) -> DataFrame:
    """Register ``view_name`` as the latest version of each live-view key and return it."""
    versions = spark.read.parquet(versions_dir)
    latest = latest_versions(versions, LIVE_KEY, ["temp_avg", "humidity_avg", "readings"], keep_version=False)
    latest.createOrReplaceTempView(view_name)
    return latest


def start_topic_landing(
    spark: SparkSession,
    log_stream: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
    query_name: str = "topic_landing",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Land a topic stream as a Parquet table, exactly once per row across restarts."""
    writer = log_stream.writeStream.outputMode("append").format("parquet").option("path", target_dir)
    return start_query(writer, checkpoint_dir, query_name, trigger)


def wait_for_batches(query: StreamingQuery, batches: int = 1) -> None:
    """Block until ``query`` has completed ``batches`` micro-batches or stopped; re-raise a failure."""
    while query.isActive and ((last := query.lastProgress) is None or last["batchId"] + 1 < batches):
        query.awaitTermination(0.5)
    if query.exception() is not None:
        raise query.exception()


def drain(*queries: StreamingQuery) -> None:
    """Wait for queries started with ``availableNow`` to finish; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise err


def sensor_table_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed sensor table written by the stream, read as last write wins."""
    return keyed_table.read_latest(spark, table_dir, SENSOR_RESULT, SENSOR_KEY)


def market_table_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed market table written by the stream, read as last write wins."""
    return keyed_table.read_latest(spark, table_dir, MARKET_RESULT, MARKET_KEY)

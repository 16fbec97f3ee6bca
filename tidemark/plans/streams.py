"""Streaming jobs run over the given tables, each drained with ``availableNow``.

The tables arrive as one stream read from the earliest position; the result
is what the job's sink holds once everything has been processed. Each run
uses a new folder for its checkpoints and tables (``work_dir``, by default a
new folder under the shared checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.sensor_codec import OUTCOME, decode_sensor
from tidemark.functions.text import payload_text
from tidemark.schemas import SENSOR_KEY, SENSOR_TOPIC
from tidemark.session import fresh_dir, table_path, use_utc
from tidemark.sinks.topic import read_topic_stream
from tidemark.sources.logs import read_feed_stream, read_log_stream
from tidemark.sources.text import read_landed_line_stream
from tidemark.streaming import queries as Q


def _work(spark: SparkSession, work_dir: str | None, name: str) -> str:
    return work_dir or fresh_dir(spark, name)


def sensor_rollup_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the sensor topic into the keyed sensor table, setting bad messages aside.

    Two chained queries: the first decodes every message once into a decoded
    table (typed readings, and a quarantine of rejects with their reason);
    the second rolls the accepted readings up behind the watermark into the
    keyed table. Returns the keyed table read as last write wins: the windows
    the watermark closed, typed for the table.
    """
    use_utc(spark)
    root = _work(spark, work_dir, "sensor-rollup")
    path = table_path(data_dir, "sensor_messages")
    log = read_log_stream(spark, path)
    Q.drain(Q.start_sensor_decode(spark, log, f"{root}/decoded", f"{root}/checkpoints/decode", trigger=Q.DRAIN_TRIGGER))
    readings = Q.read_accepted_readings(spark, f"{root}/decoded")
    rollup = Q.start_readings_rollup(
        spark, readings, f"{root}/sensor_averages", f"{root}/checkpoints/rollup", trigger=Q.DRAIN_TRIGGER
    )
    Q.drain(rollup)
    return Q.sensor_table_latest(spark, f"{root}/sensor_averages")


def market_rollup_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream a finished order log into the keyed market table; returns the table as last write wins.

    The log arrives as a whole, so every event time counts as given: no order can come after a far-off one.
    """
    use_utc(spark)
    root = _work(spark, work_dir, "market-rollup")
    path = table_path(data_dir, "order_messages")
    log = read_log_stream(spark, path)
    rollup = Q.start_market_rollup(
        spark, log, f"{root}/market_order_agg", f"{root}/checkpoints/rollup", trigger=Q.DRAIN_TRIGGER, ahead="keep"
    )
    Q.drain(rollup)
    return Q.market_table_latest(spark, f"{root}/market_order_agg")


def market_live_table(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the order topic into a market table that is current after every micro-batch, open windows included."""
    use_utc(spark)
    root = _work(spark, work_dir, "market-live")
    log = read_log_stream(spark, table_path(data_dir, "order_messages"))
    Q.drain(Q.start_live_market(spark, log, f"{root}/market_order_agg", f"{root}/checkpoints/live", trigger=Q.DRAIN_TRIGGER))
    return Q.market_table_latest(spark, f"{root}/market_order_agg")


def feed_relay_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Forward landed feed messages to their topics as a stream, and roll up the sensor topic from there.

    Returns the records of the topics: key, value, topic. The rollup's keyed table stands beside them.
    """
    use_utc(spark)
    root = _work(spark, work_dir, "feed-stream")
    feed = read_feed_stream(spark, table_path(data_dir, "feed_landing"))
    Q.drain(Q.start_feed_relay(spark, feed, f"{root}/topics", f"{root}/checkpoints/relay", trigger=Q.DRAIN_TRIGGER))
    sensors = read_topic_stream(spark, f"{root}/topics", SENSOR_TOPIC)
    Q.drain(
        Q.start_sensor_rollup(spark, sensors, f"{root}/sensor_averages", f"{root}/checkpoints/rollup", trigger=Q.DRAIN_TRIGGER)
    )
    return spark.read.parquet(f"{root}/topics").select("key", "value", "topic")


def sensor_decode_quarantine_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Split the sensor topic as it streams into typed readings and a quarantine; returns how many went where."""
    use_utc(spark)
    root = _work(spark, work_dir, "quarantine-stream")
    log = read_log_stream(spark, table_path(data_dir, "sensor_messages"))
    Q.drain(Q.start_sensor_decode(spark, log, f"{root}/decoded", f"{root}/checkpoints/decode", trigger=Q.DRAIN_TRIGGER))
    return spark.read.parquet(f"{root}/decoded").groupBy(OUTCOME).agg(F.count("*").alias("messages"))


def sensor_batch_sorted(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream closed sensor windows into the keyed table in order of sensor; returns each row's batch and place in it."""
    use_utc(spark)
    root = _work(spark, work_dir, "sensor-sorted")
    log = read_log_stream(spark, table_path(data_dir, "sensor_messages"))
    Q.drain(
        Q.start_sensor_rollup(
            spark, log, f"{root}/sensor_averages", f"{root}/checkpoints/rollup", trigger=Q.DRAIN_TRIGGER, sort_batches=True
        )
    )
    return spark.read.parquet(f"{root}/sensor_averages").select(*SENSOR_KEY, F.col("batch_id").cast("long"), "position")


def _live(spark: SparkSession, data_dir: str, work_dir: str | None, view_name: str) -> str:
    use_utc(spark)
    root = _work(spark, work_dir, "live-averages")
    lines = read_landed_line_stream(spark, table_path(data_dir, "reading_lines"), value_col="value")
    query = Q.start_live_averages(
        spark,
        lines,
        f"{root}/checkpoints/live",
        query_name=view_name,
        versions_dir=f"{root}/versions",
        trigger=Q.DRAIN_TRIGGER,
    )
    Q.drain(query)
    return root


def live_sensor_averages(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream sensor text lines into a live view of tumbling averages, read as its latest versions."""
    root = _live(spark, data_dir, work_dir, "live_sensor_averages")
    view = Q.live_view(spark, f"{root}/versions", "live_sensor_averages")
    return view.select(*Q.LIVE_KEY, "temp_avg", "humidity_avg")


def live_view_latest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The live view of streamed tumbling averages, queried by name as its latest version per key."""
    root = _live(spark, data_dir, work_dir, "live_view")
    Q.live_view(spark, f"{root}/versions", "live_view")
    return spark.table("live_view").select(*Q.LIVE_KEY, "temp_avg", "humidity_avg")


def live_view_versions(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every version the live view was sent: each batch's changed windows with the batch id."""
    root = _live(spark, data_dir, work_dir, "live_view_versions")
    return spark.read.parquet(f"{root}/versions").select(
        "batch_id", *Q.LIVE_KEY, "temp_avg", "humidity_avg", "readings"
    )


def topic_stream_land(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, table: str = "sensor_messages"
) -> DataFrame:
    """Land a topic log as a table by reading it as a stream from the earliest position."""
    use_utc(spark)
    root = _work(spark, work_dir, "topic-land")
    log = read_log_stream(spark, table_path(data_dir, table))
    Q.drain(Q.start_topic_landing(spark, log, f"{root}/landed", f"{root}/checkpoints/land", trigger=Q.DRAIN_TRIGGER))
    return spark.read.parquet(f"{root}/landed")


FAIL_FAST_RESULT = T.StructType(
    [
        T.StructField("stopped", T.BooleanType()),
        T.StructField("committed_batches", T.LongType()),
        T.StructField("readings_written", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def sensor_decode_fail_fast(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Decode the sensor stream strictly, stopping at the first message that breaks the format.

    Returns one row: whether the query stopped, how many micro-batches it
    committed, how many readings reached the readings table and the error
    that stopped it.
    """
    use_utc(spark)
    root = _work(spark, work_dir, "sensor-fail-fast")
    path = table_path(data_dir, "sensor_messages")
    log = read_log_stream(spark, path)
    readings = decode_sensor(
        log.select("partition", "offset", payload_text("value").alias("payload")), on_error="fail"
    )
    writer = readings.writeStream.outputMode("append").format("parquet").option("path", f"{root}/readings")
    query = Q.start_query(writer, f"{root}/checkpoints/decode", "sensor_decode_fail_fast", Q.DRAIN_TRIGGER)
    error = None
    try:
        query.awaitTermination()
    except Exception as exc:
        error = str(exc).strip() or type(exc).__name__
    if error is None and query.exception() is not None:
        error = str(query.exception()).strip()
    committed = query.lastProgress["batchId"] + 1 if query.lastProgress else 0
    try:
        written = spark.read.parquet(f"{root}/readings").count()
    except Exception:
        written = 0
    return spark.createDataFrame([(error is not None, committed, written, error)], FAIL_FAST_RESULT)


def run_sensor_rollup(
    spark: SparkSession, log_dir: str, root: str, max_files_per_trigger: int | None = 1, query_name: str = "sensor_rollup"
):
    """Run or resume the sensor rollup over a folder of log files until it has caught up.

    A micro-batch takes ``max_files_per_trigger`` files, or all there are. The
    checkpoint under ``root`` makes a second call resume after the last
    committed file. Returns the query.
    """
    query = start_rollup_of_folder(spark, log_dir, root, max_files_per_trigger, query_name, Q.DRAIN_TRIGGER)
    Q.drain(query)
    return query


def start_rollup_of_folder(
    spark: SparkSession, log_dir: str, root: str, max_files_per_trigger: int | None, query_name: str, trigger: dict,
    state_partitions: int | None = None,
):
    """Start the sensor rollup of a folder of log files, with its table and checkpoint under ``root``."""
    use_utc(spark)
    log = read_log_stream(spark, log_dir, max_files_per_trigger=max_files_per_trigger)
    return Q.start_sensor_rollup(
        spark, log, f"{root}/sensor_averages", f"{root}/checkpoints/rollup", query_name, trigger=trigger,
        state_partitions=state_partitions,
    )


def run_market_rollup(
    spark: SparkSession, log_dir: str, root: str, max_files_per_trigger: int | None = 1, query_name: str = "market_rollup"
) -> None:
    """Run or resume the market rollup over a folder of order-log files until it has caught up.

    Orders far ahead of their broker time have a query of their own, so that their event times
    don't make later orders late. ``market_rollup_table`` reads both results.
    """
    use_utc(spark)
    for ahead, suffix in (("drop", ""), ("only", "_ahead")):
        query = Q.start_market_rollup(
            spark,
            read_log_stream(spark, log_dir, max_files_per_trigger=max_files_per_trigger),
            f"{root}/market_order_agg{suffix}",
            f"{root}/checkpoints/rollup{suffix}",
            query_name + suffix,
            trigger=Q.DRAIN_TRIGGER,
            ahead=ahead,
        )
        Q.drain(query)


def market_rollup_table(spark: SparkSession, root: str) -> DataFrame:
    """Both results of ``run_market_rollup`` as one table, read as last write wins."""
    on_time = Q.market_table_latest(spark, f"{root}/market_order_agg")
    return on_time.unionByName(Q.market_table_latest(spark, f"{root}/market_order_agg_ahead"))


SCHEDULE_REPORT = T.StructType(
    [
        T.StructField("query_name", T.StringType()),
        T.StructField("trigger", T.StringType()),
        T.StructField("batches_run", T.LongType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("was_active", T.BooleanType()),
    ]
)


def triggered_query_schedule(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run both rollups as named queries firing every 3 minutes, then stop them.

    The first trigger fires at start; each query is stopped once that first
    micro-batch has completed, rather than waiting 3 minutes for the next. Returns one row per query: its name, its
    trigger, the batches it ran and the rows it read.
    """
    use_utc(spark)
    root = _work(spark, work_dir, "scheduled-rollups")
    sensor_path = table_path(data_dir, "sensor_messages")
    order_path = table_path(data_dir, "order_messages")
    started = [
        Q.start_sensor_rollup(
            spark,
            read_log_stream(spark, sensor_path),
            f"{root}/sensor_averages",
            f"{root}/checkpoints/sensor",
            "sensor_rollup_every_3_minutes",
            trigger=Q.PRODUCTION_TRIGGER,
        ),
        Q.start_market_rollup(
            spark,
            read_log_stream(spark, order_path),
            f"{root}/market_order_agg",
            f"{root}/checkpoints/market",
            "market_rollup_every_3_minutes",
            trigger=Q.PRODUCTION_TRIGGER,
        ),
    ]
    rows = []
    try:
        for q in started:
            Q.wait_for_batches(q, 1)
            progress = q.recentProgress
            rows.append(
                (
                    q.name,
                    Q.PRODUCTION_TRIGGER["processingTime"],
                    len(progress),
                    int(sum(p.get("numInputRows") or 0 for p in progress)),
                    q.isActive,
                )
            )
    finally:
        for q in started:
            q.stop()
    return spark.createDataFrame(rows, SCHEDULE_REPORT)

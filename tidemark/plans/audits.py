"""Checks of stored tables and topic logs, and of how much a stream's settings lose."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.offset_runs import offset_runs
from tidemark.operators.windows import WINDOW_SLIDE, window_membership
from tidemark.plans.keyed import sensor_averages_latest
from tidemark.plans.sensor import readings_with_newest, sensor_window_stats
from tidemark.schemas import SENSOR_KEY
from tidemark.session import table_path, use_utc
from tidemark.sources.logs import read_log

TOPIC_LOGS = ("sensor_messages", "order_messages", "price_messages")
DELAYS = (0, 5, 10, 15, 30, 60, 120, 1440)  # minutes


def sensor_table_audit(spark: SparkSession, data_dir: str, tolerance: float = 0.000001) -> DataFrame:
    """Windows of the keyed sensor table that the sensor log doesn't bear out, with the values of both sides.

    ``problem`` is ``missing`` (not stored), ``unexplained`` (stored, but no
    readings behind it) or ``differs``. Means may be ``tolerance`` apart.
    """
    measures = {"temp_avg": "double", "humidity_avg": "double", "max_radiation_level": "int"}

    def side(df: DataFrame, name: str) -> DataFrame:
        values = [F.col(c).cast(kind).alias(f"{name}_{c}") for c, kind in measures.items()]
        return df.select(*SENSOR_KEY, *values, F.lit(True).alias(name))

    expected = side(sensor_window_stats(spark, data_dir), "expected")
    both = expected.join(side(sensor_averages_latest(spark, data_dir), "stored"), list(SENSOR_KEY), "full")
    near = [F.abs(F.col(f"expected_{c}") - F.col(f"stored_{c}")) <= tolerance for c in ("temp_avg", "humidity_avg")]
    same = near[0] & near[1] & (F.col("expected_max_radiation_level") == F.col("stored_max_radiation_level"))
    problem = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("expected").isNull(), "unexplained")
        .when(~F.coalesce(same, F.lit(False)), "differs")
    )
    values = [f"{name}_{c}" for c in measures for name in ("expected", "stored")]
    return both.select(*SENSOR_KEY, problem.alias("problem"), *values).where("problem is not null")


def watermark_delay_report(spark: SparkSession, data_dir: str, delays: tuple[int, ...] = DELAYS) -> DataFrame:
    """How many sensor readings the streamed rollup would lose at each watermark delay, in minutes.

    A reading is late for a window that ended at least the delay before the
    newest event sent earlier. ``late_readings`` miss one of their windows or
    more, ``lost_readings`` all of them; ``short_windows`` miss a reading.
    """
    slide = F.expr(f"INTERVAL {WINDOW_SLIDE}")
    windows = window_membership(readings_with_newest(spark, data_dir), ["sensor_uuid", "event_time", "newest"])
    behind = (F.unix_seconds("newest") - F.unix_seconds("end_time")) / 60
    # The window that closes first decides whether a reading is late at all, the one that closes last whether it is lost.
    first, last = F.col("end_time") <= F.col("event_time") + slide, F.col("start_time") > F.col("event_time") - slide
    windows = windows.select(*SENSOR_KEY, behind.alias("behind"), first.alias("first"), last.alias("last"))
    late = [F.count_if(F.col("first") & (F.col("behind") >= d)).alias(f"late_{d}") for d in delays]
    lost = [F.count_if(F.col("last") & (F.col("behind") >= d)).alias(f"lost_{d}") for d in delays]
    per_window = windows.groupBy(*SENSOR_KEY).agg(F.max("behind").alias("behind"), F.count_if("first").alias("all"), *late, *lost)
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for d in delays for c in (f"late_{d}", f"lost_{d}")]
    short = [F.count_if(F.col("behind") >= d).alias(f"short_{d}") for d in delays]
    total = per_window.agg(F.sum("all").alias("all"), *sums, *short)
    rows = [
        F.struct(
            F.lit(d).alias("delay_minutes"), F.col(f"late_{d}").alias("late_readings"),
            F.col(f"lost_{d}").alias("lost_readings"), F.col(f"short_{d}").alias("short_windows"),
            (F.col(f"late_{d}") / F.col("all")).alias("late_share"),
        )
        for d in delays
    ]
    return total.select(F.inline(F.array(*rows)))


def topic_log_audit(spark: SparkSession, data_dir: str, logs: tuple[str, ...] = TOPIC_LOGS) -> DataFrame:
    """Lost and doubled records of topic logs: a row for each unbroken run of offsets in a topic and partition.

    A partition that lost nothing has one row. Payloads aren't read.
    """
    use_utc(spark)
    read = [read_log(spark, table_path(data_dir, log)).select("topic", "partition", "offset", "timestamp") for log in logs]
    return offset_runs(reduce(DataFrame.unionByName, read))

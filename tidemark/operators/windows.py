"""Event-time window rollups.

Windows are epoch-aligned ``[start, start + size)``. A sliding window of 15
minutes every 5 puts each event in three windows; a tumbling window of 15
minutes puts it in one. The same functions serve batch and streaming plans:
Spark expands each row into its windows, aggregates partially on the map
side and shuffles once on the grouping key, so a hot key is combined before
the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_SIZE = "15 minutes"
WINDOW_SLIDE = "5 minutes"
WATERMARK_DELAY = "5 minutes"


def sensor_measures() -> list[Column]:
    """Mean temperature, mean humidity and peak radiation of sensor readings."""
    return [
        F.avg("ambient_temperature").alias("temp_avg"),
        F.avg("humidity").alias("humidity_avg"),
        F.max("radiation_level").alias("max_radiation_level"),
    ]


def market_measures() -> list[Column]:
    """Mean, largest and smallest bid price and order quantity of orders."""
    return [
        F.avg("bid_price").alias("avg_bid_price"),
        F.max("bid_price").alias("max_bid_price"),
        F.min("bid_price").alias("min_bid_price"),
        F.avg(F.col("order_quantity").cast("double")).alias("avg_order_qty"),
        F.max("order_quantity").alias("max_order_qty"),
        F.min("order_quantity").alias("min_order_qty"),
    ]


def line_measures() -> list[Column]:
    """Mean temperature and humidity of parsed text-line readings."""
    return [F.avg("temperature").alias("temp_avg"), F.avg("humidity").alias("humidity_avg")]


def window_rollup(
    df: DataFrame,
    keys: list[str],
    measures: list[Column],
    time_col: str = "event_time",
    size: str = WINDOW_SIZE,
    slide: str | None = WINDOW_SLIDE,
    extra: list[Column] | None = None,
) -> DataFrame:
    """Aggregate ``measures`` per key and time window.

    ``slide=None`` gives tumbling windows. The result has the keys,
    ``start_time``, ``end_time`` and the measures (then any ``extra``
    aggregates). Rows with a null time belong to no window.
    """
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    aggs = list(measures) + list(extra or [])
    grouped = df.groupBy(*keys, win.alias("window")).agg(*aggs)
    out_cols = [F.col(k) for k in keys] + [
        F.col("window.start").alias("start_time"),
        F.col("window.end").alias("end_time"),
    ]
    agg_names = [f for f in grouped.columns if f not in set(keys) | {"window"}]
    return grouped.select(*out_cols, *[F.col(n) for n in agg_names])


def price_bars(orders: DataFrame, tie_order: list[str], size: str = WINDOW_SIZE) -> DataFrame:
    """Open, high, low, close, volume and volume-weighted price per symbol and tumbling window.

    Orders stand in order of event time, then ``tie_order``. Orders without a
    quantity count for the prices only; the weighted price is null without volume.
    Everything is one aggregation, combined before the shuffle.
    """
    order = F.struct("event_time", *tie_order)
    quantity = F.col("order_quantity")
    bars = orders.groupBy("symbol", F.window("event_time", size).alias("window")).agg(
        F.min_by("bid_price", order).alias("open_price"),
        F.max("bid_price").alias("high_price"),
        F.min("bid_price").alias("low_price"),
        F.max_by("bid_price", order).alias("close_price"),
        F.sum(quantity).alias("volume"),
        F.sum(F.col("bid_price") * quantity).alias("value"),
    )
    return bars.select(
        "symbol",
        F.col("window.start").alias("start_time"),
        F.col("window.end").alias("end_time"),
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        F.when(F.col("volume") != 0, F.col("value") / F.col("volume")).alias("vwap"),
    )


def window_membership(
    df: DataFrame,
    keep: list[str],
    time_col: str = "event_time",
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """One row per input row and window it lies in: ``keep`` columns plus the bounds."""
    win = F.window(time_col, size, slide)
    return df.select(*keep, win.alias("window")).select(
        *keep, F.col("window.start").alias("start_time"), F.col("window.end").alias("end_time")
    )


def closed_windows(
    stats: DataFrame, last_event: Column, delay: str = WATERMARK_DELAY, end_col: str = "end_time"
) -> DataFrame:
    """Windows a watermark ``delay`` behind the newest event has closed.

    ``last_event`` is a scalar column (for instance ``df.select(max(..)).scalar()``)
    holding the largest event time seen. A window is closed when its end is at
    most that time minus the delay, which is what append mode emits once the
    whole input has arrived.
    """
    return stats.filter(F.col(end_col) <= last_event - F.expr(f"INTERVAL {delay}"))


def closed_windows_once(stats: DataFrame, last_col: str = "_last", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Closed windows of a rollup that carries each window's newest event in ``last_col``.

    The rollup is checkpointed to the shared checkpoint folder first, so the
    largest event time and the windows come from one computation instead of
    two, and the result's lineage starts at the checkpoint.
    """
    saved = stats.checkpoint(eager=True)
    last_event = saved.select(F.max(last_col)).scalar()
    return closed_windows(saved, last_event, delay).drop(last_col)

"""Market jobs in batch: decode the order topic leniently and roll orders up per window.

The order log is ``order_messages``: message-log columns whose value is an
order as JSON. Orders are read with the declared order schema; fields that
cannot be read are null. Rows without symbol, trade type or time cannot be
grouped and are left out of the rollup (``order_key_rejects`` lists them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import order_codec
from tidemark.functions.event_time import epoch_seconds_to_instant
from tidemark.functions.text import payload_text
from tidemark.operators.windows import closed_windows_once, market_measures, price_bars, window_rollup
from tidemark.session import fresh_dir, shared_root, table_path, use_utc
from tidemark.sources.logs import read_log

ORDER_LOG = "order_messages"
MARKET_KEYS = ["symbol", "trade_type"]


def order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_log(spark, table_path(data_dir, ORDER_LOG))


def order_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order message read leniently: partition, offset and the five order fields."""
    return order_codec.decode_order_messages(order_log(spark, data_dir))


def order_key_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order messages the rollup leaves out, with the first missing grouping field."""
    return order_codec.order_key_rejects(order_decode(spark, data_dir))


def event_time_from_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time instants of every decoded order that has a timestamp."""
    orders = order_decode(spark, data_dir).filter(F.col("timestamp").isNotNull())
    return orders.select("partition", "offset", epoch_seconds_to_instant("timestamp").alias("event_time"))


def used_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded orders with symbol, trade type and time, with their event_time."""
    return order_codec.usable_orders(order_decode(spark, data_dir))


def market_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and quantity statistics per symbol and trade type per sliding 15-minute window."""
    return window_rollup(used_orders(spark, data_dir), MARKET_KEYS, market_measures())


def market_window_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market windows a 5-minute watermark has closed once the whole order log is seen."""
    stats = window_rollup(
        used_orders(spark, data_dir), MARKET_KEYS, market_measures(), extra=[F.max("event_time").alias("_last")]
    )
    shared_root(spark)
    return closed_windows_once(stats)


def market_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low and close bid, volume and volume-weighted price per symbol and quarter hour.

    Copies of a message count once; an order sent again at another offset counts again.
    """
    place = ["topic", "partition", "offset", "broker_time"]
    log = order_log(spark, data_dir).withColumnRenamed("timestamp", "broker_time")
    orders = order_codec.decode_orders(log.select(*place, payload_text("value").alias("payload")), keep=place)
    orders = orders.withColumn("event_time", epoch_seconds_to_instant("timestamp"))
    used = orders.where("symbol is not null and event_time is not null and bid_price is not null")
    return price_bars(used.dropDuplicates(place[:3]), ["broker_time", "partition", "offset"])


def market_decode_quarantine(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Orders that the lenient decode reads only in part or not at all, raw, with the fields lost.

    They are written to a quarantine table, which is returned.
    """
    log = order_log(spark, data_dir)
    lost = order_codec.partly_read(log.select("partition", "offset", "value", payload_text("value").alias("payload")))
    path = f"{work_dir or fresh_dir(spark, 'market-quarantine')}/quarantine"
    lost.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def market_late_orders(spark: SparkSession, data_dir: str, tolerance: int = 300) -> DataFrame:
    """Orders whose event time is more than ``tolerance`` seconds before or after their broker time, with the gap."""
    log = order_log(spark, data_dir).withColumnRenamed("timestamp", "broker_time")
    keep = ["partition", "offset", "broker_time"]
    orders = order_codec.decode_orders(log.select(*keep, payload_text("value").alias("payload")), keep=keep)
    # The broker time is split, as a double holds neither large times nor their microseconds together.
    whole = F.col("timestamp").cast("decimal(20,0)") - F.unix_seconds("broker_time")
    gap = whole - F.pmod(F.unix_micros("broker_time"), F.lit(1_000_000)).cast("decimal(20,0)") / 1_000_000
    far = orders.select("partition", "offset", "symbol", "timestamp", "broker_time", gap.alias("gap"))
    return far.where(F.abs("gap") > tolerance).select(*far.columns[:-1], F.col("gap").cast("double").alias("gap_seconds"))

"""Jobs on the keyed result tables: read last write wins, merge, retry, lay out, backfill.

``sensor_averages`` and ``market_order_agg`` hold earlier rollup output as
appended by batch (``batch_id``). These jobs start a
keyed table folder (``work_dir``, by default a new folder under the shared
checkpoint folder) from those rows, write new batches to it and read it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.keyed import VERSION_COL, conform_sensor_result, latest_versions
from tidemark.operators.positions import ordered_positions
from tidemark.plans import market, sensor
from tidemark.schemas import MARKET_KEY, MARKET_RESULT, SENSOR_KEY, SENSOR_RESULT
from tidemark.session import fresh_dir, read_table, shared_root, use_utc
from tidemark.sinks import keyed_table

SENSOR_TABLE = "sensor_averages"
MARKET_TABLE = "market_order_agg"


def _base(spark: SparkSession, data_dir: str, table: str, schema) -> DataFrame:
    use_utc(spark)
    cols = [f.name for f in schema.fields] + [VERSION_COL]
    return read_table(spark, data_dir, table).select(*cols)


def _values(schema, key):
    return [f.name for f in schema.fields if f.name not in key]


def sensor_averages_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed sensor table read as last write wins, with the winning batch id."""
    base = _base(spark, data_dir, SENSOR_TABLE, SENSOR_RESULT)
    return latest_versions(base, SENSOR_KEY, _values(SENSOR_RESULT, SENSOR_KEY))


def market_order_agg_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed market table read as last write wins, with the winning batch id."""
    base = _base(spark, data_dir, MARKET_TABLE, MARKET_RESULT)
    return latest_versions(base, MARKET_KEY, _values(MARKET_RESULT, MARKET_KEY))


def _layout(latest: DataFrame, cluster: list[str], key: list[str], out_dir: str) -> DataFrame:
    order = [F.col("start_time").desc(), F.col("end_time").asc()]
    ranked = ordered_positions(latest, cluster, order)
    keyed_table.write_clustered(ranked, out_dir, cluster, order)
    return latest.sparkSession.read.parquet(out_dir).select(*key, "position")


def sensor_averages_layout(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The latest sensor table stored clustered by sensor, newest window first.

    Returns each key with ``position``, its 1-based rank within the sensor by
    start time descending, then end time ascending.
    """
    out = work_dir or fresh_dir(spark, "sensor-averages-layout")
    return _layout(sensor_averages_latest(spark, data_dir), ["sensor_uuid"], SENSOR_KEY, out)


def market_order_agg_layout(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The latest market table stored clustered by symbol and trade type, newest window first."""
    out = work_dir or fresh_dir(spark, "market-order-agg-layout")
    return _layout(market_order_agg_latest(spark, data_dir), ["symbol", "trade_type"], MARKET_KEY, out)


def _merge(spark, base, fresh, schema, key, table_dir, retries: int = 1) -> DataFrame:
    keyed_table.start_from(base, table_dir, schema, key)
    batch_id = keyed_table.next_batch_id(None, spark=spark, table_dir=table_dir)
    if retries > 1:  # the retries write the very rows of the first attempt
        shared_root(spark)
        fresh = fresh.checkpoint()
    for _ in range(retries):
        keyed_table.upsert(spark, fresh, table_dir, schema, key, batch_id=batch_id)
    return keyed_table.read_latest(spark, table_dir, schema, key)


def sensor_averages_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merge a fresh sensor rollup of the whole log into the keyed sensor table."""
    base = _base(spark, data_dir, SENSOR_TABLE, SENSOR_RESULT)
    fresh = sensor.sensor_result_conform(spark, data_dir)
    table_dir = work_dir or fresh_dir(spark, "sensor-averages")
    return _merge(spark, base, fresh, SENSOR_RESULT, SENSOR_KEY, table_dir)


def sensor_batch_retry(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write one micro-batch of sensor results twice under the same batch id; the retry changes nothing."""
    base = _base(spark, data_dir, SENSOR_TABLE, SENSOR_RESULT)
    fresh = sensor.sensor_result_conform(spark, data_dir)
    table_dir = work_dir or fresh_dir(spark, "sensor-averages")
    return _merge(spark, base, fresh, SENSOR_RESULT, SENSOR_KEY, table_dir, retries=2)


def market_order_agg_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merge a fresh market rollup of the whole log into the keyed market table."""
    base = _base(spark, data_dir, MARKET_TABLE, MARKET_RESULT)
    fresh = market.market_window_stats(spark, data_dir)
    table_dir = work_dir or fresh_dir(spark, "market-order-agg")
    return _merge(spark, base, fresh, MARKET_RESULT, MARKET_KEY, table_dir)


def market_batch_retry(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write one micro-batch of market results twice under the same batch id; the retry changes nothing."""
    base = _base(spark, data_dir, MARKET_TABLE, MARKET_RESULT)
    fresh = market.market_window_stats(spark, data_dir)
    table_dir = work_dir or fresh_dir(spark, "market-order-agg")
    return _merge(spark, base, fresh, MARKET_RESULT, MARKET_KEY, table_dir, retries=2)


def sensor_rollup_backfill(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Recompute every sensor window over the whole log and write it into the keyed sensor table.

    Returns the batch as written: one row per sensor and window, typed for the table.
    """
    base = _base(spark, data_dir, SENSOR_TABLE, SENSOR_RESULT)
    fresh = conform_sensor_result(sensor.sensor_window_stats(spark, data_dir))
    table_dir = work_dir or fresh_dir(spark, "sensor-averages")
    keyed_table.start_from(base, table_dir, SENSOR_RESULT, SENSOR_KEY)
    batch_id = keyed_table.upsert(spark, fresh, table_dir, SENSOR_RESULT, SENSOR_KEY)
    return keyed_table.read_batch(spark, table_dir, SENSOR_RESULT, batch_id)


def market_rollup_backfill(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Recompute every market window over the whole order log and write it into the keyed market table."""
    base = _base(spark, data_dir, MARKET_TABLE, MARKET_RESULT)
    fresh = market.market_window_stats(spark, data_dir)
    table_dir = work_dir or fresh_dir(spark, "market-order-agg")
    keyed_table.start_from(base, table_dir, MARKET_RESULT, MARKET_KEY)
    batch_id = keyed_table.upsert(spark, fresh, table_dir, MARKET_RESULT, MARKET_KEY)
    return keyed_table.read_batch(spark, table_dir, MARKET_RESULT, batch_id)

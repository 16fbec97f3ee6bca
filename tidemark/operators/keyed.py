"""Keyed result tables: last write wins, merges and sink types.

A keyed table is stored as versions: each micro-batch appends its rows with
its ``batch_id``, and a later batch may rewrite a key. Reading the table means
keeping, per key, the row of the largest batch id. That is one aggregation
with ``max_by``, combined on the map side, so a key with many versions or
copies never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION_COL = "batch_id"


def latest_versions(
    versions: DataFrame, key: list[str], values: list[str], version_col: str = VERSION_COL, keep_version: bool = True
) -> DataFrame:
    """Per key, the values of its row with the largest version.

    Rows equal in key and version are copies, so there is no tie and each
    column can be taken by ``max_by`` on its own: with fixed-width values the
    aggregation then hashes instead of sorting. A null value in the newest row
    stays null; older versions never fill it.
    """
    version = F.col(version_col)
    aggs = [F.max_by(F.col(v), version).alias(v) for v in values]
    if keep_version:
        aggs.append(F.max(version).alias(version_col))
    return versions.groupBy(*key).agg(*aggs).select(*key, *values, *([version_col] if keep_version else []))


def merge_latest(existing: DataFrame, fresh: DataFrame, key: list[str], values: list[str],
                 version_col: str = VERSION_COL) -> DataFrame:
    """Merge fresh rows into a versioned table: fresh rows replace older rows of their key.

    ``existing`` holds versions with ``version_col``; ``fresh`` holds one row
    per key. Keys only in ``existing`` keep their newest version. Nothing is
    deleted, and merging the same fresh rows again gives the same table.
    The merge is a single aggregation over the union, not a join, so it needs
    one shuffle and no key ever meets all of its partners in one task.
    """
    # Fresh rows rank above every stored version.
    fresh_rank = F.lit(2**62).cast("long")
    old = existing.select(*key, *values, F.col(version_col).cast("long").alias("_rank"))
    new = fresh.select(*key, *values, fresh_rank.alias("_rank"))
    picked = old.unionByName(new).groupBy(*key).agg(*[F.max_by(F.col(v), F.col("_rank")).alias(v) for v in values])
    return picked.select(*key, *values)


def conform_sensor_result(stats: DataFrame) -> DataFrame:
    """Cast sensor window statistics to the keyed sensor table's column types.

    Averages become decimal(38,18) (the double rounded to 18 places) and the
    peak radiation an int truncated toward zero. No row is added or dropped.
    """
    return stats.select(
        "sensor_uuid",
        "start_time",
        "end_time",
        F.col("temp_avg").try_cast("decimal(38,18)").alias("temp_avg"),
        F.col("humidity_avg").try_cast("decimal(38,18)").alias("humidity_avg"),
        F.col("max_radiation_level").try_cast("int").alias("max_radiation_level"),
    )

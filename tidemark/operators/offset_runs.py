"""Unbroken runs of offsets in topic logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_root

BLOCK = 1 << 20  # offsets that one task looks at together


def offset_runs(log: DataFrame, block: int = BLOCK) -> DataFrame:
    """The unbroken runs of offsets of each topic and partition, with what is missing before each and what is doubled.

    ``log`` has ``topic``, ``partition``, ``offset`` and ``timestamp``. Runs are
    found within blocks of ``block`` offsets, so a busy partition spreads over
    many tasks. A run can only go on in the next block from the last piece of
    one to the first of another. These pieces, two for a block at most, are
    all that is put in order per partition.
    """
    shared_root(log.sparkSession)
    place = ["topic", "partition"]
    records = log.groupBy(*place, "offset").agg(
        (F.count("*") - 1).alias("copies"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")
    )
    records = records.withColumn("block", F.floor(F.col("offset") / block))
    inside = Window.partitionBy(*place, "block")
    totals = [F.sum("copies").alias("copies"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")]
    # Offset and row number rise together as long as nothing is missing.
    step = F.col("offset") - F.row_number().over(inside.orderBy("offset"))
    pieces = records.withColumn("step", step).groupBy(*place, "block", "step")
    pieces = pieces.agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), *totals)
    pieces = pieces.withColumn("before", F.lag("last_offset").over(inside.orderBy("first_offset")))
    pieces = pieces.withColumn("ends_block", F.col("last_offset") == F.max("last_offset").over(inside)).checkpoint()

    at_edge = F.col("before").isNull() | F.col("ends_block")
    along = Window.partitionBy(*place).orderBy("first_offset")
    edges = pieces.where(at_edge).withColumn("before", F.coalesce("before", F.lag("last_offset").over(along)))
    goes_on = F.coalesce(F.col("before") + 1 == F.col("first_offset"), F.lit(False))
    edges = edges.withColumn("run", F.count_if(~goes_on).over(along))
    joined = edges.groupBy(*place, "run").agg(
        F.min_by("before", "first_offset").alias("before"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        *totals,
    )
    runs = joined.drop("run").unionByName(pieces.where(~at_edge).select(*[c for c in joined.columns if c != "run"]))
    missing = F.coalesce(F.col("first_offset") - F.col("before") - 1, F.lit(0)).alias("missing_before")
    return runs.select(*place, "first_offset", "last_offset", missing, "copies", "first_time", "last_time")

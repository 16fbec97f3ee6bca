"""Consecutive positions within groups, without gathering a group in one task.

``row_number() over (partition by g order by o)`` sends every row of a group
to one task; a group holding a third of all rows then holds a third of the
job. Here the rows are range-partitioned on the full sort key instead, so a
large group spreads over many tasks in order:

1. Range-partition on ``(group, order)``; each task holds a contiguous slice
   of the global order. The partitioned rows are checkpointed to the shared
   checkpoint folder, so the numbering and the counts below read the very
   same partitions (a recomputation could sample other range bounds).
2. Number rows within ``(task, group)``; those pieces are at most one
   partition in size.
3. A group that spans several tasks needs, per later task, the count of its
   rows in earlier tasks. Only groups cut by a partition boundary need that,
   so the correction table has fewer rows than there are partitions and is
   safe to broadcast.

Positions run 1, 2, 3 (or from ``base``) within each group, without gaps or
ties, in the stated order. Rows equal in the whole sort key get distinct
positions in an arbitrary order among themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_root


def ordered_positions(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    position_col: str = "position",
    base: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``position_col``, the place of each row within its group in ``order``."""
    spark = df.sparkSession
    shared_root(spark)
    groups = [F.col(c) for c in group_cols]
    # Without a count, adaptive execution sizes the ranges; it only merges
    # neighbouring ones, so each partition still holds a contiguous slice.
    if num_partitions:
        split = df.repartitionByRange(num_partitions, *groups, *order)
    else:
        split = df.repartitionByRange(*groups, *order)
    # Materialized once: the rows and their counts must see the same partitions.
    ranged = split.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    piece = Window.partitionBy("_pid", *group_cols).orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(piece))

    counts = ranged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counts.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .filter(F.col("_off") > 0)
        .select(F.col("_pid").alias("_opid"), *[F.col(c).alias(f"_o_{c}") for c in group_cols], "_off")
    )
    # At most one group per partition boundary, so fewer rows than partitions.
    cond = F.col("_pid") == F.col("_opid")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    joined = local.join(F.broadcast(offsets), cond, "left")
    position = F.col("_local") + F.coalesce(F.col("_off"), F.lit(0)) + F.lit(base - 1)
    return joined.select(*df.columns, position.cast("long").alias(position_col))

"""Values carried along an order, without gathering the rows in one task.

``lag(..) over (partition by g order by o)`` sends a whole group to one task,
and a running maximum over all rows sends everything to one. Here rows are
range-partitioned on their order, so each task holds a contiguous slice of it
and works on its slice alone. What a slice needs from those before it is one
row for each partition, small enough to broadcast.

The partitioned rows are checkpointed to the shared folder, since a second
computation could draw the ranges' bounds elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_root


def _slices(df: DataFrame, *order: str) -> DataFrame:
    """``df`` in contiguous slices of ``order``, numbered by ``_slice``; rows equal in it share a slice."""
    shared_root(df.sparkSession)
    return df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()).checkpoint()


def previous_values(df: DataFrame, group: str, order: str, values: dict[str, str]) -> DataFrame:
    """Add columns of the row before, in ``order`` within its ``group``; ``values`` maps new names to columns.

    ``group`` and ``order`` together identify a row and are not null. The first
    row of a group has nulls. A group may span any number of tasks.
    """
    sliced = _slices(df, group, order)
    inside = Window.partitionBy("_slice").orderBy(group, order)
    before = F.struct(group, *values.values())
    # The last row of every slice, then of the nearest slice before: a row for each partition.
    last = sliced.groupBy("_slice").agg(F.max_by(before, F.struct(group, order)).alias("_last"))
    earlier = last.select("_slice", F.lag("_last").over(Window.orderBy("_slice")).alias("_edge"))
    near = F.coalesce(F.lag(before).over(inside), F.col("_edge"))
    found = sliced.join(F.broadcast(earlier), "_slice").withColumn("_before", near)
    same = F.col(f"_before.{group}") == F.col(group)
    return found.select(*df.columns, *[F.when(same, F.col(f"_before.{c}")).alias(name) for name, c in values.items()])


def highest_before(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``, the largest ``value`` among all rows whose time ``order`` is strictly earlier; null without any."""
    sliced = _slices(df, order)
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    tops = sliced.groupBy("_slice").agg(F.max(value).alias("_top"))
    tops = tops.select("_slice", F.max("_top").over(earlier).alias("_edge"))
    inside = Window.partitionBy("_slice").orderBy(F.unix_micros(order)).rangeBetween(Window.unboundedPreceding, -1)
    found = sliced.withColumn("_inside", F.max(value).over(inside)).join(F.broadcast(tops), "_slice")
    return found.select(*df.columns, F.greatest("_inside", "_edge").alias(name))

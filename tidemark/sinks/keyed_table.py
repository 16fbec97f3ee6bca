"""Keyed result tables stored as Parquet, written batch by batch.

A keyed table is a folder partitioned by ``batch_id``. Writing a batch
replaces the folder of that batch id and nothing else (dynamic partition
overwrite), so a retried micro-batch leaves the table as it was. Reading
the table keeps, per key, the row of the largest batch id (last write wins).

A table may also start from an earlier snapshot of versions (``base``), for
instance rows appended by another writer: the snapshot is read as it is and
the batches written here are laid over it. Batch ids restart with a new
stream checkpoint, so one table folder belongs to one checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.keyed import VERSION_COL, latest_versions


def write_batch(
    df: DataFrame,
    table_dir: str,
    batch_id: int,
    version_col: str = VERSION_COL,
    sort_by: list[str] | None = None,
) -> None:
    """Write ``df`` as batch ``batch_id`` of the keyed table, replacing that batch only.

    Only the ``batch_id=N`` folder of this table is replaced (dynamic partition
    overwrite); every other batch stays as it is. ``sort_by`` sorts the rows of
    each written file by those columns (ties in any order); it sorts within the
    batch's partitions rather than globally, so it adds no shuffle.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    (
        df.withColumn(version_col, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(version_col)
        .parquet(table_dir)
    )


def read_versions(
    spark: SparkSession, table_dir: str, schema: T.StructType, version_col: str = VERSION_COL
) -> DataFrame:
    """Every stored version: the table's columns plus ``batch_id``."""
    full = T.StructType(list(schema.fields) + [T.StructField(version_col, T.LongType())])
    return spark.read.schema(full).parquet(table_dir)


def all_versions(
    spark: SparkSession,
    table_dir: str | None,
    schema: T.StructType,
    base: DataFrame | None = None,
    version_col: str = VERSION_COL,
) -> DataFrame:
    """Versions of the base snapshot (if any) and of the batches written to ``table_dir``."""
    cols = [f.name for f in schema.fields] + [version_col]
    parts = []
    if base is not None:
        parts.append(base.select(*cols))
    if table_dir is not None:
        parts.append(read_versions(spark, table_dir, schema, version_col).select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_latest(
    spark: SparkSession,
    table_dir: str | None,
    schema: T.StructType,
    key: list[str],
    base: DataFrame | None = None,
    keep_version: bool = False,
) -> DataFrame:
    """The table read as last write wins: one row per key, from its largest batch id."""
    values = [f.name for f in schema.fields if f.name not in key]
    versions = all_versions(spark, table_dir, schema, base)
    return latest_versions(versions, key, values, keep_version=keep_version)


def written_batch_ids(spark: SparkSession, table_dir: str, version_col: str = VERSION_COL) -> DataFrame | None:
    """The batch ids already written to ``table_dir``, or None when nothing is there yet."""
    try:
        return spark.read.parquet(table_dir).select(F.col(version_col).cast("long").alias(version_col))
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def next_batch_id(
    base: DataFrame | None,
    version_col: str = VERSION_COL,
    spark: SparkSession | None = None,
    table_dir: str | None = None,
) -> int:
    """One more than the largest batch id of the base snapshot and of the batches in ``table_dir``.

    0 when there is neither. Only the largest id is brought to the driver.
    """
    ids = []
    if base is not None:
        ids.append(base.select(F.col(version_col).cast("long").alias(version_col)))
    if spark is not None and table_dir is not None:
        written = written_batch_ids(spark, table_dir, version_col)
        if written is not None:
            ids.append(written)
    if not ids:
        return 0
    union = ids[0]
    for more in ids[1:]:
        union = union.unionByName(more)
    row = union.agg(F.max(version_col).alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"]) + 1


def upsert(
    spark: SparkSession,
    fresh: DataFrame,
    table_dir: str,
    schema: T.StructType,
    key: list[str],
    base: DataFrame | None = None,
    batch_id: int | None = None,
) -> int:
    """Write fresh rows as a new batch that replaces older rows of the same keys.

    The new batch id follows the largest one of the base snapshot and of the
    table. Returns the batch id used; writing the same rows again under that
    batch id changes nothing.
    """
    if batch_id is None:
        batch_id = next_batch_id(base, spark=spark, table_dir=table_dir)
    write_batch(fresh.select(*[f.name for f in schema.fields]), table_dir, batch_id)
    return int(batch_id)


def start_from(base: DataFrame, table_dir: str, schema: T.StructType, key: list[str]) -> None:
    """Put the newest rows of a snapshot into a new table folder; a table that is already there stays as it is."""
    _write_newest(base.sparkSession, base, table_dir, schema, key, "ignore")


def _write_newest(
    spark: SparkSession, versions: DataFrame, table_dir: str, schema: T.StructType, key: list[str], mode: str
) -> None:
    """Write one row per key, all as the last batch of ``versions``, so that one folder holds them."""
    last = max(0, next_batch_id(versions) - 1)
    newest = read_latest(spark, None, schema, key, base=versions)
    newest = newest.withColumn(VERSION_COL, F.lit(last).cast("long"))
    newest.write.mode(mode).partitionBy(VERSION_COL).parquet(table_dir)


def read_batch(spark: SparkSession, table_dir: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows of one written batch (the partition filter prunes every other batch)."""
    versions = read_versions(spark, table_dir, schema)
    return versions.filter(F.col(VERSION_COL) == F.lit(int(batch_id))).select(*[f.name for f in schema.fields])


def write_clustered(df: DataFrame, path: str, cluster_cols: list[str], order: list[Column],
                    num_partitions: int | None = None) -> None:
    """Store rows of one cluster key together, in ``order`` within the key.

    Range partitioning on the full sort key keeps each key's rows contiguous
    across files while splitting a very large key over several files.
    """
    sort_key = [F.col(c) for c in cluster_cols] + list(order)
    split = df.repartitionByRange(num_partitions, *sort_key) if num_partitions else df.repartitionByRange(*sort_key)
    split.sortWithinPartitions(*sort_key).write.mode("errorifexists").parquet(path)


def compact(
    spark: SparkSession,
    table_dir: str | None,
    out_dir: str,
    schema: T.StructType,
    key: list[str],
    base: DataFrame | None = None,
) -> None:
    """Write the table's newest version of each key to a new table folder.

    Reads are last write wins over every stored batch, so their cost grows
    with the history. The compacted table keeps one row per key, all in one
    folder under the last batch id, so batches written later still win. The
    source folder is left as it is.
    """
    _write_newest(spark, all_versions(spark, table_dir, schema, base), out_dir, schema, key, "errorifexists")

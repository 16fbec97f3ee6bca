"""Session settings and working folders shared by all jobs.

Event times are instants. Every job pins the session time zone to UTC so that
window bounds, parsed text times and collected values mean the same thing on
every machine.

Jobs that write (keyed tables, topic folders, stream checkpoints) take their
target folders as arguments. When a caller gives none, the job makes a fresh
folder under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
Only a local session without that setting falls back to a new temporary
folder, so a cluster job never writes to a machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC and accept JSON objects that repeat a key (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A repeated key makes no difference to a decode that doesn't read it.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. A local session without the setting
    gets a new temporary folder, registered as the session's checkpoint
    folder so that ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF, None)
    if root:
        root = root.rstrip("/")
    elif _is_local(spark):
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
    else:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; a cluster job needs a shared folder "
            "for its tables and checkpoints"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, table: str) -> str:
    """Path of one Parquet table in a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str):
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, table))

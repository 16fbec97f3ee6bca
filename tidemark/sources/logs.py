"""Message-log sources: a topic read in batch or as a stream.

A message log has the seven columns of a topic read from a partitioned log:
``key, value, topic, partition, offset, timestamp, timestampType``. Two
storage forms are supported with the same columns:

* Parquet (a file or a folder of files), the tested path. Streams read it with
  the declared schema, never inferred, and track progress in a checkpoint.
* Kafka, through Spark's Kafka source. Only the options are built here; the
  connector jar must be on the classpath to use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import FEED_LANDING, MESSAGE_LOG


def deal(df: DataFrame, partitions: int) -> DataFrame:
    """Deal the rows of a file scan evenly over ``partitions``, copies included.

    A seeded random key balances the partitions whatever the keys or copies
    hold, and needs none of the local sort a round-robin repartition makes to
    stay deterministic: the seed is combined with the split index and the
    rows of a file split always come in the same order, so a retried task
    sends every row where the first attempt did.
    """
    return df.repartition(partitions, F.rand(_DEAL_SEED))


_DEAL_SEED = 17

# Session setting: how many partitions a log is dealt over before its messages are decoded. Unset, logs keep
# their own splits, which is best as long as these outnumber the cores.
LOG_PARTITIONS_CONF = "spark.tidemark.log.partitions"


def _spread(spark: SparkSession, log: DataFrame, spread_to: int | None) -> DataFrame:
    partitions = spread_to or int(spark.conf.get(LOG_PARTITIONS_CONF, None) or 0)
    return deal(log, partitions) if partitions else log


# File streams skip new files that are older than this against the newest one: a century, so none.
ANY_AGE = "36500d"


def read_log(spark: SparkSession, path: str, spread_to: int | None = None) -> DataFrame:
    """Read a message log stored as Parquet, with its declared schema.

    ``spread_to`` deals the rows over that many partitions, for a log stored in
    fewer splits than there are cores. Without it the session's
    ``spark.tidemark.log.partitions`` counts, if set.
    """
    return _spread(spark, spark.read.schema(MESSAGE_LOG).parquet(path), spread_to)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a folder stands at ``path``, in whatever file system it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file, or a folder to which files are added, as a stream from the earliest file.

    Files count as new whatever their age. Progress is kept by the query's
    checkpoint, so a restart resumes after the last committed file.
    """
    path = path.rstrip("/")
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if path.endswith(".parquet") and not _is_folder(spark, path):
        # A file stream watches a folder, here for the one file.
        path, name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed messages as a stream."""
    return read_parquet_stream(spark, path, FEED_LANDING, max_files_per_trigger)


def read_log_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    spread_to: int | None = None,
) -> DataFrame:
    """Read a Parquet message log as a stream from the earliest file, schema declared.

    ``path`` is a folder of log files (each new file is new input) or one
    file. ``spread_to`` deals each micro-batch over that many partitions
    before the decode, for logs stored in fewer splits than there are cores;
    without it the session's ``spark.tidemark.log.partitions`` counts, if set.
    """
    return _spread(spark, read_parquet_stream(spark, path, MESSAGE_LOG, max_files_per_trigger), spread_to)


def kafka_options(
    bootstrap_servers: str,
    topic: str | None = None,
    assign: dict[str, list[int]] | None = None,
    starting_offsets: str = "earliest",
    poll_timeout_ms: int = 256,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for one topic (``subscribe``) or chosen partitions (``assign``)."""
    import json

    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "startingOffsets": starting_offsets,
        "kafkaConsumer.pollTimeoutMs": str(poll_timeout_ms),
    }
    if assign:
        opts["assign"] = json.dumps(assign)
    elif topic:
        opts["subscribe"] = topic
    else:
        raise ValueError("give a topic to subscribe to or partitions to assign")
    opts.update(extra or {})
    return opts


def read_kafka(spark: SparkSession, options: dict[str, str], stream: bool = True) -> DataFrame:
    """A Kafka topic as a DataFrame of the message-log columns (needs the Kafka connector)."""
    reader = spark.readStream if stream else spark.read
    return reader.format("kafka").options(**options).load()

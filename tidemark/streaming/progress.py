"""A lasting report of every micro-batch of the streaming queries.

A query object remembers only its last reports. ``BatchReports`` listens to the
session's queries and appends each report to a table when its micro-batch ends,
so the history is complete however long a query runs and whoever restarts it.
A report is one small row of metadata, put together on the driver.
"""

from __future__ import annotations

import json
import threading
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

BATCH_REPORT = T.StructType(
    [
        T.StructField("query_id", T.StringType()),
        T.StructField("query_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("input_rows", T.LongType()),
        T.StructField("max_event_time", T.TimestampType()),
        T.StructField("watermark", T.TimestampType()),
        T.StructField("rows_dropped_by_watermark", T.LongType()),
        T.StructField("state_rows", T.LongType()),
        T.StructField("trigger_ms", T.LongType()),
        # What the query observes of its rows, as JSON by name of the observation.
        T.StructField("observed", T.StringType()),
    ]
)


def _instant(text: str | None) -> datetime | None:
    """The instant of a report; Spark gives the epoch where there is none yet."""
    at = datetime.fromisoformat(text.replace("Z", "+00:00")) if text else None
    return at if at and at.timestamp() != 0 else None


def report_row(progress: dict) -> tuple:
    """One row of ``BATCH_REPORT`` from a progress report of Spark."""
    event = progress.get("eventTime") or {}
    operators = progress.get("stateOperators") or []
    return (
        progress["id"],
        progress.get("name"),
        int(progress["batchId"]),
        _instant(progress["timestamp"]),
        int(progress.get("numInputRows") or 0),
        _instant(event.get("max")),
        _instant(event.get("watermark")),
        int(sum(o.get("numRowsDroppedByWatermark", 0) or 0 for o in operators)),
        int(sum(o.get("numRowsTotal", 0) or 0 for o in operators)),
        int((progress.get("durationMs") or {}).get("triggerExecution", 0)),
        json.dumps(progress.get("observedMetrics") or {}),
    )


class BatchReports(StreamingQueryListener):
    """Appends a report of each micro-batch of the session's queries to the table at ``path``.

    Use it as a context: queries started inside are reported, and leaving it
    waits until the reports of those that have stopped are written. A report that can't be
    written is tried again with the next one; leaving the context raises what then still fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._waiting: list[tuple] = []
        self._running: set[str] = set()
        self._changed = threading.Condition()

    def __enter__(self) -> BatchReports:
        self._spark.streams.addListener(self)
        return self

    def __exit__(self, *error) -> None:
        active = {str(q.runId) for q in self._spark.streams.active}
        with self._changed:
            self._changed.wait_for(lambda: self._running <= active, timeout=60)
        self._spark.streams.removeListener(self)
        self._write()

    def _write(self) -> None:
        with self._changed:
            rows, self._waiting = self._waiting, []
            if not rows:
                return
            try:
                self._spark.createDataFrame(rows, BATCH_REPORT).coalesce(1).write.mode("append").parquet(self._path)
            except Exception:
                self._waiting = rows + self._waiting
                raise

    def onQueryStarted(self, event) -> None:
        with self._changed:
            self._running.add(str(event.runId))

    def onQueryProgress(self, event) -> None:
        with self._changed:
            self._waiting.append(report_row(json.loads(event.progress.json)))
        self._write()

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._running.discard(str(event.runId))
            self._changed.notify_all()


def read_batch_reports(spark: SparkSession, path: str, query: StreamingQuery | None = None) -> DataFrame:
    """The stored reports, of one query or all; of a micro-batch that ran again, the last one."""
    reports = spark.read.schema(BATCH_REPORT).parquet(path)
    if query is not None:
        reports = reports.where(F.col("query_id") == str(query.id))
    last = F.max_by(F.struct(*reports.columns), "reported_at").alias("last")
    return reports.groupBy("query_id", "batch_id").agg(last).select("last.*")


#: What the sensor rollup observes of each micro-batch; times are microseconds since the epoch.
SENSOR_LOAD = "sensor_load"
_SENSOR_LOAD_FIELDS = "messages long, rejected long, first_sent long, newest_event long"


def observe_sensor_load(flagged: DataFrame) -> DataFrame:
    """Report messages, rejects, the first broker time and the newest event of every micro-batch of flagged readings."""
    return flagged.observe(
        SENSOR_LOAD,
        F.count(F.lit(1)).alias("messages"),
        F.count("reason").alias("rejected"),
        F.min(F.unix_micros("broker_time")).alias("first_sent"),
        F.max(F.unix_micros("event_time")).alias("newest_event"),
    )


def sensor_load(reports: DataFrame) -> DataFrame:
    """Per micro-batch with input: batch_id, first_sent, messages, rejected, newest_event and the watermark in force."""
    load = F.from_json(F.get_json_object("observed", f"$.{SENSOR_LOAD}"), _SENSOR_LOAD_FIELDS).alias("load")
    found = reports.where("input_rows > 0").select("batch_id", "watermark", load)
    return found.select(
        "batch_id",
        F.timestamp_micros("load.first_sent").alias("first_sent"),
        "load.messages",
        "load.rejected",
        F.timestamp_micros("load.newest_event").alias("newest_event"),
        "watermark",
    )

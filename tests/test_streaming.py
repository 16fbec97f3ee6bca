"""Scripted micro-batches through the streaming jobs.

Every message below is made up for the tests; each batch is one log file.
"""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.plans.streams import market_rollup_table, run_market_rollup, run_sensor_rollup
from tidemark.schemas import MESSAGE_LOG
from tidemark.sources.text import read_text_stream
from tidemark.streaming import queries as Q

BASE = 1704067200


def _message(offset: int, seconds: int, value: float) -> dict:
    payload = {
        "sensor_uuid": "probe-00000001",
        "photosensor": "700.0",
        "radiation_level": "200",
        "humidity": "80.0",
        "ambient_temperature": str(value),
        "timestamp": BASE + seconds,
    }
    return {
        "key": None,
        "value": json.dumps(payload).encode(),
        "topic": "iot-sensor",
        "partition": 0,
        "offset": offset,
        "timestamp": datetime.fromtimestamp(BASE + seconds + 2, tz=timezone.utc),
        "timestampType": 0,
    }


def _write_batches(folder: str, batches: list[list[tuple[int, float]]], first_batch: int = 0, first_offset: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema(
        [
            ("key", pa.binary()),
            ("value", pa.binary()),
            ("topic", pa.string()),
            ("partition", pa.int32()),
            ("offset", pa.int64()),
            ("timestamp", pa.timestamp("us", tz="UTC")),
            ("timestampType", pa.int32()),
        ]
    )
    offset = first_offset
    for i, rows in enumerate(batches, start=first_batch):
        msgs = []
        for seconds, value in rows:
            msgs.append(_message(offset, seconds, value))
            offset += 1
        path = os.path.join(folder, f"batch-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(msgs, schema=schema), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


LATE_SCRIPT = [
    [(60, 10), (300, 20)],
    [(1260, 30)],
    [(1270, 40)],
    [(120, 99), (660, 50)],
    [(7200, 0)],
]


def _averages(spark, batches):
    root = tempfile.mkdtemp(prefix="late-script-")
    _write_batches(f"{root}/log", batches)
    run_sensor_rollup(spark, f"{root}/log", f"{root}/job")
    table = Q.sensor_table_latest(spark, f"{root}/job/sensor_averages")
    return {
        int(r["start"]) - BASE: float(r["temp_avg"])
        for r in table.select(F.unix_seconds("start_time").alias("start"), "temp_avg").collect()
    }


def test_late_rows_are_dropped_per_window(spark):
    """A late row still counts in its windows that are open; the cutoff lags one batch."""
    assert _averages(spark, LATE_SCRIPT) == {
        -600: 10.0, -300: 15.0, 0: 15.0, 300: 35.0, 600: 40.0, 900: 35.0, 1200: 35.0,
    }


def _orders_arrive(spark, folder: str, batch: int, times: list[tuple[int, int]]) -> None:
    """Made-up orders as (broker time, timestamp) in seconds after BASE; a negative timestamp stands for one in milliseconds."""
    body = {"symbol": "AAA", "trade_type": "day", "bid_price": 2.0, "order_quantity": 5}
    rows = []
    for i, (sent, event) in enumerate(times):
        timestamp = BASE + event if event >= 0 else (BASE - event) * 1000
        value = json.dumps(body | {"timestamp": timestamp, "order_quantity": event})
        rows.append((None, value.encode(), "orders", 0, 10 * batch + i, datetime.fromtimestamp(BASE + sent, tz=timezone.utc), 0))
    spark.createDataFrame(rows, MESSAGE_LOG).coalesce(1).write.mode("append").parquet(folder)


def _starts(table) -> set[int]:
    return {r["start"] - BASE for r in table.select(F.unix_seconds("start_time").alias("start")).collect()}


def test_market_rollup_resumes_after_a_timestamp_in_milliseconds(spark):
    """One far-off event time must not make the orders after a restart late."""
    root = tempfile.mkdtemp(prefix="market-restart-")
    for batch, times in enumerate([[(60, 60), (60, -60)], [(3660, 3660)], [(7260, 7260), (7260, -7260)]]):
        _orders_arrive(spark, f"{root}/log", batch, times)
        run_market_rollup(spark, f"{root}/log", f"{root}/job")
    starts = _starts(market_rollup_table(spark, f"{root}/job"))
    assert {s for s in starts if s < 10**9} == {-600, -300, 0, 3000, 3300, 3600}
    assert len([s for s in starts if s > 10**9]) == 3


def test_a_market_stream_keeps_orders_that_follow_a_far_off_time(spark):
    from tidemark.sources.logs import read_log_stream

    root = tempfile.mkdtemp(prefix="market-far-off-")
    for batch, times in enumerate([[(60, 60), (60, -60), (61, 90000)], [(3660, 3660)], [(7260, 7260)]]):
        _orders_arrive(spark, f"{root}/log", batch, times)
        log = read_log_stream(spark, f"{root}/log")
        Q.drain(Q.start_market_rollup(spark, log, f"{root}/table", f"{root}/cp", trigger=Q.DRAIN_TRIGGER))
    assert _starts(Q.market_table_latest(spark, f"{root}/table")) == {-600, -300, 0, 3000, 3300, 3600}


def test_the_live_market_table_counts_orders_however_late(spark):
    """The same orders in one batch, in several, and in another order give the same table."""
    from tidemark.sources.logs import read_log_stream

    batches = [[(60, 60), (60, -60), (100, 1000)], [(100_000, 99_999), (5000, 1001)], [(200_000, 70), (200_001, 400)]]
    tables = []
    for cut in (batches, [sum(batches, [])], batches[::-1]):
        root = tempfile.mkdtemp(prefix="market-live-")
        for batch, times in enumerate(cut):
            _orders_arrive(spark, f"{root}/log", batch, times)
            log = read_log_stream(spark, f"{root}/log")
            Q.drain(Q.start_live_market(spark, log, f"{root}/table", f"{root}/cp", trigger=Q.DRAIN_TRIGGER))
        rows = Q.market_table_latest(spark, f"{root}/table").withColumn("start_time", F.unix_seconds("start_time") - BASE)
        tables.append(sorted((r.start_time, r.max_order_qty, r.min_order_qty, r.avg_order_qty) for r in rows.collect()))
    # 1000 is exactly 15 minutes ahead of its broker time, which still counts.
    assert tables[0] == tables[1] == tables[2]
    assert (0, 400, 60, (60 + 70 + 400) / 3) in tables[0] and (900, 1001, 1000, 1000.5) in tables[0]
    assert {t[0] for t in tables[0]} == {-600, -300, 0, 300, 600, 900, 99300, 99600, 99900}


def test_sorted_batches_number_their_rows(spark, data_root):
    from tidemark.plans import sensor, streams

    data_dir = os.path.join(data_root, "sf0.001")
    rows = streams.sensor_batch_sorted(spark, data_dir).orderBy("batch_id", "position").collect()
    closed = sensor.sensor_window_closed(spark, data_dir).select("sensor_uuid", "start_time").collect()
    assert {(r.sensor_uuid, r.start_time) for r in rows} == {tuple(r) for r in closed} and len(rows) == len(closed)
    for batch in {r.batch_id for r in rows}:
        own = [r for r in rows if r.batch_id == batch]
        assert [r.position for r in own] == list(range(len(own)))
        assert [r.sensor_uuid for r in own] == sorted(r.sensor_uuid for r in own)


def test_without_the_catch_up_batch_nothing_is_dropped(spark):
    script = [b for i, b in enumerate(LATE_SCRIPT) if i != 2]
    assert _averages(spark, script) == {
        -600: 54.5, -300: 43.0, 0: 44.75, 300: 35.0, 600: 40.0, 900: 30.0, 1200: 30.0,
    }


def test_stream_equals_batch_on_closed_windows(spark, data_root):
    """Fed the whole log at once, the append stream emits exactly the closed batch windows."""
    from tidemark.operators.keyed import conform_sensor_result
    from tidemark.plans import sensor, streams

    data_dir = os.path.join(data_root, "sf0.001")
    streamed = streams.sensor_rollup_stream(spark, data_dir)
    batch = conform_sensor_result(sensor.sensor_window_closed(spark, data_dir))
    key = ["sensor_uuid", "start_time", "end_time"]
    assert streamed.count() == batch.count() > 0
    assert streamed.select(key).exceptAll(batch.select(key)).count() == 0
    # Averages may differ in their last binary digits: summation order follows partitioning.
    both = streamed.alias("s").join(batch.alias("b"), key)
    off = both.filter(
        (F.abs(F.col("s.temp_avg") - F.col("b.temp_avg")) > 1e-9)
        | (F.abs(F.col("s.humidity_avg") - F.col("b.humidity_avg")) > 1e-9)
        | (F.col("s.max_radiation_level") != F.col("b.max_radiation_level"))
    )
    assert off.count() == 0


def test_text_file_stream_feeds_the_live_view(spark):
    """Lines read from a folder of text files; the view holds each window's latest version."""
    root = tempfile.mkdtemp(prefix="live-lines-")
    os.makedirs(f"{root}/in")
    with open(f"{root}/in/a.txt", "w") as f:
        f.write("probe-1,2024-03-04 10:15:00,20.0,70.0\nnot a reading\nprobe-1,2024-03-04 10:16:00,22.0,72.0\n")
    os.utime(f"{root}/in/a.txt", (1_700_000_000, 1_700_000_000))
    with open(f"{root}/in/b.txt", "w") as f:
        f.write("probe-1,2024-03-04T10:20:00Z,24.0,74.0\nprobe-2,2024-03-04 10:31:00,10.0,50.0\n")
    os.utime(f"{root}/in/b.txt", (1_700_000_010, 1_700_000_010))
    query = Q.start_live_averages(
        spark,
        read_text_stream(spark, f"{root}/in", max_files_per_trigger=1),
        f"{root}/checkpoint",
        query_name="live_test_view",
        versions_dir=f"{root}/versions",
        trigger=Q.DRAIN_TRIGGER,
    )
    Q.drain(query)
    versions = spark.read.parquet(f"{root}/versions")
    assert versions.filter(F.col("sensor_id") == "probe-1").count() == 2
    Q.live_view(spark, f"{root}/versions", "live_test_view")
    latest = {r["sensor_id"]: r for r in spark.table("live_test_view").collect()}
    assert latest["probe-1"]["temp_avg"] == 22.0 and latest["probe-1"]["readings"] == 3
    assert latest["probe-2"]["humidity_avg"] == 50.0


def test_streams_need_checkpoint_and_name(spark):
    root = tempfile.mkdtemp(prefix="no-checkpoint-")
    _write_batches(f"{root}/log", LATE_SCRIPT[:1])
    from tidemark.sources.logs import read_log_stream

    log = read_log_stream(spark, f"{root}/log")
    with pytest.raises(ValueError):
        Q.start_sensor_rollup(spark, log, f"{root}/t", "", trigger=Q.DRAIN_TRIGGER)
    with pytest.raises(ValueError):
        Q.start_sensor_rollup(spark, log, f"{root}/t", f"{root}/c", query_name="", trigger=Q.DRAIN_TRIGGER)


def test_topic_landing_resumes_without_repeats(spark):
    root = tempfile.mkdtemp(prefix="land-")
    _write_batches(f"{root}/log", LATE_SCRIPT[:2])
    from tidemark.sources.logs import read_log_stream

    def land():
        q = Q.start_topic_landing(
            spark, read_log_stream(spark, f"{root}/log"), f"{root}/landed", f"{root}/cp", trigger=Q.DRAIN_TRIGGER
        )
        Q.drain(q)

    land()
    _write_batches(f"{root}/log", LATE_SCRIPT[2:], first_batch=2, first_offset=3)
    land()
    landed = spark.read.parquet(f"{root}/landed")
    assert landed.count() == 7
    assert landed.select("offset").distinct().count() == 7


def test_memory_sink_view_is_queryable_by_name(spark):
    root = tempfile.mkdtemp(prefix="live-memory-")
    os.makedirs(f"{root}/in")
    with open(f"{root}/in/a.txt", "w") as f:
        f.write("probe-1,2024-03-04 10:15:00,20.0,70.0\nprobe-1,2024-03-04 10:16:00,22.0,72.0\n")
    query = Q.start_live_averages(
        spark, read_text_stream(spark, f"{root}/in"), f"{root}/checkpoint",
        query_name="live_memory_view", trigger=Q.DRAIN_TRIGGER, in_memory=True,
    )
    Q.drain(query)
    rows = spark.table("live_memory_view").collect()
    assert [(r["sensor_id"], r["temp_avg"], r["readings"]) for r in rows] == [("probe-1", 21.0, 2)]


def test_decoded_table_splits_outcomes_like_the_batch_quarantine(spark, data_root):
    from tidemark.plans import sensor
    from tidemark.session import table_path
    from tidemark.sources.logs import read_log_stream

    data_dir = os.path.join(data_root, "odd")
    root = tempfile.mkdtemp(prefix="decoded-")
    log = read_log_stream(spark, table_path(data_dir, "sensor_messages"))
    Q.drain(Q.start_sensor_decode(spark, log, f"{root}/decoded", f"{root}/cp", trigger=Q.DRAIN_TRIGGER))
    decoded = spark.read.parquet(f"{root}/decoded")
    streamed = {r["outcome"]: r["count"] for r in decoded.groupBy("outcome").count().collect()}
    batch = {r["outcome"]: r["messages"] for r in sensor.sensor_decode_quarantine(spark, data_dir).collect()}
    assert streamed == batch
    rejects = decoded.filter(F.col("outcome") != "accepted")
    assert rejects.filter(F.col("topic").isNull() | F.col("broker_timestamp").isNull()).count() == 0
    assert decoded.filter((F.col("outcome") == "accepted") & F.col("sensor_uuid").isNull()).count() == 0


def test_fail_fast_stops_at_a_bad_message(spark, data_root):
    from tidemark.plans import streams

    row = streams.sensor_decode_fail_fast(spark, os.path.join(data_root, "sf0.001")).first()
    assert row["stopped"] is True
    assert "sensor message rejected" in row["error"]
    assert row["readings_written"] == 0


def test_schedule_runs_named_queries_and_stops_them(spark, data_root):
    from tidemark.plans import streams

    rows = streams.triggered_query_schedule(spark, os.path.join(data_root, "sf0.001")).collect()
    assert {r["query_name"] for r in rows} == {"sensor_rollup_every_3_minutes", "market_rollup_every_3_minutes"}
    assert all(r["trigger"] == "3 minutes" and r["batches_run"] >= 1 and r["rows_read"] > 0 for r in rows)
    assert not any(q.name in {r["query_name"] for r in rows} for q in spark.streams.active)


def test_live_view_versions_cover_the_latest(spark, data_root):
    from tidemark.plans import streams

    data_dir = os.path.join(data_root, "sf0.001")
    versions = streams.live_view_versions(spark, data_dir)
    latest = streams.live_view_latest(spark, data_dir)
    assert versions.count() >= latest.count() > 0
    assert latest.join(versions.select("sensor_id", "start_time", "end_time", "temp_avg"),
                       ["sensor_id", "start_time", "end_time", "temp_avg"], "left_anti").count() == 0

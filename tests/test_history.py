"""Jobs that look back along a log: late readings, outages, previous prices, registrations."""

import json
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidemark.operators.ordered import highest_before, previous_values
from tidemark.operators.outages import find_outages
from tidemark.plans.registry import sensor_registry_join
from tidemark.plans.sensor import sensor_late_repair, sensor_resend_report
from tidemark.schemas import MESSAGE_LOG, SENSOR_KEY, SENSOR_RESULT
from tidemark.sinks import keyed_table

START = datetime(2024, 3, 4, 10)


def message(offset: int, sent: datetime, event: datetime, sensor: str = "probe-a", temperature: float = 20.0):
    """A made-up sensor message."""
    body = {"sensor_uuid": sensor, "photosensor": "1", "radiation_level": "5", "humidity": "40.5"}
    body |= {"ambient_temperature": str(temperature), "timestamp": int((event - datetime(1970, 1, 1)).total_seconds())}
    return None, json.dumps(body).encode(), "iot-sensor", 0, offset, sent, 0


def test_previous_rows_of_groups_that_span_tasks(spark):
    rng = random.Random(1)
    rows = [(g, f"{i:04}", rng.random()) for g, n in (("a", 2000), ("b", 1), ("c", 300), ("d", 2)) for i in range(n)]
    rng.shuffle(rows)
    found = previous_values(spark.createDataFrame(rows, "g string, o string, v double").repartition(7), "g", "o", {"po": "o", "pv": "v"})
    ordered = sorted(rows)
    expected = [(*r, *(b[1:] if b and b[0] == r[0] else (None, None))) for b, r in zip([None, *ordered], ordered)]
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_highest_before_counts_only_earlier_rows(spark):
    rng = random.Random(2)
    rows = [(START + timedelta(seconds=rng.randrange(400)), rng.randrange(10**6)) for _ in range(3000)]
    found = highest_before(spark.createDataFrame(rows, "t timestamp, v long").repartition(5), "t", "v", "top").collect()
    assert len(found) == len(rows)
    for r in rng.sample(found, 200):
        assert r.top == max((v for t, v in rows if t < r.t), default=None)


def test_a_gap_of_exactly_the_longest_allowed_is_no_outage(spark):
    times = {"a": [0, 900, 1801, 5000, 5000], "b": [10], "c": [4400, 5300]}
    rows = [(s, START + timedelta(seconds=t)) for s, of in times.items() for t in of]
    newest = F.lit(START + timedelta(seconds=5900)).cast("timestamp")
    found = find_outages(spark.createDataFrame(rows, "sensor_uuid string, event_time timestamp"), newest)
    at = lambda t: START + timedelta(seconds=t)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", at(900), at(1801), 901), ("a", at(1801), at(5000), 3199), ("b", at(10), None, None),
    ]


def test_late_readings_are_put_back_into_the_keyed_table(spark, tmp_path):
    at = lambda minutes: START + timedelta(minutes=minutes)
    log = [
        message(0, at(1), at(0), temperature=10),
        message(1, at(31), at(30)),
        message(2, at(31), at(2), temperature=30),  # not late: nothing newer was sent earlier
        message(3, at(32), at(4), temperature=50),  # late for the windows up to 10:25
        message(4, at(33), at(24)),  # only its window up to 10:25 was closed
    ]
    spark.createDataFrame(log, MESSAGE_LOG).write.parquet(f"{tmp_path}/sensor_messages.parquet")
    table = f"{tmp_path}/table"
    stale = [("probe-a", at(0), at(15), 10.0, 40.5, 5), ("probe-b", at(0), at(15), 1.0, 1.0, 1)]
    frame = spark.createDataFrame(stale, "sensor_uuid string, start_time timestamp, end_time timestamp, t double, h double, r int")
    typed = frame.select(*[F.col(a).cast(f.dataType).alias(f.name) for a, f in zip(frame.columns, SENSOR_RESULT.fields)])
    keyed_table.upsert(spark, typed, table, SENSOR_RESULT, SENSOR_KEY)

    repaired = {(r.start_time, r.late_readings, r.readings, r.temp_avg) for r in sensor_late_repair(spark, str(tmp_path), table).collect()}
    assert repaired == {(at(-10), 1, 3, 30), (at(-5), 1, 3, 30), (at(0), 1, 3, 30), (at(10), 1, 1, 20)}
    now = {(r.sensor_uuid, r.start_time): float(r.temp_avg) for r in keyed_table.read_latest(spark, table, SENSOR_RESULT, SENSOR_KEY).collect()}
    assert now == {("probe-a", t): v for t, _, _, v in repaired} | {("probe-b", at(0)): 1.0}


def test_registering_a_sensor_again_adds_no_rows(spark, tmp_path):
    log = [message(i, START, START, sensor) for i, sensor in enumerate(("a", "b", "c"))]
    spark.createDataFrame(log, MESSAGE_LOG).write.parquet(f"{tmp_path}/sensor_messages.parquet")
    lines = ["sensor_uuid;site;model;calibration_offset", "a; North;m1;0.5", "b;South;m2;", "a; North;m3;1.5"]
    rows = [("f", i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/registry_lines.parquet")
    found = sensor_registry_join(spark, str(tmp_path)).where(F.col("start_time") == F.lit(START))
    assert sorted((r.sensor_uuid, r.site, r.model, r.temp_calibrated) for r in found.collect()) == [
        ("a", " North", "m3", 21.5), ("b", "South", "m2", None), ("c", None, None, None),
    ]


def test_resends_are_found_by_a_short_digest(spark, tmp_path):
    again = message(0, START, START)
    log = [again, message(1, START, START, "probe-b"), (*again[:4], 2, START + timedelta(minutes=1), 0)]
    spark.createDataFrame(log, MESSAGE_LOG).write.parquet(f"{tmp_path}/sensor_messages.parquet")
    found = sensor_resend_report(spark, str(tmp_path))
    assert [(r.offset, r.first_offset) for r in found.collect()] == [(2, 0)]
    # Every shuffle carries the digest, so its 16 bytes rather than 64 characters count.
    assert "unhex" in found._jdf.queryExecution().optimizedPlan().toString()

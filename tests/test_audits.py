"""Archive, alerts and audits over small logs made up for the tests."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from test_history import START, message
from tidemark.operators.offset_runs import offset_runs
from tidemark.plans import archive, audits, sensor
from tidemark.schemas import MESSAGE_LOG, SENSOR_RESULT


def store(spark, folder, log):
    spark.createDataFrame(log, MESSAGE_LOG).write.parquet(f"{folder}/sensor_messages.parquet")
    return str(folder)


def brute_runs(rows):
    """Runs of each topic and partition, from one walk along the sorted offsets."""
    records = {}
    for topic, partition, offset, time in rows:
        records.setdefault((topic, partition, offset), []).append(time)
    found = []
    for (topic, partition, offset), times in sorted(records.items()):
        last = found[-1] if found and found[-1][:2] == [topic, partition] else None
        if last and last[3] == offset - 1:
            last[3], last[5] = offset, last[5] + len(times) - 1
            last[6], last[7] = min(last[6], *times), max(last[7], *times)
        else:
            missing = offset - last[3] - 1 if last else 0
            found.append([topic, partition, offset, offset, missing, len(times) - 1, min(times), max(times)])
    return [tuple(run) for run in found]


def test_offset_runs_equal_a_walk_along_the_log_whatever_the_block(spark):
    rng = random.Random(4)
    rows = []
    for topic, partition, kept in (("a", 0, 0.9), ("a", 1, 1.0), ("A", 0, 0.3), ("b", 0, 0.02)):
        for offset in range(rng.randrange(50), 400):
            copies = rng.choice([1, 1, 1, 3]) if rng.random() < kept else 0
            rows += [(topic, partition, offset, START + timedelta(seconds=rng.randrange(10**5))) for _ in range(copies)]
    rng.shuffle(rows)
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    for block in (1, 7, 64, 1 << 20):
        assert sorted(tuple(r) for r in offset_runs(log, block).collect()) == brute_runs(rows)
    assert offset_runs(log.limit(0)).count() == 0


def test_archive_keeps_a_reading_once_by_value(spark, tmp_path):
    log = [
        message(0, START + timedelta(minutes=9), START, temperature="0.00"),
        message(1, START + timedelta(minutes=3), START, temperature="-0.0"),
        message(1, START + timedelta(minutes=3), START, temperature="-0.0"),  # a copy of the position before
        message(2, START, START, temperature="0.01"),
        message(3, START, START, sensor="PROBE-A", temperature="0"),
        message(4, START, START + timedelta(hours=14), temperature="0"),
    ]
    folder = f"{tmp_path}/archive"
    found = archive.sensor_archive(spark, store(spark, tmp_path, log), folder).collect()
    assert sorted((r.sensor_uuid, str(r.event_date), str(r.ambient_temperature), r.times_sent, r.first_received_at) for r in found) == [
        ("PROBE-A", "2024-03-04", "0.0", 1, START),
        ("probe-a", "2024-03-04", "0.0", 2, START + timedelta(minutes=3)),
        ("probe-a", "2024-03-04", "0.01", 1, START),
        ("probe-a", "2024-03-05", "0.0", 1, START),
    ]
    assert spark.read.parquet(f"{folder}/event_date=2024-03-05").count() == 1


def test_alerts_compare_with_the_median_of_the_hour_before(spark, tmp_path):
    at = lambda minutes: START + timedelta(minutes=minutes)
    readings = [(0, 10), (20, 20), (59, 90), (30, 30)]  # the median is 25
    readings += [(60, 30), (61, 30.01), (62, 20), (63, 19.99), (180, 99)]
    log = [message(i, at(500 - i), at(minute), temperature=t) for i, (minute, t) in enumerate(readings)]
    log += [message(100 + i, at(500), at(0), temperature=10) for i in range(5)]  # sent again, which changes nothing
    found = archive.sensor_temperature_alerts(spark, store(spark, tmp_path, log)).collect()
    assert sorted(tuple(r) for r in found) == [("probe-a", at(61), 30.01, 25.0), ("probe-a", at(63), 19.99, 25.0)]


def test_a_repaired_table_has_nothing_missing_or_different(spark, tmp_path):
    folder = store(spark, tmp_path, [message(i, START, START + timedelta(minutes=i), temperature=i / 3) for i in range(40)])
    written = sensor.sensor_result_conform(spark, folder).withColumn("batch_id", F.lit(2).cast("long"))
    first = F.col("start_time") == F.lit(START)
    older = written.where(first).withColumn("batch_id", F.lit(1).cast("long")).withColumn("max_radiation_level", F.lit(77))
    other = written.where(first).withColumn("sensor_uuid", F.lit("probe-z"))
    stored = written.unionByName(older).unionByName(other).withColumn("written_at", F.lit(START))

    def problems(table, name):
        table.write.parquet(f"{tmp_path}/{name}/sensor_averages.parquet")
        spark.read.parquet(f"{folder}/sensor_messages.parquet").write.parquet(f"{tmp_path}/{name}/sensor_messages.parquet")
        return [(r.sensor_uuid, r.problem) for r in audits.sensor_table_audit(spark, f"{tmp_path}/{name}").collect()]

    assert {f.name for f in SENSOR_RESULT.fields} <= set(stored.columns)
    assert problems(stored, "whole") == [("probe-z", "unexplained")]
    unknown = F.when(~first, F.col("temp_avg")).alias("temp_avg")
    holes = written.where(F.col("start_time") > F.lit(START - timedelta(minutes=10))).withColumn("written_at", F.lit(START))
    holes = holes.select(*[unknown if c == "temp_avg" else c for c in holes.columns])
    assert sorted(problems(holes, "holes")) == [("probe-a", "differs"), ("probe-a", "missing")]


def test_longer_delays_lose_less_and_five_minutes_agree_with_the_repair(spark, tmp_path):
    rng = random.Random(5)
    log = [
        message(i, START + timedelta(seconds=20 * i), START + timedelta(seconds=20 * i - rng.choice([0, 0, 600, 1500, 5000])), f"s{i % 3}")
        for i in range(600)
    ]
    folder = store(spark, tmp_path, log)
    report = sorted(audits.watermark_delay_report(spark, folder).collect())
    assert [r.delay_minutes for r in report] == list(audits.DELAYS)
    for shorter, longer in zip(report, report[1:]):
        assert all(a >= b for a, b in zip(shorter[1:], longer[1:]))
    assert report[1].short_windows == sensor.sensor_late_repair(spark, folder).count() > 0
    assert report[-1].late_readings == 0

    empty = store(spark, tmp_path / "empty", [])
    assert [tuple(r)[1:] for r in audits.watermark_delay_report(spark, empty).collect()] == [(0, 0, 0, None)] * len(audits.DELAYS)

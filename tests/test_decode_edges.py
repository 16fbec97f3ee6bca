"""Payloads at the edges of the wire formats. All messages are made up for these tests."""

import json
import os

from pyspark.sql import functions as F

from tidemark.functions.order_codec import decode_orders
from tidemark.functions.sensor_codec import _ordinary_reading, decode_sensor, sensor_reading
from tidemark.operators.reading_lines import parse_lines
from tidemark.session import use_utc

READING = {
    "photosensor": "512.25",
    "radiation_level": "187",
    "humidity": "63.4",
    "ambient_temperature": "19.75",
    "sensor_uuid": "probe-1",
    "timestamp": 1704067260,
}
GOOD = json.dumps(READING)


def test_sensor_payloads(spark):
    use_utc(spark)
    cases = {
        GOOD: None,
        f" {GOOD}\n": None,
        GOOD[:-1] + ', "firmware": 1, "firmware": 2}': None,
        json.dumps(READING | {"radiation_level": "187\n"}): "not_numeric",
        json.dumps(READING | {"humidity": "9" * 400}): "not_numeric",
        GOOD.replace("1704067260", "1704067260.0000000001"): "not_whole",
        GOOD.replace("1704067260", "1704067260.0"): None,
        GOOD + " junk": "not_object",
        GOOD + GOOD: "not_object",
        GOOD + ", 1": "not_object",
        GOOD + "]": "not_object",
        GOOD + "] more }": "not_object",
        GOOD + '], "b": {}': "not_object",
        GOOD + "}": "not_object",
        GOOD + ', "b": [1] }': "not_object",
        GOOD[:-1] + ', "tags": ["a]", []]}': None,
        GOOD.replace("1704067260", "1704067260000000"): None,
    }
    df = spark.createDataFrame([(p,) for p in cases], "payload string")
    found = {r.payload: r for r in decode_sensor(df, keep=["payload"], on_error="flag").select("payload", "reason", F.col("event_time").isNull().alias("timeless")).collect()}
    assert {p: r.reason for p, r in found.items()} == cases
    assert found[GOOD.replace("1704067260", "1704067260000000")].timeless and not found[GOOD].timeless


def test_lines_ending_in_a_carriage_return_are_no_readings(spark):
    lines = ["probe-1,2024-03-04 10:15:00,20.0,70.0", "probe-1,2024-03-04 10:15:00,20.0,70.0\r"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    assert parse_lines(df, value_col="value", keep=[]).count() == 1


def test_ordinary_readings_are_read_directly_and_alike(spark):
    use_utc(spark)
    repeated = GOOD.replace('"humidity"', '"photosensor"')
    ordinary = [GOOD, f" {GOOD}\n", json.dumps(READING | {"sensor_uuid": "", "humidity": "-0.50"}, separators=(",", ":"))]
    others = [
        None, "", "{}", f"[{GOOD}]", GOOD + GOOD, repeated, repeated[:-1] + ', "humidity": "1"}', GOOD[:-1] + ",}",
        json.dumps(READING | {"sensor_uuid": 'a"b'}), json.dumps(READING | {"sensor_uuid": "é"}, ensure_ascii=False),
        json.dumps(READING | {"humidity": 63.4}), json.dumps(READING | {"humidity": "n/a"}),
        json.dumps(READING | {"timestamp": "1704067260"}), json.dumps(READING | {"timestamp": 10**19}),
        GOOD.replace("1704067260", "01704067260"), GOOD.replace("1704067260", "1704067260.5"),
    ]
    df = spark.createDataFrame(list(enumerate(ordinary + others)), "id int, payload string")
    direct = F.when(_ordinary_reading(F.col("payload")).isNotNull(), F.col("id"))
    assert {r[0] for r in df.select(direct).collect()} >= set(range(len(ordinary)))
    expected = df.select("id", sensor_reading(F.col("payload")).alias("r")).select("id", "r.*")
    decoded = decode_sensor(df, keep=["id"], on_error="flag")
    assert decoded.orderBy("id").collect() == expected.orderBy("id").collect()
    assert decoded.where("reason is null").count() >= len(ordinary)

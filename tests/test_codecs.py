"""Decode and encode cases for the sensor, order and price wire formats.

All messages below are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tidemark.functions.order_codec import decode_orders, order_key_rejects
from tidemark.functions.sensor_codec import decode_sensor, encode_sensor, plain_double_text, sensor_reading

GOOD = {
    "sensor_uuid": "probe-00000001",
    "photosensor": "750.25",
    "radiation_level": "200",
    "humidity": "80.0625",
    "ambient_temperature": "21.5",
    "timestamp": 1704067260,
}


def _with(**changes):
    body = dict(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body, separators=(",", ":"))


SENSOR_CASES = [
    ("valid", _with(), None),
    ("reordered", json.dumps(dict(reversed(list(GOOD.items())))), None),
    ("extra key", _with(firmware="fw-1.0", diagnostics="x" * 4000), None),
    ("leading space", " " + _with(), None),
    ("pretty printed", json.dumps(GOOD, indent=2), None),
    ("upper-case id", _with(sensor_uuid="PROBE-0000000A"), None),
    ("whole timestamp with point", _with().replace("1704067260", "1704067260.0"), None),
    ("fractional timestamp", _with().replace("1704067260", "1704067260.5"), "not_whole"),
    ("quoted timestamp", _with(timestamp="1704067260"), "wrong_type"),
    ("unquoted humidity", _with(humidity=80.5), "wrong_type"),
    ("n/a photosensor", _with(photosensor="n/a"), "not_numeric"),
    ("empty temperature", _with(ambient_temperature=""), "not_numeric"),
    ("missing field", _with(humidity=KeyError), "missing_field"),
    ("null field", _with(ambient_temperature=None), "missing_field"),
    ("missing before wrong type", _with(humidity=KeyError, timestamp="1"), "missing_field"),
    ("not json", "{not json", "not_object"),
    ("truncated", _with()[:40], "not_object"),
    ("array", "[" + _with() + "]", "not_object"),
    ("json null", "null", "not_object"),
    ("empty", "", "not_object"),
    ("no value", None, "not_object"),
]


@pytest.fixture(scope="module")
def sensor_flags(spark):
    rows = [(i, text) for i, (_, text, _) in enumerate(SENSOR_CASES)]
    df = spark.createDataFrame(rows, "offset long, payload string")
    return {r["offset"]: r for r in decode_sensor(df, keep=["offset"], on_error="flag").collect()}


@pytest.mark.parametrize("index", range(len(SENSOR_CASES)), ids=[c[0] for c in SENSOR_CASES])
def test_sensor_decode_case(sensor_flags, index):
    _, _, reason = SENSOR_CASES[index]
    row = sensor_flags[index]
    assert row["reason"] == reason
    if reason is None:
        assert row["timestamp"] == 1704067260
        assert row["humidity"] == 80.0625
        assert row["sensor_uuid"] in ("probe-00000001", "PROBE-0000000A")
    else:
        assert row["sensor_uuid"] is None and row["event_time"] is None


def test_column_function_agrees_with_the_table_decode(spark, sensor_flags):
    rows = [(i, text) for i, (_, text, _) in enumerate(SENSOR_CASES)]
    df = spark.createDataFrame(rows, "offset long, payload string")
    got = {r["offset"]: r["r"] for r in df.select("offset", sensor_reading(F.col("payload")).alias("r")).collect()}
    for i, row in sensor_flags.items():
        assert got[i]["reason"] == row["reason"]
        assert got[i]["timestamp"] == row["timestamp"] and got[i]["humidity"] == row["humidity"]


def test_sensor_drop_and_fail_modes(spark):
    df = spark.createDataFrame([(0, _with()), (1, _with(photosensor="n/a"))], "offset long, payload string")
    assert [r["offset"] for r in decode_sensor(df, keep=["offset"]).collect()] == [0]
    with pytest.raises(Exception, match="not_numeric"):
        decode_sensor(df, keep=["offset"], on_error="fail").collect()
    with pytest.raises(ValueError):
        decode_sensor(df, on_error="skip")


def test_sensor_encode_spells_measures(spark):
    df = spark.createDataFrame([(0, _with(radiation_level="201", ambient_temperature="-40.00"))], "offset long, payload string")
    encoded = encode_sensor(decode_sensor(df, keep=["offset"]), keep=["offset"]).first()["value"]
    assert encoded == (
        '{"sensor_uuid":"probe-00000001","photosensor":"750.25","radiation_level":"201.0",'
        '"humidity":"80.0625","ambient_temperature":"-40.0","timestamp":1704067260}'
    )


def test_plain_double_text_never_scientific(spark):
    values = [1.0e7, 1.5e-5, 201.0, -40.0, 123456789012.5, 0.1 + 0.2]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    texts = [r[0] for r in df.select(plain_double_text(F.col("d"))).collect()]
    assert texts == ["10000000.0", "0.000015", "201.0", "-40.0", "123456789012.5", "0.30000000000000004"]
    assert all(float(t) == v for t, v in zip(texts, values))
    extremes = [1e300, -1.5e-300, 5e-324, 1e21, 123.456e-20]
    df = spark.createDataFrame([(v,) for v in extremes], "d double")
    texts = [r[0] for r in df.select(plain_double_text(F.col("d"))).collect()]
    assert all("E" not in t and float(t) == v for t, v in zip(texts, extremes))
    assert texts[3] == "1000000000000000000000.0"


ORDER = '{"bid_price":101.25,"order_quantity":40,"symbol":"SYM1","timestamp":1704067260,"trade_type":"limit"}'


def test_order_decode_is_lenient(spark):
    payloads = [
        ORDER,
        ORDER.replace("101.25", '"101.25"'),
        ORDER.replace(":40,", ":2.5,"),
        ORDER.replace("1704067260", "1704067260123"),
        ORDER.replace('"symbol":"SYM1",', ""),
        ORDER.replace('"limit"', '" market"').replace("}", ',"venue":"X"}'),
        "{bid_price:1.5, symbol:'A'}",
        "{'bid_price':1.5,'symbol':'A'}",
        ORDER[:30],
        "",
    ]
    df = spark.createDataFrame(list(enumerate(payloads)), "offset long, payload string")
    rows = {r["offset"]: r for r in decode_orders(df, keep=["offset"]).collect()}
    assert tuple(rows[0])[1:] == (101.25, 40, "SYM1", 1704067260, "limit")
    assert rows[1]["bid_price"] is None and rows[1]["order_quantity"] == 40
    assert rows[2]["order_quantity"] is None and rows[2]["bid_price"] == 101.25
    assert rows[3]["timestamp"] == 1704067260123
    assert rows[4]["symbol"] is None and rows[4]["trade_type"] == "limit"
    assert rows[5]["trade_type"] == " market"
    for i in (6, 7, 8, 9):
        assert tuple(rows[i])[1:] == (None,) * 5
    reasons = {r["offset"]: r["reason"] for r in order_key_rejects(decode_orders(df, keep=["offset"]), keep=["offset"]).collect()}
    assert reasons[4] == "no_symbol" and reasons[6] == "no_symbol" and 0 not in reasons and 5 not in reasons

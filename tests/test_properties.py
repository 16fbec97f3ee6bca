"""Property checks of the column functions against plain Python statements of their rules.

The generated values are made up by hypothesis; each batch goes through Spark once.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.sensor_codec import plain_double_text
from tidemark.functions.text import is_decimal, trim_controls

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def _python_trim(text: str) -> str:
    start, end = 0, len(text)
    while start < end and ord(text[start]) <= 32:
        start += 1
    while end > start and ord(text[end - 1]) <= 32:
        end -= 1
    return text[start:end]


finite = st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=8, deadline=None)
@given(st.lists(finite, min_size=1, max_size=200))
def test_double_text_reads_back_in_plain_notation(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d double")
    texts = [r[0] for r in df.select(plain_double_text(F.col("d"))).collect()]
    for v, t in zip(values, texts):
        assert "E" not in t and "e" not in t
        assert "." in t and not t.endswith(".")
        assert float(t) == v


alphabet = st.sampled_from(list("0123456789+-.,eE nNa/\t\r") + ["\x00", "\x1f", "x"])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=alphabet, max_size=12), min_size=1, max_size=300))
def test_decimal_and_trim_rules_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(trim_controls(F.col("s")).alias("t"), is_decimal(trim_controls(F.col("s"))).alias("d")).collect()
    for text, row in zip(texts, rows):
        trimmed = _python_trim(text)
        assert row["t"] == trimmed
        assert row["d"] == bool(DECIMAL.fullmatch(trimmed))


import json

from tidemark.functions.sensor_codec import MEASURES, SENSOR_FIELDS, decode_sensor

_ABSENT = object()


def _python_reason(text):
    """The sensor reject rules, stated plainly over Python's JSON parser."""
    if text is None:
        return "not_object"
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "not_object"
    if not isinstance(obj, dict):
        return "not_object"
    if any(obj.get(f) is None for f in SENSOR_FIELDS):
        return "missing_field"
    if any(not isinstance(obj[f], str) for f in SENSOR_FIELDS[:-1]):
        return "wrong_type"
    ts = obj["timestamp"]
    if isinstance(ts, bool) or not isinstance(ts, (int, float)):
        return "wrong_type"
    if any(not DECIMAL.fullmatch(obj[m]) for m in MEASURES):
        return "not_numeric"
    if isinstance(ts, float) and not ts.is_integer():
        return "not_whole"
    return None


measure = st.one_of(
    st.decimals(min_value=-1000, max_value=1000, places=3, allow_nan=False).map(str),
    st.sampled_from(["n/a", "", "1.2.3", " 5", "5 ", "+7", "-0.50", "1e3", "NaN"]),
    st.floats(min_value=-100, max_value=100, allow_nan=False),
    st.integers(-5, 500),
    st.none(),
    st.just(_ABSENT),
    st.booleans(),
)
stamp = st.one_of(
    st.integers(1_700_000_000, 1_800_000_000),
    st.integers(1_700_000_000, 1_800_000_000).map(float),
    st.integers(1_700_000_000, 1_800_000_000).map(lambda i: i + 0.5),
    st.integers(1_700_000_000, 1_800_000_000).map(str),
    st.none(),
    st.just(_ABSENT),
    st.booleans(),
)
uuid = st.one_of(st.text(alphabet="probe-0123456789abcdefABCDEF ", max_size=14), st.integers(), st.none(), st.just(_ABSENT))


@st.composite
def sensor_messages(draw):
    values = {"sensor_uuid": draw(uuid), "timestamp": draw(stamp)}
    for m in MEASURES:
        values[m] = draw(measure)
    order = draw(st.permutations(list(values)))
    body = {k: values[k] for k in order if values[k] is not _ABSENT}
    if draw(st.booleans()):
        body["firmware"] = draw(st.text(max_size=8))
    text = json.dumps(body, indent=draw(st.sampled_from([None, 2])))
    shape = draw(st.sampled_from(["plain", "space", "truncated", "array", "null"]))
    if shape == "space":
        text = " " + text + "\n"
    elif shape == "truncated":
        text = text[: draw(st.integers(0, max(0, len(text) - 1)))]
    elif shape == "array":
        text = "[" + text + "]"
    elif shape == "null":
        text = draw(st.sampled_from(["null", "", None]))
    return text


@settings(max_examples=6, deadline=None)
@given(st.lists(sensor_messages(), min_size=1, max_size=300))
def test_sensor_reasons_match_the_plain_rules(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "offset long, payload string")
    got = {r["offset"]: r for r in decode_sensor(df, keep=["offset"], on_error="flag").collect()}
    for i, text in enumerate(texts):
        want = _python_reason(text)
        assert got[i]["reason"] == want, (text, got[i]["reason"], want)
        if want is None:
            obj = json.loads(text)
            assert got[i]["sensor_uuid"] == obj["sensor_uuid"]
            assert got[i]["timestamp"] == int(obj["timestamp"])
            assert got[i]["humidity"] == float(obj["humidity"])


from datetime import datetime, timezone

from tidemark.operators.reading_lines import judge_lines


def _python_line(value):
    """The reading-line rules stated plainly: (reason, event time)."""
    fields = [f.strip(" ") for f in value.split(",")]
    if len(fields) != 4:
        return "field_count", None
    sid, ts, temp, hum = fields
    if sid == "":
        return "no_sensor", None
    when = None
    for pattern, fmt in ((r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
                         (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", "%Y-%m-%dT%H:%M:%SZ")):
        if re.fullmatch(pattern, ts, flags=re.ASCII):
            try:
                when = datetime.strptime(ts, fmt).replace(tzinfo=timezone.utc)
            except ValueError:
                when = None
    if when is None:
        return "bad_time", None
    if not (DECIMAL.fullmatch(temp) and DECIMAL.fullmatch(hum)):
        return "bad_number", None
    return None, when


times = st.one_of(
    st.builds(
        lambda y, mo, d, h, mi, s, iso: f"{y:04d}-{mo:02d}-{d:02d}{'T' if iso else ' '}{h:02d}:{mi:02d}:{s:02d}{'Z' if iso else ''}",
        st.integers(1999, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
        st.integers(0, 60), st.integers(0, 61), st.booleans(),
    ),
    st.sampled_from(["", "2024-03-04", "2024-03-04 10:15", "2024-03-04T10:15:00", "garbage"]),
)
numbers = st.one_of(st.decimals(-50, 120, places=2, allow_nan=False).map(str), st.sampled_from(["", "NaN", "--", "1e2", "+3"]))


@st.composite
def reading_lines(draw):
    fields = [draw(st.sampled_from(["probe-1a2b3c4d", "PROBE-1", "", " p "])), draw(times), draw(numbers), draw(numbers)]
    extra = draw(st.integers(-2, 1))
    fields = fields[: 4 + extra] if extra < 0 else fields + ["x"] * extra
    sep = draw(st.sampled_from([",", ", ", " ,"]))
    return sep.join(fields)


@settings(max_examples=6, deadline=None)
@given(st.lists(reading_lines(), min_size=1, max_size=300))
def test_reading_line_rules_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no long, value string")
    got = {r["line_no"]: r for r in judge_lines(df, keep=["line_no"]).collect()}
    for i, value in enumerate(values):
        reason, when = _python_line(value)
        assert got[i]["reason"] == reason, (value, got[i]["reason"], reason)
        if reason is None:
            assert got[i]["event_time"].replace(tzinfo=timezone.utc) == when


from datetime import date

from tidemark.sources.delimited import inferred_schema_frame


def _python_type(values):
    """The registry type rule stated plainly over a column's non-empty values."""
    vals = [v for v in values if v != ""]
    if not vals:
        return "string"

    def is_int(v, bits):
        return re.fullmatch(r"[+-]?[0-9]+", v) is not None and -(2 ** (bits - 1)) <= int(v) < 2 ** (bits - 1)

    def is_date(v):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return False
        try:
            date.fromisoformat(v)
            return True
        except ValueError:
            return False

    for name, test in (
        ("int", lambda v: is_int(v, 32)),
        ("bigint", lambda v: is_int(v, 64)),
        ("double", lambda v: DECIMAL.fullmatch(v) is not None),
        ("date", is_date),
        ("boolean", lambda v: v in ("true", "false")),
    ):
        if all(test(v) for v in vals):
            return name
    return "string"


cell = st.one_of(
    st.integers(-(2**33), 2**33).map(str),
    st.integers(-(2**65), 2**65).map(str),
    st.decimals(-1e6, 1e6, places=3, allow_nan=False).map(str),
    st.dates(date(1990, 1, 1), date(2030, 12, 31)).map(str),
    st.sampled_from(["true", "false", "True", "", "2024-02-30", "x", "1e5", "-0"]),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(st.one_of(cell, st.just("")), min_size=1, max_size=20), min_size=1, max_size=6))
def test_registry_types_match_the_rule(spark, columns):
    height = max(len(c) for c in columns)
    cols = [c + [""] * (height - len(c)) for c in columns]
    names = [f"c{i}" for i in range(len(cols))]
    lines = [("r.csv", 0, ";".join(names))] + [
        ("r.csv", j + 1, ";".join(col[j] for col in cols)) for j in range(height)
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = {r["column_name"]: r["spark_type"] for r in inferred_schema_frame(df, names).collect()}
    assert got == {n: _python_type(c) for n, c in zip(names, cols)}


from collections import defaultdict

from tidemark.operators.windows import window_rollup


def _python_windows(events, size, slide):
    """Mean per key and window [start, start + size), starts multiples of slide since the epoch."""
    acc = defaultdict(list)
    for key, t, v in events:
        start = (t // slide) * slide
        while start > t - size:
            acc[(key, start)].append(v)
            start -= slide
    return {k: sum(vs) / len(vs) for k, vs in acc.items()}


event_time = st.one_of(
    st.integers(-3_000, 3_000).map(lambda k: k * 300),
    st.integers(-1_000_000, 1_000_000),
    st.integers(1_709_500_000, 1_709_800_000),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "A"]), event_time, st.integers(-40, 85)), min_size=1, max_size=200))
def test_windows_match_brute_force(spark, events):
    df = spark.createDataFrame(events, "k string, t long, v long").select(
        "k", F.timestamp_seconds("t").alias("event_time"), F.col("v").cast("double").alias("v")
    )
    for size, slide, spark_slide in ((900, 300, "5 minutes"), (900, 900, None)):
        got = {
            (r["k"], r["s"]): r["m"]
            for r in window_rollup(df, ["k"], [F.avg("v").alias("m")], size="15 minutes", slide=spark_slide)
            .select("k", F.unix_seconds("start_time").alias("s"), "m")
            .collect()
        }
        want = _python_windows(events, size, slide)
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) < 1e-9 for k in want)

"""Strict sensor wire format: decode, reject reasons and encode.

On the wire a sensor reading is one JSON object. ``sensor_uuid`` and the four
measures are JSON strings (the measures holding decimal numbers, such as
``"201"`` or ``"21.50"``) and ``timestamp`` is a JSON number with a whole value
in epoch seconds. Extra keys are ignored. Anything else is rejected, with the
first reason that applies, in this order:

``not_object``
    value null, not valid JSON, or JSON other than one object.
``missing_field``
    one of the six fields absent or JSON null.
``wrong_type``
    ``sensor_uuid`` or a measure not a JSON string, or ``timestamp`` not a number.
``not_numeric``
    a measure string that is not a finite decimal number, such as ``"n/a"``.
``not_whole``
    a timestamp with a fractional part.

Each payload is parsed once into a VARIANT (``try_parse_json``) and each field
looked up once (see ``json_fields``); field types come from ``schema_of_variant``. A payload that one pattern shows to
be an ordinary reading, which most are, needs no such inspection: its fields are read directly. Everything is a
built-in expression, so the decode runs inside generated code on batch and streaming plans alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.event_time import epoch_seconds_to_instant
from tidemark.functions.json_fields import (
    compute_once,
    inspect_fields,
    is_missing,
    is_string,
    payload_values,
    value_checks,
    value_facts,
)
from tidemark.functions.text import DECIMAL_PATTERN, first_reason, payload_text

# Field names of a sensor reading, in wire order.
SENSOR_FIELDS = (
    "sensor_uuid",
    "photosensor",
    "radiation_level",
    "humidity",
    "ambient_temperature",
    "timestamp",
)
MEASURES = ("photosensor", "radiation_level", "humidity", "ambient_temperature")

# The reject reasons, in the order they are tested.
REJECT_REASONS = ("not_object", "missing_field", "wrong_type", "not_numeric", "not_whole")

# Digits after the point other than zeros, too small for a double to show.
FRACTION = r"^-?[0-9]+\.[0-9]*[1-9][0-9]*\z"

_SPACE = r"[ \t\n\r]*+"
_FIELD = "(?:{})".format(
    "|".join(
        f'"{names}"{_SPACE}:{_SPACE}{value}'
        for names, value in {
            "sensor_uuid": r'"[ !#-\[\]-~]*+"',
            f"(?:{'|'.join(MEASURES)})": r'"[+-]?[0-9]{1,40}+(?:\.[0-9]{1,40}+)?+"',
            "timestamp": r"(?:0|[1-9][0-9]{0,17}+)",
        }.items()
    )
)
# One object of six fields, each a known one with a value that it may have, in plain ASCII without escapes. If none of
# the six is missing, then none is repeated, and the payload is accepted.
ORDINARY = rf"^{_SPACE}\{{{_SPACE}(?:{_FIELD}{_SPACE},{_SPACE}){{5}}{_FIELD}{_SPACE}\}}{_SPACE}\z"

ON_ERROR_MODES = ("drop", "flag", "fail")

READING_COLUMNS = list(SENSOR_FIELDS) + ["event_time"]


def _reason(get=F.col) -> Column:
    """The first reject reason over the facts of ``inspect_fields``, or null.

    ``get`` looks a fact up by name (a column of a DataFrame, or a struct field).
    """
    missing = None
    for name in SENSOR_FIELDS:
        cond = is_missing(name, get)
        missing = cond if missing is None else missing | cond
    wrong = ~get("is_num_timestamp")
    for name in SENSOR_FIELDS[:-1]:
        wrong = wrong | ~is_string(name, get)
    not_numeric = None
    for name in MEASURES:
        bad = ~get(f"m_{name}")
        not_numeric = bad if not_numeric is None else not_numeric | bad
    ts_long, ts_double = get("l_timestamp"), get("d_timestamp")
    not_whole = ts_long.isNull() | (ts_long.cast("double") != ts_double) | get("s_timestamp").rlike(FRACTION)
    return first_reason(
        (~get("is_object"), "not_object"),
        (missing, "missing_field"),
        (wrong, "wrong_type"),
        (not_numeric, "not_numeric"),
        (not_whole, "not_whole"),
    )


def _typed(get=F.col) -> list[Column]:
    return [
        get("s_sensor_uuid").alias("sensor_uuid"),
        *[get(f"s_{m}").try_cast("double").alias(m) for m in MEASURES],
        get("l_timestamp").alias("timestamp"),
        epoch_seconds_to_instant(get("l_timestamp")).alias("event_time"),
    ]


def _ordinary_reading(payload: Column) -> Column:
    """A struct of the six fields' values if the payload has the ``ORDINARY`` form, else null."""
    shape = ", ".join(f"{name} {'bigint' if name == 'timestamp' else 'string'}" for name in SENSOR_FIELDS)
    return F.when(payload.rlike(ORDINARY), F.from_json(payload, shape))


def sensor_reading(payload: Column) -> Column:
    """The strict decode as a column function: a struct of the reading and ``reason``.

    Fields are null unless the payload is accepted (``reason`` null). Use it in
    a projection; to keep or drop rows by their verdict, ``decode_sensor``
    parses each payload once however the plan is rewritten.
    """
    found = F.struct(*value_facts(payload_values(payload, SENSOR_FIELDS), SENSOR_FIELDS, ["timestamp"]))
    checks = F.struct(*value_checks(found.getField, ["timestamp"], {m: DECIMAL_PATTERN for m in MEASURES}))

    def get(name: str) -> Column:
        return (checks if name.startswith(("is_num_", "m_")) else found).getField(name)

    reason = _reason(get)
    ok = reason.isNull()
    return F.struct(*[F.when(ok, c).alias(n) for c, n in zip(_typed(get), READING_COLUMNS)], reason.alias("reason"))


def decode_sensor(
    df: DataFrame,
    payload: str | Column = "payload",
    keep: list[str] | tuple[str, ...] = ("partition", "offset"),
    on_error: str = "drop",
) -> DataFrame:
    """Strictly decode sensor payload text into typed readings.

    ``keep`` columns of ``df`` lead the output, followed by the six reading
    fields and ``event_time``. ``on_error`` chooses what happens to rejected
    rows: ``drop`` leaves them out, ``flag`` keeps every row and adds
    ``reason`` (null when accepted), ``fail`` stops the job at the first one.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")
    keep = list(keep)
    col = F.col(payload) if isinstance(payload, str) else payload
    read = compute_once(df, keep, col.alias("_payload"), _ordinary_reading(col).alias("_read"))
    complete = F.when(~F.greatest(*[F.col("_read").getField(name).isNull() for name in SENSOR_FIELDS]), F.col("_read"))
    read = compute_once(read, [*keep, "_payload"], complete.alias("_ordinary"))
    facts = inspect_fields(
        read, F.when(F.col("_ordinary").isNull(), F.col("_payload")), [*keep, "_ordinary"], SENSOR_FIELDS,
        number_fields=["timestamp"], string_patterns={m: DECIMAL_PATTERN for m in MEASURES},
    )
    judged = compute_once(facts, facts.columns, F.when(F.col("_ordinary").isNull(), _reason()).alias("reason"))

    def value(name: str) -> Column:
        return F.coalesce(F.col("_ordinary").getField(name[2:]), F.col(name))

    typed = [F.col(k) for k in keep] + _typed(value)
    if on_error == "flag":
        ok = F.col("reason").isNull()
        flagged = [F.col(k) for k in keep] + [
            F.when(ok, c).alias(name) for c, name in zip(typed[len(keep):], READING_COLUMNS)
        ]
        return judged.select(*flagged, "reason")
    if on_error == "drop":
        return judged.filter(F.col("reason").isNull()).select(*typed)
    # Validation sits in a filter, so column pruning can never skip it.
    message = F.concat(
        F.lit("sensor message rejected: "),
        F.col("reason"),
        *(
            x
            for k in keep
            for x in (F.lit(f" {k}="), F.coalesce(F.col(k).cast("string"), F.lit("null")))
        ),
    )
    failing = F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
    return judged.filter(failing.cast("boolean")).select(*typed)


def decode_sensor_messages(log: DataFrame, on_error: str = "drop") -> DataFrame:
    """Decode a sensor message log: partition, offset, the reading and event_time."""
    return decode_sensor(
        log.select("partition", "offset", payload_text("value").alias("payload")),
        on_error=on_error,
    )


OUTCOME = "outcome"
ACCEPTED = "accepted"


def decode_outcomes(log: DataFrame) -> DataFrame:
    """Every message of a sensor log with its outcome, for one table split by outcome.

    Accepted messages carry their typed reading (``outcome = 'accepted'``);
    rejected ones carry their raw value, topic and broker time with the
    reason (``outcome`` = the reason). Partitioning a written table by
    ``outcome`` gives the readings table and the quarantine from one decode
    and one write. Columns: partition, offset, the reading fields, event_time,
    value, topic, broker_timestamp, reason, outcome.
    """
    raw = ["value", "topic", "partition", "offset", "broker_timestamp"]
    renamed = log.withColumnRenamed("timestamp", "broker_timestamp")
    flagged = decode_sensor(renamed.select(*raw, payload_text("value").alias("payload")), keep=raw, on_error="flag")
    rejected = F.col("reason").isNotNull()
    return flagged.select(
        "partition",
        "offset",
        *READING_COLUMNS,
        F.when(rejected, F.col("value")).alias("value"),
        F.when(rejected, F.col("topic")).alias("topic"),
        F.when(rejected, F.col("broker_timestamp")).alias("broker_timestamp"),
        "reason",
        F.coalesce(F.col("reason"), F.lit(ACCEPTED)).alias(OUTCOME),
    )


def sensor_rejects(log: DataFrame) -> DataFrame:
    """Every message the strict decode rejects: partition, offset, reason."""
    flagged = decode_sensor_messages(log, on_error="flag")
    return flagged.filter(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def plain_double_text(col: Column) -> Column:
    """A double as plain decimal text with at least one digit after the point.

    Uses the shortest digits that read back to the same double ("201.0",
    "21.5", "-40.0"). Spark prints very large or small doubles in scientific
    notation ("1.0E7", "1.5E-5"); those digits are kept and the point moved,
    so every finite double is spelled out exactly ("10000000.0", "0.000015").
    """
    short = col.cast("string")
    mantissa = F.substring_index(short, "E", 1)
    exponent = F.substring_index(short, "E", -1).cast("int")
    negative = mantissa.startswith("-")
    unsigned = F.regexp_replace(mantissa, "^-", "")
    digits = F.regexp_replace(unsigned, r"\.", "")
    point = F.length(F.substring_index(unsigned, ".", 1)) + exponent
    n = F.length(digits)
    spelled = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, n - point)))
    )
    spelled = F.regexp_replace(spelled, r"(\.[0-9]*?[0-9])0+$", "$1")
    spelled = F.when(negative, F.concat(F.lit("-"), spelled)).otherwise(spelled)
    return F.when(short.contains("E"), spelled).otherwise(short)


def encode_sensor(readings: DataFrame, keep: list[str] | tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Encode typed readings as compact wire JSON in the column ``value``.

    Keys come in wire order; measures are JSON strings, the timestamp a JSON integer.
    """
    body = F.struct(
        F.col("sensor_uuid"),
        *[plain_double_text(F.col(m)).alias(m) for m in MEASURES],
        F.col("timestamp"),
    )
    return readings.select(*keep, F.to_json(body).alias("value"))

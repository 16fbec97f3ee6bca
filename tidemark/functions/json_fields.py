"""Inspect the top-level fields of JSON payload text, parsing each payload once.

The strict decoders need, for every field, its JSON type and its value. The
payload is parsed once into a VARIANT and every field is looked up once. Each
step sits in a generator of its own: Catalyst pushes filters through projections by
substituting expressions, so a filter on a reject reason would otherwise
re-parse the text once for every field it touches. Predicates cannot cross a
generator. Within one generator an expression that is used twice is computed
twice, so whatever is used again comes from the generator before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Type names that ``schema_of_variant`` gives JSON numbers.
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
# Text that starts, after JSON white space, with an object.
OBJECT_START = r"^[ \t\n\r]*\{"
OBJECT_END = r"\}[ \t\n\r]*\z"


def _in_array(payload: Column) -> Column:
    """The payload parsed as the only element of an array, as the parser ignores what follows a complete value."""
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))


def _is_one_object(payload: Column, wrapped: Column) -> Column:
    """Whether the text is exactly one JSON object; ``wrapped`` is ``_in_array`` of it.

    Text with a bracket that could end the array early has to parse as the only member of an object too.
    """
    member = F.try_parse_json(F.concat(F.lit('{"a":'), payload, F.lit("}")))
    alone = F.variant_get(wrapped, "$[1]", "variant").isNull() & (~payload.contains("]") | member.isNotNull())
    return payload.rlike(OBJECT_START) & payload.rlike(OBJECT_END) & alone


def object_values(payload: Column, wrapped: Column, fields: list[str] | tuple[str, ...]) -> Column:
    """A struct with the value of each of ``fields`` as a VARIANT, or null unless the text is one JSON object."""
    shape = "struct<" + ", ".join(f"`{name}`: variant" for name in fields) + ">"
    return F.when(_is_one_object(payload, wrapped), F.try_variant_get(wrapped, "$[0]", shape))


def payload_values(payload: Column, fields: list[str] | tuple[str, ...]) -> Column:
    """``object_values`` of payload text as one expression; ``read_object`` parses each payload once."""
    return object_values(payload, _in_array(payload), fields)


def compute_once(df: DataFrame, keep: list[str] | tuple[str, ...], *columns: Column) -> DataFrame:
    """``keep`` columns and the named ``columns``, which later steps read without computing them again."""
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def read_object(
    df: DataFrame, payload: Column, keep: list[str] | tuple[str, ...], fields: list[str] | tuple[str, ...]
) -> DataFrame:
    """Per row: ``keep`` columns and ``_object``, the ``object_values`` of its payload, which is parsed once."""
    parsed = compute_once(df, keep, payload.alias("_text"), _in_array(payload).alias("_wrapped"))
    return compute_once(parsed, keep, object_values(F.col("_text"), F.col("_wrapped"), fields).alias("_object"))


def inspect_fields(
    df: DataFrame,
    payload: Column,
    keep: list[str] | tuple[str, ...],
    fields: list[str] | tuple[str, ...],
    number_fields: list[str] | tuple[str, ...] = (),
    string_patterns: dict[str, str] | None = None,
) -> DataFrame:
    """Per row: ``keep`` columns, whether the payload is one JSON object, and per field facts.

    Output columns: ``is_object``; for each name in ``fields``, ``t_<name>`` (the
    JSON type: null when absent, ``VOID`` for JSON null, ``STRING``, ``BIGINT``,
    ``DECIMAL(p,s)``, ``DOUBLE``, ``OBJECT<..>`` ...) and ``s_<name>`` (the
    value as text); for each name in ``number_fields`` also ``is_num_<name>``,
    ``l_<name>`` (as bigint, or null) and ``d_<name>`` (as double); for each
    ``name: pattern`` of ``string_patterns``, ``m_<name>``, whether the text
    matches the pattern and is a number that a double can hold.
    """
    values = value_facts(F.col("_object"), fields, number_fields)
    found = compute_once(read_object(df, payload, keep, fields), keep, *values)
    checks = value_checks(F.col, number_fields, string_patterns or {})
    return compute_once(found, found.columns, *checks) if checks else found


def value_facts(
    values: Column, fields: list[str] | tuple[str, ...], number_fields: list[str] | tuple[str, ...] = ()
) -> list[Column]:
    """The facts of ``inspect_fields`` that are read from ``object_values``, as named columns."""
    facts = [values.isNotNull().alias("is_object")]
    for name in fields:
        facts.append(F.schema_of_variant(values.getField(name)).alias(f"t_{name}"))
        facts.append(F.try_variant_get(values.getField(name), "$", "string").alias(f"s_{name}"))
    for name in number_fields:
        facts.append(F.try_variant_get(values.getField(name), "$", "bigint").alias(f"l_{name}"))
        facts.append(F.try_variant_get(values.getField(name), "$", "double").alias(f"d_{name}"))
    return facts


def value_checks(get, number_fields: list[str] | tuple[str, ...], string_patterns: dict[str, str]) -> list[Column]:
    """The facts of ``inspect_fields`` that follow from others, as named columns; ``get`` looks a fact up by name."""
    checks = []
    for name in number_fields:
        checks.append(F.coalesce(get(f"t_{name}").rlike(NUMBER_TYPES), F.lit(False)).alias(f"is_num_{name}"))
    for name, pattern in string_patterns.items():
        text = get(f"s_{name}")
        finite = F.abs(text.try_cast("double")) < float("inf")
        checks.append(F.coalesce(text.rlike(pattern) & finite, F.lit(False)).alias(f"m_{name}"))
    return checks


def is_missing(name: str, get=F.col) -> Column:
    """The field is absent or JSON null; ``get`` looks a fact up by name."""
    t = get(f"t_{name}")
    return t.isNull() | (t == F.lit("VOID"))


def is_string(name: str, get=F.col) -> Column:
    """The field is a JSON string; ``get`` looks a fact up by name."""
    return get(f"t_{name}") == F.lit("STRING")

"""Text helpers shared by the decoders: payload text, trimming and number shapes.

All helpers build Column expressions, so they stay inside whole-stage code
generation and apply to batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits, optional point and digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# A whole number: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Characters with code points up to 32: spaces, tabs, carriage returns and other controls.
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def payload_text(value: Column | str = "value") -> Column:
    """The message value bytes as UTF-8 text, unchanged; null stays null."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def trim_controls(col: Column) -> Column:
    """Remove leading and trailing characters with code points up to 32."""
    return F.regexp_replace(col, _EDGE_CONTROLS, "")


def is_decimal(col: Column) -> Column:
    """True when the text is a decimal number that a double can hold; false for null."""
    return F.coalesce(col.rlike(DECIMAL_PATTERN) & (F.abs(col.try_cast("double")) < float("inf")), F.lit(False))


def is_integer(col: Column) -> Column:
    """True when the text is a whole number; false for null."""
    return F.coalesce(col.rlike(INTEGER_PATTERN), F.lit(False))


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, or null when all pass.

    Each check is ``(failed, reason)``; ``failed`` may be null, which counts as
    passing.
    """
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr

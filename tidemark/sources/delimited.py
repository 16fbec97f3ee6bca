"""Delimited text with a header and inferred column types.

Two entry points read the same format:

* ``read_delimited_files`` reads files on disk with Spark's CSV reader
  (header, separator, ``inferSchema``).
* ``scan_delimited_lines`` reads text already landed as lines (file_name,
  line_no, line). Line 0 of each file holds the column names. Fields are
  split at every separator and kept as written: no trimming, no quote
  handling, an empty field is null.

Types are inferred from all non-empty values of a column in one aggregation
pass, combined on the map side; only one row of verdicts reaches the driver.
A column is ``int`` if every value is an integer within 32 bits, ``bigint``
within 64, ``double`` if every value is a decimal number, ``date`` if every
value is an ISO date (yyyy-MM-dd), ``boolean`` if every value is true or
false, else ``string``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN

log = logging.getLogger(__name__)

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def read_delimited_files(spark: SparkSession, path: str, sep: str = ";", infer: bool = True) -> DataFrame:
    """Delimited files on disk with a header, types inferred by Spark's CSV reader.

    Reading fails on a file whose header differs from the first one's; its values would land in the wrong columns.
    """
    return spark.read.csv(path, sep=sep, header=True, inferSchema=infer, enforceSchema=False)


def header_names(lines: DataFrame, sep: str = ";", line_col: str = "line") -> list[str]:
    """Column names from line 0 of the first file (by file name)."""
    first = lines.filter(F.col("line_no") == 0).orderBy("file_name").select(line_col).first()
    if first is None:
        raise ValueError("no header line (line 0) found")
    return first[0].split(sep)


def _fields(lines: DataFrame, names: list[str], sep: str, line_col: str) -> DataFrame:
    parts = F.split(F.col(line_col), _regex_literal(sep), -1)
    data = lines.filter(F.col("line_no") > 0)
    raw = [F.get(parts, i) for i in range(len(names))]
    return data.select(
        "file_name",
        "line_no",
        *[F.when(r != F.lit(""), r).alias(f"_f{i}") for i, r in enumerate(raw)],
    )


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def _column_type(f: Column) -> Column:
    """The inferred type name of one column of field texts (an aggregate)."""
    def all_of(cond: Column) -> Column:
        return F.coalesce(F.bool_and(F.when(f.isNotNull(), cond)), F.lit(True))

    is_int = all_of(f.rlike(INTEGER_PATTERN) & f.try_cast("int").isNotNull())
    is_long = all_of(f.rlike(INTEGER_PATTERN) & f.try_cast("bigint").isNotNull())
    is_double = all_of(f.rlike(DECIMAL_PATTERN))
    is_date = all_of(f.rlike(_ISO_DATE) & F.try_to_date(f, "yyyy-MM-dd").isNotNull())
    is_bool = all_of(f.isin("true", "false"))
    seen = F.count(f) > 0
    return (
        F.when(~seen, F.lit("string"))
        .when(is_int, F.lit("int"))
        .when(is_long, F.lit("bigint"))
        .when(is_double, F.lit("double"))
        .when(is_date, F.lit("date"))
        .when(is_bool, F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def inferred_schema_frame(lines: DataFrame, names: list[str], sep: str = ";", line_col: str = "line") -> DataFrame:
    """One row per column: position (1-based), column_name, spark_type."""
    fields = _fields(lines, names, sep, line_col)
    verdict = fields.agg(*[_column_type(F.col(f"_f{i}")).alias(f"_t{i}") for i in range(len(names))])
    rows = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("column_name"), F.col(f"_t{i}").alias("spark_type"))
            for i, n in enumerate(names)
        ]
    )
    return verdict.select(F.inline(rows))


def _typed(f: Column, type_name: str) -> Column:
    if type_name in ("int", "bigint", "double"):
        return f.try_cast(type_name)
    if type_name == "date":
        return F.try_to_date(f, "yyyy-MM-dd")
    if type_name == "boolean":
        return F.when(f == F.lit("true"), F.lit(True)).when(f == F.lit("false"), F.lit(False))
    return f


def scan_delimited_lines(
    lines: DataFrame,
    sep: str = ";",
    line_col: str = "line",
    keep_position: bool = False,
    types: list[str] | None = None,
) -> DataFrame:
    """The landed delimited text as typed rows, one per data line.

    With ``keep_position`` the columns file_name and line_no follow the data
    columns. ``types`` skips inference when the column types are known.
    """
    names = header_names(lines, sep, line_col)
    if types is None:
        inferred = inferred_schema_frame(lines, names, sep, line_col).orderBy("position").collect()
        types = [r["spark_type"] for r in inferred]
    fields = _fields(lines, names, sep, line_col)
    cols = [_typed(F.col(f"_f{i}"), t).alias(n) for i, (n, t) in enumerate(zip(names, types))]
    if keep_position:
        cols += [F.col("file_name"), F.col("line_no")]
    out = fields.select(*cols)
    log.info("inferred schema: %s", out.schema.simpleString())
    return out


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, in no set order (the scan stops once it has them)."""
    return df.limit(n)


def head_sorted(df: DataFrame, order: list[Column], n: int = 10, position_col: str = "position") -> DataFrame:
    """The first ``n`` rows under ``order``, numbered 1 to ``n``.

    Spark keeps only the top ``n`` of each partition before merging, so no
    full sort of the input happens.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))

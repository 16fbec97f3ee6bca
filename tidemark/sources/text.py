"""Text-line sources: folders of text files and tables of landed lines.

A text file stream (``read_text_stream``) yields one row per line, column
``value``, for every new file in a folder; this replaces a single socket with
any line source. Lines already landed as a table (file_name, line_no and the
line) read the same way as a Parquet stream with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sources.logs import ANY_AGE, read_parquet_stream


def landed_lines_schema(value_col: str = "line") -> T.StructType:
    return T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField(value_col, T.StringType()),
        ]
    )


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of the text files in ``folder``, one row per line (``value``)."""
    reader = spark.readStream.option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)


def read_landed_line_stream(
    spark: SparkSession, path: str, value_col: str = "line", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of landed lines (file_name, line_no, line) stored as Parquet, schema declared."""
    return read_parquet_stream(spark, path, landed_lines_schema(value_col), max_files_per_trigger)

"""Compare a Spark DataFrame with reference SQL run in DuckDB over the same tables.

Timestamps are compared as epoch microseconds (some event times lie past the
range of Python datetimes), decimals and doubles with a small relative
tolerance, and rows as multisets.
"""

from __future__ import annotations

import glob
import json
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(data_dir)
    desc = con.execute(f"DESCRIBE SELECT * FROM ({sql})").fetchall()
    cols = []
    for name, typ, *_ in desc:
        quoted = '"' + name.replace('"', '""') + '"'
        if typ.startswith("TIMESTAMP"):
            cols.append(f"epoch_us({quoted}) AS {quoted}")
        else:
            cols.append(quoted)
    rows = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return [d[0] for d in desc], rows


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        cols.append(c.alias(field.name))
    return df.columns, [tuple(r) for r in df.select(*cols).collect()]


def _norm(v, as_json: bool = False):
    if isinstance(v, (bytes, bytearray, memoryview)):
        v = bytes(v)
        return json.loads(v.decode("utf-8")) if as_json else v
    if as_json and isinstance(v, str):
        return json.loads(v)
    if isinstance(v, Decimal):
        return float(v)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if isinstance(v, float):
            key.append((1, 0.0 if math.isnan(v) else round(v, 6), ""))
        elif v is None:
            key.append((0, 0.0, ""))
        else:
            key.append((2, 0.0, json.dumps(v, sort_keys=True, default=str)))
    return key


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same(df: DataFrame, data_dir: str, sql: str, tol: float = 1e-9, json_cols=(), check_names=True):
    names, got = spark_rows(df)
    ref_names, want = duck_rows(data_dir, sql)
    if check_names:
        assert names == ref_names, f"columns differ: {names} vs {ref_names}"
    idx = {names.index(c) for c in json_cols}
    got = [tuple(_norm(v, i in idx) for i, v in enumerate(r)) for r in got]
    want = [tuple(_norm(v, i in idx) for i, v in enumerate(r)) for r in want]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b, tol) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs reference {bad[0][1]}"

"""Type inference for landed delimited text. The lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.plans.registry import registry_csv_preview
from tidemark.sources.delimited import inferred_schema_frame, read_delimited_files, scan_delimited_lines

LINES = [
    ("reg/a.csv", 0, "id;big;ratio;day;flag;name;empty;mixed;badday"),
    ("reg/a.csv", 1, "1;3000000000;0.5;2024-01-02;true;Lab Ω-3;;1;2024-02-30"),
    ("reg/a.csv", 2, "-2;4;-1;2023-12-31;false; padded ;;2.5;2024-01-01"),
    ("reg/a.csv", 3, ";;;;;;;;"),
]


def test_inference_and_scan(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no long, line string")
    names = LINES[0][2].split(";")
    types = {r["column_name"]: r["spark_type"] for r in inferred_schema_frame(lines, names).collect()}
    assert types == {
        "id": "int",
        "big": "bigint",
        "ratio": "double",
        "day": "date",
        "flag": "boolean",
        "name": "string",
        "empty": "string",
        "mixed": "double",
        "badday": "string",
    }
    rows = scan_delimited_lines(lines).collect()
    assert rows[0]["big"] == 3000000000 and rows[0]["day"] == dt.date(2024, 1, 2) and rows[0]["flag"] is True
    assert rows[1]["name"] == " padded " and rows[1]["empty"] is None
    assert all(v is None for v in rows[2])


def test_files_are_read_with_their_header_and_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id;ratio;name\n1;0.5;Lab Ω-3\n2;;\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("id;ratio;name\n3;2;north, upper\n", encoding="utf-8")
    found = read_delimited_files(spark, str(tmp_path))
    assert [t for _, t in found.dtypes] == ["int", "double", "string"]
    assert sorted(map(tuple, found.collect())) == [(1, 0.5, "Lab Ω-3"), (2, None, None), (3, 2.0, "north, upper")]


def test_files_with_another_header_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id;name\n1;first\n")
    (tmp_path / "b.csv").write_text("name;id\nsecond;2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_delimited_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("n", [0, 4, 25])
def test_preview_shows_up_to_ten_rows_and_the_schema(spark, tmp_path, capsys, n):
    lines = [("r.csv", 0, "sensor_uuid;floor")] + [("r.csv", i, f"s{i};{i}") for i in range(1, n + 1)]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/registry_lines.parquet")
    rows = {tuple(r) for r in registry_csv_preview(spark, str(tmp_path)).collect()}
    assert len(rows) == min(n, 10) and rows <= {(f"s{i}", i) for i in range(1, n + 1)}
    assert "sensor_uuid: string" in capsys.readouterr().out

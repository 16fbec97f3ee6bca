"""Wide price lines and sensor reading lines: scan, clean, reject, gate, parse.

All lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tidemark.operators import reading_lines
from tidemark.operators.windows import line_measures, window_rollup

PRICE_FILE = [
    ("a.csv", 0, "Date, AAPL , MSFT,volume"),
    ("a.csv", 1, "2021-05-07,  152.98 ,\t100.58,8725273"),
    ("a.csv", 2, "2021-05-10,156,99.87\r"),
    ("a.csv", 3, "2021-05-10,156,99.87\r"),
    ("b.csv", 0, "date,AAPL,MSFT"),
    ("b.csv", 1, "2021-05-11,n/a,102.49"),
    ("b.csv", 2, ""),
    ("b.csv", 3, "2021-05-12,158.71"),
    ("b.csv", 4, '2021-05-13,"155.31",104.08'),
    ("b.csv", 5, "2021-05-14,156.50,101.12"),
    ("c.csv", 0, "date,AAPL,MSFT"),
]


READING_LINES = [
    ("r.txt", 0, "probe-1a2b3c4d,2024-03-04 10:15:00,21.50,74.250"),
    ("r.txt", 1, "probe-1a2b3c4d , 2024-03-04T10:16:00Z , 22 , 75"),
    ("r.txt", 2, "PROBE-1A2B3C4D,2024-03-04 10:29:59,-3.5,70.0"),
    ("r.txt", 3, ""),
    ("r.txt", 4, "probe-1a2b3c4d,2024-03-04 10:15:00,21.50"),
    ("r.txt", 5, "probe-1a2b3c4d,2024-03-04 10:15:00,21.50,74.250,x"),
    ("r.txt", 6, " ,2024-03-04 10:15:00,21.50,74.250"),
    ("r.txt", 7, "probe-1a2b3c4d,2024-03-04T10:15:00,21.50,74.250"),
    ("r.txt", 8, "probe-1a2b3c4d,2024-02-30 10:15:00,21.50,74.250"),
    ("r.txt", 9, "probe-1a2b3c4d,2024-03-04 10:15:00,NaN,74.250"),
    ("r.txt", 10, "probe-1a2b3c4d,2024-03-04 10:15:00,21.5,--"),
]


def test_reading_lines(spark):
    lines = spark.createDataFrame(READING_LINES, "file_name string, line_no long, value string")
    parsed = {r["line_no"]: r for r in reading_lines.parse_lines(lines).collect()}
    assert sorted(parsed) == [0, 1, 2]
    assert parsed[1]["sensor_id"] == "probe-1a2b3c4d" and parsed[1]["temperature"] == 22.0
    assert parsed[1]["event_time"] == dt.datetime(2024, 3, 4, 10, 16)
    assert parsed[2]["sensor_id"] == "PROBE-1A2B3C4D"
    rejects = {r["line_no"]: r["reason"] for r in reading_lines.reject_lines(lines).collect()}
    assert rejects == {
        3: "field_count",
        4: "field_count",
        5: "field_count",
        6: "no_sensor",
        7: "bad_time",
        8: "bad_time",
        9: "bad_number",
        10: "bad_number",
    }
    avg = window_rollup(reading_lines.parse_lines(lines), ["sensor_id"], line_measures(), slide=None)
    rows = {(r["sensor_id"], r["start_time"]): r for r in avg.collect()}
    window = dt.datetime(2024, 3, 4, 10, 15)
    assert rows[("probe-1a2b3c4d", window)]["temp_avg"] == (21.5 + 22.0) / 2
    assert rows[("PROBE-1A2B3C4D", window)]["end_time"] == dt.datetime(2024, 3, 4, 10, 30)

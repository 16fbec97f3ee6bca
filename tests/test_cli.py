"""The command line lists the jobs and runs one."""

from __future__ import annotations

import os
import tempfile

from tidemark.cli import JOBS, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_run_writes_the_result(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "stats")
    assert main(["sensor_tumbling_avg", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0

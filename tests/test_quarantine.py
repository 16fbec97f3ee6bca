"""The batch quarantine split: one decoded table, readings and quarantine by outcome."""

from __future__ import annotations

import os
import tempfile

from tidemark.plans import sensor


def test_split_tables_match_decode_and_rejects(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    root = tempfile.mkdtemp(prefix="quarantine-") + "/run"
    counts = {r["outcome"]: r["messages"] for r in sensor.sensor_decode_quarantine(spark, data_dir, root).collect()}
    readings, quarantine = sensor.quarantine_tables(spark, f"{root}/decoded")
    assert readings.count() == counts["accepted"] == sensor.sensor_decode(spark, data_dir).count()
    assert readings.exceptAll(sensor.sensor_decode(spark, data_dir)).count() == 0
    rejects = sensor.sensor_decode_rejects(spark, data_dir)
    assert quarantine.select("partition", "offset", "reason").exceptAll(rejects).count() == 0
    assert quarantine.count() == rejects.count() == sum(v for k, v in counts.items() if k != "accepted")
    assert quarantine.filter("value is null and reason <> 'not_object'").count() == 0

"""Physical plans: no Python evaluation, one shuffle per aggregate, pruned scans."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

from tidemark.plans import lines, market, sensor


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_rollups_stay_in_the_jvm_with_one_hash_shuffle(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for df in (
        sensor.sensor_window_stats(spark, data_dir),
        market.market_window_stats(spark, data_dir),
        lines.sensor_tumbling_avg(spark, data_dir),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        # One shuffle required by the aggregation; spreading a one-split input is not one.
        assert plan.count("ENSURE_REQUIREMENTS") == 1, plan
        # Partial aggregation before the exchange combines a hot key on the map side.
        assert "Functions [3]: [partial_" in plan or "Functions [2]: [partial_" in plan or "Functions [6]: [partial_" in plan

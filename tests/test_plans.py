"""Physical plans: filters reach the scan, key picks limit per partition
before shuffling, and nothing runs as a Python UDF."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from marketlake.operators import loads, marts
from marketlake.sources.tables import read_landed


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_mart_plans(spark, data_dir):
    market = loads.load_market_batch(read_landed(spark, f"{data_dir}/sf0.001", "market_snapshots"))
    as_of = "2024-12-31 23:00:00"
    history = _plan(marts.price_history(market, as_of))
    assert "GreaterThanOrEqual(snapshot_time" in history
    assert "WindowGroupLimit" in history
    for df in (marts.coin_summary(market, as_of), marts.top_gainers(market, as_of), marts.market_overview(market, as_of)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_summary_frames_never_shuffle_on_the_coin_alone(spark, data_dir):
    market = loads.load_market_batch(read_landed(spark, f"{data_dir}/sf0.001", "market_snapshots"))
    plan = _plan(marts.coin_summary(market, "2024-12-31 23:00:00"))
    exchanges = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    window_inputs = [line for line in exchanges if "_block" in line or "_bucket" in line]
    assert window_inputs, plan

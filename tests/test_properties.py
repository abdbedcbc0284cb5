"""Properties: block-evaluated frames equal one window; results do not depend
on how the input is partitioned; loading twice equals loading once."""

from __future__ import annotations

import random
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake.functions.series import first_per_key, row_frame_aggregates
from marketlake.operators import loads, marts
from tests.compare import rows
from tests.rows import market, market_row, ts


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    sizes=st.lists(st.integers(min_value=1, max_value=150), min_size=1, max_size=4),
    block=st.sampled_from([31, 37, 64]),
    seed=st.integers(min_value=0, max_value=10_000),
)
def test_blocks_equal_one_window(spark, sizes, block, seed):
    rng = random.Random(seed)
    data = []
    for k, n in enumerate(sizes):
        for i in range(n):
            data.append((f"k{k}", rng.randrange(0, 500), f"s{rng.randrange(2)}", rng.randrange(-50, 50)))
    df = spark.createDataFrame(data, "k string, t long, s string, v long").dropDuplicates(["k", "t", "s"])
    df = df.withColumn("v", F.col("v").cast("decimal(12,2)"))
    aggs = [("a7", "sum", "v", 7), ("c7", "count", "v", 7), ("m30", "max", "v", 30)]
    got = row_frame_aggregates(df, ["k"], ["t", "s"], (F.col("t") / 50).cast("long"), aggs, block)
    w = Window.partitionBy("k").orderBy("t", "s")
    want = df.select(
        "*",
        F.sum("v").over(w.rowsBetween(-6, 0)).alias("a7"),
        F.count("v").over(w.rowsBetween(-6, 0)).alias("c7"),
        F.max("v").over(w.rowsBetween(-29, 0)).alias("m30"),
    )
    assert rows(got.select(*want.columns).collect()) == rows(want.collect())


def _snapshots(n=120):
    rng = random.Random(7)
    out = []
    for i in range(n):
        coin = f"c{rng.randrange(4)}"
        out.append(market_row(
            coin_id=coin, price=D(rng.randrange(1, 10_000)) / 100, price_change_24h=D(rng.randrange(-90, 90)),
            snapshot_time=ts(f"2024-06-{1 + rng.randrange(5):02d} {rng.randrange(24):02d}:00"),
            created_at=ts(f"2024-06-10 {rng.randrange(24):02d}:{rng.randrange(60):02d}")))
    return out


def test_results_do_not_depend_on_partitioning(spark):
    df = market(spark, *_snapshots())
    as_of = "2024-06-05 23:59:59"
    for op in (lambda m: marts.coin_summary(m, as_of, block_rows=32),
               lambda m: marts.price_history(m, as_of),
               lambda m: marts.top_gainers(m, as_of),
               lambda m: marts.volume_trends(m, as_of)):
        one = rows(op(loads.load_market_batch(df.coalesce(1))).collect())
        many = rows(op(loads.load_market_batch(df.repartition(7))).collect())
        assert one == many


def test_first_writes_are_idempotent(spark):
    df = market(spark, *_snapshots())
    once = loads.load_market_batch(df)
    twice = loads.load_market_batch(once.withColumn("created_at", F.lit(None).cast("timestamp")))
    assert rows(once.collect()) == rows(twice.collect())


def test_first_per_key_breaks_ties_on_every_column(spark):
    df = spark.createDataFrame([("a", 1, "y"), ("a", 1, "x"), ("a", 2, "a")], "k string, o int, r string")
    assert [tuple(r) for r in first_per_key(df, ["k"], ["o"]).collect()] == [("a", 1, "x")]

"""Loads account for every row, keep the state of coins current, and leave good rows alone."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlake.operators import coin_state, loads, marts
from marketlake.plans import jobs, loading
from marketlake.plans.ordering import ranked
from marketlake.plans.refresh import refresh_marts
from marketlake.plans.store import Warehouse
from marketlake.schemas import DAILY_SENTIMENT, PRICE_HISTORY
from tests.compare import rows
from tests.rows import candle_row, candles, market, market_row, run_logs, sentiment, sentiment_row, ts

AS_OF = "2024-06-30 00:00:00"


def snapshots(seed=1, n=120):
    """Made-up snapshots of a few coins that arrive out of order, some bad, some repeated."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        seen = ts("2024-05-20 00:00") + dt.timedelta(hours=rng.randrange(400))
        out.append(market_row(
            coin_id=rng.choice(["bitcoin", "a", "b", "c", None]), price=D(rng.randrange(-1, 50)), snapshot_time=seen,
            price_change_24h=rng.choice([None, D(rng.randrange(-9, 9))]), source=rng.choice(["x", "y"]),
            created_at=ts("2024-06-10 00:00") + dt.timedelta(minutes=i)))
    return out


def test_every_row_is_accounted_for(spark, warehouse):
    wh = Warehouse(spark, warehouse)
    first = market_row()
    batches = {
        "market": market(spark, first, first, market_row(price=None), market_row(coin_id="a")),
        "candles": candles(spark, candle_row(), candle_row(symbol=None)).drop("close"),
        "sentiment": sentiment(spark),
    }
    got = {r["batch"]: tuple(r)[1:] for r in jobs.load_raw(spark, wh, batches, AS_OF).collect()}
    assert got == {"market": (True, [], 4, 1, 1, 2), "candles": (False, ["close"], 2, 2, 0, 0), "sentiment": (True, [], 0, 0, 0, 0)}
    again = {r["batch"]: tuple(r)[3:] for r in jobs.load_raw(spark, wh, batches, AS_OF).collect()}
    assert again["market"] == (4, 1, 3, 0)
    rejected = spark.read.parquet(wh.path("rejected_market"))
    assert [r["failed_rules"] for r in rejected.collect()] == [["price_null"]] * 2  # each batch keeps its own
    assert {tuple(r["failed_rules"]) for r in spark.read.parquet(wh.path("rejected_candles")).collect()} == {("close_missing",)}
    audit = spark.read.parquet(wh.path("etl_run_logs")).collect()
    assert sorted((r["stage"], r["rows_processed"], r["rows_rejected"]) for r in audit) == [("load_raw", 0, 3), ("load_raw", 2, 3)]


@pytest.mark.parametrize("cuts", [[], [40, 41, 90]])
def test_coin_state_does_not_depend_on_the_loads(spark, warehouse, cuts):
    landed, wh, feed = snapshots(), Warehouse(spark, warehouse), loading.FEEDS["market"]
    for start, end in zip([0, *cuts], [*cuts, len(landed)]):
        loading.load_feed(wh, feed, market(spark, *landed[start:end]), AS_OF)
    loading.load_feed(wh, feed, market(spark, *landed[:60]), AS_OF)  # loading rows again changes nothing
    accepted = loads.load_market_batch(market(spark, *landed))
    state = loading.stored_coin_state(wh)
    assert rows(state.collect()) == rows(coin_state.coin_state(accepted).collect())
    assert rows(coin_state.overview(state, AS_OF).collect()) == rows(marts.market_overview(accepted, AS_OF).collect())
    for gainers, whole in ((True, marts.top_gainers), (False, marts.top_losers)):
        assert rows(coin_state.movers(state, AS_OF, gainers, 2).collect()) == rows(whole(accepted, AS_OF, 2).collect())


def test_a_load_that_failed_half_way_still_updates_the_state(spark, warehouse, monkeypatch):
    wh, feed = Warehouse(spark, warehouse), loading.FEEDS["market"]

    def away(*_):
        raise OSError("the store is away")

    with monkeypatch.context() as broken:
        broken.setattr(loading, "update_coin_state", away)
        with pytest.raises(OSError):
            loading.load_feed(wh, feed, market(spark, market_row()), AS_OF)
    assert loading.load_feed(wh, feed, market(spark, market_row(price=D(9))), AS_OF).processed == 0
    assert loading.stored_coin_state(wh).first()["price"] == D("7.25")


def test_a_first_load_writes_staged_rows_where_they_are(spark, warehouse, monkeypatch):
    wh, plans = Warehouse(spark, warehouse), []
    state = loading.update_coin_state
    monkeypatch.setattr(loading, "update_coin_state", lambda w, accepted: plans.append(accepted) or state(w, accepted))
    monkeypatch.setattr(Warehouse, "_write_counted", staticmethod(
        lambda df, *more, write=Warehouse._write_counted: plans.append(df) or write(df, *more)))
    loading.load_feed(wh, loading.FEEDS["market"], market(spark, *snapshots()), AS_OF)
    assert loading.stored_coin_state(wh).count() == 4
    logical = [df._jdf.queryExecution().analyzed().toString() for df in plans]
    assert len(logical) >= 4 and not any("Rebalance" in plan or "LeftSemi" in plan for plan in logical)



def test_refresh_keeps_days_before_the_first_changed_one(spark, warehouse):
    wh = Warehouse(spark, warehouse)
    days = [market_row(price=D(i), snapshot_time=ts("2024-01-01 12:00") + dt.timedelta(days=i)) for i in range(1, 40)]
    accepted = loads.load_market_batch(market(spark, *days))
    moods = loads.load_sentiment_batch(sentiment(spark, sentiment_row(timestamp=ts("2024-01-05 00:00"))))
    refresh_marts(spark, wh, accepted, moods, run_logs(spark), "2024-02-10 00:00:00")
    before = {r["snapshot_date"]: r for r in wh.read("price_history", PRICE_HISTORY).collect()}
    # A year later the lookback starts amid the stored days, whose moving means would come out short.
    refresh_marts(spark, wh, accepted, moods, run_logs(spark), "2025-01-20 00:00:00", since={"market": "2024-02-05"})
    assert {r["snapshot_date"]: r for r in wh.read("price_history", PRICE_HISTORY).where("snapshot_date < '2024-02-05'").collect()} == {
        d: r for d, r in before.items() if d < dt.date(2024, 2, 5)}
    assert wh.read("daily_sentiment", DAILY_SENTIMENT).count() == 1


def test_loads_read_the_months_of_the_batch_alone(spark, warehouse):
    wh, feed = Warehouse(spark, warehouse), loading.FEEDS["market"]
    loading.load_feed(wh, feed, market(spark, market_row(), market_row(snapshot_time=ts("2024-03-01 00:00"))), AS_OF)
    files = loading.stored_rows(wh, feed, months=["2024-03"])
    assert files.count() == 1
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2024-03" in plan.split("PartitionFilters")[1].split("]")[0]


def test_ranks_in_ranges_equal_one_window(spark, warehouse):
    rng = random.Random(2)
    frame = spark.createDataFrame([(i, rng.choice([None, *range(12)])) for i in range(500)], "id long, v long")
    order = [F.desc_nulls_first("v")]
    for ranking, whole in (("rank", F.rank()), ("dense_rank", F.dense_rank())):
        expected = frame.withColumn("r", whole.over(Window.orderBy(*order)).cast("long"))
        assert rows(ranked(frame, order, "r", f"{warehouse}/{ranking}", ranking).collect()) == rows(expected.collect())
    placed = ranked(frame, [*order, F.asc("id")], "r", f"{warehouse}/places").orderBy("r").collect()
    assert [r["r"] for r in placed] == list(range(1, 501)) and placed[0]["v"] is None
    assert ranked(frame.where("false"), order, "r", f"{warehouse}/none").collect() == []

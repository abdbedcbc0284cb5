"""Mart semantics on hand-built rows: frames, lookbacks, latest rows, ranks,
rounding and labels."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from marketlake.operators import loads, marts
from marketlake.plans import jobs
from marketlake.plans.store import Warehouse
from tests.rows import market, market_row, run_log_row, run_logs, sentiment, sentiment_row, ts

AS_OF = "2024-06-01 23:59:59"


def rows_for(spark, *rows):
    return loads.load_market_batch(market(spark, *rows))


def test_row_frames_count_snapshots(spark):
    snaps = [market_row(price=D(i), snapshot_time=ts(f"2024-06-01 0{i}:00")) for i in range(1, 9)]
    row = marts.coin_summary(rows_for(spark, *snaps), AS_OF).first()
    assert row["rolling_avg_7d"] == D("2.81250000")
    assert row["latest_price"] == D("8") and row["avg_price"] == D("4.5")


def test_frames_split_into_blocks_match_one_window(spark):
    snaps = [market_row(price=D(i % 17) + D("0.125"), snapshot_time=ts("2024-06-01 00:00")
                        + dt.timedelta(minutes=7 * i)) for i in range(150)]
    df = rows_for(spark, *snaps)
    whole = sorted(marts.coin_summary(df, AS_OF).collect())
    blocks = sorted(marts.coin_summary(df, AS_OF, block_rows=32).collect())
    assert whole == blocks


def test_single_row_has_no_volatility(spark):
    assert marts.coin_summary(rows_for(spark, market_row()), AS_OF).first()["volatility"] is None


def test_lookback_keeps_the_cutoff_instant(spark):
    cutoff = ts("2024-05-31 23:59:59")
    df = rows_for(spark, market_row(coin_id="in", snapshot_time=cutoff),
                  market_row(coin_id="out", snapshot_time=cutoff - dt.timedelta(microseconds=1)))
    got = [r["coin_id"] for r in marts.price_history(df, AS_OF, lookback_days=1).collect()]
    assert got == ["in"]


def test_older_change_stands_in_and_ties_extend_the_list(spark):
    rows = [market_row(coin_id="a", price_change_24h=D("30"), snapshot_time=ts("2024-06-01 10:00")),
            market_row(coin_id="a", price_change_24h=None, snapshot_time=ts("2024-06-01 11:00"))]
    rows += [market_row(coin_id=f"c{i}", price_change_24h=D(20 - i)) for i in range(8)]
    rows += [market_row(coin_id=t, price_change_24h=D(12)) for t in ("tie1", "tie2")]
    rows += [market_row(coin_id="low", price_change_24h=D(1))]
    rows += [market_row(coin_id="zero", price_change_24h=D(0))]
    got = {r["coin_id"]: r["rank_position"] for r in marts.top_gainers(rows_for(spark, *rows), AS_OF).collect()}
    assert len(got) == 11 and got["a"] == 1 and got["tie1"] == got["tie2"] == 10
    assert "zero" not in got and "low" not in got
    losers = marts.top_losers(rows_for(spark, *rows), AS_OF).collect()
    assert losers == []


def test_empty_market_still_gives_one_overview_row(spark):
    out = marts.market_overview(rows_for(spark, market_row()).limit(0), AS_OF).collect()
    assert len(out) == 1 and out[0]["coin_count"] == 0 and out[0]["total_market_cap"] is None
    assert out[0]["snapshot_date"] == dt.date(2024, 6, 1)


def test_dominance(spark):
    df = rows_for(spark, market_row(market_cap=D("300")),
                  market_row(coin_id="ethereum", market_cap=D("100")),
                  market_row(coin_id="x", market_cap=D("200")))
    row = marts.market_overview(df, AS_OF).first()
    assert (row["btc_dominance"], row["eth_dominance"], row["coin_count"]) == (D("50.00"), D("16.67"), 3)


def test_rename_within_a_day_keeps_the_later_label(spark):
    df = rows_for(spark, market_row(symbol="OLD", snapshot_time=ts("2024-06-01 01:00")),
                  market_row(symbol="NEW", snapshot_time=ts("2024-06-01 02:00")))
    out = marts.coin_summary(df, AS_OF).collect()
    assert [r["symbol"] for r in out] == ["NEW"]
    assert [r["symbol"] for r in marts.price_history(df, AS_OF).collect()] == ["NEW"]


def test_nulls_rank_first(spark, warehouse):
    df = rows_for(spark, market_row(coin_id="n", price_change_24h=None),
                  market_row(coin_id="two", price_change_24h=D(2)),
                  market_row(coin_id="one", price_change_24h=D(1)))
    got = {r["coin_id"]: r["gainer_rank"] for r in jobs.market_ranking(Warehouse(spark, warehouse), df).collect()}
    assert got == {"n": 1, "two": 2, "one": 3}


def test_greater_source_is_latest_at_one_instant(spark):
    df = rows_for(spark, market_row(source="a", price=D(1)), market_row(source="b", price=D(2)))
    assert marts.price_history(df, AS_OF).first()["close_price"] == D(2)


def test_sentiment_label_from_unrounded_mean(spark):
    df = loads.load_sentiment_batch(sentiment(spark, *[
        sentiment_row(index_value=v, source=str(i)) for i, v in enumerate((25, 25, 26))]))
    row = marts.daily_sentiment(df, AS_OF).first()
    assert (row["avg_index"], row["classification"]) == (D("25.00"), "Fear")


def test_sentiment_half_rounds_up(spark):
    df = loads.load_sentiment_batch(sentiment(spark, sentiment_row(index_value=25, source="a"),
                                              sentiment_row(index_value=26, source="b")))
    assert marts.daily_sentiment(df, AS_OF).first()["avg_index"] == D("26.00")


def test_runs_are_log_rows(spark):
    df = run_logs(spark, run_log_row(status="success"), run_log_row(log_id=2, status="failed"),
                  run_log_row(log_id=3, status="skipped", execution_time=None))
    row = marts.run_health(df, AS_OF).first()
    assert (row["total_runs"], row["successful_runs"], row["failed_runs"]) == (3, 1, 1)
    assert row["avg_execution_time"] == D("1.50")


def test_volume_change_guards(spark):
    def day(d, v):
        return market_row(volume=D(v), snapshot_time=ts(f"2024-05-{d} 12:00"))

    zero_then_five = rows_for(spark, day(28, "0"), day(29, "5"))
    got = [r["volume_change_pct"] for r in marts.volume_trends(zero_then_five, AS_OF).orderBy("snapshot_date").collect()]
    assert got == [None, None]
    huge = rows_for(spark, day(28, "0.01"), day(29, "1000"), day(30, "1100"))
    got = [r["volume_change_pct"] for r in marts.volume_trends(huge, AS_OF).orderBy("snapshot_date").collect()]
    assert got == [None, None, D("10.0000")]

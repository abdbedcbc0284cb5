"""Candle repair and gaps, price comparison, risk and forecasts on hand-built rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal as D

import pytest

from marketlake.operators import analysis, loads
from marketlake.operators.candles import final_versions, missing_hours
from marketlake.plans import jobs, loading
from marketlake.plans.store import Warehouse
from marketlake.schemas import LANDED
from tests.rows import candle_row, candles, market, market_row, ts

AS_OF = "2024-06-30 00:00:00"


def watched(spark, *rows):
    return spark.createDataFrame([(c, p, ts(t)) for c, p, t in rows], LANDED["watchlist"])


def test_repair_corrects_open_candles_once(spark, warehouse):
    opened = candle_row(close=D(7), volume=D(1), created_at=ts("2024-06-01 12:10"))
    final = candle_row(created_at=ts("2024-06-01 13:10"))
    invalid = candle_row(close=D(99), created_at=ts("2024-06-02 00:00"))  # above its high
    other = candle_row(timestamp=ts("2024-07-01 00:00"))
    landed, wh, feed = candles(spark, opened, final, invalid, other, other), Warehouse(spark, warehouse), loading.FEEDS["candles"]
    loading.load_feed(wh, feed, landed, AS_OF)
    repairs = jobs.repair_open_candles(wh, landed, AS_OF).collect()
    assert [(r["close"], r["volume"], r["stored_close"], r["stored_volume"]) for r in repairs] == [(D("7.25"), D(12), D(7), D(1))]
    loading.load_feed(wh, feed, landed, AS_OF)
    assert jobs.repair_open_candles(wh, landed, AS_OF).collect() == []
    assert sorted(r["close"] for r in loading.stored_rows(wh, feed).collect()) == [D("7.25"), D("7.25")]
    assert sorted(r["close"] for r in loading.stored_rows(wh, feed, layer="raw").collect()) == [D(7), D("7.25")]


def test_missing_hours_are_joined_to_runs(spark):
    held = candles(spark, *[candle_row(timestamp=ts(f"2024-06-0{d} {h}:00")) for d, h in ((1, "02"), (1, "03"), (1, "05"))],
                   candle_row(symbol="X", timestamp=ts("2024-06-02 06:30")))
    pairs = watched(spark, ("bitcoin", "BTCUSDT", "2024-06-01 00:40"), ("late", "NEW", "2024-06-03 00:00"),
                    ("x", "X", "2024-06-02 06:59"), ("none", None, "2024-01-01 00:00"), ("y", "Y", "2024-06-02 06:00"))
    got = sorted(tuple(r) for r in missing_hours(held, pairs, "2024-06-02 06:30:00").selectExpr(
        "pair", "date_format(gap_start, 'dd HH')", "date_format(gap_end, 'dd HH')", "hours", "requests").collect())
    assert got == [("BTCUSDT", "01 00", "01 01", 2, 1), ("BTCUSDT", "01 04", "01 04", 1, 1),
                   ("BTCUSDT", "01 06", "02 06", 25, 2), ("Y", "02 06", "02 06", 1, 1)]


def test_prices_are_compared_within_their_hour(spark):
    prices = market(spark, *[market_row(price=D(p), snapshot_time=ts(f"2024-06-01 {t}")) for p, t in (
        ("7.25", "12:59"), ("6.5", "12:00"), ("8", "12:30"), ("8", "13:00"))])
    found = analysis.reconcile_prices(loads.load_market_batch(prices), final_versions(candles(spark, candle_row())),
                                      watched(spark, ("bitcoin", "BTCUSDT", "2024-01-01 00:00"))).first()
    assert (found["comparisons"], found["outside"]) == (3, 1)
    assert math.isclose(found["max_gap_pct"], 0.75 / 7.25 * 100) and math.isclose(found["mean_gap_pct"], 1.5 / 7.25 * 100 / 3)


def closes(spark, **coins):
    """One snapshot per day and coin; None leaves a day out."""
    return loads.load_market_batch(market(spark, *[
        market_row(coin_id=c, price=D(str(p)), snapshot_time=ts("2024-03-01 12:00") + dt.timedelta(days=i))
        for c, prices in coins.items() for i, p in enumerate(prices) if p is not None]))


def test_risk_of_hand_computed_coins(spark):
    got = {r["coin_id"]: r for r in analysis.coin_risk(closes(
        spark, bitcoin=[100, 110, 99, 99], twin=[10, 11, 9.9, 9.9], gap=[10, None, 5, 0], steady=[1, 2, 4, 8], one=[0])).collect()}
    returns = [0.1, -0.1, 0.0]
    assert math.isclose(got["bitcoin"]["volatility"], math.sqrt(sum(r * r for r in returns) / 2))
    assert math.isclose(got["twin"]["max_drawdown_pct"], 10) and math.isclose(got["twin"]["btc_correlation"], 1)
    assert (got["gap"]["days"], got["gap"]["volatility"], got["gap"]["max_drawdown_pct"]) == (3, None, 100)
    assert got["steady"]["btc_correlation"] is None and got["steady"]["volatility"] == 0
    assert tuple(got["one"])[1:] == (1, None, 0, None)


@pytest.mark.parametrize("changed", [35, 40])
def test_forecasts_see_no_later_day(spark, changed):
    rng = random.Random(3)
    prices = [round(100 * math.exp(rng.gauss(0, 0.05)), 2) for _ in range(45)]  # moves are undone, so a trend helps
    altered = prices[:changed] + [p * 3 for p in prices[changed:]]

    def predicted(series):
        model = analysis.forecast_model(closes(spark, a=series, young=series[:20]), "2024-04-14")
        rows = analysis.price_forecast(model, "2024-04-14").orderBy("snapshot_date").collect()
        return model, [(r["snapshot_date"], r["predicted"]) for r in rows]

    model, whole = predicted(prices)
    assert [d for d, _ in whole] == [dt.date(2024, 3, 31) + dt.timedelta(days=i) for i in range(16)]
    assert predicted(altered)[1][: changed - 29] == whole[: changed - 29]
    errors = {r["forecast"]: r["error"] for r in analysis.forecast_errors(model, "2024-04-14").collect()}
    assert errors["trend"] <= errors["latest close"] * 1.1

"""Backfills equal the single-day marts recomputed from scratch for each day."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from marketlake.operators import history, loads, marts
from tests.rows import market, market_row, ts

# Four coins over six days with gaps; bitcoin stops after day 3.
SCHEDULE = {
    "bitcoin": [(1, "100", "2"), (2, "110", "-1"), (3, "120", None)],
    "ethereum": [(1, "50", "-3"), (4, "60", "4"), (6, "55", "1")],
    "coin-a": [(2, "10", "5"), (2, "11", "6"), (5, "12", "-2")],
    "coin-b": [(3, "1", "0"), (6, "2", "-7")],
}


def rows(spark):
    out = []
    for coin, snaps in SCHEDULE.items():
        for i, (day, cap, change) in enumerate(snaps):
            out.append(market_row(
                coin_id=coin, symbol=coin[:3].upper(), market_cap=D(cap), volume=D(cap) * 2,
                price=D(cap) / 10, price_change_24h=D(change) if change is not None else None,
                snapshot_time=ts(f"2024-06-0{day} 1{i}:00")))
    return loads.load_market_batch(market(spark, *out))


def day_end(day: int) -> str:
    return f"2024-06-0{day} 23:59:59.999999"


def before(df, day: int):
    return df.where(F.col("snapshot_time") < F.lit(f"2024-06-0{day + 1} 00:00:00").cast("timestamp"))


def test_overview_history_matches_each_day(spark):
    df = rows(spark)
    got = {r["snapshot_date"]: r for r in history.market_overview_history(spark, df).collect()}
    assert sorted(got) == [dt.date(2024, 6, d) for d in range(1, 7)]
    for day in range(1, 7):
        expected = marts.market_overview(before(df, day), day_end(day)).first()
        assert got[dt.date(2024, 6, day)] == expected, day


def test_movers_history_matches_each_day(spark):
    df = rows(spark)
    got = history.movers_history(spark, df, k=2).collect()
    for day in range(1, 7):
        for side, mart in (("gainer", marts.top_gainers), ("loser", marts.top_losers)):
            expected = sorted(tuple(r) for r in mart(before(df, day), day_end(day), 2).collect())
            actual = sorted(
                (r["coin_id"], r["symbol"], r["coin_name"], r["price"], r["price_change_24h"],
                 r["market_cap"], r["volume"], r["rank_position"], r["snapshot_date"])
                for r in got if r["side"] == side and r["snapshot_date"] == dt.date(2024, 6, day))
            assert actual == expected, (day, side)

"""The response archive and the price history that late rows change, on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from marketlake.operators import loads, marts
from marketlake.plans import archive, loading, price_updates
from marketlake.plans.store import Warehouse
from marketlake.schemas import FEED_RESPONSES, PRICE_HISTORY
from tests.rows import market, market_row, ts

AS_OF = "2024-06-30 00:00:00"


def landed(spark, *rows):
    """Responses (id, feed, fetch time, status, body), all made up for the test."""
    return spark.createDataFrame(
        [(i, api, api, ts(at), status, D("0.5"), body) for i, api, at, status, body in rows], FEED_RESPONSES)


def test_archive_keeps_each_body_once_and_restores_every_response(spark, warehouse):
    rows = [(1, "klines", "2024-06-01 23:59", "success", "[]"), (2, "klines", "2024-06-02 00:00", "success", "[]"),
            (3, "trending", "2024-06-01 10:00", "failed", None), (4, "trending", "2024-06-01 10:00", "success", ""),
            (5, "trending", "2024-06-01 10:00", "success", "[]"), (6, "a/b=c ", "2024-06-02 09:00", "success", "é [] ")]
    responses, wh = landed(spark, *rows), Warehouse(spark, warehouse)
    later = responses.where("fetched_at >= '2024-06-02'")
    assert archive.archive_responses(wh, responses.where("fetched_at < '2024-06-02'")) == 4
    with pytest.raises(RuntimeError):
        archive.check_archive(wh, responses)
    assert archive.archive_responses(wh, later) == 2
    assert archive.archive_responses(wh, responses) == archive.archive_responses(wh, responses.limit(0)) == 0
    archive.check_archive(wh, responses)
    assert sorted(archive.restored_responses(wh).collect()) == sorted(responses.collect())
    got = {(r["api_name"], r["fetch_date"].day): tuple(r)[2:] for r in archive.archive_summary(wh).collect()}
    assert got == {("klines", 1): (1, 0, 0, 0), ("klines", 2): (1, 0, 0, 0), ("trending", 1): (3, 1, 2, 2),
                   ("a/b=c ", 2): (1, 0, 1, 6)}


def test_late_rows_change_their_day_and_the_means_after_it(spark, warehouse):
    wh, feed = Warehouse(spark, warehouse), loading.FEEDS["market"]

    def snapshot(day, price, coin="bitcoin", **more):
        at = ts("2024-01-01 12:00") + dt.timedelta(days=day)
        return market_row(coin_id=coin, price=D(price), snapshot_time=at, created_at=at, **more)

    def load(*rows):
        batch = market(spark, *rows)
        loading.load_feed(wh, feed, batch, AS_OF)
        return {(r["coin_id"], (r["snapshot_date"] - dt.date(2024, 1, 1)).days)
                for r in price_updates.update_price_history(wh, batch).collect()}

    days = range(0, 160, 2)  # every other day has data
    first = [snapshot(d, 10 + d, coin) for d in days for coin in ("bitcoin", "other")]
    assert load(*first) == {(coin, d) for d in days for coin in ("bitcoin", "other")}
    late = [snapshot(41, 500), snapshot(158, 1, "other", source="second_api")]
    invalid, again = snapshot(3, -1, "other"), snapshot(10, 999, "other")
    assert load(*late, invalid, again) == {("bitcoin", 41), *(("bitcoin", d) for d in range(42, 100, 2)), ("other", 158)}
    assert load(*late, invalid, again) == set()
    whole = marts.price_history(loads.load_market_batch(market(spark, *first, *late)), None, None)
    stored = wh.read("price_history", PRICE_HISTORY)
    assert sorted(stored.collect()) == sorted(whole.select(*PRICE_HISTORY.fieldNames()).collect())

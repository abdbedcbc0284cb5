"""Cleaning and first-write-wins loads: empty, new, known and partly new batches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from marketlake.operators import clean, loads
from marketlake.plans import loading
from marketlake.plans.store import Warehouse
from marketlake.schemas import MARKET_COLUMNS
from tests.rows import market, market_row, sentiment, sentiment_row, ts, two_coins

AS_OF = "2024-06-02 00:00:00"


def test_clean_market_projects_and_stamps(spark):
    out = clean.clean_market(two_coins(spark), AS_OF)
    assert out.columns == [*MARKET_COLUMNS, "processed_time"]
    assert out.count() == 2
    assert out.first()["processed_time"] == dt.datetime(2024, 6, 2)


def test_clean_market_coerces_text(spark):
    df = two_coins(spark).withColumn("price", F.lit(" 7.5")).withColumn(
        "price_change_24h", F.lit("none"))
    row = clean.clean_market(df, AS_OF).first()
    assert row["price"] == D("7.5") and row["price_change_24h"] is None


def test_clean_market_drops_missing_price_keeps_missing_volume(spark):
    df = market(spark, market_row(), market_row(coin_id="x", price=None),
                market_row(coin_id="y", volume=None))
    assert sorted(r["coin_id"] for r in clean.clean_market(df, AS_OF).collect()) == ["bitcoin", "y"]


def test_clean_market_empty(spark):
    assert clean.clean_market(two_coins(spark).limit(0), AS_OF).count() == 0


def test_zoned_text_times_become_utc(spark):
    df = two_coins(spark).limit(1).withColumn("snapshot_time", F.lit("2024-06-01T23:30:00-02:00"))
    row = clean.clean_market(df, AS_OF).select(F.to_date("snapshot_time").alias("d")).first()
    assert row["d"] == dt.date(2024, 6, 2)


def test_clean_sentiment_rounds_text(spark):
    df = sentiment(spark, sentiment_row()).withColumn("index_value", F.lit("30.5"))
    assert clean.clean_sentiment(df, AS_OF).first()["index_value"] == 31


def test_first_write_wins_within_a_batch(spark):
    early = market_row(price=D("100"), created_at=ts("2024-06-01 12:00:01"))
    late = market_row(price=D("90"), created_at=ts("2024-06-01 13:00:00"))
    tie = market_row(price=D("80"), created_at=ts("2024-06-01 12:00:01"))
    out = loads.load_market_batch(market(spark, late, early, tie)).collect()
    assert [r["price"] for r in out] == [D("80")]


def _load(spark, wh, rows, label):
    return loading.load_feed(wh, loading.FEEDS["market"], market(spark, *rows), AS_OF,
                             batch_label=label)


def test_stored_keys_are_never_updated(spark, warehouse):
    wh = Warehouse(spark, warehouse)
    first = _load(spark, wh, [market_row()], "a")
    assert (first.raw, first.processed, first.rejected) == (1, 1, 0)
    revised = _load(spark, wh, [market_row(price=D("1"), created_at=ts("2024-06-02 00:00"))], "b")
    assert (revised.raw, revised.processed) == (0, 0)
    stored = loading.stored_rows(wh, loading.FEEDS["market"]).collect()
    assert [r["price"] for r in stored] == [D("7.25")]


def test_only_new_keys_are_inserted(spark, warehouse):
    wh = Warehouse(spark, warehouse)
    _load(spark, wh, [market_row()], "a")
    later = market_row(snapshot_time=ts("2024-06-01 13:00"))
    result = _load(spark, wh, [market_row(), later], "b")
    assert result.processed == 1
    assert loading.stored_rows(wh, loading.FEEDS["market"]).count() == 2


def test_empty_batch_inserts_nothing(spark, warehouse):
    wh = Warehouse(spark, warehouse)
    result = _load(spark, wh, [], "a")
    assert (result.raw, result.processed, result.rejected) == (0, 0, 0)


def test_rejected_rows_are_quarantined_with_rules(spark, warehouse):
    wh = Warehouse(spark, warehouse)
    result = _load(spark, wh, [market_row(), market_row(coin_id="x", price=D("-5"))], "a")
    assert result.rejected == 1
    q = spark.read.parquet(wh.path("rejected_market")).collect()
    assert [r["failed_rules"] for r in q] == [["price_negative"]]
    again = _load(spark, wh, [market_row(), market_row(coin_id="x", price=D("-5"))], "a")
    assert again.rejected == 1 and spark.read.parquet(wh.path("rejected_market")).count() == 1


def test_pieces_in_arrival_order_equal_one_batch(spark, warehouse):
    rows = [market_row(coin_id=f"c{i % 3}", snapshot_time=ts(f"2024-06-01 1{i % 4}:00"),
                       price=D(i + 1), created_at=ts(f"2024-06-02 0{i}:00")) for i in range(8)]
    whole = loads.load_market_batch(market(spark, *rows))
    wh = Warehouse(spark, warehouse)
    _load(spark, wh, rows[:4], "a")
    _load(spark, wh, rows[4:], "b")
    got = sorted(loading.stored_rows(wh, loading.FEEDS["market"]).collect())
    assert got == sorted(whole.collect())


def test_upsert_overwrites_measures_and_keeps_labels(spark):
    stored = spark.createDataFrame(
        [("a", dt.date(2024, 6, 1), "Old", D("1")), ("b", dt.date(2024, 6, 1), "B", D("2"))],
        "coin_id string, snapshot_date date, coin_name string, avg_price decimal(24,8)")
    fresh = spark.createDataFrame(
        [("a", dt.date(2024, 6, 1), "New", None), ("c", dt.date(2024, 6, 1), "C", D("3"))],
        "coin_id string, snapshot_date date, coin_name string, avg_price decimal(24,8)")
    got = {r["coin_id"]: (r["coin_name"], r["avg_price"]) for r in
           loads.upsert(stored, fresh, ["coin_id", "snapshot_date"], ["coin_name"]).collect()}
    assert got == {"a": ("Old", None), "b": ("B", D("2")), "c": ("C", D("3"))}


def test_replacing_a_day_with_nothing_clears_it(spark, warehouse):
    wh = Warehouse(spark, warehouse)
    day = spark.createDataFrame([("a", dt.date(2024, 6, 1)), ("b", dt.date(2024, 6, 2))],
                                "coin_id string, snapshot_date date")
    wh.replace_partition("movers", day.where("coin_id = 'a'"), "snapshot_date", "2024-06-01")
    wh.replace_partition("movers", day.where("coin_id = 'b'"), "snapshot_date", "2024-06-02")
    assert wh.replace_partition("movers", day.limit(0), "snapshot_date", "2024-06-02") == 0
    left = spark.read.parquet(wh.path("movers")).collect()
    assert [(r["coin_id"], str(r["snapshot_date"])) for r in left] == [("a", "2024-06-01")]


def test_sentiment_revisions_are_ignored(spark):
    first = sentiment_row(index_value=40, created_at=ts("2024-06-01 01:00"))
    revised = sentiment_row(index_value=10, created_at=ts("2024-06-02 01:00"))
    out = loads.load_sentiment_batch(sentiment(spark, revised, first)).collect()
    assert [r["index_value"] for r in out] == [40]


def test_constraints_abort_a_bad_processed_batch(spark):
    import pytest

    from marketlake.operators import rules

    ok = loads.load_market_batch(two_coins(spark))
    rules.enforce_constraints(ok, "market")
    dup = ok.unionByName(ok)
    with pytest.raises(rules.ConstraintViolation, match="key_unique:key=2"):
        rules.enforce_constraints(dup, "market")

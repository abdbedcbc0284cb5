"""Validation: rule cases per feed, missing columns, and NULL handling."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from marketlake.operators import rules
from tests.rows import candle_row, candles, market, market_row, sentiment, sentiment_row, two_coins


def split(df):
    v = df.where("is_valid").count()
    return v, df.count() - v


def test_unchanged_market_rows_are_valid(spark):
    assert split(rules.validate_market(two_coins(spark))) == (2, 0)


def test_each_market_rule_rejects_one_row(spark):
    for bad in (dict(price=D("-0.00000001")), dict(coin_id=None), dict(market_cap=D("-0.01")), dict(volume=None)):
        df = market(spark, market_row(), market_row(coin_id="ethereum", **bad) if "coin_id" not in bad
                    else market_row(**bad))
        assert split(rules.validate_market(df)) == (1, 1)


def test_every_price_negative(spark):
    df = two_coins(spark).withColumn("price", (-F.col("price")).cast("decimal(24,8)"))
    assert split(rules.validate_market(df)) == (0, 2)


def test_zero_passes_and_null_breaks_only_its_null_rule(spark):
    df = market(spark, market_row(price=D("0")), market_row(coin_id="x", price=None))
    got = {r["coin_id"]: r["failed_rules"] for r in rules.validate_market(df).collect()}
    assert got == {"bitcoin": [], "x": ["price_null"]}


def test_rows_breaking_different_rules_name_their_own(spark):
    df = market(spark, market_row(volume=D("-1")), market_row(coin_id="x", symbol=None, price=D("-2")))
    got = {r["coin_id"]: r["failed_rules"] for r in rules.validate_market(df).collect()}
    assert got == {"bitcoin": ["volume_negative"], "x": ["symbol_null", "price_negative"]}


def test_empty_symbol_is_not_null(spark):
    df = market(spark, market_row(symbol=""))
    assert split(rules.validate_market(df)) == (1, 0)


def test_valid_plus_rejected_equals_input(spark):
    df = market(spark, market_row(), market_row(price=None), market_row(volume=D("-3")))
    v = rules.validate_market(df)
    assert rules.valid_rows(v).count() + rules.rejected_rows(v).count() == df.count()


def test_candle_rules(spark):
    assert split(rules.validate_candles(candles(spark, candle_row()))) == (1, 0)
    hl = rules.validate_candles(candles(spark, candle_row(high=D("6.5"), low=D("7.5"))))
    assert hl.first()["failed_rules"] == ["high_below_low", "close_out_of_range"]
    vol = rules.validate_candles(candles(spark, candle_row(volume=D("-0.0001"))))
    assert vol.first()["failed_rules"] == ["volume_negative"]
    above = rules.validate_candles(candles(spark, candle_row(close=D("7.50000001"))))
    assert above.first()["failed_rules"] == ["close_out_of_range"]
    open_high = rules.validate_candles(candles(spark, candle_row(open=D("8"))))
    assert open_high.first()["is_valid"]
    nulls = rules.validate_candles(candles(spark, candle_row(open=None, close=None)))
    assert nulls.first()["failed_rules"] == ["open_null", "close_null"]


def test_sentiment_range_is_inclusive(spark):
    df = sentiment(spark, *[sentiment_row(index_value=v, source=str(v)) for v in (0, 100, 101, -1)],
                   sentiment_row(index_value=None, source="n"))
    got = {r["source"]: r["failed_rules"] for r in rules.validate_sentiment(df).collect()}
    assert got == {"0": [], "100": [], "101": ["index_out_of_range"],
                   "-1": ["index_out_of_range"], "n": ["index_null"]}


def test_require_columns(spark):
    df = two_coins(spark)
    out = rules.require_columns(spark, {
        "market": df.drop("price"),
        "candles": candles(spark, candle_row()).drop("close"),
        "sentiment": sentiment(spark, sentiment_row()).select("index_value"),
    })
    got = {r["batch"]: (r["is_valid"], r["missing"]) for r in out.collect()}
    assert got == {
        "market": (False, ["price"]),
        "candles": (False, ["close"]),
        "sentiment": (False, ["classification", "timestamp", "source"]),
    }
    empty = rules.require_columns(spark, {"market": spark.range(0).drop("id")}).first()
    assert not empty["is_valid"]
    ok = rules.require_columns(spark, {"market": df.limit(0)}).first()
    assert ok["is_valid"] and ok["missing"] == []


def test_spike_threshold_is_strict(spark):
    df = market(spark, *[market_row(coin_id=str(c), price_change_24h=c) for c in
                         (D("50"), D("-50"), D("50.0001"), D("-60"), None, D("10"))])
    got = sorted(r["coin_id"] for r in rules.flag_price_spikes(df).collect())
    assert got == ["-60", "50.0001"]


def test_validation_report_counts(spark):
    m = market(spark, market_row(price=None), market_row(coin_id="a", price=D("-1"), volume=D("-1")),
               market_row(coin_id="b", price_change_24h=D("70")))
    c = candles(spark, candle_row())
    s = sentiment(spark, sentiment_row(index_value=101))
    got = {(r["batch"], r["rule"]): (r["severity"], r["rows"])
           for r in rules.validation_report(m, c, s).collect()}
    assert got == {
        ("market", "price_null"): ("error", 1),
        ("market", "price_negative"): ("error", 1),
        ("market", "volume_negative"): ("error", 1),
        ("market", "price_spike"): ("warning", 1),
        ("market", "rejected"): ("error", 2),
        ("candles", "rejected"): ("error", 0),
        ("sentiment", "index_out_of_range"): ("error", 1),
        ("sentiment", "rejected"): ("error", 1),
    }


def test_check_constraints_counts_null_keys_as_equal(spark):
    m = market(spark, market_row(coin_id=None), market_row(coin_id=None), market_row(),
               market_row(price=D("-1")))
    out = rules.check_constraints({"market_snapshots": m})
    got = {r["constraint"]: r["violations"] for r in out.collect()}
    assert got["key_unique:key"] == 2
    assert got["not_null:coin_id"] == 2
    assert got["non_negative:price"] == 1
    assert got["not_null:price"] == 0

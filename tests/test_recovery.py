"""Failures that must not lose or spoil data: bad feed values, absent columns, failing loads."""

from __future__ import annotations

import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from marketlake.functions.columns import percent
from marketlake.operators.loads import new_rows
from marketlake.plans import batch, jobs, loading
from marketlake.plans.store import Warehouse
from marketlake.schemas import LANDED, MARKET_KEY
from marketlake.streaming import ingest
from tests.rows import market, market_row, run_logs, ts

HOUR = 1_717_243_200_000  # 2024-06-01 12:00 in milliseconds


def responses(spark, *rows):
    """Made-up feed responses (id, api, key, body)."""
    return spark.createDataFrame(
        [(i, api, key, ts("2024-06-01 12:30"), "success", D("0.2"), body) for i, api, key, body in rows],
        LANDED["feed_responses"])


def kline(opened):
    return json.dumps([[opened, "7", "7.5", "6.5", "7.25", "12"]])


def watched(spark, *pairs):
    return spark.createDataFrame([(p.lower(), p, ts("2024-01-01 00:00")) for p in pairs], LANDED["watchlist"])


def test_percentages_are_rounded_once(spark):
    frame = spark.createDataFrame([(D("10.004999999"), D(100)), (D("-10.005"), D(100)), (D(1), D(0))],
                                  "part decimal(38,16), whole decimal(38,16)")
    got = [r[0] for r in frame.select(percent(F.col("part"), F.col("whole"))).collect()]
    assert got == [D("10.00"), D("-10.01"), None]


def test_a_batch_without_a_required_column_is_rejected_whole(spark, warehouse):
    market(spark, market_row()).drop("price").write.parquet(f"{warehouse}/market_snapshots.parquet")
    for table in ("candles", "sentiment_readings"):
        spark.createDataFrame([], LANDED[table]).write.parquet(f"{warehouse}/{table}.parquet")
    found = {r["batch"]: (r["is_valid"], r["missing"]) for r in batch.require_columns(spark, warehouse).collect()}
    assert found == {"market": (False, ["price"]), "candles": (True, []), "sentiment": (True, [])}
    with pytest.raises(ValueError, match="market_snapshots lacks required columns: price"):
        batch.load_market_batch(spark, warehouse)


def test_loads_read_only_the_months_of_the_batch(spark, warehouse):
    wh, feed = Warehouse(spark, warehouse), loading.FEEDS["market"]
    may, june = market_row(snapshot_time=ts("2024-05-31 12:00")), market_row()
    loading.load_feed(wh, feed, market(spark, may, june), "2024-06-02 00:00:00", batch_label="a")
    late = loading.load_feed(wh, feed, market(spark, may), "2024-06-02 00:00:00", batch_label="b")
    assert (late.raw, late.processed) == (0, 0)


def test_a_missing_table_costs_no_join(spark, warehouse):
    missing = Warehouse(spark, warehouse).read("missing", LANDED["market_snapshots"])
    fresh = new_rows(market(spark, market_row()), missing, MARKET_KEY)
    assert "Join" not in fresh._jdf.queryExecution().optimizedPlan().toString()
    assert fresh.count() == 1


def test_a_first_load_writes_its_rows_to_the_layers_alone(spark, warehouse, monkeypatch):
    wh, staged, stage = Warehouse(spark, warehouse), [], Warehouse.stage
    monkeypatch.setattr(Warehouse, "stage", lambda self, name, df: staged.append(name) or stage(self, name, df))
    for hour, copies in (("12:00", 0), ("13:00", 1)):
        rows = market(spark, market_row(snapshot_time=ts(f"2024-06-01 {hour}")))
        result = loading.load_feed(wh, loading.FEEDS["market"], rows, "2024-06-02 00:00:00")
        assert (result.raw, result.processed, staged.count("market-first")) == (1, 1, copies)


def test_a_stream_retries_a_feed_that_failed(spark, warehouse, monkeypatch):
    """The load of the candles fails once, as with a store that is briefly away."""
    landing, wh = f"{warehouse}/landing", Warehouse(spark, f"{warehouse}/tables")
    responses(spark, (1, "klines", "AUSDT", kline(HOUR))).write.parquet(landing)
    whole, fails = jobs.ingest_feed, ["candles"]

    def flaky(wh, name, *rest):
        if name in fails:
            fails.remove(name)
            raise OSError("the store is away")
        return whole(wh, name, *rest)

    monkeypatch.setattr(jobs, "ingest_feed", flaky)
    args = (spark, landing, watched(spark, "AUSDT"), run_logs(spark), wh, f"{warehouse}/progress")
    with pytest.raises(Exception, match="the store is away"):
        ingest.stream_responses(*args)
    failed = spark.read.parquet(wh.path("etl_run_logs")).where("status = 'failed'")
    assert {r["stage"] for r in failed.collect()} == {"load_raw", "load_processed", "full_pipeline"}
    ingest.stream_responses(*args)
    assert loading.stored_rows(wh, loading.FEEDS["candles"]).count() == 1

"""End-to-end jobs over the smallest landed tables: reruns change nothing."""

from __future__ import annotations

import tempfile

from marketlake.plans import batch, jobs, loading
from marketlake.plans.store import Warehouse
from marketlake.plans.clock import newest
from marketlake.sources.tables import read_landed
from tests.compare import rows


def _folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_hourly_run_twice_appends_nothing(spark, data_dir):
    folder = _folder(data_dir)
    wh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = batch.hourly_run(spark, folder, warehouse=wh).first()
    assert first["market_raw"] > 0 and first["market_processed"] == first["market_raw"]
    assert first["candle_raw"] > 0 and first["sentiment_raw"] > 0
    assert first["quality_passed"] is True
    second = batch.hourly_run(spark, folder, warehouse=wh).first()
    counts = [second[c] for c in ("market_raw", "candle_raw", "sentiment_raw", "market_processed",
                                  "candle_processed", "sentiment_processed")]
    assert counts == [0] * 6
    store = Warehouse(spark, wh)
    responses = read_landed(spark, folder, "feed_responses").count()
    assert spark.read.parquet(store.path("api_request_logs")).count() == responses
    audit = spark.read.parquet(store.path("etl_run_logs"))
    assert sorted(r["stage"] for r in audit.collect()) == [
        "build_analytics", "full_pipeline", "load_processed", "load_raw"]
    for mart in ("coin_summary", "market_overview", "price_history", "run_health"):
        assert spark.read.parquet(store.path(mart)).count() > 0


def test_hourly_run_in_two_windows_equals_one(spark, data_dir):
    folder = _folder(data_dir)
    responses = read_landed(spark, folder, "feed_responses")
    split = responses.selectExpr(
        "timestamp_micros(CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_micros(fetched_at)) AS BIGINT)) AS t"
    ).selectExpr("date_format(t, 'yyyy-MM-dd HH:mm:ss.SSSSSS')").first()[0]
    as_of = newest(responses, "fetched_at")
    one = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    two = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    batch.hourly_run(spark, folder, as_of=as_of, warehouse=one)
    batch.hourly_run(spark, folder, end=split, as_of=as_of, warehouse=two)
    batch.hourly_run(spark, folder, start=split, as_of=as_of, warehouse=two)
    for feed in loading.FEEDS.values():
        a = loading.stored_rows(Warehouse(spark, one), feed).collect()
        b = loading.stored_rows(Warehouse(spark, two), feed).collect()
        assert rows(a) == rows(b), feed.name


def test_refresh_marts_twice_is_stable(spark, data_dir):
    folder = _folder(data_dir)
    wh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r["mart"]: r["rows"] for r in batch.refresh_marts(spark, folder, warehouse=wh).collect()}
    assert list(first) == ["coin_summary", "market_overview", "top_gainers", "top_losers",
                           "volume_trends", "price_history", "daily_sentiment", "run_health"]
    store = Warehouse(spark, wh)
    before = {m: rows(spark.read.parquet(store.path(m)).collect()) for m in first}
    second = {r["mart"]: r["rows"] for r in batch.refresh_marts(spark, folder, warehouse=wh).collect()}
    assert first == second
    after = {m: rows(spark.read.parquet(store.path(m)).collect()) for m in first}
    assert before == after


def test_expire_logs_twice_removes_nothing_more(spark, data_dir):
    folder = _folder(data_dir)
    wh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = {r["table"]: (r["kept"], r["removed"]) for r in batch.expire_logs(spark, folder, warehouse=wh).collect()}
    total = read_landed(spark, folder, "run_logs").count()
    assert sum(out["run_logs"]) == total and out["run_logs"][1] > 0
    runs = read_landed(spark, folder, "run_logs")
    requests = read_landed(spark, folder, "request_logs")
    as_of = max(newest(runs, "run_time"), newest(requests, "timestamp"))
    again = {r["table"]: (r["kept"], r["removed"]) for r in
             jobs.expire_logs(spark, Warehouse(spark, wh), as_of, 90).collect()}
    assert again == {t: (kept, 0) for t, (kept, _) in out.items()}


def test_upsert_keeps_days_outside_the_new_lookback(spark, data_dir):
    folder = _folder(data_dir)
    merged = batch.upsert_coin_summary(spark, folder, as_of1="2024-06-30 00:00:00",
                                       as_of2="2024-12-31 00:00:00")
    dates = {r["snapshot_date"].isoformat()[:7] for r in merged.select("snapshot_date").collect()}
    assert "2024-04" in dates and "2024-12" in dates


def test_streamed_responses_end_like_one_hourly_run(spark, data_dir):
    folder = _folder(data_dir)
    one = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streamed = {r["table"]: r["rows"] for r in batch.stream_ingest(spark, folder).collect()}
    batch.hourly_run(spark, folder, warehouse=one)
    stored = {r["table"]: r["rows"] for r in batch.stored_counts(spark, Warehouse(spark, one)).collect()}
    assert streamed == stored and stored["processed_market"] > 0

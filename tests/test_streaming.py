"""Streaming ingestion: restarts resume without loss or duplicates and end
equal to one batch load of everything."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from marketlake.operators import loads
from marketlake.plans import loading
from marketlake.plans.store import Warehouse
from marketlake.sources.tables import read_landed
from marketlake.streaming import ingest
from tests.compare import rows


def _forget_last_commit(checkpoint):
    """Drop the newest commit record (and its checksum) of a checkpoint this
    test created, as if the run had stopped before committing the batch."""
    commits = f"{checkpoint}/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


def _pieces(data_dir, table, n=3):
    """The landed table cut into ``n`` files in arrival order."""
    t = pq.read_table(f"{data_dir}/sf0.001/{table}.parquet").sort_by("created_at")
    step = -(-t.num_rows // n)
    return [t.slice(i * step, step) for i in range(n)]


def test_market_stream_restarts_cleanly(spark, data_dir):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    checkpoint = f"{wh.root}/_checkpoint"
    pieces = _pieces(data_dir, "market_snapshots")
    for i, piece in enumerate(pieces[:2]):
        pq.write_table(piece, f"{landing}/part-{i}.parquet")
    ingest.stream_table_load(spark, landing, "market", wh, checkpoint, max_files_per_trigger=1)
    first = loading.stored_rows(wh, loading.FEEDS["market"]).count()
    # Forget that the last micro-batch committed: a restart replays it.
    _forget_last_commit(checkpoint)
    pq.write_table(pieces[2], f"{landing}/part-2.parquet")
    ingest.stream_table_load(spark, landing, "market", wh, checkpoint, max_files_per_trigger=1)
    ingest.stream_table_load(spark, landing, "market", wh, checkpoint)
    stored = loading.stored_rows(wh, loading.FEEDS["market"])
    whole = loads.load_market_batch(read_landed(spark, f"{data_dir}/sf0.001", "market_snapshots"))
    assert first > 0
    assert rows(stored.collect()) == rows(whole.collect())
    raw = loading.stored_rows(wh, loading.FEEDS["market"], layer="raw")
    assert raw.count() == stored.count()


@pytest.mark.parametrize("table,feed,batch_load", [
    ("candles", "candles", loads.load_candle_batch),
    ("sentiment_readings", "sentiment", loads.load_sentiment_batch),
])
def test_other_feeds_stream_to_the_batch_result(spark, data_dir, table, feed, batch_load):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for i, piece in enumerate(_pieces(data_dir, table)):
        pq.write_table(piece, f"{landing}/part-{i}.parquet")
    ingest.stream_table_load(spark, landing, feed, wh, f"{wh.root}/_checkpoint", max_files_per_trigger=1)
    whole = batch_load(read_landed(spark, f"{data_dir}/sf0.001", table))
    assert rows(loading.stored_rows(wh, loading.FEEDS[feed]).collect()) == rows(whole.collect())


def test_request_audit_stream_is_exactly_once(spark, data_dir):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    checkpoint = f"{wh.root}/_checkpoint"
    t = pq.read_table(f"{data_dir}/sf0.001/feed_responses.parquet")
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half), f"{landing}/part-0.parquet")
    ingest.stream_request_audit(spark, landing, wh, checkpoint)
    _forget_last_commit(checkpoint)
    pq.write_table(t.slice(half), f"{landing}/part-1.parquet")
    ingest.stream_request_audit(spark, landing, wh, checkpoint)
    assert spark.read.parquet(wh.path("api_request_logs")).count() == t.num_rows


def test_stream_marts_refresh_logs_and_stores_each_batch(spark, data_dir):
    from marketlake.operators import marts

    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    pieces = _pieces(data_dir, "market_snapshots", n=2)
    for i, piece in enumerate(pieces):
        pq.write_table(piece, f"{landing}/part-{i}.parquet")
    folder = f"{data_dir}/sf0.001"
    sentiment = loads.load_sentiment_batch(read_landed(spark, folder, "sentiment_readings"))
    run_log = read_landed(spark, folder, "run_logs")
    ingest.stream_marts_refresh(spark, landing, sentiment, run_log, wh, f"{wh.root}/_checkpoint",
                                max_files_per_trigger=1)
    log = spark.read.parquet(wh.path("refresh_log")).collect()
    assert sorted({r["batch_id"] for r in log}) == [0, 1]
    assert all(len([r for r in log if r["batch_id"] == b]) == 8 for b in (0, 1))
    # Days from the last batch's earliest day on hold the summary computed
    # at that batch's newest arrival over everything stored.
    since = [r["since"] for r in log if r["batch_id"] == 1][0]
    import datetime as dt

    import pyarrow.compute as pc

    newest_arrival = pc.max(pieces[1].column("created_at")).as_py().astimezone(dt.timezone.utc)
    as_of = newest_arrival.strftime("%Y-%m-%d %H:%M:%S.%f")
    stored = loading.stored_rows(wh, loading.FEEDS["market"])
    assert rows(stored.collect()) == rows(
        loads.load_market_batch(read_landed(spark, folder, "market_snapshots")).collect())
    expected = marts.coin_summary(stored, as_of).where(f"snapshot_date >= '{since}'")
    summary = wh.read("coin_summary", expected.schema).where(f"snapshot_date >= '{since}'")
    # Keys of the last refresh hold its values; older keys from the first
    # batch's wider window are kept, as an upsert keeps them.
    stored_rows_ = set(rows(summary.collect()))
    expected_rows = rows(expected.collect())
    assert expected_rows and all(r in stored_rows_ for r in expected_rows)

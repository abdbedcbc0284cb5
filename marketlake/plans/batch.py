"""Ready-to-run batch jobs over a folder of landed tables.

Each function takes a ``SparkSession`` and the folder holding the landed
Parquet tables (``market_snapshots.parquet``, ``feed_responses.parquet`` ...)
and returns a DataFrame.  Parameters default to the standard settings;
``as_of`` defaults to the newest record of the job's main table.  Jobs that
store tables write them to a new warehouse folder under the session's
``spark.checkpoint.dir`` unless a ``warehouse`` path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlake.functions.columns import as_of_literal, days_before
from marketlake.session import configure_session
from marketlake.operators import candles as candle_ops
from marketlake.operators import clean as clean_ops
from marketlake.operators import analysis, history, loads, marts, quality, reports, rules
from marketlake.plans import loading
from marketlake.plans.clock import month_start, newest
from marketlake.plans.refresh import refresh_marts as refresh_all
from marketlake.plans.store import Warehouse, fresh_root
from marketlake.schemas import API_REQUEST_LOG, MOVERS
from marketlake.sources import feeds
from marketlake.sources.tables import read_landed, table_path


#: Stands for the newest record of a table without any.
FIRST_INSTANT = "0001-01-01 00:00:00"


def _landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    # Days are UTC days whatever session the caller brings.
    configure_session(spark)
    return read_landed(spark, root, name)


def _warehouse(spark: SparkSession, label: str, warehouse: str | None) -> Warehouse:
    configure_session(spark)
    return Warehouse(spark, warehouse or fresh_root(spark, label))


def _market(spark, root):
    return loads.load_market_batch(_landed(spark, root, "market_snapshots"))


def _sentiment(spark, root):
    return loads.load_sentiment_batch(_landed(spark, root, "sentiment_readings"))


def _market_clock(spark, root, as_of):
    if as_of is not None:
        return as_of
    return newest(_landed(spark, root, "market_snapshots"), "snapshot_time")


def _clock(spark, root, table, col, as_of):
    return as_of if as_of is not None else newest(_landed(spark, root, table), col)


# Feed parsing -------------------------------------------------------------

def parse_market(spark: SparkSession, root: str) -> DataFrame:
    return feeds.parse_market(_landed(spark, root, "feed_responses"))


def parse_trending(spark: SparkSession, root: str) -> DataFrame:
    return feeds.parse_trending(_landed(spark, root, "feed_responses"))


def parse_candles(spark: SparkSession, root: str) -> DataFrame:
    return feeds.parse_candles(_landed(spark, root, "feed_responses"))


def collect_candles(spark: SparkSession, root: str) -> DataFrame:
    return feeds.collect_candles(
        _landed(spark, root, "feed_responses"), _landed(spark, root, "watchlist")
    )


def parse_tickers(spark: SparkSession, root: str) -> DataFrame:
    return feeds.parse_tickers(
        _landed(spark, root, "feed_responses"), _landed(spark, root, "watchlist")
    )


def parse_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return feeds.parse_sentiment(_landed(spark, root, "feed_responses"))


def quarantine_responses(spark: SparkSession, root: str) -> DataFrame:
    return feeds.quarantine_responses(_landed(spark, root, "feed_responses"))


def request_audit(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append one request-log row per landed response and return the log."""
    wh = _warehouse(spark, "request_audit", warehouse)
    wh.append("api_request_logs", feeds.request_audit(_landed(spark, root, "feed_responses")))
    return wh.read("api_request_logs", API_REQUEST_LOG)


# Validation ---------------------------------------------------------------

def _batches(spark, root):
    return {
        "market": _landed(spark, root, "market_snapshots"),
        "candles": _landed(spark, root, "candles"),
        "sentiment": _landed(spark, root, "sentiment_readings"),
    }


FEED_TABLES = {"market": "market_snapshots", "candles": "candles", "sentiment": "sentiment_readings"}


def require_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns that the landed files themselves lack, per feed batch."""
    return rules.require_columns(
        spark, {feed: spark.read.parquet(table_path(root, table)) for feed, table in FEED_TABLES.items()})


def _feed_batch(spark: SparkSession, root: str, feed_name: str) -> DataFrame:
    """A landed feed batch; one that lacks a required column is rejected as a whole."""
    table = FEED_TABLES[feed_name]
    if missing := rules.missing_columns(spark.read.parquet(table_path(root, table)), feed_name):
        raise ValueError(f"{table} lacks required columns: {', '.join(missing)}")
    return _landed(spark, root, table)


def _validated(spark, feed_name, validated, warehouse) -> DataFrame:
    """All rows with the rules they break; the rejected ones are also kept apart in the quarantine table."""
    feed, label = loading.FEEDS[feed_name], loading.new_label()
    wh = _warehouse(spark, f"validate_{feed_name}", warehouse)
    rejected = rules.rejected_rows(validated).withColumn("batch", F.lit(label))
    wh.replace_partition(loading.quarantine_table(feed), rejected, "batch", label)
    return validated


def validate_market(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    validated = rules.validate_market(_landed(spark, root, "market_snapshots"))
    return _validated(spark, "market", validated, warehouse)


def validate_candles(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _validated(spark, "candles", rules.validate_candles(_landed(spark, root, "candles")), warehouse)


def validate_sentiment(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    validated = rules.validate_sentiment(_landed(spark, root, "sentiment_readings"))
    return _validated(spark, "sentiment", validated, warehouse)


def flag_price_spikes(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    return rules.flag_price_spikes(_landed(spark, root, "market_snapshots"), threshold)


def validation_report(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    b = _batches(spark, root)
    return rules.validation_report(b["market"], b["candles"], b["sentiment"], threshold)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    names = ["market_snapshots", "candles", "sentiment_readings", "run_logs", "request_logs"]
    return rules.check_constraints({n: _landed(spark, root, n) for n in names})


# Cleaning -----------------------------------------------------------------

def clean_market(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    df = _landed(spark, root, "market_snapshots")
    return clean_ops.clean_market(df, as_of or newest(df, "snapshot_time"))


def clean_candles(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    df = _landed(spark, root, "candles")
    return clean_ops.clean_candles(df, as_of or newest(df, "timestamp"))


def clean_sentiment(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    df = _landed(spark, root, "sentiment_readings")
    return clean_ops.clean_sentiment(df, as_of or newest(df, "timestamp"))


# Loads --------------------------------------------------------------------

def _load_table(spark, root, feed_name, warehouse, label):
    feed = loading.FEEDS[feed_name]
    df = _feed_batch(spark, root, feed_name)
    wh = _warehouse(spark, label, warehouse)
    as_of = newest(df, "created_at")
    loading.load_feed(wh, feed, df, as_of)
    return loading.stored_rows(wh, feed)


def load_market_batch(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the whole landed market table as one batch; returns the processed rows."""
    return _load_table(spark, root, "market", warehouse, "load_market_batch")


def load_candle_batch(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _load_table(spark, root, "candles", warehouse, "load_candle_batch")


def load_sentiment_batch(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _load_table(spark, root, "sentiment", warehouse, "load_sentiment_batch")


def load_raw(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the three landed feeds into the raw tables; returns what became of each batch's rows."""
    from marketlake.plans import jobs

    wh = _warehouse(spark, "load_raw", warehouse)
    batches = {feed: spark.read.parquet(table_path(root, table)) for feed, table in FEED_TABLES.items()}
    arrivals = [newest(b, "created_at") for b in batches.values() if "created_at" in b.columns]
    return jobs.load_raw(spark, wh, batches, max((a for a in arrivals if a), default=jobs.FIRST_DAY))


def maintain_coin_state(spark: SparkSession, root: str, split=None, warehouse: str | None = None) -> DataFrame:
    """Load the market rows that arrived before ``split``, then the rest; returns the state kept by both loads.

    ``split`` defaults to the first instant of the month of the newest arrival.
    """
    df, feed = _feed_batch(spark, root, "market"), loading.FEEDS["market"]
    wh, last = _warehouse(spark, "maintain_coin_state", warehouse), newest(df, "created_at")
    if last is not None:
        cut = as_of_literal(split or month_start(last))
        for part in (df.where(F.col("created_at") < cut), df.where(F.col("created_at") >= cut)):
            loading.load_feed(wh, feed, part, last)
    return loading.stored_coin_state(wh)


def archive_responses(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Archive all landed responses, each distinct body once, and check that they can be restored."""
    from marketlake.plans import archive

    responses = _landed(spark, root, "feed_responses")
    wh = _warehouse(spark, "archive_responses", warehouse)
    archive.archive_responses(wh, responses)
    archive.check_archive(wh, responses)
    return archive.archive_summary(wh)


def _incremental(spark, root, feed_name, split, warehouse, label):
    """Store the first writes of rows arriving before ``split``, then load the
    rest and return the rows that second load inserted."""
    feed = loading.FEEDS[feed_name]
    df = _feed_batch(spark, root, feed_name)
    if split is None:
        split = month_start(newest(df, feed.time_col))
    wh = _warehouse(spark, label, warehouse)
    cut = as_of_literal(split)
    loading.load_feed(wh, feed, df.where(F.col("created_at") < cut), split)
    stored_keys = wh.read(loading.processed_table(feed), loading.processed_schema(feed)).select(
        *feed.key, loading.PARTITION
    )
    snapshot, snap_path = wh.stage(f"{feed.name}-stored-keys", stored_keys)
    months = loading.load_feed(wh, feed, df.where(F.col("created_at") >= cut), split).months
    inserted = loading.stored_rows(wh, feed, months=months).join(
        snapshot.where(F.col(loading.PARTITION).isin(list(months))).select(*feed.key), feed.key, "left_anti"
    )
    return inserted.select(*feed.columns)


def incremental_market_load(spark, root, split=None, warehouse=None) -> DataFrame:
    return _incremental(spark, root, "market", split, warehouse,
                        "incremental_market_load")


def incremental_candle_load(spark, root, split=None, warehouse=None) -> DataFrame:
    return _incremental(spark, root, "candles", split, warehouse,
                        "incremental_candle_load")


def incremental_sentiment_load(spark, root, split=None, warehouse=None) -> DataFrame:
    return _incremental(spark, root, "sentiment", split, warehouse,
                        "incremental_sentiment_load")


# Marts --------------------------------------------------------------------

def _stored_mart(spark, name, frame, as_of, warehouse):
    from marketlake.plans.refresh import store_mart
    from marketlake import schemas

    wh = _warehouse(spark, name, warehouse)
    store_mart(wh, name, frame, as_of)
    schema = {
        "coin_summary": schemas.COIN_SUMMARY,
        "market_overview": schemas.MARKET_OVERVIEW,
        "top_gainers": schemas.MOVERS,
        "top_losers": schemas.MOVERS,
        "volume_trends": schemas.VOLUME_TRENDS,
        "price_history": schemas.PRICE_HISTORY,
        "daily_sentiment": schemas.DAILY_SENTIMENT,
        "run_health": schemas.RUN_HEALTH,
    }[name]
    return wh.read(name, schema)


def coin_summary(spark, root, as_of=None, lookback_days=90, warehouse=None) -> DataFrame:
    as_of = _market_clock(spark, root, as_of)
    frame = marts.coin_summary(_market(spark, root), as_of, lookback_days)
    return _stored_mart(spark, "coin_summary", frame, as_of, warehouse)


def market_overview(spark, root, as_of=None, warehouse=None) -> DataFrame:
    as_of = _market_clock(spark, root, as_of)
    frame = marts.market_overview(_market(spark, root), as_of)
    return _stored_mart(spark, "market_overview", frame, as_of, warehouse)


def top_gainers(spark, root, as_of=None, k=10, warehouse=None) -> DataFrame:
    as_of = _market_clock(spark, root, as_of)
    frame = marts.top_gainers(_market(spark, root), as_of, k)
    return _stored_mart(spark, "top_gainers", frame, as_of, warehouse)


def top_losers(spark, root, as_of=None, k=10, warehouse=None) -> DataFrame:
    as_of = _market_clock(spark, root, as_of)
    frame = marts.top_losers(_market(spark, root), as_of, k)
    return _stored_mart(spark, "top_losers", frame, as_of, warehouse)


def volume_trends(spark, root, as_of=None, lookback_days=60, warehouse=None) -> DataFrame:
    as_of = _market_clock(spark, root, as_of)
    frame = marts.volume_trends(_market(spark, root), as_of, lookback_days)
    return _stored_mart(spark, "volume_trends", frame, as_of, warehouse)


def price_history(spark, root, as_of=None, lookback_days=365, warehouse=None) -> DataFrame:
    as_of = _market_clock(spark, root, as_of)
    frame = marts.price_history(_market(spark, root), as_of, lookback_days)
    return _stored_mart(spark, "price_history", frame, as_of, warehouse)


def daily_sentiment(spark, root, as_of=None, lookback_days=90, warehouse=None) -> DataFrame:
    as_of = _clock(spark, root, "sentiment_readings", "timestamp", as_of)
    frame = marts.daily_sentiment(_sentiment(spark, root), as_of, lookback_days)
    return _stored_mart(spark, "daily_sentiment", frame, as_of, warehouse)


def run_health(spark, root, as_of=None, lookback_days=30, warehouse=None) -> DataFrame:
    as_of = _clock(spark, root, "run_logs", "run_time", as_of)
    frame = marts.run_health(_landed(spark, root, "run_logs"), as_of, lookback_days)
    return _stored_mart(spark, "run_health", frame, as_of, warehouse)


def market_overview_history(spark, root, warehouse=None) -> DataFrame:
    """Backfill and store one overview row per day."""
    from marketlake import schemas

    wh = _warehouse(spark, "market_overview_history", warehouse)
    frame = history.market_overview_history(spark, _market(spark, root))
    wh.overwrite_partitions(
        "market_overview",
        frame.withColumn("snapshot_month", F.date_format("snapshot_date", "yyyy-MM")),
        "snapshot_month",
    )
    return wh.read("market_overview", schemas.MARKET_OVERVIEW)


def movers_history(spark, root, k=10, warehouse=None) -> DataFrame:
    """Backfill and store each day's gainers and losers partition."""
    wh = _warehouse(spark, "movers_history", warehouse)
    frame = history.movers_history(spark, _market(spark, root), k)
    wh.overwrite_partitions("movers", frame, "snapshot_date")
    schema = StructType([*MOVERS.fields, StructField("side", StringType(), True)])
    return wh.read("movers", schema).select(*history._MOVER_OUT)


def upsert_coin_summary(spark, root, as_of1=None, as_of2=None, warehouse=None) -> DataFrame:
    """Store the summary at ``as_of1``, upsert the one at ``as_of2``; return the table."""
    from marketlake import schemas

    as_of2 = _market_clock(spark, root, as_of2)
    if as_of1 is None:
        as_of1 = spark.range(1).select(
            F.date_format(days_before(as_of2, 7), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        ).first()[0]
    wh = _warehouse(spark, "upsert_coin_summary", warehouse)
    market = _market(spark, root)
    from marketlake.plans.refresh import store_mart

    store_mart(wh, "coin_summary", marts.coin_summary(market, as_of1), as_of1)
    store_mart(wh, "coin_summary", marts.coin_summary(market, as_of2), as_of2)
    return wh.read("coin_summary", schemas.COIN_SUMMARY)


def replace_movers_day(spark, root, as_of1=None, as_of2=None, warehouse=None) -> DataFrame:
    """Store the movers at ``as_of1``, then replace the day of ``as_of2``."""
    from marketlake.plans.refresh import store_mart

    as_of2 = _market_clock(spark, root, as_of2)
    if as_of1 is None:
        as_of1 = spark.range(1).select(
            F.date_format(days_before(as_of2, 1), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        ).first()[0]
    wh = _warehouse(spark, "replace_movers_day", warehouse)
    market = _market(spark, root)
    for as_of in (as_of1, as_of2):
        store_mart(wh, "top_gainers", marts.top_gainers(market, as_of), as_of)
        store_mart(wh, "top_losers", marts.top_losers(market, as_of), as_of)
    gain = wh.read("top_gainers", MOVERS).withColumn("side", F.lit("gainer"))
    lose = wh.read("top_losers", MOVERS).withColumn("side", F.lit("loser"))
    return gain.unionByName(lose).select("side", *MOVERS.fieldNames())


def update_price_history(spark, root, split=None, warehouse=None) -> DataFrame:
    """Store the price history of the rows that arrived before ``split``, then bring it up to date
    with the rest; returns the days that this changed.

    ``split`` defaults to the first instant of the month of the newest arrival.
    """
    from marketlake.plans import price_updates

    df, feed = _feed_batch(spark, root, "market"), loading.FEEDS["market"]
    wh, last = _warehouse(spark, "update_price_history", warehouse), newest(df, "created_at")
    cut = as_of_literal(split or month_start(last or FIRST_INSTANT))
    for part in (df.where(F.col("created_at") < cut), df.where(F.col("created_at") >= cut)):
        loading.load_feed(wh, feed, part, last or FIRST_INSTANT)
        changed = price_updates.update_price_history(wh, part)
    return changed


# Candle upkeep and price analysis -----------------------------------------

def repair_open_candles(spark, root, warehouse=None) -> DataFrame:
    """Load the landed candles, then correct those first fetched while their hour ran; returns the corrections."""
    from marketlake.plans import jobs

    landed = _feed_batch(spark, root, "candles")
    wh, as_of = _warehouse(spark, "repair_open_candles", warehouse), newest(landed, "created_at")
    loading.load_feed(wh, loading.FEEDS["candles"], landed, as_of)
    return jobs.repair_open_candles(wh, landed, as_of)


def candle_refetch_plan(spark, root, until=None) -> DataFrame:
    """Missing hours of the watched pairs, up to the newest valid candle."""
    accepted = loads.load_candle_batch(_landed(spark, root, "candles"))
    until = until or newest(accepted, "timestamp") or FIRST_INSTANT
    return candle_ops.missing_hours(accepted, _landed(spark, root, "watchlist"), until)


def reconcile_prices(spark, root) -> DataFrame:
    """Market prices against the final candles of the same coin and hour, per coin and day."""
    candles = candle_ops.final_versions(_landed(spark, root, "candles"))
    return analysis.reconcile_prices(_market(spark, root), candles, _landed(spark, root, "watchlist"))


def coin_risk(spark, root) -> DataFrame:
    """Volatility, deepest fall and correlation with the reference coin over all history."""
    return analysis.coin_risk(_market(spark, root))


def price_forecast(spark, root, warehouse=None) -> DataFrame:
    """Next daily closes and their backtest; the model and its errors are stored."""
    from marketlake.plans import jobs

    market = _market(spark, root)
    last = newest(market, "snapshot_time") or FIRST_INSTANT
    return jobs.price_forecast(_warehouse(spark, "price_forecast", warehouse), market, last[:10])


# Reports ------------------------------------------------------------------

def market_ranking(spark, root) -> DataFrame:
    from marketlake.plans import jobs

    return jobs.market_ranking(_warehouse(spark, "market_ranking", None), _market(spark, root))


def stage_health(spark, root, as_of=None, lookback_days=7) -> DataFrame:
    as_of = _clock(spark, root, "run_logs", "run_time", as_of)
    return reports.stage_health(_landed(spark, root, "run_logs"), as_of, lookback_days)


def daily_volume(spark, root) -> DataFrame:
    return reports.daily_volume(_market(spark, root))


def sentiment_vs_price(spark, root, as_of=None) -> DataFrame:
    as_of = _market_clock(spark, root, as_of)
    return reports.sentiment_vs_price(
        marts.daily_sentiment(_sentiment(spark, root), as_of),
        marts.price_history(_market(spark, root), as_of),
    )


def api_performance(spark, root, as_of=None, lookback_days=7) -> DataFrame:
    as_of = _clock(spark, root, "request_logs", "timestamp", as_of)
    return reports.api_performance(_landed(spark, root, "request_logs"), as_of, lookback_days)


def latest_overview(spark, root) -> DataFrame:
    return reports.latest_overview(_market(spark, root))


def latest_sentiment(spark, root, as_of=None) -> DataFrame:
    as_of = _clock(spark, root, "sentiment_readings", "timestamp", as_of)
    return reports.latest_sentiment(marts.daily_sentiment(_sentiment(spark, root), as_of))


def top_assets(spark, root, as_of=None) -> DataFrame:
    as_of = _market_clock(spark, root, as_of)
    return reports.top_assets(marts.coin_summary(_market(spark, root), as_of), as_of)


def top_movers(spark, root, as_of=None) -> DataFrame:
    as_of = _market_clock(spark, root, as_of)
    market = _market(spark, root)
    return reports.top_movers(marts.top_gainers(market, as_of), marts.top_losers(market, as_of))


# Quality ------------------------------------------------------------------

def duplicate_keys(spark, root) -> DataFrame:
    return quality.duplicate_keys(_landed(spark, root, "market_snapshots"))


def null_prices(spark, root) -> DataFrame:
    return quality.null_prices(_landed(spark, root, "market_snapshots"))


def negative_values(spark, root) -> DataFrame:
    return quality.negative_values(_landed(spark, root, "market_snapshots"))


def stale_coins(spark, root, as_of=None, window_hours=2) -> DataFrame:
    as_of = _market_clock(spark, root, as_of)
    return quality.stale_coins(_landed(spark, root, "market_snapshots"), as_of, window_hours)


def quality_report(spark, root, as_of=None) -> DataFrame:
    as_of = _market_clock(spark, root, as_of)
    return quality.quality_report(_landed(spark, root, "market_snapshots"), as_of)


def load_status(spark, root, as_of=None) -> DataFrame:
    df = _landed(spark, root, "market_snapshots")
    as_of = as_of or newest(df, "snapshot_time")
    return quality.load_status(loads.market_first_writes(df), as_of)


def approx_daily_coin_count(spark, root) -> DataFrame:
    return quality.approx_daily_coin_count(_market(spark, root))


def volume_spikes(spark, root, threshold=quality.VOLUME_SPIKE_THRESHOLD) -> DataFrame:
    return quality.volume_spikes(_market(spark, root), threshold)


# End-to-end jobs ----------------------------------------------------------

def _ingest(spark, root, feed_name, warehouse, label):
    from marketlake.plans import jobs

    responses = _landed(spark, root, "feed_responses")
    watchlist = _landed(spark, root, "watchlist")
    wh = _warehouse(spark, label, warehouse)
    as_of = newest(responses, "fetched_at")
    jobs.store_unusable(wh, responses.where(F.col("api_name") == jobs.FEED_APIS[feed_name]), label)
    ok = responses.where(F.col("status") == "success")
    jobs.ingest_feed(wh, feed_name, ok, watchlist, as_of, label)
    return loading.stored_rows(wh, loading.FEEDS[feed_name])


def ingest_market_feed(spark, root, warehouse=None) -> DataFrame:
    """Load all landed market responses; returns the processed market rows."""
    return _ingest(spark, root, "market", warehouse, "ingest_market_feed")


def ingest_candle_feed(spark, root, warehouse=None) -> DataFrame:
    """Load all landed candle responses of watch-listed pairs."""
    return _ingest(spark, root, "candles", warehouse, "ingest_candle_feed")


def ingest_sentiment_feed(spark, root, warehouse=None) -> DataFrame:
    """Load all landed sentiment responses."""
    return _ingest(spark, root, "sentiment", warehouse, "ingest_sentiment_feed")


def refresh_marts(spark, root, as_of=None, warehouse=None) -> DataFrame:
    """Store the processed layers from the landed tables, then refresh all
    eight marts at ``as_of``; returns (mart, rows)."""
    as_of = _market_clock(spark, root, as_of)
    wh = _warehouse(spark, "refresh_marts", warehouse)
    for feed in ("market", "sentiment"):
        loading.load_feed(wh, loading.FEEDS[feed], _feed_batch(spark, root, feed), as_of)
    return refresh_all(
        spark,
        wh,
        loading.stored_since(wh, "market", as_of),
        loading.stored_since(wh, "sentiment", as_of),
        _landed(spark, root, "run_logs"),
        as_of,
        state=loading.stored_coin_state(wh),
    )


def hourly_run(spark, root, start=None, end=None, as_of=None, warehouse=None) -> DataFrame:
    """One pipeline run over the responses fetched in ``[start, end)`` (all by default)."""
    from marketlake.plans import jobs

    responses = _landed(spark, root, "feed_responses")
    as_of = as_of or newest(responses, "fetched_at")
    wh = _warehouse(spark, "hourly_run", warehouse)
    return jobs.hourly_run(
        spark,
        wh,
        responses,
        _landed(spark, root, "watchlist"),
        _landed(spark, root, "run_logs"),
        as_of,
        start,
        end,
    )


def expire_logs(spark, root, as_of=None, retention_days=90, warehouse=None) -> DataFrame:
    """Store the landed log tables by month, then expire rows older than the
    retention; returns kept and removed counts per table."""
    from marketlake.plans import jobs

    runs = _landed(spark, root, "run_logs")
    requests = _landed(spark, root, "request_logs")
    if as_of is None:
        as_of = max(newest(runs, "run_time") or "", newest(requests, "timestamp") or "") or None
    wh = _warehouse(spark, "expire_logs", warehouse)
    for name, df, col in (("run_logs", runs, "run_time"), ("request_logs", requests, "timestamp")):
        wh.append(name, df.withColumn("log_month", F.date_format(col, "yyyy-MM")), "log_month")
    return jobs.expire_logs(spark, wh, as_of, retention_days)


# Streaming jobs over the landed tables ------------------------------------

def _stream_dirs(spark, label, warehouse):
    wh = _warehouse(spark, label, warehouse)
    return wh, f"{wh.root}/_checkpoint"


def _stream_load(spark, root, table, feed_name, label, warehouse, max_files_per_trigger):
    from marketlake.streaming import ingest

    wh, checkpoint = _stream_dirs(spark, label, warehouse)
    ingest.stream_table_load(
        spark, table_path(root, table), feed_name, wh, checkpoint, max_files_per_trigger
    )
    return loading.stored_rows(wh, loading.FEEDS[feed_name])


def stream_market_ingest(spark, root, warehouse=None, max_files_per_trigger=None) -> DataFrame:
    """Stream the landed market rows into raw and processed tables; returns the
    stored processed rows once all available input is consumed."""
    return _stream_load(spark, root, "market_snapshots", "market", "stream_market_ingest",
                        warehouse, max_files_per_trigger)


def stream_candle_ingest(spark, root, warehouse=None, max_files_per_trigger=None) -> DataFrame:
    return _stream_load(spark, root, "candles", "candles", "stream_candle_ingest",
                        warehouse, max_files_per_trigger)


def stream_sentiment_ingest(spark, root, warehouse=None, max_files_per_trigger=None) -> DataFrame:
    return _stream_load(spark, root, "sentiment_readings", "sentiment", "stream_sentiment_ingest",
                        warehouse, max_files_per_trigger)


def stream_request_audit(spark, root, warehouse=None, max_files_per_trigger=None) -> DataFrame:
    """Stream landed responses into the request log; returns the log."""
    from marketlake.streaming import ingest

    wh, checkpoint = _stream_dirs(spark, "stream_request_audit", warehouse)
    ingest.stream_request_audit(
        spark, table_path(root, "feed_responses"), wh, checkpoint, max_files_per_trigger
    )
    return wh.read("api_request_logs", API_REQUEST_LOG)


STORED_TABLES = [
    ("raw_market", "market", "raw"),
    ("raw_candles", "candles", "raw"),
    ("raw_sentiment", "sentiment", "raw"),
    ("processed_market", "market", "processed"),
    ("processed_candles", "candles", "processed"),
    ("processed_sentiment", "sentiment", "processed"),
]


def stored_counts(spark, wh: Warehouse) -> DataFrame:
    """Row count of every raw and processed table, one row per table."""
    out = None
    for name, feed, layer in STORED_TABLES:
        part = loading.stored_rows(wh, loading.FEEDS[feed], layer).agg(
            F.count(F.lit(1)).cast("long").alias("rows")
        ).select(F.lit(name).alias("table"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def stream_ingest(spark, root, warehouse=None, max_files_per_trigger=None) -> DataFrame:
    """Stream landed responses through the hourly pipeline; returns the row
    count of every stored table after all available input is consumed."""
    from marketlake.streaming import ingest

    wh, checkpoint = _stream_dirs(spark, "stream_ingest", warehouse)
    ingest.stream_responses(
        spark,
        table_path(root, "feed_responses"),
        _landed(spark, root, "watchlist"),
        _landed(spark, root, "run_logs"),
        wh,
        checkpoint,
        max_files_per_trigger,
    )
    return stored_counts(spark, wh)


def stream_marts_refresh(spark, root, warehouse=None, max_files_per_trigger=None) -> DataFrame:
    """Stream landed market rows, refreshing the marts from the earliest day
    each micro-batch touched; returns the refresh log."""
    from marketlake.streaming import ingest

    wh, checkpoint = _stream_dirs(spark, "stream_marts_refresh", warehouse)
    ingest.stream_marts_refresh(
        spark,
        table_path(root, "market_snapshots"),
        _sentiment(spark, root),
        _landed(spark, root, "run_logs"),
        wh,
        checkpoint,
        max_files_per_trigger,
    )
    return wh.read("refresh_log", ingest.REFRESH_LOG)

"""End-to-end jobs: feed ingestion, the hourly run, mart refresh and log expiry."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from marketlake.functions.columns import as_of_literal, conform, days_before
from marketlake.functions.series import last_per_key
from marketlake.operators import analysis, quality, rules
from marketlake.operators.candles import open_candle_repairs
from marketlake.operators.marts import ORDER
from marketlake.plans import loading
from marketlake.plans.clock import newest
from marketlake.plans.ordering import ranked
from marketlake.plans.refresh import refresh_marts as refresh_all
from marketlake.plans.store import Warehouse
from marketlake.schemas import ETL_RUN_LOG
from marketlake.sources import feeds

FIRST_DAY = "0001-01-01"
RESPONSE_ORDER = ["fetched_at", "response_id"]


def _parsed(responses: DataFrame, watchlist: DataFrame) -> dict[str, DataFrame]:
    """Rows of each feed with ``created_at`` = the response's fetch time."""
    carry = ("fetched_at",)
    market = feeds.parse_market(responses, carry)
    candles = feeds.collect_candles(responses, watchlist, carry)
    sentiment = feeds.parse_sentiment(responses, carry)
    return {
        "market": market.withColumn("created_at", F.col("fetched_at")),
        "candles": candles.withColumn("created_at", F.col("fetched_at")),
        # Cleaning drops a reading without a time; it is not a rejected one.
        "sentiment": sentiment.where(F.col("timestamp").isNotNull()).withColumn("created_at", F.col("fetched_at")),
    }


def _order(feed: loading.Feed) -> list[str]:
    """Among valid rows of one key: earliest fetch, least response id, then the
    feed's tie-breaker."""
    return [*RESPONSE_ORDER, *feed.tie_breakers]


def ingest_feed(
    wh: Warehouse, feed_name: str, responses: DataFrame, watchlist: DataFrame, as_of, label: str
) -> loading.LoadResult:
    """Parse one feed's successful responses and load their first writes."""
    feed = loading.FEEDS[feed_name]
    rows = _parsed(responses, watchlist)[feed_name]
    batch = rows.select(*feed.columns, "created_at", "fetched_at", "response_id")
    return loading.load_feed(wh, feed, batch, as_of, order=_order(feed), batch_label=label)


FEED_APIS = {"market": "coin_markets", "candles": "klines", "sentiment": "fear_greed"}


def store_unusable(wh: Warehouse, responses: DataFrame, label: str) -> int:
    """Keep every response that yields no rows once, with the reason, under ``label``."""
    return wh.replace_partition(
        "rejected_responses",
        feeds.quarantine_responses(responses).withColumn("batch", F.lit(label)),
        "batch",
        label,
    )


class RunFailed(RuntimeError):
    """Some feed could not be loaded, or some mart not stored; the audit rows hold the messages."""


RUN_SCHEMA = StructType(
    [
        StructField("pipeline_id", StringType(), False),
        StructField("market_raw", LongType(), False),
        StructField("candle_raw", LongType(), False),
        StructField("sentiment_raw", LongType(), False),
        StructField("market_processed", LongType(), False),
        StructField("candle_processed", LongType(), False),
        StructField("sentiment_processed", LongType(), False),
        StructField("rows_rejected", LongType(), False),
        StructField("quality_passed", BooleanType(), True),
        StructField("seconds", DoubleType(), False),
    ]
)


def _audit_rows(spark, pipeline_id: str, stages: list[tuple], run_time) -> DataFrame:
    rows = spark.createDataFrame(
        stages,
        "stage string, status string, rows_processed long, rows_rejected long, "
        "execution_time double, error_message string",
    )
    return rows.select(
        F.lit(pipeline_id).alias("pipeline_id"),
        "stage",
        "status",
        "rows_processed",
        "rows_rejected",
        F.col("execution_time").cast("decimal(10,4)").alias("execution_time"),
        "error_message",
        as_of_literal(run_time).alias("run_time"),
    )


def hourly_run(
    spark: SparkSession,
    wh: Warehouse,
    feed_responses: DataFrame,
    watchlist: DataFrame,
    run_logs: DataFrame,
    as_of,
    start=None,
    end=None,
    pipeline_id: str | None = None,
    raise_on_failure: bool = False,
    touched_days_only: bool = False,
) -> DataFrame:
    """One pipeline run over the responses fetched in ``[start, end)``.

    Parses the three feeds, validates, loads raw and processed layers (first
    write wins against everything stored), refreshes all marts at ``as_of``,
    checks quality over the months of the loaded market rows, and writes audit
    rows.  The overview and the movers come from the stored state of the coins.
    With ``touched_days_only`` the stored marts are rewritten from the first day
    on that this run's rows touch, so that good older days stay as they are.  The
    audit tables are partitioned by run id and each run replaces its own
    partition, so repeating a window appends nothing anywhere.  A feed or mart
    failure is logged and the run continues; with ``raise_on_failure`` it is
    raised once everything else is stored, so that a caller that tracks progress
    retries the same responses.
    """
    began = time.time()
    window = feed_responses
    if start is not None:
        window = window.where(F.col("fetched_at") >= as_of_literal(start))
    if end is not None:
        window = window.where(F.col("fetched_at") < as_of_literal(end))
    pipeline_id = pipeline_id or f"run-{start or 'all'}-{end or 'all'}".replace(" ", "T")
    wh.replace_partition(
        "api_request_logs",
        feeds.request_audit(window).withColumn("pipeline_id", F.lit(pipeline_id)),
        "pipeline_id",
        pipeline_id,
    )
    store_unusable(wh, window, pipeline_id)
    ok = window.where(F.col("status") == "success")
    results: dict[str, loading.LoadResult] = {}
    errors: dict[str, str] = {}
    stage_started = time.time()
    for name in ("market", "candles", "sentiment"):
        try:
            results[name] = ingest_feed(wh, name, ok, watchlist, as_of, f"{pipeline_id}-{name}")
        except Exception as exc:  # a failed feed contributes nothing
            errors[name] = str(exc)
            results[name] = loading.LoadResult()
    load_seconds = time.time() - stage_started
    raw_total = sum(r.raw for r in results.values())
    processed_total = sum(r.processed for r in results.values())
    rejected_total = sum(r.rejected for r in results.values())

    market = loading.stored_since(wh, "market", as_of)
    sentiment = loading.stored_since(wh, "sentiment", as_of)
    audit = wh.read("etl_run_logs", ETL_RUN_LOG)
    all_logs = run_logs.select(*ETL_RUN_LOG.fieldNames()).unionByName(audit)
    mart_status, mart_error = "success", None
    stage_started = time.time()
    since = None
    if touched_days_only:
        # The last run wrote its audit rows after its refresh, so they are new to this one.
        logged = newest(audit, "run_time")
        since = {"market": results["market"].since, "sentiment": results["sentiment"].since,
                 "run_logs": logged[:10] if logged else FIRST_DAY}
    try:
        refresh_all(spark, wh, market, sentiment, all_logs, as_of, since, state=loading.stored_coin_state(wh))
    except Exception as exc:
        mart_status, mart_error = "failed", str(exc)
    mart_seconds = time.time() - stage_started
    loaded_rows = loading.stored_rows(wh, loading.FEEDS["market"], layer="raw", months=results["market"].months)
    passed = quality.quality_report(loaded_rows, as_of).first()["passed"]
    seconds = time.time() - began
    failure = "; ".join(f"{k}: {v}" for k, v in errors.items()) or None
    loaded = "failed" if errors else "success"
    stages = [
        ("load_raw", loaded, raw_total, rejected_total, load_seconds, failure),
        ("load_processed", loaded, processed_total, rejected_total, load_seconds, failure),
        ("build_analytics", mart_status, 0, 0, mart_seconds, mart_error),
        ("full_pipeline", "failed" if failure or mart_error else "success", processed_total, rejected_total, seconds,
         failure or mart_error),
    ]
    wh.replace_partition(
        "etl_run_logs",
        _audit_rows(spark, pipeline_id, stages, as_of),
        "pipeline_id",
        pipeline_id,
    )
    if raise_on_failure and (failure or mart_error):
        raise RunFailed(failure or mart_error)
    row = (
        pipeline_id,
        results["market"].raw,
        results["candles"].raw,
        results["sentiment"].raw,
        results["market"].processed,
        results["candles"].processed,
        results["sentiment"].processed,
        rejected_total,
        passed,
        float(seconds),
    )
    return spark.createDataFrame([row], RUN_SCHEMA)


EXPIRY_SCHEMA = StructType(
    [
        StructField("table", StringType(), False),
        StructField("kept", LongType(), False),
        StructField("removed", LongType(), False),
    ]
)

#: Log tables and their time columns.
LOG_TABLES = {"run_logs": "run_time", "request_logs": "timestamp"}


def expire_logs(spark: SparkSession, wh: Warehouse, as_of, retention_days: int = 90) -> DataFrame:
    """Rewrite both stored log tables without rows older than the cutoff.

    However many months have expired, a table takes one pass that keeps the rows
    within the retention, and one write that replaces the table by them.  Months before
    the cutoff are not read but for their row counts.  The kept rows stay in the staging folder until the
    table is whole again.  A table without expired rows is left alone.
    """
    cutoff = days_before(as_of, retention_days)
    cut_month = F.date_format(cutoff, "yyyy-MM")
    out = []
    for table, time_col in LOG_TABLES.items():
        stored = spark.read.parquet(wh.path(table))
        before = stored.count()
        kept_rows = stored.where((F.col("log_month") >= cut_month) & (F.col(time_col) >= cutoff))
        kept = kept_rows.count()
        if kept < before:
            staged, path = wh.stage(f"{table}-kept", kept_rows)
            wh.replace_table(table, staged, "log_month")
            wh._remove_own(path)
        out.append((table, kept, before - kept))
    return spark.createDataFrame(out, EXPIRY_SCHEMA)


def load_raw(spark: SparkSession, wh: Warehouse, batches: dict[str, DataFrame], as_of) -> DataFrame:
    """Load landed batches (by feed name) into the raw tables and account for every row.

    A batch that lacks a required column is rejected as a whole; the others still load.
    One row per batch: received = rejected + repeated + inserted.  An audit row of the run is appended.
    """
    began, rows = time.time(), []
    pipeline_id = loading.new_label()
    for name, batch in batches.items():
        feed, missing = loading.FEEDS[name], rules.missing_columns(batch, name)
        label = f"{pipeline_id}-{name}"
        if missing:
            result = loading.reject_batch(wh, feed, batch, missing, label)
        else:
            landed = conform(batch, StructType([*feed.schema.fields, StructField("created_at", TimestampType())]))
            result = loading.load_feed(wh, feed, landed, as_of, batch_label=label, raw_only=True)
        rows.append((name, not missing, missing, result.received, result.rejected, result.repeated, result.raw))
    inserted, rejected = sum(r[6] for r in rows), sum(r[4] for r in rows)
    stage = ("load_raw", "success" if all(r[1] for r in rows) else "failed", inserted, rejected, time.time() - began,
             "; ".join(f"{r[0]} lacks {', '.join(r[2])}" for r in rows if r[2]) or None)
    wh.replace_partition("etl_run_logs", _audit_rows(spark, pipeline_id, [stage], as_of), "pipeline_id", pipeline_id)
    return spark.createDataFrame(rows, ACCOUNT_SCHEMA)


ACCOUNT_SCHEMA = ("batch string, is_valid boolean, missing array<string>, received long, rejected long, "
                  "repeated long, inserted long")

#: Rankings of the market: the ranked column, and whether ranks leave gaps after ties.
RANKINGS = {
    "market_cap_rank": ("market_cap", "rank"),
    "gainer_rank": ("price_change_24h", "rank"),
    "volume_rank": ("volume", "dense_rank"),
}
RANKED_COLUMNS = ["coin_id", "symbol", "name", "price", "market_cap", "volume", "price_change_24h", "price_change_7d",
                  "snapshot_time"]


def market_ranking(wh: Warehouse, market: DataFrame) -> DataFrame:
    """Each coin's latest snapshot ranked by cap, 24h change and volume, highest first.

    NULL ranks before every value (a coin without a 24h change ranks first), and
    ties share a rank.  Coins are ranked in ranges of each order, never all in one task.
    """
    coins, _ = wh.stage("ranking", last_per_key(market, ["coin_id"], ORDER).select(*RANKED_COLUMNS))
    for name, (column, ranking) in RANKINGS.items():
        coins = ranked(coins, [F.col(column).desc_nulls_first()], name, f"{wh.root}/_staging/{name}", ranking)
    return coins.select(*RANKED_COLUMNS, *[F.col(name).cast("int").alias(name) for name in RANKINGS])


def repair_open_candles(wh: Warehouse, landed: DataFrame, as_of) -> DataFrame:
    """Correct processed candles whose last ``landed`` version differs from the stored one; returns the corrections.

    Only the months of corrected candles are rewritten, and the raw table stays as it is.
    Later loads skip stored keys, so they never undo a correction.
    """
    feed = loading.FEEDS["candles"]
    months = [r[0] for r in landed.select(loading.partition_value(feed.time_col)).distinct().collect() if r[0]]
    stored = loading.stored_rows(wh, feed, months=months)
    repairs, _ = wh.stage("candle-repairs", open_candle_repairs(stored, landed))
    corrected = repairs.select(*feed.columns, as_of_literal(as_of).alias("processed_time"))
    wh.upsert(loading.processed_table(feed), corrected, feed.key, loading.PARTITION,
              partition_value=loading.partition_value(feed.time_col))
    return repairs


def price_forecast(wh: Warehouse, market: DataFrame, last_day: str) -> DataFrame:
    """Forecast the closes of the day after ``last_day``, with a backtest over the days up to it.

    The fitted model is kept in ``forecast_model``, and its error beside that of
    repeating the latest close in ``forecast_errors``, both under the forecast's day.
    """
    wh.replace_partition("forecast_model", analysis.forecast_model(market, last_day), "fitted_on", last_day)
    model = wh.spark.read.schema(FORECAST_MODEL).parquet(f"{wh.path('forecast_model')}/fitted_on={last_day}")
    wh.replace_partition("forecast_errors", analysis.forecast_errors(model, last_day), "fitted_on", last_day)
    return analysis.price_forecast(model, last_day)


FORECAST_MODEL = ("coin_id string, snapshot_date date, close_price decimal(24,8), last_close double, last_step double, "
                  "closes_before long, trend double")

"""Declared schemas, natural keys and column sets of every table."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(24, 8)
MONEY = DecimalType(30, 2)
SUPPLY = DecimalType(30, 4)
PERCENT = DecimalType(10, 4)
SECONDS = DecimalType(10, 4)
TOTAL = DecimalType(36, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MARKET_FIELDS = (
    ("coin_id", StringType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("price", PRICE),
    ("market_cap", MONEY),
    ("volume", MONEY),
    ("circulating_supply", SUPPLY),
    ("price_change_24h", PERCENT),
    ("price_change_7d", PERCENT),
    ("price_change_30d", PERCENT),
    ("snapshot_time", TimestampType()),
    ("source", StringType()),
)
CANDLE_FIELDS = (
    ("symbol", StringType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("volume", SUPPLY),
    ("timestamp", TimestampType()),
    ("source", StringType()),
)
SENTIMENT_FIELDS = (
    ("index_value", ShortType()),
    ("classification", StringType()),
    ("timestamp", TimestampType()),
    ("source", StringType()),
)
ARRIVAL = (("created_at", TimestampType()),)

MARKET_COLUMNS = [name for name, _ in MARKET_FIELDS]
CANDLE_COLUMNS = [name for name, _ in CANDLE_FIELDS]
SENTIMENT_COLUMNS = [name for name, _ in SENTIMENT_FIELDS]

MARKET_KEY = ["coin_id", "snapshot_time", "source"]
CANDLE_KEY = ["symbol", "timestamp", "source"]
SENTIMENT_KEY = ["timestamp", "source"]

# Landed tables, as the ingestion side receives them.
MARKET_SNAPSHOTS = _struct(*MARKET_FIELDS, *ARRIVAL)
CANDLES = _struct(*CANDLE_FIELDS, *ARRIVAL)
SENTIMENT_READINGS = _struct(*SENTIMENT_FIELDS, *ARRIVAL)
FEED_RESPONSES = _struct(
    ("response_id", LongType()),
    ("api_name", StringType()),
    ("request_key", StringType()),
    ("fetched_at", TimestampType()),
    ("status", StringType()),
    ("duration", SECONDS),
    ("body", StringType()),
)
RUN_LOGS = _struct(
    ("log_id", LongType()),
    ("pipeline_id", StringType()),
    ("stage", StringType()),
    ("status", StringType()),
    ("rows_processed", LongType()),
    ("rows_rejected", LongType()),
    ("execution_time", SECONDS),
    ("error_message", StringType()),
    ("run_time", TimestampType()),
)
REQUEST_LOGS = _struct(
    ("request_id", LongType()),
    ("api_name", StringType()),
    ("status", StringType()),
    ("duration", SECONDS),
    ("timestamp", TimestampType()),
)
WATCHLIST = _struct(
    ("coin_id", StringType()),
    ("pair", StringType()),
    ("added_at", TimestampType()),
)

LANDED = {
    "market_snapshots": MARKET_SNAPSHOTS,
    "candles": CANDLES,
    "sentiment_readings": SENTIMENT_READINGS,
    "feed_responses": FEED_RESPONSES,
    "run_logs": RUN_LOGS,
    "request_logs": REQUEST_LOGS,
    "watchlist": WATCHLIST,
}

# Stored layers.
MARKET = _struct(*MARKET_FIELDS)
CANDLE = _struct(*CANDLE_FIELDS)
SENTIMENT = _struct(*SENTIMENT_FIELDS)
PROCESSED_MARKET = _struct(*MARKET_FIELDS, ("processed_time", TimestampType()))
PROCESSED_CANDLE = _struct(*CANDLE_FIELDS, ("processed_time", TimestampType()))
PROCESSED_SENTIMENT = _struct(*SENTIMENT_FIELDS, ("processed_time", TimestampType()))
ETL_RUN_LOG = _struct(
    ("pipeline_id", StringType()),
    ("stage", StringType()),
    ("status", StringType()),
    ("rows_processed", LongType()),
    ("rows_rejected", LongType()),
    ("execution_time", SECONDS),
    ("error_message", StringType()),
    ("run_time", TimestampType()),
)
API_REQUEST_LOG = _struct(
    ("api_name", StringType()),
    ("status", StringType()),
    ("duration", SECONDS),
    ("timestamp", TimestampType()),
)
COIN_STATE = _struct(
    ("coin_id", StringType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("price", PRICE),
    ("market_cap", MONEY),
    ("volume", MONEY),
    ("snapshot_time", TimestampType()),
    ("source", StringType()),
    ("change_time", TimestampType()),
    ("change_source", StringType()),
    ("change_symbol", StringType()),
    ("change_name", StringType()),
    ("change_price", PRICE),
    ("change_market_cap", MONEY),
    ("change_volume", MONEY),
    ("price_change_24h", PERCENT),
)
LOAD_COUNTS = _struct(
    ("batch", StringType()),
    ("received", LongType()),
    ("rejected", LongType()),
    ("repeated", LongType()),
    ("inserted", LongType()),
)

# Marts.
COIN_SUMMARY = _struct(
    ("coin_id", StringType()),
    ("snapshot_date", DateType()),
    ("coin_name", StringType()),
    ("symbol", StringType()),
    ("avg_price", PRICE),
    ("highest_price", PRICE),
    ("lowest_price", PRICE),
    ("latest_price", PRICE),
    ("market_cap", MONEY),
    ("circulating_supply", SUPPLY),
    ("rolling_avg_7d", PRICE),
    ("volatility", DoubleType()),
    ("price_change_24h", PERCENT),
    ("price_change_7d", PERCENT),
    ("price_change_30d", PERCENT),
)
MARKET_OVERVIEW = _struct(
    ("snapshot_date", DateType()),
    ("total_market_cap", TOTAL),
    ("total_volume", TOTAL),
    ("btc_price", PRICE),
    ("eth_price", PRICE),
    ("btc_dominance", DecimalType(6, 2)),
    ("eth_dominance", DecimalType(6, 2)),
    ("coin_count", IntegerType()),
)
MOVERS = _struct(
    ("coin_id", StringType()),
    ("symbol", StringType()),
    ("coin_name", StringType()),
    ("price", PRICE),
    ("price_change_24h", PERCENT),
    ("market_cap", MONEY),
    ("volume", MONEY),
    ("rank_position", IntegerType()),
    ("snapshot_date", DateType()),
)
VOLUME_TRENDS = _struct(
    ("coin_id", StringType()),
    ("snapshot_date", DateType()),
    ("symbol", StringType()),
    ("daily_volume", MONEY),
    ("avg_7d_volume", MONEY),
    ("volume_change_pct", PERCENT),
)
PRICE_HISTORY = _struct(
    ("coin_id", StringType()),
    ("snapshot_date", DateType()),
    ("symbol", StringType()),
    ("open_price", PRICE),
    ("close_price", PRICE),
    ("high_price", PRICE),
    ("low_price", PRICE),
    ("avg_price", PRICE),
    ("ma_7d", PRICE),
    ("ma_30d", PRICE),
)
DAILY_SENTIMENT = _struct(
    ("snapshot_date", DateType()),
    ("avg_index", DecimalType(5, 2)),
    ("classification", StringType()),
    ("min_index", ShortType()),
    ("max_index", ShortType()),
)
RUN_HEALTH = _struct(
    ("snapshot_date", DateType()),
    ("total_runs", IntegerType()),
    ("successful_runs", IntegerType()),
    ("failed_runs", IntegerType()),
    ("avg_execution_time", DecimalType(10, 2)),
    ("total_rows_processed", LongType()),
    ("total_rows_rejected", LongType()),
)

MART_KEYS = {
    "coin_summary": ["coin_id", "snapshot_date"],
    "market_overview": ["snapshot_date"],
    "volume_trends": ["coin_id", "snapshot_date"],
    "price_history": ["coin_id", "snapshot_date"],
    "daily_sentiment": ["snapshot_date"],
    "run_health": ["snapshot_date"],
}
# Labels an upsert keeps from the first stored version of a key.
MART_STICKY = {
    "coin_summary": ["coin_name", "symbol"],
    "volume_trends": ["symbol"],
    "price_history": ["symbol"],
}

QUARANTINE_FIELDS = (("failed_rules", ArrayType(StringType())), ("is_valid", BooleanType()))

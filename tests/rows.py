"""Small hand-built frames for unit tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from marketlake.schemas import CANDLES, MARKET_SNAPSHOTS, SENTIMENT_READINGS, RUN_LOGS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """An aware UTC instant from 'YYYY-MM-DD HH:MM[:SS[.ffffff]]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def market_row(**kw):
    base = dict(
        coin_id="bitcoin", symbol="BTC", name="Bitcoin", price=D("7.25"),
        market_cap=D("1600"), volume=D("90.5"), circulating_supply=D("220.6896"),
        price_change_24h=D("0.31"), price_change_7d=D("4"), price_change_30d=D("-6.75"),
        snapshot_time=ts("2024-06-01 12:00"), source="market_api", created_at=ts("2024-06-01 12:00:05"),
    )
    base.update(kw)
    return tuple(base[f.name] for f in MARKET_SNAPSHOTS.fields)


def market(spark, *rows):
    return spark.createDataFrame(list(rows), MARKET_SNAPSHOTS)


def two_coins(spark):
    return market(
        spark,
        market_row(),
        market_row(coin_id="ethereum", symbol="ETH", name="Ethereum", price=D("0.5"),
                   market_cap=D("400"), volume=D("33"),
                   circulating_supply=D("800"), price_change_24h=D("-12"),
                   price_change_7d=D("0"), price_change_30d=None),
    )


def candle_row(**kw):
    base = dict(symbol="BTCUSDT", open=D("7"), high=D("7.5"), low=D("6.5"),
                close=D("7.25"), volume=D("12"), timestamp=ts("2024-06-01 12:00"),
                source="exchange_api", created_at=ts("2024-06-01 12:00:05"))
    base.update(kw)
    return tuple(base[f.name] for f in CANDLES.fields)


def candles(spark, *rows):
    return spark.createDataFrame(list(rows), CANDLES)


def sentiment_row(**kw):
    base = dict(index_value=31, classification="Fear", timestamp=ts("2024-06-01 00:00"),
                source="mood_index_1", created_at=ts("2024-06-01 00:00:05"))
    base.update(kw)
    return tuple(base[f.name] for f in SENTIMENT_READINGS.fields)


def sentiment(spark, *rows):
    return spark.createDataFrame(list(rows), SENTIMENT_READINGS)


def run_log_row(**kw):
    base = dict(log_id=1, pipeline_id="run-1", stage="load_raw", status="success",
                rows_processed=10, rows_rejected=1, execution_time=D("1.5"),
                error_message=None, run_time=ts("2024-06-01 12:00"))
    base.update(kw)
    return tuple(base[f.name] for f in RUN_LOGS.fields)


def run_logs(spark, *rows):
    return spark.createDataFrame(list(rows), RUN_LOGS)

"""Pure merge logic of the loaders: first write wins, anti-join inserts,
keyed upserts and day replacement.  The Parquet writers that apply them live
in ``marketlake.plans.store``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.series import first_per_key
from marketlake.operators.rules import valid_rows, validate_candles, validate_market, validate_sentiment
from marketlake.schemas import (
    CANDLE_COLUMNS,
    CANDLE_KEY,
    MARKET_COLUMNS,
    MARKET_KEY,
    SENTIMENT_COLUMNS,
    SENTIMENT_KEY,
)


def new_rows(batch: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Batch rows whose key is not stored yet; stored rows never change.

    The stored side contributes only its key columns, so the scan reads just
    those.  With AQE the join becomes a broadcast anti join when the stored
    keys of the touched dates are small, and stays a sort-merge join otherwise.
    """
    return batch.join(stored.select(*key), list(key), "left_anti")


def market_first_writes(df: DataFrame) -> DataFrame:
    """Valid market rows, one per key: earliest ``created_at``, then least price.

    Keeps ``created_at`` beside the twelve market columns.
    """
    valid = valid_rows(validate_market(df)).select(*MARKET_COLUMNS, "created_at")
    return first_per_key(valid, MARKET_KEY, ["created_at", "price"])


def candle_first_writes(df: DataFrame) -> DataFrame:
    """Valid candles with a symbol, one per key: earliest ``created_at``, then least close, then least volume."""
    valid = valid_rows(validate_candles(df)).where(F.col("symbol").isNotNull())
    valid = valid.select(*CANDLE_COLUMNS, "created_at")
    return first_per_key(valid, CANDLE_KEY, ["created_at", "close", "volume"])


def sentiment_first_writes(df: DataFrame) -> DataFrame:
    """Valid readings with a time, one per key: earliest ``created_at``, then least value."""
    valid = valid_rows(validate_sentiment(df)).where(F.col("timestamp").isNotNull())
    valid = valid.select(*SENTIMENT_COLUMNS, "created_at")
    return first_per_key(valid, SENTIMENT_KEY, ["created_at", "index_value"])


def load_market_batch(df: DataFrame) -> DataFrame:
    """The processed market rows a first-write-wins load of ``df`` stores."""
    return market_first_writes(df).select(*MARKET_COLUMNS)


def load_candle_batch(df: DataFrame) -> DataFrame:
    return candle_first_writes(df).select(*CANDLE_COLUMNS)


def load_sentiment_batch(df: DataFrame) -> DataFrame:
    return sentiment_first_writes(df).select(*SENTIMENT_COLUMNS)


def upsert(
    stored: DataFrame,
    fresh: DataFrame,
    key: Sequence[str],
    sticky: Sequence[str] = (),
) -> DataFrame:
    """``INSERT ... ON CONFLICT (key) DO UPDATE`` as a full outer join.

    New keys are inserted; a matching key takes every measure from ``fresh``,
    NULLs included (presence flags, not ``coalesce``, decide), while the
    ``sticky`` labels keep their stored value; other stored rows are kept.
    """
    key = list(key)
    cols = [c for c in fresh.columns]
    s = stored.select(*cols).withColumn("_in_stored", F.lit(True))
    f = fresh.select(*cols).withColumn("_in_fresh", F.lit(True))
    joined = s.alias("s").join(f.alias("f"), key, "full_outer")
    picked = []
    for c in cols:
        if c in key:
            picked.append(F.col(c))
            continue
        take_stored = F.col("s._in_stored").isNotNull() & (
            F.col("f._in_fresh").isNull() | F.lit(c in sticky)
        )
        picked.append(F.when(take_stored, F.col(f"s.{c}")).otherwise(F.col(f"f.{c}")).alias(c))
    return joined.select(*picked)


def replace_day(stored: DataFrame, fresh: DataFrame, day_col: str, day) -> DataFrame:
    """All stored rows of other days plus ``fresh`` for ``day``; an empty
    ``fresh`` clears the day."""
    return stored.where(F.col(day_col) != day).unionByName(fresh.select(*stored.columns))

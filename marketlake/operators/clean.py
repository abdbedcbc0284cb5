"""Typing and null-dropping of validated batches before the processed layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, ShortType

from marketlake.functions.columns import as_of_literal
from marketlake.schemas import CANDLE_FIELDS, MARKET_FIELDS


def coerce(df: DataFrame, col: str, dtype: DataType) -> Column:
    """Lenient conversion: unparsable text and out-of-range values become NULL.

    Decimals round half away from zero to their scale.  A column already of
    the target type is passed through untouched.
    """
    field = df.schema[col]
    if field.dataType == dtype:
        return F.col(col)
    if isinstance(dtype, ShortType):
        wide = F.col(col).try_cast(DecimalType(38, 6))
        return F.round(wide, 0).try_cast(dtype)
    if isinstance(dtype, DecimalType):
        return F.col(col).try_cast(DecimalType(38, 12)).try_cast(dtype)
    return F.col(col).try_cast(dtype)


def clean_market(df: DataFrame, as_of) -> DataFrame:
    """The twelve market columns, typed, without rows lacking coin, price or cap.

    NULL volume, symbol and other columns survive; negative values survive
    too, because validation has already judged them.
    """
    cols = []
    for name, dtype in MARKET_FIELDS:
        if name not in df.columns:
            cols.append(F.lit(None).cast(dtype).alias(name))
        else:
            cols.append(coerce(df, name, dtype).alias(name))
    typed = df.select(*cols)
    return typed.dropna(subset=["coin_id", "price", "market_cap"]).withColumn(
        "processed_time", as_of_literal(as_of)
    )


def clean_candles(df: DataFrame, as_of) -> DataFrame:
    """All candle columns with typed measures, without rows lacking symbol, close or volume."""
    measures = {c: t for c, t in CANDLE_FIELDS if c in ("open", "high", "low", "close", "volume")}
    typed = df.withColumns({c: coerce(df, c, t) for c, t in measures.items()})
    return typed.dropna(subset=["symbol", "close", "volume"]).withColumn(
        "processed_time", as_of_literal(as_of)
    )


def clean_sentiment(df: DataFrame, as_of) -> DataFrame:
    """All sentiment columns with a whole-number index, without rows lacking value or time."""
    typed = df.withColumn("index_value", coerce(df, "index_value", ShortType()))
    return typed.dropna(subset=["index_value", "timestamp"]).withColumn(
        "processed_time", as_of_literal(as_of)
    )

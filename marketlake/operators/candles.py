"""Repair of candles stored while their hour was running, and a plan to fetch missing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import as_of_literal
from marketlake.functions.series import last_per_key
from marketlake.operators.rules import valid_rows, validate_candles
from marketlake.schemas import CANDLE_COLUMNS, CANDLE_KEY

MEASURES = ["open", "high", "low", "close", "volume"]
#: Candles that one exchange response carries.
HOURS_PER_REQUEST = 24


def final_versions(candles: DataFrame) -> DataFrame:
    """The last valid version of each landed candle.

    Of versions that arrived together the one with the greatest volume counts, as volume only
    grows while an hour runs.
    """
    valid = valid_rows(validate_candles(candles)).where(F.col("symbol").isNotNull())
    order = ["created_at", "volume", "close", "high", "low", "open"]
    return last_per_key(valid.select(*CANDLE_COLUMNS, "created_at"), CANDLE_KEY, order).select(*CANDLE_COLUMNS)


def open_candle_repairs(stored: DataFrame, candles: DataFrame) -> DataFrame:
    """Stored candles whose final version among the landed ``candles`` differs, with its values
    and the stored close and volume."""
    before = stored.select(*CANDLE_KEY, *[F.col(c).alias(f"stored_{c}") for c in MEASURES])
    both = final_versions(candles).join(before, CANDLE_KEY)
    same = [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in MEASURES]
    differs = ~(same[0] & same[1] & same[2] & same[3] & same[4])
    return both.where(differs).select(*CANDLE_KEY, *MEASURES, "stored_close", "stored_volume")


def missing_hours(candles: DataFrame, watchlist: DataFrame, until) -> DataFrame:
    """Unbroken runs of hours without a candle, per watched pair, with the requests that fill them.

    A pair is expected from the hour it was first watched to the hour of ``until``, the newest
    candle of any pair.  A run lies between two neighbouring covered hours, so only hours with
    candles are read, however long a gap is.
    """
    last_hour = F.date_trunc("hour", as_of_literal(until))
    pairs = (
        watchlist.where(F.col("pair").isNotNull())
        .groupBy("pair").agg(F.date_trunc("hour", F.min("added_at")).alias("first_hour"))
        .where(F.col("first_hour") <= last_hour)
    )
    hour = F.expr("INTERVAL 1 HOUR")
    covered = (
        candles.select(F.col("symbol").alias("pair"), F.date_trunc("hour", "timestamp").alias("hour")).distinct()
        .join(pairs, "pair").where(F.col("hour") >= F.col("first_hour")).select("pair", "hour")
    )
    # The hours just outside a pair's range close its first and last run.
    borders = pairs.select("pair", F.explode(F.array(F.col("first_hour") - hour, last_hour + hour)).alias("hour"))
    following = F.lead("hour").over(Window.partitionBy("pair").orderBy("hour"))
    runs = covered.unionByName(borders).withColumn("following", following)
    hours = F.floor((F.unix_seconds("following") - F.unix_seconds("hour")) / 3600) - 1
    return runs.withColumn("hours", hours.cast("long")).where(F.col("hours") > 0).select(
        "pair",
        (F.col("hour") + hour).alias("gap_start"),
        (F.col("following") - hour).alias("gap_end"),
        "hours",
        F.ceil(F.col("hours") / HOURS_PER_REQUEST).cast("long").alias("requests"),
    )

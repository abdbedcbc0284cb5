"""Keep the stored daily price history right as new and late snapshots arrive.

A late row changes its own day and the moving means of the coin's next 29 days
with data.  Only the coins of a batch are computed again, each from the day
whose price the first changed mean still needs, so no lookback shortens the
means of older days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlake.functions.columns import day_of
from marketlake.operators import marts
from marketlake.plans import loading
from marketlake.plans.refresh import MART_PARTITION
from marketlake.plans.store import Warehouse
from marketlake.schemas import MART_KEYS, PRICE_HISTORY

TABLE = "price_history"
#: Days with data in the longest moving mean.
MEAN_DAYS = 30


def _month(day: str) -> Column:
    return F.date_format(day, "yyyy-MM")


def update_price_history(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """Bring the stored history up to date after ``batch`` was loaded; returns the rows that changed.

    ``batch`` (coin_id, snapshot_time ...) tells which coins and days to look at.  Rows of it that
    the load rejected or had stored before change nothing.
    """
    stored = wh.read(TABLE, StructType([*PRICE_HISTORY.fields, StructField(MART_PARTITION, StringType())]))
    touched = batch.where(F.col("coin_id").isNotNull()).groupBy("coin_id").agg(
        F.min(day_of("snapshot_time")).alias("changed_from"))
    back = Window.partitionBy("coin_id").orderBy(F.desc("snapshot_date"))
    needed = stored.join(touched, "coin_id").where(F.col("snapshot_date") < F.col("changed_from")).select(
        "coin_id", "snapshot_date", F.row_number().over(back).alias("_back")).where(F.col("_back") < MEAN_DAYS)
    starts = touched.join(needed.groupBy("coin_id").agg(F.min("snapshot_date").alias("_first")), "coin_id", "left").select(
        "coin_id", "changed_from", F.coalesce("_first", "changed_from").alias("read_from"))
    starts, starts_path = wh.stage("price-history-starts", starts)
    read_month, changed_month = starts.agg(F.min(_month("read_from")), F.min(_month("changed_from"))).first()

    market = loading.stored_rows(wh, loading.FEEDS["market"], since_month=read_month)
    market = market.join(starts.select("coin_id", "read_from"), "coin_id").where(
        day_of("snapshot_time") >= F.col("read_from")).drop("read_from")
    columns = PRICE_HISTORY.fieldNames()
    fresh = marts.price_history(market, None, None).join(starts.select("coin_id", "changed_from"), "coin_id").where(
        F.col("snapshot_date") >= F.col("changed_from")).select(*columns)
    if changed_month is not None:
        stored = stored.where(F.col(MART_PARTITION) >= changed_month)
    changed, _ = wh.stage("price-history-changes", fresh.subtract(stored.select(*columns)))
    wh.upsert(TABLE, changed, MART_KEYS[TABLE], MART_PARTITION, partition_value=_month("snapshot_date"))
    wh._remove_own(starts_path)
    return changed

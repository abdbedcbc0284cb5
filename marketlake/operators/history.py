"""Backfills: the overview and the movers of every past day, as they stood at
that day's end.

Each coin's state carries forward to the days after its last snapshot.  The
overview uses that linearly: a coin's change of cap or volume between two of
its days with data is a delta on the day it happens, and a running sum of the
daily deltas gives the total for every calendar day, so the work grows with
the coin-days that have data, not with coins times calendar days.  The movers
need a ranking per day, so each coin's state is expanded over the days it is
current, and a per-day ``rank() <= k`` is limited inside every partition
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from marketlake.functions.columns import day_of
from marketlake.functions.series import last_per_key
from marketlake.operators.marts import ORDER, overview_columns


def date_bounds(df: DataFrame, time_col: str):
    """First and last UTC date of ``time_col`` as ISO strings (one tiny action)."""
    row = df.agg(
        F.date_format(F.min(day_of(time_col)), "yyyy-MM-dd").alias("lo"),
        F.date_format(F.max(day_of(time_col)), "yyyy-MM-dd").alias("hi"),
    ).first()
    return (row["lo"], row["hi"]) if row and row["lo"] else (None, None)


def calendar(spark: SparkSession, first: str, last: str, name: str = "snapshot_date") -> DataFrame:
    """One row per date from ``first`` to ``last`` inclusive."""
    days = spark.sql(f"SELECT datediff(DATE'{last}', DATE'{first}') + 1 AS n").first()["n"]
    return spark.range(int(days)).select(F.date_add(F.lit(first).cast("date"), F.col("id").cast("int")).alias(name))


def _daily_latest(market: DataFrame) -> DataFrame:
    with_day = market.withColumn("snapshot_date", day_of("snapshot_time"))
    return last_per_key(with_day, ["coin_id", "snapshot_date"], ORDER)


def market_overview_history(spark: SparkSession, market: DataFrame) -> DataFrame:
    """The market overview of every day from the first to the last snapshot date."""
    first, last = date_bounds(market, "snapshot_time")
    if first is None:
        return _empty_overview(spark)
    daily = _daily_latest(market)
    w = Window.partitionBy("coin_id").orderBy("snapshot_date")
    deltas = daily.select(
        "snapshot_date",
        (F.col("market_cap") - F.coalesce(F.lag("market_cap").over(w), F.lit(0))).alias("_dcap"),
        (F.col("volume") - F.coalesce(F.lag("volume").over(w), F.lit(0))).alias("_dvol"),
        F.when(F.lag("snapshot_date").over(w).isNull(), 1).otherwise(0).alias("_new"),
    )
    per_day = deltas.groupBy("snapshot_date").agg(
        F.sum("_dcap").alias("_dcap"), F.sum("_dvol").alias("_dvol"), F.sum("_new").alias("_new")
    )
    refs = daily.where(F.col("coin_id").isin("bitcoin", "ethereum")).groupBy("snapshot_date").agg(
        F.max(F.when(F.col("coin_id") == "bitcoin", F.col("price"))).alias("_btc_p"),
        F.max(F.when(F.col("coin_id") == "ethereum", F.col("price"))).alias("_eth_p"),
        F.max(F.when(F.col("coin_id") == "bitcoin", F.col("market_cap"))).alias("_btc_c"),
        F.max(F.when(F.col("coin_id") == "ethereum", F.col("market_cap"))).alias("_eth_c"),
    )
    # One row per calendar day: the running sums and the carried bitcoin and ethereum values
    # are global windows over days, after every reduction.
    days = calendar(spark, first, last).join(per_day, "snapshot_date", "left").join(
        refs, "snapshot_date", "left"
    )
    run = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    carried = days.select(
        "snapshot_date",
        F.sum("_dcap").over(run).alias("_cap"),
        F.sum("_dvol").over(run).alias("_volume"),
        F.coalesce(F.sum("_new").over(run), F.lit(0)).alias("_coins"),
        F.last("_btc_p", ignorenulls=True).over(run).alias("_btc_price"),
        F.last("_eth_p", ignorenulls=True).over(run).alias("_eth_price"),
        F.last("_btc_c", ignorenulls=True).over(run).alias("_btc_cap"),
        F.last("_eth_c", ignorenulls=True).over(run).alias("_eth_cap"),
    )
    return carried.select(*overview_columns(F.col("snapshot_date")))


def _empty_overview(spark: SparkSession) -> DataFrame:
    from marketlake.schemas import MARKET_OVERVIEW

    return spark.createDataFrame([], MARKET_OVERVIEW)


def movers_history(spark: SparkSession, market: DataFrame, k: int = 10) -> DataFrame:
    """Top gainers and losers of every day, each coin represented by its latest
    snapshot with a 24h change before the day's end."""
    from marketlake.schemas import MOVERS

    first, last = date_bounds(market, "snapshot_time")
    if first is None:
        return spark.createDataFrame([], MOVERS).withColumn("side", F.lit(None).cast("string")).select(*_MOVER_OUT)
    with_change = market.where(F.col("price_change_24h").isNotNull())
    daily = _daily_latest(with_change)
    w = Window.partitionBy("coin_id").orderBy("snapshot_date")
    until = F.coalesce(F.date_sub(F.lead("snapshot_date").over(w), 1), F.lit(last).cast("date"))
    spans = daily.withColumn("_until", until).withColumn(
        "side",
        F.when(F.col("price_change_24h") > 0, "gainer").when(F.col("price_change_24h") < 0, "loser"),
    ).where(F.col("side").isNotNull())
    current = spans.select(
        "*", F.explode(F.sequence(F.col("snapshot_date"), F.col("_until"))).alias("_day")
    )
    signed = F.when(F.col("side") == "gainer", -F.col("price_change_24h")).otherwise(
        F.col("price_change_24h")
    )
    ranked = current.withColumn(
        "rank_position", F.rank().over(Window.partitionBy("_day", "side").orderBy(signed))
    ).where(F.col("rank_position") <= k)
    return ranked.select(
        F.col("_day").alias("snapshot_date"),
        "side",
        "coin_id",
        "symbol",
        F.col("name").alias("coin_name"),
        "price",
        "price_change_24h",
        "market_cap",
        "volume",
        F.col("rank_position").cast(IntegerType()),
    )


_MOVER_OUT = [
    "snapshot_date", "side", "coin_id", "symbol", "coin_name", "price",
    "price_change_24h", "market_cap", "volume", "rank_position",
]

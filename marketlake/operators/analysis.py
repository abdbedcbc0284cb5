"""Comparisons over all price history: two feeds of one price, risk per coin, and forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import day_of
from marketlake.operators.marts import ORDER

REFERENCE_COIN = "bitcoin"
#: Returns that differ by less are equal but for rounding.
NOISE = 1e-12
#: Closes that a coin needs before it is forecast, and days of the backtest.
MIN_CLOSES = 30
BACKTEST_DAYS = 30
#: Daily log returns count up to this size in a fit, so that a wrong price cannot rule it.
MAX_STEP = 0.5
#: A fit is drawn towards "no trend" as by so many days of ordinary returns.
PRIOR_DAYS = 30


def reconcile_prices(market: DataFrame, candles: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Market prices against the candles of the same coin and hour, per coin and day.

    Candles get their coins first.  The join then runs on coin and hour, so the
    rows of a busy coin are spread over its hours.
    """
    links = watchlist.where(F.col("pair").isNotNull()).select("coin_id", "pair").distinct()
    hourly = candles.join(links, F.col("symbol") == F.col("pair")).select(
        "coin_id", "pair", F.date_trunc("hour", "timestamp").alias("hour"), "low", "high", "close")
    prices = market.select("coin_id", "price", "snapshot_time", F.date_trunc("hour", "snapshot_time").alias("hour"))
    price, close = F.col("price").cast("double"), F.col("close").cast("double")
    gap = F.when(F.col("close") > 0, F.abs(price - close) / close * 100)
    return prices.join(hourly, ["coin_id", "hour"]).groupBy("coin_id", day_of("snapshot_time").alias("snapshot_date"), "pair").agg(
        F.count(F.lit(1)).alias("comparisons"),
        F.count_if((F.col("price") < F.col("low")) | (F.col("price") > F.col("high"))).alias("outside"),
        F.avg(gap).alias("mean_gap_pct"),
        F.max(gap).alias("max_gap_pct"),
    ).select("coin_id", "snapshot_date", "pair", "comparisons", "outside", "mean_gap_pct", "max_gap_pct")


def daily_closes(market: DataFrame) -> DataFrame:
    """Price of each coin's latest row of each UTC day."""
    return market.groupBy("coin_id", day_of("snapshot_time").alias("snapshot_date")).agg(
        F.max_by("price", F.struct(*ORDER)).alias("close_price"))


def _by_day():
    return Window.partitionBy("coin_id").orderBy("snapshot_date")


def coin_risk(market: DataFrame) -> DataFrame:
    """Volatility, deepest fall from a peak, and correlation with the reference coin, per coin.

    All windows hold one row per day.  Returns exist only between neighbouring calendar days.
    """
    close, day = F.col("close_price").cast("double"), _by_day()
    before, adjacent = F.lag(close).over(day), F.date_add(F.lag("snapshot_date").over(day), 1) == F.col("snapshot_date")
    peak = F.max(close).over(day.rowsBetween(Window.unboundedPreceding, 0))
    days = daily_closes(market).select(
        "coin_id", "snapshot_date",
        F.when(adjacent & (before > 0), close / before - 1).alias("daily_return"),
        F.when(peak > 0, (peak - close) / peak * 100).otherwise(F.lit(0.0)).alias("fall"),
    )
    reference = days.where(F.col("coin_id") == REFERENCE_COIN).select("snapshot_date", F.col("daily_return").alias("reference"))
    paired = F.col("daily_return").isNotNull() & F.col("reference").isNotNull()

    own, other = F.when(paired, F.col("daily_return")), F.when(paired, F.col("reference"))

    def varies(c: Column) -> Column:
        return F.max(c) - F.min(c) > NOISE

    comparable = (F.count_if(paired) >= 3) & varies(own) & varies(other)
    return days.join(reference, "snapshot_date", "left").groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.stddev_samp("daily_return").alias("volatility"),
        F.max("fall").alias("max_drawdown_pct"),
        # Spark's own correlation fails on a constant side, which is a division by zero.
        F.when(comparable, F.try_divide(F.covar_pop(own, other), F.stddev_pop(own) * F.stddev_pop(other))).alias("btc_correlation"),
    )


def forecast_model(market: DataFrame, last_day) -> DataFrame:
    """What is known before each day about a coin's next close, up to the day after ``last_day``.

    A day's log return is taken as ``trend`` times the one before.  The trend is fitted by least
    squares to the coin's earlier days alone, from running sums, so it needs no refit per day:
    negative where moves are usually undone, near zero where prices just wander.
    """
    next_day = F.date_add(F.lit(last_day).cast("date"), 1)
    closes = daily_closes(market)
    ahead = closes.select("coin_id").distinct().select("coin_id", next_day.alias("snapshot_date"),
                                                       F.lit(None).cast("decimal(24,8)").alias("close_price"))
    day = _by_day()
    close, before = F.col("close_price").cast("double"), F.lag(F.col("close_price").cast("double")).over(day)
    step = F.greatest(F.least(F.log(close / before), F.lit(MAX_STEP)), F.lit(-MAX_STEP))
    steps = closes.unionByName(ahead).withColumn("last_close", before).withColumn(
        "step", F.when((close > 0) & (before > 0), step))
    steps = steps.withColumn("last_step", F.lag("step").over(day))
    earlier = day.rowsBetween(Window.unboundedPreceding, -1)

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c).over(earlier), F.lit(0.0))

    known = F.col("step").isNotNull() & F.col("last_step").isNotNull()
    squares = total(F.when(known, F.col("last_step") * F.col("last_step")))
    pairs = F.count(F.when(known, F.lit(1))).over(earlier)
    prior = F.when(pairs > 0, squares / pairs * PRIOR_DAYS)
    return steps.select(
        "coin_id", "snapshot_date", "close_price", "last_close", "last_step",
        F.count("close_price").over(earlier).alias("closes_before"),
        F.coalesce(F.try_divide(total(F.when(known, F.col("step") * F.col("last_step"))), squares + prior), F.lit(0.0)).alias("trend"),
    )


def price_forecast(model: DataFrame, last_day) -> DataFrame:
    """Forecasts of the day after ``last_day``, and of each of the last days from what was known before it."""
    start = F.date_sub(F.lit(last_day).cast("date"), BACKTEST_DAYS - 1)
    predicted = F.col("last_close") * F.exp(F.col("trend") * F.coalesce("last_step", F.lit(0.0)))
    return model.where((F.col("closes_before") >= MIN_CLOSES) & (F.col("snapshot_date") >= start)).select(
        "coin_id", "snapshot_date", "close_price", predicted.alias("predicted"))


def forecast_errors(model: DataFrame, last_day) -> DataFrame:
    """Median relative error of the backtest, beside that of repeating the latest close."""
    start = F.date_sub(F.lit(last_day).cast("date"), BACKTEST_DAYS - 1)
    tested = price_forecast(model, last_day).where(F.col("close_price") > 0)
    repeated = model.where((F.col("closes_before") >= MIN_CLOSES) & (F.col("snapshot_date") >= start) & (F.col("close_price") > 0))

    def error(c: str) -> Column:
        return F.median(F.abs(F.col(c) / F.col("close_price").cast("double") - 1))

    return tested.agg(error("predicted").alias("error"), F.lit("trend").alias("forecast")).unionByName(
        repeated.agg(error("last_close").alias("error"), F.lit("latest close").alias("forecast")))

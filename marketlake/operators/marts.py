"""The eight daily reporting marts.

Each mart is ``mart(rows, as_of, **parameters) -> DataFrame`` with the
standard lookbacks and limits as defaults.  A lookback keeps rows with ``time >= as_of - N days`` and
is applied before any window, with no upper bound.  Frames named "7d" or
"30d" count rows: snapshots in ``coin_summary``, days that have data in the
others.  Results are rounded half away from zero to each column's scale once,
at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from marketlake.functions.columns import as_of_date, day_of, half_up, lookback, percent, wide
from marketlake.functions.series import last_per_key, row_frame_aggregates

ORDER = ["snapshot_time", "source"]
# Least common multiple of the possible 7-row frame sizes 1..7.
FRAME_LCM = 420


def _latest(*cols: str):
    """Value(s) of the latest row by (snapshot_time, source) inside a group."""
    return F.max_by(F.struct(*cols), F.struct(*ORDER))


def coin_summary(
    market: DataFrame, as_of, lookback_days: int = 90, block_rows: int = 1 << 16
) -> DataFrame:
    """Daily per-coin price summary with row-count rolling mean and volatility.

    ``rolling_avg_7d`` is the day's mean of "mean of the coin's last 7
    snapshots"; ``volatility`` the day's mean of "sample stddev of its last 30
    snapshots" (stddev of price levels, NULL for a single row).  Labels come
    from the day's latest snapshot.  Frames are evaluated in blocks so one
    busy coin does not become one task.
    """
    rows = lookback(market, "snapshot_time", as_of, lookback_days)
    framed = row_frame_aggregates(
        rows,
        ["coin_id"],
        ORDER,
        F.date_trunc("hour", "snapshot_time"),
        [
            ("_s7", "sum", "price", 7),
            ("_c7", "count", "price", 7),
            ("_v30", "stddev_samp", "price", 30),
        ],
        block_rows=block_rows,
    )
    # Every 7-row frame mean is s7 / c7 with c7 in 1..7, all divisors of 420,
    # so 420 * mean = s7 * (420 / c7) is exact and the day's mean of the
    # frame means is one exact decimal division, rounded half up.
    scaled = F.col("_s7") * (F.lit(FRAME_LCM) / F.col("_c7")).cast(DecimalType(3, 0))
    daily = framed.groupBy("coin_id", day_of("snapshot_time").alias("snapshot_date")).agg(
        _latest("name", "symbol", "price").alias("_last"),
        F.avg(wide("price")).alias("avg_price"),
        F.max("price").alias("highest_price"),
        F.min("price").alias("lowest_price"),
        F.max("market_cap").alias("market_cap"),
        F.max("circulating_supply").alias("circulating_supply"),
        F.sum(scaled).alias("_r7_sum"),
        F.count(F.lit(1)).alias("_n"),
        F.avg("_v30").alias("volatility"),
        F.avg(wide("price_change_24h")).alias("price_change_24h"),
        F.avg(wide("price_change_7d")).alias("price_change_7d"),
        F.avg(wide("price_change_30d")).alias("price_change_30d"),
    ).withColumn(
        "rolling_avg_7d",
        F.col("_r7_sum") / (F.col("_n") * FRAME_LCM).cast(DecimalType(20, 0)),
    )
    return daily.select(
        "coin_id",
        "snapshot_date",
        F.col("_last.name").alias("coin_name"),
        F.col("_last.symbol").alias("symbol"),
        half_up("avg_price", 24, 8).alias("avg_price"),
        F.col("highest_price"),
        F.col("lowest_price"),
        F.col("_last.price").alias("latest_price"),
        F.col("market_cap"),
        F.col("circulating_supply"),
        half_up("rolling_avg_7d", 24, 8).alias("rolling_avg_7d"),
        F.col("volatility").cast("double"),
        half_up("price_change_24h", 10, 4).alias("price_change_24h"),
        half_up("price_change_7d", 10, 4).alias("price_change_7d"),
        half_up("price_change_30d", 10, 4).alias("price_change_30d"),
    )


def overview_measures(latest: DataFrame) -> list:
    """Aggregates of the market overview over one latest row per coin."""
    return [
        F.sum("market_cap").alias("_cap"),
        F.sum("volume").alias("_volume"),
        F.count(F.lit(1)).alias("_coins"),
        F.max(F.when(F.col("coin_id") == "bitcoin", F.col("price"))).alias("_btc_price"),
        F.max(F.when(F.col("coin_id") == "ethereum", F.col("price"))).alias("_eth_price"),
        F.max(F.when(F.col("coin_id") == "bitcoin", F.col("market_cap"))).alias("_btc_cap"),
        F.max(F.when(F.col("coin_id") == "ethereum", F.col("market_cap"))).alias("_eth_cap"),
    ]


def dominance(cap: str, total: str):
    """A coin's share of the total cap in percent, 2 places; NULL on a zero total."""
    return percent(F.col(cap), F.col(total)).cast(DecimalType(6, 2))


def overview_columns(date_col) -> list:
    return [
        date_col.alias("snapshot_date"),
        F.col("_cap").cast(DecimalType(36, 2)).alias("total_market_cap"),
        F.col("_volume").cast(DecimalType(36, 2)).alias("total_volume"),
        F.col("_btc_price").cast(DecimalType(24, 8)).alias("btc_price"),
        F.col("_eth_price").cast(DecimalType(24, 8)).alias("eth_price"),
        dominance("_btc_cap", "_cap").alias("btc_dominance"),
        dominance("_eth_cap", "_cap").alias("eth_dominance"),
        F.col("_coins").cast(IntegerType()).alias("coin_count"),
    ]


def market_overview(market: DataFrame, as_of) -> DataFrame:
    """Totals over each coin's latest snapshot, whatever its age; one row dated today.

    A global aggregate always yields one row, so an empty input still gives
    ``coin_count`` 0 with NULL measures.
    """
    return overview_of_latest(last_per_key(market, ["coin_id"], ORDER), as_of)


def overview_of_latest(latest: DataFrame, as_of) -> DataFrame:
    """The overview from one row per coin, its latest snapshot."""
    return latest.agg(*overview_measures(latest)).select(*overview_columns(as_of_date(as_of)))


def _movers(market: DataFrame, as_of, k: int, gainers: bool) -> DataFrame:
    with_change = market.where(F.col("price_change_24h").isNotNull())
    return movers_of_latest(last_per_key(with_change, ["coin_id"], ORDER), as_of, k, gainers)


def movers_of_latest(latest: DataFrame, as_of, k: int, gainers: bool) -> DataFrame:
    """One side of the movers from one row per coin, its latest snapshot with a known 24h change."""
    side = latest.where(F.col("price_change_24h") > 0 if gainers else F.col("price_change_24h") < 0)
    order = F.desc("price_change_24h") if gainers else F.asc("price_change_24h")
    # rank() <= k keeps ties; Spark evaluates the limit per partition
    # (WindowGroupLimit) before the single-partition ranking exchange.
    ranked = side.withColumn("rank_position", F.rank().over(Window.orderBy(order)))
    return ranked.where(F.col("rank_position") <= k).select(
        "coin_id",
        "symbol",
        F.col("name").alias("coin_name"),
        "price",
        "price_change_24h",
        "market_cap",
        "volume",
        F.col("rank_position").cast(IntegerType()),
        as_of_date(as_of).alias("snapshot_date"),
    )


def top_gainers(market: DataFrame, as_of, k: int = 10) -> DataFrame:
    """Coins whose latest non-NULL 24h change is positive, top ``k`` with ties."""
    return _movers(market, as_of, k, gainers=True)


def top_losers(market: DataFrame, as_of, k: int = 10) -> DataFrame:
    """Coins whose latest non-NULL 24h change is negative, top ``k`` with ties."""
    return _movers(market, as_of, k, gainers=False)


def _daily_by_coin(rows: DataFrame, *aggs) -> DataFrame:
    return rows.groupBy("coin_id", day_of("snapshot_time").alias("snapshot_date")).agg(*aggs)


def volume_trends(market: DataFrame, as_of, lookback_days: int = 60) -> DataFrame:
    """Daily mean volume, its 7-day-row mean and the change from the previous day with data.

    The change is NULL unless the previous mean is positive, and NULL when it
    would need more than six integer digits (it cannot be stored).
    """
    rows = lookback(market, "snapshot_time", as_of, lookback_days)
    daily = _daily_by_coin(
        rows, _latest("symbol").alias("_last"), F.avg(wide("volume", 16)).alias("_d"),
        F.sum((F.col("volume") * 100).cast(DecimalType(32, 0))).alias("_cents"),
        F.count("volume").cast(DecimalType(10, 0)).alias("_n"),
    )
    w = Window.partitionBy("coin_id").orderBy("snapshot_date")
    # With means a/n and b/m, the change is (a*m - b*n) / (b*n): whole numbers, so nothing is cut before the rounding.
    mean = F.try_multiply("_cents", F.lag("_n").over(w))
    before = F.try_multiply(F.lag("_cents").over(w), F.col("_n"))
    change = percent(F.try_subtract(mean, before), before, scale=0).try_cast(DecimalType(10, 4))
    return daily.select(
        "coin_id",
        "snapshot_date",
        F.col("_last.symbol").alias("symbol"),
        half_up("_d", 30, 2).alias("daily_volume"),
        half_up(F.avg("_d").over(w.rowsBetween(-6, 0)), 30, 2).alias("avg_7d_volume"),
        change.alias("volume_change_pct"),
    )


def price_history(market: DataFrame, as_of, lookback_days: int = 365) -> DataFrame:
    """Daily open, close, high, low and mean price with 7- and 30-day-row moving
    means of the unrounded daily mean (not of the close)."""
    rows = lookback(market, "snapshot_time", as_of, lookback_days)
    daily = _daily_by_coin(
        rows,
        _latest("symbol", "price").alias("_last"),
        F.min_by("price", F.struct(*ORDER)).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.avg(wide("price")).alias("_mean"),
    )
    w = Window.partitionBy("coin_id").orderBy("snapshot_date")
    return daily.select(
        "coin_id",
        "snapshot_date",
        F.col("_last.symbol").alias("symbol"),
        "open_price",
        F.col("_last.price").alias("close_price"),
        "high_price",
        "low_price",
        half_up("_mean", 24, 8).alias("avg_price"),
        half_up(F.avg("_mean").over(w.rowsBetween(-6, 0)), 24, 8).alias("ma_7d"),
        half_up(F.avg("_mean").over(w.rowsBetween(-29, 0)), 24, 8).alias("ma_30d"),
    )


# Bands of the daily mean index, inclusive upper bounds, and the label above them.
SENTIMENT_BANDS = [(25, "Extreme Fear"), (45, "Fear"), (55, "Neutral"), (75, "Greed")]
SENTIMENT_TOP = "Extreme Greed"


def daily_sentiment(sentiment: DataFrame, as_of, lookback_days: int = 90) -> DataFrame:
    """Daily mean, min and max index, labelled from the unrounded mean.

    The mean is kept as an exact fraction ``sum / n``: the label compares
    ``sum <= bound * n`` and the rounded index is ``(2 sum + n) div 2n``
    (values are validated non-negative), so no binary rounding can move a
    day across a band or a half.
    """
    rows = lookback(sentiment, "timestamp", as_of, lookback_days)
    daily = rows.groupBy(day_of("timestamp").alias("snapshot_date")).agg(
        F.sum(F.col("index_value").cast("long")).alias("_s"),
        F.count("index_value").alias("_n"),
        F.min("index_value").alias("min_index"),
        F.max("index_value").alias("max_index"),
    )
    label = None
    for bound, name in SENTIMENT_BANDS:
        cond = F.col("_s") <= F.col("_n") * bound
        label = F.when(cond, name) if label is None else label.when(cond, name)
    label = label.otherwise(SENTIMENT_TOP)
    rounded = F.floor((F.col("_s") * 2 + F.col("_n")) / (F.col("_n") * 2))
    return daily.select(
        "snapshot_date",
        rounded.cast(DecimalType(5, 2)).alias("avg_index"),
        label.alias("classification"),
        "min_index",
        "max_index",
    )


def run_health(run_logs: DataFrame, as_of, lookback_days: int = 30) -> DataFrame:
    """Daily audit-row counts, mean stage time and row totals; runs are log rows."""
    rows = lookback(run_logs, "run_time", as_of, lookback_days)
    daily = rows.groupBy(day_of("run_time").alias("snapshot_date")).agg(
        F.count(F.lit(1)).cast(IntegerType()).alias("total_runs"),
        F.count_if(F.col("status") == "success").cast(IntegerType()).alias("successful_runs"),
        F.count_if(F.col("status") == "failed").cast(IntegerType()).alias("failed_runs"),
        half_up(F.avg(wide("execution_time")), 10, 2).alias("avg_execution_time"),
        F.sum("rows_processed").cast("long").alias("total_rows_processed"),
        F.sum("rows_rejected").cast("long").alias("total_rows_rejected"),
    )
    return daily

"""Refresh of the eight marts at one evaluation instant.

Marts are computed in a fixed order and each is stored on its own: keyed
marts by upsert of the touched date partitions, the two mover marts by
replacing the day of ``as_of``.  The first failure stops the rest and keeps
the marts stored before it.  Running twice at the same instant leaves every
mart unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlake.functions.columns import as_of_date
from marketlake.operators import coin_state, marts
from marketlake.plans.store import Warehouse
from marketlake.schemas import MART_KEYS, MART_STICKY

MART_ORDER = [
    "coin_summary",
    "market_overview",
    "top_gainers",
    "top_losers",
    "volume_trends",
    "price_history",
    "daily_sentiment",
    "run_health",
]
MOVER_MARTS = {"top_gainers", "top_losers"}
# Keyed marts are stored by month of snapshot_date; the mover marts by day,
# because a refresh replaces exactly one day of them.
MART_PARTITION = "snapshot_month"

REFRESH_SCHEMA = StructType(
    [StructField("mart", StringType(), False), StructField("rows", LongType(), False)]
)


# Default lookback of each mart over its input, in days (None: all history).
LOOKBACK_DAYS = {
    "coin_summary": 90,
    "market_overview": None,
    "top_gainers": None,
    "top_losers": None,
    "volume_trends": 60,
    "price_history": 365,
    "daily_sentiment": 90,
    "run_health": 30,
}


# The input table behind each keyed mart.  The overview is dated today and always stored.
MART_INPUT = {
    "coin_summary": "market",
    "market_overview": "today",
    "top_gainers": "market",
    "top_losers": "market",
    "volume_trends": "market",
    "price_history": "market",
    "daily_sentiment": "sentiment",
    "run_health": "run_logs",
}
# A first day after which no mart has rows.
UNCHANGED = "9999-12-31"


def compute_marts(
    market, sentiment, run_logs: DataFrame, as_of, state: DataFrame | None = None
) -> dict[str, Callable[[], DataFrame]]:
    """Lazily built mart frames, keyed by mart name.

    ``market`` and ``sentiment`` are DataFrames, or functions of a lookback in
    days returning the rows that lookback can touch (e.g. the stored month
    partitions from its first month on), so each mart reads only what it needs.
    With the ``state`` of the coins, the overview and the movers read nothing else.
    """

    def rows(source, name):
        return source(LOOKBACK_DAYS[name]) if callable(source) else source

    if state is None:
        newest = {
            "market_overview": lambda: marts.market_overview(rows(market, "market_overview"), as_of),
            "top_gainers": lambda: marts.top_gainers(rows(market, "top_gainers"), as_of),
            "top_losers": lambda: marts.top_losers(rows(market, "top_losers"), as_of),
        }
    else:
        newest = {
            "market_overview": lambda: coin_state.overview(state, as_of),
            "top_gainers": lambda: coin_state.movers(state, as_of, gainers=True),
            "top_losers": lambda: coin_state.movers(state, as_of, gainers=False),
        }
    return newest | {
        "coin_summary": lambda: marts.coin_summary(rows(market, "coin_summary"), as_of),
        "volume_trends": lambda: marts.volume_trends(rows(market, "volume_trends"), as_of),
        "price_history": lambda: marts.price_history(rows(market, "price_history"), as_of),
        "daily_sentiment": lambda: marts.daily_sentiment(rows(sentiment, "daily_sentiment"), as_of),
        "run_health": lambda: marts.run_health(run_logs, as_of),
    }


def store_mart(wh: Warehouse, name: str, frame: DataFrame, as_of, since=None) -> int:
    """Store one mart; returns the number of rows the mart produced."""
    if since is not None and name not in MOVER_MARTS and wh.exists(name):
        frame = frame.where(F.col("snapshot_date") >= F.lit(since).cast("date"))
    if name in MOVER_MARTS:
        day = wh.spark.range(1).select(F.date_format(as_of_date(as_of), "yyyy-MM-dd")).first()[0]
        return wh.replace_partition(name, frame, "snapshot_date", day)
    return wh.upsert(
        name,
        frame,
        MART_KEYS[name],
        MART_PARTITION,
        MART_STICKY.get(name, ()),
        partition_value=F.date_format("snapshot_date", "yyyy-MM"),
    )


def refresh_marts(
    spark: SparkSession,
    wh: Warehouse,
    market,
    sentiment,
    run_logs: DataFrame,
    as_of,
    since: Mapping[str, str | None] | None = None,
    fail_fast: bool = True,
    state: DataFrame | None = None,
) -> DataFrame:
    """Compute and store all marts in order; one (mart, rows) row per stored mart.

    ``since`` names, per input table, the first day that changed (None: no day did).
    Keyed marts that are already stored are then written from their input's day on.
    Older days keep their full values, which a lookback that has moved on would cut short.
    """
    done: list[tuple[str, int]] = []
    frames = compute_marts(market, sentiment, run_logs, as_of, state)
    for name in MART_ORDER:
        try:
            source = MART_INPUT[name]
            first_day = None if since is None or source == "today" else since.get(source) or UNCHANGED
            done.append((name, store_mart(wh, name, frames[name](), as_of, first_day)))
        except Exception:
            if fail_fast:
                raise
            break
    return spark.createDataFrame(done, REFRESH_SCHEMA)

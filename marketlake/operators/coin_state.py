"""What is known of each coin now: its newest snapshot and its newest 24h change.

A state is one row per coin.  States merge, so a stored one is kept current by
merging in the state of each load, and the hourly overview and movers read it
instead of all history.  A late row counts by its snapshot time, whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators import marts
from marketlake.schemas import COIN_STATE

LATEST = ["symbol", "name", "price", "market_cap", "volume", "snapshot_time", "source"]
#: State column of the row with the newest known change, and the market column that it copies.
CHANGE = {
    "change_time": "snapshot_time", "change_source": "source", "change_symbol": "symbol", "change_name": "name",
    "change_price": "price", "change_market_cap": "market_cap", "change_volume": "volume",
    "price_change_24h": "price_change_24h",
}


def _newest(rows: DataFrame) -> DataFrame:
    """Per coin the parts with the greatest (time, source) among ``rows`` (coin_id, latest, change)."""
    change_order = F.when(F.col("change").isNotNull(), F.struct("change.change_time", "change.change_source"))
    newest = rows.groupBy("coin_id").agg(
        F.max_by("latest", F.struct("latest.snapshot_time", "latest.source")).alias("latest"),
        F.max_by("change", change_order).alias("change"),
    )
    return newest.select("coin_id", "latest.*", "change.*").select(*COIN_STATE.fieldNames())


def coin_state(market: DataFrame) -> DataFrame:
    """The state that accepted market rows give, one row per coin."""
    change = F.struct(*[F.col(c).alias(name) for name, c in CHANGE.items()])
    return _newest(market.select(
        "coin_id", F.struct(*LATEST).alias("latest"),
        F.when(F.col("price_change_24h").isNotNull(), change).alias("change"),
    ))


def merge_states(one: DataFrame, other: DataFrame) -> DataFrame:
    """The state of the rows behind both; merging a state twice changes nothing."""
    both = one.select(*COIN_STATE.fieldNames()).unionByName(other.select(*COIN_STATE.fieldNames()))
    return _newest(both.select(
        "coin_id", F.struct(*LATEST).alias("latest"),
        F.when(F.col("change_time").isNotNull(), F.struct(*CHANGE)).alias("change"),
    ))


def overview(state: DataFrame, as_of) -> DataFrame:
    """The market overview, from the state alone."""
    return marts.overview_of_latest(state, as_of)


def movers(state: DataFrame, as_of, gainers: bool, k: int = 10) -> DataFrame:
    """The top gainers or losers, from the state alone."""
    known = state.where(F.col("price_change_24h").isNotNull())
    latest = known.select("coin_id", *[F.col(name).alias(c) for name, c in CHANGE.items()])
    return marts.movers_of_latest(latest, as_of, k, gainers)

"""Load jobs: validate a batch, quarantine rejects, and append first writes of
new keys to the raw and processed layers.

Stored tables are partitioned by ``event_month`` (the UTC month of the key's
time column, ``yyyy-MM``).  The month is part of the anti-join key, which is
exact because it is a function of the key.  The stored side is filtered by the
batch's months as literals, so a load reads the keys of those months alone.  Months rather than days keep the file count
per table modest while still pruning.  Every step is idempotent: reloading a batch appends nothing,
so a retried micro-batch or rerun cannot duplicate rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from marketlake.functions.columns import conform
from marketlake.functions.series import first_per_key
from marketlake.operators import clean, rules
from marketlake.operators.coin_state import coin_state, merge_states
from marketlake.operators.loads import new_rows
from marketlake.plans.store import Warehouse
from marketlake.schemas import (
    CANDLE,
    CANDLE_COLUMNS,
    CANDLE_KEY,
    COIN_STATE,
    LOAD_COUNTS,
    MARKET,
    MARKET_COLUMNS,
    MARKET_KEY,
    SENTIMENT,
    SENTIMENT_COLUMNS,
    SENTIMENT_KEY,
)

PARTITION = "event_month"


def partition_value(time_col: str):
    return F.date_format(F.col(time_col), "yyyy-MM")


@dataclass(frozen=True)
class Feed:
    """How one feed is validated, deduplicated, cleaned and stored."""

    name: str
    columns: list
    key: list
    time_col: str
    tie_breakers: list
    schema: StructType
    validate: object
    clean: object


FEEDS = {
    "market": Feed("market", MARKET_COLUMNS, MARKET_KEY, "snapshot_time", ["price"], MARKET,
                   rules.validate_market, clean.clean_market),
    "candles": Feed("candles", CANDLE_COLUMNS, CANDLE_KEY, "timestamp", ["close", "volume"], CANDLE,
                    rules.validate_candles, clean.clean_candles),
    "sentiment": Feed("sentiment", SENTIMENT_COLUMNS, SENTIMENT_KEY, "timestamp", ["index_value"],
                      SENTIMENT, rules.validate_sentiment, clean.clean_sentiment),
}


def _with_fields(schema: StructType, *fields) -> StructType:
    return StructType([*schema.fields, *[StructField(n, t, True) for n, t in fields]])


def raw_schema(feed: Feed) -> StructType:
    return _with_fields(feed.schema, ("created_at", TimestampType()), (PARTITION, StringType()))


def processed_schema(feed: Feed) -> StructType:
    return _with_fields(feed.schema, ("processed_time", TimestampType()), (PARTITION, StringType()))


def raw_table(feed: Feed) -> str:
    return f"raw_{feed.name}"


def processed_table(feed: Feed) -> str:
    return f"processed_{feed.name}"


def quarantine_table(feed: Feed) -> str:
    return f"rejected_{feed.name}"


def counts_table(feed: Feed) -> str:
    return f"load_counts_{feed.name}"


@dataclass
class LoadResult:
    """What became of a batch's rows: ``received`` = ``rejected`` + ``repeated`` + ``raw``.

    ``raw`` and ``processed`` rows were appended to those layers.  ``months`` are the event
    months that the batch touches, ``since`` is its earliest day.
    """

    raw: int = 0
    processed: int = 0
    rejected: int = 0
    received: int = 0
    months: tuple[str, ...] = ()
    since: str | None = None

    @property
    def repeated(self) -> int:
        return self.received - self.rejected - self.raw


def load_rules(feed: Feed, batch: DataFrame) -> DataFrame:
    """The feed's validation rules plus ``key_null``: a row whose natural key
    has a NULL cannot be stored, whatever its measures."""

    def any_key_null():
        return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in feed.key])

    extra = [("key_null", any_key_null)]
    if feed.name == "sentiment":
        # The stored label is NOT NULL; a reading without one cannot be stored.
        extra.append(("classification_null", lambda: F.col("classification").isNull()))
    return rules.evaluate(batch, [*rules.RULES[feed.name], *extra])


def first_writes(valid: DataFrame, feed: Feed, order: list[str]) -> DataFrame:
    """One valid row per key, the earliest by ``order``."""
    return first_per_key(valid, feed.key, order)


def new_label() -> str:
    """A batch label of its own, so that no batch replaces the rejects of another."""
    return f"batch-{uuid.uuid4().hex}"


def _record(wh: Warehouse, feed: Feed, label: str, result: LoadResult) -> LoadResult:
    """Keep the batch's counts under its label."""
    row = (label, result.received, result.rejected, result.repeated, result.raw)
    wh.replace_partition(counts_table(feed), wh.spark.createDataFrame([row], LOAD_COUNTS), "batch", label)
    return result


def reject_batch(wh: Warehouse, feed: Feed, batch: DataFrame, missing: list[str], batch_label: str | None = None) -> LoadResult:
    """Keep every row of a batch that lacks required columns, with ``<column>_missing`` as failed rules."""
    label = batch_label or new_label()
    schema = _with_fields(feed.schema, ("created_at", TimestampType()))
    rows = conform(batch, schema).select(
        "*", F.array(*[F.lit(f"{c}_missing") for c in missing]).alias("failed_rules"),
        F.lit(False).alias("is_valid"), F.lit(label).alias("batch"))
    rejected = wh.replace_partition(quarantine_table(feed), rows, "batch", label)
    return _record(wh, feed, label, LoadResult(rejected=rejected, received=rejected))


def load_feed(
    wh: Warehouse,
    feed: Feed,
    batch: DataFrame,
    as_of,
    order: list[str] | None = None,
    batch_label: str | None = None,
    raw_only: bool = False,
) -> LoadResult:
    """Validate ``batch`` and load the first write of every new key.

    ``batch`` carries the feed's columns and ``created_at`` (arrival); ``order``
    decides which of several valid rows of one key is written first (default:
    earliest ``created_at``, then the feed's tie-breaker columns).  Rejected
    rows are written with their failed rules to the quarantine table under
    ``batch_label``, replacing any earlier attempt of the same batch; without a
    label the batch gets a new one.  Market loads also keep the state of the
    coins current.  All counts come from the writes themselves.
    """
    order, label = order or ["created_at", *feed.tie_breakers], batch_label or new_label()
    validated, seen = load_rules(feed, batch), Observation()
    rejected = rules.rejected_rows(validated.observe(seen, F.count(F.lit(1)).alias("rows")))
    n_rejected = wh.replace_partition(quarantine_table(feed), rejected.withColumn("batch", F.lit(label)), "batch", label)
    received = int(seen.get["rows"])
    # Without stored keys to compare with, every chosen row is new: the raw layer is written at once and
    # read back, by month as it lies, for the processed one.
    first = not wh.exists(raw_table(feed)) and not wh.exists(processed_table(feed))
    valid = rules.valid_rows(validated)
    if first:
        # Ranges of time and key hold all versions of a key and few months each: the rows move only once.
        valid = valid.repartitionByRange(feed.time_col, *[c for c in feed.key if c != feed.time_col])
    chosen = first_writes(valid, feed, order).select(*feed.columns, "created_at")
    chosen = chosen.withColumn(PARTITION, partition_value(feed.time_col))
    raw_columns = raw_schema(feed).fieldNames()
    if first:
        n_raw = wh.append(raw_table(feed), chosen.select(*raw_columns), PARTITION, balanced=True)
        staged, staged_path = wh.read(raw_table(feed), raw_schema(feed)), None
    else:
        staged, staged_path = wh.stage(f"{feed.name}-first", chosen)
    key = [*feed.key, PARTITION]
    days = staged.groupBy(PARTITION).agg(F.date_format(F.min(feed.time_col), "yyyy-MM-dd").alias("first_day"))
    touched = sorted(tuple(r) for r in days.collect() if r[0])  # one row per calendar month
    months = [month for month, _ in touched]

    def stored(name: str, schema: StructType) -> DataFrame:
        return wh.read(name, schema).where(F.col(PARTITION).isin(months))

    if not first:
        raw_new = new_rows(staged, stored(raw_table(feed), raw_schema(feed)), key)
        n_raw = wh.append(raw_table(feed), raw_new.select(*raw_columns), PARTITION)
    result = LoadResult(raw=n_raw, rejected=n_rejected, received=received, months=tuple(months),
                        since=min((day for _, day in touched), default=None))
    if not raw_only:
        cleaned = feed.clean(staged.drop(PARTITION), as_of).withColumn(PARTITION, partition_value(feed.time_col))
        rules.enforce_constraints(cleaned, feed.name)
        processed_new = new_rows(cleaned, stored(processed_table(feed), processed_schema(feed)), key)
        result.processed = wh.append(
            processed_table(feed), processed_new.select(*processed_schema(feed).fieldNames()), PARTITION, first)
        if feed.name == "market" and months:
            # The state comes from the stored rows, not from the batch: a load that failed half-way and
            # runs again must not miss the rows stored before, nor take versions that were never stored.
            # Stored rows of other batches are in the state already, so the days' rows need no join.
            accepted = stored(processed_table(feed), processed_schema(feed))
            update_coin_state(wh, accepted.where(F.col(feed.time_col) >= F.lit(result.since).cast("timestamp")))
    if staged_path:
        wh._remove_own(staged_path)
    return _record(wh, feed, label, result)


STATE_TABLE = "coin_state"
#: The state is stored in this many parts; a load rewrites those whose coins it holds.
STATE_PARTS = 16


def update_coin_state(wh: Warehouse, accepted: DataFrame) -> None:
    """Merge accepted market rows into the stored state of the coins."""
    part = F.pmod(F.xxhash64("coin_id"), F.lit(STATE_PARTS)).cast("string").alias("part")
    fresh, fresh_path = wh.stage("coin-state-fresh", coin_state(accepted).select("*", part))
    parts = [r[0] for r in fresh.select("part").distinct().collect()]
    stored = wh.read(STATE_TABLE, fresh.schema).where(F.col("part").isin(parts))
    merged, merged_path = wh.stage("coin-state", merge_states(stored, fresh).select("*", part))
    wh.overwrite_partitions(STATE_TABLE, merged, "part")
    wh._remove_own(fresh_path)
    wh._remove_own(merged_path)


def stored_coin_state(wh: Warehouse) -> DataFrame:
    """The stored state: one row per coin."""
    return wh.read(STATE_TABLE, COIN_STATE)


def stored_rows(
    wh: Warehouse, feed: Feed, layer: str = "processed", since_month: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """The feed's stored rows of one layer, with the feed's columns only.

    ``since_month`` (``yyyy-MM``) keeps only partitions from that month on, a
    partition filter the scan applies before reading any file; ``months`` keeps
    exactly those.
    """
    table = processed_table(feed) if layer == "processed" else raw_table(feed)
    schema = processed_schema(feed) if layer == "processed" else raw_schema(feed)
    rows = wh.read(table, schema)
    if since_month is not None:
        rows = rows.where(F.col(PARTITION) >= since_month)
    if months is not None:
        rows = rows.where(F.col(PARTITION).isin(list(months)))
    return rows.select(*feed.columns)


def lookback_month(as_of, days: int | None) -> str | None:
    """First month a ``days`` lookback from ``as_of`` can touch (text instants)."""
    if days is None or not isinstance(as_of, str):
        return None
    import datetime as dt

    instant = dt.datetime.fromisoformat(as_of.strip().replace(" ", "T")[:26])
    return (instant - dt.timedelta(days=days)).strftime("%Y-%m")




def stored_since(wh: Warehouse, feed_name: str, as_of):
    """A function of a lookback in days giving the stored processed rows of
    the months that lookback can touch."""
    feed = FEEDS[feed_name]
    return lambda days: stored_rows(wh, feed, since_month=lookback_month(as_of, days))

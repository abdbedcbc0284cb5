"""Time-series helpers: one row per key, and row-count frames without skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: Sequence[str], order: Sequence[str], smallest: bool) -> DataFrame:
    """One whole row per key: the least (or greatest) by ``order``.

    The remaining columns follow the order columns as tie-breakers, so exact
    ties resolve the same way on every run.  ``row_number() = 1`` is planned
    with a partial per-partition limit before the shuffle (WindowGroupLimit),
    so a key holding a large share of the rows is reduced on the map side and
    never lands whole in one task.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    if smallest:
        ordering = [F.col(c).asc_nulls_first() for c in [*order, *rest]]
    else:
        ordering = [F.col(c).desc_nulls_last() for c in [*order, *rest]]
    w = Window.partitionBy(*key).orderBy(*ordering)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The earliest row of each key by ``order`` (first write wins)."""
    return _pick(df, key, order, smallest=True)


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The latest row of each key by ``order`` (SQL's DISTINCT ON ... DESC)."""
    return _pick(df, key, order, smallest=False)


def row_frame_aggregates(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    aggregates: Sequence[tuple[str, str, str, int]],
    block_rows: int = 1 << 16,
) -> DataFrame:
    """Aggregates over the last N rows of each partition, computed in blocks.

    ``aggregates`` holds ``(alias, function, column, rows)``, e.g.
    ``("r7", "avg", "price", 7)`` for the mean of the current and six
    preceding rows.  A plain ``Window.partitionBy(partition)`` would put all
    rows of one partition value (a coin fetched every minute) into one task.
    Instead each row gets its exact position inside its partition value:

    1. rows are counted per ``(partition, bucket)``, where ``bucket`` is a
       coarse, order-preserving function of the ordering (an hour of the
       snapshot time); a running sum over those small counts gives each
       bucket's offset;
    2. a row's position is its bucket's offset plus its row number inside
       the bucket;
    3. positions are cut into blocks of ``block_rows``; the last ``N - 1``
       rows of each block are copied into the next block as a halo, so every
       frame is complete inside one block;
    4. the frames are evaluated per block and halo copies are dropped.

    The result equals the single-window form exactly, while no task holds
    more than one bucket or one block.
    """
    span = max(rows for _, _, _, rows in aggregates) - 1
    if block_rows <= span:
        raise ValueError("block_rows must exceed the longest frame")
    keys = list(partition)
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    positioned = with_bucket.join(offsets, [*keys, "_bucket"]).withColumn(
        "_pos", F.col("_offset") + F.row_number().over(in_bucket) - 1
    )
    home = F.floor(F.col("_pos") / F.lit(block_rows)).cast("long")
    halo = F.pmod(F.col("_pos"), F.lit(block_rows)) >= F.lit(block_rows - span)
    blocked = positioned.withColumn("_home", home).withColumn(
        "_block", F.explode(F.when(halo, F.array(home, home + 1)).otherwise(F.array(home)))
    )
    frame = Window.partitionBy(*keys, "_block").orderBy("_pos")
    funcs = {
        "avg": F.avg,
        "stddev_samp": F.stddev_samp,
        "sum": F.sum,
        "count": F.count,
        "min": F.min,
        "max": F.max,
    }
    framed = blocked.select(
        "*",
        *[
            funcs[fn](F.col(col)).over(frame.rowsBetween(-(rows - 1), 0)).alias(alias)
            for alias, fn, col, rows in aggregates
        ],
    )
    return framed.where(F.col("_block") == F.col("_home")).drop(
        "_bucket", "_offset", "_pos", "_home", "_block"
    )

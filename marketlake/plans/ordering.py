"""Positions and ranks in a total order over any number of rows.

A window over a whole table sorts it in one task.  Here the rows are dealt into
ranges of their order, the ranges are stored, and each row's position is its
place within its range plus the sizes of the ranges before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "_range_part"
RANKINGS = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}


def ranked(df: DataFrame, order: Sequence[Column], name: str, path: str, ranking: str = "row_number") -> DataFrame:
    """``df`` with its ``ranking`` (row_number, rank or dense_rank) by ``order`` as the long column ``name``.

    The ranges are written to ``path``, so that a task run again after a lost
    executor finds the same ones.  Rows that tie share a range, which ``rank``
    and ``dense_rank`` rely on; for ``row_number`` give an order without ties.
    An empty ``df`` gives no rows.
    """
    dealt = df.repartitionByRange(*order).withColumn(PART, F.spark_partition_id())
    dealt.write.parquet(path)
    parts = df.sparkSession.read.schema(dealt.schema).parquet(path)
    within = RANKINGS[ranking]().over(Window.partitionBy(PART).orderBy(*order)).cast("long")
    placed = parts.withColumn(name, within)
    used = F.max(name) if ranking == "dense_rank" else F.count(F.lit(1))
    sizes = (placed if ranking == "dense_rank" else parts).groupBy(PART).agg(used.alias("_size"))
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = sizes.select(PART, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    # There are at most as many ranges as shuffle partitions, so the offsets are small at any size.
    return (placed.join(F.broadcast(offsets), PART)
            .withColumn(name, F.col(name) + F.col("_before")).drop(PART, "_before"))

"""Mix sources towards target weights by repeating and thinning documents.

Words are summed per source, every source gets a share of all words by its
weight, and a document of a source whose rate (target / size) is ``r`` is
emitted ``floor(r)`` times plus once more with probability ``r - floor(r)``.
The draw is a hash of the document's id and a seed of its source, so reruns agree.

Defined cases: NULL texts have no words; a source without words has target 0
and its documents are left out; NULL is a source of its own, ordered last;
an empty table gives an empty mix.  Columns named like the operator's own are
never read from the input except those given as arguments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import read_table, staged, unit_hash, word_count

#: Weights of the sources in code-point order, repeated as often as needed.
SOURCE_WEIGHTS = (5, 2, 1)
#: A document appears at most this many times in the mix.
MAX_REPEATS = 3
SEED = 20240117
#: Seeds tried per source.
DRAWS = 32


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source from one row per source (``source``, ``source_size``).

    A source may take ``max_repeats`` times its size; what it leaves is shared
    again by weight.  In ascending order of cap over weight the first sources
    are the capped ones, and the common level ``words per unit of weight`` is
    the largest of "words left / weight left" over all positions.  The windows
    hold one row per source, never documents.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    ranked = sizes.withColumn("rank", F.row_number().over(by_name))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    capped = ranked.withColumn("weight", weight).withColumn(
        "cap", F.col("source_size").cast("double") * max_repeats)
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("rank"))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    leveled = capped.withColumn("room", left / weight_left)
    level = F.max("room").over(whole)
    return leveled.select(
        "source", "source_size",
        F.least(F.col("cap"), level * F.col("weight")).alias("target"),
    ).withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                 .otherwise(F.lit(0.0)))


def copies(rate: Column, key: Column, seed: Column) -> Column:
    """How often a document appears: the whole part plus one hash-seeded draw."""
    whole = F.floor(rate)
    return (whole + (unit_hash(seed, key) < rate - whole).cast("long")).cast("long")


def _at_rate(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """``rows`` with the figures of their source.  Spark broadcasts the one-row-per-source
    side only if it measures it small, and splits a hot source otherwise."""
    rates = rates.withColumnRenamed("source", "rate_source")
    return rows.join(rates, F.col("source").eqNullSafe(F.col("rate_source"))).drop("rate_source")


def source_rates(sized: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS,
                 seed: int = SEED, draws: int = DRAWS) -> DataFrame:
    """Rate and seed per source from the words of each document (doc_id, source, size).

    Independent draws of a few long documents can miss a target widely, so each
    source uses the one of ``draws`` seeds whose mix comes nearest to its target.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats)
    taken = [F.sum(F.col("size") * copies(F.col("rate"), F.col("doc_id"), F.lit(seed + i))) for i in range(draws)]
    drawn = _at_rate(sized, targets).groupBy("source", "source_size", "target", "rate").agg(F.array(*taken).alias("taken"))
    misses = F.transform("taken", lambda x: F.abs(x - F.col("target")))
    return drawn.select("source", "source_size", "target", "rate",
                        (F.array_position(misses, F.array_min(misses)) - 1 + seed).cast("int").alias("seed"))


def _sized(docs: DataFrame) -> DataFrame:
    return staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing-sizes")


def mixing_plan(docs: DataFrame, **settings) -> DataFrame:
    """Per document of ``docs`` (doc_id, source, text): its words, its source's words
    and target, its copies and the words these take.  ``settings`` as for ``source_rates``."""
    sized = _sized(docs)
    return (
        _at_rate(sized, source_rates(sized, **settings))
        .withColumn("copies", copies(F.col("rate"), F.col("doc_id"), F.col("seed")))
        .select("doc_id", "size", "source_size", "target",
                (F.col("size") * F.col("copies")).alias("taken"), "copies")
    )


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as its copies say."""
    rates = source_rates(_sized(docs), **settings).select("source", "rate", "seed")
    return (
        _at_rate(docs.select(F.struct("*").alias("row"), "source", "doc_id"), rates)
        .withColumn("copies", copies(F.col("rate"), F.col("doc_id"), F.col("seed")))
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select("row.*")
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mixing plan of the whole ``documents`` table."""
    return mixing_plan(read_table(spark, folder, "documents"))

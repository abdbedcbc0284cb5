"""Prepare a training corpus from the ``documents`` table of a folder.

Five stages run in order, each on everything its predecessor kept: quality
rules, removal of near copies, removal of benchmark leaks, mixing of sources,
and sharding.  Every stage's result is stored as Parquet and read by the next.

Defined cases: NULL and empty texts fail the quality rules; documents of one
near-copy group leave the one with the least id; mixing may repeat a document,
so its id can occur up to three times from then on; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import benchmark_leaks, line_frequency, shingle_join, slot_sharding, source_mixing
from marketlake.llm.common import read_table, staged


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject poor and depleted documents and remove boilerplate lines from the others."""
    return line_frequency.clean_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return shingle_join.distinct_documents(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    return benchmark_leaks.decontaminate(docs, read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin documents so that sources reach their target weights."""
    return source_mixing.mix_sources(docs)


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard."""
    return slot_sharding.shard_records(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("benchmark decontamination", decontamination),
    ("source mixing", source_mix),
    ("sharding", sharding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

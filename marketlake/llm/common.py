"""Helpers shared by the text operators: reading tables, staging, word counts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.store import fresh_root

#: A word is a run of anything but the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ASCII_SPACE = b" \t\n\x0b\x0c\r"
#: Texts sent to a Python worker at once; bounds its memory with long texts.
ROWS_PER_BATCH = 1000
#: Characters of the texts that a worker takes apart at once.
GROUP_CHARS = 1 << 22


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``; texts reach Python workers in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Several consumers then share one computation, and a lost executor costs a
    read instead of a recomputation.
    """
    path = fresh_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_groups(texts: Sequence[str | None], chars: int = GROUP_CHARS) -> Iterator[tuple[int, int]]:
    """Stretches (start, end) of a batch's texts, each of limited size unless a single text is larger."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > chars:
            yield start, i
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield start, len(texts)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to clash with no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def row_key(*more: str) -> Column:
    """Tells rows apart by id and text, so that ids may be NULL or repeated; equal rows share a key."""
    return F.xxhash64("doc_id", "text", *more)


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; NULL texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def unit_hash(*keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys alone."""
    return F.xxhash64(*keys).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))

"""Quality rules, with a rule on lines that recur across a host's documents.

Every line is normalised (ASCII lower case, digits as 0, single spaces) and
hashed together with its host.  A line that more than ``max_share`` of a host's
different texts hold, and more than ``max_documents`` of them, is boilerplate:
it is removed from all of them but the one with the smallest id, so nothing
vanishes from the corpus.  As the limit is a share, it means the same for small
and large hosts; the fixed number only protects hosts with few texts.
A document left with less than ``min_kept_share`` of its words is rejected.

Repeated texts count once, so a page copied a thousand times does not turn its
own lines into boilerplate.

Defined cases: NULL and empty texts have no words and fail the base rules;
lines without words are ignored; a NULL host is a host of its own; an empty
table gives an empty result.  Ids may be NULL or repeated: each row is judged by
its own text, equal rows alike, and NULL counts as the largest id.  Column names of the input other than those given
as arguments are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import ASCII_SPACE, read_table, row_key, staged

MIN_WORDS = 20
#: Most percent of the words that may lie in repeated windows.
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
#: A line may stand in this share of a host's different texts, and in so many texts of any host.
MAX_SHARE = 0.01
MAX_DOCUMENTS = 3
MIN_KEPT_SHARE = 0.3
SYMBOLS = b"#*$%&|<>"

_NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789", b"abcdefghijklmnopqrstuvwxyz000000000")
_NOT_WORD_STARTS = ASCII_SPACE + bytes(range(0x80, 0xC0))  # white space and UTF-8 continuation bytes
_MIX = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(WINDOW_WORDS)], dtype=np.uint64)

STATISTICS = ("row_key long, doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "text_key long, host_key long, line_keys array<long>, line_words array<int>")


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a run of ``window`` words found twice or more."""
    if len(words) <= window:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    starts = len(ids) - window + 1
    keys = np.zeros(starts, np.uint64)
    for i in range(window):
        keys += (ids[i : i + starts] ^ (ids[i : i + starts] >> np.uint64(29))) * _MIX[i]
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = counts[which] > 1
    if not repeated.any():
        return 0
    edges = np.zeros(len(ids) + 1, np.int64)
    edges[:starts] += repeated
    edges[window:] -= repeated
    return int((np.cumsum(edges[:-1]) > 0).sum())


def line_key(words: list[bytes], host: bytes) -> int:
    return xxhash.xxh64_intdigest(b" ".join(words).translate(_NORMAL) + b"\n" + host)


def text_statistics(text: bytes, host: bytes) -> tuple:
    """The figures of one text in the order of ``STATISTICS``, without its key and id."""
    words = text.split()
    lines = [(line, parts) for line in text.split(b"\n") if (parts := line.split())]
    keys: dict[int, int] = {}
    for _, parts in lines:
        key = line_key(parts, host)
        keys[key] = keys.get(key, 0) + len(parts)
    return (
        len(words),
        len(text.translate(None, _NOT_WORD_STARTS)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len({line for line, _ in lines}),
        repeated_words(words),
        xxhash.xxh64_intdigest(text),
        keys,
    )


def _signed(values) -> pa.Array:
    return pa.array(np.fromiter(values, np.uint64).view(np.int64))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts = [host or b"\xff" for host in batch["host"].to_pylist()]
        rows = [text_statistics(text or b"", host) for text, host in zip(batch["text"].to_pylist(), hosts)]
        offsets = np.concatenate([[0], np.cumsum([len(r[6]) for r in rows], dtype=np.int64)]).astype(np.int32)
        counts = [pa.array([r[i] for r in rows], pa.int64()) for i in range(5)]
        keys = pa.ListArray.from_arrays(offsets, _signed(k for r in rows for k in r[6]))
        words = pa.ListArray.from_arrays(offsets, pa.array([n for r in rows for n in r[6].values()], pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [batch["row_key"], batch["doc_id"].cast(pa.int64()), *counts, _signed(r[5] for r in rows),
             _signed(map(xxhash.xxh64_intdigest, hosts)), keys, words],
            names=[c.split()[0] for c in STATISTICS.split(", ")])


def document_statistics(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts of every text (doc_id, text, host column) and the keys of its lines."""
    return docs.select(row_key(host).alias("row_key"), "doc_id", F.col("text").cast("binary").alias("text"),
                       F.col(host).cast("string").cast("binary").alias("host")).mapInArrow(_statistics, STATISTICS)


def host_limits(statistics: DataFrame, max_documents: int, max_share: float) -> DataFrame:
    """Hosts with so many different texts that ``max_share`` of them exceeds ``max_documents`` (host_key, limit)."""
    texts = statistics.groupBy("host_key").agg(F.countDistinct("text_key").alias("texts"))
    return texts.select("host_key", (F.col("texts") * max_share).alias("limit")).where(F.col("limit") > max_documents)


def common_lines(statistics: DataFrame, max_documents: int = MAX_DOCUMENTS, max_share: float = MAX_SHARE) -> DataFrame:
    """One row per different document and boilerplate line to remove from it (row_key, line_key, words).

    Plain counts, which combine before the shuffle, leave few lines; only for
    these are the different texts counted.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), "row_key").alias("place")
    lines = statistics.select(place, "text_key", "host_key", F.explode(F.arrays_zip("line_keys", "line_words")).alias("line"))
    lines = lines.select("place", "text_key", "host_key", F.col("line.line_keys").alias("line_key"),
                         F.col("line.line_words").alias("words"))
    limits = staged(host_limits(statistics, max_documents, max_share), "host-limits")
    frequent = staged(
        lines.groupBy("line_key", "host_key").count().where(F.col("count") > max_documents).join(limits, "host_key", "left")
        .withColumn("limit", F.coalesce("limit", F.lit(float(max_documents)))).where(F.col("count") > F.col("limit"))
        .select("line_key", "limit"), "frequent-keys")
    held = staged(lines.drop("host_key").join(frequent, "line_key"), "frequent-lines")
    above = (held.groupBy("line_key", "limit").agg(F.countDistinct("text_key").alias("texts"), F.min("place").alias("first"))
             .where(F.col("texts") > F.col("limit")).select("line_key", "first"))
    return held.join(above, "line_key").where("place != first").select("place.row_key", "line_key", "words").distinct()


def quality_verdicts(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS,
                     max_share: float = MAX_SHARE, min_kept_share: float = MIN_KEPT_SHARE) -> tuple[DataFrame, DataFrame]:
    """Counts and verdict per row, and the lines to remove (as ``common_lines``)."""
    statistics = staged(document_statistics(docs, host), "text-statistics")
    removed = staged(common_lines(statistics, max_documents, max_share), "removed-lines")
    words = removed.groupBy("row_key").agg(F.sum("words").alias("removed_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    verdicts = (
        statistics.drop("text_key", "host_key", "line_keys", "line_words").join(words, "row_key", "left")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)).cast("long"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("n_words") - F.col("removed_words") >= min_kept_share * F.col("n_words")))
    )
    return verdicts, removed


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, host, gone in zip(*(batch[c].to_pylist() for c in ("text", "host", "gone"))):
            if gone:
                drop = {k % (1 << 64) for k in gone}
                text = b"\n".join(line for line in text.split(b"\n")
                                  if not (parts := line.split()) or line_key(parts, host or b"\xff") not in drop)
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(texts, pa.binary()).cast(pa.string())], names=["row", "text"])


def clean_documents(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The kept rows of ``docs`` without their boilerplate lines; ``n_chars`` follows the text if present."""
    verdicts, removed = quality_verdicts(docs, host, **limits)
    kept = verdicts.where("kept").select("row_key").distinct().join(
        removed.groupBy("row_key").agg(F.collect_list("line_key").alias("gone")), "row_key", "left")
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), F.col("text").cast("binary").alias("text"),
                       F.col(host).cast("string").cast("binary").alias("host"), row_key(host).alias("row_key"))
    cleaned = rows.join(kept, "row_key").select("row", "text", "host", "gone")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string"
    out = cleaned.mapInArrow(_without_lines, schema).select("row.*", "text")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of the whole ``documents`` table."""
    verdicts, _ = quality_verdicts(read_table(spark, folder, "documents"))
    return verdicts.drop("row_key")

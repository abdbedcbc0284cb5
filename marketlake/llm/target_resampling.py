"""Draw the documents that resemble a target corpus, by importance resampling.

Words are hashed into buckets.  A bucket's gain is the log ratio of its smoothed
shares in the target and in the documents; a document's weight is the mean gain
of its words, looked up in one array.  Adding Gumbel noise that depends on the
document's id alone turns "the highest scores" into a draw without replacement
in proportion to the exponential weights, and reruns agree.

The cutoff is found without sorting all scores: a quantile sketch brackets it,
exact counts outside the bracket confirm the bracket or widen it, and only the
rows inside are sorted.

Defined cases: NULL and empty texts have no words and weight 0; an empty target
or an empty table gives every bucket its smoothed share; rows with equal scores
are drawn in the order of their ids, NULL ids last, and repeated rows one by one.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import read_table, staged
from marketlake.plans.ordering import ranked
from marketlake.plans.store import fresh_root

BUCKETS = 10_000
#: Features are runs of up to this many words.
MAX_RUN = 1
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
#: Percentage of the eligible documents that is drawn.
DRAWN_PERCENT = 10
SEED = 2024
#: Weights and scores are counted in thousandths.
UNIT = 1000
#: The sketch's error is one part in this many.
SKETCH_ACCURACY = 10_000

#: Keeps digits, lower-case letters and bytes beyond ASCII, lowers A-Z, and makes all else a space.
_LETTERS = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_LETTERS).split()


def features(words: list[bytes], max_run: int) -> list[bytes]:
    """All runs of 1 to ``max_run`` words, joined by a space."""
    found = list(words)
    for n in range(2, max_run + 1):
        found += map(b" ".join, zip(*(words[i:] for i in range(n))))
    return found


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, max_run: int = MAX_RUN) -> np.ndarray:
    """Features per bucket over all rows of ``texts`` (text), one number per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            seen: Counter[bytes] = Counter()
            for text in batch["text"].to_pylist():
                seen.update(features(words_of(text), max_run))
            at = np.fromiter((zlib.crc32(f) % buckets for f in seen), np.int64, len(seen))
            np.add.at(totals, at, np.fromiter(seen.values(), np.int64, len(seen)))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    found = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the documents."""
    all_documents, all_target = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    return [math.floor(UNIT * math.log((t + 1.0) * all_documents / ((s + 1.0) * all_target)))
            for s, t in zip(documents.tolist(), target.tolist())]


class _Gains(dict):
    """Gain of every feature met so far; starts afresh when it grows too large."""

    LIMIT = 1 << 20

    def __init__(self, gains: list[int]):
        super().__init__()
        self._gains = gains

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        gain = self[feature] = self._gains[zlib.crc32(feature) % len(self._gains)]
        return gain


def _noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths from the id alone."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-UNIT * math.log(-math.log((drawn + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: list[int], max_run: int = MAX_RUN, seed: int = SEED) -> DataFrame:
    """Words, features, weight and score of every row of ``docs`` (doc_id, text)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain_of = _Gains(gains)
        for batch in batches:
            ids, rows = batch["doc_id"].to_pylist(), []
            for doc_id, text in zip(ids, batch["text"].to_pylist()):
                words = words_of(text)
                found = features(words, max_run)
                weight = sum(map(gain_of.__getitem__, found)) // len(found) if found else 0
                rows.append((len(words), len(found), weight, weight + _noise(doc_id, seed)))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns)],
                                             names=["doc_id", "n_words", "n_features", "weight", "score"])

    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return read.mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long")


def _order() -> list[Column]:
    """Highest score first, then the least id; ``row`` tells repeated rows apart."""
    return [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]


def _at_or_above(score: int, doc_id: int | None, row: int) -> Column:
    """Whether a row comes no later than the given one in that order."""
    same_id = F.col("doc_id").eqNullSafe(F.lit(doc_id)) & (F.col("row") <= row)
    earlier = F.col("doc_id").isNotNull() if doc_id is None else F.coalesce(F.col("doc_id") < doc_id, F.lit(False))
    return (F.col("score") > score) | ((F.col("score") == score) & (earlier | same_id))


def drawn_condition(eligible: DataFrame, wanted: int, total: int, accuracy: int = SKETCH_ACCURACY) -> Column:
    """Condition that holds for exactly the ``wanted`` first of the ``total`` stored rows (doc_id, score, row)."""
    if wanted <= 0:
        return F.lit(False)
    if wanted >= total:
        return F.lit(True)
    place, reach = 1 - wanted / total, 2 / accuracy
    while True:
        ends = [max(0.0, place - reach), min(1.0, place + reach)]
        low, high = eligible.agg(F.percentile_approx("score", ends, accuracy)).first()[0]
        inside = F.col("score").between(low, high)
        above, held = eligible.agg(F.count_if(F.col("score") > high), F.count_if(inside)).first()
        if above < wanted <= above + held:
            break
        reach *= 4
    bracket = ranked(eligible.where(inside).select("score", "doc_id", "row"), _order(), "place",
                     fresh_root(eligible.sparkSession, "resampling-bracket"))
    last = bracket.where(F.col("place") == wanted - above).first()
    return _at_or_above(last["score"], last["doc_id"], last["row"])


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS,
             buckets: int = BUCKETS, max_run: int = MAX_RUN, seed: int = SEED) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its features, weight and score, and whether it is ``drawn``."""
    gains = bucket_gains(bucket_counts(docs, buckets, max_run), bucket_counts(target, buckets, max_run))
    scored = score_documents(docs, gains, max_run, seed).withColumn("row", F.monotonically_increasing_id())
    scored = staged(scored, "resampling-scores")
    eligible = scored.where(F.col("n_words") >= min_words)
    total = eligible.count()
    chosen = drawn_condition(eligible, total * percent // 100, total)
    return scored.withColumn("drawn", (F.col("n_words") >= min_words) & chosen)


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole ``documents`` table against the ``benchmark`` texts, with the ranks of the drawn ones."""
    rows = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    drawn = ranked(rows.where("drawn").drop("drawn"), _order(), "rank", fresh_root(spark, "resampling-ranks"))
    undrawn = rows.where("not drawn").withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return drawn.select(*columns).unionByName(undrawn.select(*columns))

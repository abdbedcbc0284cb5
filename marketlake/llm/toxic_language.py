"""Score toxicity with one Kneser-Ney language model per class.

A text is read as expressions at three levels: a word with the word before it,
the word alone, and its first letters.  As in Kneser-Ney smoothing, what counts
is in how many different contexts (words before it) a class uses an expression,
so a text that is repeated or copied proves nothing.  A class's probability of
an expression is its discounted count plus the class's freed mass times a
backoff that both classes share: the expression's part in all texts.  Rare
expressions get nearly everything from the shared part and speak for neither.

Each word gives log P(toxic model) - log P(ordinary model) at the most specific
level that has enough contexts; differences below ``SILENT`` come from topic
and language, and count as 0.  The mean over the words, the length-normalised
comparison of both likelihoods, becomes a probability through a logistic curve
fitted on texts that the counts have not seen.

Only texts of labelled rows train the models, at most ``MAX_LABELLED`` of them,
picked by a hash of their ids.

Defined cases: NULL and empty texts carry no evidence and get the curve's value
at 0; labels that are NULL are not used; without any label of one class every
text scores the share of toxic labels, 0 if there are none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import read_table, staged

MAX_LABELLED = 6000
FOLDS = 5
DISCOUNT = 0.75
#: An expression speaks from this many contexts on.
MIN_CONTEXTS = 3
#: Log-likelihood ratios nearer to 0 are silent.
SILENT = 3.0
PREFIX_BYTES = 5
_STRIP = b".,;:!?\"'()[]#*$%&|<>-"
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _before(keys: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), keys])[: len(keys)]


def expressions(text: bytes | None) -> np.ndarray:
    """Keys of a text's expressions: a row per level, a column per word."""
    words = [w.strip(_STRIP) for w in (text or b"").translate(_LOWER).split()]
    keys = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    stems = np.fromiter((xxhash.xxh64_intdigest(w[:PREFIX_BYTES], 1) for w in words), np.uint64, len(words))
    before = _before(keys)
    return np.stack([(before * _PAIR + keys) ^ (before >> np.uint64(17)), keys, stems])


class ClassModels:
    """Log-likelihood ratios of expressions, from the numbers of contexts in toxic and in ordinary texts."""

    def __init__(self, keys: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray):
        shared = (toxic + ordinary) / max(float(toxic.sum() + ordinary.sum()), 1.0)

        def likelihood(counts: np.ndarray) -> np.ndarray:
            total, kept = max(float(counts.sum()), 1.0), np.maximum(counts - DISCOUNT, 0)
            return kept / total + (1 - kept.sum() / total) * shared

        ratio = np.log(likelihood(toxic) / likelihood(ordinary))
        order = np.argsort(keys)
        self.keys, self.ratio = keys[order], np.where(np.abs(ratio) < SILENT, 0.0, ratio)[order]

    def evidence(self, text: bytes | None) -> float:
        """Mean log-likelihood ratio per word."""
        levels = expressions(text)
        if not levels.size or not len(self.keys):
            return 0.0
        at = np.searchsorted(self.keys, levels)
        known = np.take(self.keys, at, mode="clip") == levels
        ratios = np.take(self.ratio, at, mode="clip")
        return float(np.select(list(known), list(ratios), 0.0).mean())


def fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Centre, slope and offset of the logistic curve, by Newton steps with a slight pull to 0."""
    scale = float(evidence.std()) or 1.0
    x = np.column_stack([evidence / scale, np.ones(len(evidence))])
    weights, pull = np.zeros(2), np.diag([1e-2, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (toxic - p) - pull @ weights)
        weights += np.clip(step, -5, 5)
    return scale, float(weights[0]), float(weights[1])


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expressions of every text with their contexts."""
    for batch in batches:
        levels = [expressions(t) for t in batch["text"].to_pylist()]
        contexts = [np.stack([_before(_before(e[1])), _before(e[1]), _before(e[1])]) for e in levels]
        sizes = [e.size for e in levels]
        flags = [pa.array(np.repeat(batch[c].to_numpy(zero_copy_only=False), sizes)) for c in ("tuning", "toxic")]
        keys = np.concatenate([np.zeros(0, np.uint64), *(e.ravel() for e in levels)])
        before = np.concatenate([np.zeros(0, np.uint64), *(c.ravel() for c in contexts)])
        yield pa.RecordBatch.from_arrays(
            [*flags, pa.array(keys.view(np.int64)), pa.array(before.view(np.int64))],
            names=["tuning", "toxic", "key", "context"])


def fit(labelled: DataFrame) -> tuple[ClassModels | None, tuple[float, float, float]]:
    """Models and curve from ``labelled`` (doc_id, text, toxic), a bounded number of rows."""
    rows = staged(labelled.select((F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)) == 0).cast("int").alias("tuning"),
                                  F.col("toxic").cast("int").alias("toxic"),
                                  F.col("text").cast("binary").alias("text")), "labelled-texts")
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if toxic in (0, total):
        return None, (1.0, 0.0, 30.0 if toxic else -30.0)

    def contexts(toxic: int, tuning: int):
        return F.count(F.when((F.col("toxic") == toxic) & (F.col("tuning") <= tuning), 1))

    counts = (rows.mapInArrow(_context_rows, "tuning int, toxic int, key long, context long")
              .groupBy("key", "context", "toxic").agg(F.min("tuning").alias("tuning")).groupBy("key")
              .agg(contexts(0, 0).alias("ordinary"), contexts(1, 0).alias("toxic"),
                   contexts(0, 1).alias("all_ordinary"), contexts(1, 1).alias("all_toxic"))
              .where(F.col("all_ordinary") + F.col("all_toxic") >= MIN_CONTEXTS).toPandas())
    keys = counts["key"].to_numpy().view(np.uint64)
    ordinary, toxic_n = counts["ordinary"].to_numpy(), counts["toxic"].to_numpy()
    enough = ordinary + toxic_n >= MIN_CONTEXTS
    unseen = ClassModels(keys[enough], toxic_n[enough], ordinary[enough])
    held = np.array([(unseen.evidence(r["text"]), r["toxic"]) for r in rows.where("tuning = 1").toLocalIterator()],
                    float).reshape(-1, 2)
    return (ClassModels(keys, counts["all_toxic"].to_numpy(), counts["all_ordinary"].to_numpy()),
            fit_curve(held[:, 0], held[:, 1]))


def score_texts(docs: DataFrame, models: ClassModels | None, curve: tuple[float, float, float]) -> DataFrame:
    """Toxicity of every text (doc_id, text) between 0 and 1."""
    shared = docs.sparkSession.sparkContext.broadcast(models)  # bounded by the labelled sample
    scale, slope, offset = curve

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            x = np.array([models.evidence(t) if models else 0.0 for t in batch["text"].to_pylist()], float)
            p = 1 / (1 + np.exp(-np.clip(slope * x / scale + offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(p), pa.array(x)], names=["doc_id", "score", "evidence"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, evidence double"
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from ``labels``."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    sample = (labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    models, curve = fit(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    return score_texts(docs, models, curve).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")

"""Link documents whose word shingles overlap strongly, and find their groups.

A document's set holds its distinct five-word shingles.  Two documents link
when their sets' Jaccard similarity reaches 80%, and a component is whatever
links connect.

1. Equal sets form one class, and only one document of a class goes on.
2. Min-hash bands bring together classes that may link.  A pair at 80% shares
   no band with a probability below 3e-9; unrelated pairs rarely share one.
3. Every candidate is compared with the first of its candidate group.  That
   settles most near copies with one comparison each, however large the group.
4. Those not settled are queries of a T-occurrence search against their whole
   group, in blocks of bounded size: the short inverted lists of a query's
   shingles are merged, the long ones only probed for documents that can still
   reach the required overlap (DivideSkip).

Defined cases: a NULL or empty text has an empty set and links with nothing;
fewer than five words form one shingle; rows with equal ids count as one
document; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import free_name, read_table, row_key, staged
from marketlake.llm.components import Links, connected_components

SHINGLE_WORDS = 5
#: Two documents link at this many percent of Jaccard similarity.
SIMILARITY_PERCENT = 80
BANDS, BAND_ROWS = 50, 5
#: Up to so many document ids are sent to every task; above, texts are shuffled to them.
MAX_SENT_IDS = 500_000
#: Shingles of the documents in one block of the search.
BLOCK_SHINGLES = 2_000_000
#: Weighs probing against merging when lists are divided.
SKIP_FACTOR = 0.0085

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_RANDOM = np.random.default_rng(20240117)
_WORD_MIX = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HASH_MIX = _RANDOM.integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_MIX = _RANDOM.integers(1, 1 << 63, BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _scramble(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ (keys >> np.uint64(29))


def shingle_keys(text: bytes | None) -> np.ndarray:
    """Sorted 64-bit keys of a text's distinct shingles."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(ids))
    starts = len(ids) - width + 1
    keys = np.full(starts, width, np.uint64)
    for i in range(width):
        keys += ids[i : i + starts] * _WORD_MIX[i]
    return np.unique(_scramble(keys))


def band_keys(keys: np.ndarray) -> np.ndarray:
    """One key per band of min-hashes; sets that are alike share some."""
    least = np.full(len(_HASH_MIX), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(keys), 1024):
        np.minimum(least, (keys[i : i + 1024, None] * _HASH_MIX).min(axis=0), out=least)
    bands = (_scramble(least).reshape(BANDS, BAND_ROWS) * _BAND_MIX).sum(axis=1, dtype=np.uint64)
    return _scramble(bands + np.arange(BANDS, dtype=np.uint64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(offsets, pa.array(values))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_keys(text) for text in batch["text"].to_pylist()]
        whole = np.array([_scramble(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(whole),
             _lists([band_keys(s) if len(s) else s for s in sets])],
            names=["doc_id", "n_shingles", "set_key", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["candidate"], _lists([shingle_keys(t) for t in batch["text"].to_pylist()])],
            names=["doc_id", "candidate", "keys"])


def required_overlap(size: int, percent: int = SIMILARITY_PERCENT) -> int:
    """Shingles that any partner of a set of ``size`` shingles must share with it."""
    return -(-percent * size // 100)


class OccurrenceIndex:
    """Inverted lists from shingle keys to positions of documents."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        keys = np.concatenate([np.zeros(0, np.int64), *sets])
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.lexsort((owners, keys))
        self._owners = owners[order]
        self._keys, starts = np.unique(keys[order], return_index=True)
        self._bounds = np.append(starts, len(keys))

    def search(self, query: np.ndarray, percent: int = SIMILARITY_PERCENT) -> np.ndarray:
        """Positions of all documents that are alike enough to ``query``, a sorted set."""
        at = np.searchsorted(self._keys, query)
        at = at[np.take(self._keys, at, mode="clip") == query] if len(self._keys) else at[:0]
        needed = required_overlap(len(query), percent)
        if not len(query) or len(at) < needed:
            return np.zeros(0, np.int64)
        lengths = self._bounds[at + 1] - self._bounds[at]
        by_length = at[np.argsort(lengths, kind="stable")]
        n_long = min(needed - 1, int(needed / (SKIP_FACTOR * math.log2(lengths.max() + 1) + 1)))
        lists = [self._owners[self._bounds[i] : self._bounds[i + 1]] for i in by_length]
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        owners, overlaps = np.unique(np.concatenate(short), return_counts=True)
        for i, probed in enumerate(long):
            open_ = overlaps + len(long) - i >= needed
            owners, overlaps = owners[open_], overlaps[open_]
            if not len(owners):
                break
            place = np.searchsorted(probed, owners)
            overlaps = overlaps + (np.take(probed, place, mode="clip") == owners)
        sizes = self.sizes[owners]
        return owners[100 * overlaps >= percent * (len(query) + sizes - overlaps)]


def _search_block(block: pd.DataFrame) -> pd.DataFrame:
    """Links between a block's queries and its documents, as few as connect them."""
    stored, queries = block[~block["query"]], block[block["query"]]
    index, ids = OccurrenceIndex(list(stored["keys"])), stored["doc_id"].to_numpy()
    known = Links()
    for doc_id, head in zip(block["doc_id"].tolist(), block["head"].tolist()):
        known.join(doc_id, head)
    links = []
    for doc_id, keys in zip(queries["doc_id"].tolist(), queries["keys"]):
        for owner in ids[index.search(keys)].tolist():
            if known.join(doc_id, owner):
                links.append((doc_id, owner))
    return pd.DataFrame(links, columns=["node", "other"], dtype="int64")


def _search_links(sets: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Links of every unsettled document, searched in its whole candidate group.

    Small groups share a block.  A group above the bound is divided into blocks
    on both sides, and each pair of blocks is a task of its own.
    """
    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("candidate").agg(F.ceil(F.sum(F.size("keys")) / F.lit(BLOCK_SHINGLES)).alias(name))

    parts = blocks(unsettled, "query_blocks").join(blocks(sets, "stored_blocks"), "candidate")
    shared = F.when((F.col("query_blocks") == 1) & (F.col("stored_blocks") == 1), F.pmod(F.xxhash64("candidate"), F.lit(200)))

    def placed(side: DataFrame, own: str, other: str, query: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("doc_id"), F.col(own)).alias(own)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)
        spread = side.join(parts, "candidate").withColumn("shared", shared)
        return spread.select("doc_id", "head", "keys", F.lit(query).alias("query"), "shared",
                             F.when(F.col("shared").isNull(), F.col("candidate")).alias("group"), mine, every).select(
            "doc_id", "head", "keys", "query", "shared", "group", "query_blocks", "stored_blocks")

    rows = placed(sets, "stored_blocks", "query_blocks", False).union(placed(unsettled, "query_blocks", "stored_blocks", True))
    return rows.groupBy("shared", "group", "query_blocks", "stored_blocks").applyInPandas(
        _search_block, "node long, other long")


def _candidates(classes: DataFrame) -> DataFrame:
    """Groups of classes that share bands: (node, component)."""
    keyed = classes.select("first", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("first").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    return connected_components(keyed.join(shared, "band").select(F.col("first").alias("node"), F.col("least").alias("other")))


def document_groups(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): the size of its set and the least id it is connected with."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signatures = staged(texts.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_key long, bands array<long>"), "signatures")
    classes = staged(signatures.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(
        F.min("doc_id").alias("first"), F.first("bands").alias("bands")), "set-classes")
    groups = staged(_candidates(classes), "candidate-groups").select(
        F.col("node").alias("doc_id"), F.col("component").alias("candidate"))
    sent = F.broadcast(groups) if groups.count() <= MAX_SENT_IDS else groups
    sets = staged(texts.join(sent, "doc_id").dropDuplicates(["doc_id"]).mapInArrow(
        _shingle_sets, "doc_id long, candidate long, keys array<long>"), "shingle-sets")

    heads = sets.where("doc_id = candidate").select("candidate", F.col("keys").alias("head"))
    overlap = F.size(F.array_intersect("keys", "head"))
    compared = staged(sets.where("doc_id != candidate").join(heads, "candidate").select(
        "doc_id", "candidate",
        (100 * overlap >= SIMILARITY_PERCENT * (F.size("keys") + F.size("head") - overlap)).alias("settled")), "compared")
    loose = compared.where("not settled").select("doc_id", F.lit(True).alias("loose"))
    known = staged(sets.join(loose, "doc_id", "left").withColumn(
        "head", F.when(F.col("loose"), F.col("doc_id")).otherwise(F.col("candidate"))), "compared-sets")
    links = compared.where("settled").select(F.col("doc_id").alias("node"), F.col("candidate").alias("other")).union(
        _search_links(known.drop("loose"), known.where("loose").drop("loose")))

    linked = connected_components(links).select(F.col("node").alias("first"), "component")
    component_of_class = classes.select("set_key", "n_shingles", "first").join(linked, "first", "left").select(
        "set_key", "n_shingles", F.coalesce("component", "first").alias("component"))
    return signatures.join(component_of_class, ["set_key", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: the document with the least id of each group stays.

    Different texts are different documents here, also when their ids are equal
    or NULL.  NULL counts as the largest id, and of equal rows one stays.
    """
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, row_key())
    ids = keyed.select(key, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key).alias("place")).distinct()
    groups = document_groups(keyed.select(F.col(key).alias("doc_id"), "text")).distinct()
    kept = (ids.join(groups.withColumnRenamed("doc_id", key), key).groupBy("component_id")
            .agg(F.min("place").alias("place")).select(f"place.{key}"))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies over the whole ``documents`` table."""
    return document_groups(read_table(spark, folder, "documents"))

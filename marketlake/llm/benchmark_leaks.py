"""Find benchmark passages in documents, also when words were changed.

Passages are compared in a latent semantic space.  All passages of the documents
and the benchmark's items form a TF-IDF matrix over the benchmark's vocabulary;
its leading right singular vectors, found by a distributed randomised SVD, map
every window of every document and every item to a short vector.  Long items are
cut into parts first, as a window resembles only the part that it holds.  Windows
whose cosine with a part is high enough are candidates.  A candidate is a leak when
the longest common subsequence of its words covers enough of the item, and
enough of the item's last words, where its answer stands.

The words of every document are looked up in that vocabulary once and stored as
numbers, which the counts, the singular vectors and the search all read.
A benchmark above ``SLICE_WORDS`` words is searched in slices, one after another,
so the number of items that a task holds stays bounded.  All slices share the words,
weights and vectors of the whole benchmark; these grow with its different words only.

Defined cases: NULL and empty texts and items match nothing; an item shorter
than ``MIN_ITEM_WORDS`` is too common to be a leak and is left out; rows with
equal ids are searched each; an empty table on either side gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import free_name, read_table, row_key, staged, word_count

RANK = 128
OVERSAMPLING = 16
#: Words per step; a window is two steps and starts at each.
STEP_WORDS = 16
#: Words of the longest part of an item that is compared with windows.
PART_WORDS = 4 * STEP_WORDS
#: Windows of a text that are compared at once.
BLOCK_WINDOWS = 1024
#: Tasks that add up a matrix over all documents, so that what they send doesn't grow with these.
SUMMING_TASKS = 64
#: Words whose vectors are multiplied at once, and numbers of a matrix that are sent in one row.
STRETCH_WORDS, PART_NUMBERS = 1 << 14, 1 << 18
#: Words of a benchmark that are sent to the tasks at once.
SLICE_WORDS = 2_000_000
MIN_COSINE = 0.55
MIN_ITEM_WORDS = 8
MIN_COVERAGE = 0.6
ANSWER_WORDS = 8
#: Rare words of an item that must occur around a window before its words are compared in order.
RARE_WORDS = 4
MIN_ANSWER_COVERAGE = 0.5
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_STRIP = b".,;:!?\"'()#*$%&|<>"


def words_of(text: bytes | None) -> list[bytes]:
    return [w.strip(_STRIP) for w in (text or b"").translate(_LOWER).split()]


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        if match := places.get(word):
            both = row & match
            row = (row + both | row - both) & full
    return len(a) - row.bit_count()


class Windows:
    """Sums of word weights over the windows of a text."""

    def __init__(self, vocabulary: dict[bytes, int], weights: np.ndarray):
        self.vocabulary, self.weights = vocabulary, weights

    def known(self, words: list[bytes]) -> np.ndarray:
        """Vocabulary index per word, -1 where there is none."""
        return np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))

    def vectors(self, known: np.ndarray, table: np.ndarray) -> np.ndarray:
        """One row per window: the sum of the ``table`` rows of its words, given as by ``known``."""
        at = np.flatnonzero(known >= 0)
        steps = np.zeros((-(-len(known) // STEP_WORDS) + 1, table.shape[1]), np.float32)
        if len(at):
            step = at // STEP_WORDS
            first = np.flatnonzero(np.diff(step, prepend=-1))
            steps[step[first]] = np.add.reduceat(table[known[at]], first, axis=0)
        return steps[:-1] + steps[1:]


class RareWords:
    """Each item's rarest words, ``spare`` more than a leak can lack, so it holds at least so many of them."""

    def __init__(self, items: list[list[bytes]], windows: Windows, min_coverage: float, spare: int = RARE_WORDS):
        pairs, least = [], []
        for item, wanted in enumerate(items):
            lacking = int((1 - min_coverage) * len(wanted) + 1e-6)
            words = sorted({windows.vocabulary[w] for w in wanted}, key=lambda w: (-windows.weights[w], w))
            pairs += [(word, item) for word in words[: lacking + spare]]
            least.append(min(len(words), lacking + spare) - lacking)
        self.least = np.array(least)
        words, self.items = np.array(sorted(pairs), np.int64).T
        self.starts = np.searchsorted(words, np.arange(len(windows.vocabulary) + 1))
        self.reach = np.array([-(-len(wanted) // STEP_WORDS) for wanted in items])

    def around(self, known: np.ndarray, places: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Whether enough rare words of the item occur around each candidate window of a text."""
        lead = max(0, int(places.min()) - int(self.reach.max()))  # the text further away doesn't matter
        known = known[lead * STEP_WORDS : (int(places.max()) + 2 + int(self.reach.max())) * STEP_WORDS]
        places = places - lead
        steps = -(-len(known) // STEP_WORDS)
        at = np.flatnonzero(known >= 0)
        first = self.starts[known[at]]
        sizes = self.starts[known[at] + 1] - first
        offsets = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        n = len(self.reach)
        cells = (np.repeat(at // STEP_WORDS, sizes) + 1) * n + self.items[np.repeat(first, sizes) + offsets]
        held = np.bincount(cells, minlength=(steps + 1) * n).reshape(-1, n).cumsum(axis=0)
        reach = self.reach[items]
        found = held[np.minimum(places + 2 + reach, steps), items] - held[np.maximum(places - reach, 0), items]
        return found >= self.least[items]


def numbered(texts: DataFrame, windows: Windows) -> DataFrame:
    """The texts (doc_id, text) with ``known``, the vocabulary index of each word as 32-bit integers."""
    shared = texts.sparkSession.sparkContext.broadcast(windows)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [shared.value.known(words_of(text)).astype(np.int32).tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(known, pa.binary())], names=["doc_id", "known"])

    return texts.mapInArrow(number, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, known binary")


def _stretches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The known words of numbered texts and their passages, counted through, in stretches of whole passages."""
    numbers = [np.frombuffer(text, np.int32) for text in texts]
    sizes = np.array([len(n) for n in numbers])
    passages = -(-sizes // (2 * STEP_WORDS))
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    passage = np.repeat(np.cumsum(passages) - passages, sizes) + place // (2 * STEP_WORDS)
    found = np.concatenate(numbers)
    found, passage = found[found >= 0], passage[found >= 0]
    ends = np.append(np.flatnonzero(np.diff(passage, prepend=-1)), len(found))
    cuts = np.unique(ends[np.searchsorted(ends, np.arange(0, len(found) + STRETCH_WORDS, STRETCH_WORDS).clip(max=len(found)))])
    for start, end in zip(cuts, cuts[1:]):
        yield found[start:end], passage[start:end]


def _add_parts(parts: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(len(parts["sums"].iloc[0]) // 4)
    for sums in parts["sums"]:
        total += np.frombuffer(sums, np.float32)
    return pd.DataFrame({"part": [parts["part"].iloc[0]], "sums": [total.astype(np.float32).tobytes()]})


def _summed(rows: DataFrame, product) -> np.ndarray:
    """Sum over all stretches of ``product(found, passage)``, a matrix whose size does not depend on the texts."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for found, passage in _stretches(batch["known"].to_pylist()):
                part = product(found, passage)
                total = part if total is None else total + part
        if total is not None:
            flat = total.astype(np.float32).ravel()
            parts = [flat[at : at + PART_NUMBERS].tobytes() for at in range(0, len(flat), PART_NUMBERS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts)], names=["part", "sums"])

    schema = "part int, sums binary"
    parts = rows.coalesce(SUMMING_TASKS).mapInArrow(partial, schema).groupBy("part").applyInPandas(_add_parts, schema).collect()
    return np.concatenate([np.zeros(0), *[np.frombuffer(r["sums"], np.float32) for r in sorted(parts)]])


def latent_basis(sides: list[DataFrame], weights: np.ndarray, rank: int = RANK, seed: int = 7) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF matrix of all passages of all ``sides`` (known), one column each.

    Each side weighs the same, however many texts it has, so many documents don't drown the benchmark.
    Two passes: the first multiplies the matrix and its transpose with random
    vectors, the second projects it onto the space that these span."""
    size = len(weights)
    width = min(rank + OVERSAMPLING, size)
    context = sides[0].sparkSession.sparkContext

    def times(right: np.ndarray, gram: bool):
        shared = context.broadcast((weights, (weights[:, None] * right).astype(np.float32)))

        def product(found: np.ndarray, passage: np.ndarray) -> np.ndarray:
            weights, weighted = shared.value
            first = np.flatnonzero(np.diff(passage, prepend=-1))
            norms = np.sqrt(np.add.reduceat(weights[found] ** 2, first))
            vectors = np.add.reduceat(weighted[found], first, axis=0) / norms[:, None].astype(np.float32)
            if gram:
                return vectors.T @ vectors
            place = np.repeat(np.arange(len(first)), np.diff(first, append=len(found)))
            order = np.argsort(found, kind="stable")
            words, starts = np.unique(found[order], return_index=True)
            back = (weights[found] / norms[place]).astype(np.float32)[order, None] * vectors[place[order]]
            out = np.zeros((size, width))
            out[words] = np.add.reduceat(back, starts, axis=0)
            return out

        return product

    start = np.random.default_rng(seed).standard_normal((size, width))
    spans = [(side, span) for side in sides if (span := _summed(side, times(start, False))).size]
    if not spans:
        return np.eye(size, min(rank, size))
    basis, _ = np.linalg.qr(sum(span / np.linalg.norm(span) for _, span in spans).reshape(size, width))
    gram = sum(_summed(side, times(basis, True)) / np.linalg.norm(span) for side, span in spans).reshape(width, width)
    values, vectors = np.linalg.eigh(gram)
    return basis @ vectors[:, np.argsort(-values)[:rank]]


def document_frequencies(rows: DataFrame, size: int) -> np.ndarray:
    """In how many numbered texts each of the vocabulary's ``size`` words occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)  # the last one counts unknown words
        for batch in batches:
            for known in batch["known"].to_pylist():
                total[np.unique(np.frombuffer(known, np.int32))] += 1
        held = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["word", "n"])

    out = np.zeros(size)
    for word, n in rows.select("known").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).toLocalIterator():
        out[word] = n
    return out


def item_parts(words: list[bytes]) -> list[list[bytes]]:
    """An item's words in as few parts of about equal length as ``PART_WORDS`` allows."""
    cuts = np.linspace(0, len(words), -(-len(words) // PART_WORDS) + 1).astype(int)
    return [words[a:b] for a, b in zip(cuts, cuts[1:])]


def item_vocabulary(items: DataFrame) -> dict[bytes, int]:
    """The different words of all items (text) that are long enough to be a leak, numbered in their order."""

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = map(words_of, batch["text"].to_pylist())
            found = {word for words in texts if len(words) >= MIN_ITEM_WORDS for word in words}
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["word"])

    words = items.select("text").mapInArrow(different, "word binary").distinct()
    return {word: i for i, word in enumerate(sorted(r["word"] for r in words.toLocalIterator()))}


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_cosine: float = MIN_COSINE,
               min_coverage: float = MIN_COVERAGE, slice_words: int = SLICE_WORDS) -> DataFrame:
    """Leaks of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text): one row per document and item.

    ``coverage`` is the share of the item's words found in order, ``position``
    the first word of the window.
    """
    spark = docs.sparkSession
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, coverage double, position long")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text"))
    vocabulary = item_vocabulary(items)
    if not vocabulary:
        return spark.createDataFrame([], schema)

    plain = Windows(vocabulary, np.ones(len(vocabulary)))
    rows = staged(numbered(texts, plain), "benchmark-words")
    weights = np.log((rows.count() + 1) / (document_frequencies(rows, len(vocabulary)) + 0.5)).clip(min=0.01)
    item_rows = numbered(items.withColumnRenamed("item_id", "doc_id"), plain)
    basis = latent_basis([rows.select("known"), item_rows.select("known")], weights)
    model = spark.sparkContext.broadcast((Windows(vocabulary, weights), (weights[:, None] * basis).astype(np.float32)))

    slices = -(-(benchmark.agg(F.sum(word_count(F.col("text")))).first()[0] or 1) // slice_words)
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(slices))
    return reduce(DataFrame.unionByName, [
        _search(rows, items.where(number == i), model, schema, min_cosine, min_coverage) for i in range(slices)])


def _search(rows: DataFrame, item_texts: DataFrame, model: Broadcast, schema: str, min_cosine: float,
            min_coverage: float) -> DataFrame:
    """Leaks of some items (item_id, text) in all numbered texts, by the ``model`` of the whole benchmark."""
    spark, (windows, table) = rows.sparkSession, model.value
    vocabulary = windows.vocabulary
    items = [(r["item_id"], w) for r in item_texts.toLocalIterator() if len(w := words_of(r["text"])) >= MIN_ITEM_WORDS]
    if not items:
        return spark.createDataFrame([], schema)
    parts = [(i, part) for i, (_, words) in enumerate(items) for part in item_parts(words)]
    part_items = np.array([i for i, _ in parts])
    latent = np.stack([table[[vocabulary[w] for w in part]].sum(axis=0) for _, part in parts])
    latent /= np.linalg.norm(latent, axis=1, keepdims=True).clip(min=1e-9)
    shared = spark.sparkContext.broadcast((latent, items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (windows, table), (latent, items) = model.value, shared.value
        rare = RareWords([wanted for _, wanted in items], windows, min_coverage)
        items = [(item_id, windows.known(wanted).tolist()) for item_id, wanted in items]
        for batch in batches:
            found = []
            for doc_id, numbers in zip(batch["doc_id"].to_pylist(), batch["known"].to_pylist()):
                known = np.frombuffer(numbers, np.int32)
                vectors = windows.vectors(known, table)
                norms = np.linalg.norm(vectors, axis=1).clip(min=1e-9)
                near: dict[int, dict[int, None]] = {}
                for first in range(0, len(vectors), BLOCK_WINDOWS):
                    block = slice(first, first + BLOCK_WINDOWS)
                    places, alike = np.nonzero(vectors[block] @ latent.T >= min_cosine * norms[block, None])
                    if not len(places):
                        continue
                    places, alike = places + first, part_items[alike]
                    possible = rare.around(known, places, alike)
                    for window, item in zip(places[possible].tolist(), alike[possible].tolist()):
                        near.setdefault(item, {})[window] = None  # once, however many parts are alike
                for item, places in near.items():
                    item_id, wanted = items[item]
                    best = (0.0, 0)
                    for place in places:
                        start = max(0, place * STEP_WORDS - len(wanted))
                        passage = known[start : (place + 2) * STEP_WORDS + len(wanted)].tolist()
                        present = set(passage).__contains__  # no subsequence is longer than the words present
                        if sum(map(present, wanted)) < min_coverage * len(wanted):
                            continue
                        coverage = common_subsequence(wanted, passage) / len(wanted)
                        answer = wanted[-ANSWER_WORDS:]
                        if coverage > best[0] and coverage >= min_coverage and (
                                common_subsequence(answer, passage) >= MIN_ANSWER_COVERAGE * len(answer)):
                            best = (coverage, place * STEP_WORDS)
                    if best[0]:
                        found.append((doc_id, item_id, *best))
            columns = list(zip(*found)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch["doc_id"].type), pa.array(columns[1], item_type),
                 pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.int64())],
                names=["doc_id", "item_id", "coverage", "position"])

    item_type = pa.int64() if schema.split(", ")[1].endswith("bigint") else pa.array([i for i, _ in items]).type
    return rows.mapInArrow(search, schema)


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, row_key())
    leaks = find_leaks(keyed.select(F.col(key).alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias(key))
    return keyed.join(leaks.distinct(), key, "left_anti").select(*docs.columns)


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every leak of the ``benchmark`` table in the whole ``documents`` table."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

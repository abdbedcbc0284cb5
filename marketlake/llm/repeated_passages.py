"""Find and remove long passages that stand more than once in a corpus.

A passage is any string of ``LENGTH`` bytes that starts at two or more places.
Repetitive text is what a run-length index is made for: the Burrows-Wheeler
transform of such text consists of few runs, and its suffix order can be followed
from samples at the ends of these runs alone.

1. Every window of ``LENGTH`` bytes is assigned to an anchor, the gram with the
   least hash inside it.  Equal windows have equal anchors.  Consecutive windows
   with one anchor form a segment; equal segments are counted and kept once.
2. Segments whose anchor occurs once in the corpus cannot match anything.  The
   others are dealt into buckets by anchor, so that equal windows always meet.
3. Each bucket gets a run-length index.  It streams matching statistics, the
   longest match of every position with its neighbour in suffix order, and marks
   all windows that such a match covers.
4. An anchor shared by more text than a task should hold is not indexed.  Its
   windows are counted by their hashes instead, spread over all tasks.

Defined cases: NULL texts have no bytes; texts shorter than a passage are left
alone; a document that stands twice is removed whole, in all its copies; matches
never cross documents; rows with equal ids keep their own results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import read_table, row_key, staged

LENGTH = 400
#: Bytes of an anchor.
GRAM = 64
#: Texts are hashed in pieces of this many windows.
PIECE = 1 << 20
#: Text of one run-length index, and the most text of one anchor that is indexed.
BUCKET_BYTES = 1 << 20
ANCHOR_BYTES = 1 << 22

SPANS = "array<struct<start:bigint,end:bigint>>"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x5851F42D4C957F2D


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


class WindowHasher:
    """Hashes of any stretch of a byte array, from running sums modulo 2**64."""

    _powers = _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        self._reserve(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._powers[: len(data)], out=self._sums[1:])

    @classmethod
    def _reserve(cls, n: int) -> None:
        if len(cls._powers) < n:
            n = max(n, PIECE * 2)
            for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
                factors = np.full(n, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.multiply.accumulate(factors))

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[end] - self._sums[start]) * self._inverses[start])


def _least_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """Minimum of each stretch of ``reach`` values."""
    rows = -(-len(values) // reach)
    blocks = np.full(rows * reach, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(rows, reach)
    up_to = np.minimum.accumulate(blocks, axis=1).ravel()
    onwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - reach + 1
    return np.minimum(onwards[:n], up_to[reach - 1 : reach - 1 + n])


def segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int = LENGTH, gram: int = GRAM):
    """Segments of the texts that ``data`` holds side by side.

    Returns for each segment its first byte, the end of its last window, its anchor and its own hash.
    """
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, empty
    hasher, at = WindowHasher(data), np.arange(len(data) - gram + 1)
    grams = hasher.stretch(at, at + gram)
    ranked = grams >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    anchor_at = (_least_in_reach(ranked, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    long_enough = ends - starts >= length
    steps = np.zeros(len(data) + 1, np.int8)
    steps[starts[long_enough]] += 1
    steps[ends[long_enough] - length + 1] -= 1
    windows = np.flatnonzero(np.cumsum(steps[:-1], dtype=np.int8))  # those inside one text
    if not len(windows):
        return empty, empty, empty, empty
    anchor_at = anchor_at[windows]
    breaks = np.flatnonzero((np.diff(anchor_at) != 0) | (np.diff(windows) != 1))
    first = windows[np.concatenate([[0], breaks + 1])]
    end = windows[np.concatenate([breaks, [len(windows) - 1]])] + length
    anchors = grams[anchor_at[np.concatenate([[0], breaks + 1])]]
    own = hasher.stretch(first, end) ^ _mixed((end - first).astype(np.uint64))
    return first, end, anchors.view(np.int64), own.view(np.int64)


def _pieces(texts: list[bytes | None], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """The texts as lists of (row, offset, bytes) of limited size; pieces of a text overlap by all but one byte of a window."""
    held, size = [], 0
    for row, text in enumerate(texts):
        for offset in range(0, len(text or b"") - length + 1, PIECE):
            held.append((row, offset, text[offset : offset + PIECE + length - 1]))
            size += len(held[-1][2])
            if size >= PIECE:
                yield held
                held, size = [], 0
    if held:
        yield held


def _stable_order(keys: np.ndarray, bits: int) -> np.ndarray:
    """Order of keys below ``2**bits``; equal ones keep theirs.

    Sorting numbers is far faster than sorting places, so the place is put into the number where it fits.
    """
    place = len(keys).bit_length()
    if bits + place > 64:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.uint64) << np.uint64(place) | np.arange(len(keys), dtype=np.uint64)
    return (np.sort(packed) & np.uint64((1 << place) - 1)).astype(np.int64)


class RunLengthIndex:
    """Samples at the run ends of the Burrows-Wheeler transform of many strings.

    Where a run starts, the position in the text (``heads``) and the one before it in
    suffix order (``partners``) are kept, with the length of their match.  Up to the next head,
    both move on together and the match gets shorter by one byte per step.
    """

    def __init__(self, texts: list[bytes]):
        sizes = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self._data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
        self._left = (np.repeat(self.ends, sizes) - np.arange(self.ends[-1])).astype(np.int32)
        order = self._suffix_order()
        before = self._data[order - 1].astype(np.int16)
        before[self._left[order] == np.repeat(sizes, sizes)[order]] = -1  # a string's start has no byte before it
        run_starts = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0)) + 1
        heads, partners = order[run_starts], order[run_starts - 1]
        # The very first suffix has no partner; it ends the stretch of the head before it.
        heads, partners = np.append(heads, order[0]), np.append(partners, order[0])
        matched = np.append(self._match(heads[:-1], partners[:-1]), 0)
        in_text = np.argsort(heads)
        self.heads, self.partners, self.matched = heads[in_text], partners[in_text], matched[in_text]

    def _words(self, size: int) -> np.ndarray:
        """The next ``size`` bytes of each position as one number, highest first."""
        n = len(self._left)
        words = np.zeros(n, np.uint64)
        for i in range(size):
            words = words << np.uint64(8) | self._data[i : n + i]
        return words

    def _suffix_order(self) -> np.ndarray:
        """Suffixes in order by prefix doubling.  A string's end is less than any byte, and equal suffixes keep their order."""
        n, known = len(self._left), 5
        held = np.minimum(self._left, known).astype(np.uint64)
        keys = self._words(known) >> (np.uint64(8) * (known - held)) << (np.uint64(8) * (known - held))
        keys = keys << np.uint64(3) | held
        order = _stable_order(keys, 8 * known + 3)
        keys = keys[order]
        rank = np.empty(n, np.int64)
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        open_ = np.flatnonzero(~(new & np.append(new[1:], True)))
        while True:
            open_ = open_[self._left[order[open_]] >= known]  # shorter ones are equal to their ends
            if not len(open_):
                return order
            members = order[open_]
            onward = np.where(self._left[members] > known, rank[np.minimum(members + known, n - 1)] + 1, 0)
            bits = n.bit_length()
            keys = rank[members] << bits | onward
            by_key = _stable_order(keys, 2 * bits)
            members, keys = members[by_key], keys[by_key]
            order[open_] = members
            new = np.concatenate([[True], keys[1:] != keys[:-1]])
            rank[members] = open_[np.maximum.accumulate(np.where(new, np.arange(len(open_)), 0))]
            open_ = open_[~(new & np.append(new[1:], True))]
            known *= 2

    def _match(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bytes that the suffixes at ``a`` and ``b`` have in common."""
        words, most = self._words(8), np.minimum(self._left[a], self._left[b]).astype(np.int64)
        matched, active = np.zeros(len(a), np.int64), np.arange(len(a))
        while len(active):
            done = matched[active]
            differ = words[a[active] + done] ^ words[b[active] + done]
            same = differ == 0
            matched[active[same]] += 8
            # The highest bit that differs ends the match.  Without the bit below it, no rounding can carry over.
            highest = differ[~same] & ~(differ[~same] >> np.uint64(1))
            matched[active[~same]] += (64 - np.frexp(highest.astype(np.float64))[1]) // 8
            active = active[same]
            active = active[matched[active] < most[active]]
        return np.minimum(matched, most)

    def repeated(self, length: int) -> np.ndarray:
        """For each position of the text, whether the string of ``length`` bytes there starts anywhere else."""
        stretch = np.diff(self.heads, append=len(self._left))
        n = np.minimum(stretch, self.matched - length + 1)
        hit = n > 0
        steps = np.zeros(len(self._left) + 1, np.int32)
        for side in (self.heads[hit], self.partners[hit]):
            np.add.at(steps, side, 1)
            np.add.at(steps, side + n[hit], -1)
        return np.cumsum(steps[:-1]) > 0


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


MARKED = f"anchor long, segment long, spans {SPANS}"


def _spans_table(anchors, own, spans) -> pa.RecordBatch:
    spans = [[{"start": int(a), "end": int(b)} for a, b in s] for s in spans]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.RecordBatch.from_arrays([pa.array(anchors, pa.int64()), pa.array(own, pa.int64()), pa.array(spans, kind)],
                                      names=["anchor", "segment", "spans"])


def _mark_bucket(bucket: pa.Table, length: int) -> pa.Table:
    """Bytes of each segment in a bucket that repeated windows cover."""
    texts, counts = bucket["text"].to_pylist(), bucket["n"].to_pylist()
    index = RunLengthIndex(texts)
    repeated, spans = index.repeated(length), []
    for start, end, n in zip(index.starts.tolist(), index.ends.tolist(), counts):
        if n > 1:  # the segment stands for several equal ones
            spans.append([(0, end - start)])
        else:
            first, last = _ranges(repeated[start : end - length + 1])
            spans.append(list(zip(first, last + length - 1)))
    return pa.Table.from_batches([_spans_table(bucket["anchor"].to_pylist(), bucket["segment"].to_pylist(), spans)])


def _segments_of(docs: DataFrame, length: int) -> DataFrame:
    """All segments of ``docs`` (row, text)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"].to_numpy()
            for held in _pieces(batch["text"].to_pylist(), length):
                sizes = np.array([len(t) for _, _, t in held])
                ends = np.cumsum(sizes)
                starts = ends - sizes
                first, end, anchors, own = segments(np.frombuffer(b"".join(t for _, _, t in held), np.uint8), starts, ends, length)
                of = np.searchsorted(ends, first, side="right")
                offset = np.array([o for _, o, _ in held]) - starts
                columns = [rows[np.array([r for r, _, _ in held])[of]], first + offset[of], end - first, anchors, own]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 names=["row", "start", "size", "anchor", "segment"])

    return docs.mapInArrow(find, "row long, start long, size long, anchor long, segment long")


def _cut(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` segments (row, start, size and more) with their text."""
    lists = wanted.groupBy("row").agg(F.collect_list(F.struct(*[c for c in wanted.columns if c != "row"])).alias("segments"))
    each = docs.join(lists, "row").select("text", F.explode("segments").alias("s"))
    return each.select("s.*", F.substring("text", F.col("s.start").cast("int") + 1, F.col("s.size").cast("int")).alias("text"))


def _count_windows(cut: DataFrame, length: int) -> DataFrame:
    """Spans of segments whose anchors are too frequent for one index: every window is counted by its hash."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, own, n, text in zip(*(batch[c].to_pylist() for c in ("anchor", "segment", "n", "text"))):
                at = np.arange(len(text) - length + 1)
                found = WindowHasher(np.frombuffer(text, np.uint8)).stretch(at, at + length).view(np.int64)
                columns = [np.full(len(at), anchor), np.full(len(at), own), np.full(len(at), n), at, found]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 names=["anchor", "segment", "n", "at", "window"])

    each = cut.select("anchor", "segment", "n", "text").mapInArrow(
        windows, "anchor long, segment long, n long, at long, window long")
    repeated = each.groupBy("anchor", "window").agg(F.sum("n").alias("total")).where("total > 1").select("anchor", "window")
    spans = F.collect_list(F.struct(F.col("at").alias("start"), (F.col("at") + length).alias("end")))
    return each.join(repeated, ["anchor", "window"]).groupBy("anchor", "segment").agg(spans.alias("spans"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, bucket_bytes: int = BUCKET_BYTES,
                   anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """Byte ranges (row, spans) that repeated passages cover in ``docs`` (row, text as bytes); ranges may overlap."""
    found = staged(_segments_of(docs, length), "passage-segments")
    kept = found.groupBy("anchor", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "start", "size")).alias("first"))
    load = kept.groupBy("anchor").agg(F.sum("n").alias("total"), F.sum("first.size").alias("bytes")).where("total > 1")
    wanted = kept.join(load, "anchor").select("anchor", "segment", "n", "first.*", (F.col("bytes") > anchor_bytes).alias("hot"))
    cut = staged(_cut(docs, wanted), "passage-texts")
    size = cut.where("not hot").agg(F.sum("size")).first()[0] or 0
    bucket = F.pmod("anchor", F.lit(1 + size // bucket_bytes)).alias("bucket")
    marked = cut.where("not hot").select("anchor", "segment", "n", "text", bucket).groupBy("bucket").applyInArrow(
        lambda table: _mark_bucket(table, length), MARKED)
    marked = marked.where(F.size("spans") > 0).unionByName(_count_windows(cut.where("hot"), length))
    # Equal rows give equal segments.  Stored, the marks are a plain side of the join, whose hot keys Spark can then split.
    marked = staged(marked.dropDuplicates(["anchor", "segment"]), "passage-marks")
    placed = found.join(marked, ["anchor", "segment"]).select(
        "row", F.transform("spans", lambda s: F.struct((s["start"] + F.col("start")).alias("start"),
                                                       (s["end"] + F.col("start")).alias("end"))).alias("spans"))
    return placed.groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _with_spans(docs: DataFrame, **settings) -> DataFrame:
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row"), F.col("text").cast("binary").alias("text"))
    return keyed.join(repeated_spans(keyed.select("row", "text"), **settings), "row", "left").drop("row")


def remove_repeats(docs: DataFrame, **settings) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its removed byte ranges and the bytes that remain.

    The ranges may cut characters in half, so what remains is binary.  ``settings`` as for ``repeated_spans``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                merged, text = _merged(spans or []), text or b""
                ends = [0, *(end for _, end in merged)]
                kept = b"".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in merged), len(text)]))
                rows.append(([{"start": a, "end": b} for a, b in merged], kept))
            removed, kept = zip(*rows) if rows else ([], [])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(removed, kind), pa.array(kept, pa.binary())],
                                             names=["doc_id", "removed", "kept"])

    return _with_spans(docs, **settings).mapInArrow(cut, f"doc_id long, removed {SPANS}, kept binary")


def removal_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of the whole ``documents`` table, in figures."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers see the text with a space before it.  Each gives a sorted list of
the bytes where its tokens end.  The shorter list drives a galloping search into
the longer one: exponential steps from a known lower bound, then a binary search
within the last step.  The ends found in both lists cut the tokens into groups,
and the ranks of a group's ends are the ranges of tokens that cover the same bytes.

Texts are read in units: a space and what follows it up to the next such space.
Neither vocabulary has a token that crosses the start of a unit, so a worker
tokenizes each unit once and remembers it.

Defined cases: a text that is NULL, empty, or changed by a tokenizer (such as one
that holds U+2581, the second vocabulary's sign for a space) has no tokens; rows
with equal ids keep their own results; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import read_table, staged, text_groups

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SPACE_PIECE = "▁"
#: Units that a worker remembers.
MAX_UNITS = 250_000
#: Characters that are aligned at once.
STEP_CHARS = 1 << 18
#: Groups whose pairs of ids are counted together before they are shuffled.
BLOCK_GROUPS = 1 << 20

#: Where a unit starts: at a space between two characters that are not white space.
_UNIT_START = re.compile(r" (?<=[^ ] )(?=\S)")

ALIGNED = "a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>"
DIGESTS = ("block long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary, "
           "pairs array<long>, counts array<long>")


def gallop(wanted: np.ndarray, sorted_values: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Index of the first of ``sorted_values`` that is at least each wanted value.

    ``start`` is a lower bound of each index; no wanted value exceeds the last one.
    """
    low = start.astype(np.int64)  # all values before ``low`` are too small
    found = low.copy()
    active = np.flatnonzero(sorted_values[low] < wanted)
    step, last = 1, len(sorted_values) - 1
    low, high = low[active], np.minimum(low[active] + step, last)
    opened, lows, highs = [], [], []
    while len(active):
        done = sorted_values[high] >= wanted[active]
        opened.append(active[done])
        lows.append(low[done] + 1)
        highs.append(high[done])
        active, low, step = active[~done], high[~done], step * 2
        high = np.minimum(low + step, last)
    if not opened:
        return found
    open_, low, high = np.concatenate(opened), np.concatenate(lows), np.concatenate(highs)
    while len(open_):
        settled = low >= high
        found[open_[settled]] = high[settled]
        open_, low, high = open_[~settled], low[~settled], high[~settled]
        middle = (low + high) // 2
        enough = sorted_values[middle] >= wanted[open_]
        low, high = np.where(enough, low, middle + 1), np.where(enough, middle, high)
    return found


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, a_start: np.ndarray, b_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes, in both lists, of the ends that they share.

    ``a_start`` bounds from below where each of ``b_ends`` is in ``a_ends``, and ``b_start`` the reverse.
    """
    if len(a_ends) > len(b_ends):
        b, a = common_ends(b_ends, a_ends, b_start, a_start)
        return a, b
    at = gallop(a_ends, b_ends, b_start)
    shared = b_ends[at] == a_ends
    return np.flatnonzero(shared), at[shared]


def _byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenPair:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_file(byte_path)
        self._a.encode_special_tokens = True
        alphabet = _byte_alphabet()
        entries = (self._a.id_to_token(i) for i in range(self._a.get_vocab_size()))
        self.a_bytes = [bytes(alphabet[c] for c in e) if all(c in alphabet for c in e) else e.encode() for e in entries]
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        ids = range(self._b.get_piece_size())
        pieces = [self._b.id_to_piece(i) for i in ids]
        if any(SPACE_PIECE in p.lstrip(SPACE_PIECE) for p in pieces):
            raise ValueError("a vocabulary piece has a space after another character")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(SPACE_PIECE, " ").encode()
                        for i, p in zip(ids, pieces)]
        self.a_sizes = np.array([len(t) for t in self.a_bytes], np.int64)
        self.b_sizes = np.array([len(t) for t in self.b_bytes], np.int64)
        # Decimal forms for writing groups: an id and the sign behind it.
        self.a_signs = [f"{i}{sign}".encode() for i in range(len(self.a_bytes)) for sign in ",|"]
        self.b_signs = [f"{i}{sign}".encode() for i in ids for sign in ",;"]
        self._known: dict[str, tuple[bytes, bytes, bool]] = {}

    def _learn(self, units: list[str]) -> None:
        a_ids = [e.ids for e in self._a.encode_batch([f" {u}" for u in units], add_special_tokens=False)]
        for unit, a, b in zip(units, a_ids, self._b.encode(units, num_threads=1)):
            text = f" {unit}".encode()
            exact = b"".join(map(self.a_bytes.__getitem__, a)) == text == b"".join(map(self.b_bytes.__getitem__, b))
            self._known[unit] = (array("I", a).tobytes(), array("I", b).tobytes(), exact)

    def encode(self, texts: list[str | None]) -> list[list[tuple[bytes, bytes, bool]]]:
        """Per text the ids of its units; none where a tokenizer changes the text."""
        split = [_UNIT_START.split(t) if t else [] for t in texts]
        new = list({u for units in split for u in units if u not in self._known})
        if len(self._known) + len(new) > MAX_UNITS:
            self._known.clear()
            new = list({u for units in split for u in units})
        if new:
            self._learn(new)
        found = [list(map(self._known.__getitem__, units)) for units in split]
        return [units if all(exact for _, _, exact in units) else [] for units in found]


@lru_cache(maxsize=1)
def open_pair(byte_path: str, piece_path: str) -> TokenPair:
    """The tokenizers of two files; the tasks of one worker share them and their units."""
    return TokenPair(byte_path, piece_path)


def _before(lengths: np.ndarray) -> np.ndarray:
    """Running total before each entry, and at last of all."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.astype(np.int32)))


def align_batch(pair: TokenPair, doc_ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
    """Ids and group ends (in tokens from the text's start) of every text."""
    docs = pair.encode(texts)
    units = list(chain.from_iterable(docs))
    a = np.frombuffer(b"".join([u[0] for u in units]), "<u4").astype(np.int64)
    b = np.frombuffer(b"".join([u[1] for u in units]), "<u4").astype(np.int64)
    a_per_unit = np.fromiter((len(u[0]) // 4 for u in units), np.int64, len(units))
    b_per_unit = np.fromiter((len(u[1]) // 4 for u in units), np.int64, len(units))
    a_unit, b_unit, doc_unit = _before(a_per_unit), _before(b_per_unit), _before(np.array([len(d) for d in docs], np.int64))
    a_doc, b_doc = a_unit[doc_unit], b_unit[doc_unit]
    at_a, at_b = common_ends(np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b]),
                             np.repeat(a_unit[:-1], b_per_unit), np.repeat(b_unit[:-1], a_per_unit))
    group_doc = np.searchsorted(at_a, a_doc)  # a text's end is always shared
    doc_of = np.repeat(np.arange(len(docs)), np.diff(group_doc))
    columns = [doc_ids, _lists(a_doc, a), _lists(b_doc, b), _lists(group_doc, at_a + 1 - a_doc[doc_of]),
               _lists(group_doc, at_b + 1 - b_doc[doc_of])]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "a_ids", "b_ids", "a_ends", "b_ends"])


def _aligned(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        for start, end in text_groups(texts, STEP_CHARS):
            yield align_batch(open_pair(*paths), batch["doc_id"].slice(start, end - start), texts[start:end])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def align_documents(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Both tokenizers' ids of every text of ``docs`` (doc_id, text), and where groups end.

    Group ``g`` holds the tokens from ``a_ends[g-1]`` to ``a_ends[g]`` of ``a_ids``, and those
    from ``b_ends[g-1]`` to ``b_ends[g]`` of ``b_ids``; both cover the same bytes.
    """
    return _texts(docs).mapInArrow(lambda batches: _aligned(batches, (byte_path, piece_path)), f"doc_id long, {ALIGNED}")


def _written_groups(pair: TokenPair, aligned: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Counts and hashed groups of each text, and for every group the ids that end it as one number."""

    def flat(name: str) -> tuple[np.ndarray, np.ndarray]:
        column = aligned[name]
        return column.offsets.to_numpy().astype(np.int64), column.values.to_numpy().astype(np.int64)

    (a_doc, a), (b_doc, b), (group_doc, a_ends), (_, b_ends) = map(flat, ("a_ids", "b_ids", "a_ends", "b_ends"))
    groups = np.diff(group_doc)
    last_a, last_b = a_ends - 1 + np.repeat(a_doc[:-1], groups), b_ends - 1 + np.repeat(b_doc[:-1], groups)
    # Write "a,a|b;a|b,b": the tokens of a group follow each other, the last of each side with its own sign.
    a_signs, b_signs = a * 2, b * 2
    a_signs[last_a] += 1
    b_signs[last_b] += 1
    sides = np.concatenate([np.repeat(np.arange(len(last_a)) * 2, np.diff(last_a, prepend=-1)),
                            np.repeat(np.arange(len(last_b)) * 2 + 1, np.diff(last_b, prepend=-1))])
    written = [pair.a_signs[i] for i in a_signs.tolist()] + [pair.b_signs[i] for i in b_signs.tolist()]
    in_order = [written[i] for i in np.argsort(sides, kind="stable").tolist()]
    both = (a_doc + b_doc).tolist()
    shas = [hashlib.sha256(b"".join(in_order[i:j])[:-1]).hexdigest() if j > i else "" for i, j in zip(both, both[1:])]
    columns = [aligned["doc_id"], pa.array(np.diff(a_doc)), pa.array(np.diff(b_doc)), pa.array(groups), pa.array(shas, pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]), b[last_b] << 32 | a[last_a]


def _close_block(block: int, texts: list[pa.RecordBatch], links: list[np.ndarray]) -> pa.RecordBatch:
    """The texts of a block with their links as places in the list of the block's different pairs."""
    table = pa.Table.from_batches(texts)
    pairs, places, counts = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
    places, cuts = places.astype("<u4"), _before(table["n_groups"].to_numpy()).tolist()
    columns = [pa.array(np.full(table.num_rows, block)), *(c.combine_chunks() for c in table.columns),
               pa.array([places[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary())]
    for block_wide in (pairs, counts):  # held by the first row alone
        offsets = np.full(table.num_rows + 1, len(block_wide), np.int32)
        offsets[0] = 0
        absent = np.arange(table.num_rows) > 0
        columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(block_wide), mask=pa.array(absent)))
    return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in DIGESTS.split(", ")])


def digest_documents(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """One row per text with its counts, its links as places in its block's ``pairs``, and
    in the first row of each block these pairs with how often they are linked there."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, block = open_pair(byte_path, piece_path), TaskContext.get().partitionId() << 32
        texts: list[pa.RecordBatch] = []
        links: list[np.ndarray] = []
        for batch in _aligned(batches, (byte_path, piece_path)):
            rows, ends = _written_groups(pair, batch)
            texts.append(rows)
            links.append(ends)
            if sum(map(len, links)) >= BLOCK_GROUPS:
                yield _close_block(block, texts, links)
                texts, links, block = [], [], block + 1
        if texts:
            yield _close_block(block, texts, links)

    return _texts(docs).mapInArrow(digest, DIGESTS)


LINKED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


def _rate_block(rows: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sums over each text's links of what the whole corpus says about their pairs."""
    total, best = np.zeros(pairs.num_rows, np.int64), np.zeros(pairs.num_rows, np.int64)
    at = pairs["place"].to_numpy()
    total[at], best[at] = pairs["total"].to_numpy(), pairs["is_best"].to_numpy()
    links = [np.frombuffer(x, "<u4") for x in rows["links"].to_pylist()]
    kept = rows.select(["doc_id", "n_a", "n_b", "n_groups"])
    for name, values in (("n_links", [len(x) for x in links]), ("n_best", [int(best[x].sum()) for x in links]),
                         ("count_sum", [int(total[x].sum()) for x in links])):
        kept = kept.append_column(name, pa.array(values, pa.int64()))
    return kept.append_column("groups_sha256", rows["groups_sha256"])


def rate_links(digests: DataFrame) -> DataFrame:
    """Per text, how many links join an id of the second tokenizer with its most frequent partner,
    and the corpus-wide counts of all its links.  ``digests`` are stored rows of ``digest_documents``."""
    pairs = digests.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "p"))
    pairs = pairs.select("block", "place", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("n"))
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.shiftright("pair", 32))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    rated = totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("is_best"))
    known = pairs.join(rated, "pair").select(F.col("block").alias("of_block"), "place", "total", "is_best")
    rows = digests.drop("pairs", "counts")
    return rows.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(_rate_block, LINKED)


def align_corpus(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment figures of the whole ``documents`` table.  The tokenizers' folder defaults to ``TOKENIZER_DIR``."""
    paths = [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]
    return rate_links(staged(digest_documents(read_table(spark, folder, "documents"), *paths), "token-alignment"))

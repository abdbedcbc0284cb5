"""Token ids of a corpus as wavelet matrices, one per shard.

Documents are laid out in ascending id order, cut into shards of about
``SHARD_TOKENS`` ids.  A shard keeps one bit plane per bit of its ids, packed
and compressed; a reader counts the set bits before each block once, when it
opens the shard.  From these few planes it gets any token (``access``), the
occurrences of a token before a position (``rank``), the place of its k-th
occurrence (``select``), or all ids.

Shards are rows of a Parquet table, so they can be in any store Spark writes to.

Defined cases: a NULL or empty text holds only the end id; rows with equal ids
keep their own entries side by side, in the order of their texts; an empty table
stores no shard; a document longer than a shard makes its shard longer.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import read_table, text_groups
from marketlake.plans.store import fresh_root

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SHARD_TOKENS = 1 << 21
#: Bits between two entries of a plane's rank directory.
BLOCK_BITS = 4096
#: Words whose ids a worker remembers.
MAX_WORDS = 1_000_000
#: New words that are encoded side by side.
WORDS_PER_LINE = 100

SHARDS = "part int, shard int, n_tokens long, doc_ids array<long>, lengths array<long>, matrix binary"


class WaveletMatrix:
    """Bit planes of a sequence, highest bit first.

    Each plane is in the order that the planes above leave: zeros first, then
    ones, both in their former order.
    """

    def __init__(self, length: int, planes: list[np.ndarray]):
        self.length = length
        self.planes = planes  # packed bits, one array per plane
        self._ones = [self._directory(p) for p in planes]
        self.zeros = [length - int(ones[-1]) for ones in self._ones]

    @staticmethod
    def _directory(plane: np.ndarray) -> np.ndarray:
        """Set bits before each block, and at last of the whole plane."""
        step = BLOCK_BITS // 8
        padded = np.zeros(-(-max(len(plane), 1) // step) * step, np.uint8)
        padded[: len(plane)] = plane
        return np.concatenate([[0], np.cumsum(np.bitwise_count(padded).reshape(-1, step).sum(axis=1, dtype=np.int64))])

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        order, planes = ids.astype(np.uint32), []
        for shift in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            ones = (order >> np.uint32(shift) & np.uint32(1)).astype(bool)
            planes.append(np.packbits(ones))
            order = np.concatenate([order[~ones], order[ones]])
        return cls(len(ids), planes)

    def ids(self) -> np.ndarray:
        """The whole sequence, from the lowest plane up."""
        order = np.zeros(self.length, np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.length).astype(bool)
            above = np.empty_like(order)
            above[~ones] = order[: self.zeros[level]]
            above[ones] = order[self.zeros[level] :] | np.uint32(1 << (len(self.planes) - 1 - level))
            order = above
        return order

    def _ones_before(self, level: int, position: int) -> int:
        block = position // BLOCK_BITS
        rest = np.unpackbits(self.planes[level][block * BLOCK_BITS // 8 : -(-position // 8)],
                             count=position - block * BLOCK_BITS)
        return int(self._ones[level][block]) + int(rest.sum())

    def _bits(self, token: int) -> list[int]:
        return [token >> s & 1 for s in reversed(range(len(self.planes)))]

    def access(self, position: int) -> int:
        """The token at ``position``."""
        if not 0 <= position < self.length:
            raise IndexError(position)
        token = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.planes[level][position // 8]) >> (7 - position % 8) & 1
            ones = self._ones_before(level, position)
            position = zeros + ones if bit else position - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, position: int) -> tuple[int, int]:
        """Where the token's occurrences before ``position`` stand below the last plane."""
        first, last = 0, position
        for level, bit in enumerate(self._bits(token)):
            a, b = self._ones_before(level, first), self._ones_before(level, last)
            first, last = (self.zeros[level] + a, self.zeros[level] + b) if bit else (first - a, last - b)
        return first, last

    def rank(self, token: int, position: int | None = None) -> int:
        """Occurrences of ``token`` before ``position``, or in all."""
        if token >> len(self.planes):
            return 0
        first, last = self._range(token, self.length if position is None else position)
        return last - first

    def select(self, token: int, k: int) -> int:
        """Position of the ``k``-th occurrence of ``token``, from 0."""
        if not 0 <= k < self.rank(token):
            raise IndexError(k)
        place = self._range(token, self.length)[0] + k
        for level, bit in reversed(list(enumerate(self._bits(token)))):
            wanted = place - self.zeros[level] if bit else place
            low, high = 0, self.length - 1  # the place whose bit is the wanted one of its kind
            while low < high:
                middle = (low + high) // 2
                ones = self._ones_before(level, middle + 1)
                if (ones if bit else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            place = low
        return place

    def to_bytes(self) -> bytes:
        packed = zstandard.ZstdCompressor(level=1).compress(b"".join(p.tobytes() for p in self.planes))
        return struct.pack("<QI", self.length, len(self.planes)) + packed

    @classmethod
    def from_bytes(cls, stored: bytes) -> WaveletMatrix:
        length, n = struct.unpack_from("<QI", stored)
        planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(stored[12:]), np.uint8)
        return cls(length, list(planes.reshape(n, -1)))


class WordEncoder:
    """Ids of texts from a tokenizer that drops white space.

    No token spans a space or a line break there, so each word between them is
    encoded once and remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._ends_word[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words.

        No token spans letters and the signs behind them, and case does not count.  So a word's ids
        are those of its lower-case letters, which other words share, and then those of its signs.
        """
        known, parts = self._known, {}
        for word in words:
            letters = word.rstrip(punctuation)
            if letters.isalpha():
                parts[word] = letters.lower() if letters.isascii() else letters, word[len(letters) :]
        self._learn_letters([w for w in {letters for letters, _ in parts.values()} if w not in known])
        single = {signs for _, signs in parts.values()}.union(w for w in words if w not in parts).difference(known)
        self._learn_single(list(single))
        for word, (letters, signs) in parts.items():
            known[word] = known[letters] + known[signs] if signs else known[letters]

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters side by side, which is faster, and cut the ids at the tokens that end a word.

        A line with another number of such tokens is encoded word by word.
        """
        lines = [words[i : i + WORDS_PER_LINE] for i in range(0, len(words), WORDS_PER_LINE)]
        encoded = self._tokenizer.encode_batch_fast(list(map(" ".join, lines)), add_special_tokens=False)
        for line, got in zip(lines, encoded):
            ids = np.array(got.ids, "<u4")
            ends = ((np.flatnonzero(self._ends_word[ids]) + 1) * 4).tolist()
            if len(ends) == len(line):
                self._known.update(zip(line, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))))
            else:
                self._learn_single(line)

    def _learn_single(self, words: list[str]) -> None:
        for word, got in zip(words, self._tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self._known[word] = np.array(got.ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return [ids for start, end in text_groups(texts) for ids in self._encode(texts[start:end])]

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        split, known = [(t or "").replace("\n", " ").split(" ") for t in texts], self._known
        words = set().union(*split)
        new = [w for w in words if w not in known]
        if len(known) + len(new) > MAX_WORDS:
            known.clear()
            new = list(words)
        if new:
            self._learn(new)
        return [b"".join(map(known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def open_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file; the tasks of one worker share its words."""
    return WordEncoder(path)


def write_index(docs: DataFrame, path: str, tokenizer_path: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every text of ``docs`` (doc_id, text) and store the shards under ``path``."""
    end = struct.pack("<I", END_ID)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = open_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            columns = [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([len(ids)], pa.int64()),
                       pa.array([doc_ids], pa.list_(pa.int64())),
                       pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int64())),
                       pa.array([WaveletMatrix.build(ids).to_bytes()], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in SHARDS.split(", ")])

        held = 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                held += len(texts[-1]) // 4
                if held >= shard_tokens:
                    yield close()
                    doc_ids, texts, held, number = [], [], 0, number + 1
        if texts:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(shards, SHARDS).write.parquet(path)


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """Per stored shard (part, shard) the number of ids in all shards before it.

    Totals are summed per writing task first, so no task orders all shards.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    sizes = shards.select("part", "shard", "n_tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("before", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(parts, "part").select(
        "part", "shard", (F.col("part_start") + F.col("before")).alias("start"))


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            doc_ids, lengths, matrix = (batch[c][row] for c in ("doc_ids", "lengths", "matrix"))
            ids = WaveletMatrix.from_bytes(matrix.as_py()).ids().astype("<u4")
            counts = np.array(lengths.values, np.int64)
            ends = np.cumsum(counts)
            checks = [zlib.crc32(ids[end - n : end].data) for n, end in zip(counts, ends)]
            n = len(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, batch["part"][row].as_py(), np.int32)),
                 pa.array(np.full(n, batch["shard"][row].as_py(), np.int32)),
                 doc_ids.values, pa.array(ends - counts), pa.array(counts), pa.array(checks, pa.int64())],
                names=["part", "shard", "doc_id", "offset", "n_tokens", "ids_crc32"])


def indexed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the stored planes: where its ids start, how many there are and their checksum."""
    shards = spark.read.schema(SHARDS).parquet(path).select("part", "shard", "doc_ids", "lengths", "matrix")
    documents = shards.mapInArrow(
        _decoded, "part int, shard int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return documents.join(shard_starts(spark, path), ["part", "shard"]).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def token_occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Position of every occurrence of ``token`` in the corpus, found by rank and select."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, shard, stored in zip(*(batch[c].to_pylist() for c in ("part", "shard", "matrix"))):
                matrix = WaveletMatrix.from_bytes(stored)
                places = [matrix.select(token, k) for k in range(matrix.rank(token))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(places), pa.int32()), pa.array([shard] * len(places), pa.int32()),
                     pa.array(places, pa.int64())], names=["part", "shard", "place"])

    found = spark.read.schema(SHARDS).parquet(path).select("part", "shard", "matrix").mapInArrow(
        find, "part int, shard int, place long")
    return found.join(shard_starts(spark, path), ["part", "shard"]).select((F.col("start") + F.col("place")).alias("position"))


def index_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Index the whole ``documents`` table and read it back.  The tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    path = fresh_root(spark, "wavelet-index")
    write_index(read_table(spark, folder, "documents"), path, tokenizer)
    return indexed_documents(spark, path)

"""Count the tokens of texts with a compiled finite-state transducer.

When no piece of a vocabulary has a space after another character, the
tokenizer never joins characters across a *cut*: a space that follows something
else.  What lies between two cuts, a unit of spaces and the characters behind
them, is tokenized alone.  The tokenizer is then a deterministic transducer
that moves from cut to cut and emits a unit's token count on the way.
Transitions are compiled when first met, by asking the tokenizer once per unit;
a full table starts afresh.

A chunk of a long text starts and ends anywhere.  It maps the unit begun before
it to the unit that it leaves open, so its map is a triple: the text before its
first cut, the tokens emitted between its cuts, and the text from its last cut.
``compose`` joins the maps of neighbours and is associative, so the maps of a
text combine in a parallel prefix scan.

Defined cases: NULL and empty texts have no tokens; white space is tokenized as
the tokenizer does; a text without spaces is one unit.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import read_table

MODEL = "piece_bpe_32k.model"
#: The vocabulary's sign for a space; in a text it counts as one.
SPACE_PIECE = "▁"
#: Texts longer than this are read in chunks.
CHUNK_CHARS = 1 << 16
#: Units that a worker's table holds.
MAX_TRANSITIONS = 1_000_000
TOKEN_LIMIT = 4096

_UNIT = re.compile(" +[^ ]*")
_CUT = re.compile("(?<=[^ ]) ")


class ChunkMap(NamedTuple):
    """What a chunk does to the state.  Without a cut, ``head`` is the whole chunk."""

    head: str
    tokens: int = 0
    tail: str | None = None


class TokenCounter:
    """The transducer of one vocabulary.

    ``encode`` turns strings into lists of tokens and puts a space before each
    string; ``pieces`` are the vocabulary, with spaces as ``SPACE_PIECE``.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], pieces: list[str],
                 max_transitions: int = MAX_TRANSITIONS):
        if any(SPACE_PIECE in piece.lstrip(SPACE_PIECE) for piece in pieces):
            raise ValueError("a vocabulary piece has a space after another character")
        self._encode = encode
        self._limit = max_transitions
        # No string encodes to a lone space, so its count comes from a difference.
        with_space, without = map(len, encode(["a ", "a"]))
        self._start = {"": with_space - without}
        self._emits = dict(self._start)

    def _emitted(self, units: list[str]) -> int:
        """Tokens of whole units, each given without its first space."""
        emits = self._emits
        try:
            return sum(map(emits.__getitem__, units))
        except KeyError:
            new = list({u for u in units if u not in emits})
            if len(emits) + len(new) > self._limit:
                emits = self._emits = dict(self._start)
                new = list(set(units) - emits.keys())
            emits.update(zip(new, map(len, self._encode(new))))
            return sum(map(emits.__getitem__, units))

    def _whole(self, run: str) -> int:
        """Tokens of a run of whole units."""
        if "  " in run or run.endswith(" "):
            return self._emitted([unit[1:] for unit in _UNIT.findall(run)])
        return self._emitted(run.split(" ")[1:])

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = _CUT.search(chunk)
        if first is None:
            return ChunkMap(chunk)
        end = len(chunk.rstrip(" "))
        last = end if end < len(chunk) else len(chunk[: chunk.rfind(" ")].rstrip(" "))
        return ChunkMap(chunk[: first.start()], self._whole(chunk[first.start() : last]), chunk[last:])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks read as one."""
        opened, closed = left.tail is not None, right.tail is not None
        between = (left.tail if opened else left.head) + right.head
        if opened and closed:
            return ChunkMap(left.head, left.tokens + self._whole(between) + right.tokens, right.tail)
        middle = self.chunk_map(between)
        if opened:
            if middle.tail is None:
                return ChunkMap(left.head, left.tokens, between)
            return ChunkMap(left.head, left.tokens + self._whole(middle.head) + middle.tokens, middle.tail)
        if closed:
            if middle.tail is None:
                return ChunkMap(between, right.tokens, right.tail)
            return ChunkMap(middle.head, middle.tokens + self._whole(middle.tail) + right.tokens, right.tail)
        return middle

    def scan(self, maps: list[ChunkMap]) -> list[ChunkMap]:
        """Map of every prefix of the chunks, by doubling: each round's steps are independent."""
        reach = 1
        while reach < len(maps):
            maps = maps[:reach] + [self.compose(a, b) for a, b in zip(maps, maps[reach:])]
            reach *= 2
        return maps

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        if not text:
            return 0
        text = " " + text.replace(SPACE_PIECE, " ")
        if len(text) <= chunk_chars:
            return self._whole(text)
        chunks = [text[i : i + chunk_chars] for i in range(0, len(text), chunk_chars)]
        total = self.scan([self.chunk_map(c) for c in chunks])[-1]
        return total.tokens + self._whole(total.head) + self._whole(total.tail or "")


@lru_cache(maxsize=1)
def open_counter(path: str) -> TokenCounter:
    """The transducer of a sentencepiece model file; the tasks of one worker share it."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return TokenCounter(lambda texts: model.encode(texts, num_threads=1), pieces)


def count_tokens(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every text (doc_id, text) and whether they exceed ``limit`` tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = open_counter(model_path)
        for batch in batches:
            tokens = [counter.count(text or "") for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(tokens, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return sized.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the whole ``documents`` table.  The tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    return count_tokens(read_table(spark, folder, "documents"), path)

"""Extract the main text of web pages with a recurrent block labeller.

A page is cut into its text blocks.  Each block is a vector of hashed tag-path
words (tags, classes and ids of its ancestors), hashed text words and its
length.  A bidirectional LSTM reads the blocks of a page in order, so every
block is judged with the whole page as context, and the blocks labelled as
article are joined.

The network is trained on at most ``TRAINING_PAGES`` pages whose markup marks
the article.  In copies of these the article's tag is renamed and made-up
notices, sidebars, forms and comments are added, so that it does not rely on a
single tag.

Defined cases: NULL and empty pages have an empty text; broken markup is read as
far as it goes; text outside any tag is a block; no training page means that
every block outside known furniture is kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import read_table

TRAINING_PAGES = 150
EPOCHS = 4
HIDDEN = 12
PATH_SLOTS, WORD_SLOTS = 128, 64
#: Added to a block's length when its words share their weight, so that one odd word alone decides little.
SPARE_WORDS = 4
WIDTH = PATH_SLOTS + WORD_SLOTS + 2
#: Blocks in one padded batch of pages.
BATCH_BLOCKS = 20_000

_PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|iframe|svg|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>|(?P<text>[^<]+|<)",
    re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORDS = re.compile(r"[a-z]+")
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup "
                   "time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(["article", "main"])
FURNITURE = frozenset("nav menu header footer aside sidebar ad ads advert advertisement banner cookie notice form comment "
                      "comments related share promo newsletter button select".split())


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str


def blocks_of(page: str | None) -> list[Block]:
    """The text blocks of a page in order, with the words of their tag path."""
    stack: list[tuple[str, tuple[str, ...]]] = []
    blocks: list[Block] = []
    held: list[str] = []
    path: tuple[str, ...] = ()

    def close() -> None:
        if text := " ".join(html.unescape("".join(held)).split()):
            blocks.append(Block(path, text))
        held.clear()

    for piece in _PIECES.finditer(page or ""):
        if (text := piece["text"]) is not None:
            if not held:
                path = tuple(word for _, words in stack for word in words)
            held.append(text)
            continue
        if piece["tag"] is None:
            continue
        tag = piece["tag"].lower()
        if tag not in INLINE:
            close()
        if tag in VOID:
            continue
        names = [name for name, _ in stack]
        if piece["close"]:
            if tag in names:
                del stack[len(names) - 1 - names[::-1].index(tag) :]
            continue
        if tag not in INLINE and "p" in names:  # a paragraph ends where the next block starts
            del stack[names.index("p") :]
        words = [w for value in _NAMES.findall(piece["attributes"]) for w in _WORDS.findall(value.lower())]
        stack.append((tag, (tag, *words)))
    close()
    return blocks


def marked_article(block: Block) -> bool:
    """Whether the markup itself says that a block belongs to the article."""
    return not ARTICLE.isdisjoint(block.path) and FURNITURE.isdisjoint(block.path)


def features(blocks: list[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), WIDTH))
    slots: dict[str, int] = {}

    def slot(word: str, size: int) -> int:
        if (at := slots.get(word)) is None:
            at = slots[word] = xxhash.xxh32_intdigest(word)
        return at % size

    for row, block in zip(out, blocks):
        for word in block.path:
            row[slot(word, PATH_SLOTS)] = 1.0
        words = block.text.lower().split()
        for word in words:
            row[PATH_SLOTS + slot(word, WORD_SLOTS)] += 1 / (len(words) + SPARE_WORDS)
        row[-2:] = np.log1p(len(words)) / 5, 1.0
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output per block.  Arrays are (pages, blocks, features)."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        scale = lambda *shape: rng.standard_normal(shape) * 0.1
        self.weights = {"out": scale(2 * HIDDEN + WIDTH)}
        for way in ("ahead", "back"):
            self.weights[way + "_in"], self.weights[way + "_state"] = scale(WIDTH, 4 * HIDDEN), scale(HIDDEN, 4 * HIDDEN)

    def _read(self, x: np.ndarray, way: str, steps: list | None = None) -> np.ndarray:
        """States of one direction; ``steps`` collects what the gradient needs."""
        driven, recurrent = x @ self.weights[way + "_in"], self.weights[way + "_state"]
        h = c = np.zeros((len(x), HIDDEN))
        states = np.zeros((*x.shape[:2], HIDDEN))
        for t in range(x.shape[1]):
            gates = driven[:, t] + h @ recurrent
            i, f, o = np.split(_sigmoid(gates[:, : 3 * HIDDEN] + np.repeat([0.0, 1.0, 0.0], HIDDEN)), 3, axis=1)
            g, before = np.tanh(gates[:, 3 * HIDDEN :]), (h, c)
            c = f * c + i * g
            h = o * np.tanh(c)
            states[:, t] = h
            if steps is not None:
                steps.append((i, f, o, g, c, *before))
        return states

    def _reversed(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each page's blocks in reverse order, padding still last."""
        at = np.arange(x.shape[1])[None, :]
        return np.take_along_axis(x, np.where(at < lengths[:, None], lengths[:, None] - 1 - at, at)[:, :, None], axis=1)

    def scores(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of each block to be article text."""
        ahead = self._read(x, "ahead")
        back = self._reversed(self._read(self._reversed(x, lengths), "back"), lengths)
        return _sigmoid(np.concatenate([ahead, back, x], axis=2) @ self.weights["out"])

    def gradients(self, x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the log loss over one page's blocks (blocks, features)."""
        x = x[None]
        sides = {"ahead": x, "back": x[:, ::-1]}
        steps: dict[str, list] = {way: [] for way in sides}
        states = {way: self._read(side, way, steps[way]) for way, side in sides.items()}
        joined = np.concatenate([states["ahead"], states["back"][:, ::-1], x], axis=2)[0]
        error = (_sigmoid(joined @ self.weights["out"]) - labels) / len(labels)
        found = {"out": joined.T @ error}
        for k, way in enumerate(sides):
            out = error[:, None] * self.weights["out"][k * HIDDEN : (k + 1) * HIDDEN]
            out = out if way == "ahead" else out[::-1]
            recurrent, dgates = self.weights[way + "_state"], np.zeros((len(labels), 4 * HIDDEN))
            found[way + "_state"] = np.zeros_like(recurrent)
            dh, dc = np.zeros((1, HIDDEN)), np.zeros((1, HIDDEN))
            for t in reversed(range(len(labels))):
                i, f, o, g, c, h_before, c_before = steps[way][t]
                dh, squashed = dh + out[t], np.tanh(c)
                dc = dc + dh * o * (1 - squashed**2)
                dgate = np.concatenate([dc * g * i * (1 - i), dc * c_before * f * (1 - f),
                                        dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                found[way + "_state"] += h_before.T @ dgate
                dgates[t], dh, dc = dgate, dgate @ recurrent.T, dc * f
            found[way + "_in"] = sides[way][0].T @ dgates
        return found

    def train(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = EPOCHS, rate: float = 0.01) -> BlockLabeller:
        """Adam steps, one per page."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step, (x, labels) in enumerate((page for _ in range(epochs) for page in pages), 1):
            for name, slope in self.gradients(x, labels).items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope**2 - square[name])
                self.weights[name] -= rate * (mean[name] / (1 - 0.9**step)) / (
                    np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
        return self


def varied(blocks: list[Block], rng: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """A training page with its labels: other names for the article's tag, and added furniture."""
    labels = [marked_article(b) for b in blocks]
    name = [("article",), ("main",), ("div", "content"), ("div", "post", "body"), ("section", "entry")][rng.integers(5)]
    out, marks = [], []
    for block, label in zip(blocks, labels):
        out.append(Block(tuple(w for p in block.path for w in (name if p == "article" else (p,))), block.text))
        marks.append(label)
        if rng.random() < 0.15:
            kind = sorted(FURNITURE)[rng.integers(len(FURNITURE))]
            inside = block.path[: 1 + int(rng.integers(len(block.path)))] if block.path else ()
            made_up = blocks[rng.integers(len(blocks))].text
            out.append(Block((*inside, "div", kind, "p"), made_up))
            marks.append(False)
    return out, marks


def train_labeller(pages: list[str | None], seed: int = 5) -> BlockLabeller | None:
    """A labeller from pages whose markup marks an article, or None without such pages."""
    rng = np.random.default_rng(seed)
    examples = []
    for page in pages:
        blocks = blocks_of(page)
        if any(map(marked_article, blocks)):
            for made, marks in ((blocks, [marked_article(b) for b in blocks]), varied(blocks, rng)):
                examples.append((features(made), np.array(marks, float)))
    return BlockLabeller().train(examples) if examples else None


def article_texts(pages: list[str | None], labeller: BlockLabeller | None) -> list[str]:
    """The main text of each page."""
    cut = [blocks_of(page) for page in pages]
    if labeller is None:
        return ["\n".join(b.text for b in blocks if FURNITURE.isdisjoint(b.path)) for blocks in cut]
    texts = [""] * len(pages)
    order = sorted((i for i, blocks in enumerate(cut) if blocks), key=lambda i: len(cut[i]))
    while order:
        longest = len(cut[order[-1]])
        size = max(1, BATCH_BLOCKS // longest)
        batch, order = order[-size:], order[:-size]
        lengths = np.array([len(cut[i]) for i in batch])
        x = np.zeros((len(batch), longest, WIDTH))
        for row, i in zip(x, batch):
            row[: len(cut[i])] = features(cut[i])
        for scores, i in zip(labeller.scores(x, lengths), batch):
            texts[i] = "\n".join(b.text for b, score in zip(cut[i], scores) if score >= 0.5)
    return texts


def extract_articles(pages: DataFrame, labeller: BlockLabeller | None) -> DataFrame:
    """Main text of every page (page_id, url, html)."""
    shared = pages.sparkSession.sparkContext.broadcast(labeller)  # a few thousand weights

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = article_texts(batch["html"].to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return pages.select("page_id", F.col("url").cast("string").alias("url"), "html").mapInArrow(extract, schema).withColumn(
        "n_chars", F.length("text").cast("long"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the whole ``pages`` table, by a labeller trained on a sample of it."""
    pages = read_table(spark, folder, "pages")
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(TRAINING_PAGES)
    sample = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id").orderBy("page_id").collect()
    return extract_articles(pages, train_labeller([r["html"] for r in sample]))

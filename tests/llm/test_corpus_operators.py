"""Resampling, token alignment and repeated passages against plain versions.

All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from marketlake.llm import repeated_passages, target_resampling, token_alignment

ODD = [None, "", " \n\t ", "one", "One ONE one", "é ü　x", "a\x0bb\x0cc", "x" * 3000, " lead", "trail ", "a  b\n c",
       "<|endoftext|> <s>", "a▁b", "\x00 nul"]


def prose(rng, n, size=300):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


def sample(seed=1):
    rng = random.Random(seed)
    return [*ODD, *(prose(rng, rng.randrange(5, 90)) for _ in range(120))]


# Resampling -----------------------------------------------------------------

def plain_draw(rows, target, percent, min_words):
    """(features, weight, score, drawn) per row of (id, text); rows in any order."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def buckets(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        return [zlib.crc32(w.encode()) % 10000 for w in found]

    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in ([x for _, x in rows], target))
    all_s, all_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    out = []
    for i, text in rows:
        found = buckets(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in found]
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        out.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fit = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[3], r[0]))
    return out, [r[0] for r in fit[: percent * len(fit) // 100]]


def test_resampling_equals_a_plain_version(spark, documents):
    texts, target = sample(), [prose(random.Random(9), 40, 30), None]
    got = target_resampling.resample(documents(texts), documents(target), percent=25).collect()
    rows, drawn = plain_draw(list(enumerate(texts)), target, 25, 20)
    assert sorted((r["doc_id"], r["n_features"], r["weight"], r["score"]) for r in got) == rows
    assert sorted(r["doc_id"] for r in got if r["drawn"]) == sorted(drawn) and drawn


def test_cutoff_is_exact_with_ties_and_a_coarse_sketch(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, *range(50)]), rng.randrange(6), i) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, score long, row long").cache()
    order = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or 0, r[2]))
    for wanted in (0, 1, 77, 450, 899, 900):
        held = target_resampling.drawn_condition(frame, wanted, 900, accuracy=20)
        assert sorted(r["row"] for r in frame.where(held).collect()) == sorted(r[2] for r in order[:wanted])


def test_resampling_without_rows_or_target(spark, documents):
    none = documents(["x"]).where("false")
    assert target_resampling.resample(none, none).collect() == []
    assert len(target_resampling.resample(documents(sample()), none).collect()) == len(sample())


# Token alignment ------------------------------------------------------------

def test_galloping_finds_what_a_plain_search_finds():
    rng = np.random.default_rng(5)
    for _ in range(50):
        values = np.unique(rng.integers(0, 2000, rng.integers(1, 400)))
        wanted = np.sort(rng.integers(0, values[-1] + 1, rng.integers(1, 60)))
        expected = np.searchsorted(values, wanted)
        start = expected - rng.integers(0, expected + 1)
        assert (token_alignment.gallop(wanted, values, start) == expected).all()


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, f) for f in (token_alignment.BYTE_TOKENIZER, token_alignment.PIECE_TOKENIZER)]


def test_alignment_equals_whole_text_encoding(documents, tokenizers):
    pair = token_alignment.TokenPair(*tokenizers)
    texts = sample()
    rows = token_alignment.align_documents(documents(texts), *tokenizers).collect()
    links, expected = Counter(), {}
    for i, text in enumerate(texts):
        a = pair._a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pair._b.encode(text) if text else []
        a_text, b_text = ([table[t] for t in ids] for table, ids in ((pair.a_bytes, a), (pair.b_bytes, b)))
        if not text or not b"".join(a_text) == b"".join(b_text) == f" {text}".encode():
            a = b = a_text = b_text = []
        ends = [np.cumsum([len(t) for t in side], dtype=int).tolist() for side in (a_text, b_text)]
        shared = sorted(set(ends[0]) & set(ends[1]))
        cuts = [[side.index(e) + 1 for e in shared] for side in ends]
        expected[i] = (a, b, *cuts)
        links.update((a[x - 1], b[y - 1]) for x, y in zip(*cuts))
    assert {r["doc_id"]: (r["a_ids"], r["b_ids"], r["a_ends"], r["b_ends"]) for r in rows} == expected
    assert expected[ODD.index("a▁b")] == ([], [], [], []) and expected[ODD.index("trail ")][0]

    best: dict[int, int] = {}
    for (_, b), n in links.items():
        best[b] = max(best.get(b, 0), n)
    rated = token_alignment.rate_links(token_alignment.staged(
        token_alignment.digest_documents(documents(texts), *tokenizers), "alignment-test")).collect()
    assert len(rated) == len(texts)
    for row in rated:
        a, b, a_ends, b_ends = expected[row["doc_id"]]
        mine = [(a[x - 1], b[y - 1]) for x, y in zip(a_ends, b_ends)]
        groups = ";".join(",".join(map(str, a[i:j])) + "|" + ",".join(map(str, b[k:m])) for i, j, k, m in
                          zip([0, *a_ends], a_ends, [0, *b_ends], b_ends))
        assert tuple(row)[1:] == (len(a), len(b), len(mine), len(mine), sum(links[p] == best[p[1]] for p in mine),
                                  sum(links[p] for p in mine), hashlib.sha256(groups.encode()).hexdigest() if a else "")


def test_alignment_of_an_empty_table(documents, tokenizers):
    none = documents(["x"]).where("false")
    assert token_alignment.rate_links(token_alignment.staged(
        token_alignment.digest_documents(none, *tokenizers), "alignment-test")).collect() == []


# Repeated passages ----------------------------------------------------------

def plain_removal(texts, length):
    """(removed ranges, kept bytes) of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i + 1 : i + 1 + length] = True
        edges = np.flatnonzero(np.diff(gone.astype(int)))
        out.append((list(zip(edges[::2].tolist(), edges[1::2].tolist())), bytes(b for b, g in zip(t, gone[1:]) if not g)))
    return out


@pytest.mark.parametrize("anchor_bytes", [1 << 22, 500, 0])  # indexed, partly indexed, only counted
def test_repeats_are_removed_to_the_byte(documents, anchor_bytes):
    rng = random.Random(6)
    passages = [prose(rng, 60) for _ in range(4)]
    texts = [*ODD, "ab" * 400, "é" * 500]
    for i in range(60):
        passage = rng.choice(passages)
        a, b = sorted(rng.randrange(len(passage)) for _ in range(2))
        texts.append(f"{prose(rng, rng.randrange(40))} {passage[a:b] if i % 3 else passage} {prose(rng, rng.randrange(40))}")
    texts += [texts[-1], texts[-1], texts[-2] + "!"]
    cut = repeated_passages.remove_repeats(documents(texts), length=100, bucket_bytes=4000, anchor_bytes=anchor_bytes)
    got = {r["doc_id"]: ([tuple(s) for s in r["removed"]], bytes(r["kept"])) for r in cut.collect()}
    assert got == dict(enumerate(plain_removal(texts, 100)))


def test_repeats_across_pieces_of_a_long_text(documents, monkeypatch):
    rng = random.Random(7)
    passage = prose(rng, 60)
    texts = [" ".join([prose(rng, 900), passage, prose(rng, 900), passage]), passage]
    pieces = list(repeated_passages._pieces([t.encode() for t in texts], 100))
    monkeypatch.setattr(repeated_passages, "PIECE", 1000)
    assert len(list(repeated_passages._pieces([t.encode() for t in texts], 100))) > len(pieces)
    windows = [t[i : i + 100] for held in repeated_passages._pieces([t.encode() for t in texts], 100)
               for _, _, t in held for i in range(len(t) - 99)]
    assert Counter(windows) == Counter(t.encode()[i : i + 100] for t in texts for i in range(len(t) - 99))


def test_equal_rows_and_no_rows(documents):
    text = prose(random.Random(8), 120)
    docs = documents([text]).union(documents([text]))
    assert [bytes(r["kept"]) for r in repeated_passages.remove_repeats(docs).collect()] == [b"", b""]
    assert [bytes(r["kept"]) for r in repeated_passages.remove_repeats(documents([text])).collect()] == [text.encode()]
    assert repeated_passages.remove_repeats(docs.where("false")).collect() == []

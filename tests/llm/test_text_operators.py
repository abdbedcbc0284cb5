"""Text operators against brute force, exact round trips and held-out accuracy, odd rows included.

All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import (
    benchmark_leaks,
    block_labeller,
    line_frequency,
    shingle_join,
    slot_sharding,
    source_mixing,
    token_automaton,
    toxic_language,
    wavelet_index,
)
from marketlake.llm.components import connected_components

ODD = [None, "", " \n\t ", "one", "One ONE one one one", "é ü　x", "a\x0bb\x0cc", "x" * 5000]


def words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def test_line_rules_count_like_a_plain_version(documents):
    rng = random.Random(1)
    texts = [*ODD, *("\n".join(" ".join(words(rng, rng.randrange(12), 6)) for _ in range(8)) for _ in range(40))]
    got = {r["doc_id"]: r for r in line_frequency.quality_verdicts(documents(texts))[0].collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(found[j : j + 8]) for j in range(len(found) - 7))
        repeated = {k for j in range(len(found) - 7) if runs[tuple(found[j : j + 8])] > 1 for k in range(j, j + 8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(found) < 20 or 100 * len(repeated) > 30 * len(found))


def test_boilerplate_leaves_all_documents_but_one(documents):
    own = [" ".join(chr(97 + i) + chr(97 + j) for j in range(25)) for i in range(6)]
    texts = [f"{o}\nAll rights reserved {i}" for i, o in enumerate(own)] + ["All rights reserved 7\n" * 9]
    cleaned = {r["doc_id"]: r for r in line_frequency.clean_documents(documents(texts), max_documents=3).collect()}
    assert sorted(cleaned) == list(range(6))
    assert cleaned[0]["text"] == texts[0] and [cleaned[i]["text"] for i in range(1, 6)] == own[1:]
    assert cleaned[1]["n_chars"] == len(own[1])


@pytest.mark.parametrize("size", [40, 400, 2000])
def test_lines_in_a_tenth_of_a_hosts_texts_are_removed_at_any_size(documents, size):
    own = [" ".join(f"{i}x{j}".translate(str.maketrans("0123456789", "abcdefghij")) for j in range(25)) for i in range(size)]
    texts = [f"{o}\nSubscribe to our letter" if i % 10 == 0 else o for i, o in enumerate(own)]
    cleaned = {r["doc_id"]: r["text"] for r in line_frequency.clean_documents(documents(texts)).collect()}
    assert cleaned == {i: texts[0] if i == 0 else o for i, o in enumerate(own)}


def test_repeated_and_missing_ids_lose_no_text(documents):
    own = [" ".join(chr(97 + i) + chr(97 + j) for j in range(25)) for i in range(14)]
    texts = [f"{o}\nSubscribe to our letter" for o in own[:6]] + own[6:]
    ids = F.when(F.col("doc_id") < 5, F.col("doc_id")).when(F.col("doc_id") < 9, F.lit(5))  # the others are NULL
    docs = documents(texts).withColumn("doc_id", ids)
    copies = F.when(F.col("doc_id") == 1, 24).when(F.col("doc_id").isNull(), 2).otherwise(1)
    docs = docs.withColumn("copy", F.explode(F.sequence(F.lit(1), copies))).drop("copy")
    verdicts = line_frequency.quality_verdicts(docs)[0].where("doc_id = 1").select("removed_words", "kept").collect()
    assert [tuple(v) for v in verdicts] == [(4, True)] * 24
    cleaned = line_frequency.clean_documents(docs)
    left = [texts[0], *own[1:]]
    assert Counter(r["text"] for r in cleaned.collect()) == {t: 24 if i == 1 else 2 if i > 8 else 1 for i, t in enumerate(left)}
    assert sorted(r["text"] for r in shingle_join.distinct_documents(cleaned).collect()) == sorted(left)


def test_groups_equal_those_of_all_pairs(documents):
    rng = random.Random(2)
    texts = [*ODD, "one", None]
    for _ in range(12):
        base = words(rng, rng.randrange(20, 90))
        for _ in range(5):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = [x.lower() for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    least = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.document_groups(documents(texts)).collect()}
    assert got == {i: (len(s), least[i]) for i, s in enumerate(sets)}


def test_distributed_rounds_find_the_same_components(spark):
    rng = random.Random(3)
    edges = spark.createDataFrame([(rng.randrange(60), rng.randrange(60)) for _ in range(45)], "node long, other long")
    assert sorted(connected_components(edges, 0).collect()) == sorted(connected_components(edges).collect())


def test_targets_are_shared_by_weight_up_to_the_limit(spark, documents):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 0)], "source string, source_size long")
    got = {r["source"]: round(r["target"], 6) for r in source_mixing.source_targets(sizes).collect()}
    assert got == {"a": 30.0, "b": 120.0, "c": 60.0, None: 0.0}
    docs = documents([*ODD, *["p q r"] * 60], [None, *"ab" * 33, "c"])
    plan = {r["doc_id"]: r for r in source_mixing.mixing_plan(docs).collect()}
    mixed = Counter(r["doc_id"] for r in source_mixing.mix_sources(docs).collect())
    assert mixed == {i: r["copies"] for i, r in plan.items() if r["copies"]} and max(mixed.values()) <= 3


def test_shards_are_even_gapless_and_stable(spark, documents, warehouse):
    rows = slot_sharding.shard_positions(documents([*ODD, *["text"] * 300]), 4, warehouse + "/map").collect()
    for shard in range(4):
        own = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    first = slot_sharding.load_slot_map(spark, warehouse + "/map")
    loads = spark.range(200).select(F.col("id").cast("int").alias("virtual_slot"), F.lit(10).cast("long").alias("bytes"))
    before = slot_sharding.assign_slots(loads, 4)
    after = slot_sharding.assign_slots(loads, 5, before, version=2)
    moved = before.join(after.withColumnRenamed("shard", "now"), "virtual_slot").where("shard != now").collect()
    assert first.count() > 0 and len(moved) <= 44 and {r["now"] for r in moved} == {4}


def test_token_counts_equal_the_tokenizers(documents):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_automaton.MODEL)
    model, rng = sentencepiece.SentencePieceProcessor(model_file=path), random.Random(4)
    parts = [" ", "  ", "the", "ing", "\n", "▁", "é", "<s>", "7"]
    texts = [*ODD, *("".join(rng.choices(parts, k=20)) for _ in range(200))]
    counter = token_automaton.open_counter(path)
    assert all(counter.count(t, 5) == len(model.encode(t)) for t in texts if t)
    got = {r["doc_id"]: r["n_tokens"] for r in token_automaton.count_tokens(documents(texts), path).collect()}
    assert got == {i: len(model.encode(t or "")) for i, t in enumerate(texts)}


def test_wavelet_shards_return_every_id(spark, documents, warehouse):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], wavelet_index.TOKENIZER)
    tokenizer, texts = tokenizers.Tokenizer.from_file(path), [*ODD, *["some more words"] * 20]
    wavelet_index.write_index(documents(texts), warehouse + "/index", path, shard_tokens=16)
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, wavelet_index.END_ID] for t in texts]
    got = sorted(wavelet_index.indexed_documents(spark, warehouse + "/index").collect())
    starts = np.cumsum([0, *map(len, ids)])
    assert [tuple(r) for r in got] == [
        (i, starts[i], len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in enumerate(ids)]
    ends = wavelet_index.token_occurrences(spark, warehouse + "/index", wavelet_index.END_ID)
    assert sorted(r[0] for r in ends.collect()) == [p for p, t in enumerate(sum(ids, [])) if t == wavelet_index.END_ID]


def test_rows_with_equal_ids_are_indexed_in_the_order_of_their_texts(spark, warehouse):
    pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], wavelet_index.TOKENIZER)
    rows, found = [(7, "one"), (7, "two two"), (7, None), (3, "three " * 3), (None, "four")], []
    for i, order in enumerate((rows, rows[::-1])):
        docs = spark.createDataFrame(order, "doc_id long, text string")
        wavelet_index.write_index(docs, f"{warehouse}/{i}", path)
        found.append(wavelet_index.indexed_documents(spark, f"{warehouse}/{i}").orderBy("start").collect())
    assert found[0] == found[1] and [r["n_tokens"] for r in found[0]] == [2, 4, 1, 2, 3]


def test_words_share_the_ids_of_their_letters():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], wavelet_index.TOKENIZER)
    tokenizer = tokenizers.Tokenizer.from_file(path)
    texts = ["Word word, WORD!! word*** ***", "don't Don't' it'S 's", "<|endoftext|> a<|endoftext|>! <|",
             "ΟΔΟΣ, οδος İx. ß? É! é", "가, A\u030a! x\u0338= 1.2 a1! -ab-", "", "Word*** " * 300]
    for encoder in (wavelet_index.WordEncoder(path), wavelet_index.WordEncoder(path)):
        got = encoder.encode(texts)  # the second encoder meets the texts in the other order
        assert got == [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        texts.reverse()


def test_leaks_are_found_also_when_words_change(spark, documents):
    rng = random.Random(5)
    items = [words(rng, 30, 3000) for _ in range(12)]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, "short")],
                                  "item_id long, text string")
    texts = [*ODD]
    for item in items:
        item = ["other" if i % 9 == 4 else w for i, w in enumerate(item)]
        texts.append(" ".join([*words(rng, 70, 3000), *item, *words(rng, 50, 3000)]))
        texts.append(" ".join(words(rng, 120, 3000)))
    leaks = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.find_leaks(documents(texts), bench).collect()}
    assert leaks == {(len(ODD) + 2 * i, i) for i in range(12)}
    assert benchmark_leaks.find_leaks(documents(texts), bench.limit(0)).count() == 0


def test_the_latent_space_is_that_of_all_passages(spark, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "STRETCH_WORDS", 50)
    rng, size, passage = np.random.default_rng(4), 40, 2 * benchmark_leaks.STEP_WORDS
    weights = rng.random(size) + 0.5
    texts = [rng.integers(-1, size, rng.integers(0, 90)).astype(np.int32) for _ in range(2500)]
    matrix = np.array([np.bincount(t[at : at + passage][t[at : at + passage] >= 0], minlength=size) * weights
                       for t in texts for at in range(0, len(t), passage)])
    norms = [np.sqrt((weights[part[part >= 0]] ** 2).sum()) for t in texts for at in range(0, len(t), passage)
             for part in [t[at : at + passage]]]
    matrix = matrix / np.maximum(norms, 1e-9)[:, None]
    gram = matrix.T @ matrix
    df = spark.createDataFrame([(t.tobytes(),) for t in texts], "known binary").repartition(3)
    basis = benchmark_leaks.latent_basis([df], weights, rank=24)
    assert np.trace(basis.T @ gram @ basis) == pytest.approx(np.linalg.eigvalsh(gram)[-24:].sum(), rel=1e-5)


def test_decontamination_learns_from_every_document(spark, documents, monkeypatch):
    sides, basis = [], benchmark_leaks.latent_basis
    monkeypatch.setattr(benchmark_leaks, "latent_basis", lambda rows, *more: sides.append(rows) or basis(rows, *more))
    rng = random.Random(9)
    texts = [" ".join(words(rng, 12, 5000)) for _ in range(4100)]
    bench = spark.createDataFrame([(1, texts[7])], "item_id long, text string")
    kept = {r["doc_id"] for r in benchmark_leaks.decontaminate(documents(texts), bench).collect()}
    assert kept == set(range(4100)) - {7} and [side.count() for side in sides[0]] == [4100, 1]


def test_slices_of_a_benchmark_share_one_model(spark, documents, monkeypatch):
    sizes, basis = [], benchmark_leaks.latent_basis
    monkeypatch.setattr(benchmark_leaks, "latent_basis", lambda rows, weights: sizes.append(len(weights)) or basis(rows, weights))
    items = [" ".join(f"w{i}x{k}" for k in range(20)) for i in range(6)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    leaks = benchmark_leaks.find_leaks(documents(items), bench, slice_words=40)
    assert {(r["doc_id"], r["item_id"]) for r in leaks.collect()} == {(i, i) for i in range(6)}
    assert sizes == [120]


@pytest.mark.parametrize("length", [8, 60, 400, 1500])
def test_copies_of_items_are_found_at_every_length(spark, documents, length, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "BLOCK_WINDOWS", 16)
    rng = random.Random(length)
    items = [words(rng, length, 20000) for _ in range(8)]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    texts = [" ".join([*words(rng, 90, 20000), *item, *words(rng, 700, 20000)]) for item in items]
    texts += [" ".join(words(rng, 900, 20000)) for _ in range(8)]
    for slice_words in (benchmark_leaks.SLICE_WORDS, 3 * length):
        found = benchmark_leaks.find_leaks(documents(texts), bench, slice_words=slice_words)
        assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i in range(8)}


def test_toxic_texts_are_told_apart(documents):
    rng = random.Random(6)
    texts = [" ".join([*words(rng, 30), *(["vilething"] if i % 3 == 0 else []), *words(rng, 30)]) for i in range(300)]
    labelled = documents(texts[:240]).withColumn("toxic", (F.col("doc_id") % 3 == 0).cast("int"))
    models = toxic_language.fit(labelled)
    got = toxic_language.score_texts(documents([*texts[240:], *ODD]), *models).orderBy("doc_id").collect()
    assert [r["score"] >= 0.5 for r in got[:60]] == [i % 3 == 0 for i in range(60)]
    assert all(0 <= r["score"] < 0.5 for r in got[60:])


def test_words_common_to_both_classes_are_no_evidence_when_toxic_texts_are_rare(documents):
    rng = random.Random(8)
    common = ["and", "but", "for", "not", "the", "was", "who", "you"]
    texts = [" ".join(rng.choice(common) if rng.random() < 0.5 else f"{rng.randrange(20000)}w" for _ in range(60))
             for _ in range(2010)]
    models, _ = toxic_language.fit(documents(texts).withColumn("toxic", (F.col("doc_id") % 201 == 0).cast("int")))
    ratio = dict(zip(models.keys.tolist(), models.ratio.tolist()))
    assert all(abs(ratio[int(toxic_language.expressions(w.encode())[1, 0])]) < 1 for w in common)


def test_articles_are_extracted_whole(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
            "<{tag}><h1>Title {n}</h1><p>First &amp; <b>best</b>\n part {n}.<p>Second part {n}.</{tag}>"
            "<div class='comments'><p>Nice read!</p></div><footer>&copy; site</footer></body></html>")
    pages = [page.format(tag="article", n=i) for i in range(40)]
    labeller = block_labeller.train_labeller(pages)
    rows = [(i, "u", p) for i, p in enumerate([pages[3], None, "", "<p"])]
    got = block_labeller.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string"), labeller)
    texts = {r["page_id"]: r["text"] for r in got.collect()}
    assert texts[0] == "Title 3\nFirst & best part 3.\nSecond part 3." and texts[1] == texts[2] == ""


def test_every_word_of_a_block_is_a_feature():
    path, start = ("div", "p"), [f"w{i}" for i in range(60)]
    one, other = block_labeller.features([block_labeller.Block(path, " ".join([*start, *end])) for end in (["reply"] * 30, ["read"] * 30)])
    assert not np.allclose(one, other)


def test_rare_words_rule_out_no_window_with_enough_of_an_item():
    rng = random.Random(12)
    encoded = lambda n, size: [w.encode() for w in words(rng, n, size)]
    items = [encoded(rng.randrange(8, 60), size) for size in (5, 30, 300) for _ in range(8)]
    weights = {w: i for i, w in enumerate(sorted({w for item in items for w in item}))}
    windows = benchmark_leaks.Windows(weights, np.random.default_rng(3).random(len(weights)))
    rare, step, held, ruled_out = benchmark_leaks.RareWords(items, windows, 0.6), benchmark_leaks.STEP_WORDS, 0, 0
    for item in items:
        kept = [w for w in item if rng.random() < 0.75]
        text = encoded(rng.randrange(90), 400) + kept + encoded(rng.randrange(90), 400)
        places, numbers = (a.ravel() for a in np.indices((-(-len(text) // step), len(items))))
        possible = rare.around(windows.known(text), places, numbers)
        for place, number, passed in zip(places.tolist(), numbers.tolist(), possible):
            wanted = items[number]
            passage = text[max(0, place * step - len(wanted)) : (place + 2) * step + len(wanted)]
            enough = benchmark_leaks.common_subsequence(wanted, passage) >= 0.6 * len(wanted)
            assert passed or not enough
            held, ruled_out = held + enough, ruled_out + (not passed)
    assert held and ruled_out

"""The whole pipeline on a small corpus whose columns clash with its own, and stored slot maps.

All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from marketlake.llm import block_labeller, slot_sharding


def word(rng):
    return "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(3, 9)))


def test_pipeline_keeps_clean_documents_and_foreign_columns(spark, tmp_path):
    rng = random.Random(1)
    leaked = " ".join(word(rng) for _ in range(40))
    texts = [" ".join(word(rng) for _ in range(80)) for _ in range(40)]
    texts += [texts[0], texts[1] + " more", "too short", f"{texts[2][:100]} {leaked} {texts[3][:100]}", None]
    rows = [(i, t, "en", "site", len(t or ""), f"s{i}", -i) for i, t in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, shard string, row_key long"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in out} == set(range(40))
    assert all(r["row_key"] == -r["doc_id"] and 0 <= r["shard"] < slot_sharding.N_SHARDS for r in out)


def test_a_slot_map_saved_twice_is_stored_once(spark, tmp_path):
    made = spark.createDataFrame([(v, s, s % 2) for v in (1, 2) for s in range(6)], "version int, virtual_slot int, shard int")
    for version in (1, 2, 1):
        slot_sharding.save_slot_map(made.where(f"version = {version}"), str(tmp_path))
    for version in (1, 2):
        assert slot_sharding.load_slot_map(spark, str(tmp_path), version).count() == 6


def test_headlines_belong_to_the_article_whatever_their_class():
    page = ("<html><head><title>Site name</title></head><body><article><h1 class='entry-title'>The headline</h1>"
            "<p>The text.</p><div class='share'>Share</div></article></body></html>")
    blocks = block_labeller.blocks_of(page)
    assert [b.text for b in blocks if block_labeller.marked_article(b)] == ["The headline", "The text."]
    assert "Site name" not in [b.text for b in blocks]

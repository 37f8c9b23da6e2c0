"""The corpus pipeline on a few made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def test_near_copies_without_ids(spark):
    say = lambda name: " ".join(f"{name}{i}" for i in range(100))
    rows = [(None, say("a")), (None, say("a") + " more"), (None, say("b")), (None, say("c")), (3, say("c") + " more"), (4, say("d")), (4, say("c"))]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"][0]) for r in kept) == [(0, "a"), (0, "b"), (3, "c"), (4, "d")]


def test_stages_take_effect_in_turn(spark, tmp_path):
    rng = random.Random(5)
    say = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    item, passage, base = say(30), say(60), say(150)
    texts = [base, base, base + " more", "too short", None, f"{say(80)} {passage}", f"{passage} {say(80)}", f"{say(70)} {item} {say(70)}", say(100)]
    rows = [(i, t, "en", f"host{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test-stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    assert kept == [[0, 1, 2, 5, 6, 7, 8], [0, 5, 6, 7, 8], [0, 5, 6, 7, 8], [0, 5, 6, 8]]
    left = {r["doc_id"]: r for r in docs.collect()}
    assert passage in left[5]["text"] and len(left[6]["text"].split()) == 80 and left[6]["n_chars"] == len(left[6]["text"])
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, 5, 6, 8}


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _place string"


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_and_odd_tables(spark, small_dir, stage):
    """Made-up rows: missing ids and texts, repeated rows and a column with a name that stages use themselves."""
    assert stage(spark, spark.createDataFrame([], SCHEMA), small_dir).collect() == []
    long = " ".join(f"w{i}x" for i in range(80))
    rows = [(None, long, None, None, 1, "k"), (None, None, None, None, None, None), (5, long, "a", "k", 1, "k"), (5, long, "a", "k", 1, "k"), (6, "", "a", "k", 0, "k")]
    found = stage(spark, spark.createDataFrame(rows, SCHEMA), small_dir)
    if stage is corpus_pipeline.pack_sequences:
        assert found.count() == 5
    else:
        assert found.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        assert {r["_place"] for r in found.where("doc_id = 5").collect()} == {"k"}

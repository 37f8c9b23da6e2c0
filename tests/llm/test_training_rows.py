"""Vector codes, fill-in-the-middle and toxicity scores against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import fill_in_middle, toxicity, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, codes string"


def _codes_plainly(vectors, parts, entries, rounds):
    """Every part is compared with every entry."""
    kept = [(i, [math.floor(4096 * x) for x in v]) for i, v in vectors if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    firsts = [v for _, v in sorted(dict(reversed(kept)).items())[:entries]]
    books = [[cut(v, p) for v in firsts] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, p: min((far(cut(v, p), e), j) for j, e in enumerate(books[p]))
    for _ in range(rounds):
        members = collections.defaultdict(list)
        for _, v in kept:
            for p in range(parts):
                members[p, nearest(v, p)[1]].append(cut(v, p))
        for (p, j), own in members.items():
            books[p][j] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, [nearest(v, p) for p in range(parts)]) for i, v in kept]
    return collections.Counter((i, tuple(j for _, j in f), sum(d for d, _ in f)) for i, f in found), books


def test_vector_codes(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([0.1, -0.3, 0.25]) + rng.gauss(0, 0.05) for _ in range(8)], i % 3 or None, "x") for i in range(300)]
    rows = [(i, [float(np.float32(x)) for x in v], *rest) for i, v, *rest in rows]
    rows += [(400, None, 1, "x"), (401, [None] * 8, 1, "x"), (402, [math.nan] * 8, 1, "x"), (403, [math.inf] * 8, 1, "x"), (404, [0.5] * 8, 1, "x"), (404, [0.5] * 8, 1, "x"), rows[0]]
    table = spark.createDataFrame(rows, VECTORS).repartition(3)
    found, books = vector_codes.encode_vectors(table, parts=4, entries=6, rounds=3)
    expected, plain = _codes_plainly([(r[0], r[1]) for r in rows], 4, 6, 3)
    assert collections.Counter((r["vec_id"], tuple(r["codes"]), r["error"]) for r in found.collect()) == expected
    assert books.tolist() == plain


def test_nearest_entries_is_exact_for_any_guess():
    rng = np.random.default_rng(2)
    entries = rng.integers(-4, 5, (12, 3))
    points = rng.integers(-6, 7, (500, 3))
    distances = ((points[:, None] - entries) ** 2).sum(2)
    best, least = vector_codes.nearest_entries(points, entries, rng.integers(0, 12, 500))
    assert (best == distances.argmin(1)).all() and (least == distances.min(1)).all()


def test_vector_codes_of_odd_tables(spark):
    assert vector_codes.encode_vectors(spark.createDataFrame([], VECTORS))[0].collect() == []
    rows = [(None, [0.5] * 8, None, None), (3, [0.25] * 8, None, None), (4, [0.5] * 9, 1, None)]
    found, books = vector_codes.encode_vectors(spark.createDataFrame(rows, VECTORS))
    assert {(r["vec_id"], r["error"]) for r in found.collect()} == {(None, 8 * 512**2), (3, 8 * 512**2)}
    assert books.ravel().tolist() == [1536] * 8


TEXTS = [None, "", "a", "héllo 中文 wörld", "x" * 9000 + "中", "has <S> inside", "line\n\n  two \n", *["".join(random.Random(i).choice("aé中 \n") for _ in range(i * 37)) for i in range(40)]]


@pytest.mark.parametrize("rule", [fill_in_middle.MiddleRule(), fill_in_middle.MiddleRule(seed=4, percent=100, suffix_first=50)])
def test_fill_in_middle(spark, rule):
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, output string").repartition(3)
    expected = collections.Counter()
    for i, t in enumerate(TEXTS):
        t, digest = t or "", hashlib.sha256(f"{rule.seed}:{i}".encode()).hexdigest()
        h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
        low, high = sorted((h[0] % (len(t) + 1), h[1] % (len(t) + 1)))
        prefix, middle, suffix = t[:low], t[low:high], t[high:]
        if not t or "<S>" in t or h[2] % 100 >= rule.percent:
            expected[i, len(t), "plain", None, None, t, t] += 1
        elif h[3] % 100 < rule.suffix_first:
            expected[i, len(t), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}", t] += 1
        else:
            expected[i, len(t), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}", t] += 1
    found = fill_in_middle.fill_in_middle(table, rule)
    again = fill_in_middle.restored(F.col("output"), F.col("form"), rule)
    assert collections.Counter(tuple(r) for r in found.withColumn("again", again).collect()) == expected


@pytest.mark.parametrize("block", [1, 7, 64, 4096])
@pytest.mark.parametrize("unit", ["characters", "words", "lines"])
def test_cuts_fall_between_units(unit, block):
    for t in TEXTS[2:]:
        raw = t.encode()
        starts = {"characters": [len(t[:k].encode()) for k in range(len(t))]}.get(unit)
        if starts is None:
            gap = (lambda c: c == "\n") if unit == "lines" else (lambda c: c in " \n")
            begins = lambda k: k == 0 or gap(t[k - 1]) and (unit == "lines" or not gap(t[k]))
            starts = [len(t[:k].encode()) for k in range(len(t)) if begins(k)]
        text = fill_in_middle.TextBlocks(np.frombuffer(raw, np.uint8), unit, block)
        cuts = [text.cut(n) for n in range(0, text.units + 1, max(1, text.units // 50))]
        places = [*starts, len(raw)]
        assert text.units == len(starts)
        assert cuts == [(places[n], len(raw[: places[n]].decode())) for n in range(0, text.units + 1, max(1, text.units // 50))]


def test_a_long_text_is_rearranged_whole(spark):
    """One text of 6 MB, more than a task handles at once with others."""
    text = "añb " * 1_300_000
    found = fill_in_middle.fill_in_middle(spark.createDataFrame([(0, "ab"), (7, text)], "doc_id long, text string"), fill_in_middle.MiddleRule(percent=100))
    rows = found.select("n", fill_in_middle.restored(F.col("output"), F.col("form")).alias("again")).collect()
    assert {(r["n"], r["again"]) for r in rows} == {(2, "ab"), (len(text), text)}


def _comments(n, seed):
    """Made-up comments; a third insult the reader, some of these with hidden letters."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(8, 60))]
        toxic = i % 3 == 0
        if toxic:
            text[3:3] = ["you", rng.choice(["blockhead", "bl0ckhead", "nitwit", "n.i.t.w.i.t"])]
        yield i, " ".join(text), int(toxic)


def test_toxicity_on_texts_never_seen(spark):
    rows = list(_comments(900, 1))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(None, None, 0.5), (5000, "", 0.5)], "doc_id long, text string, score double").repartition(4)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 600] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels, trees=5).collect()}
    assert len(found) == 902 and all(0 <= s <= 1 for s in found.values()) and found[5000] < 0.5
    wrong = [i for i, _, y in rows if i >= 600 and (found[i] >= 0.5) != y]
    assert len(wrong) <= 6


def test_toxicity_without_examples(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert [r["score"] for r in toxicity.score_toxicity(docs, labels).collect()] == [1.0] * 3
    assert [r["score"] for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()] == [0.0] * 3
    assert toxicity.score_toxicity(docs.limit(0), labels).collect() == []


def test_hidden_spellings_are_undone():
    import pyarrow as pa

    words = toxicity.FoldedWords(pa.array(["An 1diot, i.d.i.o.t IDIOT!", "end.", None, "3.5 well-known"]))
    read = [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)]
    assert read == ["an", "idiot", "idiot", "idiot", "end", "well", "known"]
    assert words.counts.tolist() == [4, 1, 0, 2] and words.hidden.tolist() == [5, 0, 0, 0]

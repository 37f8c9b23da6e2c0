"""The corpus operators against plain versions, on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from contrail.llm import archives, decontamination, licenses, packing, quality, repeats, shards, similar, token_counts, token_files

SCHEMA = "doc_id long, text string, source string, kept string, n long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdefgé中") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, base = say(45), say(120)
    near = base.split()
    near[60] = "changed"
    texts = [None, "", " \n\t", "one", base, base, " ".join(near), f"{say(30)}\n{passage}\n{say(30)}", f"{passage} {say(200)}", say(5000), "x" * 5000]
    return texts + [f"Under the MIT License. {say(60)}", f"SPDX-License-Identifier: (GPL-2.0 OR MIT) AND ISC\n{say(9)}", "don't <|endoftext|> ▁ we'll  go\r\n", "a a a a " * 30] + [say(rng.randint(0, 90)) for _ in range(40)]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"host{i % 3}", "clash", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """NULL keys, repeated rows and a repeated key with another text."""
    long = " ".join(f"w{i}" for i in range(40))
    return spark.createDataFrame([(None, long, None, "k", 1), (None, None, None, None, None), (5, long, "a", "k", 1), (5, long, "a", "k", 1), (5, "other words here", "a", "k", 1)], SCHEMA)


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rows(df, *names):
    return collections.Counter(tuple(r[n] for n in names) for r in df.collect())


def words(text):
    return WORD.findall(text or "")


def test_token_counts_match_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    expected = collections.Counter((i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(TEXTS))
    assert rows(token_counts.count_tokens(docs, path("piece_bpe_32k.model")), "doc_id", "n_bytes", "n_tokens") == expected


def test_quality_counts_and_boilerplate(spark, docs):
    expected = collections.Counter()
    for i, t in enumerate(TEXTS):
        own, lines = words(t), [x for x in (t or "").split("\n") if words(x)]
        triples = list(zip(own, own[1:], own[2:]))
        often = collections.Counter(triples)
        covered = {j + k for j, x in enumerate(triples) if often[x] > 1 for k in range(3)}
        expected[i, len(own), len(lines) - len(set(lines)), len(covered), len(own) < 50 or 100 * len(covered) > 50 * len(own)] += 1
    assert rows(quality.quality_rules(docs), "doc_id", "n_words", "n_dup_lines", "n_repeat_words", "base_failed") == expected

    own = lambda i, n: " ".join(f"word{i}x{j}" for j in range(n))
    texts = [(i, f"Read  more 1{i}\n{own(i, 60)}", "a", "", 0) for i in range(4)] + [(9, "\n".join(f"read more {i}" for i in range(50)) + "\n" + own(9, 20), "a", "", 0)]
    table = spark.createDataFrame(texts, SCHEMA)
    kept = {r["doc_id"]: r for r in quality.kept_documents(table, most_documents=3).collect()}
    assert set(kept) == {0, 1, 2, 3} and kept[2]["text"] == own(2, 60) and kept[2]["kept"] == ""


def test_one_copy_of_a_common_text_stays_whole(spark):
    lines = lambda name, n: "\n".join(f"{name} {'x' * j} line" for j in range(1, n + 1))
    menu, poem, twice = lines("menu", 40), lines("poem", 30), "\n".join([lines("poem", 30)] * 2)
    texts = [twice, menu, *[f"{menu}\n{poem}"] * 5, *[poem] * 5, *[menu] * 5]
    table = spark.createDataFrame([(i, t, "a", "", 0) for i, t in enumerate(texts)], SCHEMA)
    kept = {r["doc_id"]: r["text"] for r in quality.kept_documents(table, most_documents=3).collect()}
    assert kept == {1: menu, 7: poem}


@pytest.mark.parametrize("size", [50, 1000])
def test_common_lines_are_a_share_of_the_host(spark, size):
    own = lambda i: " ".join(f"word{i}x{j}" for j in range(60))
    texts = [f"{'home and contact' if i % 10 == 0 else 'thank you' if i % 50 < 2 else 'x' * i}\n{own(i)}" for i in range(size)]
    found = quality.quality_rules(spark.createDataFrame([(i, t, "a", "", 0) for i, t in enumerate(texts)], SCHEMA))
    assert {r["doc_id"] for r in found.where("n_line_words > 0").collect()} == set(range(10, size, 10))


def test_long_common_lines_are_removed(spark):
    own = lambda i, n: " ".join(f"word{i}x{j}" for j in range(n))
    notice = " ".join("x" * j for j in range(1, 46))
    texts = [(i, f"{notice} {i}\n{own(i, 60 if i < 5 else 10)}", "a", "", 0) for i in range(8)]
    kept = {r["doc_id"]: r["text"] for r in quality.kept_documents(spark.createDataFrame(texts, SCHEMA)).collect()}
    assert kept == {0: texts[0][1], **{i: own(i, 60) for i in range(1, 5)}}


def test_packing_places_every_piece_once(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    ids = {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(TEXTS)}
    sequences, pieces = collections.defaultdict(list), collections.defaultdict(int)
    for r in packing.pack_documents(docs, path("byte_bpe_50k.json"), capacity=256).collect():
        own = np.array(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]], "<u4")
        assert len(own) == r["length"] and zlib.crc32(own) == r["ids_crc32"]
        pieces[r["doc_id"]] += r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces == {i: len(x) for i, x in ids.items()}
    for placed in sequences.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_packing_plan_is_near_the_bound():
    rng = random.Random(1)
    counts = collections.Counter(rng.randint(1, 1024) for _ in range(20_000))
    plan = packing.plan_sequences(dict(counts), 1024)
    assert collections.Counter({n: sum(b - a for m, a, b, *_ in plan if m == n) for n in counts}) == counts
    used = max(first + -(-(b - a) // per) for _, a, b, first, per, _ in plan)
    assert used <= 1.02 * sum(n * c for n, c in counts.items()) / 1024


def test_license_expressions():
    assert licenses.evaluate("(GPL-2.0 OR MIT) AND ISC */") == ({"gpl-2.0", "mit", "isc"}, True)
    assert licenses.evaluate("GPL-2.0 WITH Classpath-exception-2.0 OR MIT") == ({"gpl-2.0", "mit"}, True)
    assert licenses.evaluate("MIT AND GPL-3.0 OR GPL-2.0") == ({"mit", "gpl-3.0", "gpl-2.0"}, False)
    assert licenses.evaluate("(MIT OR") is None and licenses.evaluate("") is None


def test_license_headers(spark):
    # Headers of made-up files.
    gnu = "/* under the terms of the GNU {} Public License as published\n * by the Free Software Foundation; {} of the License, or\n * (at your option) any later version. */"
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files"
    texts = [gnu.format("General", "either version 2"), gnu.format("General", "version 3"), gnu.format("Lesser General", "either version 3"), gnu.format("Affero General", "either version 3"), mit]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: (r["labels"], r["score"], r["n_base"]) for r in found.collect()} == {0: ("gpl-2.0", 0, 0), 1: ("gpl-3.0", 0, 0), 2: ("lgpl", 0, 0), 3: ("agpl", 0, 0), 4: ("mit", 1, 0)}


def test_reserved_rights_matter_only_without_a_licence(spark):
    # Headers of made-up files.
    bsd = "Copyright (c) the authors. All rights reserved.\nRedistribution and use in source and binary forms, with or without changes"
    texts = [bsd, "All rights reserved.", "SPDX-License-Identifier: Apache-2.0 OR MIT\nAll rights reserved. Under the Apache License, Version 2.0"]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: (r["labels"], r["score"]) for r in found.collect()} == {0: ("bsd", 1), 1: ("proprietary", 0), 2: ("apache-2,mit", 1)}


@pytest.mark.parametrize("phrases", [licenses.BASE_PHRASES])
def test_base_phrases_are_counted_as_by_a_plain_search(spark, phrases):
    rng = random.Random(9)
    parts = [*phrases, "Under the MIT", "license", "MIT License", "apache license version", "2", "cc by", "nc-", "\n", "é", "CC BY-NC"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(200)]
    expected = collections.Counter()
    for i, t in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t))
        places = [(j, label) for phrase, label in phrases.items() for j in range(len(own)) if own[j : j + len(phrase.split())] == phrase.split()]
        first, last = (min(places)[0], max(places)[0]) if places else (None, None)
        expected[i, len(own), len(places), first, last, ",".join(sorted({label for _, label in places}))] += 1
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert rows(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == expected


def test_license_places(docs):
    found = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert (found[11]["n_base"], found[11]["first_word"], found[11]["base_labels"], found[11]["score"]) == (1, 0, "mit", 1.0)
    assert found[12]["labels"] == "gpl-2.0,isc,mit" and found[12]["n_base"] == 0 and found[0]["n_words"] == 0


def _without_repeats(texts):
    seen, out = set(), collections.Counter()
    for i, t in enumerate(texts):
        own, gone = words(t), set()
        for j in range(len(own) - 19):
            window = tuple(own[j : j + 20])
            if window in seen:
                gone.update(range(j, j + 20))
            seen.add(window)
        out[i, len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone)] += 1
    return out


@pytest.mark.parametrize("batch_bytes", [2000, 1 << 22])
def test_repeated_passages(docs, batch_bytes, monkeypatch):
    monkeypatch.setattr(repeats.bounded, "__defaults__", ("text", batch_bytes))
    found = repeats.remove_repeats(docs, joined=True).select("document.doc_id", "n_words", "n_removed", "text")
    assert rows(found, "doc_id", "n_words", "n_removed", "text") == _without_repeats(TEXTS)


def test_windows_with_nearly_equal_hashes_differ(spark):
    """The last words were searched for: the first 40 bits of both windows' hashes are equal."""
    line = " ".join(f"same{i}" for i in range(19))
    found = repeats.remove_repeats(spark.createDataFrame([(1, f"{line} n3978"), (2, f"{line} n1912854")], "doc_id long, text string").repartition(2, "doc_id"))
    assert {r["n_removed"] for r in found.collect()} == {0}


def test_repeated_rows_do_not_remove_each_other(odd):
    found = repeats.remove_repeats(odd).select("document.doc_id", "n_removed")
    assert rows(found, "doc_id", "n_removed") == {(None, 40): 1, (None, 0): 1, (5, 0): 3}


def test_archives_round_trip(spark, tmp_path):
    marker = f"<p>{archives.VERSION}</p>\r\n\r\n"
    html = ["<a>", "<a>", None, "", "é中" * 700, marker * 30, "<b>"]
    pages = spark.createDataFrame([(i, f"http://x/{i} \r\n", h, i) for i, h in enumerate(html)], "page_id long, url string, html string, size int")
    archives.write_archives(pages, str(tmp_path / "a"), segment_chars=500)
    expected, first = collections.Counter(), {}
    for i, h in enumerate(html):
        raw = (h or "").encode()
        old = first.setdefault(raw, i)
        expected[i, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), "response" if old == i else "revisit", None if old == i else old, True] += 1
    assert rows(archives.read_pages(spark, str(tmp_path / "a")), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact") == expected


def test_archives_keep_the_format(spark, tmp_path):
    """The headers of every kind of record, read without the library. The pages are made up."""
    import datetime
    import gzip

    pages = spark.createDataFrame([(1, "http://x/1", "<a>"), (2, "http://x/2", "<a>"), (3, "http://x/3", "é" * 130)], "page_id long, url string, html string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        archives.write_archives(pages, str(tmp_path / "a"), segment_chars=50)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    text = b"".join(gzip.decompress(f.read_bytes()) for f in sorted((tmp_path / "a").glob("*.gz")))
    kinds = collections.defaultdict(list)
    while text:
        head, text = text.split(b"\r\n\r\n", 1)
        version, *fields = head.decode().split("\r\n")
        fields = dict(f.split(": ", 1) for f in fields)
        size = int(fields["Content-Length"])
        assert version == "WARC/1.1" and text[size : size + 4] == b"\r\n\r\n"
        kinds[fields["WARC-Type"]].append((fields, text[:size]))
        text = text[size + 4 :]
        written = datetime.datetime.fromisoformat(fields["WARC-Date"])
        assert abs(datetime.datetime.now(datetime.timezone.utc) - written) < datetime.timedelta(minutes=5)
        assert fields["WARC-Record-ID"].startswith("<urn:uuid:")
    assert {k: len(v) for k, v in kinds.items()} == {"response": 2, "revisit": 1, "continuation": 2}
    assert kinds["revisit"][0][0]["WARC-Profile"] == archives.PROFILE
    total = {f.get("WARC-Segment-Number"): f.get("WARC-Segment-Total-Length") for f, _ in kinds["continuation"]}
    whole = sum(len(block) for fields, block in kinds["response"] + kinds["continuation"] if "WARC-Segment-Number" in fields)
    assert total == {"2": None, "3": str(whole)}


def test_archives_of_odd_tables(spark, tmp_path):
    schema = "page_id long, url string, html string, digest string"
    archives.write_archives(spark.createDataFrame([], schema), str(tmp_path / "none"))
    assert archives.read_pages(spark, str(tmp_path / "none")).collect() == []
    odd = [(None, None, "<a>", "x"), (4, "u", "<a>", "x"), (4, "u", "<a>", "x"), (5, "u", None, None)]
    archives.write_archives(spark.createDataFrame(odd, schema), str(tmp_path / "odd"))
    found = rows(archives.read_pages(spark, str(tmp_path / "odd")), "page_id", "record_type", "refers_to", "intact")
    assert found == {(None, "revisit", 4, True): 1, (4, "response", None, True): 2, (5, "response", None, True): 1}


def test_archived_pages_may_end_like_a_record_starts(spark, tmp_path):
    html = ["see WARC/1.1", "x" * 42 + "WARC/1.1" + "y" * 60, "<a>"]
    pages = spark.createDataFrame([(i, "http://x/WARC/1.1", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    archives.write_archives(pages, str(tmp_path / "a"), segment_chars=50)
    found = rows(archives.read_pages(spark, str(tmp_path / "a")), "page_id", "payload_bytes", "intact")
    assert found == {(i, len(h), True): 1 for i, h in enumerate(html)}


def test_shards_are_equal_and_mixed(spark):
    table = spark.range(1000).selectExpr("id as doc_id", "'t' as text", "if(id % 4 = 0, null, 'big') as source", "id as shard")
    placed = shards.interleaved_shards(table, 7).collect()
    sizes, rare = collections.Counter(r["shard"] for r in placed), collections.Counter(r["shard"] for r in placed if r["source"] is None)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and max(rare.values()) - min(rare.values()) <= 2
    assert {(r["shard"], r["slot"]) for r in placed} == {(s, i) for s, n in sizes.items() for i in range(n)}


def test_similar_documents(docs):
    grams = []
    for t in TEXTS:
        own = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
        grams.append({tuple(own[j : j + 5]) for j in range(max(len(own) - 4, 1))} if own else set())
    component = list(range(len(TEXTS)))
    for a in range(len(TEXTS)):
        for b in range(a):
            if grams[a] and 100 * len(grams[a] & grams[b]) >= 80 * len(grams[a] | grams[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert component[6] == 4
    assert rows(similar.link_similar(docs), "doc_id", "n_shingles", "component_id") == collections.Counter((i, len(g), component[i]) for i, g in enumerate(grams))


def test_benchmark_items_as_by_a_plain_search(spark):
    """Items planted whole, with words changed or cut short in texts of any length."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcdé") for _ in range(3)) for _ in range(300)]
    say = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [say(rng.randint(3, 60)) for _ in range(30)]
    texts = []
    for _ in range(150):
        planted = list(rng.choice(items))
        for _ in range(rng.randint(0, 2)):
            planted[rng.randrange(len(planted))] = "changed"
        texts.append(say(rng.randint(0, 300)) + planted[: rng.randint(len(planted) * 3 // 4, len(planted))] + say(rng.randint(0, 300)))
    fives = lambda own: {tuple(own[j : j + 5]) for j in range(len(own) - 4)}
    held = [fives(t) for t in texts]
    expected = {(i, j): 1 for i, own in enumerate(held) for j, item in enumerate(map(fives, items)) if item and 100 * len(item & own) >= 80 * len(item)}
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = decontamination.contaminated(documents, spark.createDataFrame([(j, ", ".join(t)) for j, t in enumerate(items)], "item_id long, text string"))
    assert rows(found, "doc_id", "item_id") == expected and len(expected) > 30


def test_benchmark_items_in_long_documents(spark, docs):
    item = words(TEXTS[7].split("\n")[1])
    changed = [*item[:4], "other", *item[5:]]
    items = [(1, " ".join(item)), (2, " ".join(changed).upper()), (3, " ".join(item[:20] + ["no"] * 20)), (4, None), (5, "a a")]
    found = decontamination.contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert rows(found, "doc_id", "item_id") == {(i, j): 1 for i in (7, 8) for j in (1, 2)}


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    expected, start = collections.Counter(), 0
    for i, t in enumerate(TEXTS):
        ids = np.array(library.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        expected[i, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    token_files.write_token_files(docs, str(tmp_path / "t"), path("byte_bpe_50k.json"))
    assert rows(token_files.read_token_files(spark, str(tmp_path / "t")), "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_code_lengths_are_limited_and_complete():
    counts = np.array([1 << min(i, 60) for i in range(40)] + [0])
    lengths = token_files.code_lengths(counts, 8).astype(int)
    assert lengths[-1] == 0 and lengths.max() == 8 and sum(2.0**-n for n in lengths if n) == 1


RUNS = {
    "counts": lambda t, d: token_counts.count_tokens(t, path("piece_bpe_32k.model")),
    "quality": lambda t, d: quality.quality_rules(t),
    "kept": lambda t, d: quality.kept_documents(t),
    "packing": lambda t, d: packing.pack_documents(t, path("byte_bpe_50k.json")),
    "licenses": lambda t, d: licenses.scan_licenses(t),
    "repeats": lambda t, d: repeats.remove_repeats(t),
    "shards": lambda t, d: shards.interleaved_shards(t, 3),
    "similar": lambda t, d: similar.link_similar(t),
    "leaks": lambda t, d: decontamination.contaminated(t, t.selectExpr("doc_id as item_id", "text")),
    "files": lambda t, d: (token_files.write_token_files(t, d, path("byte_bpe_50k.json")), token_files.read_token_files(t.sparkSession, d))[1],
}


@pytest.mark.parametrize("name", RUNS)
def test_empty_and_odd_tables(name, nothing, odd, tmp_path):
    assert RUNS[name](nothing, str(tmp_path / "a")).collect() == []
    found = RUNS[name](odd, str(tmp_path / "b")).count()
    assert found == {"kept": 0, "leaks": 2}.get(name, 5)

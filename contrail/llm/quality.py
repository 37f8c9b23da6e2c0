"""Quality rules: text statistics per document and lines that too many documents of a host repeat."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import Rolling, Words, bounded, mixed, stored

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MOST_DOCUMENTS = 3
MOST_DOCUMENTS_PERCENT = 5
FIGURES_WORDS = 15
"""In a longer line, digits count if most of its words hold some: rows of figures are not alike."""
LEAST_LEFT_PERCENT = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring edges."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[edges])


def _repeats(*keys: np.ndarray) -> np.ndarray:
    """Which rows have all their keys in common with an earlier row, and which with any other: two arrays."""
    order = np.lexsort(keys[::-1])
    same = np.ones(max(len(order) - 1, 0), bool)
    for key in keys:
        same &= key[order][1:] == key[order][:-1]
    later, shared = np.zeros(len(order), bool), np.zeros(len(order), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return later, shared


class Profile:
    """The statistics and lines of a batch of texts. Lines are compared by 64-bit hashes."""

    def __init__(self, texts: pa.Array):
        w = self.words = Words(texts)
        codes, owner = w.hashes(), w.owners()
        characters = (w.data & 0xC0) != 0x80
        blank = np.isin(w.data, [9, 10, 11, 12, 13, 32])
        self.counts = {"n_words": np.diff(w.first), "word_chars": _sums(characters & ~blank, w.offsets), "n_symbols": _sums(SYMBOLS[w.data], w.offsets)}

        breaks = np.zeros(len(w.data) + 1, bool)
        breaks[w.offsets] = True
        breaks[1:] |= w.data == 10
        edges = np.flatnonzero(breaks)
        first = np.searchsorted(w.starts, edges)
        has_word = np.flatnonzero(np.diff(first) > 0)
        self.line_starts, self.line_ends = edges[has_word], edges[has_word + 1]
        self.line_first, self.line_last = first[has_word], first[has_word + 1]
        self.line_owner = owner[self.line_first]
        ends = self.line_ends - (w.data[self.line_ends - 1] == 10)
        exact = Rolling((w.data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)).slices(self.line_starts, ends)
        self.counts["n_dup_lines"] = np.bincount(self.line_owner[_repeats(self.line_owner, exact)[0]], minlength=len(texts))

        covered = np.zeros(len(codes), bool)
        if len(codes) >= 3:
            triples = mixed(codes[:-2]) + mixed(codes[1:-1] + np.uint64(1)) + mixed(codes[2:] + np.uint64(2))
            whole = np.flatnonzero(owner[:-2] == owner[2:])
            found = whole[_repeats(owner[whole], triples[whole])[1]]
            for step in range(3):
                covered[found + step] = True
        self.counts["n_repeat_words"] = _sums(covered, w.first)

    def normal_lines(self, texts: pa.Array) -> np.ndarray:
        """A hash of each line with a word: letters A to Z lower-cased, white space and digits ignored, but not the digits of long rows of figures."""
        lower = Words(texts, lower=True)
        digits = (lower.data >= 48) & (lower.data <= 57)
        numbers = _sums(_sums(digits, np.stack([lower.starts, lower.ends], 1).reshape(-1))[::2] > 0, np.append(self.line_first, self.line_last[-1:]))
        size = self.line_last - self.line_first
        figures = (size > FIGURES_WORDS) & (2 * numbers > size)
        exact = Rolling(lower.hashes()).slices(self.line_first[figures], self.line_last[figures]) if figures.any() else 0
        lower.data = np.where(digits, 48, lower.data).astype(np.uint8)
        lines = Rolling(lower.hashes()).slices(self.line_first, self.line_last)
        lines[figures] = exact
        return lines


def _profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        texts = batch.column("text")
        p = Profile(texts)
        lines, owner, size = p.normal_lines(texts).view(np.int64), p.line_owner, p.line_last - p.line_first
        offsets = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
        arrays = [*(batch.column(c) for c in ("id", "host", "version")), *(pa.array(p.counts[c].astype(np.int64)) for c in COUNTS)]
        arrays += [pa.ListArray.from_arrays(offsets, pa.array(lines)), pa.ListArray.from_arrays(offsets, pa.array(size.astype(np.int64)))]
        yield pa.RecordBatch.from_arrays(arrays, ["id", "host", "version", *COUNTS, "lines", "line_words"])


def _depleted(words: Column) -> Column:
    """Whether less than half of a document is left without so many of its words."""
    return 100 * (F.col("n_words") - words) < LEAST_LEFT_PERCENT * F.col("n_words")


def _settled(held: DataFrame) -> DataFrame:
    """Decide which documents stay if each common line is left only in the first document that stays and holds it.

    ``held`` has a row for each common line of a document; ``stays`` is NULL where it is to be decided.
    A document stays if it would even lose all lines that earlier, undecided documents may keep, and goes
    if those that earlier documents surely keep are too many. The first undecided document is always
    settled, and the copies of a text are settled together, so a few rounds do.
    """
    held = stored(held, "common-lines")
    while not held.where("stays is null").isEmpty():
        first = held.where("stays is null or stays").groupBy("site", "line").agg(F.min("place").alias("maybe"), F.min(F.when(F.col("stays"), F.col("place"))).alias("surely"))
        lost = lambda name: F.sum(F.when(F.col(name) < F.col("place"), F.col("words")).otherwise(0)).alias(name)
        sums = held.where("stays is null").join(first, ["site", "line"]).groupBy("row").agg(lost("maybe"), lost("surely"))
        decided = F.when(~_depleted(F.col("maybe")), True).when(_depleted(F.col("surely")), False)
        held = stored(held.join(sums, "row", "left").withColumn("stays", F.coalesce("stays", decided)).drop("maybe", "surely"), "common-lines")
    return held


def _judged(docs: DataFrame, key: str, text: str, host: str, most_documents: int) -> DataFrame:
    """Each row's counts and verdicts, the hash of its host and text, and the hashes of its lines to remove."""
    rows = docs.select(F.col(key).alias("id"), F.col(host).alias("host"), F.col(text).alias("text"))
    kinds = f"id {rows.schema['id'].dataType.simpleString()}, host {rows.schema['host'].dataType.simpleString()}"
    schema = f"{kinds}, version long, {', '.join(f'{c} long' for c in COUNTS)}, lines array<long>, line_words array<long>"
    rows = rows.withColumn("version", F.xxhash64("host", "text"))
    profiles = stored(rows.mapInArrow(_profiles, schema).withColumn("row", F.monotonically_increasing_id()), "text-profiles")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    profiles = profiles.withColumn("base_failed", failed)
    lines = profiles.select("row", F.xxhash64("host").alias("site"), F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
    lines = lines.groupBy("site", F.col("l.lines").alias("line"), "row").agg(F.sum("l.line_words").alias("words"))
    sizes = profiles.groupBy(F.xxhash64("host").alias("site")).agg(F.greatest(F.count("*") * MOST_DOCUMENTS_PERCENT / 100, F.lit(most_documents)).alias("most"))
    common = lines.groupBy("site", "line").count().where(F.col("count") > most_documents).join(sizes, "site").where("count > most")
    place = F.struct(F.col("id").isNull().alias("last"), "id", "version").alias("place")
    held = lines.join(common.select("site", "line"), ["site", "line"]).join(profiles.select("row", place, "n_words", "base_failed"), "row")
    held = _settled(held.withColumn("stays", F.when(F.col("base_failed"), False)).drop("base_failed"))
    first = held.where("stays").groupBy("site", "line").agg(F.min("place").alias("first"))
    removed = held.join(first, ["site", "line"]).where("first < place").groupBy("row").agg(F.sum("words").alias("n_line_words"), F.collect_list("line").alias("removed"))
    verdicts = held.groupBy("row").agg(F.first("stays").alias("stays")).join(removed, "row", "left")
    found = profiles.drop("lines", "line_words", "host").join(verdicts, "row", "left").na.fill(0, ["n_line_words"])
    return found.withColumn("kept", F.coalesce("stays", ~F.col("base_failed"))).drop("stays")


def quality_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", most_documents: int = MOST_DOCUMENTS) -> DataFrame:
    """Statistics of every document and whether it is kept.

    A document fails the base rules (``base_failed``) with fewer than 50 words, or when over half
    of its words lie in three-word windows that occur twice or more in it. Of the others, those
    are rejected that consist mostly of boilerplate: lines that more than 5 % of the host's documents
    hold, and more than ``most_documents`` (letter case, white space and, but for long rows of figures,
    digits aside), are taken out, and less than half of the words is left. Each such line stays in the kept document with the
    smallest ``key`` that holds it, so of a text with many copies one stays whole.

    Line frequencies are counted over all documents, once for each document. One row comes
    back for each row of ``docs``: ``key``, the counts, ``n_line_words`` (words in removed lines),
    ``base_failed`` and ``kept``. A NULL text has no words and fails; a NULL host counts as a host of
    its own; an empty table gives no rows; other columns are not read.
    """
    return _judged(docs, key, text, host, most_documents).select(F.col("id").alias(key), *COUNTS, "n_line_words", "base_failed", "kept")


def _without_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        texts = batch.column("text")
        p = Profile(texts)
        lines, out = p.normal_lines(texts).view(np.int64), texts.to_pylist()
        edges = np.searchsorted(p.line_owner, np.arange(len(texts) + 1))
        for i, removed in enumerate(batch.column("removed").to_pylist()):
            if removed:
                own = np.arange(edges[i], edges[i + 1])
                gone = own[np.isin(lines[own], removed)]
                raw, at, parts = p.words.data, p.words.offsets[i], []
                for a, b in zip(p.line_starts[gone], p.line_ends[gone]):
                    parts.append(raw[at:a])
                    at = b
                out[i] = b"".join(part.tobytes() for part in [*parts, raw[at : p.words.offsets[i + 1]]]).decode()
        yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(out, pa.string())], ["document", "text"])


def kept_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", most_documents: int = MOST_DOCUMENTS) -> DataFrame:
    """The documents that ``quality_rules`` keeps, with all their columns and without boilerplate lines.

    Repeated rows are judged alike and all stay or go. A NULL text goes, having no words.
    """
    verdicts = _judged(docs, key, text, host, most_documents).where("kept").select("id", "version", "removed").dropDuplicates(["id", "version"])
    rest = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != text)).alias("document")
    rows = docs.select(rest, F.col(text).alias("text"), F.xxhash64(host, text).alias("version"), F.col(key).alias("id"))
    same = F.col("d.id").eqNullSafe(F.col("v.id")) & (F.col("d.version") == F.col("v.version"))
    rows = rows.alias("d").join(verdicts.alias("v"), same).select("document", "text", "removed")
    left = rows.mapInArrow(_without_lines, f"document {rows.schema['document'].dataType.simpleString()}, text string")
    return left.select(*(F.col("text").alias(text) if name == text else F.col(f"document.`{name}`") for name in docs.columns))

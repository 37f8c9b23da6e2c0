"""Remove long word passages that occur earlier in the corpus, exactly and with one shuffle of their anchors.

The corpus is seen as a De Bruijn graph over words: k-mers are edges, and a passage is a path.
Of the k-mers in each window, the one with the smallest hash is the window's anchor, so equal
windows have equal anchors at the same distance. Neighbouring windows with one anchor form an
unbranched stretch of the path, which is kept as a single row. Rows with the same anchor meet
in one place, where source coordinates tell which windows occur earlier.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import Rolling, Words, bounded

WINDOW = 20
ANCHOR = 5
PRINT_BYTES = 6
"""Bytes kept of each window's hash. Windows are compared only where their anchors, 64-bit hashes, agree."""

STRETCH = "anchor long, id long, version int, start int, lead int, n int, prints binary"
SPAN = "id long, version int, begin int, stop int"
NO_ID = (1 << 63) - 1


def _anchors(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window, the number of its anchoring k-mer; and all k-mers' hashes."""
    n = len(codes)
    mers = Rolling(codes).slices(np.arange(n - ANCHOR + 1), np.arange(ANCHOR, n + 1))
    best = (mers >> np.uint64(30) << np.uint64(30)) | np.arange(len(mers), dtype=np.uint64)
    width, have = window - ANCHOR + 1, 1
    while have < width:
        step = min(have, width - have)
        best = np.minimum(best[:-step], best[step:])
        have += step
    return (best & np.uint64((1 << 30) - 1)).astype(np.int64), mers


def _version(text: str | None) -> int:
    return zlib.crc32((text or "").encode()) & 0xFFFF


def _spans(rows: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of neighbouring places in the same row, as indices."""
    ends = np.flatnonzero((np.diff(rows) != 0) | (np.diff(at) != 1))
    return np.concatenate([[0], ends + 1]), np.append(ends, len(rows) - 1)


def _stretches(window: int):
    """Rows of windows with a common anchor. What occurs earlier within the batch is passed on as a finished span instead."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in STRETCH.split(", ")]
        for batch in bounded(batches):
            batch = batch.take(pa.compute.sort_indices(batch.column("id")))
            ids, texts = batch.column("id").to_numpy(), batch.column("text")
            words = Words(texts)
            codes, owner = words.hashes(), words.owners()
            if len(codes) < window:
                continue
            anchor, mers = _anchors(codes, window)
            starts = np.flatnonzero(owner[: len(codes) - window + 1] == owner[window - 1 :])
            if not len(starts):
                continue
            anchor, owner = anchor[starts], owner[starts]
            prints = Rolling(codes).slices(starts, starts + window)
            place = starts - words.first[owner]
            order = np.argsort(prints, kind="stable")
            group = np.cumsum(np.diff(prints[order], prepend=prints[order[:1]]) != 0)
            first = order[np.searchsorted(group, np.arange(group[-1] + 1))][group]
            repeated = np.zeros(len(starts), bool)
            repeated[order] = (ids[owner[order]] != ids[owner[first]]) | (place[order] != place[first])
            versions = np.array([_version(t.as_py()) for t in texts], np.int32)

            begin = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
            sizes = np.diff(np.append(begin, len(starts)))
            new = np.add.reduceat(~repeated, begin) > 0
            keep = np.repeat(new, sizes)
            begin, sizes = begin[new], sizes[new]
            data = prints[keep].astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - PRINT_BYTES :].tobytes()
            offsets = np.concatenate([[0], np.cumsum(sizes * PRINT_BYTES)]).astype(np.int32)
            columns = [mers[anchor[begin]].view(np.int64), ids[owner[begin]], versions[owner[begin]], place[begin].astype(np.int32), (anchor[begin] - starts[begin]).astype(np.int32), sizes.astype(np.int32)]
            binary = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), binary], names)

            if repeated.any():
                known = np.flatnonzero(repeated)
                a, b = _spans(owner[known], place[known])
                a, b = known[a], known[b]
                spread = (ids[owner[a]] * 31 + place[a]).astype(np.int64)
                columns = [spread, ids[owner[a]], versions[owner[a]], place[a].astype(np.int32), np.zeros(len(a), np.int32), (place[b] - place[a] + 1).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.nulls(len(a), pa.binary())], names)

    return run


def _earlier(window: int):
    """Spans of windows that occur earlier. Rows come in order of anchor, id and start."""

    def out(ids, versions, begin, stop) -> pa.RecordBatch:
        columns = [pa.array(ids), pa.array(versions), pa.array(begin.astype(np.int32)), pa.array(stop.astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, ["id", "version", "begin", "stop"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = [np.zeros(0, np.int64) for _ in range(4)]  # of the last anchor: itself, its windows, and where each was first
        for batch in batches:
            finished = batch.filter(batch.column("prints").is_null())
            if finished.num_rows:
                value = lambda name: finished.column(name).to_numpy()
                yield out(value("id"), value("version"), value("start"), value("start") + value("n") + window - 1)
            batch = batch.filter(batch.column("prints").is_valid())
            if not batch.num_rows:
                continue
            anchor, ids, versions, start, lead, n = (batch.column(name).to_numpy() for name in ("anchor", "id", "version", "start", "lead", "n"))
            raw = np.frombuffer(b"".join(batch.column("prints").to_pylist()), np.uint8).reshape(-1, PRINT_BYTES)
            prints = np.zeros((len(raw), 8), np.uint8)
            prints[:, :PRINT_BYTES] = raw
            row = np.repeat(np.arange(len(n)), n)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            same = prints.view("<i8").reshape(-1) | ((lead[row].astype(np.int64) - nth) << (8 * PRINT_BYTES))
            place = start[row].astype(np.int64) + nth
            old = len(carried[0])
            keys, windows, owners, places = (np.concatenate(pair) for pair in zip(carried, (anchor[row], same, ids[row], place)))
            order = np.lexsort([windows, keys])
            change = np.ones(len(order), bool)
            change[1:] = (np.diff(keys[order]) != 0) | (np.diff(windows[order]) != 0)
            heads = order[change]
            first = heads[np.cumsum(change) - 1]
            repeated = np.zeros(len(order), bool)
            repeated[order] = (owners[order] != owners[first]) | (places[order] != places[first])
            last = heads[keys[heads] == anchor[-1]]
            carried = [keys[last], windows[last], owners[last], places[last]]
            found = np.flatnonzero(repeated[old:])
            if len(found):
                a, b = _spans(row[found], nth[found])
                a, b = found[a], found[b]
                yield out(ids[row[a]], versions[row[a]], place[a], place[b] + window)

    return run


CUT = "n_words long, n_removed long, text string"


def _cut(spaced: bool):
    """Take the words inside the spans out of each text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            words = Words(batch.column("text"))
            change = np.zeros(len(words.starts) + 1, np.int64)
            spans = batch.column("spans")
            sizes = pa.compute.fill_null(pa.compute.list_value_length(spans), 0).to_numpy()
            flat = spans.flatten()
            base = np.repeat(words.first[:-1], sizes)
            np.add.at(change, base + flat.field("begin").to_numpy(), 1)
            np.add.at(change, base + flat.field("stop").to_numpy(), -1)
            removed = np.cumsum(change[:-1]) > 0
            count = np.diff(np.concatenate([[0], np.cumsum(removed)])[words.first])
            mask = np.zeros(len(words.data) + 1, np.int8)
            data = words.data
            if spaced:
                kept = ~removed
                mask[words.starts[kept]] += 1
                mask[words.ends[kept]] -= 1
                inside = np.cumsum(mask[:-1]) > 0
                at, owner = words.ends[kept], words.owners()[kept]
                between = at[:-1][owner[:-1] == owner[1:]]
                inside[between] = True
                data = data.copy()
                data[between] = 32
            else:
                ends = np.append(words.starts[1:], len(data))
                limits = words.offsets[1:][words.owners()]
                mask[words.starts[removed]] += 1
                np.subtract.at(mask, np.minimum(ends, limits)[removed], 1)
                inside = np.cumsum(mask[:-1]) == 0
            offsets = np.concatenate([[0], np.cumsum(inside)])[words.offsets]
            valid = None if spaced or not batch.column("text").null_count else pa.array(batch.column("text").is_valid().to_numpy(zero_copy_only=False)).buffers()[1]
            texts = pa.Array.from_buffers(pa.large_string(), batch.num_rows, [valid, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside].tobytes())])
            new = [pa.array(np.diff(words.first)), pa.array(count), texts.cast(pa.string())]
            rest = [name for name in batch.schema.names if name not in ("text", "spans")]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in rest), *new], [*rest, "n_words", "n_removed", "text"])

    return run


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, joined: bool = False) -> DataFrame:
    """Remove each word covered by a window of words that also starts earlier in the corpus.

    Earlier means a smaller ``key``, or the same key and a smaller start. Windows are judged on the
    texts as given. Returns ``document``, a struct of the columns of ``docs`` without the text,
    ``n_words``, ``n_removed`` and ``text``: what is left, with its white space as it was, or with
    ``joined`` the kept words joined by one space.

    A NULL text has no words; texts shorter than a window stay. Rows with equal keys count as one
    document, so repeated rows do not remove each other; NULL keys come last, likewise as one.
    An empty table gives no rows.
    """
    rest = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != text)).alias("document")
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).alias("text"), rest)
    stretches = rows.select("id", "text").mapInArrow(_stretches(window), STRETCH).repartition("anchor").sortWithinPartitions("anchor", "id", "start")
    spans = stretches.mapInArrow(_earlier(window), SPAN).groupBy("id", "version").agg(F.collect_list(F.struct("begin", "stop")).alias("spans"))
    version = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).bitwiseAND(0xFFFF).cast("int")
    both = rows.withColumn("version", version).join(spans, ["id", "version"], "left").select("document", "text", "spans")
    return both.mapInArrow(_cut(joined), f"document {rows.schema['document'].dataType.simpleString()}, {CUT}")

"""Store token ids compactly: canonical Huffman codes in independent blocks that decode in parallel."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.common import bounded, stored
from contrail.llm.token_ids import token_ids

LONGEST_CODE = 18
"""Bits of the longest code. The decoding table has 2**18 entries, room for vocabularies up to that size."""
BLOCK_IDS = 1 << 18
CHECKPOINT_IDS = 64

BLOCK_SCHEMA = "part int, block int, start long, n_ids long, doc_ids array<{key}>, sizes array<long>, checkpoints binary, codes binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Bits for each symbol so that the total is least with no code over ``longest`` bits; 0 for unused symbols.

    Package-merge: the cheapest ``2n - 2`` items of a list built by pairing up the list before it
    say how often each symbol's code grows by one bit.
    """
    lengths = np.zeros(len(counts), np.uint8)
    symbols = np.flatnonzero(counts)
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths
    if len(symbols) > 1 << longest:
        raise ValueError(f"{len(symbols)} symbols need codes of over {longest} bits")
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    weights = counts[symbols].astype(np.float64)
    level, leaves = weights, [np.ones(len(weights), bool)]
    for _ in range(longest - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        level = both[order]
        leaves.append(order < len(weights))
    take = 2 * len(symbols) - 2
    for leaf in reversed(leaves):
        own = int(leaf[:take].sum())
        lengths[symbols[:own]] += 1
        take = 2 * (take - own)
    return lengths


class Codes:
    """Canonical codes: their lengths alone define them."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint64)
        self.bits = max(int(lengths.max(initial=0)), 1)
        order = np.lexsort([np.arange(len(lengths)), lengths])
        self.order = order[lengths[order] > 0]
        spans = np.uint64(1) << (np.uint64(self.bits) - self.lengths[self.order])
        firsts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self.order] = firsts >> (np.uint64(self.bits) - self.lengths[self.order])
        self.spans = spans

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes as 64-bit words, and the bit offset of every ``CHECKPOINT_IDS``-th id."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        begins = ends - sizes
        word, stop = begins >> np.uint64(6), (begins & np.uint64(63)) + sizes
        codes = self.codes[ids]
        over = stop > 64
        here = np.where(over, codes >> np.where(over, stop - np.uint64(64), 0).astype(np.uint64), codes << np.where(over, 0, np.uint64(64) - stop).astype(np.uint64))
        words = np.zeros(int(ends[-1]) // 64 + 2, np.uint64)
        firsts = np.flatnonzero(np.diff(word, prepend=np.uint64(1 << 63)))
        words[word[firsts]] = np.add.reduceat(here, firsts)
        words[word[over] + np.uint64(1)] += codes[over] << (np.uint64(128) - stop[over])
        return words, begins[::CHECKPOINT_IDS]

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """For all possible next bits, the id they start with and its length."""
        spans = self.spans.astype(np.int64)
        return np.repeat(self.order, spans).astype(np.uint32), np.repeat(self.lengths[self.order], spans)


class Decoder:
    def __init__(self, lengths: np.ndarray):
        codes = Codes(lengths)
        self.ids, self.sizes = codes.table()
        self.drop = np.uint64(64 - codes.bits)

    def __call__(self, words: np.ndarray, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """All ids of a block: one step decodes the next id after every checkpoint at once."""
        at = checkpoints.astype(np.uint64)
        out = np.empty((len(at), CHECKPOINT_IDS), np.uint32)
        last = np.uint64(len(words) - 2)
        for step in range(CHECKPOINT_IDS):
            word, bit = np.minimum(at >> np.uint64(6), last), at & np.uint64(63)
            window = (words[word] << bit) | ((words[word + np.uint64(1)] >> np.uint64(1)) >> (np.uint64(63) - bit))
            found = np.minimum(window >> self.drop, np.uint64(len(self.ids) - 1))
            out[:, step] = self.ids[found]
            at += self.sizes[found]
        return out.reshape(-1)[:n]


def encoded(docs: DataFrame, tokenizer: bytes, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text once: ``id``, ``tie`` (a hash of the text) and ``ids``, little-endian numbers with ``end_id`` last."""
    rows = docs.selectExpr(f"`{key}` as id", f"xxhash64(`{text}`) as tie", f"`{text}` as text")

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer)
        width = id_type(encode.library.get_vocab_size())
        for batch in bounded(batches):
            ids, starts = encode(batch.column("text"))
            ids = np.insert(ids.astype(width), starts[1:], width.type(end_id))
            ends = (starts + np.arange(len(starts))) * width.itemsize
            column = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("tie"), column], ["id", "tie", "ids"])

    return rows.mapInArrow(encode_batches, f"id {rows.schema['id'].dataType.simpleString()}, tie long, ids binary")


def id_type(vocabulary_size: int) -> np.dtype:
    """The smallest number type that holds all ids of a vocabulary."""
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


def _flat(column: pa.Array, width: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows in one array, and how many each row has."""
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) // width.itemsize
    return np.frombuffer(b"".join(column.to_pylist()), width), sizes


def id_counts(ids: DataFrame, width: np.dtype) -> DataFrame:
    """How often each id occurs in all rows of :func:`encoded`, end ids included."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << LONGEST_CODE, np.int64)
        for batch in bounded(batches, "ids"):
            total += np.bincount(_flat(batch.column("ids"), width)[0], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["id", "n"])

    return ids.select("ids").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all documents, in ascending order of ``key``, each with ``end_id`` after it.

    ``path/lengths`` holds the code length of each id, ``path/blocks`` the blocks: whole documents of
    together at least ``BLOCK_IDS`` ids, with the bit offset of every 64th id. Codes follow from the ids'
    counts over all documents; at most one number per id of the vocabulary reaches the driver.
    A NULL or empty text is just the end id; rows with equal keys follow one another.

    Texts are encoded once. Their stored ids are counted, then put in order and written in codes, so
    the shuffle moves ids, which are smaller than the texts.
    """
    spark = docs.sparkSession
    tokenizer = Path(tokenizer_path).read_bytes()
    width = id_type(token_ids(tokenizer).library.get_vocab_size())
    rows = stored(encoded(docs, tokenizer, end_id, key, text), "token-ids")
    counts = np.zeros(1 << LONGEST_CODE, np.int64)
    for row in id_counts(rows, width).collect():
        counts[row["id"]] = row["n"]
    lengths = code_lengths(counts)
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id int, bits int").coalesce(1).write.parquet(f"{path}/lengths")

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, part = Codes(lengths), TaskContext.get().partitionId()
        number = start = 0
        waiting: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            ids = np.concatenate([w[1] for w in waiting])
            sizes = np.concatenate([w[2] for w in waiting])
            words, checkpoints = codes.encode(ids)
            keys = pa.concat_arrays([w[0] for w in waiting])
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            columns = [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([start]), pa.array([len(ids)]), one(keys), one(pa.array(sizes.astype(np.int64)))]
            columns += [pa.array([checkpoints.astype("<u8").tobytes()]), pa.array([words.astype(">u8").tobytes()])]
            return pa.RecordBatch.from_arrays(columns, ["part", "block", "start", "n_ids", "doc_ids", "sizes", "checkpoints", "codes"])

        for batch in bounded(batches, "ids", limit=1 << 19):
            waiting.append((batch.column("id"), *_flat(batch.column("ids"), width)))
            if sum(len(w[1]) for w in waiting) >= BLOCK_IDS:
                yield block()
                start += sum(len(w[1]) for w in waiting)
                number, waiting = number + 1, []
        if waiting:
            yield block()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "id", "tie").sortWithinPartitions("id", "tie").drop("tie")
    schema = BLOCK_SCHEMA.format(key=rows.schema["id"].dataType.simpleString())
    ordered.mapInArrow(blocks, schema).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Decode the files: per document its place among all ids, their number and their CRC-32 (ids as little-endian 32-bit numbers)."""
    lengths = np.zeros(1 << LONGEST_CODE, np.uint8)
    for row in spark.read.parquet(f"{path}/lengths").collect():
        lengths[row["id"]] = row["bits"]
    blocks = spark.read.parquet(f"{path}/blocks")

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = Decoder(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                value = lambda name: batch.column(name)[i]
                ids = decode(np.frombuffer(value("codes").as_buffer(), ">u8").astype(np.uint64), np.frombuffer(value("checkpoints").as_buffer(), "<u8"), value("n_ids").as_py())
                sizes = value("sizes").values.to_numpy()
                ends = np.cumsum(sizes)
                crcs = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                starts = ends - sizes + value("start").as_py()
                part = pa.array(np.full(len(sizes), value("part").as_py(), np.int32))
                yield pa.RecordBatch.from_arrays([part, value("doc_ids").values, pa.array(starts), pa.array(sizes), pa.array(crcs, pa.int64())], ["part", "id", "start", "n_tokens", "ids_crc32"])

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    rows = blocks.mapInArrow(decoded, f"part int, id {kind}, start long, n_tokens long, ids_crc32 long")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(parts, "part").select(F.col("id").alias(key), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")

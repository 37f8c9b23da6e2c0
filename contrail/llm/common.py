"""What the corpus jobs share: stored intermediate tables, bounded Arrow batches and words as arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.jobs import workspace

BATCH_BYTES = 4 << 20
"""Text handled at once in a Python task; a longer single text is handled alone."""

MIX = np.uint64(0x9E3779B97F4A7C15)
BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
"""Bytes that end a word: the ASCII white space. UTF-8 keeps them apart from all other characters."""


def documents(spark: SparkSession, source_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    It cuts the lineage: a lost executor costs only its running tasks, and what was
    not deterministic in the plan (row numbers, splits) is fixed from here on.
    """
    path = workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def gapless_rank(df: DataFrame, uniform: str, order: list[str], group: str | None = None, buckets: int = 1024) -> DataFrame:
    """Number the rows of each group from 0 in ascending order of ``uniform``, as ``rank``; ``total`` is the group's size.

    ``uniform`` holds numbers in [0, 1) spread evenly, so equal slices of that range hold
    about equally many rows. Each slice is numbered on its own and starts where the
    slices before it end: no task sorts a whole group, however large it is. ``df`` is
    read twice and should be a stored table; ``order`` breaks ties.
    """
    from pyspark.sql import Window

    key = F.lit(0) if group is None else F.col(group)
    df = df.withColumns({"_g": F.xxhash64(key), "_b": F.least(F.floor(F.col(uniform) * buckets), F.lit(buckets - 1))})
    sizes = df.groupBy("_g", "_b").count()
    before = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_g")
    sizes = sizes.select("_g", "_b", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"), F.sum("count").over(whole).alias("total"))
    place = F.row_number().over(Window.partitionBy("_g", "_b").orderBy(uniform, *order)) - 1
    return df.withColumn("_place", place).join(sizes, ["_g", "_b"]).withColumn("rank", F.col("_start") + F.col("_place")).drop("_g", "_b", "_place", "_start")


def unit(*columns: Column) -> Column:
    """A number in [0, 1) that the values of the columns decide, spread evenly."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def bounded(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        at = 0
        while at < len(sizes):
            until = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, side="right"))
            until = max(until, at + 1)
            yield batch.slice(at, until - at)
            at = until


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (one more for the end). NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(max(n, 1) - 1, base, np.uint64)]), dtype=np.uint64)


class Rolling:
    """Hashes of any slices of a sequence of 64-bit codes, from one running sum (modulo 2**64)."""

    BASE = 0x5851F42D4C957F2D
    _up = _down = np.ones(1, np.uint64)

    def __init__(self, codes: np.ndarray):
        n = len(codes) + 1
        if len(Rolling._up) < n:
            size = max(n, 1 << 20)
            Rolling._up, Rolling._down = _powers(self.BASE, size), _powers(pow(self.BASE, -1, 1 << 64), size)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(codes * Rolling._up[: n - 1], out=self.sums[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * Rolling._down[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of a batch of texts: maximal runs without ASCII white space.

    ``first[i]`` is the number of the first word of text i (``first[-1]``: of all words);
    ``starts`` and ``ends`` are byte positions in ``data``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, self.offsets = text_bytes(texts)
        if lower:
            self.data = np.where((self.data >= 65) & (self.data <= 90), self.data + 32, self.data).astype(np.uint8)
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~SPACE[self.data]
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        begins[cuts] = inside[1:-1][cuts]
        stops[cuts - 1] = inside[1:-1][cuts - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        return Rolling(BYTE_CODES[self.data]).slices(self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

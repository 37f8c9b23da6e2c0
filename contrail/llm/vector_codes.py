"""Compress vectors to short codes: each part of a vector becomes the number of a codebook entry."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import stored

LARGEST = 1 << 28
"""Whole components stay below this, so that squared distances fit 64 bits."""


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def nearest_entries(points: np.ndarray, entries: np.ndarray, guess: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its squared distance; ties go to the lower index.

    The points that share a guess form that entry's ball. An entry can be nearer to a point than
    the ball's centre only if it lies within twice the point's distance from the centre. So only
    entries within twice the ball's radius are its neighbours, a point nearer to the centre than
    half the way to the first neighbour (the stable core) is done at once, and the rings between
    further neighbours tell how many of them each other point is compared with. All distances are
    whole numbers, so the result is exact whatever the guess; a good guess saves the most.
    """
    best, least = guess.copy(), _squared(points, entries[guess])
    apart = _squared(entries[:, None], entries[None])
    for i in np.unique(guess):
        ball = np.flatnonzero(guess == i)
        reach = 4 * least[ball]
        order = np.argsort(apart[i], kind="stable")
        neighbours = order[(apart[i][order] <= reach.max()) & (order != i)]
        for j in neighbours:
            ring = ball[reach >= apart[i, j]]
            distance = _squared(points[ring], entries[j])
            nearer = (distance < least[ring]) | (distance == least[ring]) & (j < best[ring])
            best[ring[nearer]], least[ring[nearer]] = j, distance[nearer]
    return best, least


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def smallest_keys(whole: DataFrame, n: int) -> list[list[int]]:
    """The vectors ``v`` of the ``n`` smallest different values of ``id``, found by top-n scans (one, unless keys repeat)."""
    first: dict = {}
    rest = whole.where(F.col("id").isNotNull())
    while len(first) < n and (rows := rest.orderBy("id", "v").limit(n).collect()):
        for r in rows:
            first.setdefault(r["id"], r["v"])
        rest = rest.where(F.col("id") > rows[-1]["id"])
    return [first[i] for i in sorted(first)[:n]]


def encode_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Learn a codebook for each part of the vectors and encode every vector.

    Components become whole numbers, ``floor(scale * x)``, and a vector is cut into ``parts`` equal parts. Each
    part's codebook starts from the ``entries`` smallest keys (repeated keys count once; with fewer keys there are
    fewer entries) and moves ``rounds`` times to the floored means of the parts nearest to its entries.

    Returns ``key``, ``label``, ``codes`` (an entry's number for each part) and ``error`` (squared distances summed),
    one row for each vector, and the codebooks as an array of part, entry and component. Left out are vectors
    that are NULL, hold NULL, non-finite or too large components (65,536 and more at the default scale) or don't
    have as many components as the one with the smallest key. Repeated rows are kept and count as often as they
    occur. An empty table gives no rows and no entries.

    Only sums per part and entry reach the driver. A lost executor costs its running tasks: the whole-number
    vectors are a stored table.
    """
    ok = F.forall(vector, lambda x: F.coalesce((F.abs(x) < LARGEST / scale) & ~F.isnan(x), F.lit(False)))
    usable = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ok)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    whole = usable.select(F.col(key).alias("id"), F.col(label).alias("label"), whole.alias("v"))
    first = smallest_keys(whole, entries)
    if not first:
        empty = whole.select(F.col("id").alias(key), F.col("label").alias(label), F.col("v").alias("codes"), F.lit(0).cast("bigint").alias("error"))
        return empty, np.zeros((parts, 0, 0), np.int64)
    size = len(first[0])
    if size % parts:
        raise ValueError(f"{size} components can't be cut into {parts} equal parts")
    width = size // parts
    start = np.array([v for v in first if len(v) == size], np.int64)
    books = start.reshape(-1, parts, width).transpose(1, 0, 2)

    def assigned(points: np.ndarray, guess: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = points.reshape(-1, parts, width)
        found = [nearest_entries(cut[:, p], books[p], guess[:, p]) for p in range(parts)]
        return np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)

    def begun(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _rows(batch.column("v"), size)
            codes, _ = assigned(points, np.zeros((len(points), parts), np.int64), books)
            lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, parts, dtype=np.int32), pa.array(codes.ravel(), pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "label", "v", "guess"])

    # The first assignment is stored as the guess of all later rounds: most parts stay in their ball.
    whole = whole.where(F.size("v") == size)
    kinds = ", ".join(f"{c} {k}" for c, k in whole.dtypes)
    balls = stored(whole.mapInArrow(begun, f"{kinds}, guess array<int>"), "vector-balls")

    def summed(books: np.ndarray) -> DataFrame:
        def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts, books.shape[1], width + 1), np.int64)
            for batch in batches:
                points = _rows(batch.column("v"), size)
                codes, _ = assigned(points, _rows(batch.column("guess"), parts), books)
                for p in range(parts):
                    np.add.at(total[p], codes[:, p], np.column_stack([points[:, p * width : (p + 1) * width], np.ones(len(points), np.int64)]))
            place, component = np.divmod(np.arange(total.size), width + 1)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(component), pa.array(total.ravel())], ["place", "component", "total"])

        return balls.select("v", "guess").mapInArrow(partial, "place long, component long, total long").groupBy("place", "component").agg(F.sum("total").alias("total"))

    for _ in range(rounds):
        total = np.zeros((parts * books.shape[1], width + 1), np.int64)
        for r in summed(books).collect():
            total[r["place"], r["component"]] = r["total"]
        total = total.reshape(parts, -1, width + 1)
        count = total[..., -1:]
        books = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = assigned(_rows(batch.column("v"), size), _rows(batch.column("guess"), parts), books)
            lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, parts, dtype=np.int32), pa.array(codes.ravel(), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), lists, pa.array(errors.sum(1))], [key, label, "codes", "error"])

    types = dict(whole.dtypes)
    return balls.mapInArrow(encoded, f"`{key}` {types['id']}, `{label}` {types['label']}, codes array<int>, error long"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

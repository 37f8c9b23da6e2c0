"""Pack tokenised documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import bounded, gapless_rank, stored, unit
from contrail.llm.token_ids import MOST_WORDS, token_ids

PLACEMENT = "length int, from_rank long, to_rank long, first_sequence long, per_sequence int, first_offset int"


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place pieces, given only how many there are of each length, into sequences.

    Pieces above a third of the capacity fit at most twice: the longest goes with the longest
    partner that still fits. Shorter pieces then fill, longest first, the smallest gap that holds
    them. Equal pieces and equal gaps are handled together, so the work and the plan depend
    on the number of lengths, not of pieces.

    Each placement says: pieces of ``length`` with ranks ``from_rank`` to ``to_rank`` (exclusive) lie, ``per_sequence``
    at a time, in the sequences from ``first_sequence`` on, starting there at ``first_offset``.
    """
    left = {n: c for n, c in counts.items() if c}
    placed: list[tuple[int, int, int, int, int, int]] = []
    used: dict[int, int] = defaultdict(int)
    gaps: list[int] = []
    bins: dict[int, list[tuple[int, int]]] = defaultdict(list)
    total = 0

    def put(length: int, pieces: int, sequence: int, per: int, offset: int) -> None:
        placed.append((length, used[length], used[length] + pieces, sequence, per, offset))
        used[length] += pieces
        left[length] -= pieces

    def leave(gap: int, sequence: int, many: int) -> None:
        if gap and many:
            if not bins[gap]:
                insort(gaps, gap)
            bins[gap].append((sequence, many))

    large = sorted(n for n in left if 3 * n > capacity)
    for n in reversed(large):
        while left[n]:
            partner = next((m for m in reversed(large[: bisect_left(large, min(n, capacity - n) + 1)]) if left[m] > (m == n)), None)
            many = left[n] if partner is None else left[n] // 2 if partner == n else min(left[n], left[partner])
            put(n, many, total, 1, 0)
            if partner is not None:
                put(partner, many, total, 1, n)
            leave(capacity - n - (partner or 0), total, many)
            total += many
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            at = bisect_left(gaps, n)
            if at == len(gaps):
                many = -(-left[n] // (capacity // n))
                leave(capacity, total, many)
                total += many
                continue
            gap = gaps[at]
            sequence, many = bins[gap].pop()
            if not bins[gap]:
                gaps.pop(at)
            per = min(gap // n, left[n])
            full = min(many, left[n] // per)
            put(n, full * per, sequence, per, capacity - gap)
            leave(gap - per * n, sequence, full)
            leave(gap, sequence + full, many - full)
    return placed


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text", most_words: int = MOST_WORDS) -> DataFrame:
    """Tokenise whole texts and cut only those with over ``capacity`` ids; of those, the first piece takes the rest."""
    model = Path(tokenizer_path).read_bytes()

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(model, most_words)
        for batch in bounded(batches):
            ids, starts = encode(batch.column("text"))
            rows: list[tuple[int, int, int, int, int]] = []
            for row, (a, b) in enumerate(zip(starts.tolist(), starts[1:].tolist())):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                at, piece = 0, 0
                while at < len(own):
                    until = (at + capacity) if at else (len(own) - 1) % capacity + 1
                    rows.append((row, piece, at, until - at, zlib.crc32(own[at:until])))
                    at, piece = until, piece + 1
            table = np.array(rows, np.int64).reshape(-1, 5)
            columns = [pa.array(table[:, i]) for i in range(1, 5)]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(table[:, 0])), columns[0].cast(pa.int32()), columns[1], columns[2], columns[3]], ["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.selectExpr(f"`{key}` as id", f"`{text}` as text")
    return rows.mapInArrow(pieces, f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2, key: str = "doc_id", text: str = "text", most_words: int = MOST_WORDS) -> DataFrame:
    """Give each document, or each piece of a longer one, a place in a sequence of at most ``capacity`` ids.

    What goes where follows from the number of pieces of each length, which is at most ``capacity``
    numbers; the driver plans with these alone. Pieces of a length are then numbered, and the
    number says which sequence and offset a piece gets.

    Returns ``key``, ``piece``, ``start`` (the document's ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. A NULL or empty text is a piece of just the end id; repeated rows are packed
    each; an empty table gives no rows; other columns are not read. ``most_words`` bounds the encoded words that
    each Python process keeps.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, end_id, key, text, most_words).withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.createDataFrame(plan_sequences(counts, capacity), PLACEMENT)
    ranked = gapless_rank(pieces.withColumn("shuffled", unit("row")), "shuffled", ["row"], group="length")
    inside = (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank"))
    placed = ranked.alias("p").join(plan.alias("s"), (F.col("p.length") == F.col("s.length")) & inside).withColumn("nth", F.col("rank") - F.col("from_rank"))
    return placed.select(
        F.col("id").alias(key), "piece", "start", "p.length", "ids_crc32",
        F.expr("first_sequence + nth div per_sequence").alias("sequence_id"),
        F.expr("first_offset + (nth % per_sequence) * p.length").cast("long").alias("offset"),
    )

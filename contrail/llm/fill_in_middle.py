"""Rearrange documents for fill-in-the-middle training and put them back together."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import SPACE, bounded, text_bytes

BLOCK_BYTES = 4096


def _characters(data: np.ndarray, before: int) -> np.ndarray:
    """Where code points start: at every byte that doesn't continue one."""
    return (data & 0xC0) != 0x80


def _words(data: np.ndarray, before: int) -> np.ndarray:
    """Where words start; the white space after a word belongs to it, that before the first word stands alone."""
    gap = SPACE[data]
    return ~gap & np.concatenate([[SPACE[before]], gap[:-1]])


def _lines(data: np.ndarray, before: int) -> np.ndarray:
    """Where lines start; a line keeps its line break."""
    return np.concatenate([[before], data[:-1]]) == 10


UNITS: dict[str, Callable[[np.ndarray, int], np.ndarray]] = {"characters": _characters, "words": _words, "lines": _lines}
"""By name: the bytes of a stretch and the byte before it (a line break at the text's start) to a mask of unit starts."""


class TextBlocks:
    """Finds the n-th unit of a text without keeping the places of all units.

    The text is cut into blocks of fixed size. A Fenwick tree over the blocks stores how many
    units and how many code points start in them. A descent by halving steps finds the block
    of a cut and the code points before it; only that block is then read again.
    """

    def __init__(self, data: np.ndarray, unit: str = "characters", block: int = BLOCK_BYTES):
        self.data, self.starts, self.block = data, UNITS[unit], block
        counts = np.zeros((-(-len(data) // block) + 1, 2), np.int64)
        for i in range(len(counts) - 1):
            counts[i + 1] = np.count_nonzero(self._units(i)), np.count_nonzero(_characters(self._bytes(i), 0))
        sums = np.cumsum(counts, axis=0)
        ends = np.arange(len(sums))
        self.tree = sums - sums[ends - (ends & -ends)]
        self.units, self.characters = sums[-1].tolist()

    def _bytes(self, i: int) -> np.ndarray:
        return self.data[i * self.block : (i + 1) * self.block]

    def _units(self, i: int) -> np.ndarray:
        found = self.starts(self._bytes(i), int(self.data[i * self.block - 1]) if i else 10)
        found[0] |= i == 0
        return found

    def cut(self, n: int) -> tuple[int, int]:
        """The byte where unit ``n`` (from 0) starts, or the text's end, and the code points before it."""
        at, left, characters = 0, n, 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step := step >> 1:
            if at + step < len(self.tree) and self.tree[at + step, 0] <= left:
                at += step
                left -= int(self.tree[at, 0])
                characters += int(self.tree[at, 1])
        if at == len(self.tree) - 1:
            return len(self.data), characters
        place = int(np.flatnonzero(self._units(at))[left])
        return at * self.block + place, characters + int(np.count_nonzero(_characters(self._bytes(at)[:place], 0)))


@dataclass(frozen=True)
class MiddleRule:
    """How documents are rearranged.

    ``percent`` of them are cut, the rest stay plain. Of those cut, ``suffix_first`` percent put the suffix
    before the prefix (form ``spm``); the others start with the prefix (``psm``). ``seed`` and a document's key
    alone decide the draws, so a document is cut alike in every run and every partition.
    """

    seed: int = 1
    percent: int = 90
    suffix_first: int = 20
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    unit: str = "characters"

    def apply(self, key: str, raw: bytes, block: int = BLOCK_BYTES) -> tuple[int, str, int | None, int | None, bytes]:
        """Units, form, code points of prefix and middle, and the new text."""
        text = TextBlocks(np.frombuffer(raw, np.uint8), self.unit, block)
        digest = hashlib.sha256(f"{self.seed}:{key}".encode()).hexdigest()
        first, second, chosen, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
        marks = [m.encode() for m in (self.prefix, self.suffix, self.middle)]
        if not raw or chosen % 100 >= self.percent or any(m in raw for m in marks):
            return text.units, "plain", None, None, raw
        low, high = sorted((first % (text.units + 1), second % (text.units + 1)))
        (start, before), (end, upto) = text.cut(low), text.cut(high)
        head, body, tail = marks[0] + raw[:start], marks[2] + raw[start:end], marks[1] + raw[end:]
        if order % 100 < self.suffix_first:
            return text.units, "spm", before, upto - before, tail + head + body
        return text.units, "psm", before, upto - before, head + tail + body


def fill_in_middle(docs: DataFrame, rule: MiddleRule = MiddleRule(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every whole text into prefix, middle and suffix and move the middle to the end.

    Returns ``key``, ``n`` (units of the text), ``form``, ``prefix_chars``, ``middle_chars`` (code points; NULL if
    plain) and ``output`` (the new text), one row for each row of ``docs``. A NULL or empty text, or one that
    already holds a marker, stays plain (NULL becomes empty). Rows with equal keys get the same draws; a NULL key
    counts as an empty one. An empty table gives no rows; other columns are not read. Nothing is shuffled.
    """

    def rearranged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            data, offsets = text_bytes(batch.column("text"))
            raw, ends = data.tobytes(), offsets.tolist()
            keys = batch.column("name").to_pylist()
            rows = [rule.apply(k, raw[a:b]) for k, a, b in zip(keys, ends, ends[1:])]
            n, form, before, middle, output = zip(*rows)
            columns = [batch.column("id"), pa.array(n, pa.int64()), pa.array(form), pa.array(before, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [key, "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.selectExpr(f"`{key}` as id", f"coalesce(cast(`{key}` as string), '') as name", f"`{text}` as text")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(rearranged, f"`{key}` {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column, rule: MiddleRule = MiddleRule()) -> Column:
    """The text before it was rearranged."""
    after = lambda text, mark: F.substr(text, F.instr(text, mark) + len(mark))
    until = lambda text, mark: F.substr(text, F.lit(1), F.instr(text, mark) - 1)
    middle = after(output, rule.middle)
    psm = F.concat(until(after(output, rule.prefix), rule.suffix), middle, until(after(output, rule.suffix), rule.middle))
    spm = F.concat(until(after(output, rule.prefix), rule.middle), middle, until(after(output, rule.suffix), rule.prefix))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)

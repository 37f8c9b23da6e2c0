"""Count a text's tokens with a finite-state transducer compiled from a subword vocabulary."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from contrail.llm.common import bounded, text_bytes

GAP = "▁"
"""What stands for a space inside the vocabulary's pieces."""


class PieceTransducer:
    """A deterministic transducer that reads characters and emits how many tokens they add.

    The merges of byte-pair encoding fix, for every prefix of a word, which piece ends it:
    the one that the encoding would not merge with the piece before it. So a state needs only
    the characters that a longer piece could still take in and, for each place where such a
    piece could begin, the piece that ends there and the tokens counted since. There are
    finitely many such states. They are compiled when first reached, each transition
    with the (possibly negative) number of tokens that it emits, and dropped when they
    exceed ``most_states``.

    A character outside the vocabulary counts one token for each of its UTF-8 bytes.
    """

    def __init__(self, scores: dict[str, float], most_states: int = 300_000):
        if bad := [p for p in scores if GAP in p.lstrip(GAP)]:
            raise ValueError(f"pieces that reach over the start of a word are not supported: {bad[:3]}")
        self.scores, self.most_states = scores, most_states
        self.begins = {p[:n] for p in scores for n in range(1, len(p))}
        self.apart: dict[tuple[str, str], bool] = {}
        self._reset()

    @classmethod
    def from_model(cls, model: bytes) -> PieceTransducer:
        """From a sentencepiece byte-pair model without text normalisation."""
        from sentencepiece import SentencePieceProcessor

        m = SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        return cls({m.id_to_piece(i): m.get_score(i) for i in plain})

    def _reset(self) -> None:
        start = ("", ((0, "", 0),))
        self.states, self.numbers = [start], {start: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the encoding of both pieces together is these two pieces."""
        if not left:
            return True
        known = self.apart.get((left, right))
        if known is None:
            parts = list(left + right)
            while len(parts) > 1:
                pairs = [(self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
                score, at = max(pairs)
                if score == -np.inf:
                    break
                parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
            if len(self.apart) > 300_000:
                self.apart.clear()
            known = self.apart[left, right] = parts == [left, right]
        return known

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        """The state after one more character, and the tokens that it adds."""
        if len(self.states) >= self.most_states:
            here = self.states[state]
            self._reset()
            self.states.append(here)
            self.moves.append({})
            self.numbers[here] = state = len(self.states) - 1
        tail, marks = self.states[state]
        text = tail + char
        piece, added = "", len(char.encode())
        for at, last, count in marks:
            if text[at:] in self.scores and self._stay_apart(last, text[at:]):
                piece, added = text[at:], count + 1
                break
        open_marks = [(at, last, count - added) for at, last, count in marks if text[at:] in self.begins]
        open_marks.append((len(text), piece, 0))
        skip = open_marks[0][0]
        new = (text[skip:], tuple((at - skip, last, count) for at, last, count in open_marks))
        number = self.numbers.get(new)
        if number is None:
            number = self.numbers[new] = len(self.states)
            self.states.append(new)
            self.moves.append({})
        self.moves[state][char] = number, added
        return number, added

    def count(self, word: str) -> int:
        """The tokens of one word with the gap before it."""
        state = total = 0
        for char in word:
            move = self.moves[state].get(char)
            state, added = move or self._compile(state, char)
            total += added
        return total


class TokenCounter:
    """Counts tokens of many texts at once.

    No piece reaches over the start of a word, so a gap after a word brings the transducer
    from every state to the same one: the state map of a word is a constant with a count.
    Such maps compose by addition, and one prefix sum over the words of all texts gives the
    count at every word start. Each different word passes the transducer once.
    """

    def __init__(self, model: bytes, most_words: int = 300_000):
        self.transducer, self.known, self.most_words = PieceTransducer.from_model(model), {}, most_words

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes and tokens of each text; NULL counts as empty."""
        data, offsets = text_bytes(texts)
        sizes = np.diff(offsets)
        if b"\xe2\x96\x81" in data.tobytes():
            data, offsets = text_bytes(pa.compute.replace_substring(texts, GAP, " "))
        lengths = np.diff(offsets) + 1
        starts = np.concatenate([[0], np.cumsum(lengths)])
        spaced = np.full(starts[-1], 32, np.uint8)
        inside = np.ones(starts[-1], bool)
        inside[starts[:-1]] = False
        spaced[inside] = data
        gap = spaced == 32
        begins = gap.copy()
        begins[1:] &= ~gap[:-1]
        begins[starts[:-1]] = True
        at = np.flatnonzero(begins)
        bounds = np.append(at, len(spaced)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(spaced)]).dictionary_encode()
        if len(self.known) > self.most_words:
            self.known.clear()
        counts = np.empty(len(words.dictionary), np.int64)
        for i, word in enumerate(words.dictionary.to_pylist()):
            n = self.known.get(word)
            if n is None:
                n = self.known[word] = self.transducer.count(word.decode().replace(" ", GAP))
            counts[i] = n
        scan = np.concatenate([[0], np.cumsum(counts[words.indices.to_numpy()])])
        edges = np.searchsorted(at, starts)
        return sizes, np.where(sizes > 0, np.diff(scan[edges]), 0)


@lru_cache(maxsize=1)
def token_counter(model: bytes) -> TokenCounter:
    """The counter of this Python process; later tasks use the words and states that earlier ones met."""
    return TokenCounter(model)


def count_tokens(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text", limit: int = 4096) -> DataFrame:
    """Tokens of every whole text, as the sentencepiece model at ``model_path`` splits it.

    Returns ``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens), one row for
    each row of ``docs``, repeated rows included. A NULL or empty text has no tokens; an empty
    table gives no rows; other columns are not read. Nothing is shuffled.
    """
    model = Path(model_path).read_bytes()

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(model)
        for batch in bounded(batches):
            sizes, tokens = counter(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)], [key, "n_bytes", "n_tokens", "over_limit"])

    rows = docs.selectExpr(f"`{key}` as id", f"`{text}` as text")
    return rows.mapInArrow(counted, f"`{key}` {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean")

"""Token ids of whole texts under a byte-level vocabulary, for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from contrail.llm.common import text_bytes

CONTRACTIONS = ("'s", "'t", "'m", "'d", "'re", "'ve", "'ll")
"""Endings that the split pattern of byte-level vocabularies takes off a word."""

LETTER, NUMBER, OTHER, BLANK = 1, 2, 3, 4


MOST_WORDS = 700_000
"""Encoded pre-tokens that a Python process keeps, in about 0.4 GB; with 200,000 it takes half of that and a third more time."""


class TokenIds:
    """The ids that a tokenizers file gives for texts, without added special tokens.

    Texts are cut into the vocabulary's pre-tokens (runs of letters, numbers or signs with the
    space before them, and white space) by array operations over all characters; the class of
    each character is asked of the file's own pre-tokenizer. Each different pre-token is then
    encoded once by the library. Texts that hold a special token's string go to the library whole.
    """

    def __init__(self, tokenizer: bytes, most_words: int = MOST_WORDS):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer.decode())
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.classes = np.zeros(0x110000, np.uint8)
        self.most_words = most_words
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(1 << 16, np.uint16 if self.library.get_vocab_size() <= 1 << 16 else np.uint32), [0]

    def _class(self, char: str) -> int:
        together = lambda before: len(self.library.pre_tokenizer.pre_tokenize_str(before + char)) == 1
        return LETTER if together("a") else NUMBER if together("1") else OTHER if together("!") else BLANK

    def _starts(self, codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Where pre-tokens start. codes: all characters; edges: where texts start."""
        for code in np.flatnonzero(np.bincount(codes, minlength=1)):
            if not self.classes[code]:
                self.classes[code] = self._class(chr(code)) if not 0xD800 <= code < 0xE000 else OTHER
        kind = self.classes[codes]
        n = len(codes)
        first = np.zeros(n + 1, bool)
        first[edges] = True
        before = np.concatenate([[0], kind[:-1]])
        before[first[:-1]] = 0
        after = np.append(kind[1:], 0)
        after[first[1:]] = 0
        starts = kind != before
        blank = kind == BLANK
        # White space before a word leaves its last character: a space joins the word, others stand alone.
        last = blank & (after != BLANK) & (after != 0)
        starts |= last
        joins = last & (codes == 32)
        starts[1:] &= ~joins[:-1] | first[1:-1]
        starts[first[:-1]] = True
        # An apostrophe that starts a pre-token of its own takes a contraction's letters with it.
        quotes = np.flatnonzero((codes == 39) & starts & (after == LETTER))
        text = {39: "'"}
        done = -1
        for at in quotes:
            if at < done:
                continue
            stop = at + 1
            while stop < min(n, at + 3) and not first[stop]:
                stop += 1
            near = "".join(text.get(c) or chr(c) for c in codes[at:stop])
            size = next((len(c) for c in CONTRACTIONS if near.startswith(c)), 0)
            if size:
                starts[at + 1 : at + size] = False
                if at + size < n:
                    starts[at + size] |= not first[at + size] and kind[at + size] == LETTER
                done = at + size
        return starts

    def _encode(self, words: list[bytes]) -> None:
        """Have the library encode new pre-tokens and keep their ids."""
        for at in range(0, len(words), 2048):
            part = words[at : at + 2048]
            got = self.library.encode([w.decode() for w in part], is_pretokenized=True, add_special_tokens=False)
            ids, owner = np.array(got.ids), np.array(got.word_ids)
            sizes = np.bincount(owner, minlength=len(part))
            start = self.ends[-1]
            while start + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[start : start + len(ids)] = ids
            self.known.update(zip(part, range(len(self.ends) - 1, len(self.ends) - 1 + len(part))))
            self.ends.extend((start + np.cumsum(sizes)).tolist())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids start (one more for the end). NULL counts as empty."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        raw = data.tobytes()
        if any(s.encode() in raw for s in self.special):
            return self._whole(raw, offsets)
        codes = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        edges = np.searchsorted(lead, offsets)
        at = lead[self._starts(codes, edges)]
        bounds = np.append(at, len(data)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(raw)]).dictionary_encode()
        if len(self.known) > self.most_words:
            self._forget()
        distinct = words.dictionary.to_pylist()
        self._encode([w for w in distinct if w not in self.known])
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        ends = np.array(self.ends)
        sizes = ends[place + 1] - ends[place]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        take = np.arange(starts[-1]) + np.repeat(ends[place] - starts[:-1], sizes)
        return self.ids[take].astype(np.uint32), starts[np.searchsorted(at, offsets)]

    def _whole(self, raw: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, starts = [], [0]
        for a, b in zip(offsets, offsets[1:]):
            text = raw[a:b]
            if any(s.encode() in text for s in self.special):
                own = np.array(self.library.encode(text.decode(), add_special_tokens=False).ids, np.uint32)
            else:
                own = self(pa.array([text.decode()]))[0]
            ids.append(own)
            starts.append(starts[-1] + len(own))
        return np.concatenate(ids), np.array(starts)


@lru_cache(maxsize=1)
def token_ids(tokenizer: bytes, most_words: int = MOST_WORDS) -> TokenIds:
    """The encoder of this Python process; later tasks use what earlier ones have encoded."""
    return TokenIds(tokenizer, most_words)

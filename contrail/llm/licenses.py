"""Find licence notices and identifier tags in texts and evaluate licence expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from contrail.llm.common import bounded

BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
"""Phrases whose places are counted, with their labels."""

PUBLISHED = "as published by the free software foundation"
NOTICES = {
    **{f"gnu general public license {words}version {n}": f"gpl-{n}.0" for words in ("", f"{PUBLISHED} ", f"{PUBLISHED} either ") for n in (1, 2, 3)},
    **{f"version {n} of the gnu general public license": f"gpl-{n}.0" for n in (1, 2, 3)},
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
}
"""Further notice phrases, which add labels only."""

RESERVED = "all rights reserved"
"""Means a proprietary text only where no licence is stated: the headers of many free licences hold it too."""

SAME = {"apache-2.0": "apache-2"}
"""Names in expressions of licences that have a label already."""

TAG = "spdx license identifier"

REUSABLE = {"mit", "apache-2", "bsd", "bsd-2-clause", "bsd-3-clause", "isc", "zlib", "unlicense", "cc0-1.0", "cc-by", "cc-by-4.0", "mpl-2.0"}
"""Licences whose texts may be reused freely. An exception (``with``) only adds to what a licence allows."""

_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.I | re.A)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_RANK = {"or": 1, "and": 2, "with": 3}


def evaluate(expression: str, reusable: set[str] = REUSABLE) -> tuple[set[str], bool] | None:
    """The licences that an expression names and whether it allows free reuse; None if it is malformed.

    ``with`` binds closest, then ``and``, then ``or``; parentheses group. The expression ends at the
    first word that cannot continue it, so a comment's end or a sentence may follow.
    """
    values: list[tuple[set[str], bool]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, (names, right), (others, left) = waiting.pop(), values.pop(), values.pop()
        allowed = left if operator == "with" else left and right if operator == "and" else left or right
        values.append((others if operator == "with" else others | names, allowed))

    operand = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if operand and word == "(":
            waiting.append(word)
        elif operand and word not in _RANK and word != ")":
            name = SAME.get(word.rstrip("."), word.rstrip("."))
            values.append(({name}, name in reusable))
            operand = False
        elif not operand and word in _RANK:
            while waiting and waiting[-1] != "(" and _RANK[waiting[-1]] >= _RANK[word]:
                apply()
            waiting.append(word)
            operand = True
        elif not operand and word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    if operand or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


class Scanner:
    """One pass over a text's words finds all phrases at once."""

    def __init__(self) -> None:
        import ahocorasick

        self.phrases = ahocorasick.Automaton()
        for phrase in [*BASE_PHRASES, *NOTICES, RESERVED, TAG]:
            self.phrases.add_word(f" {phrase} ", phrase)
        self.phrases.make_automaton()

    def __call__(self, text: str | None) -> tuple:
        """Words, base places, first and last place, base labels, all labels and score of one text."""
        raw = (text or "").encode()
        words = raw.translate(_WORDS).split()
        line = f" {b' '.join(words).decode()} "
        places, base, labels, reusable, tagged, reserved, seen, at = [], set(), set(), [], False, False, 0, 0
        for end, phrase in self.phrases.iter(line):
            start = end - len(phrase) - 1
            if phrase in (TAG, RESERVED):
                tagged, reserved = tagged or phrase == TAG, reserved or phrase == RESERVED
                continue
            label = BASE_PHRASES.get(phrase) or NOTICES[phrase]
            labels.add(label)
            reusable.append(label in REUSABLE)
            if phrase in BASE_PHRASES:
                seen, at = (seen + line.count(" ", at, start), start) if start >= at else (line.count(" ", 0, start), start)
                places.append(seen)
                base.add(label)
        if tagged:
            for expression in _EXPRESSION.findall(text):
                if found := evaluate(expression):
                    labels |= found[0]
                    reusable.append(found[1])
        if reserved and not labels:
            labels.add("proprietary")
        score = sum(reusable) / len(reusable) if reusable else 0.0
        return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score


FOUND = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(), "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence evidence in every whole text, one row for each row of ``docs``.

    A-Z are lower-cased; words are runs of letters, digits and characters beyond ASCII.
    ``n_base``, ``first_word`` and ``last_word`` count and place the base phrases (words from 0);
    ``base_labels`` and ``labels`` are distinct, sorted and joined by commas. Labels of tagged
    expressions are the licence names in them. ``score`` is the share of the text's statements
    that allow free reuse, 0 without any. A NULL or empty text has no words; a malformed
    expression adds nothing; an empty table gives no rows; other columns are not read.
    """

    def scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = Scanner()
        for batch in bounded(batches):
            columns = zip(*(scan(t.as_py()) for t in batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, FOUND.values()))], [key, *FOUND])

    rows = docs.selectExpr(f"`{key}` as id", f"`{text}` as text")
    kinds = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return rows.mapInArrow(scanned, f"`{key}` {rows.schema['id'].dataType.simpleString()}, {kinds}")

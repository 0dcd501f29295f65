"""Find licence notices and evaluate licence expressions in texts."""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.texts import portions, whole_texts

#: Notices whose every place is counted.
COUNTED = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Further notices; they add labels only.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2": "mpl-2",
    "eclipse public license": "epl",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
    "cc by 4 0": "cc-by",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "all rights reserved": "proprietary",
}

#: Tags that a licence expression follows.
TAGS = ("spdx-license-identifier:", "license-expression:")

#: How much each licence restricts reuse of a text, from 0 (free) to 1.
#: Expressions may name these and any whose name starts with ``licenseref-``.
RESTRICTION = {
    "unlicense": 0.0, "0bsd": 0.0, "wtfpl": 0.0, "zlib": 0.1, "bsl-1": 0.1, "postgresql": 0.1, "python-2": 0.1,
    "ofl-1.1": 0.3, "artistic-2": 0.4, "mpl-1.1": 0.4, "cddl-1": 0.4, "epl-1": 0.4, "epl-2": 0.4,
    "cc0": 0.0, "mit": 0.1, "bsd": 0.1, "isc": 0.1, "apache-2": 0.1, "cc-by": 0.2,
    "mpl-2": 0.4, "epl": 0.4, "lgpl": 0.5, "lgpl-2": 0.5, "lgpl-3": 0.5,
    "gpl-2": 0.7, "gpl-3": 0.7, "cc-by-sa": 0.7, "agpl": 0.8, "agpl-3": 0.8,
    "cc-by-nd": 0.9, "cc-by-nc": 0.9, "proprietary": 1.0,
}
UNKNOWN = 0.6

# Control characters, punctuation and upper case of ASCII: what isn't a letter or digit parts words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_TOKEN = re.compile(r"[^\S\n]*([()]|[a-z0-9][a-z0-9.+-]*)")
_PRIORITY = {"or": 1, "and": 2, "with": 3}


@dataclass(frozen=True)
class Licence:
    """What an expression comes to: the licences it names and how much it restricts."""

    labels: frozenset
    restriction: float


def label_of(name: str) -> str:
    """The label of an identifier: gpl-3.0-or-later is gpl-3, cc-by-nc-4.0 is cc-by-nc."""
    name = re.sub(r"(-only|-or-later|\+)$", "", name)
    name = re.sub(r"(\.0)+$", "", name)
    if name.startswith("cc-"):
        name = re.sub(r"-[0-9.]+$", "", name)
    return "bsd" if name.startswith("bsd-") else "cc0" if name.startswith("cc0") else name


def _apply(operator: str, a: Licence, b: Licence) -> Licence:
    if operator == "with":  # an exception lifts part of the duties and is no licence itself
        return Licence(a.labels, a.restriction / 2)
    pick = min if operator == "or" else max  # the reader may choose, or has to follow both
    return Licence(a.labels | b.labels, pick(a.restriction, b.restriction))


def evaluate(expression: str) -> Licence | None:
    """What a lower-case expression comes to; None if it names no licence."""
    return parsed(expression)[0]


def parsed(text: str, at: int = 0) -> tuple[Licence | None, int]:
    """Evaluate the and/or/with expression at a place of a text, and find its end.

    Two stacks hold operators and values. The expression ends with its line, or
    where the text stops being one. Missing brackets count as given at the end.
    """
    values: list[Licence] = []
    operators: list[str] = []

    def reduce_to(priority: int) -> None:
        while operators and _PRIORITY.get(operators[-1], 0) >= priority and len(values) > 1:
            b, a = values.pop(), values.pop()
            values.append(_apply(operators.pop(), a, b))

    want_value = True
    while found := _TOKEN.match(text, at):
        token = found[1]
        if token == "(" and want_value:
            operators.append(token)
        elif token == ")" and not want_value and "(" in operators:
            reduce_to(1)
            operators.pop()
        elif token in _PRIORITY and not want_value:
            reduce_to(_PRIORITY[token])
            operators.append(token)
            want_value = True
        elif token not in _PRIORITY and token not in "()" and want_value:
            label = label_of(token.rstrip("."))
            exception = bool(operators) and operators[-1] == "with"
            if not (exception or label in RESTRICTION or label.startswith("licenseref-")):
                break
            values.append(Licence(frozenset([label]), RESTRICTION.get(label, UNKNOWN)))
            want_value = False
        else:
            break
        at = found.end()
    if want_value and operators:  # an operator without its right side
        while operators and operators[-1] == "(":
            operators.pop()
        if operators:
            operators.pop()
    operators = [o for o in operators if o != "("]
    reduce_to(1)
    return (values[0] if values else None), at


@functools.cache
def _automaton(phrases: tuple[str, ...]):
    found = ahocorasick.Automaton()
    for phrase in phrases:
        found.add_word(phrase, phrase)
    found.make_automaton()
    return found


@functools.cache
def _phrases():
    tags = tuple(" " + " ".join(re.findall("[a-z0-9]+", t)) + " " for t in TAGS)
    return _automaton(tuple(f" {p} " for p in (*COUNTED, *NOTICES)) + tags)


def scan(text: str) -> tuple[int, list[int], set[str], set[str], list[str], float]:
    """Words, places of counted notices, their labels, all labels, expressions and restriction of a text."""
    words = text.encode().translate(_WORDS).split()
    spaced = f" {b' '.join(words).decode()} "
    places, counted, labels, tagged, restriction = [], set(), set(), False, 0.0
    at = word = 0
    for end, phrase in _phrases().iter(spaced):
        name = phrase.strip()
        label = COUNTED.get(name) or NOTICES.get(name)
        if label is None:
            tagged = True
            continue
        labels.add(label)
        restriction = max(restriction, RESTRICTION[label])
        if name in COUNTED:
            start = end - len(phrase) + 1
            word += spaced.count(" ", at, start) if start >= at else -spaced.count(" ", start, at)
            at = start
            places.append(word)
            counted.add(label)
    expressions = []
    if tagged:
        lower = text.lower()
        for end, _ in _automaton(TAGS).iter(lower):
            found, stop = parsed(lower, end + 1)
            if found:
                expressions.append(lower[end + 1:stop].strip())
                labels |= found.labels
                restriction = max(restriction, found.restriction)
    return len(words), places, counted, labels, expressions, restriction


def find_licences(documents: DataFrame) -> DataFrame:
    """Licence notices in each whole text; a null text is empty.

    Words are runs of letters and digits (and any character beyond ASCII), and
    a notice is its words in sequence, whatever stands between them. An
    automaton finds all notices in one pass. Where it meets an identifier tag,
    the expression after it is evaluated.

    Returns doc_id, n_words, n_base (places of counted notices), first_word
    and last_word (the smallest and largest such place, null without any),
    base_labels and labels (distinct, sorted, comma-joined), expressions, and
    score: how much the licences found restrict reuse, 0 without any. Repeated
    rows and rows without a doc_id are looked at like any other.
    """
    def run(batches):
        for batch in portions(batches):
            found = [scan(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_words": pa.array([f[0] for f in found], pa.int64()),
                "n_base": pa.array([len(f[1]) for f in found], pa.int64()),
                "first_word": pa.array([min(f[1], default=None) for f in found], pa.int64()),
                "last_word": pa.array([max(f[1], default=None) for f in found], pa.int64()),
                "base_labels": pa.array([",".join(sorted(f[2])) for f in found], pa.string()),
                "labels": pa.array([",".join(sorted(f[3])) for f in found], pa.string()),
                "expressions": pa.array([f[4] for f in found], pa.list_(pa.string())),
                "score": pa.array([f[5] for f in found], pa.float64())})

    return whole_texts(documents).mapInArrow(
        run, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
             "base_labels string, labels string, expressions array<string>, score double")

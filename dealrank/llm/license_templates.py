"""License notices found by templates with optional and replaceable regions.

A template is the notice's wording with two kinds of markup: ``[...]`` holds
words that may be missing, and ``{n}`` stands for one to ``n`` words of any
kind.  It is compiled into an automaton over words.  A text matches where the
automaton accepts consecutive words, so all other wording must be there exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealrank.llm.bytewords import ALNUM, Words, hash_words, split, text_slices
from dealrank.session import ship_package

#: Phrases that are reported wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices by SPDX-style label.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license [version] 2.0",
    "cc-by-4.0": "licensed under [a] [the] [creative commons] cc by 4.0",
    "cc-by-nc-4.0": "licensed under [a] [the] [creative commons] cc by nc 4.0",
    "cc-by-sa-4.0": "licensed under [a] [the] [creative commons] cc by sa 4.0",
    "gpl-2.0": "licensed under the [gnu] general public license [version] 2 [.0]",
    "gpl-3.0": "licensed under the [gnu] general public license [version] 3 [.0]",
    "mit": "released under the mit license",
    "mit-terms": "permission is hereby granted free of charge to any person obtaining a copy of {6} and associated documentation files",
    "bsd-terms": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "copyright": "copyright [c] {8} all rights reserved",
}

ANY = None


def parse(template: str) -> list[tuple]:
    """Steps of a template: ``("word", w)``, ``("optional", [w, ...])`` or ``("any", n)``."""
    steps: list[tuple] = []
    for optional, wild, plain in re.findall(r"\[([^\]]*)\]|\{(\d+)\}|([^\[\]{}]+)", template):
        if optional:
            steps.append(("optional", re.findall(r"[0-9a-z]+", optional)))
        elif wild:
            steps.append(("any", int(wild)))
        else:
            steps += [("word", w) for w in re.findall(r"[0-9a-z]+", plain)]
    return steps


class Automaton:
    """Sets of states over word hashes; state ``i`` has edges ``(word or ANY, next state)`` and free moves."""

    def __init__(self, template: str):
        self.edges: list[list[tuple]] = [[]]
        self.free: list[list[int]] = [[]]
        at = 0
        for kind, value in parse(template):
            if kind == "word":
                at = self._edge(at, value)
            elif kind == "optional":
                start = at
                for word in value:
                    at = self._edge(at, word)
                self.free[start].append(at)
            else:
                middle = [at := self._edge(at, ANY) for _ in range(value)]
                for state in middle[:-1]:
                    self.free[state].append(at)
        self.accept = at
        self.edges = [[(word_hash(w) if w is not ANY else ANY, to) for w, to in out] for out in self.edges]

    def _edge(self, at: int, word: str | None) -> int:
        self.edges.append([])
        self.free.append([])
        self.edges[at].append((word, len(self.edges) - 1))
        return len(self.edges) - 1

    def _closed(self, states: set[int]) -> set[int]:
        pending = list(states)
        while pending:
            for to in self.free[pending.pop()]:
                if to not in states:
                    states.add(to)
                    pending.append(to)
        return states

    def first_words(self) -> set[int]:
        return {word for state in self._closed({0}) for word, _ in self.edges[state]}

    def matches(self, hashes: list[int]) -> int:
        """Length of the shortest match at the start of ``hashes``, or 0."""
        states = self._closed({0})
        for n, seen in enumerate(hashes, 1):
            states = self._closed({to for state in states for word, to in self.edges[state] if word is ANY or word == seen})
            if self.accept in states:
                return n
            if not states:
                return 0
        return 0


def word_hash(word: str) -> int:
    body = np.frombuffer(word.encode(), np.uint8)
    whole = Words(np.zeros(1, np.int64), np.array([len(body)]), np.array([0, 1]))
    return int(hash_words(body, whole)[0])


@lru_cache(1)
def _compiled() -> tuple[list, list]:
    phrases = [(label, np.array([word_hash(w) for w in phrase.split()], np.uint64)) for phrase, label in PHRASES.items()]
    return phrases, [(label, Automaton(template)) for label, template in TEMPLATES.items()]


#: No template spans more words.
LONGEST = 64
_FIELDS = ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    phrases, templates = _compiled()
    for batch in batches:
        rows: list[tuple] = []
        for _, _, body, offsets in text_slices(batch.column(1)):
            words = split(body, offsets, ALNUM)
            hashes = hash_words(body, words)
            first = words.first
            places: dict[int, list[int]] = {}
            base: dict[int, set[str]] = {}
            more: dict[int, set[str]] = {}
            for label, phrase in phrases:
                n = len(phrase)
                at = np.flatnonzero(hashes[: max(0, len(hashes) - n + 1)] == phrase[0])
                for i in range(1, n):
                    at = at[hashes[at + i] == phrase[i]]
                row = np.searchsorted(first, at, "right") - 1
                for r, place in zip(row.tolist(), at.tolist()):
                    if place + n <= first[r + 1]:
                        places.setdefault(r, []).append(place - int(first[r]))
                        base.setdefault(r, set()).add(label)
            for label, automaton in templates:
                at = np.flatnonzero(np.isin(hashes, np.array(list(automaton.first_words()), np.uint64)))
                row = np.searchsorted(first, at, "right") - 1
                for r, place in zip(row.tolist(), at.tolist()):
                    if label not in more.get(r, ()) and automaton.matches(hashes[place : min(place + LONGEST, first[r + 1])].tolist()):
                        more.setdefault(r, set()).add(label)
            for r, n in enumerate(np.diff(first).tolist()):
                own, found = places.get(r), base.get(r, set())
                whole = more.get(r, set())
                score = 1.0 if whole else 0.5 if found else 0.0
                rows.append((n, len(own or ()), min(own) if own else None, max(own) if own else None, ",".join(sorted(found)), ",".join(sorted(found | whole)), score))
        columns = zip(*rows) if rows else [()] * 7
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], _FIELDS)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License phrases and notices of every row of ``docs``.

    Words are runs of ASCII letters and digits and of characters beyond ASCII,
    lower-cased (A-Z).  ``n_base`` counts the places of ``PHRASES``;
    ``first_word`` and ``last_word`` are the first and last of them, null
    without any.  ``labels`` adds the templates that match.  ``score`` is 1 when
    a whole notice matches, 0.5 with a bare phrase and else 0.  Null and empty
    texts have no words.  Ids may be null or repeat; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return rows.mapInArrow(_scan, schema).withColumnRenamed("id", id_col)

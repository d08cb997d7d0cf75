"""Licence scans: which licence texts stand in a document, found by matching statistics over known notices.

One suffix automaton accepts every word sequence of all notices.  A document's words run through it; long matches
that follow one another in the same notice are chained into the stretch of it that the document holds.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patlink.llm.batches import add_columns

# Lower-case words: everything but ASCII punctuation, white space and control characters.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Phrases whose every occurrence is reported, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices as authors put them into files, by label.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License."],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
        "This software is released under the BSD License"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License",
              "Licensed under CC BY 4.0"],
    "cc-by-nc": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                 "Licensed under CC BY-NC 4.0"],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "This work is licensed under the GNU General Public License, version 3"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
        "Released under the MIT License"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
            "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/"],
}

LEAST_MATCH = 3      # words of a match that counts
LEAST_COVER = 0.6    # share of a notice that gives its label
LARGEST_GAP = 12     # words between two matches of a chain
PLACES = "array<struct<label: string, notice: int, first_word: long, last_word: long, share: double>>"


def words(text: str) -> list[bytes]:
    return WORD.findall(text.encode("utf-8", "surrogatepass").lower())


class Notices:
    """The automaton of all notices; a state knows one place where its words end in each notice that has them."""

    def __init__(self, notices: dict[str, list[str]], phrases: dict[str, str]):
        texts = [(label, words(text)) for label, group in sorted(notices.items()) for text in group]
        known = sorted({w for _, text in texts for w in text} | {w for p in phrases for w in words(p)})
        self.codes = {word: i + 1 for i, word in enumerate(known)}
        self.phrases = [([self.codes[w] for w in words(p)], label) for p, label in phrases.items()]
        self.labels = [label for label, _ in texts]
        self.sizes = [len(text) for _, text in texts]
        self.edges: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        for number, (_, text) in enumerate(texts):
            last = 0
            for place, word in enumerate(text):
                last = self._extend(last, self.codes[word])
                self.ends[last].setdefault(number, place)
        for state in sorted(range(1, len(self.edges)), key=self.length.__getitem__, reverse=True):
            for number, place in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, place)

    def _twin(self, at: int, code: int) -> int:
        """The state reached from ``at``, split off if it also stands for longer word sequences."""
        target = self.edges[at][code]
        if self.length[target] == self.length[at] + 1:
            return target
        twin = len(self.edges)
        self.edges.append(dict(self.edges[target]))
        self.ends.append({})
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[target])
        self.link[target] = twin
        while at >= 0 and self.edges[at].get(code) == target:
            self.edges[at][code] = twin
            at = self.link[at]
        return twin

    def _extend(self, last: int, code: int) -> int:
        if code in self.edges[last]:  # another notice has this sequence already
            return self._twin(last, code)
        state, at = len(self.edges), last
        self.edges.append({})
        self.ends.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        while at >= 0 and code not in self.edges[at]:
            self.edges[at][code] = state
            at = self.link[at]
        if at >= 0:
            self.link[state] = self._twin(at, code)
        return state

    def matches(self, codes: list[int], first: int) -> list[tuple[int, int, int, int]]:
        """Maximal matches in a run of known words: (notice, start there, start in the document, words)."""
        found, state, size = [], 0, 0

        def keep(end: int) -> None:
            if size >= LEAST_MATCH:
                for number, place in self.ends[state].items():
                    found.append((number, place - size + 1, first + end - size, size))

        for i, code in enumerate(codes):
            if code not in self.edges[state]:
                keep(i)
                while state > 0 and code not in self.edges[state]:
                    state = self.link[state]
                    size = self.length[state]
            if code in self.edges[state]:
                state, size = self.edges[state][code], size + 1
        keep(len(codes))
        return found

    def chains(self, matches: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, float]]:
        """Chains of matches in a notice's order: (notice, first and last word in the document, share of the notice)."""
        done: list[tuple[int, int, int, int]] = []
        open_chains: dict[int, tuple[int, int, int, int]] = {}  # notice: end there, first word, end, words so far
        for number, start, place, size in sorted(matches, key=lambda m: (m[2], m[1])):
            end, first, at, held = open_chains.get(number, (0, place, place, 0))
            if place - at > LARGEST_GAP or start + size <= end:
                done.append((number, first, at, held))
                end, first, held = 0, place, 0
            held += start + size - max(start, end if held else 0)
            open_chains[number] = (start + size, first, place + size, held)
        done += [(number, first, at, held) for number, (_, first, at, held) in open_chains.items()]
        return sorted((number, first, at - 1, min(1.0, held / self.sizes[number])) for number, first, at, held in done)

    def scan(self, text: str) -> tuple:
        found = words(text)
        codes = np.fromiter(map(self.codes.get, found, repeat(0)), np.int32, len(found))
        places, labels = [], set()
        for phrase, label in self.phrases:
            here = np.ones(max(0, len(codes) - len(phrase) + 1), bool)
            for i, code in enumerate(phrase):
                here &= codes[i:i + len(here)] == code
            if here.any():
                places.append(np.flatnonzero(here))
                labels.add(label)
        known = np.flatnonzero(np.diff(np.concatenate(([0], codes > 0, [0]))))
        matches = []
        for low, high in known.reshape(-1, 2)[np.diff(known.reshape(-1, 2))[:, 0] >= LEAST_MATCH].tolist():
            matches += self.matches(codes[low:high].tolist(), low)
        chains = self.chains(matches)
        more = labels | {self.labels[number] for number, _, _, share in chains if share >= LEAST_COVER}
        starts = np.concatenate(places) if places else None
        return (len(found), sum(map(len, places)), None if starts is None else int(starts.min()),
                None if starts is None else int(starts.max()), ",".join(sorted(labels)), ",".join(sorted(more)),
                max((share for *_, share in chains), default=0.0),
                [{"label": self.labels[number], "notice": number - self.labels.index(self.labels[number]),
                  "first_word": first, "last_word": last, "share": share} for number, first, last, share in chains])


MOST_WORDS = 2_000_000  # of all notices together: the automaton goes to every worker


@lru_cache(maxsize=1)
def known_notices(texts: tuple[tuple[str, tuple[str, ...]], ...] | None = None) -> Notices:
    return Notices(NOTICES if texts is None else dict(texts), PHRASES)


def read_notices(table: DataFrame, label: str = "label", text: str = "text") -> dict[str, list[str]]:
    """Licence texts from a table with one text a row, for ``scan_licenses``; rows without label or words are left out.

    Full licences can be given whole.  A table of more than MOST_WORDS words is refused, as every worker holds all.
    """
    rows = table.select(F.col(label).alias("label"), F.col(text).alias("text")).where("label is not null").distinct()
    found: dict[str, list[str]] = {}
    size = 0
    for row in rows.orderBy("label", "text").toLocalIterator():
        if count := len(words(row["text"] or "")):
            found.setdefault(row["label"], []).append(row["text"])
            size += count
        if size > MOST_WORDS:
            raise ValueError(f"the licence texts have more than {MOST_WORDS} words")
    return found


def scan_licenses(docs: DataFrame, text: str = "text", places: str | None = None,
                  notices: dict[str, list[str]] | None = None) -> DataFrame:
    """``docs`` with what the whole text holds of known licences; a null text counts as empty.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, first and last place (from 0, else null) of
    the phrases in PHRASES; ``base_labels``: their labels; ``labels``: these and the labels of notices held to at
    least LEAST_COVER; ``score``: the largest share of one notice.  Labels are sorted and joined by commas.
    ``places`` names one more column, with every stretch of a notice that the text holds: its label, which of the
    label's NOTICES it is, its first and last word in the text (from 0), and the share of the notice.
    ``notices`` takes the place of NOTICES: texts by label, such as the full licences that ``read_notices`` reads.
    """
    given = None if notices is None else tuple((label, tuple(texts)) for label, texts in sorted(notices.items()))
    names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", places)

    def compute(texts: list) -> dict:
        rows = [known_notices(given).scan(x or "") for x in texts]
        return dict(zip(names, zip(*rows))) if rows else {name: [] for name in names}

    return add_columns(docs, text, "n_words long, n_base long, first_word long, last_word long, "
                                   "base_labels string, labels string, score double"
                       + (f", `{places}` {PLACES}" if places else ""), compute)

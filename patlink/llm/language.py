"""Language identification by cross-parsing: which language's text describes a document in the fewest phrases.

A suffix automaton of sample text per language accepts every substring of that sample.  A document is read
through it greedily: each phrase is the longest match that begins where the last one ended.  The language whose
sample needs the fewest phrases, weighted by the bits that name a place in the sample, wins.
"""

from __future__ import annotations

from functools import lru_cache
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patlink.llm.batches import add_columns, forget_others

SLOTS = 64            # snippets learned per language at most
SNIPPET_CHARS = 256   # characters of each
BLOCK = 256           # letters parsed in one go; a phrase ends where a block does
END = "\udfff"        # separates texts; cannot occur in one
PAD, GAP, OTHER = 0, 1, 2  # codes for filling, for a run of characters that are no letters, for unseen letters
SINGLE = 250          # letters with a code of their own; if there are more, the later ones are spelled with two codes


def reference_texts(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    slots: int = SLOTS, chars: int = SNIPPET_CHARS) -> tuple[tuple[str, str], ...]:
    """Sample text per language: ``slots`` snippets of at most ``chars`` characters, whatever the corpus holds.

    Keys are hashed into slots, and the best snippet of each slot stays (the longest, then by hash), so the
    choice follows from the rows alone.  Rows without a language, or whose text is null or blank, are left out.
    """
    code = F.xxhash64(F.col(key).cast("string"))
    snippet = F.substring(F.col(text), 1, chars)
    rank = F.length(snippet) * F.lit(1 << 32) + F.pmod(F.shiftright(code, 8), F.lit(1 << 32))
    rows = (labelled.where(F.col(lang).isNotNull() & (F.trim(F.col(text)) != ""))
            .select(F.col(lang).cast("string").alias("lang"), F.pmod(code, F.lit(slots)).alias("slot"),
                    snippet.alias("snippet"), rank.alias("rank"))
            .groupBy("lang", "slot").agg(F.max_by("snippet", F.struct("rank", "snippet")).alias("snippet"))
            .collect())
    found: dict[str, list[str]] = {}
    for row in sorted(rows):
        found.setdefault(row["lang"], []).append(row["snippet"])
    return tuple((name, "\n".join(parts)) for name, parts in sorted(found.items()))


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``codes``; state 0 is the start."""
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        state = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in edges[at]:
            edges[at][code] = state
            at = link[at]
        if at >= 0:
            target = edges[at][code]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                twin = len(edges)
                edges.append(dict(edges[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = twin
                while at >= 0 and edges[at].get(code) == target:
                    edges[at][code] = twin
                    at = link[at]
        last = state
    return edges


class Parser:
    """The automata of all languages in one table of steps, read by many blocks of text at once."""

    def __init__(self, references: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in references]
        letters = np.array(sorted({ord(c) for _, text in references for c in text.lower() if c.isalpha()}), np.int64)
        self.codes = np.full(0x110000, GAP, np.uint16)
        self.codes[[i for i in range(0x110000) if chr(i).isalpha()]] = OTHER
        # The second code of a letter, or PAD.  Two codes are two digits, which are no letter's own code.
        self.second = np.zeros(0x110000, np.uint16)
        digits = isqrt(len(letters)) + 1 if len(letters) > SINGLE else 0
        single = max(0, SINGLE - digits) if digits else len(letters)
        spelled = np.arange(len(letters) - single)
        self.codes[letters[:single]] = np.arange(single) + OTHER + 1
        if digits:
            self.codes[letters[single:]] = spelled // digits + single + OTHER + 1
            self.second[letters[single:]] = spelled % digits + single + OTHER + 1
        width, tables, self.starts, self.bits, rows = single + digits + OTHER + 1, [], [], [], 0
        for _, text in references:
            codes = self.letters(text)[0]
            edges = suffix_automaton(codes.tolist())
            follow = np.full((len(edges), width), -1, np.int64)
            for state, step in enumerate(edges):
                follow[state, list(step)] = list(step.values())
            # No way on: the phrase ends, and the next one begins with this letter, if the sample has it at all.
            missing, fresh = follow < 0, follow[0]
            target = np.where(missing, np.maximum(fresh, 0), follow)
            ended = np.where(missing, 1 + (fresh < 0), 0)
            ended[0, fresh < 0] = 1
            target[:, PAD], ended[:, PAD] = np.arange(len(edges)), 0
            tables.append((((target + rows) * width) << 2 | ended).astype(np.int64).ravel())
            self.starts.append(rows * width)
            self.bits.append(np.log2(len(codes) + 2))
            rows += len(edges)
        self.table = np.concatenate(tables) if tables else np.zeros(0, np.int64)

    def letters(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the letters of texts that END separates, with one GAP for all between words; and text numbers."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = points == ord(END)
        codes = self.codes[points]
        keep = codes != GAP
        keep[1:] |= keep[:-1]
        keep &= ~ends
        codes, text, second = codes[keep], np.cumsum(ends, dtype=np.int32)[keep], self.second[points[keep]]
        if second.any():
            both = np.stack([codes, second], axis=1).ravel()
            codes, text = both[both != PAD], np.repeat(text, 1 + (second != PAD))
        return codes, text

    def costs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per letter for each text (rows) in each language; and which texts have letters."""
        codes, text = self.letters(END.join(texts))
        sizes = np.bincount(text, minlength=len(texts))
        has = np.bincount(text, codes != GAP, minlength=len(texts)) > 0
        blocks = -(-sizes // BLOCK)
        first = np.cumsum(blocks) - blocks
        place = np.arange(len(codes)) - (np.cumsum(sizes) - sizes)[text]
        grid = np.full((BLOCK, int(blocks.sum())), PAD, np.int64)
        grid[place % BLOCK, first[text] + place // BLOCK] = codes
        states = np.repeat(np.array(self.starts, np.int64)[:, None], grid.shape[1], axis=1)
        phrases = np.ones(states.shape, np.int64)
        for row in grid:
            step = self.table[states + row]
            phrases += step & 3
            states = step >> 2
        owner = np.repeat(np.arange(len(texts)), blocks)
        total = np.stack([np.bincount(owner, x, minlength=len(texts)) for x in phrases], axis=1)
        return total * np.array(self.bits) / np.maximum(sizes, 1)[:, None], has

    def predict(self, texts: list[str | None]) -> dict:
        names, scores = [], []
        low = 0
        while low < len(texts):
            high, size = low, 0
            while high < len(texts) and (high == low or size < 1 << 19):
                size += len(texts[high] or "")
                high += 1
            costs, has = self.costs([x or "" for x in texts[low:high]])
            order = np.sort(costs, axis=1)
            best = costs.argmin(axis=1)
            lead = 1 - order[:, 0] / np.maximum(order[:, 1], 1e-9) if len(self.names) > 1 else np.ones(high - low)
            names += [self.names[i] if ok else "und" for i, ok in zip(best, has)]
            scores += np.where(has, lead, 0.0).tolist()
            low = high
        return {"lang_pred": names, "score": scores}


@lru_cache(maxsize=2)
def parser(references: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(references)


def identify_language(docs: DataFrame, references: tuple[tuple[str, str], ...], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, read from the whole text alone.

    ``lang_pred`` is a language of ``references`` (the first by name among equals), or ``und`` where the text is
    null or has no letter, or there is nothing to compare with.  ``score`` is the share of bits per letter that
    the best language saves against the next, from 0 to 1.  Columns of these names are replaced.
    """
    def compute(texts: list) -> dict:
        if not references:
            return {"lang_pred": ["und"] * len(texts), "score": [0.0] * len(texts)}
        forget_others(parser)
        return parser(references).predict(texts)

    return add_columns(docs, text, "lang_pred string, score double", compute)

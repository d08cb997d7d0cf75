"""Benchmark passages inside documents, also reworded ones, by latent semantic retrieval.

The benchmark's TF-IDF vectors, weighted by how rare words are in the whole corpus, are reduced by a randomised
singular value decomposition.  Every stretch of a document is projected into that space; where its cosine with an item
is high, or it holds much of the item beside other text, the longest common subsequence of words and the item's closing
words decide.  Of a passage with many words replaced or its parts in another order, each part is looked for by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patlink.llm.batches import add_columns

WORD = re.compile(r"\w+")
ITEMS = 1000               # items searched for in one pass; more take more passes
RANK = 256
STRIDE, STRETCH = 16, 4    # words of a block, blocks of a stretch
EVERYWHERE = 0.02          # share of documents from which a word says little
TELLING = 8                # an item's rarest words, which count in any case
COSINE = 0.7
HELD = COSINE ** 2         # share of an item's weight in a stretch: its cosine is COSINE if nothing else stands there
LEAST_TELLING = 3          # such words in a stretch worth a look, unless an item has fewer
SHARED, SHARED_WITH_END = 0.75, 0.6   # share of an item's words in order, without and with its closing words
CLOSING = 5
# Of a reworded or reordered item: its words found in order within each PIECE of it, and its telling words found at all.
PIECE = 8
REWORDED, REWORDED_TELLING = 0.6, 0.4


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def document_counts(docs: DataFrame, codes: dict[str, int], text: str) -> tuple[np.ndarray, int]:
    """In how many documents each word occurs, and how many documents there are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(codes) + 1, np.int64)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                counts[[codes[w] for w in codes.keys() & set(words_of(value))]] += 1
                counts[-1] += 1
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["word", "n"])

    counts = np.zeros(len(codes) + 1, np.int64)
    for row in docs.select(text).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row["word"]] = row["n"]
    return counts[:-1], int(counts[-1])


def latent_axes(benchmark: DataFrame, codes: dict[str, int], weights: np.ndarray, rank: int) -> np.ndarray:
    """The leading right singular vectors of the items' TF-IDF matrix, one row per word.

    Random directions are sent through the matrix and back twice; each task adds up its items' share.
    """
    def through(batches: Iterator[pa.RecordBatch], basis: np.ndarray) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                word, count = np.unique([codes[w] for w in words_of(value)], return_counts=True)
                if len(word):
                    row = count * weights[word]
                    row /= max(np.linalg.norm(row), 1e-12)
                    total[word] += np.outer(row, row @ basis[word])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    basis = np.random.default_rng(5).standard_normal((len(codes), min(rank, len(codes))))
    for _ in range(2):
        parts = benchmark.mapInArrow(partial(through, basis=np.linalg.qr(basis)[0]), "total binary").toLocalIterator()
        basis = sum((np.frombuffer(row["total"]) for row in parts), np.zeros(basis.size)).reshape(basis.shape)
    axes, strength, _ = np.linalg.svd(basis, full_matrices=False)
    return axes[:, strength > 1e-9 * max(strength.max(initial=0), 1e-300)].astype(np.float32)


class Retriever:
    """Finds items of one block of the benchmark in texts."""

    def __init__(self, items: list[tuple[int, list[str]]], codes: dict[str, int], weights: np.ndarray, axes: np.ndarray):
        self.items, self.codes = items, codes
        self.rows = axes * weights[:, None].astype(np.float32)
        self.telling = weights > 0
        vectors = np.stack([self.rows[[codes[w] for w in words]].sum(axis=0) for _, words in items])
        norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        self.vectors = (vectors / norms[:, None]).T.copy()
        # Of an item longer than a stretch, a stretch can hold only a part.
        self.enough = norms * np.array([HELD * min(1.0, STRETCH * STRIDE / len(words)) for _, words in items], np.float32)
        self.least = min([LEAST_TELLING, *(sum(self.telling[codes[w]] for w in words) for _, words in items)])
        self.item_codes = [np.array(sorted({codes[w] for w in words})) for _, words in items]
        self.weights = weights
        self.marks = np.zeros(len(codes) + 1, bool)   # the last one stands for words of no item
        self.places = [{} for _ in items]
        for places, (_, words) in zip(self.places, items):
            for i, word in enumerate(words):
                places[word] = places.get(word, 0) | 1 << i

    def words_shared(self, item: int, codes: np.ndarray) -> int:
        """How many of a stretch's words the item has: no common subsequence is longer."""
        self.marks[self.item_codes[item]] = True
        count = np.count_nonzero(self.marks[codes])
        self.marks[self.item_codes[item]] = False
        return count

    def telling_shared(self, item: int, codes: np.ndarray) -> float:
        """The part of the item's telling words, by weight, that a stretch has anywhere."""
        own = self.item_codes[item]
        return float(self.weights[own] @ np.isin(own, codes) / max(self.weights[own].sum(), 1e-9))

    def in_order(self, item: int, words: list[str], size: int | None = None) -> int:
        """Words of the longest common subsequence, with one bit for each word of the item.

        With ``size``, every so many words of the item have a subsequence of their own, so their order is free.
        """
        places, length = self.places[item], len(self.items[item][1])
        known = [here for here in map(places.get, words) if here]
        count, size = 0, size or length
        for start in range(0, length, size):
            full = (1 << min(size, length - start)) - 1
            rest = full
            for here in known:
                common = rest & here >> start
                if common:
                    rest = (rest + common | rest - common) & full
            count += (full & ~rest).bit_count()
        return count

    def search(self, text: str | None) -> list[dict]:
        words = words_of(text)
        codes = np.fromiter(map(self.codes.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero((codes >= 0) & self.telling[codes])
        if not len(at):
            return []
        sizes = np.bincount(at // STRIDE)
        blocks = np.flatnonzero(sizes)
        held = np.flatnonzero(np.convolve(sizes, np.ones(STRETCH, np.int64)) >= self.least)
        if not len(held):
            return []
        sums = np.zeros((blocks[-1] + 2 * STRETCH - 1, self.rows.shape[1]), np.float32)
        sums[blocks + STRETCH - 1] = np.add.reduceat(self.rows[codes[at]], (np.cumsum(sizes) - sizes)[blocks])
        sums = sum(sums[held + i] for i in range(STRETCH))  # a stretch begins STRETCH - 1 blocks earlier
        likely = sums @ self.vectors
        found: dict[int, dict] = {}
        norms = np.maximum(np.linalg.norm(sums, axis=1), 1e-9)
        # Neighbours lower an item's cosine, but not the weight that the item itself has in the stretch.
        for row, item in np.argwhere(likely >= np.minimum(COSINE * norms[:, None], self.enough)).tolist():
            block = int(held[row])
            number, own = self.items[item]
            around = max(len(own) // 2, len(own) - (STRETCH - 1) * STRIDE)
            first = max(0, (block - STRETCH + 1) * STRIDE - around)
            last = (block + 1) * STRIDE + around
            if self.words_shared(item, codes[first:last]) < min(SHARED, SHARED_WITH_END) * len(own):
                continue
            near = words[first:last]
            share = self.in_order(item, near) / len(own)
            same = share >= SHARED or share >= SHARED_WITH_END and self.closes(own, near)
            if not same and self.telling_shared(item, codes[first:last]) >= REWORDED_TELLING:
                share = self.in_order(item, near, PIECE) / len(own)
                same = share >= REWORDED
            if same:
                if item not in found or share > found[item]["shared"]:
                    found[item] = {"item_id": number, "cosine": float(likely[row, item] / norms[row]), "shared": share,
                                   "first_word": first}
        return [found[item] for item in sorted(found)]

    @staticmethod
    def closes(item: list[str], near: list[str]) -> bool:
        """Whether the item's closing words, its answer, stand together in a text."""
        return " ".join(["", *item[-CLOSING:], ""]) in " ".join(["", *near, ""])


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items that each whole text holds, literally, reworded or reordered.

    Each is a struct of item_id, cosine, shared (share of the item's words found in order, at least within each part)
    and first_word (where the
    stretch begins, in words).  Null and empty texts, and items without words, have no matches.
    """
    leak = "array<struct<item_id: long, cosine: double, shared: double, first_word: long>>"
    rows = benchmark.select(F.col(item_key).cast("long"), F.col(item_text)).where(F.col(item_text).rlike(r"\w")) \
        .orderBy(item_key, item_text).toLocalIterator()
    found = docs.withColumn("leaks", F.expr(f"cast(array() as {leak})"))
    while block := [(number, words) for number, value in islice(rows, ITEMS) if (words := words_of(value))]:
        codes = {word: i for i, word in enumerate(sorted({w for _, words in block for w in words}))}
        counts, total = document_counts(docs, codes, text)
        rare = counts <= EVERYWHERE * total
        for _, words in block:
            rare[sorted({codes[w] for w in words}, key=lambda code: (counts[code], code))[:TELLING]] = True
        weights = np.where(rare, np.log((total + 1) / (counts + 1)) + 1e-3, 0.0)
        items = docs.sparkSession.createDataFrame([(" ".join(words),) for _, words in block], "text string")
        retriever = Retriever(block, codes, weights, latent_axes(items, codes, weights, RANK))
        found = add_columns(found, text, f"more_leaks {leak}", partial(searched, retriever)) \
            .withColumn("leaks", F.concat("leaks", "more_leaks")).drop("more_leaks")
    return found


def searched(retriever: Retriever, texts: list) -> dict:
    return {"more_leaks": [retriever.search(x) for x in texts]}

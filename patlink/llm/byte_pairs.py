"""Byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs.

The root of a word's tree names its leftmost pair of lowest rank.  Merging that pair changes three leaves and the
nodes above them.  The trees of all distinct words of a batch are worked on together, one merge of each at a time.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from patlink.llm.batches import add_columns

# How byte-level vocabularies split text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Before a single space between two non-blanks every encoding starts anew, so what stands between can be remembered.
UNIT_START = regex.compile(r"(?<=\S)(?= \S)")
REMEMBERED = 700_000   # words of one generation; a worker remembers two
SLICE_CHARS = 4 << 20  # characters encoded together
NONE = np.int64(1) << 62


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """Encoder and decoder for a byte-level BPE file in the JSON format of the tokenizers library."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        splitter, model = spec.get("pre_tokenizer") or {}, spec["model"]
        if (spec.get("normalizer") or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space")
                or not splitter.get("use_regex", True) or model.get("dropout") or model.get("ignore_merges")
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        to_byte, vocab = byte_characters(), model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, number in vocab.items():
            if token not in self.special:
                self.bytes[number] = bytes(to_byte[c] for c in token)
        for token, number in self.special.items():
            self.bytes[number] = token.encode()
        self.first = np.array([vocab[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])], np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.size = len(self.bytes)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[self.ranks], NONE)
        self.ranks = np.append(self.ranks, NONE)
        self.memory = Memory(list(self.special), self.encode_pieces)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word as little-endian 32-bit numbers."""
        found = [b""] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        widths = np.left_shift(1, np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64))
        for width in np.unique(widths).tolist():
            chosen = np.flatnonzero(widths == width)
            for low in range(0, len(chosen), max(1, (1 << 20) // width)):
                some = chosen[low:low + max(1, (1 << 20) // width)]
                for i, ids in zip(some.tolist(), self._forest([words[i] for i in some.tolist()], width)):
                    found[i] = ids
        return found

    def _forest(self, words: list[bytes], width: int) -> list[bytes]:
        """Merge words of at most ``width`` bytes, a power of two; columns are words, rows nodes or symbols."""
        count, sizes = len(words), np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(count, width).T
        place = np.arange(width)[:, None]
        symbols = np.full((width + 1, count), -1, np.int64)
        symbols[:width] = np.where(place < sizes, self.first[data], -1)
        after = np.minimum(place + 1, sizes) + np.zeros((1, count), np.int64)   # next symbol still there
        before = place - 1 + np.zeros((width + 1, count), np.int64)[:width]
        before = np.concatenate([before, np.zeros((1, count), np.int64)])
        tree = np.full((2 * width, count), NONE)
        rank = self.rank(symbols[:-1], symbols[1:])
        tree[width:] = np.where((place + 1 < sizes) & (rank < NONE), rank * width + place, NONE)
        for level in range(width - 1, 0, -1):
            np.minimum(tree[2 * level], tree[2 * level + 1], out=tree[level])
        live = np.flatnonzero(tree[1] < NONE)
        while len(live):
            root = tree[1, live]
            left = root % width
            right = after[left, live]
            behind = after[right, live]
            symbols[left, live] = self.merged[root // width]
            symbols[right, live] = -1
            after[left, live] = behind
            before[behind, live] = left
            ends = behind >= sizes[live]
            rank = self.rank(symbols[left, live], symbols[behind, live])
            tree[width + left, live] = np.where(ends | (rank == NONE), NONE, rank * width + left)
            tree[width + right, live] = NONE
            front = before[left, live]
            has = front >= 0
            rank = self.rank(symbols[front[has], live[has]], symbols[left[has], live[has]])
            tree[width + front[has], live[has]] = np.where(rank == NONE, NONE, rank * width + front[has])
            for leaf, column in ((left, live), (right, live), (front[has], live[has])):
                node = width + leaf
                for _ in range(width.bit_length() - 1):
                    node = node >> 1
                    tree[node, column] = np.minimum(tree[2 * node, column], tree[2 * node + 1, column])
            live = live[tree[1, live] < NONE]
        kept = symbols[:width].T
        ids = kept[kept >= 0].astype("<u4").tobytes()
        ends = np.cumsum((kept >= 0).sum(axis=1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        ids = {s: np.array([i], "<u4").tobytes() for s, i in self.special.items()}
        made = self.merge([b"" if p in ids else p.encode() for p in pieces])
        return [ids.get(p, x) for p, x in zip(pieces, made)]

    def encode(self, texts: list[str]) -> list[bytes]:
        return self.memory.encode(texts)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class Memory:
    """Encodes whole texts from the ids of their words, and remembers the words it met lately.

    ``encode_pieces`` gives the ids of parts that no token crosses.  Texts whose blanks are all single spaces or
    inside a unit are cut at the spaces, others by UNIT_START.
    """

    def __init__(self, special: list[str], encode_pieces: Callable[[list[str]], list[bytes]]):
        self.special = special
        self.split_special = regex.compile("(" + "|".join(regex.escape(s) for s in sorted(special, key=len)[::-1]) + ")")
        self.special_here = False             # whether texts at hand contain a special token's string
        self.encode_pieces = encode_pieces
        self.spaced: dict[str, bytes] = {}    # ids of a part with a space before it
        self.earlier: dict[str, bytes] = {}   # the same, met before the last change of generation

    def pieces(self, unit: str) -> list[str]:
        if not self.special_here:
            return WORDS.findall(unit)
        parts = self.split_special.split(unit)
        return [p for part in parts for p in ([part] if part in self.special else WORDS.findall(part))]

    def recall(self, parts: set[str]) -> set[str]:
        """Bring parts of the earlier generation into the present one; returns those still unknown."""
        parts = parts.difference(self.spaced)
        new = parts.difference(self.earlier)
        back = parts - new
        self.spaced.update(zip(back, map(self.earlier.__getitem__, back)))
        return new

    def learn(self, parts: set[str], units: set[str]) -> dict[str, bytes]:
        """Make ``parts`` known with a space before them; returns the ids of ``units`` as they stand."""
        whole = {part for part in parts if part.isalpha()}
        cut = {f" {part}": self.pieces(f" {part}") for part in parts - whole}
        cut |= {unit: self.pieces(unit) for unit in units}
        met = {piece for own in cut.values() for piece in own}
        after_space = {p[1:] for p in met if p[0] == " " and len(p) > 1 and not p[1:].isspace()}
        new = list(self.recall(after_space) | whole)
        rest = [p for p in met if p[0] != " " or p[1:] not in after_space]
        ids = self.encode_pieces([*(f" {p}" for p in new), *rest])
        self.spaced.update(zip(new, ids))
        known = dict(zip(rest, ids[len(new):])) | {f" {p}": self.spaced[p] for p in after_space}
        made = {unit: b"".join(map(known.__getitem__, own)) for unit, own in cut.items()}
        self.spaced.update((part, made[f" {part}"]) for part in parts - whole)
        return made

    def encode(self, texts: list[str]) -> list[bytes]:
        found: list[bytes] = []
        low = 0
        while low < len(texts):
            high, size = low, 0
            while high < len(texts) and (high == low or size < SLICE_CHARS):
                size += len(texts[high])
                high += 1
            found += self._slice(texts[low:high])
            low = high
        return found

    def _slice(self, texts: list[str]) -> list[bytes]:
        if len(self.spaced) > REMEMBERED:
            self.spaced, self.earlier = {}, self.spaced
        self.special_here = any(s in text for text in texts for s in self.special)
        cut = [text.split(" ") for text in texts]
        firsts = [parts.pop(0) for parts in cut]
        missing = self.recall(set().union(*cut))
        uneven = {p for p in missing if not p or p[0].isspace() or p[-1].isspace()}
        openings = []  # what is encoded as it stands: a text's first part, or all of a text with uneven blanks
        for text, first, parts in zip(texts, firsts, cut):
            even = first and not first[-1].isspace() and (not uneven or uneven.isdisjoint(parts))
            openings.append(([first], parts) if even else (UNIT_START.split(text) if text else [], []))
        plain = self.learn(missing - uneven, {unit for units, _ in openings for unit in units})
        return [b"".join([*map(plain.__getitem__, units), *map(self.spaced.__getitem__, parts)])
                for units, parts in openings]


@lru_cache(maxsize=2)
def byte_pairs(definition: str) -> BytePairs:
    return BytePairs(definition)


def read_definition(spark: SparkSession, path: str) -> str:
    """The text of a vocabulary file, read by Spark so that it may lie in any store."""
    return spark.read.text(path, wholetext=True).first()[0]


def encode_and_decode(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (little-endian 32-bit numbers) of the whole text and ``decoded_text``.

    Strings of special tokens in a text become those tokens.  A null text counts as empty.
    """
    def compute(texts: list) -> dict:
        coder = byte_pairs(definition)
        ids = coder.encode([x or "" for x in texts])
        return {"token_ids": ids, "decoded_text": [coder.decode(x) for x in ids]}

    return add_columns(docs, text, "token_ids binary, decoded_text string", compute)


def token_digests(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """As encode_and_decode, but with the digests of both results: ``n_tokens``, ``ids_sha256``, ``decoded_sha256``."""
    def compute(texts: list) -> dict:
        coder = byte_pairs(definition)
        ids = coder.encode([x or "" for x in texts])
        return {"n_tokens": [len(x) // 4 for x in ids], "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(coder.decode(x).encode()).hexdigest() for x in ids]}

    return add_columns(docs, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", compute)

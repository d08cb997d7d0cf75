"""Two tokenizers' ids for the same texts, aligned, and how often each pair of ids stands for the same bytes.

Both id lists of a text are cut where a token of each ends at the same byte.  These ends are the keys that two
dictionaries, from cumulative end to number of tokens, have in common.  Every token of a slice is linked with every
token of the other vocabulary in the same slice.

Texts are encoded once.  A task keeps many documents in a block with one list of the id pairs that occur in them, so
what is summed over the corpus, and what comes back, is one row per block and pair instead of one per document and pair.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from patlink.llm.batches import forget_others, text_frame
from patlink.llm.byte_pairs import UNIT_START, byte_characters, read_definition
from patlink.session import new_run_dir

BLOCK_PAIRS = 3_000_000   # id pairs of documents that a task holds before it writes a block
EXPANDED = 1 << 20        # links that are expanded at once
REMEMBERED, SHORT = 250_000, 40   # units of one generation, and their longest; a worker remembers two
TEXTS = 500               # texts encoded together
ROWS = 100_000
SPACE = "\u2581"          # stands for a space in sentencepiece models
UNEVEN = re.compile(r"(?:^| )(?:\s|\Z)")  # a space beside other white space or at an end

COUNTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string"
STORED = f"block long, {COUNTS}, places binary, times binary, pair long, n_docs long"
Pairs = tuple[np.ndarray, np.ndarray]  # different id pairs, as one number each, and how many links have them
Unit = tuple                           # numbers of tokens of both kinds and of slices, slices as text, links and their counts


class Vocabularies:
    """A byte-level BPE file of the tokenizers library (A) and a sentencepiece model (B), with the bytes of each id.

    No token of either reaches from another character over a space, so texts are aligned in units that begin with a
    space, and the alignment of short units is remembered.
    """

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the executor's cores are shared by its tasks
        spec = json.loads(definition)
        spec["added_tokens"] = []  # strings of special tokens are plain text
        self.first = Tokenizer.from_str(json.dumps(spec))
        self.first.no_truncation()
        self.first.no_padding()
        to_byte = byte_characters()
        vocab = self.first.get_vocab()
        self.bytes_a = [b""] * (max(vocab.values()) + 1)
        for token, number in vocab.items():
            self.bytes_a[number] = bytes(map(to_byte.__getitem__, token))
        self.second = SentencePieceProcessor(model_proto=model)
        pieces = list(map(self.second.id_to_piece, range(self.second.get_piece_size())))
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("only models whose pieces have spaces at their start are supported")
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(SPACE, " ").encode()
                        for i, piece in enumerate(pieces)]
        self.sizes = [np.array(list(map(len, x)), np.int64) for x in (self.bytes_a, self.bytes_b)]
        # An id with what follows it in the written form of an alignment: first inside a slice, then at its end.
        self.written = [[f"{i}{end}".encode() for end in ends for i in range(len(x))]
                        for x, ends in ((self.bytes_a, ",|"), (self.bytes_b, ",;"))]
        self.lengths = [np.array(list(map(len, x)), np.int64) for x in self.written]
        self.known: dict[str, Unit | None] = {}
        self.earlier: dict[str, Unit | None] = {}  # the same, met before the last change of generation

    def align(self, texts: list[str]) -> Iterator[Unit | None]:
        """Each text, with a space before it, as one unit; None if it is empty or not given back by its tokens."""
        cut = [text.split(" ") if not UNEVEN.search(text) else [x[1:] for x in UNIT_START.split(f" {text}")] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known, self.earlier = {}, self.known
        units = set().union(*cut)
        new = units.difference(self.known)
        back = new.intersection(self.earlier)
        self.known.update(zip(back, map(self.earlier.__getitem__, back)))
        even, odd = [], []
        for unit in new - back:
            (odd if not unit or unit[0].isspace() or unit[-1].isspace() else even).append(unit)
        found = dict(zip(even + odd, self.learn(even, True) + self.learn(odd, False)))
        self.known.update((unit, made) for unit, made in found.items() if len(unit) <= SHORT)
        own = found | {unit: self.known[unit] for unit in units.difference(found)}
        for text, parts in zip(texts, cut):
            rows = list(map(own.__getitem__, parts))
            if not text or None in rows:
                yield None
                continue
            n_a, n_b, n_groups, groups, pairs, times = zip(*rows)
            links = np.frombuffer(b"".join(pairs), np.int64)
            if any(times):  # some long slices come with counts already
                counts = np.concatenate([np.frombuffer(n, np.int64) if n else np.ones(len(x) // 8, np.int64)
                                         for x, n in zip(pairs, times)])
                links, place = np.unique(links, return_inverse=True)
                total = np.zeros(len(links), np.int64)
                np.add.at(total, place, counts)
            else:
                links, total = np.unique(links, return_counts=True)
            yield sum(n_a), sum(n_b), sum(n_groups), b"".join(groups)[:-1], links, total

    def learn(self, units: list[str], joined: bool) -> list[Unit | None]:
        """The alignment of units, each after a space: all that are given back are aligned as one long text.

        Units without white space at their ends can be encoded ``joined``.
        """
        made: list[Unit | None] = [None] * len(units)
        if not units:
            return made
        if joined and (ids := self.encode(" ".join(units))):
            good, (a, b) = list(range(len(units))), ids
        else:
            ids = [self.encode(unit) for unit in units]
            good = [i for i, own in enumerate(ids) if own]
            if not good:
                return made
            a, b = (np.concatenate([ids[i][kind] for i in good]) for kind in (0, 1))
        common, ends_a, ends_b = self.cuts(a, b)
        groups, written = self.groups(a, b, ends_a, ends_b)
        upto = np.concatenate([[0], np.cumsum(np.diff(ends_a, prepend=0) * np.diff(ends_b, prepend=0))])
        last = np.searchsorted(common, np.cumsum([len(units[i].encode()) + 1 for i in good])) + 1  # slices up to each unit
        edges = np.concatenate([[0], last])
        n_a, n_b, n_groups = (np.diff(np.concatenate([[0], x])[edges]).tolist() for x in (ends_a, ends_b, np.arange(1, len(common) + 1)))
        texts, low = written[edges].tolist(), 0
        while low < len(good):
            begin = edges[low]
            high = max(low + 1, int(np.searchsorted(upto[last], upto[begin] + EXPANDED, "right")))
            if upto[edges[high]] - upto[begin] > EXPANDED:
                pairs, times = counted_links(a, b, ends_a, ends_b, np.arange(begin, edges[high]))
                data, counts, starts = pairs.tobytes(), times.tobytes(), [0, 8 * len(pairs)]
            else:
                data, counts = links(a, b, ends_a, ends_b, np.arange(begin, edges[high])).tobytes(), b""
                starts = (8 * (upto[edges[low:high + 1]] - upto[begin])).tolist()
            for i, start, end in zip(range(low, high), starts, starts[1:]):
                made[good[i]] = n_a[i], n_b[i], n_groups[i], groups[texts[i]:texts[i + 1]], data[start:end], counts
            low = high
        return made

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both id lists of a text after a space; None if either doesn't give back its bytes."""
        ids = self.first.encode_batch_fast([f" {text}"], add_special_tokens=False)[0].ids, self.second.encode(text)
        data = f" {text}".encode()
        if all(b"".join(map(table.__getitem__, own)) == data for table, own in zip((self.bytes_a, self.bytes_b), ids)):
            return tuple(np.array(own, np.int64) for own in ids)
        return None

    def cuts(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        """The byte offsets at which tokens of both lists end, and how many tokens of each stand before them."""
        places_a, places_b = (dict(zip(np.cumsum(sizes[x]).tolist(), range(1, len(x) + 1)))
                              for sizes, x in zip(self.sizes, (a, b)))
        common = sorted(places_a.keys() & places_b.keys())
        return tuple(np.fromiter(x, np.int64, len(common)) for x in
                     (common, map(places_a.__getitem__, common), map(places_b.__getitem__, common)))

    def groups(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The slices as text, ``a1,a2|b1;a3|b2,b3;``, and where in it each begins and the last ends."""
        a, b = a.copy(), b.copy()
        a[ends_a - 1] += len(self.bytes_a)
        b[ends_b - 1] += len(self.bytes_b)
        turn = np.concatenate([np.repeat(2 * np.arange(len(ends_a)), np.diff(ends_a, prepend=0)),
                               np.repeat(2 * np.arange(len(ends_b)) + 1, np.diff(ends_b, prepend=0))])
        words = [*map(self.written[0].__getitem__, a.tolist()), *map(self.written[1].__getitem__, b.tolist())]
        order = np.argsort(turn, kind="stable")
        sizes = np.concatenate([[0], np.cumsum(np.concatenate([self.lengths[0][a], self.lengths[1][b]])[order])])
        return b"".join(map(words.__getitem__, order.tolist())), sizes[np.concatenate([[0], ends_a + ends_b])]


def links(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, slices: np.ndarray) -> np.ndarray:
    """Every token of ``a`` with every token of ``b`` in the same slice, as one number each, slice by slice."""
    from_a, from_b = (np.concatenate([[0], ends])[slices] for ends in (ends_a, ends_b))
    n_b = ends_b[slices] - from_b
    sizes = (ends_a[slices] - from_a) * n_b
    at = np.repeat(np.arange(len(slices)), sizes)
    own, other = np.divmod(np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes), n_b[at])
    return a[from_a[at] + own] << 32 | b[from_b[at] + other]


def counted_links(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray,
                  slices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different links of slices with many, and how many links each stands for."""
    from_a, from_b = (np.concatenate([[0], ends])[slices] for ends in (ends_a, ends_b))
    found = []
    for a0, a1, b0, b1 in zip(from_a, ends_a[slices], from_b, ends_b[slices]):
        (own, n), (other, m) = np.unique(a[a0:a1], return_counts=True), np.unique(b[b0:b1], return_counts=True)
        found.append(((own[:, None] << 32 | other).ravel(), np.outer(n, m).ravel()))
    pairs, place = np.unique(np.concatenate([x for x, _ in found]), return_inverse=True)
    times = np.zeros(len(pairs), np.int64)
    np.add.at(times, place, np.concatenate([n for _, n in found]))
    return pairs, times


@lru_cache(maxsize=1)
def vocabularies(definition: str, model: bytes) -> Vocabularies:
    return Vocabularies(definition, model)


def read_model(spark: SparkSession, path: str) -> bytes:
    """The content of a sentencepiece model file, read by Spark so that it may lie in any store."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def columns(schema: str, count: int, **given: pa.Array) -> pa.RecordBatch:
    """A batch of ``count`` rows whose columns are null unless given."""
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(given[name], kinds[kind]) if name in given else pa.nulls(count, kinds[kind])
                                       for name, kind in fields], names=[name for name, _ in fields])


def block_rows(block: int, docs: list[tuple], held: list[Pairs]) -> Iterator[pa.RecordBatch]:
    """A block's documents, whose links name rows of its list of id pairs; then that list with document counts."""
    pairs, place = np.unique(np.concatenate([np.zeros(0, np.int64), *(x for x, _ in held)]), return_inverse=True)
    n_docs = np.bincount(place, minlength=len(pairs))
    data, ends = place.astype("<i4").tobytes(), (4 * np.cumsum([0, *(len(x) for x, _ in held)])).tolist()
    names = [field.split()[0] for field in COUNTS.split(", ")]
    for low in range(0, len(docs), 1000):
        some = docs[low:low + 1000]
        yield columns(STORED, len(some), block=[block] * len(some), **dict(zip(names, zip(*some))),
                      places=[data[x:y] for x, y in zip(ends[low:], ends[low + 1:low + 1 + len(some)])],
                      times=[n.astype("<i8").tobytes() for _, n in held[low:low + 1000]])
    for low in range(0, len(pairs), ROWS):
        some = pairs[low:low + ROWS]
        yield columns(STORED, len(some), block=np.full(len(some), block), pair=some, n_docs=n_docs[low:low + ROWS])


def judge(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of a block with what their links' counts over the corpus say."""
    counts = counts.sort_by("pair")
    n_docs, best = counts["n_docs"].to_numpy(), counts["best"].to_numpy()
    rows = []
    for places, times in zip(docs["places"].to_pylist(), docs["times"].to_pylist()):
        place, n = np.frombuffer(places, "<i4"), np.frombuffer(times, "<i8")
        rows.append((int(n[best[place]].sum()), int((n * n_docs[place]).sum())))
    n_best, count_sum = zip(*rows) if rows else ((), ())
    return (docs.select([field.split()[0] for field in COUNTS.split(", ")])
            .append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64())))


def align_tokens(docs: DataFrame, vocabulary: str, model: str, written: bool = True, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Each whole text's tokens in both vocabularies, aligned, and how usual their links are in the corpus.

    ``vocabulary`` is a byte-level BPE file of the tokenizers library (A), ``model`` a sentencepiece model that puts a
    space before a text (B); A encodes the text with that space too.  Returns doc_id, the numbers of tokens ``n_a`` and
    ``n_b``, of slices ``n_groups`` and of links ``n_links``; ``groups``, the slices as ``a1,a2|b1;a3|b2,b3`` (null
    unless ``written``), and ``groups_sha256``.  A pair of ids counts once in every row whose text links it;
    ``count_sum`` adds these counts over the text's links, and ``n_best`` counts the links whose pair is the most usual
    one of its A id, ties included.

    A text that is null or empty, or that either vocabulary can't give back, has no tokens: zeros and empty strings.
    Repeated rows each get a row and count each.
    """
    spark = docs.sparkSession
    definition, content = read_definition(spark, vocabulary), read_model(spark, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others(vocabularies)
        coder = vocabularies(definition, content)
        block, rows, held, count = TaskContext.get().partitionId() << 32, [], [], 0
        slices = (batch.slice(i, TEXTS) for batch in batches for i in range(0, len(batch), TEXTS))
        for some in chain(slices, [None]):
            if some is not None:
                for doc, found in zip(some.column(0).to_pylist(), coder.align(some.column(1).to_pylist())):
                    n_a, n_b, n_groups, groups, *pairs = found or (0, 0, 0, b"", *[np.zeros(0, np.int64)] * 2)
                    rows.append((doc, n_a, n_b, n_groups, int(pairs[1].sum()), hashlib.sha256(groups).hexdigest() if found else "",
                                 groups.decode() if written else None))
                    held.append(tuple(pairs))
                    count += len(pairs[0])
            if rows and (some is None or count >= BLOCK_PAIRS):
                yield from block_rows(block, rows, held)
                block, rows, held, count = block + 1, [], [], 0

    folder = new_run_dir(spark, "alignment")
    text_frame(docs, key, text).mapInArrow(run, STORED).write.option("compression", "zstd").parquet(folder)
    stored = spark.read.schema(STORED).parquet(folder)
    pairs = stored.where("pair IS NOT NULL").select("block", "pair", "n_docs")
    total = pairs.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    own = F.shiftright("pair", 32).alias("a")
    most = total.groupBy(own).agg(F.max("n_docs").alias("most"))
    judged = total.select("pair", "n_docs", own).join(most, "a").select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))
    counts = pairs.select("block", "pair").join(judged, "pair").toDF("pair", "block", "n_docs", "best")
    rows = stored.where("pair IS NULL").drop("pair", "n_docs")
    return (rows.groupBy("block").cogroup(counts.groupBy("block"))
            .applyInArrow(judge, f"{COUNTS}, n_best long, count_sum long"))

"""Removal of byte strings that an earlier document has already: a suffix sort limited to the threshold's depth.

Only suffixes at anchors are sorted: of every window of WIDTH bytes, the place of the smallest hash of SEED bytes
inside it.  Equal windows have their anchor at the same place, so sorting by most significant digits works on
anchors alone.  The first digit is the hash of the seed, the second that of all windows in a row that share the
anchor (a cell), the third that of single windows.  After each digit, groups of one document drop out; only groups
whose members differ at the next digit go on to it.  Equal groups at full depth are exactly the repeated windows.

Digits are 64-bit hashes.  Each task settles what it can among its own rows before anything is shuffled, so a string
that a large part of the corpus holds reaches its group once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patlink.llm.batches import MULTIPLIERS, mix, steps, text_frame, utf8, window_hashes
from patlink.session import materialize

WIDTH, SEED = 50, 20
HELD = 1 << 20                # records a task settles among themselves at once
MIXED = np.uint64(0)          # second digit of a note that a group has several
WHOLE = np.uint64(1)          # second digit where the first is all there is
DIGIT = np.uint64((1 << 40) - 1)   # bits of a second digit; with the first, 96 bits tell cells apart
FIRST = ~np.uint64(0xFF)             # bits of a first digit
COPIED, OPEN = 1, 2
PACKED = (pa.int32(), pa.int32(), pa.binary())
Records = tuple[np.ndarray, np.ndarray, np.ndarray]  # first digit, second digit, document


class Cells:
    """The windows of some texts, in runs that share an anchor."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, width: int):
        self.width, seed = width, min(SEED, width)
        self.first = self.last = self.row = np.zeros(0, np.int64)
        self.seed = self.code = self.windows = np.zeros(0, np.uint64)
        if len(data) < width:
            return
        seeds, self.windows = window_hashes(data, seed, width)
        inside = np.ones(len(self.windows), bool)
        for end in offsets[1:-1].tolist():
            inside[max(0, end - width + 1):end] = False
        places = np.uint64((1 << len(data).bit_length()) - 1)
        least, size, span = seeds & ~places | np.arange(len(seeds), dtype=np.uint64), 1, width - seed + 1
        while 2 * size <= span:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if span > size:
            least = np.minimum(least[:size - span], least[span - size:])
        anchor = (least & places).astype(np.int64)
        turn = np.flatnonzero((anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])) + 1
        first = np.concatenate([[0], turn])
        last = np.concatenate([turn - 1, [len(anchor) - 1]])
        held = inside[first]
        self.first, self.last = first[held], last[held]
        self.row = np.searchsorted(offsets, self.first, "right") - 1
        self.seed = mix(seeds[anchor[self.first]]) & FIRST  # anchors have small hashes; these use the whole range again
        self.code = mix(self.windows[self.first] * MULTIPLIERS[0] + self.windows[self.last] * MULTIPLIERS[1]
                        + (self.last - self.first).astype(np.uint64)) & DIGIT | np.uint64(2)


def settle(records: Records) -> tuple[Records, Records, Records]:
    """Sort records by their digits and settle what they show: those to compare further, copies, open ones.

    A copy's second digit also stands in a smaller document.  Open records are in a group with several second
    digits and must be compared by single windows.  Groups with one digit are left to compare with other tasks'.
    """
    order = np.argsort(records[0], kind="stable")
    group = records[0][order]
    start = np.ones(len(group), bool)
    start[1:] = group[1:] != group[:-1]
    alone = start & np.append(start[1:], True)
    single, order = order[alone], order[~alone]
    order = order[np.lexsort((records[2][order], records[1][order], records[0][order]))]
    group, digit, doc = (x[order] for x in records)
    if not len(order):
        return tuple(x[single] for x in records), *[tuple(x[:0] for x in records)] * 2
    start = np.ones(len(group), bool)
    start[1:] = group[1:] != group[:-1]
    digits = start.copy()
    digits[1:] |= digit[1:] != digit[:-1]
    groups, firsts = np.cumsum(start) - 1, np.flatnonzero(digits)
    copy = doc > doc[firsts][np.cumsum(digits) - 1]
    begins = np.flatnonzero(start)
    several = np.add.reduceat(digits.astype(np.int64), begins) > 1
    one_document = np.minimum.reduceat(doc, begins) == np.maximum.reduceat(doc, begins)
    noted = np.maximum.reduceat(digit == MIXED, begins)
    wide = (several & (~one_document | noted))[groups]
    stay = np.concatenate([single, order[digits & ~wide]])
    notes = begins[(several & (~one_document | noted))]
    more = tuple(np.concatenate([x[stay], y]) for x, y in
                 zip(records, (group[notes], np.full(len(notes), MIXED), doc[notes])))
    copy &= digit != MIXED
    return more, tuple(x[copy] for x in (group, digit, doc)), \
        tuple(x[wide & ~copy & (digit != MIXED)] for x in (group, digit, doc))


def pack(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, compressed byte by byte: what hardly changes takes no room."""
    planes = [np.ascontiguousarray(c.view(np.uint8).reshape(-1, 8).T).tobytes() for c in columns]
    return zstandard.compress(b"".join(planes), 1)


def unpack(data: bytes, kinds: tuple = (np.uint64, np.uint64, np.int64)) -> list[np.ndarray]:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(len(kinds), 8, -1)
    return [np.ascontiguousarray(p.T).view(kind).ravel() for p, kind in zip(planes, kinds)]


def joined(parts: list[Records]) -> Records:
    return tuple(np.concatenate(x) for x in zip(*parts))


def copies(rows: DataFrame, find: Callable[[pa.RecordBatch], Iterator[Records]], parts: int) -> DataFrame:
    """Which records of ``rows`` are copies and which stay open, packed as (document, digit) by task of the document."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for records in chain((r for batch in batches for r in find(batch)), [None]):
            if records is not None:
                held.append(records)
                count += len(records[0])
            if held and (records is None or count >= HELD):
                more, copied, open_ = settle(joined(held))
                made = {}
                for kind, found in enumerate((more, copied, open_)):
                    # The highest bits choose the task, so sorted digits stay together.
                    found = tuple(x[np.argsort(found[0], kind="stable")] for x in found)
                    task = ((found[0] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                    cuts = np.searchsorted(task, np.arange(parts + 1)).tolist()
                    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
                        if high > low:
                            made[i, kind] = pack(*(x[low:high] for x in found))
                if made:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k[0] for k in made], pa.int32()), pa.array([k[1] for k in made], pa.int32()),
                         pa.array(list(made.values()), pa.binary())], names=["task", "kind", "records"])
                held, count = [], 0

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list] = [[], [], []]
        for batch in batches:
            for kind, data in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                held[kind].append(unpack(data))
        if held[0]:
            _, copied, open_ = settle(joined(held[0]))
            held[1].append(copied)
            held[2].append(open_)
        if not held[1]:
            return
        for kind in (COPIED, OPEN):
            if held[kind]:
                group, digit, doc = joined(held[kind])
                task = (mix(doc.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
                order = np.lexsort((doc, task))
                cuts = np.searchsorted(task[order], np.arange(parts + 1)).tolist()
                code = np.where(digit == WHOLE, group, digit)
                found = [(i, kind, pack(doc[order[low:high]], code[order[low:high]]))
                         for i, (low, high) in enumerate(zip(cuts, cuts[1:])) if high > low]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*found), PACKED)],
                                                     names=["task", "kind", "records"])

    return (rows.mapInArrow(spread, "task int, kind int, records binary").repartitionById(parts, "task")
            .mapInArrow(gather, "task int, kind int, records binary"))


def by_document(found: DataFrame, parts: int) -> DataFrame:
    """One row per document of what ``copies`` found: doc_id and ``codes``, its list of digits."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [unpack(x, (np.int64, np.uint64)) for batch in batches for x in batch.column(2).to_pylist()]
        if held:
            docs, codes = joined(held)
            order = np.argsort(docs, kind="stable")
            keys, starts = np.unique(docs[order], return_index=True)
            data, ends = codes[order].tobytes(), [*(starts * 8).tolist(), len(codes) * 8]
            for low in range(0, len(keys), 10_000):
                cuts = ends[low:low + 10_001]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[low:low + 10_000]), pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    names=["doc_id", "codes"])

    return found.repartitionById(parts, "task").mapInArrow(merge, "doc_id long, codes binary")


def listed(column: pa.Array, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits listed for rows ``low`` to ``high``, and their rows."""
    values = [x or b"" for x in column.slice(low, high - low).to_pylist()]
    sizes = [len(x) // 8 for x in values]
    return np.frombuffer(b"".join(values), np.uint64), np.repeat(np.arange(high - low), sizes)


def among(codes: np.ndarray, rows: np.ndarray, wanted: np.ndarray, wanted_rows: np.ndarray) -> np.ndarray:
    """Which codes stand among those wanted for the same row."""
    if not len(wanted) or not len(codes):
        return np.zeros(len(codes), bool)
    likely = np.zeros(1 << 16, bool)
    likely[wanted & np.uint64(0xFFFF)] = True
    found = likely[codes & np.uint64(0xFFFF)]
    tag = lambda code, row: code + row.astype(np.uint64) * MULTIPLIERS[2]
    found[found] = np.isin(tag(codes[found], rows[found]), tag(wanted, wanted_rows))
    return found


def drop_repeats(docs: DataFrame, width: int = WIDTH, parts: int | None = None, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Each whole text as UTF-8 bytes, without those inside a ``width``-byte string that a smaller key's text has.

    Overlapping strings all count, and are judged on the input.  Rows that share a key do not affect one another; a
    null key counts as the smallest, a null text as empty.  Returns doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs), ``kept`` (the bytes left) and kept_sha256.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    least = -(1 << 63)
    docs = text_frame(docs, key, text).select(F.coalesce("doc_id", F.lit(least)).alias("doc_id"), "text")

    def by_cell(batch: pa.RecordBatch) -> Iterator[Records]:
        data, offsets = utf8(batch.column(1))
        keys = batch.column(0).to_numpy()
        for low, high in steps(offsets):
            cells = Cells(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], width)
            yield cells.seed, cells.code, keys[low + cells.row]

    def by_window(batch: pa.RecordBatch) -> Iterator[Records]:
        data, offsets = utf8(batch.column(1))
        keys = batch.column(0).to_numpy()
        for low, high in steps(offsets):
            cells = Cells(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], width)
            chosen = among(cells.code, cells.row, *listed(batch.column(2), low, high))
            first, sizes = cells.first[chosen], (cells.last - cells.first)[chosen] + 1
            place = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
            codes = cells.windows[place]
            yield codes, np.full(len(codes), WHOLE), keys[low + np.repeat(cells.row[chosen], sizes)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for low, high in steps(offsets, 1 << 20):
                part, ends = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
                covered = covered_bytes(part, ends, width, *listed(batch.column(2), low, high))
                begins = covered.copy()
                begins[1:] &= ~covered[:-1]
                begins[ends[:-1][ends[:-1] < len(part)]] |= covered[ends[:-1][ends[:-1] < len(part)]]
                totals = [np.concatenate([[0], np.cumsum(x)])[ends] for x in (covered, begins)]
                left, at = part[~covered].tobytes(), (ends - totals[0]).tolist()
                kept = [left[a:b] for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(np.diff(ends)), pa.array(np.diff(totals[0])),
                     pa.array(np.diff(totals[1])), pa.array(kept, pa.binary()),
                     pa.array([hashlib.sha256(x).hexdigest() for x in kept])],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    found = materialize(copies(docs, by_cell, parts))
    open_ = by_document(found.where(F.col("kind") == OPEN), parts)
    windows = copies(docs.join(open_.hint("shuffle_hash"), "doc_id"), by_window, parts)
    copied = by_document(found.where(F.col("kind") == COPIED).unionByName(windows), parts)
    return (docs.join(copied.hint("shuffle_hash"), "doc_id", "left")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
            .withColumn("doc_id", F.when(F.col("doc_id") > least, F.col("doc_id"))))


def covered_bytes(data: np.ndarray, offsets: np.ndarray, width: int, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which bytes lie in a cell or window whose code is listed for their row."""
    depth = np.zeros(len(data) + 1, np.int64)
    if len(codes):
        cells = Cells(data, offsets, width)
        whole = among(cells.code, cells.row, codes, rows)
        sizes = cells.last - cells.first + 1
        place = np.arange(sizes.sum()) + np.repeat(cells.first - np.cumsum(sizes) + sizes, sizes)
        single = place[among(cells.windows[place], np.repeat(cells.row, sizes), codes, rows)]
        np.add.at(depth, np.concatenate([cells.first[whole], single]), 1)
        np.add.at(depth, np.concatenate([cells.last[whole], single]) + width, -1)
    return np.cumsum(depth[:-1]) > 0

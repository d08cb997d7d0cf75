"""Documents that share most of their word shingles, and the groups that such links form.

Equal shingle sets are one class from the start.  Two classes can only reach the threshold if they share one of
their rarest shingles, so only those are put into inverted lists; each class is first compared with a few leaders of
its lists, one after the other, and where that leaves a list in several groups, with the others across groups.  No
pair within a group needs a look, so large groups of copies stay cheap and no link between groups is lost.

All sets are ordered alike, common shingles last.  At the first shingle that two sets share, what follows in each
bounds their overlap, so texts that share a common passage and little else are never paired.

Overlaps are counted by T-occurrence search (DivideSkip): a document's short inverted lists are merged, its long ones
only probed for the candidates that could still reach the required overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patlink.llm.batches import forget_others, mix, text_frame, window_hashes
from patlink.llm.repeated_windows import joined, pack, unpack
from patlink.operators.components import merge_components
from patlink.session import materialize, new_run_dir

WORDS, PERCENT = 5, 75      # words of a shingle, and the least likeness in per cent
COMMON = 0.0005             # share of a batch's documents from which a shingle counts as common
LEAST_COMMON = 4
GROUP = 200                 # documents compared with one other in one group
LEADERS = 3                 # members of a list that others are compared with, one after the other
HELD = 1 << 20
RANGES = 12                 # most ranges of a profile, as a power of two, unless one would hold over 255 shingles
FOLD = 4                    # ranges of a profile that become one in a coarser one
BLOCK = 1000                # members of a long list that are compared with as many others at once
SENT_TO_ALL = 1_000_000     # rows of one or two numbers each that are sent to every task
NO_KEY = -(1 << 63)


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; with fewer words, of all of them as one."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    return np.unique(window_hashes(codes, min(words, len(codes)))[0]) if len(codes) else codes


def rare_first(codes: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a set of which a partner must share one, and which of them are common."""
    if not len(codes):
        return codes, np.zeros(0, bool)
    at = np.minimum(np.searchsorted(common, codes), max(0, len(common) - 1))
    often = common[at] == codes if len(common) else np.zeros(len(codes), bool)
    order = np.argsort(often, kind="stable")[:len(codes) - (percent * len(codes) + 99) // 100 + 1]
    return codes[order], often[order]


def occurring(query: np.ndarray, others: list[np.ndarray], percent: int) -> list[int]:
    """Which sets are at least ``percent`` like the query's, by DivideSkip over their inverted lists."""
    owner = np.repeat(np.arange(len(others)), [len(x) for x in others])
    codes = np.concatenate(others)
    at = np.minimum(np.searchsorted(query, codes), len(query) - 1)
    shared = query[at] == codes
    order = np.argsort(at[shared], kind="stable")
    lists, owner = at[shared][order], owner[shared][order]      # each list has its owners in order
    sizes = np.bincount(lists, minlength=len(query))
    needed = (percent * len(query) + 99) // 100
    long = min(needed - 1, int(needed / (0.01 * np.log2(sizes.max() + 2) + 1)), len(query) - 1)
    probed = np.argsort(-sizes, kind="stable")[:long]
    merged = np.ones(len(query), bool)
    merged[probed] = False
    counts = np.bincount(owner[merged[lists]], minlength=len(others))
    left = np.flatnonzero(counts >= needed - long)
    begins = np.cumsum(sizes) - sizes
    for i in probed.tolist():
        if not len(left):
            break
        members = owner[begins[i]:begins[i] + sizes[i]]
        if len(members):
            counts[left] += members[np.minimum(np.searchsorted(members, left), len(members) - 1)] == left
    unions = len(query) + np.array([len(others[i]) for i in left.tolist()], np.int64) - counts[left]
    return left[100 * counts[left] >= percent * unions].tolist()


def summaries(rows: DataFrame, words: int) -> DataFrame:
    """Per row its shingle set's size and class; and, in rows without a class, shingles common in some batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others()
        for batch in batches:
            sets = [shingles(x, words) for x in batch.column(2).to_pylist()]
            classes = [xxhash.xxh3_64_intdigest(x.tobytes()) - (1 << 63) for x in sets]
            own = list(dict(zip(classes, sets)).values())
            codes, counts = np.unique(np.concatenate(own), return_counts=True) if own else (np.zeros(0, np.uint64),) * 2
            often = counts >= max(LEAST_COMMON, COMMON * len(own))
            codes, counts = codes[often].view(np.int64), counts[often]
            none = pa.nulls(len(codes), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([a, b]) for a, b in zip(
                    [batch.column(0), batch.column(1), pa.array(classes, pa.int64()), pa.array(list(map(len, sets)), pa.int64()),
                     pa.nulls(len(sets), pa.int64())], [none, none, none, pa.array(counts), pa.array(codes)])],
                names=["doc_id", "version", "class", "n", "shingle"])

    return rows.mapInArrow(run, "doc_id long, version long, class long, n long, shingle long")


def shared_shingles(rows: DataFrame, common: np.ndarray, words: int, percent: int, parts: int) -> DataFrame:
    """Rare shingles that several classes have, with these: (shingle, class, n, rest).

    ``n`` is the size of the class's set and ``rest`` how much of it is left from this shingle on.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, seen = [], 0, set()
        for text in chain((x for b in batches for x in b.column(2).to_pylist()), [None]):
            if text is not None:
                codes = shingles(text, words)
                name = xxhash.xxh3_64_intdigest(codes.tobytes())
                if name in seen or not len(codes):
                    continue
                seen.add(name)
                first, often = rare_first(codes, common, percent)
                first = mix(first)  # small hashes were chosen; these use the whole range again
                # Lists of common shingles are spread over all tasks; the others must meet.
                task = np.where(often, mix(first ^ np.uint64(name)), first)
                sizes = (len(codes) << 32) + len(codes) - np.arange(len(first))  # both numbers in one
                held.append((task, first, np.full(len(first), name - (1 << 63), np.int64),
                             np.where(often, -sizes, sizes)))
                count += len(first)
            if held and (text is None or count >= HELD):
                found = joined(held)
                task = ((found[0] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                order = np.lexsort((found[1], task))
                cuts = np.searchsorted(task[order], np.arange(parts + 1)).tolist()
                made = [(i, pack(*(x[order[low:high]] for x in found[1:])))
                        for i, (low, high) in enumerate(zip(cuts, cuts[1:])) if high > low]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*made), (pa.int32(), pa.binary()))],
                                                 names=["task", "records"])
                held, count, seen = [], 0, set()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [unpack(x, (np.uint64, np.int64, np.int64)) for b in batches for x in b.column(1).to_pylist()]
        if not held:
            return
        shingle, name, n = joined(held)
        order = np.argsort(shingle, kind="stable")
        sorted_ = shingle[order]
        same = np.concatenate([[False], sorted_[1:] == sorted_[:-1], [False]])
        order = order[(same[1:] | same[:-1]) | (n[order] < 0)]
        order = order[np.lexsort((name[order], shingle[order]))]
        shingle, name, n = shingle[order], name[order], n[order]
        new = np.ones(len(order), bool)
        new[1:] = (shingle[1:] != shingle[:-1]) | (name[1:] != name[:-1])
        shingle, name, n = shingle[new], name[new], n[new]
        same = np.concatenate([[False], shingle[1:] == shingle[:-1], [False]])
        keep = same[1:] | same[:-1] | (n < 0)
        sizes = np.abs(n[keep])
        columns = shingle.view(np.int64)[keep], name[keep], sizes >> 32, sizes & 0xFFFFFFFF
        for low in range(0, len(sizes), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(x[low:low + 100_000]) for x in columns],
                                             names=["shingle", "class", "n", "rest"])

    return (rows.mapInArrow(spread, "task int, records binary").repartitionById(parts, "task")
            .mapInArrow(gather, "shingle long, class long, n long, rest long"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` as compressed files in the shared folder, which take less room than a checkpoint."""
    folder = new_run_dir(df.sparkSession, "near_duplicates")
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def numbers(df: DataFrame) -> list[np.ndarray]:
    """The columns of ``df``, whole numbers, as arrays sorted by the first."""
    found = df.toArrow()
    columns = [c.to_numpy() for c in found.columns]
    order = np.argsort(columns[0], kind="stable")
    return [c[order] for c in columns]


def found_in(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``values`` are in the sorted array ``wanted``, and where."""
    at = np.minimum(np.searchsorted(wanted, values), max(0, len(wanted) - 1))
    return (wanted[at] == values if len(wanted) else np.zeros(len(values), bool)), at


def texts_of(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """(class, text): the text that stands for each class, stored.  ``wanted``: class, doc_id and version of its row."""
    wanted = materialize(wanted)
    if wanted.count() > SENT_TO_ALL:
        return stored(rows.join(wanted.hint("shuffle_hash"), ["doc_id", "version"]).select("class", "text"))
    # Few enough rows go to every task, as plain arrays, so that whole texts need not be shuffled to find them.
    row = F.xxhash64("doc_id", "version").alias("row")
    places, classes = numbers(wanted.select(row, "class"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            here, at = found_in(batch.column(0).to_numpy(), places)
            yield pa.RecordBatch.from_arrays([pa.array(classes[at[here]], pa.int64()), batch.column(1).filter(pa.array(here))],
                                             names=["class", "text"])

    return stored(rows.select(row, "text").mapInArrow(pick, "class long, text string"))


def profile(codes: np.ndarray) -> bytes:
    """How many shingles of a set lie in each of equal ranges of their hashes; about as many ranges as shingles."""
    power = min(max(6, (len(codes) - 1).bit_length()), RANGES)
    while True:
        counts = np.bincount((codes >> np.uint64(64 - power)).astype(np.int64), minlength=1 << power)
        if counts.max() < 256:
            return counts.astype(np.uint8).tobytes()
        power += 1


def coarser(content: bytes) -> bytes:
    """A profile with FOLD neighbouring ranges in one, unless one would hold over 255 shingles."""
    counts = np.frombuffer(content, np.uint8).reshape(-1, FOLD).sum(axis=1)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else content


def possible(query: bytes, others: list[bytes], percent: int) -> list[int]:
    """Which sets may be ``percent`` like the query's: the smaller counts of all ranges bound what they share."""
    found = []
    counts = {len(query): np.frombuffer(query, np.uint8).astype(np.int64)}
    for i, other in enumerate(others):
        theirs = np.frombuffer(other, np.uint8).astype(np.int64)
        size = min(len(query), len(other))
        if size not in counts:
            counts[size] = counts[len(query)].reshape(size, -1).sum(axis=1)
        own = counts[size]
        shared = int(np.minimum(own, theirs.reshape(size, -1).sum(axis=1) if len(other) > size else theirs).sum())
        if 100 * shared >= percent * (int(own.sum()) + int(theirs.sum()) - shared):
            found.append(i)
    return found


def compared(pairs: DataFrame, sets: DataFrame, read: Callable, check: Callable[[Any, list], list[int]]) -> DataFrame:
    """The pairs (a, b) of classes that ``check`` keeps, given a's set and those of several partners.

    ``sets``: class and a column that ``read`` makes a set of.  Classes with many partners are compared in groups.
    """
    value = sets.columns[1]
    pairs = pairs.join(pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP).alias("groups")), "a")
    group = F.pmod(F.xxhash64("b"), F.col("groups"))
    asked = (pairs.select("a", group.alias("part"), F.col("b").alias("class"))
             .unionByName(pairs.select("a", group.alias("part"), F.col("a").alias("class")).distinct()))
    rows = (asked.join(sets, "class").select("a", "part", (F.col("class") != F.col("a")).alias("other"), "class", value)
            .repartition("a", "part").sortWithinPartitions("a", "part", "other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, query, names, others = None, None, [], []

        def found() -> pa.RecordBatch:
            good = check(query, others) if others and query is not None else []
            return pa.RecordBatch.from_arrays([pa.array([at[0]] * len(good) if at else [], pa.int64()),
                                               pa.array([names[i] for i in good], pa.int64())], names=["a", "b"])

        for a, part, other, name, content in chain.from_iterable(
                zip(*(b.column(i).to_pylist() for i in range(5))) for b in batches):
            if (a, part) != at:
                yield found()
                at, query, names, others = (a, part), None, [], []
            if other:
                names.append(name)
                others.append(read(content))
            else:
                query = read(content)
        yield found()

    return rows.mapInArrow(compare, "a long, b long")


def profiles_of(texts: DataFrame, words: int) -> DataFrame:
    """(class, profile) of the texts, stored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [profile(shingles(text, words)) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.binary())], names=["class", "profile"])

    return stored(texts.mapInArrow(run, "class long, profile binary"))


def confirmed(pairs: DataFrame, texts: DataFrame, profiles: DataFrame | None, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose shingle sets are alike enough.

    Profiles, which take a fraction of a text's room, rule out most others; only what they leave is compared in full.
    """
    if profiles is not None:
        pairs = materialize(compared(pairs, profiles, bytes, lambda query, others: possible(query, others, percent)))
    return compared(pairs, texts, lambda text: shingles(text, words), lambda query, others: occurring(query, others, percent))


class Members:
    """Members of one list, some in a first and some in a second block, or all in one."""

    def __init__(self, parts: list[pa.RecordBatch]):
        low, high, own, self.node, self.component, self.n, self.rest = (
            np.concatenate([p.column(i).to_numpy() for p in parts]) for i in range(1, 8))
        self.marks = np.concatenate([p.column(9).flatten().to_numpy() for p in parts])
        self.marks = self.marks.reshape(len(self.node), len(self.marks) // len(self.node))
        self.coordinate, self.one = parts[0].column(0)[0].as_py() >> 32, low[0] == high[0]
        posted = np.concatenate([p.column(10).to_numpy() for p in parts]).astype("<i8")
        self.posted = np.unpackbits(posted.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :self.marks.shape[1]].view(bool)
        self.first, self.second = (np.flatnonzero(own == x[0]) for x in (low, high))
        found = [x for p in parts for x in p.column(8).to_pylist()]
        self.sizes = np.array(list(map(len, found)))
        self.row = np.zeros(len(found), np.int64)
        self.counts = {}
        for size in np.unique(self.sizes).tolist():
            some = np.flatnonzero(self.sizes == size)
            self.row[some] = np.arange(len(some))
            self.counts[size, size] = np.frombuffer(b"".join([found[i] for i in some.tolist()]), np.uint8).reshape(-1, size)

    def folded(self, size: int, ranges: int) -> np.ndarray:
        if (size, ranges) not in self.counts:
            whole = self.counts[size, size]
            self.counts[size, ranges] = whole.reshape(len(whole), ranges, -1).sum(axis=2, dtype=np.uint16)
        return self.counts[size, ranges]

    def pairs(self, matches: int, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for i in self.first.tolist():
            near = self.second[self.second > i] if self.one else self.second
            near = near[(self.component[near] != self.component[i]) & (
                (100 + percent) * np.minimum(self.rest[near], self.rest[i]) >= percent * (self.n[near] + self.n[i]))]
            if matches:
                equal = self.marks[near] == self.marks[i]
                # A pair leaves one task only: that of the first list which both are in.
                here = (equal & self.posted[near] & self.posted[i]).argmax(axis=1) == self.coordinate
                near = near[here & (equal.sum(axis=1) >= matches)]
            for size in np.unique(self.sizes[near]).tolist():
                some, ranges = near[self.sizes[near] == size], min(size, int(self.sizes[i]))
                shared = np.minimum(self.folded(size, ranges)[self.row[some]],
                                    self.folded(int(self.sizes[i]), ranges)[self.row[i]]).sum(axis=1, dtype=np.int64)
                some = some[100 * shared >= percent * (self.n[some] + self.n[i] - shared)]
                yield np.full(len(some), self.node[i]), self.node[some]


def across(members: DataFrame, percent: int, matches: int = 0) -> DataFrame:
    """Pairs (a < b) of members of one list and different components that may be alike enough.

    ``members``: key, size (of the list), node, component, ``n`` (size of the set), ``rest`` (how much of it a partner
    met in this list can share), profile and marks.  If ``matches`` isn't 0, partners agree in at least so many of up to 64
    marks, a list's key is a mark's coordinate in its upper half and its value in the lower, and ``posted`` has a bit for
    each coordinate under which the member is in a list.  A list's members are dealt into blocks, and every two blocks meet in
    one task, so that a long list is nobody's alone.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    met = (members.withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node",
                   "component", "n", "rest", "profile", "marks", "posted"))
    rows = met.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")

    def made(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(Members(parts).pairs(matches, percent))
        if found:
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            places = [batch.column(i).to_numpy() for i in range(3)]
            cuts = (np.flatnonzero(np.any([x[1:] != x[:-1] for x in places], axis=0)) + 1).tolist()
            parts = [batch.slice(a, b - a) for a, b in zip([0, *cuts], [*cuts, len(batch)])]
            if held and any(held[0].column(i)[0].as_py() != batch.column(i)[0].as_py() for i in range(3)):
                yield from made(held)
                held = []
            for part in parts[:-1]:
                yield from made([*held, part])
                held = []
            held.append(parts[-1])
        if held:
            yield from made(held)

    return rows.mapInArrow(compare, "a long, b long").distinct()


def linked_to_leaders(lists: DataFrame, percent: int, leaders: int,
                      confirm: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Pairs (a < b) that were compared, and the components (node, component) that the links among them form.

    ``lists``: key, node and ``n``, the size of its set.  In each of ``leaders`` rounds every list
    that still holds several components has another leader, and a node is compared with one leader only, the first of
    all its lists' that may be alike enough.  So a round never has more pairs than nodes, however many lists a large
    group shares.
    """
    asked = lists.sparkSession.createDataFrame([], "a long, b long")
    labels = lists.select("node").distinct().withColumn("component", F.col("node"))
    placed = lists.withColumn("component", F.col("node"))
    for turn in range(leaders):
        first = placed.groupBy("key").agg(
            F.min(F.struct(F.xxhash64("node", F.lit(turn)).alias("turn"), "node", "component", "n")).alias("leader"),
            F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        pairs = materialize(placed.join(first, "key")
                            .where((F.col("component") != F.col("leader.component"))
                                   & F.expr(f"100 * least(n, leader.n) >= {percent} * greatest(n, leader.n)"))
                            .groupBy(F.col("node").alias("b")).agg(F.min("leader").alias("leader"))
                            .select(F.col("leader.node").alias("a"), "b"))
        if pairs.isEmpty():
            break
        asked = asked.unionByName(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
        labels = merge_components(labels, confirm(pairs))
        placed = lists.join(labels, "node")
    return asked, labels


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, parts: int | None = None,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id): each document's group of documents linked by alike shingle sets.

    Two documents are linked when the shingles they share are at least ``percent`` per cent of those either has.
    ``component_id`` is the smallest key reachable by links.  A text that is null or has no words is linked with
    nothing.  Words are split at ASCII white space and A-Z are lower-cased.  Repeated rows each get a row.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = text_frame(docs, key, text).select(F.coalesce("doc_id", F.lit(NO_KEY)).alias("doc_id"),
                                              F.xxhash64("text").alias("version"), "text")
    made = materialize(summaries(rows, words))
    members = made.where("class IS NOT NULL").drop("shingle")
    total = members.count()
    often = (made.where("class IS NULL").groupBy("shingle").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= max(LEAST_COMMON, COMMON / 2 * total)).select("shingle"))
    common = np.sort(numbers(often)[0].view(np.uint64))
    lists = stored(shared_shingles(rows, common, words, percent, parts))

    classes = members.where("n > 0").groupBy("class").agg(F.min(F.struct("doc_id", "version")).alias("row"))
    wanted = (lists.select("class").distinct().join(classes, "class")
              .select("class", F.col("row.doc_id").alias("doc_id"), F.col("row.version").alias("version")))
    texts = texts_of(rows, wanted)
    profiles = profiles_of(texts, words)
    asked, labels = linked_to_leaders(
        lists.select(F.col("shingle").alias("key"), F.col("class").alias("node"), "n"), percent, LEADERS,
        lambda pairs: confirmed(pairs, texts, profiles, words, percent))

    # Lists that still hold several groups: compare across them, where what is left of both sets can hold the overlap.
    # The shingles of a passage have lists of the same members, which become one, with the most that is left in any.
    placed = lists.join(labels.withColumnRenamed("node", "class"), "class")
    mixed = (placed.groupBy("shingle").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("class")).alias("members"),
                                           F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("shingle", "size", F.xxhash64("members", "size").alias("key")))
    merged = materialize(placed.join(mixed, "shingle").groupBy("key", "size", "class", "component", "n")
                         .agg(F.max("rest").alias("rest")))
    mixed_members = (merged.join(profiles, "class")
                     .select("key", "size", F.col("class").alias("node"), "component", "n", "rest", "profile",
                             F.array().cast("array<int>").alias("marks"), F.lit(0).cast("long").alias("posted")))
    more = materialize(across(mixed_members, percent).join(asked, ["a", "b"], "left_anti"))
    if not more.isEmpty():
        labels = merge_components(labels, confirmed(more, texts, None, words, percent))

    groups = (members.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
              .join(labels.withColumnRenamed("node", "class"), "class", "left")
              .select("class", "doc_id", F.coalesce("component", "class").alias("component")))
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = members.join(groups.select("class", "component").join(smallest, "component").drop("component"), "class", "left")
    named = lambda c: F.when(F.col(c) > NO_KEY, F.col(c))
    return found.select(named("doc_id").alias("doc_id"), F.col("n").alias("n_shingles"),
                        F.when(F.col("n") > 0, named("component_id")).otherwise(named("doc_id")).alias("component_id"))

"""Near copies by minimum-hash signatures that are joined like words of an inverted index.

A text's shingle set has a signature of COORDINATES values, the smallest of each of as many hash functions.  Texts are
posted under their pairs of coordinate and value.  Two sets as alike as asked agree in MATCHES coordinates or more,
but for about one link in a million.  So each text needs posting only under its rarest values: all but MATCHES - 1 of
those that others have too.  What many texts have in common is rarely among these.

Each text is first paired with a few leaders of its lists, one after the other.  Pairs that agree in enough
coordinates are confirmed on the full sets, and where that leaves a list in several groups, its members are compared
across groups, long lists in a grid of blocks.  Only pairs that agree often enough leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patlink.llm.batches import forget_others, text_frame
from patlink.llm.jaccard_join import NO_KEY, across, confirmed, linked_to_leaders, profile, shingles, stored, texts_of
from patlink.operators.components import merge_components
from patlink.session import materialize

WORDS, PERCENT = 4, 80
COORDINATES, MATCHES = 64, 35   # at a likeness of 0.8, fewer matches have a probability of 1.2e-6
LEADERS = 3                     # members of a list that others are paired with, one after the other
SHINGLES = 4096                 # shingles hashed at once

FACTORS = np.random.default_rng(5).integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = np.random.default_rng(6).integers(0, 1 << 63, COORDINATES, dtype=np.uint64)


def signature(codes: np.ndarray) -> np.ndarray:
    """Of each hash function, 32 bits of its smallest value over a set of shingle codes that isn't empty."""
    least = [(((part[:, None] ^ OFFSETS) * FACTORS).min(axis=0)) for part in np.split(codes, range(SHINGLES, len(codes), SHINGLES))]
    return (np.min(least, axis=0) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def signed(rows: DataFrame, words: int) -> DataFrame:
    """Each row's shingle set: size ``n``, a digest ``name``, and unless it is empty its signature ``marks`` and profile."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others()
        for batch in batches:
            for low in range(0, len(batch), 1000):
                some = batch.slice(low, 1000)
                sets = [shingles(text, words) for text in some.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), pa.array(list(map(len, sets)), pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in sets], pa.binary()),
                     pa.array([signature(x) if len(x) else None for x in sets], pa.list_(pa.int32())),
                     pa.array([profile(x) if len(x) else None for x in sets], pa.binary())],
                    names=["doc_id", "version", "n", "name", "marks", "profile"])

    return rows.mapInArrow(run, "doc_id long, version long, n long, name binary, marks array<int>, profile binary")


def posted(classes: DataFrame, matches: int) -> DataFrame:
    """(node, n, key, size): texts under those coordinate-value pairs that a partner with enough matches must share."""
    keys = classes.select("node", "n", F.posexplode("marks")).select(
        "node", "n", (F.shiftleft(F.col("pos").cast("long"), 32) + F.col("col").bitwiseAND(F.lit(0xFFFFFFFF))).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    lists = (keys.join(shared, "key").groupBy("node", "n")
             .agg(F.sort_array(F.collect_list(F.struct("size", "key"))).alias("lists"))
             .where(F.size("lists") >= matches)
             .select("node", "n", F.explode(F.slice("lists", 1, F.size("lists") - (matches - 1))).alias("list")))
    return lists.select("node", "n", "list.key", "list.size")


def near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, matches: int = MATCHES,
                key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): each document's group of near copies, of which the first is kept.

    Two documents are linked when the shingles they share are at least ``percent`` per cent of those either has;
    ``matches`` must suit that.  ``component_id`` is the smallest key reachable by links.  A text that is null or has no
    words is linked with nothing.  Words are split at ASCII white space and A-Z are lower-cased; fewer than ``words`` of
    them make one shingle.  Repeated rows each get a row; a null key counts as the smallest and is never ``kept``.
    """
    rows = text_frame(docs, key, text).select(F.coalesce("doc_id", F.lit(NO_KEY)).alias("doc_id"),
                                              F.xxhash64("text").alias("version"), "text")
    made = stored(signed(rows, words))
    classes = stored(made.where("n > 0").groupBy("name")
                     .agg(F.first("n").alias("n"), F.first("marks").alias("marks"), F.first("profile").alias("profile"),
                          F.min(F.struct("doc_id", "version")).alias("row"))
                     .withColumn("node", F.monotonically_increasing_id()))
    lists = stored(posted(classes, matches))

    first = classes.select(F.col("node").alias("a"), F.col("marks").alias("marks_a"))
    second = classes.select(F.col("node").alias("b"), F.col("marks").alias("marks_b"))
    equal = F.size(F.filter(F.arrays_zip("marks_a", "marks_b"), lambda x: x["marks_a"] == x["marks_b"]))
    wanted = lists.select("node").distinct().join(classes, "node").select(F.col("node").alias("class"), "row.doc_id", "row.version")
    texts = texts_of(rows, wanted)
    profiles = classes.select(F.col("node").alias("class"), "profile")

    def confirm(pairs: DataFrame) -> DataFrame:
        agreeing = materialize(pairs.join(first, "a").join(second, "b").where(equal >= matches).select("a", "b"))
        return confirmed(agreeing, texts, profiles, words, percent)

    asked, labels = linked_to_leaders(lists, percent, LEADERS, confirm)

    placed = lists.drop("n").join(labels, "node")
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = placed.join(mixed.select("key"), "key")
    own = placed.groupBy("node").agg(F.expr("bit_or(shiftleft(1L, cast(shiftright(key, 32) AS int)))").alias("posted"))
    members = (placed.join(own, "node").join(classes, "node")
               .select("key", "size", "node", "component", "n", F.col("n").alias("rest"), "profile", "marks", "posted"))
    more = materialize(across(members, percent, matches).join(asked, ["a", "b"], "left_anti"))
    if not more.isEmpty():
        labels = merge_components(labels, confirmed(more, texts, None, words, percent))

    groups = (classes.select("name", "node", "row.doc_id").join(labels, "node", "left")
              .select("name", "doc_id", F.coalesce("component", "node").alias("component")))
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = made.drop("marks", "profile").join(groups.select("name", "component").join(smallest, "component").drop("component"), "name", "left")
    named = lambda c: F.when(F.col(c) > NO_KEY, F.col(c))
    found = found.select(named("doc_id").alias("doc_id"), F.col("n").alias("n_shingles"),
                         F.when(F.col("n") > 0, named("component_id")).otherwise(named("doc_id")).alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))

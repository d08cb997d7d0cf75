"""How the word use of sources differs: sources of one language against each other, and each against its language.

The counts form a sparse matrix of sources and terms.  It is kept term by term: each kept term lists the sources that
use it.  To compare a source with all others, its terms are looked up in that index and their differences scattered
into one dense row of sums, a place for each other source, as in Gustavson's product of sparse matrices; no pair of
sources is written for any single term.  A term that one of two sources lacks still has a share there, so sums start
from the difference of those least shares and are corrected where a count stands.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patlink.session import materialize

LEAST_DOCS = 30           # documents of a language that must have a term
TOP_TERMS = 50            # terms reported for a source
ADDED, SCALE = 5, 1_000_000_000   # what is added to each count, and the whole that shares are parts of
HELD = 400_000            # different terms of sources that a task counts before it passes them on
BLOCK = 1_000_000         # counts of a language that are compared in one task
# Bytes of UTF-8 that make up terms, with A-Z lower-cased; all others part them.
LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)).lower()


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, n_docs): occurrences and documents of each term, summed over parts of a task.

    Every source also has a row without a term.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        held = 0
        for batch in chain(batches, [None]):
            for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))) if batch else ():
                n, n_docs = counts[lang, source]
                terms = text.encode().translate(LETTERS).split()
                held -= len(n)
                n.update(terms)
                n_docs.update(set(terms))
                held += len(n)
                if held >= HELD:
                    yield from counted(counts)
                    counts.clear()
                    held = 0
        yield from counted(counts)

    return docs.mapInArrow(run, "lang string, source string, term string, n long, n_docs long")


def counted(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (n, n_docs) in counts.items():
        terms = [None, *n]
        values = [None, *map(bytes.decode, n)], [0, *n.values()], [0, *map(n_docs.__getitem__, n)]
        for low in range(0, len(terms), 50_000):
            some = [x[low:low + 50_000] for x in values]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x] * len(some[0]), pa.string()) for x in (lang, source)]
                + [pa.array(x, kind) for x, kind in zip(some, (pa.string(), pa.int64(), pa.int64()))],
                names=["lang", "source", "term", "n", "n_docs"])


def share(n: Column | int, total: Column) -> Column:
    """The share of a count in ``total`` (which includes what is added to each count), in parts of SCALE, at least 1."""
    wide = (F.lit(n) if isinstance(n, int) else n).cast("decimal(19,0)") + F.lit(ADDED).cast("decimal(2,0)")
    return F.lit(1).cast("long") + F.call_function("div", wide * F.lit(SCALE).cast("decimal(10,0)"), total.cast("decimal(19,0)"))


def compare(counts: pa.Table, peers: pa.Table) -> pa.Table:
    """For each source its sums against all others, over some terms of a language.

    ``counts``: term, place (of the source) and share; ``peers``: place and least share of every source.  A pair's
    difference is the sum of what both its rows give, beyond the difference of the least shares at every term.
    """
    zeros = np.zeros(len(peers), np.int64)
    zeros[peers["place"].to_numpy()] = peers["zero"].to_numpy()
    term = counts["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(term, kind="stable")
    term, place, value = term[order], counts["place"].to_numpy()[order], counts["share"].to_numpy()[order]
    begins = np.searchsorted(term, np.arange(term.max(initial=-1) + 2))
    by_source = np.argsort(place, kind="stable")
    rows = []
    for own in np.split(by_source, np.flatnonzero(np.diff(place[by_source])) + 1) if len(by_source) else []:
        source, zero = place[own[0]], zeros[place[own[0]]]
        sums = np.zeros(len(zeros), np.int64)
        # Where the other source has the term too: its share instead of its least share.
        first, sizes = begins[term[own]], np.diff(begins)[term[own]]
        at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        here, there, other = np.repeat(value[own], sizes), value[at], place[at]
        least = zeros[other]
        np.add.at(sums, other, abs(here - there) - abs(here - least) - abs(zero - there) + abs(zero - least))
        sums[:source + 1] = 0  # the other row of a pair has the same sum
        # Where this source has a term: its share instead of its least share, against the other's least share.
        shares = np.sort(value[own])
        upto = np.concatenate([[0], np.cumsum(shares)])
        below = np.searchsorted(shares, zeros)
        sums += zeros * (2 * below - len(own)) + upto[-1] - 2 * upto[below] - len(own) * abs(zero - zeros)
        others = np.arange(len(zeros))
        rows.append((np.minimum(source, others), np.maximum(source, others), sums))
    low, high, sums = (np.concatenate(x) for x in zip(*rows)) if rows else (np.zeros(0, np.int64),) * 3
    return pa.table({"lang": pa.array([peers["lang"][0].as_py()] * len(sums) if len(peers) else [], pa.string()),
                     "low": low, "high": high, "value": sums})


def audit_sources(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS, block: int = BLOCK,
                  lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    A language keeps the terms (runs of letters A-Z, lower-cased, and of characters beyond ASCII) that at least
    ``least_docs`` of its rows have.  A source's share of a term is its count plus 5, of all its counts each plus 5,
    in parts of 1,000,000,000, rounded down, plus 1.  Rows of part ``pair`` compare a source with every other one of
    its language: ``value`` adds the differences of their shares over all kept terms.  Rows of part ``term`` are the
    ``top_terms`` terms that the source uses most beyond its language's share.  Ranks go by falling value, then by
    item.

    Null texts, languages and sources count as empty.  Sources without any kept term take part.  All arithmetic is on
    whole numbers; no sum of differences exceeds a few thousand million.
    """
    rows = docs.select(*[F.coalesce(F.col(column), F.lit("")).alias(name)
                         for column, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = materialize(term_counts(rows).groupBy("lang", "term", "source")
                         .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
                         .groupBy("lang", "term")
                         .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"),
                              F.collect_list(F.struct("source", "n")).alias("sources"))
                         .where(F.col("term").isNull() | (F.col("n_docs") >= least_docs)))
    index = counts.where("term IS NOT NULL")
    languages = index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("all"), F.sum(F.size("sources")).alias("counts"))
    entries = index.select("lang", "term", F.col("n").alias("in_lang"), F.inline("sources"))
    totals = entries.groupBy("lang", "source").agg(F.sum("n").alias("own"))
    added = F.col("terms") * ADDED
    sources = materialize(
        counts.where("term IS NULL").select("lang", F.inline("sources")).drop("n")
        .join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
        .select("lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"), "counts",
                (F.coalesce("own", F.lit(0)) + added).alias("own"), (F.col("all") + added).alias("all"))
        .withColumn("zero", F.coalesce(share(0, F.col("own")), F.lit(0)))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1))

    shares = (entries.join(sources.select("lang", "source", "place", "own", "all", "counts"), ["lang", "source"])
              .select("lang", "source", "term", "place", "counts", share(F.col("n"), F.col("own")).alias("share"),
                      share(F.col("in_lang"), F.col("all")).alias("usual")))
    blocks = (F.floor(F.col("counts") / block) + 1).cast("int")
    spread = shares.select("lang", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"), "term", "place", "share")
    peers = sources.where("terms > 0").select("lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "place", "zero")
    peers = peers.toDF(*peers.columns)  # columns of its own, which a grouped join with another part needs
    sums = (spread.groupBy("lang", "block").cogroup(peers.groupBy("lang", "block"))
            .applyInArrow(compare, "lang string, low long, high long, value long")
            .groupBy("lang", "low", "high").agg(F.sum("value").alias("sum")))
    first = sources.select("lang", "terms", F.col("place").alias("low"), F.col("source").alias("a"), F.col("zero").alias("zero_a"))
    second = sources.select("lang", F.col("place").alias("high"), F.col("source").alias("b"), F.col("zero").alias("zero_b"))
    pairs = (first.join(second, "lang").where("low < high").join(sums, ["lang", "low", "high"], "left")
             .withColumn("value", F.col("terms") * F.abs(F.col("zero_a") - F.col("zero_b")) + F.coalesce("sum", F.lit(0)))
             .select("lang", F.inline(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                              F.struct(F.col("b").alias("source"), F.col("a").alias("item")))), "value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = (shares.where("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
             .withColumn("rank", place).where(F.col("rank") <= top_terms))
    return (pairs.withColumn("rank", place).withColumn("part", F.lit("pair"))
            .unionByName(terms.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", F.col("value").cast("long").alias("value"), F.col("rank").cast("int").alias("rank")))

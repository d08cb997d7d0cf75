"""Approximate word-set similarity search with banded MinHash (locality-sensitive hashing).

Each key's word set gets ``bands * rows`` MinHash values, computed JVM-side
with seeded 64-bit hashes inside higher-order functions.  Consecutive groups
of ``rows`` values form a band; two keys become candidates when any band
agrees, found by an equi-join on (band, band hash) — no cross join.  A pair of
Jaccard similarity ``J`` is found with probability ``1 - (1 - J**rows)**bands``
(Broder 1997; Indyk and Motwani 1998).  Candidates are then verified with the
exact Jaccard similarity, so every returned pair is a true pair; only recall
is approximate.

Requiring ``rows`` hashes to agree keeps common words from making huge
buckets: two keys sharing one common word among several collide in a band
with probability ``J**rows``, not ``J``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BANDS = 12
DEFAULT_ROWS = 3


def word_set(key: Column) -> Column:
    return F.array_distinct(F.split(key, " "))


def recall_at(jaccard: float, bands: int = DEFAULT_BANDS, rows: int = DEFAULT_ROWS) -> float:
    """Probability that a pair of this Jaccard similarity becomes a candidate."""
    return 1.0 - (1.0 - jaccard ** rows) ** bands


def _band_hashes(words: Column, bands: int, rows: int) -> Column:
    mins = F.transform(F.sequence(F.lit(0), F.lit(bands * rows - 1)),
                       lambda i: F.array_min(F.transform(words, lambda w: F.xxhash64(w, i))))
    return F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                       lambda b: F.xxhash64(F.slice(mins, b * rows + 1, rows), b))


def _banded(keys: DataFrame, bands: int, rows: int) -> DataFrame:
    with_words = keys.select("key", word_set(F.col("key")).alias("words"))
    return (with_words.select("key", "words", F.posexplode(_band_hashes(F.col("words"), bands, rows))
                              .alias("band", "bucket")))


def similar_word_sets(left: DataFrame, right: DataFrame, threshold: float = 0.8,
                      bands: int = DEFAULT_BANDS, rows: int = DEFAULT_ROWS) -> DataFrame:
    """(source_key, target_key, jaccard) with word-set Jaccard >= threshold, found by banded MinHash.

    ``left`` and ``right`` have distinct non-null ``key`` values.
    """
    lb = _banded(left, bands, rows).select(F.col("key").alias("source_key"), F.col("words").alias("sw"),
                                           "band", "bucket")
    rb = _banded(right, bands, rows).select(F.col("key").alias("target_key"), F.col("words").alias("tw"),
                                            "band", "bucket")
    smaller, larger = F.least(F.size("sw"), F.size("tw")), F.greatest(F.size("sw"), F.size("tw"))
    common = F.size(F.array_intersect("sw", "tw")).cast("double")
    # Candidates are verified where they meet, by their numbers of words first; only true pairs are sent on.
    jaccard = F.when(smaller >= F.lit(float(threshold)) * larger, common / F.size(F.array_union("sw", "tw")).cast("double"))
    return (lb.join(rb, ["band", "bucket"]).select("source_key", "target_key", jaccard.alias("jaccard"))
            .where(F.col("jaccard") >= F.lit(float(threshold)))
            .dropDuplicates(["source_key", "target_key"]))

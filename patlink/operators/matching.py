"""Matching raw company names: strict on equal keys, then fuzzy on the rest, by tier.

Matching works on distinct clean keys (few) rather than on records (many), and
only at the end expands key pairs back to the raw spellings on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patlink.functions.names import DEFAULT_LEGAL_FORMS, clean_name, pair_id, sort_words
from patlink.operators.joins import lookup_join
from patlink.operators.names import DEFAULT_TIERS, Tier, tier_columns
from patlink.operators.similarity_join import similarity_join
from patlink.session import materialize

MATCH_COLUMNS = ["pair_id", "source_name", "target_name", "match_type", "tier", "score",
                 "n_records", "ambiguous"]


def keyed_name_counts(records: DataFrame, col: str, forms: Sequence[str]) -> DataFrame:
    """(name, n_records, key) for each distinct raw value of ``col``; key null when nothing is left.

    Rows are counted per raw name first (map-side partial aggregation, so a
    name owning a third of all rows costs one row per task), then each
    distinct name is cleaned once.  The result is checkpointed: it is the hub
    every match join reads, and a checkpoint keeps later key filters from
    being pushed back onto every input row.
    """
    counts = records.groupBy(F.col(col).alias("name")).agg(F.count(F.lit(1)).cast("long").alias("n_records"))
    return materialize(counts.withColumn("key", clean_name(F.col("name"), forms)))


def keyed_names(names: DataFrame, col: str, forms: Sequence[str]) -> DataFrame:
    """Distinct raw names of ``col`` with their non-null keys (null keys never match)."""
    return keyed_name_counts(names, col, forms).where(F.col("key").isNotNull()).select("name", "key")


def name_counts(records: DataFrame, col: str) -> DataFrame:
    """(name, n_records): rows per raw name, pre-aggregated map-side."""
    return records.groupBy(F.col(col).alias("name")).agg(F.count(F.lit(1)).cast("long").alias("n_records"))


def strict_pairs(source_keys: DataFrame, target_keys: DataFrame) -> DataFrame:
    """Key pairs with equal keys, score 100."""
    return (source_keys.join(target_keys.select("key"), "key")
            .select(F.col("key").alias("source_key"), F.col("key").alias("target_key"),
                    F.lit(0).alias("distance"), F.lit(100.0).alias("score")))


def unmatched_keys(source_keys: DataFrame, target_keys: DataFrame) -> DataFrame:
    """Source keys equal to no target key: the input of the fuzzy pass."""
    return source_keys.join(target_keys.select("key"), "key", "left_anti")


def fuzzy_pairs(source_keys: DataFrame, target_keys: DataFrame, threshold: int = 90) -> DataFrame:
    """All (source_key, target_key) pairs at or above one threshold, exactly."""
    left = source_keys.select("key").withColumn("threshold", F.lit(int(threshold)))
    return similarity_join(left, target_keys.select("key"), "threshold",
                           right_threshold=int(threshold), thresholds=[int(threshold)])


def best_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs holding their source key's top score; n_tied counts them, ambiguous flags ties.

    A grouped maximum (partial aggregation) joined back, so a source key with
    many candidate targets never has to fit one task.  The pairs are stored
    first, so that each is scored once.
    """
    pairs = materialize(pairs)
    top = pairs.groupBy("source_key").agg(F.max("score").alias("top"))
    best = (pairs.join(top, "source_key")
            .where(F.col("score") == F.col("top")).drop("top"))
    ties = best.groupBy("source_key").agg(F.count(F.lit(1)).alias("n_tied"))
    return (best.join(ties, "source_key")
            .withColumn("ambiguous", F.col("n_tied") > 1))


def tiered_key_pairs(source_keys: DataFrame, target_keys: DataFrame,
                     tiers: Sequence[Tier]) -> DataFrame:
    """Per tier: strict key pairs, then the best fuzzy pairs of keys left unmatched.

    ``source_keys`` carries key and n_records (rows behind the key).  The tier
    threshold is a column, so all tiers share one similarity join.
    """
    label, thr = tier_columns(F.col("n_records"), tiers)
    tiered = source_keys.select("key", label.alias("tier"), thr.alias("threshold"))
    strict = (strict_pairs(tiered.select("key"), target_keys)
              .withColumn("match_type", F.lit("strict")))
    thresholds = [t for _, _, t in tiers if t is not None]
    parts = [strict]
    if thresholds:
        rest = unmatched_keys(tiered, target_keys).where(F.col("threshold").isNotNull())
        fuzzy = similarity_join(rest.select("key", "threshold"), target_keys.select("key"),
                                "threshold", right_threshold=min(thresholds), thresholds=thresholds)
        parts.append(best_pairs(fuzzy).select("source_key", "target_key", "distance", "score")
                     .withColumn("match_type", F.lit("fuzzy")))
    pairs = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return pairs.join(tiered.select(F.col("key").alias("source_key"), "tier"), "source_key")


def link_names(sources: DataFrame, targets: DataFrame, tiers: Sequence[Tier] = DEFAULT_TIERS) -> DataFrame:
    """Raw source names linked to raw target names.

    ``sources``: (name, n_records, key) with distinct names and non-null keys;
    ``targets``: (name, key) with distinct names and non-null keys.  One row
    per linked (source_name, target_name) with match_type, tier, score,
    n_records of the source name, ambiguous (the source name has several
    target names) and pair_id.
    """
    src_keys = sources.groupBy("key").agg(F.sum("n_records").alias("n_records"))
    tgt_keys = targets.select("key").distinct()
    key_pairs = tiered_key_pairs(src_keys, tgt_keys, tiers)

    expanded = (key_pairs
                .join(sources.select(F.col("key").alias("source_key"), F.col("name").alias("source_name"),
                                     "n_records"), "source_key")
                .join(targets.select(F.col("key").alias("target_key"), F.col("name").alias("target_name")),
                      "target_key"))
    per_source = Window.partitionBy("source_name")
    return expanded.select(
        pair_id(F.col("source_name"), F.col("target_name")).alias("pair_id"),
        "source_name", "target_name", "match_type", "tier",
        F.col("score").cast("double").alias("score"),
        F.col("n_records").cast("long").alias("n_records"),
        (F.count(F.lit(1)).over(per_source) > 1).alias("ambiguous"))


def route(matches: DataFrame) -> DataFrame:
    """'auto' for unambiguous strict pairs, 'review' for every other pair."""
    return matches.withColumn(
        "route", F.when((F.col("match_type") == "strict") & ~F.col("ambiguous"), "auto")
        .otherwise("review"))


def match_patent_names(patents: DataFrame, acquirors: DataFrame,
                       forms: Sequence[str] = DEFAULT_LEGAL_FORMS,
                       tiers: Sequence[Tier] = DEFAULT_TIERS) -> DataFrame:
    """Patent assignee names linked to acquiror names (the stage-1 pairs)."""
    sources = keyed_name_counts(patents, "assignee_name", forms).where(F.col("key").isNotNull())
    return link_names(sources, keyed_names(acquirors, "acquiror_name", forms), tiers)


def match_registry_names(acquirors: DataFrame, registry: DataFrame,
                         forms: Sequence[str] = DEFAULT_LEGAL_FORMS, threshold: int = 90) -> DataFrame:
    """Acquiror names linked to registry names; every pair needs review.

    Only the registry's name column is read.
    """
    sources = keyed_name_counts(acquirors, "acquiror_name", forms).where(F.col("key").isNotNull())
    return link_names(sources, keyed_names(registry, "conm", forms), [("Tier 1", 1, threshold)])


def token_sort_pairs(source_keys: DataFrame, target_keys: DataFrame, threshold: int = 90) -> DataFrame:
    """Best pairs after sorting each key's words; ties kept.

    Keys are reduced to distinct sorted forms on each side before the join,
    then expanded back, so permuting a name's words never changes its matches.
    """
    s = source_keys.select("key").withColumn("sorted", sort_words(F.col("key")))
    t = target_keys.select("key").withColumn("sorted", sort_words(F.col("key")))
    pairs = similarity_join(
        s.select(F.col("sorted").alias("key")).distinct().withColumn("threshold", F.lit(int(threshold))),
        t.select(F.col("sorted").alias("key")).distinct(), "threshold",
        right_threshold=int(threshold), thresholds=[int(threshold)])
    expanded = (pairs
                .join(s.select(F.col("key").alias("skey"), F.col("sorted").alias("source_key")), "source_key")
                .join(t.select(F.col("key").alias("tkey"), F.col("sorted").alias("target_key")), "target_key")
                .select(F.col("skey").alias("source_key"), F.col("tkey").alias("target_key"), "score"))
    return best_pairs(expanded).select("source_key", "target_key", "score")


__all__ = ["MATCH_COLUMNS", "keyed_name_counts", "keyed_names", "name_counts", "strict_pairs", "unmatched_keys",
           "fuzzy_pairs", "best_pairs", "tiered_key_pairs", "link_names", "route",
           "match_patent_names", "match_registry_names", "token_sort_pairs", "lookup_join"]

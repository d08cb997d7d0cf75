"""The alias dictionary: tagged mappings, precedence, conflicts and statistics.

A mapping says "raw alias -> acquiror" and carries the batch it came from.
Precedence: lowest batch_seq, then highest score, then lowest acquiror name
(by code point).  Reviewed batches are listed before automatic ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patlink.operators.ordering import with_position

DICTIONARY_COLUMNS = ["alias", "acquiror_name", "match_type", "origin", "score", "batch_seq"]


def mapping_batch(matches: DataFrame, origin: str) -> DataFrame:
    """Stage-1 pairs as mappings alias -> acquiror, tagged with their origin."""
    return matches.select(F.col("source_name").alias("alias"), F.col("target_name").alias("acquiror_name"),
                          "match_type", F.lit(origin).alias("origin"), F.col("score").cast("double"))


def union_results(batches: Sequence[DataFrame], first_seq: int = 1) -> DataFrame:
    """Stack mapping batches in order, numbering them from ``first_seq``."""
    out = None
    for i, batch in enumerate(batches):
        tagged = batch.select("alias", "acquiror_name", "match_type", "origin", "score",
                              F.lit(first_seq + i).cast("int").alias("batch_seq"))
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        raise ValueError("at least one batch is required")
    return out


def build_dictionary(mappings: DataFrame) -> DataFrame:
    """One mapping per alias, chosen by precedence (partial aggregation, skew-safe)."""
    winner = F.min_by(F.struct(*DICTIONARY_COLUMNS[1:]),
                      F.struct("batch_seq", (-F.col("score")).alias("neg_score"), "acquiror_name", "match_type"))
    return (mappings.groupBy("alias").agg(winner.alias("w"))
            .select("alias", *[F.col(f"w.{c}").alias(c) for c in DICTIONARY_COLUMNS[1:]]))


def extend_dictionary(dictionary: DataFrame, later_batches: Sequence[DataFrame], first_seq: int) -> DataFrame:
    """Add later batches to a built dictionary.

    The stored winners are the minima of the earlier batches, and later
    batches only have higher batch_seq, so this equals a full rebuild.
    """
    later = union_results(later_batches, first_seq)
    return build_dictionary(dictionary.select(*DICTIONARY_COLUMNS).unionByName(later))


def dictionary_conflicts(mappings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every competitor of aliases mapped to more than one acquiror, with the winner marked."""
    per_target = (mappings.groupBy("alias", "acquiror_name")
                  .agg(F.min("batch_seq").alias("first_batch")))
    n_targets = per_target.groupBy("alias").agg(F.count(F.lit(1)).alias("n_targets"))
    winners = dictionary.select("alias", F.col("acquiror_name").alias("winner"))
    return (per_target.join(n_targets.where(F.col("n_targets") > 1), "alias")
            .join(winners, "alias")
            .select("alias", "acquiror_name", F.col("first_batch").cast("int"), "n_targets",
                    (F.col("acquiror_name") == F.col("winner")).alias("is_winner")))


def dictionary_statistics(mappings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rows, aliases, targets, kept, duplicate and overruled mappings per batch, plus a total row."""
    winners = dictionary.select("alias", F.col("acquiror_name").alias("w_acq"), F.col("batch_seq").alias("w_seq"))
    tagged = mappings.join(winners, "alias")
    kept = (F.col("acquiror_name") == F.col("w_acq")) & (F.col("batch_seq") == F.col("w_seq"))
    dup = (F.col("acquiror_name") == F.col("w_acq")) & ~kept
    return (tagged.rollup("batch_seq")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("alias").alias("n_aliases"),
                 F.countDistinct("acquiror_name").alias("n_targets"),
                 F.count(F.when(kept, 1)).alias("n_kept"),
                 F.count(F.when(dup, 1)).alias("n_duplicate"),
                 F.count(F.when(~kept & ~dup, 1)).alias("n_overruled"))
            .select(F.col("batch_seq").cast("int"), "n_rows", "n_aliases", "n_targets", "n_kept",
                    "n_duplicate", "n_overruled"))


def dictionary_view(dictionary: DataFrame) -> DataFrame:
    """The dictionary in reading order (acquiror, then alias) with positions and alias counts."""
    counts = dictionary.groupBy("acquiror_name").agg(F.count(F.lit(1)).alias("n_aliases"))
    positioned = with_position(dictionary, [F.col("acquiror_name"), F.col("alias")])
    return positioned.join(counts, "acquiror_name").select(*DICTIONARY_COLUMNS, "position", "n_aliases")


def dictionary_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Aliases that appear, vanish or change acquiror between two dictionaries."""
    o = old.select("alias", F.col("acquiror_name").alias("old_acquiror"))
    n = new.select("alias", F.col("acquiror_name").alias("new_acquiror"))
    both = o.join(n, "alias", "full_outer")
    change = (F.when(F.col("old_acquiror").isNull(), "added")
              .when(F.col("new_acquiror").isNull(), "removed")
              .otherwise("changed"))
    return (both.where(~F.col("old_acquiror").eqNullSafe(F.col("new_acquiror")))
            .select("alias", "old_acquiror", "new_acquiror", change.alias("change")))

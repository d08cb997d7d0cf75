"""Human review: effective decisions, outcomes, queues and review bookkeeping.

A reviewer's log can hold several decisions for one pair; the effective one is
the latest non-null decision (by decided_at, then the highest review_id).
Pairs are identified by ``pair_id``; a missing id is computed from the names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patlink.functions.names import pair_id
from patlink.operators.ordering import with_position

def queue_order() -> list:
    """Inspection order of a review queue: ambiguous first, then lowest score, then pair_id."""
    return [F.col("ambiguous").desc(), F.col("score").asc(), F.col("pair_id").asc()]


def _with_pair_id(verdicts: DataFrame) -> DataFrame:
    return verdicts.withColumn(
        "pair_id", F.coalesce(F.col("pair_id"), pair_id(F.col("source_name"), F.col("target_name"))))


def latest_decisions(verdicts: DataFrame) -> DataFrame:
    """One row per (stage, pair_id) with a non-null decision: the latest one wins.

    ``max_by`` aggregates partially on each task, so a pair decided many
    times never gathers its rows in one place.
    """
    decided = _with_pair_id(verdicts).where(F.col("keep").isNotNull())
    latest = F.max_by(F.struct("source_name", "target_name", "keep", "reviewer", "decided_at"),
                      F.struct("decided_at", "review_id"))
    return (decided.groupBy("stage", "pair_id")
            .agg(latest.alias("d"), F.count(F.lit(1)).alias("n_decisions"))
            .select("stage", "pair_id", "d.source_name", "d.target_name", "d.keep", "d.reviewer",
                    "d.decided_at", "n_decisions"))


def stage_decisions(verdicts: DataFrame, stage: str) -> DataFrame:
    """(pair_id, keep) of the effective decisions of one stage."""
    return (latest_decisions(verdicts.where(F.col("stage") == stage))
            .select("pair_id", "keep"))


def apply_review(queue: DataFrame, decisions: DataFrame) -> DataFrame:
    """Queue rows with outcome 'accepted', 'rejected' or 'undecided'; unknown decisions are ignored."""
    return (queue.join(decisions, "pair_id", "left")
            .withColumn("outcome", F.when(F.col("keep"), "accepted")
                        .when(~F.col("keep"), "rejected").otherwise("undecided"))
            .drop("keep"))


def review_queue(queue: DataFrame) -> DataFrame:
    """Queue rows with their inspection position: ambiguous first, then lowest score."""
    return with_position(queue, queue_order())


def route_counts(matches: DataFrame) -> DataFrame:
    """Pairs, distinct sources and records per (tier, match_type, route)."""
    return (matches.groupBy("tier", "match_type", "route")
            .agg(F.count(F.lit(1)).alias("n_pairs"),
                 F.countDistinct("source_name").alias("n_sources"),
                 F.sum("n_records").cast("long").alias("n_records")))


def review_progress(queues: DataFrame, decisions: DataFrame) -> DataFrame:
    """Decided share of review queues per (stage, match_type).

    ``queues`` carries stage, pair_id and match_type; ``decisions`` stage,
    pair_id and keep.
    """
    joined = queues.join(decisions.select("stage", "pair_id", "keep"), ["stage", "pair_id"], "left")
    return (joined.groupBy("stage", "match_type")
            .agg(F.count(F.lit(1)).alias("n_queue"),
                 F.count(F.when(F.col("keep"), 1)).alias("n_accepted"),
                 F.count(F.when(~F.col("keep"), 1)).alias("n_rejected"),
                 F.count(F.when(F.col("keep").isNull(), 1)).alias("n_undecided")))


def reviewer_disagreements(verdicts: DataFrame) -> DataFrame:
    """Pairs with both a true and a false decision, and their final decision."""
    decided = _with_pair_id(verdicts).where(F.col("keep").isNotNull())
    return (decided.groupBy("stage", "pair_id")
            .agg(F.count(F.when(F.col("keep"), 1)).alias("n_true"),
                 F.count(F.when(~F.col("keep"), 1)).alias("n_false"),
                 F.countDistinct("reviewer").alias("n_reviewers"),
                 F.max_by("keep", F.struct("decided_at", "review_id")).alias("final_keep"))
            .where((F.col("n_true") > 0) & (F.col("n_false") > 0)))


def pair_id_check(verdicts: DataFrame) -> DataFrame:
    """Decisions whose pair_id is missing or does not belong to their names."""
    expected = pair_id(F.col("source_name"), F.col("target_name"))
    return (verdicts.select("review_id", "pair_id", expected.alias("expected"))
            .where(F.col("pair_id").isNull() | (F.col("pair_id") != F.col("expected")))
            .withColumn("problem", F.when(F.col("pair_id").isNull(), "missing").otherwise("mismatch")))


def apply_reviewed_file(queue: DataFrame, kept_ids: DataFrame) -> DataFrame:
    """Queue rows marked 'accepted' when a reviewer left them in the edited file, else 'rejected'.

    ``kept_ids`` holds the pair_id column of the rows left in the file.  An
    id that is not in the queue means the file belongs to another queue and
    is refused.  An empty file (header only) rejects every pair.
    """
    unknown = kept_ids.join(queue.select("pair_id"), "pair_id", "left_anti")
    if unknown.limit(1).count() > 0:
        raise ValueError("the reviewed file holds pair ids that are not in this queue")
    kept = kept_ids.select("pair_id").distinct().withColumn("_kept", F.lit(True))
    return (queue.join(kept, "pair_id", "left")
            .withColumn("outcome", F.when(F.col("_kept"), "accepted").otherwise("rejected"))
            .drop("_kept"))


def _ids(files: DataFrame) -> DataFrame:
    """(file_name, pair_id) of the ids in each file: spaces around them, blank lines and repeats don't count."""
    return (files.select("file_name", F.trim("pair_id").alias("pair_id")).where("pair_id != ''").distinct())


def foreign_ids(queues: DataFrame, returned: DataFrame) -> DataFrame:
    """(file_name, pair_id): ids in returned review files that the queue of that name doesn't have."""
    known = returned.join(queues.select("file_name").distinct(), "file_name", "left_semi")
    return _ids(known).join(_ids(queues), ["file_name", "pair_id"], "left_anti")


def review_outcomes(queues: DataFrame, returned: DataFrame) -> DataFrame:
    """Rows of many queues with their outcome, each queue judged by the returned file of the same name alone.

    ``missing``: the file didn't come back.  ``refused``: it holds an id of another queue, so none of it counts.
    Otherwise rows left in are ``accepted`` and the others ``rejected``; a file without any id rejects all.
    """
    refused = foreign_ids(queues, returned).groupBy("file_name").agg(F.count("*").alias("n_foreign"))
    files = returned.select("file_name").distinct().join(refused, "file_name", "left").select(
        "file_name", F.lit(True).alias("is_back"), F.coalesce("n_foreign", F.lit(0)).alias("n_foreign"))
    left_in = _ids(returned).select("file_name", F.col("pair_id").alias("left_in"))
    outcome = (F.when(F.col("is_back").isNull(), "missing").when(F.col("n_foreign") > 0, "refused")
               .when(F.col("left_in").isNotNull(), "accepted").otherwise("rejected"))
    rows = queues.withColumn("own_id", F.trim("pair_id"))
    return (rows.join(files, "file_name", "left")
            .join(left_in, (rows["file_name"] == left_in["file_name"]) & (F.col("own_id") == F.col("left_in")), "left")
            .select(*[rows[c] for c in queues.columns], outcome.alias("outcome")))


def proposals(outcomes: DataFrame, source_key: str = "source_key", target_key: str = "target_key") -> DataFrame:
    """Queue rows still to be reviewed, with what was decided elsewhere about the same two companies.

    ``outcomes``: ``review_outcomes`` with the clean keys of both names; null keys never match.  ``proposal`` is
    ``keep`` or ``delete`` where all decisions agree, ``disputed`` where they don't and ``new`` where there is none.  It
    approves nothing.
    """
    keys = [source_key, target_key]
    # Counted before the join, so that a pair decided in very many files is one row there.
    decided = (outcomes.where("outcome IN ('accepted', 'rejected')").groupBy(*keys)
               .agg(F.count_if(F.col("outcome") == "accepted").alias("n_accepted"),
                    F.count_if(F.col("outcome") == "rejected").alias("n_rejected")))
    rows = outcomes.where("outcome IN ('missing', 'refused')").join(decided, keys, "left").fillna(0, ["n_accepted", "n_rejected"])
    kept, deleted = F.col("n_accepted") > 0, F.col("n_rejected") > 0
    return rows.withColumn("proposal", F.when(kept & deleted, "disputed").when(kept, "keep").when(deleted, "delete").otherwise("new"))

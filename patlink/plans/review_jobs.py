"""Review jobs: effective decisions, applying them to queues, progress and audits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patlink.operators import matching, review, review_model
from patlink.operators.ordering import with_position
from patlink.operators.sampling import stratified_sample
from patlink.plans.flow import LinkageFlow
from patlink.plans.flow_sql import pair_id_sql
from patlink.session import new_run_dir
from patlink.sources.sinks import write_report

AUDIT_FRACTION = 0.01
AUDIT_SEED = 20250101


def latest_review_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The effective decision per stage and pair: the latest non-null one wins."""
    return review.latest_decisions(LinkageFlow(spark, tables_dir).verdicts)


def apply_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage-1 queue rows marked accepted, rejected or undecided by the reviewers."""
    fl = LinkageFlow(spark, tables_dir)
    queue = fl.stage1.where(F.col("route") == "review")
    return (review.apply_review(queue, fl.match_decisions)
            .select("pair_id", "source_name", "target_name", "score", "outcome"))


def review_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the stage-1 and registry queues is decided, per stage and match type."""
    fl = LinkageFlow(spark, tables_dir)
    queues = (fl.stage1.where(F.col("route") == "review")
              .select(F.lit("match").alias("stage"), "pair_id", "match_type")
              .unionByName(fl.registry_pairs.select(F.lit("registry").alias("stage"), "pair_id", "match_type")))
    return review.review_progress(queues, review.latest_decisions(fl.verdicts))


def reviewer_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs that got both a keep and a delete decision, with the decision in force."""
    return review.reviewer_disagreements(LinkageFlow(spark, tables_dir).verdicts)


def pair_id_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions whose pair id is missing or does not belong to their names."""
    return review.pair_id_check(LinkageFlow(spark, tables_dir).verdicts)


def export_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stage-1 queue as readable CSV files (most doubtful first) and a typed copy."""
    fl = LinkageFlow(spark, tables_dir)
    queue = fl.stage1.where(F.col("route") == "review").select(*matching.MATCH_COLUMNS)
    out = write_report(queue, os.path.join(new_run_dir(spark, "review_queue"), "queue"),
                       sort_cols=review.queue_order())
    return spark.read.parquet(os.path.join(out, "typed"))


def audit_sample_auto_matches(spark: SparkSession, tables_dir: str, fraction: float = AUDIT_FRACTION,
                              seed: int = AUDIT_SEED) -> DataFrame:
    """A seeded random sample of ceil(fraction * n) auto-approved pairs from each tier."""
    auto = LinkageFlow(spark, tables_dir).stage1.where(F.col("route") == "auto").select(*matching.MATCH_COLUMNS)
    return stratified_sample(auto, "tier", "pair_id", fraction, seed)



def _held_out(pair: F.Column) -> F.Column:
    """Pairs kept aside for checking the model: those whose id's second character is 'e' or 'f'."""
    return F.substring(pair, 2, 1).isin("e", "f")


def review_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P(keep) for every reviewed stage-1 pair, from a model fitted on the pairs not held out."""
    fl = LinkageFlow(spark, tables_dir)
    labelled = (review.latest_decisions(fl.verdicts.where(F.col("stage") == "match"))
                .select("pair_id", "source_name", "target_name", "keep")
                .withColumn("held_out", _held_out(F.col("pair_id"))))
    model = review_model.fit_keep_model(labelled.where(~F.col("held_out")), fl.forms)
    return review_model.score_pairs(model, labelled, fl.forms).select("pair_id", "p_keep", "held_out")


def model_prioritized_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stage-1 review queue ordered by the learned chance that a pair is wrong, highest first."""
    fl = LinkageFlow(spark, tables_dir)
    labelled = (review.latest_decisions(fl.verdicts.where(F.col("stage") == "match"))
                .select("source_name", "target_name", "keep"))
    model = review_model.fit_keep_model(labelled, fl.forms)
    queue = fl.stage1.where(F.col("route") == "review").select(*matching.MATCH_COLUMNS)
    scored = review_model.score_pairs(model, queue, fl.forms).withColumn("p_wrong", 1.0 - F.col("p_keep"))
    return with_position(scored.drop("p_keep"), [F.col("p_wrong").desc(), F.col("pair_id").asc()])

# What the jobs over the decision log alone return, stated in plain SQL for DuckDB.
_DECIDED_CTE = (
    f"decided AS (SELECT *, coalesce(pair_id, {pair_id_sql('source_name', 'target_name')}) AS pid "
    f"FROM review_verdicts WHERE keep IS NOT NULL), "
    f"ranked AS (SELECT *, row_number() OVER (PARTITION BY stage, pid ORDER BY decided_at DESC, review_id DESC) "
    f"AS rn, count(*) OVER (PARTITION BY stage, pid) AS n FROM decided)"
)

LATEST_REVIEW_DECISIONS_SQL = (
    f"WITH {_DECIDED_CTE} "
    f"SELECT stage, pid AS pair_id, source_name, target_name, keep, reviewer, decided_at, "
    f"CAST(n AS BIGINT) AS n_decisions FROM ranked WHERE rn = 1"
)

REVIEWER_DISAGREEMENTS_SQL = (
    f"WITH {_DECIDED_CTE}, "
    f"counts AS (SELECT stage, pid, count(*) FILTER (WHERE keep) AS n_true, "
    f"count(*) FILTER (WHERE NOT keep) AS n_false, count(DISTINCT reviewer) AS n_reviewers "
    f"FROM decided GROUP BY stage, pid) "
    f"SELECT c.stage, c.pid AS pair_id, CAST(n_true AS BIGINT) AS n_true, CAST(n_false AS BIGINT) AS n_false, "
    f"CAST(n_reviewers AS BIGINT) AS n_reviewers, r.keep AS final_keep "
    f"FROM counts c JOIN ranked r ON r.stage = c.stage AND r.pid = c.pid AND r.rn = 1 "
    f"WHERE n_true > 0 AND n_false > 0"
)

PAIR_ID_CHECK_SQL = (
    f"SELECT review_id, pair_id, {pair_id_sql('source_name', 'target_name')} AS expected, "
    f"CASE WHEN pair_id IS NULL THEN 'missing' ELSE 'mismatch' END AS problem FROM review_verdicts "
    f"WHERE pair_id IS NULL OR pair_id <> {pair_id_sql('source_name', 'target_name')}"
)

"""The flow over files as its users keep them: CSV tables in, review queues out, edited queues back in.

The work is cut at the reviews.  ``start_from_files`` loads the files, matches names and exports both queues;
reviewers delete the pairs they find wrong and save the rest; ``finish_from_files`` goes on from what they left.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patlink.operators import review
from patlink.plans.flow import STUDY_YEARS, LinkageFlow
from patlink.plans.matching_jobs import write_match_stage
from patlink.plans.outcome_jobs import outcome_from_queues, snapshot_root
from patlink.session import apply_job_settings
from patlink.sources.ingest import read_acquirors_csv, read_patent_csvs, read_registry_csv
from patlink.sources.sinks import exists, publish_snapshot, read_reviewed, run_timestamp, store_table, write_report
from patlink.sources.tables import table_path

STAGE1_QUEUE = os.path.join("match_stage", "review_queue", "readable")
REGISTRY_QUEUE = os.path.join("registry_queue", "readable")


def load_files(spark: SparkSession, patent_files: Sequence[str], acquirors_file: str, registry_file: str,
               legal_forms: DataFrame, folder: str) -> str:
    """Store CSV inputs as typed tables under ``folder``, from which every job of the library can read them."""
    apply_job_settings(spark)
    store_table(read_patent_csvs(spark, patent_files), table_path(folder, "patents"))
    store_table(read_acquirors_csv(spark, acquirors_file), table_path(folder, "acquirors"))
    store_table(read_registry_csv(spark, registry_file), table_path(folder, "registry"))
    store_table(legal_forms, table_path(folder, "legal_forms"))
    return folder


def start_from_files(spark: SparkSession, patent_files: Sequence[str], acquirors_file: str, registry_file: str,
                     legal_forms: DataFrame, run_dir: str) -> str:
    """Load the files, match names and export the stage-1 and registry queues under ``run_dir`` for review."""
    fl = LinkageFlow(spark, load_files(spark, patent_files, acquirors_file, registry_file, legal_forms,
                                       os.path.join(run_dir, "tables")))
    write_match_stage(fl.stage1, os.path.join(run_dir, "match_stage"))
    write_report(fl.registry_pairs, os.path.join(run_dir, "registry_queue"), sort_cols=review.queue_order())
    return run_dir


def decisions_of(spark: SparkSession, queue: DataFrame, edited: str) -> DataFrame:
    """(pair_id, keep) for a whole queue: pairs left in the edited file set are kept, deleted ones aren't.

    A missing file set, or an id that isn't in the queue, stops the run.
    """
    if not exists(spark, edited):
        raise FileNotFoundError(f"edited review queue missing: {edited}")
    return review.apply_reviewed_file(queue.select("pair_id"), read_reviewed(spark, edited)).select(
        "pair_id", (F.col("outcome") == "accepted").alias("keep"))


def finish_from_files(spark: SparkSession, run_dir: str, edited_stage1: str, edited_registry: str,
                      years: Sequence[int] = STUDY_YEARS) -> DataFrame:
    """Continue a run of ``start_from_files`` from the edited queues; publishes the outcome as a new snapshot."""
    started = run_timestamp()
    fl = LinkageFlow(spark, os.path.join(run_dir, "tables"))
    stage1 = spark.read.parquet(os.path.join(run_dir, "match_stage", "pairs"))
    registry_pairs = spark.read.parquet(os.path.join(run_dir, "registry_queue", "typed"))
    fl.match_decisions = decisions_of(spark, stage1.where("route = 'review'"), edited_stage1)
    fl.registry_decisions = decisions_of(spark, registry_pairs, edited_registry)
    outcome = outcome_from_queues(fl, stage1, registry_pairs, os.path.join(run_dir, "outcome"), years)
    return spark.read.parquet(publish_snapshot(outcome, snapshot_root(spark), started))

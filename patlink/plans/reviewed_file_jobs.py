"""Jobs over stored match result files and the review files that reviewers returned."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patlink.functions.names import legal_form_words
from patlink.operators import dictionary as dic
from patlink.operators import review
from patlink.operators.ownership import keyed_by_name
from patlink.plans.dictionary_jobs import write_dictionary_stage
from patlink.session import apply_job_settings, new_run_dir
from patlink.sources.sinks import csv_writer, readable, store_table, write_report
from patlink.sources.tables import Tables


def reviewed_queues(tables: Tables) -> DataFrame:
    """The rows of all stored review queues with their outcome."""
    return review.review_outcomes(tables.match_files.where("route = 'review'"), tables.review_exports)


def apply_reviewed_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored review queue split by its edited export; writes a report of refused files and their foreign ids."""
    tables = Tables(apply_job_settings(spark), tables_dir)
    foreign = review.foreign_ids(tables.match_files.where("route = 'review'"), tables.review_exports)
    write_report(foreign, os.path.join(new_run_dir(spark, "apply_reviewed_file"), "refused"), sort_cols=["file_name", "pair_id"])
    return reviewed_queues(tables).select("line_id", "file_name", "pair_id", "source_name", "target_name", "outcome")


def dictionary_from_reviewed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dictionary over all study periods, from auto results and the accepted rows of returned review files.

    Batches go by the period's first year, reviewed rows before auto results, so that a later period never changes
    what an earlier one settled.  Writes the dictionary, a readable view, statistics and any conflicts.
    """
    tables = Tables(apply_job_settings(spark), tables_dir)
    files = tables.match_files.where("route IN ('auto', 'review')")
    order = Window.orderBy("first_year", F.desc("route"))  # over one row per period and route
    batches = files.select("first_year", "route").distinct().withColumn("batch_seq", F.row_number().over(order).cast("int"))
    accepted = reviewed_queues(tables).where("outcome = 'accepted'").drop("outcome")
    mappings = (files.where("route = 'auto'").unionByName(accepted).join(F.broadcast(batches), ["first_year", "route"])
                .select(F.col("source_name").alias("alias"), F.col("target_name").alias("acquiror_name"), "match_type",
                        F.col("route").alias("origin"), "score", "batch_seq"))
    out = new_run_dir(spark, "dictionary_from_reviewed_files")
    dictionary = write_dictionary_stage(mappings, out)
    targets = (spark.read.parquet(os.path.join(out, "mappings")).groupBy("alias")
               .agg(F.countDistinct("acquiror_name").alias("n_targets")))
    return dictionary.join(targets, "alias").select(*dic.DICTIONARY_COLUMNS, "n_targets")


def prefilled_review_queues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored queue row still to be reviewed, with a proposal from decisions on the same companies elsewhere.

    Writes the queues for the reviewers, one folder of CSV files each, disputed and undecided pairs first.
    """
    tables = Tables(apply_job_settings(spark), tables_dir)
    keyed = keyed_by_name(reviewed_queues(tables), {"source_name": "source_key", "target_name": "target_key"},
                          legal_form_words(tables.legal_forms))
    out = new_run_dir(spark, "prefilled_review_queues")
    rows = store_table(review.proposals(keyed).select("line_id", "file_name", "pair_id", "source_name", "target_name", "n_accepted",
                                                      "n_rejected", "proposal"), os.path.join(out, "typed"))
    # Ordered by range, so that a long queue is written by several tasks and its files follow one another.
    settled = F.col("proposal").isin("keep", "delete")
    files = readable(rows.withColumn("queue", F.col("file_name"))).orderBy("queue", settled, "proposal", "pair_id")
    csv_writer(files).partitionBy("queue").csv(os.path.join(out, "queues"))
    return rows

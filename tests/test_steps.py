"""Side effects the stage jobs must have: written outputs, ordering of readable files, refusals."""

from __future__ import annotations

import glob
import os

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from patlink.functions.names import legal_form_words
from patlink.operators.ordering import with_position
from patlink.operators.similarity_join import similarity_join
from patlink.plans import matching_jobs, panel_jobs
from patlink.plans.flow import LinkageFlow
from patlink.session import new_run_dir
from patlink.sources.sinks import write_report

ODD = data_dir("odd")


def test_match_stage_writes_its_outputs(spark):
    out = new_run_dir(spark, "steps")
    stored = matching_jobs.write_match_stage(LinkageFlow(spark, ODD).stage1, out)
    n_auto = stored.where("route = 'auto'").count()
    n_review = stored.where("route = 'review'").count()
    assert spark.read.parquet(os.path.join(out, "auto", "typed")).count() == n_auto
    assert spark.read.parquet(os.path.join(out, "review_queue", "typed")).count() == n_review
    assert spark.read.option("header", True).csv(os.path.join(out, "review_queue", "readable")).count() == n_review
    counts = spark.read.parquet(os.path.join(out, "tier_counts")).collect()
    assert sum(r.n_pairs for r in counts) == n_auto + n_review


def test_readable_queue_files_are_in_inspection_order(spark):
    queue = LinkageFlow(spark, ODD).stage1.where("route = 'review'").drop("route")
    from patlink.operators.review import queue_order
    out = write_report(queue, os.path.join(new_run_dir(spark, "steps"), "queue"), rows_per_file=100,
                       sort_cols=queue_order())
    rows = []
    for f in sorted(glob.glob(os.path.join(out, "readable", "*.csv"))):
        rows += spark.read.option("header", True).csv(f).collect()
    keys = [(r.ambiguous != "true", float(r.score), r.pair_id) for r in rows]
    assert len(keys) == queue.count() and keys == sorted(keys)


def test_best_pairs_are_scored_once(spark):
    plan = matching_jobs.best_match(spark, ODD)._jdf.queryExecution().optimizedPlan().toString()
    assert "levenshtein" not in plan


def test_positions_are_consecutive_over_many_rows(spark):
    rows = spark.range(1_000_000).select("id", F.xxhash64("id").alias("code"), F.rand(3).alias("other"))
    placed = with_position(rows, [F.col("code")])
    n, low, high = placed.select(F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert (n, low, high) == (1_000_000, 1, 1_000_000)


def test_further_deal_columns_and_long_form_lists_are_kept(spark, tmp_path):
    folder = str(tmp_path / "tables")
    os.mkdir(folder)
    for name in os.listdir(ODD):
        if name != "acquirors.parquet":
            os.symlink(os.path.join(ODD, name), os.path.join(folder, name))
    deals = spark.read.parquet(os.path.join(ODD, "acquirors.parquet")).withColumn("deal_note", F.lit("kept"))
    deals.write.parquet(os.path.join(folder, "acquirors.parquet"))
    assert panel_jobs.aggregate_stage(spark, folder).where("deal_note = 'kept'").count() == deals.count()
    forms = spark.range(6000).select(F.concat(F.lit("form"), "id").alias("form"))
    assert len(legal_form_words(forms)) == 6000


def test_threshold_outside_the_range_fails(spark):
    keys = spark.createDataFrame([("ALPHA BETA", 50)], "key string, t int")
    with pytest.raises(Exception, match="similarity threshold"):
        similarity_join(keys, keys.select("key"), threshold_col="t", right_threshold=90).collect()

"""Physical-plan checks: no all-pairs joins, no Python in the core flow, pruned scans."""

from __future__ import annotations

import os

from compare import data_dir
from pyspark.sql import functions as F

from patlink.operators import matching
from patlink.plans import registry_jobs
from patlink.plans.flow import LinkageFlow
from patlink.session import new_run_dir
from patlink.sources.ingest import store_by_year, split_usable

ODD = data_dir("odd")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fuzzy_join_has_no_all_pairs_join(spark):
    fl = LinkageFlow(spark, ODD)
    text = plan(matching.fuzzy_pairs(fl.unmatched_keys, fl.acquiror_keys, 80))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text


def test_core_flow_runs_no_python(spark):
    fl = LinkageFlow(spark, ODD)
    for df in (fl.stage1, fl.dictionary, fl.resolved(), fl.registry_pairs):
        text = plan(df)
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert python_node not in text


def test_registry_names_scan_reads_only_the_name_column(spark):
    df = registry_jobs.ingest_registry_names(spark, ODD)
    scans = [line for line in plan(df).splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert scans and all("ReadSchema: struct<conm:string>" in line for line in scans)


def test_year_store_prunes_partitions(spark):
    root = os.path.join(new_run_dir(spark, "plan-test"), "by_year")
    typed, _ = split_usable(LinkageFlow(spark, ODD).patents)
    store_by_year(typed, root)
    one_year = spark.read.parquet(root).where(F.col("patent_year") == 1995)
    text = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(patent_year" in text and "= 1995)" in text
    assert one_year.count() == typed.where(F.col("patent_year") == 1995).count()


def test_name_keys_are_computed_once_per_distinct_name(spark):
    fl = LinkageFlow(spark, ODD)
    text = plan(fl.patent_keys)
    assert "regexp_replace" not in text


def test_patent_scans_read_only_needed_columns(spark):
    from patlink.operators import panel

    fl = LinkageFlow(spark, ODD)
    text = plan(panel.resolve_with_rows(fl.patents, fl.dictionary))
    schemas = {line.split("ReadSchema: ")[1] for line in text.splitlines() if "ReadSchema: " in line}
    assert "struct<patent_id:string,assignee_name:string,patent_year:string,inventor_count:int>" in schemas
    assert not any("inventor_ids" in s or "loaded_at" in s for s in schemas)

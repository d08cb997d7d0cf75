"""Stage-2 jobs: merge reviewed and automatic stage-1 results into the alias dictionary.

Batches are listed reviewed-first, so a reviewer's decision outranks an
automatic match of the same alias.  The dictionary is a table (alias ->
acquiror), never a driver-side map, so it can grow with the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patlink.functions.names import typed_year
from patlink.operators import dictionary as dic
from patlink.plans.flow import LinkageFlow
from patlink.session import new_run_dir
from patlink.sources.sinks import store_table, write_report

# Periods matched separately and then merged: the earlier one first.
PERIOD_A = (1976, 1999)
PERIOD_B = (2000, 2024)


def union_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer-kept stage-1 pairs (batch 1) stacked on auto-approved ones (batch 2)."""
    return LinkageFlow(spark, tables_dir).mappings


def build_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One acquiror per alias: lowest batch, then highest score, then lowest acquiror name."""
    return LinkageFlow(spark, tables_dir).dictionary


def dictionary_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aliases mapped to several acquirors, every competitor listed and the winner marked."""
    fl = LinkageFlow(spark, tables_dir)
    return dic.dictionary_conflicts(fl.mappings, fl.dictionary)


def dictionary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, aliases, targets, kept, duplicate and overruled mappings per batch and in total."""
    fl = LinkageFlow(spark, tables_dir)
    return dic.dictionary_statistics(fl.mappings, fl.dictionary)


def dictionary_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary in reading order, grouped by acquiror, with alias counts."""
    return dic.dictionary_view(LinkageFlow(spark, tables_dir).dictionary)


def write_dictionary_stage(mappings: DataFrame, out_dir: str) -> DataFrame:
    """Write the dictionary, its readable view, conflicts and statistics; return the stored dictionary.

    The mappings are stored first, so the four outputs read one durable copy
    instead of recomputing stage 1 each.
    """
    stored_mappings = store_table(mappings, os.path.join(out_dir, "mappings"))
    dictionary = store_table(dic.build_dictionary(stored_mappings), os.path.join(out_dir, "dictionary"))
    write_report(dic.dictionary_view(dictionary), os.path.join(out_dir, "view"), sort_cols=["position"])
    conflicts = dic.dictionary_conflicts(stored_mappings, dictionary)
    if conflicts.limit(1).count() > 0:
        write_report(conflicts, os.path.join(out_dir, "conflicts"), sort_cols=["alias", "acquiror_name"])
    write_report(dic.dictionary_statistics(stored_mappings, dictionary), os.path.join(out_dir, "statistics"),
                 sort_cols=[F.col("batch_seq").asc_nulls_last()])
    return dictionary


def dictionary_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 2: dictionary, readable view, conflict report and build statistics, all written."""
    fl = LinkageFlow(spark, tables_dir)
    return write_dictionary_stage(fl.mappings, new_run_dir(spark, "dictionary_stage"))


def _period_rows(patents: DataFrame, period: tuple[int, int]) -> DataFrame:
    year = typed_year(F.col("patent_year"))
    return patents.where(year.between(period[0], period[1]))


def period_dictionaries(fl: LinkageFlow, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(earlier-period dictionary, dictionary extended with the later period), both stored.

    Each period is matched on its own rows.  The extension starts from the
    stored earlier dictionary and the later period's batches only; it equals
    a rebuild from all four batches because stored winners are the minima of
    batches that all precede the new ones.
    """
    first = fl.batches_for(fl.stage1_for(_period_rows(fl.patents, PERIOD_A)))
    old = store_table(dic.build_dictionary(dic.union_results(first, 1)), os.path.join(out_dir, "v1"))
    later = fl.batches_for(fl.stage1_for(_period_rows(fl.patents, PERIOD_B)))
    new = store_table(dic.extend_dictionary(old, later, len(first) + 1), os.path.join(out_dir, "v2"))
    return old, new


def extend_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1976-1999 dictionary extended with 2000-2024 matches, stored as a new version."""
    _, new = period_dictionaries(LinkageFlow(spark, tables_dir), new_run_dir(spark, "dictionary_versions"))
    return new


def dictionary_changes_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aliases that appear, vanish or change acquiror when the later period is added."""
    old, new = period_dictionaries(LinkageFlow(spark, tables_dir), new_run_dir(spark, "dictionary_versions"))
    return dic.dictionary_changes(old, new)

"""Stage-3 jobs: resolve patents through the dictionary, count per acquiror and year, widen.

Counts stay in a long panel (acquiror, year) until the last projection turns
them into patent_YYYY / patent_inventor_YYYY columns on the deal table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patlink.functions.names import clean_name
from patlink.operators import names, panel
from patlink.operators.identifiers import ID_COLUMNS
from patlink.operators.ordering import top_k
from patlink.plans.flow import STUDY_FIRST, STUDY_LAST, STUDY_YEARS, LinkageFlow
from patlink.plans.flow_sql import FORM_PATTERN_CTE, blank_sql, clean_key_sql, typed_year_sql
from patlink.session import new_run_dir
from patlink.sources.sinks import store_table

TOP_ACQUIRORS = 20


def usable_patents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every patent row with its typed year and why it is unusable (null when usable)."""
    fl = LinkageFlow(spark, tables_dir)
    return names.usable_patents(fl.patents, fl.forms)


def select_years(spark: SparkSession, tables_dir: str, first: int = STUDY_FIRST,
                 last: int = STUDY_LAST) -> DataFrame:
    """Patent rows of the study period, repeated rows kept."""
    return names.select_years(LinkageFlow(spark, tables_dir).patents, first, last)


def resolve_patents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable study-period patents whose raw assignee name is a dictionary alias, with the acquiror."""
    return LinkageFlow(spark, tables_dir).resolved()


def yearly_patent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patents per acquiror and year."""
    return panel.yearly_patent_counts(LinkageFlow(spark, tables_dir).resolved())


def yearly_inventor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated inventors per acquiror and year, summed over distinct patents."""
    return panel.yearly_inventor_counts(LinkageFlow(spark, tables_dir).resolved())


def yearly_distinct_inventors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct inventor people per acquiror and year, from the inventor lists."""
    fl = LinkageFlow(spark, tables_dir)
    return panel.yearly_distinct_inventors(fl.resolved(), fl.patents)


def approx_distinct_inventors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct inventor people per acquiror and year."""
    fl = LinkageFlow(spark, tables_dir)
    return panel.approx_distinct_inventors(fl.resolved(), fl.patents)


def pivot_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per acquiror with patent_YYYY and patent_inventor_YYYY columns, zeros when absent."""
    return panel.pivot_years(panel.patent_panel(LinkageFlow(spark, tables_dir).resolved()), STUDY_YEARS)


def rank_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each acquiror's raw patent-side spellings with their position: most rows first, then name."""
    return panel.rank_aliases(LinkageFlow(spark, tables_dir).resolved_rows())


def collect_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each acquiror's patent-side spellings as a list in position order."""
    return panel.collect_aliases(panel.rank_aliases(LinkageFlow(spark, tables_dir).resolved_rows()))


def alias_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alias lists spread into patent_name, patent_name_1, ... (width of the longest list)."""
    aliases = panel.collect_aliases(panel.rank_aliases(LinkageFlow(spark, tables_dir).resolved_rows()))
    return panel.alias_columns(aliases, panel.alias_width(aliases))


def statistics_table(fl: LinkageFlow, dictionary: DataFrame, years=STUDY_YEARS) -> DataFrame:
    """The deal table with yearly counts and alias columns, identifiers last.

    The long panel and the alias lists are stored before widening: the width
    of the alias columns is one number computed from them, and the final join
    then reads durable, small tables.
    """
    spark = fl.spark
    out = new_run_dir(spark, "aggregate")
    resolved = store_table(panel.resolve_with_rows(fl.patents, dictionary, min(years), max(years)),
                           os.path.join(out, "resolved"))
    long_panel = panel.patent_panel(resolved)
    aliases = store_table(panel.collect_aliases(panel.rank_aliases(resolved, counted=True)),
                          os.path.join(out, "aliases"))
    width = panel.alias_width(aliases)
    wide = panel.pivot_years(long_panel, years)
    attached = panel.attach_statistics(fl.acquirors, wide, panel.alias_columns(aliases, width), years, width)
    front = [c for c in fl.acquirors.columns if c not in ID_COLUMNS]
    added = [c for c in attached.columns if c not in fl.acquirors.columns]
    return attached.select(*front, *added, *ID_COLUMNS)


def attach_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal rows with yearly counts and alias columns; the row count never changes."""
    fl = LinkageFlow(spark, tables_dir)
    dictionary = store_table(fl.dictionary, os.path.join(new_run_dir(spark, "attach_statistics"), "dictionary"))
    full = statistics_table(fl, dictionary)
    keep = [c for c in full.columns if c not in fl.acquirors.columns or c in ("row_id", "acquiror_name")]
    return full.select(*keep)


def aggregate_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 3: every deal row with yearly patent and inventor counts and alias columns.

    The dictionary is stored first, so stage 1 runs once however often the
    statistics read it.
    """
    fl = LinkageFlow(spark, tables_dir)
    run = new_run_dir(spark, "aggregate_stage")
    dictionary = store_table(fl.dictionary, os.path.join(run, "dictionary"))
    return store_table(statistics_table(fl, dictionary), os.path.join(run, "outcome"))


def resolution_rate_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the share of usable patents that resolve to an acquiror."""
    fl = LinkageFlow(spark, tables_dir)
    usable = panel.usable_in_period(fl.patents, None, None)
    aliases = fl.dictionary.select(F.col("alias").alias("assignee_name")).withColumn("hit", F.lit(1))
    per_patent = (usable.join(aliases, "assignee_name", "left")
                  .groupBy("patent_year", "patent_id")
                  .agg(F.max("hit").alias("hit")))
    return (per_patent.groupBy("patent_year")
            .agg(F.count(F.lit(1)).alias("n_patents"), F.count("hit").alias("n_resolved"))
            .withColumn("rate", F.col("n_resolved") / F.col("n_patents")))


def co_assigned_patents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patents owned by several assignee keys, and the acquirors their names resolve to."""
    fl = LinkageFlow(spark, tables_dir)
    keyed = (fl.patents.select("patent_id", "assignee_name",
                               clean_name(F.col("assignee_name"), fl.forms).alias("key"))
             .where(F.col("key").isNotNull())
             .distinct())
    lookup = fl.dictionary.select(F.col("alias").alias("assignee_name"), "acquiror_name")
    per_patent = (keyed.join(lookup, "assignee_name", "left")
                  .groupBy("patent_id")
                  .agg(F.countDistinct("key").alias("n_assignees"),
                       F.array_sort(F.collect_set("acquiror_name")).alias("acquirors")))
    return (per_patent.where(F.col("n_assignees") > 1)
            .withColumn("n_acquirors", F.size("acquirors").cast("int")))


def deal_patent_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per announcement year, deals whose acquiror has any resolved study-period patent."""
    fl = LinkageFlow(spark, tables_dir)
    covered_names = (panel.yearly_patent_counts(fl.resolved())
                     .where(F.col("n_patents") > 0)
                     .select("acquiror_name").distinct().withColumn("covered", F.lit(1)))
    deals = fl.acquirors.select(F.year("announce_date").alias("announce_year"), "acquiror_name")
    return (deals.join(covered_names, "acquiror_name", "left")
            .groupBy("announce_year")
            .agg(F.count(F.lit(1)).alias("n_deals"), F.count("covered").alias("n_covered"))
            .withColumn("share", F.col("n_covered") / F.col("n_deals")))


def portfolio_totals(fl: LinkageFlow) -> DataFrame:
    resolved = fl.resolved(None, None)
    per_patent = (resolved.groupBy("acquiror_name", "patent_id")
                  .agg(F.coalesce(F.max("inventor_count"), F.lit(0)).alias("inv"),
                       F.min("patent_year").alias("y0"), F.max("patent_year").alias("y1")))
    return (per_patent.groupBy("acquiror_name")
            .agg(F.count(F.lit(1)).alias("n_patents"), F.sum("inv").cast("long").alias("n_inventors"),
                 F.min("y0").cast("int").alias("first_year"), F.max("y1").cast("int").alias("last_year")))


def acquiror_portfolio_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patents, inventors and year range per acquiror over the whole patent history."""
    return portfolio_totals(LinkageFlow(spark, tables_dir))


def top_acquirors_by_patents(spark: SparkSession, tables_dir: str, k: int = TOP_ACQUIRORS) -> DataFrame:
    """The k acquirors with most distinct patents over all years, with their share."""
    fl = LinkageFlow(spark, tables_dir)
    totals = portfolio_totals(fl)
    # One number comes back to the driver: the distinct resolved patents.
    resolved_total = fl.resolved(None, None).select("patent_id").distinct().count()
    top = top_k(totals, [F.col("n_patents").desc(), F.col("acquiror_name").asc()], k)
    return top.select(F.col("rank").cast("int"), "acquiror_name", "n_patents",
                      F.try_divide(F.col("n_patents").cast("double"), F.lit(float(resolved_total))).alias("share"))



def alias_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per acquiror and year, the patent-side spellings that resolve to it for the first time.

    Over all usable years: each (acquiror, spelling) pair's first year, with
    the spelling's rows in that year and the acquiror's spellings seen before.
    """
    fl = LinkageFlow(spark, tables_dir)
    per_year = (panel.resolved_rows(fl.patents, fl.dictionary, None, None)
                .groupBy("acquiror_name", "assignee_name", "patent_year")
                .agg(F.count(F.lit(1)).alias("n_records")))
    first = (per_year.groupBy("acquiror_name", "assignee_name")
             .agg(F.min_by(F.struct("patent_year", "n_records"), F.col("patent_year")).alias("f"))
             .select("acquiror_name", "assignee_name", F.col("f.patent_year").alias("first_year"),
                     F.col("f.n_records").alias("n_records")))
    earlier = Window.partitionBy("acquiror_name").orderBy("first_year").rangeBetween(Window.unboundedPreceding, -1)
    return first.withColumn("n_known_before", F.coalesce(F.count(F.lit(1)).over(earlier), F.lit(0)).cast("long"))

# What the row-level jobs of the patent table return, stated in plain SQL for DuckDB.
SELECT_YEARS_SQL = (
    f"SELECT patent_id, assignee_name, {typed_year_sql('patent_year')} AS patent_year, source_file, loaded_at "
    f"FROM patents WHERE {typed_year_sql('patent_year')} BETWEEN 1993 AND 1997"
)

USABLE_PATENTS_SQL = (
    f"WITH {FORM_PATTERN_CTE} "
    f"SELECT patent_id, assignee_name, {typed_year_sql('patent_year')} AS patent_year, "
    f"CASE WHEN {blank_sql('patent_id')} THEN 'no_id' "
    f"WHEN {clean_key_sql('assignee_name')} IS NULL THEN 'no_name' "
    f"WHEN {typed_year_sql('patent_year')} IS NULL THEN 'no_year' "
    f"WHEN {typed_year_sql('patent_year')} NOT BETWEEN 1976 AND 2024 THEN 'out_of_range' END AS reason "
    f"FROM patents"
)

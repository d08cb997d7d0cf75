"""Yearly patent statistics per acquiror, alias lists and the wide outcome columns.

All counts are grouped aggregations with map-side partial aggregation; distinct
counts group by the patent (or person) first, so the acquiror owning a third of
all rows is spread over many tasks before its totals are combined.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patlink.functions.names import is_blank, typed_year
from patlink.operators.joins import lookup_join


def usable_in_period(patents: DataFrame, first: int | None, last: int | None) -> DataFrame:
    """Patent rows with a non-blank id and a typed year (within [first, last] when given)."""
    rows = patents.withColumn("patent_year", typed_year(F.col("patent_year")))
    cond = ~is_blank(F.col("patent_id")) & F.col("patent_year").isNotNull()
    if first is not None:
        cond = cond & (F.col("patent_year") >= first)
    if last is not None:
        cond = cond & (F.col("patent_year") <= last)
    return rows.where(cond)


def resolved_rows(patents: DataFrame, dictionary: DataFrame, first: int | None = 1993,
                  last: int | None = 1997) -> DataFrame:
    """Usable patent rows whose raw assignee name is a dictionary alias, with the acquiror.

    The dictionary is the lookup side; adaptive execution broadcasts it when
    measured small and otherwise splits the hot assignee's partition.
    """
    rows = usable_in_period(patents, first, last)
    lookup = dictionary.select(F.col("alias").alias("assignee_name"), "acquiror_name")
    return lookup_join(rows, lookup, "assignee_name")


def resolve_patents(patents: DataFrame, dictionary: DataFrame, first: int | None = 1993,
                    last: int | None = 1997) -> DataFrame:
    """One row per distinct (patent_id, assignee_name, year) resolved to an acquiror."""
    return (resolved_rows(patents, dictionary, first, last)
            .groupBy("patent_id", "assignee_name", "patent_year", "acquiror_name")
            .agg(F.max("inventor_count").alias("inventor_count"))
            .select("patent_id", "assignee_name", "patent_year", "acquiror_name", "inventor_count"))


def resolve_with_rows(patents: DataFrame, dictionary: DataFrame, first: int | None = 1993,
                      last: int | None = 1997) -> DataFrame:
    """``resolve_patents`` plus n_rows, the patent rows behind each resolved record.

    One scan and one aggregation feed both the yearly counts (from the
    records) and the alias ranking (from n_rows summed per spelling).
    """
    return (resolved_rows(patents, dictionary, first, last)
            .groupBy("patent_id", "assignee_name", "patent_year", "acquiror_name")
            .agg(F.max("inventor_count").alias("inventor_count"), F.count(F.lit(1)).alias("n_rows")))


def alias_counts(resolved: DataFrame) -> DataFrame:
    """(acquiror_name, assignee_name, n_records) from ``resolve_with_rows`` output."""
    return (resolved.groupBy("acquiror_name", "assignee_name")
            .agg(F.sum("n_rows").cast("long").alias("n_records")))


def patent_panel(resolved: DataFrame) -> DataFrame:
    """(acquiror_name, patent_year, n_patents, n_inventors): a patent counts once per acquiror
    and year; inventors are the largest stated count per patent, null as 0."""
    per_patent = (resolved.groupBy("acquiror_name", "patent_year", "patent_id")
                  .agg(F.coalesce(F.max("inventor_count"), F.lit(0)).alias("inv")))
    return (per_patent.groupBy("acquiror_name", "patent_year")
            .agg(F.count(F.lit(1)).alias("n_patents"), F.sum("inv").cast("long").alias("n_inventors")))


def yearly_patent_counts(resolved: DataFrame) -> DataFrame:
    return patent_panel(resolved).select("acquiror_name", "patent_year", "n_patents")


def yearly_inventor_counts(resolved: DataFrame) -> DataFrame:
    return patent_panel(resolved).select("acquiror_name", "patent_year", "n_inventors")


def yearly_distinct_inventors(resolved: DataFrame, patents: DataFrame) -> DataFrame:
    """Distinct inventor people per acquiror and year, from the inventor lists of all rows
    of the resolved patents; groups without any listed person get 0."""
    keys = resolved.select("acquiror_name", "patent_year", "patent_id").distinct()
    listed = patents.select("patent_id", "inventor_ids").join(keys.select("patent_id").distinct(), "patent_id", "left_semi")
    people = listed.select("patent_id", F.explode("inventor_ids").alias("person")).where(F.col("person").isNotNull()).distinct()
    counted = (keys.join(people, "patent_id")
               .groupBy("acquiror_name", "patent_year")
               .agg(F.countDistinct("person").alias("n_people")))
    groups = keys.select("acquiror_name", "patent_year").distinct()
    return (groups.join(counted, ["acquiror_name", "patent_year"], "left")
            .select("acquiror_name", "patent_year",
                    F.coalesce("n_people", F.lit(0)).cast("long").alias("n_people")))


def approx_distinct_inventors(resolved: DataFrame, patents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct inventor people per acquiror and year.

    One aggregation pass with fixed-size sketches per group, instead of the
    exact count's shuffle of every (group, person) pair.
    """
    keys = resolved.select("acquiror_name", "patent_year", "patent_id").distinct()
    people = patents.select("patent_id", F.explode("inventor_ids").alias("person"))
    est = (keys.join(people, "patent_id")
           .groupBy("acquiror_name", "patent_year")
           .agg(F.approx_count_distinct("person", rsd).alias("est")))
    groups = keys.select("acquiror_name", "patent_year").distinct()
    return (groups.join(est, ["acquiror_name", "patent_year"], "left")
            .select("acquiror_name", "patent_year",
                    F.coalesce("est", F.lit(0)).cast("double").alias("est_people")))


def pivot_years(panel: DataFrame, years: Sequence[int]) -> DataFrame:
    """One row per acquiror: patent_Y columns, then patent_inventor_Y columns; 0 when absent.

    Conditional sums over the known year list (what ``pivot`` does, without
    its null cells and generated names).
    """
    ys = [int(y) for y in years]
    in_years = panel.where(F.col("patent_year").isin(ys))
    aggs = [F.sum(F.when(F.col("patent_year") == y, F.col("n_patents")).otherwise(0)).cast("long")
            .alias(f"patent_{y}") for y in ys]
    aggs += [F.sum(F.when(F.col("patent_year") == y, F.col("n_inventors")).otherwise(0)).cast("long")
             .alias(f"patent_inventor_{y}") for y in ys]
    return in_years.groupBy("acquiror_name").agg(*aggs)


def rank_aliases(resolved: DataFrame, counted: bool = False) -> DataFrame:
    """Each acquiror's raw patent-side spellings with a stable position: most rows first, then name.

    ``resolved`` holds one row per usable patent row (repeats included), or,
    with ``counted``, the output of ``resolve_with_rows``.  The window sees one
    acquiror's distinct spellings, never its patent rows.
    """
    if counted:
        counts = alias_counts(resolved)
    else:
        counts = (resolved.groupBy("acquiror_name", "assignee_name")
                  .agg(F.count(F.lit(1)).alias("n_records")))
    w = Window.partitionBy("acquiror_name").orderBy(F.col("n_records").desc(), F.col("assignee_name"))
    return counts.withColumn("position", F.row_number().over(w).cast("int"))


def collect_aliases(ranked: DataFrame) -> DataFrame:
    """Each acquiror's spellings as a list ordered by position."""
    return (ranked.groupBy("acquiror_name")
            .agg(F.array_sort(F.collect_list(F.struct("position", "assignee_name"))).alias("s"))
            .select("acquiror_name", F.transform("s", lambda x: x["assignee_name"]).alias("aliases"))
            .withColumn("n_aliases", F.size("aliases").cast("int")))


def alias_width(aliases: DataFrame) -> int:
    """Number of alias columns: the longest list, at least 1 (one number comes to the driver)."""
    row = aliases.agg(F.max("n_aliases").alias("w")).collect()[0]
    return max(1, int(row["w"] or 0))


def alias_column_names(width: int) -> list[str]:
    return ["patent_name"] + [f"patent_name_{k}" for k in range(1, width)]


def alias_columns(aliases: DataFrame, width: int) -> DataFrame:
    """Spread alias lists over patent_name, patent_name_1, ...; short lists padded with null."""
    names = alias_column_names(width)
    return aliases.select("acquiror_name",
                          *[F.get(F.col("aliases"), i).alias(n) for i, n in enumerate(names)])


# Columns that the flow adds to the deal table.
COMPUTED = re.compile(r"patent_(inventor_)?[0-9]{4}|patent_name(_[0-9]+)?|compustat_name|id_conflict")


def without_computed(acquirors: DataFrame) -> DataFrame:
    """Deal rows without the columns that an earlier run of the flow added."""
    return acquirors.drop(*[c for c in acquirors.columns if COMPUTED.fullmatch(c)])


def attach_statistics(acquirors: DataFrame, wide: DataFrame, alias_cols: DataFrame,
                      years: Sequence[int], width: int) -> DataFrame:
    """Every deal row with yearly figures (0 when absent) and alias columns (null when absent).

    Figures join on the exact raw acquiror name; repeated names each get the
    full figures, and the row count never changes (left joins on unique keys).  Columns of an earlier run are replaced.
    """
    acquirors = without_computed(acquirors)
    count_cols = [f"patent_{y}" for y in years] + [f"patent_inventor_{y}" for y in years]
    names = alias_column_names(width)
    joined = (acquirors.join(wide, "acquiror_name", "left")
              .join(alias_cols, "acquiror_name", "left"))
    base = [c for c in acquirors.columns]
    return joined.select(*base, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in count_cols],
                         *names)

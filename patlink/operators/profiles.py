"""Data-quality profiles of the raw patent and deal tables.

Each profile is one grouped aggregation; keys include the patent id or the
source file, so no group is large enough to need special skew handling, and
partial aggregation runs map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patlink.functions.names import DEFAULT_LEGAL_FORMS, clean_name, typed_year
from patlink.operators.ordering import top_k

PATENT_COLUMNS = ["patent_id", "assignee_name", "patent_year", "grant_date", "inventor_count",
                  "inventor_ids", "source_file", "loaded_at"]


def dedupe_patents(patents: DataFrame) -> DataFrame:
    """One row per (patent_id, assignee_name) holding its earliest-loaded row.

    Ties are broken by source_file, then the other columns in order, nulls
    first (struct ordering does exactly that); a null assignee is a group.
    """
    order = F.struct("loaded_at", "source_file", "patent_id", "assignee_name", "patent_year",
                     "grant_date", "inventor_count", "inventor_ids")
    first = F.min_by(F.struct(*PATENT_COLUMNS), order)
    return (patents.groupBy("patent_id", "assignee_name")
            .agg(first.alias("r"), F.count(F.lit(1)).alias("n_copies"))
            .select("r.patent_id", "r.assignee_name", "r.patent_year", "r.grant_date", "r.inventor_count",
                    "r.source_file", "r.loaded_at", "n_copies"))


def patent_file_overlap(patents: DataFrame) -> DataFrame:
    """Patents listed in more than one yearly source file."""
    return (patents.groupBy("patent_id")
            .agg(F.array_sort(F.collect_set("source_file")).alias("files"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
            .where(F.size("files") > 1))


def file_year(source_file: F.Column) -> F.Column:
    return F.regexp_extract(source_file, r"([0-9]{4})", 1).try_cast("int")


def late_patent_rows(patents: DataFrame) -> DataFrame:
    """Rows loaded on or after April 1 of the year after their file's year, by lateness in years."""
    fy = file_year(F.col("source_file"))
    deadline = F.make_timestamp(fy + 1, F.lit(4), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    late = patents.select("patent_id", "loaded_at", fy.alias("file_year"), deadline.alias("deadline"))
    return (late.where(F.col("loaded_at") >= F.col("deadline"))
            .withColumn("years_late", F.greatest(F.year("loaded_at") - F.col("file_year") - 1, F.lit(0)).cast("int"))
            .groupBy("file_year", "years_late")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("patent_id").alias("n_patents")))


def patent_year_quality(patents: DataFrame) -> DataFrame:
    """Rows per source file and year class, with rows whose year and grant date disagree."""
    y = F.col("patent_year")
    cls = (F.when(y.isNull(), "null")
           .when(F.trim(y) == "", "empty")
           .when((y != F.trim(y)) & F.trim(y).rlike(r"^[0-9]{4}\z"), "padded")
           .when(y.rlike(r"^[0-9]{4}\.0\z"), "decimal")
           .when(y.rlike(r"^[0-9]{4}\z"), "clean")
           .otherwise("junk"))
    ty = typed_year(y)
    mismatch = ty.isNotNull() & F.col("grant_date").isNotNull() & (ty != F.year("grant_date"))
    return (patents.select("source_file", cls.alias("year_class"), mismatch.alias("m"))
            .groupBy("source_file", "year_class")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("m"), 1)).alias("n_mismatch")))


def assignee_name_quality(patents: DataFrame, forms: Sequence[str] = DEFAULT_LEGAL_FORMS) -> DataFrame:
    """Rows and distinct raw names per source file and reason a name cannot be matched."""
    a = F.col("assignee_name")
    reason = (F.when(a.isNull(), "null")
              .when(F.trim(a) == "", "blank")
              .when(clean_name(a, forms).isNull(), "no_key")
              .when(F.char_length(a) > 120, "long")
              .otherwise("ok"))
    return (patents.select("source_file", "assignee_name", reason.alias("reason"))
            .groupBy("source_file", "reason")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("assignee_name").alias("n_names")))


def inventor_count_mismatch(patents: DataFrame) -> DataFrame:
    """Rows whose stated inventor count differs from the distinct people listed."""
    listed = F.size("inventor_ids")
    distinct_listed = F.size(F.array_distinct(F.filter("inventor_ids", lambda x: x.isNotNull())))
    return (patents.where(F.col("inventor_count").isNotNull() & F.col("inventor_ids").isNotNull())
            .select("patent_id", "assignee_name", "source_file", "loaded_at", "inventor_count",
                    listed.cast("int").alias("listed"), distinct_listed.cast("int").alias("distinct_listed"))
            .where(F.col("inventor_count") != F.col("distinct_listed"))
            .distinct())


def duplicate_deals(acquirors: DataFrame) -> DataFrame:
    """Deals entered more than once, and whether the copies agree apart from row_id."""
    content = [c for c in acquirors.columns if c not in ("row_id", "deal_id")]
    return (acquirors.groupBy("deal_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_list("row_id")).alias("row_ids"),
                 F.count_distinct(F.struct(*content)).alias("n_versions"))
            .where(F.col("n_rows") > 1)
            .select("deal_id", "n_rows", "row_ids", (F.col("n_versions") == 1).alias("same_content")))


def assignee_concentration(patents: DataFrame, k: int = 10) -> DataFrame:
    """Share of named rows held by the k largest raw assignee names, with a running total."""
    named = patents.where(F.col("assignee_name").isNotNull())
    counts = named.groupBy("assignee_name").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.lit(float(named.count()))
    top = top_k(counts, [F.col("n_rows").desc(), F.col("assignee_name")], k)
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return top.select(F.col("rank").cast("int"), "assignee_name", "n_rows",
                      (F.col("n_rows") / total).alias("share"),
                      (F.sum("n_rows").over(running) / total).alias("cum_share"))

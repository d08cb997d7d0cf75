"""Name-level operators: cleaning, frequencies, tiers, usable rows and study periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patlink.functions.names import DEFAULT_LEGAL_FORMS, clean_name, is_blank, typed_year

# A tier is (label, min_records, threshold); threshold None means strict matching only.
Tier = tuple[str, int, "int | None"]
DEFAULT_TIERS: list[Tier] = [("Tier 1", 1, 90)]
GRADED_TIERS: list[Tier] = [("Tier 1", 3, 90), ("Tier 2", 2, 95), ("Tier 3", 1, None)]


def clean_names(patents: DataFrame, forms: Sequence[str] = DEFAULT_LEGAL_FORMS,
                col: str = "assignee_name") -> DataFrame:
    """One row per distinct raw name (null included) with its match key."""
    return (patents.select(col).distinct()
            .withColumn("clean_name", clean_name(F.col(col), forms)))


def name_frequencies(keyed: DataFrame) -> DataFrame:
    """Distinct non-null keys with their row counts and number of raw spellings.

    ``keyed`` holds (name, n_records, key) per distinct raw name, as
    ``matching.keyed_name_counts`` builds it: rows were already reduced to one
    per raw name, so a name owning a third of all rows is one row here.
    """
    return (keyed.where(F.col("key").isNotNull())
            .groupBy(F.col("key").alias("clean_name"))
            .agg(F.sum("n_records").cast("long").alias("n_records"),
                 F.count(F.col("name")).cast("long").alias("n_spellings")))


def tier_columns(n_records: Column, tiers: Sequence[Tier]) -> tuple[Column, Column]:
    """(tier label, threshold) of a key: the first tier whose min_records <= n_records."""
    if not tiers:
        raise ValueError("at least one tier is required")
    label = None
    thr = None
    for name, min_records, threshold in reversed(list(tiers)):
        cond = n_records >= F.lit(int(min_records))
        t_val = F.lit(threshold).cast("int") if threshold is not None else F.lit(None).cast("int")
        label = F.when(cond, F.lit(name)) if label is None else F.when(cond, F.lit(name)).otherwise(label)
        thr = F.when(cond, t_val) if thr is None else F.when(cond, t_val).otherwise(thr)
    return label, thr


def assign_tiers(frequencies: DataFrame, tiers: Sequence[Tier] = DEFAULT_TIERS) -> DataFrame:
    """Label each key with its tier and that tier's threshold (null: strict only)."""
    label, thr = tier_columns(F.col("n_records"), tiers)
    return frequencies.select("clean_name", "n_records", label.alias("tier"), thr.alias("threshold"))


def usable_patents(patents: DataFrame, forms: Sequence[str] = DEFAULT_LEGAL_FORMS,
                   first: int = 1976, last: int = 2024) -> DataFrame:
    """Every patent row with its typed year and why it cannot be used (null: usable)."""
    year = typed_year(F.col("patent_year"))
    key = clean_name(F.col("assignee_name"), forms)
    reason = (F.when(is_blank(F.col("patent_id")), "no_id")
              .when(key.isNull(), "no_name")
              .when(year.isNull(), "no_year")
              .when(~year.between(first, last), "out_of_range"))
    return patents.select("patent_id", "assignee_name", year.alias("patent_year"), reason.alias("reason"))


def select_years(patents: DataFrame, first: int = 1993, last: int = 1997) -> DataFrame:
    """Patent rows whose typed year lies in [first, last], repeated rows kept."""
    year = typed_year(F.col("patent_year"))
    return (patents.select("patent_id", "assignee_name", year.alias("patent_year"),
                           "source_file", "loaded_at")
            .where(F.col("patent_year").between(first, last)))

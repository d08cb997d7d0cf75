"""Company identifiers from the registry: one set per name, filling, and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patlink.functions.names import is_blank

ID_COLUMNS = ["gvkey", "cusip", "cik"]


def registry_identifiers(registry: DataFrame) -> DataFrame:
    """One identifier set per raw registry name, all from a single row.

    The row is the greatest by (record_year, gvkey, cusip, cik), nulls lowest;
    n_gvkeys counts the name's distinct gvkeys and conflict flags more than one.
    """
    best = F.max(F.struct("record_year", "gvkey", "cusip", "cik"))
    return (registry.groupBy("conm")
            .agg(best.alias("b"), F.countDistinct("gvkey").alias("n_gvkeys"))
            .select("conm", "b.gvkey", "b.cusip", "b.cik", "b.record_year", "n_gvkeys",
                    (F.col("n_gvkeys") > 1).alias("conflict")))


def fill_identifiers(acquirors: DataFrame, accepted: DataFrame, reg_ids: DataFrame) -> DataFrame:
    """Fill null or blank gvkey, cusip and cik of deal rows from accepted registry matches.

    ``accepted``: (source_name, target_name) pairs a reviewer kept.  Per raw
    acquiror name the candidates are its accepted registry names.  A row is left
    unchanged and flagged when candidates carry several gvkeys, a candidate
    name has several gvkeys in the registry, or an existing identifier
    disagrees; otherwise its blanks take all three identifiers from the lowest
    accepted name, so a row never mixes two companies.  The columns ``compustat_name`` and ``id_conflict`` are replaced.
    """
    acquirors = acquirors.drop("compustat_name", "id_conflict")
    cands = (accepted.select(F.col("source_name").alias("acquiror_name"), F.col("target_name").alias("conm"))
             .distinct()
             .join(reg_ids.select("conm", *ID_COLUMNS, F.col("conflict").alias("name_conflict")), "conm"))
    chosen = F.min_by(F.struct("conm", *ID_COLUMNS), F.col("conm"))
    found = F.struct(F.countDistinct("gvkey").alias("n_gvkeys"), F.max(F.col("name_conflict").cast("int")).alias("name_conflict"),
                     chosen.alias("chosen"))
    own = "registry_candidates"  # one column, under a name that no deal column has
    while own in acquirors.columns:
        own += "_"
    per_name = cands.groupBy("acquiror_name").agg(found.alias(own))
    rows = acquirors.join(per_name, "acquiror_name", "left")
    has_cand = F.col(own).isNotNull()
    value = {c: F.col(f"{own}.chosen.{c}") for c in ["conm", *ID_COLUMNS]}
    disagree = F.lit(False)
    for c in ID_COLUMNS:
        disagree = disagree | (~is_blank(F.col(c)) & value[c].isNotNull() & (F.trim(F.col(c)) != value[c]))
    conflict = has_cand & ((F.col(f"{own}.n_gvkeys") > 1) | (F.col(f"{own}.name_conflict") == 1) | disagree)
    fill = has_cand & ~conflict
    filled = [F.when(fill & is_blank(F.col(c)), value[c]).otherwise(F.col(c)).alias(c) for c in ID_COLUMNS]
    keep = [c for c in acquirors.columns if c not in ID_COLUMNS]
    return rows.select(*keep, *filled, F.when(fill, value["conm"]).alias("compustat_name"),
                       F.coalesce(conflict, F.lit(False)).alias("id_conflict"))


def companies_of_names(filled: DataFrame) -> DataFrame:
    """(acquiror_name, gvkey): names whose deal rows without a conflict agree on one company.

    ``filled``: deal rows as ``fill_identifiers`` returns them.
    """
    known = filled.where(F.col("acquiror_name").isNotNull() & ~F.col("id_conflict") & ~is_blank(F.col("gvkey")))
    gvkey = F.trim("gvkey")
    return (known.groupBy("acquiror_name").agg(F.min(gvkey).alias("gvkey"), F.max(gvkey).alias("other"))
            .where("gvkey = other").drop("other"))


def registry_name_conflicts(registry: DataFrame) -> DataFrame:
    """(conm, gvkey) pairs of registry names carried by more than one gvkey."""
    per_pair = (registry.where(F.col("gvkey").isNotNull())
                .groupBy("conm", "gvkey")
                .agg(F.min("record_year").alias("first_year"), F.max("record_year").alias("last_year"),
                     F.count(F.lit(1)).alias("n_rows")))
    multi = (per_pair.groupBy("conm").agg(F.count(F.lit(1)).alias("k"))
             .where(F.col("k") > 1).select("conm"))
    return per_pair.join(multi, "conm", "left_semi")


def registry_name_history(registry: DataFrame) -> DataFrame:
    """Name changes per gvkey: year ranges per (gvkey, conm) and which names are current."""
    per_pair = (registry.groupBy("gvkey", "conm")
                .agg(F.min("record_year").alias("first_year"), F.max("record_year").alias("last_year"),
                     F.countDistinct("record_year").alias("n_years")))
    per_key = (registry.groupBy("gvkey")
               .agg(F.countDistinct("conm").alias("n_names"), F.max("record_year").alias("top_year")))
    return (per_pair.join(per_key, "gvkey")
            .select("gvkey", "conm", "first_year", "last_year", "n_years", "n_names",
                    (F.col("last_year") == F.col("top_year")).alias("is_current")))


# Valid identifier formats, anchored at the very end of the text (``\z``).
_FORMATS = {"gvkey": r"^[0-9]{6}\z", "cusip": r"^[A-Z0-9]{9}\z", "cik": r"^[0-9]{10}\z"}


def identifier_format_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts of valid, blank and invalid identifier values per table and column."""
    out = None
    for table_name, df in tables.items():
        for col, pattern in _FORMATS.items():
            v = F.col(col)
            status = (F.when(F.trim(v) == "", "blank").when(v.rlike(pattern), "valid").otherwise("invalid"))
            part = (df.where(v.isNotNull())
                    .select(F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"),
                            status.alias("status")))
            out = part if out is None else out.unionByName(part)
    return out.groupBy("table_name", "column_name", "status").agg(F.count(F.lit(1)).alias("n_values"))


def acquiror_identifier_conflicts(acquirors: DataFrame, registry: DataFrame) -> DataFrame:
    """Acquiror names whose deal rows carry different gvkeys, or gvkeys unknown to the registry."""
    existing = (acquirors.where(F.col("acquiror_name").isNotNull() & ~is_blank(F.col("gvkey")))
                .select("acquiror_name", F.trim("gvkey").alias("gvkey")).distinct())
    known = registry.select("gvkey").distinct().withColumn("known", F.lit(True))
    tagged = existing.join(known, "gvkey", "left")
    return (tagged.groupBy("acquiror_name")
            .agg(F.count(F.lit(1)).alias("n_gvkeys"),
                 F.array_sort(F.collect_list("gvkey")).alias("gvkeys"),
                 F.count(F.when(F.col("known").isNull(), 1)).alias("unknown"))
            .withColumn("conflict", (F.col("n_gvkeys") > 1) | (F.col("unknown") > 0)))

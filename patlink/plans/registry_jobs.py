"""Stage-4 jobs: match acquirors to the company registry and fill identifiers, plus checks.

Identifiers (gvkey, cusip, cik) are text throughout, so leading zeros and
letters such as the ``E`` of ``003916E11`` survive every step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patlink.operators import identifiers as ids
from patlink.operators import matching, profiles, review
from patlink.plans.flow import LinkageFlow
from patlink.session import new_run_dir
from patlink.sources.ingest import read_acquirors, registry_names
from patlink.sources.sinks import write_report
from patlink.sources.tables import table_path

FILL_COLUMNS = ["row_id", "acquiror_name", "gvkey", "cusip", "cik", "compustat_name", "id_conflict"]


def registry_match_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 4A: acquiror names matched to registry names (strict, then fuzzy at 90); all for review.

    Writes the verification queue, ambiguous first, then lowest score, and
    returns the stored queue.
    """
    pairs = LinkageFlow(spark, tables_dir).registry_pairs
    out = write_report(pairs, os.path.join(new_run_dir(spark, "registry_match_stage"), "verification"),
                       sort_cols=review.queue_order())
    return spark.read.parquet(os.path.join(out, "typed"))


def match_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry verification queue with inspection positions."""
    return review.review_queue(LinkageFlow(spark, tables_dir).registry_pairs.select(*matching.MATCH_COLUMNS))


def registry_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One identifier set per registry name, from its latest row, with a name-conflict flag."""
    return LinkageFlow(spark, tables_dir).registry_ids


def fill_from_registry(fl: LinkageFlow, registry_pairs: DataFrame | None = None) -> DataFrame:
    """Deal rows with identifiers filled from reviewer-accepted registry matches."""
    accepted = fl.accepted_registry_pairs(registry_pairs)
    return ids.fill_identifiers(fl.acquirors, accepted, fl.registry_ids)


def identifier_fill_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 4B: gvkey, cusip, cik and the registry name filled on deal rows, conflicts flagged."""
    return fill_from_registry(LinkageFlow(spark, tables_dir)).select(*FILL_COLUMNS)


def fill_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The identifier columns of every deal row after filling from accepted registry matches."""
    return fill_from_registry(LinkageFlow(spark, tables_dir)).select(
        "row_id", "gvkey", "cusip", "cik", "compustat_name", "id_conflict")


def registry_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry names carried by more than one gvkey, with each gvkey's year range."""
    return ids.registry_name_conflicts(LinkageFlow(spark, tables_dir).registry)


def registry_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name changes per gvkey across fiscal years, marking the current names."""
    return ids.registry_name_history(LinkageFlow(spark, tables_dir).registry)


def identifier_format_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, blank and invalid identifier values per table and column."""
    fl = LinkageFlow(spark, tables_dir)
    return ids.identifier_format_check({"acquirors": fl.acquirors, "registry": fl.registry})


def acquiror_identifier_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquiror names whose deals carry differing gvkeys, or gvkeys unknown to the registry."""
    fl = LinkageFlow(spark, tables_dir)
    return ids.acquiror_identifier_conflicts(fl.acquirors, fl.registry)


def duplicate_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals entered more than once, and whether the copies agree apart from row_id."""
    return profiles.duplicate_deals(LinkageFlow(spark, tables_dir).acquirors)


def ingest_acquirors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deal table as the output template: required columns checked, identifiers kept as text."""
    return read_acquirors(spark, table_path(tables_dir, "acquirors"))


def ingest_registry_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct registry names with their row counts, scanning only the name column."""
    return registry_names(spark.read.parquet(table_path(tables_dir, "registry")))



def registry_coverage_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per announcement year: deals with a gvkey after filling, and how many have a registry row that year.

    A gvkey without a registry row in the deal's year points at a company the
    registry does not list then: a wrong match, a renamed company or a gap.
    """
    fl = LinkageFlow(spark, tables_dir)
    filled = fill_from_registry(fl).select("row_id", F.trim("gvkey").alias("gvkey"))
    deals = (fl.acquirors.select("row_id", F.year("announce_date").alias("announce_year"))
             .join(filled.where(F.col("gvkey").isNotNull() & (F.col("gvkey") != "")), "row_id"))
    listed = (fl.registry.select("gvkey", F.col("record_year").alias("announce_year")).distinct()
              .withColumn("listed", F.lit(True)))
    return (deals.join(listed, ["gvkey", "announce_year"], "left")
            .groupBy("announce_year")
            .agg(F.count(F.lit(1)).alias("n_with_gvkey"), F.count("listed").alias("n_listed"))
            .withColumn("share", F.col("n_listed") / F.col("n_with_gvkey")))

# What the jobs over the deal and registry tables alone return, stated in plain SQL for DuckDB.
REGISTRY_IDENTIFIERS_SQL = (
    "SELECT conm, gvkey, cusip, cik, record_year, CAST(n_gvkeys AS BIGINT) AS n_gvkeys, n_gvkeys > 1 AS conflict "
    "FROM (SELECT *, row_number() OVER (PARTITION BY conm ORDER BY record_year DESC NULLS LAST, "
    "gvkey DESC NULLS LAST, cusip DESC NULLS LAST, cik DESC NULLS LAST) AS rn, "
    "count(DISTINCT gvkey) OVER (PARTITION BY conm) AS n_gvkeys FROM registry) r WHERE rn = 1"
)

REGISTRY_NAME_CONFLICTS_SQL = (
    "WITH p AS (SELECT conm, gvkey, min(record_year) AS first_year, max(record_year) AS last_year, "
    "CAST(count(*) AS BIGINT) AS n_rows FROM registry WHERE gvkey IS NOT NULL GROUP BY conm, gvkey) "
    "SELECT * FROM p WHERE conm IN (SELECT conm FROM p GROUP BY conm HAVING count(*) > 1)"
)

REGISTRY_NAME_HISTORY_SQL = (
    "WITH p AS (SELECT gvkey, conm, min(record_year) AS first_year, max(record_year) AS last_year, "
    "CAST(count(DISTINCT record_year) AS BIGINT) AS n_years FROM registry GROUP BY gvkey, conm), "
    "k AS (SELECT gvkey, CAST(count(DISTINCT conm) AS BIGINT) AS n_names, max(record_year) AS top "
    "FROM registry GROUP BY gvkey) "
    "SELECT p.gvkey, conm, first_year, last_year, n_years, n_names, last_year = top AS is_current "
    "FROM p JOIN k ON p.gvkey = k.gvkey"
)

_FORMAT_CHECKS = {"gvkey": "[0-9]{6}", "cusip": "[A-Z0-9]{9}", "cik": "[0-9]{10}"}
IDENTIFIER_FORMAT_CHECK_SQL = (
    "SELECT table_name, column_name, status, CAST(count(*) AS BIGINT) AS n_values FROM ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CASE WHEN trim({c}) = '' THEN 'blank' "
        f"WHEN regexp_full_match({c}, '{rx}') THEN 'valid' ELSE 'invalid' END AS status "
        f"FROM {t} WHERE {c} IS NOT NULL"
        for t in ("acquirors", "registry") for c, rx in _FORMAT_CHECKS.items())
    + ") v GROUP BY 1, 2, 3"
)

ACQUIROR_IDENTIFIER_CONFLICTS_SQL = (
    "WITH e AS (SELECT DISTINCT acquiror_name, trim(gvkey) AS g FROM acquirors "
    "WHERE acquiror_name IS NOT NULL AND gvkey IS NOT NULL AND trim(gvkey) <> ''), "
    "known AS (SELECT DISTINCT gvkey FROM registry WHERE gvkey IS NOT NULL) "
    "SELECT acquiror_name, CAST(count(*) AS BIGINT) AS n_gvkeys, list_sort(list(g)) AS gvkeys, "
    "CAST(count(*) FILTER (WHERE known.gvkey IS NULL) AS BIGINT) AS unknown, "
    "count(*) > 1 OR count(*) FILTER (WHERE known.gvkey IS NULL) > 0 AS conflict "
    "FROM e LEFT JOIN known ON e.g = known.gvkey GROUP BY acquiror_name"
)

DUPLICATE_DEALS_SQL = (
    "SELECT deal_id, CAST(count(*) AS BIGINT) AS n_rows, list_sort(list(row_id)) AS row_ids, "
    "count(DISTINCT (acquiror_name, target_name, announce_date, deal_value_musd, acquiror_nation, gvkey, cusip, "
    "cik)) = 1 AS same_content FROM acquirors GROUP BY deal_id HAVING count(*) > 1"
)

INGEST_ACQUIRORS_SQL = (
    "SELECT row_id, deal_id, acquiror_name, target_name, announce_date, deal_value_musd, acquiror_nation, "
    "gvkey, cusip, cik FROM acquirors"
)

INGEST_REGISTRY_NAMES_SQL = "SELECT conm, CAST(count(*) AS BIGINT) AS n_rows FROM registry GROUP BY conm"

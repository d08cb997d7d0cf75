"""Data-quality jobs over the raw patent table, and typed, year-split storage of patents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patlink.operators import profiles
from patlink.operators.ordering import top_k
from patlink.plans.flow import LinkageFlow
from patlink.plans.flow_sql import FORM_PATTERN_CTE, PATENT_KEYS_CTE, blank_sql, clean_key_sql, typed_year_sql
from patlink.session import new_run_dir
from patlink.sources.ingest import ingest_patent_files as write_typed_patents
from patlink.sources.ingest import store_by_year, stored_year_counts

TOP_ASSIGNEES = 100


def dedupe_patents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per (patent, assignee), the earliest-loaded copy, with its number of copies."""
    return profiles.dedupe_patents(LinkageFlow(spark, tables_dir).patents)


def patent_file_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patents listed in more than one yearly source file."""
    return profiles.patent_file_overlap(LinkageFlow(spark, tables_dir).patents)


def late_patent_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded after March of the year following their file's year, by years late."""
    return profiles.late_patent_rows(LinkageFlow(spark, tables_dir).patents)


def patent_year_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw year text classes per source file, with rows whose year disagrees with the grant date."""
    return profiles.patent_year_quality(LinkageFlow(spark, tables_dir).patents)


def assignee_name_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per source file and reason the assignee name cannot be matched."""
    fl = LinkageFlow(spark, tables_dir)
    return profiles.assignee_name_quality(fl.patents, fl.forms)


def inventor_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose stated inventor count differs from the distinct people listed."""
    return profiles.inventor_count_mismatch(LinkageFlow(spark, tables_dir).patents)


def assignee_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of named rows held by the ten largest raw assignee names."""
    return profiles.assignee_concentration(LinkageFlow(spark, tables_dir).patents)


def approx_top_assignees(spark: SparkSession, tables_dir: str, k: int = TOP_ASSIGNEES) -> DataFrame:
    """The k most frequent assignee keys with their row counts.

    Counting per raw name first (map-side partial aggregation) and then per key
    is one pass over the patent rows; the counts are exact, which is within
    any error bound, and the top-k keeps only k rows per task.
    """
    fl = LinkageFlow(spark, tables_dir)
    counts = fl.patent_keys.select(F.col("key").alias("clean_name"), F.col("n_records").alias("est_rows"))
    return top_k(counts, [F.col("est_rows").desc(), F.col("clean_name").asc()], k).drop("rank")


def ingest_patent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, exact-copy-free usable patent rows; unusable rows go to a quarantine with a reason."""
    fl = LinkageFlow(spark, tables_dir)
    return write_typed_patents(fl.patents, new_run_dir(spark, "patent_ingest"))


def store_patents_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store typed patents split by year and report stored rows per year and source file."""
    fl = LinkageFlow(spark, tables_dir)
    run = new_run_dir(spark, "patent_store")
    typed = write_typed_patents(fl.patents, os.path.join(run, "ingest"))
    root = os.path.join(run, "by_year")
    store_by_year(typed, root)
    return stored_year_counts(spark, root)



# What these jobs return, stated in plain SQL for DuckDB over views named after the input tables.
APPROX_TOP_ASSIGNEES_SQL = (
    f"WITH {PATENT_KEYS_CTE} "
    f"SELECT key AS clean_name, n_records AS est_rows FROM freq ORDER BY n_records DESC, key LIMIT 100"
)

_UTC_LOADED = "(loaded_at AT TIME ZONE 'UTC')"

DEDUPE_PATENTS_SQL = (
    "SELECT patent_id, assignee_name, patent_year, grant_date, inventor_count, source_file, loaded_at, "
    "CAST(n_copies AS BIGINT) AS n_copies FROM (SELECT *, row_number() OVER (PARTITION BY patent_id, assignee_name "
    "ORDER BY loaded_at, source_file NULLS FIRST, patent_id NULLS FIRST, assignee_name NULLS FIRST, "
    "patent_year NULLS FIRST, grant_date NULLS FIRST, inventor_count NULLS FIRST, inventor_ids NULLS FIRST) AS rn, "
    "count(*) OVER (PARTITION BY patent_id, assignee_name) AS n_copies FROM patents) r WHERE rn = 1"
)

PATENT_FILE_OVERLAP_SQL = (
    "SELECT patent_id, list_sort(list(DISTINCT source_file)) AS files, CAST(count(*) AS BIGINT) AS n_rows, "
    "min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded FROM patents GROUP BY patent_id "
    "HAVING count(DISTINCT source_file) > 1"
)

LATE_PATENT_ROWS_SQL = (
    f"WITH t AS (SELECT patent_id, {_UTC_LOADED} AS loaded, "
    f"TRY_CAST(regexp_extract(source_file, '([0-9]{{4}})', 1) AS INTEGER) AS fy FROM patents) "
    f"SELECT fy AS file_year, CAST(greatest(year(loaded) - fy - 1, 0) AS INTEGER) AS years_late, "
    f"CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT patent_id) AS BIGINT) AS n_patents FROM t "
    f"WHERE loaded >= make_timestamp(fy + 1, 4, 1, 0, 0, 0) GROUP BY 1, 2"
)

PATENT_YEAR_QUALITY_SQL = (
    f"SELECT source_file, cls AS year_class, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) FILTER (WHERE ty IS NOT NULL AND grant_date IS NOT NULL AND ty <> year(grant_date)) AS BIGINT) "
    f"AS n_mismatch FROM (SELECT source_file, grant_date, {typed_year_sql('patent_year')} AS ty, "
    f"CASE WHEN patent_year IS NULL THEN 'null' WHEN trim(patent_year) = '' THEN 'empty' "
    f"WHEN patent_year <> trim(patent_year) AND regexp_full_match(trim(patent_year), '[0-9]{{4}}') THEN 'padded' "
    f"WHEN regexp_full_match(patent_year, '[0-9]{{4}}\\.0') THEN 'decimal' "
    f"WHEN regexp_full_match(patent_year, '[0-9]{{4}}') THEN 'clean' ELSE 'junk' END AS cls FROM patents) c "
    f"GROUP BY 1, 2"
)

ASSIGNEE_NAME_QUALITY_SQL = (
    f"WITH {FORM_PATTERN_CTE} "
    f"SELECT source_file, reason, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(DISTINCT assignee_name) AS BIGINT) AS n_names FROM (SELECT source_file, assignee_name, "
    f"CASE WHEN assignee_name IS NULL THEN 'null' WHEN trim(assignee_name) = '' THEN 'blank' "
    f"WHEN {clean_key_sql('assignee_name')} IS NULL THEN 'no_key' "
    f"WHEN length(assignee_name) > 120 THEN 'long' ELSE 'ok' END AS reason FROM patents) r GROUP BY 1, 2"
)

_DISTINCT_LISTED = "len(list_distinct(list_filter(inventor_ids, lambda x: x IS NOT NULL)))"
INVENTOR_COUNT_MISMATCH_SQL = (
    f"SELECT DISTINCT patent_id, assignee_name, source_file, loaded_at, inventor_count, "
    f"CAST(len(inventor_ids) AS INTEGER) AS listed, CAST({_DISTINCT_LISTED} AS INTEGER) AS distinct_listed "
    f"FROM patents WHERE inventor_count IS NOT NULL AND inventor_ids IS NOT NULL "
    f"AND inventor_count <> {_DISTINCT_LISTED}"
)

ASSIGNEE_CONCENTRATION_SQL = (
    "WITH c AS (SELECT assignee_name, count(*) AS n FROM patents WHERE assignee_name IS NOT NULL "
    "GROUP BY assignee_name), tot AS (SELECT sum(n) AS t FROM c), "
    "r AS (SELECT assignee_name, n, row_number() OVER (ORDER BY n DESC, assignee_name) AS rk FROM c) "
    "SELECT CAST(rk AS INTEGER) AS rank, assignee_name, CAST(n AS BIGINT) AS n_rows, "
    "CAST(n / t AS DOUBLE) AS share, CAST(sum(n) OVER (ORDER BY rk) / t AS DOUBLE) AS cum_share "
    "FROM r, tot WHERE rk <= 10"
)

_USABLE_DISTINCT = (
    f"SELECT patent_id, assignee_name, {typed_year_sql('patent_year')} AS patent_year, grant_date, "
    f"inventor_count, inventor_ids, source_file, loaded_at FROM (SELECT DISTINCT * FROM patents "
    f"WHERE NOT {blank_sql('patent_id')} AND {typed_year_sql('patent_year')} BETWEEN 1900 AND 2100) d"
)

INGEST_PATENT_FILES_SQL = _USABLE_DISTINCT

STORE_PATENTS_BY_YEAR_SQL = (
    f"SELECT patent_year, source_file, CAST(count(*) AS BIGINT) AS n_rows FROM ({_USABLE_DISTINCT}) u "
    f"GROUP BY 1, 2"
)

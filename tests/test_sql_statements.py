"""Jobs whose result plain SQL can state, compared with that SQL run by DuckDB."""

from __future__ import annotations

import pytest
from compare import data_dir, diff, duckdb_rows, normalised, spark_rows

from patlink.plans import matching_jobs, panel_jobs, quality_jobs, registry_jobs, review_jobs

CASES = {
    "clean_names": (matching_jobs.clean_names, matching_jobs.CLEAN_NAMES_SQL),
    "name_frequencies": (matching_jobs.name_frequencies, matching_jobs.NAME_FREQUENCIES_SQL),
    "assign_tiers": (matching_jobs.assign_tiers, matching_jobs.ASSIGN_TIERS_SQL),
    "strict_match": (matching_jobs.strict_match, matching_jobs.STRICT_MATCH_SQL),
    "unmatched_names": (matching_jobs.unmatched_names, matching_jobs.UNMATCHED_NAMES_SQL),
    "latest_review_decisions": (review_jobs.latest_review_decisions, review_jobs.LATEST_REVIEW_DECISIONS_SQL),
    "reviewer_disagreements": (review_jobs.reviewer_disagreements, review_jobs.REVIEWER_DISAGREEMENTS_SQL),
    "pair_id_check": (review_jobs.pair_id_check, review_jobs.PAIR_ID_CHECK_SQL),
    "select_years": (panel_jobs.select_years, panel_jobs.SELECT_YEARS_SQL),
    "usable_patents": (panel_jobs.usable_patents, panel_jobs.USABLE_PATENTS_SQL),
    "approx_top_assignees": (quality_jobs.approx_top_assignees, quality_jobs.APPROX_TOP_ASSIGNEES_SQL),
    "dedupe_patents": (quality_jobs.dedupe_patents, quality_jobs.DEDUPE_PATENTS_SQL),
    "patent_file_overlap": (quality_jobs.patent_file_overlap, quality_jobs.PATENT_FILE_OVERLAP_SQL),
    "late_patent_rows": (quality_jobs.late_patent_rows, quality_jobs.LATE_PATENT_ROWS_SQL),
    "patent_year_quality": (quality_jobs.patent_year_quality, quality_jobs.PATENT_YEAR_QUALITY_SQL),
    "assignee_name_quality": (quality_jobs.assignee_name_quality, quality_jobs.ASSIGNEE_NAME_QUALITY_SQL),
    "inventor_count_mismatch": (quality_jobs.inventor_count_mismatch, quality_jobs.INVENTOR_COUNT_MISMATCH_SQL),
    "assignee_concentration": (quality_jobs.assignee_concentration, quality_jobs.ASSIGNEE_CONCENTRATION_SQL),
    "ingest_patent_files": (quality_jobs.ingest_patent_files, quality_jobs.INGEST_PATENT_FILES_SQL),
    "store_patents_by_year": (quality_jobs.store_patents_by_year, quality_jobs.STORE_PATENTS_BY_YEAR_SQL),
    "registry_identifiers": (registry_jobs.registry_identifiers, registry_jobs.REGISTRY_IDENTIFIERS_SQL),
    "registry_name_conflicts": (registry_jobs.registry_name_conflicts, registry_jobs.REGISTRY_NAME_CONFLICTS_SQL),
    "registry_name_history": (registry_jobs.registry_name_history, registry_jobs.REGISTRY_NAME_HISTORY_SQL),
    "identifier_format_check": (registry_jobs.identifier_format_check, registry_jobs.IDENTIFIER_FORMAT_CHECK_SQL),
    "acquiror_identifier_conflicts": (registry_jobs.acquiror_identifier_conflicts,
                                      registry_jobs.ACQUIROR_IDENTIFIER_CONFLICTS_SQL),
    "duplicate_deals": (registry_jobs.duplicate_deals, registry_jobs.DUPLICATE_DEALS_SQL),
    "ingest_acquirors": (registry_jobs.ingest_acquirors, registry_jobs.INGEST_ACQUIRORS_SQL),
    "ingest_registry_names": (registry_jobs.ingest_registry_names, registry_jobs.INGEST_REGISTRY_NAMES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_its_sql(spark, name, scale):
    job, sql = CASES[name]
    tables = data_dir(scale)
    exp_cols, exp_rows = duckdb_rows(tables, sql)
    got_cols, got_rows = spark_rows(job(spark, tables))
    assert got_cols == exp_cols
    expected, actual = normalised(exp_rows), normalised(got_rows)
    assert expected == actual, diff(expected, actual)

"""Properties of whole jobs: partitioning does not change results; wide totals equal long totals."""

from __future__ import annotations

from compare import data_dir, normalised

from patlink.plans import matching_jobs, panel_jobs

ODD = data_dir("odd")


def test_results_do_not_depend_on_partitioning(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append((normalised(tuple(r) for r in matching_jobs.match_stage(spark, ODD).collect()),
                            normalised(tuple(r) for r in matching_jobs.review_queue(spark, ODD).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_wide_totals_equal_long_totals(spark):
    long_counts = panel_jobs.yearly_patent_counts(spark, ODD).collect()
    long_inventors = panel_jobs.yearly_inventor_counts(spark, ODD).collect()
    wide = panel_jobs.pivot_years(spark, ODD).collect()
    years = range(1993, 1998)
    assert sum(r[f"patent_{y}"] for r in wide for y in years) == sum(r.n_patents for r in long_counts)
    assert sum(r[f"patent_inventor_{y}"] for r in wide for y in years) == sum(r.n_inventors for r in long_inventors)
    assert len(wide) == len({r.acquiror_name for r in long_counts})

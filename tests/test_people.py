"""Inventors after deals, names found by inventors and the company panel, against direct counts over all rows."""

from __future__ import annotations

from collections import Counter

import brute_force as ref
import pytest
from pyspark.sql import functions as F
from test_deals import keys

from patlink.operators import ownership
from patlink.operators.ownership import company_years

PATENTS = "patent_id string, assignee_name string, patent_year string, inventor_ids array<string>"


def test_company_sums_reach_over_years_without_a_listing(spark):
    frame = spark.createDataFrame
    registry = frame([("1 ", y) for y in (1999, 2001, 2004, 2004, 2009)] + [("2", 2001)], "gvkey string, record_year int")
    resolved = frame([("A", 2000, "p", ["x"]), ("B", 2004, "p", ["y", None]), ("B", 2004, "q", None), ("C", 2004, "r", ["z"])],
                     "acquiror_name string, patent_year int, patent_id string, inventor_ids array<string>")
    deals = frame([(1, "d", "A", "2001-02-03", None), (2, "d", "A", "2004-02-03", 5.0), (3, None, "B", "2004-02-03", 7.0)],
                  "row_id long, deal_id string, acquiror_name string, announce_date string, deal_value_musd double")
    deals = deals.withColumn("announce_date", deals.announce_date.cast("date"))
    found = company_years(registry, frame([("A", "1"), ("B", "1")], "acquiror_name string, gvkey string"), resolved, deals,
                          frame([(2000, 2005)], "first int, last int"))
    assert {tuple(r)[1:] for r in found.collect()} == {(1999, None, None, None, None, None), (2001, 0, 1, 0, 1, None),
                                                       (2004, 2, 2, 1, 1, 7.0), (2009, None, None, None, None, None)}


def test_rows_of_a_frequent_name_are_spread(spark, monkeypatch):
    monkeypatch.setattr(ownership, "HEAVY", 50)
    rows = spark.createDataFrame([("Big Corp", i % 500) for i in range(1000)] + [("Small Inc", 1), ("Inc", 2), (None, 3)],
                                 "name string, i int")
    about = spark.createDataFrame([("BIG", True)], "key string, known boolean")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # a plan that isn't changed while it runs
    try:
        keyed = ownership.keyed_by_name(rows, {"name": "key"}, ["CORP", "INC"], about).withColumn("task", F.spark_partition_id())
        found = [tuple(r) for r in keyed.collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert keyed.columns == ["name", "i", "key", "known", "task"]
    assert Counter(r[:4] for r in found) == Counter(
        [("Big Corp", i % 500, "BIG", True) for i in range(1000)] + [("Small Inc", 1, "SMALL", None), ("Inc", 2, "INC", None), (None, 3, None, None)])
    assert len({r[4] for r in found if r[0] == "Big Corp"}) > 1

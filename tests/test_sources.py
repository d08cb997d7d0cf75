"""Readers and writers: CSV inputs with declared schemas, reports, reviewed queues."""

from __future__ import annotations

import os

import pytest
from compare import data_dir, normalised
from pyspark.sql import functions as F

from patlink.plans.flow import LinkageFlow
from patlink.sources.ingest import read_acquirors_csv, read_patent_csvs
from patlink.sources.sinks import csv_reader, csv_writer, read_reviewed, readable, write_report

ODD = data_dir("odd")


# Made-up names with what spreadsheets and parsers stumble over.
AWKWARD = ['say "hi"', '"', "a,b", "two\nlines", "cr\r\nlf", " spaced ", "", None, "back\\slash", "\\", "#no comment", "null", "\\N",
           "003916E11", "삼성전자", '""', "tab\t", "'"]


def test_files_keep_every_text(spark, tmp_path):
    rows = [(i, name, AWKWARD[i - 1]) for i, name in enumerate(AWKWARD)]
    path = str(tmp_path / "names")
    csv_writer(readable(spark.createDataFrame(rows, "i int, name string, other string")).repartition(3)).csv(path)
    assert sorted((int(r.i), r.name, r.other) for r in csv_reader(spark).csv(path).collect()) == rows


def test_patent_files_with_different_column_orders(spark, tmp_path):
    patents = LinkageFlow(spark, ODD).patents
    columns, years = patents.columns, ["patents_1994.csv", "patents_1995.csv", "patents_1996.csv"]
    for i, year in enumerate(years):
        rows = readable(patents.where(F.col("source_file") == year).select(columns[i:] + columns[:i]))
        csv_writer(rows).csv(str(tmp_path / "files" / year))
    got = read_patent_csvs(spark, [str(tmp_path / "files")])
    want = patents.where(F.col("source_file").isin(years))
    assert got.schema.simpleString() == want.schema.simpleString()
    assert normalised(map(tuple, got.collect())) == normalised(map(tuple, want.collect()))
    readable(patents.limit(5).drop("patent_id")).write.option("header", True).csv(str(tmp_path / "lacking"))
    with pytest.raises(ValueError, match="patent_id"):
        read_patent_csvs(spark, [str(tmp_path / "lacking")])


def test_deal_csv_keeps_every_value(spark, tmp_path):
    deals = LinkageFlow(spark, ODD).acquirors
    path = str(tmp_path / "deals")
    csv_writer(readable(deals)).csv(path)
    assert normalised(map(tuple, read_acquirors_csv(spark, path).collect())) == normalised(map(tuple, deals.collect()))


def test_edited_queues_from_files_are_checked(spark, tmp_path):
    from patlink.plans.file_jobs import decisions_of

    queue = spark.createDataFrame([("p1", "a"), ("p2", "b")], "pair_id string, source_name string")
    with pytest.raises(FileNotFoundError):
        decisions_of(spark, queue, str(tmp_path / "absent"))
    csv_writer(spark.createDataFrame([("two\nlines", " p2"), ("", "")], "source_name string, pair_id string")).csv(str(tmp_path / "edited"))
    assert {tuple(r) for r in decisions_of(spark, queue, str(tmp_path / "edited")).collect()} == {("p1", False), ("p2", True)}
    csv_writer(spark.createDataFrame([("p9",)], "pair_id string")).csv(str(tmp_path / "foreign"))
    with pytest.raises(ValueError):
        decisions_of(spark, queue, str(tmp_path / "foreign"))


def test_an_outcome_serves_as_the_next_deal_table(spark):
    from patlink.operators.identifiers import fill_identifiers
    from patlink.operators.panel import attach_statistics

    deals = spark.createDataFrame([(1, "A", "old", "name", 7, "x", None, None)], "row_id long, acquiror_name string, patent_name string, "
                                  "compustat_name string, patent_1993 long, gvkey string, cusip string, cik string")
    wide = spark.createDataFrame([("A", 2, 3)], "acquiror_name string, patent_1993 long, patent_inventor_1993 long")
    aliases = spark.createDataFrame([("A", "new")], "acquiror_name string, patent_name string")
    row = attach_statistics(deals, wide, aliases, [1993], 1).collect()[0]
    assert (row.patent_1993, row.patent_name) == (2, "new") and len(set(row.__fields__)) == len(row.__fields__)
    accepted = spark.createDataFrame([("A", "A CORP")], "source_name string, target_name string")
    ids = spark.createDataFrame([("A CORP", "x", "c", "k", False)], "conm string, gvkey string, cusip string, cik string, conflict boolean")
    filled = fill_identifiers(deals.withColumn("c", F.lit(1)), accepted, ids).collect()[0]
    assert (filled.compustat_name, filled.cusip, filled.c) == ("A CORP", "c", 1) and filled.__fields__.count("compustat_name") == 1


def test_report_round_trip_and_reviewed_ids(spark, tmp_path):
    queue = LinkageFlow(spark, ODD).stage1.where("route = 'review'").drop("route")
    out = write_report(queue, str(tmp_path / "queue"), rows_per_file=50, sort_cols=["pair_id"])
    typed = spark.read.parquet(os.path.join(out, "typed"))
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, queue.collect()))
    files = [f for f in os.listdir(os.path.join(out, "readable")) if f.endswith(".csv")]
    assert len(files) >= queue.count() // 50
    # a reviewer deletes every other row and saves the rest under a new name
    kept = typed.orderBy("pair_id").collect()[::2]
    edited = str(tmp_path / "edited")
    rows = [("a remark", r.pair_id) for r in kept]  # the column may have moved
    spark.createDataFrame(rows, "note string, pair_id string").write.option("header", True).csv(edited)
    assert {r.pair_id for r in read_reviewed(spark, edited).collect()} == {r.pair_id for r in kept}


def test_reviewed_file_splits_the_queue(spark, tmp_path):
    from patlink.operators.review import apply_reviewed_file

    queue = LinkageFlow(spark, ODD).stage1.where("route = 'review'")
    ids = sorted(r.pair_id for r in queue.select("pair_id").collect())
    kept = spark.createDataFrame([(p,) for p in ids[::3]], "pair_id string")
    outcome = {r.pair_id: r.outcome for r in apply_reviewed_file(queue, kept).collect()}
    assert outcome == {p: ("accepted" if i % 3 == 0 else "rejected") for i, p in enumerate(ids)}
    empty = spark.createDataFrame([], "pair_id string")
    assert {r.outcome for r in apply_reviewed_file(queue, empty).collect()} == {"rejected"}
    # an id from some other queue, made up for the test
    stray = spark.createDataFrame([("p" + "0" * 32,)], "pair_id string")
    with pytest.raises(ValueError):
        apply_reviewed_file(queue, stray)

"""Hand-built rows with the awkward cases: cleaning laws, score boundaries, identifiers, snapshots."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patlink.functions.names import clean_name, pair_id, typed_year
from patlink.operators import identifiers as ids
from patlink.operators import components, matching, sampling
from patlink.operators.components import connected_components
from patlink.operators.ordering import with_position
from patlink.session import materialize, new_run_dir
from patlink.sources.ingest import read_acquirors, store_by_year, stored_year_counts
from patlink.sources.sinks import publish_snapshot, read_latest_snapshot

FORMS = ["INC", "CO", "LTD", "CORP", "GMBH", "주식회사", "SPA"]


def _clean(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "name string")
    return [r.k for r in df.select(clean_name(F.col("name"), FORMS).alias("k")).collect()]


def test_cleaning_golden_values(spark):
    got = _clean(spark, ["Acme Co., Ltd.", "ACME & Sons, Inc.", "  acme - widgets , corp ", "Co.", "Inc. Inc.",
                         "쯔즎정밀 주식회사", "Société Générale S.p.A.", " . ", None, "O’Brien's Tools Co"])
    assert got == ["ACME", "ACME AND SONS", "ACME WIDGETS", "CO", "INC", "쯔즎정밀", "SOCIÉTÉ GÉNÉRALE",
                   None, None, "OBRIENS TOOLS"]


def test_cleaning_is_idempotent_and_ignores_case_and_punctuation(spark):
    names = ["Acme Widgets Co., Ltd.", "acme widgets co ltd", "ACME-WIDGETS CO.,LTD.", "Acme  Widgets & Co"]
    keys = _clean(spark, names)
    assert keys[:3] == ["ACME WIDGETS"] * 3
    assert _clean(spark, keys) == keys


def test_typed_year_accepts_digits_and_dot_zero_only(spark):
    df = spark.createDataFrame([(v,) for v in ["1994", " 1994 ", "1994.0", "1994.5", "n/a", "", None, "19 94"]],
                               "y string")
    assert [r.t for r in df.select(typed_year(F.col("y")).alias("t")).collect()] == \
        [1994, 1994, 1994, None, None, None, None, None]


def test_pair_id_is_md5_of_names_with_unit_separator(spark):
    import hashlib
    df = spark.createDataFrame([("Acme Co.", "ACME CORP")], "s string, t string")
    got = df.select(pair_id(F.col("s"), F.col("t")).alias("p")).first().p
    assert got == "p" + hashlib.md5("Acme Co.\x1fACME CORP".encode()).hexdigest()


def test_threshold_is_inclusive_and_integer_exact(spark):
    # ten characters, one edit: score exactly 90 passes at 90 and fails at 91
    src = spark.createDataFrame([("ABCDEFGHIJ",)], "key string")
    tgt = spark.createDataFrame([("ABCDEFGHIX",), ("ZZZZZZZZZZ",)], "key string")
    at90 = matching.fuzzy_pairs(src, tgt, 90).collect()
    assert [(r.target_key, r.distance, r.score) for r in at90] == [("ABCDEFGHIX", 1, 90.0)]
    assert matching.fuzzy_pairs(src, tgt, 91).count() == 0


def test_hangul_distance_counts_code_points(spark):
    src = spark.createDataFrame([("삼성전자전자전자전자",)], "key string")
    tgt = spark.createDataFrame([("삼성전기전자전자전자",)], "key string")
    assert [r.distance for r in matching.fuzzy_pairs(src, tgt, 90).collect()] == [1]


def test_best_pairs_keep_all_ties(spark):
    pairs = spark.createDataFrame([("A", "X", 1, 95.0), ("A", "Y", 1, 95.0), ("A", "Z", 2, 90.0), ("B", "X", 1, 92.0)],
                                  "source_key string, target_key string, distance int, score double")
    got = {(r.source_key, r.target_key, r.n_tied, r.ambiguous) for r in matching.best_pairs(pairs).collect()}
    assert got == {("A", "X", 2, True), ("A", "Y", 2, True), ("B", "X", 1, False)}


def test_components_follow_chains(spark):
    nodes = spark.createDataFrame([(n,) for n in "ABCDEFG"], "node string")
    edges = spark.createDataFrame([("A", "B"), ("C", "B"), ("D", "C"), ("F", "G")], "a string, b string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"A": "A", "B": "A", "C": "A", "D": "A", "E": "E", "F": "F", "G": "F"}


def test_positions_are_unique_and_follow_the_order(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id"))
    got = with_position(df, [F.col("k"), F.col("id")]).collect()
    assert sorted(r.position for r in got) == list(range(1, 5001))
    ordered = [(r.k, r.id) for r in sorted(got, key=lambda r: r.position)]
    assert ordered == sorted(ordered)


def test_stratified_sample_sizes(spark):
    # one stratum of 1000 rows and one of 150, plus a null stratum of 7
    rows = [("a", f"a{i}") for i in range(1000)] + [("b", f"b{i}") for i in range(150)] + \
        [(None, f"n{i}") for i in range(7)]
    df = spark.createDataFrame(rows, "tier string, pid string")
    got = sampling.stratified_sample(df, "tier", "pid", 0.01, 7).groupBy("tier").count().collect()
    assert {r.tier: r["count"] for r in got} == {"a": 10, "b": 2, None: 1}


def test_registry_identifiers_take_one_whole_row(spark):
    reg = spark.createDataFrame(
        [("ACME CORP", "001004", "000361E10", None, 2001), ("ACME CORP", "001004", "000361E11", "0000012345", 2001),
         ("ACME CORP", "009999", None, None, 1999), ("BETA INC", "002000", None, None, None)],
        "conm string, gvkey string, cusip string, cik string, record_year int")
    got = {r.conm: (r.gvkey, r.cusip, r.cik, r.record_year, r.n_gvkeys, r.conflict)
           for r in ids.registry_identifiers(reg).collect()}
    assert got == {"ACME CORP": ("001004", "000361E11", "0000012345", 2001, 2, True),
                   "BETA INC": ("002000", None, None, None, 1, False)}


def test_fill_never_overwrites_and_flags_disagreement(spark):
    deals = spark.createDataFrame(
        [(1, "Acme", None, None, None), (2, "Acme", "   ", None, None), (3, "Acme", "001999", None, None),
         (4, "Other", None, None, None)],
        "row_id bigint, acquiror_name string, gvkey string, cusip string, cik string")
    accepted = spark.createDataFrame([("Acme", "ACME CORP")], "source_name string, target_name string")
    reg_ids = spark.createDataFrame([("ACME CORP", "001004", "000361E10", None, 2001, 1, False)],
                                    "conm string, gvkey string, cusip string, cik string, record_year int, "
                                    "n_gvkeys bigint, conflict boolean")
    got = {r.row_id: (r.gvkey, r.cusip, r.cik, r.compustat_name, r.id_conflict)
           for r in ids.fill_identifiers(deals, accepted, reg_ids).collect()}
    assert got == {1: ("001004", "000361E10", None, "ACME CORP", False),
                   2: ("001004", "000361E10", None, "ACME CORP", False),
                   3: ("001999", None, None, None, True),
                   4: (None, None, None, None, False)}


def test_missing_required_column_fails(spark, tmp_path):
    df = spark.createDataFrame([(1, "Acme", None, None)], "row_id bigint, acquiror_name string, gvkey string, "
                                                           "cusip string")
    path = str(tmp_path / "acquirors.parquet")
    df.write.parquet(path)
    with pytest.raises(ValueError, match="cik"):
        read_acquirors(spark, path)


def test_snapshots_never_overwrite_and_skip_incomplete(spark):
    root = os.path.join(new_run_dir(spark, "golden-snapshots"), "outcome")
    first = spark.createDataFrame([(1,)], "v int")
    second = spark.createDataFrame([(2,)], "v int")
    publish_snapshot(first, root, "20250101T000000Z")
    publish_snapshot(second, root, "20250102T000000Z")
    # an interrupted run: files but no completion marker
    spark.createDataFrame([(3,)], "v int").write.parquet(os.path.join(root, "20250103T000000Z"))
    assert [r.v for r in read_latest_snapshot(spark, root).collect()] == [2]
    with pytest.raises(Exception):
        publish_snapshot(second, root, "20250101T000000Z")
    assert [r.v for r in spark.read.parquet(os.path.join(root, "20250101T000000Z")).collect()] == [1]


def test_replacing_one_year_leaves_other_years_alone(spark):
    root = os.path.join(new_run_dir(spark, "golden-years"), "by_year")
    schema = T.StructType([T.StructField("patent_id", T.StringType()), T.StructField("source_file", T.StringType()),
                           T.StructField("patent_year", T.IntegerType())])
    rows = [("US1", "patents_1994.csv", 1994), ("US2", "patents_1995.csv", 1995), ("US3", "patents_1995.csv", 1995)]
    store_by_year(spark.createDataFrame(rows, schema), root)
    before = sorted(os.listdir(os.path.join(root, "patent_year=1994")))
    store_by_year(spark.createDataFrame([("US9", "patents_1995.csv", 1995)], schema), root, replace=True)
    assert sorted(os.listdir(os.path.join(root, "patent_year=1994"))) == before
    got = {(r.patent_year, r.source_file): r.n_rows for r in stored_year_counts(spark, root).collect()}
    assert got == {(1994, "patents_1994.csv"): 1, (1995, "patents_1995.csv"): 1}


def test_a_year_has_few_files_however_many_tasks_read_the_rows(spark, tmp_path):
    root = str(tmp_path / "years")
    rows = spark.range(0, 4000, numPartitions=40).selectExpr(
        "concat('US', id) AS patent_id", "'made_up.csv' AS source_file", "int(1990 + id % 5) AS patent_year")
    store_by_year(rows, root)
    assert sorted(p.name for p in (tmp_path / "years").glob("patent_year=*")) == [f"patent_year={y}" for y in range(1990, 1995)]
    assert all(len(list(p.glob("*.parquet"))) == 1 for p in (tmp_path / "years").glob("patent_year=*"))
    assert spark.read.parquet(root).count() == 4000


def test_dictionary_precedence_conflicts_and_statistics(spark):
    from patlink.operators import dictionary as dic

    cols = "alias string, acquiror_name string, match_type string, origin string, score double"
    reviewed = spark.createDataFrame([("Acme", "ACME INC", "fuzzy", "review", 92.0),
                                      ("Beta", "BETA CORP", "fuzzy", "review", 91.0)], cols)
    auto = spark.createDataFrame([("Acme", "ACME HOLDINGS", "strict", "auto", 100.0),
                                  ("Beta", "BETA CORP", "strict", "auto", 100.0),
                                  ("Gamma", "GAMMA AG", "strict", "auto", 100.0),
                                  ("Gamma", "GAMMA SA", "strict", "auto", 100.0)], cols)
    mappings = dic.union_results([reviewed, auto])
    dictionary = dic.build_dictionary(mappings)
    assert {r.alias: (r.acquiror_name, r.batch_seq) for r in dictionary.collect()} == \
        {"Acme": ("ACME INC", 1), "Beta": ("BETA CORP", 1), "Gamma": ("GAMMA AG", 2)}
    conflicts = {(r.alias, r.acquiror_name): (r.first_batch, r.n_targets, r.is_winner)
                 for r in dic.dictionary_conflicts(mappings, dictionary).collect()}
    assert conflicts == {("Acme", "ACME INC"): (1, 2, True), ("Acme", "ACME HOLDINGS"): (2, 2, False),
                         ("Gamma", "GAMMA AG"): (2, 2, True), ("Gamma", "GAMMA SA"): (2, 2, False)}
    stats = {r.batch_seq: (r.n_rows, r.n_aliases, r.n_targets, r.n_kept, r.n_duplicate, r.n_overruled)
             for r in dic.dictionary_statistics(mappings, dictionary).collect()}
    assert stats == {1: (2, 2, 2, 2, 0, 0), 2: (4, 3, 4, 1, 1, 2), None: (6, 3, 5, 3, 1, 2)}
    extended = dic.extend_dictionary(dictionary, [auto], 3)
    assert sorted(map(tuple, extended.collect())) == sorted(map(tuple, dictionary.collect()))


def test_tables_missing_a_required_column_are_refused(spark, tmp_path):
    from patlink.plans.flow import LinkageFlow

    folder = str(tmp_path / "tables")
    patents = spark.createDataFrame([("US1", "1994")], "patent_id string, patent_year string")
    patents.write.parquet(os.path.join(folder, "patents.parquet"))
    with pytest.raises(ValueError, match="assignee_name"):
        LinkageFlow(spark, folder).patents


def test_ingest_quarantine_reasons_and_copies(spark):
    from patlink.sources.ingest import split_usable

    rows = [("US1", "Acme", "1994"), ("US1", "Acme", "1994"), ("US1", "Acme", "1994.0"), ("  ", "Acme", "n/a"),
            ("US2", None, " 1995 "), ("US3", "Beta", "3000"), ("US4", "Beta", None)]
    df = spark.createDataFrame(rows, "patent_id string, assignee_name string, patent_year string")
    usable, quarantine = split_usable(df)
    assert sorted((r.patent_id, r.assignee_name, r.patent_year) for r in usable.collect()) == \
        [("US1", "Acme", 1994), ("US1", "Acme", 1994), ("US2", None, 1995)]
    assert sorted((r.patent_id, r.quarantine_reason) for r in quarantine.collect()) == \
        [("  ", "no_id"), ("US3", "bad_year"), ("US4", "bad_year")]


def test_jobs_compute_in_utc_whatever_the_session_says(spark):
    from compare import data_dir, duckdb_rows, normalised

    from patlink.plans import quality_jobs

    tables = data_dir("sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = normalised(tuple(r) for r in quality_jobs.late_patent_rows(spark, tables).collect())
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    _, want = duckdb_rows(tables, quality_jobs.LATE_PATENT_ROWS_SQL)
    assert got == normalised(want)


def test_components_of_made_up_graphs(spark):
    pick = random.Random(5)
    # A long chain, a star around a high node, and scattered edges; some edges twice, in both directions or to themselves.
    chain = [(i, i + 1) for i in range(0, 300)]
    star = [(1999, i) for i in range(1000, 1100)]
    loose = [(pick.randint(3000, 3400), pick.randint(3000, 3400)) for _ in range(180)]
    edges = chain + star + loose + [(b, a) for a, b in loose[:50]]
    lowest = {n: n for n in range(3500)}
    while any(lowest[a] != lowest[b] for a, b in edges):
        for a, b in edges:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    nodes = spark.createDataFrame([(n,) for n in lowest], "node long")
    got = connected_components(nodes, spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == lowest


def test_a_star_becomes_one_component_in_one_round(spark, monkeypatch):
    made = []
    monkeypatch.setattr(components, "materialize", lambda df: made.append(df) or materialize(df))
    edges = spark.createDataFrame([(50, i) for i in range(100) if i != 50], "a long, b long")
    got = connected_components(spark.range(101).withColumnRenamed("id", "node"), edges)
    assert {tuple(r) for r in got.collect()} == {(i, 0) for i in range(100)} | {(100, 100)}
    assert len(made) <= 5  # the arcs, one round's moves, labels and arcs, and the result

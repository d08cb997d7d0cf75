"""Stored match files with the review files that came back, and runs compared with one another."""

from __future__ import annotations

from collections import Counter, defaultdict

import brute_force as ref
import duckdb
from compare import data_dir
from pyspark.sql import functions as F

from patlink.functions.names import clean_name, legal_form_words
from patlink.operators import review
from patlink.operators.snapshots import changed_values
from patlink.plans import  reviewed_file_jobs

ODD = data_dir("odd")
QUEUE = "line_id long, file_name string, pair_id string"


def outcomes(tables: str) -> tuple[list[dict], dict]:
    """All stored lines, and the outcome of each line of a review queue."""
    read = lambda name: duckdb.sql(f"SELECT * FROM read_parquet('{tables}/{name}.parquet')").df().to_dict("records")
    lines, left, back = read("match_files"), defaultdict(set), set()
    for row in read("review_exports"):
        back.add(row["file_name"])
        if isinstance(row["pair_id"], str) and row["pair_id"].strip(" "):
            left[row["file_name"]].add(row["pair_id"].strip(" "))
    own = defaultdict(set)
    for row in lines:
        if row["route"] == "review":
            own[row["file_name"]].add(row["pair_id"].strip(" "))
    judged = {row["line_id"]: "missing" if row["file_name"] not in back
              else "refused" if left[row["file_name"]] - own[row["file_name"]]
              else "accepted" if row["pair_id"].strip(" ") in left[row["file_name"]] else "rejected"
              for row in lines if row["route"] == "review"}
    return lines, judged


def test_stored_queues_split_by_their_own_files(spark):
    found = reviewed_file_jobs.apply_reviewed_file(spark, ODD).collect()
    _, expected = outcomes(ODD)
    assert len(found) == len(expected) and {r.line_id: r.outcome for r in found} == expected
    assert set(expected.values()) == {"missing", "refused", "accepted", "rejected"}


def test_open_queues_with_proposals(spark):
    lines, judged = outcomes(ODD)
    names = {x[c] for x in lines for c in ("source_name", "target_name")}
    key = {r.name: r.key for r in spark.createDataFrame([(x,) for x in names], "name string")
           .withColumn("key", clean_name(F.col("name"), legal_form_words(spark.read.parquet(f"{ODD}/legal_forms.parquet")))).collect()}
    pair = {x["line_id"]: (key[x["source_name"]], key[x["target_name"]]) for x in lines}
    decided = Counter((pair[line], outcome) for line, outcome in judged.items() if None not in pair[line])
    expected = {}
    for line, outcome in judged.items():
        if outcome in ("missing", "refused"):
            counts = decided[pair[line], "accepted"], decided[pair[line], "rejected"]
            expected[line] = (*counts, {(0, 0): "new", (1, 0): "keep", (0, 1): "delete", (1, 1): "disputed"}[tuple(min(x, 1) for x in counts)])
    found = reviewed_file_jobs.prefilled_review_queues(spark, ODD).collect()
    assert len(found) == len(expected) and {r.line_id: (r.n_accepted, r.n_rejected, r.proposal) for r in found} == expected
    assert len({x[2] for x in expected.values()}) > 1


def test_proposals_never_match_null_keys(spark):
    rows = [(1, "accepted", "A", "B"), (2, "rejected", "A", "B"), (3, "missing", "A", "B"), (4, "accepted", None, "B"),
            (5, "refused", None, "B"), (6, "rejected", "C", "B"), (7, "missing", "C", "B"), (8, "missing", "C", "B")]
    found = review.proposals(spark.createDataFrame(rows, "line_id long, outcome string, source_key string, target_key string"))
    assert {r.line_id: (r.n_accepted, r.n_rejected, r.proposal) for r in found.collect()} == {
        3: (1, 1, "disputed"), 5: (0, 0, "new"), 7: (0, 1, "delete"), 8: (0, 1, "delete")}


def test_refused_missing_and_blank_files(spark):
    queues = spark.createDataFrame([(1, "a", "p1"), (2, "a", " p2"), (3, "b", "p1"), (4, "c", "p3"), (5, "d", "p4")], QUEUE)
    back = spark.createDataFrame([(1, "a", "p2 "), (2, "a", "p2"), (3, "a", None), (4, "b", "p1"), (5, "b", "p2"), (6, "c", " "),
                                  (7, "other", "p9")], QUEUE)
    found = {r.line_id: r.outcome for r in review.review_outcomes(queues, back).collect()}
    assert found == {1: "rejected", 2: "accepted", 3: "refused", 4: "rejected", 5: "missing"}
    assert [tuple(r) for r in review.foreign_ids(queues, back).collect()] == [("b", "p2")]


def dictionary_of(lines: list[dict], judged: dict) -> dict:
    batches = sorted({(x["first_year"], x["route"] != "review") for x in lines})
    mapped = defaultdict(list)
    for x in lines:
        if x["route"] == "auto" or judged[x["line_id"]] == "accepted":
            seq = batches.index((x["first_year"], x["route"] != "review")) + 1
            mapped[x["source_name"]].append((seq, -x["score"], x["target_name"], x["match_type"], x["route"]))
    return {alias: (min(rows)[2:], -min(rows)[1], min(rows)[0], len({x[2] for x in rows})) for alias, rows in mapped.items()}


def test_dictionary_over_all_periods(spark):
    lines, judged = outcomes(ODD)
    found = reviewed_file_jobs.dictionary_from_reviewed_files(spark, ODD).collect()
    assert {r.alias: ((r.acquiror_name, r.match_type, r.origin), r.score, r.batch_seq, r.n_targets) for r in found} \
        == dictionary_of(lines, judged)
    last = max(x["first_year"] for x in lines)
    earlier = dictionary_of([x for x in lines if x["first_year"] < last], judged)
    whole = {r.alias: r.acquiror_name for r in found}
    assert all(whole[alias] == row[0][0] for alias, row in earlier.items())


def test_changed_values_turn_the_old_table_into_the_new_one(spark):
    old = spark.createDataFrame([(1, "a", 5, None), (2, "", 6, True), (3, "x", 7, False)], "k long, t string, n int, gone boolean")
    new = spark.createDataFrame([(1, "a", 5, "z"), (2, None, 6, None), (4, "y", 8, None)], "k long, t string, n int, more string")
    found = {tuple(r) for r in changed_values(old, new, "k").collect()}
    assert found == {(1, "more", None, "z"), (2, "t", "", None), (2, "gone", "true", None), (3, "t", "x", None), (3, "n", "7", None),
                     (3, "gone", "false", None), (4, "t", None, "y"), (4, "n", None, "8")}
    assert changed_values(old, old, "k").count() == 0

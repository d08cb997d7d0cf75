"""Dictionary, aggregation and identifier stages against plain-Python recomputation."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import brute_force as ref
from compare import data_dir, duckdb_rows
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from patlink.operators import dictionary as dic
from patlink.operators import minhash
from patlink.plans import (dictionary_jobs, matching_jobs, panel_jobs, registry_jobs, review_jobs)
from patlink.plans.flow import LinkageFlow

ODD = data_dir("odd")
SMALL = data_dir("sf0.001")


def test_dictionary_equals_brute_force(spark):
    stage1 = ref.match_stage(ODD)
    expected = ref.dictionary(stage1, ref.latest_decisions(ODD, "match"))
    got = {r.alias: (r.acquiror_name, r.match_type, r.origin, r.score, r.batch_seq)
           for r in dictionary_jobs.build_dictionary(spark, ODD).collect()}
    assert got == expected


def test_dictionary_reports_obey_their_laws(spark):
    fl = LinkageFlow(spark, ODD)
    stats = {r.batch_seq: r for r in dic.dictionary_statistics(fl.mappings, fl.dictionary).collect()}
    for r in stats.values():
        assert r.n_kept + r.n_duplicate + r.n_overruled == r.n_rows
    assert stats[None].n_rows == fl.mappings.count()
    winners = {r.alias: r.acquiror_name for r in fl.dictionary.collect()}
    for r in dic.dictionary_conflicts(fl.mappings, fl.dictionary).collect():
        assert r.n_targets > 1 and r.is_winner == (winners[r.alias] == r.acquiror_name)


def test_extending_equals_rebuilding(spark):
    fl = LinkageFlow(spark, ODD)
    extended = dictionary_jobs.extend_dictionary(spark, ODD)
    year = F.trim("patent_year")
    batches = []
    for first, last in (dictionary_jobs.PERIOD_A, dictionary_jobs.PERIOD_B):
        rows = fl.patents.where(F.regexp_extract(year, "^([0-9]+)", 1).try_cast("int").between(first, last)
                                & year.rlike(r"^[0-9]+(\.0)?$"))
        batches += fl.batches_for(fl.stage1_for(rows))
    rebuilt = dic.build_dictionary(dic.union_results(batches, 1))
    assert sorted(map(tuple, extended.collect())) == sorted(map(tuple, rebuilt.collect()))


def test_aggregate_stage_equals_brute_force(spark):
    dictionary = {r.alias: r.acquiror_name for r in dictionary_jobs.build_dictionary(spark, ODD).collect()}
    expected = ref.aggregate(ODD, dictionary)
    got = panel_jobs.aggregate_stage(spark, ODD)
    count_cols = [c for c in got.columns if re.fullmatch(r"patent_(inventor_)?[0-9]{4}", c)]
    alias_cols = [c for c in got.columns if c == "patent_name" or c.startswith("patent_name_")]
    width = max(1, max(len(a) for _, a in expected.values()))
    assert len(alias_cols) == width
    result = {}
    for r in got.collect():
        aliases = tuple(r[c] for c in alias_cols)
        result[r.row_id] = (tuple(r[c] for c in count_cols), tuple(a for a in aliases if a is not None))
    assert result == expected


def test_identifier_fill_keeps_rows_and_never_mixes_companies(spark):
    filled = {r.row_id: r for r in registry_jobs.identifier_fill_stage(spark, ODD).collect()}
    _, deals = duckdb_rows(ODD, "SELECT row_id, gvkey, cusip, cik FROM acquirors")
    _, reg = duckdb_rows(ODD, "SELECT conm, gvkey, cusip, cik FROM registry")
    rows_by_name = defaultdict(set)
    for conm, g, c, k in reg:
        rows_by_name[conm].add((g, c, k))
    assert len(filled) == len(deals)
    for row_id, g, c, k in deals:
        r = filled[row_id]
        for old, new in ((g, r.gvkey), (c, r.cusip), (k, r.cik)):
            if old is not None and old.strip(" ") != "":
                assert new == old
        if r.id_conflict:
            assert (r.gvkey, r.cusip, r.cik) == (g, c, k) and r.compustat_name is None
        elif r.compustat_name is not None:
            taken = {i: new for i, (old, new) in enumerate(((g, r.gvkey), (c, r.cusip), (k, r.cik)))
                     if old is None or old.strip(" ") == ""}
            assert any(all(row[i] == v for i, v in taken.items()) for row in rows_by_name[r.compustat_name])


def test_clusters_equal_union_find_over_all_pairs(spark):
    src = ref.keyed(SMALL, "patents", "assignee_name")
    tgt = ref.keyed(SMALL, "acquirors", "acquiror_name")
    nodes = sorted({k for k, _ in src.values() if k} | {k for k, _ in tgt.values() if k})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if ref.passes(a, b, 90)[0]:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    size = defaultdict(int)
    for c in comp.values():
        size[c] += 1
    lowest = {}
    for n, c in comp.items():
        lowest[c] = min(lowest.get(c, n), n)
    got = {r.clean_name: (r.cluster_id, r.cluster_size) for r in matching_jobs.assignee_clusters(spark, SMALL).collect()}
    assert got == {n: (lowest[comp[n]], size[comp[n]]) for n in nodes}


def test_score_quantiles_within_rank_error(spark):
    src = ref.keyed(SMALL, "patents", "assignee_name")
    tgt = ref.keyed(SMALL, "acquirors", "acquiror_name")
    tkeys = {k for k, _ in tgt.values() if k}
    skeys = {k for k, _ in src.values() if k} - tkeys
    best = sorted(max(p[1] for p in ref.fuzzy_pairs({s}, tkeys, 67).values())
                  for s in skeys if ref.fuzzy_pairs({s}, tkeys, 67))
    rows = matching_jobs.approx_score_quantiles(spark, SMALL).collect()
    n = len(best)
    assert [r.n_values for r in rows] == [n] * 9
    for r in rows:
        below = sum(1 for v in best if v < r.value)
        at_most = sum(1 for v in best if v <= r.value)
        assert below - 0.01 * n <= r.q * n <= at_most + 0.01 * n + 1


def test_audit_sample_has_exact_sizes_and_is_repeatable(spark):
    auto = LinkageFlow(spark, ODD).stage1.where("route = 'auto'")
    sizes = {r.tier: r["count"] for r in auto.groupBy("tier").count().collect()}
    a = review_jobs.audit_sample_auto_matches(spark, ODD).collect()
    b = review_jobs.audit_sample_auto_matches(spark, ODD).collect()
    assert sorted(r.pair_id for r in a) == sorted(r.pair_id for r in b)
    per_tier = defaultdict(int)
    for r in a:
        per_tier[r.tier] += 1
        assert r.sample_size == math.ceil(0.01 * sizes[r.tier])
    assert per_tier == {t: math.ceil(0.01 * n) for t, n in sizes.items()}


def test_review_model_separates_held_out_pairs(spark):
    scores = review_jobs.review_model_scores(spark, ODD)
    labels = (review_jobs.latest_review_decisions(spark, ODD).where("stage = 'match'")
              .select("pair_id", F.col("keep").cast("double").alias("label")))
    held = scores.where("held_out").join(labels, "pair_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_keep", labelCol="label").evaluate(held)
    assert auc >= 0.85


def test_similar_word_sets_have_stated_recall_and_no_false_pairs(spark):
    fl = LinkageFlow(spark, ODD)
    src = [r.key for r in fl.patent_keys.select("key").collect()]
    tgt = [r.key for r in fl.acquiror_keys.collect()]
    truth = set()
    for s in src:
        sw = set(s.split(" "))
        for t in tgt:
            tw = set(t.split(" "))
            if len(sw & tw) / len(sw | tw) >= 0.8:
                truth.add((s, t))
    got = {(r.source_key, r.target_key) for r in matching_jobs.approx_similar_names(spark, ODD).collect()}
    assert got <= truth
    assert len(got) >= minhash.recall_at(0.8) * len(truth) - 1

"""Fuzzy matching and stage 1 against brute force over every pair."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import brute_force as ref
from compare import data_dir, normalised

from patlink.operators import matching, names
from patlink.plans import matching_jobs
from patlink.plans.flow import LinkageFlow


def _keys(scale):
    tables = data_dir(scale)
    src = ref.keyed(tables, "patents", "assignee_name")
    tgt = ref.keyed(tables, "acquirors", "acquiror_name")
    tgt_keys = {k for k, _ in tgt.values() if k is not None}
    src_keys = {k for k, _ in src.values() if k is not None} - tgt_keys
    return src_keys, tgt_keys


@pytest.mark.parametrize("threshold", [80, 90, 95])
def test_fuzzy_match_equals_all_pairs(spark, threshold):
    src_keys, tgt_keys = _keys("odd")
    expected = ref.fuzzy_pairs(src_keys, tgt_keys, threshold)
    got = matching_jobs.fuzzy_match(spark, data_dir("odd"), threshold).collect()
    assert {(r.source_key, r.target_key): (r.distance, round(r.score, 9)) for r in got} == \
        {k: (d, round(s, 9)) for k, (d, s) in expected.items()}
    assert len(got) == len(expected)


def test_raising_the_threshold_never_adds_a_pair(spark):
    tables = data_dir("sf0.001")
    seen = None
    for t in (80, 85, 90, 95, 100):
        pairs = {(r.source_key, r.target_key) for r in matching_jobs.fuzzy_match(spark, tables, t).collect()}
        if seen is not None:
            assert pairs <= seen
        seen = pairs


def test_best_match_keeps_top_scores_and_flags_ties(spark):
    src_keys, tgt_keys = _keys("odd")
    best = ref.best_of(ref.fuzzy_pairs(src_keys, tgt_keys, 90))
    ties = Counter(s for s, _ in best)
    got = matching_jobs.best_match(spark, data_dir("odd")).collect()
    assert {(r.source_key, r.target_key, round(r.score, 9), r.n_tied, r.ambiguous) for r in got} == \
        {(s, g, round(v[1], 9), ties[s], ties[s] > 1) for (s, g), v in best.items()}


def test_token_sort_match_equals_all_pairs(spark):
    src_keys, tgt_keys = _keys("odd")

    def srt(k):
        return " ".join(sorted(k.split(" ")))

    pairs = {}
    for s in src_keys:
        for g in tgt_keys:
            ok, _, score = ref.passes(srt(s), srt(g), 90)
            if ok:
                pairs[(s, g)] = (0, score)
    expected = {(s, g, round(v[1], 9)) for (s, g), v in ref.best_of(pairs).items()}
    got = {(r.source_key, r.target_key, round(r.score, 9))
           for r in matching_jobs.token_sort_match(spark, data_dir("odd")).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_match_stage_equals_brute_force(spark, scale):
    expected = normalised(ref.match_stage(data_dir(scale)))
    got = normalised(tuple(r) for r in matching_jobs.match_stage(spark, data_dir(scale)).collect())
    assert got == expected


def test_tiered_match_equals_brute_force(spark):
    expected = normalised(p for p in ref.link(ref.keyed(data_dir("odd"), "patents", "assignee_name"),
                                              ref.keyed(data_dir("odd"), "acquirors", "acquiror_name"),
                                              names.GRADED_TIERS))
    got = normalised(tuple(r) for r in matching_jobs.tiered_match(spark, data_dir("odd")).collect())
    assert got == expected


def test_threshold_sweep_counts_match_per_threshold_joins(spark):
    src_keys, tgt_keys = _keys("odd")
    rows = {r.threshold: r for r in matching_jobs.threshold_sweep(spark, data_dir("odd")).collect()}
    assert sorted(rows) == [80, 85, 90, 95]
    for t, r in rows.items():
        pairs = ref.fuzzy_pairs(src_keys, tgt_keys, t)
        best = ref.best_of(pairs)
        ties = Counter(s for s, _ in best)
        assert (r.n_pairs, r.n_sources, r.n_best_pairs, r.n_ambiguous) == \
            (len(pairs), len({s for s, _ in pairs}), len(best), sum(1 for n in ties.values() if n > 1))


def test_route_and_queue_partition_stage1(spark):
    tables = data_dir("odd")
    s1 = LinkageFlow(spark, tables).stage1
    routes = matching_jobs.route_matches(spark, tables).collect()
    assert sum(r.n_pairs for r in routes) == s1.count()
    queue = matching_jobs.review_queue(spark, tables).collect()
    assert sorted(r.position for r in queue) == list(range(1, len(queue) + 1))
    ordered = sorted(queue, key=lambda r: r.position)
    keys = [(not r.ambiguous, r.score, r.pair_id) for r in ordered]
    assert keys == sorted(keys)


def test_heavy_trigrams_split_into_blocks(spark, monkeypatch):
    from patlink.operators import similarity_join

    pick = random.Random(9)
    # Made-up names, a third of which begin with the same words.
    names = sorted({("GENERAL UNITED " if i % 3 == 0 else "") + "".join(pick.choices("ABCD", k=pick.randint(3, 9))) for i in range(400)})
    left = spark.createDataFrame([(n,) for n in names[::2]], "key string")
    right = spark.createDataFrame([(n,) for n in names[1::2]], "key string")
    want = {(s, t, d) for (s, t), (d, _) in ref.fuzzy_pairs(set(names[::2]), set(names[1::2]), 80).items()}
    assert want
    for heavy in (2000, 7):
        monkeypatch.setattr(similarity_join, "HEAVY", heavy)
        found = matching.fuzzy_pairs(left, right, 80)
        rows = [(r.source_key, r.target_key, r.distance) for r in found.collect()]
        assert len(rows) == len(want) and set(rows) == want


@pytest.mark.parametrize("threshold", [67, 80, 90])
def test_rows_sent_per_key_do_not_grow_with_the_keys(spark, threshold):
    from patlink.operators import similarity_join

    pick = random.Random(4)
    # Made-up names that all end with the same word.
    names = sorted({"".join(pick.choices("ABCDEFGH", k=9)) + " TECHNOLOGIES" for _ in range(12_000)})
    keys = spark.createDataFrame([(n,) for n in names], "key string")
    joined = matching.fuzzy_pairs(keys, keys, threshold)
    few = keys.where("key < 'B'")
    for places in (similarity_join._left_places, similarity_join._right_places):
        rows = [places(k.selectExpr("key", "char_length(key) AS n"), threshold).count() / k.count() for k in (few, keys)]
        assert rows[0] == pytest.approx(rows[1], rel=0.01) and rows[1] < 150
    assert joined.columns == ["source_key", "target_key", "distance", "score"]


def test_only_true_pairs_of_word_sets_are_sent_on(spark):
    from patlink.operators.minhash import similar_word_sets

    names = [f"{a} {b} INDUSTRIES" for a in ("NORTH", "SOUTH", "EAST") for b in ("ALPHA", "BETA", "GAMMA")]
    keys = spark.createDataFrame([(n,) for n in names], "key string")
    found = similar_word_sets(keys, keys)
    assert sorted((r.source_key, r.target_key, r.jaccard) for r in found.collect()) == sorted((n, n, 1.0) for n in names)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # What verifies pairs lies below what makes them distinct.
    assert plan.index("Aggregate") < plan.index("array_intersect")

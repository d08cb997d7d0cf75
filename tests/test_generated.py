"""Generated inputs: the similarity join equals brute force at every threshold; cleaning is idempotent."""

from __future__ import annotations

import brute_force as ref
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patlink.functions.names import clean_name
from patlink.operators import matching
from patlink.operators.similarity_join import similarity_join

# Keys over a tiny alphabet, so that many pairs are near each other; one
# Hangul letter makes sure lengths are counted in code points.
KEYS = st.lists(st.text(alphabet="ABC 가", min_size=3, max_size=14).map(lambda s: " ".join(s.split())),
                min_size=5, max_size=40, unique=True).map(lambda ks: [k for k in ks if k])

NAMES = st.lists(st.text(alphabet="aZé가 &.,'’-()Co", min_size=0, max_size=20), min_size=1, max_size=60)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=KEYS, right=KEYS, threshold=st.sampled_from([67, 72, 80, 85, 90, 95, 100]))
def test_similarity_join_equals_brute_force(spark, left, right, threshold):
    lk = spark.createDataFrame([(k,) for k in left], "key string")
    rk = spark.createDataFrame([(k,) for k in right], "key string")
    got = {(r.source_key, r.target_key): r.distance for r in matching.fuzzy_pairs(lk, rk, threshold).collect()}
    expected = {k: d for k, (d, _) in ref.fuzzy_pairs(set(left), set(right), threshold).items()}
    assert got == expected


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=KEYS, threshold=st.sampled_from([67, 80, 90]))
def test_self_join_equals_brute_force(spark, keys, threshold):
    df = spark.createDataFrame([(k, threshold) for k in keys], "key string, threshold int")
    got = {(r.source_key, r.target_key) for r in similarity_join(df, None, "threshold", thresholds=[threshold])
           .collect()}
    expected = {(a, b) for (a, b) in ref.fuzzy_pairs(set(keys), set(keys), threshold) if a < b}
    assert got == expected


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(names=NAMES)
def test_cleaning_is_idempotent(spark, names):
    forms = ["CO", "INC", "LTD"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    once = df.select(clean_name(F.col("name"), forms).alias("k"))
    twice = once.select("k", clean_name(F.col("k"), forms).alias("kk")).collect()
    assert all(r.k == r.kk for r in twice)

"""Stage-1 jobs: cleaning, frequencies, tiers, strict and fuzzy matching, routing, diagnostics.

Patent assignee names look up acquiror names.  Matching runs on distinct clean
keys and expands to raw spellings at the end; the fuzzy pass is the exact
similarity join of :mod:`patlink.operators.similarity_join`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patlink.functions.names import clean_name
from patlink.functions.similarity import passes
from patlink.operators import matching, minhash, names, review
from patlink.operators.components import connected_components
from patlink.operators.ordering import top_k
from patlink.operators.similarity_join import similarity_join
from patlink.plans.flow import LinkageFlow
from patlink.plans.flow_sql import FORM_PATTERN_CTE, PATENT_KEYS_CTE, clean_key_sql
from patlink.session import materialize, new_run_dir
from patlink.sources.sinks import write_report

FUZZY_THRESHOLD = 90
SWEEP_THRESHOLDS = (80, 85, 90, 95)
# Thresholds tried from strict to loose when looking for each key's best score
# down to the lowest threshold the exact join supports.
SCORE_CASCADE = (90, 80, 67)


def clean_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw assignee name (null included) with its match key."""
    fl = LinkageFlow(spark, tables_dir)
    return names.clean_names(fl.patents, fl.forms)


def name_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct assignee keys with patent rows and number of raw spellings."""
    return names.name_frequencies(LinkageFlow(spark, tables_dir).patent_names)


def assign_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each assignee key with its tier under the graded tiers (busy names match loosest)."""
    return names.assign_tiers(names.name_frequencies(LinkageFlow(spark, tables_dir).patent_names),
                              names.GRADED_TIERS)


def strict_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw assignee names linked to raw acquiror names with an equal key (score 100)."""
    fl = LinkageFlow(spark, tables_dir)
    return (fl.patent_names.join(fl.acquiror_names.select("key", F.col("name").alias("target_name")), "key")
            .select(F.col("name").alias("source_name"), "target_name", F.col("key").alias("clean_name"),
                    F.lit(100.0).alias("score"), F.col("n_records").cast("long")))


def unmatched_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignee keys with no equal acquiror key: the input of the fuzzy pass."""
    fl = LinkageFlow(spark, tables_dir)
    return fl.unmatched_keys.select(F.col("key").alias("clean_name"), "n_records")


def fuzzy_key_pairs(fl: LinkageFlow, threshold: int = FUZZY_THRESHOLD) -> DataFrame:
    return matching.fuzzy_pairs(fl.unmatched_keys, fl.acquiror_keys, threshold)


def fuzzy_match(spark: SparkSession, tables_dir: str, threshold: int = FUZZY_THRESHOLD) -> DataFrame:
    """Every (unmatched assignee key, acquiror key) pair whose edit score reaches the threshold."""
    return fuzzy_key_pairs(LinkageFlow(spark, tables_dir), threshold)


def best_match(spark: SparkSession, tables_dir: str, threshold: int = FUZZY_THRESHOLD) -> DataFrame:
    """For each unmatched assignee key, the acquiror keys holding its top fuzzy score."""
    pairs = fuzzy_key_pairs(LinkageFlow(spark, tables_dir), threshold)
    return matching.best_pairs(pairs).select("source_key", "target_key", "score", "n_tied", "ambiguous")


def tiered_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage-1 pairs under the graded tiers: each tier fuzzy-matches at its own threshold."""
    fl = LinkageFlow(spark, tables_dir, names.GRADED_TIERS)
    return fl.stage1.select(*matching.MATCH_COLUMNS)


def token_sort_match(spark: SparkSession, tables_dir: str, threshold: int = FUZZY_THRESHOLD) -> DataFrame:
    """Best fuzzy pairs after sorting each key's words, so word order never matters."""
    fl = LinkageFlow(spark, tables_dir)
    return matching.token_sort_pairs(fl.unmatched_keys, fl.acquiror_keys, threshold)


def write_match_stage(stage1: DataFrame, out_dir: str) -> DataFrame:
    """Write stage 1's outputs under ``out_dir`` and return the stored pairs.

    * ``pairs``: every pair with its route (the typed table later stages read),
    * ``auto``: the auto-approved results (readable and typed),
    * ``review_queue``: the queue, most doubtful first (readable and typed),
    * ``tier_counts``: pairs, sources and records per tier, match type and route.

    The outputs are a pure function of the inputs, so a rerun after a stop
    rewrites the same content into its own folder.
    """
    spark = stage1.sparkSession
    pairs_path = os.path.join(out_dir, "pairs")
    stage1.write.mode("errorifexists").parquet(pairs_path)
    stored = spark.read.parquet(pairs_path)
    write_report(stored.where(F.col("route") == "auto").drop("route"), os.path.join(out_dir, "auto"),
                 sort_cols=["source_name", "target_name"])
    write_report(stored.where(F.col("route") == "review").drop("route"), os.path.join(out_dir, "review_queue"),
                 sort_cols=review.queue_order())
    review.route_counts(stored).write.mode("errorifexists").parquet(os.path.join(out_dir, "tier_counts"))
    return stored


def match_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 1: clean, match by tier, route; writes auto results, review queue and tier counts.

    Reading the tables checks their required columns first.
    """
    fl = LinkageFlow(spark, tables_dir)
    return write_match_stage(fl.stage1, new_run_dir(spark, "match_stage"))


def ambiguous_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw assignee names linked to several acquiror names, with the competing targets."""
    s1 = LinkageFlow(spark, tables_dir).stage1
    return (s1.where(F.col("ambiguous"))
            .groupBy("source_name")
            .agg(F.countDistinct("target_name").alias("n_targets"),
                 F.array_sort(F.collect_set("target_name")).alias("targets"),
                 F.max("score").alias("score"),
                 F.max("n_records").alias("n_records")))


def route_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs routed to automatic approval versus human review, per tier and match type."""
    return review.route_counts(LinkageFlow(spark, tables_dir).stage1)


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stage-1 review queue with inspection positions: ambiguous first, then lowest score."""
    s1 = LinkageFlow(spark, tables_dir).stage1
    return review.review_queue(s1.where(F.col("route") == "review").select(*matching.MATCH_COLUMNS))


def _pair_key_types(fl: LinkageFlow) -> DataFrame:
    """(key, match_type) of the assignee keys whose raw names got a stage-1 pair."""
    return (fl.stage1.select(clean_name(F.col("source_name"), fl.forms).alias("key"), "match_type")
            .distinct())


def match_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of assignee keys and patent rows matched strictly, fuzzily or not at all, per tier."""
    fl = LinkageFlow(spark, tables_dir)
    return rates_by_type(fl.patent_keys, _pair_key_types(fl), fl.tiers)


def rates_by_type(keys: DataFrame, key_types: DataFrame, tiers) -> DataFrame:
    """Keys and rows per (tier, match type), plus a total row per tier, with their shares.

    ``keys`` holds (key, n_records); ``key_types`` (key, match_type) for keys
    that got a pair.  Keys without a pair count as 'none'.  A match type or
    tier that no key has gets no row.
    """
    label, _ = names.tier_columns(F.col("n_records"), tiers)
    typed = (keys.withColumn("tier", label)
             .join(key_types, "key", "left")
             .withColumn("match_type", F.coalesce("match_type", F.lit("none"))))
    by_type = typed.groupBy("tier", "match_type").agg(
        F.count(F.lit(1)).alias("n_keys"), F.sum("n_records").cast("long").alias("n_records"))
    totals = by_type.groupBy("tier").agg(F.sum("n_keys").cast("long").alias("t_keys"),
                                          F.sum("n_records").cast("long").alias("t_records"))
    rows = by_type.unionByName(
        totals.select("tier", F.lit(None).cast("string").alias("match_type"),
                      F.col("t_keys").alias("n_keys"), F.col("t_records").alias("n_records")))
    return (rows.join(totals, "tier")
            .select("tier", "match_type", "n_keys", "n_records",
                    _share("n_keys", "t_keys").alias("key_share"),
                    _share("n_records", "t_records").alias("record_share")))


def registry_match_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of acquiror keys and deal rows matched to registry names strictly, fuzzily or not at all."""
    fl = LinkageFlow(spark, tables_dir)
    deal_names = (matching.keyed_name_counts(fl.acquirors, "acquiror_name", fl.forms)
                  .where(F.col("key").isNotNull()))
    deal_keys = deal_names.groupBy("key").agg(F.sum("n_records").cast("long").alias("n_records"))
    key_types = (fl.registry_pairs.join(deal_names.select(F.col("name").alias("source_name"), "key"), "source_name")
                 .select("key", "match_type").distinct())
    return rates_by_type(deal_keys, key_types, [("Tier 1", 1, 90)])


def _share(part: str, whole: str):
    """part / whole as a double, 0 when the whole is 0."""
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuzzy match counts at thresholds 80, 85, 90 and 95 from one scoring pass at 80."""
    fl = LinkageFlow(spark, tables_dir)
    lowest = min(SWEEP_THRESHOLDS)
    longer = F.greatest(F.char_length("source_key"), F.char_length("target_key"))
    strictest = F.array_max(F.array(*[F.when(passes(F.col("distance"), longer, F.lit(t)), F.lit(t)) for t in SWEEP_THRESHOLDS]))
    # A name's best pairs are the same at every threshold that they pass, so one row per name serves all thresholds.
    per_score = (fuzzy_key_pairs(fl, lowest).groupBy("source_key", "score", strictest.alias("passed"))
                 .agg(F.count(F.lit(1)).alias("n")))
    per_source = per_score.groupBy("source_key").agg(
        F.max(F.struct("score", "passed", "n")).alias("best"),
        F.array(*[F.struct(F.lit(t).alias("threshold"), F.sum(F.when(F.col("passed") >= t, F.col("n"))).alias("n"))
                  for t in SWEEP_THRESHOLDS]).alias("levels"))
    totals = (per_source.select("best", F.explode("levels").alias("level")).where("level.threshold <= best.passed")
              .groupBy("level.threshold")
              .agg(F.sum("level.n").alias("n_pairs"), F.count(F.lit(1)).alias("n_sources"),
                   F.sum("best.n").alias("n_best_pairs"), F.count(F.when(F.col("best.n") > 1, 1)).alias("n_ambiguous")))
    grid = spark.createDataFrame([(int(t),) for t in SWEEP_THRESHOLDS], "threshold int")
    return (grid.join(totals, "threshold", "left")
            .select("threshold", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                   for c in ("n_pairs", "n_sources", "n_best_pairs", "n_ambiguous")]))


def unmatched_assignees_top(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k assignee keys with most patent rows whose names found no acquiror at all."""
    fl = LinkageFlow(spark, tables_dir)
    lost = fl.patent_keys.join(_pair_key_types(fl).select("key"), "key", "left_anti")
    example = (fl.patent_names.groupBy("key")
               .agg(F.min_by("name", F.struct((-F.col("n_records")).alias("neg"), F.col("name"))).alias("example_name")))
    top = top_k(lost, [F.col("n_records").desc(), F.col("key").asc()], k)
    return (top.join(example, "key")
            .select(F.col("rank").cast("int"), F.col("key").alias("clean_name"), "n_records", "example_name"))


def best_scores(fl: LinkageFlow, cascade=SCORE_CASCADE) -> DataFrame:
    """(key, best) for each unmatched assignee key: its top score against any acquiror key.

    Keys are searched at the strictest threshold first; only keys without a
    pair go on to the next, looser (and costlier) join.  A key's top score is
    found at the first threshold it passes, so the result equals one join at
    the loosest threshold.
    """
    remaining = fl.unmatched_keys.select("key")
    found = []
    for t in cascade:
        pairs = matching.fuzzy_pairs(remaining, fl.acquiror_keys, t)
        best = materialize(pairs.groupBy(F.col("source_key").alias("key")).agg(F.max("score").alias("best")))
        found.append(best)
        remaining = materialize(remaining.join(best.select("key"), "key", "left_anti"))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def approx_score_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Deciles of the best fuzzy score of unmatched assignee keys (scores of 67 and up)."""
    fl = LinkageFlow(spark, tables_dir)
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = best_scores(fl).agg(F.percentile_approx("best", qs, accuracy).alias("values"),
                              F.count(F.lit(1)).alias("n_values"))
    return (agg.select(F.posexplode("values").alias("i", "value"), "n_values")
            .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
                    F.col("value").cast("double"), "n_values"))


def name_similarity_edges(keys: DataFrame, threshold: int = FUZZY_THRESHOLD) -> DataFrame:
    """Undirected edges (a < b) between keys whose edit score reaches the threshold."""
    left = keys.select("key").withColumn("threshold", F.lit(int(threshold)))
    return (similarity_join(left, None, "threshold", thresholds=[int(threshold)])
            .select(F.col("source_key").alias("a"), F.col("target_key").alias("b")))


def assignee_clusters(spark: SparkSession, tables_dir: str, threshold: int = FUZZY_THRESHOLD) -> DataFrame:
    """Assignee and acquiror keys grouped by chains of similar names (connected components)."""
    fl = LinkageFlow(spark, tables_dir)
    deal_keys = fl.acquiror_keys.withColumn("in_deals", F.lit(True))
    nodes = (fl.patent_keys.select("key").unionByName(fl.acquiror_keys.select("key")).distinct()
             .join(deal_keys, "key", "left")
             .select("key", F.coalesce("in_deals", F.lit(False)).alias("in_deals")))
    comp = connected_components(nodes.select(F.col("key").alias("node")),
                                name_similarity_edges(nodes.select("key"), threshold))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
            .join(nodes.select(F.col("key").alias("node"), "in_deals"), "node")
            .select(F.col("node").alias("clean_name"), F.col("component").alias("cluster_id"),
                    "cluster_size", "in_deals"))


def acquiror_name_clusters(spark: SparkSession, tables_dir: str, threshold: int = FUZZY_THRESHOLD) -> DataFrame:
    """Acquiror spellings merged into companies by chains of similar keys, with deals per company."""
    fl = LinkageFlow(spark, tables_dir)
    keys = fl.acquiror_keys
    comp = connected_components(keys.select(F.col("key").alias("node")), name_similarity_edges(keys, threshold))
    per_name = fl.acquiror_names.join(
        matching.name_counts(fl.acquirors, "acquiror_name").select("name", "n_records"), "name")
    labelled = per_name.join(comp.select(F.col("node").alias("key"), F.col("component").alias("company_key")), "key")
    deals = labelled.groupBy("company_key").agg(F.sum("n_records").cast("long").alias("n_deals"))
    return (labelled.join(deals, "company_key")
            .select(F.col("name").alias("acquiror_name"), F.col("key").alias("clean_name"),
                    "company_key", "n_deals"))



def approx_similar_names(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Assignee and acquiror keys whose word sets have Jaccard similarity of at least 0.8.

    Candidates come from banded MinHash over all keys; every returned pair is
    verified exactly.  A pair at the threshold is found with probability
    ``minhash.recall_at(0.8)`` (above 0.999), higher pairs more surely.
    """
    fl = LinkageFlow(spark, tables_dir)
    return minhash.similar_word_sets(fl.patent_keys.select("key"), fl.acquiror_keys, threshold)

# What the cleaning, frequency, tier and strict-pair jobs return, stated in
# plain SQL for DuckDB over views named after the input tables.
CLEAN_NAMES_SQL = (
    f"WITH {FORM_PATTERN_CTE} "
    f"SELECT assignee_name, {clean_key_sql('assignee_name')} AS clean_name "
    f"FROM (SELECT DISTINCT assignee_name FROM patents) d"
)

NAME_FREQUENCIES_SQL = (
    f"WITH {PATENT_KEYS_CTE} SELECT key AS clean_name, n_records, n_spellings FROM freq"
)

ASSIGN_TIERS_SQL = (
    f"WITH {PATENT_KEYS_CTE} "
    f"SELECT key AS clean_name, n_records, "
    f"CASE WHEN n_records >= 3 THEN 'Tier 1' WHEN n_records >= 2 THEN 'Tier 2' ELSE 'Tier 3' END AS tier, "
    f"CAST(CASE WHEN n_records >= 3 THEN 90 WHEN n_records >= 2 THEN 95 END AS INTEGER) AS threshold "
    f"FROM freq"
)

STRICT_MATCH_SQL = (
    f"WITH {PATENT_KEYS_CTE} "
    f"SELECT k.name AS source_name, d.name AS target_name, k.key AS clean_name, "
    f"CAST(100.0 AS DOUBLE) AS score, CAST(k.n AS BIGINT) AS n_records "
    f"FROM keyed k JOIN deal_keys d ON k.key = d.key"
)

UNMATCHED_NAMES_SQL = (
    f"WITH {PATENT_KEYS_CTE} "
    f"SELECT key AS clean_name, n_records FROM freq "
    f"WHERE key NOT IN (SELECT key FROM deal_keys WHERE key IS NOT NULL)"
)

"""A learned estimate of how likely a reviewer keeps a proposed name pair.

Features come from the two names only and are built-in column expressions
(edit scores on keys and on word-sorted keys, word overlap, prefix agreement,
length ratio), so they run inside whole-stage code generation.  A logistic
regression from Spark ML is fitted on reviewed pairs; its training is a
distributed aggregation, and scoring is a projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patlink.functions.names import clean_name, sort_words

FEATURES = ["key_score", "sorted_score", "word_jaccard", "word_containment", "first_word_equal",
            "prefix_score", "length_ratio", "keys_equal"]


def _edit_score(a: Column, b: Column) -> Column:
    longer = F.greatest(F.char_length(a), F.char_length(b))
    return F.coalesce(F.try_divide((longer - F.levenshtein(a, b)).cast("double"), longer), F.lit(0.0))


def pair_features(pairs: DataFrame, forms: Sequence[str]) -> DataFrame:
    """``pairs`` (source_name, target_name, ...) with one double column per feature."""
    s = F.coalesce(clean_name(F.col("source_name"), forms), F.lit(""))
    t = F.coalesce(clean_name(F.col("target_name"), forms), F.lit(""))
    keyed = pairs.withColumn("_s", s).withColumn("_t", t)
    sw = F.array_distinct(F.split(F.col("_s"), " "))
    tw = F.array_distinct(F.split(F.col("_t"), " "))
    inter = F.size(F.array_intersect(sw, tw)).cast("double")
    shorter = F.least(F.char_length("_s"), F.char_length("_t"))
    return keyed.select(
        "*",
        _edit_score(F.col("_s"), F.col("_t")).alias("key_score"),
        _edit_score(sort_words(F.col("_s")), sort_words(F.col("_t"))).alias("sorted_score"),
        F.coalesce(F.try_divide(inter, F.size(F.array_union(sw, tw)).cast("double")), F.lit(0.0))
        .alias("word_jaccard"),
        F.coalesce(F.try_divide(inter, F.least(F.size(sw), F.size(tw)).cast("double")), F.lit(0.0))
        .alias("word_containment"),
        (F.element_at(sw, 1) == F.element_at(tw, 1)).cast("double").alias("first_word_equal"),
        _edit_score(F.substring("_s", 1, shorter), F.substring("_t", 1, shorter)).alias("prefix_score"),
        F.coalesce(F.try_divide(shorter.cast("double"), F.greatest(F.char_length("_s"), F.char_length("_t"))),
                   F.lit(0.0)).alias("length_ratio"),
        ((F.col("_s") == F.col("_t")) & (F.col("_s") != "")).cast("double").alias("keys_equal"),
    ).drop("_s", "_t")


def fit_keep_model(labelled: DataFrame, forms: Sequence[str]) -> PipelineModel:
    """Fit P(keep) on pairs with a boolean ``keep`` label."""
    data = pair_features(labelled, forms).withColumn("label", F.col("keep").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])
    return pipeline.fit(data)


def score_pairs(model: PipelineModel, pairs: DataFrame, forms: Sequence[str]) -> DataFrame:
    """``pairs`` with p_keep, the model's probability that a reviewer keeps the pair."""
    scored = model.transform(pair_features(pairs, forms))
    return (scored.withColumn("p_keep", vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "probability", "prediction", *FEATURES))

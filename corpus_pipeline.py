"""From raw documents to token ids: the corpus operators as stages, each on all that the one before it kept.

Documents may have further columns of any name; all stages but the last keep them as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patlink.llm import byte_pairs, decontamination, jaccard_join, language, personal_data
from patlink.llm.queries import vocabulary
from patlink.session import materialize, new_run_dir

SENT_TO_ALL = 1_000_000  # identifiers, of 8 bytes each


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but the ``used`` ones under names that no operator has, and columns that undo this."""
    names = [name if name in used else f"{name} set aside" for name in docs.columns]
    return docs.toDF(*names), [F.col(f"`{now}`").alias(name) for now, name in zip(names, docs.columns)]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any text in a language; name the language where the label is missing."""
    rows, columns = set_aside(docs, "doc_id", "text", "lang")
    found = language.identify_language(rows, language.reference_texts(rows))
    return found.where("lang_pred != 'und'").withColumn("lang", F.coalesce("lang", "lang_pred")).select(columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest doc_id."""
    groups = jaccard_join.near_duplicates(docs)
    own = F.coalesce(F.col("doc_id").cast("long"), F.lit(jaccard_join.NO_KEY))
    kept = materialize(groups.where("doc_id <=> component_id").select(own.alias("kept")).distinct())
    if kept.count() > SENT_TO_ALL:
        return docs.join(kept.hint("shuffle_hash"), own == F.col("kept"), "left_semi")
    # Few enough identifiers go to every task, so that whole texts need not be shuffled.
    wanted, = jaccard_join.numbers(kept)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, keys = batch.columns
            here = pa.array(jaccard_join.found_in(keys.to_numpy(), wanted)[0])
            yield pa.RecordBatch.from_arrays([c.filter(here) for c in columns], names=batch.schema.names[:-1])

    return docs.select("*", own.alias("own identifier")).mapInArrow(pick, docs.schema)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    rows, columns = set_aside(docs, "text")
    found = decontamination.find_leaks(rows, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars``, if there is such a column, follows."""
    rows, columns = set_aside(docs, "text")
    redacted = personal_data.redact(rows, personal_data.train(rows)).select(columns)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, with the text that they decode to."""
    definition = byte_pairs.read_definition(spark, vocabulary())
    return byte_pairs.encode_and_decode(docs.select("doc_id", "text"), definition).drop("text")


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written to the shared folder and read again."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""The corpus operators applied to whole tables: each function takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patlink.llm import (alignment, byte_pairs, decontamination, divergence, fingerprints, html_text, jaccard_join,
                         language, licenses, repeated_windows, signatures, token_files)
from patlink.llm import personal_data as personal
from patlink.session import new_run_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them.

    The quarter whose crc32 of the identifier leaves 2 when divided by 4 is held out, so the labels there can
    measure the predictions.
    """
    docs = read(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    references = language.reference_texts(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify_language(rows, references).drop("text")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document, and where the notices stand."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs, places="notices").drop("text")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each document's fingerprint moves when its last quarter is replaced."""
    return fingerprints.compare_edits(read(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with a classifier trained on the votes over all of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return personal.find_personal_data(docs, personal.train(docs)).drop("text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read(spark, tables_dir, "pages").select("page_id", "url", "html")).drop("html")


def vocabulary(name: str = "byte_bpe_50k.json") -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def token_files_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to binary shards and read them back: where each lies, and its checksum."""
    target = new_run_dir(spark, "token_files")
    token_files.write_token_files(read(spark, tables_dir, "documents"), vocabulary(), target, end_id=2)
    return (token_files.read_token_files(spark, target)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    definition = byte_pairs.read_definition(spark, vocabulary())
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return byte_pairs.token_digests(docs, definition).drop("text")


def without_repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the strings of 50 bytes that an earlier document has already."""
    return repeated_windows.drop_repeats(read(spark, tables_dir, "documents")).drop("kept")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.near_duplicates(read(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages: one row per document and passage."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    leaks = decontamination.find_leaks(docs, read(spark, tables_dir, "benchmark"))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual their links are."""
    aligned = alignment.align_tokens(read(spark, tables_dir, "documents"), vocabulary(), vocabulary("piece_bpe_32k.model"),
                                     written=False)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the word use of every source differs from the other sources of its language."""
    return divergence.audit_sources(read(spark, tables_dir, "documents"))


def signature_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to by its signature, and which of the group stays."""
    return signatures.near_copies(read(spark, tables_dir, "documents"))

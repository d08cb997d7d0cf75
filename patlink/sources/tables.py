"""Declared schemas and readers for the input tables.

Every table is read with its declared schema, so no type is ever inferred:
identifiers stay text with their leading zeros and letters (``003916E11``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACQUIRORS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("deal_id", T.StringType()),
    T.StructField("acquiror_name", T.StringType()),
    T.StructField("target_name", T.StringType()),
    T.StructField("announce_date", T.DateType()),
    T.StructField("deal_value_musd", T.DoubleType()),
    T.StructField("acquiror_nation", T.StringType()),
    T.StructField("gvkey", T.StringType()),
    T.StructField("cusip", T.StringType()),
    T.StructField("cik", T.StringType()),
])

PATENTS = T.StructType([
    T.StructField("patent_id", T.StringType()),
    T.StructField("assignee_name", T.StringType()),
    T.StructField("patent_year", T.StringType()),
    T.StructField("grant_date", T.DateType()),
    T.StructField("inventor_count", T.IntegerType()),
    T.StructField("inventor_ids", T.ArrayType(T.StringType())),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

REGISTRY = T.StructType([
    T.StructField("conm", T.StringType()),
    T.StructField("gvkey", T.StringType()),
    T.StructField("cusip", T.StringType()),
    T.StructField("cik", T.StringType()),
    T.StructField("record_year", T.IntegerType()),
    T.StructField("sic", T.StringType()),
])

REVIEW_VERDICTS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("pair_id", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("target_name", T.StringType()),
    T.StructField("keep", T.BooleanType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("decided_at", T.TimestampType()),
])

LEGAL_FORMS = T.StructType([
    T.StructField("form", T.StringType()),
    T.StructField("language", T.StringType()),
])

MATCH_FILES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("first_year", T.IntegerType()),
    T.StructField("last_year", T.IntegerType()),
    T.StructField("route", T.StringType()),
    T.StructField("pair_id", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("target_name", T.StringType()),
    T.StructField("match_type", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("ambiguous", T.BooleanType()),
])

REVIEW_EXPORTS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("pair_id", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("target_name", T.StringType()),
])

SCHEMAS = {
    "acquirors": ACQUIRORS,
    "patents": PATENTS,
    "registry": REGISTRY,
    "review_verdicts": REVIEW_VERDICTS,
    "legal_forms": LEGAL_FORMS,
    "match_files": MATCH_FILES,
    "review_exports": REVIEW_EXPORTS,
}


# Columns each table must carry in its files; the others may be absent and read as null.
REQUIRED = {
    "acquirors": ("row_id", "acquiror_name", "gvkey", "cusip", "cik"),
    "patents": ("patent_id", "assignee_name", "patent_year"),
    "registry": ("conm", "gvkey", "cusip", "cik", "record_year"),
    "review_verdicts": ("review_id", "stage", "pair_id", "source_name", "target_name", "keep", "decided_at"),
    "legal_forms": ("form",),
    "match_files": ("file_name", "first_year", "route", "pair_id", "source_name", "target_name", "match_type", "score"),
    "review_exports": ("file_name", "pair_id"),
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of ``tables_dir`` with its declared schema; further columns stay as stored.

    A declared schema would read a column missing from the files as nulls, so
    the files' own columns (from the Parquet footer) are checked first.
    """
    path = table_path(tables_dir, name)
    stored = spark.read.parquet(path).schema
    missing = [c for c in REQUIRED[name] if c not in stored.names]
    if missing:
        raise ValueError(f"{name} lacks required columns: {', '.join(missing)}")
    declared = spark.createDataFrame([], SCHEMAS[name]).schema
    more = [field for field in stored.fields if field.name not in declared.names]
    return spark.read.schema(T.StructType(declared.fields + more)).parquet(path)


class Tables:
    """The input tables of one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)

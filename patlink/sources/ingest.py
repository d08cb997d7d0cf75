"""Loading the raw tables: declared schemas, required columns, typing and quarantine."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patlink.functions.names import is_blank, typed_year
from patlink.sources.sinks import csv_reader, first_line
from patlink.sources.tables import ACQUIRORS, PATENTS, REGISTRY

ACQUIROR_REQUIRED = ("row_id", "acquiror_name", "gvkey", "cusip", "cik")
PATENT_REQUIRED = ("patent_id", "assignee_name", "patent_year")
REGISTRY_REQUIRED = ("conm", "gvkey", "cusip", "cik", "record_year")


def require_columns(df: DataFrame, required: Sequence[str], what: str) -> DataFrame:
    """Fail when any required column is missing; keep every other column."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def read_acquirors(spark: SparkSession, path: str) -> DataFrame:
    """Deal table from Parquet: required columns checked against the file, identifiers as text.

    The file's own schema is checked first (a declared read schema would fill
    a missing column with nulls instead of failing).  Identifier columns keep
    their stored text; any non-text identifier column is refused rather than
    cast, since a number has already lost its leading zeros.
    """
    df = require_columns(spark.read.parquet(path), ACQUIROR_REQUIRED, "acquirors")
    for c in ("gvkey", "cusip", "cik"):
        if df.schema[c].dataType.typeName() != "string":
            raise ValueError(f"acquirors.{c} must be stored as text, found {df.schema[c].dataType.simpleString()}")
    return df


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns as the types ``schema`` declares for them; columns it doesn't know stay text, missing ones are null.

    A list is read from its JSON form.  What can't be read as its type becomes null.
    """
    columns = []
    for field in schema.fields:
        if field.name not in df.columns:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.ArrayType):
            columns.append(F.from_json(field.name, field.dataType).alias(field.name))
        else:
            columns.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*columns, *[c for c in df.columns if c not in schema.names])


def read_acquirors_csv(spark: SparkSession, path: str) -> DataFrame:
    """Deal table from CSV, typed; identifiers are text, never inferred."""
    return typed(require_columns(csv_reader(spark).csv(path), ACQUIROR_REQUIRED, "acquirors"), ACQUIRORS)


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Company registry from CSV, typed; identifiers are text, never inferred."""
    return typed(require_columns(csv_reader(spark).csv(path), REGISTRY_REQUIRED, "registry"), REGISTRY)


def csv_layouts(spark: SparkSession, paths: Sequence[str]) -> dict[str, list[str]]:
    """The files under ``paths`` by their header line, which is all that is read of them here."""
    layouts: dict[str, list[str]] = defaultdict(list)
    for file in spark.read.text(list(paths), recursiveFileLookup=True).inputFiles():
        layouts[first_line(spark, file)].append(file)
    return layouts


def read_patent_csvs(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Yearly patent CSV files, or folders of them, as one typed table.

    Files may order their columns differently: there is one scan for each header that occurs, and the scans are
    stacked by name.  A file without a required column is refused.
    """
    if not paths:
        raise ValueError("no patent files given")
    scans = [typed(require_columns(csv_reader(spark).csv(files), PATENT_REQUIRED, f"patent file {files[0]}"), PATENTS)
             for _, files in sorted(csv_layouts(spark, paths).items())]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)


def split_usable(patents: DataFrame, first: int = 1900, last: int = 2100) -> tuple[DataFrame, DataFrame]:
    """(typed usable rows with exact copies collapsed, quarantined rows with a reason).

    Copies are collapsed on the raw rows, before the year is typed, so rows
    that differ only in how their year is written both stay.
    """
    year = typed_year(F.col("patent_year"))
    reason = (F.when(is_blank(F.col("patent_id")), "no_id")
              .when(year.isNull() | ~year.between(first, last), "bad_year"))
    tagged = patents.withColumn("quarantine_reason", reason)
    usable = (tagged.where(F.col("quarantine_reason").isNull())
              .drop("quarantine_reason")
              .distinct()
              .withColumn("patent_year", year))
    quarantine = tagged.where(F.col("quarantine_reason").isNotNull())
    return usable, quarantine


def ingest_patent_files(patents: DataFrame, out_dir: str) -> DataFrame:
    """Write typed usable patent rows and the quarantine under ``out_dir``; return the typed table.

    ``out_dir`` must be new; a rerun after a stop writes to another folder and,
    being a pure function of the input, yields the same table.
    """
    usable, quarantine = split_usable(patents)
    usable.write.mode("errorifexists").parquet(os.path.join(out_dir, "typed"))
    quarantine.write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    return patents.sparkSession.read.parquet(os.path.join(out_dir, "typed"))


def registry_names(registry: DataFrame) -> DataFrame:
    """Distinct raw registry names with their row counts; only ``conm`` is scanned."""
    return registry.select("conm").groupBy("conm").agg(F.count(F.lit(1)).alias("n_rows"))


def store_by_year(typed: DataFrame, root: str, replace: bool = False) -> None:
    """Store typed patent rows split by year.

    Rows are gathered by year before writing, so that a year has few files however many tasks read the input; adaptive
    execution splits a year that is too large for one task.
    With ``replace`` only the years present in ``typed`` are rewritten
    (dynamic partition overwrite); every other year's files stay as they are.
    """
    writer = typed.hint("rebalance", F.col("patent_year")).write.partitionBy("patent_year")
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("errorifexists")
    writer.parquet(root)


def stored_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows per (patent_year, source_file) of a year-split patent store."""
    return (spark.read.parquet(root).groupBy("patent_year", "source_file")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.col("patent_year").cast("int"), "source_file", "n_rows"))

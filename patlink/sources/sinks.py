"""Writing results: readable reports, stored tables and time-stamped snapshots.

No writer here ever overwrites a folder it reads from: snapshots go to a new
folder per run and readers pick the newest one marked complete.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows per file in a readable report, so a spreadsheet can open each file.
REPORT_ROWS_PER_FILE = 100_000
COMPLETE_MARKER = "_COMPLETE"


def readable(df: DataFrame) -> DataFrame:
    """All columns as text, so identifiers keep leading zeros and letters in a CSV."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


# How CSV files are written and read, so that no text changes: quotes are doubled, as spreadsheets do; spaces stay; an
# empty text is written as "" and a null as nothing.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# What a reader puts where a file has nothing, before it becomes null: a character that no text may hold.
NOTHING = "\x00"


def csv_writer(df: DataFrame):
    """A header CSV writer that keeps null, empty text, quotes, spaces and line breaks apart."""
    return df.write.options(**CSV_OPTIONS)


def csv_reader(spark: SparkSession):
    """The reader of files that ``csv_writer`` or a spreadsheet wrote; every column is text.

    Quoted line breaks belong to their text, so a file is read by one task; reports are therefore split into files.
    """
    return spark.read.options(**CSV_OPTIONS, multiLine=True, inferSchema=False, nullValue=NOTHING)


def write_report(df: DataFrame, path: str, rows_per_file: int = REPORT_ROWS_PER_FILE,
                 sort_cols: list | None = None) -> str:
    """Write ``df`` as a header CSV file set (readable) beside an unedited Parquet copy.

    The readable set lives in ``path/readable``, split into files of at most
    ``rows_per_file`` rows; the typed copy lives in ``path/typed``.  When
    ``sort_cols`` is given the readable files follow that order.
    """
    typed_path = os.path.join(path, "typed")
    df.write.mode("errorifexists").parquet(typed_path)
    typed = df.sparkSession.read.parquet(typed_path)
    out = typed.orderBy(*sort_cols) if sort_cols else typed
    (csv_writer(readable(out)).mode("errorifexists")
     .option("maxRecordsPerFile", int(rows_per_file)).csv(os.path.join(path, "readable")))
    return path


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new path and return the stored table.

    Reading the stored copy back cuts the lineage, so later stages (and a
    restart after an executor loss) start from durable files.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_reviewed(spark: SparkSession, path: str) -> DataFrame:
    """The pair ids a reviewer left in an edited queue file set: the CSV column of that name, wherever it stands.

    Spaces around an id, blank lines and repeats don't count.  A missing file set is an error.
    """
    return (csv_reader(spark).csv(path).select(F.trim("pair_id").alias("pair_id"))
            .where("pair_id != ''").distinct())


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder of this name in any store that Spark reads."""
    fs, p, _ = _hadoop_fs(spark, path)
    return fs.exists(p)


def numbered_folders(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers n of the folders ``name=n`` under ``path``, which may be absent."""
    fs, p, _ = _hadoop_fs(spark, path)
    found = [s.getPath().getName().split("=", 1) for s in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(x[1]) for x in found if x[0] == name and len(x) == 2)


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file in any store that Spark reads."""
    fs, p, jvm = _hadoop_fs(spark, path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def run_timestamp() -> str:
    """The present time in UTC, as snapshot folders are named."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was stored under ``path`` to the end: Spark marks that with a _SUCCESS file."""
    fs, _, jvm = _hadoop_fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS")))


def publish_snapshot(df: DataFrame, root: str, run_ts: str | None = None) -> str:
    """Write ``df`` under ``root/<run_ts>`` and mark it complete only after all files.

    ``run_ts`` is the start of the run, as ``run_timestamp`` gave it then.

    The folder is new for every run (the write fails if it exists), earlier
    snapshots are never touched, and an interrupted run leaves no marker.
    """
    run_ts = run_ts or run_timestamp()
    path = os.path.join(root, run_ts)
    df.write.mode("errorifexists").parquet(path)
    fs, _, jvm = _hadoop_fs(df.sparkSession, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(os.path.join(path, COMPLETE_MARKER)), False).close()
    return path


def latest_snapshot_path(spark: SparkSession, root: str) -> str | None:
    """The newest snapshot folder under ``root`` that carries the completion marker."""
    fs, p, jvm = _hadoop_fs(spark, root)
    if not fs.exists(p):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()), reverse=True)
    for name in names:
        marker = jvm.org.apache.hadoop.fs.Path(os.path.join(root, name, COMPLETE_MARKER))
        if fs.exists(marker):
            return os.path.join(root, name)
    return None


def read_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    path = latest_snapshot_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return spark.read.parquet(path)

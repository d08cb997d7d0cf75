"""Global positions (1, 2, 3, ...) over an ordering, without a single-task window.

The rows are range-partitioned on the ordering, numbered inside each
partition, and shifted by the sizes of the partitions before them.  The
offset table has one row per partition, so broadcasting it is bounded by the
partition count, never by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patlink.session import materialize


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based position column following ``order`` (make it total for unique ranks)."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    # Range bounds come from a sample that every plan draws anew, so both uses must read one stored partitioning.
    ranged = materialize(df.repartitionByRange(parts, *order).withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn("_idx", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_idx")).cast("long"))
            .drop("_pid", "_idx", "_off"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k
    rows); the ranking window then sees at most k rows.
    """
    head = df.orderBy(*order).limit(int(k))
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))

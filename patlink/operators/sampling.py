"""Exact-size stratified sampling without gathering a stratum in one task.

Each row gets a seeded pseudo-random key (a 64-bit hash of the seed and the
row's identifier).  Rows are numbered globally in (stratum, key) order by a
range-partitioned numbering, and a stratum keeps the rows whose number within
the stratum is at most ``ceil(fraction * n)``.  The same seed gives the same
sample, and no stratum, however large, has to fit in one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patlink.operators.ordering import with_position


def stratified_sample(df: DataFrame, stratum: str, row_key: str, fraction: float, seed: int) -> DataFrame:
    """``ceil(fraction * n)`` distinct rows of every stratum of ``n`` rows, plus column sample_size."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    keyed = df.withColumn("_h", F.xxhash64(F.lit(int(seed)), F.col(row_key)))
    numbered = with_position(keyed, [F.col(stratum).asc_nulls_first(), F.col("_h"), F.col(row_key)], "_pos")
    num, den = _ratio(fraction)
    sizes = (numbered.groupBy(F.col(stratum).alias("_s"))
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
             .withColumn("sample_size", ((F.col("_n") * num + (den - 1)) / den).cast("long")))
    return (numbered.join(sizes, numbered[stratum].eqNullSafe(sizes["_s"]), "left")
            .where(F.col("_pos") - F.col("_first") < F.col("sample_size"))
            .drop("_s", "_h", "_pos", "_n", "_first"))


def _ratio(fraction: float) -> tuple[int, int]:
    """``fraction`` as an exact ratio of integers, so ceil(fraction * n) has no rounding error."""
    r = Fraction(str(fraction)).limit_denominator(1_000_000)
    return r.numerator, r.denominator

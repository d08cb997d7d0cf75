"""Differences between two versions of a table, value by value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_values(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """(key, column_name, old_value, new_value): every value that differs between two versions of a table, as text.

    ``key`` is unique in both.  A column or row that one version lacks counts as null there; null equals null.  Only
    rows with a difference are unfolded into values.
    """
    columns = [*old.columns, *(c for c in new.columns if c not in old.columns)]
    columns.remove(key)

    def texts(df: DataFrame, name: str) -> DataFrame:
        values = [(F.col(c) if c in df.columns else F.lit(None)).cast("string").alias(c) for c in columns]
        return df.select(key, F.struct(*values).alias(name))

    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("old").getField(c).alias("old_value"),
                                F.col("new").getField(c).alias("new_value")) for c in columns])
    return (texts(old, "old").join(texts(new, "new"), key, "full_outer")
            .where(~F.col("old").eqNullSafe(F.col("new"))).select(key, F.inline(values))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))

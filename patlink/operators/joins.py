"""Lookup joins whose broadcast is decided on measured sizes.

A lookup side (a dictionary, a trigram table) is joined without a forced
broadcast hint.  Adaptive execution shuffles it first, compares its measured
size with ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and turns the join
into a broadcast join only below it.  Above it the join stays a sort-merge
join whose skewed partitions (one assignee may own a third of all patent
rows) adaptive execution splits.  The size check is the measurement itself,
so nothing that grows with the data is ever broadcast unchecked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def lookup_join(big: DataFrame, small: DataFrame, on: str | list[str] | Column,
                how: str = "inner") -> DataFrame:
    """Join ``big`` to a lookup table; adaptive execution broadcasts it only when measured small."""
    return big.join(small, on, how)

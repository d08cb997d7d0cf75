"""Edit-distance similarity on a 0-100 scale, as Column expressions.

With ``d`` the edit distance and ``L`` the longer length in code points,
``score = 100 * (L - d) / L``.  A threshold ``t`` passes when
``100 * d <= (100 - t) * L``, tested in integers so no rounding can admit or
lose a pair.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def edit_score(distance: Column, longer: Column) -> Column:
    return (F.lit(100.0) * (longer - distance) / longer).cast("double")


def passes(distance: Column, longer: Column, threshold: Column) -> Column:
    return (distance >= 0) & (F.lit(100) * distance <= (F.lit(100) - threshold) * longer)


def max_edits(longer: Column, threshold: Column) -> Column:
    """Largest distance that still passes for a pair whose longer side has this length."""
    return F.floor((F.lit(100) - threshold) * longer / F.lit(100)).cast("int")


def bounded_distance(a: Column, b: Column, bound: Column) -> Column:
    """Edit distance, or -1 once it exceeds the per-row bound (cheaper than the full table)."""
    return F.call_function("levenshtein", a, b, bound)

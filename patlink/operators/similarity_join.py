"""Exact edit-distance similarity join without a cross join.

Pieces of keys meet, not keys (Li, Deng, Wang and Feng, Pass-Join, VLDB 2012):

* A left key of ``m`` code points is at most ``tau`` edits from any key it can match, whatever that key's length.
  Cut into ``tau + 1`` pieces, it has one piece that a partner holds unchanged, with at most ``i`` edits before the
  ``i``-th piece (from 0) and the rest of the edits after it.  That leaves a right key few places to look for it.
* Each piece is a row on the left, each such place one on the right; they meet through an equi-join on the left
  key's length, the piece's number and its text.  At 90 a piece has five to ten characters, so few keys share one.
* Keys that may take more than ``FEW`` edits would have pieces too short to tell names apart.  They meet all right keys
  of a fitting length instead.
* Counts of letters rule out most pairs that meet by chance; the bounded ``levenshtein`` then verifies the others.

Both sides send rows in proportion to their keys.  Where more than ``HEAVY`` left keys would meet in one place, they are
dealt over several, and only the right keys of that place are repeated.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patlink.functions.similarity import bounded_distance, edit_score, max_edits

MIN_THRESHOLD = 67
FEW = 5         # most edits of a key that is cut into pieces
HEAVY = 3000    # left keys that may meet others in one place
WIDTH = 4       # neighbouring lengths of uncut keys that meet in one place
# Letters counted together, about as frequent as one another; eight counts of a byte each go into one number.
LETTERS = ("E", "A", "R", "I", "O", "T", "N", "S", "L", "C", "DU", "MP", "GH", "BFY", "KVW", "JQXZ")


def _most_edits(m: int, lowest: int) -> int:
    """Most edits between a key of ``m`` code points and any that it matches at ``lowest``."""
    return (100 - lowest) * (100 * m // lowest) // 100


def _longest_cut(lowest: int) -> int:
    """Length up to which keys are cut into pieces."""
    if lowest == 100:
        return 1 << 30
    return next(m for m in range(1, 1 << 30) if _most_edits(m + 1, lowest) > FEW)


def _letter_counts(key: str) -> list[Column]:
    n = F.char_length(key)
    counts = [F.least(n - F.char_length(F.translate(F.col(key), letters, "")), F.lit(255)).cast("long") for letters in LETTERS]
    return [reduce(add, [F.shiftleft(c, 8 * i) for i, c in enumerate(counts[low:low + 8])]).alias(f"letters{low // 8}")
            for low in (0, 8)]


def _letters_apart() -> Column:
    """How far the letter counts of both keys are apart; one edit changes at most two of them by one."""
    byte = lambda column, i: F.shiftrightunsigned(column, 8 * i).bitwiseAND(F.lit(255))
    return reduce(add, [F.abs(byte(f"l.letters{half}", i) - byte(f"r.letters{half}", i)) for half in (0, 1) for i in range(8)])


def _cut(rows: DataFrame) -> DataFrame:
    """Rows with the start and size of each piece of a key of length m; ``piece`` is its number."""
    return (rows.withColumn("start", F.expr("piece * m div (tau + 1)"))
            .withColumn("size", F.expr("(piece + 1) * m div (tau + 1) - start")))


def _left_places(keys: DataFrame, lowest: int) -> DataFrame:
    """``keys`` (key, n, ...) once for each place where a partner may stand."""
    longest, names = _longest_cut(lowest), keys.columns
    cut = (keys.where(F.col("n") <= longest).withColumn("m", F.col("n"))
           .withColumn("tau", F.expr(f"{100 - lowest} * (100 * m div {lowest}) div 100"))
           .withColumn("piece", F.explode(F.expr("sequence(0L, tau)"))))
    pieces = _cut(cut).select(*names, F.expr("xxhash64(m, piece, substring(key, int(start + 1), int(size)))").alias("place"))
    whole = keys.where(F.col("n") > longest).select(*names, F.expr(f"xxhash64(n div {WIDTH})").alias("place"))
    return pieces.unionByName(whole)


def _right_places(keys: DataFrame, lowest: int) -> DataFrame:
    """``keys`` (key, n, ...) once for each place where a left key that it matches may stand."""
    longest, names = _longest_cut(lowest), keys.columns
    fitting = keys.withColumn("low", F.expr(f"({lowest} * n + 99) div 100")).withColumn("high", F.expr(f"100 * n div {lowest}"))
    cut = (fitting.where(F.col("low") <= longest)
           .withColumn("m", F.explode(F.expr(f"sequence(low, least(high, {longest}L))")))
           .withColumn("tau", F.expr(f"{100 - lowest} * (100 * m div {lowest}) div 100"))
           .withColumn("edits", F.expr(f"{100 - lowest} * greatest(m, n) div 100"))
           .withColumn("piece", F.explode(F.expr("sequence(0L, least(tau, edits))"))))
    # The piece may have moved by the edits before it, and what follows it by those after it.
    found = (_cut(cut)
             .withColumn("first", F.expr("greatest(0, start - piece, start + n - m - edits + piece)"))
             .withColumn("last", F.expr("least(n - size, start + piece, start + n - m + edits - piece)"))
             .where("first <= last").withColumn("at", F.explode(F.expr("sequence(first, last)"))))
    pieces = found.select(*names, F.expr("xxhash64(m, piece, substring(key, int(at + 1), int(size)))").alias("place"))
    whole = (fitting.where(F.col("high") > longest)
             .withColumn("m", F.explode(F.expr(f"sequence(greatest(low, {longest + 1}L) div {WIDTH}, high div {WIDTH})")))
             .select(*names, F.expr("xxhash64(m)").alias("place")))
    return pieces.unionByName(whole)


def similarity_join(left: DataFrame, right: DataFrame | None, threshold_col: str = "threshold",
                    right_threshold: int | None = None,
                    thresholds: list[int] | None = None) -> DataFrame:
    """All (source_key, target_key) pairs whose edit score passes the left key's threshold.

    ``left`` has distinct non-null ``key`` values and an integer column
    ``threshold_col`` (67-100).  ``right`` has distinct non-null ``key`` values.
    ``right_threshold`` must not exceed any left threshold; it sizes the
    pieces.  With ``right`` None the left keys are joined with themselves and
    each unordered pair appears once, with ``source_key < target_key``.

    ``thresholds`` lists the values the threshold column may take; they are
    checked here, before any job runs.  A row with a value outside the range
    fails the job.

    Returns source_key, target_key, distance int, score double.
    """
    declared = list(thresholds or []) + ([right_threshold] if right_threshold is not None else [])
    for t in declared:
        if not MIN_THRESHOLD <= int(t) <= 100:
            raise ValueError(f"similarity thresholds must lie in {MIN_THRESHOLD}..100, got {t}")
    if right is not None and right_threshold is None:
        raise ValueError("right_threshold is required for a two-sided join")
    lowest = min(map(int, declared), default=MIN_THRESHOLD)
    value = F.col(threshold_col).cast("int")
    wrong = F.concat(F.lit(f"similarity threshold outside {MIN_THRESHOLD}..100: "), F.coalesce(value.cast("string"), F.lit("null")))
    checked = F.when(value.between(MIN_THRESHOLD, 100), value).otherwise(F.raise_error(wrong).cast("int"))

    described = [F.char_length("key").cast("long").alias("n"), *_letter_counts("key")]
    lefts = _left_places(left.select("key", checked.alias("t"), *described), lowest)
    rights = _right_places((left if right is None else right).select("key", *described), lowest)
    # At most one place for every HEAVY rows, so this goes to every task.
    heavy = F.broadcast(lefts.groupBy("place").agg(F.ceil(F.count("*") / HEAVY).alias("cells")).where("cells > 1"))
    lefts = (lefts.join(heavy, "place", "left")
             .withColumn("cell", F.pmod(F.xxhash64("key"), F.coalesce("cells", F.lit(1)))).drop("cells"))
    rights = (rights.join(heavy, "place", "left")
              .withColumn("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("cells", F.lit(1)) - 1))).drop("cells"))

    pairs = lefts.alias("l").join(rights.alias("r"), (F.col("l.place") == F.col("r.place")) & (F.col("l.cell") == F.col("r.cell")))
    if right is None:
        pairs = pairs.where(F.col("l.key") < F.col("r.key"))
    # The optimizer merges the checks below into the join condition; guarding
    # the edit distance with the cheap checks keeps it from running on pairs
    # that fail them.  With the bound set to the most edits that still pass,
    # the bounded distance is -1 exactly when the pair fails the threshold.
    longer = F.greatest("l.n", "r.n")
    bound = max_edits(longer, F.col("l.t"))
    near = (longer - F.least("l.n", "r.n") <= bound) & (_letters_apart() <= 2 * bound)
    distance = F.when(near, bounded_distance(F.col("l.key"), F.col("r.key"), bound))
    scored = pairs.select(F.col("l.key").alias("source_key"), F.col("r.key").alias("target_key"), longer.alias("L"),
                          distance.alias("distance")).where(F.col("distance") >= 0)
    # A pair may share several pieces.
    return (scored.distinct()
            .select("source_key", "target_key", F.col("distance").cast("int").alias("distance"),
                    edit_score(F.col("distance"), F.col("L")).alias("score")))

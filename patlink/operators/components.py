"""Connected components of a similarity graph, as iterated DataFrame joins.

Every round each component that still has arcs moves to the first one, in an
order drawn anew for the round, among those at most two arcs away.  A star
thus becomes one component at once, and a long chain shrinks to about a third.
The arcs then link the places that their ends moved to; those within one place
are dropped and equal ones become one, so each round works on a smaller graph.
What a round made is checkpointed to the shared folder, so the lineage stays
short and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patlink.session import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the lowest node of each node's component.

    ``nodes`` has a column ``node``; ``edges`` columns ``a`` and ``b`` (either
    direction, both must be nodes).  Isolated nodes form their own component.
    """
    labels = contracted(nodes.select("node").distinct().select("node", F.col("node").alias("component")), edges)
    lowest = labels.groupBy("component").agg(F.min("node").alias("lowest"))
    return materialize(labels.join(lowest, "component").select("node", F.col("lowest").alias("component")))


def merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``labels`` (node, component) after further ``edges`` (a, b) between nodes have made some components one.

    A component is named after any of its nodes.
    """
    return contracted(labels, renamed(edges, labels.select(F.col("node").alias("old"), F.col("component").alias("new"))))


def renamed(arcs: DataFrame, moves: DataFrame) -> DataFrame:
    """The ``arcs`` (a, b) between the places that ``moves`` (old, new) has for their ends."""
    return (arcs.join(moves.select(F.col("old").alias("a"), F.col("new").alias("low")), "a")
            .join(moves.select(F.col("old").alias("b"), F.col("new").alias("high")), "b")
            .select(F.col("low").alias("a"), F.col("high").alias("b")))


def first_nearby(arcs: DataFrame, turn: int) -> DataFrame:
    """(old, new): for each end of the ``arcs``, the first in this turn's order of all ends at most two arcs away."""
    def place(end: str) -> Column:
        return F.struct(F.xxhash64(end, F.lit(turn)).alias("turn"), F.col(end).alias("new"))

    both = arcs.unionByName(arcs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.groupBy("b").agg(F.min(F.least(place("a"), place("b"))).alias("first"))
    return both.join(near, "b").groupBy("a").agg(F.min("first").alias("first")).select(F.col("a").alias("old"), "first.new")


def contracted(labels: DataFrame, arcs: DataFrame) -> DataFrame:
    """``labels`` (node, component) after the components that ``arcs`` (a, b) link have become one."""
    turn = 0
    while True:
        arcs = materialize(arcs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        if arcs.isEmpty():
            return labels
        moves = materialize(first_nearby(arcs, turn))
        labels = materialize(labels.join(moves.withColumnRenamed("old", "component"), "component", "left")
                             .select("node", F.coalesce("new", "component").alias("component")))
        arcs = renamed(arcs, moves)
        turn += 1

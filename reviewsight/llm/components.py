"""Connected components of a large graph by repeated contraction.

Each round, every node points to the neighbour (or itself) of least hash
under a fresh seed, and the nodes that point to the same one become one.
The expected number of nodes with edges falls by a constant factor per round,
also for long chains, and a node with very many edges disappears at once.
Every step is a join or a pre-aggregated sum; nothing is collected per group.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsight.llm.storage import Scratch, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node of ``edges``.

    ``edges`` has columns ``a`` and ``b`` of one type; their direction, order
    and repeats don't matter.  Rows with a null end are left out, a node that
    is only linked to itself is its own component.
    """
    with Scratch(edges.sparkSession, "components") as scratch:
        return stored(contracted(edges, scratch), "components")


def contracted(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The components, from tables in ``scratch``."""
    # Stored first: edges computed anew for each direction may differ, and a one-way edge gets lost.
    known = scratch.keep(edges.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select("a", "b"))
    graph = scratch.keep(known.union(known.select("b", "a")).distinct())
    pointers = []
    for turn in count():
        if graph.isEmpty():
            break

        def least(end: str):
            return F.struct(F.xxhash64(F.lit(turn), end).alias("hash"), F.col(end).alias("node"))

        points = scratch.keep(
            graph.groupBy("a")
            .agg(F.least(F.min(least("b")), F.min(least("a"))).alias("least"))
            .select("a", F.col("least.node").alias("to"))
        )
        pointers.append(points)
        graph = scratch.keep(
            graph.join(points, "a")
            .select(F.col("to").alias("from"), "b")
            .join(points.select(F.col("a").alias("b"), "to"), "b")
            .where(F.col("from") != F.col("to"))
            .select(F.col("from").alias("a"), F.col("to").alias("b"))
            .distinct()
        )
    if not pointers:
        return graph.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = pointers[0].select(F.col("a").alias("node"), F.col("to").alias("root"))
    for points in pointers[1:]:
        roots = roots.join(points.select(F.col("a").alias("root"), "to"), "root", "left").select(
            "node", F.coalesce("to", "root").alias("root")
        )
    roots = scratch.keep(roots)
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")

"""Algorithms on the friendship graph: mutual pairs, triangles, components,
PageRank, core numbers, hop distances and label-propagation communities.

All of them are joins and aggregates over edge tables.  Iterative ones keep
their state as DataFrames materialised in the checkpoint folder each round,
so lineage stays short and a lost executor only recomputes one round; their
loops stop on a convergence figure computed by Spark (one number per round
reaches the driver).  Edge tables that are joined every round are
hash-partitioned by their join key once and reused, so a round shuffles only
the per-node state, not the edges.  The edges of a hub are cut into slices
that lie in different partitions, and its state row goes to each of them.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewsight.settings import durable, small_side

log = logging.getLogger(__name__)


def reused(df: DataFrame) -> DataFrame:
    """Keep a table that every round joins, with its hash partitioning.

    Cached tables keep their partitioning, so joins on the partitioning key
    move only the other side; a lost block is recomputed from the short
    lineage (scan, de-duplication, one exchange).
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


# A user's edges are kept together up to this number; a user with more is cut into slices.
SLICE_EDGES = 100_000


def hub_slices(edges: DataFrame, key: str) -> DataFrame:
    """``hub`` and ``slices`` of every user with more than ``SLICE_EDGES`` rows in ``edges``.

    There is at most one such user per ``SLICE_EDGES`` edges.
    """
    slices = F.ceil(F.count(F.lit(1)) / SLICE_EDGES).cast("int")
    counted = edges.groupBy(F.col(key).alias("hub")).agg(slices.alias("slices"))
    return small_side(durable(counted.where("slices > 1")))


def sliced(edges: DataFrame, key: str, other: str, hubs: DataFrame, partitions: int | None = None) -> DataFrame:
    """``edges`` with their ``slice``, partitioned by ``key`` and slice and kept for all rounds.

    A hub's edges are dealt over its slices by their ``other`` end, so no
    partition has to hold all of them.
    """
    place = F.pmod(F.xxhash64(other), F.coalesce("slices", F.lit(1))).cast("int")
    cut = edges.join(hubs, F.col(key) == F.col("hub"), "left").withColumn("slice", place).drop("hub", "slices")
    return reused(cut.repartition(partitions, key, "slice") if partitions else cut.repartition(key, "slice"))


def for_slices(state: DataFrame, key: str, hubs: DataFrame) -> DataFrame:
    """The rows of ``state``, once for each slice of their user."""
    places = F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1)
    return (
        state.join(hubs, F.col(key) == F.col("hub"), "left").withColumn("slice", F.explode(places)).drop("hub", "slices")
    )


def simple_edges(friendships: DataFrame) -> DataFrame:
    """The undirected simple graph: one ``(a, b)`` row per linked pair, ``a < b``."""
    pairs = friendships.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    )
    return pairs.distinct()


def graph_nodes(friendships: DataFrame) -> DataFrame:
    """Every id seen as ``src`` or ``dst``, self-loops included."""
    return friendships.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def neighbour_pairs(edges: DataFrame) -> DataFrame:
    """Both directions of each undirected edge as ``(u, v)``."""
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def mutual_friendships(friendships: DataFrame) -> DataFrame:
    """Unordered pairs of different users who list each other; lesser id first."""
    edges = friendships.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    forward = edges.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("user_a"), F.col("dst").alias("user_b")
    )
    backward = edges.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("user_a"), F.col("src").alias("user_b")
    )
    return forward.join(backward, ["user_a", "user_b"], "inner")


def triangle_list(friendships: DataFrame) -> DataFrame:
    """Every triangle of the undirected simple graph once, as ``(u, v, w)``.

    Edges are oriented from the lower to the higher (degree, id) end, which
    bounds every node's out-neighbourhood by about the square root of twice
    the edge count.  Each triangle is then found exactly once, at its lowest
    vertex, from a pair of that vertex's out-neighbours closed by a third
    edge; a high-degree user never anchors a large neighbourhood.
    """
    edges = simple_edges(friendships)
    degree = neighbour_pairs(edges).groupBy("u").agg(F.count(F.lit(1)).alias("deg"))
    deg = small_side(degree)
    ranked = (
        edges.join(deg.select(F.col("u").alias("a"), F.col("deg").alias("da")), "a")
        .join(deg.select(F.col("u").alias("b"), F.col("deg").alias("db")), "b")
    )
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = ranked.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("lo"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("hi"),
    )
    x, y = oriented.alias("x"), oriented.alias("y")
    wedges = x.join(y, (F.col("x.lo") == F.col("y.lo")) & (F.col("x.hi") < F.col("y.hi"))).select(
        F.col("x.lo").alias("u"), F.col("x.hi").alias("v"), F.col("y.hi").alias("w")
    )
    closing = edges.select(F.col("a").alias("ca"), F.col("b").alias("cb"))
    return wedges.join(
        closing,
        (F.col("ca") == F.least("v", "w")) & (F.col("cb") == F.greatest("v", "w")),
        "inner",
    ).select("u", "v", "w")


def friendship_triangles(friendships: DataFrame) -> DataFrame:
    """Triangles per node of the undirected simple graph, plus a NULL-node total row."""
    triangles = triangle_list(friendships)
    per_node = triangles.select(F.explode(F.array("u", "v", "w")).alias("node")).groupBy("node").agg(
        F.count(F.lit(1)).alias("n")
    )
    nodes = neighbour_pairs(simple_edges(friendships)).select(F.col("u").alias("node")).distinct()
    counts = durable(
        nodes.join(per_node, "node", "left").select(
            "node", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_triangles")
        )
    )
    # Every triangle is counted at three nodes.
    total = counts.agg((F.coalesce(F.sum("n_triangles"), F.lit(0)) / 3).cast("bigint").alias("n_triangles")).select(
        F.lit(None).cast("string").alias("node"), "n_triangles"
    )
    return counts.unionByName(total)


def friends_of_friends_approx(friendships: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per user with a friend, an estimate of the users exactly two steps away.

    An exact count needs every pair of a hub's neighbours.  Instead each user
    keeps an HLL sketch of its neighbours; a user's two-step reach ``R`` is
    the union of its own and its neighbours' sketches (one sketch per edge,
    merged per user), and

        n_second = |R| - 1 - (number of neighbours).

    Only ``|R|`` is estimated (about 1.6% relative standard error at
    ``lg_k=12``, exact while a sketch is still a short list); the degree is
    exact.
    """
    pairs = neighbour_pairs(simple_edges(friendships))
    sketches = pairs.groupBy("u").agg(F.hll_sketch_agg("v", lg_k).alias("s"))
    reach = (
        pairs.join(sketches, "u")
        .groupBy(F.col("v").alias("node"))
        .agg(F.hll_union_agg("s").alias("reach"))
    )
    # With its own neighbours added, the union holds exactly the user, its
    # neighbours and the users two steps away.
    own = pairs.groupBy(F.col("u").alias("node")).agg(
        F.count(F.lit(1)).alias("degree"), F.hll_sketch_agg("v", lg_k).alias("own")
    )
    estimate = F.hll_sketch_estimate(F.hll_union("reach", "own")) - 1 - F.col("degree")
    return reach.join(own, "node").select(
        "node", F.greatest(F.round(estimate), F.lit(0)).cast("bigint").alias("n_second")
    )


def _same_edges(old: DataFrame, new: DataFrame) -> bool:
    """Whether two materialised edge sets hold the same rows (one small job each way)."""
    return new.exceptAll(old).limit(1).count() == 0 and old.exceptAll(new).limit(1).count() == 0


def friend_components(friendships: DataFrame) -> DataFrame:
    """Connected components labelled by their least node id.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    contract every component into a star around its least id in O(log^2 n)
    rounds, with per-edge output only: no node ever emits pairs of its
    neighbours.  Isolated nodes (self-loops only) are their own component.
    """
    edges = durable(simple_edges(friendships).select(F.col("a").alias("u"), F.col("b").alias("v")))
    for step in count(1):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Large star: link every larger neighbour of u to the least id around u.
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            both.where(F.col("v") > F.col("u"))
            .join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
        )
        large = large.where(F.col("u") != F.col("v")).select(
            F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")
        ).distinct()
        # Small star: link u and its smaller neighbours to the least of them.
        lboth = large.unionByName(large.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lower = lboth.where(F.col("v") < F.col("u"))
        low_min = lower.groupBy("u").agg(F.min("v").alias("m"))
        small = lower.join(low_min, "u").select(F.col("v").alias("x"), F.col("m").alias("y")).unionByName(
            low_min.select(F.col("u").alias("x"), F.col("m").alias("y"))
        )
        small = small.where(F.col("x") != F.col("y")).select(
            F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v")
        ).distinct()
        small = durable(small)
        stable = _same_edges(edges, small)
        edges = small
        log.info("components round %d: %s", step, "stable" if stable else "changed")
        if stable:
            break
    # After convergence each non-root node links to the root of its component.
    labels = edges.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("component"))
    nodes = graph_nodes(friendships)
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def hold(df: DataFrame, step: int, every: int = 1) -> DataFrame:
    """Keep one round's state: cached, and written to the checkpoint folder every ``every`` rounds.

    Between checkpoints a lost block is recomputed from at most ``every``
    rounds of lineage; the checkpoint cuts it.
    """
    return durable(df) if step % every == 0 else df.persist(StorageLevel.MEMORY_AND_DISK)


# Target size of a rank partition; a round's work per task stays small.
NODES_PER_PARTITION = 200_000


def reviewer_pagerank(
    friendships: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    partitions: int | None = None,
) -> DataFrame:
    """PageRank over distinct non-loop edges, dangling mass spread evenly.

    Power iteration until the largest relative change of a rank in one round
    is below ``tolerance``; the distance to the fixed point is then within
    about ``tolerance * d / (1 - d)`` relative.  The weighted edge table is partitioned by source
    once and cached; each round joins the current ranks to it without moving
    the edges, sums contributions per destination and adds the teleport and
    dangling shares.  One small aggregate per round yields both the largest
    change and the next round's dangling mass.
    """
    spark = friendships.sparkSession
    all_nodes = durable(graph_nodes(friendships))
    n = all_nodes.count()
    if n == 0:
        return all_nodes.select("node", F.lit(0.0).alias("pagerank"))
    # About NODES_PER_PARTITION nodes per partition, never fewer partitions
    # than cores and never more than the session's shuffle partitions.
    cores = spark.sparkContext.defaultParallelism
    limit = max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    parts = partitions or min(limit, max(cores, n // NODES_PER_PARTITION + 1))
    nodes = reused(all_nodes.repartition(parts, "node"))
    edges = friendships.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    hubs = hub_slices(edges, "src")
    shares = edges.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("out")).alias("w"))
    weighted = sliced(shares, "src", "dst", hubs, parts)
    flagged = nodes.join(out_deg.select(F.col("src").alias("node"), F.lit(True).alias("_o")), "node", "left")
    ranks = durable(
        flagged.select("node", F.col("_o").isNotNull().alias("has_out"), F.lit(1.0 / n).alias("pr"))
    )
    dangling = ranks.agg(F.sum(F.when(~F.col("has_out"), F.col("pr")))).first()[0] or 0.0
    base = (1.0 - damping) / n
    for step in count(1):
        contrib = (
            for_slices(ranks.select(F.col("node").alias("src"), "pr"), "src", hubs)
            .join(weighted, ["src", "slice"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("pr") * F.col("w")).alias("inflow"))
        )
        share = F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n))
        new = ranks.join(contrib, "node", "left").select(
            "node", "has_out", share.alias("pr"), F.col("pr").alias("_old")
        )
        new = hold(new, step)
        stats = new.agg(
            F.max(F.abs(F.col("pr") - F.col("_old")) / F.col("pr")).alias("change"),
            F.sum(F.when(~F.col("has_out"), F.col("pr"))).alias("dangling"),
        ).first()
        ranks.unpersist()
        ranks = new.drop("_old")
        dangling = stats["dangling"] or 0.0
        log.info("pagerank round %d: largest relative change %s", step, stats["change"])
        if stats["change"] is not None and stats["change"] < tolerance:
            break
    for table in (nodes, weighted):
        table.unpersist()
    return ranks.select("node", F.col("pr").alias("pagerank"))


def friendship_kcore(friendships: DataFrame) -> DataFrame:
    """Core number of every node of the undirected simple graph.

    Starting from the degree, each round replaces a node's value by the
    h-index of its neighbours' values (capped by its own), which converges to
    the core number (Lu et al., 2016).  The h-index is read off the counts of
    neighbour values per node; a node has at most as many distinct values as
    there are distinct degrees, about the square root of twice the edges.
    """
    both = neighbour_pairs(simple_edges(friendships))
    hubs = hub_slices(both, "v")
    pairs = sliced(both, "v", "u", hubs)
    core = durable(pairs.groupBy("u").agg(F.count(F.lit(1)).alias("core")))
    for step in count(1):
        # Capping by the node's own value commutes with the h-index, so the
        # neighbour values are counted uncapped and the cap applied once.
        values = for_slices(core.select(F.col("u").alias("v"), F.col("core").alias("c")), "v", hubs)
        nb = pairs.join(values, ["v", "slice"])
        hist = nb.groupBy("u", "c").agg(F.count(F.lit(1)).alias("k"))
        w = Window.partitionBy("u").orderBy(F.col("c").desc()).rowsBetween(Window.unboundedPreceding, 0)
        at_least = hist.select("u", "c", F.sum("k").over(w).alias("ge"))
        h = at_least.groupBy("u").agg(F.max(F.least("c", "ge")).alias("h"))
        capped = F.least("core", "h")
        new = durable(core.join(h, "u").select("u", capped.alias("core"), (capped != F.col("core")).alias("changed")))
        done = new.where(F.col("changed")).limit(1).count() == 0
        core = new.drop("changed")
        log.info("core numbers round %d: %s", step, "stable" if done else "changed")
        if done:
            break
    pairs.unpersist()
    nodes = graph_nodes(friendships)
    return nodes.join(core.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("core", F.lit(0)).cast("bigint").alias("core")
    )


def hops_from(friendships: DataFrame, source: DataFrame) -> DataFrame:
    """Directed breadth-first distances from the one-row ``source`` (column ``node``).

    Each round joins the frontier to the edges (partitioned by source once)
    and keeps the ends not reached before.
    """
    links = friendships.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    hubs = hub_slices(links, "src")
    edges = sliced(links, "src", "dst", hubs)
    reached = frontier = durable(source.select("node").distinct().select("node", F.lit(0).alias("hops")))
    for step in count(1):
        nxt = (
            for_slices(frontier.select(F.col("node").alias("src")), "src", hubs)
            .join(edges, ["src", "slice"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached, "node", "left_anti")
        )
        nxt = durable(nxt.select("node", F.lit(step).alias("hops")))
        if nxt.limit(1).count() == 0:
            break
        reached, frontier = reached.unionByName(nxt), nxt
    edges.unpersist()
    return reached


def friend_communities(friendships: DataFrame) -> DataFrame:
    """Communities by synchronous label propagation on the undirected simple graph.

    Every node starts with its own id; each round it takes the label most
    frequent among its neighbours, ties to the least label.  Counts are
    folded per (node, label) before the per-node choice, so a hub's many
    neighbours reach the shuffle as one partial row per label and task.
    The labels settle, or swing between two states for good (on a two-sided
    graph, say).  Both show as labels equal to those of two rounds before;
    each node then gets the lesser of its last two labels.
    """
    both = neighbour_pairs(simple_edges(friendships))
    hubs = hub_slices(both, "v")
    pairs = sliced(both, "v", "u", hubs)
    labels = durable(graph_nodes(friendships).select("node", F.col("node").alias("label"), F.lit(None).cast("string").alias("before")))
    for step in count(1):
        said = for_slices(labels.select(F.col("node").alias("v"), "label"), "v", hubs)
        votes = pairs.join(said, ["v", "slice"]).groupBy("u", "label").agg(F.count(F.lit(1)).alias("k"))
        best = votes.groupBy("u").agg(F.min(F.struct((-F.col("k")).alias("nk"), F.col("label"))).alias("b"))
        new = durable(
            labels.join(best.withColumnRenamed("u", "node"), "node", "left").select(
                "node",
                F.coalesce(F.col("b.label"), F.col("label")).alias("label"),
                F.col("label").alias("before"),
                F.col("before").alias("two_before"),
            )
        )
        done = new.where(~F.col("label").eqNullSafe(F.col("two_before"))).limit(1).count() == 0
        labels = new.drop("two_before")
        log.info("communities round %d: %s", step, "settled" if done else "changed")
        if done:
            break
    pairs.unpersist()
    return labels.select("node", F.least("label", "before").alias("community"))


# DuckDB statements over the friendships view, stating the same results.
MUTUAL_FRIENDSHIPS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM friendships WHERE src <> dst)
SELECT a.src AS user_a, a.dst AS user_b
FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""

FRIENDSHIP_TRIANGLES_SQL = """
WITH u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM friendships WHERE src <> dst),
t AS (
  SELECT x.a AS p, x.b AS q, y.b AS r
  FROM u x JOIN u y ON x.a = y.a AND x.b < y.b
  JOIN u z ON z.a = x.b AND z.b = y.b
),
nodes AS (SELECT a AS node FROM u UNION SELECT b FROM u),
per AS (
  SELECT node, count(*) AS n
  FROM (SELECT p AS node FROM t UNION ALL SELECT q FROM t UNION ALL SELECT r FROM t)
  GROUP BY node
)
SELECT nodes.node, coalesce(per.n, 0)::BIGINT AS n_triangles FROM nodes LEFT JOIN per USING (node)
UNION ALL
SELECT NULL, count(*)::BIGINT FROM t
"""

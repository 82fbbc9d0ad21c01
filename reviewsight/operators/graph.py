"""Degree statistics of the directed friendship multigraph.

Each edge is turned into a source row and a destination row in one narrow
step (``inline`` of a two-element array), so both degrees come from a single
scan and a single exchange on the node id; the partial aggregate folds a
high-degree node before the shuffle.  Histograms have one row per distinct
degree value, which is at most about the square root of twice the edge
count, so the medians work on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewsight.operators.ranking import top_k


def edge_endpoints(friendships: DataFrame) -> DataFrame:
    """One source row and one destination row per edge."""
    pair = F.array(
        F.struct(
            F.col("src").alias("node"), F.lit(True).alias("is_out"), F.lit(False).alias("is_in")
        ),
        F.struct(
            F.col("dst").alias("node"), F.lit(False).alias("is_out"), F.lit(True).alias("is_in")
        ),
    )
    return friendships.select(F.inline(pair))


def node_degrees(friendships: DataFrame) -> DataFrame:
    """Out- and in-degree of every node; repeated edges count, self-loops add to both."""
    ends = edge_endpoints(friendships)
    return ends.groupBy("node").agg(
        F.sum(F.col("is_out").cast("long")).alias("out_degree"),
        F.sum(F.col("is_in").cast("long")).alias("in_degree"),
    )


def mean_degree(friendships: DataFrame) -> DataFrame:
    """Node count and mean degrees (NULL means for an empty graph)."""
    deg = node_degrees(friendships)
    return deg.agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.avg("out_degree").cast("double").alias("mean_out"),
        F.avg("in_degree").cast("double").alias("mean_in"),
    )


def _by_direction(degrees: DataFrame) -> DataFrame:
    return degrees.select(
        "node",
        F.inline(
            F.array(
                F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
                F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
            )
        ),
    )


def nodes_per_degree(degrees: DataFrame) -> DataFrame:
    """The histogram of a table made by :func:`node_degrees`."""
    return _by_direction(degrees).groupBy("direction", "degree").agg(F.count(F.lit(1)).alias("n_nodes"))


def degree_histogram(friendships: DataFrame) -> DataFrame:
    """Nodes per direction and degree value, zero degrees included."""
    return nodes_per_degree(node_degrees(friendships))


def median_degree(friendships: DataFrame) -> DataFrame:
    """Exact median of each degree over all nodes (mean of the middle two when even).

    ``percentile`` with the node count as frequency works on the histogram,
    never on the node list.
    """
    hist = degree_histogram(friendships)
    return hist.groupBy("direction").agg(
        F.percentile(F.col("degree"), F.lit(0.5), F.col("n_nodes")).cast("double").alias(
            "median_degree"
        )
    )


def median_degree_compat(friendships: DataFrame) -> DataFrame:
    """Median degrees by the compatibility rule, which tests the edge count's parity.

    Sorting the n degrees as d[1..n] with m = n div 2 and E edges: d[1] when
    m = 0, (d[m] + d[m+1]) / 2 when E is even, else d[m].  ``d[r]`` is the
    least degree whose running node total reaches r, read off the histogram;
    E is the degree total of either direction.
    """
    hist = degree_histogram(friendships)
    w = Window.partitionBy("direction").orderBy("degree")
    running = hist.select(
        "direction",
        "degree",
        "n_nodes",
        F.sum("n_nodes").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.sum("n_nodes").over(Window.partitionBy("direction")).alias("n"),
        F.sum(F.col("degree") * F.col("n_nodes")).over(Window.partitionBy("direction")).alias("e"),
    ).withColumn("m", F.floor(F.col("n") / 2))

    def d_at(r):
        return F.min(F.when(F.col("upto") >= r, F.col("degree")))

    picks = running.groupBy("direction").agg(
        F.first("m").alias("m"),
        F.first("e").alias("e"),
        d_at(F.lit(1)).alias("d1"),
        d_at(F.col("m")).alias("dm"),
        d_at(F.col("m") + 1).alias("dm1"),
    )
    median = (
        F.when(F.col("m") == 0, F.col("d1"))
        .when(F.col("e") % 2 == 0, (F.col("dm") + F.col("dm1")) / 2)
        .otherwise(F.col("dm"))
    )
    return picks.select("direction", median.cast("double").alias("median_degree"))


def top_nodes(degrees: DataFrame, by: str, then: str, k: int) -> DataFrame:
    """The ``k`` nodes of highest degree ``by`` in a table made by :func:`node_degrees`, ties by node id."""
    return top_k(degrees.select("node", by, then), [F.col(by).desc(), F.col("node").asc()], k)


def top_in_degree(friendships: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nodes of highest in-degree, ties by node id."""
    return top_nodes(node_degrees(friendships), "in_degree", "out_degree", k)


def top_out_degree(friendships: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nodes of highest out-degree, ties by node id."""
    return top_nodes(node_degrees(friendships), "out_degree", "in_degree", k)


def reviewer_degree_activity(reviews: DataFrame, friendships: DataFrame) -> DataFrame:
    """Per reviewing user: review rows, friends listed (out) and times listed (in).

    Both sides are aggregated per user before they meet, so the join is
    between two per-user tables.
    """
    written = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    deg = node_degrees(friendships).withColumnRenamed("node", "user_id")
    joined = written.join(deg, "user_id", "left")
    return joined.select(
        "user_id",
        "n_reviews",
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
    )


# DuckDB statements over the friendships view, stating the same results.
EDGE_ENDPOINTS_SQL = """
SELECT src AS node, true AS is_out, false AS is_in FROM friendships
UNION ALL SELECT dst, false, true FROM friendships
"""

NODE_DEGREES_SQL = """
SELECT node, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree
FROM (SELECT src AS node, 1 AS o, 0 AS i FROM friendships
      UNION ALL SELECT dst, 0, 1 FROM friendships)
GROUP BY node
"""

MEAN_DEGREE_SQL = f"""
SELECT count(*)::BIGINT AS n_nodes, avg(out_degree)::DOUBLE AS mean_out, avg(in_degree)::DOUBLE AS mean_in
FROM ({NODE_DEGREES_SQL})
"""

DEGREE_HISTOGRAM_SQL = f"""
SELECT 'out' AS direction, out_degree AS degree, count(*)::BIGINT AS n_nodes FROM ({NODE_DEGREES_SQL}) GROUP BY 2
UNION ALL
SELECT 'in', in_degree, count(*)::BIGINT FROM ({NODE_DEGREES_SQL}) GROUP BY 2
"""

MEDIAN_DEGREE_SQL = f"""
SELECT 'out' AS direction, median(out_degree)::DOUBLE AS median_degree FROM ({NODE_DEGREES_SQL}) HAVING count(*) > 0
UNION ALL
SELECT 'in', median(in_degree)::DOUBLE FROM ({NODE_DEGREES_SQL}) HAVING count(*) > 0
"""

MEDIAN_DEGREE_COMPAT_SQL = f"""
WITH deg AS ({NODE_DEGREES_SQL}),
e AS (SELECT count(*) AS n_edges FROM friendships),
d AS (
  SELECT 'out' AS direction, out_degree AS degree, row_number() OVER (ORDER BY out_degree) AS r, count(*) OVER () AS n FROM deg
  UNION ALL
  SELECT 'in', in_degree, row_number() OVER (ORDER BY in_degree), count(*) OVER () FROM deg
)
SELECT direction,
  (CASE WHEN max(n) // 2 = 0 THEN max(CASE WHEN r = 1 THEN degree END)
        WHEN (SELECT n_edges FROM e) % 2 = 0
          THEN (max(CASE WHEN r = n // 2 THEN degree END) + max(CASE WHEN r = n // 2 + 1 THEN degree END)) / 2
        ELSE max(CASE WHEN r = n // 2 THEN degree END) END)::DOUBLE AS median_degree
FROM d GROUP BY direction
"""

TOP_IN_DEGREE_SQL = f"""
SELECT (row_number() OVER (ORDER BY in_degree DESC, node))::INTEGER AS rank, node, in_degree, out_degree
FROM ({NODE_DEGREES_SQL}) ORDER BY rank LIMIT 10
"""

TOP_OUT_DEGREE_SQL = f"""
SELECT (row_number() OVER (ORDER BY out_degree DESC, node))::INTEGER AS rank, node, out_degree, in_degree
FROM ({NODE_DEGREES_SQL}) ORDER BY rank LIMIT 10
"""

REVIEWER_DEGREE_ACTIVITY_SQL = f"""
SELECT r.user_id, r.n_reviews, coalesce(d.out_degree, 0)::BIGINT AS out_degree,
       coalesce(d.in_degree, 0)::BIGINT AS in_degree
FROM (SELECT user_id, count(*)::BIGINT AS n_reviews FROM reviews GROUP BY user_id) r
LEFT JOIN ({NODE_DEGREES_SQL}) d ON d.node = r.user_id
"""

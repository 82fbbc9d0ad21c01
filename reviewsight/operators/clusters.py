"""Districts of businesses: density clusters on the sphere, of any shape.

A business with enough others around it is a core of a district, and close
cores belong together (DBSCAN).  Space is cut into cubes so small that all
businesses in one are close to each other.  A cube with enough businesses
then needs no comparison at all, however many it holds, and cores are linked
cube by cube instead of one by one.  Single businesses are only compared where
a cube holds few of them, or where two cubes face each other across a gap that
no other way around has closed.
"""

from __future__ import annotations

from itertools import product
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsight.operators.graph_algorithms import friend_components
from reviewsight.operators.nearest import AXES, around, cube, distance_km, placed
from reviewsight.settings import durable

CUBE = [f"cube_{axis}" for axis in AXES]
SIGN = [f"sign_{axis}" for axis in AXES]
#: Close businesses lie at most so many cubes apart along each axis.
REACH = 2


def close_pairs(a: DataFrame, b: DataFrame, km: float) -> DataFrame:
    """Rows of ``a`` and ``b``, under these names, that are at most ``km`` apart."""
    pairs = around(a, REACH).alias("a").join(b.alias("b"), [F.col(f"a.{c}") == F.col(f"b.{c}") for c in CUBE])
    return pairs.where(distance_km("a", "b") <= km)


def linked_cubes(cores: DataFrame, km: float) -> DataFrame:
    """``name`` and ``cluster`` of every cube with cores; its name is its least core business."""
    names = cores.groupBy(*CUBE).agg(F.min("business_id").alias("name"))
    # The core of a cube that lies farthest in each direction stands for it.
    directions = [signs for signs in product((-1, 0, 1), repeat=3) if any(signs)]
    literal = F.array(*[F.struct(*[F.lit(s).alias(name) for s, name in zip(signs, SIGN)]) for signs in directions])
    ahead = sum(F.col(axis) * F.col(sign) for axis, sign in zip(AXES, SIGN))
    outermost = F.max_by(F.struct(*AXES), ahead).alias("core")
    sides = cores.select(*CUBE, *AXES, F.explode(literal).alias("sign")).select(*CUBE, *AXES, "sign.*")
    sides = durable(sides.groupBy(*CUBE, *SIGN).agg(outermost).join(names, CUBE).select("name", *CUBE, *SIGN, "core.*"))

    homes = {f"home_{axis}": F.col(c) for axis, c in zip(AXES, CUBE)}
    half = F.struct(*SIGN) > F.struct(*[F.lit(0)] * 3)
    facing = [F.signum(F.col(c) - F.col(f"home_{axis}")) == F.col(s) for axis, c, s in zip(AXES, CUBE, SIGN)]
    a = around(sides.where(half).withColumns(homes), REACH)
    for condition in facing:
        a = a.where(condition)
    meet = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in CUBE] + [F.col(f"a.{s}") == -F.col(f"b.{s}") for s in SIGN]
    pairs = durable(
        a.alias("a")
        .join(sides.alias("b"), meet)
        .select(F.col("a.name").alias("src"), F.col("b.name").alias("dst"), (distance_km("a", "b") <= km).alias("close"))
    )
    # A loop keeps cubes without neighbours in the graph.
    alone = names.select(F.col("name").alias("src"), F.col("name").alias("dst"))
    sure = durable(pairs.where("close").select("src", "dst").union(alone))
    groups = durable(friend_components(sure))

    def group_of(end: str) -> DataFrame:
        return groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))

    unsure = pairs.where(~F.col("close")).join(group_of("src"), "src").join(group_of("dst"), "dst").where("src_group != dst_group")
    members = cores.join(names, CUBE).select("name", *AXES)
    gaps = (
        unsure.join(members.select(F.col("name").alias("src"), F.struct(*AXES).alias("a")), "src")
        .join(members.select(F.col("name").alias("dst"), F.struct(*AXES).alias("b")), "dst")
        .where(distance_km("a", "b") <= km)
        .select(F.col("src_group").alias("src"), F.col("dst_group").alias("dst"))
        .distinct()
    )
    joined = friend_components(gaps.union(groups.select(F.col("component").alias("src"), F.col("component").alias("dst"))))
    clusters = groups.join(joined.select(F.col("node").alias("component"), F.col("component").alias("cluster")), "component")
    return names.join(clusters.select(F.col("node").alias("name"), "cluster"), "name").select(*CUBE, "cluster")


def business_clusters(businesses: DataFrame, km: float = 2.0, least: int = 5) -> DataFrame:
    """``business_id``, ``cluster`` and ``is_core`` of every business with a valid place.

    A business is a core if at least ``least`` businesses, itself included,
    are at most ``km`` away.  Chains of close cores form a cluster, named by
    the least business id of its cores.  Other businesses join the cluster of
    a core close to them, the one of least name if there are several; those
    without one have a null ``cluster``.
    """
    # The diagonal of a cube stays below the limit, as measured through the earth.
    side = 0.999 * km / sqrt(3)
    located = placed(businesses).withColumns(cube(side))
    sizes = located.groupBy(*CUBE).agg(F.count(F.lit(1)).alias("n"))
    located = durable(located.join(sizes, CUBE))
    crowded: Column = F.col("n") >= least
    scattered = located.where(~crowded)
    counted = close_pairs(scattered, located, km).groupBy("a.business_id").agg(F.count(F.lit(1)).alias("n_close"))
    lonely = counted.where(F.col("n_close") < least).select("business_id")
    others = durable(scattered.join(lonely, "business_id", "left_semi"))
    cores = durable(located.join(others.select("business_id"), "business_id", "left_anti"))
    clusters = durable(cores.join(linked_cubes(cores, km), CUBE).select("business_id", *CUBE, *AXES, "cluster"))
    joined = close_pairs(others, clusters, km).groupBy("a.business_id").agg(F.min("b.cluster").alias("cluster"))
    return clusters.select("business_id", "cluster", F.lit(True).alias("is_core")).union(
        others.select("business_id").join(joined, "business_id", "left").select("business_id", "cluster", F.lit(False))
    )

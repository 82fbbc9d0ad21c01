"""The nearest neighbours of every business, found in growing cubes of space.

Space is cut into cubes, small ones first.  All places closer than the side
of a cube lie in the same or a touching one, so a business with enough
neighbours within that distance is done.  Only the others go on to cubes four
times as wide: a business in a town never looks beyond it, and one in empty
country compares itself with distant towns only once its own surroundings
turned out empty.  Cubes are cut in three dimensions, where neither the poles
nor the date line are special.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewsight.operators.competition import EARTH_KM, position
from reviewsight.settings import durable

AXES = ("x", "y", "z")
FIRST_SIDE_KM = 0.25
GROWTH = 4


def placed(businesses: DataFrame) -> DataFrame:
    """``business_id`` and position of the businesses with a valid latitude and longitude."""
    valid = F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0)
    return businesses.where(valid).select("business_id", *[c.alias(axis) for axis, c in position("latitude", "longitude").items()])


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance of two positions, exact for close and for opposite ones alike."""

    def length(sign: int) -> Column:
        return F.sqrt(sum((F.col(f"{a}.{axis}") + sign * F.col(f"{b}.{axis}")) ** 2 for axis in AXES))

    return 2 * EARTH_KM * F.atan2(length(-1), length(1))


def cube(side: float) -> dict[str, Column]:
    return {f"cube_{axis}": F.floor(F.col(axis) / side) for axis in AXES}


def around(places: DataFrame, reach: int = 1) -> DataFrame:
    """Each place once for every cube that is at most ``reach`` steps from its own."""
    for axis in AXES:
        steps = F.array(*[F.col(f"cube_{axis}") + step for step in range(-reach, reach + 1)])
        places = places.withColumn(f"cube_{axis}", F.explode(steps))
    return places


def nearest_businesses(businesses: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other businesses: ``business_id``, ``rank``, ``neighbour_id``, ``distance_km``.

    Distances are in kilometres on a sphere, rounded to metres; ties go to the
    lesser id.  Businesses without a valid place take no part.  There are
    fewer than ``k`` rows only where fewer other businesses exist.
    """
    located = durable(placed(businesses))
    # Of the businesses at one place only the first k + 1 can be anyone's neighbours.
    by_id = Window.partitionBy(*AXES).orderBy("business_id")
    first = located.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
    places = durable(first.groupBy(*AXES).agg(F.sort_array(F.collect_list("business_id")).alias("ids")))

    found, open_places, side = [], places.select(*AXES), FIRST_SIDE_KM
    while True:
        last = side > 2 * EARTH_KM
        a = around(open_places.withColumns(cube(side))).alias("a")
        b = places.withColumns(cube(side)).alias("b")
        same_cube = [F.col(f"a.cube_{axis}") == F.col(f"b.cube_{axis}") for axis in AXES]
        pairs = a.join(b, same_cube).select(
            *[f"a.{axis}" for axis in AXES], F.round(distance_km("a", "b"), 3).alias("distance_km"), F.explode("b.ids").alias("neighbour_id")
        )
        nearest = Window.partitionBy(*AXES).orderBy("distance_km", "neighbour_id")
        best = pairs.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
        neighbours = F.sort_array(F.collect_list(F.struct("distance_km", "neighbour_id"))).alias("neighbours")
        lists = durable(best.groupBy(*AXES).agg(neighbours))
        # What rounds to a distance below the side is surely complete.
        complete = (F.size("neighbours") > k) & (F.element_at("neighbours", -1)["distance_km"] < side - 0.001)
        found.append(lists if last else lists.where(complete))
        open_places = lists.where(~complete).select(*AXES)
        if last or open_places.isEmpty():
            break
        side *= GROWTH
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    offers = located.join(every, [*AXES]).select("business_id", F.filter("neighbours", lambda n: n["neighbour_id"] != F.col("business_id")).alias("others"))
    return offers.select("business_id", F.posexplode(F.slice("others", 1, k)).alias("place", "other")).select(
        "business_id", (F.col("place") + 1).alias("rank"), "other.neighbour_id", "other.distance_km"
    )

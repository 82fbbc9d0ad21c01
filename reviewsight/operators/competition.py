"""Rivals of each business: others nearby that share a category label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def position(latitude: str, longitude: str) -> dict[str, Column]:
    """A place on the sphere as ``x``, ``y`` and ``z`` in kilometres from its centre."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return {
        "x": EARTH_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_KM * F.sin(lat),
    }


def category_labels(categories: str) -> Column:
    """The distinct labels of a comma-separated list, sorted, without spaces around them."""
    labels = F.transform(F.split(categories, ","), lambda label: F.trim(label))
    return F.array_sort(F.array_distinct(F.array_remove(labels, "")))


def local_competition(businesses: DataFrame, km: float = 5.0) -> DataFrame:
    """Number and mean stars of the rivals of every business with a valid place.

    Space is cut into cubes a little wider than ``km``, so rivals lie in the
    same or a touching cube, also at the poles and across the date line.  The
    join is on cube and label, which splits a dense town by trade; a pair with
    several labels in common counts under the first of them.  Pairs are
    counted where they are found and never shuffled.  Both sides hold several
    rows per business, far more than a size estimate of the table suggests, so
    neither is broadcast.
    """
    placed = businesses.where(
        F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0)
    ).select("business_id", "stars", category_labels("categories").alias("labels"), "latitude", "longitude")
    placed = placed.withColumns(position("latitude", "longitude")).drop("latitude", "longitude")
    side = km * 1.001
    axes = ("x", "y", "z")
    home = placed.withColumn("label", F.explode("labels")).withColumns(
        {f"cube_{axis}": F.floor(F.col(axis) / side) for axis in axes}
    )
    around = home
    for axis in axes:
        around = around.withColumn(f"cube_{axis}", F.explode(F.array(*[F.col(f"cube_{axis}") + step for step in (-1, 0, 1)])))
    # Only cubes that the surface passes through hold businesses.
    centre = F.sqrt(sum(F.pow((F.col(f"cube_{axis}") + 0.5) * side, F.lit(2)) for axis in axes))
    around = around.where(F.abs(centre - EARTH_KM) <= side)

    a, b = around.alias("a"), home.alias("b")
    chord = F.sqrt(sum(F.pow(F.col(f"a.{axis}") - F.col(f"b.{axis}"), F.lit(2)) for axis in axes))
    pairs = a.join(
        b.hint("merge"),
        (F.col("a.label") == F.col("b.label"))
        & (F.col("a.cube_x") == F.col("b.cube_x"))
        & (F.col("a.cube_y") == F.col("b.cube_y"))
        & (F.col("a.cube_z") == F.col("b.cube_z"))
        & (F.col("a.business_id") != F.col("b.business_id"))
        & (2 * EARTH_KM * F.asin(chord / (2 * EARTH_KM)) <= km)
        & (F.array_min(F.array_intersect("a.labels", "b.labels")) == F.col("a.label")),
    )
    rivals = pairs.groupBy(F.col("a.business_id").alias("business_id")).agg(
        F.count(F.lit(1)).alias("n_rivals"), F.avg("b.stars").alias("avg_rival_stars")
    )
    return placed.join(rivals, "business_id", "left").select(
        "business_id", "stars", F.coalesce("n_rivals", F.lit(0)).alias("n_rivals"), "avg_rival_stars"
    )


# DuckDB statement over the businesses view, stating the same result.
LOCAL_COMPETITION_SQL = """
WITH placed AS (
  SELECT business_id, stars, radians(latitude) AS lat, radians(longitude) AS lon,
         [trim(x, ' ') for x in string_split(coalesce(categories, ''), ',') if trim(x, ' ') <> ''] AS labels
  FROM businesses
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT a.business_id, a.stars, count(b.business_id) AS n_rivals, avg(b.stars) AS avg_rival_stars
FROM placed a LEFT JOIN placed b
  ON a.business_id <> b.business_id AND list_has_any(a.labels, b.labels)
  AND 2 * 6371 * asin(sqrt(pow(sin((a.lat - b.lat) / 2), 2)
                           + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))) <= 5
GROUP BY ALL
"""

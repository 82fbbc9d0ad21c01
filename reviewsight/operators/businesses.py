"""Business statistics: ratings per city, category strings, postal-code centroids.

Keys are taken verbatim (case, spaces and accents matter); an empty postal
code or category string joins the NULL group.  All are one partial aggregate
plus one exchange on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsight.operators.ranking import top_k


def avg_rating_by_city(businesses: DataFrame) -> DataFrame:
    """Unweighted mean of non-NULL stars and business count per city value."""
    return businesses.groupBy("city").agg(
        F.avg("stars").cast("double").alias("avg_stars"),
        F.count(F.lit(1)).alias("n_businesses"),
    )


def category_counts(businesses: DataFrame) -> DataFrame:
    """Businesses per whole category string; empty and NULL form one NULL group."""
    key = F.nullif(F.col("categories"), F.lit("")).alias("categories")
    return businesses.groupBy(key).agg(F.count(F.lit(1)).alias("n_businesses"))


def top_categories(businesses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent category strings, ranked from 1, NULL sorting last."""
    counts = category_counts(businesses)
    order = [F.col("n_businesses").desc(), F.col("categories").asc_nulls_last()]
    return top_k(counts, order, k)


def postal_centroids(businesses: DataFrame) -> DataFrame:
    """Plain mean latitude and longitude per postal code (empty joins NULL)."""
    key = F.nullif(F.col("postal_code"), F.lit("")).alias("postal_code")
    return businesses.groupBy(key).agg(
        F.avg("latitude").cast("double").alias("latitude"),
        F.avg("longitude").cast("double").alias("longitude"),
        F.count(F.lit(1)).alias("n_businesses"),
    )


# DuckDB statements over the businesses view, stating the same results.
AVG_RATING_BY_CITY_SQL = """
SELECT city, avg(stars)::DOUBLE AS avg_stars, count(*)::BIGINT AS n_businesses
FROM businesses GROUP BY city
"""

CATEGORY_COUNTS_SQL = """
SELECT nullif(categories, '') AS categories, count(*)::BIGINT AS n_businesses
FROM businesses GROUP BY 1
"""

TOP_CATEGORIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY n_businesses DESC, categories ASC NULLS LAST))::INTEGER AS rank,
       categories, n_businesses
FROM ({CATEGORY_COUNTS_SQL})
ORDER BY rank LIMIT 10
"""

POSTAL_CENTROIDS_SQL = """
SELECT nullif(postal_code, '') AS postal_code, avg(latitude)::DOUBLE AS latitude,
       avg(longitude)::DOUBLE AS longitude, count(*)::BIGINT AS n_businesses
FROM businesses GROUP BY 1
"""

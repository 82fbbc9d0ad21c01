"""Preparation of the raw tables: decoded texts, timestamps, typed businesses, lengths.

Each operator is a narrow projection: it adds or replaces columns row by row,
so it fuses with the scan into one code-generated stage and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsight.functions.text import base64_text, utf16_length
from reviewsight.functions.time import review_timestamp


def decode_reviews(reviews: DataFrame, strict: bool = False) -> DataFrame:
    """Replace ``review_text`` by the decoded ``text``.

    Characters outside the base64 alphabet are ignored, padding is optional,
    invalid UTF-8 becomes U+FFFD and an undecodable value gives NULL (or fails
    the job when ``strict``).  One row per input row.
    """
    return reviews.select(
        "review_id",
        "user_id",
        "business_id",
        "review_date",
        base64_text("review_text", strict).alias("text"),
    )


def parse_review_times(reviews: DataFrame, tz: str = "UTC", strict: bool = False) -> DataFrame:
    """``review_id``, ``review_date`` and the parsed ``ts`` (wall time in ``tz``) of every row."""
    return reviews.select(
        "review_id", "review_date", review_timestamp("review_date", strict, tz).alias("ts")
    )


def parse_businesses(businesses: DataFrame, strict: bool = False) -> DataFrame:
    """Typed and checked business rows.

    Text columns stay verbatim; an empty postal code becomes NULL.  ``valid``
    is false when a coordinate or the rating is missing or a coordinate is
    out of range; with ``strict`` such a row fails the job instead.
    """
    valid = (
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("stars").isNotNull()
        & F.col("latitude").between(-90.0, 90.0)
        & F.col("longitude").between(-180.0, 180.0)
    )
    checked = F.coalesce(valid, F.lit(False))
    if strict:
        checked = F.when(checked, checked).otherwise(
            F.raise_error(F.concat(F.lit("invalid business row: "), F.col("business_id")))
        )
    return businesses.select(
        "business_id",
        "name",
        "address",
        "city",
        "state",
        F.nullif(F.col("postal_code"), F.lit("")).alias("postal_code"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("stars").cast("double").alias("stars"),
        F.col("review_count").cast("bigint").alias("review_count"),
        "categories",
        checked.alias("valid"),
    )


def length_columns(text: str = "text") -> list:
    """Code points, UTF-16 units and UTF-8 bytes of a text column."""
    t = F.col(text)
    return [
        F.length(t).cast("int").alias("n_chars"),
        utf16_length(t).alias("n_utf16"),
        F.octet_length(t).cast("int").alias("n_bytes"),
    ]


def review_lengths(reviews: DataFrame) -> DataFrame:
    """Length of every decoded review in code points, UTF-16 units and bytes."""
    decoded = decode_reviews(reviews)
    return decoded.select("review_id", *length_columns("text"))


# DuckDB statements over the table views, stating the same results.
PARSE_BUSINESSES_SQL = """
SELECT business_id, name, address, city, state, nullif(postal_code, '') AS postal_code,
       latitude, longitude, stars, review_count, categories,
       coalesce(latitude IS NOT NULL AND longitude IS NOT NULL AND stars IS NOT NULL
                AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS valid
FROM businesses
"""

PARSE_REVIEW_TIMES_SQL = """
SELECT review_id, review_date,
       make_timestamp(try_cast(split_part(review_date, '.', 1) AS BIGINT) * 1000000) AS ts
FROM reviews
"""

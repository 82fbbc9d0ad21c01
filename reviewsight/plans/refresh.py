"""Keep stored reviews and per-business sentiment totals up to date with new deliveries.

A table folder holds numbered, immutable versions.  Each has the reviews that
its delivery added or replaced, and the totals after it.  A refresh therefore
writes in proportion to the delivery, not to all reviews; readers take the
latest row of each review id over all versions.
"""

from __future__ import annotations

import posixpath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsight.functions.time import epoch_prefix
from reviewsight.operators.sentiment import sentiment_totals
from reviewsight.settings import (
    committed_children,
    durable,
    mark_committed,
    new_attempt_name,
    next_number,
    small_side,
)

REVIEW = "review_id string, user_id string, business_id string, review_text string, review_date string"
TOTALS = "business_id string, n_reviews bigint, sentiment bigint"


def latest_versions(reviews: DataFrame) -> DataFrame:
    """``review_id`` and ``version``, its latest row by time, then by date, text and business; null is lowest."""
    version = F.struct(
        epoch_prefix("review_date").alias("seconds"), "review_date", "review_text", "business_id", "user_id"
    )
    return reviews.groupBy("review_id").agg(F.max(version).alias("version"))


def versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of the committed versions, oldest first."""
    return [posixpath.join(table_dir, name) for name in committed_children(spark, table_dir, "version=")]


def read_all_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every review row that was ever the latest of its id."""
    folders = [posixpath.join(folder, "reviews") for folder in versions(spark, table_dir)]
    return spark.read.schema(REVIEW).parquet(*folders) if folders else spark.createDataFrame([], REVIEW)


def stored_rows(spark: SparkSession, table_dir: str, ids: DataFrame) -> DataFrame:
    """The rows of :func:`read_all_versions` whose ``review_id`` is in ``ids``.

    A first pass reads nothing but ids, to name the files that hold any of
    them; texts are only read from those.
    """
    every = read_all_versions(spark, table_dir)
    wanted = small_side(ids.select("review_id"))
    files = []
    if versions(spark, table_dir):
        places = every.select("review_id", F.col("_metadata.file_path").alias("file"))
        holding = places.join(wanted, "review_id", "left_semi").select("file").distinct()
        # Spark gives these paths escaped, and takes them unescaped.
        files = [unquote(row.file) for row in holding.collect()]
    if not files:
        return spark.createDataFrame([], REVIEW)
    return spark.read.schema(REVIEW).parquet(*files).join(wanted, "review_id", "left_semi")


def read_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored reviews, one row per review id."""
    latest = latest_versions(read_all_versions(spark, table_dir))
    return latest.select("review_id", "version.user_id", "version.business_id", "version.review_text", "version.review_date")


def read_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Number of reviews and sentiment of each business with a stored review."""
    folders = versions(spark, table_dir)
    if not folders:
        return spark.createDataFrame([], TOTALS)
    return spark.read.schema(TOTALS).parquet(posixpath.join(folders[-1], "totals"))


def refresh_reviews(
    spark: SparkSession, table_dir: str, delivery: DataFrame, lexicon: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Fold ``delivery`` into the table at ``table_dir`` and return the new totals.

    Only reviews that are new, or later than the stored row of their id,
    change anything, so a repeated delivery has no effect.  Their sentiment is
    added to their business, and that of the rows they replace is taken from
    the business it went to; a business left without reviews disappears.
    One table must not be refreshed by two runs at a time.
    """
    arrived = durable(latest_versions(delivery))
    before = latest_versions(stored_rows(spark, table_dir, arrived)).withColumnRenamed("version", "old")
    changed = durable(
        arrived.join(before, "review_id", "left").where(F.col("old").isNull() | (F.col("version") > F.col("old")))
    )
    if changed.isEmpty():
        return read_totals(spark, table_dir)

    def rows(version: str) -> DataFrame:
        columns = [f"{version}.{name}" for name in ("user_id", "business_id", "review_text", "review_date")]
        return changed.where(F.col(version).isNotNull()).select("review_id", *columns)

    added = sentiment_totals(rows("version"), lexicon, stopwords, ["business_id"])
    removed = sentiment_totals(rows("old"), lexicon, stopwords, ["business_id"])
    changes = added.select("business_id", "n_reviews", "sentiment").union(
        removed.select("business_id", -F.col("n_reviews"), -F.col("sentiment"))
    )
    totals = (
        read_totals(spark, table_dir)
        .union(changes)
        .groupBy("business_id")
        .agg(F.sum("n_reviews").alias("n_reviews"), F.sum("sentiment").alias("sentiment"))
        .where("n_reviews > 0")
    )
    number = next_number(spark, table_dir, "version=")
    target = posixpath.join(table_dir, f"version={number:08d}-{new_attempt_name()}")
    rows("version").write.parquet(posixpath.join(target, "reviews"))
    totals.write.parquet(posixpath.join(target, "totals"))
    mark_committed(spark, target)
    return read_totals(spark, table_dir)

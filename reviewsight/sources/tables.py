"""Typed readers for the five project tables stored as Parquet.

Each table is read with a declared schema, never an inferred one, so a file
with a drifting type fails at read time instead of producing wrong answers.
Column pruning and filter pushdown reach the Parquet scan because the readers
only declare the schema and leave projection to the caller's plan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from reviewsight.settings import spread

REVIEWS_SCHEMA = StructType(
    [
        StructField("review_id", StringType()),
        StructField("user_id", StringType()),
        StructField("business_id", StringType()),
        StructField("review_text", StringType()),
        StructField("review_date", StringType()),
    ]
)

BUSINESSES_SCHEMA = StructType(
    [
        StructField("business_id", StringType()),
        StructField("name", StringType()),
        StructField("address", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("postal_code", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("stars", DoubleType()),
        StructField("review_count", LongType()),
        StructField("categories", StringType()),
    ]
)

FRIENDSHIPS_SCHEMA = StructType(
    [StructField("src", StringType()), StructField("dst", StringType())]
)

LEXICON_SCHEMA = StructType(
    [StructField("word", StringType()), StructField("score", IntegerType())]
)

STOPWORDS_SCHEMA = StructType([StructField("word", StringType())])

SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "businesses": BUSINESSES_SCHEMA,
    "friendships": FRIENDSHIPS_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "stopwords": STOPWORDS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one project table ``<data_dir>/<name>.parquet`` with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews for jobs that decode every text, dealt over all cores if the files have few splits."""
    return spread(reviews(spark, data_dir))


def businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "businesses")


def friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "friendships")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stopwords")

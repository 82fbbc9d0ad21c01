"""Approximate figures from Spark's mergeable sketches.

HyperLogLog and quantile sketches are built per task and merged, so their
memory does not grow with the data and hot keys cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsight.functions.text import base64_text
from reviewsight.operators.graph import node_degrees
from reviewsight.operators.tokens import drop_stopword_rows, token_rows

# HLL relative standard deviation: 1%, so a 5% bound is five deviations away.
DISTINCT_RSD = 0.01
# log2 of the per-business HLL sketch size: about 0.8% standard error.
SKETCH_LG_K = 14
# Quantile sketch accuracy: rank error about 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000
# Words in a frequent-items sketch: counts are off by less than 0.05% of all occurrences.
TRACKED_WORDS = 10_000


def approx_distinct_reviewers(reviews: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct users."""
    return reviews.agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("n_users"))


def approx_distinct_reviewers_per_business(
    reviews: DataFrame, lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """Per business, a distinct-user estimate from an HLL sketch.

    The sketches start as exact lists and grow to at most 2**lg_k registers,
    so small businesses get exact counts and the hot business a bounded sketch.
    """
    return reviews.groupBy("business_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("bigint").alias("n_users")
    )


def approx_median_degree(friendships: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median out- and in-degree from a quantile sketch over node degrees."""
    deg = node_degrees(friendships)
    med = deg.agg(
        F.percentile_approx("out_degree", 0.5, accuracy).alias("out"),
        F.percentile_approx("in_degree", 0.5, accuracy).alias("in"),
    )
    return med.select(
        F.inline(
            F.array(
                F.struct(F.lit("out").alias("direction"), F.col("out").cast("bigint").alias("median_degree")),
                F.struct(F.lit("in").alias("direction"), F.col("in").cast("bigint").alias("median_degree")),
            )
        )
    )


def approx_review_length_quantiles(
    reviews: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Quantiles of decoded review length in code points."""
    lengths = reviews.select(F.length(base64_text("review_text")).alias("n"))
    est = lengths.agg(F.percentile_approx("n", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("length"))
    return est.select(F.inline(pairs)).select(
        F.col("q").cast("double"), F.col("length").cast("bigint")
    )


def approx_frequent_words(
    reviews: DataFrame, stopwords: DataFrame, k: int = 20, tracked: int = TRACKED_WORDS
) -> DataFrame:
    """The ``k`` most frequent non-stop tokens with estimated counts.

    Each task keeps a frequent-items sketch of at most ``tracked`` words, so
    no word list is shuffled.  Counts are exact while there are fewer
    different words than that.
    """
    words = drop_stopword_rows(token_rows(reviews), stopwords)
    top = words.agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").alias("n_occurrences"))

"""Data-quality operators for the raw review file: bad rows, repeats, versions, orphans.

Repeats are rare but the texts are large, so the operators first count rows
per ``review_id`` (a shuffle of ids only) and send full rows through a shuffle
only when their id is repeated.  Single-delivery rows pass straight through.
Where too many ids are repeated for a broadcast, all rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsight.functions.text import base64_text
from reviewsight.functions.time import review_timestamp
from reviewsight.settings import BROADCAST_MAX_ROWS, durable, fits_broadcast

RAW_COLUMNS = ["review_id", "user_id", "business_id", "review_text", "review_date"]


def on_repeated(reviews: DataFrame, work: Callable[[DataFrame], DataFrame], max_ids: int) -> DataFrame:
    """``work`` applied to the rows of repeated ids, and all other rows unchanged.

    ``work`` must leave a row alone whose id occurs once.  With more than
    ``max_ids`` repeated ids it gets all rows, which moves each of them once;
    telling them apart first would move them twice.
    """
    counts = reviews.groupBy("review_id").agg(F.count(F.lit(1)).alias("n"))
    ids = durable(counts.where("n > 1").select("review_id"))
    if not fits_broadcast(ids, max_ids):
        return work(reviews)
    ids = F.broadcast(ids)
    once = reviews.join(ids, "review_id", "left_anti")
    return once.unionByName(work(reviews.join(ids, "review_id", "left_semi")))


def review_quarantine(reviews: DataFrame) -> DataFrame:
    """Rows whose text cannot be decoded or whose date cannot be parsed, with the reason."""
    text_bad = base64_text("review_text").isNull()
    date_bad = review_timestamp("review_date").isNull()
    reason = (
        F.when(text_bad & date_bad, "text,date").when(text_bad, "text").when(date_bad, "date")
    )
    flagged = reviews.select(*RAW_COLUMNS, reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull())


def typed_reviews(reviews: DataFrame) -> DataFrame:
    """Decoded ``text`` and parsed ``ts`` next to the three ids, bad rows included."""
    return reviews.select(
        "review_id",
        "user_id",
        "business_id",
        base64_text("review_text").alias("text"),
        review_timestamp("review_date").alias("ts"),
    )


def distinct_rows(reviews: DataFrame, max_ids: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Each distinct raw row once (NULL equal to NULL)."""
    return on_repeated(reviews.select(*RAW_COLUMNS), lambda rows: rows.dropDuplicates(RAW_COLUMNS), max_ids)


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct good rows, typed: the table the ingest job writes.

    The typed row passes through a one-element ``inline_outer`` before the
    check, so the optimizer cannot push the check below the decoding and
    decode every text twice.
    """
    typed = typed_reviews(distinct_rows(reviews))
    cols = typed.columns
    passed = typed.select(F.inline_outer(F.array(F.struct(*cols))))
    return passed.where(F.col("text").isNotNull() & F.col("ts").isNotNull())


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Review ids in more than one row, with their rows and distinct versions.

    Rows are told apart by a digest, so no text is shuffled.
    """
    digest = F.sha2(F.to_json(F.struct(*RAW_COLUMNS)), 256).alias("digest")
    versions = reviews.groupBy("review_id", digest).agg(F.count(F.lit(1)).alias("n"))
    counts = versions.groupBy("review_id").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    return counts.where("n_rows > 1")


def greatest_version(reviews: DataFrame) -> DataFrame:
    """Per review id the row that is greatest by (ts, review_date, review_text), NULL lowest."""
    version = F.struct(
        review_timestamp("review_date").alias("ts"), "review_date", "review_text", "user_id", "business_id"
    )
    best = reviews.groupBy("review_id").agg(F.max(version).alias("best"))
    return best.select("review_id", *[f"best.{name}" for name in RAW_COLUMNS[1:]])


def latest_review_versions(reviews: DataFrame, max_ids: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """One row per review id, its latest version."""
    return on_repeated(reviews.select(*RAW_COLUMNS), greatest_version, max_ids)


def orphan_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Business ids named by reviews but missing from the business table, with row counts.

    Reviews are counted per business first, so the anti-join runs between two
    per-business tables.
    """
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    known = businesses.select("business_id")
    return counts.join(known, "business_id", "left_anti")


def review_count_mismatch(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Declared review count against distinct review ids present, per business."""
    counted = reviews.groupBy("business_id").agg(F.count_distinct("review_id").alias("counted"))
    joined = businesses.select("business_id", F.col("review_count").alias("declared")).join(
        counted, "business_id", "left"
    )
    counted_col = F.coalesce(F.col("counted"), F.lit(0)).cast("bigint")
    return joined.select(
        "business_id",
        F.col("declared").cast("bigint").alias("declared"),
        counted_col.alias("counted"),
        (F.col("declared") - counted_col).cast("bigint").alias("difference"),
    )


# DuckDB statements over the table views, stating the same results.
ORPHAN_REVIEWS_SQL = """
SELECT business_id, count(*)::BIGINT AS n_reviews FROM reviews
WHERE business_id NOT IN (SELECT business_id FROM businesses)
GROUP BY business_id
"""

REVIEW_COUNT_MISMATCH_SQL = """
SELECT b.business_id, b.review_count::BIGINT AS declared, coalesce(c.counted, 0)::BIGINT AS counted,
       (b.review_count - coalesce(c.counted, 0))::BIGINT AS difference
FROM businesses b
LEFT JOIN (SELECT business_id, count(DISTINCT review_id) AS counted FROM reviews GROUP BY business_id) c
  ON c.business_id = b.business_id
"""

DUPLICATE_REVIEWS_SQL = """
SELECT review_id, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions
FROM (SELECT review_id, user_id, business_id, review_text, review_date, count(*) AS c
      FROM reviews GROUP BY ALL)
GROUP BY review_id HAVING sum(c) > 1
"""

LATEST_REVIEW_VERSIONS_SQL = """
SELECT review_id, user_id, business_id, review_text, review_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY review_id
    ORDER BY make_timestamp(try_cast(split_part(review_date, '.', 1) AS BIGINT) * 1000000) DESC NULLS LAST,
             review_date DESC NULLS LAST, review_text DESC NULLS LAST,
             user_id DESC NULLS LAST, business_id DESC NULLS LAST
  ) AS r
  FROM reviews
)
WHERE r = 1
"""

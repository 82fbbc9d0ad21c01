"""Review statistics: counts, lengths, activity per user and business, time range.

Global figures are single-row aggregates (partial per task, one tiny final
merge).  Per-key figures group with a partial aggregate before the exchange,
so a heavy user or business costs one partial row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewsight.functions.text import base64_text, utf16_length
from reviewsight.functions.time import review_timestamp
from reviewsight.operators.ranking import top_k


def table_counts(reviews: DataFrame, businesses: DataFrame, friendships: DataFrame) -> DataFrame:
    """Row count of the review, business and friendship tables."""

    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )

    return one(reviews, "reviews").unionByName(one(businesses, "businesses")).unionByName(
        one(friendships, "friendships")
    )


def distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Exact number of distinct user ids."""
    return reviews.agg(F.count_distinct("user_id").alias("n_users"))


def _lengths(reviews: DataFrame, keys: list[str]) -> DataFrame:
    text = base64_text("review_text")
    return reviews.select(*keys, text.alias("text")).select(
        *keys,
        F.length("text").alias("n_chars"),
        utf16_length("text").alias("n_utf16"),
        F.octet_length("text").alias("n_bytes"),
    )


def avg_review_length(reviews: DataFrame, compat: bool = False) -> DataFrame:
    """Mean decoded length over rows with text: code points, or with ``compat``
    UTF-16 units integer-divided (64-bit sums, no overflow)."""
    lengths = _lengths(reviews, [])
    if compat:
        value = F.expr("sum(cast(n_utf16 as bigint)) div nullif(count(n_utf16), 0)")
        return lengths.agg(value.cast("bigint").alias("avg_length"))
    return lengths.agg(F.avg("n_chars").cast("double").alias("avg_length"))


def reviews_per_business(reviews: DataFrame) -> DataFrame:
    """Review rows per business id, counted from the reviews."""
    return reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"))


def reviews_per_user(reviews: DataFrame) -> DataFrame:
    """Review rows per user id."""
    return reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_reviews"))


def reviews_per_year(reviews: DataFrame, tz: str = "UTC") -> DataFrame:
    """Review rows per calendar year in ``tz``, ascending; NULL dates left out."""
    year = F.year(review_timestamp("review_date", tz=tz)).cast("int")
    counted = (
        reviews.select(year.alias("year"))
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    )
    return counted.orderBy("year")


def review_time_range(reviews: DataFrame, tz: str = "UTC") -> DataFrame:
    """Least and greatest parsed review time, as wall time in ``tz``."""
    ts = review_timestamp("review_date", tz=tz)
    return reviews.select(ts.alias("ts")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def reviewer_profile(reviews: DataFrame, compat: bool = False) -> DataFrame:
    """Per user: review rows and mean review length.

    Default: mean code points over rows with text.  ``compat``: summed UTF-8
    bytes integer-divided by those rows.
    """
    lengths = _lengths(reviews, ["user_id"])
    if compat:
        avg = F.expr("sum(cast(n_bytes as bigint)) div nullif(count(n_bytes), 0)").cast("bigint")
    else:
        avg = F.avg("n_chars").cast("double")
    return lengths.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), avg.alias("avg_length")
    )


def avg_reviews_per_user(reviews: DataFrame, compat: bool = False) -> DataFrame:
    """Review rows divided by distinct users; ``compat`` integer-divides."""
    if compat:
        value = F.expr("count(1) div nullif(count(DISTINCT user_id), 0)").cast("bigint")
    else:
        value = F.try_divide(F.count(F.lit(1)), F.nullif(F.count_distinct("user_id"), F.lit(0)))
        value = value.cast("double")
    return reviews.agg(value.alias("avg_reviews"))


def activity_length_correlation(reviews: DataFrame, compat: bool = False) -> DataFrame:
    """Pearson correlation over users of review count and mean review length.

    Default: population Pearson of ``x`` = rows and ``y`` = mean code points of
    the user's non-NULL texts; NULL with fewer than two users or a zero
    variance.  ``compat`` gives the compatibility figure, centred on
    integer-divided global means and measured in bytes and UTF-16 units; all
    its sums are exact decimals gathered in one pass over the users.
    """
    lengths = _lengths(reviews, ["user_id"])
    if not compat:
        users = lengths.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("x"), F.avg("n_chars").alias("y")
        )
        users = users.where(F.col("y").isNotNull())
        n = F.count(F.lit(1))
        pcc = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
        return users.agg(F.when(n >= 2, pcc).cast("double").alias("pcc"))

    # Rows without text are left out: count and sums skip their NULL lengths.
    users = lengths.groupBy("user_id").agg(
        F.count("n_chars").alias("x"),
        F.sum(F.col("n_bytes").cast("bigint")).alias("bytes"),
        F.sum(F.col("n_utf16").cast("bigint")).alias("units"),
    ).where(F.col("x") > 0)
    dec = "decimal(38,0)"
    per_user = users.select(
        F.col("x").cast(dec).alias("x"),
        F.floor(F.col("bytes") / F.col("x")).cast(dec).alias("y"),
        F.col("units").cast(dec).alias("units"),
    )
    sums = per_user.agg(
        F.count(F.lit(1)).cast(dec).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.sum("units").alias("su"),
    )
    big_x = F.expr("sx div nullif(n, 0)").cast(dec)
    big_y = F.expr("su div nullif(sx, 0)").cast(dec)
    centred = sums.select("*", big_x.alias("X"), big_y.alias("Y"))
    X, Y, n = F.col("X"), F.col("Y"), F.col("n")
    cov = F.col("sxy") - Y * F.col("sx") - X * F.col("sy") + n * X * Y
    vx = F.col("sxx") - 2 * X * F.col("sx") + n * X * X
    vy = F.col("syy") - 2 * Y * F.col("sy") + n * Y * Y
    denom = F.sqrt(vx.cast("double")) * F.sqrt(vy.cast("double"))
    return centred.select(F.try_divide(cov.cast("double"), F.nullif(denom, F.lit(0.0))).alias("pcc"))


def top_businesses(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most reviewed businesses, ranked from 1, ties by id."""
    counts = reviews_per_business(reviews)
    return top_k(counts, [F.col("n_reviews").desc(), F.col("business_id").asc()], k)


def top_reviewers(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with most review rows, ranked from 1, ties by id."""
    counts = reviews_per_user(reviews)
    return top_k(counts, [F.col("n_reviews").desc(), F.col("user_id").asc()], k)


def reviewer_cohorts(reviews: DataFrame) -> DataFrame:
    """Users who started in ``cohort_year`` and reviewed in ``year``, and their share of the cohort.

    Rows without a date are left out.  Each user is reduced to the set of its
    active years, so a heavy user costs one partial set per task.
    """
    dated = reviews.select("user_id", F.year(review_timestamp("review_date")).alias("year")).where("year is not null")
    users = dated.groupBy("user_id").agg(F.collect_set("year").alias("years"))
    active = users.select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("year"))
    counts = active.groupBy("cohort_year", "year").agg(F.count(F.lit(1)).alias("n_users"))
    # Everyone in a cohort is active in its first year, which has the most users.
    cohort = F.max("n_users").over(Window.partitionBy("cohort_year"))
    return counts.select("cohort_year", "year", "n_users", (F.col("n_users") / cohort).alias("retention"))


def reviews_with_business(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Inner join of reviews and businesses on ``business_id`` (key first, once).

    The planner picks the strategy: a broadcast of the business side when its
    estimated size is under the session threshold, else a shuffle join whose
    hot keys adaptive execution splits.
    """
    joined = reviews.join(businesses, "business_id", "inner")
    return joined.select(
        "business_id",
        "review_id",
        "user_id",
        "review_text",
        "review_date",
        "name",
        "address",
        "city",
        "state",
        "postal_code",
        "latitude",
        "longitude",
        "stars",
        "review_count",
        "categories",
    )


# DuckDB statements over views named like the tables, stating the same results.
# Review dates: the integer before the first '.', as UTC epoch seconds.
EPOCH_SECONDS_SQL = "try_cast(split_part(review_date, '.', 1) AS BIGINT)"
REVIEW_TS_SQL = f"make_timestamp({EPOCH_SECONDS_SQL} * 1000000)"

TABLE_COUNTS_SQL = """
SELECT 'reviews' AS table_name, count(*)::BIGINT AS n_rows FROM reviews
UNION ALL SELECT 'businesses', count(*)::BIGINT FROM businesses
UNION ALL SELECT 'friendships', count(*)::BIGINT FROM friendships
"""

DISTINCT_REVIEWERS_SQL = "SELECT count(DISTINCT user_id)::BIGINT AS n_users FROM reviews"

REVIEWS_PER_BUSINESS_SQL = (
    "SELECT business_id, count(*)::BIGINT AS n_reviews FROM reviews GROUP BY business_id"
)

REVIEWS_PER_USER_SQL = "SELECT user_id, count(*)::BIGINT AS n_reviews FROM reviews GROUP BY user_id"

REVIEWS_PER_YEAR_SQL = f"""
SELECT year({REVIEW_TS_SQL})::INTEGER AS year, count(*)::BIGINT AS n_reviews
FROM reviews WHERE {EPOCH_SECONDS_SQL} IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

REVIEW_TIME_RANGE_SQL = f"""
SELECT min({REVIEW_TS_SQL}) AS first_ts, max({REVIEW_TS_SQL}) AS last_ts FROM reviews
"""

AVG_REVIEWS_PER_USER_SQL = """
SELECT count(*)::DOUBLE / nullif(count(DISTINCT user_id), 0) AS avg_reviews FROM reviews
"""

AVG_REVIEWS_PER_USER_COMPAT_SQL = """
SELECT (count(*) // nullif(count(DISTINCT user_id), 0))::BIGINT AS avg_reviews FROM reviews
"""

TOP_BUSINESSES_SQL = """
SELECT (row_number() OVER (ORDER BY n_reviews DESC, business_id))::INTEGER AS rank, business_id, n_reviews
FROM (SELECT business_id, count(*)::BIGINT AS n_reviews FROM reviews GROUP BY business_id)
ORDER BY rank LIMIT 10
"""

TOP_REVIEWERS_SQL = """
SELECT (row_number() OVER (ORDER BY n_reviews DESC, user_id))::INTEGER AS rank, user_id, n_reviews
FROM (SELECT user_id, count(*)::BIGINT AS n_reviews FROM reviews GROUP BY user_id)
ORDER BY rank LIMIT 20
"""

REVIEWS_WITH_BUSINESS_SQL = """
SELECT r.business_id, r.review_id, r.user_id, r.review_text, r.review_date,
       b.name, b.address, b.city, b.state, b.postal_code, b.latitude, b.longitude,
       b.stars, b.review_count, b.categories
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
"""


def review_bursts(reviews: DataFrame, days: int = 28, min_reviews: int = 5, z: float = 3.0) -> DataFrame:
    """Days on which a business got far more reviews than over its trailing window.

    Daily counts per business come first (one row per business and day); the
    trailing mean and deviation over the previous ``days`` calendar days are a
    range window over that small table, so a busy business contributes at
    most one row per day to any window partition.
    """
    day = F.to_date(review_timestamp("review_date")).alias("day")
    daily = (
        reviews.select("business_id", day)
        .where(F.col("day").isNotNull())
        .groupBy("business_id", "day")
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    )
    epoch_day = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    from pyspark.sql import Window

    w = Window.partitionBy("business_id").orderBy(epoch_day).rangeBetween(-days, -1)
    # Days without reviews count as zero in the trailing mean and deviation.
    total = F.coalesce(F.sum("n_reviews").over(w), F.lit(0))
    squares = F.coalesce(F.sum(F.col("n_reviews") * F.col("n_reviews")).over(w), F.lit(0))
    scored = daily.select(
        "business_id",
        "day",
        "n_reviews",
        (total / days).alias("trailing_mean"),
        F.sqrt(F.greatest(squares / days - (total / days) * (total / days), F.lit(0.0))).alias("trailing_sd"),
    )
    burst = (F.col("n_reviews") >= min_reviews) & (
        F.col("n_reviews") > F.col("trailing_mean") + z * F.greatest(F.col("trailing_sd"), F.lit(1.0))
    )
    return scored.where(burst)

REVIEWER_COHORTS_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, year({REVIEW_TS_SQL}) AS year FROM reviews WHERE {REVIEW_TS_SQL} IS NOT NULL),
started AS (SELECT user_id, min(year) AS cohort_year FROM active GROUP BY user_id),
cohorts AS (SELECT cohort_year, count(*) AS n FROM started GROUP BY cohort_year)
SELECT cohort_year::INTEGER AS cohort_year, year::INTEGER AS year, count(*) AS n_users, count(*) / n AS retention
FROM active JOIN started USING (user_id) JOIN cohorts USING (cohort_year)
GROUP BY cohort_year, year, n
"""

"""Lexicon sentiment of reviews, businesses, users, years, cities and categories.

A review's sentiment is the sum of the lexicon scores of its non-stop tokens.
The plan is: decode and tokenise (narrow), explode the tokens (narrow), look
each word up in the broadcast scoring lexicon (narrow), and fold the scores
into the grouping key with a partial aggregate before the one exchange.  A hot
business or user therefore never reaches the shuffle as more than one partial
row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsight.functions.time import review_timestamp
from reviewsight.operators.ranking import ranked, top_k
from reviewsight.operators.tokens import scoring_side, stopword_side, token_rows


def scored_token_rows(
    reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame, keys: list[str]
) -> DataFrame:
    """One row per token (or one NULL row per token-less review) with its score.

    ``score`` is NULL for words outside the scoring lexicon.  A review is
    recognisable by its row with ``pos`` 0 or NULL, which lets aggregates count
    review rows without a per-review shuffle.
    """
    rows = token_rows(reviews, keys, outer=True)
    return rows.join(scoring_side(lexicon, stopwords), "word", "left")


def _review_marker() -> Column:
    pos = F.col("pos")
    return F.when(pos.isNull() | (pos == 0), 1).otherwise(0)


def sentiment_totals(
    reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame, keys: list[str | Column]
) -> DataFrame:
    """Review rows (``n_reviews``) and summed sentiment per grouping key.

    ``keys`` are column names or named expressions over the review columns,
    for instance the review year.  Every review row counts, repeats included.
    """
    named = [F.col(k) if isinstance(k, str) else k for k in keys]
    base = reviews.select(*named, "review_text")
    key_names = base.columns[:-1]
    scored = scored_token_rows(base, lexicon, stopwords, key_names)
    return scored.groupBy(*key_names).agg(
        F.sum(_review_marker()).cast("bigint").alias("n_reviews"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("sentiment"),
    )


def review_sentiment(reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Sentiment of every review row (repeated rows repeat), 0 when nothing scores.

    Rows carry a generated row id through the explode; the per-row sum is
    complete after the partial aggregate because a row's tokens never leave
    its partition.
    """
    keyed = reviews.select(
        F.monotonically_increasing_id().alias("_row"), "review_id", "business_id", "review_text"
    )
    totals = sentiment_totals(keyed, lexicon, stopwords, ["_row", "review_id", "business_id"])
    return totals.select("review_id", "business_id", "sentiment")


def business_sentiment(reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Total sentiment per reviewed business; 0 when nothing matches. Sum, not mean."""
    totals = sentiment_totals(reviews, lexicon, stopwords, ["business_id"])
    return totals.select("business_id", "sentiment")


def business_sentiment_matched(
    reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Total sentiment of businesses with at least one scoring word; others absent."""
    rows = token_rows(reviews, ["business_id"])
    matched = rows.join(scoring_side(lexicon, stopwords), "word", "inner")
    return matched.groupBy("business_id").agg(F.sum("score").cast("bigint").alias("sentiment"))


def business_mean_sentiment(
    reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Review rows and mean sentiment per review row of every reviewed business."""
    totals = sentiment_totals(reviews, lexicon, stopwords, ["business_id"])
    return totals.select(
        "business_id",
        "n_reviews",
        (F.col("sentiment") / F.col("n_reviews")).alias("mean_sentiment"),
    )


def reviewer_sentiment(reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Review rows, total and mean sentiment of the reviews each user wrote."""
    totals = sentiment_totals(reviews, lexicon, stopwords, ["user_id"])
    return totals.select(
        "user_id",
        "n_reviews",
        "sentiment",
        (F.col("sentiment") / F.col("n_reviews")).alias("mean_sentiment"),
    )


def yearly_business_sentiment(
    reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Review rows and sentiment per business and UTC year (NULL year for bad dates)."""
    year = F.year(review_timestamp("review_date")).alias("year")
    totals = sentiment_totals(reviews, lexicon, stopwords, ["business_id", year])
    return totals.select("business_id", F.col("year").cast("int"), "n_reviews", "sentiment")


def _per_business_with_listing(
    reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame, businesses: DataFrame, cols: list[str]
) -> DataFrame:
    """Per-business totals joined to listing columns; unknown businesses drop out.

    Both sides hold one row per business, so the join is between two
    aggregates, far smaller than the review table.
    """
    totals = sentiment_totals(reviews, lexicon, stopwords, ["business_id"])
    listing = businesses.select("business_id", *cols)
    return totals.join(listing, "business_id", "inner")


def city_sentiment(
    reviews: DataFrame, businesses: DataFrame, lexicon: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Review rows and sentiment per city (verbatim; NULL city one group)."""
    joined = _per_business_with_listing(reviews, lexicon, stopwords, businesses, ["city"])
    return joined.groupBy("city").agg(
        F.sum("n_reviews").cast("bigint").alias("n_reviews"),
        F.sum("sentiment").cast("bigint").alias("sentiment"),
    )


def category_sentiment(
    reviews: DataFrame, businesses: DataFrame, lexicon: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Review rows and sentiment per whole category string (empty and NULL together)."""
    joined = _per_business_with_listing(reviews, lexicon, stopwords, businesses, ["categories"])
    key = F.nullif(F.col("categories"), F.lit("")).alias("categories")
    return joined.groupBy(key).agg(
        F.sum("n_reviews").cast("bigint").alias("n_reviews"),
        F.sum("sentiment").cast("bigint").alias("sentiment"),
    )


def sentiment_order() -> list[Column]:
    """Best first; ties by business id in binary order."""
    return [F.col("sentiment").desc(), F.col("business_id").asc()]


def sentiment_ranking(scores: DataFrame) -> DataFrame:
    """All businesses of ``scores`` with their 0-based rank, best first."""
    out = ranked(scores.select("business_id", "sentiment"), sentiment_order(), "rank")
    return out.select("rank", "business_id", "sentiment")


def top_sentiment(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best businesses, ranked from 0."""
    return top_k(scores.select("business_id", "sentiment"), sentiment_order(), k, first=0)


def top_sentiment_per_city(
    reviews: DataFrame,
    businesses: DataFrame,
    lexicon: DataFrame,
    stopwords: DataFrame,
    k: int = 3,
) -> DataFrame:
    """The ``k`` businesses of highest sentiment in each city, ranked from 1.

    ``row_number() <= k`` lets the optimizer insert a partial group limit
    before the exchange, so a city holding a large share of the businesses
    ships at most k rows per task.
    """
    from pyspark.sql import Window

    joined = _per_business_with_listing(reviews, lexicon, stopwords, businesses, ["city"])
    w = Window.partitionBy("city").orderBy(*sentiment_order())
    best = joined.select("city", "business_id", "sentiment", F.row_number().over(w).alias("rank"))
    return best.where(F.col("rank") <= k).select(
        "city", F.col("rank").cast("int"), "business_id", "sentiment"
    )


def sentiment_vs_stars(
    reviews: DataFrame, businesses: DataFrame, lexicon: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Population Pearson correlation over businesses of mean review sentiment and stars.

    NULL when fewer than two businesses qualify or a variance is 0.
    """
    joined = _per_business_with_listing(reviews, lexicon, stopwords, businesses, ["stars"])
    x = F.col("sentiment") / F.col("n_reviews")
    y = F.col("stars")
    rated = joined.where(y.isNotNull()).select(x.alias("x"), y.alias("y"))
    n = F.count(F.lit(1))
    pcc = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return rated.agg(
        n.alias("n_businesses"), F.when(n >= 2, pcc).cast("double").alias("pcc")
    )


def lexicon_coverage(reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per reviewed business: non-stop token occurrences, how many the lexicon scores, and the share."""
    rows = token_rows(reviews, ["business_id"], outer=True)
    stop = stopword_side(stopwords).withColumn("_stop", F.lit(True))
    flagged = rows.join(stop, "word", "left").join(
        scoring_side(lexicon, stopwords), "word", "left"
    )
    counted = F.col("word").isNotNull() & F.col("_stop").isNull()
    agg = flagged.groupBy("business_id").agg(
        F.count(F.when(counted, F.lit(1))).alias("n_tokens"),
        F.count(F.when(counted & F.col("score").isNotNull(), F.lit(1))).alias("n_matched"),
    )
    return agg.select(
        "business_id",
        "n_tokens",
        "n_matched",
        F.try_divide(F.col("n_matched"), F.nullif(F.col("n_tokens"), F.lit(0))).cast("double").alias("coverage"),
    )


def business_profile(
    businesses: DataFrame, reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """One row per listed business: listing data, review rows, sentiment and review time range.

    Review-side figures come from one pass over the token rows folded per
    business; the listing is then joined to that per-business table.
    """
    base = reviews.select("business_id", review_timestamp("review_date").alias("ts"), "review_text")
    scored = scored_token_rows(base, lexicon, stopwords, ["business_id", "ts"])
    per_business = scored.groupBy("business_id").agg(
        F.sum(_review_marker()).cast("bigint").alias("n_reviews"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("sentiment"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    listing = businesses.select("business_id", "name", "city", "stars")
    joined = listing.join(per_business, "business_id", "left")
    return joined.select(
        "business_id",
        "name",
        "city",
        "stars",
        F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"),
        F.coalesce("sentiment", F.lit(0)).cast("bigint").alias("sentiment"),
        "first_ts",
        "last_ts",
    )


def business_sentiment_trend(reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame, min_years: int = 3) -> DataFrame:
    """Per business, the least-squares slope of yearly mean review sentiment.

    Built on the per-(business, year) totals, so each business contributes at
    most one row per calendar year to the slope.  Businesses with fewer than
    ``min_years`` dated years get no slope.
    """
    yearly = yearly_business_sentiment(reviews, lexicon, stopwords).where(F.col("year").isNotNull())
    mean = (F.col("sentiment") / F.col("n_reviews")).alias("mean")
    per = yearly.select("business_id", F.col("year").cast("double").alias("year"), mean)
    agg = per.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.regr_slope("mean", "year").alias("slope"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
    )
    return agg.select(
        "business_id",
        "n_years",
        "first_year",
        "last_year",
        F.when(F.col("n_years") >= min_years, F.col("slope")).cast("double").alias("slope"),
    )


def category_label_sentiment(
    reviews: DataFrame, businesses: DataFrame, lexicon: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Businesses, review rows and sentiment per single category label.

    A categories string such as ``Pizza, Bars`` holds the labels ``Pizza`` and
    ``Bars``; each label is trimmed, empty ones are dropped and a business
    counts once per distinct label.  Businesses without reviews count with 0
    reviews.  Per-business totals are joined to the (small) label rows, so
    the reviews are never multiplied by their business's label count.
    """
    labels = businesses.select(
        "business_id",
        F.explode_outer(F.array_distinct(F.transform(F.split("categories", ","), lambda x: F.trim(x)))).alias("label"),
    ).where(F.col("label").isNotNull() & (F.col("label") != ""))
    totals = sentiment_totals(reviews, lexicon, stopwords, ["business_id"])
    joined = labels.join(totals, "business_id", "left")
    return joined.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("bigint").alias("n_reviews"),
        F.coalesce(F.sum("sentiment"), F.lit(0)).cast("bigint").alias("sentiment"),
    )

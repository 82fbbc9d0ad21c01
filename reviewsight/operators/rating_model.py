"""Predict a business's star rating from the texts of its reviews.

Features are lexicon figures folded per review and then per business (mean
sentiment, positive and negative weight per token, shares of positive and
negative reviews, review volume), so a business of any size becomes one
fixed-width row.  A Spark ML linear regression is fitted on the training
businesses; its predictions are clipped to the 1-5 star range.

The split is by business id in binary order: the first floor(4n/5) labelled
businesses train, the rest are held out, and held-out stars are never seen by
the fit.  Positions come from a distributed sort, not from a single-partition
window.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsight.operators.ranking import with_position
from reviewsight.operators.sentiment import scored_token_rows

FEATURES = [
    "mean_sentiment",
    "pos_per_token",
    "neg_per_token",
    "share_positive",
    "share_negative",
    "log_reviews",
    "mean_tokens",
]


def business_text_features(reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """One row of lexicon features per reviewed business."""
    keyed = reviews.select(
        F.monotonically_increasing_id().alias("_row"), "business_id", "review_text"
    )
    scored = scored_token_rows(keyed, lexicon, stopwords, ["_row", "business_id"])
    score = F.coalesce(F.col("score"), F.lit(0))
    # A review's tokens never leave its partition, so this fold is complete before the exchange.
    per_review = scored.groupBy("_row", "business_id").agg(
        F.sum(score).alias("s"),
        F.sum(F.when(score > 0, score).otherwise(0)).alias("pos"),
        F.sum(F.when(score < 0, -score).otherwise(0)).alias("neg"),
        F.count("word").alias("tokens"),
    )
    per_business = per_review.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("s").alias("mean_sentiment"),
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        F.sum("tokens").alias("tokens"),
        F.avg((F.col("s") > 0).cast("double")).alias("share_positive"),
        F.avg((F.col("s") < 0).cast("double")).alias("share_negative"),
    )
    tokens = F.greatest(F.col("tokens"), F.lit(1))
    return per_business.select(
        "business_id",
        F.col("mean_sentiment").cast("double"),
        (F.col("pos") / tokens).alias("pos_per_token"),
        (F.col("neg") / tokens).alias("neg_per_token"),
        "share_positive",
        "share_negative",
        F.log1p("n").alias("log_reviews"),
        (F.col("tokens") / F.col("n")).alias("mean_tokens"),
    )


def split_labelled(features: DataFrame, businesses: DataFrame, train_share: tuple[int, int] = (4, 5)):
    """``(train, held_out)``: labelled businesses split by id position.

    Labelled means non-NULL stars and at least one review.  The first
    ``floor(n * 4 / 5)`` ids in binary order train.
    """
    labelled = features.join(
        businesses.where(F.col("stars").isNotNull()).select("business_id", "stars"), "business_id"
    )
    positioned = with_position(labelled.orderBy("business_id"), "_pos")
    n = positioned.count()
    cut = (n * train_share[0]) // train_share[1]
    return positioned.where(F.col("_pos") < cut), positioned.where(F.col("_pos") >= cut)


def star_rating_from_text(
    reviews: DataFrame, businesses: DataFrame, lexicon: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Predicted stars (1.0 to 5.0) of every held-out business."""
    features = business_text_features(reviews, lexicon, stopwords)
    train, held_out = split_labelled(features, businesses)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    model = LinearRegression(featuresCol="features", labelCol="stars", regParam=0.01, elasticNetParam=0.0).fit(
        assembler.transform(train)
    )
    predicted = model.transform(assembler.transform(held_out.drop("stars")))
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0))
    return predicted.select("business_id", clipped.cast("double").alias("predicted_stars"))

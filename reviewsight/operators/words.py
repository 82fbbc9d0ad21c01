"""What the words of reviews say about businesses: distinctive words and candidates for the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewsight.functions.text import base64_text, review_tokens
from reviewsight.operators.tokens import stopword_set
from reviewsight.settings import durable, small_side


def review_words(reviews: DataFrame, ignored: DataFrame) -> DataFrame:
    """``business_id`` and ``word``, once per review row and distinct token that ``ignored`` does not list."""
    tokenized = reviews.select(
        "business_id", F.array_distinct(review_tokens(base64_text("review_text"))).alias("words")
    )
    # The outer form keeps the optimizer from tokenising a second time for a size() filter.
    rows = tokenized.select("business_id", F.explode_outer("words").alias("word")).where(F.col("word").isNotNull())
    return rows.join(small_side(ignored), "word", "left_anti")


def distinctive_business_words(reviews: DataFrame, stopwords: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each business that few other businesses share, ranked from 1.

    A word scores the number of the business's review rows that hold it times
    ``ln(N / n)``, where ``n`` of all ``N`` reviewed businesses have the word.
    Ties go to the lesser word.  A business without words has no row.

    Texts are tokenised once: the counts per business and word are kept, and
    both the number of businesses per word and the ranking start from them.
    """
    counts = durable(
        review_words(reviews, stopword_set(stopwords))
        .groupBy("business_id", "word")
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    )
    n_businesses = reviews.agg(F.count_distinct("business_id")).first()[0]
    spreads = counts.groupBy("word").agg(F.ln(F.lit(n_businesses) / F.count(F.lit(1))).alias("weight"))
    scored = counts.join(spreads, "word").select(
        "business_id", "word", "n_reviews", F.round(F.col("n_reviews") * F.col("weight"), 6).alias("score")
    )
    best_first = Window.partitionBy("business_id").orderBy(F.col("score").desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("business_id", "rank", "word", "n_reviews", "score")


def lexicon_candidates(
    reviews: DataFrame, businesses: DataFrame, lexicon: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Words missing from both word lists, with the mean stars of the businesses whose reviews use them.

    Each rated business counts once per word, however often it is reviewed.
    Words are folded per business before stars are looked up, so a busy
    business brings each word to the join once.
    """
    listed = lexicon.select("word").union(stopwords.select("word")).where(F.col("word").isNotNull()).distinct()
    used = review_words(reviews, listed).distinct()
    rated = businesses.where(F.col("stars").isNotNull()).select("business_id", "stars")
    return (
        used.join(small_side(rated), "business_id")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_businesses"), F.avg("stars").alias("avg_stars"))
    )


# DuckDB statements over the table views and ``review_words`` (business_id,
# words: the distinct tokens of a review row), stating the same results.
DISTINCTIVE_BUSINESS_WORDS_SQL = """
WITH counts AS (
  SELECT business_id, word, count(*) AS n_reviews
  FROM (SELECT business_id, unnest(words) AS word FROM review_words)
  WHERE word NOT IN (SELECT word FROM stopwords)
  GROUP BY ALL
),
scored AS (
  SELECT *, round(n_reviews * ln((SELECT count(DISTINCT business_id) FROM reviews)
                                 / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts
)
SELECT business_id, (row_number() OVER (PARTITION BY business_id ORDER BY score DESC, word))::INTEGER AS rank,
       word, n_reviews, score
FROM scored
QUALIFY rank <= 10
"""

LEXICON_CANDIDATES_SQL = """
SELECT word, count(*) AS n_businesses, avg(stars) AS avg_stars
FROM (SELECT DISTINCT business_id, unnest(words) AS word FROM review_words)
JOIN businesses USING (business_id)
WHERE stars IS NOT NULL
  AND word NOT IN (SELECT word FROM lexicon) AND word NOT IN (SELECT word FROM stopwords)
GROUP BY word
"""

"""Token-level operators: token lists, one row per token, stop words and lexicon lookups.

Word lists are small dimension tables.  They are joined to token rows by a
broadcast hash join when their size is checked small (``small_side``), so
token rows are never shuffled; above the bound the join falls back to a
shuffle join that adaptive execution can split when a word is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsight.functions.text import base64_text, review_tokens
from reviewsight.settings import small_side


def stopword_set(stopwords: DataFrame) -> DataFrame:
    """Distinct stop words, exactly as stored (no trimming or case folding)."""
    return stopwords.select("word").where(F.col("word").isNotNull()).distinct()


def lexicon_pairs(lexicon: DataFrame) -> DataFrame:
    """Distinct ``(word, score)`` pairs; identical repeated rows count once."""
    return lexicon.select("word", "score").where(F.col("word").isNotNull()).distinct()


def scoring_side(lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """The scoring lexicon, broadcast when the raw lexicon is checked small."""
    return small_side(scoring_lexicon(lexicon, stopwords), bound_by=lexicon)


def stopword_side(stopwords: DataFrame) -> DataFrame:
    """The stop-word set, broadcast when the raw list is checked small."""
    return small_side(stopword_set(stopwords), bound_by=stopwords)


def scoring_lexicon(lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Lexicon entries a token can score with: the lexicon minus stop words.

    Removing stop words from the lexicon once gives the same scores as
    removing them from every review, and keeps reviews made only of stop
    words alive with a score of 0.
    """
    return lexicon_pairs(lexicon).join(stopword_set(stopwords), "word", "left_anti")


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """``review_id``, ``business_id`` and the token list of every review row."""
    return reviews.select(
        "review_id", "business_id", review_tokens(base64_text("review_text")).alias("tokens")
    )


def token_rows(reviews: DataFrame, keys: list[str] | None = None, outer: bool = False) -> DataFrame:
    """One row per token occurrence: ``keys``, ``pos`` (0-based) and ``word``.

    With ``outer`` a review without tokens (or with NULL text) keeps one row
    whose ``pos`` and ``word`` are NULL, so review-level counts stay whole.
    """
    keys = keys or ["review_id", "business_id"]
    with_tokens = reviews.select(
        *keys, review_tokens(base64_text("review_text")).alias("tokens")
    )
    # The outer form keeps the optimizer from inferring a size() filter on the
    # token list, which it would evaluate a second time in the scan.
    rows = with_tokens.select(*keys, F.posexplode_outer("tokens").alias("pos", "word"))
    return rows if outer else rows.where(F.col("word").isNotNull())


def explode_tokens(reviews: DataFrame) -> DataFrame:
    """One row per token occurrence with its review, business and position."""
    return token_rows(reviews)


def drop_stopword_rows(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drop token rows whose word is a stop word (exact match), by anti-join."""
    kept = tokens.join(stopword_side(stopwords), "word", "left_anti")
    return kept.select(*tokens.columns)


def remove_stopwords(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Token lists without stop words, keeping order, repeats and empty lists.

    The stop words, a short fixed list, reach every row as one array, so no
    token is shuffled.
    """
    tokenized = reviews.select(
        "review_id", "business_id", review_tokens(base64_text("review_text")).alias("tokens")
    )
    stop = stopword_set(stopwords).agg(F.collect_set("word")).scalar()
    listed = tokenized.withColumn("_stop", stop)
    return listed.select(
        "review_id", "business_id", F.filter("tokens", lambda t: ~F.array_contains("_stop", t)).alias("tokens")
    )


def match_lexicon(reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Token rows whose word is a non-stop lexicon word, with its score."""
    tokens = token_rows(reviews)
    scored = tokens.join(scoring_side(lexicon, stopwords), "word", "inner")
    return scored.select("review_id", "business_id", "pos", "word", "score")


def score_words(reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Every non-stop token row with its lexicon score, 0 for unknown words."""
    tokens = drop_stopword_rows(token_rows(reviews), stopwords)
    scored = tokens.join(small_side(lexicon_pairs(lexicon), bound_by=lexicon), "word", "left")
    return scored.select(
        "review_id", "business_id", "pos", "word", F.coalesce("score", F.lit(0)).alias("score")
    )


def token_frequencies(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Occurrences and number of review rows of every non-stop token.

    Each review emits one row per occurrence and one per distinct word
    (``array_distinct``), told apart by their position, so ``n_reviews``
    needs no per-review shuffle; the partial aggregate folds both before the
    exchange on ``word``.
    """
    tokenized = reviews.select(
        review_tokens(base64_text("review_text")).alias("t")
    )
    listed = tokenized.select(
        F.concat("t", F.array_distinct("t")).alias("both"), F.size("t").alias("n")
    )
    # Positions below n are occurrences; the rest are the review's distinct words.
    exploded = listed.select("n", F.posexplode_outer("both").alias("pos", "word")).where(F.col("word").isNotNull())
    rows = exploded.select(
        "word",
        (F.col("pos") < F.col("n")).cast("int").alias("occ"),
        (F.col("pos") >= F.col("n")).cast("int").alias("rev"),
    )
    kept = rows.join(stopword_side(stopwords), "word", "left_anti")
    return kept.groupBy("word").agg(
        F.sum("occ").cast("bigint").alias("n_occurrences"),
        F.sum("rev").cast("bigint").alias("n_reviews"),
    )


# DuckDB statements over the word-list views, stating the same results.
LOAD_STOPWORDS_SQL = "SELECT DISTINCT word FROM stopwords"

LOAD_LEXICON_SQL = "SELECT DISTINCT word, score FROM lexicon"

"""Reviews that nearly repeat the text of another user's review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsight.functions.text import base64_text, review_tokens
from reviewsight.settings import durable

PHRASE_WORDS = 5
MIN_PERCENT = 80


def phrase_hashes(tokens: str) -> Column:
    """Sorted hashes of the distinct runs of ``PHRASE_WORDS`` tokens; null for shorter lists."""
    starts = F.sequence(F.lit(1), F.size(tokens) - PHRASE_WORDS + 1)
    phrases = F.transform(starts, lambda start: F.xxhash64(F.slice(tokens, start, F.lit(PHRASE_WORDS))))
    return F.when(F.size(tokens) >= PHRASE_WORDS, F.array_sort(F.array_distinct(phrases)))


def similar_texts(texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different ``text_id`` whose ``phrases`` are similar, in both directions.

    Phrases are ordered by rarity.  Two texts of the required similarity have
    one of their first phrases in common, about a fifth of each, so only
    those are joined: wording that very many reviews share hardly ever
    brings two of them together.
    """
    listed = texts.select("text_id", F.explode("phrases").alias("phrase"))
    shared = listed.groupBy("phrase").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") > 1)
    # Phrases of a single text come first in the order and lead to no other text.
    found = listed.join(shared, "phrase").groupBy("text_id").agg(
        F.array_sort(F.collect_list(F.struct("texts", "phrase"))).alias("common")
    )
    n = F.size("phrases")
    alone = n - F.size("common")
    first = n - F.ceil(n * MIN_PERCENT / 100).cast("int") + 1 - alone
    keys = durable(
        texts.join(found, "text_id")
        .where(first > 0)
        .select("text_id", n.alias("n"), F.explode(F.slice("common", F.lit(1), first)["phrase"]).alias("phrase"))
    )
    a, b = keys.alias("a"), keys.alias("b")
    close_in_size = 100 * F.least("a.n", "b.n") >= MIN_PERCENT * F.greatest("a.n", "b.n")
    pairs = (
        a.join(b, (F.col("a.phrase") == F.col("b.phrase")) & (F.col("a.text_id") < F.col("b.text_id")) & close_in_size)
        .select(F.col("a.text_id").alias("a"), F.col("b.text_id").alias("b"))
        .distinct()
    )
    common = F.size(F.array_intersect("phrases_a", "phrases_b"))
    either = F.size("phrases_a") + F.size("phrases_b") - common
    similar = (
        pairs.join(texts.select(F.col("text_id").alias("a"), F.col("phrases").alias("phrases_a")), "a")
        .join(texts.select(F.col("text_id").alias("b"), F.col("phrases").alias("phrases_b")), "b")
        .where(100 * common >= MIN_PERCENT * either)
    )
    return similar.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).select("col.*")


def near_duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a near copy by someone else, and how many other users have one.

    Texts are similar when at least 80% of the five-word phrases of either
    are in both.  Equal phrase sets are one text, so a text that thousands of
    users post is compared once and its users are counted, not paired.  An
    edited review counts by the version with the most other users.
    """
    # Unpacking one-element arrays keeps the optimizer from repeating the work inside for every later use.
    tokenized = reviews.select(
        "review_id", "user_id", F.explode_outer(F.array(review_tokens(base64_text("review_text")))).alias("tokens")
    )
    rows = tokenized.select("review_id", "user_id", F.explode_outer(F.array(phrase_hashes("tokens"))).alias("phrases"))
    rows = durable(rows.where("phrases is not null").withColumn("text_id", F.xxhash64("phrases")))
    texts = durable(rows.groupBy("text_id").agg(F.first("phrases").alias("phrases")))
    users = rows.select("text_id", "user_id").distinct()
    links = durable(similar_texts(texts))
    linked = links.join(users, links["b"] == users["text_id"]).select(F.col("a").alias("text_id"), "user_id")
    counted = (
        linked.union(users)
        .distinct()
        .groupBy("text_id")
        .agg((F.count(F.lit(1)) - 1).alias("n_users"))
        .where("n_users > 0")
    )
    keys = rows.select("review_id", "user_id", "text_id")
    return keys.join(counted, "text_id").groupBy("review_id", "user_id").agg(F.max("n_users").alias("n_users"))

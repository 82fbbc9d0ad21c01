"""Full-text search over reviews: an index stored once, and ranked answers from it.

The index is a folder with four tables.  ``postings`` has lists of the
reviews that hold a word, in folders by a hash of the word; a search reads
only the folders of its own words.  ``words`` has the number of reviews per
word, ``reviews`` the id and length of each numbered review, and
``collection`` the number and mean length of all reviews.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewsight.functions.text import base64_text, review_tokens
from reviewsight.llm.storage import Scratch
from reviewsight.settings import small_side

#: Folders that the words are dealt to; a search for few words opens few of them.
BUCKETS = 64

LISTS = "word string, review array<bigint>, n array<int>, length array<int>"
POSTINGS = f"{LISTS}, bucket int"
WORDS = "word string, n_reviews bigint"
REVIEWS = "review bigint, review_id string, length int"
COLLECTION = "n_reviews bigint, mean_length double"
ARROW_LISTS = pa.schema({"word": pa.string(), "review": pa.list_(pa.int64()), "n": pa.list_(pa.int32()), "length": pa.list_(pa.int32())})


def bucket(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def read(spark: SparkSession, index_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(posixpath.join(index_dir, name))


def posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of some reviews: their numbers, how often each one has the word, and their lengths."""
    for batch in batches:
        tokens, numbers = batch["tokens"], batch["review"].to_numpy()
        if not len(numbers):
            continue
        lengths = tokens.value_lengths().to_numpy()
        words = tokens.flatten().dictionary_encode()
        row = np.repeat(np.arange(len(numbers)), lengths)
        found, n = np.unique(words.indices.to_numpy().astype(np.int64) * len(numbers) + row, return_counts=True)
        word, row = np.divmod(found, len(numbers))
        until = np.searchsorted(word, np.arange(len(words.dictionary) + 1)).astype(np.int32)
        lists = [
            pa.ListArray.from_arrays(until, pa.array(values, field.type.value_type))
            for values, field in zip((numbers[row], n, lengths[row]), list(ARROW_LISTS)[1:])
        ]
        yield pa.RecordBatch.from_arrays([words.dictionary.cast(pa.string()), *lists], schema=ARROW_LISTS)


def build_index(reviews: DataFrame, index_dir: str) -> None:
    """Write the index of ``reviews`` into the new folder ``index_dir``.

    A review that was delivered several times with one text is indexed once;
    another text under the same id is a review of its own.  Reviews without a
    word are left out.
    """
    spark = reviews.sparkSession
    texts = reviews.select("review_id", base64_text("review_text").alias("text")).where("text is not null")
    texts = texts.withColumn("version", F.sha2("text", 256)).dropDuplicates(["review_id", "version"])
    # Numbers follow the order of the ids, so a search can break ties without them.
    ordered = texts.orderBy("review_id", "version").select(
        F.monotonically_increasing_id().alias("review"), "review_id", review_tokens("text").alias("tokens")
    )
    with Scratch(spark, "review-words") as scratch:
        tokens = scratch.keep(ordered).where(F.size("tokens") > 0)
        tokens.select("review", "review_id", F.size("tokens").alias("length")).write.parquet(posixpath.join(index_dir, "reviews"))
        lists = tokens.select("review", "tokens").mapInArrow(posting_lists, LISTS).withColumn("bucket", bucket("word"))
        # A word of very many reviews is cut into ranges of reviews.
        placed = lists.repartitionByRange("bucket", "word", F.col("review")[0])
        placed.sortWithinPartitions("bucket", "word").write.partitionBy("bucket").parquet(posixpath.join(index_dir, "postings"))

    found = read(spark, index_dir, "postings", POSTINGS).groupBy("word").agg(F.sum(F.size("review")).alias("n_reviews"))
    found.write.parquet(posixpath.join(index_dir, "words"))
    size = read(spark, index_dir, "reviews", REVIEWS).agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("length").alias("mean_length"))
    size.write.parquet(posixpath.join(index_dir, "collection"))


def search(spark: SparkSession, index_dir: str, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best reviews for each text in the column ``query``: ``query``, ``rank``, ``review_id``, ``score``.

    Texts are cut into words like reviews are.  A review scores for each
    distinct word of the query that it has: more for words that few reviews
    have, more if it repeats the word, less if it is long (BM25 with k1 = 1.2
    and b = 0.75).  Ties go to the lesser review id.  A query without a known
    word has no rows.  Review texts are not read.
    """
    distinct = queries.select("query").where("query is not null").distinct()
    asked = distinct.select("query", F.explode(F.array_distinct(review_tokens("query"))).alias("word"))
    asked = asked.join(read(spark, index_dir, "words", WORDS), "word")
    one_row = read(spark, index_dir, "collection", COLLECTION).select(F.col("n_reviews").alias("n_all"), "mean_length")
    asked = asked.crossJoin(F.broadcast(one_row))
    rarity = F.log(1 + (F.col("n_all") - F.col("n_reviews") + 0.5) / (F.col("n_reviews") + 0.5))
    asked = asked.select("query", "word", rarity.alias("rarity"), "mean_length")
    buckets = [row.bucket for row in asked.select(bucket("word").alias("bucket")).distinct().collect()]
    postings = read(spark, index_dir, "postings", POSTINGS).where(F.col("bucket").isin(buckets))
    found = postings.join(small_side(asked), "word").select(
        "query", "rarity", "mean_length", F.inline(F.arrays_zip("review", "n", "length"))
    )
    n, length = F.col("n"), F.col("length") / F.col("mean_length")
    scored = found.groupBy("query", "review").agg(
        F.round(F.sum(F.col("rarity") * 2.2 * n / (n + 0.3 + 0.9 * length)), 6).alias("score")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "review")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(read(spark, index_dir, "reviews", REVIEWS), "review").select("query", "rank", "review_id", "score")

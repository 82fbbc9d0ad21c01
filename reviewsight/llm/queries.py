"""The text-corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one row per document,
page or vector.  Texts and token lists are condensed to counts and SHA-256
digests, which makes results easy to compare between runs and systems.
"""

from __future__ import annotations

import hashlib
import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsight.llm import (
    bpe,
    collocations,
    embedding_dedup,
    jaccard_join,
    mixing,
    personal_data,
    quality_rules,
    repeated_phrases,
    secrets,
    sentence_pieces,
    toxicity,
    url_filter,
)

VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def vocabulary_path(name: str = VOCABULARY) -> str:
    """A vocabulary file in the folder named by the environment variable ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each text, with digests of its token ids and of the decoded text."""
    encode, decode = bpe.codec(spark, vocabulary_path())
    encoded = table(spark, data_dir, "documents").select("doc_id", encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        bpe.token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        sha256(decode(F.col("ids"))).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each text and whether it is kept."""
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", quality_rules.quality_report(docs).alias("report")).select("doc_id", "report.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each text; a fifth of the documents is held out from learning."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = table(spark, data_dir, "labels").where(~held_out)
    score = toxicity.toxicity(toxicity.fit(docs.where(~held_out), labels))
    return docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def mix_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's target."""
    return mixing.mix_report(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, matching rule and verdict of each page's URL."""
    return url_filter.filter_urls(table(spark, data_dir, "pages"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def span_digests(docs: DataFrame, spans: Column, certain: tuple[str, ...]) -> DataFrame:
    """Counts of the ``certain`` kinds, the digest of their spans, and the list of all spans."""
    found = docs.select("doc_id", spans.alias("found"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in certain]
    return found.select("doc_id", *counts, sha256(span_list(of(*certain))).alias("base_sha256"), span_list(F.col("found")).alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in each text."""
    docs = table(spark, data_dir, "documents")
    return span_digests(docs, personal_data.personal_data(F.col("text")), personal_data.CERTAIN)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of credentials and keys in each text."""
    docs = table(spark, data_dir, "documents")
    return span_digests(docs, secrets.secrets(F.col("text"), secrets.common_words(docs)), secrets.CERTAIN)


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of texts with 85% of their four-word shingles in common."""
    return jaccard_join.similar_documents(table(spark, data_dir, "documents"), size=4, percent=85)


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings under one label."""
    return embedding_dedup.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def phrase_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each text that lie in passages of earlier documents, and the digest of what is left."""
    left = repeated_phrases.without_repeated_phrases(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", sha256(F.col("kept")).alias("kept_sha256"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece token count of each text, with digests of its ids and of the decoded text."""
    path = vocabulary_path(PIECE_MODEL)
    _, decode = sentence_pieces.codec(spark, path)
    encoded = sentence_pieces.encode_documents(table(spark, data_dir, "documents"), path)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256(sentence_pieces.id_list(F.col("ids"))).alias("ids_sha256"),
        sha256(decode(F.col("ids"))).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of two or three words in each language."""
    return collocations.collocations(table(spark, data_dir, "documents"))

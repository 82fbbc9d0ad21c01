"""Turns raw documents into token ids for training, stage by stage.

``STAGES`` lists ``(name, function)``; a function takes ``(spark, docs,
data_dir)`` and returns the documents for the next stage, the last one the
token ids.  Every stage reads what the one before has written.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from reviewsight.llm import bpe, jaccard_join, mixing, personal_data, quality_rules
from reviewsight.llm.queries import vocabulary_path
from reviewsight.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return quality_rules.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80% of its five-word shingles."""
    return jaccard_join.without_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind; ``n_chars`` follows the new text."""
    return personal_data.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes documents as often as the target weights of their sources ask for."""
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document of the mix."""
    return bpe.encode_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(posixpath.join(data_dir, "documents.parquet"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)

"""Readers for delimited text files and word lists.

Two readings of a delimited file are offered.  ``scan_positional`` binds
fields by position to a declared schema and keeps quote characters as data;
``scan_named`` takes names from the header and applies standard CSV quoting.
Both drop one header line per file and read missing or empty fields as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewsight.operators.tokens import lexicon_pairs, stopword_set
from reviewsight.sources.tables import LEXICON_SCHEMA, REVIEWS_SCHEMA


def scan_positional(
    spark: SparkSession, path: str, schema: StructType = REVIEWS_SCHEMA, sep: str = "\t"
) -> DataFrame:
    """Read ``sep``-separated lines, binding fields by position to ``schema``.

    Quoting is switched off, so a double quote is ordinary data.  The schema is
    declared, never inferred, and header names are not checked against it.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", True)
        .option("enforceSchema", True)
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def scan_named(spark: SparkSession, path: str, sep: str = "\t", multi_line: bool = True) -> DataFrame:
    """Read a delimited file whose header names the columns; every column as text.

    Double quotes enclose fields holding the separator, a quote or a line
    break, and a doubled quote inside them is one quote character.  A file
    whose fields hold no line breaks is read by several tasks with
    ``multi_line=False``.
    """
    return (
        spark.read.option("sep", sep)
        .option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def load_stopwords(stopwords: DataFrame) -> DataFrame:
    """The stop-word set: distinct words exactly as stored."""
    return stopword_set(stopwords)


def read_stopwords_file(spark: SparkSession, path: str) -> DataFrame:
    """Stop words from a text file with one word per line."""
    return load_stopwords(spark.read.text(path).select(F.col("value").alias("word")))


def load_lexicon(lexicon: DataFrame) -> DataFrame:
    """Distinct ``(word, score)`` pairs; a word with two scores fails the job.

    The check groups by word, so it is one partial aggregate and a shuffle of
    at most one row per word and task; only the first conflicting word is
    brought to the driver for the error message.
    """
    pairs = lexicon_pairs(lexicon)
    conflicts = (
        pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).collect()
    )
    if conflicts:
        raise ValueError(f"lexicon word {conflicts[0]['word']!r} has conflicting scores")
    return pairs


def read_lexicon_file(spark: SparkSession, path: str) -> DataFrame:
    """A lexicon from a tab-separated ``word<TAB>score`` file without header."""
    raw = (
        spark.read.schema(LEXICON_SCHEMA)
        .option("sep", "\t")
        .option("header", False)
        .option("quote", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return load_lexicon(raw)

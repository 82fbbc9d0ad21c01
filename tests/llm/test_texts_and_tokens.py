"""Token ids against the ``tokenizers`` library, and text columns with odd rows."""

from __future__ import annotations

import os
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewsight.llm import bpe
from reviewsight.llm.queries import vocabulary_path
from reviewsight.llm.texts import text_function, word_bytes, words

TEXTS = [
    "",
    " \n\t",
    "Hello, world! It's 2024 -- they'LL see.",
    "naïve café é ÀÉ ΑΣ ΑΣΑ İ",
    "<|endoftext|>in the<|startoftext|>middle",
    "x" * 4_000 + " " + "abc" * 700,
    "one two\x85three\x1cfour",
    "word " * 3_000,
    "\U0001f600\U0001f600 $$$###",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


def test_ids_and_decoding_match_the_library(spark, library):
    encode, decode = bpe.codec(spark, vocabulary_path())
    docs = spark.createDataFrame([*enumerate(TEXTS), (99, None)], "doc_id long, text string")
    rows = docs.select("text", encode(F.col("text")).alias("ids"))
    rows = rows.select("text", "ids", bpe.token_count(F.col("ids")).alias("n"), decode(F.col("ids")).alias("decoded"))
    for row in rows.collect():
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert bytes(row.ids) == array("I", expected).tobytes()
        assert row.n == len(expected)
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_sample_documents_match_the_library(spark, library, data_dir):
    encode, _ = bpe.codec(spark, vocabulary_path())
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for row in docs.select("text", encode(F.col("text")).alias("ids")).collect():
        assert bytes(row.ids) == array("I", library.encode(row.text or "", add_special_tokens=False).ids).tobytes()


def test_long_words_merge_like_short_ones():
    with open(vocabulary_path(), encoding="utf-8") as file:
        encoder = bpe.WordEncoder(file.read())
    for word in (b"thethethe" * 5, b"aaaaaaaa", b"internationalization"):
        parts = [*map(encoder.inner.__getitem__, word[:-1]), encoder.last[word[-1]]]
        assert encoder.merge_long(parts) == encoder.merge(word)


def test_words_are_cut_at_six_characters_only():
    text = "a b c\x0bd\x1ce f\rg"
    assert words(text) == ["a b", "c", "d\x1ce f", "g"]
    assert [w.decode() for w in word_bytes(text)] == words(text)
    assert words(None) == word_bytes(None) == []


def test_text_function_on_empty_table_and_many_rows(spark):
    size = text_function(lambda: lambda t: len(t or ""), "long")
    assert spark.createDataFrame([], "text string").select(size(F.col("text"))).collect() == []
    rows = spark.range(1_000).select("id", F.repeat(F.lit("x"), F.col("id").cast("int")).alias("text"))
    assert rows.where(size(F.col("text")) != F.col("id")).count() == 0

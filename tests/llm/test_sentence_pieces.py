"""SentencePiece ids against the library itself, on odd texts and on the sample documents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reviewsight.llm import sentence_pieces
from reviewsight.llm.queries import PIECE_MODEL, vocabulary_path

TEXTS = [
    None,
    "",
    " ",
    "   ",
    " two  spaces   and more    ",
    "a▁mark ▁ in the text▁",
    "tab\tline\nfeed\r\x00 <s> </s> <unk> <0x0A>",
    "naïve 日本語 😀😀 　wide",
    "x" * 30_000,
    "word " * 5_000,
    "word " * 5_000,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL))


def test_ids_and_decoding_match_the_library(spark, library):
    encode, decode = sentence_pieces.codec(spark, vocabulary_path(PIECE_MODEL))
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")
    rows = docs.select("text", encode(F.col("text")).alias("ids"))
    for row in rows.select("text", "ids", decode(F.col("ids")).alias("decoded")).collect():
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == library.decode(row.ids)


def test_sample_documents_match_the_library(spark, library, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    found = sentence_pieces.encode_documents(docs, vocabulary_path(PIECE_MODEL)).collect()
    texts = {row.doc_id: row.text for row in docs.select("doc_id", "text").collect()}
    assert len(found) == docs.count()
    assert all(row.ids == library.encode(texts[row.doc_id] or "") for row in found)


def test_a_full_table_starts_over(spark, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "TABLE_BYTES", 1_000)
    with open(vocabulary_path(PIECE_MODEL), "rb") as file:
        table = sentence_pieces.WordTable(file.read())
    texts = [f"some words{i} here" for i in range(50)]
    assert [ids.tolist() for text in texts for ids in table.encode([text])] == table.model.encode(texts)
    assert len(table.ids) < 50


def test_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], "doc_id long, text string, ids string")
    path = vocabulary_path(PIECE_MODEL)
    assert len(sentence_pieces.encode_documents(docs, path).first().ids) == 2
    assert sentence_pieces.encode_documents(docs.where("false"), path).count() == 0

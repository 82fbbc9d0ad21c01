"""Collocations against a count of every phrase of the same texts."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from functools import partial

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from reviewsight.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(rows: list[tuple[str | None, str | None]], least: int, longest: int, top: int) -> list[tuple]:
    """The same result from one table of all phrases per language."""
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(piece)
            for size in range(1, longest + 1):
                found[lang].update(tuple(piece[i : i + size]) for i in range(len(piece) - size + 1))
    result = []
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {
            p[i : i + size]
            for p, a in candidates.items()
            for size in range(2, len(p))
            for i in range(len(p) - size + 1)
            if 100 * a >= 50 * f[p[i : i + size]]
        }
        ranked = []
        for p in candidates.keys() - inner:
            a = f[p]
            score, cut = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


def same(docs, least: int = 10, longest: int = 3, top: int = 2_000) -> list[tuple]:
    rows = sorted(map(tuple, collocations.collocations(docs, least, longest, top).collect()))
    assert rows == counted(docs.select("lang", "text").collect(), least, longest, top)
    return rows


def test_sample_documents(spark, data_dir):
    assert same(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))


@pytest.mark.parametrize("longest", [2, 5])
def test_odd_texts_in_small_blocks(spark, monkeypatch, longest):
    # Made-up texts: ties, overlaps, characters that are white space elsewhere, nulls, and a name the operator uses.
    texts = ["New York, new york! NEW YORK new", "a a a a a a", "a\tb\x0bc\x1cd e f É é", "", None, ". , ;", "x y z w v. x y z w v"]
    rows = [(lang, text, "x") for lang in ("en", "und", None) for text in texts * 2]
    docs = spark.createDataFrame(rows, "lang string, text string, phrase string")
    monkeypatch.setattr(collocations, "BLOCK_WORDS", 5)
    assert same(docs.coalesce(1), 2, longest, 7)


def test_phrases_counted_in_many_parts(spark, monkeypatch):
    # Made-up texts: every phrase is found in several blocks, and the languages share words.
    rows = [(lang, f"w{i} w{i * i % 7} w{i % 5}, é{i % 3} w{i % 5} w{i % 2}") for i in range(60) for lang in ("en", "a b\n", "é")]
    monkeypatch.setattr(collocations, "PART_BYTES", 100)
    assert same(spark.createDataFrame(rows, "lang string, text string").repartition(4), 3, 4)


def test_block_moves_one_row_per_part(spark):
    # Made-up text: 1,000 different words, none of them frequent.
    docs = spark.createDataFrame([("en", " ".join(f"w{i}" for i in range(1_000)))], "lang string, text string").coalesce(1)
    schema = from_arrow_schema(collocations.relation_of(collocations.WORD))
    rows = docs.mapInArrow(partial(collocations.word_blocks, parts=3), schema).collect()
    assert [row.part for row in rows] == [0, 1, 2]
    # The empty word counts all words of the language.
    assert sum(len(row.word.split(b"\n")) for row in rows) == 1_001


def test_products_beyond_64_bits(spark):
    phrases = [(["a", "b"], 3_000_000_000), (["a"], 5_000_000_000), (["b"], 7_000_000_001)]
    rows = [("en", words, f) for words, f in phrases]
    found = collocations.scored(spark.createDataFrame(rows, "lang string, words array<string>, f long")).first()
    assert found.score == 10**6 * 3_000_000_000**2 // (5_000_000_000 * 7_000_000_001)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations.collocations(spark.createDataFrame([("en", None)], "lang string, text string")).count() == 0

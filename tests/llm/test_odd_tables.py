"""Every corpus operator on empty tables, rows full of nulls, repeated rows, and columns with the names it uses itself."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewsight.llm import (
    bpe,
    embedding_dedup,
    jaccard_join,
    mixing,
    personal_data,
    quality_rules,
    repeated_phrases,
    toxicity,
    url_filter,
)
from reviewsight.llm.queries import vocabulary_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
OWN_NAMES = (
    "a", "b", "bin", "blocks", "cell", "component", "component_id", "confirmed", "copies", "count", "digest", "entry",
    "epochs", "family", "first", "found", "ids", "key", "last_key", "mix_choice", "mix_copy", "mix_source", "node",
    "of", "pack", "pairs", "part", "report", "result", "shared", "size", "starts", "target", "taken", "toxic",
)
STAGES = {
    "quality rules": quality_rules.keep_good_documents,
    "near duplicates": jaccard_join.without_near_duplicates,
    "personal data": personal_data.redact_documents,
    "mix": mixing.mix_documents,
}
OTHERS = {
    "mix report": mixing.mix_report,
    "phrases": repeated_phrases.without_repeated_phrases,
    "token ids": lambda docs: bpe.encode_documents(docs, vocabulary_path()),
    "toxicity": lambda docs: docs.select(
        "doc_id", toxicity.toxicity(toxicity.fit(docs, docs.select("doc_id", F.lit(1).alias("toxic"))))(F.col("text"))
    ),
}


def documents(spark):
    """Made-up documents: prose, a repeated row, an empty text and a row of nulls."""
    prose = " ".join(f"word{i * i}" for i in range(80))
    rows = [(1, prose, "en", "web", 5), (1, prose, "en", "web", 5), (2, "", "en", None, 0), (None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.mark.parametrize("name", [*STAGES, *OTHERS])
def test_clashing_names(spark, name):
    docs = documents(spark)
    wide = docs.withColumns({own: F.lit("x") for own in OWN_NAMES})
    operator = (STAGES | OTHERS)[name]
    found, plain = operator(wide), operator(docs)
    assert found.count() == plain.count()
    if name in STAGES:
        assert found.columns == wide.columns


def test_repeated_row_is_left_once(spark):
    kept = jaccard_join.without_near_duplicates(documents(spark))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2]


@pytest.mark.parametrize("name", [*STAGES, *OTHERS])
def test_empty_table(spark, name):
    assert (STAGES | OTHERS)[name](documents(spark).where("false")).count() == 0


def test_pages_and_vectors(spark):
    # Made-up pages and vectors.
    own = {name: F.lit("x") for name in ("a", "alias", "found", "host", "node", "reached", "cell", "home", "vector")}
    pages = spark.createDataFrame([(1, "http://a.org/x", None), (2, None, "<p>")], "page_id long, url string, html string")
    assert url_filter.filter_urls(pages.withColumns(own)).count() == 2
    assert url_filter.filter_urls(pages.where("false")).count() == 0
    vectors = spark.createDataFrame([(1, 1, [1.0, 0.0]), (2, 1, None)], "vec_id long, label int, embedding array<float>")
    assert embedding_dedup.near_duplicate_vectors(vectors.withColumns(own)).count() == 2
    assert embedding_dedup.near_duplicate_vectors(vectors.where("false")).count() == 0

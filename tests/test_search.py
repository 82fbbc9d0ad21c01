"""Searches against scores counted over all review texts."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

from reviewsight.plans import search as S
from reviewsight.sources import tables as tb
from tests import bruteforce as bf


def best(data_dir: str, queries: list[str], k: int = 10) -> dict[str, list[tuple[str, float]]]:
    texts = {(r["review_id"], bf.decode(r["review_text"])) for r in bf.rows(data_dir, "reviews")}
    docs = [(rid, Counter(words), len(words)) for rid, text in texts if (words := bf.tokens(text))]
    having = Counter(word for _, counts, _ in docs for word in counts)
    mean = sum(size for *_, size in docs) / len(docs)
    found = {}
    for query in queries:
        words = set(bf.tokens(query)) & having.keys()
        scored = []
        for rid, counts, size in docs:
            if words & counts.keys():
                score = sum(
                    math.log(1 + (len(docs) - having[w] + 0.5) / (having[w] + 0.5)) * 2.2 * n / (n + 0.3 + 0.9 * size / mean)
                    for w in words
                    if (n := counts[w])
                )
                scored.append((-round(score, 6), rid))
        if scored:
            found[query] = [(rid, -score) for score, rid in sorted(scored)[:k]]
    return found


def test_best_reviews(spark, data_dir, tmp_path):
    words = sorted({r["word"] for r in bf.rows(data_dir, "lexicon")})
    common = [w for w, _ in Counter(w for r in bf.scored_reviews(data_dir) for w in bf.tokens(r["text"]) or []).most_common(5)]
    queries = [*words[::25], *common, " ".join(common), f"{common[0]} {common[0].upper()}!", "", "nosuchword"]
    index = str(tmp_path / "index")
    S.build_index(tb.reviews(spark, data_dir), index)
    asked = spark.createDataFrame([(q,) for q in [*queries, None]], "query string")
    found: dict[str, list[tuple[str, float]]] = {}
    for row in sorted(S.search(spark, index, asked).collect()):
        found.setdefault(row.query, []).append((row.review_id, row.score))
        assert row.rank == len(found[row.query])
    expected = best(data_dir, queries)
    assert found.keys() == expected.keys()
    for query, rows in expected.items():
        assert [s for _, s in found[query]] == [s for _, s in rows]
        assert [rid for rid, _ in found[query]] == [rid for rid, _ in rows]


def test_a_search_reads_only_the_folders_of_its_words(spark, sf001, tmp_path):
    index = str(tmp_path / "index")
    S.build_index(tb.reviews(spark, sf001), index)
    word = max(spark.read.parquet(os.path.join(index, "words")).collect(), key=lambda r: r.n_reviews).word
    asked = spark.createDataFrame([(word,)], "query string")
    number = asked.select(S.bucket("query")).first()[0]
    plan = S.search(spark, index, asked)._jdf.queryExecution().toString()
    assert re.search(rf"PartitionFilters: \[isnotnull\(bucket#\d+\), \(bucket#\d+ = {number}\)\]", plan)


def test_no_reviews(spark, tmp_path):
    empty = spark.createDataFrame([("r", "u", "b", None, None)], tb.REVIEWS_SCHEMA)
    S.build_index(empty, str(tmp_path / "index"))
    assert S.search(spark, str(tmp_path / "index"), spark.createDataFrame([("a",)], "query string")).count() == 0


def test_postings_are_stored_as_lists(spark, sf001, tmp_path):
    """A word has one row for many reviews, and no posting repeats the id of its review."""
    index = str(tmp_path / "index")
    S.build_index(tb.reviews(spark, sf001), index)
    postings = spark.read.parquet(os.path.join(index, "postings"))
    assert "review_id" not in postings.columns
    most = max(spark.read.parquet(os.path.join(index, "words")).collect(), key=lambda r: r.n_reviews)
    lists = [r.review for r in postings.where(postings.word == most.word).collect()]
    assert len(lists) * 10 < sum(map(len, lists)) == most.n_reviews

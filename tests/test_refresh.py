"""Deliveries folded into stored reviews: edits, moves between businesses, repeats."""

from __future__ import annotations

import base64
import os

from reviewsight.plans import refresh

REVIEW = "review_id string, user_id string, business_id string, review_text string, review_date string"


def review(review_id, business, text, date):
    return review_id, "u", business, base64.b64encode(text.encode()).decode(), date


def test_refresh(spark, tmp_out):
    # Made-up reviews and word lists.
    lexicon = spark.createDataFrame([("good", 3), ("bad", -3), ("fine", 1)], "word string, score int")
    stopwords = spark.createDataFrame([("fine",)], "word string")

    def deliver(*rows):
        found = refresh.refresh_reviews(spark, tmp_out, spark.createDataFrame(rows, REVIEW), lexicon, stopwords)
        return {r.business_id: (r.n_reviews, r.sentiment) for r in found.collect()}

    assert deliver() == {}
    first = [review("r1", "a", "good good", "100"), review("r2", "b", "bad fine", "100"), review("r3", "b", "", None)]
    assert deliver(*first, first[0]) == {"a": (1, 6), "b": (2, -3)}
    # r1 is edited and moves to b, which leaves a without reviews; the older r2 changes nothing.
    second = [review("r1", "b", "bad", "200.5"), review("r2", "a", "good", "99"), review("r4", "c", "nothing", "n/a")]
    assert deliver(*second) == {"b": (3, -6), "c": (1, 0)}
    assert len(refresh.versions(spark, tmp_out)) == 2
    assert deliver(*second) == deliver(*first) == {"b": (3, -6), "c": (1, 0)}
    assert len(refresh.versions(spark, tmp_out)) == 2
    stored = {r.review_id: r.business_id for r in refresh.read_reviews(spark, tmp_out).collect()}
    assert stored == {"r1": "b", "r2": "b", "r3": "b", "r4": "c"}


def test_refresh_reads_texts_only_where_needed(spark, tmp_out):
    # A folder name with characters that paths escape; made-up reviews and an empty word list.
    folder = os.path.join(tmp_out, "stored reviews 100%25")
    words = spark.createDataFrame([], "word string, score int")
    for day in range(3):
        rows = spark.createDataFrame([review(f"r{day}{i}", "a", "text", str(day)) for i in range(4)], REVIEW)
        refresh.refresh_reviews(spark, folder, rows.coalesce(1), words, words.select("word"))
    every = refresh.read_all_versions(spark, folder)
    wanted = spark.createDataFrame([("r12",), ("new",)], "review_id string")
    found = refresh.stored_rows(spark, folder, wanted)
    assert [r.review_id for r in found.collect()] == ["r12"]
    read = {name for name in found.inputFiles() if "version=" in name}
    assert len(read) == 1 < len(every.inputFiles())
    assert refresh.stored_rows(spark, folder, wanted.where("review_id = 'new'")).isEmpty()

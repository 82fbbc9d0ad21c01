"""Ingest reruns and sentiment-total merges."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reviewsight.plans import ingest as I
from reviewsight.plans import from_tables as q
from reviewsight.settings import mark_committed
from reviewsight.sources import tables as tb


def test_ingest_rerun_replaces(spark, odd, tmp_out):
    raw = tb.reviews(spark, odd)
    first = I.ingest_reviews(spark, raw, tmp_out).count()
    again = I.ingest_reviews(spark, raw, tmp_out)
    assert again.count() == first
    assert again.columns == ["review_id", "user_id", "business_id", "text", "ts"]
    runs = sorted(d for d in os.listdir(tmp_out) if d.startswith("run="))
    assert len(runs) == 2
    years = {d for d in os.listdir(os.path.join(tmp_out, runs[-1], "reviews")) if d.startswith("year=")}
    assert years == {f"year={r.y}" for r in again.select(F.year("ts").alias("y")).distinct().collect()}
    quarantine = I.read_quarantine(spark, tmp_out)
    assert quarantine.count() == q.review_quarantine(spark, odd).count()


def test_merge_refuses_repeated_batch(spark, sf001, tmp_out):
    reviews, lexicon, stop = tb.reviews(spark, sf001), tb.lexicon(spark, sf001), tb.stopwords(spark, sf001)
    table = os.path.join(tmp_out, "totals")
    old = reviews.where(F.col("review_id") < "M")
    new = reviews.where(~(F.col("review_id") < "M"))
    I.merge_sentiment_totals(spark, table, old, lexicon, stop, "old")
    merged = I.merge_sentiment_totals(spark, table, new, lexicon, stop, "new")
    repeated = I.merge_sentiment_totals(spark, table, new, lexicon, stop, "new")
    want = {r.business_id: (r.n_reviews, r.sentiment) for r in
            I.batch_totals(reviews, lexicon, stop).collect()}
    assert {r.business_id: (r.n_reviews, r.sentiment) for r in merged.collect()} == want
    assert {r.business_id: (r.n_reviews, r.sentiment) for r in repeated.collect()} == want


def test_runs_are_numbered_from_the_highest(spark, sf001, tmp_out):
    # As if runs 1 to 4 had been removed by their owner.
    kept = os.path.join(tmp_out, "run=00000005-20200101T000000-a")
    os.makedirs(kept)
    mark_committed(spark, kept)
    I.ingest_reviews(spark, tb.reviews(spark, sf001).limit(5), tmp_out)
    assert os.path.basename(I.latest_run(spark, tmp_out)).startswith("run=00000006-")

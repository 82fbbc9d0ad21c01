"""Small hand-made tables with known answers, odd rows included.

All rows are made up for the test.  Texts are given in plain form and
base64-encoded here, the way the review file delivers them.
"""

from __future__ import annotations

import base64
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from reviewsight.operators import graph as G
from reviewsight.operators import reviews as R
from reviewsight.operators import sentiment as S
from reviewsight.operators import tokens as T
from reviewsight.operators.prepare import decode_reviews, parse_review_times

TEXTS = [
    ("r1", "u1", "b1", "Great food, GREAT staff!", "1262304000.0"),
    ("r2", "u1", "b1", "not good", "1293839999.9"),
    ("r3", "u1", "b2", "good\nbad", "1293840000.0"),
    ("r4", "u2", "b3", "No fun.  Terrible café \U0001F600", "1325376000.0"),
    ("r5", "u2", "b4", "good bad", "1325462400.0"),
    ("r6", "u3", "b9", "bad, bad cover-up", "1330000000.0"),
    ("r7", "u1", "b1", "the and of", "1341150300.0"),
]
LEXICON = [("good", 3), ("bad", -3), ("great", 3), ("fun", 4), ("terrible", -3), ("no", -1),
           ("cover-up", -3), ("not good", -2), ("good", 3)]
STOPWORDS = [("the",), ("and",), ("of",), ("not",), ("no",), ("the",), ("THE",)]
EDGES = [("a", "b"), ("a", "b"), ("a", "c"), ("a", "d"), ("b", "c"), ("b", "d"), ("c", "c"), ("d", "a"), ("e", "c")]


def b64(s: str) -> str:
    return base64.b64encode(s.encode()).decode()


@pytest.fixture()
def tables(spark):
    reviews = spark.createDataFrame(
        [(i, u, b, b64(t), d) for i, u, b, t, d in TEXTS],
        "review_id string, user_id string, business_id string, review_text string, review_date string",
    )
    lexicon = spark.createDataFrame(LEXICON, "word string, score int")
    stop = spark.createDataFrame(STOPWORDS, "word string")
    edges = spark.createDataFrame(EDGES, "src string, dst string")
    return reviews, lexicon, stop, edges


def test_sentiment(tables):
    reviews, lexicon, stop, _ = tables
    per_review = {r.review_id: r.sentiment for r in S.review_sentiment(reviews, lexicon, stop).collect()}
    assert per_review == {"r1": 6, "r2": 3, "r3": 0, "r4": 1, "r5": 0, "r6": -6, "r7": 0}
    scores = S.business_sentiment(reviews, lexicon, stop)
    assert {r.business_id: r.sentiment for r in scores.collect()} == {"b1": 9, "b2": 0, "b3": 1, "b4": 0, "b9": -6}
    matched = S.business_sentiment_matched(reviews, lexicon, stop)
    assert {r.business_id: r.sentiment for r in matched.collect()} == {"b1": 9, "b3": 1, "b4": 0, "b9": -6}
    ranking = [tuple(r) for r in S.sentiment_ranking(scores).orderBy("rank").collect()]
    assert ranking == [(0, "b1", 9), (1, "b3", 1), (2, "b2", 0), (3, "b4", 0), (4, "b9", -6)]
    top = [tuple(r) for r in S.top_sentiment(scores, 2).orderBy("rank").collect()]
    assert top == [(0, "b1", 9), (1, "b3", 1)]


def test_tokens_keep_stopword_only_reviews(tables):
    reviews, _, stop, _ = tables
    toks = {r.review_id: r.tokens for r in T.remove_stopwords(reviews, stop).collect()}
    assert toks["r7"] == [] and toks["r3"] == ["goodbad"] and toks["r4"] == ["fun", "terrible", "caf"]
    assert toks["r1"] == ["great", "food", "great", "staff"]


def test_review_statistics(tables):
    reviews = tables[0]
    assert R.distinct_reviewers(reviews).first().n_users == 3
    assert math.isclose(R.avg_review_length(reviews).first().avg_length, 99 / 7)
    assert R.avg_review_length(reviews, compat=True).first().avg_length == 14
    prof = {r.user_id: (r.n_reviews, r.avg_length) for r in R.reviewer_profile(reviews).collect()}
    assert prof == {"u1": (4, 12.5), "u2": (2, 16.0), "u3": (1, 17.0)}
    prof_c = {r.user_id: (r.n_reviews, r.avg_length) for r in R.reviewer_profile(reviews, compat=True).collect()}
    assert prof_c == {"u1": (4, 12), "u2": (2, 18), "u3": (1, 17)}
    assert math.isclose(R.avg_reviews_per_user(reviews).first().avg_reviews, 7 / 3)
    assert R.avg_reviews_per_user(reviews, compat=True).first().avg_reviews == 2
    assert math.isclose(R.activity_length_correlation(reviews).first().pcc, -0.992778, abs_tol=1e-6)
    assert math.isclose(R.activity_length_correlation(reviews, compat=True).first().pcc, -0.581318, abs_tol=1e-6)
    years = [tuple(r) for r in R.reviews_per_year(reviews).collect()]
    assert years == [(2010, 2), (2011, 1), (2012, 4)]
    rng = R.review_time_range(reviews).first()
    assert (rng.first_ts, rng.last_ts) == (dt.datetime(2010, 1, 1), dt.datetime(2012, 7, 1, 13, 45))


def test_degrees(tables):
    edges = tables[3]
    deg = {r.node: (r.out_degree, r.in_degree) for r in G.node_degrees(edges).collect()}
    assert deg == {"a": (4, 1), "b": (2, 2), "c": (1, 4), "d": (1, 2), "e": (1, 0)}
    mean = G.mean_degree(edges).first()
    assert (mean.n_nodes, mean.mean_out, mean.mean_in) == (5, 1.8, 1.8)
    med = {r.direction: r.median_degree for r in G.median_degree(edges).collect()}
    assert med == {"out": 1.0, "in": 2.0}
    compat = {r.direction: r.median_degree for r in G.median_degree_compat(edges).collect()}
    assert compat == {"out": 1.0, "in": 1.0}
    more = edges.unionByName(edges.sparkSession.createDataFrame([("a", "e")], "src string, dst string"))
    compat = {r.direction: r.median_degree for r in G.median_degree_compat(more).collect()}
    assert compat == {"out": 1.0, "in": 1.5}
    top_in = [r.node for r in G.top_in_degree(edges, 10).orderBy("rank").collect()]
    assert top_in == ["c", "b", "d", "a", "e"]


def test_empty_tables(spark):
    reviews = spark.createDataFrame([], "review_id string, user_id string, business_id string, review_text string, review_date string")
    edges = spark.createDataFrame([], "src string, dst string")
    assert R.distinct_reviewers(reviews).first().n_users == 0
    assert R.avg_review_length(reviews).first().avg_length is None
    assert R.avg_reviews_per_user(reviews).first().avg_reviews is None
    mean = G.mean_degree(edges).first()
    assert (mean.n_nodes, mean.mean_out) == (0, None)
    assert G.median_degree(edges).count() == 0 and G.median_degree_compat(edges).count() == 0


def test_odd_values(spark):
    # Made-up raw values: quoted, unpadded, wrapped, impossible, empty, NULL, bad UTF-8.
    raw = [
        ("q1", '"Z29vZA=="', "1.29E+09"),
        ("q2", "Z29vZA", ""),
        ("q3", "Z29v\nZA==", "n/a"),
        ("q4", "Z", None),
        ("q5", "", "1325376000.999"),
        ("q6", None, "1325376000"),
        ("q7", base64.b64encode(b"a\xffb").decode(), "-1"),
    ]
    df = spark.createDataFrame(
        [(i, "u", "b", t, d) for i, t, d in raw],
        "review_id string, user_id string, business_id string, review_text string, review_date string",
    )
    text = {r.review_id: r.text for r in decode_reviews(df).collect()}
    assert text == {"q1": "good", "q2": "good", "q3": "good", "q4": None, "q5": "", "q6": None, "q7": "a�b"}
    ts = {r.review_id: r.ts for r in parse_review_times(df).collect()}
    assert ts["q1"] == dt.datetime(1970, 1, 1, 0, 0, 1)
    assert ts["q2"] is None and ts["q3"] is None and ts["q4"] is None
    assert ts["q5"] == dt.datetime(2012, 1, 1) and ts["q7"] == dt.datetime(1969, 12, 31, 23, 59, 59)
    with pytest.raises(Exception):
        decode_reviews(df.where(F.col("review_id") == "q4"), strict=True).collect()


def test_time_zone_and_strict_businesses(tables, spark):
    reviews = tables[0]
    ts = {r.review_id: r.ts for r in parse_review_times(reviews, tz="America/New_York").collect()}
    assert ts["r1"] == dt.datetime(2009, 12, 31, 19, 0)
    years = [tuple(r) for r in R.reviews_per_year(reviews, tz="America/New_York").collect()]
    assert years == [(2009, 1), (2010, 2), (2011, 1), (2012, 3)]
    from reviewsight.operators.prepare import parse_businesses

    # Made-up listing rows: one valid, one with an impossible latitude.
    listing = spark.createDataFrame(
        [("b1", "A", None, "X", "S", "", 10.0, 20.0, 3.0, 1, None), ("b2", "B", None, "X", "S", "1", 95.0, 20.0, 3.0, 1, None)],
        "business_id string, name string, address string, city string, state string, postal_code string, "
        "latitude double, longitude double, stars double, review_count bigint, categories string",
    )
    rows = {r.business_id: (r.postal_code, r.valid) for r in parse_businesses(listing).collect()}
    assert rows == {"b1": (None, True), "b2": ("1", False)}
    with pytest.raises(Exception):
        parse_businesses(listing, strict=True).collect()


def test_equal_activity_has_no_correlation(spark):
    # Made-up reviews: every user writes two reviews, so the activity variance is 0.
    rows = [(f"r{i}", f"u{i % 3}", "b", b64("x" * (i + 1)), "1") for i in range(6)]
    df = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, review_text string, review_date string")
    assert R.activity_length_correlation(df).first().pcc is None
    assert R.activity_length_correlation(df, compat=True).first().pcc is None

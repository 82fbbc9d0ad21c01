"""Whole jobs run from delimited files."""

from __future__ import annotations

import base64
import os

import pytest

from reviewsight.plans import jobs as J

# Made-up reviews: (id, user, business, text, date).
REVIEWS = [
    ("r1", "u1", "b1", "Great food, GREAT staff!", "1262304000.0"),
    ("r2", "u1", "b1", "not good", "1293839999.9"),
    ("r3", "u1", "b2", "good\nbad", "1293840000.0"),
    ("r4", "u2", "b3", "No fun.  Terrible café \U0001F600", "1325376000.0"),
    ("r5", "u2", "b4", "good bad", "1325462400.0"),
    ("r6", "u3", "b9", "bad, bad cover-up", "1330000000.0"),
    ("r7", "u1", "b1", "the and of", "1341150300.0"),
]


@pytest.fixture()
def files(tmp_out):
    reviews = os.path.join(tmp_out, "reviews.tsv")
    with open(reviews, "w") as f:
        f.write("review_id\tuser_id\tbusiness_id\treview_text\treview_date\n")
        for i, u, b, t, d in REVIEWS:
            f.write(f"{i}\t{u}\t{b}\t{base64.b64encode(t.encode()).decode()}\t{d}\n")
    lexicon = os.path.join(tmp_out, "lexicon.tsv")
    with open(lexicon, "w") as f:
        f.write("good\t3\nbad\t-3\ngreat\t3\nfun\t4\nterrible\t-3\nno\t-1\ncover-up\t-3\n")
    stop = os.path.join(tmp_out, "stopwords.txt")
    with open(stop, "w") as f:
        f.write("the\nand\nof\nnot\nno\n")
    edges = os.path.join(tmp_out, "edges.csv")
    with open(edges, "w") as f:
        f.write("src,dst\n")
        for s, d in [("a", "b"), ("a", "b"), ("a", "c"), ("a", "d"), ("b", "c"), ("b", "d"), ("c", "c"), ("d", "a"), ("e", "c")]:
            f.write(f"{s},{d}\n")
    businesses = os.path.join(tmp_out, "businesses.tsv")
    with open(businesses, "w") as f:
        cols = ["business_id", "name", "address", "city", "state", "postal_code", "latitude", "longitude",
                "stars", "review_count", "categories"]
        f.write("\t".join(cols) + "\n")
        f.write("b1\tAlpha Diner\t1 Main St\tPhoenix\tAZ\t85001\t33.5\t-112.0\t4.5\t3\tRestaurants, Pizza\n")
        f.write("b2\tBeta Bar\t2 Main St\tPhoenix\tAZ\t85001\t33.25\t-112.5\t3.0\t1\tBars\n")
        f.write("b3\tGamma Café\t3 King St\tToronto\tON\tM5V 2T6\t43.5\t-79.5\t2.0\t1\tRestaurants, Pizza\n")
        f.write("b5\tEpsilon Gym\t5 Main St\tphoenix\tAZ\t85002\t33.0\t-112.25\t1.0\t0\tGyms\n")
    return {"reviews": reviews, "lexicon": lexicon, "stop": stop, "edges": edges, "businesses": businesses, "dir": tmp_out}


def test_sentiment_ranking_job(spark, files, capsys):
    out = os.path.join(files["dir"], "ranking")
    run = J.sentiment_ranking_job(spark, files["reviews"], files["lexicon"], files["stop"], out, fmt="delimited")
    assert [tuple(r) for r in run.result.orderBy("rank").collect()] == [
        (0, "b1", 9), (1, "b3", 1), (2, "b2", 0), (3, "b4", 0), (4, "b9", -6)
    ]
    assert "b1\t9" in capsys.readouterr().out
    part = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(part) == 1
    with open(os.path.join(out, part[0])) as f:
        assert f.read().split() == ["(b1,9)", "(b3,1)", "(b2,0)", "(b4,0)", "(b9,-6)"]
    with pytest.raises(Exception):
        J.sentiment_ranking_job(spark, files["reviews"], files["lexicon"], files["stop"], out, fmt="delimited")
    matched = J.matched_sentiment_ranking_job(
        spark, files["reviews"], files["lexicon"], files["stop"], None, fmt="delimited", verbose=False
    )
    assert [tuple(r) for r in matched.result.orderBy("rank").collect()] == [
        (0, "b1", 9), (1, "b3", 1), (2, "b4", 0), (3, "b9", -6)
    ]


def test_statistics_jobs(spark, files):
    stats = J.review_statistics_job(spark, files["reviews"], fmt="delimited", verbose=False)
    row = stats.result.first()
    assert (row.n_reviews, row.n_users) == (7, 3)
    assert abs(row.avg_length - 99 / 7) < 1e-9
    assert [tuple(r) for r in stats.reports["reviews_per_year"].collect()] == [(2010, 2), (2011, 1), (2012, 4)]
    deg = J.degree_statistics_job(spark, files["edges"], fmt="delimited", verbose=False).result.first()
    assert tuple(deg) == (5, 9, 1.8, 1.8, 1.0, 2.0)


def test_join_job(spark, files):
    extract = os.path.join(files["dir"], "extracts")
    run = J.review_business_join_job(
        spark, files["reviews"], files["businesses"], files["edges"], fmt="delimited",
        view_name="joined_reviews", extract_dir=extract, verbose=False,
    )
    assert [tuple(r) for r in run.result.orderBy("rank").collect()] == [(1, "u1", 4), (2, "u2", 2), (3, "u3", 1)]
    view = spark.table("joined_reviews")
    assert view.columns[:2] == ["business_id", "review_id"]
    assert sorted(r.review_id for r in view.collect()) == ["r1", "r2", "r3", "r4", "r7"]
    for name in ("join_sample", "top_reviewers"):
        assert len([f for f in os.listdir(os.path.join(extract, name)) if f.startswith("part-")]) == 1


def test_statistics_report(spark, files, capsys):
    run = J.statistics_report_job(spark, files["reviews"], files["businesses"], files["edges"], fmt="delimited")
    found = {}
    for row in run.result.collect():
        found.setdefault(row.section, {})[row.item] = row.value
    assert list(found) == J.SECTIONS
    assert sorted(found["table_counts"].values()) == ["4", "7", "9"]
    assert found["reviews_per_year"] == {"2010": "2", "2011": "1", "2012": "4"}
    assert found["top_businesses"]["1"] == "b1\t3" and found["top_reviewers"]["1"] == "u1\t4"
    assert found["avg_rating_by_city"]["Toronto"] == "2.0\t1"
    assert found["postal_centroids"]["85001"] == "33.375\t-112.25\t2"
    assert found["degree_figures"]["median_in_degree"] == "2.0"
    assert found["top_out_degree"]["1"] == "a\t4\t1"
    printed = capsys.readouterr().out
    assert [line[3:] for line in printed.splitlines() if line.startswith("== ")] == J.SECTIONS
    assert "2010\t2\n2011\t1\n2012\t4\n" in printed


def test_printed_reports_say_what_they_leave_out(spark, capsys):
    J.show("numbers", spark.range(5), 5)
    J.show("numbers", spark.range(5).orderBy("id"), 2)
    assert capsys.readouterr().out == "== numbers\n0\n1\n2\n3\n4\n== numbers (first 2 rows)\n0\n1\n"

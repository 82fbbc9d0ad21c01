"""Business sentiment trend and review bursts against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

from reviewsight.operators import reviews as R
from reviewsight.operators.competition import local_competition
from reviewsight.plans import from_tables as q
from tests import bruteforce as bf


def test_sentiment_trend(spark, data_dir):
    yearly = defaultdict(lambda: defaultdict(list))
    for r in bf.scored_reviews(data_dir):
        if r["ts"] is not None:
            yearly[r["business_id"]][r["ts"].year].append(r["sentiment"])
    got = {r.business_id: r for r in q.business_sentiment_trend(spark, data_dir).collect()}
    assert set(got) == set(yearly)
    for b, years in yearly.items():
        xs = sorted(years)
        ys = [sum(years[y]) / len(years[y]) for y in xs]
        row = got[b]
        assert (row.n_years, row.first_year, row.last_year) == (len(xs), xs[0], xs[-1])
        if len(xs) < 3:
            assert row.slope is None
            continue
        mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
        slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
        assert math.isclose(row.slope, slope, rel_tol=1e-9, abs_tol=1e-9)


def test_review_bursts(spark):
    # Made-up reviews: a quiet business, then a burst of ten reviews on one day.
    base = dt.datetime(2015, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for d in range(40):
        rows.append((f"q{d}", "u", "calm", "", str(int((base + dt.timedelta(days=d)).timestamp()))))
    for i in range(10):
        rows.append((f"b{i}", "u", "calm", "", str(int((base + dt.timedelta(days=40, hours=i)).timestamp()))))
    rows.append(("x", "u", "calm", "", "n/a"))
    df = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, review_text string, review_date string")
    got = [(r.business_id, r.day, r.n_reviews) for r in R.review_bursts(df).collect()]
    assert got == [("calm", dt.date(2015, 4, 10), 10)]


def test_category_label_sentiment(spark, data_dir):
    per_b = defaultdict(lambda: [0, 0])
    for r in bf.scored_reviews(data_dir):
        per_b[r["business_id"]][0] += 1
        per_b[r["business_id"]][1] += r["sentiment"]
    want = defaultdict(lambda: [0, 0, 0])
    for b in bf.rows(data_dir, "businesses"):
        labels = {x.strip() for x in (b["categories"] or "").split(",")} - {""}
        for label in labels:
            acc = want[label]
            acc[0] += 1
            acc[1] += per_b[b["business_id"]][0] if b["business_id"] in per_b else 0
            acc[2] += per_b[b["business_id"]][1] if b["business_id"] in per_b else 0
    got = {r.label: [r.n_businesses, r.n_reviews, r.sentiment] for r in q.category_label_sentiment(spark, data_dir).collect()}
    assert got == dict(want)


def test_preview_shows_the_first_reviews(spark, data_dir):
    def place(review):
        return review["review_id"], review["review_date"] is not None, review["review_date"] or ""

    first = sorted(map(place, bf.rows(data_dir, "reviews")))[:20]
    assert [place(r) for r in q.preview(spark, data_dir).collect()] == first


def test_approximate_median_degree_lies_in_the_middle(spark, data_dir):
    """The estimate's rank is within 1% of the middle of all users' degrees."""
    edges = bf.rows(data_dir, "friendships")
    users = {user for edge in edges for user in edge.values() if user is not None}
    got = {r.direction: r.median_degree for r in q.approx_median_degree(spark, data_dir).collect()}
    assert set(got) == {"out", "in"}
    for direction, end in (("out", "src"), ("in", "dst")):
        degree = Counter(edge[end] for edge in edges)
        degrees = [degree[user] for user in users]
        below = sum(d < got[direction] for d in degrees)
        up_to = sum(d <= got[direction] for d in degrees)
        assert below <= 0.51 * len(degrees) and up_to >= 0.49 * len(degrees)


def test_rivals_are_found_without_a_broadcast(spark):
    """A table that looks small has many rows once it is spread over cubes and labels."""
    rows = [("a", 4.0, "Pizza, Bars", 40.0, -80.0), ("b", 2.0, "Bars", 40.01, -80.0), ("c", 5.0, "Bars", 41.0, -80.0)]
    found = local_competition(
        spark.createDataFrame(rows, "business_id string, stars double, categories string, latitude double, longitude double")
    )
    assert "BroadcastHashJoin [label" not in found._jdf.queryExecution().sparkPlan().toString()
    assert {r.business_id: (r.n_rivals, r.avg_rival_stars) for r in found.collect()} == {"a": (1, 2.0), "b": (1, 4.0), "c": (0, None)}

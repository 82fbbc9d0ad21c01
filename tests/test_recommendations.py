"""Recommendations: what every user must get, visits held back from learning, and hits against a plain count."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reviewsight.operators import recommendations as V
from reviewsight.plans import jobs as J
from tests import bruteforce as bf


def split(data_dir: str) -> tuple[dict[str, set[str]], dict[str, str]]:
    """Known businesses and the held-out one per user."""
    visits: dict[str, dict[str, int | None]] = defaultdict(dict)
    for r in bf.rows(data_dir, "reviews"):
        seen, ts = visits[r["user_id"]], bf.epoch(r["review_date"])
        times = [t for t in (seen.get(r["business_id"]), ts) if t is not None]
        seen[r["business_id"]] = min(times, default=None)
    held = {}
    for user, seen in visits.items():
        dated = [(ts, b) for b, ts in seen.items() if ts is not None]
        if len(seen) > 1 and dated:
            held[user] = max(dated)[1]
    return {user: {*seen} - {held.get(user)} for user, seen in visits.items()}, held


def test_job(spark, data_dir, capsys):
    known, held = split(data_dir)
    job = J.business_recommendation_job(spark, f"{data_dir}/reviews.parquet")
    lists = defaultdict(list)
    for r in sorted(job.result.collect()):
        assert r.rank == len(lists[r.user_id]) + 1
        lists[r.user_id].append(r.business_id)
    everywhere = set().union(*known.values())
    assert lists.keys() == known.keys()
    for user, own in known.items():
        assert len(set(lists[user])) == len(lists[user]) == min(10, len(everywhere - own))
        assert not own & set(lists[user])

    favourites = [b for b, n in sorted(Counter(b for own in known.values() for b in own).items(), key=lambda c: (-c[1], c[0]))]
    popular = {user: [b for b in favourites if b not in own][:10] for user, own in known.items()}
    expected = [sum(held[user] in found[user] for user in held) for found in (lists, popular)]
    report = job.reports["hits"].collect()
    assert [(r.hits, r.held_out) for r in report] == [(n, len(held)) for n in expected]
    assert expected[0] >= 0.8 * expected[1]
    assert "most visited" in capsys.readouterr().out


def test_tastes_are_kept_apart(spark):
    # Made-up visits: two crowds with ten places each, of which every visitor knows seven.
    rows = [(f"{crowd}{u}", f"{crowd}{(u + i) % 10}") for crowd in "ab" for u in range(200) for i in range(7)]
    found = V.recommend(spark.createDataFrame(rows, "user_id string, business_id string"), k=3)
    assert found.where(F.substring("user_id", 1, 1) != F.substring("business_id", 1, 1)).count() == 0
    assert found.count() == 3 * 400


@pytest.mark.parametrize("rows", [[], [("u", "b")]])
def test_nothing_to_recommend(spark, rows):
    assert V.recommend(spark.createDataFrame(rows, "user_id string, business_id string")).count() == 0

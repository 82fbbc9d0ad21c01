"""Change points against every possible way to cut a series, and the monthly values against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from reviewsight.operators.change_points import run_starts, sentiment_change_points
from reviewsight.plans.from_tables import sentiment_change_points as query
from tests import bruteforce as bf


def all_ways(values: list[float]) -> list[int]:
    """The best cuts out of all; costs are compared after rounding."""
    m, mean = len(values), sum(values) / len(values)
    price = 3 * sum((v - mean) ** 2 for v in values) / m * math.log(m)

    def cost(cuts: tuple[int, ...]) -> float:
        runs = [values[a:b] for a, b in zip((0, *cuts), (*cuts, m))]
        return sum(sum((v - sum(run) / len(run)) ** 2 for v in run) for run in runs) + price * len(cuts)

    ways = [cuts for n in range(m) for cuts in combinations(range(1, m), n)]
    return [0, *min(ways, key=lambda cuts: (round(cost(cuts), 7), len(cuts), cuts))]


@pytest.mark.parametrize("seed", range(4))
def test_best_cuts_of_short_series(seed):
    rng = random.Random(seed)
    for _ in range(60):
        levels = [rng.choice([0, 1, 4, 9]) for _ in range(3)]
        values = [float(level + rng.choice([0, 0, 1])) for level in levels for _ in range(rng.randint(1, 4))]
        assert run_starts(np.array(values)) == all_ways(values)


def test_ties_go_to_few_and_early_cuts():
    assert run_starts(np.array([2.0] * 8)) == [0]
    values = [0.0] * 5 + [1.0] + [2.0] * 5
    assert run_starts(np.array(values)) == all_ways(values)


def test_long_series_with_one_change():
    rng = np.random.default_rng(1)
    assert run_starts(np.concatenate([rng.normal(0, 1, 200), rng.normal(5, 1, 200)])) == [0, 200]


def test_sample_reviews(spark, data_dir):
    months: dict[str, dict[dt.date, list[int]]] = defaultdict(lambda: defaultdict(list))
    for r in bf.scored_reviews(data_dir):
        if r["ts"] is not None:
            months[r["business_id"]][r["ts"].date().replace(day=1)].append(r["sentiment"])
    expected = {}
    for business, found in months.items():
        series = [(month, sum(scores) / len(scores)) for month, scores in sorted(found.items())]
        starts = run_starts(np.array([value for _, value in series]))
        for start, end in zip(starts, [*starts[1:], len(series)]):
            expected[business, series[start][0]] = (end - start, sum(v for _, v in series[start:end]) / (end - start))
    rows = query(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        n, mean = expected[row.business_id, row.first_month]
        assert row.n_months == n
        assert row.mean_sentiment == pytest.approx(mean, abs=1.1e-6)


def test_no_dated_reviews(spark):
    reviews = spark.createDataFrame([("r", "u", "b", "R29vZA==", "n/a")], "review_id string, user_id string, business_id string, review_text string, review_date string")
    lexicon = spark.createDataFrame([("good", 3)], "word string, score int")
    assert sentiment_change_points(reviews, lexicon, lexicon.select("word")).count() == 0

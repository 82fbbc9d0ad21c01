"""Nearest businesses against a search over all pairs."""

from __future__ import annotations

import math
import random

import pytest

from reviewsight.operators.nearest import nearest_businesses
from reviewsight.sources import tables as tb


def km(a: tuple[float, float], b: tuple[float, float]) -> float:
    (la, oa), (lb, ob) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


def check(df, k: int = 5) -> int:
    rows = [(r.business_id, (r.latitude, r.longitude)) for r in df.collect()]
    valid = [
        (b, p) for b, p in rows if None not in p and not any(map(math.isnan, p)) and abs(p[0]) <= 90 and abs(p[1]) <= 180
    ]
    expected = []
    for b, p in valid:
        best = sorted((round(km(p, q), 3), other) for other, q in valid if other != b)[:k]
        expected += [(b, rank, other, d) for rank, (d, other) in enumerate(best, 1)]
    found = sorted(map(tuple, nearest_businesses(df, k).collect()))
    assert len(found) == len(expected)
    for one, other in zip(found, sorted(expected)):
        assert one[:2] == other[:2]
        # Distances within rounding of each other may come in either order.
        assert one[3] == pytest.approx(other[3], abs=0.0011)
        assert one[2] == other[2] or abs(one[3] - other[3]) <= 0.0011
    return len(found)


def test_sample_businesses(spark, data_dir):
    assert check(tb.businesses(spark, data_dir)) > 0


def test_towns_empty_country_poles_and_date_line(spark):
    # Made-up places.
    rng = random.Random(4)
    town = [(48 + rng.random() / 100, 11 + rng.random() / 100) for _ in range(150)]
    spread = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    edges = [(90.0, 0.0), (90.0, 120.0), (-90.0, 5.0), (10.0, 180.0), (10.0, -180.0), (10.0, 179.999), (-48.0, -169.0)]
    same = [(1.0, 1.0)] * 12
    wrong = [(None, 1.0), (91.0, 0.0), (0.0, 181.0), (float("nan"), 0.0)]
    rows = [(f"b{i * 7919 % 1000:03}", *p) for i, p in enumerate([*town, *spread, *edges, *same, *wrong])]
    df = spark.createDataFrame(rows, "business_id string, latitude double, longitude double")
    assert check(df) == 5 * (len(rows) - len(wrong))


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_businesses(spark, n):
    rows = [(str(i), 40.0 * i, -80.0 * i) for i in range(n)]
    assert check(spark.createDataFrame(rows, "business_id string, latitude double, longitude double")) == n * max(n - 1, 0)

"""Density clusters against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from reviewsight.operators.clusters import business_clusters
from reviewsight.sources import tables as tb
from tests.test_nearest import km


def expected(rows: list[tuple[str, float, float]], reach: float = 2.0, least: int = 5) -> list[tuple]:
    close = {b: {c for c, *q in rows if km(p, q) <= reach} for b, *p in rows}
    cores = sorted(b for b, others in close.items() if len(others) >= least)
    cluster: dict[str, str] = {}
    for core in cores:
        todo = [core] if core not in cluster else []
        while todo:
            b = todo.pop()
            if b not in cluster:
                cluster[b] = core
                todo += close[b].intersection(cores)
    return sorted(
        (b, cluster[b], True) if b in cluster else (b, min((cluster[c] for c in others if c in cluster), default=None), False)
        for b, others in close.items()
    )


def check(df) -> list[tuple]:
    rows = [r for r in df.select("business_id", "latitude", "longitude").collect() if None not in tuple(r)]
    found = sorted(map(tuple, business_clusters(df).collect()))
    assert found == expected([tuple(r) for r in rows if abs(r[1]) <= 90 and abs(r[2]) <= 180])
    return found


def test_sample_businesses(spark, data_dir):
    assert check(tb.businesses(spark, data_dir))


@pytest.mark.parametrize("seed", range(3))
def test_crowds_gaps_and_chains(spark, seed):
    # Made-up places: crowded spots whose edges are about 2 km apart, a thin chain, and single ones, near the date line.
    rng = random.Random(seed)
    spots = [(rng.uniform(-0.06, 0.06), rng.uniform(-0.06, 0.06)) for _ in range(9)]
    places = [(a + rng.gauss(0, 0.003), b + rng.gauss(0, 0.003)) for a, b in spots for _ in range(rng.choice([3, 8, 30]))]
    places += [(0.1 + 0.006 * i, 0.0) for i in range(25)] + [(rng.uniform(-0.1, 0.1), rng.uniform(-0.1, 0.1)) for _ in range(30)]
    places += [places[0]] * 6
    ids = rng.sample(range(10_000), len(places))
    rows = [(f"{i:04}", a, (b + 360) % 360 - 180) for i, (a, b) in zip(ids, places)]
    found = check(spark.createDataFrame([*rows, ("none", None, 0.0)], "business_id string, latitude double, longitude double"))
    assert len({cluster for _, cluster, core in found if core}) > 1


def test_no_businesses(spark):
    assert check(spark.createDataFrame([], "business_id string, latitude double, longitude double")) == []

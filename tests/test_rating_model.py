"""Held-out accuracy of the star-rating model."""

from __future__ import annotations

import os

import pytest

from reviewsight.plans import from_tables as q
from tests import bruteforce as bf


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_beats_mean_baseline(spark, sf):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    reviewed = {r["business_id"] for r in bf.rows(data_dir, "reviews")}
    stars = {b["business_id"]: b["stars"] for b in bf.rows(data_dir, "businesses")
             if b["stars"] is not None and b["business_id"] in reviewed}
    ids = sorted(stars, key=lambda s: s.encode())
    cut = len(ids) * 4 // 5
    train, held = ids[:cut], ids[cut:]
    pred = {r.business_id: r.predicted_stars for r in q.star_rating_from_text(spark, data_dir).collect()}
    assert set(pred) == set(held)
    assert all(1.0 <= p <= 5.0 for p in pred.values())
    mean = sum(stars[b] for b in train) / len(train)
    mae = sum(abs(pred[b] - stars[b]) for b in held) / len(held)
    base = sum(abs(mean - stars[b]) for b in held) / len(held)
    assert len(held) >= 30
    assert mae <= 0.85 * base, (mae, base)

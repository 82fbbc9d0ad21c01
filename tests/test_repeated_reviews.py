"""Repeated reviews give the same rows whether or not their ids can be broadcast."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from reviewsight.operators import quality as Q
from reviewsight.sources import tables as tb


@pytest.mark.parametrize("operator", [Q.latest_review_versions, Q.distinct_rows])
def test_without_broadcast(spark, data_dir, operator):
    reviews = tb.reviews(spark, data_dir)
    shuffled = operator(reviews, max_ids=1)
    assert Counter(map(tuple, shuffled.collect())) == Counter(map(tuple, operator(reviews).collect()))
    plan = shuffled._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"^\W*Aggregate ", plan, re.M)) == 1 and "Join" not in plan

"""The selection of documents against one sorted list per source."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reviewsight.llm import mixing


def chosen(rows: list, targets: dict) -> dict[int, int]:
    """Times that each document is taken, by walking through each source in the order of keys."""
    sources, taken = defaultdict(list), {}
    for r in rows:
        sources[r.source].append((r.key, r.size, r.doc_id))
    for source, docs in sources.items():
        size = sum(n for _, n, _ in docs)
        epochs = int(targets[source] // size) if size else 0
        rest, total, open_ = targets[source] - epochs * size, 0, True
        for _, n, doc in sorted(docs):
            total += n
            open_ = open_ and rest > 0 and total - n / 2 <= rest
            taken[doc] = epochs + open_
    return taken


@pytest.mark.parametrize("bins, sorted_rows", [(1_000, 20_000), (8, 50)])
def test_selection(spark, monkeypatch, bins, sorted_rows):
    monkeypatch.setattr(mixing, "BINS", bins)
    monkeypatch.setattr(mixing, "SORTED_ROWS", sorted_rows)
    # Made-up documents: one source full of markup, all of low weight, one of prose, and one with a single key.
    markup = F.when(F.col("doc_id") % 3 == 0, "## ** $$").otherwise(F.repeat(F.lit("plain words "), (F.col("doc_id") % 9).cast("int") + 1))
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
    docs = docs.withColumn("text", markup)
    same = spark.range(300).select(F.lit(-1).cast("long").alias("doc_id"), F.lit("t").alias("source"), F.lit("a b").alias("text"))
    report = mixing.mix_report(docs.union(same)).collect()
    sized = mixing.sized_documents(docs).collect()
    source_of = {r.doc_id: r.source for r in sized}
    targets = {source_of[r.doc_id]: r.target for r in report if r.doc_id >= 0}
    expected = chosen(sized, targets)
    own = [r for r in report if r.doc_id >= 0]
    assert {r.doc_id: r.taken for r in own} == {r.doc_id: expected[r.doc_id] * r.size for r in own}
    for source, target in targets.items():
        assert abs(sum(r.taken for r in own if source_of[r.doc_id] == source) - target) <= 10


def test_keys_stay_apart_at_low_weight(spark):
    keys = spark.range(50_000).select(mixing.sampling_key("id", F.lit(0.05)).alias("key"))
    assert keys.distinct().count() == 50_000

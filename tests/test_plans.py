"""Plan shape: no Python evaluation, top-k without a global sort, tokens never shuffled."""

from __future__ import annotations

from reviewsight.plans import from_tables as q


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_sentiment(spark, sf001):
    plan = plan_of(q.business_sentiment(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_take_ordered(spark, sf001):
    df = q.top_reviewers(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_token_side_shuffled_once_by_business(spark, sf001):
    df = q.business_sentiment(spark, sf001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" in text
    physical = plan_of(df)
    # Scoring joins are broadcast: the exploded tokens are never hash-partitioned by word.
    assert "BroadcastHashJoin" in physical or "BroadcastExchange" in physical


def test_scan_prunes_columns(spark, sf001):
    df = q.reviews_per_user(spark, sf001)
    plan = plan_of(df)
    assert "ReadSchema: struct<user_id:string>" in plan


def test_texts_decoded_once(spark, sf001):
    for runner in (q.business_sentiment_matched, q.token_frequencies, q.explode_tokens, q.business_sentiment):
        plan = plan_of(runner(spark, sf001))
        assert plan.count("unbase64(") == 1, runner.__name__

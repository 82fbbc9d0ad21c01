"""Size checks before broadcasts, spreading of small scans, and cluster settings."""

from __future__ import annotations

from reviewsight import settings
from reviewsight.operators.tokens import explode_tokens


def test_small_side_falls_back_to_shuffle(spark):
    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    small = spark.range(0, 10).withColumnRenamed("id", "k")
    assert settings.fits_broadcast(small, 10) and not settings.fits_broadcast(small, 9)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(settings.small_side(small, max_rows=100), "k")
        plain = big.join(settings.small_side(small, max_rows=5), "k")
        assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plain._jdf.queryExecution().executedPlan().toString()
        assert plain.count() == hinted.count() == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_spread_only_widens_narrow_inputs(spark):
    target = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 100, 1, 1)
    wide = spark.range(0, 100, 1, target)
    assert settings.spread(narrow).rdd.getNumPartitions() == target
    assert settings.spread(wide) is wide
    assert sorted(r.id for r in settings.spread(narrow).collect()) == list(range(100))


def test_building_a_text_query_runs_nothing(spark):
    """Reviews may come from any query, whose shuffles only run when a result is asked for."""
    # A made-up review, twice.
    rows = [("r1", "b1", "Z29vZCBmb29k")] * 2
    reviews = spark.createDataFrame(rows, "review_id string, business_id string, review_text string").distinct()
    spark.sparkContext.setJobGroup("build", "build a query")
    try:
        words = explode_tokens(reviews)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("build")
        assert sorted(r.word for r in words.collect()) == ["food", "good"]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_cluster_settings_scale_partitions():
    small = settings.cluster_settings(total_cores=8, input_bytes=1 << 20)
    big = settings.cluster_settings(total_cores=8000, input_bytes=100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_checkpoint_folder_is_shared_setting(spark):
    root = settings.checkpoint_root(spark)
    assert root
    assert settings.scratch_path(spark, "x").startswith(root.rstrip("/"))

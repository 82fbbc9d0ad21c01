"""Businesses a reviewer may like, judged by reviewers who went to the same places.

Reviewers are put into groups by min-hashing: of all businesses a reviewer
went to, the one with the least hash names the group.  Two reviewers meet in
a group as often as their visits overlap, so its favourites are what people
of similar taste visit.  Each reviewer is in several groups, one per hash,
and in the group of everyone, which decides where the others are too small.

Nothing pairs users with users or with all businesses.  A reviewer looks at
the best of each group only, and at as many more as they have visits, since
at most that many are places they know.  The work grows with the visits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewsight.functions.time import epoch_prefix
from reviewsight.settings import durable

#: Visitors of the whole site that are mixed into every group, so that small groups don't decide alone.
PRIOR_VISITORS = 20


def first_visits(reviews: DataFrame) -> DataFrame:
    """``user_id``, ``business_id`` and ``seconds``, the least readable review time there or null."""
    dated = reviews.select("user_id", "business_id", epoch_prefix("review_date").alias("seconds"))
    return dated.groupBy("user_id", "business_id").agg(F.min("seconds").alias("seconds"))


def latest_visits(visits: DataFrame) -> DataFrame:
    """The latest dated visit of each user with two visits or more; ties go to the greatest business."""
    latest = F.max(F.when(F.col("seconds").isNotNull(), F.struct("seconds", "business_id")))
    users = visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), latest.alias("latest"))
    return users.where("n > 1 and latest is not null").select("user_id", "latest.business_id")


def group_number(hashes: int) -> Column:
    """Names of the groups of a user, one per hash; the last one holds everyone."""
    own = [F.min(F.xxhash64(F.lit(turn), "business_id")) for turn in range(hashes)]
    named = [F.struct(F.lit(turn).alias("turn"), name.alias("name")) for turn, name in enumerate(own)]
    return F.array(*named, F.struct(F.lit(hashes).alias("turn"), F.lit(0).cast("long").alias("name")))


def recommend(visits: DataFrame, k: int = 10, hashes: int = 6) -> DataFrame:
    """The ``k`` best new businesses of every user: ``user_id``, ``rank`` from 1 and ``business_id``.

    ``visits`` has distinct pairs of ``user_id`` and ``business_id``.  A
    business scores the share of each group that went there, averaged over the
    user's groups.  With ``hashes`` 0 only the group of everyone is left, and
    all users get the most visited businesses; ties go to the least id.  A
    user gets fewer than ``k`` only where fewer new businesses exist.
    """
    visits = visits.select("user_id", "business_id")
    users = durable(visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_own"), group_number(hashes).alias("groups")))
    members = users.select("user_id", "n_own", F.explode("groups").alias("group"))
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.max("n_own").alias("longest"))
    # Counting visits per group takes the users' groups along as one array: visits are shuffled once.
    counts = (
        visits.join(users.select("user_id", "groups"), "user_id")
        .select(F.explode("groups").alias("group"), "business_id")
        .groupBy("group", "business_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best_first = Window.partitionBy("group").orderBy(F.desc("n"), "business_id")
    favourites = counts.withColumn("place", F.row_number().over(best_first)).join(sizes, "group")
    favourites = favourites.where(F.col("place") <= F.col("longest") + k).select(
        "group", "place", "business_id", (F.col("n") / (F.col("size") + PRIOR_VISITORS)).alias("share"), "size"
    )
    # Everyone's share fills up what small groups leave open.
    everyone = F.col("group.turn") == hashes
    looked_at = members.join(sizes.select("group", "size"), "group").select(
        "user_id", "n_own", "group", F.when(~everyone, PRIOR_VISITORS / (F.col("size") + PRIOR_VISITORS)).alias("open")
    )
    weight = looked_at.groupBy("user_id").agg(F.coalesce(F.sum("open"), F.lit(1.0)).alias("open"))
    asked = looked_at.select("user_id", "group", F.explode(F.sequence(F.lit(1), F.col("n_own") + k)).alias("place"))
    offers = (
        asked.join(favourites, ["group", "place"])
        .join(weight, "user_id")
        .select("user_id", "business_id", (F.col("share") * F.when(everyone, F.col("open")).otherwise(1.0)).alias("share"))
    )
    new = offers.join(visits, ["user_id", "business_id"], "left_anti")
    scored = new.groupBy("user_id", "business_id").agg(F.round(F.sum("share"), 12).alias("score"))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "business_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "rank", "business_id")


def hits(recommended: DataFrame, held_out: DataFrame) -> int:
    """How many users got the business they went to next."""
    return recommended.join(held_out, ["user_id", "business_id"], "left_semi").count()

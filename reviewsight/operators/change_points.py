"""Months in which the tone of a business's reviews changed for good.

The monthly means of a business are cut into runs that explain them best: the
squared deviations from the mean of each run, plus a price per cut that keeps
noise from being cut.  Dynamic programming finds the best cuts exactly; the
best way to cut the months up to one builds on the best ways to cut those
before it.  Spark gathers one short series per business, never its reviews.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from reviewsight.functions.time import review_timestamp
from reviewsight.operators.sentiment import sentiment_totals

#: Price of a cut, in variances of the series, for each unit of the logarithm of its length.
CUT_PRICE = 3.0
#: Costs closer than this share of the whole deviation count as equal.
TIE = 1e-9


def run_starts(values: np.ndarray) -> list[int]:
    """Where the runs of a series start, the first at 0; of equal ways the one with fewest, then earliest cuts."""
    size = len(values)
    centred = values - values.mean()
    total = float(centred @ centred)
    price = CUT_PRICE * total / size * np.log(size)
    sums, squares = (np.concatenate([[0.0], np.cumsum(c)]) for c in (centred, centred**2))
    # The first run pays no price, so the empty start has it in credit.
    cost, last = np.full(size + 1, -price), np.zeros(size + 1, int)

    def cuts(start: int) -> list[int]:
        found = []
        while start:
            found.append(start)
            start = int(last[start])
        return found[::-1]

    for end in range(1, size + 1):
        lengths = end - np.arange(end)
        deviation = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / lengths
        ways = cost[:end] + np.maximum(deviation, 0.0) + price
        ties = np.flatnonzero(ways <= ways.min() + TIE * total)
        last[end] = min(ties.tolist(), key=lambda start: (len(c := cuts(start)), c)) if len(ties) > 1 else ties[0]
        cost[end] = ways[last[end]]
    return [0, *cuts(int(last[size]))]


@F.arrow_udf(ArrayType(IntegerType()))
def run_starts_of(series: pa.Array) -> pa.Array:
    return pa.array([run_starts(np.array(values)) for values in series.to_pylist()], pa.list_(pa.int32()))


def sentiment_change_points(reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Runs of months with a steady tone: ``business_id``, ``first_month``, ``n_months``, ``mean_sentiment``.

    A month is valued at the mean sentiment of its reviews; months without
    reviews are passed over, reviews without a readable date are left out, and
    repeated ones count.  A business whose tone never changed has one run.
    """
    month = F.trunc(review_timestamp("review_date").cast("date"), "month").alias("month")
    dated = reviews.where(review_timestamp("review_date").isNotNull())
    monthly = sentiment_totals(dated, lexicon, stopwords, ["business_id", month])
    value = (F.col("sentiment") / F.col("n_reviews")).alias("value")
    series = monthly.groupBy("business_id").agg(F.sort_array(F.collect_list(F.struct("month", value))).alias("series"))
    cut = series.select("business_id", "series", run_starts_of(F.col("series.value")).alias("starts"))
    runs = cut.select("business_id", "series", "starts", F.posexplode("starts").alias("run", "start"))
    until = F.coalesce(F.get("starts", F.col("run") + 1), F.size("series"))
    runs = runs.select("business_id", F.slice("series", F.col("start") + 1, until - F.col("start")).alias("months"))
    total = F.aggregate("months", F.lit(0.0), lambda sum_, m: sum_ + m["value"])
    return runs.select(
        "business_id",
        F.col("months")[0]["month"].alias("first_month"),
        F.size("months").cast("long").alias("n_months"),
        F.round(total / F.size("months"), 6).alias("mean_sentiment"),
    )

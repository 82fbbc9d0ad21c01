"""Ordering helpers: top-k with a deterministic tie-break and distributed positions.

Top-k plans as ``TakeOrderedAndProject``: every task keeps its k best rows and
only those reach the final merge, so no full sort happens.  Full rankings use
a range-partitioned sort and number rows from per-partition counts, so no
single task ever holds the whole ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewsight.settings import durable

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33
_ROW_MASK = (1 << _PARTITION_SHIFT) - 1


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank", first: int = 1) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered from ``first``.

    ``order`` must end with a unique key so ties are broken deterministically.
    The numbering window runs over the k surviving rows only.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.select(
        (F.row_number().over(w) - 1 + first).cast("int").alias(rank_col), *df.columns
    )


def with_position(df: DataFrame, position_col: str = "position") -> DataFrame:
    """Number rows 0, 1, 2, ... in the current partition order.

    The input is materialised once in the checkpoint folder so both passes
    see identical partitions.  Rows are counted per partition, the counts
    (one row per partition) become offsets, and each row adds its offset to
    its index inside the partition.
    """
    tagged = durable(df.withColumn("_row_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_row_id"), _PARTITION_SHIFT)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition of ``tagged``: bounded by the partition count.
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    position = F.col("_offset") + F.col("_row_id").bitwiseAND(F.lit(_ROW_MASK))
    return numbered.select(position.cast("bigint").alias(position_col), *df.columns)


def ranked(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """All rows of ``df`` with their 0-based position in ``order``.

    The sort is range-partitioned across tasks; positions come from
    :func:`with_position`, so the ranking never funnels through one task.
    """
    return with_position(df.orderBy(*order), rank_col)

"""Ingest the raw review file into a typed table, and keep sentiment totals up to date.

``ingest_reviews`` writes two outputs: the typed, de-duplicated review table
partitioned by review year, and a quarantine table of the rows it set aside
with their reason.  Each run writes a new, committed run folder and readers
take the latest, so a rerun replaces what they see and never appends twice;
nothing is deleted.

``merge_sentiment_totals`` folds a new batch of reviews into a stored table
of per-business totals.  The table is a folder of immutable versions; a merge
writes the next version from the last one and the batch's totals (a full
outer join on ``business_id`` between two per-business tables) and records the
batch id, so the same batch is refused the second time.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsight.operators.quality import clean_reviews, review_quarantine
from reviewsight.operators.sentiment import sentiment_totals
from reviewsight.settings import committed_children, mark_committed, new_attempt_name, next_number


def ingest_reviews(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the typed review table and its quarantine under ``out_dir``; return the typed table.

    Each run writes a new folder ``out_dir/run=<number>-<time>-<tag>`` holding
    ``reviews`` (Parquet, partitioned by ``year``) and ``quarantine`` (raw
    columns and ``reason``), then marks it committed.  Readers take the latest
    committed run, so a rerun replaces what they see and never appends to it;
    earlier runs stay untouched until their owner removes them.
    """
    number = next_number(spark, out_dir, "run=")
    run = posixpath.join(out_dir, f"run={number:08d}-{new_attempt_name()}")
    review_quarantine(raw).write.parquet(posixpath.join(run, "quarantine"))
    clean = clean_reviews(raw).withColumn("year", F.year("ts"))
    # Rows of one year meet in few tasks, so a year's folder gets few files.
    clean.hint("rebalance", "year").write.partitionBy("year").parquet(posixpath.join(run, "reviews"))
    mark_committed(spark, run)
    return read_ingested(spark, out_dir)


def latest_run(spark: SparkSession, out_dir: str) -> str:
    """Folder of the latest committed ingest run under ``out_dir``."""
    runs = committed_children(spark, out_dir, "run=")
    if not runs:
        raise FileNotFoundError(f"no committed ingest run under {out_dir}")
    return posixpath.join(out_dir, runs[-1])


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed review table of the latest run of :func:`ingest_reviews`."""
    typed = spark.read.parquet(posixpath.join(latest_run(spark, out_dir), "reviews"))
    return typed.select("review_id", "user_id", "business_id", "text", "ts")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine table of the latest run of :func:`ingest_reviews`."""
    return spark.read.parquet(posixpath.join(latest_run(spark, out_dir), "quarantine"))


def _versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    """Committed versions as ``(number, folder name)``, ascending."""
    out = []
    for name in committed_children(spark, table_dir, "version="):
        number = name.split("=", 1)[1].split("-", 1)[0]
        out.append((int(number), name))
    return sorted(out)


def read_totals(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest committed version of a totals table, or None when there is none."""
    versions = _versions(spark, table_dir)
    if not versions:
        return None
    latest = posixpath.join(table_dir, versions[-1][1])
    return spark.read.parquet(latest).select("business_id", "n_reviews", "sentiment")


def _applied_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """``batch_id`` of every batch merged so far; the list is stored with each version."""
    versions = _versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], "batch_id string")
    return spark.read.parquet(posixpath.join(table_dir, versions[-1][1], "_batches"))


def batch_totals(reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per-business review rows and sentiment of a batch of raw reviews."""
    return sentiment_totals(reviews, lexicon, stopwords, ["business_id"]).select(
        "business_id", "n_reviews", "sentiment"
    )


def merge_sentiment_totals(
    spark: SparkSession,
    table_dir: str,
    batch: DataFrame,
    lexicon: DataFrame,
    stopwords: DataFrame,
    batch_id: str,
) -> DataFrame:
    """Upsert the totals of ``batch`` into the table at ``table_dir``; return the merged table.

    A batch id already merged changes nothing.  The first merge creates the
    table.  Writers of one table must not run concurrently.
    """
    applied = _applied_batches(spark, table_dir)
    if not applied.where(F.col("batch_id") == batch_id).isEmpty():
        current = read_totals(spark, table_dir)
        assert current is not None
        return current
    versions = _versions(spark, table_dir)
    incoming = batch_totals(batch, lexicon, stopwords)
    current = read_totals(spark, table_dir)
    if current is None:
        merged = incoming
    else:
        both = current.alias("c").join(incoming.alias("b"), "business_id", "full_outer")
        merged = both.select(
            "business_id",
            (F.coalesce("c.n_reviews", F.lit(0)) + F.coalesce("b.n_reviews", F.lit(0))).cast("bigint").alias("n_reviews"),
            (F.coalesce("c.sentiment", F.lit(0)) + F.coalesce("b.sentiment", F.lit(0))).cast("bigint").alias("sentiment"),
        )
    next_version = (versions[-1][0] + 1) if versions else 1
    # A fresh folder per attempt: an unfinished earlier attempt is skipped, never removed.
    target = posixpath.join(table_dir, f"version={next_version:08d}-{new_attempt_name()}")
    merged.write.parquet(target)
    # The batch list, one id per merge, travels with the version it describes.
    applied.union(spark.createDataFrame([(batch_id,)], "batch_id string")).coalesce(1).write.parquet(
        posixpath.join(target, "_batches")
    )
    mark_committed(spark, target)
    return read_totals(spark, table_dir)


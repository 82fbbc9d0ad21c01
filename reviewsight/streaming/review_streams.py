"""Streaming jobs over review rows appended as files to a folder.

Every job is a Structured Streaming query with a checkpoint folder, so a
stopped or failed run resumes from its last committed micro-batch without
losing or double-counting rows.  Running totals live in Spark's state store
(``outputMode("update")``); each micro-batch's changed keys are written by
``foreachBatch`` into a fresh attempt folder under a folder named after the
batch id, committed last.  Readers use one committed attempt per batch id, so
a replayed batch never adds to its earlier output and nothing is deleted.  At
the end of a run the changes since the last snapshot are merged into a new
one: a plain Parquet folder with one row per key.  Batch folders that a
snapshot covers are never read again, so their owner may remove them.

The jobs here run with ``trigger(availableNow=True)``: they process every file
present, in micro-batches, then stop.  The same queries run continuously with
a processing-time trigger.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsight.functions.time import MAX_EPOCH_SECOND, MIN_EPOCH_SECOND, epoch_prefix, review_timestamp
from reviewsight.operators.sentiment import scored_token_rows
from reviewsight.settings import committed_children, mark_committed, new_attempt_name, path_exists
from reviewsight.sources.tables import REVIEWS_SCHEMA

BATCH_COLUMN = "batch_id"
SNAPSHOT = "snapshot="


def review_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Review rows of the Parquet files appearing in ``source_dir``, as a stream."""
    return (
        spark.readStream.schema(REVIEWS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _write_attempt(batch: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows into a new attempt folder of its batch id, then commit it."""
    attempt = posixpath.join(table_dir, f"{BATCH_COLUMN}={batch_id:012d}", f"attempt={new_attempt_name()}")
    batch.write.parquet(attempt)
    mark_committed(batch.sparkSession, attempt)


def _upsert_log_writer(table_dir: str):
    """A foreachBatch function writing a batch's changed rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_attempt(batch, table_dir, batch_id)

    return write


def _batch_folders(spark: SparkSession, table_dir: str) -> list[str]:
    if not path_exists(spark, table_dir):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(n for n in names if n.startswith(BATCH_COLUMN + "="))


def batch_number(folder: str) -> int:
    """The batch id in the name of a batch folder or a snapshot."""
    return int(folder.split("=")[1].split("-")[0])


def committed_batches(spark: SparkSession, table_dir: str, after: int = -1) -> dict[int, str]:
    """The folder of one committed attempt for each batch id above ``after``."""
    found = {}
    for batch in _batch_folders(spark, table_dir):
        if batch_number(batch) > after:
            attempts = committed_children(spark, posixpath.join(table_dir, batch), "attempt=")
            if attempts:
                found[batch_number(batch)] = posixpath.join(table_dir, batch, attempts[-1])
    return found


def read_batches(spark: SparkSession, table_dir: str, after: int = -1) -> DataFrame | None:
    """The rows of :func:`committed_batches`, with their ``batch_id``."""
    paths = committed_batches(spark, table_dir, after).values()
    if not paths:
        return None
    return spark.read.option("basePath", table_dir).parquet(*paths).drop("attempt")


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """The folder with the current row of each key as of the last finished run; readable as plain Parquet."""
    names = committed_children(spark, table_dir, SNAPSHOT)
    return posixpath.join(table_dir, names[-1]) if names else None


def merge_upserts(spark: SparkSession, table_dir: str, keys: list[str], schema: str) -> DataFrame:
    """Merge the batches since the last snapshot into a new one, and return its rows.

    Reads the last snapshot and the batches after it, never the whole log.
    """
    last = latest_snapshot(spark, table_dir)
    covered = batch_number(posixpath.basename(last)) if last else -1
    changes = read_batches(spark, table_dir, covered)
    if changes is not None:
        newest = max(committed_batches(spark, table_dir, covered))
        rows = changes.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long"))
        if last:
            before = spark.read.schema(schema).parquet(last)
            rows = rows.unionByName(before.withColumn(BATCH_COLUMN, F.lit(covered).cast("long")))
        values = [c for c in rows.columns if c not in (*keys, BATCH_COLUMN)]
        current = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("current"))
        last = posixpath.join(table_dir, f"{SNAPSHOT}{newest:012d}-{new_attempt_name()}")
        current.select(*keys, "current.*").write.parquet(last)
        mark_committed(spark, last)
    return spark.read.schema(schema).parquet(last) if last else spark.createDataFrame([], schema)


def _run(query_builder, checkpoint_dir: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def streaming_business_sentiment(
    spark: SparkSession,
    source_dir: str,
    lexicon: DataFrame,
    stopwords: DataFrame,
    checkpoint_dir: str,
    table_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Keep per-business review rows and sentiment up to date as reviews arrive.

    Tokens are scored against the static, broadcast scoring lexicon inside
    each micro-batch; the running sums per business are Spark state.
    """
    stream = review_stream(spark, source_dir, files_per_batch).select("business_id", "review_text")
    scored = scored_token_rows(stream, lexicon, stopwords, ["business_id"])
    marker = F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1).otherwise(0)
    totals = scored.groupBy("business_id").agg(
        F.sum(marker).cast("bigint").alias("n_reviews"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("sentiment"),
    )
    _run(totals.writeStream.outputMode("update").foreachBatch(_upsert_log_writer(table_dir)), checkpoint_dir)
    return merge_upserts(spark, table_dir, ["business_id"], "business_id string, n_reviews bigint, sentiment bigint")


def streaming_reviews_per_year(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Running review count per UTC year; late rows update their year whenever they come.

    No watermark: the state is one row per year, so it stays tiny.
    """
    stream = review_stream(spark, source_dir, files_per_batch)
    years = stream.select(F.year(review_timestamp("review_date")).alias("year")).where(F.col("year").isNotNull())
    counts = years.groupBy("year").agg(F.count(F.lit(1)).alias("n_reviews"))
    _run(counts.writeStream.outputMode("update").foreachBatch(_upsert_log_writer(table_dir)), checkpoint_dir)
    return merge_upserts(spark, table_dir, ["year"], "year int, n_reviews bigint")


def streaming_daily_review_counts(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Review rows and distinct reviewers per UTC day, late rows included.

    Two queries over the same stream: running row counts per day (state: one
    row per day), and first sightings of each (day, user) pair by streaming
    de-duplication, whose per-batch counts are added up.  Nothing is dropped
    for lateness, so the de-duplication state keeps every pair.
    """
    stream = review_stream(spark, source_dir, files_per_batch)
    days = stream.select(F.to_date(review_timestamp("review_date")).alias("day"), "user_id").where(
        F.col("day").isNotNull()
    )
    rows_dir = posixpath.join(table_dir, "rows")
    users_dir = posixpath.join(table_dir, "users")
    counts = days.groupBy("day").agg(F.count(F.lit(1)).alias("n_reviews"))
    _run(
        counts.writeStream.outputMode("update").foreachBatch(_upsert_log_writer(rows_dir)),
        posixpath.join(checkpoint_dir, "rows"),
    )
    firsts = days.dropDuplicates(["day", "user_id"])

    def count_new_pairs(batch: DataFrame, batch_id: int) -> None:
        _write_attempt(batch.groupBy("day").agg(F.count(F.lit(1)).alias("new_users")), users_dir, batch_id)

    _run(firsts.writeStream.outputMode("append").foreachBatch(count_new_pairs), posixpath.join(checkpoint_dir, "users"))
    rows = merge_upserts(spark, rows_dir, ["day"], "day date, n_reviews bigint")
    new_users = read_batches(spark, users_dir)
    if new_users is None:
        return spark.createDataFrame([], "day date, n_reviews bigint, n_users bigint")
    users = new_users.groupBy("day").agg(F.sum("new_users").cast("bigint").alias("n_users"))
    return rows.join(users, "day", "left").select(
        "day", "n_reviews", F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users")
    )


def streaming_distinct_reviews(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Pass each distinct review row once; re-delivered rows are dropped.

    The de-duplication state keeps every distinct row seen (all five columns,
    NULL equal to NULL) and survives restarts through the checkpoint; the
    Parquet file sink commits each batch exactly once.
    """
    stream = review_stream(spark, source_dir, files_per_batch)
    distinct = stream.dropDuplicates(list(REVIEWS_SCHEMA.fieldNames()))
    _run(distinct.writeStream.outputMode("append").format("parquet").option("path", output_dir), checkpoint_dir)
    return spark.read.schema(REVIEWS_SCHEMA).parquet(output_dir)


def streaming_windowed_counts(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    lateness: str = "30 days",
    window: str = "1 hour",
    files_per_batch: int = 1,
) -> DataFrame:
    """Hourly review counts per business, closed once the watermark passes.

    The watermark trails the latest review time seen by ``lateness``; a window
    is emitted once, when the watermark passes its end, and a row older than
    the watermark in force when its micro-batch starts is dropped.  State
    holds only the open windows.
    """
    stream = review_stream(spark, source_dir, files_per_batch)
    # Event time as an instant: window bounds are then aligned to UTC hours.
    # A date outside the timestamp range would stop the stream, so it counts as undated.
    seconds = epoch_prefix("review_date")
    possible = seconds.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND)
    timed = stream.select("business_id", F.when(possible, F.timestamp_seconds(seconds)).alias("ts")).where(
        F.col("ts").isNotNull()
    )
    counts = (
        timed.withWatermark("ts", lateness)
        .groupBy(F.window("ts", window).alias("w"), "business_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"))
        .select(
            "business_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n_reviews",
        )
    )
    _run(counts.writeStream.outputMode("append").format("parquet").option("path", output_dir), checkpoint_dir)
    return spark.read.parquet(output_dir)

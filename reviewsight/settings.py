"""Session-level helpers: working storage and size-checked broadcasts.

Operators never create a session or change its settings.  Iterative jobs and
streams need durable working storage; they take it from the cluster's
``spark.checkpoint.dir`` so lineage is cut in a shared folder that survives
the loss of an executor.
"""

from __future__ import annotations

import posixpath
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have to be shipped to every executor.
# Word lists (a few thousand rows) and per-partition bookkeeping tables fit
# far below it; anything larger is joined by shuffle instead.
BROADCAST_MAX_ROWS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set: working data must not land on a
    machine-local folder that other executors cannot see.  Only a
    ``local[...]`` session, whose single JVM is the whole cluster, falls back
    to a new folder under the system temporary directory.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        import tempfile

        root = tempfile.mkdtemp(prefix="reviewsight-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one run."""
    return posixpath.join(checkpoint_root(spark), "reviewsight", f"{purpose}-{uuid.uuid4().hex}")


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap on a big
    input.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound_by: DataFrame | None = None
) -> DataFrame:
    """Mark ``df`` for a broadcast join only when its size is checked small.

    ``bound_by`` is an input with at least as many rows as ``df`` (for
    instance the raw word list ``df`` is derived from); counting it is cheaper
    than computing ``df`` twice.  Beyond the bound the DataFrame is returned
    unmarked and the planner joins by shuffle, with adaptive execution
    splitting skewed partitions.
    """
    checked = df if bound_by is None else bound_by
    return F.broadcast(df) if fits_broadcast(checked, max_rows) else df


def spread(scan: DataFrame) -> DataFrame:
    """Deal the rows of a file scan over all cores before CPU-heavy per-row work.

    A scan yields one task per file split; a few large, unsplittable files
    would leave most cores idle while texts are decoded and tokenised.  A scan
    with fewer partitions than the default parallelism is dealt round-robin
    to that many; others are returned unchanged.  Asking for the partitions
    of anything but a bare scan would run its shuffles, so this belongs where
    a table is read.
    """
    target = scan.sparkSession.sparkContext.defaultParallelism
    return scan if scan.rdd.getNumPartitions() >= target else scan.repartition(target)


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used by iterative jobs and by operators that must read the same
    intermediate twice with identical row placement.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def cluster_settings(total_cores: int, input_bytes: int) -> dict[str, str]:
    """Session settings suited to running the library on ``total_cores`` over ``input_bytes``.

    The library never changes session settings itself; pass these to the
    session builder.  Shuffle partitions start at three per core or one per
    256 MiB of input, whichever is larger, and adaptive execution coalesces
    small ones and splits skewed ones.  Streams keep their state in RocksDB
    so de-duplication state can exceed executor memory.
    """
    target = 256 * 1024 * 1024
    partitions = max(3 * total_cores, -(-input_bytes // target))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target),
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


# Written last into an output folder; a folder without it is an unfinished attempt.
COMMIT_MARKER = "_COMMITTED"


def new_attempt_name() -> str:
    """A sortable, unique folder name for one write attempt (UTC time, then a random tag)."""
    import time

    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Write the commit marker into ``folder``, the last step of an attempt."""
    path, fs = _fs(spark, posixpath.join(folder, COMMIT_MARKER))
    fs.create(path, False).close()


def committed_children(spark: SparkSession, parent: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``parent`` starting with ``prefix`` that hold the commit marker.

    Unfinished attempts are skipped, never removed.
    """
    path, fs = _fs(spark, parent)
    if not fs.exists(path):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)):
            names.append(name)
    return sorted(names)


def next_number(spark: SparkSession, parent: str, prefix: str) -> int:
    """One more than the highest number of the committed folders named ``<prefix><number>-<attempt>``.

    Counting the folders instead would repeat numbers once their owner removes old ones.
    """
    names = committed_children(spark, parent, prefix)
    return max((int(name[len(prefix) :].split("-")[0]) for name in names), default=0) + 1

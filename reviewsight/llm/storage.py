"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

import posixpath
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from reviewsight.settings import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir``, and read back.

    Later steps read the files, so a lost executor costs only its own tasks,
    and no plan above repeats the work below.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Blocks of texts that one task works on, on average.
TASK_BLOCKS = 4


def dealt_by_block(number: int, *tables: DataFrame) -> list[DataFrame]:
    """Tables about ``number`` large blocks, dealt alike by their column ``block``.

    A task gets a few blocks however many there are, so what it gathers for
    them stays small.  Rows are moved before they are gathered into lists:
    gathering them first would hold lists for all blocks in every task.
    """
    return [table.repartition(-(-number // TASK_BLOCKS) or 1, "block") for table in tables]


class Scratch:
    """Stored tables that are only needed inside a ``with`` block.

    ``keep(df)`` stores a table like ``stored``.  The end of the block deletes
    the new folder that the tables were written to, so nothing built from
    them may be evaluated later.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark, self.folder, self.number = spark, scratch_path(spark, purpose), count()

    def __enter__(self) -> Scratch:
        return self

    def keep(self, df: DataFrame) -> DataFrame:
        path = posixpath.join(self.folder, str(next(self.number)))
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *error: object) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

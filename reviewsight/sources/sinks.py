"""File sinks: the ranking file, TSV reports, CSV extracts and session views.

Single-file outputs are only used where the feature asks for one file.  The
ranking is sorted and numbered by a distributed sort first; the single writer
task then only streams already-ordered partitions into the file.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsight.operators.ranking import with_position


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session temp view and read it back by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def ranking_lines(ranking: DataFrame) -> DataFrame:
    """``(business_id,sentiment)`` lines of a ranking that carries a ``rank`` column."""
    line = F.format_string("(%s,%d)", F.col("business_id"), F.col("sentiment"))
    return ranking.select(line.alias("value"))


def write_ranking(ranking: DataFrame, path: str, overwrite: bool = False, single_file: bool = True) -> None:
    """Write an ordered ranking as text lines ``(business_id,sentiment)``, best first.

    ``ranking`` must already be in rank order across its partitions (as
    ``sentiment_ranking`` returns it).  With ``single_file`` ``coalesce(1)``
    concatenates the partitions in order without another sort; otherwise each
    partition writes its own part file and the part files, read in name
    order, hold the ranking in order.  An existing path is refused unless
    ``overwrite`` is set.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    lines = ranking_lines(ranking)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode(mode).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with their 0-based line number."""
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return with_position(lines, "line_no")


def write_single_tsv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a small, ordered result as one headerless tab-separated file."""
    mode = "overwrite" if overwrite else "errorifexists"
    (
        df.coalesce(1)
        .write.mode(mode)
        .option("sep", "\t")
        .option("header", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_tsv_report(
    per_year: DataFrame,
    centroids: DataFrame,
    city_ratings: DataFrame,
    out_dir: str,
    overwrite: bool = False,
) -> dict[str, str]:
    """Write the three statistics reports as single headerless TSV files.

    Returns the folder of each report.  Per-year counts are written by year
    ascending; the other two are written ordered by their key.
    """
    paths = {
        "reviews_per_year": posixpath.join(out_dir, "reviews_per_year"),
        "postal_centroids": posixpath.join(out_dir, "postal_centroids"),
        "avg_rating_by_city": posixpath.join(out_dir, "avg_rating_by_city"),
    }
    write_single_tsv(per_year.select("year", "n_reviews").orderBy("year"), paths["reviews_per_year"], overwrite)
    write_single_tsv(
        centroids.select("postal_code", "latitude", "longitude").orderBy(F.col("postal_code").asc_nulls_last()),
        paths["postal_centroids"],
        overwrite,
    )
    write_single_tsv(
        city_ratings.select("city", "avg_stars").orderBy(F.col("city").asc_nulls_last()),
        paths["avg_rating_by_city"],
        overwrite,
    )
    return paths


def write_csv_extract(df: DataFrame, path: str, limit: int | None = None, overwrite: bool = False) -> None:
    """Write ``df`` (or its first ``limit`` rows) as one headerless CSV file.

    Fields holding a comma, quote or line break are quoted, with quotes
    doubled inside them, so standard CSV readers get the values back.
    """
    out = df.limit(limit) if limit is not None else df
    mode = "overwrite" if overwrite else "errorifexists"
    (
        out.coalesce(1)
        .write.mode(mode)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def preview(df: DataFrame, n: int = 20, order_by: list | None = None) -> DataFrame:
    """The first ``n`` rows of ``df``, in ``order_by`` when given."""
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(n)


# DuckDB statement for the table read back through the view.
PUBLISH_VIEW_SQL = "SELECT * FROM reviews"

"""Whole jobs: the statistics run, the graph run, the join run and the two sentiment runs.

Each job reads its inputs, computes its figures as lazy DataFrames, prints the
small reports a person reads, writes the files it is asked for and returns its
main result.  Only top-k lists and one-row figures are ever brought to the
driver for printing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsight.operators import businesses as B
from reviewsight.operators import graph as G
from reviewsight.operators import recommendations as V
from reviewsight.operators import reviews as R
from reviewsight.operators import sentiment as S
from reviewsight.operators.tokens import stopword_set
from reviewsight.settings import durable, spread
from reviewsight.sources import sinks
from reviewsight.sources.delimited import load_lexicon, scan_named, scan_positional
from reviewsight.sources.tables import FRIENDSHIPS_SCHEMA, REVIEWS_SCHEMA, SCHEMAS


@dataclass
class JobResult:
    """The main result of a job and the side reports it printed."""

    result: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)
    files: dict[str, str] = field(default_factory=dict)


def read_input(spark: SparkSession, path: str, table: str, fmt: str = "parquet", sep: str | None = None) -> DataFrame:
    """Read a project table from Parquet, or from a delimited file with a header.

    Delimited files bind fields by position to the table's declared schema.
    """
    if fmt == "parquet":
        return spark.read.schema(SCHEMAS[table]).parquet(path)
    if fmt == "delimited":
        default_sep = "," if table == "friendships" else "\t"
        return scan_positional(spark, path, SCHEMAS[table], sep or default_sep)
    raise ValueError(f"unknown input format {fmt!r}")


def show(title: str, df: DataFrame, n: int = 20) -> None:
    """Print a result under a title, which says so where only the first ``n`` rows follow."""
    rows = df.limit(n + 1).collect()
    print(f"== {title}" + (f" (first {n} rows)" if len(rows) > n else ""))
    for row in rows[:n]:
        print("\t".join("" if v is None else str(v) for v in row))


def review_figures(reviews: DataFrame) -> DataFrame:
    """The global review figures as one row.

    Everything comes from the per-user table in one pass: rows, rows with
    text, summed lengths and the time range per user, then one global
    aggregate over the users.  A heavy user is folded by the partial
    aggregate before the exchange.
    """
    from reviewsight.functions.text import base64_text
    from reviewsight.functions.time import review_timestamp

    typed = reviews.select(
        "user_id",
        F.length(base64_text("review_text")).alias("n_chars"),
        review_timestamp("review_date").alias("ts"),
    )
    users = typed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("x"),
        F.count("n_chars").alias("n_text"),
        F.sum("n_chars").alias("chars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    y = F.col("chars") / F.col("n_text")
    with_text = F.col("n_text") > 0
    n_pcc = F.count(F.when(with_text, F.lit(1)))
    pcc = F.try_divide(
        F.covar_pop(F.when(with_text, F.col("x")), F.when(with_text, y)),
        F.stddev_pop(F.when(with_text, F.col("x"))) * F.stddev_pop(F.when(with_text, y)),
    )
    figures = users.agg(
        F.coalesce(F.sum("x"), F.lit(0)).cast("bigint").alias("n_reviews"),
        F.count(F.lit(1)).alias("n_users"),
        F.try_divide(F.sum("chars"), F.sum("n_text")).cast("double").alias("avg_length"),
        F.when(n_pcc >= 2, pcc).cast("double").alias("length_activity_pcc"),
        F.min("first_ts").alias("first_review"),
        F.max("last_ts").alias("last_review"),
    )
    return figures.select(
        "n_reviews",
        "n_users",
        "avg_length",
        F.try_divide(F.col("n_reviews"), F.nullif(F.col("n_users"), F.lit(0))).cast("double").alias(
            "avg_reviews_per_user"
        ),
        "length_activity_pcc",
        "first_review",
        "last_review",
    )


def review_statistics_job(
    spark: SparkSession, reviews_path: str, fmt: str = "parquet", verbose: bool = True
) -> JobResult:
    """Read the review file, decode texts and dates, report the global figures.

    Reviews per year and the ten most reviewed businesses are reported
    alongside the one-row result.
    """
    reviews = read_input(spark, reviews_path, "reviews", fmt)
    figures = review_figures(spread(reviews))
    reports = {"reviews_per_year": R.reviews_per_year(reviews), "top_businesses": R.top_businesses(reviews, 10)}
    if verbose:
        figures = durable(figures)
        show("review figures", figures)
        for name, df in reports.items():
            show(name, df, 1000)
    return JobResult(figures, reports)


def degree_figures(hist: DataFrame) -> DataFrame:
    """Node and edge counts, mean and exact median degrees as one row.

    All figures are read off the degree histogram (one row per direction and
    degree value) in a single aggregate.
    """
    out = F.col("direction") == "out"
    inn = F.col("direction") == "in"
    n_nodes = F.coalesce(F.sum(F.when(out, F.col("n_nodes"))), F.lit(0))
    n_edges = F.coalesce(F.sum(F.when(out, F.col("degree") * F.col("n_nodes"))), F.lit(0))
    figures = hist.agg(
        n_nodes.cast("bigint").alias("n_nodes"),
        n_edges.cast("bigint").alias("n_edges"),
        F.try_divide(n_edges, F.nullif(n_nodes, F.lit(0))).cast("double").alias("mean_out_degree"),
        F.percentile(F.when(out, F.col("degree")), F.lit(0.5), F.col("n_nodes")).alias("median_out_degree"),
        F.percentile(F.when(inn, F.col("degree")), F.lit(0.5), F.col("n_nodes")).alias("median_in_degree"),
    )
    return figures.select(
        "n_nodes",
        "n_edges",
        "mean_out_degree",
        F.col("mean_out_degree").alias("mean_in_degree"),
        F.col("median_out_degree").cast("double"),
        F.col("median_in_degree").cast("double"),
    )


def degree_statistics_job(
    spark: SparkSession, edges_path: str, fmt: str = "parquet", verbose: bool = True
) -> JobResult:
    """Degree figures of the friendship graph, with histograms and top-10 lists."""
    edges = read_input(spark, edges_path, "friendships", fmt)
    degrees = durable(G.node_degrees(edges))
    figures = degree_figures(G.nodes_per_degree(degrees))
    reports = {
        "degree_histogram": G.nodes_per_degree(degrees).orderBy("direction", "degree"),
        "top_in_degree": G.top_nodes(degrees, "in_degree", "out_degree", 10),
        "top_out_degree": G.top_nodes(degrees, "out_degree", "in_degree", 10),
    }
    if verbose:
        show("degree figures", figures)
        for name, df in reports.items():
            show(name, df, 1000)
    return JobResult(figures, reports)


def _as_text(df: DataFrame, section: str, key: str, value_cols: list[str]) -> DataFrame:
    value = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in value_cols])
    return df.select(
        F.lit(section).alias("section"),
        F.col(key).cast("string").alias("item"),
        value.alias("value"),
    )


SECTIONS = [
    "table_counts", "review_figures", "reviews_per_year", "top_businesses", "top_reviewers", "avg_rating_by_city",
    "top_categories", "postal_centroids", "degree_figures", "top_in_degree", "top_out_degree",
]
#: Sections that grow with the listing; only their first rows are printed.
GROWING_SECTIONS = {"avg_rating_by_city", "postal_centroids"}


def statistics_report_job(
    spark: SparkSession,
    reviews_path: str,
    businesses_path: str,
    edges_path: str,
    fmt: str = "parquet",
    tsv_dir: str | None = None,
    verbose: bool = True,
) -> JobResult:
    """The whole statistics program as one report of ``(section, item, value)`` rows.

    Sections: table counts, global review figures, reviews per year, top
    businesses, reviewer activity, city ratings, top categories, postal
    centroids, degree figures and the top in- and out-degree nodes.  With
    ``tsv_dir`` the per-year counts, centroids and city ratings are also
    written as three TSV files.
    """
    reviews = read_input(spark, reviews_path, "reviews", fmt)
    businesses = read_input(spark, businesses_path, "businesses", fmt)
    edges = read_input(spark, edges_path, "friendships", fmt)
    per_year = R.reviews_per_year(reviews)
    centroids = B.postal_centroids(businesses)
    cities = B.avg_rating_by_city(businesses)
    figures = review_figures(spread(reviews))
    degrees = durable(G.node_degrees(edges))
    degree = degree_figures(G.nodes_per_degree(degrees))

    def unpivot(df: DataFrame, section: str) -> DataFrame:
        cols = df.columns
        stacked = df.select(
            F.inline(
                F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).cast("string").alias("value")) for c in cols])
            )
        )
        return stacked.select(F.lit(section).alias("section"), "item", F.coalesce("value", F.lit("")).alias("value"))

    parts = [
        _as_text(R.table_counts(reviews, businesses, edges), "table_counts", "table_name", ["n_rows"]),
        unpivot(figures, "review_figures"),
        _as_text(per_year, "reviews_per_year", "year", ["n_reviews"]),
        _as_text(R.top_businesses(reviews, 10), "top_businesses", "rank", ["business_id", "n_reviews"]),
        _as_text(R.top_reviewers(reviews, 20), "top_reviewers", "rank", ["user_id", "n_reviews"]),
        _as_text(cities, "avg_rating_by_city", "city", ["avg_stars", "n_businesses"]),
        _as_text(B.top_categories(businesses, 10), "top_categories", "rank", ["categories", "n_businesses"]),
        _as_text(centroids, "postal_centroids", "postal_code", ["latitude", "longitude", "n_businesses"]),
        unpivot(degree, "degree_figures"),
        _as_text(G.top_nodes(degrees, "in_degree", "out_degree", 10), "top_in_degree", "rank", ["node", "in_degree", "out_degree"]),
        _as_text(G.top_nodes(degrees, "out_degree", "in_degree", 10), "top_out_degree", "rank", ["node", "out_degree", "in_degree"]),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    files = {}
    if tsv_dir is not None:
        files = sinks.write_tsv_report(per_year, centroids, cities, tsv_dir)
    if verbose:
        # Stored, so that each section is computed once for the printout and the result.
        report = durable(report)
        for name in SECTIONS:
            section = report.where(F.col("section") == name).select("item", "value")
            show(name, section, 50 if name in GROWING_SECTIONS else 1000)
    return JobResult(report, {}, files)


def review_business_join_job(
    spark: SparkSession,
    reviews_path: str,
    businesses_path: str,
    edges_path: str,
    fmt: str = "parquet",
    view_name: str = "reviews_with_business",
    extract_dir: str | None = None,
    verbose: bool = True,
) -> JobResult:
    """Join reviews to businesses, publish the join as a view, rank the top 20 reviewers.

    With ``fmt="delimited"`` the three files are read by their header names,
    every column as text.  Edges are loaded and left
    unused.  With ``extract_dir`` 100 joined rows and the top 20
    are written as CSV extracts.
    """
    if fmt == "delimited":
        reviews = scan_named(spark, reviews_path, "\t")
        businesses = scan_named(spark, businesses_path, "\t")
        scan_named(spark, edges_path, ",")
    else:
        reviews = read_input(spark, reviews_path, "reviews", fmt)
        businesses = read_input(spark, businesses_path, "businesses", fmt)
        read_input(spark, edges_path, "friendships", fmt)
    if verbose:
        show("reviews preview", reviews, 20)
    joined = sinks.publish_view(R.reviews_with_business(reviews, businesses), view_name)
    top = R.top_reviewers(reviews, 20)
    if verbose:
        show(f"view {view_name}", joined, 10)
        show("top reviewers", top, 20)
    files = {}
    if extract_dir is not None:
        import posixpath

        files = {
            "join_sample": posixpath.join(extract_dir, "join_sample"),
            "top_reviewers": posixpath.join(extract_dir, "top_reviewers"),
        }
        sinks.write_csv_extract(joined, files["join_sample"], limit=100)
        sinks.write_csv_extract(top.orderBy("rank"), files["top_reviewers"])
    return JobResult(top, {"joined": joined}, files)


def _ranking_job(
    spark: SparkSession,
    scores: DataFrame,
    output_path: str | None,
    overwrite: bool,
    verbose: bool,
) -> JobResult:
    ranking = S.sentiment_ranking(scores)
    top = ranking.where(F.col("rank") < 10).orderBy("rank")
    if verbose:
        show("top 10 by sentiment (rank, business, sentiment)", top, 10)
    files = {}
    if output_path is not None:
        sinks.write_ranking(ranking, output_path, overwrite)
        files["ranking"] = output_path
    return JobResult(ranking, {"top10": top}, files)


def _word_lists(spark: SparkSession, lexicon_path: str, stopwords_path: str, fmt: str) -> tuple[DataFrame, DataFrame]:
    if fmt == "parquet":
        lexicon = load_lexicon(spark.read.schema(SCHEMAS["lexicon"]).parquet(lexicon_path))
        stop = stopword_set(spark.read.schema(SCHEMAS["stopwords"]).parquet(stopwords_path))
    else:
        from reviewsight.sources.delimited import read_lexicon_file, read_stopwords_file

        lexicon = read_lexicon_file(spark, lexicon_path)
        stop = read_stopwords_file(spark, stopwords_path)
    return lexicon, stop


def sentiment_ranking_job(
    spark: SparkSession,
    reviews_path: str,
    lexicon_path: str,
    stopwords_path: str,
    output_path: str | None,
    fmt: str = "parquet",
    overwrite: bool = False,
    verbose: bool = True,
) -> JobResult:
    """Score every review, sum per business, rank all, print the top 10, write the ranking file.

    Businesses whose reviews match nothing stay in the ranking with 0.  The
    word lists are validated (a lexicon word with two scores fails the job).
    """
    reviews = spread(read_input(spark, reviews_path, "reviews", fmt))
    lexicon, stop = _word_lists(spark, lexicon_path, stopwords_path, fmt)
    scores = S.business_sentiment(reviews, lexicon, stop)
    return _ranking_job(spark, scores, output_path, overwrite, verbose)


def matched_sentiment_ranking_job(
    spark: SparkSession,
    reviews_path: str,
    lexicon_path: str,
    stopwords_path: str,
    output_path: str | None,
    fmt: str = "parquet",
    overwrite: bool = False,
    verbose: bool = True,
) -> JobResult:
    """As :func:`sentiment_ranking_job`, over matched words only: businesses
    without a scoring word are absent."""
    reviews = spread(read_input(spark, reviews_path, "reviews", fmt))
    lexicon, stop = _word_lists(spark, lexicon_path, stopwords_path, fmt)
    scores = S.business_sentiment_matched(reviews, lexicon, stop)
    return _ranking_job(spark, scores, output_path, overwrite, verbose)


def business_recommendation_job(
    spark: SparkSession, reviews_path: str, fmt: str = "parquet", k: int = 10, verbose: bool = True
) -> JobResult:
    """Recommend ``k`` new businesses to every reviewer and check them against visits held back.

    The latest visit of each reviewer is held out and never learned from.  The
    report ``hits`` says how many reviewers were offered the place they went to
    next, beside the figure of offering everyone the most visited businesses.
    """
    visits = durable(V.first_visits(read_input(spark, reviews_path, "reviews", fmt)))
    held_out = durable(V.latest_visits(visits))
    known = durable(visits.join(held_out, ["user_id", "business_id"], "left_anti"))
    recommended = durable(V.recommend(known, k))
    n = held_out.count()
    rows = [
        (name, found, n, found / n if n else None)
        for name, found in (
            ("recommended", V.hits(recommended, held_out)),
            ("most visited", V.hits(V.recommend(known, k, hashes=0), held_out)),
        )
    ]
    quality = spark.createDataFrame(rows, "list string, hits bigint, held_out bigint, hit_rate double")
    if verbose:
        show("Held-out visits among the recommendations: list, hits, held out, hit rate", quality)
    return JobResult(recommended, {"hits": quality})


__all__ = [
    "JobResult",
    "FRIENDSHIPS_SCHEMA",
    "REVIEWS_SCHEMA",
    "review_statistics_job",
    "degree_statistics_job",
    "statistics_report_job",
    "review_business_join_job",
    "sentiment_ranking_job",
    "matched_sentiment_ranking_job",
    "business_recommendation_job",
]


# DuckDB statement over the friendships view, stating the degree figures.
DEGREE_FIGURES_SQL = """
SELECT count(*)::BIGINT AS n_nodes, coalesce(sum(out_degree), 0)::BIGINT AS n_edges,
       avg(out_degree)::DOUBLE AS mean_out_degree, avg(in_degree)::DOUBLE AS mean_in_degree,
       median(out_degree)::DOUBLE AS median_out_degree, median(in_degree)::DOUBLE AS median_in_degree
FROM (
  SELECT node, sum(o) AS out_degree, sum(i) AS in_degree
  FROM (SELECT src AS node, 1 AS o, 0 AS i FROM friendships UNION ALL SELECT dst, 0, 1 FROM friendships)
  GROUP BY node
)
"""

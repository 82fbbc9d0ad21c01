"""One runner per query over a folder of project tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds
``reviews.parquet``, ``businesses.parquet``, ``friendships.parquet``,
``lexicon.parquet`` and ``stopwords.parquet``, and returns the query's result
DataFrame.  Runners that write files put them in a fresh folder under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsight.operators import approx as A
from reviewsight.operators import change_points, clusters, nearest
from reviewsight.operators import businesses as B
from reviewsight.operators import competition as C
from reviewsight.operators import graph as G
from reviewsight.operators import near_duplicates as N
from reviewsight.operators import prepare as P
from reviewsight.operators import quality as Q
from reviewsight.operators import reviews as R
from reviewsight.operators import sentiment as S
from reviewsight.operators import tokens as T
from reviewsight.operators import words as W
from reviewsight.plans import ingest as I
from reviewsight.plans import jobs as J
from reviewsight.settings import scratch_path
from reviewsight.sources import sinks
from reviewsight.sources import tables as tb
from reviewsight.sources.delimited import load_lexicon, load_stopwords


def _rls(spark: SparkSession, data_dir: str):
    return tb.review_texts(spark, data_dir), tb.lexicon(spark, data_dir), tb.stopwords(spark, data_dir)


# Preparation and tokens ----------------------------------------------------


def decode_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.decode_reviews(tb.reviews(spark, data_dir))


def parse_review_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.parse_review_times(tb.reviews(spark, data_dir))


def parse_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.parse_businesses(tb.businesses(spark, data_dir))


def review_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.review_lengths(tb.reviews(spark, data_dir))


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.tokenize_reviews(tb.reviews(spark, data_dir))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.remove_stopwords(tb.review_texts(spark, data_dir), tb.stopwords(spark, data_dir))


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.explode_tokens(tb.review_texts(spark, data_dir))


def drop_stopword_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.drop_stopword_rows(T.explode_tokens(tb.review_texts(spark, data_dir)), tb.stopwords(spark, data_dir))


def match_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.match_lexicon(*_rls(spark, data_dir))


def score_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.score_words(*_rls(spark, data_dir))


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.token_frequencies(tb.review_texts(spark, data_dir), tb.stopwords(spark, data_dir))


# Sentiment ------------------------------------------------------------------


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.review_sentiment(*_rls(spark, data_dir))


def business_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.business_sentiment(*_rls(spark, data_dir))


def business_sentiment_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.business_sentiment_matched(*_rls(spark, data_dir))


def sentiment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sentiment_ranking(S.business_sentiment(*_rls(spark, data_dir)))


def top_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.top_sentiment(S.business_sentiment(*_rls(spark, data_dir)), 10)


def business_mean_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.business_mean_sentiment(*_rls(spark, data_dir))


def reviewer_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.reviewer_sentiment(*_rls(spark, data_dir))


def yearly_business_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.yearly_business_sentiment(*_rls(spark, data_dir))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.lexicon_coverage(*_rls(spark, data_dir))


def city_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    r, lx, sw = _rls(spark, data_dir)
    return S.city_sentiment(r, tb.businesses(spark, data_dir), lx, sw)


def category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    r, lx, sw = _rls(spark, data_dir)
    return S.category_sentiment(r, tb.businesses(spark, data_dir), lx, sw)


def top_sentiment_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    r, lx, sw = _rls(spark, data_dir)
    return S.top_sentiment_per_city(r, tb.businesses(spark, data_dir), lx, sw, 3)


def sentiment_vs_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    r, lx, sw = _rls(spark, data_dir)
    return S.sentiment_vs_stars(r, tb.businesses(spark, data_dir), lx, sw)


def business_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    r, lx, sw = _rls(spark, data_dir)
    return S.business_profile(tb.businesses(spark, data_dir), r, lx, sw)


# Review statistics ----------------------------------------------------------


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.table_counts(
        tb.reviews(spark, data_dir), tb.businesses(spark, data_dir), tb.friendships(spark, data_dir)
    )


def distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_reviewers(tb.reviews(spark, data_dir))


def avg_review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.avg_review_length(tb.review_texts(spark, data_dir))


def avg_review_length_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.avg_review_length(tb.review_texts(spark, data_dir), compat=True)


def reviews_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reviews_per_business(tb.reviews(spark, data_dir))


def reviews_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reviews_per_user(tb.reviews(spark, data_dir))


def reviews_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reviews_per_year(tb.reviews(spark, data_dir))


def review_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.review_time_range(tb.reviews(spark, data_dir))


def reviewer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reviewer_profile(tb.review_texts(spark, data_dir))


def reviewer_profile_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reviewer_profile(tb.review_texts(spark, data_dir), compat=True)


def avg_reviews_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.avg_reviews_per_user(tb.reviews(spark, data_dir))


def avg_reviews_per_user_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.avg_reviews_per_user(tb.reviews(spark, data_dir), compat=True)


def activity_length_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.activity_length_correlation(tb.review_texts(spark, data_dir))


def activity_length_correlation_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.activity_length_correlation(tb.review_texts(spark, data_dir), compat=True)


def top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_businesses(tb.reviews(spark, data_dir), 10)


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_reviewers(tb.reviews(spark, data_dir), 20)


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reviewer_cohorts(tb.reviews(spark, data_dir))


def reviews_with_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reviews_with_business(tb.reviews(spark, data_dir), tb.businesses(spark, data_dir))


# Business statistics --------------------------------------------------------


def avg_rating_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.avg_rating_by_city(tb.businesses(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.category_counts(tb.businesses(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.top_categories(tb.businesses(spark, data_dir), 10)


def postal_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.postal_centroids(tb.businesses(spark, data_dir))


def local_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.local_competition(tb.businesses(spark, data_dir))


def nearest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest.nearest_businesses(tb.businesses(spark, data_dir))


def business_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.business_clusters(tb.businesses(spark, data_dir))


def sentiment_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_points.sentiment_change_points(*_rls(spark, data_dir))


def distinctive_business_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.distinctive_business_words(tb.review_texts(spark, data_dir), tb.stopwords(spark, data_dir), 10)


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    r, lx, sw = _rls(spark, data_dir)
    return W.lexicon_candidates(r, tb.businesses(spark, data_dir), lx, sw)


# Graph degrees --------------------------------------------------------------


def edge_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.edge_endpoints(tb.friendships(spark, data_dir))


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.node_degrees(tb.friendships(spark, data_dir))


def mean_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.mean_degree(tb.friendships(spark, data_dir))


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.degree_histogram(tb.friendships(spark, data_dir))


def median_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.median_degree(tb.friendships(spark, data_dir))


def median_degree_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.median_degree_compat(tb.friendships(spark, data_dir))


def top_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.top_in_degree(tb.friendships(spark, data_dir), 10)


def top_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.top_out_degree(tb.friendships(spark, data_dir), 10)


def reviewer_degree_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.reviewer_degree_activity(tb.reviews(spark, data_dir), tb.friendships(spark, data_dir))


# Data quality -----------------------------------------------------------------


def review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.review_quarantine(tb.reviews(spark, data_dir))


def duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_reviews(tb.reviews(spark, data_dir))


def latest_review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.latest_review_versions(tb.reviews(spark, data_dir))


def near_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.near_duplicate_reviews(tb.review_texts(spark, data_dir))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.orphan_reviews(tb.reviews(spark, data_dir), tb.businesses(spark, data_dir))


def review_count_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.review_count_mismatch(tb.reviews(spark, data_dir), tb.businesses(spark, data_dir))


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = scratch_path(spark, "ingest")
    return I.ingest_reviews(spark, tb.reviews(spark, data_dir), out_dir)


# Approximate figures ----------------------------------------------------------


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_reviewers(tb.reviews(spark, data_dir))


def approx_distinct_reviewers_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_reviewers_per_business(tb.reviews(spark, data_dir))


def approx_median_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_median_degree(tb.friendships(spark, data_dir))


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_review_length_quantiles(tb.review_texts(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_frequent_words(tb.review_texts(spark, data_dir), tb.stopwords(spark, data_dir), 20)


# Sources and sinks ------------------------------------------------------------


def load_stopwords_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_stopwords(tb.stopwords(spark, data_dir))


def load_lexicon_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_lexicon(tb.lexicon(spark, data_dir))


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.publish_view(tb.reviews(spark, data_dir), "reviews")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    order = [F.col("review_id").asc(), F.col("review_date").asc_nulls_first()]
    return sinks.preview(tb.reviews(spark, data_dir), 20, order)


def write_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "ranking")
    ranking = S.sentiment_ranking(S.business_sentiment(*_rls(spark, data_dir)))
    sinks.write_ranking(ranking, path)
    return sinks.read_lines(spark, path)


def write_tsv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = scratch_path(spark, "tsv-report")
    reviews, businesses = tb.reviews(spark, data_dir), tb.businesses(spark, data_dir)
    paths = sinks.write_tsv_report(
        R.reviews_per_year(reviews), B.postal_centroids(businesses), B.avg_rating_by_city(businesses), out_dir
    )
    parts = [
        spark.read.text(path).select(F.lit(name).alias("report"), F.col("value").alias("line"))
        for name, path in paths.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def write_csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    import posixpath

    out_dir = scratch_path(spark, "csv-extract")
    reviews, businesses = tb.reviews(spark, data_dir), tb.businesses(spark, data_dir)
    join_path = posixpath.join(out_dir, "join_sample")
    top_path = posixpath.join(out_dir, "top_reviewers")
    sinks.write_csv_extract(R.reviews_with_business(reviews, businesses), join_path, limit=100)
    sinks.write_csv_extract(R.top_reviewers(reviews, 20).orderBy("rank"), top_path)
    counts = [
        spark.read.option("multiLine", True).option("escape", '"').csv(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("extract"), "n_rows"
        )
        for name, path in (("join_sample", join_path), ("top_reviewers", top_path))
    ]
    return counts[0].unionByName(counts[1])


# Whole jobs -------------------------------------------------------------------


def review_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.review_statistics_job(spark, tb.table_path(data_dir, "reviews")).result


def degree_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.degree_statistics_job(spark, tb.table_path(data_dir, "friendships")).result


def statistics_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.statistics_report_job(
        spark,
        tb.table_path(data_dir, "reviews"),
        tb.table_path(data_dir, "businesses"),
        tb.table_path(data_dir, "friendships"),
    ).result


def review_business_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.review_business_join_job(
        spark,
        tb.table_path(data_dir, "reviews"),
        tb.table_path(data_dir, "businesses"),
        tb.table_path(data_dir, "friendships"),
    ).result


def sentiment_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.sentiment_ranking_job(
        spark,
        tb.table_path(data_dir, "reviews"),
        tb.table_path(data_dir, "lexicon"),
        tb.table_path(data_dir, "stopwords"),
        scratch_path(spark, "sentiment-ranking"),
    ).result


def matched_sentiment_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.matched_sentiment_ranking_job(
        spark,
        tb.table_path(data_dir, "reviews"),
        tb.table_path(data_dir, "lexicon"),
        tb.table_path(data_dir, "stopwords"),
        scratch_path(spark, "matched-ranking"),
    ).result


def business_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.business_recommendation_job(spark, tb.table_path(data_dir, "reviews")).result


# Graph algorithms ---------------------------------------------------------------


def mutual_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    from reviewsight.operators import graph_algorithms as GA

    return GA.mutual_friendships(tb.friendships(spark, data_dir))


def friendship_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    from reviewsight.operators import graph_algorithms as GA

    return GA.friendship_triangles(tb.friendships(spark, data_dir))


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    from reviewsight.operators import graph_algorithms as GA

    return GA.friend_components(tb.friendships(spark, data_dir))


def reviewer_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    from reviewsight.operators import graph_algorithms as GA

    return GA.reviewer_pagerank(tb.friendships(spark, data_dir))


def friendship_kcore(spark: SparkSession, data_dir: str) -> DataFrame:
    from reviewsight.operators import graph_algorithms as GA

    return GA.friendship_kcore(tb.friendships(spark, data_dir))


def hops_from_top_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    from reviewsight.operators import graph_algorithms as GA

    top = R.top_reviewers(tb.reviews(spark, data_dir), 1).select(F.col("user_id").alias("node"))
    return GA.hops_from(tb.friendships(spark, data_dir), top)


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    from reviewsight.operators import graph_algorithms as GA

    return GA.friend_communities(tb.friendships(spark, data_dir))


def star_rating_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    from reviewsight.operators.rating_model import star_rating_from_text as predict

    r, lx, sw = _rls(spark, data_dir)
    return predict(r, tb.businesses(spark, data_dir), lx, sw)


def business_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.business_sentiment_trend(*_rls(spark, data_dir))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.review_bursts(tb.reviews(spark, data_dir))


def category_label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    r, lx, sw = _rls(spark, data_dir)
    return S.category_label_sentiment(r, tb.businesses(spark, data_dir), lx, sw)


def friends_of_friends_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    from reviewsight.operators import graph_algorithms as GA

    return GA.friends_of_friends_approx(tb.friendships(spark, data_dir))

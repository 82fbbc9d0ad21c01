"""Each query with a DuckDB statement returns the same rows as that statement.

Rows are compared as multisets after rounding doubles to nine places.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from reviewsight.operators import businesses as B
from reviewsight.operators import competition as C
from reviewsight.operators import graph as G
from reviewsight.operators import graph_algorithms as GA
from reviewsight.operators import prepare as P
from reviewsight.operators import quality as Q
from reviewsight.operators import reviews as R
from reviewsight.operators import tokens as T
from reviewsight.operators import words as W
from reviewsight.plans import from_tables as q
from reviewsight.plans import jobs as J
from reviewsight.sources import sinks as K
from tests import bruteforce as bf

CASES = {
    "table_counts": (q.table_counts, R.TABLE_COUNTS_SQL),
    "distinct_reviewers": (q.distinct_reviewers, R.DISTINCT_REVIEWERS_SQL),
    "reviews_per_business": (q.reviews_per_business, R.REVIEWS_PER_BUSINESS_SQL),
    "reviews_per_user": (q.reviews_per_user, R.REVIEWS_PER_USER_SQL),
    "reviews_per_year": (q.reviews_per_year, R.REVIEWS_PER_YEAR_SQL),
    "review_time_range": (q.review_time_range, R.REVIEW_TIME_RANGE_SQL),
    "avg_reviews_per_user": (q.avg_reviews_per_user, R.AVG_REVIEWS_PER_USER_SQL),
    "avg_reviews_per_user_compat": (q.avg_reviews_per_user_compat, R.AVG_REVIEWS_PER_USER_COMPAT_SQL),
    "top_businesses": (q.top_businesses, R.TOP_BUSINESSES_SQL),
    "top_reviewers": (q.top_reviewers, R.TOP_REVIEWERS_SQL),
    "reviews_with_business": (q.reviews_with_business, R.REVIEWS_WITH_BUSINESS_SQL),
    "avg_rating_by_city": (q.avg_rating_by_city, B.AVG_RATING_BY_CITY_SQL),
    "category_counts": (q.category_counts, B.CATEGORY_COUNTS_SQL),
    "top_categories": (q.top_categories, B.TOP_CATEGORIES_SQL),
    "postal_centroids": (q.postal_centroids, B.POSTAL_CENTROIDS_SQL),
    "parse_businesses": (q.parse_businesses, P.PARSE_BUSINESSES_SQL),
    "parse_review_times": (q.parse_review_times, P.PARSE_REVIEW_TIMES_SQL),
    "edge_endpoints": (q.edge_endpoints, G.EDGE_ENDPOINTS_SQL),
    "node_degrees": (q.node_degrees, G.NODE_DEGREES_SQL),
    "mean_degree": (q.mean_degree, G.MEAN_DEGREE_SQL),
    "degree_histogram": (q.degree_histogram, G.DEGREE_HISTOGRAM_SQL),
    "median_degree": (q.median_degree, G.MEDIAN_DEGREE_SQL),
    "median_degree_compat": (q.median_degree_compat, G.MEDIAN_DEGREE_COMPAT_SQL),
    "top_in_degree": (q.top_in_degree, G.TOP_IN_DEGREE_SQL),
    "top_out_degree": (q.top_out_degree, G.TOP_OUT_DEGREE_SQL),
    "reviewer_degree_activity": (q.reviewer_degree_activity, G.REVIEWER_DEGREE_ACTIVITY_SQL),
    "orphan_reviews": (q.orphan_reviews, Q.ORPHAN_REVIEWS_SQL),
    "review_count_mismatch": (q.review_count_mismatch, Q.REVIEW_COUNT_MISMATCH_SQL),
    "duplicate_reviews": (q.duplicate_reviews, Q.DUPLICATE_REVIEWS_SQL),
    "load_stopwords": (q.load_stopwords_table, T.LOAD_STOPWORDS_SQL),
    "load_lexicon": (q.load_lexicon_table, T.LOAD_LEXICON_SQL),
    "publish_view": (q.publish_view, K.PUBLISH_VIEW_SQL),
    "mutual_friendships": (q.mutual_friendships, GA.MUTUAL_FRIENDSHIPS_SQL),
    "friendship_triangles": (q.friendship_triangles, GA.FRIENDSHIP_TRIANGLES_SQL),
    "latest_review_versions": (q.latest_review_versions, Q.LATEST_REVIEW_VERSIONS_SQL),
    "degree_statistics_job": (q.degree_statistics_job, J.DEGREE_FIGURES_SQL),
    "review_business_join_job": (q.review_business_join_job, R.TOP_REVIEWERS_SQL),
    "reviewer_cohorts": (q.reviewer_cohorts, R.REVIEWER_COHORTS_SQL),
    "local_competition": (q.local_competition, C.LOCAL_COMPETITION_SQL),
    "distinctive_business_words": (q.distinctive_business_words, W.DISTINCTIVE_BUSINESS_WORDS_SQL),
    "lexicon_candidates": (q.lexicon_candidates, W.LEXICON_CANDIDATES_SQL),
}

TABLES = ["reviews", "businesses", "friendships", "lexicon", "stopwords"]


def _norm(value):
    if isinstance(value, float):
        return None if value != value else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def duckdb_rows(data_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    if "review_words" in sql:
        words = [
            {"business_id": r["business_id"], "words": sorted(set(bf.tokens(bf.decode(r["review_text"])) or []))}
            for r in bf.rows(data_dir, "reviews")
        ]
        con.register("review_words", pa.Table.from_pylist(words))
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, name):
    runner, sql = CASES[name]
    got_df = runner(spark, data_dir)
    got = Counter(tuple(_norm(v) for v in row) for row in got_df.collect())
    want = duckdb_rows(data_dir, sql)
    assert got == want

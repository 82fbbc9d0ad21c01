"""Readers and writers: round trips, refusals and validation."""

from __future__ import annotations

import os

import pytest

from reviewsight.operators import businesses as B
from reviewsight.operators import reviews as R
from reviewsight.sources import sinks
from reviewsight.sources.delimited import (
    load_lexicon,
    read_lexicon_file,
    read_stopwords_file,
    scan_named,
    scan_positional,
)
from reviewsight.sources.tables import REVIEWS_SCHEMA


def test_positional_keeps_quotes_and_nulls(spark, tmp_out):
    path = os.path.join(tmp_out, "r.tsv")
    with open(path, "w") as f:
        # Made-up review lines: a quoted field, an empty field and a short row.
        f.write("id\tuser\tbiz\ttext\tdate\n")
        f.write('r1\tu1\t"b1"\t"Z29vZA=="\t1\n')
        f.write("r2\tu2\tb2\t\t2\n")
        f.write("r3\tu3\tb3\n")
    rows = {r.review_id: tuple(r) for r in scan_positional(spark, path, REVIEWS_SCHEMA).collect()}
    assert rows["r1"] == ("r1", "u1", '"b1"', '"Z29vZA=="', "1")
    assert rows["r2"] == ("r2", "u2", "b2", None, "2")
    assert rows["r3"] == ("r3", "u3", "b3", None, None)


def test_named_strips_quotes(spark, tmp_out):
    path = os.path.join(tmp_out, "b.tsv")
    with open(path, "w") as f:
        f.write("business_id\tname\tcity\n")
        f.write('b1\t"Tab\there"\t"He said ""hi"""\n')
        f.write('b2\t"two\nlines"\t\n')
    rows = {r.business_id: tuple(r) for r in scan_named(spark, path).collect()}
    assert rows["b1"] == ("b1", "Tab\there", 'He said "hi"')
    assert rows["b2"] == ("b2", "two\nlines", None)


def test_word_list_files(spark, tmp_out):
    lex = os.path.join(tmp_out, "lex.tsv")
    stop = os.path.join(tmp_out, "stop.txt")
    with open(lex, "w") as f:
        f.write("good\t3\nbad\t-3\ngood\t3\nnot good\t-2\n")
    with open(stop, "w") as f:
        f.write("the\nthe\nAnd\n")
    assert sorted(tuple(r) for r in read_lexicon_file(spark, lex).collect()) == [("bad", -3), ("good", 3), ("not good", -2)]
    assert sorted(r.word for r in read_stopwords_file(spark, stop).collect()) == ["And", "the"]


def test_conflicting_lexicon_fails(spark):
    lex = spark.createDataFrame([("good", 3), ("good", 2), ("bad", -3)], "word string, score int")
    with pytest.raises(ValueError, match="good"):
        load_lexicon(lex)


def test_ranking_file(spark, tmp_out):
    ranking = spark.createDataFrame(
        [(0, "b1", 9), (1, "b3", 1), (2, "b9", -6)], "rank bigint, business_id string, sentiment bigint"
    ).orderBy("rank")
    path = os.path.join(tmp_out, "ranking")
    sinks.write_ranking(ranking, path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    lines = [tuple(r) for r in sinks.read_lines(spark, path).orderBy("line_no").collect()]
    assert lines == [(0, "(b1,9)"), (1, "(b3,1)"), (2, "(b9,-6)")]
    with pytest.raises(Exception):
        sinks.write_ranking(ranking, path)
    sinks.write_ranking(ranking, path, overwrite=True)


def test_tsv_report_parses_back(spark, sf001, tmp_out):
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    businesses = spark.read.parquet(f"{sf001}/businesses.parquet")
    per_year, cities = R.reviews_per_year(reviews), B.avg_rating_by_city(businesses)
    paths = sinks.write_tsv_report(per_year, B.postal_centroids(businesses), cities, tmp_out)
    for name, path in paths.items():
        assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1
    lines = [r.value for r in spark.read.text(paths["reviews_per_year"]).collect()]
    assert [tuple(int(x) for x in line.split("\t")) for line in lines] == [tuple(r) for r in per_year.collect()]
    parsed = {}
    for line in (r.value for r in spark.read.text(paths["avg_rating_by_city"]).collect()):
        city, avg = line.split("\t")
        parsed[city or None] = float(avg) if avg else None
    assert parsed == {r.city: r.avg_stars for r in cities.collect()}


def test_publish_view_replaces(spark):
    first = spark.createDataFrame([(1,)], "x int")
    second = spark.createDataFrame([(2,), (2,)], "x int")
    sinks.publish_view(first, "some_view")
    back = sinks.publish_view(second, "some_view")
    assert [r.x for r in back.collect()] == [2, 2]
    assert [r.x for r in spark.sql("SELECT x FROM some_view").collect()] == [2, 2]


def test_csv_extract_round_trip(spark, sf001, tmp_out):
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    businesses = spark.read.parquet(f"{sf001}/businesses.parquet")
    joined = R.reviews_with_business(reviews, businesses)
    path = os.path.join(tmp_out, "join_sample")
    sinks.write_csv_extract(joined, path, limit=100)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1
    back = (
        spark.read.schema(joined.schema)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    rows = back.collect()
    assert len(rows) == 100
    # Empty strings come back as NULL; compare with that normalisation.
    from pyspark.sql import functions as F

    norm = [F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in joined.dtypes]
    whole = {tuple(r) for r in joined.select(*norm).collect()}
    assert all(tuple(r) in whole for r in rows)

"""Streaming jobs on small made-up review files appended to a landing folder."""

from __future__ import annotations

import base64
import calendar
import datetime as dt
import os

from reviewsight.streaming import review_streams as RS

SCHEMA = "review_id string, user_id string, business_id string, review_text string, review_date string"


def epoch(y, mo, d, h=0, mi=0):
    return str(calendar.timegm(dt.datetime(y, mo, d, h, mi).timetuple()))


def b64(s):
    return base64.b64encode(s.encode()).decode()


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_sentiment_survives_restart(spark, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    lexicon = spark.createDataFrame([("good", 3), ("bad", -3)], "word string, score int")
    stop = spark.createDataFrame([("the",)], "word string")
    # Made-up reviews, the second file re-delivering one row of the first.
    land(spark, landing, "f1", [("r1", "u1", "b1", b64("good good"), epoch(2012, 1, 1)),
                                ("r2", "u2", "b2", b64("the bad"), epoch(2012, 1, 2))])
    ck, out = os.path.join(tmp_out, "ck"), os.path.join(tmp_out, "out")
    first = {r.business_id: (r.n_reviews, r.sentiment) for r in
             RS.streaming_business_sentiment(spark, landing + "/*", lexicon, stop, ck, out).collect()}
    assert first == {"b1": (1, 6), "b2": (1, -3)}
    land(spark, landing, "f2", [("r1", "u1", "b1", b64("good good"), epoch(2012, 1, 1)),
                                ("r3", "u3", "b3", None, "n/a")])
    again = {r.business_id: (r.n_reviews, r.sentiment) for r in
             RS.streaming_business_sentiment(spark, landing + "/*", lexicon, stop, ck, out).collect()}
    assert again == {"b1": (2, 12), "b2": (1, -3), "b3": (1, 0)}


def test_distinct_rows_and_years(spark, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    row = ("r1", "u1", "b1", None, epoch(2015, 5, 5))
    land(spark, landing, "f1", [row, row, ("r1", "u1", "b1", "eA==", epoch(2016, 5, 5))])
    land(spark, landing, "f2", [row, ("r2", "u2", "b1", "eA==", epoch(2009, 1, 1))])
    distinct = RS.streaming_distinct_reviews(spark, landing + "/*", os.path.join(tmp_out, "ck1"), os.path.join(tmp_out, "o1"))
    assert sorted(r.review_id for r in distinct.collect()) == ["r1", "r1", "r2"]
    years = RS.streaming_reviews_per_year(spark, landing + "/*", os.path.join(tmp_out, "ck2"), os.path.join(tmp_out, "o2"))
    assert sorted(tuple(r) for r in years.collect()) == [(2009, 1), (2015, 3), (2016, 1)]
    days = RS.streaming_daily_review_counts(spark, landing + "/*", os.path.join(tmp_out, "ck3"), os.path.join(tmp_out, "o3"))
    assert sorted(tuple(r) for r in days.collect()) == [
        (dt.date(2009, 1, 1), 1, 1), (dt.date(2015, 5, 5), 3, 1), (dt.date(2016, 5, 5), 1, 1)
    ]


def test_windows_close_and_drop_late_rows(spark, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    land(spark, landing, "f1", [("r1", "u", "b1", "", epoch(2020, 1, 1, 10, 5)),
                                ("r2", "u", "b1", "", epoch(2020, 1, 1, 10, 50))])
    land(spark, landing, "f2", [("r3", "u", "b1", "", epoch(2020, 1, 1, 14, 0))])
    land(spark, landing, "f3", [("r5", "u", "b1", "", epoch(2020, 1, 1, 18, 0))])
    # r4 arrives after the watermark (latest time minus the allowance) passed its hour: dropped.
    land(spark, landing, "f4", [("r4", "u", "b1", "", epoch(2020, 1, 1, 10, 30)),
                                ("r6", "u", "b1", "", epoch(2020, 1, 2, 18, 0))])
    out = RS.streaming_windowed_counts(
        spark, landing + "/*", os.path.join(tmp_out, "ck"), os.path.join(tmp_out, "o"), lateness="1 hour"
    )
    got = {(r.window_start.hour, r.n_reviews) for r in out.collect() if r.window_start.day == 1}
    assert (10, 2) in got and (14, 1) in got
    assert (10, 3) not in got


def test_snapshot_has_one_row_per_key(spark, tmp_out):
    # Made-up changes of three micro-batches; the second run sees batch 1 again, as after a failure.
    schema = "year int, n_reviews bigint"

    def batch(number, *rows):
        RS._write_attempt(spark.createDataFrame(rows, schema), tmp_out, number)

    assert RS.merge_upserts(spark, tmp_out, ["year"], schema).isEmpty()
    batch(0, (2010, 1), (None, 1))
    batch(1, (2010, 3))
    assert {tuple(r) for r in RS.merge_upserts(spark, tmp_out, ["year"], schema).collect()} == {(2010, 3), (None, 1)}
    first = RS.latest_snapshot(spark, tmp_out)
    batch(1, (2010, 99))
    batch(2, (2011, 1), (None, 2))
    RS.merge_upserts(spark, tmp_out, ["year"], schema)
    plain = spark.read.parquet(RS.latest_snapshot(spark, tmp_out))
    assert RS.latest_snapshot(spark, tmp_out) != first
    assert sorted(map(tuple, plain.collect()), key=str) == [(2010, 3), (2011, 1), (None, 2)]
    again = RS.merge_upserts(spark, tmp_out, ["year"], schema)
    assert again.inputFiles() == plain.inputFiles()

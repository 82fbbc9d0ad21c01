"""Text and sentiment queries checked against plain-Python statements of the same rules."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from reviewsight.plans import from_tables as q
from tests import bruteforce as bf


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_decode_reviews(spark, data_dir):
    got = Counter((r.review_id, r.text) for r in q.decode_reviews(spark, data_dir).collect())
    want = Counter((r["review_id"], bf.decode(r["review_text"])) for r in bf.rows(data_dir, "reviews"))
    assert got == want


def test_review_lengths(spark, data_dir):
    got = Counter(tuple(r) for r in q.review_lengths(spark, data_dir).collect())
    want = Counter()
    for r in bf.rows(data_dir, "reviews"):
        t = bf.decode(r["review_text"])
        if t is None:
            want[(r["review_id"], None, None, None)] += 1
        else:
            want[(r["review_id"], len(t), len(t.encode("utf-16-le")) // 2, len(t.encode()))] += 1
    assert got == want


def test_tokenize_and_remove_stopwords(spark, data_dir):
    _, stop = bf.word_lists(data_dir)
    got = Counter((r.review_id, r.business_id, None if r.tokens is None else tuple(r.tokens))
                  for r in q.tokenize_reviews(spark, data_dir).collect())
    got_stop = Counter((r.review_id, r.business_id, None if r.tokens is None else tuple(r.tokens))
                       for r in q.remove_stopwords(spark, data_dir).collect())
    want, want_stop = Counter(), Counter()
    for r in bf.rows(data_dir, "reviews"):
        toks = bf.tokens(bf.decode(r["review_text"]))
        key = (r["review_id"], r["business_id"])
        want[key + (None if toks is None else tuple(toks),)] += 1
        want_stop[key + (None if toks is None else tuple(w for w in toks if w not in stop),)] += 1
    assert got == want
    assert got_stop == want_stop


def test_token_rows(spark, data_dir):
    lexicon, stop = bf.word_lists(data_dir)
    exploded, kept, matched, scored = Counter(), Counter(), Counter(), Counter()
    for r in bf.rows(data_dir, "reviews"):
        for pos, w in enumerate(bf.tokens(bf.decode(r["review_text"])) or []):
            row = (r["review_id"], r["business_id"], pos, w)
            exploded[row] += 1
            if w not in stop:
                kept[row] += 1
                scored[row + (lexicon.get(w, 0),)] += 1
                if w in lexicon:
                    matched[row + (lexicon[w],)] += 1
    assert Counter(tuple(r) for r in q.explode_tokens(spark, data_dir).collect()) == exploded
    assert Counter(tuple(r) for r in q.drop_stopword_rows(spark, data_dir).collect()) == kept
    assert Counter(tuple(r) for r in q.match_lexicon(spark, data_dir).collect()) == matched
    assert Counter(tuple(r) for r in q.score_words(spark, data_dir).collect()) == scored


def test_review_and_business_sentiment(spark, data_dir):
    scored = bf.scored_reviews(data_dir)
    got = Counter(tuple(r) for r in q.review_sentiment(spark, data_dir).collect())
    assert got == Counter((r["review_id"], r["business_id"], r["sentiment"]) for r in scored)
    want = bf.business_sentiment(data_dir)
    assert {r.business_id: r.sentiment for r in q.business_sentiment(spark, data_dir).collect()} == want
    matched = {r.business_id: r.sentiment for r in q.business_sentiment_matched(spark, data_dir).collect()}
    assert matched == bf.business_sentiment_matched(data_dir)
    assert all(want[b] == s for b, s in matched.items())


def test_rankings(spark, data_dir):
    want = sorted(bf.business_sentiment(data_dir).items(), key=lambda kv: (-kv[1], kv[0].encode()))
    ranking = [tuple(r) for r in q.sentiment_ranking(spark, data_dir).orderBy("rank").collect()]
    assert ranking == [(i, b, s) for i, (b, s) in enumerate(want)]
    top = [tuple(r) for r in q.top_sentiment(spark, data_dir).orderBy("rank").collect()]
    assert top == [(i, b, s) for i, (b, s) in enumerate(want[:10])]
    lines = [tuple(r) for r in q.write_ranking(spark, data_dir).orderBy("line_no").collect()]
    assert lines == [(i, f"({b},{s})") for i, (b, s) in enumerate(want)]
    job = [tuple(r) for r in q.sentiment_ranking_job(spark, data_dir).orderBy("rank").collect()]
    assert job == ranking
    matched = sorted(bf.business_sentiment_matched(data_dir).items(), key=lambda kv: (-kv[1], kv[0].encode()))
    mjob = [tuple(r) for r in q.matched_sentiment_ranking_job(spark, data_dir).orderBy("rank").collect()]
    assert mjob == [(i, b, s) for i, (b, s) in enumerate(matched)]


def test_grouped_sentiment(spark, data_dir):
    scored = bf.scored_reviews(data_dir)
    per_b, per_u, per_by = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in scored:
        per_b[r["business_id"]].append(r["sentiment"])
        per_u[r["user_id"]].append(r["sentiment"])
        year = r["ts"].year if r["ts"] else None
        per_by[(r["business_id"], year)].append(r["sentiment"])
    got = {r.business_id: (r.n_reviews, r.mean_sentiment) for r in q.business_mean_sentiment(spark, data_dir).collect()}
    assert set(got) == set(per_b)
    for b, v in per_b.items():
        assert got[b][0] == len(v) and close(got[b][1], sum(v) / len(v))
    got = {r.user_id: tuple(r)[1:] for r in q.reviewer_sentiment(spark, data_dir).collect()}
    assert set(got) == set(per_u)
    for u, v in per_u.items():
        assert got[u][:2] == (len(v), sum(v)) and close(got[u][2], sum(v) / len(v))
    got = {(r.business_id, r.year): (r.n_reviews, r.sentiment) for r in q.yearly_business_sentiment(spark, data_dir).collect()}
    assert got == {k: (len(v), sum(v)) for k, v in per_by.items()}


def test_listing_sentiment(spark, data_dir):
    scored = bf.scored_reviews(data_dir)
    listing = {b["business_id"]: b for b in bf.rows(data_dir, "businesses")}
    city, cat = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    per_b = defaultdict(list)
    for r in scored:
        per_b[r["business_id"]].append(r)
        b = listing.get(r["business_id"])
        if b is None:
            continue
        for acc, key in ((city, b["city"]), (cat, b["categories"] or None)):
            acc[key][0] += 1
            acc[key][1] += r["sentiment"]
    assert {r.city: [r.n_reviews, r.sentiment] for r in q.city_sentiment(spark, data_dir).collect()} == dict(city)
    assert {r.categories: [r.n_reviews, r.sentiment] for r in q.category_sentiment(spark, data_dir).collect()} == dict(cat)

    by_city = defaultdict(list)
    for bid, rs in per_b.items():
        if bid in listing:
            by_city[listing[bid]["city"]].append((bid, sum(x["sentiment"] for x in rs)))
    want = set()
    for c, items in by_city.items():
        items.sort(key=lambda kv: (-kv[1], kv[0].encode()))
        for i, (bid, s) in enumerate(items[:3]):
            want.add((c, i + 1, bid, s))
    assert {tuple(r) for r in q.top_sentiment_per_city(spark, data_dir).collect()} == want

    pairs = [
        (sum(x["sentiment"] for x in rs) / len(rs), listing[bid]["stars"])
        for bid, rs in per_b.items()
        if bid in listing and listing[bid]["stars"] is not None
    ]
    row = q.sentiment_vs_stars(spark, data_dir).first()
    assert row.n_businesses == len(pairs)
    assert close(row.pcc, bf.pearson(pairs), 1e-7)

    profile = {r.business_id: tuple(r) for r in q.business_profile(spark, data_dir).collect()}
    assert set(profile) == set(listing)
    for bid, b in listing.items():
        rs = per_b.get(bid, [])
        ts = [x["ts"] for x in rs if x["ts"] is not None]
        assert profile[bid] == (
            bid, b["name"], b["city"], b["stars"], len(rs), sum(x["sentiment"] for x in rs),
            min(ts) if ts else None, max(ts) if ts else None,
        )


def test_token_frequencies_and_coverage(spark, data_dir):
    want = bf.token_counts(data_dir)
    got = {r.word: (r.n_occurrences, r.n_reviews) for r in q.token_frequencies(spark, data_dir).collect()}
    assert got == want
    lexicon, stop = bf.word_lists(data_dir)
    cov = defaultdict(lambda: [0, 0])
    for r in bf.rows(data_dir, "reviews"):
        acc = cov[r["business_id"]]
        for w in bf.tokens(bf.decode(r["review_text"])) or []:
            if w not in stop:
                acc[0] += 1
                acc[1] += w in lexicon
    got = {r.business_id: (r.n_tokens, r.n_matched, r.coverage) for r in q.lexicon_coverage(spark, data_dir).collect()}
    assert set(got) == set(cov)
    for b, (n, m) in cov.items():
        assert got[b][:2] == (n, m) and close(got[b][2], m / n if n else None)
    top = [tuple(r) for r in q.approx_frequent_words(spark, data_dir).collect()]
    ranked = sorted(want.items(), key=lambda kv: (-kv[1][0], kv[0]))[:20]
    assert sorted(top) == sorted((w, c[0]) for w, c in ranked)


def test_length_statistics(spark, data_dir):
    revs = bf.rows(data_dir, "reviews")
    texts = [bf.decode(r["review_text"]) for r in revs]
    present = [t for t in texts if t is not None]
    assert close(q.avg_review_length(spark, data_dir).first().avg_length, sum(len(t) for t in present) / len(present))
    units = sum(len(t.encode("utf-16-le")) // 2 for t in present)
    assert q.avg_review_length_compat(spark, data_dir).first().avg_length == units // len(present)

    per_user = defaultdict(list)
    for r, t in zip(revs, texts):
        per_user[r["user_id"]].append(t)
    got = {r.user_id: (r.n_reviews, r.avg_length) for r in q.reviewer_profile(spark, data_dir).collect()}
    got_c = {r.user_id: (r.n_reviews, r.avg_length) for r in q.reviewer_profile_compat(spark, data_dir).collect()}
    pairs = []
    for u, ts in per_user.items():
        ok = [t for t in ts if t is not None]
        mean = sum(len(t) for t in ok) / len(ok) if ok else None
        assert got[u][0] == len(ts) and close(got[u][1], mean)
        assert got_c[u] == (len(ts), sum(len(t.encode()) for t in ok) // len(ok) if ok else None)
        if ok:
            pairs.append((len(ts), mean))
    assert close(q.activity_length_correlation(spark, data_dir).first().pcc, bf.pearson(pairs), 1e-7)

    # The compatibility figure: centred on integer-divided global means.
    users = defaultdict(list)
    for r, t in zip(revs, texts):
        if t is not None:
            users[r["user_id"]].append(t)
    n_rows = sum(len(v) for v in users.values())
    big_x = n_rows // len(users)
    big_y = sum(len(t.encode("utf-16-le")) // 2 for v in users.values() for t in v) // n_rows
    xs = [(len(v), sum(len(t.encode()) for t in v) // len(v)) for v in users.values()]
    num = sum((x - big_x) * (y - big_y) for x, y in xs)
    den = math.sqrt(sum((x - big_x) ** 2 for x, _ in xs)) * math.sqrt(sum((y - big_y) ** 2 for _, y in xs))
    assert close(q.activity_length_correlation_compat(spark, data_dir).first().pcc, num / den if den else None, 1e-9)


def test_review_statistics_job(spark, data_dir):
    revs = bf.rows(data_dir, "reviews")
    row = q.review_statistics_job(spark, data_dir).first()
    texts = [bf.decode(r["review_text"]) for r in revs]
    present = [t for t in texts if t is not None]
    users = {r["user_id"] for r in revs}
    ts = [bf.timestamp(r["review_date"]) for r in revs]
    ts = [t for t in ts if t is not None]
    assert row.n_reviews == len(revs) and row.n_users == len(users)
    assert close(row.avg_length, sum(len(t) for t in present) / len(present))
    assert close(row.avg_reviews_per_user, len(revs) / len(users))
    assert close(row.length_activity_pcc, q.activity_length_correlation(spark, data_dir).first().pcc, 1e-9)
    assert (row.first_review, row.last_review) == (min(ts), max(ts))


def test_quarantine_versions_and_ingest(spark, data_dir):
    revs = bf.rows(data_dir, "reviews")
    want = Counter()
    for r in revs:
        bad_t = bf.decode(r["review_text"]) is None
        bad_d = bf.timestamp(r["review_date"]) is None
        reason = "text,date" if bad_t and bad_d else "text" if bad_t else "date" if bad_d else None
        if reason:
            want[tuple(r.values()) + (reason,)] += 1
    assert Counter(tuple(r) for r in q.review_quarantine(spark, data_dir).collect()) == want

    def key(r):
        s = bf.epoch(r["review_date"])
        return (
            s is not None, s if s is not None else 0,
            r["review_date"] is not None, (r["review_date"] or "").encode(),
            r["review_text"] is not None, (r["review_text"] or "").encode(),
        )

    best = {}
    for r in revs:
        if r["review_id"] not in best or key(r) > key(best[r["review_id"]]):
            best[r["review_id"]] = r
    got = {r.review_id: r for r in q.latest_review_versions(spark, data_dir).collect()}
    assert set(got) == set(best)
    for rid, r in best.items():
        g = got[rid]
        assert (g.review_text, g.review_date) == (r["review_text"], r["review_date"])

    distinct_good = set()
    for r in revs:
        t, ts = bf.decode(r["review_text"]), bf.timestamp(r["review_date"])
        if t is not None and ts is not None:
            distinct_good.add((tuple(r.values()), (r["review_id"], r["user_id"], r["business_id"], t, ts)))
    want_clean = Counter(v for _, v in distinct_good)
    got_clean = Counter(tuple(r) for r in q.ingest_reviews(spark, data_dir).collect())
    assert got_clean == want_clean


@pytest.mark.parametrize("name", ["approx_distinct_reviewers", "approx_distinct_reviewers_per_business"])
def test_approx_distinct(spark, data_dir, name):
    users = defaultdict(set)
    for r in bf.rows(data_dir, "reviews"):
        users[r["business_id"]].add(r["user_id"])
    if name == "approx_distinct_reviewers":
        exact = len(set().union(*users.values()))
        assert abs(q.approx_distinct_reviewers(spark, data_dir).first().n_users - exact) <= 0.05 * exact
    else:
        got = {r.business_id: r.n_users for r in q.approx_distinct_reviewers_per_business(spark, data_dir).collect()}
        assert set(got) == set(users)
        for b, s in users.items():
            assert abs(got[b] - len(s)) <= max(0.05 * len(s), 1 if len(s) < 20 else 0)


def test_approx_quantiles(spark, data_dir):
    lengths = sorted(len(t) for t in (bf.decode(r["review_text"]) for r in bf.rows(data_dir, "reviews")) if t is not None)
    n = len(lengths)
    for r in q.approx_review_length_quantiles(spark, data_dir).collect():
        ranks = [i for i, v in enumerate(lengths, 1) if v == r.length]
        assert ranks and min(abs(i - r.q * n) for i in ranks) <= 0.01 * n + 1

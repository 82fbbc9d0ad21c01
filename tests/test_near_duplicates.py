"""Near copies of reviews against a comparison of all pairs."""

from __future__ import annotations

import base64
from collections import defaultdict

from reviewsight.operators.near_duplicates import near_duplicate_reviews
from reviewsight.sources import tables as tb
from tests import bruteforce as bf


def expected(reviews: list[dict]) -> dict:
    users, keys = defaultdict(set), defaultdict(set)
    for r in reviews:
        words = bf.tokens(bf.decode(r["review_text"])) or []
        phrases = frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        if phrases:
            users[phrases].add(r["user_id"])
            keys[r["review_id"], r["user_id"]].add(phrases)
    texts = defaultdict(set)
    for phrases in users:
        for phrase in phrases:
            texts[phrase].add(phrases)
    found = {}
    for key, versions in keys.items():
        others = set()
        for a in versions:
            for b in set().union(*(texts[phrase] for phrase in a)):
                if 5 * len(a & b) >= 4 * len(a | b):
                    others |= users[b]
        if others - {key[1]}:
            found[key] = len(others - {key[1]})
    return found


def test_all_near_copies_are_found(spark, data_dir):
    rows = bf.rows(data_dir, "reviews")
    # Made-up copies of the first reviews by other users, each with one word in a place of its own replaced.
    for n, row in enumerate(rows[:200]):
        words = (bf.decode(row["review_text"]) or "").split(" ")
        for user in range(n % 4):
            words[(7 * user + n) % len(words)] = "changed"
            text = base64.b64encode(" ".join(words).encode()).decode()
            rows.append({**row, "review_id": f"{row['review_id']}-{user}", "user_id": f"copier-{user}", "review_text": text})
    reviews = spark.createDataFrame(rows, tb.REVIEWS_SCHEMA)
    got = {(r.review_id, r.user_id): r.n_users for r in near_duplicate_reviews(reviews).collect()}
    want = expected(rows)
    assert len(want) > 100
    assert all(n <= want.get(key, 0) for key, n in got.items())
    assert sum(got.values()) >= 0.95 * sum(want.values())


def test_near_copies_by_hand(spark):
    # Made-up reviews: one text, posted by three users with small changes, and short or missing texts.
    words = [f"w{i}" for i in range(60)]
    texts = {
        ("r1", "ann"): " ".join(words),
        ("r2", "bob"): " ".join([*words, "more"]).upper(),
        ("r3", "cem"): " ".join(words[:30] + ["new"] + words[31:]),
        ("r4", "ann"): " ".join(words),
        ("r5", "dee"): " ".join(words[:20]),
        ("r6", "eve"): "too short",
        ("r7", "fay"): "too short",
    }
    rows = [(r, u, base64.b64encode(t.encode()).decode()) for (r, u), t in texts.items()]
    rows += [rows[0], ("r8", "gus", None), ("r9", "hal", "")]
    reviews = spark.createDataFrame(rows, "review_id string, user_id string, review_text string")
    got = {r.review_id: r.n_users for r in near_duplicate_reviews(reviews).collect()}
    assert got == {"r1": 2, "r2": 2, "r3": 2, "r4": 2}

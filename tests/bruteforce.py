"""Plain-Python statements of the review semantics, used to check the Spark jobs.

They read the Parquet tables with pyarrow and loop over rows; they are only
meant for the small sample folders.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def decode(raw: str | None) -> str | None:
    if raw is None:
        return None
    cleaned = re.sub(r"[^A-Za-z0-9+/=]", "", raw).rstrip("=")
    if "=" in cleaned or len(cleaned) % 4 == 1:
        return None
    try:
        data = base64.b64decode(cleaned + "=" * (-len(cleaned) % 4), validate=True)
    except binascii.Error:
        return None
    return data.decode("utf-8", "replace")


def tokens(text: str | None) -> list[str] | None:
    if text is None:
        return None
    pieces = (re.sub(r"[^A-Za-z0-9_]", "", p).lower() for p in text.split(" "))
    return [p for p in pieces if p]


def epoch(raw: str | None) -> int | None:
    if raw is None:
        return None
    head = raw.split(".", 1)[0].strip()
    if not re.fullmatch(r"[+-]?\d+", head):
        return None
    return int(head)


def timestamp(raw: str | None) -> dt.datetime | None:
    s = epoch(raw)
    if s is None:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)


def word_lists(data_dir: str) -> tuple[dict[str, int], set[str]]:
    stop = {r["word"] for r in rows(data_dir, "stopwords")}
    lexicon = {r["word"]: r["score"] for r in rows(data_dir, "lexicon")}
    return lexicon, stop


def review_score(text: str | None, lexicon: dict[str, int], stop: set[str]) -> int:
    return sum(lexicon.get(w, 0) for w in (tokens(text) or []) if w not in stop)


def scored_reviews(data_dir: str) -> list[dict]:
    lexicon, stop = word_lists(data_dir)
    out = []
    for r in rows(data_dir, "reviews"):
        text = decode(r["review_text"])
        out.append({**r, "text": text, "ts": timestamp(r["review_date"]), "sentiment": review_score(text, lexicon, stop)})
    return out


def business_sentiment(data_dir: str) -> dict[str, int]:
    totals: dict[str, int] = defaultdict(int)
    for r in scored_reviews(data_dir):
        totals[r["business_id"]] += r["sentiment"]
    return dict(totals)


def business_sentiment_matched(data_dir: str) -> dict[str, int]:
    lexicon, stop = word_lists(data_dir)
    totals: dict[str, int] = {}
    for r in rows(data_dir, "reviews"):
        for w in tokens(decode(r["review_text"])) or []:
            if w in lexicon and w not in stop:
                totals[r["business_id"]] = totals.get(r["business_id"], 0) + lexicon[w]
    return totals


def pearson(pairs: list[tuple[float, float]]) -> float | None:
    n = len(pairs)
    if n < 2:
        return None
    mx = sum(x for x, _ in pairs) / n
    my = sum(y for _, y in pairs) / n
    cov = sum((x - mx) * (y - my) for x, y in pairs) / n
    vx = sum((x - mx) ** 2 for x, _ in pairs) / n
    vy = sum((y - my) ** 2 for _, y in pairs) / n
    if vx == 0 or vy == 0:
        return None
    return cov / math.sqrt(vx * vy)


def token_counts(data_dir: str) -> dict[str, tuple[int, int]]:
    _, stop = word_lists(data_dir)
    occ: Counter = Counter()
    revs: Counter = Counter()
    for r in rows(data_dir, "reviews"):
        toks = [w for w in tokens(decode(r["review_text"])) or [] if w not in stop]
        occ.update(toks)
        revs.update(set(toks))
    return {w: (occ[w], revs[w]) for w in occ}

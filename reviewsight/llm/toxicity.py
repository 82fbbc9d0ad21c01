"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Labels say which documents are toxic, but text without such a label may be
toxic too.  Each classifier therefore minimises a positive-unlabelled risk:
the loss of unlabelled text as clean text, less the share that toxic
documents have in it by the class prior.  That difference can't be negative
for a true risk; where it turns negative, the classifier has begun to overfit,
so it counts as zero (non-negative risk).

Several linear classifiers are trained side by side in Spark tasks, each on
the confirmed documents and on unlabelled text of its own.  They see which
words and four-letter pieces of words a text holds, never its labels,
language, source or id.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsight.llm.texts import text_function

#: Bounds of the training sample, by rows.
MAX_TOXIC = 2_000
MAX_UNLABELLED = 8_000
CLASSIFIERS = 4

MAX_FEATURES = 4_000
STEPS, RATE, DECAY = 300, 0.1, 1e-4
CACHED_WORDS = 400_000

find_letters = re.compile(r"[^\W\d_]+").findall
find_chunks = re.compile(r"[^\x20\x09-\x0D]+").findall


def chunk_features(chunk: str) -> set[str]:
    """The words of a text without spaces, marked at both ends, and their four-letter pieces."""
    features = set()
    for word in find_letters(chunk.lower()):
        if len(word) <= 64:
            marked = f"^{word}$"
            features.add(marked)
            features.update(marked[i : i + 4] for i in range(len(marked) - 3))
    return features


def text_features(text: str | None) -> set[str]:
    return set().union(*map(chunk_features, set(find_chunks(text or ""))))


def toxic_features(toxic: list[set[str]], unlabelled: list[set[str]]) -> list[str]:
    """Features that are at least three times as frequent in toxic documents, the most telling first."""
    in_toxic, in_other = (Counter(f for text in texts for f in text) for texts in (toxic, unlabelled))
    least = max(2, len(toxic) // 200)
    telling = []
    for feature, n in in_toxic.items():
        share, other = n / len(toxic), (in_other[feature] + 0.5) / (len(unlabelled) + 1)
        if n >= least and share > 3 * other:
            telling.append((-share * np.log(share / other), feature))
    return [feature for _, feature in sorted(telling)[:MAX_FEATURES]]


def train(toxic: list[set[str]], unlabelled: list[set[str]], prior: float) -> dict[str, float]:
    """Weights by feature, the intercept under the empty string."""
    names = toxic_features(toxic, unlabelled)
    place = {name: i for i, name in enumerate(names)}
    texts = [*toxic, *unlabelled]
    found = [[place[f] for f in text if f in place] for text in texts]
    rows = np.repeat(np.arange(len(texts)), [len(f) for f in found])
    cols = np.array([i for f in found for i in f], dtype=np.int64)
    positive = np.arange(len(texts)) < len(toxic)
    share = np.where(positive, 1 / len(toxic), 1 / max(len(unlabelled), 1))
    # The clean part: all unlabelled text, less the toxic documents it holds by the prior.
    clean = np.where(positive, -prior, 1.0) * share
    weights = np.zeros(len(names) + 1)
    weights[-1] = -2.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        p = 1 / (1 + np.exp(-np.bincount(rows, weights[cols], len(texts)) - weights[-1]))
        slope = np.where(positive, -prior * share, 0.0)
        if clean @ p >= 0:
            slope += clean
        slope *= p * (1 - p)
        gradient = np.append(np.bincount(cols, slope[rows], len(names)) + DECAY * weights[:-1], slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        rate = RATE * (1 - step / STEPS)
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
    return dict(zip([*names, ""], weights.tolist()))


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text``, ``toxic`` and ``part`` of at most ``MAX_TOXIC`` toxic and ``MAX_UNLABELLED`` other documents.

    Toxic documents go to every classifier, the others to one each.
    """
    toxic = (
        labels.where("toxic = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TOXIC)
    )
    mark = F.broadcast(toxic.withColumn("confirmed", F.lit(True)))
    chance = MAX_UNLABELLED / max(docs.count(), 1)
    draw = F.pmod(F.xxhash64(F.lit("unlabelled"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    every = F.sequence(F.lit(0), F.lit(CLASSIFIERS - 1))
    own = F.array(F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(CLASSIFIERS)).cast("int"))
    return (
        docs.select("doc_id", "text")
        .join(mark, "doc_id", "left")
        .where(F.col("confirmed") | (draw < chance))
        .select("text", F.col("confirmed").isNotNull().alias("toxic"), F.explode(F.when(F.col("confirmed"), every).otherwise(own)).alias("part"))
    )


def fit(docs: DataFrame, labels: DataFrame) -> list[dict[str, float]]:
    """One weight table per classifier.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null) for the documents
    that may be learned from; their share of toxic rows is the class prior.
    Without toxic documents there are no classifiers.
    """
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    if not prior:
        return []

    def one(group: pd.DataFrame) -> pd.DataFrame:
        toxic = [text_features(t) for t in group.text[group.toxic]]
        other = [text_features(t) for t in group.text[~group.toxic]]
        weights = train(toxic, other, min(prior, 0.9)) if toxic else {}
        return pd.DataFrame({"part": group.part.iloc[0], "feature": list(weights), "weight": list(weights.values())})

    trained: dict[int, dict[str, float]] = {}
    parts = training_sample(docs, labels).groupBy("part")
    for row in parts.applyInPandas(one, "part int, feature string, weight double").collect():
        trained.setdefault(row.part, {})[row.feature] = row.weight
    return [trained[part] for part in sorted(trained)]


def scorer(classifiers: list[dict[str, float]]):
    """A function giving the mean probability of toxicity of a text, from 0 to 1."""
    known = {f for weights in classifiers for f in weights}
    table = {f: np.array([weights.get(f, 0.0) for weights in classifiers]) for f in known}
    seen: dict[str, Iterable[str]] = {}

    def telling(chunk: str) -> Iterable[str]:
        found = seen.get(chunk)
        if found is None:
            found = chunk_features(chunk) & known
            if len(seen) >= CACHED_WORDS:
                seen.clear()
            if len(chunk) <= 64:
                seen[chunk] = found = found or ()
        return found

    def score(text: str | None) -> float:
        if not classifiers:
            return 0.0
        features = set().union(*map(telling, set(find_chunks(text or ""))))
        z = sum((table[f] for f in sorted(features)), table[""])
        return float(np.mean(1 / (1 + np.exp(-np.clip(z, -700, 700)))))

    return score


def toxicity(classifiers: list[dict[str, float]]) -> Column:
    """A column function scoring whole texts; null and empty texts get the score of a text without words."""
    return text_function(lambda: scorer(classifiers), "double")

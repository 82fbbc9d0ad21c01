"""Documents whose sets of word shingles nearly coincide, joined by Jaccard similarity.

Candidates are found with high probability, and then compared exactly.

Shingles are ordered by hash.  Two sets of the required similarity share a
shingle among the first few of each (the prefix), so only prefixes are
indexed:

* a shingle that few documents have in their prefix is an index key by itself;
* documents with a frequent shingle in their prefix are indexed by
  combinations of five shingles instead, each the least of the set under
  another order.  25 combinations miss a pair at 0.8 less than once in 10,000
  times and pairs of higher similarity far more rarely.

Candidates form families, and within a family the whole sets are compared in
blocks by matrix products.  Equal sets are compared once.  No step lists all
pairs of a group: a frequent key yields one edge per document, and a large
family is split into pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reviewsight.llm.components import connected_components
from reviewsight.llm.hashing import MULTIPLIERS, linked_groups, mixed, window_hashes, word_hashes
from reviewsight.llm.storage import stored
from reviewsight.llm.texts import text_function, word_bytes

COMBINATIONS, COMBINED = 25, 5
#: Documents that may share a prefix shingle before it counts as frequent.
FREQUENT = 32
#: Of 32 min-hashes, so many must agree for two documents under one rare key to become candidates.
LEAST_AGREEING = 15
BLOCK = 256
COLUMNS = 16_384


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles; A-Z count as lower case.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = word_hashes([w.lower() for w in word_bytes(text)])
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def least_under_orders(shingles: np.ndarray) -> np.ndarray:
    """The least value of a set under each of the orders given by ``MULTIPLIERS``."""
    orders = MULTIPLIERS[: COMBINATIONS * COMBINED]
    least = [(shingles[:, None] * orders).min(axis=0) for shingles in np.array_split(shingles, len(shingles) // 512 + 1)]
    return np.min(least, axis=0)


def index_entry(size: int, percent: int) -> Callable:
    """A function giving set size, digest, prefix, combinations and a short sketch of a text."""

    def entry(text: str | None) -> tuple:
        shingles = shingle_set(text, size)
        n = len(shingles)
        if not n:
            return 0, None, [], [], b""
        prefix = shingles[: n - -(-percent * n // 100) + 1]
        least = least_under_orders(shingles)
        rows = mixed(least).reshape(COMBINATIONS, COMBINED) * MULTIPLIERS[:COMBINED]
        combined = mixed(rows.sum(axis=1, dtype=np.uint64) + np.arange(COMBINATIONS, dtype=np.uint64))
        sketch = (mixed(least[:32]) & np.uint64(255)).astype(np.uint8).tobytes()
        return n, xxh3_128_digest(shingles), prefix.view(np.int64), combined.view(np.int64), sketch

    return entry


def rare_key_edges(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edges within each list of documents under one rare key, where sketches agree."""
    for batch in groups:
        edges = set()
        for found in batch.found:
            ids = [row["doc_id"] for row in found]
            sketches = np.frombuffer(b"".join(row["sketch"] for row in found), np.uint8).reshape(len(ids), -1)
            agree = (sketches[:, None] == sketches[None]).sum(axis=2) >= LEAST_AGREEING
            least = linked_groups(agree)
            edges.update((ids[i], ids[j]) for i, j in enumerate(least) if i != j)
        yield pd.DataFrame(list(edges), columns=["a", "b"], dtype="int64")


def candidate_edges(entries: DataFrame) -> DataFrame:
    """Edges that connect all documents which may be similar."""
    keys = entries.select("doc_id", F.explode("entry.prefix").alias("key"))
    shared = stored(keys.groupBy("key").count().where("count > 1"), "jaccard-shared")
    kept = keys.join(shared, "key")
    rare = kept.where(F.col("count") <= FREQUENT)
    frequent = kept.where(F.col("count") > FREQUENT).select("doc_id").distinct()
    sketches = entries.select("doc_id", "entry.sketch")
    lists = (
        rare.select("doc_id", "key")
        .join(sketches, "doc_id")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("doc_id", "sketch"))).alias("found"))
        .select("found")
    )
    combined = stored(
        entries.join(frequent, "doc_id").select("doc_id", F.explode("entry.combined").alias("key")), "jaccard-combined"
    )
    first = combined.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return (
        lists.mapInPandas(rare_key_edges, "a long, b long")
        .union(combined.join(stored(first, "jaccard-first"), "key").select(F.col("doc_id").alias("a"), "b"))
        .distinct()
    )


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets are similar, from the sizes of all intersections."""
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    values, columns, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(seen > 1) - 1
    often = seen[columns] > 1
    rows, columns = rows[often], place[columns[often]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(place[-1]) + 1, COLUMNS):
        a, b = np.searchsorted(columns, [start, start + COLUMNS])
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[rows[a:b], columns[a:b] - start] = 1
        common += holds @ holds.T
    similar = 100 * common >= percent * (sizes[:, None] + sizes[None] - common)
    np.fill_diagonal(similar, False)
    return similar


def verified_edges(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that links similar documents within each family of a group.

    Each is linked to the smallest id it reaches, in whatever order the rows
    arrive, so a task that runs again gives the same edges.
    """

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        edges = []
        for _, family in group.sort_values("doc_id").groupby("family"):
            ids = family.doc_id.to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in family.shingles]
            least = linked_groups(similar_pairs(sets, percent))
            edges += [(ids[i], ids[j]) for i, j in enumerate(least) if i != j]
        return pd.DataFrame(edges, columns=["a", "b"], dtype="int64")

    return verify


def in_blocks(members: DataFrame) -> DataFrame:
    """``doc_id``, ``family``, ``pack`` and ``pairs``, the pairs of blocks that a document takes part in.

    Families of one document are left out.  Families that fit one block are
    packed together, so that a task gets enough rows at a time.
    """
    sizes = members.groupBy("family").agg(F.count("*").alias("n")).where("n > 1")
    sizes = stored(sizes.select("family", F.ceil(F.col("n") / BLOCK).alias("blocks")), "jaccard-families")
    packs = max(members.count() // 2_000, 1)
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")),
    )
    packed = -1 - F.pmod(F.xxhash64("family"), F.lit(packs))
    return members.join(sizes, "family").select(
        "doc_id", "family", F.when(F.col("blocks") > 1, F.col("family")).otherwise(packed).alias("pack"), pairs.alias("pairs")
    )


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    Two documents are linked when their shingle sets have ``percent`` of
    their union in common.  ``component_id`` is the smallest id reachable by
    links, the document itself included.  Documents without words are linked
    with nothing; rows that share an id share its component.
    """
    entry = text_function(
        lambda: index_entry(size, percent),
        "n long, digest binary, prefix array<long>, combined array<long>, sketch binary",
    )
    entries = stored(docs.select("doc_id", entry(F.col("text")).alias("entry")), "jaccard-entries")
    families = connected_components(candidate_edges(entries)).select(
        F.col("node").alias("doc_id"), F.col("component").alias("family")
    )
    equal = entries.where("entry.n > 0").select("doc_id", "entry.digest")
    first = stored(equal.groupBy("digest").agg(F.min("doc_id").alias("first")), "jaccard-copies")
    different = stored(families.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"), "jaccard-different")
    whole = text_function(lambda: lambda text: shingle_set(text, size).tobytes(), "binary")
    # Both sides grow with the corpus, so neither may ever be broadcast.
    members = stored(in_blocks(different), "jaccard-members").hint("merge")
    members = docs.select("doc_id", "text").join(members, "doc_id")
    links = (
        members.select("doc_id", "family", "pack", "pairs", whole(F.col("text")).alias("shingles"))
        .select("doc_id", "family", "pack", "shingles", F.inline("pairs"))
        .groupBy("pack", "low", "high")
        .applyInPandas(verified_edges(percent), "a long, b long")
        .union(equal.join(first, "digest").where("doc_id != first").select("doc_id", "first"))
    )
    return entries.join(connected_components(links), F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.col("entry.n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id.

    Of rows with the same id and text, one is left.
    """
    groups = similar_documents(docs, size, percent)
    left = docs.join(groups.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti")
    return left.dropDuplicates(["doc_id", "text"])

"""Components, similar documents, near-duplicate vectors and repeated phrases against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from reviewsight.llm import embedding_dedup, repeated_phrases
from reviewsight.llm.components import connected_components
from reviewsight.llm.embedding_dedup import near_duplicate_vectors
from reviewsight.llm.jaccard_join import shingle_set, similar_documents, verified_edges, without_near_duplicates
from reviewsight.llm.repeated_phrases import WINDOW, without_repeated_phrases


def reachable(nodes, edges):
    """The smallest node that each node reaches."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(least[a], least[b])
            if (least[a], least[b]) != (low, low):
                least[a] = least[b] = low
                changed = True
    return least


def varied_texts(seed: int) -> list[str | None]:
    """Made-up texts: originals, copies, edited copies, a shared passage, and odd rows."""
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = pick.choices(vocabulary, k=30)
    texts: list[str | None] = [None, "", " \n ", "one", "ONE", "two words", "a b c", "x " * 500]
    for _ in range(12):
        original = pick.choices(vocabulary, k=pick.randint(20, 160))
        if pick.random() < 0.6:
            original[10:10] = passage
        for edits in (0, 0, 1, 2, 4):
            copy = list(original)
            for _ in range(edits):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            texts.append(" ".join(copy) if pick.random() < 0.8 else "\n".join(copy).upper())
    pick.shuffle(texts)
    return texts


@pytest.fixture(scope="module", params=[1, 2])
def docs(spark, request):
    rows = [(i * 3, text, 7, "x") for i, text in enumerate(varied_texts(request.param))]
    # Columns named like those the operators use inside must not disturb them.
    return spark.createDataFrame(rows, "doc_id long, text string, family long, key string")


def test_components(spark):
    pick = random.Random(3)
    chain = [(i, i + 1) for i in range(200)]
    star = [(500, 501 + i) for i in range(300)]
    edges = [*chain, *star, (900, 900), (7, 3), *[(pick.randint(1000, 1400), pick.randint(1000, 1400)) for _ in range(150)]]
    rows = connected_components(spark.createDataFrame([*edges, (None, 1)], "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == reachable({n for e in edges for n in e}, edges)
    assert len(rows) == len({r.node for r in rows})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_of_edges_that_vary_between_readings(spark):
    """Each reading links the ten nodes of a group to another one of them."""

    def stars(batches):
        pick = random.SystemRandom()
        for batch in batches:
            for first in batch.id * 10:
                centre = first + pick.randrange(10)
                yield pd.DataFrame([(n, centre) for n in range(first, first + 10) if n != centre], columns=["a", "b"])

    rows = connected_components(spark.range(100).mapInPandas(stars, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {n: n - n % 10 for n in range(1000)}


def test_links_do_not_depend_on_row_order():
    shingles = shingle_set("one text that three documents have", 4).tobytes()
    group = pd.DataFrame({"doc_id": [5, 3, 9], "family": 3, "shingles": [shingles] * 3})
    for order in ([0, 1, 2], [1, 2, 0], [2, 0, 1]):
        edges = verified_edges(80)(group.iloc[order])
        assert set(edges.itertuples(index=False, name=None)) == {(5, 3), (9, 3)}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_similar_documents(docs, size, percent):
    sets = {}
    for row in docs.collect():
        words = "".join(c.lower() if c.isascii() else c for c in row.text or "").split()
        sets[row.doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    edges = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = reachable(sets, edges)
    rows = similar_documents(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {d: (len(sets[d]), expected[d]) for d in sets}
    kept = without_near_duplicates(docs, size, percent)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d in sets if expected[d] == d}


def test_large_groups_of_near_copies(spark):
    """More documents than fit one block, each with one word of its own."""
    base = [f"b{i}" for i in range(150)]
    rows = [(i, " ".join([*base[:75], f"own{i}", *base[75:]])) for i in range(600)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r.component_id for r in found} == {0}


def test_similar_documents_of_empty_table(docs):
    assert similar_documents(docs.limit(0)).count() == 0
    assert without_repeated_phrases(docs.limit(0)).count() == 0


def check_repeated_phrases(docs):
    texts = {r.doc_id: (r.text or "").split() for r in docs.collect()}
    first = {}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - WINDOW + 1):
            first.setdefault(tuple(texts[doc][i : i + WINDOW]), doc)
    found = {r.doc_id: r for r in without_repeated_phrases(docs).collect()}
    assert len(found) == len(texts)
    for doc, words in texts.items():
        gone = {
            i + j
            for i in range(len(words) - WINDOW + 1)
            if first[tuple(words[i : i + WINDOW])] < doc
            for j in range(WINDOW)
        }
        row = found[doc]
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_repeated_phrases(docs):
    check_repeated_phrases(docs)


def test_phrase_in_many_surroundings(spark, monkeypatch):
    """No task gets more passages around one phrase than a shard should hold."""
    bound, locate = 20, repeated_phrases.locate

    def bounded(shard):
        assert shard.anchor.value_counts().max() <= bound
        return locate(shard)

    monkeypatch.setattr(repeated_phrases, "SHARD_PASSAGES", bound)
    monkeypatch.setattr(repeated_phrases, "locate", bounded)
    pick = random.Random(4)
    phrase = [f"p{i}" for i in range(11)]
    texts = [[*pick.choices("abc", k=14), *phrase, *pick.choices("de", k=14)] for _ in range(150)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    check_repeated_phrases(docs)


def test_vectors_across_cell_borders(spark):
    """In three dimensions many close pairs lie on both sides of a border."""
    vectors = np.random.default_rng(6).normal(size=(1_000, 3))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in near_duplicate_vectors(table).collect()}
    assert [found[i] for i in range(1_000)] == ((vectors @ vectors.T >= 0.98).sum(axis=1) - 1).tolist()


def test_vectors_in_blocks(spark, monkeypatch):
    """The same links are found when cells are cut into many blocks, and when blocks hold all cells."""
    vectors = np.random.default_rng(6).normal(size=(1_000, 3))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    links = ((vectors @ vectors.T >= 0.98).sum(axis=1) - 1).tolist()
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    monkeypatch.setattr(embedding_dedup, "BLOCK", 150)
    for apart in (True, False):
        monkeypatch.setattr(embedding_dedup, "cells_lie_apart", lambda *_, apart=apart: apart)
        found = {r.vec_id: r.n_links for r in near_duplicate_vectors(table).collect()}
        assert [found[i] for i in range(1_000)] == links


def test_vectors_without_structure_are_moved_once(spark, monkeypatch):
    """Vectors that would visit most cells are not copied for each of them."""
    moved, store = {}, embedding_dedup.stored

    def counted(df, purpose):
        table = store(df, purpose)
        moved[purpose] = table.count()
        return table

    monkeypatch.setattr(embedding_dedup, "stored", counted)
    vectors = np.random.default_rng(7).normal(size=(3_000, 64)).tolist()
    table = spark.createDataFrame([(i, v, i % 3) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(table).where("n_links = 0 and kept").count() == 3_000
    assert moved["embedding-cells"] == 3_000


def test_near_duplicate_vectors(spark):
    make = np.random.default_rng(5)
    centres = make.normal(size=(60, 64))
    vectors = [c + make.normal(size=64) * make.choice([0.02, 0.1, 0.16]) for c in centres for _ in range(10)]
    labels = make.integers(0, 3, len(vectors)).tolist()
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(1000, None, 1), (1001, [0.0] * 64, 1), (1002, [float("nan")] * 64, 1), (1003, [1.0, None], 1)]
    rows += [(1004, vectors[0].tolist(), None), (1005, [1.0, 0.0], 1), (1006, [2.0, 0.0], 1), (1007, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    close = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    edges = [(int(a), int(b)) for a, b in zip(*np.nonzero(np.triu(close, 1)))]
    expected = reachable([r[0] for r in rows], [*edges, (1005, 1006)])
    found = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert len(found) == len(rows)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert [found[i].n_links for i in range(len(vectors))] == (close.sum(axis=1) - 1).tolist()
    assert all(found[i].n_links == 0 for i in (1000, 1001, 1002, 1003, 1004, 1007))
    assert all(r.kept == (r.component_id == r.vec_id) for r in found.values())
    assert near_duplicate_vectors(table.limit(0)).count() == 0

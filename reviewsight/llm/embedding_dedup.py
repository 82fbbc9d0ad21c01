"""Near-duplicate embeddings: spherical k-means cells, compared inside by blocked cosine products.

A vector belongs to the cell of its nearest centroid and also visits earlier
cells whose centroid is almost as near, so that all pairs on both sides of a
border meet.  A pair counts only in the earlier of its two home cells.

Vectors are moved in large blocks.  Where cells lie apart, a block belongs to
one cell, and a vector is sent to the few cells it visits.  Vectors without
such structure visit very many cells; these are sent once for all cells, and
the visits are made where two blocks meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from reviewsight.llm.components import connected_components
from reviewsight.llm.hashing import linked_groups
from reviewsight.llm.storage import stored

MIN_COSINE = 0.98
#: Centroids are fitted on at most so many vectors.
SAMPLE_ROWS = 20_000
ITERATIONS = 10
#: The largest distance of two linked unit vectors.  Times the distance of two centroids, it bounds how
#: much nearer a vector is to its own than to the other, if it has a link across their border.
REACH = sqrt(2 - 2 * MIN_COSINE) + 1e-9
#: Vectors that are moved together, and those of one matrix product.
BLOCK = 32_768
TILE = 1_024
#: The cell of vectors that are sent once for all cells.
EVERY_CELL = -1


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def directions(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors; scaling first keeps squares of very large and very small components finite."""
    vectors = vectors.astype(np.float64)
    return unit_rows(vectors / np.abs(vectors).max(axis=1, keepdims=True))


def spherical_k_means(vectors: np.ndarray, cells: int) -> np.ndarray:
    """Unit centroids of unit vectors; a cell that runs empty keeps its centroid."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)]
    for _ in range(ITERATIONS):
        home = (vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, vectors)
        filled = np.linalg.norm(sums, axis=1) > 1e-9
        centroids[filled] = unit_rows(sums[filled])
    return centroids


def cell_visits(
    vectors: np.ndarray, centroids: np.ndarray, home: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each unit vector, unless known, and a matrix of the cells it is compared in."""
    if vectors.shape[1] != centroids.shape[1]:
        return np.zeros(len(vectors), int), np.ones((len(vectors), 1), bool)
    slack = REACH * np.sqrt(np.maximum(2 - 2 * unit_rows(centroids) @ unit_rows(centroids).T, 0)) + 1e-9
    near = vectors @ centroids.T
    home = near.argmax(axis=1) if home is None else home
    close = near >= near.max(axis=1, keepdims=True) - slack[home]
    return home, close & (np.arange(len(centroids)) <= home[:, None])


def cells_lie_apart(vectors: np.ndarray, labels: np.ndarray, centroids: np.ndarray, scale: float) -> bool:
    """Whether sending vectors to each cell they visit moves fewer rows than sending them once for all cells.

    Judged by a sample of one in ``scale`` vectors.  Every row is copied for each block of its group.
    """

    def moved(groups: pd.DataFrame) -> float:
        sizes = groups.value_counts().to_numpy()
        return (sizes * np.ceil(sizes * scale / BLOCK)).sum()

    row, cell = np.nonzero(cell_visits(vectors, centroids)[1])
    return moved(pd.DataFrame({"label": labels[row], "cell": cell})) < moved(pd.DataFrame({"label": labels}))


def placed(centroids: np.ndarray, apart: bool, kind: type) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Rows of vectors, once for each cell they are sent to."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch.embedding.map(len)):
                vectors = np.stack(part.embedding.to_numpy()).astype(kind)
                home, visits = cell_visits(directions(vectors), centroids)
                row, cell = np.nonzero(visits) if apart else (np.arange(len(part)), EVERY_CELL)
                yield pd.DataFrame(
                    {
                        "vec_id": part.vec_id.to_numpy()[row],
                        "label": part.label.to_numpy()[row],
                        "length": length,
                        "cell": cell,
                        "home": home[row],
                        "vector": [vectors[i].tobytes() for i in row],
                    }
                )

    return place


def compared(centroids: np.ndarray, kind: type) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compares two blocks cell by cell: links of each vector, and the least linked one, in every product."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sent_to, low, high = group[["cell", "low", "high"]].iloc[0]
        ids, own = group.vec_id.to_numpy(), group.own.to_numpy()
        vectors = directions(np.frombuffer(b"".join(group.vector), kind).reshape(len(ids), -1))
        home, visits = cell_visits(vectors, centroids, group.home.to_numpy())
        order = np.argsort(home, kind="stable")
        found = [(ids[:0], ids[:0], ids[:0])]
        for cell in np.unique(home) if sent_to == EVERY_CELL else [sent_to]:
            # Those at home in the cell come first.
            inside = order[visits[order, cell]]
            left, right = inside[own[inside] == low], inside[own[inside] == high]
            for i in range(0, len(left), TILE):
                for j in range(i if low == high else 0, len(right), TILE):
                    a, b = left[i : i + TILE], right[j : j + TILE]
                    if cell not in (home[a[0]], home[b[0]]):
                        break
                    linked = vectors[a] @ vectors[b].T >= MIN_COSINE
                    if not linked.any():
                        continue
                    linked &= (np.minimum(home[a][:, None], home[b]) == cell) & (ids[a][:, None] != ids[b])
                    if low != high or i != j:
                        rows, columns = linked.any(axis=1), linked.any(axis=0)
                        linked = linked[np.ix_(rows, columns)]
                        a = np.concatenate([a[rows], b[columns]])
                        linked = np.block(
                            [
                                [np.zeros((len(linked), len(linked)), bool), linked],
                                [linked.T, np.zeros((linked.shape[1], linked.shape[1]), bool)],
                            ]
                        )
                    n = linked.sum(axis=1)
                    rows = np.flatnonzero(n)
                    found.append((ids[a[rows]], n[rows], ids[a[linked_groups(linked)[rows]]]))
        return pd.DataFrame(dict(zip(("vec_id", "n_links", "root"), map(np.concatenate, zip(*found)))))

    return compare


def near_duplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of each vector.

    Vectors with equal labels are linked from a cosine of ``MIN_COSINE``.
    Null labels, and vectors that are null, empty, zero or hold a null or
    non-finite component, are linked with nothing.  One vector of each
    component is kept, the one with the smallest id.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.select("vec_id", "label", vector.alias("embedding")).where(
        F.col("label").isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    )
    # Single-precision components are moved as such; products are always in double precision.
    kind = np.float32 if isinstance(embeddings.schema["embedding"].dataType.elementType, FloatType) else np.float64
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    centroids, apart = np.ones((1, 1)), False
    if len(sample):
        lengths, rows = sample.embedding.map(len), embeddings.count()
        usual = sample[lengths == lengths.mode()[0]]
        vectors = directions(np.stack(usual.embedding.to_numpy()))
        centroids = spherical_k_means(vectors, min(isqrt(rows) // 8 + 1, len(vectors)))
        apart = cells_lie_apart(vectors, usual.label.to_numpy(), centroids, rows / len(sample))
    visits = usable.mapInPandas(
        placed(centroids, apart, kind),
        f"vec_id long, label {usable.schema['label'].dataType.simpleString()}, length int, cell int, home int, vector binary",
    )
    visits = stored(visits, "embedding-cells")
    place = ["label", "length", "cell"]
    blocks = stored(visits.groupBy(place).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "embedding-blocks")
    found = (
        visits.join(blocks, place)
        .withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("blocks", "other")
        .groupBy(*place, "low", "high")
        .applyInPandas(compared(centroids, kind), "vec_id long, n_links long, root long")
    )
    found = stored(found, "embedding-links")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (
        embeddings.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )

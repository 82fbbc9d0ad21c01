"""Graph algorithms checked against plain-Python versions on the sample graphs
and on a small hand-made graph with chains, repeats and self-loops."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from reviewsight.operators import graph_algorithms as GA
from reviewsight.plans import from_tables
from tests import bruteforce as bf


def simple_graph(edges):
    adj = defaultdict(set)
    nodes = set()
    for s, d in edges:
        nodes.update((s, d))
        if s != d:
            adj[s].add(d)
            adj[d].add(s)
    return nodes, adj


def components(nodes, adj):
    label = {}
    for n in sorted(nodes):
        if n in label:
            continue
        seen, stack = {n}, [n]
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        root = min(seen)
        for x in seen:
            label[x] = root
    return label


def core_numbers(nodes, adj):
    deg = {n: len(adj[n]) for n in nodes}
    core, left, k = {}, set(nodes), 0
    while left:
        k = max(k, min(deg[n] for n in left))
        peel = [n for n in left if deg[n] <= k]
        while peel:
            n = peel.pop()
            if n not in left:
                continue
            left.discard(n)
            core[n] = k
            for m in adj[n]:
                if m in left:
                    deg[m] -= 1
                    if deg[m] <= k:
                        peel.append(m)
    return core


def pagerank(edges, d=0.85):
    nodes = sorted({x for e in edges for x in e})
    out = defaultdict(set)
    for s, t in edges:
        if s != t:
            out[s].add(t)
    n = len(nodes)
    pr = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        dangling = sum(pr[v] for v in nodes if not out[v])
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for u in nodes:
            for v in out[u]:
                new[v] += d * pr[u] / len(out[u])
        if max(abs(new[v] - pr[v]) for v in nodes) < 1e-15:
            pr = new
            break
        pr = new
    return pr


# Made up for the test: a chain, a triangle with a tail, repeats, a reversed
# edge, a self-loop-only node and a hub.
SMALL = [
    ("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("a", "b"),
    ("x", "y"), ("y", "z"), ("z", "x"), ("z", "x"), ("z", "w"),
    ("s", "s"),
    ("h", "p1"), ("h", "p2"), ("h", "p3"), ("p1", "p2"), ("p3", "h"),
]


def edges_of(spark, data_dir):
    if data_dir == "small":
        return spark.createDataFrame(SMALL, "src string, dst string"), SMALL
    rows = [(r["src"], r["dst"]) for r in bf.rows(data_dir, "friendships")]
    return spark.read.parquet(f"{data_dir}/friendships.parquet"), rows


@pytest.fixture(params=["small", "sf0.01"])
def graph(request, spark):
    import os

    d = "small" if request.param == "small" else os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return edges_of(spark, d)


def test_mutual_and_triangles(spark, graph):
    df, edges = graph
    es = {(s, d) for s, d in edges if s != d}
    want = {(min(s, d), max(s, d)) for s, d in es if (d, s) in es}
    assert {tuple(r) for r in GA.mutual_friendships(df).collect()} == want

    nodes, adj = simple_graph(edges)
    per = {n: 0 for n in nodes if adj[n]}
    total = 0
    for a, b, c in itertools.combinations(sorted(n for n in nodes if adj[n]), 3):
        if b in adj[a] and c in adj[a] and c in adj[b]:
            total += 1
            for n in (a, b, c):
                per[n] += 1
    got = {r.node: r.n_triangles for r in GA.friendship_triangles(df).collect()}
    assert got == {**per, None: total}
    assert sum(v for k, v in got.items() if k is not None) == 3 * total


def test_components_and_cores(spark, graph):
    df, edges = graph
    nodes, adj = simple_graph(edges)
    assert {r.node: r.component for r in GA.friend_components(df).collect()} == components(nodes, adj)
    assert {r.node: r.core for r in GA.friendship_kcore(df).collect()} == core_numbers(nodes, adj)


def test_pagerank(spark, graph):
    df, edges = graph
    want = pagerank(edges)
    got = {r.node: r.pagerank for r in GA.reviewer_pagerank(df).collect()}
    assert set(got) == set(want)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)
    for v, p in want.items():
        assert abs(got[v] - p) <= 1e-4 * p


def test_hops(spark, graph):
    df, edges = graph
    source = "h" if len(edges) == len(SMALL) else sorted({s for s, _ in edges})[0]
    out = defaultdict(set)
    for s, d in edges:
        out[s].add(d)
    dist, queue = {source: 0}, deque([source])
    while queue:
        x = queue.popleft()
        for y in out[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                queue.append(y)
    src = spark.createDataFrame([(source,)], "node string")
    assert {r.node: r.hops for r in GA.hops_from(df, src).collect()} == dist


def test_communities_cover_nodes(spark, graph):
    df, edges = graph
    nodes, adj = simple_graph(edges)
    got = {r.node: r.community for r in GA.friend_communities(df).collect()}
    assert set(got) == nodes
    comp = components(nodes, adj)
    # A community never spans two connected components.
    for n, c in got.items():
        assert comp[n] == comp[c]


def test_friends_of_friends_estimate(spark, graph):
    df, edges = graph
    nodes, adj = simple_graph(edges)
    want = {}
    for n in nodes:
        if not adj[n]:
            continue
        two = set().union(*(adj[m] for m in adj[n])) - adj[n] - {n}
        want[n] = len(two)
    got = {r.node: r.n_second for r in GA.friends_of_friends_approx(df).collect()}
    assert set(got) == set(want)
    for n, exact in want.items():
        reach = exact + 1 + len({x for x in adj[n] if adj[x] & adj[n]})
        assert abs(got[n] - exact) <= 0.05 * reach + 1


def test_long_chain_and_swinging_labels(spark):
    """Core numbers travel one hop per round; labels of a two-sided graph swing between two states."""
    chain = [(f"n{i:02}", f"n{i + 1:02}") for i in range(24)]
    edges = spark.createDataFrame(chain, "src string, dst string")
    assert {r.core for r in GA.friendship_kcore(edges).collect()} == {1}
    pair = spark.createDataFrame([("a", "b"), ("b", "a")], "src string, dst string")
    assert {r.community for r in GA.friend_communities(pair).collect()} == {"a"}


def test_hub_edges_are_spread_over_partitions(spark, monkeypatch):
    """One user with half of all edges: no partition holds more than a small share, results stay the same."""
    ring = [(f"r{i:03}", f"r{(i + 1) % 200:03}") for i in range(200)]
    rows = ring + [("hub", f"r{i:03}") for i in range(200)]
    edges = spark.createDataFrame(rows, "src string, dst string")
    monkeypatch.setattr(GA, "SLICE_EDGES", 10)
    hubs = GA.hub_slices(edges, "src")
    assert [tuple(r) for r in hubs.collect()] == [("hub", 20)]
    kept = GA.sliced(edges, "src", "dst", hubs, 32)
    sizes = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == len(rows) and max(sizes) < 0.15 * len(rows)
    kept.unpersist()

    nodes, adj = simple_graph(rows)
    assert {r.node: r.core for r in GA.friendship_kcore(edges).collect()} == core_numbers(nodes, adj)
    source = spark.createDataFrame([("hub",)], "node string")
    assert {r.node: r.hops for r in GA.hops_from(edges, source).collect()} == {n: int(n != "hub") for n in nodes}
    want = pagerank(rows)
    ranks = {r.node: r.pagerank for r in GA.reviewer_pagerank(edges).collect()}
    assert all(math.isclose(ranks[n], want[n], rel_tol=1e-4) for n in nodes)
    communities = sorted(map(tuple, GA.friend_communities(edges).collect()))
    monkeypatch.setattr(GA, "SLICE_EDGES", 100_000)
    assert communities == sorted(map(tuple, GA.friend_communities(edges).collect()))


def test_hops_start_at_the_most_active_reviewer(spark, sf001):
    visits = Counter(r["user_id"] for r in bf.rows(sf001, "reviews"))
    top = min(visits, key=lambda user: (-visits[user], user))
    start = from_tables.hops_from_top_reviewer(spark, sf001).where("hops = 0").collect()
    assert [r.node for r in start] == [top]

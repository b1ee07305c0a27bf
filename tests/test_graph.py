"""Graph operators against hand-made graphs and a brute-force search."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from tessera.operators import graph
from tessera.sources import tables


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_degree_is_union_of_lines(spark):
    lines = _lines(spark, ["1 2 3 ", "1 3 4 ", "", "5", "  6 6 6\t"])
    deg = {r["hero_id"]: r["degree"] for r in graph.degrees(graph.edges_from_adjacency(lines)).collect()}
    assert deg == {1: 3, 6: 1}


@pytest.fixture()
def diamond(spark):
    return graph.edges_from_adjacency(_lines(spark, ["1 2 3", "2 4", "3 4", "4 5"]))


@pytest.mark.parametrize("source,target,expected", [(1, 4, (2, 2)), (1, 5, (3, 1)), (5, 1, (None, 0)),
                                                    (1, 1, (0, 0)), (1, 2, (1, 1))])
def test_separation(spark, diamond, source, target, expected):
    assert tuple(graph.separation(diamond, source, target).first()) == expected


def test_depth_bound(spark):
    chain = graph.edges_from_adjacency(_lines(spark, [f"{i} {i + 1}" for i in range(11)]))
    assert graph.separation(chain, 0, 10, 10).first()["distance"] == 10
    assert graph.separation(chain, 0, 11, 10).first()["distance"] is None
    dist = {r["hero_id"]: r["distance"] for r in graph.distances(chain, 0, 10).collect()}
    assert dist == {i: i for i in range(11)}


def test_source_without_lines(spark, diamond):
    assert [tuple(r) for r in graph.distances(diamond, 42).collect()] == [(42, 0)]


def _brute_components(values):
    adj = defaultdict(set)
    nodes = set()
    for v in values:
        toks = [int(t) for t in v.split()]
        if not toks:
            continue
        nodes.update(toks)
        for t in toks[1:]:
            if t != toks[0]:
                adj[toks[0]].add(t)
                adj[t].add(toks[0])
    comp = {}
    for n in sorted(nodes):
        if n in comp:
            continue
        seen, queue = {n}, deque([n])
        while queue:
            for m in adj[queue.popleft()]:
                if m not in seen:
                    seen.add(m)
                    queue.append(m)
        for m in seen:
            comp[m] = min(seen)
    return comp


def test_components_match_brute_force(spark, sf0001):
    lines = tables.hero_lines(spark, sf0001)
    values = [r["value"] for r in lines.collect()]
    got = {r["hero_id"]: r["component_id"] for r in graph.connected_components(lines).collect()}
    assert got == _brute_components(values)


def test_components_isolated_and_chains(spark):
    values = ["9", "5 4", "4 3", "3 2", "7 8", "8 7 "]
    got = {r["hero_id"]: r["component_id"] for r in graph.connected_components(_lines(spark, values)).collect()}
    assert got == {9: 9, 5: 2, 4: 2, 3: 2, 2: 2, 7: 7, 8: 7}


def test_components_long_chain(spark):
    values = [f"{i} {i + 1}" for i in range(200, 0, -1)]
    got = {r["hero_id"]: r["component_id"] for r in graph.connected_components(_lines(spark, values)).collect()}
    assert got == {i: 1 for i in range(1, 202)}


@pytest.mark.parametrize("seed", range(4))
def test_pagerank_is_close_to_the_exact_solution(spark, seed):
    """Hubs, dead ends, self-references, parts without links between them and lone nodes; against a linear solver."""
    rng = np.random.default_rng(seed)
    n = 40
    pairs = {(int(a), int(b)) for a, b in rng.integers(0, n - 5, (60, 2))} | {(i, 0) for i in range(1, 20)} | {(0, i) for i in range(20, 25)} | {(36, 37)}
    if seed == 3:
        pairs = {(0, 1), (1, 0)} | {(i, 0) for i in range(2, n)}  # a pair that keeps what it gets
    edges = spark.createDataFrame(sorted(pairs), "src long, dst long")
    found = dict(map(tuple, graph.pagerank(edges, spark.range(n).toDF("node")).collect()))
    passed = np.full((n, n), 1 / n)  # column: where the surfer goes from a node
    for a in {a for a, _ in pairs}:
        to = [b for c, b in pairs if c == a]
        passed[:, a] = 0
        passed[to, a] = 1 / len(to)
    exact = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    assert np.abs(np.array([found[i] for i in range(n)]) / exact - 1).max() < 1e-4
    assert sum(found.values()) == pytest.approx(1)


def test_pagerank_without_links(spark):
    edges = spark.createDataFrame([], "src long, dst long")
    assert graph.pagerank(edges, spark.range(0).toDF("node")).count() == 0
    assert {round(r["rank"], 9) for r in graph.pagerank(edges, spark.range(4).toDF("node")).collect()} == {0.25}


def test_pagerank_with_edges_in_several_lists(spark, monkeypatch):
    edges = spark.createDataFrame([(0, i) for i in range(1, 12)] + [(i, 0) for i in range(1, 6)] + [(3, 7)], "src long, dst long")
    whole = dict(map(tuple, graph.pagerank(edges, spark.range(12).toDF("node")).collect()))
    monkeypatch.setattr(graph, "LINKS", 3)
    assert dict(map(tuple, graph.pagerank(edges, spark.range(12).toDF("node")).collect())) == pytest.approx(whole)

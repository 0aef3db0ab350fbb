"""Graph jobs against brute-force computations on the same tables."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelscope.operators import graph
from reelscope.plans import graphs


def _graph(data_dir):
    rows = pq.read_table(f"{data_dir}/catalog_titles.parquet", columns=["director"]).to_pylist()
    nodes, edges = set(), set()
    for r in rows:
        if r["director"] is None:
            continue
        ps = sorted({p for p in r["director"].split(", ") if p != ""})
        nodes.update(ps)
        for i in range(len(ps)):
            for j in range(i + 1, len(ps)):
                edges.add((ps[i], ps[j]))
    return sorted(nodes), edges


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    out = {}
    for ms in members.values():
        least = min(ms)
        for m in ms:
            out[m] = (least, len(ms))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    nodes, edges = _graph(d)
    expected = _components(nodes, edges)
    got = {r.director: (r.component, r.size) for r in graphs.co_director_components(spark, d).collect()}
    assert got == expected


def _pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    nbrs = [[] for _ in range(n)]
    for a, b in edges:
        nbrs[idx[a]].append(idx[b])
        nbrs[idx[b]].append(idx[a])
    s = np.full(n, 1.0 / n)
    deg = np.array([len(x) for x in nbrs], dtype=float)
    dangling = deg == 0
    for _ in range(3000):
        share = np.where(dangling, 0.0, s / np.where(dangling, 1.0, deg))
        new = np.full(n, (1 - d) / n + d * s[dangling].sum() / n)
        for v in range(n):
            for u in nbrs[v]:
                new[v] += d * share[u]
        if np.abs(new - s).max() < 1e-15:
            s = new
            break
        s = new
    return dict(zip(nodes, s))


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_pagerank_matches_fixed_point(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    nodes, edges = _graph(d)
    expected = _pagerank(nodes, edges)
    got = {r.director: r.score for r in graphs.collaboration_pagerank(spark, d).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in expected.items():
        assert abs(got[k] - v) <= 1e-6 * v


def test_components_on_a_chain(spark):
    # A long chain needs pointer jumping to finish in few rounds.
    names = [f"d{i:03d}" for i in range(60)]
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    edges = spark.createDataFrame([(names[i], names[i + 1]) for i in range(59)], "src string, dst string")
    got = {r.node: (r.component, r.size) for r in graph.components_with_size(nodes, edges).collect()}
    assert got == {n: ("d000", 60) for n in names}


def test_pagerank_of_given_edges(spark, data_root):
    d = f"{data_root}/sf0.001"
    nodes_py, edges_py = _graph(d)
    expected = _pagerank(nodes_py, edges_py)
    nodes = spark.createDataFrame([(n,) for n in nodes_py], "node string")
    edges = spark.createDataFrame(sorted(edges_py), "src string, dst string")
    got = {r.node: r.score for r in graph.pagerank(nodes, edges).collect()}
    for k, v in expected.items():
        assert abs(got[k] - v) <= 1e-6 * v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_sql(spark, data_root, scale):
    from tests.compare import assert_same_rows, duckdb_rows
    d = f"{data_root}/{scale}"
    got = graphs.co_director_components(spark, d).collect()
    assert_same_rows([tuple(r) for r in got], duckdb_rows(d, graphs.CO_DIRECTOR_COMPONENTS_SQL))

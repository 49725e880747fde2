"""Host graph queries checked against plain-Python graph algorithms on the same edges."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from netprism.operators import graph as G
from netprism.plans import graph


@pytest.fixture(scope="module")
def day_edges(spark, sf_dir):
    out = defaultdict(set)
    for r in graph.daily_edges(spark, sf_dir).collect():
        out[r.day].add((r.a, r.b))
    return out


def _adj(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    return adj


def _components(adj):
    seen, comp = set(), {}
    for start in sorted(adj):
        if start in seen:
            continue
        stack, members = [start], []
        seen.add(start)
        while stack:
            v = stack.pop()
            members.append(v)
            for u in adj[v]:
                if u not in seen:
                    seen.add(u)
                    stack.append(u)
        least = min(members)
        for m in members:
            comp[m] = (least, len(members))
    return comp


def test_components_match_search(spark, sf_dir, day_edges):
    got = {(r.day, r.host): (r.component, r.size) for r in graph.host_components(spark, sf_dir).collect()}
    want = {}
    for day, edges in day_edges.items():
        for h, c in _components(_adj(edges)).items():
            want[(day, h)] = c
    assert got == want


def test_kcore_matches_peeling(spark, sf_dir, day_edges):
    got = {(r.day, r.host): (r.group, r.size) for r in graph.kcore_groups(spark, sf_dir).collect()}
    want = {}
    for day, edges in day_edges.items():
        adj = _adj(edges)
        changed = True
        while changed:
            changed = False
            for v in [v for v, ns in adj.items() if len(ns) < 3]:
                for u in adj.pop(v):
                    if u in adj:
                        adj[u].discard(v)
                changed = True
        adj = {v: ns for v, ns in adj.items() if ns}
        for h, c in _components(adj).items():
            want[(day, h)] = c
    assert got == want


def test_clique_is_complete(spark, sf_dir, day_edges):
    rows = graph.large_clique(spark, sf_dir).collect()
    by_day = defaultdict(list)
    for r in rows:
        by_day[r.day].append(r.host)
    assert set(by_day) == {d for d, e in day_edges.items() if e}
    for day, hosts in by_day.items():
        adj = _adj(day_edges[day])
        for i, a in enumerate(hosts):
            for b in hosts[i + 1:]:
                assert b in adj[a]


def test_components_of_two_triangles(spark):
    # Two triangles joined by one edge form one component; removing the bridge splits them.
    edges = [("a", "b"), ("b", "c"), ("a", "c"), ("d", "e"), ("e", "f"), ("d", "f"), ("c", "d")]
    df = spark.createDataFrame([(1, min(x, y), max(x, y)) for x, y in edges], "g int, a string, b string")
    comp = {r.host: r.component for r in G.connected_components(df, ["g"]).collect()}
    assert set(comp.values()) == {"a"}
    split = df.where("NOT (a = 'c' AND b = 'd')")
    comp2 = {r.host: r.component for r in G.connected_components(split, ["g"]).collect()}
    assert comp2 == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "d"}
    core = G.k_core(df, ["g"], 3).collect()
    assert core == []
    assert [r.clique for r in G.largest_clique(df, ["g"]).collect()] == [["a", "b", "c"]]


def _first_largest(hosts, edges):
    """The first largest clique by trying every set of hosts."""
    for size in range(len(hosts), 1, -1):
        for group in combinations(hosts, size):
            if all(pair in edges for pair in combinations(group, 2)):
                return list(group)
    return None


def test_largest_clique_matches_all_subsets(spark):
    rng, graphs = random.Random(4), {}
    for g in range(12):
        hosts = [f"h{i}" for i in range(rng.randint(2, 10))]
        share = rng.choice([0.3, 0.6, 0.9])
        edges = {pair for pair in combinations(hosts, 2) if rng.random() < share}
        if edges:
            graphs[g] = (hosts, edges)
    df = spark.createDataFrame([(g, *pair) for g, (_, edges) in graphs.items() for pair in edges], "g int, a string, b string")
    got = {r.g: r.clique for r in G.largest_clique(df, ["g"]).collect()}
    assert got == {g: _first_largest(*graph) for g, graph in graphs.items()}
    assert G.largest_clique(df.limit(0), ["g"]).count() == 0

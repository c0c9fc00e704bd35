"""Graph searches against plain in-memory versions on small networks."""

from __future__ import annotations

from collections import deque

import numpy as np

from railspark.operators import network
from railspark.plans import inputs

EDGES = [("W", "X"), ("X", "Z"), ("W", "Y"), ("Y", "Z"), ("U", "V"), ("Q", "Q"), ("Z", "T"), ("A", "B")]


def _undirected(pairs):
    out = set()
    for a, b in pairs:
        out.add((a, b))
        out.add((b, a))
    return sorted(out)


def _adj(edges):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    return adj


def _bfs(adj, source):
    dist = {source: 0}
    q = deque([source])
    while q:
        u = q.popleft()
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return dist


def _smallest_path(adj, source, target):
    """Lexicographically smallest among all fewest-hop paths, by enumeration."""
    dist = _bfs(adj, source)
    if target not in dist:
        return None
    best = None
    stack = [[source]]
    while stack:
        path = stack.pop()
        u = path[-1]
        if u == target and len(path) - 1 == dist[target]:
            best = path if best is None or path < best else best
            continue
        for v in adj.get(u, ()):
            if dist.get(v) == len(path) and len(path) <= dist[target]:
                stack.append(path + [v])
    return best


def _frame(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


def test_edges_from_paths(spark):
    paths = spark.createDataFrame(
        [("U|V",), ("W|X|Z",), ("W|Y|Z",), ("Q",), (None,), ("A||B",), ("A|A",)], "path string"
    )
    got = sorted(tuple(r) for r in network.edges_of_paths(paths).collect())
    assert got == _undirected([("U", "V"), ("W", "X"), ("X", "Z"), ("W", "Y"), ("Y", "Z"), ("A", ""), ("", "B"), ("A", "A")])


def test_routes_and_distances(spark):
    edges = _undirected(EDGES)
    adj = _adj(edges)
    df = _frame(spark, edges)
    assert network.shortest_route(df, "W", "Z").first().path == ["W", "X", "Z"]
    assert network.shortest_route(df, "W", "U").count() == 0
    trivial = network.shortest_route(df, "nowhere", "nowhere").first()
    assert (trivial.path, trivial.hops) == (["nowhere"], 0)
    assert network.shortest_route(df, "T", "W").first().path == _smallest_path(adj, "T", "W")
    got = {r.station: r.hops for r in network.hop_distances(df, "W").collect()}
    assert got == _bfs(adj, "W")
    assert {r.station: r.hops for r in network.hop_distances(df, "nowhere").collect()} == {"nowhere": 0}


def test_components_and_pagerank(spark):
    edges = _undirected(EDGES)
    df = _frame(spark, edges)
    adj = _adj(edges)
    comps = {r.station: (r.component, r.size) for r in network.connected_components(df).collect()}
    for s in adj:
        members = set(_bfs(adj, s))
        assert comps[s] == (min(members), len(members))
    nodes = sorted(adj)
    ix = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b in edges:
        m[ix[b], ix[a]] += 1.0 / len(adj[a])
    pr = np.full(n, 1.0 / n)
    for _ in range(2000):
        pr = 0.15 / n + 0.85 * m @ pr
    got = {r.station: r.pagerank for r in network.pagerank(df).collect()}
    for s in nodes:
        assert abs(got[s] - pr[ix[s]]) <= 1e-4 * pr[ix[s]]
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_route_on_landed_network(spark, small):
    edges = network.network_edges(inputs.accepted_plan(spark, small))
    pairs = [tuple(r) for r in edges.collect()]
    adj = _adj(pairs)
    source = "Velmar Hbf"
    dist = _bfs(adj, source)
    far = max(sorted(dist), key=lambda s: dist[s])
    row = network.shortest_route(edges, source, far).first()
    assert row.path == _smallest_path(adj, source, far)
    assert row.hops == dist[far]


def _without(edges: set, link: tuple, start: str) -> set:
    """Stations reachable from ``start`` when one link is closed."""
    seen, todo = {start}, [start]
    while todo:
        here = todo.pop()
        for a, b in edges:
            if a == here and b not in seen and {a, b} != set(link):
                seen.add(b)
                todo.append(b)
    return seen


def _critical(edges: set) -> set:
    found = set()
    for a, b in edges:
        if a < b:
            left = _without(edges, (a, b), a)
            if b not in left:
                found.add((a, b, min(len(left), len(_without(edges, (a, b), b)))))
    return found


def test_critical_links_equal_closing_each_link(spark, small):
    import random

    from railspark.plans import network as jobs

    rng = random.Random(5)
    names = ["", "Ä", *(f"n{i}" for i in range(30))]
    links = [(rng.choice(names), rng.choice(names)) for _ in range(30)]
    links += [("p1", "p2"), ("p2", "p3"), ("p3", "p4"), ("q", "q"), ("r1", "r2"), ("r2", "r3"), ("r3", "r1"), ("r3", "r4")]
    edges = {pair for a, b in links for pair in ((a, b), (b, a))}
    frame = spark.createDataFrame(sorted(edges), "src string, dst string")
    rows = network.critical_links(frame).collect()
    assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == _critical(edges)
    assert network.critical_links(frame.limit(0)).count() == 0
    own = {tuple(r) for r in jobs.station_network_edges(spark, small).collect()}
    assert set(map(tuple, jobs.critical_links(spark, small).collect())) == _critical(own)

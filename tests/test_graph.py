import heapq
from collections import defaultdict

import pytest

from skein.plans import graph as P
from skein.sources.tables import load
from tests.oracle import assert_same

CASES = [
    (P.graph_with_defaults, P.GRAPH_WITH_DEFAULTS_SQL),
    (P.graph_degrees, P.GRAPH_DEGREES_SQL),
    (P.top_degree_members, P.TOP_DEGREE_MEMBERS_SQL),
    (P.follower_mean_age, P.FOLLOWER_MEAN_AGE_SQL),
    (P.graph_triplets, P.GRAPH_TRIPLETS_SQL),
    (P.triangle_count, P.TRIANGLE_COUNT_SQL),
    (P.collect_neighbors, P.COLLECT_NEIGHBORS_SQL),
    (P.vertex_weight_totals, P.VERTEX_WEIGHT_TOTALS_SQL),
    (P.pagerank_graph, P.PAGERANK_GRAPH_SQL),
    (P.pagerank_links, P.PAGERANK_LINKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def _graph(spark, root):
    members = [r.member_id for r in load(spark, root, "members").select("member_id").collect()]
    edges = [(r.src, r.dst, r.weight) for r in load(spark, root, "follows").collect()]
    verts = set(members) | {s for s, _, _ in edges} | {d for _, d, _ in edges}
    return members, edges, verts


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_components_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    members, edges, verts = _graph(spark, root)
    parent = {v: v for v in verts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, _ in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in verts:
        groups[find(v)].append(v)
    want = {v: min(g) for g in groups.values() for v in g}
    got = {r.vertex_id: r.component for r in P.connected_components(spark, root).collect()}
    assert got == want
    got_m = {r.member_id: r.component for r in P.member_components(spark, root).collect()}
    assert got_m == {m: want[m] for m in members}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shortest_paths_dijkstra(spark, request, which):
    root = request.getfixturevalue(which)
    _, edges, verts = _graph(spark, root)
    adj = defaultdict(list)
    for s, d, w in edges:
        if w is not None:
            adj[s].append((d, w))
    dist = {v: float("inf") for v in verts}
    dist[P.SOURCE_MEMBER] = 0.0
    heap = [(0.0, P.SOURCE_MEMBER)]
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist[u]:
            continue
        for v, w in adj[u]:
            if d + w < dist[v]:
                dist[v] = d + w
                heapq.heappush(heap, (d + w, v))
    got = {r.vertex_id: r.distance for r in P.shortest_paths(spark, root).collect()}
    assert got.keys() == dist.keys()
    for v, d in dist.items():
        assert got[v] == pytest.approx(d, abs=1e-9) if d != float("inf") else got[v] == d


def test_pagerank_converged_matches_local_iteration(spark, sf001):
    _, edges, verts = _graph(spark, sf001)
    out = defaultdict(int)
    for s, _, _ in edges:
        out[s] += 1
    rank = {v: 1.0 for v in verts}
    while True:
        acc = defaultdict(float)
        for s, d, _ in edges:
            acc[d] += rank[s] / out[s]
        new = {v: 0.15 + 0.85 * acc[v] for v in verts}
        delta = max(abs(new[v] - rank[v]) for v in verts)
        rank = new
        if delta < P.RANK_TOLERANCE:
            break
    got = {r.vertex_id: r.rank for r in P.pagerank_converged(spark, sf001).collect()}
    assert got.keys() == rank.keys()
    assert all(abs(got[v] - rank[v]) < 1e-9 for v in rank)


def test_small_graph(spark):
    from pyspark.sql import functions as F

    from skein.operators import graph as G

    verts = spark.createDataFrame([(1, 40), (2, 30), (3, 32), (4, 3), (5, 3)], "id long, age int")
    edges = spark.createDataFrame([(1, 2, 7.0), (1, 3, 2.0), (2, 3, 1.0), (3, 2, 8.0), (3, 4, 1.0), (0, 4, 3.0)],
                                  "src long, dst long, weight double")
    v = G.build_graph(verts, edges, {"age": 0})
    deg = {r.id: (r.in_degree, r.out_degree, r.degree) for r in G.degrees(edges).collect()}
    assert deg == {0: (0, 1, 1), 1: (0, 2, 2), 2: (2, 1, 3), 3: (2, 2, 4), 4: (2, 0, 2)}
    trip = G.triplets(v, edges, ["age"])
    ages = G.aggregate_messages(trip, "dst", F.col("src_age") > F.col("dst_age"), F.col("src_age"),
                                F.avg("msg").alias("m"))
    assert {r.id: r.m for r in ages.collect()} == {2: 36.0, 3: 40.0, 4: 32.0}
    cc = {r.id: r.component for r in G.connected_components(v, edges).collect()}
    assert cc == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 5}
    tri = {r.id: r.triangles for r in G.triangle_count(v, edges).collect()}
    assert tri == {0: 0, 1: 1, 2: 1, 3: 1, 4: 0, 5: 0}
    sp = {r.id: r.distance for r in G.shortest_paths(v, edges, 1).collect()}
    assert sp == {0: float("inf"), 1: 0.0, 2: 7.0, 3: 2.0, 4: 3.0, 5: float("inf")}


def test_components_of_a_long_chain(spark):
    from pyspark.sql import functions as F

    from skein.operators import graph as G

    n = 10_000
    chain = spark.range(1, n).select(F.col("id").alias("src"), (F.col("id") - 1).alias("dst"))
    got = G.connected_components(spark.range(n + 1), chain).groupBy("component").count().collect()
    assert {(r["component"], r["count"]) for r in got} == {(0, n), (n, 1)}


def test_parts_of_a_graph(spark):
    from pyspark.sql import functions as F

    from skein.operators import graph as G

    v = spark.createDataFrame([(1, "a", 30), (2, "b", 17), (3, None, None), (4, "d", 50)], "id long, name string, age int")
    e = spark.createDataFrame([(1, 2, 5), (1, 4, 1), (4, 1, 9), (4, 1, 9), (3, 4, 2), (4, 4, 3)], "src long, dst long, w int")

    def rows(df):
        return sorted(map(tuple, df.collect()), key=str)

    adults, ties = G.subgraph(v, e, F.col("age") >= 18, F.col("w") > 1)
    assert rows(adults) == [(1, "a", 30), (4, "d", 50)] and rows(ties.select("src", "dst", "w")) == [(4, 1, 9), (4, 1, 9), (4, 4, 3)]
    some, all_ties = G.filter_elements(v, e, vpred=F.col("age") >= 18)
    assert rows(some) == rows(adults) and all_ties.count() == 6
    older = G.map_vertices(v, age=F.col("age") + 1), G.map_edges(e, w=F.col("w") * 2)
    masked = G.mask_graph(*older, adults, ties)
    assert rows(masked[0]) == [(1, "a", 31), (4, "d", 51)] and rows(masked[1].select("src", "dst", "w")) == [(4, 1, 18), (4, 1, 18), (4, 4, 6)]
    news = spark.createDataFrame([(1, "z", 2), (3, None, 7), (9, "x", 1)], "id long, name string, years int")
    joined = G.join_vertices(v, news, name=F.col("new.name"), age=F.coalesce("age", F.lit(0)) + F.col("new.years"))
    assert rows(joined) == [(1, "z", 32), (2, "b", 17), (3, None, 7), (4, "d", 50)]
    assert rows(G.outer_join_vertices(v, news.drop("name"), "name", F.coalesce("years", F.lit(0)))) == [(1, "a", 2), (2, "b", 0), (3, None, 7), (4, "d", 0)]


def test_edges_stay_dealt_out_between_rounds(spark):
    from skein.operators.graph import _share_edges

    shares = _share_edges(spark.createDataFrame([(1, 2), (1, 2), (1, 3), (2, 1)], "src long, dst long"))
    assert shares.is_cached and sorted(map(tuple, shares.collect())) == [(1, 2, 2 / 3), (1, 3, 1 / 3), (2, 1, 1.0)]
    shares.unpersist()

"""Graph operators on a six-vertex social graph and random small graphs, and the transfer graph against DuckDB."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.plans import transfer_graph as tg
from quarry.sources.files import read_edge_list
from tests.conftest import assert_same, rows_of

CASES = [
    (tg.transfer_graph, tg.TRANSFER_GRAPH_SQL),
    (tg.graph_degrees, tg.GRAPH_DEGREES_SQL),
    (tg.graph_max_degree, tg.GRAPH_MAX_DEGREE_SQL),
    (tg.graph_balanced_vertices, tg.GRAPH_BALANCED_VERTICES_SQL),
    (tg.graph_top_follower, tg.GRAPH_TOP_FOLLOWER_SQL),
    (tg.graph_subgraph, tg.GRAPH_SUBGRAPH_SQL),
    (tg.graph_triplets, tg.GRAPH_TRIPLETS_SQL),
    (tg.graph_net_cards, tg.GRAPH_NET_CARDS_SQL),
    (tg.graph_second_degree, tg.GRAPH_SECOND_DEGREE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_tables, job, sql):
    assert_same(job(spark, odd_tables), odd_tables, sql)


@pytest.fixture(scope="module")
def social(spark):
    v = spark.createDataFrame([(1, 28), (2, 27), (3, 65), (4, 42), (5, 55), (6, 50)], "id bigint, age int")
    e = spark.createDataFrame([(2, 1, 7), (2, 4, 2), (3, 2, 4), (3, 6, 3), (4, 1, 1), (5, 2, 2), (5, 3, 8), (5, 6, 3)],
                              "src bigint, dst bigint, weight int")
    return G.build(v, e)


def test_shortest_paths(social):
    got = {r["id"]: r["distance"] for r in G.shortest_paths(social, 5).collect()}
    assert got == {1: 5.0, 2: 2.0, 3: 8.0, 4: 4.0, 5: 0.0, 6: 3.0}


def test_unreachable_is_infinite(social):
    got = {r["id"]: r["distance"] for r in G.shortest_paths(social, 1).collect()}
    assert got[1] == 0.0 and got[5] == float("inf")


def test_max_degree_balanced_and_follower(social):
    md = {r["kind"]: (r["id"], r["degree"]) for r in G.max_degrees(social).collect()}
    assert md["out"] == (5, 3) and md["total"] == (2, 4) and md["in"] == (1, 2)
    assert {r["id"] for r in G.balanced_vertices(social).collect()} == {2, 4}
    older = social.vertices.withColumn("born", -F.col("age"))
    follow = {r["id"]: r["follower"] for r in G.top_in_neighbour(G.Graph(older, social.edges), "born").collect()}
    assert follow == {1: 4, 2: 3, 3: 5, 4: 2, 5: None, 6: 3}


def test_subgraph(social):
    sub = G.subgraph(social, F.col("age") >= 30)
    assert {r["id"] for r in sub.vertices.collect()} == {3, 4, 5, 6}
    assert sorted((r["src"], r["dst"]) for r in sub.edges.collect()) == [(3, 6), (5, 3), (5, 6)]


def test_depth_and_cycle(spark, social):
    got = {r["id"]: r["depth"] for r in G.depth(social).collect()}
    assert got == {5: 0, 3: 1, 2: 2, 6: 2, 4: 3, 1: 4}
    cyc = G.Graph(social.vertices, social.edges.unionByName(
        spark.createDataFrame([(1, 5, 1)], "src bigint, dst bigint, weight int")))
    with pytest.raises(G.CycleError):
        G.depth(cyc).collect()


def test_iteration_limit(social):
    with pytest.raises(G.GraphIterationLimit):
        G.shortest_paths(social, 5, max_iter=1)


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(G, "cut_lineage", lambda df, cut=G.cut_lineage: rounds.append(1) or cut(df))
    n = 10_000
    edges = spark.range(n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")).union(
        spark.createDataFrame([(5, 9), (5, 9), (n, 7_000), (20, n + 1)], "src long, dst long"))
    found = {r["id"]: r["depth"] for r in G.depth(G.Graph(spark.range(n + 3), edges)).collect()}
    assert found == {i: i for i in range(n)} | {n: 0, n + 1: 21, n + 2: 0} and len(rounds) < 60


def test_transfer_graph_depth_or_cycle(spark, tables):
    try:
        rows = tg.graph_depth(spark, tables).collect()
    except G.CycleError:
        return
    n = tg.load(spark, tables).vertices.count()
    assert len(rows) == n


def _dijkstra(edges, source, nodes):
    import heapq
    adj = {}
    for s, d, w in edges:
        adj.setdefault(s, []).append((d, w))
    dist = {source: 0.0}
    heap = [(0.0, source)]
    while heap:
        du, u = heapq.heappop(heap)
        if du > dist.get(u, float("inf")):
            continue
        for v, w in adj.get(u, []):
            if du + w < dist.get(v, float("inf")):
                dist[v] = du + w
                heapq.heappush(heap, (du + w, v))
    return {n: dist.get(n, float("inf")) for n in nodes}


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_transfer_shortest_paths_brute_force(spark, request, which):
    t = request.getfixturevalue(which)
    g = tg.load(spark, t)
    nodes = [r["id"] for r in g.vertices.collect()]
    edges = [(r["src"], r["dst"], float(r["weight"])) for r in g.edges.collect() if r["weight"] is not None]
    want = _dijkstra(edges, min(nodes), nodes)
    got = {r["id"]: r["distance"] for r in tg.graph_shortest_paths(spark, t).collect()}
    assert got == want


def _longest(edges, nodes):
    preds = {}
    for s, d in edges:
        preds.setdefault(d, set()).add(s)
    memo, busy = {}, set()

    def depth(v):
        if v in memo:
            return memo[v]
        if v in busy:
            raise G.CycleError("cycle")
        busy.add(v)
        memo[v] = max((depth(p) + 1 for p in preds.get(v, ())), default=0)
        busy.discard(v)
        return memo[v]
    return {n: depth(n) for n in nodes}


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_transfer_depth_brute_force(spark, request, which):
    import sys
    sys.setrecursionlimit(100000)
    t = request.getfixturevalue(which)
    g = tg.load(spark, t)
    nodes = [r["id"] for r in g.vertices.collect()]
    edges = [(r["src"], r["dst"]) for r in g.edges.collect()]
    try:
        want = _longest(edges, nodes)
    except G.CycleError:
        with pytest.raises(G.CycleError):
            tg.graph_depth(spark, t).collect()
        return
    got = {r["id"]: r["depth"] for r in tg.graph_depth(spark, t).collect()}
    assert got == want


def test_reverse_swaps_every_edge(social):
    r = G.reverse(social)
    assert rows_of(r.edges) == rows_of(social.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"),
                                                           "weight"))
    assert rows_of(G.degrees(r).select("id", "in_degree", "out_degree")) == rows_of(
        G.degrees(social).select("id", F.col("out_degree").alias("i"), F.col("in_degree").alias("o")))


def test_join_vertices_fills_missing(spark, social):
    table = spark.createDataFrame([(1, 9), (3, 4)], "id bigint, score int")
    got = {r["id"]: r["score"] for r in G.join_vertices(social, table, {"score": 0}).vertices.collect()}
    assert got == {1: 9, 2: 0, 3: 4, 4: 0, 5: 0, 6: 0}


def test_map_triplets_uses_both_ends(social):
    g = G.map_triplets(social, ["age"], {"age_gap": F.col("src_age") - F.col("dst_age")})
    ages = {r["id"]: r["age"] for r in social.vertices.collect()}
    rows = g.edges.collect()
    assert len(rows) == social.edges.count()
    assert set(g.edges.columns) == {"src", "dst", "weight", "age_gap"}
    for r in rows:
        assert r["age_gap"] == ages[r["src"]] - ages[r["dst"]]


def test_read_edge_list(spark, tmp_path):
    p = tmp_path / "edges.txt"
    p.write_text("# comment line\n1 2\n2\t3\n  3   1  \nx 4\n5 6 7\n\n4 5\n")
    got = rows_of(read_edge_list(spark, str(p)))
    assert got == [(1, 2), (2, 3), (3, 1), (4, 5)]


# Random small graphs: ids 0..6, so self-loops, parallel edges and hubs all occur.
EDGES = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), max_size=25)
GRAPH_SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _random_graph(spark, edges):
    v = spark.createDataFrame([(i,) for i in range(8)], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint").repartition(3)
    return G.build(v, e)


@GRAPH_SETTINGS
@given(edges=EDGES)
def test_degrees_and_second_degree_brute_force(spark, edges):
    g = _random_graph(spark, edges)
    got = {r["id"]: (r["in_degree"], r["out_degree"], r["degree"]) for r in G.degrees(g).collect()}
    want = {}
    for s, d in edges:
        i, o, _ = want.get(d, (0, 0, 0))
        want[d] = (i + 1, o, 0)
        i, o, _ = want.get(s, (0, 0, 0))
        want[s] = (i, o + 1, 0)
    assert got == {k: (i, o, i + o) for k, (i, o, _) in want.items()}

    pairs = set(edges)
    expect = {}
    for s, m in pairs:
        for m2, d in pairs:
            if m == m2 and s != d and (s, d) not in pairs:
                expect.setdefault((s, d), set()).add(m)
    got2 = {(r["src"], r["dst"]): r["via"] for r in G.second_degree(g).collect()}
    assert got2 == {k: len(v) for k, v in expect.items()}


@GRAPH_SETTINGS
@given(edges=EDGES)
def test_balanced_vertices_brute_force(spark, edges):
    g = _random_graph(spark, edges)
    ins = {i: sum(d == i for _, d in edges) for i in range(8)}
    outs = {i: sum(s == i for s, _ in edges) for i in range(8)}
    want = {i: ins[i] for i in range(8) if ins[i] == outs[i]}
    assert {r["id"]: r["degree"] for r in G.balanced_vertices(g).collect()} == want


@GRAPH_SETTINGS
@given(edges=st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 9)), max_size=25),
       ages=st.lists(st.one_of(st.none(), st.integers(0, 3)), min_size=8, max_size=8))
def test_messages_and_top_in_neighbour_brute_force(spark, edges, ages):
    v = spark.createDataFrame([(i, a) for i, a in enumerate(ages)], "id bigint, age int")
    e = spark.createDataFrame(edges, "src bigint, dst bigint, weight int").repartition(3)
    g = G.build(v, e)
    net = {r["id"]: (r["value"], r["messages"])
           for r in G.aggregate_messages(g, -F.col("weight"), F.col("weight")).collect()}
    want = {}
    for s, d, w in edges:
        val, n = want.get(d, (0, 0))
        want[d] = (val + w, n + 1)
        val, n = want.get(s, (0, 0))
        want[s] = (val - w, n + 1)
    assert net == want
    got = {r["id"]: r["follower"] for r in G.top_in_neighbour(g, "age").collect()}
    for i in range(8):
        ins = {s for s, d, _ in edges if d == i}
        # Smallest age first, vertices without an age last, then the lowest id.
        best = min(ins, key=lambda s: (ages[s] is None, ages[s] or 0, s)) if ins else None
        assert got[i] == best


def test_flow_shares(spark, tables, odd_tables, tmp_path):
    for folder in (tables, odd_tables):
        assert_same(tg.graph_flow_shares(spark, folder, sizes_to=str(tmp_path / "sizes")), folder,
                    tg.GRAPH_FLOW_SHARES_SQL)
    g = tg.load(spark, odd_tables)
    assert tuple(spark.read.parquet(str(tmp_path / "sizes")).first()) == (g.vertices.count(), g.edges.count())

import numpy as np

from encore.operators import graphs
from encore.operators.graphs import connected_components, transition_pagerank


def test_pagerank_matches_power_iteration(spark):
    # made-up graph with a dangling node (d) and an isolated node (e)
    nodes = ["a", "b", "c", "d", "e"]
    edges = [("a", "b", 3), ("b", "a", 1), ("b", "c", 2), ("c", "a", 1), ("c", "d", 4)]
    node_df = spark.createDataFrame([(n,) for n in nodes], "track_id string")
    edge_df = spark.createDataFrame(edges, "from_track_id string, to_track_id string, transitions long")
    got = {r.track_id: r.score for r in transition_pagerank(node_df, edge_df).collect()}
    n = len(nodes)
    ix = {x: i for i, x in enumerate(nodes)}
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[ix[a], ix[b]] += c
    out = w.sum(1)
    s = np.full(n, 1 / n)
    for _ in range(2000):
        has = out > 0
        contrib = (s[has, None] * w[has] / out[has, None]).sum(0)
        s = 0.15 / n + 0.85 * (contrib + s[~has].sum() / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    for x in nodes:
        assert abs(got[x] - s[ix[x]]) < 1e-9


def test_components_match_union_find(spark):
    rng = np.random.default_rng(3)
    pairs = [(f"n{rng.integers(0, 40):02d}", f"n{rng.integers(0, 40):02d}") for _ in range(35)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(pairs, "u string, v string")).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for p in pairs for x in p if p[0] != p[1]}
    linked = {x for a, b in pairs if a != b for x in (a, b)}
    assert set(got) == linked
    groups = {}
    for x in nodes:
        groups.setdefault(find(x), []).append(x)
    for members in groups.values():
        for x in members:
            assert got[x] == min(members)


def test_rounds_do_not_shuffle_the_edges(spark, monkeypatch):
    plans = []

    def checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df.localCheckpoint()

    monkeypatch.setattr(graphs, "_checkpoint", checkpoint)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "track_id string")
        steps = spark.createDataFrame([("a", "b", 2), ("b", "a", 1), ("b", "c", 1)], "from_track_id string, to_track_id string, transitions long")
        scores = {r.track_id: r.score for r in graphs.transition_pagerank(nodes, steps).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert abs(sum(scores.values()) - 1) < 1e-9 and scores["b"] > scores["c"]
    assert all("BroadcastHashJoin [src" in plan for plan in plans[3:])

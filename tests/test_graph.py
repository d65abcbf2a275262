"""Graph traversals against a brute-force breadth-first search in plain Python."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from conftest import data_dir, duck_for
from linesmith.operators import graph
from linesmith.plans import queries as q


def _edges_from_sql(folder: str) -> set[tuple[str, str]]:
    rows = duck_for(folder).sql(f"SELECT DISTINCT child, parent FROM ({q.EDGE_PAIRS_SQL})")
    return set(rows.fetchall())


def _closure(edges):
    up = defaultdict(set)
    for c, p in edges:
        up[c].add(p)
    out = {}
    for start in list(up):
        dist, todo = {}, deque([(start, 0)])
        while todo:
            node, d = todo.popleft()
            for nxt in up.get(node, ()):
                if nxt not in dist:
                    dist[nxt] = d + 1
                    todo.append((nxt, d + 1))
        for anc, d in dist.items():
            out[(start, anc)] = d
    return out


def _expected(edges):
    closure = _closure(edges)
    children = {c for c, _ in edges}
    nodes = children | {p for _, p in edges}
    roots = nodes - children
    founders = {(n, a) for (n, a) in closure if a in roots}
    depth = {n: 0 for n in roots}
    for (n, a), d in closure.items():
        if a in roots:
            depth[n] = min(depth.get(n, d), d)
    adj = defaultdict(set)
    for c, p in edges:
        adj[c].add(p)
        adj[p].add(c)
    comp = {}
    for n in sorted(nodes):
        if n in comp:
            continue
        seen, todo = {n}, [n]
        while todo:
            x = todo.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        label = min(seen, key=lambda s: s.encode("utf-8"))
        for x in seen:
            comp[x] = label
    cycles = {n: d for (n, a), d in closure.items() if n == a}
    return closure, founders, {n: depth.get(n) for n in nodes}, comp, cycles


def _edge_df(spark, edges):
    return spark.createDataFrame(sorted(edges), "child string, parent string")


def _check(spark, edges):
    closure, founders, depth, comp, cycles = _expected(edges)
    df = _edge_df(spark, edges)
    got = {(r.node, r.ancestor): r.generations for r in graph.ancestor_closure(df).collect()}
    assert got == closure
    assert {(r.node, r.root) for r in graph.root_ancestors(df).collect()} == founders
    assert {r.node: r.depth for r in graph.generation_depth(df).collect()} == depth
    assert {r.node: r.component for r in graph.family_components(df).collect()} == comp
    assert {r.node: r.cycle_length for r in graph.cycle_members(df).collect()} == cycles


def test_small_family_with_cycles_and_self_loops(spark):
    edges = {("ana", "bo"), ("ana", "cy"), ("bo", "di"), ("cy", "di"), ("bo", "ed van dam"),
             ("zed", "zed"), ("a", "b"), ("b", "a"), ("c", "a"), ("solo", "pair"),
             ("x", "y"), ("y", "z"), ("z", "x"), ("w", "x")}
    _check(spark, edges)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_family_tree_tables(spark, scale):
    _check(spark, _edges_from_sql(data_dir(scale)))


def test_repeated_edges_act_once(spark):
    df = spark.createDataFrame([("a", "b"), ("a", "b"), ("b", "c")], "child string, parent string")
    got = sorted((r.node, r.ancestor, r.generations) for r in graph.ancestor_closure(df).collect())
    assert got == [("a", "b", 1), ("a", "c", 2), ("b", "c", 1)]


def test_hub_nodes_split_by_salting(spark):
    from linesmith.operators.skew import HOT_ROWS_CONF
    edges = {(f"kid{i}", "hub") for i in range(40)} | {("hub", "g1"), ("hub", "g2"),
                                                       ("g1", "root"), ("kid3", "kid4"),
                                                       ("g2", "hub")}
    spark.conf.set(HOT_ROWS_CONF, "3")
    try:
        _check(spark, edges)
    finally:
        spark.conf.unset(HOT_ROWS_CONF)


def test_rounds_shuffle_only_new_pairs(spark, monkeypatch):
    shuffles = []
    save = graph.BucketedTable.add

    def add(table, df, round_no=1):
        plan = df._jdf.queryExecution().executedPlan().toString()
        shuffles.append((round_no, plan.count("Exchange hashpartitioning")))
        return save(table, df, round_no)

    monkeypatch.setattr(graph.BucketedTable, "add", add)
    monkeypatch.setattr(graph, "EDGES_PER_BUCKET", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = _edge_df(spark, {("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")})
        assert graph.ancestor_closure(df).count() == 10
        assert graph.root_ancestors(df).count() == 4
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Once by the node that meets the edges, once by the pair that meets the known ones.
    later = [count for round_no, count in shuffles if round_no > 1]
    assert later and set(later) == {2}


def test_no_edges_give_no_pairs(spark):
    df = spark.createDataFrame([(None, "a"), ("b", None)], "child string, parent string")
    assert graph.ancestor_closure(df).collect() == []
    assert graph.root_ancestors(df).collect() == []
    assert graph.generation_depth(df).collect() == []

"""Related parents against a breadth-first search from every parent. All names are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from conftest import bag, rows_of
from linesmith.operators.relatives import related_parents
from linesmith.operators.skew import HOT_ROWS_CONF


def expected(edges) -> list:
    parents = defaultdict(set)
    for child, parent in edges:
        parents[child].add(parent)

    def ancestry(node):
        seen, layer = {node: 0}, [node]
        while layer:
            layer = [p for n in layer for p in parents.get(n, ()) if seen.setdefault(p, seen[n] + 1) == seen[n] + 1]
            layer = list(dict.fromkeys(layer))
        return seen

    above = {n: ancestry(n) for e in edges for n in e}
    out = []
    for child, found in parents.items():
        for a, b in combinations(sorted(found, key=lambda t: t.encode()), 2):
            shared = [(above[a][n] + above[b][n], n.encode(), n) for n in above[a].keys() & above[b].keys()]
            if shared:
                out.append((child, a, b, min(shared)[2], min(shared)[0]))
    return out


def check(spark, edges):
    df = spark.createDataFrame(edges, "child string, parent string")
    assert bag(rows_of(related_parents(df))) == bag(expected(edges))


def test_ties_cycles_and_descent(spark):
    edges = [("kid", "b"), ("kid", "a"), ("a", "z"), ("b", "z"), ("a", "é"), ("b", "é"),  # a tie in byte order
             ("x", "old"), ("x", "young"), ("young", "mid"), ("mid", "old"),  # one parent descends from the other
             ("s", "s"), ("s", "t"), ("t", "s"), ("u", "s"), ("u", "t"), ("u", "alone"),  # loops
             ("kid", "b"), ("far", "f1"), ("far", "g1")] + [(f"f{i}", f"f{i + 1}") for i in range(1, 9)] + [
             ("g1", "f9"), ("f3", "g1")]
    check(spark, edges)
    assert ("kid", "a", "b", "z", 2) in expected(edges) and ("x", "old", "young", "old", 2) in expected(edges)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_families_with_hubs(spark, seed):
    pick = random.Random(seed)
    edges = [(f"n{i}", f"n{pick.randrange(i + 1, 330)}") for i in range(300) for _ in range(pick.choice([1, 1, 2, 3]))]
    edges += [(f"n{pick.randrange(300)}", "hub") for _ in range(60)] + [("hub", "n310"), ("n325", "n5")]
    spark.conf.set(HOT_ROWS_CONF, "40")
    try:
        check(spark, edges)
    finally:
        spark.conf.unset(HOT_ROWS_CONF)


def test_no_related_parents(spark):
    df = spark.createDataFrame([("a", "b"), ("a", "c")], "child string, parent string")
    assert related_parents(df).count() == 0
    assert related_parents(df.limit(0)).count() == 0

"""Children whose parents are related to each other, and the parents' nearest common ancestor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.operators.graph import edge_set, save_round, union_all
from linesmith.operators.skew import NOT_HOT, HotKeys, hot_keys, salted_join

# DuckDB SQL over the parsed table ``edges``.
RELATED_PARENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT child, parent FROM edges),
pairs AS (SELECT a.child, a.parent AS parent_a, b.parent AS parent_b
          FROM e a JOIN e b ON a.child = b.child AND a.parent < b.parent),
up(source, node, generations) USING KEY (source, node) AS (
  SELECT DISTINCT p, p, 0 FROM (SELECT parent_a AS p FROM pairs UNION SELECT parent_b FROM pairs)
  UNION
  SELECT u.source, e.parent, min(u.generations + 1)
  FROM up u JOIN e ON e.child = u.node
  LEFT JOIN recurring.up k ON k.source = u.source AND k.node = e.parent
  WHERE k.node IS NULL GROUP BY 1, 2)
SELECT p.child, p.parent_a, p.parent_b, a.node AS common_ancestor,
       CAST(a.generations + b.generations AS INTEGER) AS distance
FROM pairs p JOIN up a ON a.source = p.parent_a JOIN up b ON b.source = p.parent_b AND b.node = a.node
QUALIFY row_number() OVER (PARTITION BY p.child, p.parent_a, p.parent_b
                           ORDER BY a.generations + b.generations, a.node) = 1
"""


def _meetings(sides: DataFrame, busy: HotKeys, fresh: DataFrame, known: DataFrame) -> DataFrame:
    """Nodes that a pair's one parent reaches in ``fresh`` and the other in ``known``.

    Returns ``parent_a``, ``parent_b`` and ``best``, a struct of the smallest sum of generations and the
    first such node in byte order. ``busy`` are parents that take part in many pairs.
    """
    reached = salted_join(sides, fresh.select(F.col("source").alias("_ls_from"), F.col("node").alias("_ls_at"),
                                              F.col("generations").alias("_ls_up")), [("one", "_ls_from")],
                          left_hot=busy, right_hot=NOT_HOT)
    met = reached.join(known, (F.col("other") == F.col("source")) & (F.col("_ls_at") == F.col("node")))
    return met.groupBy("parent_a", "parent_b").agg(
        F.min(F.struct((F.col("_ls_up") + F.col("generations")).alias("distance"), "node")).alias("best"))


def _nearest(meetings: list[DataFrame]) -> DataFrame:
    return union_all(meetings).groupBy("parent_a", "parent_b").agg(F.min("best").alias("best"))


def related_parents(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """Every child and two of its parents that share an ancestor, with the nearest one.

    A parent counts as its own ancestor at 0 generations, so one parent may descend from the other.
    ``distance`` is the sum of generations from both parents; ties go to the first node in byte order.

    The ancestries of all such parents grow by one generation a round. Whatever a pair has not met
    after round n lies more than n generations above one of its parents, so the pair is settled once its
    distance is at most n, and only parents in open pairs go on. Cycles end a parent's ancestry, as no
    node is reached twice.
    """
    e, _ = save_round(edge_set(edges, child, parent))
    other = e.select(F.col("_ls_c").alias("_ls_child"), F.col("_ls_p").alias("parent_b"))
    children, _ = save_round(e.join(other, F.col("_ls_c") == F.col("_ls_child")).where("_ls_p < parent_b").select(
        F.col("_ls_c").alias("child"), F.col("_ls_p").alias("parent_a"), "parent_b"))
    pairs = children.select("parent_a", "parent_b").distinct()
    edge_hot = hot_keys(e, ["_ls_c"])

    sides, _ = save_round(pairs.select("parent_a", "parent_b", F.inline(F.array(
        F.struct(F.col("parent_a").alias("one"), F.col("parent_b").alias("other")),
        F.struct(F.col("parent_b").alias("one"), F.col("parent_a").alias("other"))))))
    busy, edge_hot = hot_keys(sides, ["one"]), hot_keys(e, ["_ls_c"])

    frontier, _ = save_round(sides.select(F.col("one").alias("source"), F.col("one").alias("node"),
                                          F.lit(0).alias("generations")).distinct())
    reached, hot = [frontier], hot_keys(frontier, ["node"])
    meetings, fresh = [], []
    generation, going = 0, sides
    while hot.rows:
        generation += 1
        active = going.select(F.col("one").alias("_ls_active")).distinct()
        grown = frontier.join(active, F.col("source") == F.col("_ls_active"), "left_semi").select(
            "source", F.col("node").alias("_ls_below"))
        above = (salted_join(grown, e, [("_ls_below", "_ls_c")], left_hot=hot, right_hot=edge_hot)
                 .select("source", F.col("_ls_p").alias("node")).distinct())
        frontier, _ = save_round(above.join(union_all(reached).select("source", "node"), ["source", "node"], "left_anti")
                                 .withColumn("generations", F.lit(generation)))
        hot = hot_keys(frontier, ["node"])
        fresh.append(frontier)
        reached.append(frontier)
        # Pairs are compared after rounds 1, 2, 4, 8, ... and the last, which saves most of the joins.
        if generation & (generation - 1) == 0 or not hot.rows:
            meetings.append(save_round(_meetings(going, busy, union_all(fresh), union_all(reached)))[0])
            settled = _nearest(meetings).where(F.col("best.distance") <= generation)
            going, fresh = save_round(sides.join(settled, ["parent_a", "parent_b"], "left_anti"))[0], []
    nearest = _nearest(meetings or [_meetings(sides, busy, frontier, frontier)])
    return children.join(nearest, ["parent_a", "parent_b"]).select(
        "child", "parent_a", "parent_b", F.col("best.node").alias("common_ancestor"),
        F.col("best.distance").cast("int").alias("distance"))

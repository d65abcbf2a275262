"""Traversals of the family graph (edges point from child to parent).

All traversals are semi-naive: each round joins only the pairs found in the previous round (the
frontier) to the edge list, removes pairs already known, and stops when nothing new appears. The
number of rounds is the longest shortest path, not the data size. Every round is written as a
table in the shared checkpoint folder, so plans stay short and a lost executor re-reads the last
round. These tables and the edge list are bucketed by the columns they are joined on, so that a round
shuffles only its own pairs, never the edges or the pairs of earlier rounds.
Frontier-to-edge joins go through ``salted_join``, because a hub node is the join key of a large
share of the frontier.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.operators.components import connected_components
from linesmith.operators.skew import HotKeys, hot_keys, hot_rows, salted_join
from linesmith.session import checkpoint_root, remove_scratch, scratch_path

#: Edges for which the traversals' tables get one more bucket, up to the most.
EDGES_PER_BUCKET, MOST_BUCKETS = 50_000, 10_000

# DuckDB SQL over ``edges`` (the parsed child-parent rows), stating what the traversals return.
# Recursive CTEs keyed by the pair keep only the shortest generation found so far.
_EDGE_SET_SQL = "SELECT DISTINCT child, parent FROM edges"

ANCESTOR_CLOSURE_SQL = f"""
WITH RECURSIVE e AS ({_EDGE_SET_SQL}),
c(node, ancestor, generations) USING KEY (node, ancestor) AS (
  SELECT child, parent, 1 FROM e
  UNION
  SELECT c.node, e.parent, c.generations + 1
  FROM c JOIN e ON c.ancestor = e.child
  LEFT JOIN recurring.c AS r ON r.node = c.node AND r.ancestor = e.parent
  WHERE r.generations IS NULL OR c.generations + 1 < r.generations)
SELECT node, ancestor, CAST(generations AS INTEGER) AS generations FROM c
"""

CYCLE_MEMBERS_SQL = f"""
SELECT node, generations AS cycle_length FROM ({ANCESTOR_CLOSURE_SQL}) WHERE node = ancestor
"""

ROOT_ANCESTORS_SQL = f"""
WITH c AS ({ANCESTOR_CLOSURE_SQL}),
roots AS (SELECT DISTINCT parent AS n FROM edges
          WHERE parent NOT IN (SELECT child FROM edges))
SELECT DISTINCT node, ancestor AS root FROM c WHERE ancestor IN (SELECT n FROM roots)
"""

GENERATION_DEPTH_SQL = f"""
WITH c AS ({ANCESTOR_CLOSURE_SQL}),
nodes AS (SELECT child AS node FROM edges UNION SELECT parent FROM edges),
roots AS (SELECT node FROM nodes WHERE node NOT IN (SELECT child FROM edges)),
d AS (SELECT node, min(generations) AS depth FROM c
      WHERE ancestor IN (SELECT node FROM roots) GROUP BY node)
SELECT n.node,
       CAST(CASE WHEN n.node IN (SELECT node FROM roots) THEN 0 ELSE d.depth END AS INTEGER)
         AS depth
FROM nodes n LEFT JOIN d ON n.node = d.node
"""

GENERATION_HISTOGRAM_SQL = f"""
SELECT depth, count(*) AS nodes FROM ({GENERATION_DEPTH_SQL}) GROUP BY depth
"""

LOADING_ORDER_SQL = f"""
WITH RECURSIVE c AS ({ANCESTOR_CLOSURE_SQL}),
e AS (SELECT DISTINCT child, parent FROM edges
      WHERE child <> parent AND (parent, child) NOT IN (SELECT (node, ancestor) FROM c)),
s(child, load_step) USING KEY (child) AS (
  SELECT DISTINCT child, 1 FROM e
  UNION
  SELECT e.child, max(s.load_step + 1) FROM s JOIN e ON e.parent = s.child
  JOIN recurring.s AS r ON r.child = e.child
  GROUP BY e.child, r.load_step HAVING max(s.load_step + 1) > r.load_step)
SELECT e.child, e.parent, s.load_step FROM e JOIN s ON s.child = e.child
"""

FAMILY_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS ({_EDGE_SET_SQL}),
adj AS (SELECT child AS u, parent AS v FROM e UNION SELECT parent, child FROM e),
nodes AS (SELECT u AS node FROM adj),
lab(node, component) USING KEY (node) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT a.v, min(l.component)
  FROM lab l JOIN adj a ON a.u = l.node
  LEFT JOIN recurring.lab r ON r.node = a.v
  GROUP BY a.v, r.component
  HAVING min(l.component) < r.component)
SELECT node, component FROM lab
"""


def edge_set(edges: DataFrame, child: str, parent: str) -> DataFrame:
    """Distinct (child, parent) pairs: repeated edges act once."""
    return (edges.where(F.col(child).isNotNull() & F.col(parent).isNotNull())
            .select(F.col(child).alias("_ls_c"), F.col(parent).alias("_ls_p")).distinct())


def save_round(df: DataFrame) -> tuple[DataFrame, str]:
    """Materialise a round as a parquet table in the checkpoint folder and read it back.

    ``checkpoint()`` would keep the size estimate of the plan it replaces; over many rounds of
    joins those estimates multiply until they overflow. A written table starts from its real size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "graph-round")
    df.write.parquet(path)
    return spark.read.parquet(path), path


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


class BucketedTable:
    """Rows that joins on ``keys`` read where they lie, saved one round after the other.

    The files are in the checkpoint folder and stay. Until the block ends, the session's catalog names
    them as a table, through which Spark knows the buckets.
    """

    def __init__(self, spark: SparkSession, keys: list[str], buckets: int):
        self.spark, self.keys, self.buckets = spark, keys, buckets
        self.path, self.name = scratch_path(spark, "graph-rounds"), f"linesmith_{uuid.uuid4().hex}"

    def __enter__(self) -> BucketedTable:
        return self

    def __exit__(self, *_) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def deal(self, df: DataFrame, keys: list[str] | None = None) -> DataFrame:
        """``df`` shuffled to match the buckets, by its columns ``keys`` if they have other names."""
        return df.repartition(self.buckets, *(keys or self.keys))

    def add(self, df: DataFrame, round_no: int = 1) -> DataFrame:
        """Save rows dealt to the buckets, and read them back."""
        (df.withColumn("_ls_round", F.lit(round_no)).write.mode("append").format("parquet")
         .partitionBy("_ls_round").bucketBy(self.buckets, *self.keys).option("path", self.path)
         .saveAsTable(self.name))
        return self.spark.table(self.name).where(F.col("_ls_round") == round_no).drop("_ls_round")

    def unknown(self, df: DataFrame) -> DataFrame:
        """The rows of ``df``, one for each key, whose keys have not been saved."""
        known = self.spark.table(self.name).select(*self.keys)
        return self.deal(df).dropDuplicates(self.keys).join(known, self.keys, "left_anti").select(df.columns)


def bucket_count(edges: int) -> int:
    return min(max(math.ceil(edges / EDGES_PER_BUCKET), 1), MOST_BUCKETS)


def frontier_hot_keys(frontier: DataFrame, key: str) -> HotKeys:
    """Hot keys of a round's rows; a round with no more rows than a cold key may have has none."""
    rows = frontier.count()
    return hot_keys(frontier, [key]) if rows > hot_rows(frontier.sparkSession) else HotKeys({}, rows)


def _expand(seed: DataFrame, e: DataFrame, edge_key: str, step, key: list[str], join_key: str) -> DataFrame:
    """Semi-naive fixpoint: rounds of ``step(joined, round_no)`` minus all known rows.

    ``joined`` holds the last round's rows with the edges whose ``edge_key`` is their ``join_key``.
    """
    spark, edge_hot = e.sparkSession, hot_keys(e, [edge_key])
    buckets = bucket_count(edge_hot.rows)
    with BucketedTable(spark, [edge_key], buckets) as edges, BucketedTable(spark, key, buckets) as reached:
        e = edges.add(edges.deal(e))
        frontier, round_no = reached.add(reached.deal(seed)), 1
        while (hot := frontier_hot_keys(frontier, join_key)).rows:
            round_no += 1
            if not hot.pieces and not edge_hot.pieces:
                frontier = edges.deal(frontier, [join_key])
            joined = salted_join(frontier, e, [(join_key, edge_key)], left_hot=hot, right_hot=edge_hot)
            frontier = reached.add(reached.unknown(step(joined, round_no)), round_no)
    return spark.read.schema(seed.schema).parquet(reached.path).select(seed.columns)


def ancestor_closure(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """Every (node, ancestor) reachable by one or more edges, with the fewest edges between."""
    checkpoint_root(edges.sparkSession)
    e, _ = save_round(edge_set(edges, child, parent))

    def step(joined: DataFrame, round_no: int) -> DataFrame:
        return joined.select("node", F.col("_ls_p").alias("ancestor"), F.lit(round_no).alias("generations"))

    seed = e.select(F.col("_ls_c").alias("node"), F.col("_ls_p").alias("ancestor"),
                    F.lit(1).alias("generations"))
    return _expand(seed, e, "_ls_c", step, ["node", "ancestor"], "ancestor")


def cycle_edges(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """Edges ``(_ls_c, _ls_p)`` that may lie on a cycle: those between nodes with edges on both sides.

    Edges from founders or to childless nodes lie on no cycle; without them others become such.
    """
    e, path = save_round(edge_set(edges, child, parent))
    before, now = None, e.count()
    while now != before:
        kept = (e.join(e.select(F.col("_ls_c").alias("_ls_p")).distinct(), "_ls_p", "left_semi")
                .join(e.select(F.col("_ls_p").alias("_ls_c")).distinct(), "_ls_c", "left_semi"))
        rest, rest_path = save_round(kept.select("_ls_c", "_ls_p"))
        remove_scratch(e.sparkSession, path)
        e, path, before, now = rest, rest_path, now, rest.count()
    return e


def cycle_members(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """Nodes that are their own ancestors, with the length of the shortest cycle through them."""
    closure = ancestor_closure(cycle_edges(edges, child, parent), "_ls_c", "_ls_p")
    return closure.where(F.col("node") == F.col("ancestor")).select(
        "node", F.col("generations").alias("cycle_length"))


def impossible_edges(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """Distinct edges ``(child, parent)`` whose parent is the child or descends from it."""
    e = cycle_edges(edges, child, parent)
    above = ancestor_closure(e, "_ls_c", "_ls_p")
    return e.join(above, (F.col("_ls_p") == F.col("node")) & (F.col("_ls_c") == F.col("ancestor")), "left_semi").select(
        F.col("_ls_c").alias("child"), F.col("_ls_p").alias("parent"))


def loading_order(edges: DataFrame, impossible: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """Distinct edges without the ``impossible`` ones, in steps that put parents before their children.

    ``load_step`` is the longest way up from the child. Each round places the children none of whose
    parents still waits, so there are as many rounds as generations and only waiting edges are read again.
    """
    bad = impossible.toDF("_ls_bad_c", "_ls_bad_p")
    e, _ = save_round(edge_set(edges, child, parent).join(
        bad, (F.col("_ls_c") == F.col("_ls_bad_c")) & (F.col("_ls_p") == F.col("_ls_bad_p")), "left_anti"))
    hubs = hot_keys(e, ["_ls_p"])
    placed, step, left = [e.limit(0).withColumn("load_step", F.lit(0))], 0, not e.isEmpty()
    while left:
        step += 1
        waits = salted_join(e, e.select(F.col("_ls_c").alias("_ls_x")).distinct(), [("_ls_p", "_ls_x")],
                            how="left_semi", left_hot=hubs).select(F.col("_ls_c").alias("_ls_w")).distinct()
        marked, _ = save_round(e.join(waits, F.col("_ls_c") == F.col("_ls_w"), "left"))
        placed.append(marked.where("_ls_w is null").select("_ls_c", "_ls_p", F.lit(step).alias("load_step")))
        e = marked.where("_ls_w is not null").select("_ls_c", "_ls_p")
        left = not e.isEmpty()
    return union_all(placed).select(F.col("_ls_c").alias("child"), F.col("_ls_p").alias("parent"), "load_step")


def _roots(e: DataFrame) -> DataFrame:
    """Nodes that occur as a parent but never as a child."""
    parents = e.select(F.col("_ls_p").alias("_ls_n")).distinct()
    children = e.select(F.col("_ls_c").alias("_ls_n")).distinct()
    return parents.join(children, "_ls_n", "left_anti")


def root_ancestors(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """(node, root) pairs: the founders (nodes without a parent) each node descends from.

    Root sets are pushed down from the founders one generation per round, so only pairs that
    end in a founder are ever built, not the whole ancestor closure.
    """
    checkpoint_root(edges.sparkSession)
    e, _ = save_round(edge_set(edges, child, parent))
    roots = _roots(e)

    def step(joined: DataFrame, _: int) -> DataFrame:
        return joined.select(F.col("_ls_c").alias("node"), "root")

    # Children of a root hold that root.
    seed = (salted_join(e, roots, [("_ls_p", "_ls_n")], how="left_semi")
            .select(F.col("_ls_c").alias("node"), F.col("_ls_p").alias("root")))
    return _expand(seed, e, "_ls_p", step, ["node", "root"], "node")


def generation_depth(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """Per node, the fewest edges to any founder (0 for a founder, NULL if none is reachable).

    A breadth-first search down from the founders: each node is settled once, at its depth.
    """
    checkpoint_root(edges.sparkSession)
    e, _ = save_round(edge_set(edges, child, parent))
    nodes = (e.select(F.col("_ls_c").alias("node"))
             .unionByName(e.select(F.col("_ls_p").alias("node"))).distinct())

    def step(joined: DataFrame, round_no: int) -> DataFrame:
        return joined.select(F.col("_ls_c").alias("node"), F.lit(round_no - 1).alias("depth"))

    seed = _roots(e).select(F.col("_ls_n").alias("node"), F.lit(0).alias("depth"))
    settled = _expand(seed, e, "_ls_p", step, ["node"], "node")
    return nodes.join(settled, "node", "left").select("node", F.col("depth").cast("int"))


def generation_histogram(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """Number of nodes at each generation depth; those that reach no founder have depth NULL."""
    return generation_depth(edges, child, parent).groupBy("depth").agg(F.count("*").alias("nodes"))


def family_components(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """Connected groups of the undirected graph: each node with the smallest node text in it."""
    checkpoint_root(edges.sparkSession)
    e, _ = save_round(edge_set(edges, child, parent))
    nodes = e.select(F.col("_ls_c").alias("node")).union(e.select("_ls_p")).distinct()
    # Nodes whose only edges are to themselves are groups of their own.
    return nodes.join(connected_components(e, "_ls_c", "_ls_p"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))

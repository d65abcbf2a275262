"""Connected components of an undirected graph by star contraction.

Each step rewires edges towards smaller nodes: first every node's larger neighbours to its smallest
neighbour, then its smaller ones. The edges shrink to one star per component in a number of steps
that grows with the logarithm of the graph, not with its width. Minima combine before the shuffle,
so a node with very many edges costs no more than its edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.session import remove_scratch, scratch_path


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """One large-star step on edges ``(a, b)`` with ``a > b``."""
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .distinct())


def _smaller_together(edges: DataFrame) -> DataFrame:
    """One small-star step: links a node and its smaller neighbours to the smallest of these."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest).distinct()


def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with an edge to another one.

    ``first`` and ``second`` are columns of one orderable type. Repeated edges, self-loops and edges
    with a null end don't matter.
    """
    spark = edges.sparkSession
    a, b = F.col(first), F.col(second)
    now = (edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    path = scratch_path(spark, "components")
    now.write.parquet(path)
    state = None
    while True:
        now = spark.read.parquet(path)
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, old, path = seen, path, scratch_path(spark, "components")
        _smaller_together(_towards_smallest(now)).write.parquet(path)
        remove_scratch(spark, old)

"""Hard negatives for embedding training: for each anchor and positive, close rows of another label.

The search is exact. Anchors are clustered; for each cluster the candidates are sorted once by an upper
bound on their inner product with any of its anchors, which follows from the angle between candidate and
cluster centre and from the cluster's width. Every anchor of the cluster walks that one list until the
bound rules out all that is left.

Anchors and candidates meet in blocks of bounded size, one group for each pair of an anchor block and a
candidate block. Each group gives its own best rows, of which the best over all groups stay.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linesmith.session import scratch_path

#: Components are scaled by this and rounded down, so scores are whole numbers.
SCALE = 256
#: Larger components count as not finite: scores would not fit a long.
LARGEST = 2.0 ** 20
CANDIDATES_A_BLOCK, ANCHORS_A_BLOCK = 8_192, 16_384
#: Cluster centres are fitted on at most this many anchors; every anchor is assigned to one.
CENTRES, CENTRE_SAMPLE = 64, 8_192
#: Candidates that a walk scores at once.
STEP = 1_024
#: Anchors of a cluster that walk its list together.
TOGETHER = 256
#: Room for rounding in the bounds, as a share of the largest possible score.
SLACK = 1e-9

def usable_rows(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and the scaled integer ``vector`` of rows that can take part."""
    vector = vectors[vector_col]
    fine = (vectors[id_col].isNotNull() & vectors[label_col].isNotNull() & vector.isNotNull()
            & F.forall(vector, lambda v: F.coalesce(F.abs(v) <= LARGEST, F.lit(False))))
    return vectors.where(fine).select(
        vectors[id_col].cast("long").alias("id"), vectors[label_col].cast("int").alias("label"),
        F.transform(vector, lambda v: F.floor(v.cast("double") * SCALE).cast("long")).alias("vector"))


def _matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    rows = column.combine_chunks()
    sizes = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(rows), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = rows.flatten().to_numpy()
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2.0 ** 53:  # doubles are exact up to here, and faster
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _unit(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = np.linalg.norm(rows, axis=1)
    return rows / np.maximum(size, 1e-300)[:, None], size


def fit_centres(vectors: np.ndarray, rounds: int = 5) -> np.ndarray:
    """Unit vectors that anchors can be clustered around, by spherical k-means."""
    units = _unit(vectors.astype(float))[0]
    centres = units[np.linspace(0, len(units) - 1, min(CENTRES, len(units))).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(np.any(sums, axis=1)[:, None], _unit(sums)[0], centres)
    return centres


def upper_bounds(members: np.ndarray, centre: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each candidate, the most that its inner product with any unit vector along a member can be."""
    def angles(rows):
        return np.arccos(np.clip(rows @ centre, -1, 1))

    units, size = _unit(candidates.astype(float))
    width = angles(_unit(members.astype(float))[0]).max()
    return size * np.cos(np.maximum(angles(units) - width, 0))


def walk(members: np.ndarray, queries: pd.DataFrame, ids: np.ndarray, labels: np.ndarray,
         candidates: np.ndarray, bounds: np.ndarray, same_label: bool, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query: ``query``, ``found``, ``score``.

    Candidates come in descending order of their ``bounds``.
    A query has the number of its ``member``, that member's ``id`` and ``label``, and the ``low`` and
    ``high`` ends of the scores it takes. Higher scores come first, ties by smaller id.
    """
    length = np.linalg.norm(members.astype(float), axis=1)
    member, own, label, low, high = (queries[c].to_numpy() for c in ("member", "id", "label", "low", "high"))
    least = low.astype(float)  # what a candidate must reach to matter for each query
    slack = SLACK * length.max(initial=0) * np.abs(bounds).max(initial=0)
    best = pd.DataFrame({"query": np.zeros(0, np.int64), "found": np.zeros(0, np.int64), "score": np.zeros(0, np.int64)})
    for begin in range(0, len(ids), STEP):
        walking = np.flatnonzero(length[member] * bounds[begin] + slack >= least)
        if not len(walking):
            break
        some = slice(begin, begin + STEP)
        active, row = np.unique(member[walking], return_inverse=True)
        score = _products(members[active], candidates[some])[row]
        fits = (labels[some] == label[walking, None]) == same_label
        fits &= (score >= least[walking, None]) & (score <= high[walking, None])
        if same_label:
            fits &= ids[some] != own[walking, None]
        q, c = np.nonzero(fits)
        new = pd.DataFrame({"query": walking[q], "found": ids[some][c], "score": score[q, c]})
        best = pd.concat([best, new]).sort_values(["query", "score", "found"], ascending=[True, False, True])
        best = best[best.groupby("query").cumcount() < k]
        full = best[best.groupby("query").cumcount() == k - 1]
        least[full["query"]] = np.maximum(least[full["query"]], full["score"])
    return best


def _best_of_blocks(queries: DataFrame, rows: DataFrame, centres: np.ndarray, same_label: bool, k: int,
                    blocks: tuple[int, int]) -> DataFrame:
    """``id``, ``tag``, ``found``, ``score`` and ``rank`` of the ``k`` best rows for each query.

    Queries have ``id``, ``label``, ``vector``, ``tag`` (tells queries of one anchor apart), ``low``, ``high``.
    """
    anchor_blocks, row_blocks = blocks
    block = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(row_blocks)).cast("int").alias("row_block")
    part = F.pmod(F.xxhash64("id", F.lit(11)), F.lit(anchor_blocks)).cast("int").alias("anchor_block")
    left = queries.select("*", part, F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("row_block"))
    right = rows.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))).alias("anchor_block"))
    shared = rows.sparkSession.sparkContext.broadcast(centres)

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        width = shared.value.shape[1]
        found = []
        if asked.num_rows and offered.num_rows:
            ids, first = np.unique(offered["id"].to_numpy(), return_index=True)  # repeated rows count once
            offered = offered.take(first)
            labels, candidates = offered["label"].to_numpy(), _matrix(offered["vector"], width)
            table = asked.select(["id", "label", "tag", "low", "high"]).to_pandas()
            _, first, table["member"] = np.unique(table["id"], return_index=True, return_inverse=True)
            members = _matrix(asked["vector"].take(first), width)
            cluster = np.argmax(_unit(members.astype(float))[0] @ shared.value.T, axis=1)
            for c in np.unique(cluster):
                inside = np.flatnonzero(cluster == c)
                bounds = upper_bounds(members[inside], shared.value[c], candidates)
                order = np.argsort(-bounds, kind="stable")
                listed = ids[order], labels[order], candidates[order], bounds[order]
                for begin in range(0, len(inside), TOGETHER):
                    some = inside[begin:begin + TOGETHER]
                    own = table[table["member"].isin(some)].reset_index(drop=True)
                    own["member"] = np.searchsorted(some, own["member"])
                    best = walk(members[some], own, *listed, same_label, k)
                    asking = own.loc[best["query"], ["id", "tag"]].reset_index(drop=True)
                    found.append(asking.assign(found=best["found"].to_numpy(), score=best["score"].to_numpy()))
        out = pd.concat(found) if found else pd.DataFrame(columns=["id", "tag", "found", "score"])
        return pa.Table.from_pandas(out.astype("int64"), preserve_index=False)

    keys = ["anchor_block", "row_block"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search, "id long, tag long, found long, score long")
    ranked = Window.partitionBy("id", "tag").orderBy(F.desc("score"), "found")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label", positives: int = 5,
                        negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """The hardest negatives for the closest positives of each of ``anchors``, a part of ``vectors``.

    Positives are the anchor's best rows of its own label. A positive's negatives are the best rows of
    other labels that score between ``least_percent`` percent of the positive's score and that score.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows take no part if id, label or vector is null or a component is null, not finite or beyond 2^20 in
    size. Rows that repeat an id count once. Shorter vectors are filled up with zeros. Other columns are
    ignored.
    """
    spark = vectors.sparkSession
    paths = [scratch_path(spark, name) for name in ("vectors", "anchors", "positives")]
    usable_rows(vectors, id_col, vector_col, label_col).write.parquet(paths[0])
    usable_rows(anchors, id_col, vector_col, label_col).dropDuplicates(["id"]).write.parquet(paths[1])
    rows, asked = spark.read.parquet(paths[0]), spark.read.parquet(paths[1])
    counts = asked.count(), rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = max(1, math.ceil(counts[0] / ANCHORS_A_BLOCK)), max(1, math.ceil(counts[1][0] / CANDIDATES_A_BLOCK))
    sample = asked.orderBy(F.xxhash64("id")).limit(CENTRE_SAMPLE).select("vector").toArrow()
    centres = fit_centres(_matrix(sample["vector"], counts[1][1] or 0)) if sample.num_rows else np.zeros((1, 1))

    every = asked.select("*", F.lit(0).cast("long").alias("tag"), F.lit(-2 ** 62).cast("long").alias("low"),
                         F.lit(2 ** 62).cast("long").alias("high"))
    _best_of_blocks(every, rows, centres, True, positives, blocks).write.parquet(paths[2])
    closest = spark.read.parquet(paths[2]).select(
        F.col("id").alias("anchor_id"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    # The least whole score that is no less than the given percentage.
    ranges = closest.where("positive_score >= 0").select(
        "anchor_id", F.col("positive_id").alias("tag"), F.col("positive_score").alias("high"),
        F.expr(f"(positive_score * {least_percent} + 99) div 100").alias("low"))
    queries = asked.join(ranges, asked["id"] == ranges["anchor_id"]).drop("anchor_id")
    found = _best_of_blocks(queries, rows, centres, False, negatives, blocks)
    return found.join(closest, (found["id"] == closest["anchor_id"]) & (found["tag"] == closest["positive_id"])).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))

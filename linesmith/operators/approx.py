"""Approximate aggregates with stated error bounds and bounded memory.

- distinct counts: HyperLogLog++ (``approx_count_distinct``);
- quantiles: Greenwald-Khanna summaries (``percentile_approx``), merged map-side;
- heavy hitters: frequent-items sketches (``approx_top_k``), merged map-side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_key(df: DataFrame, key: str | list[str], value: str,
                            relative_error: float = 0.01,
                            out: str = "distinct_estimate") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``value`` per key (standard error given)."""
    keys = [key] if isinstance(key, str) else list(key)
    return (df.where(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.approx_count_distinct(value, relative_error).cast("long").alias(out)))


def approx_quantiles_per_key(df: DataFrame, key: str | list[str] | None, value: str,
                             qs: Sequence[float], accuracy: int = 10_000,
                             out: str = "value") -> DataFrame:
    """For each key (or the whole table) and each q, a value of the input at rank ~ q * n.

    The rank error is at most n / ``accuracy``; summaries are merged partially, so one hot key
    costs one small summary per task.
    """
    keys = [] if key is None else ([key] if isinstance(key, str) else list(key))
    qs = list(qs)
    src = df.where(F.col(value).isNotNull())
    grouped = src.groupBy(*keys) if keys else src.groupBy()
    summary = grouped.agg(
        F.percentile_approx(value, F.array(*[F.lit(q) for q in qs]), accuracy).alias("_ls_v"))
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    return summary.select(
        *keys, F.inline(F.arrays_zip(q_arr.alias("q"), F.col("_ls_v").alias(out))))


def heavy_hitters(df: DataFrame, value: str, min_share: float = 0.01,
                  out: str = "count_estimate") -> DataFrame:
    """Values holding at least ``min_share`` of the non-NULL rows, with count estimates.

    Frequent-items sketches are built per task and merged in one aggregate that also counts the
    rows. They track enough items for estimates within a quarter of ``min_share`` of all rows, so
    the cut at 3/4 of the share returns every value at or above it and none below half of it.
    """
    most = math.ceil(2 / min_share)
    tracked = math.ceil(16 / min_share)
    summary = df.where(F.col(value).isNotNull()).agg(
        F.expr(f"approx_top_k(`{value}`, {most}, {tracked})").alias("_ls_top"),
        F.count(F.lit(1)).alias("_ls_n"))
    return (summary.select("_ls_n", F.explode("_ls_top").alias("_ls_item"))
            .where(F.col("_ls_item.count") >= 0.75 * min_share * F.col("_ls_n"))
            .select(F.col("_ls_item.item").alias(value), F.col("_ls_item.count").alias(out)))

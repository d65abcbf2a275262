"""Skew-safe equi-joins.

A shuffle join sends every row of one key to one task. When one key holds a large share of a side
(a hub node in a family tree, a popular address id, a busy queue), that task does most of the work.
``salted_join`` counts keys first, map-side combined, then splits each hot key's rows over several
salt values and copies the other side's rows of that key once per salt, so the key's work is spread
over many tasks. Cold keys keep salt 0 and are not copied.

A key is hot when it has more rows than one piece. A piece is ``linesmith.skew.hotRows`` rows, or more
where a side is so large that its pieces would outnumber ``KEY_BUDGET``. So there are never more hot
keys than that, whatever the data; they are known by a 64-bit hash, and broadcasting them takes at most
a few MB. Different keys with one hash would only be split together.

Salts come from a hash of the row. Rows that can repeat should bring what tells them apart (their file
and line number, say) as a column ``ROW_ID``, or copies of one row all get the same salt.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of one key (per side) that one task should handle; keys above it are split.
HOT_ROWS_CONF = "linesmith.skew.hotRows"
DEFAULT_HOT_ROWS = 2_000_000
#: No side has more hot keys than this, nor a key more pieces.
KEY_BUDGET = 100_000
#: Column that tells rows apart; only used for salts and not part of the join's result.
ROW_ID = "_ls_row"


class HotKeys(NamedTuple):
    """How many pieces each hot key of a side is split into, by key hash, and the side's row count."""

    pieces: dict[int, int]
    rows: int


#: For a side that is never split.
NOT_HOT = HotKeys({}, 0)


def hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS)))


def row_id(df: DataFrame) -> Column:
    """A hash of all columns, to be taken along as ``ROW_ID`` when a join needs only a few of them."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).alias(ROW_ID)


def hot_keys_of_counts(counts: DataFrame, keys: Sequence[str], rows: str) -> HotKeys:
    """Hot keys of a side for which ``counts`` holds the number of rows of each key."""
    least = hot_rows(counts.sparkSession)
    total, above = counts.agg(F.coalesce(F.sum(rows), F.lit(0)), F.count_if(F.col(rows) > least)).first()
    if not above:
        return HotKeys({}, total)
    piece = max(least, math.ceil(total / KEY_BUDGET))
    found = counts.where(F.col(rows) > piece).select(F.xxhash64(*keys), rows).collect()  # within the budget
    return HotKeys({key: math.ceil(n / piece) for key, n in found}, total)


def hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Hot keys of ``df``; rows with a NULL in a key join nothing and are not counted."""
    counts = df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("_ls_key_rows"))
    return hot_keys_of_counts(counts, keys, "_ls_key_rows")


def salted_join(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]], how: str = "inner",
                left_hot: HotKeys | None = None, right_hot: HotKeys | None = None) -> DataFrame:
    """Equi-join ``left`` and ``right`` on column pairs ``on``, splitting hot keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Column names of the two sides
    must not overlap (rename first), except for ``ROW_ID``; semi and anti joins return only ``left``
    columns. The two columns of a pair must have one type. For ``inner`` both sides of a hot key may be split (a grid of
    salts); for the others only the left side is split and the right side copied, which keeps left
    rows unique.

    ``left_hot`` / ``right_hot`` take hot keys found earlier with ``hot_keys`` (for a side that is
    reused, or ``NOT_HOT`` for a side never to split); otherwise they are counted here.
    """
    spark = left.sparkSession
    left_keys, right_keys = [k for k, _ in on], [k for _, k in on]
    if left_hot is None:
        left_hot = hot_keys(left, left_keys)
    if how != "inner":
        right_hot = NOT_HOT
    elif right_hot is None:
        right_hot = hot_keys(right, right_keys)
    hot = [(key, left_hot.pieces.get(key, 1), right_hot.pieces.get(key, 1))
           for key in left_hot.pieces.keys() | right_hot.pieces.keys()]
    if not hot:
        left, right = left.drop(ROW_ID), right.drop(ROW_ID)
        return left.join(right, [left[a] == right[b] for a, b in on], how)

    # At most two key budgets of three numbers each.
    salts = F.broadcast(spark.createDataFrame(hot, "_ls_key long, _ls_left int, _ls_right int"))

    def salted(df: DataFrame, keys: list[str], own: str, other: str) -> DataFrame:
        known = df.join(salts, F.xxhash64(*keys) == F.col("_ls_key"), "left")
        row = F.col(ROW_ID) if ROW_ID in df.columns else F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
        copies = F.sequence(F.lit(0), F.coalesce(F.col(other), F.lit(1)) - 1)
        return known.select(*[F.col(f"`{c}`") for c in df.columns if c != ROW_ID],
                            F.pmod(F.xxhash64(row), F.coalesce(F.col(own), F.lit(1))).cast("int").alias(f"{own}_salt"),
                            F.explode(copies).alias(f"{other}_salt"))

    left_s = salted(left, left_keys, "_ls_left", "_ls_right")
    right_s = salted(right, right_keys, "_ls_right", "_ls_left")
    names = ["_ls_left_salt", "_ls_right_salt"]
    same = [left_s[a] == right_s[b] for a, b in [*on, *zip(names, names)]]
    joined = left_s.join(right_s, same, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop(*names)
    return joined.drop(*[side[n] for side in (left_s, right_s) for n in names])

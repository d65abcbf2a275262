"""Global ordering: positions in one total order, with or without groups.

A bare ``Window.orderBy`` moves every row into one task. ``position_rows`` instead range-partitions
on the sort key plus a deterministic tie-breaker (so even one dominant value is split over many
tasks), sorts inside each partition, numbers rows locally and keeps that layout once. Only a table
with one row per range partition is aggregated and broadcast back, so its size is bounded by
construction, never by the data; numbering within groups joins a per-(partition, group) table on
both keys, which spreads a large group over the partitions it spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linesmith.session import checkpoint_root, shuffle_partitions

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits
# How the range-partitioned layout is kept: "checkpoint" or "disk" (see ``_ranged``).
MATERIALIZE_CONF = "linesmith.ordering.materialize"


def _ranged(df: DataFrame, keys: list[str], partitions: int | None) -> DataFrame:
    """Range-partition and sort on ``keys`` plus a tie-breaker; tag partition and local row.

    The result is materialised once: the per-partition counts and the numbered rows must see the
    very same range bounds, and two separately planned range exchanges sample their bounds
    independently. ``linesmith.ordering.materialize`` chooses how:

    - ``checkpoint`` (default): written to the shared checkpoint folder, lineage cut; a lost
      executor re-reads the written partitions.
    - ``disk``: ``persist(DISK_ONLY)`` on executor disks, no replicated write. A lost block is
      recomputed through the same shuffle and its fixed range bounds, so rows land in the same
      partition and sort order again.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or shuffle_partitions(df.sparkSession)
    tie = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    all_keys = [*keys, "_ls_tie"]
    ranged = (
        df.withColumn("_ls_tie", tie)
        .repartitionByRange(n, *all_keys)
        .sortWithinPartitions(*all_keys)
        .withColumn("_ls_pid", F.spark_partition_id())
        .withColumn("_ls_row",
                    F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    )
    mode = df.sparkSession.conf.get(MATERIALIZE_CONF, "checkpoint")
    if mode == "disk":
        ranged = ranged.persist(StorageLevel.DISK_ONLY)
        ranged.count()
        return ranged
    if mode != "checkpoint":
        raise ValueError(f"{MATERIALIZE_CONF} must be 'checkpoint' or 'disk', not {mode!r}")
    return ranged.checkpoint(eager=True)


def position_rows(df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = (),
                  out: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 1-based BIGINT ``out`` column: the row's place in ascending ``order_by`` order.

    With ``group_by`` the numbering restarts at 1 in every group. Rows equal in the sort key get
    consecutive positions in an unspecified but deterministic order. Every input row is kept.
    """
    group_by, order_by = list(group_by), list(order_by)
    ranged = _ranged(df, group_by + order_by, partitions)
    if not group_by:
        counts = ranged.groupBy("_ls_pid").agg(F.count(F.lit(1)).alias("_ls_n"))
        before = Window.orderBy("_ls_pid").rowsBetween(Window.unboundedPreceding, -1)
        # One row per range partition: a bounded table, safe to broadcast.
        offsets = counts.select("_ls_pid", F.coalesce(F.sum("_ls_n").over(before), F.lit(0))
                                .alias("_ls_off"))
        numbered = ranged.join(F.broadcast(offsets), "_ls_pid", "left").withColumn(
            out, (F.col("_ls_off") + F.col("_ls_row") + 1).cast("long"))
    else:
        # Per (partition, group): where the group starts locally and how many rows it has there.
        firsts = ranged.groupBy("_ls_pid", *group_by).agg(
            F.min("_ls_row").alias("_ls_first"), F.count(F.lit(1)).alias("_ls_n"))
        before = (Window.partitionBy(*group_by).orderBy("_ls_pid")
                  .rowsBetween(Window.unboundedPreceding, -1))
        firsts = firsts.select(
            "_ls_pid", *group_by, "_ls_first",
            F.coalesce(F.sum("_ls_n").over(before), F.lit(0)).alias("_ls_off"))
        # Joined on (partition, group): a hot group is spread over many partitions, so this
        # exchange stays balanced.
        groups = {g: f"_ls_g{i}" for i, g in enumerate(group_by)}
        firsts = firsts.withColumnsRenamed({**groups, "_ls_pid": "_ls_part"})
        same = ranged["_ls_pid"] == firsts["_ls_part"]
        for g, name in groups.items():
            same = same & ranged[g].eqNullSafe(firsts[name])
        numbered = ranged.join(firsts, same).withColumn(
            out, (F.col("_ls_off") + F.col("_ls_row") - F.col("_ls_first") + 1).cast("long"))
    return numbered.select(*[F.col(f"`{c}`") for c in df.columns], out)


def number_rows(df: DataFrame, order_by: str | Sequence[str], out: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Every row with its 1-based position in one global ascending order (ties consecutive)."""
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    return position_rows(df, order, out=out, partitions=partitions)


def sort_values(df: DataFrame, by: str = "value", label: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Ascending sort keeping duplicates, with the constant label written before each value."""
    return number_rows(df, by, partitions=partitions).select(
        "position", F.lit(label).cast("int").alias("label"), by)


def sort_by_text_key(df: DataFrame, key: str = "line",
                     partitions: int | None = None) -> DataFrame:
    """Rows with their rank in ascending UTF-8 byte order of a text key."""
    return number_rows(df, key, partitions=partitions).select("position", *df.columns)


def dense_rank_values(df: DataFrame, value: str = "value",
                      partitions: int | None = None) -> DataFrame:
    """Distinct values with their dense rank and multiplicity.

    Counting first collapses repeats map-side, so a value held by a third of the rows costs one
    row in the shuffle; the distinct values are then numbered without ties.
    """
    counted = df.groupBy(value).agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = number_rows(counted, value, out="dense_rank", partitions=partitions)
    return ranked.select(value, "dense_rank", "occurrences")



def _exclusive_cummax(value: str, out: str):
    """Per partition, in row order: the maximum of ``value`` over the rows before each row."""

    def run(batches):
        carry = None
        for pdf in batches:
            running = pdf[value].cummax()
            before = running.shift(1)
            if carry is not None:
                before = before.fillna(carry).clip(lower=carry)
            pdf[out] = before.astype("Int64")
            if len(pdf):
                last = running.iloc[-1]
                carry = last if carry is None else max(carry, last)
            yield pdf

    return run


def running_max_before(df: DataFrame, order_by: Sequence[str], value: str, out: str,
                       partitions: int | None = None) -> DataFrame:
    """Each row with the maximum ``value`` over all rows before it in ascending ``order_by`` order.

    NULL for the first row. Uses the range layout of ``position_rows``: partition maxima become an
    exclusive prefix over one row per partition (broadcast), and each partition adds a running
    maximum over its own sorted rows, computed on Arrow batches.
    """
    ranged = _ranged(df, list(order_by), partitions)
    maxima = ranged.groupBy("_ls_pid").agg(F.max(value).alias("_ls_pmax"))
    before = Window.orderBy("_ls_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: a bounded table, safe to broadcast.
    prefix = maxima.select("_ls_pid", F.max("_ls_pmax").over(before).alias("_ls_prefix"))
    schema = T.StructType(ranged.schema.fields + [T.StructField("_ls_local", T.LongType())])
    local = ranged.mapInPandas(_exclusive_cummax(value, "_ls_local"), schema)
    joined = local.join(F.broadcast(prefix), "_ls_pid", "left")
    result = F.when(F.col("_ls_prefix").isNull(), F.col("_ls_local")).when(
        F.col("_ls_local").isNull(), F.col("_ls_prefix")).otherwise(
        F.greatest("_ls_prefix", "_ls_local"))
    return joined.select(*df.columns, result.alias(out))

"""Load of delay queues: how many items wait at once, and when a single worker gets to each.

Both follow a running value along a queue's time line. A busy queue is cut into pieces that are worked
out on their own; one row for each piece then carries the value from one to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linesmith.operators.ordering import position_rows
from linesmith.operators.timing import items_once

#: Changes within this time are followed in one piece: at most one row for each millisecond.
PIECE_MS = 600_000
#: Items of one queue that are followed in one piece.
PIECE_ITEMS = 100_000
#: Time that a worker spends on an item.
WORK_MS = 300_000

_ONCE_SQL = """
SELECT * FROM delay_items QUALIFY row_number() OVER (
  PARTITION BY item_id ORDER BY ingest_ts, enqueued_ms, delay_ms, queue_id) = 1
"""

PEAK_BACKLOG_SQL = f"""
WITH i AS ({_ONCE_SQL}), w AS (SELECT * FROM i WHERE delay_ms > 0),
m AS (SELECT queue_id, enqueued_ms AS at_ms, 1 AS change FROM w
      UNION ALL SELECT queue_id, enqueued_ms + delay_ms, -1 FROM w),
n AS (SELECT queue_id, at_ms, sum(change) AS change FROM m GROUP BY 1, 2),
l AS (SELECT queue_id, at_ms, sum(change) OVER (PARTITION BY queue_id ORDER BY at_ms) AS waiting FROM n),
p AS (SELECT queue_id, max(waiting) AS peak FROM l GROUP BY 1)
SELECT q.queue_id, CAST(coalesce(any_value(p.peak), 0) AS BIGINT) AS peak_items, min(l.at_ms) AS peak_ms
FROM (SELECT DISTINCT queue_id FROM i) q LEFT JOIN p ON p.queue_id = q.queue_id
LEFT JOIN l ON l.queue_id = p.queue_id AND l.waiting = p.peak GROUP BY 1
"""

WORKER_STARTS_SQL = f"""
WITH i AS (SELECT queue_id, item_id, enqueued_ms + greatest(delay_ms, 0) AS due_ms FROM ({_ONCE_SQL})),
n AS (SELECT *, row_number() OVER (PARTITION BY queue_id ORDER BY due_ms, item_id) AS n FROM i),
s AS (SELECT *, max(due_ms - n * {WORK_MS}) OVER (PARTITION BY queue_id ORDER BY n) + n * {WORK_MS} AS start_ms FROM n)
SELECT queue_id, item_id, due_ms, start_ms, start_ms - due_ms AS wait_ms FROM s
"""


def peak_backlog(items: DataFrame, piece_ms: int = PIECE_MS) -> DataFrame:
    """The most items that waited in each queue at once, and the first instant (ms) with that number.

    An item waits from ``enqueued_ms`` until just before ``enqueued_ms + delay_ms``. A queue in which
    nothing ever waited has 0 and NULL. Repeated deliveries of an item count once.
    """
    waits = (F.col("delay_ms") > 0).cast("long")
    moves = items_once(items).select("queue_id", F.inline(F.array(
        F.struct(F.col("enqueued_ms").alias("at"), waits.alias("change")),
        F.struct((F.col("enqueued_ms") + F.greatest("delay_ms", F.lit(0))).alias("at"), (-waits).alias("change")))))
    changes = moves.groupBy("queue_id", "at").agg(F.sum("change").alias("change"))
    piece = ((F.col("at") - F.pmod("at", F.lit(piece_ms))) / piece_ms).cast("long")
    within = Window.partitionBy("queue_id", "piece").orderBy("at")
    # The greatest pair has the highest level and, of those, the earliest time.
    pieces = (changes.withColumn("piece", piece).withColumn("level", F.sum("change").over(within))
              .groupBy("queue_id", "piece").agg(
                  F.sum("change").alias("total"), F.max(F.struct("level", (-F.col("at")).alias("at"))).alias("top")))
    earlier = Window.partitionBy("queue_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    waiting = F.coalesce(F.sum("total").over(earlier), F.lit(0)) + F.col("top.level")
    tops = pieces.select("queue_id", F.struct(waiting.alias("items"), F.col("top.at").alias("at")).alias("top"))
    return tops.groupBy("queue_id").agg(F.max("top").alias("top")).select(
        "queue_id", F.col("top.items").alias("peak_items"),
        F.when(F.col("top.items") > 0, -F.col("top.at")).alias("peak_ms"))


def worker_starts(items: DataFrame, work_ms: int = WORK_MS, piece_items: int = PIECE_ITEMS) -> DataFrame:
    """When each item starts if its queue has one worker, who takes items in order of their due times.

    The n-th item starts ``n * work_ms`` after the latest of ``due - i * work_ms`` over the items i up to
    it, so the start times are a running maximum. A negative delay counts as 0.
    """
    once = items_once(items).select(
        "queue_id", "item_id", (F.col("enqueued_ms") + F.greatest("delay_ms", F.lit(0))).alias("due_ms"))
    ranked = position_rows(once, ["due_ms", "item_id"], group_by=["queue_id"], out="n")
    within = Window.partitionBy("queue_id", "piece").orderBy("n")
    slack = F.col("due_ms") - F.col("n") * work_ms
    placed = ranked.withColumn("piece", F.floor(F.col("n") / piece_items)).withColumn(
        "latest", F.max(slack).over(within))
    earlier = Window.partitionBy("queue_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy("queue_id", "piece").agg(F.max("latest").alias("latest"))
               .select("queue_id", "piece", F.max("latest").over(earlier).alias("before")))
    start = F.greatest("latest", "before") + F.col("n") * work_ms
    return placed.join(carried, ["queue_id", "piece"]).select(
        "queue_id", "item_id", "due_ms", start.alias("start_ms"), (start - F.col("due_ms")).alias("wait_ms"))

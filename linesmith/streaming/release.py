"""Delayed release of queued items from a stream, with the rows that came too late.

Event time is ``enqueued_ms``. The watermark is the largest ``enqueued_ms`` of earlier batches minus
``lateness_ms``. An item is held until its due time (``enqueued_ms + delay_ms``) is strictly below the
watermark, then emitted once. A row at or before the watermark that is in force when it arrives is late:
it releases nothing and is reported with that watermark.

State is kept by blocks of neighbouring item ids, whatever their queue, so a busy queue is spread like
any other. A block has at most 256 items for ever, so no state entry grows with the stream, and
items that arrive together cost one read and one write of their block. Ids of released items stay, because
an item can be delivered again with a later enqueue time.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from linesmith.streaming.common import (
    append_to_parquet,
    parquet_stream,
    replace_parquet_each_batch,
    session_settings,
)

#: 2^8 neighbouring item ids share a state entry; fixed for the life of a checkpoint.
BLOCK_BITS = 8

RELEASED, LATE = "released", "late"
ITEM_COLUMNS = ["item_id", "queue_id", "enqueued_ms", "delay_ms", "ingest_ts"]

#: Both outcomes share one table; ``due_ms`` is NULL for late rows, which keep the values delivered.
OUTCOME_SCHEMA = T.StructType([
    T.StructField("outcome", T.StringType()), T.StructField("queue_id", T.LongType()),
    T.StructField("item_id", T.LongType()), T.StructField("due_ms", T.LongType()),
    T.StructField("enqueued_ms", T.LongType()), T.StructField("delay_ms", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()), T.StructField("watermark_ms", T.LongType()),
])

RELEASE_SETTINGS = {
    # Timers and state entries of single items need this store.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Allows the second watermark in ``delayed_release``.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}


class _HeldItems(StatefulProcessor):
    """Holds a block of items, with queue and due time of each; ``due_ms`` is NULL once it is released."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.items = handle.getValueState("items", "item_id array<long>, queue_id array<long>, due_ms array<long>")

    def _load(self) -> dict[int, tuple[int, int | None]]:
        stored = self.items.get()
        return {item: (queue, due) for item, queue, due in zip(*stored)} if stored else {}

    def _store(self, items: dict[int, tuple[int, int | None]]) -> None:
        queues, dues = zip(*items.values())
        self.items.update((list(items), list(queues), list(dues)))
        waiting = [due for due in dues if due is not None]
        if waiting:
            # A timer fires once the watermark reaches it, an item leaves once the watermark is past it.
            self.handle.registerTimer(min(waiting) + 1)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs()
        in_time = []
        for row in rows:
            if row.enqueued_ms > watermark:
                in_time.append((row.ingest_ts, row.enqueued_ms, row.delay_ms, row.queue_id, row.item_id))
            else:
                yield Row(outcome=LATE, queue_id=row.queue_id, item_id=row.item_id, due_ms=None,
                          enqueued_ms=row.enqueued_ms, delay_ms=row.delay_ms, ingest_ts=row.ingest_ts,
                          watermark_ms=watermark)
        if in_time:
            items = self._load()
            for _, enqueued, delay, queue, item in sorted(in_time):  # the first delivery counts
                items.setdefault(item, (queue, enqueued + delay))
            self._store(items)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs()
        items = self._load()
        due_now = {item: value for item, value in items.items() if value[1] is not None and value[1] < watermark}
        for item, (queue, due) in due_now.items():
            yield Row(outcome=RELEASED, queue_id=queue, item_id=item, due_ms=due, enqueued_ms=None, delay_ms=None,
                      ingest_ts=None, watermark_ms=watermark)
        if due_now:
            self._store(items | {item: (queue, None) for item, (queue, _) in due_now.items()})

    def close(self) -> None:
        pass


def delayed_release(items: DataFrame, lateness_ms: int = 0) -> DataFrame:
    """Released items and late rows of a stream (see ``OUTCOME_SCHEMA``); run with ``RELEASE_SETTINGS``."""
    timed = items.select(*ITEM_COLUMNS).withColumn(
        "_ls_event", F.timestamp_millis("enqueued_ms")).withWatermark("_ls_event", f"{int(lateness_ms)} milliseconds")
    # Spark drops late rows by the column of the latest watermark before they reach the state. This one
    # is never late, and the smaller of both watermarks, that of the event time, stays in force.
    kept = timed.withColumn("_ls_never_late", F.lit("9999-01-01").cast("timestamp")).withWatermark(
        "_ls_never_late", "0 milliseconds")
    return kept.withColumn("_ls_block", F.shiftright("item_id", BLOCK_BITS)).groupBy("_ls_block").transformWithState(_HeldItems(), OUTCOME_SCHEMA, "append", "EventTime")


def item_stream(spark: SparkSession, folder: str, schema: T.StructType | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Delay-queue items arriving as parquet files under ``folder``."""
    schema = schema or T.StructType([
        T.StructField("item_id", T.LongType()), T.StructField("queue_id", T.LongType()),
        T.StructField("item_name", T.StringType()), T.StructField("enqueued_ms", T.LongType()),
        T.StructField("delay_ms", T.LongType()), T.StructField("ingest_ts", T.TimestampType()),
    ])
    return parquet_stream(spark, folder, schema, max_files_per_trigger)


def start_delayed_release(spark: SparkSession, source: str, output: str, checkpoint: str,
                          lateness_ms: int = 0, trigger: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run the release from item files under ``source`` into the table ``output``.

    Read the table with ``read_released`` and ``read_late_items``.
    """
    outcomes = delayed_release(item_stream(spark, source, max_files_per_trigger=max_files_per_trigger), lateness_ms)
    with session_settings(spark, RELEASE_SETTINGS):
        return append_to_parquet(outcomes, output, checkpoint, trigger)


def _released(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") == RELEASED).select("queue_id", "item_id", "due_ms")


def read_released(spark: SparkSession, output: str) -> DataFrame:
    """Items released so far, each once."""
    return _released(spark.read.schema(OUTCOME_SCHEMA).parquet(output))


def read_late_items(spark: SparkSession, output: str) -> DataFrame:
    """Rows that the release dropped as late, with the watermark that rejected them."""
    return spark.read.schema(OUTCOME_SCHEMA).parquet(output).where(F.col("outcome") == LATE).select(
        *ITEM_COLUMNS, "watermark_ms")


def start_release_counts(spark: SparkSession, outcome_folder: str, output: str, checkpoint: str,
                         trigger: str | None = None) -> StreamingQuery:
    """Keep a per-queue count of released items current from the release's output table."""
    released = _released(parquet_stream(spark, outcome_folder, OUTCOME_SCHEMA))
    counts = released.groupBy("queue_id").agg(F.count(F.lit(1)).alias("released_items"))
    return replace_parquet_each_batch(counts, output, checkpoint, trigger, "complete")

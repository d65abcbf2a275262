"""Peak backlog and worker plans of delay queues against plain Python. All items are made up."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from conftest import bag, rows_of
from linesmith.operators.queue_load import peak_backlog, worker_starts

SCHEMA = "item_id long, queue_id long, enqueued_ms long, delay_ms long, ingest_ts timestamp"
NOW = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def items():
    pick = random.Random(2)
    rows = [(i, 1 if i % 3 else pick.randrange(2, 9), pick.randrange(0, 200_000, 50), pick.choice([0, -5, 50, 3000, 90_000]), NOW)
            for i in range(3000)]
    # a queue whose item leaves at the instant the next arrives, and one in which nothing waits
    rows += [(4000, 20, 100, 50, NOW), (4001, 20, 150, 50, NOW), (4002, 21, 100, 0, NOW), (4003, 22, -700, 100, NOW)]
    return rows


def test_peak_equals_plain_python(spark, items):
    expected = []
    for queue in {q for _, q, *_ in items}:
        spans = [(at, at + delay) for _, q, at, delay, _ in items if q == queue and delay > 0]
        best = max(((sum(a <= t < b for a, b in spans), -t) for t, _ in spans), default=(0, None))
        expected.append((queue, best[0], None if best[1] is None else -best[1]))
    df = spark.createDataFrame([*items, *items[:50]], SCHEMA)
    for piece_ms in (700, 10_000_000):  # the busy queue in hundreds of pieces, and whole
        assert bag(rows_of(peak_backlog(df, piece_ms))) == bag(expected)
    assert (20, 1, 100) in expected and (21, 0, None) in expected


def test_worker_starts_equal_plain_python(spark, items):
    expected, free = [], {}
    for due, item, queue in sorted((at + max(delay, 0), i, q) for i, q, at, delay, _ in items):
        start = max(due, free.get(queue, due))
        free[queue] = start + 70
        expected.append((queue, item, due, start, start - due))
    df = spark.createDataFrame([*items, *items[:50]], SCHEMA)
    for piece in (9, 100_000):
        assert bag(rows_of(worker_starts(df, 70, piece))) == bag(expected)

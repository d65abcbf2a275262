"""Requests, visits and traffic from access log lines. All log lines are made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from conftest import bag, rows_of
from linesmith.operators.access_log import (
    access_line_rejects, daily_traffic, host_visits, parse_requests,
)
from linesmith.plans.web_jobs import load_requests

START = datetime(2024, 2, 28, 23, 0, tzinfo=timezone.utc)


def line(at: datetime, host: str, path: str = "/a/b", status: int = 200, size: int | str = 10, agent: str = "x") -> str:
    return f'{at:%Y-%m-%d %H:%M:%S} {host} GET {path} {status} {size} "{agent}"'


def lines_df(spark, lines):
    return spark.createDataFrame([("f.log", i, text) for i, text in enumerate(lines, 1)],
                                 "file_path string, line_no long, line string")


def test_fields_and_rejects(spark):
    good = [line(START, "h1", agent='a\t"b" c') + " \r ", line(START, "h1", agent=""),
            '2024-02-29 00:00:00 h é /検索?q= 007 0009223372036854775807 "-"']
    bad = ["", "2024-02-30 00:00:00 h GET / 200 1 \"a\"", line(START, "h", size="9223372036854775808"), line(START, "h") + "x",
           line(START, ""), "2024-02-28 24:00:00 h GET / 200 1 \"a\"", line(START, "h", status=20), line(START, "h")[:-1],
           line(START, "h", size="٣"), '2024-02-28 23:00:00 h GET / 200 1 "']
    df = lines_df(spark, [*good, *bad, None])
    got = parse_requests(df).collect()
    assert [(r.host, r.method, r.path, r.status, r.bytes, r.agent) for r in got] == [
        ("h1", "GET", "/a/b", 200, 10, 'a\t"b" c'), ("h1", "GET", "/a/b", 200, 10, ""),
        ("h", "é", "/検索?q=", 7, 9223372036854775807, "-")]
    assert sorted(r.line for r in access_line_rejects(df).collect()) == sorted(bad)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert parse_requests(df).select(F.unix_seconds("request_ts")).first()[0] == START.timestamp()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def plain_visits(requests, idle=1800):
    out, last = [], {}
    for at, host, size in sorted(requests):
        visit = last.get(host)
        if visit is None or (at - visit[2]).total_seconds() > idle:
            last[host] = visit = [host, at, at, 0, 0]
            out.append(visit)
        visit[2], visit[3], visit[4] = at, visit[3] + 1, visit[4] + size
    return [tuple(v) for v in out]


@pytest.fixture(scope="module")
def requests():
    """A probe that asks every few minutes for days, and hosts that come and go."""
    pick = random.Random(4)
    rows = [(START + timedelta(seconds=240 * i + (5000 if i > 1500 else 0)), "probe", 1) for i in range(3000)]
    rows += [(START + timedelta(seconds=pick.randrange(400_000)), f"h{pick.randrange(40)}", i) for i in range(4000)]
    # exactly the idle time still belongs, a second more does not; both also across midnight
    edge = datetime(2024, 2, 29, 23, 45, tzinfo=timezone.utc)
    return rows + [(edge + timedelta(seconds=s), "edge", 7) for s in (0, 0, 1800, 3601, 5401)]


def test_visits_equal_plain_python_and_a_busy_host_spans_tasks(spark, requests):
    df = spark.createDataFrame([(at, host, size) for at, host, size in requests], "request_ts timestamp, host string, bytes long")
    expected = plain_visits(requests)
    assert bag(rows_of(host_visits(df.repartition(5)))) == bag(expected)
    assert bag(rows_of(host_visits(df, idle_seconds=200_000))) == bag(plain_visits(requests, 200_000))
    # Requests are dealt by host and day; only visits are brought together by host.
    plan = host_visits(df)._jdf.queryExecution().sparkPlan().toString()
    windows = [text.split("], [")[1] for text in plan.splitlines() if " Window [" in text or text.startswith("Window [")]
    assert ["day" in keys for keys in windows] == [False, False, True, True]
    assert [v[3] for v in expected if v[0] == "edge"] == [3, 2]


def test_traffic_counts_sections_and_the_whole_site(spark):
    df = parse_requests(lines_df(spark, [
        line(START, "a", "/catalog/item/5", 503), line(START, "a", "/catalog?x", 200), line(START, "b", "/", 599),
        line(START, "b", "//x", 600), line(START + timedelta(days=1), "c", "x?y")]))
    got = {(str(r.day), r.section): (r.requests, r.hosts, r.server_errors, int(r.bytes)) for r in daily_traffic(df).collect()}
    assert got == {("2024-02-28", "/catalog"): (2, 1, 1, 20), ("2024-02-28", "/"): (2, 1, 1, 20),
                   ("2024-02-28", None): (4, 2, 2, 40), ("2024-02-29", "x"): (1, 1, 0, 10), ("2024-02-29", None): (1, 1, 0, 10)}


def test_loading_files_again_changes_no_row(spark):
    folder = tempfile.mkdtemp(prefix="linesmith-requests-")
    table, rejects = os.path.join(folder, "t"), os.path.join(folder, "r")
    first = lines_df(spark, [line(START + timedelta(hours=i % 48), f"h{i % 7}") for i in range(400)] + ["bad"])
    got = rows_of(load_requests(first, table, rejects))
    assert len(got) == len(set(got)) == 336
    assert sorted(d for d in os.listdir(table) if d.startswith("day=")) == ["day=2024-02-28", "day=2024-02-29", "day=2024-03-01"]
    assert bag(rows_of(load_requests(first, table, rejects))) == bag(got)
    more = lines_df(spark, [line(START, "h0"), line(START, "new")])
    assert load_requests(more, table, rejects).count() == 337
    assert [r.line for r in spark.read.parquet(rejects).collect()] == ["bad"]
    assert load_requests(first.limit(0), os.path.join(folder, "none"), rejects).count() == 0

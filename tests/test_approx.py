"""Approximate answers stay inside their stated error bounds (checked against exact counts)."""

from __future__ import annotations

import bisect

from conftest import data_dir, duck_for
from linesmith.plans import queries as q


def test_distinct_lines_per_day_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = dict(duck_for(folder).sql(
        "SELECT regexp_extract(file_path, '/logs/access/([^/]+)', 1) AS day, "
        "count(DISTINCT line) FROM access_lines WHERE line IS NOT NULL "
        "AND regexp_extract(file_path, '/logs/access/([^/]+)', 1) <> '' GROUP BY 1").fetchall())
    got = {r.day: r.distinct_estimate for r in q.approx_distinct_lines_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def _rank_ok(values, v, qv, slack):
    values = sorted(values)
    n = len(values)
    lo = bisect.bisect_left(values, v)
    hi = bisect.bisect_right(values, v)
    return v in set(values) and lo <= (qv + slack) * n and hi >= (qv - slack) * n


def test_year_temperature_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    rows = duck_for(folder).sql(f"SELECT year, temperature FROM ({q.WEATHER_READINGS_SQL})").fetchall()
    by_year = {}
    for y, t in rows:
        by_year.setdefault(y, []).append(t)
    got = q.approx_temperature_quantiles(spark, folder).collect()
    assert len(got) == 3 * len(by_year)
    for r in got:
        assert _rank_ok(by_year[r.year], r.temperature, r.q, 0.01)


def test_int_deciles_rank_error(spark):
    folder = data_dir("sf0.01")
    values = [v for (v,) in duck_for(folder).sql(
        f"SELECT value FROM ({q.PARSED_INTS_SQL})").fetchall()]
    got = sorted((r.q, r.value) for r in q.approx_int_deciles(spark, folder).collect())
    assert [round(x, 1) for x, _ in got] == [round(0.1 * i, 1) for i in range(1, 10)]
    assert [v for _, v in got] == sorted(v for _, v in got)
    for qv, v in got:
        assert _rank_ok(values, v, qv, 0.001)


def test_heavy_parents(spark):
    folder = data_dir("sf0.01")
    rows = duck_for(folder).sql(
        f"SELECT parent, count(*) FROM ({q.EDGE_PAIRS_SQL}) GROUP BY parent").fetchall()
    n = sum(c for _, c in rows)
    exact = dict(rows)
    got = {r.parent: r.count_estimate for r in q.approx_heavy_parents(spark, folder).collect()}
    for parent, c in exact.items():
        if c >= 0.01 * n:
            assert parent in got
        if c < 0.005 * n:
            assert parent not in got
    for parent, est in got.items():
        assert abs(est - exact[parent]) <= 0.005 * n

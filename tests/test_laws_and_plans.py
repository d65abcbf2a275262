"""Laws the reports must satisfy, and plan shapes the batch operators must keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import bag, data_dir, rows_of
from linesmith.operators import aggregates, parsing
from linesmith.plans import queries as q


def test_dedup_is_idempotent(spark):
    once = q.distinct_access_lines(spark, data_dir("odd"))
    assert bag(rows_of(aggregates.distinct_lines(once))) == bag(rows_of(once))


@pytest.mark.parametrize("table,parse,rejects", [
    ("weather_lines", parsing.parse_fixed_width, parsing.weather_line_rejects),
    ("int_lines", parsing.parse_ints, parsing.int_line_rejects),
])
def test_parsed_plus_rejected_is_the_input(spark, table, parse, rejects):
    lines = q._lines(spark, data_dir("odd"), table)
    keys = ["file_path", "line_no"]
    got = parse(lines).select(*keys).unionByName(rejects(lines).select(*keys))
    assert bag(rows_of(got)) == bag(rows_of(lines.select(*keys)))


def test_edge_headers_pairs_and_rejects_cover_the_input(spark):
    lines = q._lines(spark, data_dir("odd"), "edge_lines")
    keys = ["file_path", "line_no"]
    headers = lines.where(F.col("line").isNotNull()
                          & (F.substring_index("line", " ", 1) == "child")).select(*keys)
    pairs = q.edge_pairs(spark, data_dir("odd")).select(*keys)
    rejects = parsing.edge_line_rejects(lines).select(*keys)
    assert bag(rows_of(headers.unionByName(pairs).unionByName(rejects))) == \
        bag(rows_of(lines.select(*keys)))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    plan = _plan(q.max_temperature_by_year(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<line:string>" in plan

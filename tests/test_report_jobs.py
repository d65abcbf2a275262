"""Temperature reports and the family table on small inputs. All readings and names are made up."""

from __future__ import annotations

import datetime as dt

from linesmith.operators import climate, graph


def _lines(spark, lines):
    return spark.createDataFrame([(t,) for t in lines], "line string")


def test_month_anomalies_weigh_readings_alike(spark):
    df = _lines(spark, ["1991010110", "1991010120 Q1", "20200199-3", "2021013130", "20210230+5", "1990020101",
                        "2021130130", "20210101 7", "202101013", None, ""])
    got = {(r.year, r.month): tuple(r)[2:] for r in climate.month_anomalies(df).collect()}
    assert got == {("1991", "01"): (2, 15.0, 9.0, 6.0), ("2020", "01"): (1, -3.0, 9.0, -12.0), ("2021", "01"): (1, 30.0, 9.0, 21.0),
                   ("2021", "02"): (1, 5.0, None, None), ("1990", "02"): (1, 1.0, None, None)}


def test_records_are_strict_and_name_the_first_old_date(spark):
    df = _lines(spark, ["2000022910", "2004022909", "2008022910", "2012022911", "2012022905", "2001022999", "0000010110",
                        "2000030105", "2001030105", "2002030106", "2003030107", "20040301+9", "20040301xx"])
    d = dt.date
    assert sorted(tuple(r) for r in climate.record_days(df).collect()) == [
        (d(2002, 3, 1), 6, 5, d(2000, 3, 1)), (d(2003, 3, 1), 7, 6, d(2002, 3, 1)), (d(2004, 3, 1), 9, 7, d(2003, 3, 1)),
        (d(2012, 2, 29), 11, 10, d(2000, 2, 29))]


def test_family_table_leaves_out_loops_and_loads_parents_first(spark):
    edges = [("s", "s"), ("a", "b"), ("b", "c"), ("c", "a"), ("c", "top"), ("x", "a"), ("x", "top"), ("x", "a"), ("y", "x"),
             ("y", "top"), ("s", "top")]
    df = spark.createDataFrame(edges, "child string, parent string")
    bad = graph.impossible_edges(df)
    assert sorted(tuple(r) for r in bad.collect()) == [("a", "b"), ("b", "c"), ("c", "a"), ("s", "s")]
    assert sorted(tuple(r) for r in graph.loading_order(df, bad).collect()) == [
        ("c", "top", 1), ("s", "top", 1), ("x", "a", 1), ("x", "top", 1), ("y", "top", 2), ("y", "x", 2)]
    assert graph.loading_order(df.limit(0), bad.limit(0)).count() == 0

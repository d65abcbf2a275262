"""Hand-built lines, including malformed and odd ones, through the filters and parsers.

All lines here are made up for the tests; the malformed ones are malformed on purpose.
"""

from __future__ import annotations

import pytest

from conftest import rows_of
from linesmith.operators import filters, parsing


def lines_df(spark, lines):
    return spark.createDataFrame([(f"f{i // 3}", i + 1, t) for i, t in enumerate(lines)],
                                 "file_path string, line_no long, line string")


def test_fixed_width_valid_and_malformed(spark):
    lines = ["2000010115", "2000010223", "20000101-5", "20000101+4", "1999010212 Q1",
             "2000010107\r", "", "200", "20000101", "20000101xx", "20000101 7",
             "20000101７７", None, "20000101-"]
    got = rows_of(parsing.parse_fixed_width(lines_df(spark, lines)).select("year", "temperature"))
    assert sorted(got) == sorted([("2000", 15), ("2000", 23), ("2000", -5), ("2000", 4),
                                  ("1999", 12), ("2000", 7)])
    rejects = dict((r.line, r.reason) for r in
                   parsing.weather_line_rejects(lines_df(spark, lines)).collect())
    assert rejects[""] == "short" and rejects["200"] == "short" and rejects["20000101"] == "short"
    assert rejects["20000101xx"] == "bad_temperature"
    assert rejects["20000101 7"] == "bad_temperature"
    assert rejects[None] == "null"
    assert len(rejects) == len(lines) - 6


def test_fixed_width_fail_mode_raises(spark):
    df = parsing.parse_fixed_width(lines_df(spark, ["2000010115", "20000101xx"]), on_error="fail")
    with pytest.raises(Exception, match="malformed"):
        df.count()


def test_explode_digits(spark):
    rows = rows_of(parsing.explode_digits(lines_df(spark, ["2001070131", "20000101-5", "3333333"]))
                   .select("year", "pos", "digit"))
    assert sorted(rows) == [("2001", i, d) for i, d in enumerate([0, 7, 0, 1, 3, 1])]


def test_parse_ints(spark):
    lines = ["10", "2", "-7", "+2", "007", "2147483647", "-2147483648", "", " 5", "5 ", "5.0",
             "1e3", "2147483648", "-2147483649", "0x1F", "--3", "+", "12,000", "١٢",
             "12\r", None, "00000000000000000000012"]
    values = sorted(r.value for r in parsing.parse_ints(lines_df(spark, lines)).collect())
    assert values == [-2147483648, -7, 2, 2, 7, 10, 12, 2147483647]
    reasons = {r.line: r.reason for r in parsing.int_line_rejects(lines_df(spark, lines)).collect()}
    assert reasons["2147483648"] == "out_of_range" and reasons["-2147483649"] == "out_of_range"
    assert reasons["5.0"] == "not_integer" and reasons["12\r"] == "not_integer"
    assert reasons[None] == "null"


def test_edge_headers_and_pairs(spark):
    lines = ["child parent", "ana bo", "ana cy", "bo di", "Child Parent", "bo ed van dam",
             "zed zed", "", "nospace", "child", "child\r", "x  y", "k ", None, "a+b c+d"]
    kept = filters.drop_header_by_field(lines_df(spark, lines))
    kept_lines = [r.line for r in kept.collect()]
    assert "child parent" not in kept_lines and "child" not in kept_lines
    assert "Child Parent" in kept_lines and "child\r" in kept_lines and None not in kept_lines
    pairs = sorted(rows_of(parsing.parse_pairs(kept).select("child", "parent")))
    assert ("bo", "ed van dam") in pairs and ("x", " y") in pairs and ("k", "") in pairs
    assert ("a+b", "c+d") in pairs and ("Child", "Parent") in pairs
    rejects = sorted((r.line or "", r.reason) for r in
                     parsing.edge_line_rejects(lines_df(spark, lines)).collect())
    assert rejects == [("", "no_space"), ("", "null"), ("child\r", "no_space"),
                       ("nospace", "no_space")]


def test_mixed_routing_and_keys(spark):
    lines = ["factoryname addressID", "addreddID addressname", "North Mill 1", "Plant 7 East 9",
             "Old Forge 10", "Lost Works 4", "1 Oslo", "9 San Jose", "10 Lima", "2 Pune",
             "01 Zero One", "3rd Street Works", "", "no id here", "7", "Mill 12\r", " Lead 3",
             "5 Name \r"]
    df = lines_df(spark, lines)
    factories, addresses = parsing.split_mixed(df)
    f = sorted(rows_of(factories.select("factory_name", "address_id")))
    a = sorted(rows_of(addresses.select("address_id", "address_name")))
    assert f == sorted([("North Mill", "1"), ("Plant 7 East", "9"), ("Old Forge", "10"),
                        ("Lost Works", "4"), (" Lead", "3")])
    assert a == sorted([("1", "Oslo"), ("9", "San Jose"), ("10", "Lima"), ("2", "Pune"),
                        ("01", "Zero One"), ("5", "Name \r")])
    rejects = {r.line: (r.kind, r.reason) for r in parsing.mixed_line_rejects(df).collect()}
    assert rejects == {"3rd Street Works": ("address", "bad_address"),
                       "": ("factory", "bad_factory"), "no id here": ("factory", "bad_factory"),
                       "7": ("address", "bad_address"), "Mill 12\r": ("factory", "bad_factory")}


def test_header_markers_case_sensitive(spark):
    df = lines_df(spark, ["factoryname addressID", "FactoryName x", "a addreddID b", None, "1 x"])
    kept = [r.line for r in filters.drop_header_by_marker(df).collect()]
    assert sorted(kept) == ["1 x", "FactoryName x"]


def test_drop_null_lines_keeps_empty(spark):
    df = lines_df(spark, ["a", None, "", "  ", "a"])
    assert sorted(r.line for r in filters.drop_null_lines(df).collect()) == ["", "  ", "a", "a"]


def test_fail_mode_ignores_rows_removed_earlier(spark):
    # Headers, NULLs and the other record kind are filtered before parsing; fail mode must not
    # raise on them, only on a malformed record of its own kind.
    df = lines_df(spark, ["factoryname addressID", None, "North Mill 1", "1 Oslo",
                          "addreddID addressname"])
    factories, addresses = parsing.split_mixed(df, on_error="fail")
    assert [r.factory_name for r in factories.collect()] == ["North Mill"]
    assert [r.address_name for r in addresses.collect()] == ["Oslo"]
    bad = lines_df(spark, ["North Mill 1", "no id here"])
    with pytest.raises(Exception, match="malformed factory"):
        parsing.split_mixed(bad, on_error="fail")[0].count()

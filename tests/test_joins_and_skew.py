"""Joins: hand fixtures, and salted joins that split hot keys give the plain join's rows."""

from __future__ import annotations

import pytest

from conftest import bag, rows_of
from linesmith.operators import skew
from linesmith.operators.skew import HOT_ROWS_CONF, salted_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    left = spark.range(5000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' ELSE concat('k', id % 50) END AS lk", "id AS lv")
    right = spark.range(300).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' ELSE concat('k', id % 70) END AS rk", "id AS rv")
    plain = left.join(right, left.lk == right.rk, how)
    spark.conf.set(HOT_ROWS_CONF, "100")
    try:
        salted = salted_join(left, right, [("lk", "rk")], how=how)
        assert salted.columns == plain.columns
        assert bag(rows_of(salted)) == bag(rows_of(plain))
    finally:
        spark.conf.unset(HOT_ROWS_CONF)


def test_salted_join_keeps_null_keys_out(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "lk string, lv int")
    right = spark.createDataFrame([(None, 3), ("a", 4)], "rk string, rv int")
    spark.conf.set(HOT_ROWS_CONF, "1")
    try:
        assert rows_of(salted_join(left, right, [("lk", "rk")])) == [("a", 2, "a", 4)]
        assert sorted(rows_of(salted_join(left, right, [("lk", "rk")], how="left")),
                      key=str) == sorted([(None, 1, None, None), ("a", 2, "a", 4)], key=str)
    finally:
        spark.conf.unset(HOT_ROWS_CONF)


def test_hot_keys_stay_within_their_budget(spark, monkeypatch):
    monkeypatch.setattr(skew, "KEY_BUDGET", 10)
    spark.conf.set(HOT_ROWS_CONF, "3")
    try:
        found = skew.hot_keys(spark.range(1000).selectExpr("CASE WHEN id < 500 THEN 0 ELSE id % 90 END AS k"), ["k"])
    finally:
        spark.conf.unset(HOT_ROWS_CONF)
    assert list(found.pieces.values()) == [6] and found.rows == 1000

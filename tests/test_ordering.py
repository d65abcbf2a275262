"""Global numbering: positions 1..n in order, hot values split across partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from linesmith.operators.ordering import dense_rank_values, number_rows, position_rows


def _skewed(spark, n=20000):
    # A third of all rows hold the value 0; the rest spread over 997 values.
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 997).alias("value"),
        (F.col("id") % 11).alias("group"), "id")


def test_positions_are_one_to_n_in_order(spark):
    pdf = number_rows(_skewed(spark), "value", partitions=16).toPandas().sort_values("position")
    assert list(pdf.position) == list(range(1, len(pdf) + 1))
    assert pdf.value.is_monotonic_increasing


def test_hot_value_spans_several_partitions(spark):
    df = _skewed(spark)
    ranked = number_rows(df, "value", partitions=16)
    zeros = ranked.where(F.col("value") == 0).select(F.spark_partition_id().alias("p")).distinct()
    assert zeros.count() > 1


def test_grouped_positions_restart_per_group(spark):
    pdf = position_rows(_skewed(spark), ["value", "id"], ["group"], out="seq",
                        partitions=16).toPandas()
    for _, sub in pdf.groupby("group"):
        sub = sub.sort_values("seq")
        assert list(sub.seq) == list(range(1, len(sub) + 1))
        assert list(sub.sort_values(["value", "id"]).seq) == list(sub.seq)


def test_positions_do_not_depend_on_partition_count(spark):
    df = _skewed(spark, 3000)
    a = number_rows(df, "value", partitions=3).select("position", "value").collect()
    b = number_rows(df, "value", partitions=13).select("position", "value").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_dense_rank_and_multiplicity(spark):
    df = spark.createDataFrame([(10,), (2,), (-7,), (2,), (7,)], "value int")
    got = sorted(map(tuple, dense_rank_values(df).collect()))
    assert got == [(-7, 1, 1), (2, 2, 2), (7, 3, 1), (10, 4, 1)]


def test_text_order_is_byte_order(spark):
    df = spark.createDataFrame([("b 1",), ("a 1",), ("",), ("A 1",), ("a 1 ",), ("é",),
                                ("z",)], "line string")
    got = [r.line for r in number_rows(df, "line").orderBy("position").collect()]
    assert got == ["", "A 1", "a 1", "a 1 ", "b 1", "z", "é"]


def test_disk_materialisation_gives_the_same_positions(spark):
    from linesmith.operators.ordering import MATERIALIZE_CONF
    df = _skewed(spark, 4000)
    spark.conf.set(MATERIALIZE_CONF, "disk")
    try:
        pdf = position_rows(df, ["value"], ["group"], out="seq", partitions=7).toPandas()
        flat = number_rows(df, "value", partitions=7).toPandas().sort_values("position")
    finally:
        spark.conf.unset(MATERIALIZE_CONF)
    assert list(flat.position) == list(range(1, len(flat) + 1))
    assert flat.value.is_monotonic_increasing
    for _, sub in pdf.groupby("group"):
        assert sorted(sub.seq) == list(range(1, len(sub) + 1))


def test_running_max_before_matches_pandas(spark):
    from linesmith.operators.ordering import running_max_before
    df = spark.range(3000).select("id", ((F.col("id") * 7919) % 1009).alias("v"),
                                  (F.col("id") % 5).alias("k"))
    got = running_max_before(df, ["k", "id"], "v", "m", partitions=6).toPandas()
    expect = got.sort_values(["k", "id"])
    expect = expect.assign(want=expect.v.cummax().shift(1))
    assert (expect.m.isna() == expect.want.isna()).all()
    both = expect.dropna(subset=["want"])
    assert (both.m.astype("int64") == both.want.astype("int64")).all()


def test_empty_and_single_row_inputs(spark):
    from linesmith.operators.ordering import running_max_before
    empty = spark.createDataFrame([], "value int, g long")
    assert number_rows(empty, "value").count() == 0
    assert position_rows(empty, ["value"], ["g"]).count() == 0
    assert running_max_before(empty, ["value"], "value", "m").count() == 0
    one = spark.createDataFrame([(5, 1)], "value int, g long")
    assert [tuple(r) for r in number_rows(one, "value").collect()] == [(5, 1, 1)]
    assert [tuple(r) for r in running_max_before(one, ["value"], "value", "m").collect()] == [
        (5, 1, None)]
    nulls = spark.createDataFrame([(None, 1), (3, 1), (None, 2)], "value int, g long")
    got = [tuple(r) for r in position_rows(nulls, ["value"], ["g"], out="seq").collect()]
    # NULL sorts first within its group.
    assert sorted(got, key=str) == sorted([(None, 1, 1), (3, 1, 2), (None, 2, 1)], key=str)

"""Operators on small hand-built frames."""

from __future__ import annotations

import datetime as dt
import glob

import pandas as pd
import pytest

from shelfline.operators import joins, udfs


@pytest.fixture()
def dims(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "lk int, label string")
    right = spark.createDataFrame([(1, 10), (1, 11), (3, 30), (None, 0)], "rk int, v int")
    return left, right


def test_join_on_fields_and_nested(dims):
    left, right = dims
    assert joins.join_on_fields(left, right, "lk", "rk").count() == 2
    nested = joins.nested_join(left, right, "lk", "rk", "full", "l", "r").collect()
    assert len(nested) == 6
    assert sum(1 for r in nested if r["l"] is None) == 2 and sum(1 for r in nested if r["r"] is None) == 2


def test_lookup_join_uniqueness(spark, dims):
    left, right = dims
    with pytest.raises(ValueError):
        joins.lookup_join(left, right.withColumnRenamed("rk", "lk"), "lk", require_unique=True)
    assert joins.lookup_join(right.withColumnRenamed("rk", "lk"), left, "lk", require_unique=True).count() == 2


def test_dimension_join_matches_plain_join(dims):
    left, right = dims
    fact = right.withColumnRenamed("rk", "lk")
    for how in ("inner", "left", "right", "full"):
        got = sorted(map(str, joins.dimension_join(left, fact, "lk", how).select("lk", "label", "v").collect()))
        want = sorted(map(str, left.join(fact, "lk", how).select("lk", "label", "v").collect()))
        assert got == want, how


def test_cogroup_three_inputs(spark):
    a = spark.createDataFrame([(1, "x"), (1, "y")], "k int, s string")
    b = spark.createDataFrame([(2, 5)], "k int, n int")
    c = spark.createDataFrame([(1, 1.5), (None, 2.5)], "k int, d double")
    out = {r["k"]: r for r in joins.cogroup({"a": a, "b": b, "c": c}, "k", {"a": ["s"], "b": ["n"], "c": ["d"]}).collect()}
    assert set(out) == {1, 2, None}
    assert out[1]["a"] == ["x", "y"] and out[1]["b"] == [] and out[None]["c"] == [2.5]


def test_per_cogroup_udf(spark):
    a = spark.createDataFrame([(1, 2.0), (1, 3.0), (2, 1.0)], "k int, v double")
    b = spark.createDataFrame([(1, 10.0)], "k int, w double")

    def combine(x: pd.DataFrame, y: pd.DataFrame) -> pd.DataFrame:
        key = x["k"].iloc[0] if len(x) else y["k"].iloc[0]
        return pd.DataFrame({"k": [key], "total": [x["v"].sum() + y["w"].sum()]})

    out = {r["k"]: r["total"] for r in udfs.udf_per_cogroup(a, b, "k", combine, "k int, total double").collect()}
    assert out == {1: 15.0, 2: 1.0}


def test_total_per_dimension_uniqueness(spark):
    from shelfline.operators.aggregates import total_per_dimension

    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, label string")
    fact = spark.createDataFrame([(1, 5), (3, 7)], "k int, v int")
    assert sorted(tuple(r) for r in total_per_dimension(dim, fact, "k", "v").collect()) == [
        (1, "a", 5.0), (1, "b", 5.0), (2, "c", 0.0)]
    with pytest.raises(ValueError):
        total_per_dimension(dim, fact, "k", "v", require_unique=True)


def test_is_small_bounds_rows_and_bytes(spark):
    df = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "k int, label string")
    assert joins.is_small(df)
    assert not joins.is_small(df, max_rows=10)
    assert not joins.is_small(df, max_bytes=1000)
    assert joins.is_small(spark.createDataFrame([], "k int, label string"))

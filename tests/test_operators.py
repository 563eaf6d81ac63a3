"""Table operators on small built rows, including odd ones (nulls, repeats, hot keys)."""

import pytest

from recordsmith.operators import tables
from recordsmith.operators.latest import latest_by_key


def test_latest_by_key_with_hot_key_and_nulls(spark):
    rows = [(f"{i:024x}", "hot", i) for i in range(500)]
    rows += [("ffff00000000000000000001", "cold", 1), ("0000ffff0000000000000002", "cold", 2),
             ("aaaa00000000000000000003", None, 3)]
    df = spark.createDataFrame(rows, "_id string, k string, v int")
    got = {r.k: (r._id, r.v) for r in latest_by_key(df, ["k"]).collect()}
    assert got == {"hot": (f"{499:024x}", 499), "cold": ("ffff00000000000000000001", 1)}


def test_drop_exact_duplicates_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("A", None), ("a", "")], "x string, y string")
    assert tables.drop_exact_duplicates(df).count() == 3


def test_union_aligned_fills_missing_columns(spark):
    a = spark.createDataFrame([("1", "x")], "p string, q string")
    b = spark.createDataFrame([("y",)], "q string")
    out = tables.union_aligned(a, b)
    assert out.columns == ["p", "q"]
    assert sorted((r.p or "", r.q) for r in out.collect()) == [("", "y"), ("1", "x")]


def test_conform_binds_by_name_and_position(spark):
    df = spark.createDataFrame([("2", "1.5", "true")], "b string, a string, c string")
    got = tables.conform(df, "a DOUBLE, b BIGINT, c BOOLEAN").first()
    assert (got.a, got.b, got.c) == (1.5, 2, True)
    got = tables.conform(df, "x BIGINT, y DOUBLE, z BOOLEAN", by="position").first()
    assert (got.x, got.y, got.z) == (2, 1.5, True)


def test_conform_fails_or_nulls_bad_values(spark):
    df = spark.createDataFrame([("abc",)], "a string")
    assert tables.conform(df, "a DOUBLE", on_error="null").first().a is None
    with pytest.raises(Exception):
        tables.conform(df, "a DOUBLE").collect()


def test_column_steps(spark):
    df = spark.createDataFrame([("1", "x", "undefined", "NA")], "linha string, a string, b string, c string")
    out = tables.drop_by_position(df, [0])
    out = tables.add_null_columns(out, ["d"])
    out = tables.rename_columns(out, {"a": "alpha", "missing": "m"})
    out = tables.drop_if_present(out, ["_id"])
    out = tables.nullify_all(out)
    assert out.columns == ["alpha", "b", "c", "d"]
    assert tuple(out.first()) == ("x", None, None, None)


def test_select_columns_requires_every_name(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert tables.select_columns(df, ["c", "a"]).columns == ["c", "a"]
    with pytest.raises(Exception):
        tables.select_columns(df, ["a", "missing"])

"""Sinks: atomic full refresh, empty input, append, merge and the CSV round trip."""

import os

import pytest
from pyspark.sql import functions as F

from recordsmith.sinks import tables as sinks


def test_replace_keeps_previous_version_on_failure_and_empty_input(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    sinks.replace_table(first, path)
    assert sorted(r.id for r in sinks.read_table(spark, path).collect()) == [1, 2]

    assert sinks.replace_table(first.where("id > 5"), path) is None
    assert sinks.read_table(spark, path).count() == 2

    failing = spark.createDataFrame([(3, "x")], "id int, v string").select(
        (F.col("id") / F.lit(0)).cast("int").alias("id"), F.assert_true(F.lit(False)).cast("string").alias("v"))
    with pytest.raises(Exception):
        sinks.replace_table(failing, path)
    assert sorted(r.id for r in sinks.read_table(spark, path).collect()) == [1, 2]

    sinks.replace_table(spark.createDataFrame([(9, "z")], "id int, v string"), path)
    assert [r.id for r in sinks.read_table(spark, path).collect()] == [9]


def test_append_twice_holds_rows_twice_by_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "rel")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    sinks.append_table(rows, path)
    sinks.append_table(rows.select("v", "id"), path)
    back = spark.read.parquet(path)
    assert back.count() == 4 and back.columns == ["id", "v"]


def test_merge_updates_inserts_and_is_idempotent(spark, scratch_dir):
    path = os.path.join(scratch_dir, "m")
    sinks.merge_table(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), path, ["k"])
    update = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    sinks.merge_table(update, path, ["k"])
    sinks.merge_table(update, path, ["k"])
    assert sorted(tuple(r) for r in sinks.read_table(spark, path).collect()) == [(1, "a"), (2, "B"), (3, "c")]


def test_csv_export_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "csv")
    rows = [("a,b", 'say "hi"', "line1\nline2", "  padded  ", None, ""),
            ("x", "y", "z", "w", "v", "u")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string, c5 string, c6 string")
    sinks.export_csv(df, path)
    back = sinks.read_csv_export(spark, path, df.columns)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    sinks.export_csv(df.where("c1 = 'x'"), path)
    assert [tuple(r) for r in sinks.read_csv_export(spark, path, df.columns).collect()] == [rows[1]]


def test_load_if_nonempty(spark, scratch_dir):
    path = os.path.join(scratch_dir, "guarded")
    empty = spark.createDataFrame([], "id int")
    assert sinks.load_if_nonempty(empty, sinks.append_table, path) is False
    assert sinks.load_if_nonempty(spark.createDataFrame([(1,)], "id int"), sinks.append_table, path) is True
    assert spark.read.parquet(path).count() == 1

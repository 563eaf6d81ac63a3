"""Changed value formats of the exports: against plain SQL, and found where one was put in."""

import datetime as dt
import os
import random

import pytest
from crosscheck import assert_same_rows
from pyspark.sql import functions as F

from recordsmith.functions.rules import APPLICANT_HEADERS
from recordsmith.operators.drift import distribution_changes
from recordsmith.plans import export_formats


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_format_changes(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_same_rows(export_formats.export_format_changes(spark, folder), folder, export_formats.FORMAT_CHANGES_SQL)


def test_value_formats(spark):
    cells = ["05/11/2024", "Rua Azul, 7", " São  Paulo", "NA", "undefined", None, "", "7,5", "x" * 61, "a1b"]
    got = [r[0] for r in spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string").orderBy("i").select(
        export_formats.value_format(F.col("c"))).collect()]
    assert got == ["99/99/9999", "a, 9", " a", "missing", "missing", "missing", "missing", "9,9", "text", "a9a"]


def test_a_changed_date_layout_stands_out(spark, scratch_dir):
    """Made-up lines: from the third week on, a third of the dates come year first."""
    rng = random.Random(3)
    first, rows, days = dt.date(2025, 8, 4), [], []
    for i in range(4000):
        day = first + dt.timedelta(days=rng.choice([0] * 10 + list(range(7, 35))))
        iso = day >= first + dt.timedelta(days=14) and rng.random() < 1 / 3
        rows.append((str(i), rng.choice(["SP", "RJ", None]), "2024-05-11" if iso else "11/05/2024"))
        days.append((f"a:{i}", day))
    others = [F.lit(None).cast("string").alias(h) for h in APPLICANT_HEADERS if h not in ("uf", "data_da_inscricao")]
    lines = spark.createDataFrame(rows, "linha string, uf string, data_da_inscricao string").select("*", *others)
    lines.write.parquet(os.path.join(scratch_dir, "applicant_export_a.parquet"))
    lines.limit(0).write.parquet(os.path.join(scratch_dir, "applicant_export_b.parquet"))
    spark.createDataFrame(days, "line string, exported_on date").write.parquet(os.path.join(scratch_dir, "applicant_export_days.parquet"))
    got = export_formats.export_format_changes(spark, scratch_dir).collect()
    assert len(got) == 4 * len(APPLICANT_HEADERS)
    found = {(r.column_name, r.week, r.grown_format) for r in got if (r.score or 0) > 10}
    assert found == {("data_da_inscricao", first + dt.timedelta(days=d), "9999-99-99") for d in (14, 21, 28)}


def test_distribution_without_base_or_with_one_value(spark):
    rows = [("same", None, "x", 5), ("same", 1, "x", 7), ("new", 1, "x", 7), ("moved", None, "x", 4), ("moved", 1, "y", 4)]
    got = distribution_changes(spark.createDataFrame(rows, "g string, p int, v string, n long"), ["g"], "p", "v").collect()
    assert sorted((r.g, r.total, r.distance, r.new_share, r.score and round(r.score, 6), r.grown_value) for r in got) == [
        ("moved", 4, 1.0, 1.0, round((8 - 1) / 2 ** 0.5, 6), "y"), ("same", 7, 0.0, 0.0, None, "x")]

"""Erasing people, also when a run fails. All people and tax ids are made up."""

import json
import os

import pytest
from pyspark.sql import functions as F

from recordsmith.plans import erasure
from recordsmith.session import ensure_checkpoint_dir
from recordsmith.sinks.tables import read_table

ANA, BEA, CAIO = "11111111111", "22222222222", "00333333333"
STUDENTS = [
    ("s1", {"IdEstudante": "E1", "cpf": "111.111.111-11", "IdNotas": "N1", "IdFormacao": "F1"}),
    ("s2", {"IdEstudante": "E1", "cpf": None, "IdNotas": "N2", "IdFormacao": "F1"}),
    ("s3", {"IdEstudante": "E2", "cpf": BEA, "IdNotas": "N2", "IdFormacao": "F2"}),
    ("s4", {"IdEstudante": None, "cpf": 333333333, "IdNotas": "N3", "nota": 7.10}),
    ("s5", {"IdEstudante": None, "cpf": "1111"}),
    ("s5", {"IdEstudante": "E3", "cpf": ANA}),
]
GRADES = [("g1", {"IdNotas": "N1"}), ("g2", {"IdNotas": "N1", "nota": 7.10}), ("g3", {"IdNotas": "N2"}), ("g4", {"IdNotas": None}), ("g5", {"IdNotas": "N3"})]
EDUCATION = [("e1", {"IdFormacao": "F1"}), ("e2", {"IdFormacao": "F2"}), ("e2", {"IdFormacao": "F2"}), ("e3", {})]
LINES = [("1", "111.111.111-11", "x"), ("2", BEA, None), ("3", None, "y"), ("4", "1111", "z")]
REMOVED = {("student_docs", "s1"), ("student_docs", "s2"), ("student_docs", "s4"), ("student_docs", "s5"), ("grade_docs", "g1"), ("grade_docs", "g2"),
           ("grade_docs", "g5"), ("education_docs", "e1"), ("applicant_export_a", "1"), ("applicant_export_b", "1")}


@pytest.fixture()
def folder(spark, scratch_dir):
    for name, rows in (("student_docs", STUDENTS), ("grade_docs", GRADES), ("education_docs", EDUCATION)):
        docs = [(i, json.dumps(doc)) for i, doc in rows]
        spark.createDataFrame(docs, "_id string, doc string").write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    for name in "ab":
        spark.createDataFrame(LINES, "linha string, cpf2 string, nome2 string").write.parquet(os.path.join(scratch_dir, f"applicant_export_{name}.parquet"))
    return scratch_dir


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def _assert_erased(spark, place):
    left = {"student_docs": [STUDENTS[2], STUDENTS[4]], "grade_docs": GRADES[2:4], "education_docs": EDUCATION[1:]}
    for name, rows in left.items():
        assert _rows(read_table(spark, os.path.join(place, name))) == sorted(repr((i, json.dumps(doc))) for i, doc in rows)
    for name in "ab":
        assert _rows(read_table(spark, os.path.join(place, f"applicant_export_{name}"))) == sorted(map(repr, LINES[1:]))
    assert {tuple(r) for r in read_table(spark, os.path.join(place, erasure.ACCOUNT)).collect()} == REMOVED


def test_people_are_erased_once(spark, folder):
    requests = spark.createDataFrame([(ANA,), ("003.333.333-33",), (ANA,), ("1111",), (None,)], "cpf string")
    place = os.path.join(folder, "current")
    assert sorted(tuple(r) for r in erasure.erase_people(spark, folder, requests, place).collect()) == sorted(REMOVED)
    _assert_erased(spark, place)
    assert erasure.erase_people(spark, folder, requests, place).count() == 0
    _assert_erased(spark, place)
    # With the last student who names them, the shared documents go as well.
    later = erasure.erase_people(spark, folder, spark.createDataFrame([(BEA,)], "cpf string"), place)
    assert sorted(tuple(r) for r in later.collect()) == [
        ("applicant_export_a", "2"), ("applicant_export_b", "2"), ("education_docs", "e2"), ("education_docs", "e2"), ("grade_docs", "g3"), ("student_docs", "s3")]


def test_rows_without_ids_are_spread_over_tasks(spark):
    # They all come from the first of four partitions.
    rows, doc = spark.range(0, 1600, 1, 4).where("id < 400"), "to_json(named_struct('nome', id)) AS doc"
    tables = {name: rows.selectExpr("CAST(id AS string) AS _id", doc) for name in ("student_docs", "grade_docs", "education_docs")}
    tables |= {f"applicant_export_{x}": rows.selectExpr("CAST(id AS string) AS linha", "CAST(NULL AS string) AS cpf2") for x in "ab"}
    ensure_checkpoint_dir(spark)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for name, marked in erasure.marked_rows(tables, spark.createDataFrame([(ANA,)], "cpf string")).items():
            sizes = [r["count"] for r in marked.where("NOT erased").groupBy(F.spark_partition_id()).count().collect()]
            assert sum(sizes) == 400 and max(sizes) < 200, name
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("written", [0, 3, 4])
def test_repeat_after_a_failure_completes(spark, folder, monkeypatch, written):
    requests = spark.createDataFrame([(ANA,), (CAIO,)], "cpf string")
    place, done, replace = os.path.join(folder, "current"), [], erasure.replace_table

    def failing(df, path, **options):
        if len(done) == written:
            raise OSError("storage is full")
        done.append(replace(df, path, **options))

    monkeypatch.setattr(erasure, "replace_table", failing)
    with pytest.raises(OSError):
        erasure.erase_people(spark, folder, requests, place)
    monkeypatch.undo()
    erasure.erase_people(spark, folder, requests, place)
    _assert_erased(spark, place)

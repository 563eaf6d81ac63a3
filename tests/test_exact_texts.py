"""Values keep the digits of their source, and patterns for whole texts read all of it."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from column_cases import column_values

from recordsmith import session
from recordsmith.functions import dates, values
from recordsmith.plans import applications, collections, education, grades, reports
from recordsmith.sources.documents import document_fields, json_field


def test_numbers_in_documents_keep_their_text(spark):
    doc = r'{"a": 7.10, "b":10000000.0, "c":"x-1 \"2\" \\", "d":[1.0,"1.0",[2.50]], "e":{"k":1e5}, "f":12345678901.0, "g":null}'
    df = spark.createDataFrame([("1", doc), ("2", "no object"), ("3", None)], "_id string, doc string")
    rows = document_fields(df, list("abcdefg"), keep=()).collect()
    assert tuple(rows[0]) == ("7.10", "10000000.0", 'x-1 "2" \\', '[1.0,"1.0",[2.50]]', '{"k":1e5}', "12345678901.0", None)
    assert set(rows[1]) == set(rows[2]) == {None}
    assert df.select(json_field("doc", "a")).first()[0] == "7.10"


def test_long_documents_with_many_escapes(spark):
    doc = '{"t":"' + r"\n\"5\" " * 50_000 + '","n":' + "[" + "1.50," * 20_000 + "2.0]" + "}"
    row = document_fields(spark.createDataFrame([("1", doc)], "_id string, doc string"), ["t", "n"]).first()
    assert row.t == '\n"5" ' * 50_000 and row.n == "[" + "1.50," * 20_000 + "2.0]"


def test_content_is_equal_whatever_the_order_of_keys(spark):
    docs = ['{"a":{"x":1,"y":[2]},"b":"t"}', '{"b":"t", "a":{"y":[2],"x":1}}', '{"a":{"x":1.0,"y":[2]},"b":"t"}', '{"a":{"x":"1","y":[2]},"b":"t"}',
            '{"a":{"x":1,"y":[2]},"b":"t","c":null}']
    keys = column_values(spark, docs, lambda c: collections.content_key("v"))
    assert keys[0] == keys[1] and len(set(keys)) == 4


def test_a_line_break_at_the_end_is_part_of_the_text(spark):
    for fn, text in [(dates.parse_day_first_datetime, "05/09/2024 14:03:09"), (dates.parse_day_first_date, "5/9/2024"),
                     (dates.parse_lenient_timestamp, "2024-09-05"), (dates.parse_lenient_timestamp, "2024-09-05T10:00:00.5"),
                     (dates.parse_lenient_timestamp, "9/5/2024"), (values.plain_decimal, "7.5"), (values.whole_number, "7")]:
        good, bad = column_values(spark, [text, text + "\n"], fn)
        assert good is not None and bad is None, text


def test_whole_numbers_are_not_rounded(spark):
    texts = ["2", "2.0", "2.0000000001", "2." + "0" * 30 + "1", "15e-1", "2e1", "-3", "9" * 30]
    assert column_values(spark, texts, values.whole_number) == [2, 2, None, None, None, 20, -3, None]


def test_unknown_headers_pass_through_renaming(spark, scratch_dir):
    for name, extra in (("a", {"novo campo": "z"}), ("b", {})):
        pq.write_table(pa.Table.from_pylist([{"linha": "1", "uf": "SP", **extra}]), os.path.join(scratch_dir, f"applicant_export_{name}.parquet"))
    rows = applications.rename_applicant_headers(spark, scratch_dir)
    assert len(rows.columns) == 49
    assert sorted((r.export, r.uf, r["novo campo"]) for r in rows.where("export = 'a'").collect()) == [("a", "SP", "z")]
    assert applications.align_applicant_exports(spark, scratch_dir).columns[-1] == "email2"


def test_locations_do_not_depend_on_the_working_directory(spark, monkeypatch, scratch_dir):
    first = session.default_location(spark, "warehouse", "t", "s3://landing/day")
    monkeypatch.chdir(scratch_dir)
    assert session.default_location(spark, "warehouse", "t", "s3://landing/day") == first


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.storage_root(Session())


@pytest.mark.parametrize("job", [
    collections.students_per_bootcamp, collections.student_star_view, grades.grade_summary_by_discipline,
    grades.approx_median_grade_by_discipline, reports.bootcamp_status_counts, reports.grade_outliers_by_teacher])
def test_whole_documents_are_not_shuffled(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    above = plan[:plan.index("Generate inline")]
    assert "doc#" not in above and "doc#" in plan


def test_latest_fields_follow_the_latest_document(spark):
    docs = spark.createDataFrame([("1", '{"k":"a","v":1}'), ("3", '{"k":"a"}'), ("2", '{"k":"a","v":2}'), ("4", '{"v":9}')], "_id string, doc string")
    assert [tuple(r) for r in education.latest_fields(docs, "k", ["v"]).collect()] == [("a", None)]

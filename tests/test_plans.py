"""Physical plans: native expressions only, narrow document loads, pruned scans."""

import contextlib
import io
import os

import pytest

from recordsmith.plans import applications, bootcamps, classifier, education, grades, students
from recordsmith.sources.documents import read_collection


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("module,collection", [
    (bootcamps, "bootcamp_docs"), (students, "student_docs"), (grades, "grade_docs"), (education, "education_docs"),
])
def test_document_loads_are_narrow_and_native(spark, data_root, module, collection):
    docs = read_collection(spark, os.path.join(data_root, "sf0.01"), collection)
    text = plan_text(module.warehouse_rows(docs))
    assert "Exchange" not in text
    assert not any(node in text for node in PYTHON_NODES)


def test_relational_education_rows_are_narrow(spark, data_root):
    docs = read_collection(spark, os.path.join(data_root, "sf0.01"), "education_docs")
    text = plan_text(education.relational_rows(docs))
    assert "Exchange" not in text and not any(node in text for node in PYTHON_NODES)


def test_application_load_shuffles_only_for_distinct_lines_and_course_names(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    text = plan_text(applications.clean_applications(applications.dedupe_applicant_lines(spark, tables)))
    assert not any(node in text for node in PYTHON_NODES)
    # One shuffle for the distinct lines, one for the distinct course names, and at most
    # the broadcast of the small course dictionary.
    nodes = [line.split(" ", 1)[1] for line in text.splitlines() if line.startswith("(")]
    assert nodes.count("Exchange") == 2
    assert nodes.count("BroadcastExchange") <= 1


@pytest.mark.parametrize("job,column", [
    (applications.normalize_issuer, "orgao_expedidor"),
    (applications.zero_pad_postcodes, "cep"),
    (applications.clean_employment_flag, "esta_empregado"),
])
def test_per_line_jobs_read_only_their_columns(spark, data_root, job, column):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.01")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all(s == f"ReadSchema: struct<linha:string,{column}:string>" for s in schemas)


def test_registered_analysis_jobs_have_no_python_evaluation(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    for job in (applications.applicant_stage_counts, applications.application_quality_report,
                education.education_date_disagreements, students.duplicate_students_by_cpf,
                grades.grade_summary_by_discipline, classifier.applicant_courses):
        text = plan_text(job(spark, tables))
        assert not any(node in text for node in PYTHON_NODES), job.__name__

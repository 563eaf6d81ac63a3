"""Document jobs against their cross-check SQL, on the scaled tables and on the odd rows."""

import os

import pytest
from crosscheck import assert_same_rows, duckdb_rows

from recordsmith.plans import bootcamps, collections, education, grades, identity, reports, students

CASES = [
    (students.parse_student_documents, students.PARSED_STUDENTS_SQL),
    (students.strip_tax_ids, students.STRIPPED_TAX_IDS_SQL),
    (students.load_students, students.LOADED_STUDENTS_SQL),
    (students.merge_students_latest, students.LATEST_STUDENTS_SQL),
    (students.conform_student_types, students.STUDENT_TYPE_PROBLEMS_SQL),
    (students.duplicate_students_by_cpf, students.SHARED_TAX_IDS_SQL),
    (grades.load_grades, grades.LOADED_GRADES_SQL),
    (grades.conform_grade_types, grades.GRADE_TYPE_PROBLEMS_SQL),
    (grades.grade_summary_by_discipline, grades.DISCIPLINE_GRADE_SUMMARY_SQL),
    (education.clean_education_labels, education.CLEAN_LABELS_SQL),
    (education.repair_mojibake_labels, education.REPAIRED_LABELS_SQL),
    (education.null_tokens_education, education.NULL_TOKEN_LABELS_SQL),
    (education.repair_mojibake_lists, education.REPAIRED_COURSE_LISTS_SQL),
    (education.load_education, education.LOADED_EDUCATION_SQL),
    (education.merge_education_latest, education.LATEST_EDUCATION_SQL),
    (education.load_education_relational, education.RELATIONAL_EDUCATION_SQL),
    (education.export_education_csv, education.EXPORTED_EDUCATION_SQL),
    (education.education_date_disagreements, education.DATE_READING_DISAGREEMENTS_SQL),
    (bootcamps.load_bootcamps, bootcamps.LOADED_BOOTCAMPS_SQL),
    (collections.document_field_coverage, collections.FIELD_COVERAGE_SQL),
    (collections.dedupe_document_copies, collections.DOCUMENT_COPIES_SQL),
    (collections.parse_document_dates, collections.DOCUMENT_DATES_SQL),
    (collections.orphan_references, collections.ORPHAN_REFERENCES_SQL),
    (collections.student_star_view, collections.STAR_VIEW_SQL),
    (collections.students_per_bootcamp, collections.STUDENTS_PER_BOOTCAMP_SQL),
    (reports.bootcamp_status_counts, reports.BOOTCAMP_STATUS_COUNTS_SQL),
    (reports.applicant_funnel_by_state, reports.APPLICANT_FUNNEL_BY_STATE_SQL),
    (identity.near_duplicate_applicants, identity.NEAR_DUPLICATE_PAIRS_SQL),
    (identity.applicant_identity_clusters, identity.APPLICANT_CLUSTERS_SQL),
    (reports.grade_outliers_by_teacher, reports.GRADE_OUTLIERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_crosscheck_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), tables, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    _, exact = duckdb_rows(tables, identity.DISTINCT_APPLICANTS_BY_UF_SQL)
    got = {r["uf"]: r["approx_applicants"] for r in identity.approx_distinct_applicants_by_uf(spark, tables).collect()}
    assert set(got) == {uf for uf, _ in exact}
    for uf, n in exact:
        assert abs(got[uf] - n) <= 0.05 * n, (uf, got[uf], n)

"""Student histories, applicants' best records and enrolments, bootcamp outcomes, drop-out risk."""

import math
import os
import random

import pytest
from crosscheck import assert_same_rows

from recordsmith.plans import dropout, identity, reports, students

CASES = [
    (students.student_history, students.STUDENT_HISTORY_SQL),
    (identity.applicant_master_records, identity.MASTER_RECORDS_SQL),
    (identity.applicant_enrolments, identity.ENROLMENTS_SQL),
    (reports.bootcamp_outcomes, reports.BOOTCAMP_OUTCOMES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), tables, sql)


def _students(spark, statuses):
    """Made-up students; those with low grades drop out more often."""
    draw = random.Random(5)
    rows = []
    for i, status in enumerate(statuses):
        grade = draw.uniform(-1, 1)
        if status is None:
            status = dropout.DROPPED_OUT if draw.random() < (0.9 if grade < 0 else 0.1) else dropout.COMPLETED
        rows.append((str(i), status, *[None] * len(dropout.LABELS), 0.0, grade, 1.0))
    names = ["IdEstudante", "status", *dropout.LABELS, *dropout.NUMBERS]
    kinds = ["string"] * (2 + len(dropout.LABELS)) + ["double"] * 3
    return spark.createDataFrame(rows, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


def _log_loss(rows):
    return -sum(math.log(r.risk if r.status == dropout.DROPPED_OUT else 1 - r.risk) for r in rows) / len(rows)


def test_risk_learns_from_grades(spark):
    rows = dropout.dropout_risk(_students(spark, [None] * 900)).collect()
    assert len(rows) == 900 and _log_loss(rows) < 0.9 * math.log(2)


@pytest.mark.parametrize("past", [[], [dropout.COMPLETED] * 9, [dropout.DROPPED_OUT] * 9])
def test_risk_without_contrast(spark, past):
    rows = dropout.dropout_risk(_students(spark, [*past, dropout.CURRENT, dropout.CURRENT])).collect()
    assert len(rows) == len(past) + 2 and all(0 < r.risk < 1 for r in rows)

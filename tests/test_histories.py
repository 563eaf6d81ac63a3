"""As-of joins, survival shares and grade percentiles against brute force."""

import os
import random

import pytest
from crosscheck import assert_same_rows, duckdb_rows

from recordsmith.operators.history import as_of_join
from recordsmith.plans import careers, grades


def test_newest_event_up_to_a_moment(spark):
    """One key with most rows, events at the same second, missing keys and moments."""
    rng = random.Random(1)
    keys = ["hot"] * 8 + ["a", "b", "none", None]
    events = [(rng.choice(keys[:10] + [None]), rng.choice([None, *range(200)]), f"{i:03d}", i) for i in range(400)]
    questions = [(i, rng.choice(keys), rng.choice([None, *range(-5, 210)])) for i in range(300)]
    got = as_of_join(spark.createDataFrame(questions, "id int, who string, at long"), spark.createDataFrame(events, "who string, t long, name string, value int"),
                     key="who", moment="at", at="t", order="name", bucket=10)
    for r in got.collect():
        known = [e for e in events if None not in (r.who, r.at, e[1]) and e[0] == r.who and e[1] <= r.at]
        expected = max(known, key=lambda e: (e[1], e[2]), default=None)
        assert (r.found and tuple(r.found)) == expected
    assert got.count() == len(questions)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_status_then_and_completion(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_same_rows(careers.grades_with_student_status_then(spark, folder), folder, careers.STATUS_AT_GRADE_SQL)
    assert_same_rows(careers.enrolment_by_month(spark, folder), folder, careers.ENROLMENT_BY_MONTH_SQL)
    curves = careers.bootcamp_completion_curves(spark, folder)
    assert_same_rows(curves, folder, careers.COMPLETION_CURVES_SQL)
    assert all(r.enrolled_share + r.completed_share + r.dropped_share == pytest.approx(1) for r in curves.collect())


def test_percentiles_from_daily_summaries(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.1")
    _, rows = duckdb_rows(folder, grades.GRADES_BY_PERIOD_SQL)
    expected = {(d, p): values for d, p, values in rows}
    got = grades.grade_percentiles_by_period(spark, folder, target=os.path.join(scratch_dir, "summaries")).collect()
    assert {(r.disciplina, r.period): r.grades for r in got} == {k: len(v) for k, v in expected.items()}
    for r in got:
        values, n = expected[r.disciplina, r.period], r.grades
        assert r.p10 <= r.p50 <= r.p90
        for share, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            rank, slack = -(-share * n // 1), max(1, 0.01 * n)
            first, last = values.index(value) + 1, n - values[::-1].index(value)
            assert first - slack <= rank <= last + slack


def test_percentiles_of_given_periods(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    rows = spark.createDataFrame([("x", dt.date(2024, 1, d), float(d)) for d in range(1, 29)], "disciplina string, day date, nota double")
    daily = rows.groupBy("disciplina", "day").agg(F.count("nota").alias("grades"), F.kll_sketch_agg_double("nota").alias("sketch"))
    term = {"start": (dt.date(2024, 1, 1), dt.date(2024, 1, 11)), "all": (dt.date(2024, 1, 1), dt.date(2024, 2, 1)), "later": (dt.date(2025, 1, 1), dt.date(2025, 2, 1))}
    assert {(r.period, r.grades) for r in grades.period_percentiles(daily, term).collect()} == {("start", 11), ("all", 28)}

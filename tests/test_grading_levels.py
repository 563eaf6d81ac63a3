"""Teachers' levels against the same equations solved at once. The built rows are made up."""

import os
import random

import numpy as np
from crosscheck import duckdb_rows

from recordsmith.operators.effects import group_levels
from recordsmith.plans import grades
from recordsmith.plans import sql_fragments as sql


def _solved(rows, penalty):
    """{group: (rows, mean, level)} from all equations in one matrix."""
    groups, others = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    size = 1 + len(groups) + len(others)
    matrix, right = np.diag([0.0] + [penalty] * (size - 1)), np.zeros(size)
    for g, o, value in rows:
        at = [0, 1 + groups.index(g), 1 + len(groups) + others.index(o)]
        matrix[np.ix_(at, at)] += 1
        right[at] += value
    x = np.linalg.solve(matrix, right)
    values = {g: [r[2] for r in rows if r[0] == g] for g in groups}
    return {g: (len(values[g]), np.mean(values[g]), x[0] + x[1 + k]) for k, g in enumerate(groups)}


def _assert_same(got, expected):
    assert {r[0] for r in got} == set(expected) and len(got) == len(expected)
    for name, *numbers in got:
        np.testing.assert_allclose(numbers, expected[name], rtol=1e-9)


def test_levels_of_built_rows(spark):
    rng = random.Random(8)
    many = [(f"g{int(rng.random() ** 2 * 30)}", f"o{int(rng.random() ** 3 * 25)}", rng.random() * 10) for _ in range(400)]
    apart = [("a", "x", 2.0), ("a", "x", 3.0), ("b", "y", 9.0)]
    for rows in (many, apart, apart[:1], [("a", "x", 0.0)]):
        for penalty in (5.0, 0.5):
            got = group_levels(spark.createDataFrame(rows, "g string, o string, v double"), "g", "o", "v", penalty)
            _assert_same([tuple(r) for r in got.collect()], _solved(rows, penalty))
    assert group_levels(spark.createDataFrame([], "g string, o string, v double"), "g", "o", "v", 5.0).count() == 0


def test_teacher_levels(spark, data_root):
    folder = os.path.join(data_root, "odd")
    field = lambda name: sql.json_text("doc", name)
    grade = sql.grade(field("nota"), sql.json_kind("doc", "nota"))
    _, rows = duckdb_rows(folder, f"SELECT lower({sql.strip(field('professorNome'))}) AS t, {sql.mojibake(field('disciplina'))} AS d, {grade} AS n "
                                  f"FROM {sql.latest('grade_docs', 'IdNotas')} WHERE t <> '' AND d IS NOT NULL AND n BETWEEN 0 AND 10")
    _assert_same([tuple(r) for r in grades.teacher_grading_levels(spark, folder).collect()], _solved(rows, 5.0))

"""The approximate median stays within the allowed rank error of the exact one."""

import math
import os

import pytest
from pyspark.sql import functions as F

from recordsmith.plans import grades


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_median_rank_error(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    sheets = grades.latest_grade_sheets(spark, tables).where(F.col("nota").isNotNull())
    values = {}
    for r in sheets.collect():
        values.setdefault(r["disciplina"], []).append(r["nota"])
    got = {r["disciplina"]: r["median_nota"]
           for r in grades.approx_median_grade_by_discipline(spark, tables).collect()}
    assert set(got) == set(values)
    for group, xs in values.items():
        xs.sort()
        n = len(xs)
        target = math.ceil(n / 2)
        slack = max(1, math.floor(0.01 * n))
        ranks = [i + 1 for i, x in enumerate(xs) if x == got[group]]
        assert ranks and min(abs(r - target) for r in ranks) <= slack, (group, got[group])

"""Pairing the lines of both exports, and groups of test results."""

import os
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from crosscheck import assert_same_rows

from recordsmith.functions.rules import APPLICANT_HEADERS
from recordsmith.plans import reconciliation, reports

SHARED = [h for h in APPLICANT_HEADERS if h != "nome_da_mae"]


def _greedy(a, b):
    """Always the next best pair, as a person would do it with two lists."""
    cells = lambda r: tuple(r[h] for h in SHARED)
    digits = lambda r: "".join(c for c in r["cpf2"] or "" if c in "0123456789")
    out, left_a, left_b = [], dict(a), dict(b)
    same = defaultdict(list)
    for line in sorted(b):
        same[cells(b[line])].append(line)
    for line in sorted(a):
        if same[cells(a[line])]:
            other = same[cells(a[line])].pop(0)
            out.append((line, other, []))
            del left_a[line], left_b[other]
    pairs = sorted((sum(x != y for x, y in zip(cells(r), cells(s))), i, j) for i, r in left_a.items() for j, s in left_b.items()
                   if digits(r) == digits(s) and len(digits(r)) == 11)
    for _, i, j in pairs:
        if i in left_a and j in left_b:
            out.append((i, j, [h for h in SHARED if left_a[i][h] != left_b[j][h]]))
            del left_a[i], left_b[j]
    return out + [(i, None, None) for i in left_a] + [(None, j, None) for j in left_b]


def test_every_line_is_paired_or_alone(spark, scratch_dir):
    """Made-up lines of few tax ids, so that many pairs compete."""
    rng = random.Random(4)
    exports = []
    for name in "ab":
        lines = {}
        for i in range(120):
            row = dict.fromkeys(APPLICANT_HEADERS, "x") | {h: rng.choice(["p", "q", None]) for h in ("uf", "cidade", "etapa")}
            lines[str(i)] = row | {"cpf2": rng.choice(["111.222.333-44", "11122233344", "55566677788", "123", None]), "nome_da_mae": rng.choice("mn")}
        exports.append(lines)
        columns = ["linha", *(APPLICANT_HEADERS if name == "a" else SHARED)]
        table = pa.Table.from_pylist([{"linha": i, **r} for i, r in lines.items()], pa.schema([(c, pa.string()) for c in columns]))
        pq.write_table(table, os.path.join(scratch_dir, f"applicant_export_{name}.parquet"))
    got = [tuple(r) for r in reconciliation.reconcile_applicant_exports(spark, scratch_dir).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, _greedy(*exports)))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_pass_rates(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    rates = reports.test_pass_rates_by_group(spark, folder)
    assert_same_rows(rates, folder, reports.TEST_PASS_RATES_SQL)
    rows = rates.collect()
    for r in rows:
        if (r.genero, r.etnia, r.pcd) == (None, None, None):
            assert r.taken == sum(x.taken for x in rows if x.test == r.test and None not in (x.genero, x.etnia, x.pcd))

"""Loads that start from CSV exports, document dumps, or the lines of the last days."""

import csv
import datetime as dt
import json
import os

from crosscheck import assert_same_rows

from recordsmith.functions.rules import APPLICANT_HEADERS
from recordsmith.plans import applications, dumps
from recordsmith.sinks.tables import read_table


def _csv(path, headers, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(["Unnamed: 0", *headers])
        writer.writerows([[i, *(row.get(h, "") for h in headers)] for i, row in enumerate(rows)])


def test_applications_from_csv(spark, scratch_dir):
    # Made-up lines; the second export has other columns, in another order.
    street = 'RUA "A",\nfundos \\ 2'
    _csv(os.path.join(scratch_dir, "applicant_export_a.csv"), ["Nome da Mãe", "Logradouro", "Está empregado?", "Nota (X)"],
         [{"Logradouro": street, "Está empregado?": " SIM "}, {"Nome da Mãe": "Ana", "Nota (X)": "7.5"}])
    _csv(os.path.join(scratch_dir, "applicant_export_b.csv"), ["Está empregado?", "Logradouro"],
         [{"Logradouro": street, "Está empregado?": " SIM "}, {"Logradouro": "undefined"}])
    table = applications.load_applications_from_csv(spark, scratch_dir, renames={"nota_x": "nota_da_dinamica"})
    got = {(r.nomeMae, r.logradouro, r.estaEmpregado, r.notaDinamica) for r in table.collect()}
    assert table.count() == 3 and len(table.columns) == 46
    assert got == {(None, 'Rua "A",\nFundos \\ 2', "Sim", None), ("Ana", None, None, 7.5), (None, None, None, None)}


def test_new_applications_in_steps(spark, scratch_dir):
    # Made-up lines: (label, city, export day).
    lines = [("a:1", "Recife", 1), ("a:2", "Natal", 2), ("b:1", "Recife", 3), ("b:10", "Olinda", 3), ("b:9", "Olinda", 3), ("b:2", "Belo", 4)]
    schema = ", ".join(f"{h} string" for h in ["linha", *APPLICANT_HEADERS])
    for export in "ab":
        rows = [(n[2:], *(city if h == "cidade" else None for h in APPLICANT_HEADERS)) for n, city, _ in lines if n[0] == export]
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch_dir, f"applicant_export_{export}.parquet"))
    spark.createDataFrame([(n, dt.date(2025, 9, day)) for n, _, day in lines], "line string, exported_on date").write.parquet(
        os.path.join(scratch_dir, "applicant_export_days.parquet"))
    target = os.path.join(scratch_dir, "table")

    def run(**options):
        added = applications.load_new_applications(spark, scratch_dir, target=target, **options)
        return {(r.line, r.cidade) for r in added.collect()}

    assert run(last_run=dt.date(2025, 9, 1), until=dt.date(2025, 9, 2)) == {("a:2", "Natal")}
    assert run(last_run=None) == {("b:10", "Olinda"), ("b:2", "Belo")}
    assert run(last_run=None) == set()
    assert run(last_run=dt.date(2025, 9, 1)) == {("a:2", "Natal"), ("b:10", "Olinda"), ("b:2", "Belo")}
    assert spark.read.parquet(target).count() == 3


def _dump(folder, docs):
    os.makedirs(folder)
    for name in ("bootcamp_docs", "student_docs", "grade_docs", "education_docs"):
        with open(os.path.join(folder, f"{name}.json"), "w", encoding="utf-8") as file:
            file.writelines(json.dumps({"_id": {"$oid": f"{i:024x}"}} | doc) + "\n" for i, doc in enumerate(docs.get(name, [])))


def test_collections_from_dumps(spark, scratch_dir):
    grades = [{"IdNotas": "N1", "nota": 7.5}, {"IdNotas": "N1", "nota": "7.5"}, {"nota": -0.0}, {"nota": 0}, {}]
    full, empty, target = (os.path.join(scratch_dir, n) for n in ("full", "empty", "warehouse"))
    _dump(full, {"grade_docs": grades, "bootcamp_docs": [{"IdBootcamp": "B", "bootcampNome": "b"}, {"IdBootcamp": "B", "bootcampNome": "B"}]})
    _dump(empty, {})
    account = {(r.table_name, r.column_name): (r.rows, r.filled, r.distinct_values)
               for r in dumps.load_collections_from_dumps(spark, full, target).collect()}
    assert account["notas", "nota"] == (5, 4, 2) and account["notas", "IdNotas"] == (5, 2, 1)
    assert account["notas", "disciplina"] == (5, 0, 0) and account["bootcamp", "bootcampNome"] == (2, 2, 2)
    dumps.load_collections_from_dumps(spark, empty, target)
    assert read_table(spark, os.path.join(target, "notas")).count() == 5


def test_new_lines_match_sql(spark, data_root):
    tables = os.path.join(data_root, "odd")
    heads = ", ".join(APPLICANT_HEADERS)
    lines = applications.sql.applicant_lines_cte()
    assert_same_rows(
        applications.new_lines(spark, tables, dt.date(2025, 9, 15)).select("line", "exported_on"), tables,
        f"WITH {lines}, d AS (SELECT * FROM lines JOIN applicant_export_days ON line = export || ':' || linha) "
        f"SELECT arg_min(line, (exported_on, line)) AS line, min(exported_on) AS exported_on FROM d GROUP BY {heads} "
        "HAVING min(exported_on) > DATE '2025-09-15'")

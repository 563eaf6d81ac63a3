"""Full-refresh loads: an empty collection keeps the previous table."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from crosscheck import normalized
from pyspark.sql import functions as F

from recordsmith.functions.rules import APPLICANT_RENAMES
from recordsmith.plans import applications, bootcamps, grades, students
from recordsmith.sinks.tables import read_table


def test_empty_collection_keeps_previous_table(spark, data_root, scratch_dir, caplog):
    table = pq.read_table(os.path.join(data_root, "sf0.01", "bootcamp_docs.parquet"))
    full, empty = os.path.join(scratch_dir, "full"), os.path.join(scratch_dir, "empty")
    os.makedirs(full)
    os.makedirs(empty)
    pq.write_table(table, os.path.join(full, "bootcamp_docs.parquet"))
    pq.write_table(table.slice(0, 0), os.path.join(empty, "bootcamp_docs.parquet"))
    target = os.path.join(scratch_dir, "warehouse")

    loaded = bootcamps.load_bootcamps(spark, full, target=target)
    assert loaded.count() == table.num_rows
    assert bootcamps.load_bootcamps(spark, empty, target=target).count() == 0
    assert any("keeps its current version" in r.getMessage() for r in caplog.records)
    assert read_table(spark, target).count() == table.num_rows
    assert bootcamps.load_bootcamps(spark, full, target=target).count() == table.num_rows


def test_application_table_types(spark, data_root, scratch_dir):
    table = applications.load_applications(spark, os.path.join(data_root, "sf0.001"),
                                           target=os.path.join(scratch_dir, "apps"))
    types = dict(table.dtypes)
    assert len(table.columns) == 46 and table.columns[0] == "dataNascimento"
    assert types["dataNascimento"] == types["dataExpedicao"] == types["dataInscricao"] == "date"
    assert types["mediaTesteLogico"] == types["mediaTesteTecnico"] == types["notaDinamica"] == "double"
    assert types["laudo"] == types["colaboradorParceira"] == "boolean"
    assert types["dataAssinaturaDistrato"] == "timestamp_ntz"
    assert {t for c, t in types.items()} <= {"string", "date", "double", "boolean", "timestamp_ntz"}


def test_merge_jobs_are_idempotent_and_update(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.01")
    target = os.path.join(scratch_dir, "students")
    first = normalized(tuple(r) for r in students.merge_students_latest(spark, source, target=target).collect())
    again = normalized(tuple(r) for r in students.merge_students_latest(spark, source, target=target).collect())
    assert first == again and len(first) > 0

    # A later load with one changed student (made-up name) updates that key only.
    table = pq.read_table(os.path.join(source, "student_docs.parquet")).to_pandas()
    newest = table.sort_values("_id").iloc[-1]
    doc = json.loads(newest["doc"])
    doc["nome"] = "Nome Trocado Para o Teste"
    update_dir = os.path.join(scratch_dir, "update")
    os.makedirs(update_dir)
    changed = table[table._id == newest["_id"]].assign(doc=json.dumps(doc, ensure_ascii=False))
    pq.write_table(pa.Table.from_pandas(changed, preserve_index=False), os.path.join(update_dir, "student_docs.parquet"))
    merged = {r.IdEstudante: r.nome for r in students.merge_students_latest(spark, update_dir, target=target).collect()}
    assert len(merged) == len(first)
    assert merged[doc["IdEstudante"]] == "Nome Trocado Para o Teste"


def test_quarantine_tables_hold_the_offending_documents(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "odd")
    location = os.path.join(scratch_dir, "quarantine")
    checked = grades.conform_grade_types(spark, source, quarantine=location)
    flagged = {r._id for r in checked.where(F.size("bad_fields") > 0).collect()}
    stored = read_table(spark, location)
    assert flagged and {r._id for r in stored.collect()} == flagged
    assert "doc" in stored.columns


# A made-up line: each header's raw value and what the application table holds for it.
LINE = {
    "data_de_nascimento": ("5/11/1990", None), "pcd": ("Sim", "Sim"), "cid": ("undefined", None), "deficiencia": ("NA", None),
    "laudo": (" True ", True), "genero": ("Feminino", "Feminino"), "esta_empregado": ("\tSIM ", "Sim"),
    "orientacao_sexual": ("x1", "x1"), "pronome": ("ela", "ela"), "identidade_de_genero": ("x2", "x2"), "estado_civil": ("x3", "x3"),
    "etnia": ("x4", "x4"), "orgao_expedidor": ("ssp/sp", "SSP/SP"), "data_da_expedicao": ("03/02/2025", dt.date(2025, 2, 3)),
    "nome_da_mae": ("MARIA da silva", "MARIA da silva"), "cep": ("1310100", "01310100"), "uf": ("SP", "SP"),
    "cidade": ("são PAULO", "São Paulo"), "bairro": ("bela vista", "Bela Vista"), "logradouro": ("RUA DOIS", "Rua Dois"),
    "numero": ("12", "12"), "pais": (" BRAZIL ", "Brasil"), "ong": ("x5", "x5"), "escolaridade": ("x6", "x6"),
    "area_de_formacao": ("x7", "x7"), "curso_de_formacao": ("direito", "Direito"), "conhecimento_em_ingles": ("x8", "x8"),
    "pergunta_especifica": ("Por que?", "Por que?"), "data_da_inscricao": ("01/10/25 10:00", dt.date(1925, 10, 1)),
    "etapa": ("Dinâmica", "Dinâmica"), "media_teste_logico": ("7.5", 7.5), "resultado_teste_logico": ("x9", "x9"),
    "media_teste_tecnico": ("7,5", None), "resultado_teste_tecnico": ("y1", "y1"), "resultado_do_video": ("y2", "y2"),
    "nota_da_dinamica": ("10", 10.0), "status_da_inscricao": ("aprovado", "Aprovado"), "status_do_contrato": ("assinado", "assinado"),
    "data_assinatura_distrato": ("05/09/2024, 14:03:09", dt.datetime(2024, 9, 5, 14, 3, 9)), "colaborador_parceira": ("talvez", None),
    "chapa_parceira": ("y3", "Y3"), "lideranca_parceira": ("y4", "Y4"), "email_responsavel_parceira": ("a@example.org", "a@example.org"),
    "nome2": ("JOÃO souza", "João Souza"), "cpf2": ("00011122233", "00011122233"), "email2": ("B@example.org", "B@example.org"),
}


def test_application_table_values(spark, scratch_dir):
    """Every column of a line, with its own header's value and no other's; export b's lines
    have no mother's name, and a repeated line is loaded once."""
    raw = {h: v for h, (v, _) in LINE.items()}
    for name, header in (("a", None), ("b", "nome_da_mae")):
        lines = [{"linha": str(i), **{h: v for h, v in raw.items() if h != header}} for i in range(2)]
        pq.write_table(pa.Table.from_pylist(lines), os.path.join(scratch_dir, f"applicant_export_{name}.parquet"))
    rows = applications.load_applications(spark, scratch_dir, target=os.path.join(scratch_dir, "table"), max_year=2025).collect()
    expected = {APPLICANT_RENAMES[h]: v for h, (_, v) in LINE.items()}
    own, without_mother = sorted((r.asDict() for r in rows), key=lambda r: r["nomeMae"] is None)
    assert {c: (own[c], v) for c, v in expected.items() if own[c] != v} == {}
    assert own | {"nomeMae": None} == without_mother
    assert {r.dataExpedicao for r in applications.load_applications(spark, scratch_dir, target=os.path.join(scratch_dir, "old")).collect()} == {None}

"""Applicant exports read from CSV match the Parquet tables after alignment."""

import os

from crosscheck import normalized

from recordsmith.functions.rules import APPLICANT_HEADERS
from recordsmith.sources import exports


def test_snake_case_header():
    assert exports.snake_case_header("Está empregado?") == "esta_empregado"
    assert exports.snake_case_header("Data da Inscrição") == "data_da_inscricao"
    assert exports.snake_case_header("Nome da Mãe") == "nome_da_mae"


def test_csv_export_round_trip(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "odd")
    frames_parquet, frames_csv = [], []
    for label, name in exports.EXPORTS:
        table = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        path = os.path.join(scratch_dir, name)
        # The first header is deliberately unrelated: the reader takes the first column by position.
        (table.withColumnRenamed("linha", "Unnamed: 0").coalesce(1).write.option("header", True)
         .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
        frames_parquet.append((label, table))
        frames_csv.append((label, exports.read_export_csv(spark, path)))
    want = exports.align_exports(frames_parquet)
    got = exports.align_exports(frames_csv)
    assert got.columns == ["export", "linha", *APPLICANT_HEADERS]
    # Spark's CSV writer stores empty text as an empty field, which reads back as null,
    # the same as the exports' own convention for empty fields.
    assert normalized(tuple(r) for r in got.collect()) == normalized(
        tuple(None if v == "" else v for v in r) for r in want.collect())

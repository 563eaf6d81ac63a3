"""Statuses of education records across their document versions."""

import json
import os

from recordsmith.plans import education


def test_statuses_in_insert_order(spark, scratch_dir):
    statuses = [("a", "cursando"), ("a", " CURSANDO "), ("a", None), ("a", "NA"), ("a", "nÃ£o concluÃ\xaddo"), ("a", "Não Concluído"),
                ("a", 7), ("a", "Cursando"), ("b", " "), ("c", "日本 ativo"), (None, "perdido")]
    rows = [(f"{i:024x}", json.dumps({"IdFormacao": k, "status": s})) for i, (k, s) in enumerate(statuses)]
    spark.createDataFrame(rows[::-1], "_id string, doc string").write.parquet(os.path.join(scratch_dir, "education_docs.parquet"))
    got = {r.IdFormacao: r.statuses for r in education.education_status_transitions(spark, scratch_dir).collect()}
    assert got == {"a": ["Cursando", "Não Concluído", "Cursando"], "b": [], "c": ["日本 Ativo"]}

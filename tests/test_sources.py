"""Document sources: JSON lines and the typed flattening of the JSON column."""

import os

from recordsmith.sources import documents


def test_read_documents_from_json_lines(spark, scratch_dir):
    # Documents made up for the test, with both object-id spellings and odd values.
    path = os.path.join(scratch_dir, "docs.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"_id": {"$oid": "65babea60100000000000000"}, "nota": 9.0, "curso": ["a", ["b"]]}\n')
        f.write('{"_id": "65babea60100000000000001", "nota": "7,5", "curso": null}\n')
        f.write("\n")
    docs = documents.read_documents(spark, path)
    fields = documents.document_fields(docs, ["nota", "curso", "missing"], typed=["nota", "curso"])
    rows = {r["_id"]: r for r in fields.collect()}
    first, second = rows["65babea60100000000000000"], rows["65babea60100000000000001"]
    assert (first["nota"], first["nota__json_type"]) == ("9.0", "number")
    assert (first["curso"], first["curso__json_type"]) == ('["a",["b"]]', "array")
    assert (second["nota"], second["nota__json_type"]) == ("7,5", "string")
    assert (second["curso"], second["curso__json_type"]) == (None, "null")
    assert first["missing"] is None and len(rows) == 2


def test_document_fields_are_case_sensitive_and_keep_json_text(spark):
    df = spark.createDataFrame([("x", '{"Nome": "A", "n": 2.0, "t": true, "o": {"k": 1}, "s": " b "}'),
                                ("y", '{"nome": "c"}')], "_id string, doc string")
    rows = {r["_id"]: r for r in documents.document_fields(df, ["nome", "n", "t", "o", "s"]).collect()}
    x = rows["x"]
    assert (x["nome"], x["n"], x["t"], x["o"], x["s"]) == (None, "2.0", "true", '{"k":1}', " b ")
    assert rows["y"]["nome"] == "c"

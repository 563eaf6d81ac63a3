"""Erase what is held on people who ask for it."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.plans.students import normalized_cpf
from recordsmith.session import default_location, ensure_checkpoint_dir
from recordsmith.sinks.tables import merge_table, read_table, replace_table
from recordsmith.sources.documents import ID, document_fields, json_type_column, read_collection
from recordsmith.sources.exports import EXPORTS, ROW_NUMBER

# The field by which students name a document of each of these collections.
REFERENCES = {"grade_docs": "IdNotas", "education_docs": "IdFormacao"}
#: Students come last: they tell whose the other documents are, so a repeat still finds those.
TABLES = [*[name for _, name in EXPORTS], *REFERENCES, "student_docs"]
ACCOUNT = "removed_rows"


def tax_ids(people: DataFrame, column: str) -> DataFrame:
    """Distinct tax ids of a text column as `cpf`, digits only; others than 11 digits are left out."""
    return people.select(normalized_cpf(F.col(column), F.lit("string")).alias("cpf")).where("cpf IS NOT NULL").dropDuplicates()


def _row_id(rows: DataFrame) -> Column:
    return F.col(ROW_NUMBER if ROW_NUMBER in rows.columns else ID).cast("string")


def _marked(rows: DataFrame, key: str, found: DataFrame) -> DataFrame:
    """`rows` with the column `erased`: whether their `key` is in that column of `found`, which
    has each text once.

    Rows without a key would all meet in one task of the join, so they get keys of their own,
    which match nothing. It is a merge join: if Spark turned to a broadcast once the rows are
    shuffled, each task would read all that came from one or more files."""
    text = F.concat(F.lit("key "), F.col(key))
    wanted = found.select(text.alias("wanted"), F.lit(True).alias("is_wanted")).hint("merge")
    joined = rows.join(wanted, F.coalesce(text, F.concat(F.lit("row "), _row_id(rows))) == F.col("wanted"), "left")
    return joined.withColumn("erased", F.coalesce("is_wanted", F.lit(False))).drop("wanted", "is_wanted")


def marked_rows(tables: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """Each of the tables with a column `erased` that says which rows have to go.

    Those are the requested people's student documents, with all others of the same
    `IdEstudante`; the grade and education documents that only such documents name; and the
    requested people's lines in the exports. `requests` has tax ids as text in `cpf`.
    """
    asked = tax_ids(requests, "cpf")
    docs = tables["student_docs"]
    fields = document_fields(docs, ["IdEstudante", "cpf", *REFERENCES.values()], typed=["cpf"], keep=docs.columns)
    # Whose a document is: the student's or, if it names none, that of the tax id.
    person = F.coalesce(F.concat(F.lit("student "), "IdEstudante"), F.concat(F.lit("tax id "), "cpf"))
    known = fields.withColumn("cpf", normalized_cpf(F.col("cpf"), F.col(json_type_column("cpf")))).withColumn("person", person)
    people = known.select("cpf", "person").join(asked, "cpf", "left_semi").select("person").dropDuplicates().checkpoint()
    students = _marked(known, "person", people)

    named = F.array(*[F.struct(F.lit(name).alias("table_name"), F.col(field).alias("named")) for name, field in REFERENCES.items()])
    only_theirs = (students.select("erased", F.inline(named)).where("named IS NOT NULL").groupBy("table_name", "named")
                   .agg(F.bool_and("erased").alias("erased")).where("erased").checkpoint())
    marked = {"student_docs": students.select(*docs.columns, "erased")}
    for name, field in REFERENCES.items():
        keyed = document_fields(tables[name], [field], keep=tables[name].columns).withColumnRenamed(field, "named")
        found = _marked(keyed, "named", only_theirs.where(F.col("table_name") == name))
        marked[name] = found.select(*tables[name].columns, "erased")
    for _, name in EXPORTS:
        lines = tables[name].withColumn("cpf", normalized_cpf(F.col("cpf2"), F.lit("string")))
        marked[name] = _marked(lines, "cpf", asked).select(*tables[name].columns, "erased")
    return marked


def erase_people(spark: SparkSession, tables_dir: str, requests: DataFrame, target: str | None = None) -> DataFrame:
    """Write the collections and exports without the people whose tax ids `requests` lists, and
    return the rows removed by this run (`table_name`, `row_id`).

    The tables under `target` are the current ones and start as those in `tables_dir`. All removed
    rows are first noted in the table `removed_rows` there, by their ids alone. Then one table after
    the other is replaced, so a run that fails leaves whole tables, and a repeat removes what is
    left. Folders of earlier versions and `tables_dir` itself still hold the people: delete them
    afterwards.
    """
    ensure_checkpoint_dir(spark)
    place = target or default_location(spark, "warehouse", "people", tables_dir)
    current = {}
    for name in TABLES:
        stored = read_table(spark, os.path.join(place, name))
        current[name] = read_collection(spark, tables_dir, name) if stored is None else stored
    marked = marked_rows(current, requests)
    removed = reduce(DataFrame.unionByName, [
        rows.where("erased").select(F.lit(name).alias("table_name"), _row_id(rows).alias("row_id"))
        for name, rows in marked.items()]).checkpoint()
    merge_table(removed.dropDuplicates(), os.path.join(place, ACCOUNT), ["table_name", "row_id"])
    for name in TABLES:
        replace_table(marked[name].where("NOT erased").drop("erased"), os.path.join(place, name), skip_empty=False)
    return removed

"""Student jobs over the `student_docs` collection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordsmith.functions import dates, text, values
from recordsmith.functions.rules import STUDENT_SCHEMA, field_names, field_types
from recordsmith.plans import sql_fragments as sql
from recordsmith.plans.education import latest_documents
from recordsmith.session import default_location, use_utc
from recordsmith.sinks.tables import merge_table, refresh_from_source, replace_table
from recordsmith.sources.documents import document_fields, json_type_column, read_collection

COLLECTION = "student_docs"
FIELDS = field_names(STUDENT_SCHEMA)
TYPES = field_types(STUDENT_SCHEMA)
TAX_ID_FIELDS = ["cpf", "cep"]


def parse_student_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every student document flattened to `_id` and the 35 declared fields as text."""
    return document_fields(read_collection(spark, tables_dir, COLLECTION), FIELDS)


def _strip_text(field: str) -> Column:
    return F.when(F.col(json_type_column(field)) == "string", text.strip_chars(F.col(field), ".-")) \
        .otherwise(F.col(field))


def strip_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax id and postcode of each document without `.` and `-`; JSON numbers keep
    their text."""
    docs = read_collection(spark, tables_dir, COLLECTION)
    f = document_fields(docs, TAX_ID_FIELDS, typed=TAX_ID_FIELDS)
    return f.select("_id", *[_strip_text(n).alias(n) for n in TAX_ID_FIELDS])


def warehouse_rows(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw documents -> the columns `keep`, then the typed 35-column student table: bare
    tax id and postcode, whole-number children count, lenient birth timestamp."""
    f = document_fields(docs, FIELDS, keep=keep)
    cols = [F.col(k) for k in keep]
    for name in FIELDS:
        c = F.col(name)
        if name in TAX_ID_FIELDS:
            c = text.strip_chars(c, ".-")
        elif name == "filhos":
            c = values.whole_number(c)
        elif name == "dataNascimento":
            c = dates.parse_lenient_timestamp(c)
        cols.append(c.alias(name))
    return f.select(*cols)


def conform_student_types(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Per document, the typed fields whose value cannot take the declared type;
    documents with at least one are written to a quarantine table."""
    docs = read_collection(spark, tables_dir, COLLECTION)
    typed = [n for n in FIELDS if TYPES[n] != "STRING"]
    checked = document_fields(docs, typed, keep=("_id", "doc")).select(
        "_id", "doc", bad_fields(typed).alias("bad_fields"))
    replace_table(checked.where(F.size("bad_fields") > 0),
                  quarantine or default_location(spark, "quarantine", "students", tables_dir), skip_empty=False)
    return checked.select("_id", "bad_fields")


def bad_fields(names: list[str]) -> Column:
    """Names of typed fields holding a present, non-empty value that does not convert."""
    def present(name: str) -> Column:
        return F.col(name).isNotNull() & (F.col(name) != "")

    checks = []
    for name in names:
        if name == "filhos":
            checks.append(F.when(present(name) & values.whole_number(F.col(name)).isNull(), F.lit(name)))
        elif name == "dataNascimento":
            checks.append(F.when(present(name) & dates.parse_lenient_timestamp(F.col(name)).isNull(),
                                 F.lit(name)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def load_students(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Daily full reload of the warehouse student table; an empty collection loads
    nothing and keeps the previous table."""
    use_utc(spark)
    docs = read_collection(spark, tables_dir, COLLECTION)
    location = target or default_location(spark, "warehouse", "students", tables_dir)
    return refresh_from_source(docs, warehouse_rows(docs), location)


def merge_students_latest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the latest version of each student into the warehouse table by
    `IdEstudante`; rerunning on the same input changes nothing."""
    use_utc(spark)
    docs = read_collection(spark, tables_dir, COLLECTION)
    rows = warehouse_rows(latest_documents(docs, "IdEstudante"))
    location = target or default_location(spark, "warehouse", "students_latest", tables_dir)
    return merge_table(rows, location, ["IdEstudante"])


def student_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each student with the time for which it was valid.

    A document starts a version when any cleaned column differs from the student's document
    before it, so copies start none and a return to earlier values does. `valid_from` is the
    insert time in the document's id, `valid_to` that of the next version (null: current),
    and `changed_columns` says what is new.
    """
    use_utc(spark)
    docs = read_collection(spark, tables_dir, COLLECTION)
    rows = warehouse_rows(docs, keep=("_id",)).where(F.col("IdEstudante").isNotNull())
    versions = Window.partitionBy("IdEstudante").orderBy("_id")
    before = F.lag(F.struct(*FIELDS)).over(versions)
    changed = F.filter(F.array(*[F.when(~F.col(n).eqNullSafe(F.col("before")[n]), F.lit(n)) for n in FIELDS]),
                       lambda name: name.isNotNull())
    started = (rows.withColumn("before", before)
               .withColumn("changed_columns", F.when(F.col("before").isNotNull(), changed)
                           .otherwise(F.array().cast("array<string>")))
               .where(F.col("before").isNull() | (F.size("changed_columns") > 0)))
    inserted = F.timestamp_seconds(F.conv(F.substring("_id", 1, 8), 16, 10).cast("long"))
    return started.select(*FIELDS, F.row_number().over(versions).cast("long").alias("version"),
                          inserted.alias("valid_from"), F.lead(inserted).over(versions).alias("valid_to"),
                          "changed_columns")


def normalized_cpf(value: Column, kind: Column) -> Column:
    """Tax id as 11 digits: text keeps its digits; a JSON number is left-padded with
    zeros to 11; anything without exactly 11 digits then gives null."""
    digits = F.when(kind == "string", text.digits_only(value)).when(
        kind == "number", F.when(value.rlike(r"^[0-9]+\z") & (F.length(value) < 11),
                                 F.lpad(value, 11, "0")).otherwise(value))
    return F.when(digits.rlike(r"^[0-9]{11}$"), digits)


def student_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (`cpf`, `IdEstudante`) of all student documents that have both."""
    docs = read_collection(spark, tables_dir, COLLECTION)
    f = document_fields(docs, ["IdEstudante", "cpf"], typed=["cpf"])
    return (f.select(normalized_cpf(F.col("cpf"), F.col(json_type_column("cpf"))).alias("cpf"), "IdEstudante")
            .where(F.col("cpf").isNotNull() & F.col("IdEstudante").isNotNull())
            .dropDuplicates())


def duplicate_students_by_cpf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised tax ids carried by two or more distinct student ids, with those ids.

    The (cpf, student) pairs are made distinct first, so repeated documents of one
    student never count. Students per tax id are then counted with a partial
    aggregate, and id lists are built only for the tax ids shared by two or more
    students (a semi join with that small set), not for every tax id.
    """
    pairs = student_tax_ids(spark, tables_dir)
    shared = (pairs.groupBy("cpf").agg(F.count(F.lit(1)).alias("students"))
              .where(F.col("students") >= 2))
    ids = (pairs.join(shared.select("cpf"), "cpf", "left_semi")
           .groupBy("cpf").agg(F.array_sort(F.collect_list("IdEstudante")).alias("student_ids")))
    return shared.join(ids, "cpf").select("cpf", "students", "student_ids")


# DuckDB cross-check SQL for the jobs above, over the collections registered as views.

def _field(name: str) -> str:
    return sql.json_text("doc", name)


PARSED_STUDENTS_SQL = "SELECT _id, " + ", ".join(f"{_field(n)} AS {n}" for n in FIELDS) + " FROM student_docs"

STRIPPED_TAX_IDS_SQL = "SELECT _id, " + ", ".join(
    f"CASE WHEN {sql.json_kind('doc', n)} = 'VARCHAR' THEN replace(replace({_field(n)}, '.', ''), '-', '') "
    f"ELSE {_field(n)} END AS {n}" for n in TAX_ID_FIELDS) + " FROM student_docs"


def _student_columns() -> str:
    cols = []
    for n in FIELDS:
        c = _field(n)
        if n in TAX_ID_FIELDS:
            c = f"replace(replace({c}, '.', ''), '-', '')"
        elif n == "filhos":
            c = sql.whole_number(c)
        elif n == "dataNascimento":
            c = sql.lenient_timestamp(c)
        cols.append(f"{c} AS {n}")
    return ", ".join(cols)


LOADED_STUDENTS_SQL = f"SELECT {_student_columns()} FROM student_docs"

_VERSION = f"ROW({', '.join(FIELDS)})"
STUDENT_HISTORY_SQL = (
    f"WITH d AS (SELECT _id, {_student_columns()} FROM student_docs), "
    f"p AS (SELECT *, lag({_VERSION}) OVER w AS b, row_number() OVER w AS nth FROM d WHERE IdEstudante IS NOT NULL "
    "WINDOW w AS (PARTITION BY IdEstudante ORDER BY _id)), "
    f"v AS (SELECT *, CAST(to_timestamp(CAST('0x' || _id[1:8] AS BIGINT)) AS TIMESTAMP) AS since FROM p "
    f"WHERE nth = 1 OR b IS DISTINCT FROM {_VERSION}) "
    f"SELECT {', '.join(FIELDS)}, row_number() OVER w AS version, since AS valid_from, lead(since) OVER w AS valid_to, "
    "CASE WHEN nth = 1 THEN [] ELSE list_filter(["
    + ", ".join(f"CASE WHEN {n} IS DISTINCT FROM b[{i + 1}] THEN '{n}' END" for i, n in enumerate(FIELDS))
    + "], lambda x: x IS NOT NULL) END AS changed_columns FROM v WINDOW w AS (PARTITION BY IdEstudante ORDER BY _id)")

LATEST_STUDENTS_SQL = f"SELECT {_student_columns()} FROM {sql.latest('student_docs', 'IdEstudante')}"


def _bad(n: str, converted: str) -> str:
    return f"CASE WHEN {_field(n)} IS NOT NULL AND {_field(n)} <> '' AND {converted} IS NULL THEN '{n}' END"


STUDENT_TYPE_PROBLEMS_SQL = (
    "SELECT _id, list_filter([" + _bad("filhos", sql.whole_number(_field("filhos"))) + ", "
    + _bad("dataNascimento", sql.lenient_timestamp(_field("dataNascimento")))
    + "], lambda x: x IS NOT NULL) AS bad_fields FROM student_docs")

_CPF_KIND = sql.json_kind("doc", "cpf")
_CPF = (f"(CASE WHEN {_CPF_KIND} = 'VARCHAR' THEN regexp_replace({_field('cpf')}, '[^0-9]', '', 'g') "
        f"WHEN {sql.json_kind_name(_CPF_KIND)} = 'number' THEN (CASE WHEN regexp_matches({_field('cpf')}, '^[0-9]+$') "
        f"AND length({_field('cpf')}) < 11 THEN lpad({_field('cpf')}, 11, '0') ELSE {_field('cpf')} END) END)")
STUDENT_TAX_IDS_SQL = f"SELECT {_CPF} AS cpf, {_field('IdEstudante')} AS id FROM student_docs"
SHARED_TAX_IDS_SQL = (
    f"SELECT cpf, count(DISTINCT id) AS students, list(DISTINCT id ORDER BY id) AS student_ids FROM "
    f"({STUDENT_TAX_IDS_SQL}) "
    "WHERE regexp_matches(cpf, '^[0-9]{11}$') AND id IS NOT NULL GROUP BY cpf HAVING count(DISTINCT id) >= 2")

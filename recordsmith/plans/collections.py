"""Jobs that look across the four document collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.functions import dates, values
from recordsmith.plans import education, grades
from recordsmith.plans import sql_fragments as sql
from recordsmith.plans.education import latest_fields
from recordsmith.session import use_utc
from recordsmith.sources.documents import (
    COLLECTIONS,
    document_fields,
    json_type,
    json_type_column,
    mark_numbers,
    read_collection,
)

# Date fields read with the lenient rule, per collection.
DATE_FIELDS = [
    ("student_docs", "dataNascimento"),
    ("grade_docs", "dataInscricao"),
    ("education_docs", "dataInicio"),
    ("education_docs", "dataTermino"),
]

# Student references and the collection whose documents carry the referenced id.
REFERENCES = [("IdBootcamp", "bootcamp_docs"), ("IdNotas", "grade_docs"), ("IdFormacao", "education_docs")]


def _all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = [read_collection(spark, tables_dir, name).select(F.lit(name).alias("collection"), "_id", "doc")
              for name in COLLECTIONS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


_VARIANT_MAP = T.MapType(T.StringType(), T.VariantType())


def document_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection, top-level field and JSON type: how many documents carry it."""
    docs = _all_documents(spark, tables_dir)
    entries = docs.select("collection", F.explode(F.from_json("doc", _VARIANT_MAP)).alias("field", "value"))
    return (entries.select("collection", "field", json_type(F.col("value")).alias("json_type"))
            .groupBy("collection", "field", "json_type").agg(F.count(F.lit(1)).alias("documents")))


def content_key(doc: str = "doc"):
    """A key equal for two JSON objects exactly when they hold the same field names
    with equal values, whatever the key order or spacing at any depth.

    A VARIANT writes its keys in order. Numbers are marked texts in it, so `1`, `1.0` and
    `"1"` differ, and a null field differs from an absent one. The result is hashed with
    SHA-256. Text that is no valid object stands for itself.
    """
    marked = mark_numbers(F.col(doc))
    return F.sha2(F.coalesce(F.to_json(F.try_parse_json(marked)), marked), 256)


def dedupe_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection and distinct content: the first inserted `_id` and the number of
    documents sharing that content (1 when unique).

    Grouping is on a fixed-size content hash rather than the document text, so the
    shuffle carries 32 bytes per document after map-side partial aggregation, and the
    smallest id is kept as an exact fixed-width number so that the aggregate is a
    hash aggregate.
    """
    docs = _all_documents(spark, tables_dir)
    return (docs.select("collection", dates.object_id_number("_id").alias("id_number"),
                        content_key().alias("content"))
            .groupBy("collection", "content")
            .agg(F.min("id_number").alias("first_number"), F.count(F.lit(1)).alias("copies"))
            .select("collection", dates.object_id_text("first_number").alias("first_id"), "copies"))


def parse_document_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text date field of the student, grade and education documents with its
    lenient reading and the reading's ISO text."""
    use_utc(spark)
    parts = []
    for collection in dict.fromkeys(c for c, _ in DATE_FIELDS):
        names = [f for c, f in DATE_FIELDS if c == collection]
        f = document_fields(read_collection(spark, tables_dir, collection), names, typed=names)
        per_field = F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("raw"),
                                       F.col(json_type_column(n)).alias("kind")) for n in names])
        parts.append(f.select(F.lit(collection).alias("collection"), "_id", F.inline(per_field)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    parsed = dates.parse_lenient_timestamp(F.col("raw"))
    return (out.where(F.col("kind") == "string")
            .select("collection", "_id", "field", "raw", parsed.alias("parsed"))
            .withColumn("iso_text", dates.format_iso(F.col("parsed"))))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (student, reference field, value) whose value no document of the
    referenced collection carries in a field of the same name."""
    students = document_fields(read_collection(spark, tables_dir, "student_docs"),
                               ["IdEstudante"] + [r for r, _ in REFERENCES], keep=())
    refs = F.array(*[F.struct(F.lit(r).alias("ref"), F.col(r).alias("ref_value")) for r, _ in REFERENCES])
    wanted = (students.select("IdEstudante", F.inline(refs))
              .where(F.col("ref_value").isNotNull()).dropDuplicates())
    carried = None
    for ref, collection in REFERENCES:
        ids = (document_fields(read_collection(spark, tables_dir, collection), [ref], keep=())
               .select(F.lit(ref).alias("ref"), F.col(ref).alias("ref_value"))
               .where(F.col("ref_value").isNotNull()))
        carried = ids if carried is None else carried.unionByName(ids)
    return wanted.join(carried.dropDuplicates(), ["ref", "ref_value"], "left_anti") \
        .select("IdEstudante", "ref", "ref_value")


def _latest(spark: SparkSession, tables_dir: str, collection: str, key: str, fields: list[str],
            typed: list[str] | None = None) -> DataFrame:
    return latest_fields(read_collection(spark, tables_dir, collection), key, fields, typed or [])


def student_star_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per student (latest document) joined with the latest bootcamp, grade
    sheet and education record it names; unmatched sides stay null.

    The dimension sides are reduced to one row per id before the joins, so each join
    is many-to-one. The bootcamp side is a small catalogue: adaptive execution turns
    that join into a broadcast once the reduced side's measured size is under the
    broadcast threshold, which also keeps the heavily shared bootcamp id from
    concentrating in one task.
    """
    students = _latest(spark, tables_dir, "student_docs", "IdEstudante", ["nome", "IdBootcamp", "IdNotas", "IdFormacao"])
    camps = (_latest(spark, tables_dir, "bootcamp_docs", "IdBootcamp", ["bootcampNome"])
             .withColumnRenamed("IdBootcamp", "__b"))
    sheets = _latest(spark, tables_dir, "grade_docs", "IdNotas", ["disciplina", "nota"], ["nota"])
    sheets = sheets.select(F.col("IdNotas").alias("__g"), "disciplina",
                           grades.grade_value(F.col("nota"), F.col(json_type_column("nota"))).alias("nota"))
    edu = _latest(spark, tables_dir, "education_docs", "IdFormacao", ["curso", "instituicao"])
    edu = edu.select(F.col("IdFormacao").alias("__e"),
                     *[education.clean_label(values.null_tokens(F.col(c))).alias(c)
                       for c in ("curso", "instituicao")])
    joined = (students
              .join(camps, students["IdBootcamp"] == camps["__b"], "left")
              .join(sheets, students["IdNotas"] == sheets["__g"], "left")
              .join(edu, students["IdFormacao"] == edu["__e"], "left"))
    return joined.select("IdEstudante", "nome", "IdBootcamp", "bootcampNome", "IdNotas", "nota",
                         "disciplina", "IdFormacao", "curso", "instituicao")


def students_per_bootcamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students per bootcamp id (latest document of each student), null and unknown
    ids included. The count is a partial aggregate, so the bootcamp holding a tenth of
    all students is summed on every partition before the shuffle."""
    students = _latest(spark, tables_dir, "student_docs", "IdEstudante", ["IdBootcamp"])
    return students.groupBy("IdBootcamp").agg(F.count(F.lit(1)).alias("students"))


# DuckDB cross-check SQL for the jobs above, over the collections registered as views.

def _field(name: str, doc: str = "doc") -> str:
    return sql.json_text(doc, name)


_ALL_DOCUMENTS = " UNION ALL ".join(f"SELECT '{c}' AS collection, _id, doc FROM {c}" for c in COLLECTIONS)
_KEY_PATH = "'$.\"' || k || '\"'"

FIELD_COVERAGE_SQL = (
    f"SELECT collection, k AS field, {sql.json_kind_name(f'json_type(doc, {_KEY_PATH})')} AS json_type, "
    f"count(*) AS documents FROM (SELECT collection, doc, unnest(json_keys(doc)) AS k FROM ({_ALL_DOCUMENTS})) "
    "GROUP BY ALL")

_ENTRY = (f"k || chr(1) || {sql.json_kind_name(f'json_type(doc, {_KEY_PATH})')} || chr(1) || "
          f"coalesce(json_extract_string(doc, {_KEY_PATH}), chr(2))")
DOCUMENT_COPIES_SQL = (
    "SELECT collection, min(_id) AS first_id, count(*) AS copies FROM "
    f"(SELECT collection, _id, array_to_string(list_sort(list_transform(json_keys(doc), lambda k: {_ENTRY})), "
    f"chr(3)) AS content FROM ({_ALL_DOCUMENTS})) GROUP BY collection, content")

DOCUMENT_DATES_SQL = " UNION ALL ".join(
    f"SELECT collection, _id, field, raw, parsed, strftime(parsed, '%Y-%m-%d %H:%M:%S') AS iso_text FROM "
    f"(SELECT '{c}' AS collection, _id, '{f}' AS field, {_field(f)} AS raw, "
    f"{sql.lenient_timestamp(_field(f))} AS parsed FROM {c} WHERE {sql.json_kind('doc', f)} = 'VARCHAR')"
    for c, f in DATE_FIELDS)

_WANTED = " UNION ".join(
    f"SELECT {_field('IdEstudante')} AS IdEstudante, '{r}' AS ref, {_field(r)} AS ref_value FROM student_docs"
    for r, _ in REFERENCES)
_CARRIED = " UNION ALL ".join(f"SELECT '{r}' AS ref, {_field(r)} AS v FROM {c}" for r, c in REFERENCES)
ORPHAN_REFERENCES_SQL = (
    f"SELECT IdEstudante, ref, ref_value FROM ({_WANTED}) w WHERE ref_value IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM ({_CARRIED}) c WHERE c.ref = w.ref AND c.v = w.ref_value)")

STAR_VIEW_SQL = (
    "WITH s AS (SELECT " + ", ".join(f"{_field(n)} AS {n}" for n in
                                     ["IdEstudante", "nome", "IdBootcamp", "IdNotas", "IdFormacao"])
    + f" FROM {sql.latest('student_docs', 'IdEstudante')}), "
    f"b AS (SELECT {_field('IdBootcamp')} AS b_id, {_field('bootcampNome')} AS bootcampNome "
    f"FROM {sql.latest('bootcamp_docs', 'IdBootcamp')}), "
    f"g AS (SELECT {_field('IdNotas')} AS g_id, {sql.grade(_field('nota'), sql.json_kind('doc', 'nota'))} AS nota, "
    f"{_field('disciplina')} AS disciplina FROM {sql.latest('grade_docs', 'IdNotas')}), "
    f"e AS (SELECT {_field('IdFormacao')} AS e_id, "
    f"{sql.clean_label(sql.null_token(_field('curso')))} AS curso, "
    f"{sql.clean_label(sql.null_token(_field('instituicao')))} AS instituicao "
    f"FROM {sql.latest('education_docs', 'IdFormacao')}) "
    "SELECT s.IdEstudante, s.nome, s.IdBootcamp, b.bootcampNome, s.IdNotas, g.nota, g.disciplina, "
    "s.IdFormacao, e.curso, e.instituicao FROM s LEFT JOIN b ON s.IdBootcamp = b.b_id "
    "LEFT JOIN g ON s.IdNotas = g.g_id LEFT JOIN e ON s.IdFormacao = e.e_id")

STUDENTS_PER_BOOTCAMP_SQL = (
    f"SELECT {_field('IdBootcamp')} AS IdBootcamp, count(*) AS students "
    f"FROM {sql.latest('student_docs', 'IdEstudante')} GROUP BY 1")

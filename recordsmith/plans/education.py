"""Education-history jobs over the `education_docs` collection.

Two loads exist side by side: the warehouse load (CSV null tokens nulled, lenient
timestamps, ambiguous slash dates read month first) and the relational load (no
null-token step, lists become the not-informed label, dates read day first).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordsmith.functions import dates, text, values
from recordsmith.functions.rules import (
    EDUCATION_LABELS,
    EDUCATION_SCHEMA,
    NOT_INFORMED,
    field_names,
)
from recordsmith.operators.latest import latest_by_key
from recordsmith.plans import sql_fragments as sql
from recordsmith.session import default_location, ensure_checkpoint_dir, use_utc
from recordsmith.sinks.tables import (
    append_jdbc,
    append_table,
    export_csv,
    merge_table,
    read_csv_export,
    refresh_from_source,
)
from recordsmith.sources.documents import (
    document_fields,
    json_field,
    json_type_column,
    read_collection,
)

COLLECTION = "education_docs"
FIELDS = field_names(EDUCATION_SCHEMA)
DATE_FIELDS = ["dataInicio", "dataTermino"]


def clean_label(c: Column) -> Column:
    """Repair garbled text, title-case, then label a missing value as not informed."""
    return values.fill_missing(text.title_case(text.repair_mojibake(c)), NOT_INFORMED)


def _not_text_to_null(field: str) -> Column:
    return F.when(F.col(json_type_column(field)) != "array", F.col(field))


def _labels(spark: SparkSession, tables_dir: str, label: callable, typed: bool) -> DataFrame:
    docs = read_collection(spark, tables_dir, COLLECTION)
    fields = document_fields(docs, EDUCATION_LABELS, typed=EDUCATION_LABELS if typed else ())
    return fields.select("_id", *[label(f).alias(f) for f in EDUCATION_LABELS])


def clean_education_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four labels of each document repaired, title-cased and filled; a list value
    counts as missing."""
    return _labels(spark, tables_dir, lambda f: clean_label(_not_text_to_null(f)), typed=True)


def repair_mojibake_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four labels of each document with the ordered encoding repairs only; a list
    value gives null."""
    return _labels(spark, tables_dir, lambda f: text.repair_mojibake(_not_text_to_null(f)), typed=True)


def null_tokens_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four labels of each document with exact CSV null tokens set to null."""
    return _labels(spark, tables_dir, lambda f: values.null_tokens(F.col(f)), typed=False)


def repair_mojibake_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List-valued course fields with every text element repaired, as compact JSON."""
    docs = read_collection(spark, tables_dir, COLLECTION)
    fields = document_fields(docs, ["curso"], typed=["curso"])
    return (fields.where(F.col(json_type_column("curso")) == "array")
            .select("_id", text.repair_mojibake_json(F.col("curso")).alias("curso")))


def warehouse_rows(docs: DataFrame) -> DataFrame:
    """Raw documents -> rows of the warehouse education table (7 typed columns)."""
    f = document_fields(docs, FIELDS, keep=())
    cols = {}
    for name in FIELDS:
        c = F.col(name)
        if name in EDUCATION_LABELS:
            c = clean_label(values.null_tokens(c))
        elif name in DATE_FIELDS:
            c = dates.parse_lenient_timestamp(c)
        cols[name] = c
    return f.select(*[c.alias(n) for n, c in cols.items()])


def relational_rows(docs: DataFrame) -> DataFrame:
    """Raw documents -> rows of the relational education table (dates read day first,
    no null-token step, list labels as not informed)."""
    f = document_fields(docs, FIELDS, typed=EDUCATION_LABELS, keep=())
    cols = {}
    for name in FIELDS:
        c = F.col(name)
        if name in EDUCATION_LABELS:
            c = clean_label(_not_text_to_null(name))
        elif name in DATE_FIELDS:
            c = dates.parse_day_first_date(c)
        cols[name] = c
    return f.select(*[c.alias(n) for n, c in cols.items()])


def load_education(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Daily full reload of the warehouse education table; an empty collection loads
    nothing and keeps the previous table."""
    use_utc(spark)
    docs = read_collection(spark, tables_dir, COLLECTION)
    location = target or default_location(spark, "warehouse", "education", tables_dir)
    return refresh_from_source(docs, warehouse_rows(docs), location)


def _export_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.date_format(c, "yyyy-MM-dd").alias(c) if c in DATE_FIELDS else F.col(c)
                         for c in rows.columns])


def load_education_relational(spark: SparkSession, tables_dir: str, export: str | None = None,
                              relational: str | None = None, jdbc_url: str | None = None,
                              jdbc_table: str = "formacao",
                              jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Clean education documents for the relational store: publish one CSV export
    (replacing the previous one) and append every row to the relational table.

    Appends are not idempotent: each run adds all rows again. With `jdbc_url` the rows
    go to a database table over JDBC; otherwise to a Parquet table folder. Both writes
    are skipped when the collection is empty. The cleaned rows are checkpointed once for
    the two writes and returned.
    """
    ensure_checkpoint_dir(spark)
    docs = read_collection(spark, tables_dir, COLLECTION)
    rows = relational_rows(docs)
    if docs.isEmpty():
        return rows
    # Computed once into the shared checkpoint folder and reused by both writes and the
    # result; a lost executor does not force the cleaning to run again.
    rows = rows.checkpoint()
    export_csv(_export_columns(rows), export or default_location(spark, "exports", "education", tables_dir))
    if jdbc_url:
        append_jdbc(rows, jdbc_url, jdbc_table, jdbc_properties)
    else:
        append_table(rows, relational or default_location(spark, "relational", "formacao", tables_dir))
    return rows


def export_education_csv(spark: SparkSession, tables_dir: str, export: str | None = None) -> DataFrame:
    """Publish the relational education rows as a CSV folder with header (dates as
    `yyyy-MM-dd`) and return the export as read back, every column text."""
    rows = _export_columns(relational_rows(read_collection(spark, tables_dir, COLLECTION)))
    location = export or default_location(spark, "exports", "education", tables_dir)
    if export_csv(rows, location) is None:
        return rows
    return read_csv_export(spark, location, rows.columns)


def latest_documents(docs: DataFrame, key: str) -> DataFrame:
    """The newest document (greatest `_id`) of each non-null `key`, as (`_id`, `doc`)."""
    keyed = docs.select("_id", "doc", json_field("doc", key).alias("__key"))
    return latest_by_key(keyed, ["__key"]).select("_id", "doc")


def latest_fields(docs: DataFrame, key: str, fields: Sequence[str], typed: Sequence[str] = ()) -> DataFrame:
    """`key` and the given fields of the newest document of each non-null `key`. Only
    these fields are shuffled, not the documents."""
    rows = document_fields(docs, [key, *fields], typed=typed)
    return latest_by_key(rows, [key]).drop("_id")


def spelled_text(c: Column) -> Column:
    """What a text stands for if its characters, as Latin-1 bytes, are valid UTF-8
    (`NÃ£o` is `Não`); any other text is unchanged."""
    latin = F.when(c.rlike(r"^[\x{0}-\x{FF}]*\z"), c).otherwise("")
    return F.when(latin != "", F.coalesce(F.try_validate_utf8(F.encode(latin, "ISO-8859-1").cast("string")), c)).otherwise(c)


def education_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per education record, the statuses its documents went through in insert order.

    Missing values add nothing, and a value equal to the one before it is no transition.
    Repeats are dropped before the lists are gathered, so a list is as long as the record
    has transitions, however often its document was inserted.
    """
    rows = document_fields(read_collection(spark, tables_dir, COLLECTION), ["IdFormacao", "status"], typed=["status"])
    label = text.title_case(text.strip_space(spelled_text(values.null_tokens(F.col("status")))))
    rows = (rows.where(F.col("IdFormacao").isNotNull())
            .withColumn("label", F.when(F.col(json_type_column("status")) == "string", label))
            .withColumn("label", F.when(F.col("label") != "", F.col("label"))))
    earlier = Window.partitionBy("IdFormacao").orderBy("_id").rowsBetween(Window.unboundedPreceding, -1)
    moved = ~F.col("label").eqNullSafe(F.last("label", ignorenulls=True).over(earlier)) & F.col("label").isNotNull()
    changes = rows.select("IdFormacao", F.when(moved, F.struct("_id", "label")).alias("change"))
    return changes.groupBy("IdFormacao").agg(F.array_sort(F.collect_list("change")).alias("changes")).select(
        "IdFormacao", F.transform("changes", lambda c: c["label"]).alias("statuses"))


def merge_education_latest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the latest version of each education record into the warehouse table
    by `IdFormacao`; rerunning on the same input changes nothing."""
    use_utc(spark)
    docs = read_collection(spark, tables_dir, COLLECTION)
    rows = warehouse_rows(latest_documents(docs, "IdFormacao"))
    location = target or default_location(spark, "warehouse", "education_latest", tables_dir)
    return merge_table(rows, location, ["IdFormacao"])


def education_date_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end dates that the lenient warehouse reading and the day-first
    relational reading turn into different days (or where only one can read it)."""
    docs = read_collection(spark, tables_dir, COLLECTION)
    f = document_fields(docs, DATE_FIELDS, typed=DATE_FIELDS)
    # The readings are computed inside the generator's input, once per row; a filter
    # on generated columns is not pushed below the generator, so neither reading is
    # evaluated twice.
    per_field = F.array(*[F.struct(
        F.lit(name).alias("field"), F.col(name).alias("raw"),
        F.col(json_type_column(name)).alias("kind"),
        dates.utc_date(dates.parse_lenient_timestamp(F.col(name))).alias("lenient_date"),
        dates.parse_day_first_date(F.col(name)).alias("dayfirst_date")) for name in DATE_FIELDS])
    readings = f.select("_id", F.inline(per_field))
    differs = ~F.col("lenient_date").eqNullSafe(F.col("dayfirst_date"))
    return (readings.where((F.col("kind") == "string") & differs)
            .select("_id", "field", "raw", "lenient_date", "dayfirst_date"))



# DuckDB cross-check SQL for the jobs above, over the collection registered as a view.

def _field(name: str) -> str:
    return sql.json_text("doc", name)


def _text_only(name: str) -> str:
    return f"(CASE WHEN {sql.json_kind('doc', name)} <> 'ARRAY' THEN {_field(name)} END)"


def _label_sql(fn) -> str:
    return "SELECT _id, " + ", ".join(f"{fn(n)} AS {n}" for n in EDUCATION_LABELS) + " FROM education_docs"


CLEAN_LABELS_SQL = _label_sql(lambda n: sql.clean_label(_text_only(n)))
REPAIRED_LABELS_SQL = _label_sql(lambda n: sql.mojibake(_text_only(n)))
NULL_TOKEN_LABELS_SQL = _label_sql(lambda n: sql.null_token(_field(n)))
REPAIRED_COURSE_LISTS_SQL = (f"SELECT _id, {sql.mojibake(_field('curso'))} AS curso FROM education_docs "
                             f"WHERE {sql.json_kind('doc', 'curso')} = 'ARRAY'")


def _warehouse_columns() -> str:
    cols = []
    for n in FIELDS:
        if n in EDUCATION_LABELS:
            c = sql.clean_label(sql.null_token(_field(n)))
        elif n in DATE_FIELDS:
            c = sql.lenient_timestamp(_field(n))
        else:
            c = _field(n)
        cols.append(f"{c} AS {n}")
    return ", ".join(cols)


def _relational_columns(dates_as_text: bool) -> str:
    cols = []
    for n in FIELDS:
        if n in EDUCATION_LABELS:
            c = sql.clean_label(_text_only(n))
        elif n in DATE_FIELDS:
            c = sql.day_first_date(_field(n))
            if dates_as_text:
                c = f"strftime({c}, '%Y-%m-%d')"
        else:
            c = _field(n)
        cols.append(f"{c} AS {n}")
    return ", ".join(cols)


LOADED_EDUCATION_SQL = f"SELECT {_warehouse_columns()} FROM education_docs"
LATEST_EDUCATION_SQL = f"SELECT {_warehouse_columns()} FROM {sql.latest('education_docs', 'IdFormacao')}"
RELATIONAL_EDUCATION_SQL = f"SELECT {_relational_columns(False)} FROM education_docs"
EXPORTED_EDUCATION_SQL = f"SELECT {_relational_columns(True)} FROM education_docs"

DATE_READING_DISAGREEMENTS_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT _id, '{n}' AS field, {_field(n)} AS raw, "
    f"CAST({sql.lenient_timestamp(_field(n))} AS DATE) AS lenient_date, "
    f"{sql.day_first_date(_field(n))} AS dayfirst_date FROM education_docs "
    f"WHERE {sql.json_kind('doc', n)} = 'VARCHAR') WHERE lenient_date IS DISTINCT FROM dayfirst_date"
    for n in DATE_FIELDS)

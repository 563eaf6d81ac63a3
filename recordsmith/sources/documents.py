"""Document collections: one row per stored document, with its object id and the
document's other fields as one JSON object.

Fields are read against a declared list of names with `from_json`, so parsing happens
once per row inside the JVM, unknown fields are skipped, and the column order is the
declared one (schema inference would sort names alphabetically).
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID = "_id"
DOC = "doc"

# The four collections of the training organisation's records.
COLLECTIONS = ["bootcamp_docs", "student_docs", "grade_docs", "education_docs"]


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table stored as Parquet under `tables_dir`."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_collection(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A collection stored as a Parquet table of (`_id`, `doc`) rows."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_documents(spark: SparkSession, source: str, fmt: str = "json",
                   options: dict[str, str] | None = None) -> DataFrame:
    """A collection from any Spark source as (`_id`, `doc`) rows.

    With `fmt="json"`, `source` holds JSON lines, one document per line; `doc` is the
    line's object text exactly as stored (so number formats and value types survive)
    and `_id` its object id, given as text or in extended JSON as `{"$oid": ...}`.
    The flattening functions ignore the `_id` field inside `doc`. Other formats (for
    example a document-store connector) are passed through and must yield the two
    columns.
    """
    reader = spark.read.options(**(options or {}))
    if fmt != "json":
        return reader.format(fmt).load(source).select(F.col(ID).cast("string"), F.col(DOC))
    raw = reader.text(source).where(F.trim(F.col("value")) != "")
    ident = F.from_json(F.col("value"), T.StructType([T.StructField(ID, T.StringType())]))[ID]
    oid = F.coalesce(F.get_json_object(ident, "$['$oid']"), ident)
    return raw.select(oid.alias(ID), F.col("value").alias(DOC))


def json_type_column(field: str) -> str:
    """Name of the column that `document_fields` adds with a field's JSON type."""
    return f"{field}__json_type"


def json_type(v: Column) -> Column:
    """JSON type of a VARIANT value: `string`, `number`, `boolean`, `null`, `array` or
    `object`; SQL null when the field is absent."""
    schema = F.schema_of_variant(v)
    kind = (F.when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .otherwise(F.lit("number")))
    return F.when(v.isNull(), F.lit(None).cast("string")).when(F.is_variant_null(v), F.lit("null")).otherwise(kind)


# Stands before a number while it travels as a JSON string (a Unicode noncharacter).
_NUMBER_MARK = "\uFDD0"
# Everything up to the next number outside strings, then the number.
_NEXT_NUMBER = r'''\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'''

# A value that Spark's JSON readers would write differently: a decimal, an exponent or -0.
_CHANGED_NUMBER = r"[:\[,]\s*+-?(?:[0-9]++[.eE]|(?<=-)0)"


def mark_numbers(doc: Column) -> Column:
    """JSON text with its numbers as marked strings, which keeps their digits as they are:
    Spark's JSON readers would turn `7.10` into `7.1` and `10000000.0` into `1.0E7`. Text with
    whole numbers only is left as it is."""
    return F.when(doc.rlike(_CHANGED_NUMBER), F.regexp_replace(doc, _NEXT_NUMBER, f'$1"{_NUMBER_MARK}$2"')).otherwise(doc)


def _unmark_numbers(value: Column) -> Column:
    """A field's text without the marks, and without the quotes of numbers in lists."""
    plain = F.regexp_replace(value, f'"{_NUMBER_MARK}([^"]*+)"', "$1")
    return F.when(value.contains(_NUMBER_MARK), F.translate(plain, _NUMBER_MARK, "")).otherwise(value)


def document_fields(df: DataFrame, fields: Sequence[str], typed: Iterable[str] = (),
                    keep: Sequence[str] = (ID,), doc: str = DOC) -> DataFrame:
    """Flatten the JSON column `doc` into one STRING column per declared field.

    An absent field or JSON null gives null, text stays exact, a number or boolean
    gives its JSON text (`2.0` stays `2.0`), and an array or object gives compact JSON
    text. Names match case-sensitively. For each name in `typed`, a column named by
    `json_type_column` tells the value's JSON type, so callers can treat text and
    non-text values differently.
    """
    typed = list(typed)
    text_schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    parsed = [F.col(k) for k in keep] + [F.from_json(mark_numbers(F.col(doc)), text_schema).alias("__fields")]
    cols = [F.col(k).alias(k) for k in keep] + [_unmark_numbers(F.col("__fields")[f]).alias(f) for f in fields]
    if typed:
        variant_schema = T.StructType([T.StructField(f, T.VariantType()) for f in typed])
        parsed.append(F.from_json(F.col(doc), variant_schema).alias("__types"))
        cols += [json_type(F.col("__types")[f]).alias(json_type_column(f)) for f in typed]
    # The fields leave through a one-row generator: Catalyst never pushes a filter on
    # generated columns below the generator, so a later filter on a field cannot
    # re-run the JSON parse; each document is parsed once.
    return df.select(*parsed).select(F.inline(F.array(F.struct(*cols))))


def json_field(doc: Column | str, field: str) -> Column:
    """One field of a JSON object column as text, with `document_fields` semantics."""
    schema = T.StructType([T.StructField(field, T.StringType())])
    c = F.col(doc) if isinstance(doc, str) else doc
    return _unmark_numbers(F.from_json(mark_numbers(c), schema)[field])

"""Bootcamp catalogue load over the `bootcamp_docs` collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordsmith.functions.rules import BOOTCAMP_SCHEMA, field_names
from recordsmith.plans import sql_fragments as sql
from recordsmith.session import default_location
from recordsmith.sinks.tables import refresh_from_source
from recordsmith.sources.documents import document_fields, read_collection

COLLECTION = "bootcamp_docs"
FIELDS = field_names(BOOTCAMP_SCHEMA)


def warehouse_rows(docs: DataFrame) -> DataFrame:
    """Raw documents -> the four bootcamp fields as they are, without the object id."""
    return document_fields(docs, FIELDS, keep=())


def load_bootcamps(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Daily full reload of the warehouse bootcamp table. An empty collection loads
    nothing, and a failed run leaves the previous table current."""
    docs = read_collection(spark, tables_dir, COLLECTION)
    location = target or default_location(spark, "warehouse", "bootcamps", tables_dir)
    return refresh_from_source(docs, warehouse_rows(docs), location)


# DuckDB cross-check SQL for the load above, over the collection registered as a view.
LOADED_BOOTCAMPS_SQL = "SELECT " + ", ".join(
    f"{sql.json_text('doc', n)} AS {n}" for n in FIELDS) + " FROM bootcamp_docs"

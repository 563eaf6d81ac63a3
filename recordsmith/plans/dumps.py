"""Warehouse tables loaded straight from dumps of the document collections."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.plans import bootcamps, education, grades, students
from recordsmith.session import default_location, use_utc
from recordsmith.sinks.tables import refresh_from_source
from recordsmith.sources.documents import read_documents

# Warehouse table, the collection it is loaded from, and the cleaning of its documents.
TABLES = [
    ("bootcamp", bootcamps.COLLECTION, bootcamps.warehouse_rows),
    ("estudante", students.COLLECTION, students.warehouse_rows),
    ("notas", grades.COLLECTION, grades.warehouse_rows),
    ("formacao", education.COLLECTION, education.warehouse_rows),
]


def column_account(name: str, table: DataFrame) -> DataFrame:
    """One row per column of a table: its rows, filled cells and distinct values.

    Values are compared by their SHA-256, so long texts aren't shuffled, and counted in two
    steps, so that a value most rows share is reduced on every partition.
    """
    def value(column: str, kind: str):
        # Adding zero turns -0.0 into 0.0, which it equals.
        return F.sha2((F.col(column) + F.lit(0.0) if kind == "double" else F.col(column)).cast("string"), 256)

    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), value(c, kind).alias("v")) for c, kind in table.dtypes])
    counted = table.select(F.inline(cells)).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.count("v").alias("distinct_values")).select(F.lit(name).alias("table_name"), "*")


def load_collections_from_dumps(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Reload the four warehouse tables from the dumps `<collection>.json` in `tables_dir`
    (JSON lines; a file or a folder of files), each as a whole.

    An empty dump keeps the previous table. Tables go to folders of the warehouse `target`.
    Returns an account of what was loaded, see `column_account`.
    """
    use_utc(spark)
    warehouse = target or default_location(spark, "warehouse", "collections", tables_dir)
    account = None
    for name, collection, clean in TABLES:
        docs = read_documents(spark, os.path.join(tables_dir, f"{collection}.json"))
        table = refresh_from_source(docs, clean(docs), os.path.join(warehouse, name))
        part = column_account(name, table)
        account = part if account is None else account.unionByName(part)
    return account

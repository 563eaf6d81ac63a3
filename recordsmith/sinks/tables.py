"""Sinks: full-refresh tables, appends, keyed merges and CSV exports.

A full refresh writes a new folder and then points the table's entry in Spark's catalogue at
it, so a run that fails half-way leaves the previous table in place. A table is named by its
location (`table_name` gives its name in the catalogue). Loads that build on earlier ones
need a catalogue that outlives the session, such as a Hive metastore.

Folders of earlier versions are kept; removing them is a retention decision for the operator.
"""

from __future__ import annotations

import hashlib
import logging
import os
import re
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Table formats with transactions and row-level changes.
MERGEABLE = ("delta", "hudi", "iceberg")

log = logging.getLogger(__name__)

# CSV layout of published exports: header line, RFC 4180 quoting, values written as
# they are (no trimming), null as an empty field and empty text as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reading an export back: an unquoted empty field is null and a quoted "" is empty
# text. The null marker is set to a control character that no exported value holds so
# that Spark does not also turn "" into null.
_CSV_NULL_MARK = "\u0000"
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "nullValue": _CSV_NULL_MARK}


def table_name(path: str) -> str:
    """Catalogue name of the table whose data lies under `path`."""
    place = path.rstrip("/")
    plain = re.sub(r"[^a-z0-9]+", "_", os.path.basename(place).lower())
    return f"{plain.strip('_') or 'table'}_{hashlib.sha1(place.encode()).hexdigest()[:12]}"


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The current rows of a table written by `replace_table`, or None."""
    name = table_name(path)
    if not spark.catalog.tableExists(name):
        return None
    spark.catalog.refreshTable(name)  # another session, such as a stream's, may have replaced it
    return spark.table(name)


def replace_table(df: DataFrame, path: str, skip_empty: bool = True, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> str | None:
    """Replace the table at `path` as a whole with the rows of `df`.

    Returns the folder that now holds it, or None when `skip_empty` is set and `df` has no
    rows: then nothing is written and the table stays as it is.
    """
    if skip_empty and df.isEmpty():
        log.warning("no rows; %s keeps its current version", path)
        return None
    spark, name = df.sparkSession, table_name(path)
    folder = os.path.join(path, uuid.uuid4().hex)
    df.write.format(fmt).options(**(options or {})).save(folder)
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == df.dtypes:
        quoted = folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
    else:
        # Dropping an external table leaves its files alone.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=folder, source=fmt, schema=df.schema, **(options or {}))
    return folder


def refresh_from_source(source: DataFrame, rows: DataFrame, path: str) -> DataFrame:
    """Daily full refresh: replace the table at `path` with `rows` unless `source`, the
    raw input they are cleaned from, is empty; then nothing is written and the previous
    table stays current.

    Emptiness is checked on the source scan (it reads at most one row) rather than on
    the cleaned rows, whose plan may contain shuffles. Returns the committed rows as
    stored, or the (empty) cleaned rows when the load was skipped.
    """
    if source.isEmpty():
        log.warning("source is empty; %s keeps its current version", path)
        return rows
    version = replace_table(rows, path, skip_empty=False)
    return rows.sparkSession.read.parquet(version)


def load_if_nonempty(df: DataFrame, load, *args, **kwargs) -> bool:
    """Run `load(df, *args, **kwargs)` only when `df` has rows; return whether it ran.

    An empty source then never replaces, appends to or exports over existing data.
    The emptiness check reads at most one row.
    """
    if df.isEmpty():
        log.warning("input is empty; %s skipped", getattr(load, "__name__", "load"))
        return False
    load(df, *args, **kwargs)
    return True


def replace_catalog_table(df: DataFrame, name: str) -> None:
    """Replace a catalog table in one transaction, for catalogs with atomic
    create-or-replace (table formats such as Delta or Iceberg)."""
    df.writeTo(name).createOrReplace()


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to a plain table folder, binding columns by name.

    Spark makes the new files visible only at job commit, so a failed append adds
    nothing. Appends are not idempotent: running twice stores every row twice.
    """
    spark = df.sparkSession
    try:
        existing = spark.read.format(fmt).load(path).columns
    except AnalysisException:
        existing = None
    if existing:
        df = df.select(*existing)
    df.write.format(fmt).mode("append").save(path)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000, single_transaction: bool = False) -> None:
    """Append rows to a relational table over JDBC, binding columns by name.

    Each partition inserts in batches inside its own transaction. With
    `single_transaction` the rows are first coalesced into one partition so that the
    whole load commits once, at the cost of a single writer.
    """
    if single_transaction:
        df = df.coalesce(1)
    (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).options(**(properties or {})).save())


def merge_table(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Upsert `df` into the table at `path` by `keys`, and return the table.

    Keys present in `df` take its rows, new ones are inserted, and the others keep theirs, so
    merging the same rows again changes nothing. Where the table has a format with row-level
    changes, only files with matched keys are rewritten; otherwise the whole table is. One
    run at a time may merge into a table.
    """
    spark, name = df.sparkSession, table_name(path)
    current = read_table(spark, path)
    if current is None:
        merged = df
    elif _provider(spark, name) in MERGEABLE:
        merge_catalog_table(df, name, keys)
        return spark.table(name)
    else:
        kept = current.join(df.select(*keys).dropDuplicates(), list(keys), "left_anti")
        merged = kept.unionByName(df.select(*current.columns))
    replace_table(merged, path, skip_empty=False)
    return spark.table(name)


def _provider(spark: SparkSession, name: str) -> str:
    row = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Provider'").first()
    return row["data_type"].lower() if row else ""


def merge_catalog_table(df: DataFrame, name: str, keys: Sequence[str]) -> None:
    """`MERGE INTO` a catalog table that supports row-level operations."""
    spark = df.sparkSession
    view = f"merge_source_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(view)
    on = " AND ".join(f"t.`{k}` <=> s.`{k}`" for k in keys)
    spark.sql(f"MERGE INTO {name} t USING {view} s ON {on} "
              "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *")
    spark.catalog.dropTempView(view)


def export_csv(df: DataFrame, path: str, skip_empty: bool = True) -> str | None:
    """Publish `df` as a CSV folder with one header line, replacing the previous
    export only once the new one is complete."""
    return replace_table(df, path, skip_empty=skip_empty, fmt="csv", options=CSV_WRITE_OPTIONS)


def read_csv_export(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame | None:
    """The current CSV export at `path`, every column as text."""
    name = table_name(path)
    if not spark.catalog.tableExists(name):
        return None
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(location)

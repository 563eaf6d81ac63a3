"""Incremental loads with Structured Streaming.

Each job processes what has arrived (`availableNow`), then stops; run it again and it
resumes from its checkpoint. Together the checkpoint and the sink make every input row
count exactly once across stops, restarts and lost executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from recordsmith.functions import dates
from recordsmith.functions.rules import APPLICANT_HEADERS
from recordsmith.operators.tables import row_digest
from recordsmith.plans import grades
from recordsmith.session import use_utc
from recordsmith.sinks.tables import read_table, replace_table
from recordsmith.sources.documents import COLLECTIONS
from recordsmith.sources.exports import EXPORTS, ROW_NUMBER, align_exports
from recordsmith.streaming.common import file_stream, prefer_rocksdb_state, stream_location, streamed_table

DOCUMENT_SCHEMA = "_id STRING, doc STRING"


def _export_schema(name: str) -> str:
    headers = [h for h in APPLICANT_HEADERS if not (name.endswith("_b") and h == "nome_da_mae")]
    return ", ".join(f"`{c}` STRING" for c in [ROW_NUMBER, *headers])


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_grade_documents(spark: SparkSession, tables_dir: str, target: str | None = None,
                           checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Load grade documents as their files arrive into the typed grade table.

    The rows are cleaned exactly as in the daily grade load and appended to a Parquet
    sink whose commit log, together with the checkpoint, ensures each document is
    appended once. Returns the target table.
    """
    use_utc(spark)
    writer, target = grade_document_writer(spark, tables_dir, target, checkpoint, max_files_per_trigger)
    _run(writer.trigger(availableNow=True).start(target))
    return streamed_table(spark, target, grades.warehouse_rows(spark.createDataFrame([], DOCUMENT_SCHEMA)).schema)


def grade_document_writer(spark: SparkSession, tables_dir: str, target: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None):
    """The grade load as a stream writer and its target folder (not started)."""
    base = stream_location(spark, "grade_documents", tables_dir)
    target = target or os.path.join(base, "table")
    checkpoint = checkpoint or os.path.join(base, "checkpoint")
    docs = file_stream(spark, tables_dir, "grade_docs", DOCUMENT_SCHEMA, max_files_per_trigger)
    writer = (grades.warehouse_rows(docs).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return writer, target


def stream_applicant_lines(spark: SparkSession, tables_dir: str, target: str | None = None,
                           checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Collect the lines of both applicant exports as files arrive, keeping each
    distinct line once, across batches and restarts. Returns the target table."""
    writer, target = applicant_line_writer(spark, tables_dir, target, checkpoint, max_files_per_trigger)
    _run(writer.trigger(availableNow=True).start(target))
    return streamed_table(spark, target, StructType([StructField(h, StringType()) for h in APPLICANT_HEADERS]))


def applicant_line_writer(spark: SparkSession, tables_dir: str, target: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None):
    """The distinct-line collection as a stream writer and its target (not started)."""
    prefer_rocksdb_state(spark)
    base = stream_location(spark, "applicant_lines", tables_dir)
    target = target or os.path.join(base, "table")
    checkpoint = checkpoint or os.path.join(base, "checkpoint")
    frames = [(label, file_stream(spark, tables_dir, name, _export_schema(name), max_files_per_trigger))
              for label, name in EXPORTS]
    lines = align_exports(frames, keep_row_number=False)
    distinct = (lines.withColumn("__line", row_digest(APPLICANT_HEADERS))
                .dropDuplicates(["__line"]).drop("__line"))
    writer = (distinct.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return writer, target


def stream_daily_document_counts(spark: SparkSession, tables_dir: str, target: str | None = None,
                                 checkpoint: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of inserted documents per collection and UTC insert day.

    The insert time comes from the object id, so a document that arrives weeks late
    still counts on its own day: no watermark drops it. The state is one counter per
    collection and day. After every batch the whole (small) result replaces the
    target table, so a batch that is replayed after a failure writes the same table
    again. Returns the target table.
    """
    writer, target = document_count_writer(spark, tables_dir, target, checkpoint, max_files_per_trigger)
    _run(writer.trigger(availableNow=True).start())
    counts = read_table(spark, target)
    return spark.createDataFrame([], "collection string, insert_day date, documents long") if counts is None else counts


def document_count_writer(spark: SparkSession, tables_dir: str, target: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None):
    """The running daily counts as a stream writer and its target (not started)."""
    base = stream_location(spark, "daily_document_counts", tables_dir)
    target = target or os.path.join(base, "table")
    checkpoint = checkpoint or os.path.join(base, "checkpoint")
    streams = [file_stream(spark, tables_dir, name, "_id STRING", max_files_per_trigger)
               .select(F.lit(name).alias("collection"), dates.insert_day(F.col("_id")).alias("insert_day"))
               for name in COLLECTIONS]
    inserted = streams[0]
    for s in streams[1:]:
        inserted = inserted.unionByName(s)
    counts = inserted.groupBy("collection", "insert_day").agg(F.count(F.lit(1)).alias("documents"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, target, skip_empty=False)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return writer, target


def stream_insert_bursts(spark: SparkSession, tables_dir: str, target: str | None = None, checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None, gap: int = 1800) -> DataFrame:
    """Bursts of inserted documents per collection, to notice bulk imports and imports that
    ran twice. Returns the target table.

    Documents belong to one burst as long as each was inserted less than `gap` seconds after
    the one before. The insert time comes from the object id, so a document that arrives late
    counts in the burst of its time, and joins two bursts that it connects. The state is one
    row per burst; after every batch all bursts replace the target table, which corrects those
    that were reported before.
    """
    use_utc(spark)
    writer, target = insert_burst_writer(spark, tables_dir, target, checkpoint, max_files_per_trigger, gap)
    _run(writer.trigger(availableNow=True).start())
    bursts = read_table(spark, target)
    return spark.createDataFrame([], "collection string, burst_start timestamp, burst_end timestamp, documents long") if bursts is None else bursts


def insert_burst_writer(spark: SparkSession, tables_dir: str, target: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None, gap: int = 1800):
    """The bursts as a stream writer and its target (not started)."""
    base = stream_location(spark, "insert_bursts", tables_dir)
    target = target or os.path.join(base, "table")
    checkpoint = checkpoint or os.path.join(base, "checkpoint")
    inserted = None
    for name in COLLECTIONS:
        docs = file_stream(spark, tables_dir, name, "_id STRING", max_files_per_trigger).select(
            F.lit(name).alias("collection"), F.timestamp_seconds(dates.insert_seconds("_id")).alias("inserted"))
        inserted = docs if inserted is None else inserted.unionByName(docs)
    # Insert times are whole seconds, and windows that touch are merged: a millisecond less
    # keeps documents apart that lie exactly the gap apart.
    window = F.session_window("inserted", f"{gap * 1000 - 1} milliseconds")
    bursts = inserted.groupBy("collection", window).agg(
        F.min("inserted").alias("burst_start"), F.max("inserted").alias("burst_end"), F.count(F.lit(1)).alias("documents"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch.select("collection", "burst_start", "burst_end", "documents"), target, skip_empty=False)

    writer = bursts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return writer, target


def start_continuous(writer_factory, spark: SparkSession, tables_dir: str, interval: str = "1 minute",
                     **options) -> StreamingQuery:
    """Start one of the writers above as a long-running query that picks up new files
    every `interval`; it shares its checkpoint with the catch-up run, so the two can be
    alternated. Example: `start_continuous(grade_document_writer, spark, folder)`."""
    writer, target = writer_factory(spark, tables_dir, **options)
    writer = writer.trigger(processingTime=interval)
    return writer.start() if writer_factory in (document_count_writer, insert_burst_writer) else writer.start(target)


# DuckDB cross-check SQL: what the daily counts hold once every document has arrived.
DAILY_DOCUMENT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS collection, CAST(epoch_ms(1000 * ('0x' || substr(_id, 1, 8))::BIGINT) AS DATE) "
    f"AS insert_day, count(*) AS documents FROM {c} GROUP BY 2" for c in COLLECTIONS)

# DuckDB cross-check SQL: a burst starts wherever the document before lies half an hour back.
INSERT_BURSTS_SQL = (
    "WITH d AS (" + " UNION ALL ".join(f"SELECT '{c}' AS collection, to_timestamp(('0x' || substr(_id, 1, 8))::BIGINT) AS t FROM {c}" for c in COLLECTIONS)
    + "), s AS (SELECT *, coalesce(t - lag(t) OVER w >= INTERVAL 30 MINUTE, true) AS starts FROM d WINDOW w AS (PARTITION BY collection ORDER BY t)), "
    "b AS (SELECT *, sum(starts::INT) OVER (PARTITION BY collection ORDER BY t) AS burst FROM s) "
    "SELECT collection, min(t) AS burst_start, max(t) AS burst_end, count(*) AS documents FROM b GROUP BY collection, burst")

"""Shared pieces of the streaming jobs: file sources and where state lives."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, folder: str, name: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table `name` that land in `folder`.

    A table is one file `<name>.parquet`, a folder of part files with that name, or
    several files or folders `<name>-<anything>.parquet`; other tables may share the
    landing folder. Each file is read once; the checkpoint of the query using the stream
    remembers which files were seen.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{name}{{,-*}}.parquet")


def streamed_table(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """What a stream has written to `target`; no rows when nothing has arrived yet."""
    try:
        return spark.read.schema(schema).parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stream_location(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for a job's target and checkpoint, one per source folder, so a
    rerun over the same source resumes where the previous run stopped."""
    from recordsmith.session import default_location

    return default_location(spark, "streams", job, source)


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap: use the RocksDB state store unless
    the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, _DEFAULT_STATE_STORE) == _DEFAULT_STATE_STORE:
        spark.conf.set(key, _ROCKSDB_STATE_STORE)

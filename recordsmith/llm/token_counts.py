"""Tokens per document in flat token files that have no index.

A token file is one long run of fixed-width ids in which an end-of-document id closes each
document. Blocks of a file are searched for that id in parallel; a prefix scan over the
blocks' last separators then tells each block where the document it begins in started.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordsmith.llm.common import written


#: Most bytes of a block: Spark copies a row several times on its way between tasks' processes.
BLOCK_BYTES = 1 << 23


def read_token_blocks(spark: SparkSession, path: str, width: int = 2, block_tokens: int = 1 << 20) -> DataFrame:
    """Flat token files of `width` bytes a token -> (`file`, `block`, `tokens`).

    Spark lists the files; each task then reads only the byte ranges of its blocks, so files
    may have any size. A block has `block_tokens` tokens, or `BLOCK_BYTES` if that is less. Ranges are read through `pyarrow.fs`: folders that all executors
    share, HDFS and the object stores it knows. From other stores Spark reads the files
    whole, which it does up to 2 GiB each.
    """
    size = width * min(block_tokens, BLOCK_BYTES // width)
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / size))).alias("block")
    path, count = files.agg(F.min("path"), F.sum(F.ceil(F.col("length") / size))).first()
    if path and not _has_ranges(path):
        return files.select(F.col("path").alias("file"), "content", blocks).select(
            "file", "block", F.substring("content", (F.col("block") * size + 1).cast("int"), F.lit(size)).alias("tokens"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block in zip(*(c.to_pylist() for c in batch.columns)):
                store, place = _store(file)
                with store.open_input_file(place) as stream:
                    tokens = stream.read_at(size, block * size)
                yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([block], pa.int64()), pa.array([tokens], pa.binary())],
                                                 names=["file", "block", "tokens"])

    ranges = files.select(F.col("path").alias("file"), blocks)
    # About 32 MB a task, as a batch holds all its blocks. The number is given, else Spark
    # would merge partitions by the size of the names alone.
    tasks = max(2 * spark.sparkContext.defaultParallelism, (count or 0) * size >> 25)
    return ranges.repartition(tasks).mapInArrow(read, "file string, block long, tokens binary")


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path in there."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def _has_ranges(path: str) -> bool:
    try:
        store, place = _store(path)
        return store.get_file_info(place).is_file
    except (OSError, ValueError, ImportError):
        return False


def count_tokens(blocks: DataFrame, separator: int, width: int = 2, labels: str | None = None) -> DataFrame:
    """Blocks of token files -> one row per document.

    `blocks` has `file`, `block` (0, 1, ... in each file) and `tokens`, little-endian
    unsigned ids of `width` bytes. Returns `file`, `start` (place of the document's first
    token in its file) and `n_tokens` without the separator. Tokens after a file's last
    separator are a document too; a file without tokens has none. `labels` may name an array
    column with one label for each document that a separator closes in that block; the
    result then has `label`, null for a document that nothing closes.
    """
    kind = np.dtype(f"<u{width}")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(t.as_buffer(), kind) if t.is_valid else np.array([], kind) for t in batch.column("tokens")]
            places = [np.flatnonzero(tokens == separator) for tokens in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"), batch.column("labels"), pa.array(map(len, found), pa.int64()),
                 pa.array(places, pa.list_(pa.int64()))], names=["file", "block", "labels", "n", "places"])

    named = F.col(labels) if labels else F.array().cast("array<string>")
    rows = blocks.select("file", "block", "tokens", named.alias("labels"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    searched = written(rows.mapInArrow(
        search, f"file {kinds['file']}, block {kinds['block']}, labels {kinds['labels']}, n long, places array<long>"), "separators")
    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # Only two numbers a block go through the scan; places and labels stay with their block.
    begun = searched.select("file", "block", "n", F.try_element_at("places", F.lit(-1)).alias("last")).withColumn(
        "offset", F.coalesce(F.sum("n").over(before), F.lit(0))).withColumn("last", F.col("offset") + F.col("last"))
    offsets = begun.select("file", "block", "offset", F.lead("block").over(order).isNull().alias("final"),
                           (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open"))
    stitched = searched.join(offsets, ["file", "block"]).select(
        "file", "labels", "final", "open", (F.col("offset") + F.col("n")).alias("end"),
        F.transform("places", lambda p: p + F.col("offset")).alias("ends"))
    # The end of a file closes what its last separator leaves open.
    ends = F.when(F.col("final") & (F.coalesce(F.try_element_at("ends", F.lit(-1)) + 1, F.col("open")) < F.col("end")),
                  F.array_append("ends", F.col("end"))).otherwise(F.col("ends"))
    starts = F.concat(F.array("open"), F.transform("ends", lambda e: e + 1))
    documents = stitched.withColumn("ends", ends).select("file", "labels", F.posexplode(
        F.zip_with("ends", F.slice(starts, F.lit(1), F.size("ends")), lambda e, s: F.struct(s.alias("start"), (e - s).alias("n_tokens")))).alias("place", "document"))
    out = documents.select("file", "document.*", F.get("labels", F.col("place")).alias("label"))
    return out if labels else out.drop("label")


def count_listed_documents(places: DataFrame, folder: str, separator: int, width: int = 2) -> DataFrame:
    """Adds `n_tokens`, counted from the token files in `folder`, to a list of documents.

    `places` has the `name` of each document's file, without folders, and `start`, the place of
    its first token; other columns stay. A place where no document starts gets no row.
    """
    counts = count_tokens(read_token_blocks(places.sparkSession, folder, width), separator, width)
    named = counts.select(F.element_at(F.split("file", "/"), -1).alias("in_file"), F.col("start").alias("at"), "n_tokens")
    return places.drop("n_tokens").join(named, (F.col("name") == F.col("in_file")) & (F.col("start") == F.col("at"))).drop("in_file", "at")

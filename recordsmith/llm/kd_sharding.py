"""Shards of near-equal bytes that keep documents with similar metadata together.

A k-d tree over the metadata columns: each node is cut across its widest dimension at the
weighted median of its documents' bytes, until every leaf has its target size. All nodes of
a level are cut together. A median is found by narrowing histograms, so each pass over the
data returns one row per node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.llm.common import settled, whole_text

#: A coordinate has 31 bits, followed by 31 bits that order documents with the same one.
COORDINATE_BITS = 31
#: A histogram pass has up to 2^12 bins per node.
PASS_BITS = 12


def text_bytes(text: Column | str) -> Column:
    """Bytes a text takes in a shard: its UTF-8 length and a separator."""
    return F.octet_length(whole_text(text)).cast("long") + 1


def _coordinates(docs: DataFrame, metadata: Sequence[str]) -> list[Column]:
    """Each metadata column scaled to 0 .. 2^31 - 1. Numbers and dates keep their order;
    other values are placed by a hash, so equal ones stay together. Null is lowest."""
    top, columns, numeric = (1 << COORDINATE_BITS) - 1, [], {}
    for name in metadata:
        kind = docs.schema[name].dataType
        if isinstance(kind, T.DateType):
            numeric[name] = F.unix_date(name).cast("double")
        elif isinstance(kind, (T.NumericType, T.TimestampType)):
            numeric[name] = F.col(name).cast("double")
    extents = docs.agg(*[f(F.nanvl(c, F.lit(None))).alias(f"{f.__name__}{k}") for k, c in enumerate(numeric.values())
                         for f in (F.min, F.max)]).first() if numeric else None
    for name in metadata:
        if name in numeric:
            k = list(numeric).index(name)
            low, high = extents[f"min{k}"], extents[f"max{k}"]
            wide = low is not None and high > low
            scaled = F.nanvl(numeric[name], F.lit(None)) - F.lit(low or 0.0)
            place = F.floor(scaled / F.lit(high - low) * top) if wide else F.lit(0)
        else:
            place = F.shiftrightunsigned(F.xxhash64(F.col(name).cast("string")), 64 - COORDINATE_BITS)
        columns.append(F.when(F.col(name).isNull(), 0).otherwise(F.coalesce(place.cast("long"), F.lit(0))))
    return columns


def _cuts(points: DataFrame, wanted: dict[int, tuple[int, int, int, float]], slack: float) -> dict[int, int]:
    """{node: (dimension, lowest key, highest key, bytes below)} -> {node: key to cut it at}.

    Each pass cuts the range of keys that holds the median into bins and goes on with one of
    them, until that bin has at most `slack` bytes or one key."""
    spark, cuts = points.sparkSession, {}
    while wanted:
        shifts = {n: max(0, (high - low).bit_length() - PASS_BITS) for n, (_, low, high, _) in wanted.items()}
        table = spark.createDataFrame([(n, d, low, high, shifts[n], float(b)) for n, (d, low, high, b) in wanted.items()],
                                      "at int, dim int, low long, high long, shift int, below double")
        key = F.get("keys", F.col("dim"))
        inside = (points.join(F.broadcast(table), F.col("node") == F.col("at")).withColumn("key", key)
                  .where(F.col("key").between(F.col("low"), F.col("high"))))
        bins = inside.groupBy("node", "below", F.call_function("shiftright", F.col("key") - F.col("low"), F.col("shift")).alias("bin")).agg(
            F.sum("size").alias("size"), F.min("key").alias("first"), F.max("key").alias("last"))
        passed = F.sum("size").over(Window.partitionBy("node").orderBy("bin"))
        hits = bins.withColumn("passed", passed).where(F.col("passed") >= F.col("below")).groupBy("node").agg(
            F.min_by(F.struct("size", "first", "last", "passed"), "bin").alias("hit"))
        following = {}
        for node, hit in hits.collect():
            dim, _, _, below = wanted[node]
            rest = below - (hit.passed - hit.size)
            if hit.size <= slack or hit.first == hit.last:
                cuts[node] = hit.first if rest < hit.size / 2 else hit.last + 1
            else:
                following[node] = (dim, hit.first, hit.last, rest)
        wanted = following
    return cuts


def kd_leaves(points: DataFrame, dimensions: int, leaves: int, tolerance: float = 0.001) -> DataFrame:
    """Points (`keys`, `size`, ...) with `node`, the number of their leaf from 0.

    A node that is to become an odd number of leaves is cut in proportion. Cuts miss the
    weighted median by at most `tolerance` of a leaf or by one document.
    """
    total = points.agg(F.sum("size")).first()[0] or 0
    points = points.withColumn("node", F.lit(0))
    spans = {0: leaves}
    while any(n > 1 for n in spans.values()):
        points = settled(points)
        edges = points.groupBy("node").agg(F.sum("size").alias("bytes"), *[
            f(F.get("keys", F.lit(k))).alias(f"{f.__name__}{k}") for k in range(dimensions) for f in (F.min, F.max)])
        wanted = {}
        for row in edges.where(F.col("node").isin([n for n, k in spans.items() if k > 1])).collect():
            widest = max(range(dimensions), key=lambda k: row[f"max{k}"] - row[f"min{k}"])
            below = row.bytes * (spans[row.node] // 2) / spans[row.node]
            wanted[row.node] = (widest, row[f"min{widest}"], row[f"max{widest}"], below)
        cuts = _cuts(points, wanted, tolerance * total / leaves)
        following = {}
        for node, count in spans.items():
            following[node] = count // 2 if count > 1 else count
            if count > 1:
                following[node + count // 2] = count - count // 2
        table = points.sparkSession.createDataFrame(
            [(n, wanted[n][0], cut, spans[n] // 2) for n, cut in cuts.items()], "at int, dim int, cut long, skip int")
        above = F.coalesce(F.get("keys", F.col("dim")) >= F.col("cut"), F.lit(False))
        points = points.join(F.broadcast(table), F.col("node") == F.col("at"), "left").withColumn(
            "node", F.when(above, F.col("node") + F.col("skip")).otherwise(F.col("node"))).drop("at", "dim", "cut", "skip")
        spans = following
    return settled(points)


def with_slots(rows: DataFrame, shard: str, order: Sequence[str], block_rows: int = 100_000) -> DataFrame:
    """Adds `slot`, which numbers the rows of each shard from 0 without gaps.

    Rows are numbered within blocks, whose offsets come from the blocks' row counts, so no
    task sorts a whole shard."""
    blocks = rows.count() // block_rows + 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    counts = dealt.groupBy(F.col(shard).alias("s"), F.col("block").alias("b")).count()
    before = Window.partitionBy("s").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("s", "b", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy(shard, "block").orderBy(*order))
    return (dealt.withColumn("place", place)
            .join(offsets, (F.col(shard) == F.col("s")) & (F.col("block") == F.col("b")))
            .withColumn("slot", F.col("offset") + F.col("place") - 1).drop("block", "place", "s", "b", "offset"))


def shard_documents(docs: DataFrame, metadata: Sequence[str], doc_id: str = "doc_id", text: str = "text",
                    target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """Puts documents into shards of near-equal bytes, by metadata.

    Give either the `target_bytes` of a shard or the number of `shards`. Returns one row per
    document: the id, `size` (UTF-8 bytes of the text and 1), `text_crc32`, `shard` from 0,
    and `slot`, its place in the shard. A missing text counts as empty, missing metadata as
    the lowest value. Documents with the same metadata may be dealt to several shards. A
    repeated row has as many places as it has copies. No documents give no rows.
    """
    tie = F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - COORDINATE_BITS)
    keys = F.array(*[F.shiftleft(c, COORDINATE_BITS) + tie for c in _coordinates(docs, metadata)])
    points = settled(docs.select(F.col(doc_id).alias("id"), text_bytes(docs[text]).alias("size"),
                                 F.crc32(whole_text(docs[text])).alias("text_crc32"), keys.alias("keys")))
    if shards is None:
        shards = max(1, -(-(points.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    placed = kd_leaves(points, len(metadata), shards)
    return with_slots(placed, "node", ["id", "text_crc32", "size"]).select(
        F.col("id").alias(doc_id), "size", "text_crc32", F.col("node").alias("shard"), "slot")

"""Near-duplicate vectors: short binary codes find candidates, the vectors decide.

Iterative quantisation learns a rotation after which the signs of a vector's components are
a balanced code: vectors at a small angle differ in few bits. Groups of bits are the keys of
several tables. Vectors that share a key in some table and differ in few bits overall are
compared by the cosine of the original vectors. Crowded keys are cut into tiles, and each
pair of tiles is a group of its own, so no task holds more than two tiles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.common import written
from recordsmith.llm.graph import component_roots
from recordsmith.llm.vectors import is_finite, longest, matrix

#: Vectors that the rotations are learned from, at most twice as many.
SAMPLE = 8192
#: Vectors that share a key, if keys are balanced, and vectors in a tile.
CELL, TILE = 4096, 2048
#: Share of pairs right at the threshold that must meet in some table, on vectors made by
#: turning those of the sample; closer pairs meet more often.
RECALL = 0.99
#: With more tables than this, shorter keys are tried.
MOST_TABLES = 64
#: Rounds in which a rotation is improved.
ROUNDS = 20


class Index(NamedTuple):
    """Bits are the signs of `(unit vector - center) @ planes`. Table t has the bits
    `t * key_bits` to `(t + 1) * key_bits` as its key; vectors that are similar enough differ
    in at most `radius` bits."""

    center: np.ndarray
    planes: np.ndarray
    key_bits: int
    tables: int
    radius: int

    def bits(self, units: np.ndarray) -> np.ndarray:
        return (units - self.center) @ self.planes > 0

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """One number per row and table."""
        own = bits[:, :self.tables * self.key_bits].reshape(len(bits), self.tables, self.key_bits)
        return own @ (1 << np.arange(self.key_bits, dtype=np.int64))


def _rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Planes whose signs are close to the points themselves (iterative quantisation)."""
    axes = np.linalg.svd(points, full_matrices=False)[2].T
    reduced = points @ axes
    turn = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(np.where(reduced @ turn > 0, 1.0, -1.0).T @ reduced)
        turn = (left @ right).T
    return axes @ turn


def learn_index(sample: np.ndarray, count: int, similarity: float) -> Index:
    """An index for `count` vectors from unit vectors, one per row.

    Keys get longer as the corpus grows, so that about `CELL` vectors share one; few vectors
    need none. Tables, and rotations where one has too few bits, are added until `RECALL` of
    the pairs right at the threshold meet.
    """
    rng = np.random.default_rng(12)
    center = sample.mean(axis=0)
    points = np.resize(sample, (max(len(sample), 4096), sample.shape[1]))
    other = rng.normal(size=points.shape)
    other -= (other * points).sum(axis=1, keepdims=True) * points
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
    turned = similarity * points + math.sqrt(1 - similarity ** 2) * other
    index = Index(center, _rotation(sample - center, rng), max(0, math.ceil(math.log2(max(count, 1) / CELL))), 0, 0)
    met = np.zeros(len(points), bool)
    while met.mean() < RECALL:
        if index.tables == MOST_TABLES:
            index, met = index._replace(tables=0, key_bits=index.key_bits - 1), np.zeros(len(points), bool)
        index = index._replace(tables=index.tables + 1)
        while index.planes.shape[1] < index.tables * index.key_bits:
            index = index._replace(planes=np.hstack([index.planes, _rotation(sample - center, rng)]))
        one, two = (index.keys(index.bits(x))[:, -1] for x in (points, turned))
        met |= one == two
    apart = (index.bits(points) != index.bits(turned)).sum(axis=1)
    return index._replace(radius=int(np.quantile(apart, 0.999)))


def _coded(vectors: DataFrame, index: Index, width: int) -> DataFrame:
    """Adds `bits` (packed) and `keys` to the columns `copy` and `vector`."""
    shared = vectors.sparkSession.sparkContext.broadcast(index)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = shared.value.bits(_units(batch.column(1), width))
            packed = np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([r.tobytes() for r in packed], pa.binary()),
                 pa.array(list(shared.value.keys(bits)), pa.list_(pa.int64()))], names=["copy", "vector", "bits", "keys"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("copy", "vector").mapInArrow(code, f"copy binary, vector {kind}, bits binary, keys array<long>")


def _units(vectors: pa.Array, width: int) -> np.ndarray:
    rows = matrix(vectors, width)
    # Scaled first, so that squares of very large or small components stay in range.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _tiled(rows: DataFrame, tile: int) -> DataFrame:
    """Rows with `place` and `key` -> each row once for every pair of tiles (`low`, `high`) of
    its key that it belongs to; `own` is its tile."""
    sizes = written(rows.groupBy("place", "key").agg(F.ceil(F.count(F.lit(1)) / tile).alias("tiles")), "tiles")
    own = rows.join(sizes, ["place", "key"]).withColumn("own", F.pmod(F.xxhash64("copy"), "tiles"))
    pairs = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return pairs.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "tiles")


def _sides(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of a pair's lower tile and of its higher one; a tile alone is both."""
    own, low = group["own"].to_numpy(), group["low"][0].as_py()
    one = np.flatnonzero(own == low)
    return one, np.flatnonzero(own != low) if group["high"][0].as_py() != low else one


def _near(bits: np.ndarray, keys: np.ndarray, one: np.ndarray, other: np.ndarray, radius: int) -> np.ndarray:
    """Which rows of `one` and `other` differ in at most `radius` bits and meet in this table
    first, so that no pair counts twice."""
    apart = sum(np.bitwise_count(word[one, None] ^ word[None, other]).astype(np.int16) for word in bits.T)
    near = (apart <= radius) & (one[:, None] != other[None, :])
    for earlier in keys.T:
        near &= earlier[one, None] != earlier[None, other]
    return near


def _codes(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Bits as 64-bit words, and the keys in the tables before the group's own."""
    bits = np.frombuffer(b"".join(group["bits"].to_pylist()), np.uint64).reshape(group.num_rows, -1)
    return bits, np.stack(group["keys"].to_numpy())[:, :group["place"][0].as_py()]


def _blocks(one: np.ndarray, other: np.ndarray) -> Iterator[np.ndarray]:
    rows = max(1, (1 << 20) // max(1, len(other)))
    return (one[start:start + rows] for start in range(0, len(one), rows))


def similar_vectors(vectors: DataFrame, index: Index, width: int, similarity: float) -> DataFrame:
    """Distinct vectors (`copy`, `copies`, `vector`) -> (`copy`, `links`, `near`).

    Each row says how many rows of other vectors one pair of tiles links to `copy`, and names
    one of them, `near`, so that chains of these names connect what all links connect.
    """
    coded = written(_coded(vectors, index, width), "vector-bits")
    tables = coded.select("copy", "bits", "keys", F.posexplode("keys").alias("place", "key"))
    radius = index.radius

    def candidates(group: pa.Table) -> pa.Table:
        one, other = _sides(group)
        bits, keys = _codes(group)
        found = np.zeros(group.num_rows, bool)
        for rows in _blocks(one, other):
            near = _near(bits, keys, rows, other, radius)
            found[rows] |= near.any(axis=1)
            found[other] |= near.any(axis=0)
        return group.select(["copy", "place", "key", "own", "low", "high"]).filter(pa.array(found))

    pair = ["place", "key", "low", "high"]
    found = _tiled(tables, TILE).groupBy(*pair).applyInArrow(
        candidates, "copy binary, place int, key long, own long, low long, high long")
    # Only vectors with a candidate travel, and only to the tables that found one.
    full = found.join(coded, "copy").join(vectors.select("copy", "copies"), "copy")

    def compare(group: pa.Table) -> pa.Table:
        one, other = _sides(group)
        units, copies = _units(group["vector"].combine_chunks(), width), group["copies"].to_numpy()
        bits, keys = _codes(group)
        links, near = np.zeros(group.num_rows, np.int64), np.arange(group.num_rows)
        for rows in _blocks(one, other):
            close = _near(bits, keys, rows, other, radius) & (units[rows] @ units[other].T >= similarity)
            links[rows] += close @ copies[other]
            if one is not other:
                links[other] += copies[rows] @ close
            near = _joined(near, rows, other, close)
        names = group["copy"].combine_chunks()
        return pa.table({"copy": names, "links": links, "near": names.take(pa.array(near))}).filter(pa.array(links > 0))

    return full.groupBy(*pair).applyInArrow(compare, "copy binary, links long, near binary")


def _joined(labels: np.ndarray, one: np.ndarray, other: np.ndarray, close: np.ndarray) -> np.ndarray:
    """Lowers labels until linked rows have the same one."""
    i, j = np.nonzero(close)
    i, j = one[i], other[j]
    while len(i) and (labels[i] != labels[j]).any():
        low = np.minimum(labels[i], labels[j])
        # Roots are lowered too, so that what earlier rows joined stays joined.
        np.minimum.at(labels, labels[i], low)
        np.minimum.at(labels, labels[j], low)
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _digested(vectors: DataFrame) -> DataFrame:
    """Columns `id` and `vector` -> the same with `copy`, a digest that equal vectors share."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            # Adding zero makes negative zeros positive.
            values, ends = column.flatten().to_numpy(zero_copy_only=False) + 0.0, column.offsets.to_numpy() - column.offsets[0].as_py()
            prints = [hashlib.blake2b(values[a:b], digest_size=16).digest() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints, pa.binary())], names=["id", "vector", "copy"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields)
    return vectors.mapInArrow(digest, f"{kinds}, copy binary")


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                           similarity: float = 0.95) -> DataFrame:
    """For each vector, how many others are near duplicates, and the group it belongs to.

    Two rows are linked when the cosine of their vectors, in double precision, is at least
    `similarity` and the index finds the pair, as it does for at least 99 of 100 pairs right
    at the threshold; equal vectors are always linked. Returns one row per row: the id,
    `n_links` (other rows linked directly), `component_id` (smallest id reachable through
    links) and `kept` (whether that is the row's own id). Vectors that are missing, empty or
    all zero, or that have a missing, infinite or undefined component, link with nothing.
    Shorter vectors are filled up with zeros.

    The index is learned from about 8,192 vectors and holds all of them. Comparisons within
    a group of n near copies grow with n squared; the rows that tasks exchange don't.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    usable = is_finite("vector") & F.exists("vector", lambda x: x != 0)
    digested = _digested(rows.where(usable))
    distinct = written(digested.groupBy("copy").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")), "distinct-vectors")
    count, width = distinct.count(), longest(distinct, "vector")
    unlinked = F.struct(F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    found = rows.where(~usable).select("id", unlinked.alias("found"))
    if count:
        every = F.lit(-(-count // SAMPLE))
        sample = distinct.where(F.pmod(F.xxhash64("copy"), every) == 0).select("vector").limit(2 * SAMPLE).toArrow()
        if not sample.num_rows:
            sample = distinct.select("vector").limit(1).toArrow()
        index = learn_index(_units(sample["vector"].combine_chunks(), width), count, similarity)
        links = written(similar_vectors(distinct, index, width, similarity), "vector-links")
        roots = component_roots(links, "copy", "near").withColumnRenamed("node", "copy")
        grouped = distinct.join(roots, "copy", "left").join(links.groupBy("copy").agg(F.sum("links").alias("links")), "copy", "left").select(
            "copy", "first", F.coalesce("root", "copy").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
        grouped = written(grouped, "vector-groups")
        names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
        named = written(grouped.join(names, "root").select("copy", F.struct("n_links", "component_id").alias("found")), "vector-names")
        found = found.unionByName(digested.select("id", "copy").join(named, "copy").select("id", "found"))
    return found.select(F.col("id").alias(vec_id), "found.*", F.col("id").eqNullSafe(F.col("found.component_id")).alias("kept"))

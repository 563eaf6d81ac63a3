"""Product codes of vectors in integer arithmetic: the same bytes on every machine.

Vectors become integers and are cut into parts; each part is replaced by the index of its
nearest codebook entry. Entries and parts go through a Walsh-Hadamard transform, which
keeps distances up to a known factor and puts most of a difference into the first
coefficients in sequency order. Squared differences are added up in that order, and an entry
is dropped as soon as its sum exceeds the distance of a known one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.common import written
from recordsmith.llm.vectors import is_finite, longest, matrix

#: A component is stored as floor(SCALE * x).
SCALE = 1024
#: Largest integer component: squared distances of up to 2^14 components then fit 64 bits.
LARGEST = 1 << 22
#: Parts compared with a codebook at once, and coefficients before the first elimination.
ROWS, FIRST = 2048, 4


def _butterfly(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row in natural order; only sums and differences."""
    count, size = rows.shape
    step = 1
    while step < size:
        pairs = rows.reshape(count, -1, 2, step)
        one, other = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([one + other, one - other], axis=2).reshape(count, size)
        step *= 2
    return rows


@lru_cache
def _sequency(size: int) -> np.ndarray:
    """Places of the Walsh functions by their number of sign changes."""
    return np.argsort((np.diff(_butterfly(np.eye(size, dtype=np.int64))) != 0).sum(axis=1))


def walsh(rows: np.ndarray) -> np.ndarray:
    """Rows of integers, padded with zeros to a power of two, as coefficients in sequency
    order. Squared distances grow by exactly the padded length."""
    size = 1 << max(0, rows.shape[1] - 1).bit_length()
    padded = np.zeros((len(rows), size), np.int64)
    padded[:, :rows.shape[1]] = rows
    return _butterfly(padded)[:, _sequency(size)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of parts and of codebook entries -> for each part the index of its
    nearest entry, the lowest of equally near ones, and the squared distance."""
    size = parts.shape[1]
    sums = np.zeros((len(parts), len(entries)), np.int64)
    for k in range(min(FIRST, size)):
        sums += (parts[:, k, None] - entries[None, :, k]) ** 2
    # The entry that leads so far gives a distance that no nearest entry exceeds.
    limit = ((parts - entries[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    part, entry = np.nonzero(sums <= limit[:, None])
    sums, done = sums[part, entry], FIRST
    while done < size:
        block = slice(done, 2 * done)
        sums += ((parts[part, block] - entries[entry, block]) ** 2).sum(axis=1)
        near = sums <= limit[part]
        part, entry, sums, done = part[near], entry[near], sums[near], 2 * done
    order = np.lexsort((entry, sums, part))
    first = order[np.unique(part[order], return_index=True)[1]]
    return entry[first], sums[first] // size


class Codebooks(NamedTuple):
    """`entries` by part, entry and position; vectors have `width` components, zeros included."""

    entries: np.ndarray
    width: int

    def digest(self) -> str:
        """SHA-256 of all integers in order, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _integers(vectors: pa.Array, width: int) -> np.ndarray:
    scaled = np.floor(matrix(vectors, width) * SCALE)
    if np.abs(scaled).max(initial=0) > LARGEST:
        raise ValueError(f"vector components must stay below {LARGEST // SCALE}")
    return scaled.astype(np.int64)


def _assigned(vectors: pa.Array, books: Codebooks) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (integer parts, entry indexes, squared distances), each by row and part."""
    parts, _, length = books.entries.shape
    coefficients = [walsh(e) for e in books.entries]
    for start in range(0, len(vectors), ROWS):
        rows = _integers(vectors.slice(start, ROWS), books.width).reshape(-1, parts, length)
        found = [nearest(walsh(rows[:, p]), coefficients[p]) for p in range(parts)]
        yield rows, np.stack([i for i, _ in found], axis=1), np.stack([d for _, d in found], axis=1)


def _improved(vectors: DataFrame, vector: str, books: Codebooks) -> Codebooks:
    """Each entry becomes the floored mean of its parts. Every task adds up its own parts, so
    one row per entry and task is shuffled, and one per entry reaches the driver."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    parts, count, length = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, used = np.zeros((parts, count, length), np.int64), np.zeros((parts, count), np.int64)
        for batch in batches:
            for rows, entries, _ in _assigned(batch.column(0), shared.value):
                for p in range(parts):
                    np.add.at(total[p], entries[:, p], rows[:, p])
                    used[p] += np.bincount(entries[:, p], minlength=count)
        part, entry = np.nonzero(used)
        yield pa.RecordBatch.from_pydict({"part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
                                          "n": used[part, entry], "sums": pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))})

    each = vectors.select(vector).mapInArrow(sums, "part int, entry int, n long, sums array<long>")
    means = each.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(length)]).alias("sums"))
    entries = books.entries.copy()
    for row in means.toLocalIterator():
        entries[row["part"], row["entry"]] = np.array(row["sums"]) // row["n"]
    return books._replace(entries=entries)


def learn_codebooks(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                    parts: int = 4, size: int = 256, rounds: int = 4) -> Codebooks:
    """Codebooks of `size` entries for each of `parts` equal stretches of the vectors.

    They start as the parts of the vectors with the smallest ids, in order (fewer ids give
    fewer entries, none at all a single zero), and are improved `rounds` times over all vectors. Vectors must be
    finite; shorter ones, and lengths that `parts` doesn't divide, are filled up with zeros.
    """
    length = -(-longest(vectors, vector) // parts)
    ids = [r[0] for r in vectors.select(vec_id).where(F.col(vec_id).isNotNull()).distinct().orderBy(vec_id).limit(size).collect()]
    first = vectors.where(F.col(vec_id).isin(ids)).groupBy(vec_id).agg(F.min(vector)).sort(vec_id).collect()
    start = _integers(pa.array([r[1] for r in first] or [[]], pa.list_(pa.float64())), parts * length)
    books = Codebooks(start.reshape(len(start), parts, length).transpose(1, 0, 2), parts * length)
    for _ in range(rounds if ids else 0):
        books = _improved(vectors, vector, books)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """Adds `code`, two hexadecimal digits for each part, and `error`, the squared distance
    between the vector's integers and the entries that its code names."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    others = [c for c in vectors.columns if c not in (vector, "code", "error")]
    rows = vectors.select(vector, *others)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, d) for _, i, d in _assigned(batch.column(0), shared.value)]
            codes = [bytes(row).hex() for i, _ in found for row in i.astype(np.uint8)]
            errors = np.concatenate([np.zeros(0, np.int64), *[d.sum(axis=1) for _, d in found]])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(codes, pa.string()), pa.array(errors)],
                                             names=[*others, "code", "error"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(encode, f"{kept}, code string, error long")


def code_table(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
               parts: int = 4, size: int = 256, rounds: int = 4) -> DataFrame:
    """Learns codebooks from all vectors and encodes each with them.

    Returns the id, `code`, `error`, `label_error` (errors added up over the rows of the same
    label; missing labels are one) and `codebooks_sha256`. Vectors that are missing or have a
    missing, infinite or undefined component are left out. Rows with a repeated or missing id
    are encoded like any other. `size` may be at most 256.
    """
    kept = vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")).where(is_finite(F.col(vector)))
    books = learn_codebooks(kept, "id", "vector", parts, size, rounds)
    coded = written(encode_vectors(kept, books, "vector"), "vector-codes")
    # One row per label and task is shuffled; Spark then sends the small sums to the vectors.
    labels = written(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "l")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("l"))).select(
        F.col("id").alias(vec_id), "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))

"""Near duplicates by SimHash, with an exact search for fingerprints a few bits apart.

Two fingerprints that differ in r bits have population counts at most r apart, also when
the counts of their quarters are compared and the differences added up. Fingerprints are
therefore put into cells by the population counts of their quarters, cells are cut into
tiles, and numpy compares only tiles whose counts differ by no more than the radius.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.common import settled
from recordsmith.llm.graph import component_roots

#: The seed of Spark's own xxhash64.
SEED = 42
#: A fingerprint has four quarters of 16 bits, each with 0 to 16 bits set.
QUARTERS, QUARTER_BITS = 4, 16
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles, A-Z in lower case, as a signed 64-bit integer.

    Each shingle counts as often as it occurs. A bit is set when more than half of the
    shingles' XXH64 hashes have it. A text of fewer words is one shingle; a text without
    words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.fromiter(map(len, words), np.int64, len(words)).cumsum() + np.arange(len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    spans = zip(starts[:len(last)].tolist(), last.tolist())
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    while part := [digest(joined[a:b], SEED) for a, b in itertools.islice(spans, CHUNK)]:
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(last), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """Documents -> (`id`, `print`)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array((fingerprint(t.as_py(), shingle) for t in batch.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], names=["id", "print"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, print long")


def _cell(prints: Column) -> Column:
    """The population counts of the quarters, as digits of one number."""
    mask = (1 << QUARTER_BITS) - 1
    counts = [F.bit_count(F.shiftrightunsigned(prints, QUARTER_BITS * q).bitwiseAND(mask)) for q in range(QUARTERS)]
    cell = F.lit(0)
    for count in counts:
        cell = cell * 100 + count
    return cell.cast("int")


def _steps(radius: int) -> list[int]:
    """Differences of cell numbers whose counts are within the radius, one of each pair of
    opposite ones. Digits run to 16 of 100, so a sum never reaches another real cell."""
    steps = []
    for step in itertools.product(range(-radius, radius + 1), repeat=QUARTERS):
        number = sum(d * 100 ** (QUARTERS - 1 - q) for q, d in enumerate(step))
        if sum(map(abs, step)) <= radius and number >= 0:
            steps.append(number)
    return sorted(steps)


def linked(one: np.ndarray, other: np.ndarray, radius: int, rows: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Compares each fingerprint of `one` with each of `other`. Returns links that connect
    the same fingerprints as all pairs within the radius would, at most one per entry."""
    both = np.concatenate([one, other])
    # numpy counts the bits of a negative number's absolute value.
    one, other = one.view(np.uint64), other.view(np.uint64)
    labels = np.arange(len(both))
    for start in range(0, len(one), rows):
        i, j = np.nonzero(np.bitwise_count(one[start:start + rows, None] ^ other[None, :]) <= radius)
        i, j = i + start, j + len(one)
        while len(i):
            low = np.minimum(labels[i], labels[j])
            if (low == labels[i]).all() and (low == labels[j]).all():
                break
            # Roots are lowered, not entries, so that what earlier rows joined stays joined.
            np.minimum.at(labels, labels[i], low)
            np.minimum.at(labels, labels[j], low)
            while (labels[labels] != labels).any():
                labels = labels[labels]
    moved = both != both[labels]
    return both[moved], both[labels][moved]


def near_links(prints: DataFrame, radius: int, tile: int = 2048) -> DataFrame:
    """Distinct fingerprints (column `print`) -> (`one`, `other`), links that connect
    exactly the fingerprints that chains of steps of at most `radius` bits connect."""
    celled = prints.select("print", _cell(F.col("print")).alias("cell"))
    sizes = celled.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / tile).alias("parts"))
    tiles = settled(celled.join(sizes, "cell")
                    .groupBy("cell", F.pmod(F.xxhash64("print"), "parts").alias("part"))
                    .agg(F.collect_list("print").alias("prints")))
    # Which tiles to compare is settled first, so that each pair of tiles travels by itself
    # and a popular cell is spread over many tasks.
    places = tiles.select("cell", "part")
    left = places.select(F.col("cell").alias("from"), F.col("part").alias("from_part"), F.explode(F.array(*map(F.lit, _steps(radius)))).alias("step"))
    parts = settled(places.groupBy("cell").agg(F.collect_list("part").alias("parts")))
    pairs = (left.join(parts, F.col("from") + F.col("step") == F.col("cell")).select("from", "from_part", "step", "cell", F.explode("parts").alias("part"))
             .where((F.col("step") > 0) | (F.col("from_part") <= F.col("part"))))
    first = tiles.select(F.col("cell").alias("from"), F.col("part").alias("from_part"), F.col("prints").alias("one"))
    near = pairs.join(first, ["from", "from_part"]).join(tiles, ["cell", "part"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [linked(one, other, radius) for one, other in zip(batch["one"], batch["prints"])]
            if found:
                yield pd.DataFrame({"one": np.concatenate([a for a, _ in found]), "other": np.concatenate([b for _, b in found])})

    return near.select("one", "prints").mapInPandas(compare, "one long, other long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """For each document its SimHash and the group of near duplicates it belongs to.

    Documents are linked when their fingerprints differ in at most `radius` bits, and
    groups are what chains of links connect. Returns one row per row of `docs`: the id,
    `fingerprint` (16 hex digits) and `component_id`, the smallest id of the group. A
    missing text counts as empty; texts without words have fingerprint zero and are linked
    like any other. Ids that are null never name a group unless all its ids are null.
    """
    rows = settled(fingerprints(docs, doc_id, text, shingle))
    distinct = rows.groupBy("print").agg(F.min("id").alias("first"))
    roots = component_roots(near_links(distinct.select("print"), radius), "one", "other")
    grouped = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "root").select("print", "component_id")
    return rows.join(named, "print").select(
        F.col("id").alias(doc_id), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")

"""Exact duplicates, found by exchanging compressed fingerprints before any text moves.

Every partition hashes its texts, sorts the hashes, and sends each owner of a hash range
its part as Golomb-Rice codes (a few bytes a document). An owner that sees a hash twice
sets its bit in a bitmap of fixed size, which returns to all partitions. Only texts whose
bit is set are shuffled, and grouped by their bytes, so a hash collision can't merge two
texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.common import SPACES, whole_text

#: Bits of a fingerprint.
HASH_BITS = 48
#: The bitmap has at least this many bits for each document, up to 2^MOST_BITS (256 MB).
BITS_EACH, MOST_BITS = 8, 31
#: A bitmap page has 2^15 bits, as 512 words of 64 bits.
PAGE_BITS = 15
#: Fingerprints that a partition codes at once.
CHUNK = 1 << 18


def normalized_text(text: Column | str) -> Column:
    """The text with each run of ASCII white space replaced by one space; null as empty."""
    return F.regexp_replace(whole_text(text), SPACES, " ")


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted non-negative integers -> (remainder bits, unary quotients, remainders)."""
    gaps = np.diff(values, prepend=0)
    bits = max(0, int(gaps.mean()).bit_length() - 1)
    ends = np.cumsum((gaps >> bits) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 1
    rest = ((gaps[:, None] >> np.arange(bits)) & 1).astype(np.uint8)
    return bits, np.packbits(unary).tobytes(), np.packbits(rest).tobytes()


def golomb_decode(count: int, bits: int, unary: bytes, rest: bytes) -> np.ndarray:
    """The integers that `golomb_encode` coded."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))
    high = np.diff(ends, prepend=-1) - 1
    low = np.unpackbits(np.frombuffer(rest, np.uint8), count=count * bits).reshape(count, bits)
    return np.cumsum((high << bits) | (low @ (1 << np.arange(bits, dtype=np.int64))))


def _sender(owner_bits: int):
    """Codes a partition's fingerprints for their owners. A fingerprint that a partition
    holds more than once is sent twice, however often it occurs."""
    shift = HASH_BITS - owner_bits

    def code(prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        values, counts = np.unique(prints, return_counts=True)
        values = np.repeat(values, np.minimum(counts, 2))
        rows = []
        for owner in np.unique(values >> shift):
            own = values[(values >> shift) == owner] - (owner << shift)
            rows.append((int(owner), len(own), *golomb_encode(own)))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                names=["owner", "n", "bits", "unary", "rest"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False))
            size += len(held[-1])
            if size >= CHUNK:
                yield from code(np.concatenate(held))
                held, size = [], 0
        if size:
            yield from code(np.concatenate(held))

    return send


def _owner(owner_bits: int, filter_bits: int):
    """Merges what all partitions sent to one owner into pages of the bitmap."""

    def mark(codes: pd.DataFrame) -> pd.DataFrame:
        sent = np.concatenate([golomb_decode(*row) for row in codes[["n", "bits", "unary", "rest"]].itertuples(index=False)])
        values, counts = np.unique(sent, return_counts=True)
        base = int(codes["owner"].iloc[0]) << (HASH_BITS - owner_bits)
        slots = np.unique((values[counts > 1] + base) >> (HASH_BITS - filter_bits))
        pages = []
        for page in np.unique(slots >> PAGE_BITS):
            bits = np.zeros(1 << PAGE_BITS, np.uint8)
            bits[slots[(slots >> PAGE_BITS) == page] & ((1 << PAGE_BITS) - 1)] = 1
            pages.append((int(page), np.packbits(bits, bitorder="little").view("<i8")))
        return pd.DataFrame(pages, columns=["page", "words"])

    return mark


def repeated_pages(prints: DataFrame, filter_bits: int) -> DataFrame:
    """One column of fingerprints -> (`page`, `words`), the set bits of fingerprints that
    occur more than once. At most 2^(filter_bits - 3) bytes in all."""
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owner_bits = min((partitions - 1).bit_length(), filter_bits - PAGE_BITS)
    codes = prints.mapInArrow(_sender(owner_bits), "owner int, n int, bits int, unary binary, rest binary")
    return codes.groupBy("owner").applyInPandas(_owner(owner_bits, filter_bits), "page long, words array<long>")


def _suspects(docs: DataFrame, text: str, filter_bits: int | None) -> DataFrame:
    """Documents as (`row`, `body`, `suspect`): all columns, the normalized text, and
    whether another document may have it too."""
    if filter_bits is None:
        filter_bits = min(MOST_BITS, max(PAGE_BITS, (BITS_EACH * docs.count()).bit_length()))
    body = docs.select(F.struct("*").alias("row"), normalized_text(docs[text]).alias("body"))
    hashed = body.withColumn("print", F.shiftrightunsigned(F.xxhash64("body"), 64 - HASH_BITS))
    pages = repeated_pages(hashed.select("print"), filter_bits)
    slot = F.shiftright("print", HASH_BITS - filter_bits)
    word = F.get("words", F.shiftright(slot.bitwiseAND((1 << PAGE_BITS) - 1), 6).cast("int"))
    return (hashed.join(F.broadcast(pages), F.shiftright(slot, PAGE_BITS) == pages["page"], "left")
            .select("row", "body", F.coalesce(F.getbit(word, slot.bitwiseAND(63).cast("int")) == 1, F.lit(False)).alias("suspect")))


def _groups(suspects: DataFrame, doc_id: str) -> DataFrame:
    """Suspects -> (`digest`, `first`, `copies`) for each text that several of them have.
    The texts themselves are the grouping key; each partition sends a text once."""
    return (suspects.where("suspect").groupBy("body")
            .agg(F.min(F.col("row")[doc_id]).alias("first"), F.count(F.lit(1)).alias("copies"))
            .where("copies > 1").select(F.sha2("body", 256).alias("digest"), "first", "copies"))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", filter_bits: int | None = None) -> DataFrame:
    """For each document: which one of the documents with the same text stays.

    Texts are the same when they are equal after replacing each run of ASCII white space by
    one space; a missing text counts as empty. Returns one row per row of `docs`: the id,
    `keep_id` (smallest id with that text), `group_size`, `kept`, and `text_sha256` of the
    normalized text. Rows that repeat the smallest id are all `kept`. Where all ids of a
    text are null, `keep_id` is null and the rows are kept. Other columns are ignored.

    The bitmap that every executor receives has 2^`filter_bits` bits, by default 8 to 16 for
    each document and 256 MB at most. A fuller bitmap only has more texts compared.
    """
    marked = _suspects(docs.select(doc_id, text), text, filter_bits)
    groups = _groups(marked, doc_id)
    rows = marked.select(F.col("row")[doc_id].alias("id"), F.sha2("body", 256).alias("digest"))
    alone = F.col("copies").isNull()
    keep = F.when(alone, F.col("id")).otherwise(F.col("first"))
    return rows.join(groups, "digest", "left").select(
        F.col("id").alias(doc_id), keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", filter_bits: int | None = None) -> DataFrame:
    """The documents, each text once: the row with the smallest id stays, with all its
    columns. Of rows that repeat both id and text, any one stays. Only texts that may have
    copies are shuffled."""
    marked = _suspects(docs, text, filter_bits)
    # Each partition keeps one row of a text before anything is shuffled.
    order = F.struct(F.col("row")[doc_id].isNull(), F.col("row")[doc_id])
    first = marked.where("suspect").groupBy("body").agg(F.min_by("row", order).alias("row"))
    return marked.where(~F.col("suspect")).select("row.*").unionByName(first.select("row.*"))

"""Convert legacy ARC web archives to WARC, and read WARC archives.

ARC files come in two versions whose record headers differ; the file's first record says
which fields they have. Each record is cut out by its declared length. WARC records get the
identifiers, timestamps, types and digests that ARC lacks. A payload that was captured
before becomes a revisit record, which refers to the first capture and doesn't repeat it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.llm.common import written

#: Field names by ARC version, for files whose first record doesn't list them.
FIELDS = {
    1: ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    2: ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"],
}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Between two records of a WARC file.
RECORD_END = "\r\n\r\n"

_LINE = re.compile(rb"[^\r\n][^\n]*")
_HEADER_LINE = re.compile(rb"^[A-Za-z][A-Za-z0-9+.-]*:[^\n]* [0-9]+\r?$", re.MULTILINE)

_CAPTURES = ("record_id string, url string, ip string, captured string, media string, head binary, payload binary, "
             "payload_digest string, payload_bytes long")


def _arc_header(line: bytes, layouts: list[list[str]]) -> tuple[list[str], list[str], int] | None:
    """A line that is surely a record header -> (field names, fields, length): it has an
    address with a scheme, a date and a length."""
    text = line.decode("utf-8", "replace").rstrip("\r")
    for names in layouts:
        parts = text.rsplit(" ", len(names) - 1)
        if len(parts) == len(names) and re.fullmatch("[0-9]+", parts[-1]):
            fields = dict(zip(names, parts))
            if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", parts[0]) and re.fullmatch("[0-9]{8,14}", fields.get("Archive-date", "")):
                return names, parts, int(parts[-1])
    return None


def _next_header(content: bytes, at: int, stop: int, layouts: list[list[str]]) -> int:
    """Start of the first line in `at`..`stop` that is a header whose record fits, else `stop`."""
    for found in _HEADER_LINE.finditer(content, at, stop):
        header = _arc_header(found[0], layouts)
        end = found.end() + 1 + header[2] if header else len(content) + 1
        if end == len(content) or content[end:end + 1] in (b"\n", b"\r"):
            return found.start()
    return stop


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """An ARC file -> (offset, header fields, body) of each record but the first.

    A URL may hold spaces, so fields are read from the end of the line. Where a header or
    its length is damaged, what lies before the next header is one record without fields,
    so that nothing is lost unseen.
    """
    at, names, layouts = 0, FIELDS[1], list(FIELDS.values())
    while at < len(content):
        if content[at:at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        stop = content.find(b"\n", at)
        stop = stop if stop >= 0 else len(content)
        line = content[at:stop].decode("utf-8", "replace").rstrip("\r")
        is_first = line.startswith("filedesc://")
        if not is_first and (sure := _arc_header(content[at:stop], layouts)):
            names = sure[0]
        parts = line.rsplit(" ") if is_first else line.rsplit(" ", len(names) - 1)
        length = int(parts[-1]) if parts[-1].isascii() and parts[-1].isdigit() else -1
        end = stop + 1 + length
        whole = length >= 0 and end <= len(content) and (len(parts) == len(names) or is_first)
        if whole and end < len(content):
            after = _LINE.search(content, end)
            if after and not after[0].startswith(b"filedesc://") and not _arc_header(after[0], layouts):
                # This length or the next header is damaged; a record inside the body tells that it is the length.
                whole = content[end:end + 1] in (b"\n", b"\r") and _next_header(content, stop + 1, end, layouts) == end
        if not whole:
            end = _next_header(content, min(stop + 1, len(content)), len(content), layouts)
            yield at, {}, content[at:end]
        elif is_first:
            lines = content[stop + 1:end].decode("utf-8", "replace").splitlines()
            version = 2 if lines and lines[0].startswith("2") else 1
            names = lines[1].split() if len(lines) > 1 and lines[1].startswith("URL ") else FIELDS[version]
            layouts = [names]
        else:
            yield at, dict(zip(names, parts)), content[stop + 1:end]
        at = end


def _iso_date(digits: str) -> str:
    d = digits.ljust(14, "0") if digits.isdigit() else "19700101000000"
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def captures(archives: DataFrame) -> DataFrame:
    """ARC files (`path`, `content`, as Spark's binaryFile source gives them) -> one row per
    record, its HTTP head apart from its payload. Compressed files are recognised."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"binary": pa.binary(), "long": pa.int64()}.get(k, pa.string()))
                            for n, k in (c.split() for c in _CAPTURES.split(", "))])
        for batch in batches:
            for path, content in zip(*(c.to_pylist() for c in batch.columns)):
                content = content or b""
                if content[:2] == b"\x1f\x8b":
                    content = gzip.decompress(content)
                rows, held = [], 0
                for at, fields, body in arc_records(content):
                    head, blank, payload = body.partition(b"\r\n\r\n")
                    if not (body.startswith(b"HTTP/") and blank):
                        head, blank, payload = b"", b"", body
                    rows.append((f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}", fields.get("URL"),
                                 fields.get("IP-address"), _iso_date(fields.get("Archive-date", "")), fields.get("Content-type"),
                                 head + blank, payload, hashlib.sha256(payload).hexdigest(), len(payload)))
                    held += len(payload)
                    if held > 1 << 23:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return archives.select("path", "content").mapInArrow(parse, _CAPTURES)


def _record(row: dict) -> bytes:
    """One WARC record, without the two line ends that follow it."""
    revisit, http = row["refers_to"] is not None, bool(row["head"])
    block = row["head"] if revisit else row["head"] + row["payload"]
    kind = "revisit" if revisit else "response" if http else "resource"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{row['record_id']}>", f"WARC-Date: {row['captured']}",
             f"WARC-Payload-Digest: sha256:{row['payload_digest']}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
             f"Content-Type: {'application/http; msgtype=response' if http else row['media'] or 'application/octet-stream'}"]
    lines += [f"{name}: {row[key]}" for name, key in (("WARC-Target-URI", "url"), ("WARC-IP-Address", "ip")) if row[key]]
    if revisit:
        lines += [f"WARC-Refers-To: <{row['refers_to']}>", f"WARC-Refers-To-Date: {row['refers_date']}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def convert_archives(archives: DataFrame, folder: str, order: Column | None = None, least_bytes: int = 100,
                     file_records: int = 10_000) -> None:
    """Writes the records of ARC files as gzipped WARC files into a new `folder`.

    Of captures with the same payload of at least `least_bytes`, the first is written whole
    and the others as revisits. `order` is an expression over the columns of `captures` that
    says which is first; by default the capture date. Ties go to the smallest record id.
    Payloads are any bytes. Spark writes the files, to any store it knows. An archive that is
    given twice has its records written once more, under the same ids. Without archives,
    without content or without records, the folder has no records.
    """
    found = captures(archives)
    rank = F.struct((order if order is not None else F.col("captured")).alias("rank"), "record_id", "captured")
    repeated = written(
        found.where(F.col("payload_bytes") >= least_bytes).groupBy(F.col("payload_digest").alias("seen"))
        .agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
        .select("seen", F.col("first.record_id").alias("first_id"), F.col("first.captured").alias("first_date")), "payloads")
    later = F.col("first_id") != F.col("record_id")
    rows = found.join(repeated, F.col("payload_digest") == F.col("seen"), "left").select(
        "record_id", "url", "ip", "captured", "media", "head", F.when(later, None).otherwise(F.col("payload")).alias("payload"),
        "payload_digest", F.when(later, F.col("first_id")).alias("refers_to"), F.when(later, F.col("first_date")).alias("refers_date"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                records = pa.array(map(_record, batch.slice(start, 500).to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([records], names=["record"])

    (rows.mapInArrow(build, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", RECORD_END).option("maxRecordsPerFile", file_records).option("compression", "gzip").text(folder))


def warc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """An uncompressed WARC stream -> (header fields, block) of each record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:60]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """WARC files, gzipped or not -> one row per record.

    Columns: `record_id`, `record_type`, `url`, `captured`, `head` (of the HTTP response, as
    text), `payload` (null for revisits, and throughout unless `payloads`), `payload_bytes`,
    `payload_digest`, `refers_to`. For whole payloads, size and digest are those of the bytes
    read; a revisit has the declared digest and no size.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = io.BytesIO(content.as_py())
                stream = gzip.GzipFile(fileobj=data) if data.getbuffer()[:2] == b"\x1f\x8b" else data
                rows, held = [], 0
                for fields, block in warc_records(io.BufferedReader(stream)):
                    head, blank, payload = block.partition(b"\r\n\r\n") if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
                    revisit = fields["warc-type"] == "revisit"
                    digest = fields.get("warc-payload-digest", "").partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest()
                    rows.append({"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"], "url": fields.get("warc-target-uri"),
                                 "captured": fields.get("warc-date"), "head": (head + blank).decode("utf-8", "replace"),
                                 "payload": payload if payloads and not revisit else None, "payload_bytes": None if revisit else len(payload),
                                 "payload_digest": digest, "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None})
                    held += len(payload) if payloads else 100
                    if held > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    names = ["record_id", "record_type", "url", "captured", "head", "payload", "payload_bytes", "payload_digest", "refers_to"]
    kinds = {"payload": "binary", "payload_bytes": "long"}
    schema = pa.schema([(n, {"binary": pa.binary(), "long": pa.int64()}.get(kinds.get(n), pa.string())) for n in names])
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(parse, ", ".join(f"{n} {kinds.get(n, 'string')}" for n in names))


def with_originals(records: DataFrame, key: Column) -> DataFrame:
    """Records of `read_archives`, revisits completed from the record that they refer to.

    Revisits get its `payload_bytes`. `key` is an expression over the records' columns; the
    new column `original` holds its value for the record referred to, and null for records
    that are no revisits or whose original is in none of the archives.
    """
    originals = records.where(F.col("refers_to").isNull()).select(
        F.col("record_id").alias("first_id"), key.alias("original"), F.col("payload_bytes").alias("first_bytes")).dropDuplicates(["first_id"])
    return (records.join(originals, F.col("refers_to") == F.col("first_id"), "left")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "first_bytes")).drop("first_id", "first_bytes"))

"""Converting legacy ARC web archives to WARC, and reading WARC archives.

An ARC file opens with a block that names its version and the fields of its record header lines;
each record is such a line and as many bytes as it declares. Conversion gives every record
what WARC asks for: an identifier, an ISO timestamp, a type and a payload digest. Records whose
payload was already seen become revisits that point to the one kept.

Files are read and written by Spark's own readers and writers, so they may lie in any store.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = b"\r\n\r\n"
BATCH_BYTES = 16_000_000
BUNDLE_BYTES = 4_000_000
BUNDLES_PER_FILE = 64
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARC_RECORD = pa.schema([
    ("url", pa.string()), ("ip", pa.string()), ("archived", pa.string()), ("mime", pa.string()), ("head", pa.binary()),
    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("truncated", pa.bool_()),
])
ARC_DDL = (
    "url string, ip string, archived string, mime string, head binary, "
    "payload binary, payload_bytes bigint, payload_digest string, truncated boolean"
)
WARC_RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("archived", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("head", pa.binary()), ("payload", pa.binary()),
])
WARC_DDL = (
    "record_id string, record_type string, url string, archived string, refers_to string, "
    "payload_digest string, payload_bytes bigint, head binary, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def opened(content: bytes) -> BinaryIO:
    """An archive file to read from; a gzipped one is unpacked as it is read."""
    file = io.BytesIO(content)
    return gzip.GzipFile(fileobj=file) if content[:2] == b"\x1f\x8b" else file


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header, with the empty line that ends it, and the payload; other blocks have no header."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    return head + gap, payload


def parse_arc(file: BinaryIO) -> Iterator[tuple]:
    """The records of one ARC file, in the order of `ARC_RECORD`, read one at a time.

    The first block's last line names the header fields of its version. Unescaped spaces in old URLs
    are allowed for: all fields after the URL are taken from the right. A record cut off by the end
    of the file comes out as far as it goes, marked truncated; one cut within its header line has no
    content and is left out.
    """
    first = file.readline().split()
    if not first or not first[0].startswith(b"filedesc:"):
        raise ValueError("an ARC file must open with a filedesc record")
    names = file.read(int(first[-1])).split(b"\n")[1].decode().lower().split(" ")
    while (line := file.readline()).endswith(b"\n"):
        if not line.strip():
            continue
        fields = dict(zip(names, line[:-1].decode("utf-8", "replace").rsplit(" ", len(names) - 1)))
        size = int(fields["archive-length"])
        block = file.read(size)
        head, payload = split_http(block)
        yield (fields["url"], fields["ip-address"], fields["archive-date"], fields["content-type"], head,
               payload, len(payload), payload_digest(payload), len(block) < size)


def parse_warc(file: BinaryIO) -> Iterator[tuple]:
    """The response, resource and revisit records of one WARC file, in the order of `WARC_RECORD`, read one at a time."""
    while version := file.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record before byte {file.tell()}")
        fields = {}
        while line := file.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        block = file.read(int(fields["content-length"]))
        file.read(len(RECORD_END))
        if fields["warc-type"] == "warcinfo":
            continue
        head, payload = split_http(block)
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        revisit = fields["warc-type"] == "revisit"
        if not revisit and payload_digest(payload) != digest:
            raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
        yield (fields["warc-record-id"], fields["warc-type"], fields["warc-target-uri"], fields["warc-date"], fields.get("warc-refers-to"), digest,
               int(fields["x-payload-length"]) if revisit else len(payload), head, None if revisit else payload)


def read_archives(spark: SparkSession, path: str, parse: Callable[[BinaryIO], Iterator[tuple]], schema: pa.Schema, ddl: str) -> DataFrame:
    """The records of all files under a path. A task holds one file as it is stored and a few megabytes of its records."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in parse(opened(content.as_py())):
                    rows.append(row)
                    size += sum(len(value) for value in row if isinstance(value, bytes))
                    if size > BATCH_BYTES:
                        yield as_batch(rows)
                        rows, size = [], 0
                if rows:
                    yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return spark.read.format("binaryFile").load(path).filter("length > 0").select("content").mapInArrow(records, ddl)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ARC files under a path, plain or gzipped, of either version."""
    return read_archives(spark, path, parse_arc, ARC_RECORD, ARC_DDL)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files under a path; revisits have no payload but its digest and length."""
    return read_archives(spark, path, parse_warc, WARC_RECORD, WARC_DDL)


def warc_date(archived: str) -> str:
    """ARC's yyyyMMddHHmmss as an ISO timestamp; missing places are filled with the earliest time."""
    digits = re.sub(r"\D", "", archived)[:14]
    full = digits + "00000101000000"[len(digits) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:]}Z"


def record_id(name: str) -> str:
    """An identifier that depends only on what it names, so a repeated conversion gives the same one."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def warc_record(row: dict) -> bytes:
    """The bytes of one WARC record, without the two line breaks that end it."""
    revisit = row["first_key"] != row["record_key"]
    block = row["head"] if revisit else row["head"] + row["payload"]
    http = bool(row["head"])
    fields = {
        "WARC-Type": "revisit" if revisit else "response" if http else "resource",
        "WARC-Record-ID": record_id(f"{row['record_key']} {row['payload_digest']}"),
        "WARC-Date": warc_date(row["archived"]),
        "WARC-Target-URI": row["url"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "X-Payload-Length": row["payload_bytes"],
        "Content-Type": "application/http; msgtype=response" if http else row["mime"],
        "Content-Length": len(block),
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(f"{row['first_key']} {row['payload_digest']}")}
    if row["truncated"]:
        fields["WARC-Truncated"] = "unspecified"
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block


def write_warc(records: DataFrame, key: str, path: str) -> None:
    """Write ARC records as gzipped WARC files.

    `key` names a column that identifies a record. Of records with equal payloads the one with the
    smallest key is written in full, the others as revisits of it; rows that share key and payload are the
    same record. Records without a key count as largest. A file ends after about 256 MB of records,
    however many those are.
    """
    keyed = records.withColumn("record_key", F.col(key))
    first = keyed.groupBy("payload_digest").agg(F.min("record_key").alias("first_key"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        about = b"software: rxstar\r\nformat: WARC File Format 1.1\r\n"
        info = b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Type: application/warc-fields\r\nContent-Length: %d\r\n\r\n" % len(about) + about
        held, size = [info], 0
        for batch in batches:
            for at in range(len(batch)):
                held.append(warc_record(batch.slice(at, 1).to_pylist()[0]))
                size += len(held[-1])
                if size > BUNDLE_BYTES:
                    yield bundle(held)
                    held, size = [], 0
        if held:
            yield bundle(held)

    def bundle(written: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([RECORD_END.join(written)], pa.binary())], ["value"])

    lines = keyed.join(first, "payload_digest").mapInArrow(render, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", RECORD_END.decode()).option("compression", "gzip").option("maxRecordsPerFile", BUNDLES_PER_FILE).text(path)

"""Conversion of legacy ARC archives to WARC.

An ARC file opens with a version block that says which fields its record
headers have: five in version 1, ten in version 2. Each record is a header line
and as many bytes as the line declares. Every record becomes a WARC response
record with an identifier, a timestamp, a type and digests of its own; a
payload that an earlier record already holds becomes a revisit of that record.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads shorter than this are always stored in full.
MIN_REVISIT = 100
#: Records per WARC file, so that one file fits in a worker's memory.
FILE_RECORDS = 2048
#: Names of the header fields by ARC version.
FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"),
}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"

ARC_RECORDS = pa.schema(
    [("record_id", pa.string()), ("archive", pa.string()), ("offset", pa.int64()), ("url", pa.string()), ("ip", pa.string()),
     ("date", pa.string()), ("mime", pa.string()), ("http", pa.binary()), ("payload", pa.binary()), ("digest", pa.string())]
)
WARC_RECORDS = pa.schema(
    [("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()), ("date", pa.string()),
     ("http", pa.binary()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
)
SQL_TYPES = {pa.string(): "string", pa.int64(): "bigint", pa.binary(): "binary"}


def _sql(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {SQL_TYPES[f.type]}" for f in schema)


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and body of each record after the version block of an ARC file.

    A header that does not have its version's fields, or a length beyond the
    end of the file, raises ValueError with the offset.
    """
    at, names = 0, FIELDS[b"1"]
    while at < len(content):
        end = content.find(b"\n", at)
        if end < 0:
            raise ValueError(f"header without an end at byte {at}")
        line = content[at:end]
        if at == 0:  # the version block is described by the fields of its own version
            version = content[end + 1 : end + 2]
            if not line.startswith(b"filedesc:") or version not in FIELDS:
                raise ValueError("not an ARC file of version 1 or 2")
            names = FIELDS[version]
        values = line.decode("latin-1").split(" ")
        if len(values) != len(names) or not values[-1].isdigit() or not re.fullmatch(r"\d{4,14}", values[2]):
            raise ValueError(f"header does not have the {len(names)} fields of its version at byte {at}")
        body = end + 1
        stop = body + int(values[-1])
        if stop > len(content):
            raise ValueError(f"declared length passes the end of the file at byte {at}")
        if at:
            yield at, dict(zip(names, values)), content[body:stop]
        at = stop
        while content[at : at + 1] == b"\n":
            at += 1


def _sound_records(content: bytes | None) -> tuple[list[tuple[int, dict[str, str], bytes]], str | None]:
    """The records of a plain or gzip-compressed ARC file up to its first fault, and the fault."""
    found = []
    try:
        content = content or b""
        for record in arc_records(_gunzip(content) if content.startswith(b"\x1f\x8b") else content):
            found.append(record)
    except (ValueError, zlib.error) as fault:
        return found, str(fault)
    return found, None


def arc_faults(archives: DataFrame) -> DataFrame:
    """``archive, records, fault`` of every archive that can't be read to its end; ``read_arcs`` has the records before the fault."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [(name, *_sound_records(content.as_py())) for name, content in zip(batch.column(0).to_pylist(), batch.column(1))]
            rows = [(name, len(records), fault) for name, records, fault in read if fault]
            columns = zip(*rows) if rows else ([], [], [])
            types = (pa.string(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["archive", "records", "fault"])

    return archives.select("archive", "content").mapInArrow(run, "archive string, records bigint, fault string")


def read_arcs(archives: DataFrame) -> DataFrame:
    """One row per record of ``archives`` (``archive`` name, ``content`` binary, gzip-compressed or not), HTTP headers split from the payload.

    An archive with a fault gives its records before the fault; see ``arc_faults``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for offset, fields, body in _sound_records(content.as_py())[0]:
                    http, found, payload = body.partition(END) if body.startswith(b"HTTP/") else (b"", b"", body)
                    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{offset}")
                    digest = hashlib.sha256(payload).hexdigest()
                    rows.append((f"urn:uuid:{record_id}", name, offset, *(fields[k] for k in ("url", "ip", "date", "mime")), http + found, payload, digest))
                columns = zip(*rows) if rows else [[]] * len(ARC_RECORDS)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ARC_RECORDS)], schema=ARC_RECORDS)

    return archives.select("archive", "content").mapInArrow(run, _sql(ARC_RECORDS))


def _warc_record(row: dict) -> bytes:
    """A WARC record without the two line ends that close it."""
    payload = b"" if row["refers_to"] else row["payload"]
    block = row["http"] + payload
    d = row["date"] + "00000101000000"[len(row["date"]) :]  # older archives give no time of day
    fields = {
        "WARC-Type": "revisit" if row["refers_to"] else "response" if row["http"] else "resource",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
        "WARC-Target-URI": row["url"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Payload-Length": len(row["payload"]),
        "Content-Type": "application/http;msgtype=response" if row["http"] else row["mime"],
    }
    if row["refers_to"]:
        fields |= {"WARC-Refers-To": f"<{row['refers_to']}>", "WARC-Profile": PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def write_warcs(records: DataFrame, path: str, order: Column) -> None:
    """Write rows of ``read_arcs`` as gzip-compressed WARC files under ``path``.

    Of records with equal payloads of at least ``MIN_REVISIT`` bytes, the one
    smallest in ``order`` is stored in full and the others refer to it.
    """
    first = F.min_by("record_id", order).alias("first_id")
    repeated = records.filter(F.octet_length("payload") >= MIN_REVISIT).groupBy(F.col("digest").alias("first_digest")).agg(first, F.count("*").alias("n"))
    repeated = repeated.filter("n > 1").drop("n")
    linked = records.join(repeated, F.col("digest") == F.col("first_digest"), "left")
    refers_to = F.when(F.col("first_id") != F.col("record_id"), F.col("first_id"))
    columns = ["record_id", "url", "ip", "date", "mime", "http", "payload", "digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 256):
                rows = batch.slice(part, 256).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([_warc_record(r) for r in rows], pa.binary())], ["record"])

    written = linked.select(*columns, refers_to.alias("refers_to")).mapInArrow(run, "record binary")
    # The text writer puts out bytes as they are and closes each record with the separator.
    writer = written.select(F.col("record").cast("string")).write.option("lineSep", END.decode()).option("compression", "gzip")
    writer.option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed WARC file."""
    at = 0
    while at < len(content):
        end = content.index(END, at)
        fields = dict(re.findall(r"\r\n([^:\r\n]+): ?([^\r\n]*)", content[at:end].decode()))
        start = end + len(END)
        stop = start + int(fields["Content-Length"])
        if content[stop : stop + len(END)] != END:
            raise ValueError(f"record does not end where it says at byte {at}")
        yield fields, content[start:stop]
        at = stop + len(END)


def _gunzip(content: bytes) -> bytes:
    parts: list[bytes] = []
    while content:
        member = zlib.decompressobj(wbits=31)
        parts.append(member.decompress(content))
        content = member.unused_data
    return b"".join(parts)


def read_warcs(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files under ``path``; a revisit has no payload of its own, only its length and digest."""

    def rows(content: bytes) -> Iterable[tuple]:
        for fields, block in warc_records(_gunzip(content)):
            http, found, payload = block.partition(END) if fields["Content-Type"].startswith("application/http") else (b"", b"", block)
            refers_to = fields.get("WARC-Refers-To", "").strip("<>") or None
            digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
            if refers_to is None and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
            yield (
                fields["WARC-Record-ID"].strip("<>"), fields["WARC-Type"], refers_to, fields["WARC-Target-URI"], fields["WARC-Date"],
                http + found, None if refers_to else payload, int(fields["Payload-Length"]), digest,
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                columns = zip(*rows(content.as_py()))
                arrays = [pa.array(c, f.type) for c, f in zip(columns, WARC_RECORDS)]
                if arrays:
                    yield pa.RecordBatch.from_arrays(arrays, schema=WARC_RECORDS)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, _sql(WARC_RECORDS))

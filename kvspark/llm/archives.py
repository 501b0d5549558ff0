"""Web archives: WARC records inside ZIP packages, written by tasks and read back by byte ranges.

Each package holds its records and an index of their places as stored, not
compressed, members.  A reader finds both through the ZIP directory at the end
of the file, in its plain or its 64-bit form, and reads only the ranges that it
needs.  Nothing is extracted, and a large package is read by many tasks.

Packages lie in a folder that all executors share, at any address that
``pyarrow.fs`` can open.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvspark.workspace import new_dir, read_table, stage

#: Payloads at least this long are stored once.
SHARED_PAYLOAD_BYTES = 1000
#: A task starts a new package beyond this size.
PACKAGE_BYTES = 256 << 20
#: Neighbouring records are read together up to this size.
RANGE_BYTES = 4 << 20

RECORDS, INDEX = "archive/data.warc", "indexes/index.cdx"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_WIDE = 0xFFFFFFFF


def _record(page: str, url: str | None, payload: bytes, sha1: str, refers_to: str | None, date: str) -> bytes:
    """One response record, or a revisit record, which has the HTTP header but no payload."""
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {date}",
        "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or ""),
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``page_id, url, html`` and return the packages' paths as ``path``.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest id is stored, and the others refer to it.  A null html is an empty
    payload, and a null url an empty address.  Every task attempt writes
    packages of its own, and only those of finished tasks are returned.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    source = pages.select(F.col("page_id").cast("string").alias("page"), "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    equal = source.filter(F.octet_length("payload") >= SHARED_PAYLOAD_BYTES).groupBy("sha1")
    stored = equal.agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).filter("n > 1").select("sha1", "stored")
    refers = F.when(F.col("page_id").eqNullSafe(F.col("stored")), None).otherwise(F.col("stored").cast("string"))
    rows = source.join(stored, "sha1", "left").select("page", "url", "payload", "sha1", refers.alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        row = next(rows, None)
        while row:
            path = f"{base}/{uuid.uuid4().hex}.zip"
            system.create_dir(base, recursive=True)
            with system.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                at, index = 0, []
                with package.open(RECORDS, "w", force_zip64=True) as member:
                    while row and at < PACKAGE_BYTES:
                        record = _record(row[0] or "", *row[1:], date)
                        member.write(record)
                        index.append(f"{at} {len(record)}\n")
                        at += len(record)
                        row = next(rows, None)
                package.writestr(INDEX, "".join(index))
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return stage(rows.mapInArrow(run, "path string"), "packages")


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member of a ZIP file starts, and its length."""
    size = file.size()
    tail_at = max(0, size - 65_536 - 22 - 20)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if (count == 0xFFFF or _WIDE in (length, start)) and end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, places = file.read(length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, names, extras, comments = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + names].decode()
        extra, to = at + 46 + names, at + 46 + names + extras
        while extra + 4 <= to:
            kind, wide = struct.unpack_from("<HH", directory, extra)
            if kind == 1:
                # The 64-bit field holds only the values that do not fit into the plain ones, in this order.
                values = iter(struct.unpack_from(f"<{wide // 8}Q", directory, extra + 4))
                full, packed, header = (next(values) if x == _WIDE else x for x in (full, packed, header))
            extra += 4 + wide
        if method == 0:
            file.seek(header)
            local = file.read(30)
            places[name] = (header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed)
        at = to + comments
    return places


def _parse(record: bytes) -> tuple[str, int, str, str, str | None]:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page, kind = fields["WARC-Record-ID"][10:-1], fields["WARC-Type"]
    if kind == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return page, size, base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(), kind, fields["WARC-Refers-To"][10:-1]
    return page, len(payload), hashlib.sha1(payload).hexdigest(), kind, None


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """All records of the packages: ``page, payload_bytes, payload_digest, record_type, refers_to``.

    Size and digest of a response are those of the payload that was read.
    """

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with system.open_input_file(path) as file:
                places = members(file)
                file.seek(places[INDEX][0])
                lines = file.read(places[INDEX][1]).split(b"\n")[:-1]
            found, sizes = [], []
            for at, size in (map(int, line.split()) for line in lines):
                if not found or sum(sizes) + size > RANGE_BYTES:
                    sizes = []
                    found.append((path, places[RECORDS][0] + at, sizes))
                sizes.append(size)
            yield pa.RecordBatch.from_pylist(
                [{"path": p, "at": at, "sizes": sizes} for p, at, sizes in found], pa.schema({"path": pa.string(), "at": pa.int64(), "sizes": pa.list_(pa.int64())})
            )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        for part in (p for batch in batches for p in batch.to_pylist()):
            rows = []
            with system.open_input_file(part["path"]) as file:
                file.seek(part["at"])
                rows = [_parse(file.read(size)) for size in part["sizes"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()), strict=True)],
                ["page", "payload_bytes", "payload_digest", "record_type", "refers_to"],
            )

    parts = packages.mapInArrow(ranges, "path string, at long, sizes array<long>").repartition("path", "at")
    return parts.mapInArrow(read, "page string, payload_bytes long, payload_digest string, record_type string, refers_to string")


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into packages and list the records read back from them."""
    pages = read_table(spark, data_dir, "pages")
    folder = new_dir(spark, "archives")
    kind = pages.schema["page_id"].dataType
    records = read_packages(write_packages(pages, folder), folder)
    as_id = lambda c: F.when(F.col(c) != "", F.col(c)).cast(kind)
    return records.select(as_id("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", as_id("refers_to").alias("refers_to"))

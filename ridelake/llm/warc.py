"""WARC archives: write deduplicated crawl records, read archives back even when damaged.

``write_archives`` stores each page as a gzip member of its own. Of pages with equal payloads
the one with the greatest ``page_id`` holds the payload, the others are revisit records.

``read_archives`` reads gzipped and plain archives. Where a record fails its checks (broken
compression, header, length or payload digest), it searches for the next gzip member or
version line, goes on there, and reports the bytes in between as a gap. Records that share a gzip
member are read one by one and have its offset and size; so has a gap between them.

Null html counts as an empty payload and a null url as an empty one. Null page ids are written
as such; pages that share the greatest id of a payload all hold it. An archive is handled by one
task and may have up to 2 GB. Other columns are ignored; an empty table gives no archives.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ridelake.llm.binary_files import read_files, write_files
from ridelake.session import new_work_dir

VERSION = b"WARC/1."
MEMBER = b"\x1f\x8b\x08"
NEXT_START = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))
CHECKED_DIGESTS = ("sha1", "sha256", "sha512", "md5")
#: Payload bytes after which an archive is closed.
ARCHIVE_BYTES = 32 << 20
READ_SCHEMA = ("path string, offset long, bytes long, record_type string, record_id string, url string, "
               "payload_digest string, payload_bytes long, refers_to string, payload binary")


class Entry(NamedTuple):
    """A record, or with type ``gap`` the bytes between two readable records."""

    offset: int
    bytes: int
    record_type: str
    record_id: str | None = None
    url: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    refers_to: str | None = None
    payload: bytes | None = None


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def contradicts(stated: str, payload: bytes) -> bool:
    """Whether a stated digest is not the payload's, in base32 or hexadecimal. Unknown algorithms pass."""
    name, _, value = stated.rpartition(":")
    name = name.strip().lower().replace("-", "") or "sha1"
    if name not in CHECKED_DIGESTS:
        return False
    own = hashlib.new(name, payload).digest()
    return value.strip().upper().rstrip("=") not in (base64.b32encode(own).decode().rstrip("="), own.hex().upper())


def record(record_id: str, url: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One record; with ``refers_to`` a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": re.sub(r"[\r\n]+", " ", url), "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile":
                   "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse_record(data: bytes, start: int = 0) -> tuple[Entry, int] | None:
    """The record at ``start`` and where it ends, or None if it fails a check."""
    if not data.startswith(VERSION, start) or (head_end := data.find(b"\r\n\r\n", start)) < 0:
        return None
    fields = _fields(data[start:head_end])
    if not fields.get("content-length", "").isdigit():
        return None
    body = head_end + 4
    end = body + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        return None
    block, kind = data[body:end], fields.get("warc-type", "")
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = _fields(http).get("content-length", "")
        size = int(length) if kind == "revisit" and length.isdigit() else len(payload)
    stated = fields.get("warc-payload-digest", "")
    if kind != "revisit" and stated and contradicts(stated, payload):
        return None
    named = [fields[k].strip("<>") if k in fields else None for k in ("warc-record-id", "warc-refers-to")]
    return Entry(start, end + 4 - start, kind, named[0], fields.get("warc-target-uri"), stated.removeprefix("sha1:") or None,
                 size, named[1], None if kind == "revisit" else payload), end + 4


def _member(data: memoryview, start: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``start`` and where it ends, or None if it is broken."""
    reader, parts, at = zlib.decompressobj(31), [], start
    try:
        while not reader.eof and at < len(data):
            parts.append(reader.decompress(data[at:at + 65536]))
            at = min(at + 65536, len(data))
    except zlib.error:
        return None
    return (b"".join(parts), at - len(reader.unused_data)) if reader.eof else None


def salvage(content: bytes) -> Iterator[Entry]:
    """All readable records of an archive, and a gap entry for each stretch that is not."""
    view, at, lost = memoryview(content), 0, None
    while at < len(content):
        found = None
        if content.startswith(MEMBER, at):
            if member := _member(view, at):
                data, end = member
                inner = [entry._replace(offset=at, bytes=end - at) for entry in salvage(data)]
                if not inner or any(entry.record_type != "gap" for entry in inner):
                    found = inner, end
        elif parsed := parse_record(content, at):
            found = [parsed[0]], parsed[1]
        elif not content[at:at + 64].strip(b"\x00\r\n") and not content[at:].strip(b"\x00\r\n"):
            found = [], len(content)  # padding at the end
        if found:
            if lost is not None:
                yield Entry(lost, at - lost, "gap")
                lost = None
            yield from found[0]
            at = found[1]
        else:
            lost = at if lost is None else lost
            following = NEXT_START.search(content, at + 1)
            at = following.start() if following else len(content)
    if lost is not None:
        yield Entry(lost, len(content) - lost, "gap")


def _archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def archive(members: list[bytes]) -> pa.RecordBatch:
        content = b"".join(members)
        if content[-1]:  # the last byte of a member under 16 MB is 0, as is that of an empty one
            content += _gzip(b"")
        return pa.RecordBatch.from_arrays([pa.array([content[:-1]], pa.binary())], ["content"])

    members, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            payload = (row["html"] or "").encode()
            refers_to = f"urn:page:{row['holder']}" if row["revisit"] else None
            members.append(_gzip(record(f"urn:page:{row['page_id']}", row["url"] or "", payload, refers_to)))
            size += len(payload)
            if size >= ARCHIVE_BYTES:
                yield archive(members)
                members, size = [], 0
    if members:
        yield archive(members)


def _gzip(data: bytes) -> bytes:
    writer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return writer.compress(data) + writer.flush()


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write ``page_id``, ``url`` and ``html`` of all pages as archives in a new folder.

    Payloads of fewer than ``min_bytes`` bytes are stored with every page.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html", F.sha1(html).alias("sha1"), F.octet_length(html).alias("size"))
    holders = rows.groupBy("sha1").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    revisit = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder")) & (F.col("size") >= min_bytes)
    write_files(rows.join(holders, "sha1", "left")
                .select("page_id", "url", "html", "holder", revisit.alias("revisit"))
                .mapInArrow(_archives, "content binary"), path, last_byte="\x00")


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(), pa.binary()]
    names = [f.split()[0] for f in READ_SCHEMA.split(", ")]

    def made(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows, size = [], 0
            for e in salvage(content.as_py()):
                rows.append((path, e.offset, e.bytes, e.record_type, e.record_id, e.url, e.payload_digest,
                             e.payload_bytes, e.refers_to, e.payload))
                size += len(e.payload or b"") + 500
                if size > 8 << 20:
                    yield made(rows)
                    rows, size = [], 0
            if rows:
                yield made(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per readable record, and one of type ``gap`` per stretch of unreadable bytes."""
    return read_files(spark, path).select("path", "content").mapInArrow(_entries, READ_SCHEMA)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as archives and return what the archives say about each."""
    path = new_work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    number = r"(-?\d+)$"
    return read_archives(spark, path).where("record_type != 'gap'").select(
        F.regexp_extract("record_id", number, 1).try_cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.regexp_extract("refers_to", number, 1).try_cast("long").alias("refers_to"))

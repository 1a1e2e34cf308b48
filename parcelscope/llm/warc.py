"""WARC archives as a Spark data source.

``spark.read.format("warc")`` and ``df.write.format("warc")`` (after
``register``) read and write the columns of ``SCHEMA``. Each record is a gzip
member of its own, as the WARC standard recommends, and carries its compressed
length in the standard's skip-length field. A reader therefore looks at a
record's headers first and steps over the payload without unpacking it if the
record is filtered out or payloads aren't wanted. Archives without skip lengths
can be read too.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)

SCHEMA = ("record_id string, record_type string, target_uri string, date string, "
          "refers_to string, payload_digest string, payload_bytes bigint, payload binary")
COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]
#: WARC headers behind the columns that filters can be pushed down to.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type",
           "target_uri": "warc-target-uri", "date": "warc-date",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP = struct.Struct("<4sIBBH2sHII")  # with the extra field "sl": two lengths of 4 bytes
#: Bytes after which a writer starts the next file, and that a reading task takes on.
FILE_BYTES = 128 << 20
ROWS, ROW_BYTES = 1_000, 16 << 20


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(data: bytes) -> bytes:
    """``data`` as one gzip member that tells its own length."""
    squeeze = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = squeeze.compress(data) + squeeze.flush()
    size = GZIP.size + len(body) + 8
    head = GZIP.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, size, len(data) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def one_line(value: str) -> str:
    """A header's value: line ends would end the header."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def record(row: dict) -> bytes:
    """The record for a row of ``SCHEMA``; a revisit leaves its payload out."""
    payload = bytes(row["payload"] or b"")
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + payload
    headers = [("WARC-Type", row["record_type"]), ("WARC-Record-ID", f"<{row['record_id']}>"),
               ("WARC-Date", row["date"]), ("WARC-Target-URI", row["target_uri"]),
               ("WARC-Refers-To", row["refers_to"] and f"<{row['refers_to']}>"),
               ("WARC-Profile", PROFILE if revisit else None),
               ("WARC-Payload-Digest", "sha1:" + (row["payload_digest"] or digest(payload))),
               ("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", str(len(block)))]
    lines = ["WARC/1.1", *(f"{k}: {one_line(v)}" for k, v in headers if v is not None), "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceWriter):
    """Tasks write files under names of their own; committing moves them into place."""

    def __init__(self, path: str):
        self.path, self.attempt = path, uuid.uuid4().hex

    def write(self, iterator: Iterator) -> Written:
        store, root = fs.FileSystem.from_uri(self.path)
        folder = f"{root}/_writing-{self.attempt}"
        store.create_dir(folder, recursive=True)
        files, out, size = [], None, 0
        for row in iterator:
            if out is None:
                files.append(f"{uuid.uuid4().hex}.warc.gz")
                out, size = store.open_output_stream(f"{folder}/{files[-1]}", compression=None), 0
            data = member(record(row.asDict()))
            out.write(data)
            size += len(data)
            if size >= FILE_BYTES:
                out.close()
                out = None
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        for name in (name for message in messages if message for name in message.files):
            store.move(f"{root}/_writing-{self.attempt}/{name}", f"{root}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        """Files of a failed write stay in their own folder, which readers pass over."""


@dataclass
class Archives(InputPartition):
    files: list[str]


def members(source: pa.NativeFile) -> Iterator[tuple[bytes, object]]:
    """The start of each record in an archive, and a function that gives the whole record."""
    while len(head := source.read(GZIP.size)) >= 18:
        if head[3] & 4 and head[12:14] == b"sl":
            body = source.read(GZIP.unpack(head)[7] - GZIP.size)
            unpack = zlib.decompressobj(-15)
            start = unpack.decompress(body, 4096)
            yield start, lambda u=unpack, s=start: s + u.decompress(u.unconsumed_tail) + u.flush()
            continue
        # Without skip lengths, a record has to be unpacked to find the next one.
        unpack, parts, data = zlib.decompressobj(31), [], head
        while data:
            parts.append(unpack.decompress(data))
            if unpack.eof:
                source.seek(source.tell() - len(unpack.unused_data))
                break
            data = source.read(1 << 16)
        whole = b"".join(parts)
        yield whole, lambda w=whole: w


def fields(head: bytes) -> dict[str, str]:
    """Headers by lower-case name, from the lines after the first."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


class WarcReader(DataSourceReader):
    """Plans tasks by file size, and checks headers before payloads are unpacked."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() == "true"
        self.filters: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            name = one.attribute[0] if hasattr(one, "attribute") and len(one.attribute) == 1 else ""
            if name in HEADERS and isinstance(one, EqualTo):
                self.filters.append((name, "in", (one.value,)))
            elif name in HEADERS and isinstance(one, In):
                self.filters.append((name, "in", tuple(one.value)))
            elif name in HEADERS and isinstance(one, StringStartsWith):
                self.filters.append((name, "starts", (one.value,)))
            else:
                yield one

    def partitions(self) -> list[Archives]:
        store, root = fs.FileSystem.from_uri(self.path)
        found = sorted((f.path, f.size) for f in store.get_file_info(fs.FileSelector(root))
                       if f.is_file and f.path.endswith(".warc.gz"))
        tasks, size = [], FILE_BYTES
        for path, own in found:
            if size + own > FILE_BYTES // 8:
                tasks.append(Archives([]))
                size = 0
            tasks[-1].files.append(path)
            size += own
        return tasks or [Archives([])]

    def wanted(self, row: dict) -> bool:
        return all(row[name] is not None and (row[name] in values if how == "in"
                                              else row[name].startswith(values))
                   for name, how, values in self.filters)

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        kinds = [pa.int64() if c == "payload_bytes" else pa.binary() if c == "payload"
                 else pa.string() for c in COLUMNS]
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([r[c] for r in rows], k) for c, k in zip(COLUMNS, kinds)], COLUMNS)

        for path in partition.files:
            with store.open_input_file(path) as source:
                for start, whole in members(source):
                    row = self.row(start, whole)
                    if row is not None:
                        rows.append(row)
                        size += len(row["payload"] or b"")
                    if len(rows) >= ROWS or size >= ROW_BYTES:
                        yield batch()
                        rows, size = [], 0
        if rows:
            yield batch()

    def row(self, start: bytes, whole) -> dict | None:
        """The record's row, or None if a filter rules it out."""
        if b"\r\n\r\n" not in start:
            start = whole()
            whole = lambda data=start: data
        head, _, rest = start.partition(b"\r\n\r\n")
        headers = fields(head)
        row = {name: headers.get(header) for name, header in HEADERS.items()}
        for name in ("record_id", "refers_to"):
            row[name] = row[name] and row[name].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].rpartition(":")[2]
        if not self.wanted(row):
            return None
        block = int(headers.get("content-length", 0))
        is_http = headers.get("content-type", "").startswith("application/http")
        if is_http and b"\r\n\r\n" not in rest:
            rest = whole()[len(head) + 4:]
        http = rest.partition(b"\r\n\r\n")[0] if is_http else b""
        skip = len(http) + 4 if is_http else 0
        row["payload_bytes"], row["payload"] = block - skip, None
        if row["record_type"] == "revisit":
            length = fields(http).get("content-length")
            row["payload_bytes"] = int(length) if length else None
        elif self.payload:
            row["payload"] = whole()[len(head) + 4 + skip:][:block - skip]
            if row["payload_digest"] and row["payload_digest"] != digest(row["payload"]):
                raise ValueError(f"payload of {row['record_id']} doesn't match its digest")
        return row


class WarcSource(DataSource):
    """Options: ``path``; ``payload`` = false leaves payloads null and packed."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; choose a new one")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session, and let filters reach its reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)

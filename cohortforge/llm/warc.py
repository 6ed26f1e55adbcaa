"""WARC archives as a Spark data source, for reading and writing.

Reading plans one task per group of files.  A record's headers are parsed
first; filters on them are applied before its payload is touched, and a payload
that is filtered out or not asked for is skipped, not decoded.  Files may be
plain (`.warc`) or compressed record by record (`.warc.gz`).  Compressed records
written here state their length in the gzip header, so that readers can skip
them; in files without these lengths every payload is inflated.
"""

from __future__ import annotations

import gzip
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from io import BufferedReader, RawIOBase
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, IsNotNull, StringStartsWith,
    WriterCommitMessage,
)

HEADER_OF = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_bytes": "X-Payload-Length",
}
HEADERS_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
                  "payload_digest string, payload_bytes bigint")
SCHEMA = HEADERS_SCHEMA + ", payload binary"
MANIFEST = "_files.json"
BATCH_BYTES = 8 << 20
#: Start of the extra field in a gzip header that holds the record's compressed length, and the field's form.
LENGTH_FIELD = struct.pack("<H2sH", 12, b"RL", 8)
LENGTH_FORM = "<10s6sQ"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path on it; plain paths are local."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def record_bytes(row: dict) -> bytes:
    """One record: header lines, a blank line, the payload and two line ends."""
    payload = row["payload"] or b""
    lines = ["WARC/1.1", f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"]
    for column, header in HEADER_OF.items():
        value = row[column]
        if value is None:
            continue
        if column in ("record_id", "refers_to"):
            value = f"<{value}>"
        elif column == "payload_digest":
            value = f"sha1:{value}"
        elif column == "target_uri":    # control characters would end the header line
            value = quote(value, safe="".join(map(chr, range(33, 127))))
        lines.append(f"{header}: {value}")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    lines.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def compressed_record(data: bytes) -> bytes:
    """`data` as a gzip member whose header states the member's length."""
    member = gzip.compress(data, 4)
    header = member[:3] + b"\x04" + member[4:10]        # the flag for an extra field
    return struct.pack(LENGTH_FORM, header, LENGTH_FIELD, len(member) + 14) + member[10:]


class CompressedRecord(RawIOBase):
    """The gzip member that starts at a file's position, inflated only as far as it is read."""

    def __init__(self, file: BinaryIO):
        self.file, self.member = file, zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self.member.eof:
            packed = self.member.unconsumed_tail or self.file.read(4096)
            data = self.member.decompress(packed, len(buffer))
            if not packed and not data:
                raise EOFError("a compressed record ends early")
        buffer[:len(data)] = data
        return len(data)


def record_streams(file: BufferedReader, compressed: bool) -> Iterator[BinaryIO]:
    """For each record a stream that stands at its start; after the last one, a stream at its end."""
    while compressed:
        start = file.tell()
        head = file.read(struct.calcsize(LENGTH_FORM))
        file.seek(start)
        if head[10:16] != LENGTH_FIELD or head[:4] != b"\x1f\x8b\x08\x04":
            break
        yield BufferedReader(CompressedRecord(file), 1024)
        file.seek(start + struct.unpack(LENGTH_FORM, head)[2])
    stream = gzip.open(file) if compressed else file
    while True:
        yield stream


def read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """The next record's headers by lower-case name, or None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    headers = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def header_row(headers: dict[str, str]) -> dict:
    """The header columns of a record; absent headers are None."""
    row = {column: headers.get(header.lower()) for column, header in HEADER_OF.items()}
    for column in ("record_id", "refers_to"):
        row[column] = row[column] and row[column].strip("<>")
    row["payload_digest"] = row["payload_digest"] and row["payload_digest"].rpartition(":")[2]
    length = row["payload_bytes"] or headers.get("content-length")
    row["payload_bytes"] = int(length) if length else None
    return row


@dataclass
class ArchiveFiles(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options, schema):
        self.path, self.schema, self.names = options["path"], schema, schema.names
        self.partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters):
        """Take over comparisons of header columns; Spark evaluates the rest."""
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column not in HEADER_OF or not isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull)):
                yield f
            else:
                self.tests.append((type(f).__name__, column, getattr(f, "value", None)))

    def wanted(self, row: dict) -> bool:
        for kind, column, value in self.tests:
            own = row[column]
            if own is None or (kind == "EqualTo" and own != value) or (kind == "In" and own not in value) or (
                    kind == "StringStartsWith" and not own.startswith(value)):
                return False
        return True

    def partitions(self):
        """Files in groups of about partitionBytes; a folder's list of finished files counts if it has one."""
        system, root = file_system(self.path)
        info = system.get_file_info(root)
        if info.type == fs.FileType.File:
            files = [info]
        else:
            files = [f for f in system.get_file_info(fs.FileSelector(root)) if f.path.endswith((".warc", ".warc.gz"))]
            if system.get_file_info(f"{root}/{MANIFEST}").type == fs.FileType.File:
                with system.open_input_stream(f"{root}/{MANIFEST}") as stream:
                    finished = set(json.loads(stream.read()))
                files = [f for f in files if f.base_name in finished]
        groups, size = [[]], 0
        for f in sorted(files, key=lambda f: f.path):
            if groups[-1] and size + f.size > self.partition_bytes:
                groups.append([])
                size = 0
            groups[-1].append(f.path)
            size += f.size
        return [ArchiveFiles(g) for g in groups]

    def read(self, partition):
        from pyspark.sql.pandas.types import to_arrow_schema
        system, _ = file_system(self.path)
        schema = to_arrow_schema(self.schema)
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as raw:
                for stream in record_streams(BufferedReader(raw), path.endswith(".gz")):
                    if (headers := read_headers(stream)) is None:
                        break
                    row, length = header_row(headers), int(headers.get("content-length", 0))
                    wanted = self.wanted(row)
                    if wanted and "payload" in self.names:
                        row["payload"] = stream.read(length)
                        size += length
                        if not stream.seekable():       # the record's own stream, which ends with a checksum
                            stream.read()
                    elif stream.seekable():
                        stream.seek(length, 1)
                    if wanted:
                        rows.append(row)
                        size += 200
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options):
        self.path, self.suffix = options["path"], options.get("suffix", ".warc.gz")

    def write(self, iterator):
        """One file per task and attempt; those of failed attempts never get on the list of finished files."""
        system, root = file_system(self.path)
        system.create_dir(root, recursive=True)
        name = f"records-{uuid.uuid4().hex}{self.suffix}"
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in iterator:
                for i in range(batch.num_rows):
                    data = record_bytes(batch.slice(i, 1).to_pylist()[0])
                    out.write(compressed_record(data) if self.suffix.endswith(".gz") else data)
        return WrittenFile(name)

    def commit(self, messages):
        system, root = file_system(self.path)
        system.create_dir(root, recursive=True)
        with system.open_output_stream(f"{root}/{MANIFEST}", compression=None) as out:
            out.write(json.dumps([m.name for m in messages if m]).encode())

    def abort(self, messages):
        """Unfinished files stay unlisted, so readers pass them over."""


class WarcSource(DataSource):
    """`spark.read.format("warc").load(folder or file)`; without payload in the schema, payloads are skipped."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options, schema)

    def writer(self, schema, overwrite):
        return WarcWriter(self.options)


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of an archive; without `payload`, only their headers.

    Filters on header columns (=, in, starts with) are applied while reading.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(SCHEMA if payload else HEADERS_SCHEMA).load(path)


def write_archive(records: DataFrame, path: str, suffix: str = ".warc.gz") -> None:
    """Write records with the columns of SCHEMA to a new archive folder; suffix `.warc` writes plain files."""
    records.sparkSession.dataSource.register(WarcSource)
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    records.select(*names).write.format("warc").mode("append").option("suffix", suffix).save(path)


def with_revisits(records: DataFrame, order_by: str, min_bytes: int) -> DataFrame:
    """Turn records (record_id, target_uri, payload) into responses and revisits.

    Of records with equal payloads of min_bytes or more, the one with the
    largest order_by is a response; the others become revisits that refer to it
    and carry no payload.  Rows that share this largest value are responses, as
    are those without one.  A null payload counts as empty.
    """
    payload = F.coalesce("payload", F.lit(b""))
    sized = records.withColumn("payload", payload).withColumn(
        "payload_bytes", F.octet_length("payload").cast("bigint")).withColumn("payload_digest", F.sha1("payload"))
    # Only payloads that occur again are looked up, and only by digest.
    repeated = sized.filter(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest").agg(
        F.max(F.struct(F.col(order_by), F.col("record_id"))).alias("\u0001kept"), F.count("*").alias("n")).filter("n > 1")
    joined = sized.join(repeated.select("payload_digest", "\u0001kept"), "payload_digest", "left")
    again = F.coalesce((F.col("payload_bytes") >= min_bytes) & (F.col(order_by) < F.col("\u0001kept")[order_by]), F.lit(False))
    return joined.withColumn("record_type", F.when(again, "revisit").otherwise("response")).withColumn(
        "refers_to", F.when(again, F.col("\u0001kept")["record_id"])).withColumn(
        "payload", F.when(~again, F.col("payload"))).drop("\u0001kept")

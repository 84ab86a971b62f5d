"""WARC archives as a Spark data source, and the archiving of pages without repeats.

``spark.read.format("warc")`` plans its partitions over files. Filters on the record type and
other header columns are pushed down: the reader parses a record's header first and passes over
the payloads of records that the filters reject, or of all records when the schema asked for has
no payload column. Archives are written with one gzip member per record. Each member names its
own length in the gzip header, so that the reader can jump to the next record; archives without
it, and plain ones, are read too.
"""

from __future__ import annotations

import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string,"
    " payload_digest string, payload_bytes long, payload binary"
)
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"
HEAD_BYTES = 4_096
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 16 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":/" in path else f"file://{path}")


# Writing


def _line(text: str | None) -> str:
    return re.sub(r"[\r\n]+", " ", text or "")


def record_bytes(row: dict, date: str) -> bytes:
    """One record as a gzip member that carries its length in the ``sl`` extra field."""
    payload = row.get("payload") or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}"
    block = http.encode() + END + payload
    values = dict(row, date=date)
    lines = ["WARC/1.1"] + [
        f"{header}: " + (f"<{_line(values[name])}>" if name in ("record_id", "refers_to") else _line(values[name]))
        for name, header in HEADERS.items()
        if values.get(name) is not None
    ]
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    data = "\r\n".join(lines).encode("utf-8", "surrogatepass") + END + block + END
    deflate = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = deflate.compress(data) + deflate.flush() + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)
    extra = struct.pack("<2sHII", b"sl", 8, (24 + len(body)) & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    return struct.pack("<4sIBBH", b"\x1f\x8b\x08\x04", 0, 0, 255, len(extra)) + extra + body


@dataclass
class Written(WriterCommitMessage):
    """A file that a task finished under a name that readers pass over."""

    name: str


class WarcWriter(DataSourceArrowWriter):
    """Every task writes one file; it gets its final name when all tasks have ended well."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, folder = _open(self.folder)
        system.create_dir(folder, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        with system.open_output_stream(f"{folder}/_{name}", compression=None) as out:
            for batch in iterator:
                for start in range(0, batch.num_rows, 100):
                    for row in batch.slice(start, 100).to_pylist():
                        out.write(record_bytes(row, date))
        return Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, folder = _open(self.folder)
        for message in messages:
            if message:
                system.move(f"{folder}/_{message.name}", f"{folder}/{message.name}")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        system, folder = _open(self.folder)
        for message in messages:
            if message:
                system.delete_file(f"{folder}/_{message.name}")


# Reading

CUT_OFF = "the archive ends within a record"

@dataclass
class Files(InputPartition):
    """Archives that one task reads."""

    paths: list[str]


@dataclass
class HeaderFilters:
    """Predicates that a record's header alone decides; all must hold."""

    tests: list[tuple[str, str, object]] = field(default_factory=list)

    def take(self, test: Filter) -> bool:
        """Take over a filter if it is about a header."""
        kind = {EqualTo: "in", In: "in", StringStartsWith: "starts", IsNotNull: "some"}.get(type(test))
        if kind is None or len(test.attribute) != 1 or test.attribute[0] not in HEADERS:
            return False
        value = None if kind == "some" else test.value
        self.tests.append((test.attribute[0], kind, [value] if isinstance(test, EqualTo) else value))
        return True

    def hold(self, record: dict) -> bool:
        for name, kind, value in self.tests:
            found = record[name]
            if found is None or kind == "in" and found not in value or kind == "starts" and not found.startswith(value):
                return False
        return True


def parse_header(head: bytes) -> tuple[dict, int, bool]:
    """The header's columns, the length of the block that follows, and whether that is an HTTP message."""
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    record = {name: fields.get(header.lower()) for name, header in HEADERS.items()}
    for name in ("record_id", "refers_to"):
        if record[name]:
            record[name] = record[name].removeprefix("<").removesuffix(">")
    usual = "application/http" if record["record_type"] in ("response", "request", "revisit") else ""
    http = fields.get("content-type", usual).lower().startswith("application/http")
    return record, int(fields.get("content-length", 0)), http


class _Member:
    """Reads bytes in order from a plain file or from one gzip member, which may hold many records."""

    def __init__(self, file: io.BufferedReader, size: int):
        self.file, self.size, self.start = file, size, file.tell()
        self.length, self.inflate, self.ready = None, None, b""
        # Not peek(): near the buffer's end it shows fewer bytes than there are.
        begin = file.read(20)
        file.seek(self.start)
        if begin[:2] == b"\x1f\x8b":
            self.inflate = zlib.decompressobj(zlib.MAX_WBITS | 16)
            if len(begin) == 20 and begin[3] & 4 and begin[12:14] == b"sl":
                self.length = struct.unpack("<I", begin[16:])[0]

    def more(self) -> bool:
        """Make more bytes ready; False at the end."""
        data = b""
        if self.inflate is None:
            data = self.file.read(HEAD_BYTES)
        while self.inflate and not data and not self.inflate.eof:
            packed = self.inflate.unconsumed_tail or self.file.read(HEAD_BYTES)
            data = self.inflate.decompress(packed, 16 * HEAD_BYTES)
            if not packed and not data:
                raise EOFError(CUT_OFF)
        self.ready += data
        return bool(data)

    def until(self, mark: bytes) -> bytes:
        while mark not in self.ready:
            if not self.more():
                raise EOFError(CUT_OFF)
        found, _, self.ready = self.ready.partition(mark)
        return found

    def take(self, count: int) -> bytes:
        parts, size = [self.ready], len(self.ready)
        while size < count:
            self.ready = b""
            if not self.more():
                raise EOFError(CUT_OFF)
            parts.append(self.ready)
            size += len(self.ready)
        data = b"".join(parts)
        self.ready = data[count:]
        return data[:count]

    def skip(self, count: int) -> None:
        while self.inflate and count > len(self.ready):
            count -= len(self.ready)
            self.ready = b""
            if not self.more():
                raise EOFError(CUT_OFF)
        beyond = count - len(self.ready)
        self.ready = self.ready[count:]
        if beyond > 0:
            self.go_to(self.file.tell() + beyond)

    def go_to(self, place: int) -> None:
        if place > self.size:
            raise EOFError(CUT_OFF)
        self.file.seek(place)

    def ended(self) -> bool:
        """Whether nothing but line breaks is left; the file is then at the next member."""
        while not self.ready.lstrip(b"\r\n"):
            self.ready = b""
            if not self.more():
                if self.inflate:
                    self.file.seek(self.file.tell() - len(self.inflate.unused_data))
                return True
        self.ready = self.ready.lstrip(b"\r\n")
        return False


def read_records(file: io.BufferedReader, filters: HeaderFilters, with_payload: bool) -> Iterator[dict]:
    """The records of one archive that pass the filters.

    The payload of an HTTP message is its body, that of any other record the whole block. An
    archive that ends within a record raises EOFError."""
    size = file.seek(0, io.SEEK_END)
    file.seek(0)
    while file.tell() < size:
        member = _Member(file, size)
        while not member.ended():
            record, block, http = parse_header(member.until(END))
            read = 0
            if filters.hold(record):
                start, header = b"", b""
                while http and END not in start and len(start) < block:
                    start += member.take(min(HEAD_BYTES, block - len(start)))
                read = len(start)
                if END in start:
                    header, _, start = start.partition(END)
                stated = re.search(rb"(?im)^content-length:\s*(\d+)", header)
                record["payload_bytes"] = int(stated[1]) if stated else block - read + len(start)
                record["payload"] = None
                if with_payload:
                    record["payload"] = start + member.take(block - read)
                    read = block
                if record["payload_digest"]:
                    record["payload_digest"] = record["payload_digest"].removeprefix("sha256:")
                yield record
            if member.length:  # a member of one record that says how long it is
                member.go_to(member.start + member.length)
                break
            member.skip(block - read)


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, schema: StructType):
        self.folder, self.names, self.filters = folder, schema.names, HeaderFilters()

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for test in filters:
            # The digest column drops the algorithm's name, so Spark compares it.
            if getattr(test, "attribute", None) == ("payload_digest",) or not self.filters.take(test):
                yield test

    def partitions(self) -> list[InputPartition]:
        """Whole archives, small ones together up to about 128 MB."""
        system, folder = _open(self.folder)
        found = system.get_file_info(fs.FileSelector(folder, recursive=True, allow_not_found=True))
        plans, size = [], PARTITION_BYTES
        for info in sorted(found, key=lambda info: info.path):
            if not info.is_file or info.base_name[0] in "._" or not re.search(r"\.warc(\.gz)?$", info.base_name):
                continue
            if size + info.size > PARTITION_BYTES:
                plans.append(Files([]))
                size = 0
            plans[-1].paths.append(info.path)
            size += info.size
        return plans or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = _open(self.folder)
        kinds = {name: pa.binary() if name == "payload" else pa.string() for name in self.names}
        if "payload_bytes" in kinds:
            kinds["payload_bytes"] = pa.int64()
        schema = pa.schema(list(kinds.items()))
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as raw, io.BufferedReader(raw, 1 << 20) as file:
                for record in read_records(file, self.filters, "payload" in self.names):
                    rows.append({name: record[name] for name in self.names})
                    size += 500 + len(record["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


class WarcSource(DataSource):
    """``format("warc")``: reads or writes the archives of one folder."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only ever added to a folder")
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 100
) -> DataFrame:
    """The records that archive some pages, ready for ``write.format("warc")``.

    The payload is the html in UTF-8 (NULL: empty). Of records with equal payloads of at least
    ``least_bytes`` bytes, that with the smallest id is a response and the others revisit it
    without a payload of their own; rows that repeat that id are responses as well. The record
    id is ``urn:page:`` and the page's id (nothing, if that is NULL).
    """
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("target_uri"),
        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).select("*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    # Checkpointed, so that the join can split a payload that many pages share.
    firsts = (
        rows.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1 and first is not null")
        .select("digest", "first")
        .checkpoint()
    )
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
    urn = F.lit("urn:page:")
    return rows.join(firsts, "digest", "left").select(
        F.concat(urn, F.coalesce(F.col("id").cast("string"), F.lit(""))).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(revisit, F.concat(urn, F.col("first").cast("string"))).alias("refers_to"),
        F.concat(F.lit("sha256:"), F.col("digest")).alias("payload_digest"),
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )

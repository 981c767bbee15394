"""WARC archives as a Spark data source, ``warc``, for writing and reading.

Each record is a gzip member of its own whose header tells its size (the ``sl``
extra field), so a reader can look at a record's headers and pass over the rest.
Filters on ``record_type``, ``page_id``, ``target_uri`` and ``refers_to`` are
applied to the headers; payloads of other records are never decompressed.  With
the option ``payload`` set to ``false`` no payload is.

A write adds one file for each task and then a list of them; readers take listed
files only, so what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, WriterCommitMessage

from seasonlens.llm.workers import ship_package
from seasonlens.session import scratch_path

RECORD_SCHEMA = "page_id long, record_type string, target_uri string, refers_to long, payload_digest string, payload_bytes long, payload binary"
GZIP_START = struct.Struct("<4sIBBH2sHII")
HEADER_FIELDS = ("page_id", "record_type", "target_uri", "refers_to")
LISTING = "_files-"
BATCH_BYTES = 4 << 20


def _store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path)


def _member(content: bytes) -> bytes:
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    packed = deflate.compress(content) + deflate.flush()
    size = GZIP_START.size + len(packed) + 8
    return GZIP_START.pack(b"\x1f\x8b\x08\x04", 0, 4, 255, 12, b"sl", 8, size, len(content)) + packed + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record with its payload, or a revisit record that names the page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{b32encode(sha1(payload).digest()).decode()}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        headers.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))).replace('%', '') + '%')}")
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """Writes (page_id, url, payload, refers_to) rows."""

    def __init__(self, options: dict[str, str]):
        self.path, self.date = options["path"], options.get("date", "1970-01-01T00:00:00Z")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, path = _store(self.path)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in iterator:
                for page_id, url, payload, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "refers_to")), strict=True):
                    out.write(_member(record_bytes(page_id.as_py(), url.as_py(), payload.as_py() or b"", refers_to.as_py(), self.date)))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = _store(self.path)
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{LISTING}{uuid.uuid4().hex}") as out:
            out.write(json.dumps([m.name for m in messages if m]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        store, path = _store(self.path)
        for message in filter(None, messages):
            store.delete_file(f"{path}/{message.name}")


@dataclass
class ArchiveFile(InputPartition):
    name: str


class WarcReader(DataSourceReader):
    """One partition for each file, with filters on header fields applied before a payload is decoded."""

    def __init__(self, options: dict[str, str]):
        self.path, self.payload = options["path"], options.get("payload", "true").lower() != "false"
        self.wanted: list[tuple[str, tuple | None]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In | IsNotNull) and len(f.attribute) == 1 and f.attribute[0] in HEADER_FIELDS:
                self.wanted.append((f.attribute[0], None if isinstance(f, IsNotNull) else tuple(f.value) if isinstance(f, In) else (f.value,)))
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        store, path = _store(self.path)
        lists = [f.path for f in store.get_file_info(pyarrow.fs.FileSelector(path)) if f.base_name.startswith(LISTING)]
        return [ArchiveFile(name) for found in sorted(lists) for name in json.loads(store.open_input_stream(found).read())]

    def _matches(self, record: dict) -> bool:
        return all(record[name] is not None and (values is None or record[name] in values) for name, values in self.wanted)

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        store, path = _store(self.path)
        schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        rows, held = [], 0
        with store.open_input_stream(f"{path}/{partition.name}", compression=None, buffer_size=1 << 20) as file:
            while start := file.read(GZIP_START.size):
                size = GZIP_START.unpack(start)[7] - GZIP_START.size if len(start) == GZIP_START.size else 0
                packed = file.read(size)
                if not size or len(packed) < size:
                    raise ValueError(f"{partition.name} ends within a record")
                inflate = zlib.decompressobj(-15)
                content = inflate.decompress(packed, 2048)
                while content.count(b"\r\n\r\n") < 2:
                    more = inflate.decompress(inflate.unconsumed_tail, 2048)
                    if not more:
                        raise ValueError(f"a record of {partition.name} has no whole header")
                    content += more
                record, body = parsed_headers(content)
                if not self._matches(record):
                    continue
                if self.payload and record["record_type"] == "response":
                    record["payload"] = (body + inflate.decompress(inflate.unconsumed_tail))[: record["payload_bytes"]]
                    if b32encode(sha1(record["payload"]).digest()).decode() != record["payload_digest"]:
                        raise ValueError(f"damaged payload of page {record['page_id']} in {partition.name}")
                    held += record["payload_bytes"]
                rows.append(record)
                if held > BATCH_BYTES or len(rows) >= 4096:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def parsed_headers(content: bytes) -> tuple[dict, bytes]:
    """Fields of a record from its WARC and HTTP headers, and what follows them."""
    warc, http, body = content.split(b"\r\n\r\n", 2)
    named = dict(line.split(": ", 1) for line in warc.decode().split("\r\n")[1:])
    length = next(int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    return {
        "page_id": _page(named["WARC-Record-ID"]), "record_type": named["WARC-Type"], "target_uri": named.get("WARC-Target-URI"),
        "refers_to": _page(named.get("WARC-Refers-To")), "payload_digest": named["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": length, "payload": None,
    }, body


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to")
        return WarcWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("warc")`` and ``df.write.format("warc")`` known, with filters handed to the reader."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archived_pages(pages: DataFrame, path: str | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write a record for every page below ``path``, then read the archives back.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest id keeps the payload and the others refer to it.  Null html is an
    empty payload; rows without an id always keep theirs.  ``path`` defaults to a
    new folder below the shared work folder.
    """
    spark = pages.sparkSession
    register(spark)
    path = path or scratch_path(spark, "warc")
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("page_id").alias("n")).where("n > 1").drop("n")
    refers_to = F.when(F.col("page_id") != F.col("keeper"), F.col("keeper"))
    rows.join(shared, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to")).write.format("warc").mode("append").save(path)
    return spark.read.format("warc").load(path)

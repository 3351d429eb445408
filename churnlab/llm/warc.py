"""WARC archives as a Spark data source, and pages archived without repeated payloads.

``register(spark)`` adds the format ``warc``.  Writing makes gzip files with one member per record;
a member's extra field holds its length, so a reader can unpack the headers of a record and jump to
the next one.  Reading plans partitions from file sizes, takes filters on the record type and other
header columns into the scan, and unpacks the payload only of records that pass them.

    spark.read.format("warc").load(path).where("record_type = 'response'")

Option ``payload`` = ``false`` leaves all payloads packed and returns them as null.  Archives from
elsewhere, gzipped or plain, are read as well; their records are skipped by reading over them.
"""

from __future__ import annotations

import gzip
import io
import json
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo,
                                    In, InputPartition, IsNotNull, StringStartsWith,
                                    WriterCommitMessage)

from churnlab.llm.common import join_hot, read_corpus
from churnlab.session import materialize, new_run_dir, ship_package

SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, "
          "payload_digest string, payload_length long, payload binary")
#: WARC headers behind the text columns of the schema.
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID",
           "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To",
           "payload_digest": "WARC-Payload-Digest"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A new file is begun beyond so many bytes; small files are read together up to as many.
FILE_BYTES = 512 << 20
READ_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
#: gzip member: fixed part, length of the extra field, its subfield id, size and member length.
_MEMBER = struct.Struct("<4sIBBH2sHQ")
_SKIP = b"SL"


def _pack(record: bytes) -> bytes:
    squeeze = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = squeeze.compress(record) + squeeze.flush()
    length = _MEMBER.size + len(body) + 8
    return (_MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, _SKIP, 8, length) + body
            + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


def _line(value: str) -> str:
    return " ".join(value.split())


def format_record(row: dict, date: str) -> bytes:
    """One WARC record: an HTTP response, or a revisit that carries only the HTTP header."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    length = row["payload_length"] if revisit else len(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Length: {length or 0}\r\n\r\n".encode()
    if not revisit:
        block += payload
    head = [f"{name}: {_line(row[column])}" for column, name in HEADERS.items() if row[column]]
    head += [f"WARC-Date: {date}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}"]
    if revisit:
        head.append(f"WARC-Profile: {REVISIT_PROFILE}")
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n"


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


class _Writer(DataSourceArrowWriter):
    """Each task writes files under names of its own; the commit lists those that count."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        files, out = [], None
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None:
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{folder}/{files[-1]}", compression=None)
                out.write(_pack(format_record(batch.slice(i, 1).to_pylist()[0], date)))
                if out.tell() > FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return _Written(files)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        files = [name for m in messages if m is not None for name in m.files]
        with store.open_output_stream(f"{folder}/_committed-{uuid.uuid4().hex}") as out:
            out.write(json.dumps(files).encode())


@dataclass
class _Files(InputPartition):
    names: list[str]


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines if b":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _record(headers: dict[str, str]) -> dict:
    row = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
    if row["payload_digest"]:
        row["payload_digest"] = row["payload_digest"].removeprefix("sha1:")
    return row


def _fill(row: dict, headers: dict[str, str], block: bytes, payload: bool) -> dict:
    """Add the payload and its length; HTTP headers stand before the payload.

    ``block`` may be only the beginning of the record's block when no payload is wanted.
    """
    length, stated = int(headers.get("content-length", 0)), ""
    if headers.get("content-type", "").startswith("application/http"):
        top, _, block = block.partition(b"\r\n\r\n")
        length -= len(top) + 4
        stated = _headers(top.split(b"\r\n")[1:]).get("content-length", "")
    revisit = row["record_type"] == "revisit"
    if revisit and stated.isdigit():
        length = int(stated)
    return row | {"payload_length": length, "payload": block if payload and not revisit else None}


def _stream_records(stream: io.BufferedIOBase, wanted, payload: bool) -> Iterator[dict]:
    """Records of any archive, read from start to end."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        headers = _headers(lines)
        left, row = int(headers.get("content-length", 0)), _record(headers)
        if wanted(row):
            yield _fill(row, headers, stream.read(left), payload)
        else:
            while left > 0 and (over := stream.read(min(left, 1 << 20))):
                left -= len(over)


def _has_headers(head: bytes) -> bool:
    """Whether the beginning of a record holds all its headers, those of HTTP included."""
    top, end, block = head.partition(b"\r\n\r\n")
    return bool(end) and (b"application/http" not in top or b"\r\n\r\n" in block)


def _skipping_records(data: io.BufferedReader, wanted, payload: bool) -> Iterator[dict]:
    """Records of archives whose members state their length: unwanted ones stay packed."""
    while len(top := data.read(_MEMBER.size)) == _MEMBER.size:
        length = _MEMBER.unpack(top)[-1] - _MEMBER.size
        inflate = zlib.decompressobj(-15)
        packed = data.read(min(length, 2048))
        head, read = inflate.decompress(packed), len(packed)
        while not _has_headers(head) and read < length:
            packed = data.read(min(length - read, 1 << 16))
            head, read = head + inflate.decompress(packed), read + len(packed)
        top, _, block = head.partition(b"\r\n\r\n")
        headers = _headers(top.split(b"\r\n"))
        row = _record(headers)
        if wanted(row):
            if payload:
                block += inflate.decompress(data.read(length - read))
                read = length
                block = block[:int(headers["content-length"])]
            yield _fill(row, headers, block, payload)
        data.seek(length - read, os.SEEK_CUR)


class _Reader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.equal: list[tuple[str, tuple]] = []
        self.prefix: list[tuple[str, str]] = []

    def pushFilters(self, filters):
        """Take equality, IN and prefix filters on header columns; leave the rest to Spark."""
        for f in filters:
            column = f.attribute[0] if getattr(f, "attribute", None) else None
            if column not in HEADERS:
                yield f
            elif isinstance(f, EqualTo):
                self.equal.append((column, (f.value,)))
            elif isinstance(f, In):
                self.equal.append((column, tuple(f.value)))
            elif isinstance(f, StringStartsWith):
                self.prefix.append((column, f.value))
            elif not isinstance(f, IsNotNull) or not self._narrows(column, filters):
                yield f

    @staticmethod
    def _narrows(column: str, filters) -> bool:
        """Whether another pushed filter on the column already excludes nulls."""
        return any(isinstance(f, (EqualTo, In, StringStartsWith)) and f.attribute[0] == column
                   for f in filters)

    def wanted(self, row: dict) -> bool:
        return (all(row[c] is not None and row[c] in values for c, values in self.equal)
                and all((row[c] or "").startswith(start) and row[c] is not None
                        for c, start in self.prefix))

    def partitions(self) -> list[InputPartition]:
        store, folder = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(folder))
        lists = [f.path for f in found if f.base_name.startswith("_committed-")]
        names = {n for p in lists for n in json.loads(store.open_input_file(p).readall())}
        files = [f for f in found if f.is_file and f.size and
                 (f.base_name in names if lists else ".warc" in f.base_name)]
        plan, size = [[]], 0
        for f in sorted(files, key=lambda f: f.path):
            if plan[-1] and size + f.size > READ_BYTES:
                plan.append([])
                size = 0
            plan[-1].append(f.path)
            size += f.size
        return [_Files(names) for names in plan]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(c, pa.string()) for c in HEADERS]
                          + [("payload_length", pa.int64()), ("payload", pa.binary())])
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for name in partition.names:
            with store.open_input_file(name) as file:
                data = io.BufferedReader(file, 1 << 20)
                start = data.peek(_MEMBER.size)[:_MEMBER.size]
                if start[:4] == b"\x1f\x8b\x08\x04" and start[12:14] == _SKIP:
                    records = _skipping_records(data, self.wanted, self.payload)
                else:
                    stream = gzip.open(data) if start[:2] == b"\x1f\x8b" else data
                    records = _stream_records(stream, self.wanted, self.payload)
                for row in records:
                    rows.append(row)
                    size += len(row["payload"] or b"") + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kinds)


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options["path"], self.options.get("payload", "true") != "false")

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("warc archives are only appended to; name a new folder instead")
        return _Writer(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known, with filters pushed into its scans."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 1000) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to WARC files under ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest id is
    written in full and the others revisit it.  A null html is an empty payload and a null url
    is left out; repeated ids give a record each.
    """
    register(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload")) \
        .withColumn("payload_digest", F.sha1("payload")) \
        .withColumn("payload_length", F.octet_length("payload").cast("long"))
    repeated = materialize(records.where(F.col("payload_length") >= least_bytes)
                           .groupBy("payload_digest")
                           .agg(F.max("page_id").alias("full_id"), F.count("*").alias("n"))
                           .where("n > 1").drop("n"))
    urn = "concat('<urn:page:', {}, '>')"
    revisit = F.expr("full_id <> page_id")
    join_hot(records, repeated, "payload_digest", F.col("page_id")).select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.expr(urn.format("page_id")).alias("record_id"), F.col("url").alias("target_uri"),
        F.when(revisit, F.expr(urn.format("full_id"))).alias("refers_to"),
        F.concat(F.lit("sha1:"), "payload_digest").alias("payload_digest"), "payload_length",
        F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Archive every page, read the archives back, and describe each record.

    Length and digest of full records are taken from the payload as read; those of revisits are
    what their headers state.
    """
    path = path or new_run_dir(spark, "page-archive")
    archive_pages(read_corpus(spark, tables_dir, "pages"), path)
    page = r"try_cast(regexp_extract({}, '^<urn:page:(-?[0-9]+)>$', 1) as long)"
    return spark.read.format("warc").load(path).select(
        F.expr(page.format("record_id")).alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_length")
        .alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type", F.expr(page.format("refers_to")).alias("refers_to"))

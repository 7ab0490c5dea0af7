"""WARC archives as a Spark data source: `spark.read.format("warc")` and `df.write.format("warc")`.

Reading plans partitions over whole files, parses the headers of a record first, and goes
past the payload of records that a filter on record type or other headers rules out, or of
all with the option `payload` set to `false`. Files may be plain or compressed record by
record. Paths can be in any store that pyarrow's file systems open.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)

from tideline.llm.arrow import ship_package

#: Record fields and the headers they stand in.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PARTITION_BYTES = 64_000_000


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; use mode append")
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() != "false"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes over equality with one or several values of a header; the rest is left to Spark."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute[0] in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[f.attribute[0]] = values & self.wanted.get(f.attribute[0], values)
            else:
                yield f

    def partitions(self) -> list[Files]:
        store, root = fs.FileSystem.from_uri(self.path)
        planned, room = [], 0
        for info in sorted(store.get_file_info(fs.FileSelector(root)), key=lambda i: i.path):
            if info.is_file and re.search(r"^[^_.].*\.warc(\.gz)?$", info.base_name):
                if info.size > room:
                    planned.append(Files([]))
                    room = PARTITION_BYTES
                planned[-1].paths.append(info.path)
                room -= info.size
        return planned or [Files([])]

    def read(self, partition: Files) -> Iterator[tuple]:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                plain = io.BufferedReader(raw)
                yield from self.records(gzip.GzipFile(fileobj=plain) if path.endswith(".gz") else plain)

    def records(self, file) -> Iterator[tuple]:
        while line := file.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no WARC record at {line[:40]!r}")
            headers = fields(file)[0]
            values = {name: headers.get(header.lower()) for name, header in HEADERS.items()}
            left = int(headers["content-length"])
            if any(values[name] not in allowed for name, allowed in self.wanted.items()):
                file.seek(left, io.SEEK_CUR)
                continue
            size, payload = left, None
            if headers.get("content-type", "").startswith("application/http") and left:
                inner, used = fields(file)
                left -= used
                size = int(inner.get("content-length", left))
            if self.payload and values["record_type"] != "revisit":
                payload = file.read(left)
            else:
                file.seek(left, io.SEEK_CUR)
            yield (*values.values(), size, payload)


def fields(file) -> tuple[dict[str, str], int]:
    """Header fields up to an empty line, by lower-case name, and the bytes they take."""
    found, size = {}, 0
    while line := file.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode().partition(":")
        found[name.strip().lower()] = value.strip()
    return found, size


class WarcWriter(DataSourceWriter):
    """Each task writes a file of its own; files get their final names when all are complete."""

    def __init__(self, path: str):
        self.path, self.run = path, uuid.uuid4().hex

    def write(self, rows: Iterator) -> Written:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(f"{root}/_{self.run}")
        name = f"{uuid.uuid4().hex}.warc.gz"
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with store.open_output_stream(f"{root}/_{self.run}/{name}", compression=None) as out:
            for row in rows:
                out.write(gzip.compress(record(row.asDict(), now), 6))
        return Written(name)

    def commit(self, messages: list) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        for m in filter(None, messages):
            store.move(f"{root}/_{self.run}/{m.name}", f"{root}/{m.name}")
        self.abort(messages)

    def abort(self, messages: list) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        if store.get_file_info(f"{root}/_{self.run}").type == fs.FileType.Directory:
            store.delete_dir(f"{root}/_{self.run}")


def record(row: dict, date: str) -> bytes:
    """A WARC record of an HTTP response, or of a revisit: then only the response's headers."""
    payload = bytes(row["payload"] or b"")
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    block = http if row["record_type"] == "revisit" else http + payload
    head = [f"{header}: {one_line(row[name])}" for name, header in HEADERS.items() if row.get(name) is not None]
    head += [f"WARC-Date: {date}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if row["record_type"] == "revisit":
        head.append(f"WARC-Profile: {SAME_PAYLOAD}")
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n"


def one_line(value: str) -> str:
    """A header value with white space and control characters percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def register(spark: SparkSession) -> None:
    """Makes the format known to a session, with filters pushed down to it."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def page_records(pages: DataFrame, key: str, url: str, html: str, least: int = 0) -> DataFrame:
    """Records to archive: of pages with equal content only the one with the smallest key is in full.

    The others are revisits that refer to it, if the content has `least` bytes or more. Null
    content counts as empty. Pages that share the smallest key, or have none where all keys
    are null, are all in full.
    """
    payload = F.encode(F.coalesce(F.col(f"`{html}`"), F.lit("")), "UTF-8")
    rows = pages.select(F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("sha1", F.sha1("payload"))
    firsts = rows.groupBy("sha1").agg(F.min("key").alias("first"))
    again = (F.col("payload_bytes") >= least) & ~F.col("key").eqNullSafe(F.col("first"))
    return rows.join(firsts, "sha1").select(
        named(F.col("key")).alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        "target_uri", F.when(again, named(F.col("first"))).alias("refers_to"),
        F.concat(F.lit("sha1:"), base32(F.col("sha1"))).alias("payload_digest"), "payload_bytes",
        F.when(~again, F.col("payload")).alias("payload"))


def named(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def page_key(record_id: Column) -> Column:
    """The key in a record id; null for a page without one."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def base32(sha1: Column) -> Column:
    """Base32 text of a hexadecimal SHA-1: each 5 digits are 20 bits, so 4 letters."""
    letters = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    parts = []
    for i in range(8):
        bits = F.conv(F.substring(sha1, 5 * i + 1, 5), 16, 10).cast("int")
        parts += [F.substring(letters, F.shiftright(bits, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*parts)

"""Reads and writes WARC archives as a Spark data source."""

from __future__ import annotations

import base64
import hashlib
import io
import json
import re
import struct
import sys
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    IsNotNull, StringContains, StringEndsWith, StringStartsWith, WriterCommitMessage)

from thermocast.llm.workspace import Workspace, read_table

#: What a task reads at least, if the files are small, and where a writer begins the next file.
PARTITION_BYTES = 128 << 20
FILE_BYTES = 512 << 20
BATCH_BYTES = 16 << 20
HEAD_BYTES = 4096
#: Names the files of a finished write; files of lost or repeated tasks aren't in it.
COMMITTED = "_committed.json"
#: Columns that come from one header each.
HEADERS = {
    "record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "record_date": "warc-date",
    "refers_to": "warc-refers-to", "content_type": "content-type", "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest_of(payload: Column) -> Column:
    """The base32 SHA-1 that archives use, in upper case."""
    code = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(code, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def committed(store: fs.FileSystem, folder: str) -> set[str] | None:
    """The files of all finished writes, or None if another program wrote the folder."""
    if store.get_file_info(f"{folder}/{COMMITTED}").type != fs.FileType.File:
        return None
    with store.open_input_stream(f"{folder}/{COMMITTED}") as file:
        return set(json.loads(file.read()))


# Writing


def record_bytes(row: dict) -> bytes:
    """One WARC record that holds an HTTP response; a revisit has its head alone."""
    payload = row["payload"] or b""
    fold = lambda value: re.sub(r"\s+", " ", value)
    head = [("WARC-Type", row["record_type"]), ("WARC-Record-ID", row["record_id"]), ("WARC-Date", row["record_date"]),
            ("WARC-Target-URI", row["target_uri"]), ("WARC-Payload-Digest", f"sha1:{row['payload_digest']}")]
    if row["record_type"] == "revisit":
        payload = b""
        head += [("WARC-Profile", REVISIT), ("WARC-Refers-To", row["refers_to"])]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: {row['content_type']}\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    head += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(http) + len(payload)))]
    lines = "".join(f"{name}: {fold(value)}\r\n" for name, value in head if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + http + payload + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    """A gzip member of its own, whose extra field tells how many bytes a reader can skip."""
    squeeze = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = squeeze.compress(data) + squeeze.flush()
    extra = struct.pack("<2sHII", b"sl", 8, len(body), len(data)) if len(data) < 1 << 32 else b""
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        files: list[str] = []
        out, size = None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    files.append(f"records-{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(f"{folder}/{files[-1]}", compression=None), 0
                size += out.write(member := gzip_member(record_bytes(row))) or len(member)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        names = committed(store, folder) or set()
        names.update(name for m in messages if m for name in m.files)
        with store.open_output_stream(f"{folder}/{COMMITTED}") as out:
            out.write(json.dumps(sorted(names)).encode())

    def abort(self, messages: list[Written | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        for name in (name for m in messages if m for name in m.files):
            store.delete_file(f"{folder}/{name}")


# Reading


@dataclass
class Files(InputPartition):
    paths: list[str]


def parse_head(lines: bytes) -> dict[str, str]:
    """Header names in lower case, with their values; folded lines are joined."""
    text = re.sub(r"\r?\n[ \t]+", " ", lines.decode("utf-8", "replace"))
    pairs = (line.split(":", 1) for line in text.splitlines() if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _until_blank(read: Callable[[int], bytes], data: bytes) -> tuple[bytes, bytes]:
    """What comes before the first empty line and what has been read after it."""
    while (end := re.search(rb"\r?\n\r?\n", data)) is None:
        more = read(HEAD_BYTES)
        if not more:
            raise ValueError("a WARC record ends inside its headers")
        data += more
    return data[:end.start()], data[end.end():]


def plain_records(file: io.BufferedReader, wanted: Callable[[dict], bool]) -> Iterator[tuple[dict, bytes]]:
    """Records of an uncompressed archive; an unwanted block is passed over unread."""
    while line := file.readline():
        if not line.strip():
            continue
        lines = []
        while (line := file.readline()).strip():
            lines.append(line)
        head = parse_head(b"".join(lines))
        length = int(head.get("content-length", 0))
        if wanted(head):
            yield head, file.read(length)
        else:
            file.seek(length, io.SEEK_CUR)


def gzip_records(file: io.BufferedReader, wanted: Callable[[dict], bool]) -> Iterator[tuple[dict, bytes]]:
    """Records of an archive with one gzip member each.

    The headers are inflated first. The rest of an unwanted member is skipped, if it tells its
    length, or else inflated in pieces that are thrown away.
    """
    while fixed := file.read(10):
        extra, flags = b"", fixed[3]
        if flags & 4:
            extra = file.read(struct.unpack("<H", file.read(2))[0])
        for flag in (8, 16):  # a file name and a comment end with a zero byte
            while flags & flag and file.read(1) not in (b"\0", b""):
                pass
        file.read(2 if flags & 2 else 0)
        left = struct.unpack("<I", extra[4:8])[0] if extra[:4] == b"sl\x08\0" else None
        inflate = zlib.decompressobj(-15)

        def read(size: int) -> bytes:
            nonlocal left
            data = b""
            while not data and not inflate.eof:
                packed = file.read(size if left is None else min(size, left))
                left = None if left is None else left - len(packed)
                if not packed:
                    raise ValueError("a gzip member ends too early")
                data = inflate.decompress(packed)
            return data

        lines, rest = _until_blank(read, b"")
        head = parse_head(lines)
        if wanted(head):
            pieces = [rest]
            while piece := read(1 << 20):
                pieces.append(piece)
            yield head, b"".join(pieces)[:int(head.get("content-length", 0))]
        elif left is None:
            while read(1 << 20):
                pass
        if left:
            file.seek(left, io.SEEK_CUR)
        file.seek(8 - len(inflate.unused_data), io.SEEK_CUR)


def matches(condition: Filter, value: str | None) -> bool:
    if value is None:
        return False
    match condition:
        case EqualTo():
            return value == condition.value
        case In():
            return value in condition.value
        case StringStartsWith():
            return value.startswith(condition.value)
        case StringEndsWith():
            return value.endswith(condition.value)
        case StringContains():
            return condition.value in value
    return True


def header_value(head: dict, column: str) -> str | None:
    value = head.get(HEADERS[column])
    return value.removeprefix("sha1:") if value and column == "payload_digest" else value


class WarcReader(DataSourceReader):
    """Plans files into partitions and reads them record by record."""

    def __init__(self, path: str, payload: str, conditions: list[Filter]):
        self.path, self.payload, self.conditions = path, payload, conditions

    def partitions(self) -> list[Files]:
        store, folder = fs.FileSystem.from_uri(self.path)
        if store.get_file_info(folder).type == fs.FileType.File:
            return [Files([folder])]
        found = [f for f in store.get_file_info(fs.FileSelector(folder, recursive=True)) if re.search(r"\.warc(\.gz)?$", f.path)]
        names = committed(store, folder)
        if names is not None:
            found = [f for f in found if f.base_name in names]
        plans: list[Files] = []
        room = 0
        for file in sorted(found, key=lambda f: f.path):
            if file.size > room:
                plans.append(Files([]))
                room = PARTITION_BYTES
            plans[-1].paths.append(file.path)
            room -= file.size
        return plans or [Files([])]

    def wanted(self, head: dict) -> bool:
        return all(matches(c, header_value(head, c.attribute[0])) for c in self.conditions)

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        names = [*HEADERS, "payload_bytes", "payload"]
        kinds = [*[pa.string()] * len(HEADERS), pa.int64(), pa.binary()]
        rows: list[tuple] = []
        size = 0
        for path in partition.paths:
            with io.BufferedReader(store.open_input_file(path), 1 << 20) as file:
                records = gzip_records if path.endswith(".gz") else plain_records
                for head, block in records(file, self.wanted):
                    rows.append((*[header_value(head, c) for c in HEADERS], *self.body(head, block)))
                    size += len(rows[-1][-1] or b"") + 500
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def body(self, head: dict, block: bytes) -> tuple[int, bytes | None]:
        """The full payload's length, and the payload if it is asked for and there."""
        if head.get("content-type", "").startswith("application/http"):
            lines, payload = _until_blank(lambda _: b"", block)
            length = int(parse_head(lines).get("content-length", len(payload)))
        else:
            payload, length = block, len(block)
        if self.payload == "skip" or head.get("warc-type") == "revisit":
            return length, None
        said = header_value(head, "payload_digest")
        if said and len(said) == 32 and base64.b32encode(hashlib.sha1(payload).digest()).decode() != said:
            raise ValueError(f"the payload of {head.get('warc-record-id')} does not have the digest {said}")
        return len(payload), None if self.payload == "check" else payload


class FilteringWarcReader(WarcReader):
    """Takes over conditions on header columns, so that other records are never decoded."""

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        able = (EqualTo, In, IsNotNull, StringStartsWith, StringEndsWith, StringContains)
        for condition in filters:
            if isinstance(condition, able) and condition.attribute[0] in HEADERS:
                self.conditions.append(condition)
            else:
                yield condition


class WarcSource(DataSource):
    """``format("warc")``: options ``path``; ``payload`` (pass, check or skip); ``pushdown`` (true or false).

    ``only`` and ``prefixes`` hold JSON objects from header columns to wanted values and to wanted beginnings.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        kind = FilteringWarcReader if self.options.get("pushdown") == "true" else WarcReader
        values, beginnings = (json.loads(self.options.get(name, "{}")) for name in ("only", "prefixes"))
        if unknown := (values.keys() | beginnings.keys()) - HEADERS.keys():
            raise ValueError(f"no header column is named {', '.join(sorted(unknown))}")
        conditions = [In((c,), tuple(v)) for c, v in values.items()] + [StringStartsWith((c,), v) for c, v in beginnings.items()]
        return kind(self.options["path"], self.options.get("payload", "pass"), conditions)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known; its code travels with it, as Spark plans in a bare Python process."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(WarcSource)


def read_archives(spark: SparkSession, path: str, payload: str = "pass", only: dict[str, list[str]] | None = None,
                  prefixes: dict[str, str] | None = None) -> DataFrame:
    """The records below ``path``, a folder or file of any store that Arrow can open.

    ``payload`` is ``pass``, ``check`` (compare its digest, return null) or ``skip``. ``only`` names the
    wanted values of header columns, such as ``{"record_type": ["response"]}``, and ``prefixes`` how their
    values begin; blocks of other records are skipped undecoded. Other conditions on header columns reach the reader if ``spark.sql.python.filterPushdown.enabled`` is on. A record
    without a header has null in its column; a folder without archives gives no rows.
    """
    register(spark)
    pushdown = spark.conf.get("spark.sql.python.filterPushdown.enabled", "false")
    return (spark.read.format("warc").option("payload", payload).option("pushdown", pushdown)
            .option("only", json.dumps(only or {})).option("prefixes", json.dumps(prefixes or {})).load(path))


def write_archives(records: DataFrame, path: str) -> None:
    """Write rows with the columns of the archive schema as gzipped records below ``path``."""
    register(records.sparkSession)
    records.write.format("warc").mode("append").save(path)


def page_records(pages: DataFrame, work: Workspace, min_bytes: int = 0) -> DataFrame:
    """Archive records for ``pages`` (page_id, url, html), with equal payloads written once.

    Of equal payloads of at least ``min_bytes``, that of the smallest ``page_id`` is the response
    and the others revisit it. A null html is an empty payload; a null url leaves its header out.
    Rows that repeat the smallest id are responses too, and rows without an id revisit any other.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload")).select(
        "*", digest_of(F.col("payload")).alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    copied = work.save(rows.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
                       .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1 AND first_id IS NOT NULL")
                       .select("payload_digest", "first_id"), "copied")
    again = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    return rows.join(copied, "payload_digest", "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"), name("page_id").alias("record_id"), "target_uri",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("record_date"),
        F.when(again, name("first_id")).alias("refers_to"), F.lit("text/html; charset=utf-8").alias("content_type"),
        "payload_digest", "payload_bytes", F.when(~again, F.col("payload")).alias("payload"))


def page_archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and tell how each page is held there."""
    work = Workspace(spark, "warc")
    write_archives(page_records(read_table(spark, data_dir, "pages"), work), f"{work.root}/archives")
    records = read_archives(spark, f"{work.root}/archives", payload="check", only={"record_type": ["response", "revisit"]})
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))

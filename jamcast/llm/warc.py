"""Write web pages as WARC archives, and read archives back even where they are damaged.

Every record is a gzip member of its own, as crawlers write them, so a damaged record
never hides the next.  A payload that several pages share is stored once; the others
revisit it.

Spark's text writer puts the members into files of the shared folder.  It ends every value
with a separator, here a zero byte, and the last byte of a member is the highest byte of
its length: zero below 16 MiB.  So a member is handed over without its last byte.  A longer
record is followed by an empty member, which ends in a zero byte too.

The reader checks every record: the compressed data, the version line, the headers, the
length and the payload's digest.  After a failed check it searches for the next member or
version line from which a record can be read, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.llm.words import map_texts

GZIP = b"\x1f\x8b\x08"
EMPTY_MEMBER = zlib.compressobj(9, zlib.DEFLATED, 31).flush()
# Lengths below this leave the last byte of a member zero.
SHORT = 1 << 24
# A fast level: archives are written once and pages compress well anyway.
LEVEL = 3
# Records in one file, which a reader holds in memory.
FILE_RECORDS = 4000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = re.compile(rb"WARC/[01]\.\d+\r?\n")
_CANDIDATE = re.compile(rb"\x1f\x8b\x08|WARC/[01]\.\d+\r?\n")
_UNSAFE = re.compile(r"[\x00-\x20\x7f<>]")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, url: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One record with its HTTP headers; a revisit leaves the payload out but tells its length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [
        ("WARC-Type", "revisit" if refers_to else "response"),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", url if url is None else _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", url)),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("WARC-Refers-To", refers_to and f"<{refers_to}>"),
        ("WARC-Profile", refers_to and REVISIT_PROFILE),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(http) + (0 if refers_to else len(payload))),
    ]
    head = "".join(f"{name}: {value}\r\n" for name, value in headers if value is not None)
    return b"".join([f"WARC/1.1\r\n{head}\r\n".encode(), http, b"" if refers_to else payload, b"\r\n\r\n"])


def member(content: bytes) -> bytes:
    """The content as a gzip member that ends in a zero byte."""
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    packed = packer.compress(content) + packer.flush()
    return packed if len(content) < SHORT else packed + EMPTY_MEMBER


def write_archives(pages: DataFrame, path: str, date: str) -> None:
    """Write pages (page_id, url, html) as WARC files below path, one record per row.

    Of pages with equal html, that with the greatest page_id is the response and the others
    revisit it; rows that repeat this page_id are responses too.  A null html is empty, a
    null url is left out, a row without page_id gets a response unless another page has its html.
    Pages with the same html meet in a join that Spark may split, not in a group.
    """
    known = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    shared = known.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to")
    typed = known.join(shared, "digest", "left").select("page_id", "url", "html", refers_to)

    def write(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")), strict=True)
        members = [member(record(_name(i), url, date, html.encode(), None if to is None else _name(to)))[:-1] for i, url, html, to in rows]
        return pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    members = map_texts(typed, write, "member binary", "html")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _name(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


@dataclass
class Record:
    """A record read from bytes start to end of a file, or a gap with the reason it was left out."""

    start: int
    end: int
    problem: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    payload_bytes: int | None = None


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode(errors="replace").splitlines())
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def parse_record(data: bytes, at: int = 0) -> Record:
    """The record whose version line stands at `at`; problem tells which check failed."""
    version = _VERSION.match(data, at)
    if not version:
        return Record(at, at, "no version line")
    blank = re.compile(rb"\r?\n\r?\n").search(data, version.end() - 1)
    if not blank:
        return Record(at, at, "headers without an end")
    headers = _headers(data[version.end():blank.start()])
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return Record(at, at, "no length")
    end = blank.end() + int(length)
    if not data.startswith(b"\r\n\r\n", end):
        return Record(at, at, "wrong length")
    found, block = Record(at, end + 4, None, headers), data[blank.end():end]
    if block.startswith(b"HTTP/") and headers.get("content-type", "").startswith("application/http"):
        http, _, found.payload = block.partition(b"\r\n\r\n")
        told = _headers(http).get("content-length", "")
        found.payload_bytes = int(told) if headers.get("warc-type") == "revisit" and told.isdigit() else len(found.payload)
    else:
        found.payload, found.payload_bytes = block, len(block)
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") != "revisit" and digest.startswith("sha1:") and digest[5:] != payload_digest(found.payload):
        return Record(at, at, "wrong digest")
    return found


def _records_at(data: bytes, at: int) -> tuple[int, list[Record], str | None]:
    """End and records of the member or plain record at `at`, or what is wrong with it."""
    if not data.startswith(GZIP, at):
        found = parse_record(data, at)
        return found.end, [found], found.problem
    unpacker = zlib.decompressobj(31)
    try:
        content = unpacker.decompress(memoryview(data)[at:])
    except zlib.error:
        return at, [], "damaged member"
    if not unpacker.eof:
        return at, [], "unfinished member"
    end, inner, found = len(data) - len(unpacker.unused_data), 0, []
    while inner < len(content):
        one = parse_record(content, inner)
        if one.problem:
            return at, [], one.problem
        inner = one.end
        one.start, one.end = at, end
        found.append(one)
    return end, found, None


def salvage(data: bytes) -> Iterator[Record]:
    """All records of an archive, compressed or plain, and the gaps between them."""
    at, gap, reason = 0, None, None
    while at < len(data):
        end, found, problem = _records_at(data, at)
        if problem is None:
            if gap is not None:
                yield Record(gap, at, reason)
                gap = None
            yield from found
            at = end
            continue
        if gap is None:
            gap, reason = at, problem
        candidate = _CANDIDATE.search(data, at + 1)
        at = candidate.start() if candidate else len(data)
    if gap is not None:
        yield Record(gap, len(data), reason)


RECORDS = ("file string, start long, end long, problem string, record_type string, record_id string, target_uri string, "
           "refers_to string, payload_digest string, payload_bytes long, payload binary")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files below path, and every gap of bytes that hold none.

    A gap has a problem and its place (file, start, end), all else is null.  The payload of
    a revisit is empty; its length and digest are those of the full payload.  A task holds
    one file at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in RECORDS.split(", ")]
        kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows, size = [], 0
                for one in salvage(content.as_py()):
                    told = one.headers.get
                    rows.append((file.as_py(), one.start, one.end, one.problem, told("warc-type"), (told("warc-record-id") or "").strip("<>") or None,
                                 told("warc-target-uri"), (told("warc-refers-to") or "").strip("<>") or None,
                                 (told("warc-payload-digest") or "").removeprefix("sha1:") or None, one.payload_bytes, one.payload))
                    size += len(one.payload or b"")
                    if size > SHORT or len(rows) == FILE_RECORDS:
                        yield packed(rows)
                        rows, size = [], 0
                if rows:
                    yield packed(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, RECORDS)


def page_number(record_id: str) -> F.Column:
    """The page_id in the name that write_archives gives a record."""
    return F.regexp_extract(record_id, r"^urn:page:(-?\d+)$", 1).try_cast("long")

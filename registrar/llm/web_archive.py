"""Web archives in WARC 1.1: writing pages, and reading payloads as a table of chunks.

Equal large payloads are stored once; the other pages refer to that record.
Archives are gzip files with one member per record. Reading never holds a
whole record: a payload comes as rows of record id and chunk number, each with
the size and the SHA-1 digest of the payload up to there, so the last chunk
has those of the whole payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from registrar.llm.files import create, one_per_task, open_stream, save_list
from registrar.llm.inputs import read, save, to_batches
from registrar.session import fresh_dir

CHUNK = 1 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"


def head(first: str, fields: dict[str, object]) -> bytes:
    """A header block; fields without a value are left out."""
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join([*lines, "", ""]).encode()


def record_uri(page_id: int | None) -> str:
    return f"<{RECORD_ID}{'' if page_id is None else page_id}>"


def page_id_of(uri: str | None) -> int | None:
    """The page id in a record's URI; None for records without one."""
    number = uri.strip("<>").removeprefix(RECORD_ID) if uri else ""
    return int(number) if number else None


class ArchiveWriter:
    """Writes one record per page, each a gzip member of its own."""

    def __init__(self, sink: BinaryIO, date: str):
        self.sink, self.date = sink, date

    def add(self, page_id: int | None, url: str | None, payload: bytes, same_as: int | None) -> None:
        """A response, or a revisit of page ``same_as`` that leaves the payload out."""
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        http = head(
            "HTTP/1.1 200 OK",
            {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
        )
        body = b"" if same_as is not None else payload
        fields = {
            "WARC-Type": "response" if same_as is None else "revisit",
            "WARC-Record-ID": record_uri(page_id),
            "WARC-Date": self.date,
            # A line break in a URL would end the header field.
            "WARC-Target-URI": url and "".join(url.split()),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Refers-To": None if same_as is None else record_uri(same_as),
            "WARC-Profile": None if same_as is None else IDENTICAL,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(http) + len(body),
        }
        member = zlib.compressobj(level=3, wbits=31)
        self.sink.write(member.compress(head("WARC/1.1", fields) + http))
        for start in range(0, len(body), CHUNK):
            self.sink.write(member.compress(body[start : start + CHUNK]))
        self.sink.write(member.compress(b"\r\n\r\n") + member.flush())


def read_head(stream: BinaryIO) -> tuple[str, dict[str, str], int]:
    """The first line and the fields of a header block, and its length in bytes."""
    first, fields = stream.readline(), {}
    length = len(first)
    while (line := stream.readline()).strip():
        length += len(line)
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return first.decode().strip(), fields, length + len(line)


@dataclass(frozen=True)
class Chunk:
    """A part of a payload, with the size and digest of the payload up to its end.

    A revisit is one empty chunk that has the size and digest of the payload
    it refers to.
    """

    page_id: int | None
    record_type: str
    refers_to: int | None
    chunk: int
    last: bool
    payload_bytes: int
    payload_digest: str
    data: bytes


CHUNKS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("chunk", pa.int64()),
        ("last", pa.bool_()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("data", pa.binary()),
    ]
)


def read_archive(source: BinaryIO, size: int = CHUNK) -> Iterator[Chunk]:
    """All payloads of an archive, in chunks of at most ``size`` bytes."""
    stream = gzip.GzipFile(fileobj=source)
    while True:
        version, warc, _ = read_head(stream)
        if not version:
            return
        _, http, http_length = read_head(stream)
        left = int(warc["content-length"]) - http_length
        kind, number, seen = warc["warc-type"], 0, 0
        record = page_id_of(warc["warc-record-id"]), kind, page_id_of(warc.get("warc-refers-to"))
        if kind == "revisit":
            stored = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
            yield Chunk(*record, 0, True, int(http["content-length"]), stored, b"")
        digest = hashlib.sha1()
        while kind == "response" and (number == 0 or left):
            data = stream.read(min(left, size))
            if left and not data:
                raise EOFError("the archive ends inside a record")
            left -= len(data)
            seen += len(data)
            digest.update(data)
            yield Chunk(*record, number, not left, seen, digest.hexdigest(), data)
            number += 1
        stream.read(left + len(b"\r\n\r\n"))


def mark_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id``, ``url``, ``html``, and in ``same_as`` the page whose payload is the same.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest id has no ``same_as``; nor have rows that repeat that id.
    """
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    keepers = save(
        pages.where(F.octet_length("html") >= least_bytes)
        .groupBy(digest.alias("digest"))
        .agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "keeper"),
        "archive-copies",
    )
    found = pages.select("page_id", "url", "html", digest.alias("own")).join(
        keepers, F.col("own") == F.col("digest"), "left"
    )
    is_keeper = F.col("page_id").eqNullSafe(F.col("keeper"))
    return found.select("page_id", "url", "html", F.when(~is_keeper, F.col("keeper")).alias("same_as"))


def write_archives(
    pages: DataFrame, folder: str, least_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write a record per row of ``pages`` into archives below ``folder``.

    Uses ``page_id``, ``url`` and ``html`` and ignores other columns. A null
    html is an empty payload; null ids and urls are left out of the record.
    Payloads under ``least_bytes`` are stored again for every page. Returns a
    row per archive: its name and the records in it.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, name, records = None, "", 0
        for batch in batches:
            if writer is None and batch.num_rows:
                name, sink = create(folder, ".warc.gz")
                writer = ArchiveWriter(sink, date)
            for page_id, url, html, same_as in zip(*batch.columns):
                payload = (html.as_py() or "").encode()
                writer.add(page_id.as_py(), url.as_py(), payload, same_as.as_py())
            records += batch.num_rows
        if writer is not None:
            writer.sink.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "records": records}])

    marked = mark_copies(pages, least_bytes)
    return save_list(marked.mapInArrow(write, "file string, records long"), folder)


def read_archives(files: DataFrame, size: int = CHUNK) -> DataFrame:
    """The payloads of all listed archives as one row per chunk of at most ``size`` bytes."""

    def load(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["file"].to_pylist():
                with open_stream(name) as source:
                    rows = (tuple(vars(chunk).values()) for chunk in read_archive(source, size))
                    yield from to_batches(rows, CHUNKS, 64)

    return one_per_task(files.select("file")).mapInArrow(load, from_arrow_schema(CHUNKS))


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back, and give each record's size and digest."""
    files = write_archives(read(spark, data_dir, "pages"), fresh_dir(spark, "web-archives"))
    return read_archives(files).where("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )

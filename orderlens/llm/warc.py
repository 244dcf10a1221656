"""Web archives: WARC records in Zstandard frames with a shared dictionary, written and read by Spark.

An archive file opens with a skippable frame that holds the dictionary,
followed by one frame for each record, so that any record can be read alone.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.grouping import content_sample
from orderlens.session import new_run_dir

DICTIONARY_MAGIC = 0x184D2A5D
#: An empty skippable frame. Spark's text writer puts it behind each record, where readers pass over it.
EMPTY_FRAME = "P*M\x18\0\0\0\0"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = "record_id string, record_type string, uri string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"
_STEP = 1 << 15


class ArchiveError(ValueError):
    """An archive that breaks the format."""


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def train_dictionary(samples: list[bytes], size: int = 64 << 10) -> bytes:
    """A Zstandard dictionary for payloads like the samples; empty if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def dictionary_frame(dictionary: bytes) -> bytes:
    return DICTIONARY_MAGIC.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary


def http_record(page: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record if it refers to another page's equal payload.

    A revisit keeps the HTTP headers, which state the payload's length, and no payload.
    """
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = head + payload if refers_to is None else head
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:x-page:{page}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if uri is not None:
        lines.append(f"WARC-Target-URI: {quote(uri, safe=';/?:@&=+$,#%[]!*()~')}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:x-page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> Record:
    """Check the version line, the headers and the length of one record."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not gap or version not in ("WARC/1.0", "WARC/1.1"):
        raise ArchiveError(f"not a WARC record: {data[:40]!r}")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ArchiveError(f"header without a value: {line[:80]!r}")
        headers[name.strip().lower()] = value.strip()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ArchiveError(f"record lacks {', '.join(sorted(missing))}")
    if not headers["content-length"].isdigit() or len(rest) != int(headers["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ArchiveError(f"record {headers['warc-record-id']} does not have the length it states")
    return Record(headers, rest[:-4])


def read_archive(data: memoryview) -> Iterator[Record]:
    """Records of one archive file, frame by frame."""
    reader, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        magic = int.from_bytes(data[at : at + 4], "little")
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            size = int.from_bytes(data[at + 4 : at + 8], "little")
            if at + 8 + size > len(data):
                raise ArchiveError("the archive ends within a skippable frame")
            if at == 0 and magic == DICTIONARY_MAGIC:
                held = bytes(data[8 : 8 + size])
                if held[:4] == zstandard.FRAME_HEADER:
                    held = zstandard.ZstdDecompressor().decompress(held)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ArchiveError("the archive ends within a record")
            part = data[at : at + _STEP]
            parts.append(frame.decompress(part))
            at += len(part) - (len(frame.unused_data) if frame.eof else 0)
        yield parse_record(b"".join(parts))


def _payload(record: Record) -> tuple[int, bytes | None]:
    """Length of the full payload, and the payload unless the record leaves it to another."""
    head, _, payload = record.block.partition(b"\r\n\r\n")
    stated = next((int(x[15:]) for x in head.decode("latin-1").split("\r\n") if x.lower().startswith("content-length:")), None)
    if record.headers["warc-type"] == "revisit":
        return stated or 0, None
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if stated not in (None, len(payload)) or record.headers.get("warc-payload-digest", digest) != digest:
        raise ArchiveError(f"payload of {record.headers['warc-record-id']} does not match its headers")
    return len(payload), payload


def write_pages(
    pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url", html_col: str = "html",
    least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", sample_pages: int = 1000,
) -> None:
    """Write one record for each row to archive files in the folder ``path``.

    Of rows with the same payload of at least ``least_bytes`` bytes, the one
    with the largest id is stored and the others refer to it; rows that share
    that id are all stored, and so are equal payloads without any id. Null
    payloads are empty. The dictionary is trained on about ``sample_pages``
    pages. Each task writes its own files through Spark, so a repeated task
    leaves no part behind.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    sample = content_sample(pages, html_col, sample_pages).select(F.substring("text", 1, 16 << 10).alias("text"))
    samples = sorted(r.text.encode() for r in sample.where("text <> ''").collect())
    dictionary = train_dictionary(samples)
    rows = pages.select(
        F.col(id_col).cast("string").alias("page"), F.col(id_col).alias("id"), F.col(uri_col).cast("string").alias("uri"),
        html.cast("binary").alias("payload"), F.sha1(html).alias("digest"),
    )
    last = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
    last = last.agg(F.max("id").alias("last"), F.count("*").alias("n")).where("n > 1 and last is not null")
    refers = F.when(~F.col("id").eqNullSafe(F.col("last")), F.col("last").cast("string"))
    rows = rows.join(last.select("digest", "last"), "digest", "left").select("page", "uri", "payload", refers.alias("refers_to"))

    def frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer, first = zstandard.ZstdCompressor(level=6, dict_data=shared), [dictionary_frame(dictionary)] if dictionary else []
        for batch in batches:
            columns = (c.to_pylist() for c in batch.columns)
            out = [
                writer.compress(http_record(page or "", uri, payload, refers_to, date))
                for page, uri, payload, refers_to in zip(*columns, strict=True)
            ]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(first + out, pa.binary())], ["value"])
                first = []

    frames_of = rows.mapInArrow(frames, "value binary").select(F.col("value").cast("string"))
    frames_of.write.option("lineSep", EMPTY_FRAME).text(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``; payload is null where a record refers to another."""

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in FIELDS.split(", ")]
        types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            for file in batch.column(0):
                rows, size = [], 0
                for record in read_archive(memoryview(file.as_buffer())):
                    length, payload = _payload(record)
                    h = record.headers
                    rows.append(
                        (h["warc-record-id"], h["warc-type"], h.get("warc-target-uri"), h.get("warc-refers-to"), length,
                         h.get("warc-payload-digest", "").removeprefix("sha1:"), payload)
                    )
                    size += len(payload or b"")
                    if size > 8 << 20 or len(rows) >= 5000:
                        yield packed(rows)
                        rows, size = [], 0
                if rows:
                    yield packed(rows)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(records, FIELDS)


def archive_report(pages: DataFrame, id_col: str = "page_id", **options) -> DataFrame:
    """Write the pages to new archives, read these back, and list what each record holds.

    One row per input row: id, ``payload_bytes`` and ``payload_digest`` of the
    full payload, ``record_type`` and, for revisits, ``refers_to``.
    """
    path = new_run_dir(pages.sparkSession, "archive")
    write_pages(pages, path, id_col, **options)
    kind = dict(pages.dtypes)[id_col]
    page = lambda c: F.nullif(F.regexp_extract(c, "^<urn:x-page:(.*)>$", 1), F.lit("")).cast(kind)
    return read_pages(pages.sparkSession, path).select(
        page("record_id").alias(id_col), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )

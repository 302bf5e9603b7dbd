"""WARC files of web pages, written with revisit records and read back in chunks.

Payloads seen before are not stored again: a revisit record names the response that holds
them. The reader never holds a whole record: it streams each payload as rows of at most
``chunk_bytes``, each with the digest of the payload so far.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.files import create, open_file
from meterflow.llm.tables import partitions, saved
from meterflow.session import share_package

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = (
    "record_id string, chunk int, record_type string, target string, refers_to string, payload_length long, declared_digest string, "
    "data binary, digest string, last boolean"
)


def record_urn(key: int) -> str:
    """The record identifier of a page, the same wherever it is named."""
    return f"urn:uuid:{uuid.UUID(int=key & (1 << 128) - 1)}"


def page_of(urn: str) -> Column:
    """The page id that the identifier in a column was made from."""
    return F.conv(F.right(F.regexp_replace(urn, "-", ""), F.lit(16)), 16, -10).cast("long")


def _clean(value: str | None) -> str:
    return "".join(c if c.isprintable() else "%" + f"{ord(c):02X}" for c in value or "").strip() or "about:blank"


def _record(page: int, url: str, payload: bytes, size: int, digest: str, refers: int | None) -> Iterator[bytes]:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = refers is not None
    fields = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{record_urn(page)}>",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {_clean(url)}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
    ]
    if revisit:
        fields += [f"WARC-Refers-To: <{record_urn(refers)}>", f"WARC-Profile: {_REVISIT}"]
    yield "\r\n".join([*fields, f"Content-Length: {len(http) + (0 if revisit else size)}", "", ""]).encode() + http
    if not revisit:
        view = memoryview(payload)
        for at in range(0, size, 1 << 20):
            yield view[at : at + (1 << 20)]
    yield b"\r\n\r\n"


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            for page, url, html, size, digest, refers in zip(*(batch.column(k) for k in ("page", "url", "html", "size", "digest", "refers")), strict=True):
                if out is None:
                    uri, out = create(folder, ".warc.gz")
                payload = html.as_buffer() if html.is_valid else b""
                base32 = base64.b32encode(bytes.fromhex(digest.as_py())).decode()
                with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as member:
                    for piece in _record(page.as_py(), url.as_py(), payload, size.as_py(), base32, refers.as_py()):
                        member.write(piece)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([uri])], ["file"])

    return run


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write one record for each page and return the files, one row each.

    ``pages`` has ``page_id``, ``url`` and ``html``; the payload is the html in UTF-8, empty where
    it is null. Of the pages that share a payload of at least ``least_bytes``, the one with the
    largest id becomes the response and the others revisit it; smaller payloads are all responses.
    Rows without a page id are left out; rows that repeat one are all written, under one record
    identifier. Other columns are ignored; an empty table writes no file.
    """
    share_package(pages.sparkSession)
    html = F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
    known = (
        pages.where("page_id is not null")
        .select(F.col("page_id").cast("long").alias("page"), F.col("url").cast("string").alias("url"), html.alias("html"))
        .withColumn("digest", F.sha1("html"))
        .withColumn("size", F.length("html").cast("long"))
    )
    keys = saved(known.select("page", "digest", "size"))
    holders = (
        keys.where(F.col("size") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("refers"), F.min("page").alias("least"))
        .where("least < refers")
        .drop("least")
    )
    refers = keys.join(holders, "digest").where("page <> refers").select("page", "digest", "refers").distinct()
    rows = known.join(refers, ["page", "digest"], "left").select("page", "url", "html", "size", "digest", "refers")
    return saved(rows.mapInArrow(_write(folder), "file string"))


def read_header(stream: io.BufferedIOBase) -> dict[str, str]:
    """The first line (under "") and the named fields of a header block; empty at the end of the stream."""
    first = stream.readline()
    if not first:
        return {}
    fields = {"": first.decode().strip()}
    while (line := stream.readline().decode().strip()):
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _chunks(chunk_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("chunk", pa.int32()), ("record_type", pa.string()), ("target", pa.string()), ("refers_to", pa.string()),
                            ("payload_length", pa.int64()), ("declared_digest", pa.string()), ("data", pa.binary()), ("digest", pa.string()), ("last", pa.bool_())])
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for uri in batch.column("file").to_pylist():
                with open_file(uri) as raw, gzip.GzipFile(fileobj=raw) as packed:
                    stream = io.BufferedReader(packed, 1 << 16)
                    while head := read_header(stream):
                        http = read_header(stream)
                        size = int(http["content-length"])
                        fixed = (head["warc-record-id"][1:-1], head["warc-type"], head["warc-target-uri"], head.get("warc-refers-to", "")[1:-1] or None, size, head["warc-payload-digest"].partition(":")[2])
                        digest, left, chunk = hashlib.sha1(), size if head["warc-type"] == "response" else 0, 0
                        while True:
                            data = stream.read(min(left, chunk_bytes))
                            if len(data) < min(left, chunk_bytes):
                                raise EOFError(f"{uri}: record {fixed[0]} ends early")
                            digest.update(data)
                            left -= len(data)
                            so_far = base64.b32encode(digest.digest()).decode()
                            rows.append((fixed[0], chunk, *fixed[1:], data, so_far, not left))
                            chunk, held = chunk + 1, held + len(data)
                            if held > 8 << 20 or len(rows) >= 5000:
                                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                                rows, held = [], 0
                            if not left:
                                break
                        stream.read(4)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return run


def read_archives(files: DataFrame, chunk_bytes: int = 1 << 20) -> DataFrame:
    """All records of the archives as rows (record_id, chunk), chunks numbered from 0.

    ``data`` holds at most ``chunk_bytes`` of the payload and ``digest`` the base32 SHA-1 of the payload
    up to the chunk's end, so the row marked ``last`` has that of the whole payload. A revisit record
    has one empty chunk; its ``payload_length`` and ``declared_digest`` are those of the payload that
    it refers to. A response cut short raises EOFError.
    """
    return files.repartition(partitions(files.sparkSession), "file").mapInArrow(_chunks(chunk_bytes), _CHUNKS)

"""Write pages to WARC archives and read archives as a table of chunks, so no record has to fit in memory."""

import gzip
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, struct

from cardmill.llm.texts import arrow_schema, iter_batch_rows, chunks, text_bytes
from cardmill.operators.grouping import join_lookup
from cardmill.sources.folders import to_arrow_uri, make_folder, new_file, open_file
from cardmill.sources.tables import write_table
from cardmill.workspace import scratch_table

CHUNK_BYTES = 2**16
ARCHIVE_BYTES = 2**28
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_HEADER_BYTES = 2**20
_CHUNK_SCHEMA = """
    archive string, record_no long, record_id string, record_type string, headers map<string, string>, http_head binary,
    chunk_no long, is_last boolean, bytes_so_far long, sha256_so_far string, chunk binary"""


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    digest: str
    payload: bytes
    original_id: int | None
    original_url: str | None


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a WARC 1.1 record for each ``(page_id, url, html)`` row and return the archive manifest.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the smallest id gets a response record and the others get revisit records. Each record is a gzip member,
    and archives roll over at ``archive_bytes``. The manifest (``archive``, ``n_records``) is stored in the folder and
    committed last. Only the archives it lists are valid, so orphaned files from failed tasks are harmless.

    A row with a null id becomes a response without a ``Page-ID`` header, and a null url becomes ``about:blank``. Rows
    with the same id and payload share a record id. Other columns are ignored. Empty input produces no archives.
    """
    archives_uri = to_arrow_uri(make_folder(pages.sparkSession, f"{folder}/archives"))
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = text_bytes("html")
    pages = pages.select(
        "page_id", "url", sha2(payload, 256).alias("digest"), payload.alias("payload")
    )

    dedup_candidates = pages.where(
        col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
    )
    dedup_candidates = scratch_table(dedup_candidates.drop("payload"))
    originals = dedup_candidates.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("original")
    )
    revisits = join_lookup(dedup_candidates.drop("url"), originals, ["digest"]).where(
        "page_id > original.page_id"
    )
    records = join_lookup(
        pages, scratch_table(revisits.distinct()), ["page_id", "digest"], "left"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = map(_Page._make, iter_batch_rows(batches))
        for first_page in page_iter:
            archive = f"{archives_uri}/{uuid.uuid4().hex}.warc.gz"
            n_records = 0
            with new_file(archive) as file:
                for page in chain([first_page], page_iter):
                    _write_gzip_member(file, _serialize_record(page, warc_date))
                    n_records += 1
                    if file.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"archive": [archive], "n_records": [n_records]})

    records = records.select(*pages.columns, "original.*").toDF(*_Page._fields)
    return write_table(
        records.mapInArrow(write_partition, "archive string, n_records long"),
        f"{folder}/manifest",
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest for external archives by listing all ``.warc`` and ``.warc.gz`` files under a folder."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select(col("_metadata.file_path").alias("archive"))


def read_chunks(manifest: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the records of plain or gzipped archives as rows with at most ``chunk_bytes`` of payload each.

    Each row has ``archive``, ``record_no``, ``record_id``, ``record_type``, a 0-based ``chunk_no``, ``chunk``,
    ``is_last``, and the running payload length and SHA-256 (``bytes_so_far``, ``sha256_so_far``). A record's last row
    therefore describes the whole record, and only that row has the WARC ``headers`` (with lowercase names) and
    ``http_head``. An empty payload yields one empty chunk. Malformed or truncated archives raise an error.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    schema = arrow_schema(_CHUNK_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_rows = (
            row
            for (archive,) in iter_batch_rows(batches)
            for row in iter_archive_chunks(archive, chunk_bytes)
        )
        for rows in chunks(all_rows, lambda row: 1024 + len(row[-1])):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)

    return (
        manifest.select("archive")
        .repartition(max(1, manifest.count()))
        .mapInArrow(read_partition, _CHUNK_SCHEMA)
    )


def describe_records(chunk_table: DataFrame) -> DataFrame:
    """Summarize each record as ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``, ``refers_to``.

    Length and digest are the values computed on read. A revisit inherits them from the response it references, and gets
    that response's ``page_id`` as ``refers_to``; all three are null if the response is not in the table.
    """
    get_header = col("headers").getItem
    records = scratch_table(
        chunk_table.where("is_last").select(
            get_header("page-id").try_cast("long").alias("page_id"),
            get_header("warc-target-uri").alias("url"),
            "record_type",
            col("bytes_so_far").alias("payload_bytes"),
            col("sha256_so_far").alias("payload_digest"),
            "record_id",
            get_header("warc-refers-to").alias("original"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    payload_cols = ["payload_bytes", "payload_digest"]
    originals = non_revisits.where(col("record_id").isNotNull()).groupBy(
        col("record_id").alias("original")
    )
    originals = originals.agg(
        F.min(struct(col("page_id").alias("refers_to"), *payload_cols)).alias("found")
    )
    revisits = join_lookup(
        records.where(is_revisit).drop(*payload_cols), originals, ["original"], "left"
    )
    resolved_records = non_revisits.unionByName(
        revisits.select("*", "found.*"), allowMissingColumns=True
    )
    return resolved_records.select(
        "page_id", "url", "record_type", *payload_cols, "refers_to"
    )


def _serialize_record(page: _Page, warc_date: str) -> Iterator[bytes | memoryview]:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{page.digest}').urn}>"

    def encode_uri(url: str | None) -> str:
        return quote(url or "about:blank", safe=string.punctuation)

    is_revisit = page.original_id is not None
    http_header = _HTTP_HEADER_TEMPLATE % len(page.payload)
    body = memoryview(b"" if is_revisit else page.payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page.page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": encode_uri(page.url),
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + len(body),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(page.original_id)
        fields["WARC-Refers-To-Target-URI"] = encode_uri(page.original_url)
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    yield f"WARC/1.1\r\n{lines}\r\n".encode() + http_header
    yield from (
        body[start : start + CHUNK_BYTES] for start in range(0, len(body), CHUNK_BYTES)
    )
    yield b"\r\n\r\n"


def _write_gzip_member(
    file: pa.NativeFile, parts: Iterable[bytes | memoryview]
) -> None:
    compressor = zlib.compressobj(level=1, wbits=16 + zlib.MAX_WBITS)
    for part in parts:
        file.write(compressor.compress(part))
    file.write(compressor.flush())


def iter_archive_chunks(archive: str, chunk_bytes: int) -> Iterator[tuple]:
    """Yield the ``read_chunks`` rows for one archive. Runs inside a Spark task."""
    with io.BufferedReader(open_file(archive), 2**20) as file:
        stream = (
            gzip.GzipFile(fileobj=file)
            if file.peek(2).startswith(_GZIP_MAGIC)
            else file
        )
        for record_no in count():
            try:
                if (headers := _read_warc_headers(stream)) is None:
                    return
                record_key = (
                    archive,
                    record_no,
                    headers.get("warc-record-id"),
                    headers.get("warc-type"),
                )
                yield from (
                    (*record_key, *fields)
                    for fields in _iter_record_chunks(stream, headers, chunk_bytes)
                )
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(
                    f"record {record_no} of {archive} is damaged: {error}"
                ) from error


def _read_warc_headers(stream: BinaryIO) -> dict[str, str] | None:
    while (version := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError("it does not begin with a version line")
    header_text = (
        _read_header_block(stream).decode(errors="replace").replace("\r\n", "\n")
    )
    fields = (
        line.partition(":")
        for line in header_text.replace("\n ", " ").replace("\n\t", " ").split("\n")
        if line
    )
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("it has no valid Content-Length")
    return headers


def _read_header_block(
    stream: BinaryIO, block_bytes: int = _MAX_HEADER_BYTES + 1
) -> bytes:
    """Read a block up to and including its first blank line. Oversized headers raise instead of being truncated."""
    header = bytearray()
    while line := stream.readline(
        min(block_bytes, _MAX_HEADER_BYTES + 1) - len(header)
    ):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    if len(header) > _MAX_HEADER_BYTES:
        raise ValueError(f"it has a head of over {_MAX_HEADER_BYTES} bytes")
    return bytes(header)


def _iter_record_chunks(
    stream: BinaryIO, headers: dict[str, str], chunk_bytes: int
) -> Iterator[tuple]:
    block_bytes = int(headers["content-length"])
    is_http = "application/http" in headers.get("content-type", "")
    http_header = _read_header_block(stream, block_bytes) if is_http else b""
    payload_bytes = block_bytes - len(http_header)
    digest = hashlib.sha256()
    for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        end = min(start + chunk_bytes, payload_bytes)
        if len(chunk := stream.read(end - start)) < end - start:
            raise EOFError("its payload is cut off")
        digest.update(chunk)
        header_fields = (headers, http_header) if end == payload_bytes else (None, None)
        yield *header_fields, chunk_no, end == payload_bytes, end, digest.hexdigest(), chunk

import gzip
import hashlib
import random
import tracemalloc
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from cardmill.llm import warc
from cardmill.llm.reports import archive_report
from tests.llm.corpus import prose
from tests.support import assert_same_rows, create_table_df, group_rows, write_tables


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def make_resource_record(payload: bytes, declared_length: int | None = None) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nNote: folded\r\n line\r\n"
    return header + b"content-length: %d\r\n\r\n%s\r\n\r\n" % (
        declared_length or len(payload),
        payload,
    )


def test_round_trip_stores_duplicates_of_at_least_100_bytes_as_revisits(
    spark, tmp_path, like_a_cluster
):
    htmls = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9,
        prose(1, 60_000),
    ]
    pages = [
        {"page_id": 50 - i, "html": html}
        for i, html in enumerate(htmls * 3 + ["é" * 50] * 20)
    ]
    expected = []
    for page in pages:
        payload = (page["html"] or "").encode()
        canonical_id = min(
            other["page_id"] for other in pages if other["html"] == page["html"]
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 100 and canonical_id < page["page_id"]
            else ("response", None)
        )
        expected.append((page["page_id"], len(payload), sha256(payload), *type_and_ref))
    assert_same_rows(
        archive_report(spark, write_tables(tmp_path, pages=pages)), expected
    )


def test_chunks_reassemble_into_payload_with_running_digests(spark, tmp_path):
    htmls = {page_id: prose(page_id, 40 * page_id) for page_id in range(6)}
    pages_df = create_table_df(
        spark,
        "pages",
        [{"page_id": page_id, "html": html} for page_id, html in htmls.items()],
    ).coalesce(1)
    manifest_df = warc.write_archives(
        pages_df, str(tmp_path / "with space"), archive_bytes=1000
    )
    rows = (
        warc.read_chunks(manifest_df, chunk_bytes=64)
        .toArrow()
        .sort_by("chunk_no")
        .to_pylist()
    )
    chunks_by_record = group_rows(rows, lambda row: row["record_id"])
    assert len(chunks_by_record) == 6 and manifest_df.count() > 1
    for *leading_chunks, last_chunk in chunks_by_record.values():
        payload = b""
        for chunk_no, row in enumerate([*leading_chunks, last_chunk]):
            payload += row["chunk"]
            assert (row["chunk_no"], row["bytes_so_far"], row["is_last"]) == (
                chunk_no,
                len(payload),
                row is last_chunk,
            )
            assert row["sha256_so_far"] == sha256(payload) and len(row["chunk"]) <= 64
        assert payload.decode() == htmls[int(dict(last_chunk["headers"])["page-id"])]
        assert (
            dict(last_chunk["headers"])["warc-payload-digest"]
            == f"sha256:{sha256(payload)}"
        )


def test_dirty_rows_produce_well_formed_records(spark, tmp_path):
    html = "h" * 100
    rows = [{"page_id": page_id, "html": html} for page_id in (1, 1, 2, 2, None)]
    pages_df = create_table_df(
        spark,
        "pages",
        [*rows, {"page_id": 2, "url": "http://x.test/é\r\nWARC-Type: evil"}],
    )
    conflicting_columns_df = pages_df.withColumns({"digest": lit(0), "payload": lit(0)})
    manifest_df = warc.write_archives(
        conflicting_columns_df, str(tmp_path), datetime(2024, 3, 4, tzinfo=UTC)
    )
    records_df = warc.describe_records(warc.read_chunks(manifest_df)).select(
        "page_id", "record_type", "refers_to"
    )
    expected_responses = [(page_id, "response", None) for page_id in (1, 1, 2, None)]
    assert_same_rows(records_df, expected_responses + [(2, "revisit", 1)] * 2)
    raw_warc = b"".join(
        gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("archives/*.warc.gz")
    )
    assert (
        raw_warc.count(b"WARC/1.1\r\n")
        == raw_warc.count(b"WARC-Date: 2024-03-04T00:00:00Z\r\n")
        == 6
    )
    assert (
        raw_warc.count(html.encode()) == 3
        and b"http://x.test/%C3%A9%0D%0AWARC-Type:%20evil\r\n" in raw_warc
    )


def test_empty_input_produces_no_records(spark, empty_dir):
    assert archive_report(spark, empty_dir).isEmpty()


def test_reads_external_archives_and_rejects_truncated_records(spark, tmp_path):
    (tmp_path / "plain one.warc").write_bytes(
        make_resource_record(b"abc") + make_resource_record(b"")
    )
    (tmp_path / "zipped.warc.gz").write_bytes(
        gzip.compress(make_resource_record(b"de"))
    )
    chunks_df = warc.read_chunks(warc.list_archives(spark, str(tmp_path))).select(
        "chunk", "headers.note"
    )
    assert_same_rows(
        chunks_df, [(payload, "folded line") for payload in (b"abc", b"", b"de")]
    )
    (tmp_path / "cut.warc").write_bytes(
        make_resource_record(b"abc", declared_length=500)
    )
    with pytest.raises(PythonException, match="record 0 of .*cut.warc is damaged"):
        warc.read_chunks(warc.list_archives(spark, str(tmp_path))).count()


def test_oversized_http_header_is_rejected_instead_of_read_as_payload(tmp_path):
    def round_trip_payloads(header_bytes: int) -> list[bytes]:
        # Synthetic response with a single very large header.
        block = (
            b"HTTP/1.1 200 OK\r\nNote: ".ljust(header_bytes - 4, b"x") + b"\r\n\r\nabc"
        )
        warc_header = (
            b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n"
            % len(block)
        )
        (tmp_path / "long.warc").write_bytes(warc_header + block)
        return [
            row[-1]
            for row in warc.iter_archive_chunks(
                (tmp_path / "long.warc").as_uri(), 2**16
            )
        ]

    assert round_trip_payloads(2**20) == [b"abc"]
    with pytest.raises(ValueError, match="head of over"):
        round_trip_payloads(2**20 + 1)


def test_oversized_record_is_streamed_with_bounded_memory(tmp_path):
    payload = random.Random(0).randbytes(2**16) * 512
    (tmp_path / "big.warc.gz").write_bytes(
        gzip.compress(make_resource_record(payload), 0)
    )
    tracemalloc.start()
    digests = [
        row[-2]
        for row in warc.iter_archive_chunks((tmp_path / "big.warc.gz").as_uri(), 2**16)
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert digests[-1] == sha256(payload) and peak_bytes < len(payload) / 8

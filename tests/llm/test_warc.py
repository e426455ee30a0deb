"""Tests for WARC round trips and reading corrupt archives, using synthetic pages and corruption."""

import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import AnalysisException

from meterlake.llm.warc import read_archives, write_archives
from meterlake.llm.warc_records import compress_record, read_records, sha1_label
from tests.llm.corpora import sort_rows

PAGES_SCHEMA = "page_id long, url string, html string"
VALID_RECORD = compress_record({"WARC-Type": "resource"}, b"good", 6)


def member(headers, block=b"data\r\n\r\n"):
    return gzip.compress(f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block)


CORRUPT_RECORDS = {
    "corrupt gzip member": VALID_RECORD[:-6] + b"\xff" + VALID_RECORD[-5:],
    "not a WARC record": gzip.compress(b"hello"),
    "content length does not frame the block": member("Content-Length: 3"),
    "block digest mismatch": member(
        f"Content-Length: 4\r\nWARC-Block-Digest: {sha1_label(b'')}"
    ),
    "payload digest mismatch": member(
        "Content-Length: 4\r\nWARC-Payload-Digest: sha1:nonsense"
    ),
    "record too large": compress_record({}, bytes(100_000), 6),
}


@pytest.mark.parametrize("error", CORRUPT_RECORDS)
def test_reader_continues_after_corrupt_record(error):
    records = list(
        read_records(
            io.BytesIO(VALID_RECORD + CORRUPT_RECORDS[error] + VALID_RECORD),
            max_record_bytes=5000,
        )
    )
    assert [record.error for record in records] == [None, error, None]
    assert [record.offset for record in records] == [
        0,
        len(VALID_RECORD),
        len(VALID_RECORD + CORRUPT_RECORDS[error]),
    ]
    assert records[2].payload == b"good"


def test_detects_truncation_at_any_byte():
    for length in range(1, len(VALID_RECORD)):
        errors = [
            record.error
            for record in read_records(io.BytesIO(VALID_RECORD + VALID_RECORD[:length]))
        ]
        assert errors == [None, "truncated gzip member"]


def test_parses_folded_headers_hex_digests_and_payloads_with_record_markers():
    block = VALID_RECORD + b"\r\n\r\nWARC/1.0\r\n" + random.Random(8).randbytes(100_000)
    digest_header = (
        f"WARC-Block-Digest: SHA-256:{hashlib.sha256(block).hexdigest().upper()}"
    )
    headers = f"content-LENGTH: {len(block)}\r\nNote: one\r\n\ttwo\r\nNote: three\r\n{digest_header}"
    (record,) = read_records(io.BytesIO(member(headers, block + b"\r\n\r\n")))
    assert (record.error, record.payload, record.headers["note"]) == (
        None,
        block,
        "one two, three",
    )


@pytest.mark.parametrize("stream_above_bytes", [0, 1 << 26])
def test_round_trip_with_revisits(spark, tmp_path, stream_above_bytes):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "\r\n\r\n\0" * 3_500_000
    pages = [
        *(
            (page_id, "http://example.org/", large_html)
            for page_id in (1, 1, 9, 9, 5, None)
        ),
        *(
            (page_id, "http://example.org/a b\r\nX: y", small_html)
            for page_id in (2, 3)
        ),
        *((4, None, None), (6, None, huge_html)),
    ]
    archive_dir = tmp_path / "my archives"
    write_archives(
        spark.createDataFrame(pages, PAGES_SCHEMA), str(archive_dir), records_per_file=2
    )
    records = read_archives(
        spark, str(archive_dir), stream_above_bytes=stream_above_bytes
    ).collect()

    assert [record.error for record in records] == [None] * len(pages)
    assert sort_rows(
        (row.headers.get("warc-page-id"), row.payload_digest) for row in records
    ) == sort_rows(
        (page_id and str(page_id), hashlib.sha1((html or "").encode()).hexdigest())
        for page_id, _, html in pages
    )
    responses = {row.record_id: row for row in records if row.record_type == "response"}
    assert {bytes(row.payload).decode() for row in responses.values()} == {
        large_html,
        small_html,
        huge_html,
        "",
    }
    revisits = [row for row in records if row.record_type == "revisit"]
    originals = [responses[row.headers["warc-refers-to"]] for row in revisits]
    assert [row.headers["warc-page-id"] for row in originals] == ["9"] * 4
    assert "http://example.org/a%20b%0D%0AX:%20y" in {row.target_uri for row in records}
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(pages)


def test_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))

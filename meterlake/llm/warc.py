"""Read and write ``.warc.gz`` archives of web pages, with one task per group of files."""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.llm.batches import SLICE_SIZE, with_computed_columns
from meterlake.llm.staging import Store, workspace
from meterlake.llm.warc_records import (
    MAX_RECORD_BYTES,
    Record,
    compress_record,
    hex_digest,
    read_records,
    sha1_label,
)
from meterlake.sources import storage

# Extension headers linking a record, and the response it revisits, to the pages table.
PAGE_ID_FIELD = "WARC-Page-ID"
ORIGINAL_PAGE_ID_FIELD = "WARC-Refers-To-Page-ID"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 5000

# Spark loads archives up to this size into memory; larger ones are streamed from storage.
STREAM_ABOVE_BYTES = 64 << 20

_RECORD_COLUMNS = (
    "path string, offset long, record_type string, record_id string, target_uri string, "
    "headers map<string, string>, http_headers map<string, string>, payload binary, "
    "payload_digest string, error string"
)
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_ROW_OVERHEAD_BYTES = 1000


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
    compression_level: int = 3,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is written as a
    response, and the others as revisit records that refer to it. Rows tied for that id are all
    responses. A row with a null id is a revisit if a row with a non-null id has the same payload.
    Null URLs are written as ``about:blank``; spaces and control characters in URLs are
    percent-encoded.

    Files are committed by Spark's built-in writer, so task retries do not duplicate records.
    """
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    warc_date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.struct("page_id", F.sha1(payload).alias("digest")).alias("capture"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )

    def compress_batch(
        payloads: pa.Array, metadata: pa.Array
    ) -> dict[str, list[bytes]]:
        members = (
            compress_record(
                *_build_page_record(page, content, warc_date), compression_level
            )
            for content, page in zip(payloads.to_pylist(), metadata.to_pylist())
        )
        return {"member": [_strip_trailing_zero(member) for member in members]}

    with workspace(pages.sparkSession) as store:
        joined = captures.join(
            _find_revisits(captures, min_revisit_bytes, store), "capture", "left"
        )
        input_cols = [F.col("payload"), F.struct("capture.*", "url", "original")]
        members = with_computed_columns(
            joined, input_cols, "member binary", compress_batch
        )
        writer = members.select(F.col("member").cast("string")).write
        writer.option("maxRecordsPerFile", records_per_file).text(
            output_dir, compression="none", lineSep="\0"
        )
    for path in storage.glob_paths(pages.sparkSession, f"{output_dir}/part-*.txt"):
        storage.rename(pages.sparkSession, path, path.removesuffix(".txt") + ".warc.gz")


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    max_record_bytes: int = MAX_RECORD_BYTES,
    stream_above_bytes: int = STREAM_ABOVE_BYTES,
) -> DataFrame:
    """Recursively read the ``.warc.gz`` files at ``path``, returning one row per record.

    The columns are ``path`` and ``offset`` of the gzip member, ``record_type``, ``record_id``,
    ``target_uri``, ``headers`` and ``http_headers`` (with lowercase names), ``payload``, the
    declared ``payload_digest`` in hex, and ``error``. ``error`` is null unless the member is
    corrupt or truncated, exceeds ``max_record_bytes``, or fails content length or digest
    validation. Malformed records never fail the job, and subsequent records are still read.

    Archives larger than ``stream_above_bytes`` are streamed through ``pyarrow.fs``, which must be
    able to access their file system from the executors.
    """
    spark_schema = StructType.fromDDL(_RECORD_COLUMNS)
    arrow_schema = to_arrow_schema(spark_schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                with (
                    io.BytesIO(content.as_py())
                    if content.is_valid
                    else _open_hadoop_path(file_path)
                ) as stream:
                    for record in read_records(stream, max_record_bytes):
                        yield _record_to_row(file_path, record)

    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    is_large = F.col("length") > stream_above_bytes
    archives = files.where(~is_large).select("path", "content")
    archives = archives.unionByName(
        files.where(is_large).select("path"), allowMissingColumns=True
    )
    return archives.mapInArrow(
        lambda batches: _iter_record_batches(iter_rows(batches), arrow_schema),
        spark_schema,
    )


def _find_revisits(captures: DataFrame, min_bytes: int, store: Store) -> DataFrame:
    """Return each ``capture`` with a duplicate payload, and the page id of its ``original``.

    Only digests are aggregated. Payloads are joined by page, so heavily duplicated payloads do not
    skew that join.
    """
    candidates = store(
        captures.where(F.length("payload") >= min_bytes).select("capture.*")
    )
    originals = store(
        candidates.groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return store(
        candidates.join(originals, "digest")
        .where(~F.equal_null("page_id", "original"))
        .select(F.struct("page_id", "digest").alias("capture"), "original")
        .distinct()
    )


def _build_page_record(
    page: dict[str, Any], payload: bytes, warc_date: str
) -> tuple[dict[str, str], bytes]:
    """Build the WARC headers and content block for a page."""

    def build_record_id(page_id: int | None) -> str:
        name = f"{page_id}/{page['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    url = _UNSAFE_IN_URI.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": sha1_label(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_FIELD] = str(page["page_id"])
    http_head = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if page["original"] is None:
        return headers, http_head + payload
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(page["original"]),
        ORIGINAL_PAGE_ID_FIELD: str(page["original"]),
    }
    return headers | revisit_headers, http_head


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip the trailing zero byte, which Spark's text writer restores as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size, which is zero below
    16 MiB. If that byte is nonzero, an empty member is appended first; readers skip it.
    """
    return (member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0))[
        :-1
    ]


def _open_hadoop_path(path: str) -> io.BufferedReader:
    """Open an unescaped Hadoop path of the form ``scheme:[//authority]/path``."""
    scheme, authority, raw_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", path, re.DOTALL
    ).groups("")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    file_system, file_path = pyarrow.fs.FileSystem.from_uri(
        f"{scheme}://{authority}{quote(raw_path)}"
    )
    return io.BufferedReader(file_system.open_input_file(file_path), SLICE_SIZE)


def _record_to_row(path: str, record: Record) -> dict[str, Any]:
    return {
        "path": path,
        "record_type": record.headers.get("warc-type"),
        "record_id": record.headers.get("warc-record-id"),
        "target_uri": record.headers.get("warc-target-uri"),
        "payload_digest": hex_digest(record.headers.get("warc-payload-digest")),
        **vars(record),
    }


def _iter_record_batches(
    rows: Iterable[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row["payload"] or b"") + _ROW_OVERHEAD_BYTES
        if batch_bytes >= SLICE_SIZE:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)

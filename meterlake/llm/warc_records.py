"""Serialize and parse WARC records (ISO 28500), stored as one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

CHUNK_BYTES = 1 << 14
MAX_RECORD_BYTES = 1 << 28

_GZIP = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_DIGEST_ALGORITHMS = frozenset({"md5", "sha1", "sha256", "sha512"})


@dataclass
class Record:
    """A WARC record parsed from one gzip member. Header names are lowercased."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def sha1_label(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def hex_digest(label: str | None) -> str | None:
    """Convert a base32 or base16 digest label to unprefixed hex; return None if unparseable."""
    algorithm, value = _split_label(label or "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return bytes.fromhex(value).hex()
        return base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex()
    except ValueError:
        return None


def compress_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, adding content length and block digest headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    compressor = zlib.compressobj(level, wbits=_GZIP)
    return (
        compressor.compress(_BLANK_LINE.join([head.encode(), block, b""]))
        + compressor.flush()
    )


def read_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Yield an archive's records in order, holding one in memory at a time.

    Corrupt data yields a record with ``error`` set, and reading resumes at the next gzip member.
    ``stream`` must be seekable to locate that member.
    """
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(CHUNK_BYTES):
        try:
            content, buffer = _inflate_member(stream, buffer, max_record_bytes)
        except (zlib.error, EOFError) as error:
            cause = "truncated" if isinstance(error, EOFError) else "corrupt"
            yield Record(offset, error=f"{cause} gzip member")
            buffer = _seek_next_member(stream, offset + 1)
        else:
            if len(content) > max_record_bytes:
                headers = _parse_header_fields(
                    content[:CHUNK_BYTES].partition(_BLANK_LINE)[0]
                )
                yield Record(offset, headers, error="record too large")
            elif content:
                yield _parse_record(offset, content)
        offset = stream.tell() - len(buffer)


def _inflate_member(
    stream: BinaryIO, buffer: bytes, max_bytes: int
) -> tuple[bytes, bytes]:
    """Decompress one gzip member and return its content and any unconsumed input.

    Content is truncated after the first chunk that takes it over ``max_bytes``.
    """
    decompressor = zlib.decompressobj(_GZIP)
    parts = []
    size = 0
    while not decompressor.eof:
        if not (buffer := buffer or stream.read(CHUNK_BYTES)):
            raise EOFError
        # Deflate's maximum compression ratio is about 1000:1, which bounds the size of each part.
        part = decompressor.decompress(buffer)
        buffer = b""
        if size <= max_bytes:
            parts.append(part)
            size += len(part)
    return b"".join(parts), decompressor.unused_data


def _seek_next_member(stream: BinaryIO, offset: int) -> bytes:
    """Scan from ``offset`` to the next gzip header and return the buffered bytes starting there."""
    stream.seek(offset)
    window = b""
    while chunk := stream.read(CHUNK_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (start := window.find(_GZIP_MAGIC)) >= 0:
            return window[start:]
    return b""


def _parse_record(offset: int, content: bytes) -> Record:
    head, _, rest = content.partition(_BLANK_LINE)
    if not head.startswith(b"WARC/"):
        return Record(offset, error="not a WARC record")
    record = Record(offset, _parse_header_fields(head))
    length = record.headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length) or rest[int(length) :] != _BLANK_LINE:
        record.error = "content length does not frame the block"
        return record

    record.payload = block = rest[: int(length)]
    if record.headers.get("content-type", "").lower().startswith("application/http"):
        http_head, *body = _HTTP_HEAD_END.split(block, maxsplit=1)
        record.http_headers, record.payload = _parse_header_fields(http_head), b"".join(
            body
        )

    # These records do not contain the full payload, so their payload digest cannot be verified.
    is_partial = record.headers.get("warc-type") == "revisit" or any(
        name in record.headers for name in ("warc-truncated", "warc-segment-number")
    )
    if not _matches_digest(record.headers.get("warc-block-digest"), block):
        record.error = "block digest mismatch"
    elif not is_partial and not _matches_digest(
        record.headers.get("warc-payload-digest"), record.payload
    ):
        record.error = "payload digest mismatch"
    return record


def _parse_header_fields(head: bytes) -> dict[str, str]:
    """Parse the headers after the start line, unfolding lines and comma-joining repeated fields."""
    fields: dict[str, str] = {}
    for line in _HEADER_FOLD.sub(" ", head.decode(errors="replace")).split("\n")[1:]:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            value = value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _matches_digest(label: str | None, data: bytes) -> bool:
    """Check ``data`` against a digest. Missing digests and unsupported algorithms always pass."""
    algorithm, _ = _split_label(label or "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    return hashlib.new(algorithm, data).hexdigest() == hex_digest(label)


def _split_label(label: str) -> tuple[str, str]:
    algorithm, _, value = label.partition(":")
    return algorithm.lower().replace("-", ""), value.rstrip("=")

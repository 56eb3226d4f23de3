"""Serialize and parse WARC 1.1 records (ISO 28500), stored as one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
# Deflate expands input by at most about 1000x, so this also bounds the output of each step.
_CHUNK_BYTES = 1 << 14
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass
class Record:
    """A WARC record at a byte ``offset`` in an archive. ``error`` is set if it is invalid.

    Header names are lowercased. For HTTP messages, the payload is the raw body as transmitted.
    """

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_head: str | None = None
    payload: bytes | None = None
    error: str | None = None


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def gzip_member(data: bytes, level: int) -> bytes:
    """Compress ``data`` into a single gzip member."""
    return zlib.compress(data, level, _GZIP_WINDOW)


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's length and digest and omitting headers set to None."""
    headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def read_records(
    archive: BinaryIO, max_record_bytes: float = math.inf
) -> Iterator[Record]:
    """Yield the records of a seekable archive in order, keeping only one in memory at a time.

    A corrupt or oversized member yields an error record, and reading resumes at the next member.
    """
    offset, pending = 0, b""
    while pending or (pending := archive.read(_CHUNK_BYTES)):
        try:
            content, pending = _decompress_member(archive, pending, max_record_bytes)
        except (zlib.error, EOFError):
            yield Record(offset, error="damaged gzip member")
            pending = _scan_to_next_member(archive, offset + 1)
        else:
            if content is None:
                yield Record(offset, error="record too large")
            elif content:
                yield _parse_record(offset, content)
        offset = archive.tell() - len(pending)


def _decompress_member(
    archive: BinaryIO, chunk: bytes, max_bytes: float
) -> tuple[bytes | None, bytes]:
    """Decompress the gzip member that begins with ``chunk``.

    Returns its content (None if larger than ``max_bytes``) and any bytes read past its end.
    """
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    parts = []
    n_bytes = 0
    while chunk:
        part = decompressor.decompress(chunk)
        n_bytes += len(part)
        if n_bytes <= max_bytes:
            parts.append(part)
        if decompressor.eof:
            return (
                b"".join(parts) if n_bytes <= max_bytes else None
            ), decompressor.unused_data
        chunk = archive.read(_CHUNK_BYTES)
    raise EOFError


def _scan_to_next_member(archive: BinaryIO, offset: int) -> bytes:
    """Scan from ``offset`` to the next gzip header and return the buffered bytes starting there."""
    archive.seek(offset)
    buffer = b""
    while chunk := archive.read(_CHUNK_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (header_start := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[header_start:]
    return b""


def _parse_record(offset: int, content: bytes) -> Record:
    head, blank_line, rest = content.partition(_BLANK_LINE)
    if not blank_line or not head.startswith(b"WARC/"):
        return Record(offset, error="not a WARC record")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}

    content_length = headers.get("content-length", "")
    if (
        not re.fullmatch("[0-9]{1,18}", content_length)
        or rest[int(content_length) :] != _BLANK_LINE
    ):
        return Record(offset, headers, error="wrong content length")
    block = rest[: int(content_length)]
    record = Record(offset, headers, payload=block)
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, record.payload = block.partition(_BLANK_LINE)
        record.http_head = http_head.decode("latin-1")

    # Revisit and segmented records declare the digest of a payload they do not contain in full.
    is_partial = (
        headers.get("warc-type") == "revisit" or "warc-segment-number" in headers
    )
    if not _digest_matches(headers.get("warc-block-digest"), block):
        record.error = "block digest not verified"
    elif not is_partial and not _digest_matches(
        headers.get("warc-payload-digest"), record.payload
    ):
        record.error = "payload digest not verified"
    return record


def _digest_matches(expected: str | None, data: bytes) -> bool:
    """Return True if the expected digest (base32 or hex) is absent or matches ``data``."""
    if expected is None:
        return True
    algorithm, _, value = expected.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().strip("="),
    )

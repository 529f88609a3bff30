"""Encode and parse WARC 1.1 records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

MAX_RECORD_BYTES = 1 << 30

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
# Deflate's maximum compression ratio is about 1000:1, which bounds the decompressed size of each read.
_READ_BYTES = 1 << 14


@dataclass
class WarcRecord:
    """A parsed WARC record. Header names are lowercased, and ``problem`` holds the error code, if any."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


def encode_record(
    headers: dict[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as one gzip member, adding block length and digest headers and omitting headers set to None."""
    block_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in (headers | block_headers).items()
        if value is not None
    ]
    raw_headers = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        raw_headers + _BLANK_LINE + block + _BLANK_LINE, compression_level, _GZIP_WINDOW
    )


def read_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[WarcRecord]:
    """Read an archive sequentially, holding one record in memory at a time and resuming after corrupt data."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        chunks = []
        size = 0
        consumed = 0
        try:
            while pending and not decompressor.eof:
                chunk = decompressor.decompress(pending)
                size, consumed = size + len(chunk), consumed + len(pending) - len(
                    decompressor.unused_data
                )
                if size <= max_record_bytes:
                    chunks.append(chunk)
                pending = (
                    decompressor.unused_data
                    if decompressor.eof
                    else stream.read(_READ_BYTES)
                )
            problem = "truncated"
        except zlib.error:
            problem = "bad_gzip"
        if decompressor.eof:
            yield (
                _parse_record(offset, b"".join(chunks))
                if size <= max_record_bytes
                else WarcRecord(offset, problem="too_large")
            )
            offset += consumed
        else:
            yield WarcRecord(offset, problem=problem)
            offset, pending = _find_next_gzip_member(stream, offset + 1)


def _find_next_gzip_member(stream: BinaryIO, offset: int) -> tuple[int, bytes]:
    """Return the offset of the next gzip header and the bytes already read from that offset onward."""
    stream.seek(offset)
    window = b""
    while chunk := stream.read(_READ_BYTES):
        overlap = window[1 - len(_GZIP_MAGIC) :]
        offset = offset + len(window) - len(overlap)
        window = overlap + chunk
        if (magic_index := window.find(_GZIP_MAGIC)) >= 0:
            return offset + magic_index, window[magic_index:]
    return offset, b""


def _parse_record(offset: int, content: bytes) -> WarcRecord:
    raw_headers, separator, body = content.partition(_BLANK_LINE)
    if not separator or not raw_headers.startswith(b"WARC/1."):
        return WarcRecord(offset, problem="bad_header")
    headers = _parse_headers(raw_headers)
    block = body.removesuffix(_BLANK_LINE)
    content_length = parse_header_int(headers.get("content-length"))
    if content_length is None or body[content_length:] != _BLANK_LINE:
        return WarcRecord(offset, headers, problem="bad_length")
    record = WarcRecord(offset, headers, payload=block)
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, record.payload = block.partition(_BLANK_LINE)
        record.http_headers = _parse_headers(raw_http_headers)
    if headers.get("warc-type") == "revisit":
        record.payload = None
    for part, data in (("block", block), ("payload", record.payload)):
        expected_digest = headers.get(f"warc-{part}-digest")
        if (
            expected_digest
            and data is not None
            and not _matches_digest(data, expected_digest)
        ):
            record.problem = record.problem or f"bad_{part}_digest"
    return record


def parse_header_int(text: str | None) -> int | None:
    """Parse a header value as a non-negative integer of up to 18 digits (so it fits a long), or return None."""
    return int(text) if text and text.isdecimal() and len(text) < 19 else None


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines."""
    lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _matches_digest(data: bytes, expected_digest: str) -> bool:
    """Check data against an ``algorithm:value`` digest, which archives may encode as hex or Base32."""
    algorithm, _, value = expected_digest.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")

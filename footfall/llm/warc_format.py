"""Streaming reader and writer for WARC 1.1 (ISO 28500) records, processing payloads one chunk at a time."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

from footfall.tasks import register_pickle_by_value

GZIP_LEVEL = 4
MAX_LINE_BYTES = 1 << 24


class Chunk(NamedTuple):
    """A payload chunk. Header names are lowercase; ``size`` and ``digest`` are cumulative through this chunk."""

    warc_headers: dict[str, str]
    http_headers: dict[str, str]
    number: int
    last: bool
    data: bytes
    size: int
    digest: str


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = [
        start_line,
        *[f"{name}: {value}" for name, value in fields.items() if value is not None],
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def write_record(
    file: BinaryIO,
    fields: Mapping[str, object],
    block_bytes: int,
    block: Iterable[bytes],
) -> None:
    """Write a record as a separate gzip member so that readers can seek to any record."""
    compressor = zlib.compressobj(GZIP_LEVEL, wbits=zlib.MAX_WBITS + 16)
    file.write(
        compressor.compress(
            format_header("WARC/1.1", {**fields, "Content-Length": block_bytes})
        )
    )
    for chunk in block:
        file.write(compressor.compress(chunk))
        block_bytes -= len(chunk)
    if block_bytes:
        raise ValueError(
            f"The chunks of record {fields['WARC-Record-ID']} don't add up to its length"
        )
    file.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield payload chunks from an uncompressed stream. Every record yields at least one chunk, which may be empty.

    For HTTP records, the payload is the body after the HTTP header, exactly as transferred (not decoded).
    """
    while line := stream.readline(MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        warc_headers, _ = _read_fields(stream, MAX_LINE_BYTES)
        if not warc_headers.get("content-length", "").isdecimal():
            raise ValueError("A WARC record has no valid Content-Length")
        http_headers = {}
        payload_bytes = int(warc_headers["content-length"])
        if warc_headers.get("content-type", "").startswith("application/http"):
            http_headers, header_bytes = _read_fields(
                stream, min(payload_bytes, MAX_LINE_BYTES)
            )
            payload_bytes -= header_bytes
        hasher = hashlib.sha1(usedforsecurity=False)
        offset = 0
        for chunk_no in range(max(-(-payload_bytes // chunk_bytes), 1)):
            data = stream.read(read_size := min(chunk_bytes, payload_bytes - offset))
            if len(data) < read_size:
                raise EOFError("The file ends inside a WARC record")
            hasher.update(data)
            offset += read_size
            yield Chunk(
                warc_headers,
                http_headers,
                chunk_no,
                offset == payload_bytes,
                data,
                offset,
                base32(hasher.digest()),
            )


def _read_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse header fields up to the next blank line or ``max_bytes``. Return the fields and the number of bytes read."""
    fields, name, bytes_read = {}, None, 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if name and text[0] in " \t":
            fields[name] += f" {text.strip()}"
        elif ":" in text:
            name, value = text.split(":", 1)
            name = name.lower()
            fields[name] = value.strip()
    return fields, bytes_read


register_pickle_by_value(__name__)

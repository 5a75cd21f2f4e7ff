"""Parse and serialize WARC/1.1 records (ISO 28500) and the HTTP messages they contain."""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import takewhile
from typing import BinaryIO

_CRLF = b"\r\n"
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
# Archives store HTTP messages verbatim, and some servers end lines with a bare line feed.
_HEADER_END = re.compile(rb"\n\r?\n")
_READ_BYTES = 1 << 20

HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)


def compute_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_header_fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse fields, keyed by lowercase name. A leading space or tab marks a continuation line."""
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace")
        if name is not None and text.startswith((" ", "\t")):
            value = f"{fields[name]} {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
        fields[name] = value.strip()
    return fields


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read a block incrementally, so a corrupt length cannot cause an oversized allocation."""
    parts = []
    while length:
        if not (part := stream.read(min(length, _READ_BYTES))):
            raise ValueError("the last record is cut off")
        parts.append(part)
        length -= len(part)
    return b"".join(parts)


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + 2 * _CRLF
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (by lowercase name) and block. Raise ``ValueError`` if corrupt."""
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError("expected the start of a record")
        fields = _parse_header_fields(takewhile(bytes.strip, stream))
        if not (length := fields.get("content-length", "")).isdecimal():
            raise ValueError("a record has no length")
        yield fields, _read_block(stream, int(length))


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body, skipping extensions and trailers. Raise ``ValueError`` if corrupt."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != _CRLF:
            break
        chunks.append(body[size_match.end() : end])
        offset = end + 2
    raise ValueError("broken chunk framing")


def extract_http_payload(message: bytes) -> bytes:
    """Return an HTTP message's body, decoded if chunked. Raise ``ValueError`` if corrupt."""
    if not (blank_line := _HEADER_END.search(message)):
        raise ValueError("unfinished HTTP header")
    header = message[: blank_line.start()]
    body = message[blank_line.end() :]
    transfer_encoding = _parse_header_fields(header.split(b"\n")[1:]).get(
        "transfer-encoding", ""
    )
    return (
        decode_chunked(body) if transfer_encoding.lower().endswith("chunked") else body
    )

"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

_LINE_END, _BLANK_LINE = b"\r\n", b"\r\n\r\n"
_MAX_LINE_BYTES = 2**24
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def record_id(name: str) -> str:
    """Return a deterministic record ID for `name`, so that a retried task writes the same records."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def format_digest(digest: bytes) -> str:
    """Encode a digest in base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize one record, omitting fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )


def build_segmented_records(
    fields: dict[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a record, followed by continuation records if its block exceeds `segment_bytes`."""
    if len(block) <= segment_bytes:
        yield record(fields, block)
        return
    yield record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, offset in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{fields['WARC-Record-ID']} {number}"),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if offset + segment_bytes >= len(block) else None
            ),
        }
        yield record(continuation, block[offset : offset + segment_bytes])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields, keyed by lowercase name, and its block. Raises ValueError on malformed framing."""
    while version := stream.readline(_MAX_LINE_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        fields, name = {}, ""
        while (
            line := stream.readline(_MAX_LINE_BYTES)
            .rstrip(_LINE_END)
            .decode(errors="replace")
        ):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no length")
        block = stream.read(length := int(fields["content-length"]))
        if len(block) < length:
            raise ValueError("the file ends inside a record")
        yield fields, block


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for `payload` using chunked transfer encoding."""
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            HTTP_HEAD,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0",
            _BLANK_LINE,
        ]
    )


def extract_http_payload(response: bytes) -> bytes:
    """Return the response body with its transfer encodings decoded. Raises ValueError if they are malformed."""
    headers, separator, body = response.partition(_BLANK_LINE)
    if not separator:
        raise ValueError("the HTTP header does not end")
    encodings = b",".join(
        re.findall(rb"\ntransfer-encoding:([^\r\n]*)", headers.lower())
    )
    for encoding in reversed(encodings.replace(b",", b" ").split()):
        if encoding == b"chunked":
            body = _decode_chunked(body)
        elif encoding in (b"gzip", b"deflate"):
            body = _decompress_body(body)
    return body


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body, ignoring chunk extensions and trailers."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(body, offset):
        start = size_line.end()
        end = start + int(size_line[1], 16)
        if start == end:
            return b"".join(chunks)
        if body[end : end + len(_LINE_END)] != _LINE_END:
            break
        chunks.append(body[start:end])
        offset = end + len(_LINE_END)
    raise ValueError("the chunked framing is broken")


def _decompress_body(body: bytes) -> bytes:
    try:
        return zlib.decompress(body, 32 + zlib.MAX_WBITS)
    except zlib.error as error:
        raise ValueError("the transfer compression is broken") from error

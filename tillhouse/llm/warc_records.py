"""Serialisation and parsing of WARC/1.1 records (ISO 28500)."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
MAX_LINE_BYTES = 2**24


def sha1_base32(payload: bytes) -> str:
    """Return the payload's Base32 SHA-1 digest as used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    """Serialise a page as a response record, or a revisit of page ``refers_to``, without the trailing blank line."""
    digest = sha1_base32(payload)
    block = HTTP_HEAD % len(payload) + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(refers_to, digest),
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Yield each record's header fields (keyed by lowercase name), raw header bytes and content block.

    Records are delimited by Content-Length alone, so a block may contain arbitrary bytes.
    """
    while line := stream.readline(MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a record, found {line[:40]!r}")
        header_lines, fields = [line], {}
        while line.strip():
            header_lines.append(line := stream.readline(MAX_LINE_BYTES))
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("A record states no length")
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError("The last record is cut off")
        yield fields, b"".join(header_lines), block


def extract_payload(fields: dict[str, str], block: bytes) -> bytes:
    """Return a record's content block with its HTTP header, if any, stripped."""
    return (
        block.partition(BLANK_LINE)[2]
        if fields.get("content-type", "").startswith("application/http")
        else block
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"

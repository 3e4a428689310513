"""Encode and decode WARC 1.1 response and revisit records (ISO 28500), one gzip member per record."""

import gzip
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_READ_BYTES = 1 << 16

# Record ids are URIs containing the crawl id and the page id.
_RECORD_ID = re.compile(r"<urn:tiffin:\w+:(-?[0-9]+)>")


class Record(NamedTuple):
    """A parsed WARC record. ``page_id`` and ``refers_to`` are null for records written by other tools."""

    page_id: int | None
    url: str | None
    record_type: str
    payload_digest: str | None
    refers_to: int | None
    payload: bytes


def encode_record(record: Record, crawl: str, date: str) -> bytes:
    """Serialise a record as one gzip member. Revisit records keep the HTTP header but omit the payload.

    Invalid URL characters are percent-encoded, and a null URL becomes ``about:blank``.
    """
    http_headers = {"Content-Type": "text/html; charset=utf-8"}
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _format_record_id(crawl, record.page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(record.url or "about:blank", safe=_URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if record.record_type == REVISIT:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(crawl, record.refers_to),
        }
        block = _encode_header("HTTP/1.1 200 OK", http_headers)
    else:
        block = (
            _encode_header(
                "HTTP/1.1 200 OK",
                http_headers | {"Content-Length": len(record.payload)},
            )
            + record.payload
        )
    header = _encode_header("WARC/1.1", fields | {"Content-Length": len(block)})
    return gzip.compress(header + block + _BLANK_LINE, compresslevel=3, mtime=0)


def decode_record(data: bytes) -> Record:
    """Parse one uncompressed record, using Content-Length instead of scanning the payload for a delimiter."""
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if (
        not version.startswith("WARC/")
        or not 0 <= length <= len(body)
        or body[length:].strip()
    ):
        raise ValueError(f"Not exactly one WARC record: {data[:40]!r}")
    block = body[:length]
    has_http_header = fields.get("content-type", "").startswith("application/http")
    return Record(
        _parse_page_id(fields.get("warc-record-id", "")),
        fields.get("warc-target-uri"),
        fields.get("warc-type"),
        fields.get("warc-payload-digest", "").partition(":")[2] or None,
        _parse_page_id(fields.get("warc-refers-to", "")),
        block.partition(_BLANK_LINE)[2] if has_http_header else block,
    )


def scan_members(archive: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, compressed length and decompressed data, buffering one at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(_READ_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or archive.read(_READ_BYTES)):
                raise ValueError(
                    f"The archive ends inside the record at byte {offset}."
                )
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _encode_header(start_line: str, fields: dict) -> bytes:
    lines = [start_line, *[f"{name}: {value}" for name, value in fields.items()]]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _format_record_id(crawl: str, page_id: int) -> str:
    return f"<urn:tiffin:{crawl}:{page_id}>"


def _parse_page_id(record_id: str) -> int | None:
    match = _RECORD_ID.fullmatch(record_id)
    return int(match[1]) if match else None

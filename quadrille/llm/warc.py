"""Encoding and decoding of WARC 1.1 (ISO 28500) records and their CDXJ index lines."""

import json
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

_GZIP = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>]")
_URL_PARTS = re.compile(r"(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#]*)([^#]*)")


class Record(NamedTuple):
    """A WARC record: ``headers`` keyed by lowercase name, and the ``payload`` with any HTTP headers removed."""

    headers: dict[str, str]
    payload: bytes


def target_uri(url: str) -> str:
    """Percent-encode the URL characters that would break a header or an index line."""
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url)


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as its own gzip member so it can be read independently. Null headers are omitted."""
    fields = {**headers, "Content-Length": len(block)}
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join((header.encode(), _BLANK_LINE, block, _BLANK_LINE)), level, _GZIP
    )


def decode_record(data: bytes) -> Record:
    """Decode one gzipped or uncompressed record. Raises ValueError or ``zlib.error`` if it is corrupt."""
    data = zlib.decompress(data, _GZIP) if data.startswith(_GZIP_MAGIC) else data
    if not data.startswith(b"WARC/") or (header_end := data.find(_BLANK_LINE)) < 0:
        raise ValueError("not a WARC record")
    lines = _HEADER_FOLD.sub(" ", data[:header_end].decode(errors="replace")).split(
        "\r\n"
    )
    fields = (line.partition(":") for line in lines[1:])
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    start = header_end + len(_BLANK_LINE)
    end = start + int(headers.get("content-length", -1))
    if not start <= end <= len(data):
        raise ValueError("the WARC record is cut short")
    if headers.get("content-type", "").startswith("application/http"):
        start = (
            separator.end()
            if (separator := _HTTP_HEAD_END.search(data, start, end))
            else end
        )
    return Record(headers, data[start:end])


def index_line(uri: str, timestamp: str, fields: Mapping[str, object]) -> str:
    """Format a CDXJ index line whose sort key is the reversed host name followed by the path."""
    host, path = _URL_PARTS.match(uri.lower()).groups()
    return f"{','.join(reversed(host.split('.')))}){path or '/'} {timestamp} {json.dumps({'url': uri, **fields})}\n"


def decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = zlib.decompressobj(_GZIP)
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(_GZIP) if decompressor.eof else decompressor
            )
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def index_entries(chunks: Iterable[bytes]) -> Iterator[tuple[str, int, int]]:
    """Yield the archive filename, offset and length of each entry in a CDXJ index."""
    for line in _iter_lines(chunks):
        if line.strip() and not line.startswith(b"!meta "):
            fields = json.loads(line.split(b" ", 2)[-1])
            yield fields["filename"], int(fields["offset"]), int(fields["length"])

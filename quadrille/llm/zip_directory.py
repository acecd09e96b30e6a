"""Locate the members of a ZIP file using range reads, following PKWARE's APPNOTE 6.3."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _Layout(NamedTuple):
    """A record's signature and the ``struct`` format string for the fields that are needed."""

    signature: bytes
    form: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.form)

    def fields(self, data: bytes, offset: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, offset)
            or len(data) - offset < self.size
        ):
            raise ValueError("damaged ZIP structure")
        return struct.unpack_from(self.form, data, offset)


# ZIP record layouts.
_END = _Layout(b"PK\x05\x06", "<4xH6xIIH")
_ZIP64_LOCATOR = _Layout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _Layout(b"PK\x06\x06", "<16xI20xQQ")
_ENTRY = _Layout(b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = _Layout(b"PK\x03\x04", "<26xHH")

_ZIP64_EXTRA = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_READ_BYTES = 1 << 20


class Member(NamedTuple):
    """A central directory entry."""

    name: str
    method: int
    crc: int
    size: int
    packed_size: int
    header_offset: int


def _directory_range(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = max(tail_size - _END.size + 1, 0)
    # The signature can also appear inside a comment; the real record's comment ends exactly at EOF.
    while (pos := tail.rfind(_END.signature, 0, pos + len(_END.signature) - 1)) >= 0:
        disk, size, offset, comment_size = _END.fields(tail, pos)
        if pos + _END.size + comment_size != tail_size:
            continue
        if pos >= _ZIP64_LOCATOR.size and tail.startswith(
            _ZIP64_LOCATOR.signature, pos - _ZIP64_LOCATOR.size
        ):
            (zip64_end_offset,) = _ZIP64_LOCATOR.fields(tail, pos - _ZIP64_LOCATOR.size)
            disk, size, offset = _ZIP64_END.fields(
                file.read_at(_ZIP64_END.size, min(zip64_end_offset, file.size()))
            )
        if disk or offset + size > file.size():
            raise ValueError("the ZIP file is split or cut short")
        return size, offset
    raise ValueError("not a ZIP file")


def _resolve_zip64_fields(
    values: tuple[int, ...], extra_fields: bytes
) -> tuple[int, ...]:
    """Return an entry's sizes and offset, reading values that overflow 32 bits from its ZIP64 extra field."""
    while len(extra_fields) >= 4:
        header_id, length = struct.unpack_from("<HH", extra_fields)
        body = extra_fields[4 : 4 + length]
        extra_fields = extra_fields[4 + length :]
        if header_id == _ZIP64_EXTRA and len(body) >= 8 * values.count(_ZIP64_SENTINEL):
            zip64_values = iter(struct.unpack_from(f"<{len(body) // 8}Q", body))
            return tuple(
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            )
    return values


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the central directory entries. Raises ValueError if the directory is missing or corrupt."""
    directory = file.read_at(*_directory_range(file))
    pos = 0
    while pos < len(directory):
        (
            flags,
            method,
            crc,
            packed_size,
            size,
            name_size,
            extra_size,
            comment_size,
            offset,
        ) = _ENTRY.fields(directory, pos)
        if flags & _ENCRYPTED:
            raise ValueError("the ZIP file is encrypted")
        name_pos = pos + _ENTRY.size
        extra_pos = name_pos + name_size
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        yield Member(
            name,
            method,
            crc,
            *_resolve_zip64_fields(
                (size, packed_size, offset),
                directory[extra_pos : extra_pos + extra_size],
            ),
        )
        pos = extra_pos + extra_size + comment_size


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return a member's data offset from its local header, whose extra fields can differ from the directory's."""
    size = _LOCAL_HEADER.size
    header = file.read_at(size, min(member.header_offset, file.size()))
    return member.header_offset + size + sum(_LOCAL_HEADER.fields(header))


def content(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield a stored or deflated member's uncompressed content in chunks, then verify its CRC."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(f"{member.name} is neither stored nor deflated")
    start = data_offset(file, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    crc = 0
    for bytes_read in range(0, member.packed_size, _READ_BYTES):
        chunk = file.read_at(
            min(_READ_BYTES, member.packed_size - bytes_read), start + bytes_read
        )
        chunk = decompressor.decompress(chunk) if member.method == DEFLATED else chunk
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ValueError(f"{member.name} is damaged")

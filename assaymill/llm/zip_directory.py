"""Locate and stream ZIP members using byte-range reads, following the ZIP specification."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

from pyarrow import NativeFile

STORED, DEFLATED = 0, 8


class _RecordFormat(NamedTuple):
    """A ZIP record type: its signature and the ``struct`` format of the fields to unpack."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def parse(self, data: bytes, offset: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError(f"a ZIP record {self.signature!r} is missing or cut off")
        return struct.unpack_from(self.layout, data, offset)


_END_OF_DIRECTORY = _RecordFormat(b"PK\x05\x06", "<10x H I I H")
_ZIP64_LOCATOR = _RecordFormat(b"PK\x06\x07", "<8x Q 4x")
_ZIP64_END_OF_DIRECTORY = _RecordFormat(b"PK\x06\x06", "<32x Q Q Q")
_DIRECTORY_ENTRY = _RecordFormat(b"PK\x01\x02", "<8x H H 8x I I H H H 8x I")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<26x H H")

_ZIP64_EXTRA = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_UTF8_FLAG = 0x800
_READ_BYTES = 2**20


class Member(NamedTuple):
    """A central directory entry. ``n_bytes`` is the member's compressed size."""

    name: str
    method: int
    n_bytes: int
    header_offset: int


def read_directory(file: NativeFile) -> list[Member]:
    """List the members of ``file``, reading only its tail and central directory."""
    n_entries, n_bytes, offset = _locate_directory(file)
    directory = file.read_at(n_bytes, offset)
    pos = 0
    members = []
    for _ in range(n_entries):
        entry = _DIRECTORY_ENTRY.parse(directory, pos)
        (
            flags,
            method,
            compressed_size,
            size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = entry
        pos += _DIRECTORY_ENTRY.size
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        zip64_values = _zip64_values(
            directory[pos + name_len : pos + name_len + extra_len]
        )
        _, compressed_size, header_offset = [
            next(zip64_values) if n == _ZIP64_SENTINEL else n
            for n in (size, compressed_size, header_offset)
        ]
        members.append(Member(name, method, compressed_size, header_offset))
        pos += name_len + extra_len + comment_len
    return members


def data_offset(file: NativeFile, member: Member) -> int:
    """Return the offset of the member's data.

    Reads the local header, whose field lengths may differ from the central directory entry's.
    """
    name_len, extra_len = _LOCAL_HEADER.parse(
        file.read_at(_LOCAL_HEADER.size, member.header_offset)
    )
    return member.header_offset + _LOCAL_HEADER.size + name_len + extra_len


def stream_member(file: NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the content of a stored or deflated member in chunks."""
    start = data_offset(file, member)
    stop = start + member.n_bytes
    chunks = (
        file.read_at(min(_READ_BYTES, stop - pos), pos)
        for pos in range(start, stop, _READ_BYTES)
    )
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} is compressed by the unknown method {member.method}"
        )
    return chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)


def inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams in the format selected by ``window_bits``."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor and not decompressor.eof:
        raise ValueError("a compressed stream is cut off")


def _locate_directory(file: NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_len = min(
        file.size(), _ZIP64_LOCATOR.size + _END_OF_DIRECTORY.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_len, file.size() - tail_len)

    # The signature can also appear inside a comment; the real record's comment ends exactly at EOF.
    pos = len(tail) - _END_OF_DIRECTORY.size + 1
    while (
        pos > 0
        and (
            pos := tail.rfind(
                _END_OF_DIRECTORY.signature,
                0,
                pos + len(_END_OF_DIRECTORY.signature) - 1,
            )
        )
        >= 0
    ):
        n_entries, n_bytes, offset, comment_len = _END_OF_DIRECTORY.parse(tail, pos)
        if pos + _END_OF_DIRECTORY.size + comment_len != len(tail):
            continue
        locator_pos = pos - _ZIP64_LOCATOR.size
        if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR.signature, locator_pos):
            (zip64_end_offset,) = _ZIP64_LOCATOR.parse(tail, locator_pos)
            return _ZIP64_END_OF_DIRECTORY.parse(
                file.read_at(_ZIP64_END_OF_DIRECTORY.size, zip64_end_offset)
            )
        return n_entries, n_bytes, offset
    raise ValueError("no ZIP directory was found")


def _zip64_values(extra: bytes) -> Iterator[int]:
    """Yield the ZIP64 extra field values that replace an entry's overflowed 32-bit fields."""
    pos = 0
    while pos + 4 <= len(extra):
        header_id, n_bytes = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_EXTRA:
            yield from struct.unpack_from(f"<{n_bytes // 8}Q", extra, pos + 4)
        pos += 4 + n_bytes
    raise ValueError("a directory entry lacks its ZIP64 field")

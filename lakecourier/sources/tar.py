"""Build and parse the headers of uncompressed GNU tar archives.

`tarfile` encodes the headers. Its reader is not used, because it treats truncation or corruption
as a normal end of archive.
"""

from __future__ import annotations

import io
import re
import tarfile
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

BLOCK = tarfile.BLOCKSIZE
END_OF_ARCHIVE = bytes(2 * BLOCK)
# Names of this many UTF-8 bytes or more go into a long-name record before their header.
LONG_NAME_BYTES = 100

_ZERO_BLOCK = bytes(BLOCK)
_FILE_TYPES = (tarfile.REGTYPE, tarfile.AREGTYPE, tarfile.CONTTYPE)


class Member(NamedTuple):
    """A file in a tar archive. `data_offset` is relative to the start of the archive."""

    name: str
    data_offset: int
    length: int


class DamagedArchiveError(Exception):
    """The archive is corrupt or incomplete. `status` is 'bad_header' or 'truncated'."""

    def __init__(self, status: str):
        super().__init__(status)
        self.status = status


def padding(length: int) -> bytes:
    """Return the zero bytes that pad `length` bytes of data to a block boundary."""
    return _ZERO_BLOCK[: -length % BLOCK]


def build_header(name: str, length: int, modified_s: int) -> bytes:
    """Build a member's header, including any long-name record. Deterministic across machines."""
    encoded_name = name.encode()
    long_name = b""
    if len(encoded_name) >= LONG_NAME_BYTES:
        record = encoded_name + b"\0"
        long_name = _block("././@LongLink", len(record), 0, tarfile.GNUTYPE_LONGNAME)
        long_name += record + padding(len(record))
        name = encoded_name[: LONG_NAME_BYTES - 1].decode(errors="ignore")
    return long_name + _block(name, length, modified_s, tarfile.REGTYPE)


def iter_members(archive: BinaryIO) -> Iterator[Member]:
    """Yield the regular files of an archive in order, reading only the headers.

    Raises `DamagedArchiveError` at the first error, possibly after yielding some members.
    """
    size = archive.seek(0, io.SEEK_END)
    position, long_name = 0, None
    while (block := _read_block(archive, position)) != _ZERO_BLOCK:
        length = _parse_verified_length(block)
        type_flag = block[156:157]
        data_offset = position + BLOCK
        position = data_offset + length + -length % BLOCK
        if position > size:
            raise DamagedArchiveError("truncated")
        if type_flag == tarfile.GNUTYPE_LONGNAME:
            long_name = _decode_field(archive.read(length))
        elif type_flag == tarfile.XHDTYPE:
            long_name = _parse_pax_name(archive.read(length))
        elif type_flag != tarfile.GNUTYPE_LONGLINK:
            name = long_name or _parse_ustar_name(block)
            long_name = None
            if type_flag in _FILE_TYPES and not (
                type_flag == tarfile.AREGTYPE and name.endswith("/")
            ):
                yield Member(name, data_offset, length)
    if _read_block(archive, position + BLOCK) != _ZERO_BLOCK:
        raise DamagedArchiveError("bad_header")


def _block(name: str, length: int, modified_s: int, type_flag: bytes) -> bytes:
    info = tarfile.TarInfo(name)
    info.size, info.mtime, info.type = length, modified_s, type_flag
    return info.tobuf(tarfile.GNU_FORMAT, "utf-8")


def _read_block(archive: BinaryIO, position: int) -> bytes:
    archive.seek(position)
    block = archive.read(BLOCK)
    if len(block) < BLOCK:
        raise DamagedArchiveError("truncated")
    return block


def _parse_verified_length(block: bytes) -> int:
    """Verify a header's checksum and return its size field."""
    checksum = sum(block) - sum(block[148:156]) + 8 * ord(" ")
    if _parse_octal(block[148:156]) != checksum:
        raise DamagedArchiveError("bad_header")
    is_base256 = block[124] == 0x80
    return (
        int.from_bytes(block[125:136], "big")
        if is_base256
        else _parse_octal(block[124:136])
    )


def _parse_octal(field: bytes) -> int:
    digits = field.partition(b"\0")[0].strip()
    if digits.strip(b"01234567"):
        raise DamagedArchiveError("bad_header")
    return int(digits or b"0", 8)


def _parse_ustar_name(block: bytes) -> str:
    prefix = (
        _decode_field(block[345:500]) if block[257:265] == tarfile.POSIX_MAGIC else ""
    )
    return (
        f"{prefix}/{_decode_field(block[:100])}"
        if prefix
        else _decode_field(block[:100])
    )


def _parse_pax_name(records: bytes) -> str | None:
    """Return the path from a PAX header, where other tools store long and non-ASCII names."""
    match = re.search(rb"(?:^|\n)[0-9]+ path=([^\n]*)\n", records)
    return _decode_field(match[1]) if match else None


def _decode_field(field: bytes) -> str:
    return field.partition(b"\0")[0].decode(errors="replace")

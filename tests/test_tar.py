from __future__ import annotations

import io
import tarfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakecourier.sources import tar
from tests.support import make_tar, read_tar, tar_status

NAMES = st.text(
    st.characters(codec="utf-8", exclude_characters="\0/"), min_size=1, max_size=130
)
MEMBERS = st.lists(st.tuples(NAMES, st.binary(max_size=1100)), max_size=4)


def read_members(content: bytes) -> list[tuple[str, bytes]]:
    members = tar.iter_members(io.BytesIO(content))
    return [
        (name, content[offset : offset + length]) for name, offset, length in members
    ]


def get_archive_status(content: bytes) -> str:
    try:
        read_members(content)
    except tar.DamagedArchiveError as error:
        return error.status
    return "ok"


@settings(database=None)
@given(MEMBERS)
def test_archive_round_trips_through_both_readers(members):
    entries = (
        tar.build_header(name, len(data), 0) + data + tar.padding(len(data))
        for name, data in members
    )
    content = b"".join(entries) + tar.END_OF_ARCHIVE
    assert read_tar(content) == read_members(content) == members


@settings(database=None)
@given(MEMBERS, st.data())
def test_truncated_or_corrupted_archive_reports_correct_status(members, data):
    content = make_tar(members)
    position = data.draw(st.integers(0, len(content) - 1))
    corrupted = (
        content[:position] + bytes([content[position] ^ 1]) + content[position + 1 :]
    )
    assert get_archive_status(content[:position]) == "truncated"
    assert get_archive_status(corrupted) == tar_status(corrupted)


@pytest.mark.parametrize(
    "tar_format", [tarfile.GNU_FORMAT, tarfile.PAX_FORMAT, tarfile.USTAR_FORMAT]
)
def test_long_names_are_read_in_full_across_tar_formats(tar_format):
    members = [("é" * 40 + "/" + "n" * 90, b"x"), ("short", b"")]
    assert read_members(make_tar(members, tar_format)) == members


def test_100_byte_name_uses_long_name_record():
    assert [len(tar.build_header("n" * length, 0, 0)) for length in (99, 100)] == [
        512,
        1536,
    ]


def test_reader_skips_folders_and_symlinks():
    folder = tarfile.TarInfo("d")
    link = tarfile.TarInfo("l")
    folder.type, link.type, link.linkname = tarfile.DIRTYPE, tarfile.SYMTYPE, "t" * 200
    content = b"".join(info.tobuf(tarfile.GNU_FORMAT) for info in (folder, link))
    assert read_members(content + make_tar([("f", b"1")])) == [("f", b"1")]


def test_supports_members_larger_than_8_gib(tmp_path):
    length = 9 << 30
    with open(tmp_path / "sparse.tar", "w+b") as archive:
        archive.write(tar.build_header("big", length, 0))
        archive.truncate(512 + length + 1024)
        assert list(tar.iter_members(archive)) == [("big", 512, length)]

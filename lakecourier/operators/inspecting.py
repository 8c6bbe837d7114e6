"""Verify tar archives, and list or index their members.

The `source` column identifies an archive: it holds either its location or, if the column is
binary, its content. Listing members takes one task per archive and reads only headers. Members are
then repartitioned and read by byte range, so a large archive is processed by many tasks.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lakecourier.runtime import scratch, tasks
from lakecourier.sources import storage, tar

ArchiveSource = str | bytes | None

# The `list_members` output columns that locate a member's byte range.
MEMBER_RANGE_COLUMNS = ("member_source", "read_offset", "length")


def verify_archives(archives: DataFrame, source: str) -> DataFrame:
    """Add `status` and `archive_bytes`, plus `n_members` and `payload_bytes` for valid archives.

    The status is 'ok', or the first error found: 'missing', 'bad_header' or 'truncated'.
    """
    return tasks.extend_rows(
        _repartition_by_location(archives, source),
        _verify_archive,
        [source],
        "status string, archive_bytes bigint, n_members bigint, payload_bytes bigint",
        drops=[source] if _is_inline(archives, source) else [],
    )


def with_payload_digest(archives: DataFrame, source: str) -> DataFrame:
    """Add `n_members`, `payload_bytes` and `payload_sha256`. The archives must be valid.

    The hash covers member content in stored order (name order for tars written by this library)
    and excludes header timestamps. Each hash requires a sequential read of the whole archive; for
    very large archives, prefer the per-member hashes from `index_members`.
    """
    return tasks.extend_rows(
        _repartition_by_location(archives, source),
        _digest_payload,
        [source],
        "n_members bigint, payload_bytes bigint, payload_sha256 string",
    )


def list_members(archives: DataFrame, source: str) -> DataFrame:
    """Return one row per archive member.

    Adds `member_no` (1-based), `member_name`, `data_offset` and `MEMBER_RANGE_COLUMNS`. Every
    archive also produces one row with a null `member_no`, so empty archives are not dropped.
    An archive whose `status` is not 'ok' produces only that row.
    """
    is_inline = _is_inline(archives, source)
    return tasks.explode_rows(
        _repartition_by_location(archives, source),
        _iter_members,
        [source],
        "status string, member_no int, member_name string, data_offset bigint, length bigint,"
        f" member_source {'binary' if is_inline else 'string'}, read_offset bigint",
        drops=[source] if is_inline else [],
    )


def with_member_digests(members: DataFrame) -> DataFrame:
    """Add a `sha256` column to the output of `list_members`."""
    if _is_inline(members, "member_source"):
        hashed = members.withColumn("sha256", F.sha2("member_source", 256))
    else:
        repartitioned = tasks.repartition_for_io(members, "member_source", "member_no")
        hashed = tasks.extend_rows(
            repartitioned, _digest_member, MEMBER_RANGE_COLUMNS, "sha256 string"
        )
    return hashed.drop("member_source", "read_offset")


def index_members(
    archives: DataFrame, source: str, location: str | None = None
) -> DataFrame:
    """Write a table with the offset, length and hash of every member of the valid archives."""
    members = (
        list_members(archives, source).filter("member_no IS NOT NULL").drop("status")
    )
    return scratch.save(with_member_digests(members), location)


def deduplicate_members(members: DataFrame, archive_col: str) -> DataFrame:
    """Keep the last member with each name in each archive, matching tar extraction behavior."""
    window = Window.partitionBy(archive_col, "member_name").orderBy(F.desc("member_no"))
    # The window reuses this shuffle, which also distributes the members for downstream I/O.
    repartitioned = members.repartition(
        tasks.task_count(members.sparkSession), archive_col, "member_name"
    )
    return (
        repartitioned.withColumn("_nth", F.row_number().over(window))
        .filter("_nth = 1")
        .drop("_nth")
    )


def open_source(source: str | bytes) -> BinaryIO:
    return (
        io.BytesIO(source) if isinstance(source, bytes) else storage.open_file(source)
    )


def _is_inline(df: DataFrame, source: str) -> bool:
    return isinstance(df.schema[source].dataType, BinaryType)


def _repartition_by_location(archives: DataFrame, source: str) -> DataFrame:
    """Repartition by location, unless the archives are inline and too costly to shuffle."""
    return (
        archives
        if _is_inline(archives, source)
        else tasks.repartition_for_io(archives, source)
    )


def _verify_archive(source: ArchiveSource) -> tuple:
    if (
        source is None
        or isinstance(source, str)
        and storage.file_length(source) is None
    ):
        return "missing", None, None, None
    with open_source(source) as archive:
        archive_bytes = archive.seek(0, io.SEEK_END)
        n_members = payload_bytes = 0
        try:
            for member in tar.iter_members(archive):
                n_members += 1
                payload_bytes += member.length
        except tar.DamagedArchiveError as error:
            return error.status, archive_bytes, None, None
    return "ok", archive_bytes, n_members, payload_bytes


def _iter_members(source: ArchiveSource) -> Iterator[tuple]:
    """Yield a status row, then one row per member if the archive is valid.

    Scans the headers twice to detect corruption up front without buffering the member list.
    """
    status = _verify_archive(source)[0]
    yield status, None, None, None, None, None, None
    if status != "ok":
        return
    is_inline = isinstance(source, bytes)
    with open_source(source) as archive:
        for member_no, (name, offset, length) in enumerate(
            tar.iter_members(archive), 1
        ):
            source_and_offset = (
                (source[offset : offset + length], 0) if is_inline else (source, offset)
            )
            yield status, member_no, name, offset, length, *source_and_offset


def _digest_member(source: ArchiveSource, offset: int, length: int) -> tuple:
    if source is None:
        return (None,)
    hasher = hashlib.sha256()
    with open_source(source) as archive:
        for chunk in storage.read_range(archive, offset, length):
            hasher.update(chunk)
    return (hasher.hexdigest(),)


def _digest_payload(source: str | bytes) -> tuple:
    hasher = hashlib.sha256()
    n_members = 0
    payload_bytes = 0
    with open_source(source) as archive:
        for _, offset, length in tar.iter_members(archive):
            for chunk in storage.read_range(archive, offset, length):
                hasher.update(chunk)
            n_members += 1
            payload_bytes += length
    return n_members, payload_bytes, hasher.hexdigest()

"""Write tar archives from a DataFrame of members. Only metadata is shuffled, not file contents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecourier.operators import assembling, skew
from lakecourier.runtime import ownership, scratch, tasks
from lakecourier.sources import storage, tar

# Archives whose estimated cost exceeds this threshold are written by multiple tasks in parallel.
SEGMENT_BYTES = 256 << 20
# Per-file overhead: opening a file takes about as long as copying this many bytes.
FILE_COST_BYTES = 32 << 10

MEMBER_COLUMNS = ("member_name", "source", "length", "modified_at")
_COST_EXPR = f"archive_bytes + n_members * {FILE_COST_BYTES}"
_TOTALS_SCHEMA = (
    "n_members bigint, payload_bytes bigint, archive_bytes bigint, error string"
)


def entry_bytes() -> Column:
    """Return a tar entry's size from `member_name` and `length`, including any long-name record."""

    def padded_size_expr(n_bytes: str) -> str:
        return f"{tar.BLOCK} * (1 + ({n_bytes} + {tar.BLOCK - 1}) DIV {tar.BLOCK})"

    name_bytes = "octet_length(member_name)"
    long_name_size = f"if({name_bytes} >= {tar.LONG_NAME_BYTES}, {padded_size_expr(f'{name_bytes} + 1')}, 0)"
    return F.expr(
        f"if(member_name IS NULL, 0, {padded_size_expr('length')} + {long_name_size})"
    )


def pack_archives(
    members: DataFrame,
    on_error: scratch.OnError = "raise",
    segment_bytes: int = SEGMENT_BYTES,
    max_archive_bytes: int | None = None,
) -> DataFrame:
    """Write one tar archive per `archive_path` and return the manifest.

    Each row stores the file `source` as `member_name`, with its `length` and `modified_at`. A row
    with a null name adds no member but ensures the archive is created. Extra columns are treated
    as archive-level labels and passed through. The manifest adds `n_members`, `payload_bytes`,
    `archive_bytes` and `error`.

    Each archive is written atomically, with its members sorted by name. Output is deterministic:
    the same files produce the same bytes regardless of the number of tasks. If any archive would
    exceed `max_archive_bytes`, none are written.
    """
    extra_columns = (
        name
        for name in members.columns
        if name not in ("archive_path", *MEMBER_COLUMNS)
    )
    label_columns = ["archive_path", *extra_columns]
    large_archives = _plan_large_archives(
        members, label_columns, segment_bytes, max_archive_bytes
    )
    if large_archives is None:
        manifest = _pack_single_task(members, label_columns)
    else:
        small_archive_members = skew.lookup_join(
            members, large_archives, ["archive_path"], "left_anti"
        )
        large_archive_members = skew.lookup_join(
            members, large_archives, ["archive_path"], "left_semi"
        )
        large_manifest = _pack_in_ranges(
            large_archive_members, large_archives, segment_bytes
        )
        manifest = _pack_single_task(small_archive_members, label_columns).unionByName(
            large_manifest
        )
    is_external = f"error IS NULL AND {ownership.is_outside_run_folder(members.sparkSession, 'archive_path')}"
    manifest, counts = scratch.save_with_counts(
        manifest, failed="error IS NOT NULL", new=is_external
    )
    if counts["new"]:
        ownership.record(
            manifest.filter(is_external).selectExpr("archive_path AS location")
        )
    scratch.check_failures(manifest, counts["failed"], "packing", on_error)
    return manifest


def _plan_large_archives(
    members: DataFrame,
    label_columns: list[str],
    segment_bytes: int,
    max_bytes: int | None,
) -> DataFrame | None:
    """Validate the planned archives and return the manifest of those needing multiple tasks, if any."""
    sizes = members.groupBy(*label_columns).agg(
        F.count("member_name").alias("n_members"),
        F.expr("sum(if(member_name IS NULL, 0, length)) AS payload_bytes"),
        (F.sum(entry_bytes()) + len(tar.END_OF_ARCHIVE)).alias("archive_bytes"),
    )
    is_large = f"n_members > 0 AND {_COST_EXPR} > {segment_bytes}"
    path_stats = sizes.groupBy("archive_path").agg(
        F.count("*").alias("n_claims"),
        F.expr(f"bool_or({is_large}) AS is_large"),
        (F.max("archive_bytes") > F.lit(max_bytes)).alias("is_too_large"),
    )
    flagged = path_stats.filter("n_claims > 1 OR is_large OR is_too_large")
    flagged = flagged.orderBy(F.desc("n_claims"), F.desc("is_too_large")).first()
    if flagged and flagged.n_claims > 1:
        raise ValueError(
            f"several partitions would be written to {flagged.archive_path}"
        )
    if flagged and flagged.is_too_large:
        raise ValueError(
            f"{flagged.archive_path} would be over {max_bytes} bytes; pack volumes"
        )
    return scratch.save(sizes.filter(is_large)) if flagged else None


def _pack_single_task(members: DataFrame, label_columns: list[str]) -> DataFrame:
    """Write each archive in one task, streaming its sorted members instead of buffering them."""
    rows = tasks.repartition_for_io(
        members.select(*label_columns, *MEMBER_COLUMNS), "archive_path"
    )
    sorted_rows = rows.sortWithinPartitions("archive_path", "member_name")
    schema = StructType(
        rows.schema.fields[: len(label_columns)]
        + StructType.fromDDL(_TOTALS_SCHEMA).fields
    )
    return tasks.map_rows(
        sorted_rows, partial(_write_archives, len(label_columns)), schema
    )


def _pack_in_ranges(
    members: DataFrame, archives: DataFrame, segment_bytes: int
) -> DataFrame:
    """Write each archive in parallel, split by byte range across multiple tasks.

    Member names and lengths fully determine the tar layout, so a running total gives each member's
    offset and any byte range can be generated independently, even one that starts mid-member. The
    end-of-archive marker is treated as padding of the last member.
    """
    n_ranges = f"(({_COST_EXPR} - 1) DIV {segment_bytes} + 1)"
    output_files = archives.selectExpr(
        "*",
        "archive_path AS location",
        "archive_bytes AS n_bytes",
        f"(archive_bytes - 1) DIV {n_ranges} + 1 AS range_bytes",
    )
    members = members.filter("member_name IS NOT NULL").select(
        "archive_path", *MEMBER_COLUMNS
    )
    running_totals = {"end": entry_bytes()}
    with_offsets = skew.with_running_totals(
        members, ["archive_path"], ["member_name"], running_totals
    )
    entry_ranges = with_offsets.select(
        F.col("archive_path").alias("location"),
        (F.col("end") - entry_bytes()).alias("offset"),
        F.expr(f"end + if(end = end_in_group, {len(tar.END_OF_ARCHIVE)}, 0) AS end"),
        *MEMBER_COLUMNS,
    )
    return assembling.assemble_files(
        output_files, entry_ranges, _read_entry_range
    ).drop("location", "n_bytes")


def _write_archives(n_labels: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for archive_path, group in groupby(rows, itemgetter(0)):
        first_row = next(group)
        try:
            with storage.write_atomically(archive_path) as out:
                totals = _write_members(
                    out, (row[n_labels:] for row in chain([first_row], group))
                )
                out.write(tar.END_OF_ARCHIVE)
                archive_bytes = out.tell()
            yield *first_row[:n_labels], *totals, archive_bytes, None
        except OSError as error:
            yield *first_row[:n_labels], None, None, None, f"{archive_path}: {error}"


def _write_members(out: BinaryIO, members: Iterable[tuple]) -> tuple[int, int]:
    n_members = payload_bytes = 0
    for name, source, length, modified_us in members:
        if name is None:
            continue
        out.write(tar.build_header(name, length, modified_us // 1_000_000))
        for chunk in _read_with_size_check(source, length, 0, length):
            out.write(chunk)
        out.write(tar.padding(length))
        n_members += 1
        payload_bytes += length
    return n_members, payload_bytes


def _read_entry_range(
    low: int, high: int, name: str, source: str, length: int, modified_us: int
) -> Iterator[bytes]:
    """Yield bytes `[low, high)` of a tar entry, which consists of header, data and zero padding."""
    header = tar.build_header(name, length, modified_us // 1_000_000)
    yield header[low:high]
    start, stop = (
        min(max(position - len(header), 0), length) for position in (low, high)
    )
    yield from _read_with_size_check(source, length, start, stop)
    yield bytes(max(high - max(low, len(header) + length), 0))


def _read_with_size_check(
    source: str, length: int, start: int, stop: int
) -> Iterator[bytes]:
    with storage.open_file(source) as stream:
        yield from storage.read_range(stream, start, stop - start)
        if stop == length and stream.read(1):
            raise OSError(f"{source} has grown since it was listed")

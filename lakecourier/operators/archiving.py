"""Archive the partitions of many table folders.

A partition's tar contains all its files recursively, including hidden and empty ones, with names
relative to the partition. Directory entries and existing tars are excluded. Each function takes a
DataFrame with a `root` column and returns a manifest with one row per tar, preserving the other
input columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecourier.functions import paths, times
from lakecourier.operators import cleanup, inspecting, packing, partitions, skew
from lakecourier.operators.partitions import PARTITION_KEY
from lakecourier.runtime import ownership, scratch, tasks
from lakecourier.sources import listing, storage

# Number of member lengths batched into one row when assigning volume numbers.
_LENGTHS_PER_ROW = 4096


@dataclass(frozen=True)
class Placement:
    """Output location and file name of a partition's tar. The default name is timestamp-based.

    If any tar would exceed `max_bytes`, nothing is packed. Each task writes at most about
    `segment_bytes` of a tar.
    """

    kind: str
    name: str
    area: str | None = None
    max_bytes: int | None = None
    segment_bytes: int = packing.SEGMENT_BYTES

    @classmethod
    def inside(cls, name: str | None = None) -> Placement:
        """Write to `<root>/<partition>/<name>`. Read such a table with `staging.read_table`."""
        return cls("inside", name or times.archive_name())

    @classmethod
    def beside(cls, name: str | None = None) -> Placement:
        """Write to `<root>/<name>`. This supports only one partition per root."""
        return cls("beside", name or times.archive_name())

    @classmethod
    def in_area(cls, area: str, name: str | None = None) -> Placement:
        """Write to `<area>/<root basename>/<partition>/<name>`, safe from the next staging run."""
        return cls("area", name or times.archive_name(), area)

    def __post_init__(self) -> None:
        if "/" in self.name or not self.name.endswith(paths.ARCHIVE_SUFFIX):
            raise ValueError(
                f"an archive's name must be a file name ending in .tar: {self.name}"
            )

    def folder(self, spark: SparkSession) -> Column:
        if self.kind == "area":
            area = F.lit(scratch.qualify_location(spark, self.area))
            return F.concat_ws("/", area, paths.last_segment("root"), "partition_name")
        return F.expr(
            "root" if self.kind == "beside" else "concat(root, '/', partition_name)"
        )

    def archive_path(self, spark: SparkSession) -> Column:
        return F.concat(self.folder(spark), F.lit(f"/{self.name}"))


def archive_partitions(
    roots: DataFrame,
    placement: Placement,
    *,
    hive_only: bool = False,
    on_error: scratch.OnError = "raise",
) -> DataFrame:
    """Pack each direct subfolder into its own tar; with `hive_only`, only names containing `=`."""
    return archive_from_listing(
        listing.walk(roots), placement, hive_only=hive_only, on_error=on_error
    )


def archive_from_listing(
    entries: DataFrame,
    placement: Placement,
    *,
    hive_only: bool = False,
    max_volume_bytes: int | None = None,
    on_error: scratch.OnError = "raise",
) -> DataFrame:
    """Archive partitions like `archive_partitions`, using an existing listing.

    With `max_volume_bytes`, each partition is split into self-contained tars of at most that
    payload size, numbered by `volume_no`. Files are assigned in name order and never split, so only
    a single oversized file can push a volume over the limit. In this mode, a partition without
    files produces no tar.
    """
    members = _to_archive_members(partitions.get_partition_entries(entries, hive_only))
    if max_volume_bytes is None:
        return _pack_members(members, placement, on_error)
    numbered = with_volume_numbers(
        members.filter("member_name IS NOT NULL"), max_volume_bytes
    )
    stem = F.lit(placement.name.removesuffix(paths.ARCHIVE_SUFFIX))
    name = F.format_string(f"/%s-%05d{paths.ARCHIVE_SUFFIX}", stem, "volume_no")
    archive_path = F.concat(placement.folder(entries.sparkSession), name)
    volumes = scratch.save(numbered).withColumn("archive_path", archive_path)
    return _pack_to_paths(volumes, placement, on_error)


def archive_latest(
    roots: DataFrame,
    placement: Placement,
    *,
    hive_only: bool = False,
    on_error: scratch.OnError = "raise",
) -> DataFrame:
    """Pack the latest subfolder of each root. Only that subfolder is listed recursively.

    Returns one row per root, with `status` 'archived', 'failed', 'missing_root' or 'no_partition'.
    The last two set `error` but never raise. With `hive_only`, leftover folders such as
    `_temporary` cannot be selected as the latest.
    """
    children = listing.list_children(roots).groupBy(*roots.columns)
    latest_folders = children.agg(
        partitions.latest_folder_agg(hive_only)["path"].alias("path"),
        F.expr("bool_or(is_dir IS NOT NULL) AS has_root"),
    )
    entries = listing.walk(latest_folders)
    members = _to_archive_members(
        partitions.get_partition_entries(entries.drop("has_root"), hive_only=False)
    )
    packed = _pack_members(members, placement, on_error)
    skipped = entries.filter("is_dir IS NULL").selectExpr(
        *(f"`{name}`" for name in roots.columns),
        "if(has_root, 'no_partition', 'missing_root') AS status",
        "root || if(has_root, ' has no partition to archive', ' does not exist') AS error",
    )
    status = F.expr("if(error IS NULL, 'archived', 'failed')")
    return skew.union_by_name(packed.withColumn("status", status), skipped)


def archive_folder(
    spark: SparkSession, root: str, placement: Placement | None = None
) -> str:
    """Pack the latest partition of one table folder and return the tar's location.

    Raises `FileNotFoundError` if the folder is missing and `ValueError` if it has no subfolder.
    """
    result = archive_latest(
        listing.create_roots_df(spark, root), placement or Placement.inside()
    ).first()
    if result.error:
        raise (FileNotFoundError if result.status == "missing_root" else ValueError)(
            result.error
        )
    return result.archive_path


def archive_incremental(roots: DataFrame, placement: Placement) -> DataFrame:
    """Pack only files modified after their partition's latest tar; skip unchanged partitions.

    Timestamps are compared in whole seconds, the finest precision that all file systems support.
    The manifest includes an extra `last_archived_at` column.
    """
    entries = listing.walk(roots).withColumn(
        "modified_at", times.truncate_to_seconds("modified_at")
    )
    entries = partitions.get_partition_entries(entries).filter("NOT is_dir")
    files = skew.lookup_join(
        entries, partitions.get_last_archive_times(entries), PARTITION_KEY, "left"
    )
    changed = files.filter("last_archived_at IS NULL OR modified_at > last_archived_at")
    return _pack_members(_to_archive_members(changed), placement, "raise")


def with_volume_numbers(members: DataFrame, max_payload_bytes: int) -> DataFrame:
    """Add `volume_no`, starting a new volume whenever a member does not fit in the current one.

    Each volume boundary depends on the previous one, so a single task must scan each partition
    sequentially. That task reads only the lengths; sorting and packing remain distributed.
    """
    ranked = skew.with_rank(members, PARTITION_KEY, ["member_name"])
    length_batches = ranked.groupBy(
        *PARTITION_KEY, F.expr(f"rank DIV {_LENGTHS_PER_ROW} AS run")
    ).agg(
        F.min("rank").alias("first_rank"),
        F.expr("sort_array(collect_list(struct(rank, length))).length AS lengths"),
    )
    sorted_batches = tasks.repartition_for_io(
        length_batches.drop("run"), *PARTITION_KEY
    ).sortWithinPartitions(*PARTITION_KEY, "first_rank")
    volume_numbers = tasks.map_rows(
        sorted_batches,
        partial(_assign_volume_numbers, max_payload_bytes),
        StructType.fromDDL(
            "root string, partition_name string, first bigint, numbers array<int>"
        ),
    )
    volume_numbers = volume_numbers.selectExpr(
        *PARTITION_KEY, "first", "posexplode(numbers) AS (n, volume_no)"
    )
    volume_numbers = volume_numbers.selectExpr(
        *PARTITION_KEY, "first + n AS rank", "volume_no"
    )
    return ranked.join(volume_numbers, [*PARTITION_KEY, "rank"]).drop(
        "rank", "group_size"
    )


def resume_archiving(roots: DataFrame, placement: Placement) -> DataFrame:
    """Resume an interrupted `archive_partitions` run over `column=value` folders.

    Progress is inferred from storage alone, so `placement` must produce the same tar names as the
    original run. A tar that has its final name and passes verification is not rewritten. The
    manifest covers all partitions, and `is_new` flags those packed by this call. Partial files are
    deleted if they are in the run folder, and are otherwise left under their hidden names.
    """
    spark = roots.sparkSession
    members = _to_archive_members(partitions.get_partition_entries(listing.walk(roots)))
    members = members.withColumn("archive_path", placement.archive_path(spark))
    expected_archives = members.filter("member_name IS NULL").drop(
        *packing.MEMBER_COLUMNS
    )
    verification = scratch.save(
        inspecting.verify_archives(expected_archives, "archive_path")
    )
    completed = verification.filter("status = 'ok'").drop("status")

    folders = verification.select(paths.parent("archive_path").alias("root"))
    partial_files = listing.list_children(folders).filter(_is_partial_file())
    cleanup.delete_files(partial_files, on_error="record")

    pending = skew.lookup_join(
        members, completed.select("archive_path"), ["archive_path"], "left_anti"
    )
    packed = _pack_to_paths(pending, placement, "raise").withColumn(
        "is_new", F.lit(True)
    )
    return skew.union_by_name(packed, completed.withColumn("is_new", F.lit(False)))


def _is_partial_file() -> Column:
    return F.col("path").rlike(storage.PARTIAL_FILE_PATTERN)


def _to_archive_members(entries: DataFrame) -> DataFrame:
    """Convert the output of `get_partition_entries` to the input of `pack_archives`."""
    members = entries.filter(
        (F.col("is_dir") | partitions.is_data_file()) & ~_is_partial_file()
    )
    return members.withColumn("source", paths.location()).drop("path", "is_dir")


def _pack_members(
    members: DataFrame, placement: Placement, on_error: scratch.OnError
) -> DataFrame:
    archive_path = placement.archive_path(members.sparkSession)
    return _pack_to_paths(
        members.withColumn("archive_path", archive_path), placement, on_error
    )


def _pack_to_paths(
    members: DataFrame, placement: Placement, on_error: scratch.OnError
) -> DataFrame:
    spark, new_folders = members.sparkSession, None
    if placement.area and not scratch.is_own(
        spark, scratch.qualify_location(spark, placement.area)
    ):
        folders = members.select(paths.parent("archive_path").alias("location"))
        new_folders = ownership.find_missing_folders(folders)
    size_limits = placement.segment_bytes, placement.max_bytes
    manifest = packing.pack_archives(members, on_error, *size_limits)
    if new_folders is not None:
        ownership.record(new_folders)
    return manifest


def _assign_volume_numbers(limit: int, runs: Iterator[tuple]) -> Iterator[tuple]:
    for partition_key, group in groupby(runs, itemgetter(0, 1)):
        volume_no = payload_bytes = 0
        for *_, first_rank, lengths in group:
            volume_numbers = []
            for length in lengths:
                if not volume_no or payload_bytes + length > limit:
                    volume_no, payload_bytes = volume_no + 1, 0
                payload_bytes += length
                volume_numbers.append(volume_no)
            yield *partition_key, first_rank, volume_numbers

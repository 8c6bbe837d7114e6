"""Restore offloaded partitions from the object store, using the record written by `offload`.

Only objects that contain a missing file are downloaded, using range requests. Each must still match
the checksum recorded when it was verified. Its members are then balanced across tasks by size, and
large members are also split into byte ranges. Original modification times are restored where the
storage supports it, so the files match the record and a later offload does not upload them again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.functions import paths
from lakecourier.jobs import offload
from lakecourier.operators import (
    assembling,
    cleanup,
    downloading,
    inspecting,
    objects,
    skew,
)
from lakecourier.operators.objects import OBJECT_KEY
from lakecourier.operators.partitions import PARTITION_KEY
from lakecourier.runtime import ownership, scratch, tasks
from lakecourier.sources import storage
from lakecourier.sources.http import HttpTransport, Transport

_OBJECT_COLUMNS = [*OBJECT_KEY, "checksum"]
_RECEIPT_COLUMNS = [*PARTITION_KEY, "path", "outcome", "error"]


def recall_partitions(
    requested: DataFrame,
    buckets: DataFrame,
    record_path: str,
    transport: Transport | None = None,
    range_bytes: int = downloading.RANGE_BYTES,
) -> DataFrame:
    """Restore the recorded files of each requested `root`, limited to `partition_name` if given.

    A file that was offloaded more than once is restored to its latest version. Existing files are
    never overwritten, regardless of content. Concurrent writes to these partitions are not allowed.

    Returns one row per recorded file: `root`, `partition_name`, `path`, `error` and `outcome`. The
    outcome is 'restored', 'present', 'no_bucket', 'corrupt' if the object does not match the
    record, 'failed' if the file cannot be written, or the outcome of a failed `download`. Failures
    are isolated per file, and an interrupted run can be resumed by rerunning it.
    """
    spark = requested.sparkSession
    join_keys = [name for name in PARTITION_KEY if name in requested.columns]
    recorded_files = skew.lookup_join(
        offload.read_offload_record(spark, record_path),
        requested,
        join_keys,
        "left_semi",
    )
    latest_version = F.max(F.struct("modified_at", *_OBJECT_COLUMNS, "length")).alias(
        "newest"
    )
    files = recorded_files.groupBy(*PARTITION_KEY, "path").agg(latest_version)
    files = files.select(
        *PARTITION_KEY, "path", "newest.*", paths.location().alias("location")
    )
    files = tasks.extend_rows(
        tasks.repartition_for_io(files, "location"),
        _check_file_exists,
        ["location"],
        "outcome string, error string",
    )
    files, counts = scratch.save_with_counts(files, missing="outcome IS NULL")
    skipped = files.filter("outcome IS NOT NULL").select(_RECEIPT_COLUMNS)
    if not counts["missing"]:
        return skipped

    missing = files.filter("outcome IS NULL").drop("outcome", "error")
    download_dir = scratch.new_scratch_location(spark, "recalled")
    required_objects = missing.select(_OBJECT_COLUMNS).distinct()
    tars = _fetch(
        required_objects,
        buckets,
        download_dir,
        transport or HttpTransport(),
        range_bytes,
    )
    located, counts = scratch.save_with_counts(
        _locate_members(missing, tars),
        large=f"outcome IS NULL AND length > {range_bytes}",
    )
    extracted = _extract_files(
        located.filter("outcome IS NULL"), range_bytes, bool(counts["large"])
    )
    ownership.record(extracted.filter("outcome = 'restored'"))
    cleanup.delete_scratch_folder(spark, download_dir)
    unavailable = located.filter("outcome IS NOT NULL")
    return skew.union_by_name(
        skipped,
        unavailable.select(_RECEIPT_COLUMNS),
        extracted.select(_RECEIPT_COLUMNS),
    )


def _fetch(
    required_objects: DataFrame,
    buckets: DataFrame,
    download_dir: str,
    transport: Transport,
    range_bytes: int,
) -> DataFrame:
    """Download each object to the path in `tar`; the outcome is 'fetched' if its checksum matches."""
    location = F.concat(
        F.lit(f"{download_dir}/"), F.sha2(F.concat_ws("/", *_OBJECT_COLUMNS), 256)
    )
    presigned = objects.presign(
        required_objects.withColumn("location", location), buckets, objects.GET_ONLY
    )
    downloads = downloading.download(
        presigned.drop("expires_at"), transport, range_bytes
    )
    checked = tasks.extend_rows(
        tasks.balance(downloads, "n_bytes", "location"),
        _verify_checksum,
        ["location", "n_bytes", "checksum", "outcome", "error"],
        "outcome string, error string",
        drops=["n_bytes"],
    )
    return scratch.save(checked.withColumnRenamed("location", "tar"))


def _locate_members(files: DataFrame, tars: DataFrame) -> DataFrame:
    """Add each file's `tar` and `data_offset`, or an `outcome` and `error` if it is unavailable."""
    members = inspecting.list_members(
        tars.filter("outcome = 'fetched'").select("tar"), "tar"
    )
    join_keys = ["tar", "member_name", "length"]
    members = members.filter("member_no IS NOT NULL").select(*join_keys, "data_offset")
    files = files.withColumn("member_name", paths.strip_first_segment())
    outcome = """CASE WHEN outcome IS NULL THEN 'no_bucket' WHEN outcome <> 'fetched' THEN outcome
                      WHEN data_offset IS NULL THEN 'corrupt' END"""
    error = """CASE WHEN outcome IS NULL THEN 'the bucket is unknown'
                    WHEN data_offset IS NULL THEN coalesce(error, 'the object lacks this file') END"""
    located = skew.lookup_join(
        skew.lookup_join(files, tars, _OBJECT_COLUMNS, "left"),
        members,
        join_keys,
        "left",
    )
    return located.withColumns({"outcome": F.expr(outcome), "error": F.expr(error)})


def _extract_files(
    files: DataFrame, range_bytes: int, has_large_files: bool
) -> DataFrame:
    result_schema = "outcome string, error string"
    small_files = tasks.balance(
        files.filter(F.col("length") <= range_bytes), "length", "location"
    )
    input_columns = ["location", "modified_at", "tar", "data_offset", "length"]
    small_results = tasks.extend_rows(small_files, _write, input_columns, result_schema)
    if not has_large_files:
        return scratch.save(small_results)
    large_files = files.filter(F.col("length") > range_bytes)
    segments = large_files.selectExpr(
        "location", "0L AS offset", "length AS end", "tar", "data_offset"
    )
    large_files = large_files.withColumns(
        {"n_bytes": F.col("length"), "range_bytes": F.lit(range_bytes)}
    )
    assembled = assembling.assemble_files(large_files, segments, _read_member)
    large_results = tasks.extend_rows(
        assembled, _restore_mtime, ["location", "modified_at", "error"], result_schema
    )
    return scratch.save(skew.union_by_name(small_results, large_results))


def _check_file_exists(location: str) -> tuple:
    try:
        return "present" if storage.stat(location) else None, None
    except OSError as error:
        return "failed", f"{location}: {error}"


def _verify_checksum(
    location: str, n_bytes: int, checksum: str, outcome: str, error: str | None
) -> tuple:
    """Verify the MD5 in one sequential read, bounded by the single PUT that stored the object."""
    if outcome != "fetched":
        return outcome, error
    md5 = hashlib.md5(usedforsecurity=False)
    for chunk in _read_member(0, n_bytes, location, 0):
        md5.update(chunk)
    if md5.hexdigest() != checksum:
        return "corrupt", "the object's checksum is not the recorded one"
    return outcome, None


def _read_member(low: int, high: int, tar: str, data_offset: int) -> Iterator[bytes]:
    with storage.open_file(tar) as source:
        yield from storage.read_range(source, data_offset + low, high - low)


def _write(
    location: str, modified_us: int, tar: str, data_offset: int, length: int
) -> tuple:
    try:
        if entry := storage.stat(location):
            # A matching size and mtime mean that an earlier task attempt restored the file.
            matches_record = (entry.length, entry.modified_us) == (length, modified_us)
            return "restored" if matches_record else "present", None
        with storage.write_atomically(location) as out:
            for chunk in _read_member(0, length, tar, data_offset):
                out.write(chunk)
    except OSError as error:
        return "failed", f"{location}: {error}"
    return _restore_mtime(location, modified_us, None)


def _restore_mtime(location: str, modified_us: int, error: str | None) -> tuple:
    try:
        if not error and storage.mounted_path(location) is not None:
            storage.set_modified_time(location, modified_us)
    except OSError as exc:
        error = f"{location}: {exc}"
    return "failed" if error else "restored", error

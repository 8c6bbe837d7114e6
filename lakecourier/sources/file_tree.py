"""Write DataFrame rows as files and folders, and compute file digests."""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.functions import paths
from lakecourier.runtime import ownership, scratch, tasks
from lakecourier.sources import storage


def write_files(entries: DataFrame) -> None:
    """Write each row to its `location`: a folder if `is_dir`, otherwise a file with `content`.

    An optional `modified_at` column sets modification times. Folder times are set in a second
    stage, because creating an entry updates its parent folder's time. The files and any newly
    created folders are recorded as owned by this run, provided their locations include a scheme.
    """
    outside_run_expr = ownership.is_outside_run_folder(entries.sparkSession, "location")
    is_external = F.expr(f"{outside_run_expr} AND location RLIKE '^[^/]+:/'")
    external_entries = entries.filter(is_external).select("location", "is_dir")
    folder_col = F.when(F.col("is_dir"), F.col("location")).otherwise(
        paths.parent("location")
    )
    folders = external_entries.select(folder_col.alias("location"))
    new_folders = (
        None if external_entries.isEmpty() else ownership.find_missing_folders(folders)
    )
    has_modified_at = "modified_at" in entries.columns
    rows = entries.select(
        "location",
        "is_dir",
        "content",
        (
            "modified_at"
            if has_modified_at
            else F.lit(None).cast("timestamp").alias("modified_at")
        ),
    )
    write_entry = partial(_write, new_folders is not None)
    written = tasks.extend_rows(
        tasks.repartition_for_io(rows, "location"),
        write_entry,
        rows.columns,
        ownership.STATE_SCHEMA,
        drops=["content"],
    )
    if new_folders is not None:
        written = scratch.save(written)
        ownership.record_states(written.filter(is_external).filter("NOT is_dir"))
    if has_modified_at:
        set_modification_times(written.filter("is_dir"))
    elif new_folders is None:
        tasks.run(written)
    if new_folders is not None:
        ownership.record(new_folders)


def set_modification_times(entries: DataFrame) -> None:
    """Set the modification time of each `location` to `modified_at`, skipping nulls."""
    rows = tasks.repartition_for_io(
        entries.select("location", "modified_at"), "location"
    )
    tasks.run(tasks.extend_rows(rows, _touch, rows.columns, "ok boolean"))


def with_file_digest(df: DataFrame, location: str) -> DataFrame:
    """Add `file_bytes` and `sha256` for the file in column `location`, or nulls if it is missing."""
    return tasks.extend_rows(
        tasks.repartition_for_io(df, location),
        digest,
        [location],
        "file_bytes bigint, sha256 string",
    )


def digest(location: str | None) -> tuple[int | None, str | None]:
    """Return a file's size and SHA-256 digest, or (None, None) if it is missing."""
    if location is None:
        return None, None
    try:
        source = storage.open_file(location)
    except OSError:
        if storage.file_length(location) is None:
            return None, None
        raise
    hasher, size = hashlib.sha256(), 0
    with source:
        for chunk in iter(partial(source.read, storage.COPY_BUFFER_BYTES), b""):
            hasher.update(chunk)
            size += len(chunk)
    return size, hasher.hexdigest()


def _write(
    is_traced: bool,
    location: str,
    is_dir: bool,
    content: bytes | None,
    modified_us: int | None,
) -> tuple:
    """Create a file or folder and return its state.

    A file's state is only read if the ledger needs it. A folder's state carries the modification
    time to apply later.
    """
    if is_dir:
        storage.make_folder(location)
        return True, 0, modified_us
    with storage.create_file(location) as out:
        out.write(content or b"")
    _touch(location, modified_us)
    return ownership.state_of(location) if is_traced else (False, None, None)


def _touch(location: str, modified_us: int | None) -> tuple:
    if modified_us is not None:
        storage.set_modified_time(location, modified_us)
    return (True,)

"""Overwrite a folder in an object store, which has no real directories or renames.

All new objects are written before the old ones are removed. This is not atomic, so it suits staging
folders with no concurrent readers. Tables with readers are published through `versions`.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.functions import paths
from lakecourier.operators import cleanup
from lakecourier.runtime import ownership, scratch, tasks
from lakecourier.sources import listing, storage


def copy_objects(files: DataFrame, target: str) -> DataFrame:
    """Copy each file to its relative `path` under `target`, and return those paths."""
    sources = files.select("path", "length", paths.location().alias("source"))
    balanced = tasks.balance(sources, "length", "path")
    results = tasks.extend_rows(
        balanced, partial(_copy_object, target), ["path", "source"], "error string"
    )
    return scratch.save_results(results, "storing", "raise").select("path")


def remove_stale_objects(new_objects: DataFrame, target: str) -> str | None:
    """Remove every object under `target` except the `path`s this run wrote, given in `new_objects`.

    Returns the backup location of the old objects, or None if none were backed up.
    """
    ownership.record(
        new_objects.select(F.concat(F.lit(f"{target}/"), "path").alias("location"))
    )
    existing = listing.list_files(
        listing.create_roots_df(new_objects.sparkSession, target)
    ).filter("NOT is_dir")
    results = delete_or_back_up_files(
        existing.join(new_objects, "path", "left_anti"), "raise"
    )
    return results.agg(F.max("kept_at")).first()[0]


def delete_or_back_up_files(
    files: DataFrame, on_error: scratch.OnError, is_marked: bool = False
) -> DataFrame:
    """Delete the files this run created, and move the rest to a backup folder next to their table.

    Adds `error` and `kept_at`, the table's backup folder. See `cleanup.unlink` for `is_marked`.
    """
    back_up = partial(
        _back_up_object, f"{storage.REPLACED_FOLDER}/old-{uuid.uuid4().hex[:12]}"
    )
    input_cols = ["root", "path", "is_deleted"]
    output_schema = "kept_at string, error string"
    results = tasks.extend_rows(
        cleanup.unlink(files, is_marked), back_up, input_cols, output_schema
    )
    return scratch.save_results(results, "replacing", on_error)


def _copy_object(target: str, path: str, source: str) -> tuple:
    try:
        storage.copy(source, f"{target}/{path}")
    except OSError as error:
        return (f"{target}/{path}: {error}",)
    return (None,)


def _back_up_object(shelf: str, root: str, path: str, is_deleted: bool) -> tuple:
    if is_deleted:
        return None, None
    location = f"{root}/{path}"
    backup_root = f"{storage.parent_of(root)}/{shelf}/{storage.name_of(root)}"
    try:
        if storage.file_length(location) is not None:
            storage.make_folder(storage.parent_of(f"{backup_root}/{path}"))
            storage.move(location, f"{backup_root}/{path}")
    except OSError as error:
        return None, f"{location}: {error}"
    return backup_root, None

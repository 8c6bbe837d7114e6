"""Delete staged files and entire table folders.

Only entries created by this run are deleted, regardless of location; see `ownership`. Any other
entry is left in place and reported as a failure; `plans.cleanup` lists what would need deleting in
that case. Results have one row per entry targeted for deletion, with `is_deleted` and `error`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecourier.functions import paths
from lakecourier.runtime import ownership, scratch, tasks
from lakecourier.sources import listing, storage

_DELETE_RESULT_SCHEMA = "is_deleted boolean, error string"


def prune_staging(
    roots: DataFrame,
    keep_nested_archives: bool = False,
    on_error: scratch.OnError = "raise",
) -> DataFrame:
    """Empty each root except for its direct children named `*.tar`. Missing roots are ignored.

    Tars inside partitions are deleted too, unless `keep_nested_archives` is set, which preserves
    them and their parent folders.
    """
    return prune_from_listing(listing.walk(roots), keep_nested_archives, on_error)


def prune_from_listing(
    entries: DataFrame,
    keep_nested_archives: bool = False,
    on_error: scratch.OnError = "raise",
) -> DataFrame:
    """Prune like `prune_staging`, using an existing listing. Files added since then are kept."""
    prunable = entries.filter("path <> ''").filter(is_prunable(keep_nested_archives))
    return save_removal_results(
        remove_empty_folders(unlink(prunable)), "pruning", on_error
    )


def is_prunable(keep_nested_archives: bool) -> Column:
    """Return a predicate for entries that pruning deletes. Folders are deleted only once empty."""
    prunable = ~paths.is_archive("substring_index(path, '/', 1)")
    return (
        prunable & (F.col("is_dir") | ~paths.is_archive())
        if keep_nested_archives
        else prunable
    )


def drop_datasets(roots: DataFrame, on_error: scratch.OnError = "raise") -> DataFrame:
    """Delete each root recursively. A missing root produces no rows.

    A root outside the run folder is only emptied. Its own row then has `is_deleted` set to false,
    with no error.
    """
    is_external = F.expr(ownership.is_outside_run_folder(roots.sparkSession, "root"))
    return save_removal_results(
        _delete_owned_entries(roots, ~is_external), "dropping", on_error
    )


def delete_owned_backups(backup_roots: DataFrame) -> DataFrame:
    """Delete the entries owned by this run from its backup folders."""
    return save_removal_results(
        _delete_owned_entries(backup_roots, F.lit(True)), "dropping", "record"
    )


def delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder inside the run folder, in parallel at depth two, without saving results."""
    if not scratch.is_own(spark, folder):
        raise storage.NotOwnedError(f"{folder} is not in the run folder")
    if storage.stat(folder):
        children = listing.list_children(listing.create_roots_df(spark, folder)).filter(
            "path <> ''"
        )
        subfolders = children.filter("is_dir").select(paths.location().alias("root"))
        entries = (
            listing.list_children(subfolders)
            .filter("path <> ''")
            .union(children.filter("NOT is_dir"))
        )
        repartitioned = tasks.repartition_for_io(entries, "root", "path")
        input_cols = ["root", "path", "is_dir"]
        tasks.run(
            tasks.extend_rows(
                repartitioned,
                partial(_delete_scratch_entry, folder),
                input_cols,
                _DELETE_RESULT_SCHEMA,
            )
        )
        storage.delete_temp(folder)


def delete_files(entries: DataFrame, on_error: scratch.OnError = "raise") -> DataFrame:
    """Delete the files in a listing, leaving its folders in place."""
    return scratch.save_results(
        unlink(entries.filter("NOT is_dir")), "deleting", on_error
    )


def summarize_cleanup(roots: DataFrame, results: DataFrame) -> DataFrame:
    """Summarize, per root, what a cleanup deleted and what remains according to a new listing."""
    columns = ("root", "path", "is_dir", "length")
    deleted = results.filter("is_deleted").select(
        *columns, F.lit(True).alias("is_gone")
    )
    remaining = listing.walk(roots.select("root")).select(*columns, F.lit(False))
    entries_by_root = deleted.union(remaining).groupBy("root")
    return entries_by_root.agg(
        F.expr("count_if(is_gone AND NOT is_dir) AS n_deleted"),
        F.expr("sum(if(is_gone, length, 0)) AS deleted_bytes"),
        F.expr("count_if(NOT is_gone AND NOT is_dir) AS n_files_left"),
        F.expr("sum(if(is_gone, 0, coalesce(length, 0))) AS bytes_left"),
        F.expr("count_if(NOT is_gone AND is_dir AND path <> '') AS n_folders_left"),
        F.expr("count_if(is_gone AND path = '') > 0 AS is_dropped"),
        F.expr("count_if(NOT is_gone AND is_dir AND path = '') > 0 AS still_exists"),
    )


def remove_empty_folders(
    entries: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Add a stage that removes empty folders, deepest first, after a stage that removed the files.

    The shuffle acts as a barrier, so all files are processed first. File rows pass through, evenly
    distributed.
    """
    shuffle_key = F.when(F.col("is_dir"), paths.first_segment()).otherwise(
        F.col("path")
    )
    sorted_entries = tasks.repartition_for_io(
        entries, "root", shuffle_key
    ).sortWithinPartitions(F.desc("path"))
    return _remove_folders(sorted_entries, F.expr("is_dir AND path <> ''") & condition)


def unlink(entries: DataFrame, is_marked: bool = False) -> DataFrame:
    """Add a stage that deletes the listed files owned by this run. Folder rows pass through.

    Set `is_marked` if the entries come from `ownership.mark`, to avoid reading the ledger again.
    """
    delete_fn = partial(_delete_file, scratch.get_run_folder(entries.sparkSession))
    repartitioned = tasks.repartition_for_io(
        entries if is_marked else ownership.mark(entries), "root", "path"
    )
    input_cols = ["_location", "is_recorded", "is_dir", "length", "modified_at"]
    with_location = repartitioned.withColumn("_location", paths.location())
    return tasks.extend_rows(
        with_location, delete_fn, input_cols, _DELETE_RESULT_SCHEMA, drops=["_location"]
    )


def save_removal_results(
    results: DataFrame, step: str, on_error: scratch.OnError
) -> DataFrame:
    """Materialize the removal stages and record the deleted folders in the ownership ledger."""
    is_deleted_folder = "is_dir AND is_deleted AND is_recorded"
    saved, counts = scratch.save_with_counts(
        results, failed="error IS NOT NULL", gone=is_deleted_folder
    )
    if counts["gone"]:
        ownership.record_deletions(
            saved.filter(is_deleted_folder).select(paths.location().alias("location"))
        )
    saved = saved.drop("is_recorded")
    scratch.check_failures(saved, counts["failed"], step, on_error)
    return saved


def _delete_owned_entries(roots: DataFrame, include_root: Column) -> DataFrame:
    emptied = remove_empty_folders(
        unlink(listing.walk(roots).filter("is_dir IS NOT NULL"))
    )
    return _remove_folders(
        tasks.repartition_for_io(emptied, "root", "path"),
        F.expr("path = ''") & include_root,
    )


def _remove_folders(entries: DataFrame, condition: Column) -> DataFrame:
    delete_fn = partial(_delete_folder, scratch.get_run_folder(entries.sparkSession))
    with_location = entries.withColumn("_location", F.when(condition, paths.location()))
    input_cols = ["_location", "is_recorded", "is_deleted", "error"]
    return tasks.extend_rows(
        with_location, delete_fn, input_cols, _DELETE_RESULT_SCHEMA, drops=["_location"]
    )


def _delete_file(
    run_folder: str, location: str, is_recorded: bool, *listed: bool | int
) -> tuple:
    """Delete a file if this run owns it.

    `listed` holds `is_dir`, `length` and `modified_at` from the listing. A recorded file that has
    changed since then is no longer considered owned.
    """
    if listed[0]:
        return False, None
    try:
        if is_recorded and (current_stat := storage.stat(location)):
            is_recorded = current_stat[1:] == listed
        storage.remove_file(
            location, storage.parent_of(location) if is_recorded else run_folder
        )
    except OSError as error:
        return False, str(error)
    return True, None


def _delete_folder(
    run_folder: str,
    location: str | None,
    is_recorded: bool,
    is_deleted: bool,
    error: str | None,
) -> tuple:
    if location is None or is_deleted or error:
        return is_deleted, error
    own_folder = storage.parent_of(location) if is_recorded else run_folder
    try:
        # Object store folders are implicit: they exist only while objects share their prefix.
        if not storage.supports_folder_rename(location) and not storage.is_within(
            location, own_folder
        ):
            return storage.stat(location) is None, None
        return storage.remove_if_empty(location, own_folder), None
    except OSError as exc:
        return False, str(exc)


def _delete_scratch_entry(own_folder: str, root: str, path: str, is_dir: bool) -> tuple:
    """Delete a scratch file or folder. Symlinks are treated as files and never followed."""
    if is_dir:
        storage.delete_temp(f"{root}/{path}")
    else:
        storage.remove_file(f"{root}/{path}", own_folder)
    return True, None

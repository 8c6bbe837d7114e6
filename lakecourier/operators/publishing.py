"""Publish staged partition folders, of any file format, by moving them into their target tables.

Multi-table functions take a DataFrame of `root` (the staging folder) and `target_root`. Only direct
child folders with `=` in their name are published. Tars and their parent folders stay in staging.
Each file is always in exactly one location, so an interrupted run can be completed by rerunning it.
Concurrent publishers to the same target are not supported. On object stores a move is a copy
followed by a delete, and `intents` provides the same recovery guarantee.

Partitions that will replace existing data are first moved to a temp folder inside their staging
folder. A restart picks them up from there, and the next staging run deletes them along with the
rest of staging. Object stores cannot swap folders, so data there is replaced through `versions`,
which also handles every change to a table that is already versioned.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecourier.functions import paths
from lakecourier.operators import (
    cleanup,
    intents,
    partitions,
    skew,
    staging,
    swapping,
    versions,
)
from lakecourier.operators.partitions import is_partition_entry
from lakecourier.runtime import ownership, scratch, tasks
from lakecourier.sources import listing, manifests, storage

PublishMode = Literal["append", "overwrite", "replace"]

# Subfolder of the staging folder that holds partitions about to replace existing data.
PUBLISH_TEMP_FOLDER = "_publishing"

_PAIR_KEY = ["root", "target_root"]
_RESULT_COLUMNS = (*_PAIR_KEY, "path", "is_dir", "destination", "error")
_FOLDER_KEY = [*_PAIR_KEY, "into", "partition_name"]


class _MoveResults(NamedTuple):
    """Per-move results, the failure count, and any entries that need a versioned publish instead."""

    receipts: DataFrame
    n_failed: int
    versioned: DataFrame | None


def append_partitions(
    pairs: DataFrame, on_error: scratch.OnError = "raise"
) -> DataFrame:
    """Append staged partitions to their targets, creating any target that does not exist.

    Partitions already in the target are merged, and files are renamed on a name collision.
    Returns one row per move, with its `destination` and `error`.

    File-level rows are only created for partitions that need merging or are too large for one
    task to scan for tars. Every other partition takes one row and one rename.
    """
    # Materialize the listing before any move so a retried task still reports what it renamed.
    children = scratch.save(
        listing.list_children(pairs.select(_PAIR_KEY)).filter(_should_append())
    )
    folders = children.selectExpr(
        *_PAIR_KEY,
        "target_root AS into",
        "path AS partition_name",
        "boolean(NULL) AS has_tar",
    )
    return _finish_append(
        *_check_move_results(_move_folders(folders, _walk_folders), on_error), on_error
    )


def append_from_listing(
    entries: DataFrame, on_error: scratch.OnError = "raise"
) -> DataFrame:
    """Append like `append_partitions`, using an existing `listing.walk` of the pairs."""
    entries = entries.filter(_should_append()).withColumn("into", F.col("target_root"))
    return _finish_append(*_move_partitions(entries, on_error), on_error)


def _should_append() -> Column:
    return F.expr("path = ''") | is_partition_entry()


def _finish_append(
    moves: DataFrame, versioned: DataFrame | None, on_error: scratch.OnError
) -> DataFrame:
    if versioned is None:
        return moves
    version_results = _publish_versions(versioned, "append", on_error)
    return moves.union(
        version_results.selectExpr(*_PAIR_KEY, "''", "true", "target_root", "error")
    )


def overwrite_tables(
    pairs: DataFrame, on_error: scratch.OnError = "raise", skip_published: bool = True
) -> DataFrame:
    """Overwrite each target table in full with its staged partitions.

    Returns one row per pair, whose `status` is 'replaced', 'failed' with an `error`, or 'refused'
    if nothing was staged. Targets that are not replaced are left unchanged.

    A partition containing only tars is left over from an earlier publish. With `skip_published`
    it is not treated as staged, which prevents a rerun from emptying the table.
    """
    return overwrite_from_listing(listing.walk(pairs), on_error, skip_published)


def overwrite_from_listing(
    entries: DataFrame, on_error: scratch.OnError = "raise", skip_published: bool = True
) -> DataFrame:
    """Overwrite like `overwrite_tables`, using an existing `listing.walk` of the pairs."""
    is_temp_partition = (
        rf"is_dir AND path RLIKE r'^{PUBLISH_TEMP_FOLDER}/[^/]*=[^/]*\z'"
    )
    moves, versioned = _move_to_temp_folder(entries, on_error, skip_published)
    if versioned is not None:
        version_results = _publish_versions(versioned, "overwrite", on_error)
        entries = skew.lookup_join(
            entries, version_results.select(_PAIR_KEY), _PAIR_KEY, "left_anti"
        )
    entry_statuses = skew.union_by_name(
        entries.selectExpr("root", "target_root", f"{is_temp_partition} AS is_staged"),
        moves.selectExpr("root", "target_root", "true AS is_staged", "error"),
    )
    tables = entry_statuses.groupBy("root", "target_root").agg(
        F.expr("bool_or(is_staged) AS is_staged"), F.expr("min(error) AS move_error")
    )
    swaps = tables.withColumns(
        {
            "path": F.expr("if(is_staged AND move_error IS NULL, '', NULL)"),
            "incoming": F.expr(f"concat(root, '/{PUBLISH_TEMP_FOLDER}')"),
        }
    )
    swap_results = swapping.swap_folders(swaps, on_error).selectExpr(
        "root",
        "target_root",
        """CASE WHEN coalesce(move_error, error) IS NOT NULL THEN 'failed'
                WHEN is_staged THEN 'replaced' ELSE 'refused' END AS status""",
        "kept_at",
        "coalesce(move_error, error) AS error",
    )
    return (
        swap_results if versioned is None else swap_results.unionByName(version_results)
    )


def replace_partitions(pairs: DataFrame) -> DataFrame:
    """Overwrite only the target partitions that are staged (dynamic partition overwrite).

    Returns one row per partition, identified by `path`. As in `overwrite_tables`, partitions
    containing only tars are skipped.
    """
    _, versioned = _move_to_temp_folder(
        listing.walk(pairs), "raise", skip_published=True
    )
    temp_pairs = pairs.selectExpr(
        f"concat(root, '/{PUBLISH_TEMP_FOLDER}') AS root", "target_root"
    )
    swaps = listing.list_partitions(temp_pairs).selectExpr(
        "target_root",
        "partition_name AS path",
        "concat(root, '/', partition_name) AS incoming",
    )
    swap_results = swapping.swap_folders(scratch.save(swaps))
    temp_folders = pairs.selectExpr("root", f"'{PUBLISH_TEMP_FOLDER}' AS path")
    cleanup.prune_from_listing(
        listing.walk(temp_folders).filter("is_dir"), on_error="record"
    )
    if versioned is None:
        return swap_results.drop("incoming")
    staged = versioned.filter(partitions.is_data_file()).withColumn(
        "path", paths.first_segment()
    )
    version_results = _publish_versions(versioned, "replace", "raise")
    version_results = (
        staged.select(*_PAIR_KEY, "path").distinct().join(version_results, _PAIR_KEY)
    )
    return swap_results.drop("incoming").unionByName(
        version_results.drop("root", "status")
    )


def publish_table(
    spark: SparkSession,
    staging_root: str,
    target_root: str,
    mode: PublishMode = "append",
    allow_empty: bool = False,
) -> DataFrame:
    """Publish one table by moving its staged partitions, and return the results.

    Overwriting with nothing staged would empty the table, so it raises unless `allow_empty` is set.
    """
    source, target = require_non_overlapping(spark, staging_root, target_root)
    if storage.stat(source) is None:
        raise FileNotFoundError(f"staging folder {source} does not exist")
    pair = tasks.create_config_df(
        spark, "root string, target_root string", [(source, target)]
    )
    if mode != "overwrite":
        return {"append": append_partitions, "replace": replace_partitions}[mode](pair)
    if not storage.supports_folder_rename(target) or manifests.is_versioned(target):
        results = _publish_versions(listing.walk(pair), mode, "raise", allow_empty)
    else:
        results = overwrite_tables(pair)
    if results.first().status != "refused":
        return results
    if not allow_empty:
        raise ValueError(f"nothing is staged in {source}, so {target} is left as it is")
    with scratch.work_folder(target) as empty_folder:
        storage.make_folder(empty_folder)
        backup_location = F.lit(swapping.swap_table(spark, empty_folder, target)).cast(
            "string"
        )
    return results.withColumns(
        {"status": F.lit("replaced"), "kept_at": backup_location}
    )


def require_non_overlapping(
    spark: SparkSession, staging_root: str, target_root: str
) -> tuple[str, str]:
    """Return the fully qualified staging and target locations, raising if one contains the other."""
    source = scratch.qualify_location(spark, staging_root)
    target = scratch.qualify_location(spark, target_root)
    if storage.overlap(source, target):
        raise ValueError(f"staging folder {source} and target {target} overlap")
    return source, target


def publish_across_filesystems(
    spark: SparkSession,
    staging_root: str,
    target_root: str,
    schema: StructType,
    partition_by: Sequence[str],
    mode: PublishMode = "append",
) -> DataFrame:
    """Publish a Parquet table across filesystems by first writing a copy next to the target.

    The staged files are left in place, so appending is not idempotent: a rerun duplicates every row.
    """
    source = scratch.qualify_location(spark, staging_root)
    target = scratch.qualify_location(spark, target_root)
    if storage.stat(source) is None:
        raise FileNotFoundError(f"staging folder {source} does not exist")
    with scratch.work_folder(target) as temp_folder:
        staging.write_partitioned(
            staging.read_table(spark, source, schema), temp_folder, partition_by
        )
        ownership.record_tree(spark, temp_folder)
        return publish_table(spark, temp_folder, target, mode)


def _publish_versions(
    entries: DataFrame,
    mode: PublishMode,
    on_error: scratch.OnError,
    allow_empty: bool = False,
) -> DataFrame:
    """Commit a new version of each table, and only then vacuum the files it supersedes."""
    tables = versions.publish(entries.withColumn("mode", F.lit(mode)), allow_empty)
    is_current = "error IS NULL AND (has_data OR version IS NOT NULL)"
    tables = tables.selectExpr(*_PAIR_KEY, f"{is_current} AS is_current", "error")
    if mode == "append":
        tables = tables.selectExpr(
            "*", "string(NULL) AS kept_at", "string(NULL) AS why"
        )
    else:
        current_tables = tables.filter("is_current").selectExpr("target_root AS root")
        vacuumed = versions.vacuum_tables(current_tables, "record").groupBy(
            F.col("root").alias("target_root")
        )
        vacuumed = vacuumed.agg(
            F.max("kept_at").alias("kept_at"), F.min("error").alias("why")
        )
        tables = tables.join(vacuumed, "target_root", "left")
    status = "if(is_current, 'replaced', nvl2(error, 'failed', 'refused')) AS status"
    results = tables.selectExpr(
        *_PAIR_KEY, status, "kept_at", "coalesce(error, why) AS error"
    )
    return scratch.save_results(results, "publishing", on_error)


def _move_to_temp_folder(
    entries: DataFrame, on_error: scratch.OnError, skip_published: bool
) -> tuple[DataFrame, DataFrame | None]:
    entries = entries.filter(is_partition_entry()).withColumn(
        "into", F.expr(f"root || '/{PUBLISH_TEMP_FOLDER}'")
    )
    if not ownership.has_ledger(entries.sparkSession):
        return _move_partitions(entries, on_error, skip_published)
    new_folders = ownership.find_missing_folders(entries.selectExpr("into AS location"))
    moves = _move_partitions(entries, on_error, skip_published)
    ownership.record(new_folders)
    return moves


def _move_partitions(
    entries: DataFrame, on_error: scratch.OnError, skip_published: bool = False
) -> tuple[DataFrame, DataFrame | None]:
    """Move the listed partitions to the folders given by the `into` column.

    Each partition is moved with a single rename where that is safe, and merged otherwise.
    Returns the move results and any entries that need a versioned publish instead.
    """
    return _check_move_results(_move_from_listing(entries, skip_published), on_error)


def _check_move_results(
    moves: _MoveResults, on_error: scratch.OnError
) -> tuple[DataFrame, DataFrame | None]:
    scratch.check_failures(moves.receipts, moves.n_failed, "publishing", on_error)
    return moves.receipts, moves.versioned


def _move_from_listing(
    entries: DataFrame, skip_published: bool = False
) -> _MoveResults:
    entries = entries.withColumn("partition_name", paths.first_segment())
    folders = entries.groupBy(*_FOLDER_KEY).agg(
        F.bool_or(_is_tar()).alias("has_tar"),
        F.bool_or(partitions.is_data_file()).alias("has_data"),
    )
    if skip_published:
        folders = folders.filter("has_data OR NOT has_tar")
    return _move_folders(
        folders,
        lambda subset: skew.lookup_join(entries, subset, _FOLDER_KEY, "left_semi"),
    )


def _is_tar() -> Column:
    return ~F.col("is_dir") & paths.is_archive()


def _walk_folders(folders: DataFrame) -> DataFrame:
    """Recursively list the given partitions. Rows for the staging folder itself are not expanded."""
    start_paths = folders.select(*_FOLDER_KEY, "path")
    root_rows = start_paths.filter("path = ''").withColumn("is_dir", F.lit(True))
    partition_entries = listing.walk(start_paths.filter("path <> ''")).filter(
        "is_dir IS NOT NULL"
    )
    return partition_entries.unionByName(root_rows, allowMissingColumns=True)


def _move_folders(
    folders: DataFrame, get_entries: Callable[[DataFrame], DataFrame]
) -> _MoveResults:
    """Rename partitions where possible, and process the rest using the listing from `get_entries`.

    If `has_tar` is null and its value is needed, the rename task scans the partition for tars.
    """
    spark = folders.sparkSession
    folders = tasks.extend_rows(
        tasks.repartition_for_io(
            folders, "into", "partition_name"
        ).sortWithinPartitions("root"),
        partial(_move_folder, scratch.get_run_folder(spark), listing.WALK_BUDGET),
        [*_FOLDER_KEY, "has_tar"],
        "next_step string, destination string, error string",
    ).selectExpr("*", "partition_name AS path", "true AS is_dir")
    # True if a move may put this run's entries where only the ledger can track their ownership.
    needs_tracking = ownership.is_outside_run_folder(spark, "into")
    if not ownership.has_ledger(spark):
        needs_tracking += f" AND NOT {ownership.is_outside_run_folder(spark, 'root')}"
    conditions = {
        "failed": "error IS NOT NULL",
        "renamed": f"destination IS NOT NULL AND path <> '' AND {needs_tracking}",
        "versioned": "next_step = 'version'",
        "merged": "next_step IN ('merge', 'copy')",
        "copied": "next_step = 'copy'",
        "large": "next_step = 'walk'",
        "traced": needs_tracking,
    }
    folders, counts = scratch.save_with_counts(folders, **conditions)
    subsets = {
        name: folders.filter(condition) for name, condition in conditions.items()
    }
    if counts["renamed"]:
        source = paths.location().alias("source")
        ownership.record_moves(
            subsets["renamed"].select(source, F.col("destination").alias("root"))
        )

    results = folders.filter("next_step IS NULL").select(*_RESULT_COLUMNS)
    n_failed = counts["failed"]
    if counts["merged"]:
        entries_to_merge = get_entries(subsets["merged"]).filter(~_is_tar())
        merged, n_merge_failed = _merge(
            entries_to_merge, bool(counts["copied"]), bool(counts["traced"])
        )
        results = results.union(merged)
        n_failed = n_failed + n_merge_failed
    if counts["large"]:
        large_results = _move_from_listing(get_entries(subsets["large"]))
        results = results.union(large_results.receipts)
        n_failed = n_failed + large_results.n_failed
    versioned = get_entries(subsets["versioned"]) if counts["versioned"] else None
    return _MoveResults(results, n_failed, versioned)


def _merge(
    entries: DataFrame, use_copy: bool, needs_tracking: bool
) -> tuple[DataFrame, int]:
    """Move files individually, in parallel across tasks. Return the results and the failure count.

    Moves with the same destination run in the same task in a deterministic order, so they cannot
    overwrite each other.
    """
    spark = entries.sparkSession
    entries = ownership.mark(entries)
    if needs_tracking:
        target_folders = entries.filter("is_dir").select(
            paths.location("into").alias("location")
        )
        new_folders = ownership.find_missing_folders(target_folders)
    if use_copy:
        entries, journal = intents.record_move_intents(entries)
    else:
        entries = entries.selectExpr(
            "*", "string(NULL) AS intended", "false AS is_copied"
        )
    stat_columns = ["is_dir", "length", "modified_at"]
    moved = tasks.extend_rows(
        tasks.repartition_for_io(entries, "into", "path").sortWithinPartitions(
            "path", "root"
        ),
        partial(_move_entry, scratch.get_run_folder(spark), uuid.uuid4().hex),
        ["root", "into", "path", *stat_columns, "is_recorded", "intended", "is_copied"],
        "destination string, is_own boolean, error string",
        drops=["into", "partition_name", "intended", "is_copied"],
    ).withColumn("is_deleted", F.lit(False))
    pruned = cleanup.remove_empty_folders(moved, F.col("is_own"))
    is_tracked_deletion = "is_deleted AND is_recorded"
    merged, counts = scratch.save_with_counts(
        pruned, failed="error IS NOT NULL", gone=is_tracked_deletion
    )

    if use_copy:
        failed_roots = merged.filter("error IS NOT NULL").select("root").distinct()
        intents.close(skew.lookup_join(journal, failed_roots, ["root"], "left_anti"))
    if counts["gone"]:
        ownership.record_deletions(
            merged.filter(is_tracked_deletion).select(
                paths.location().alias("location")
            )
        )
    if needs_tracking:
        owned_files = merged.filter("is_own AND NOT is_dir").select("destination")
        ownership.record(new_folders.union(owned_files))
    return merged.select(*_RESULT_COLUMNS), counts["failed"]


def _move_folder(
    run_folder: str,
    budget: int,
    root: str,
    target_root: str,
    into: str,
    name: str,
    has_tar: bool | None,
) -> tuple:
    """Rename a partition folder, or return its next step: 'merge', 'copy', 'version' or 'walk'.

    An empty `name` denotes the staging folder itself, in which case only the target is created.
    """
    source = f"{root}/{name}"
    destination = f"{into}/{name}"
    try:
        if storage.overlap(root, target_root):
            raise OSError(f"the staging folder and the target {target_root} overlap")
        storage.check_move(root, target_root, run_folder)
        if not name and not storage.stat(root):
            raise FileNotFoundError("the staging folder is missing")
        cannot_swap = into != target_root and not storage.supports_folder_rename(
            target_root
        )
        if cannot_swap or manifests.is_versioned(target_root):
            return "version", None, None
        storage.make_folder(into)
        if not name:
            return None, into, None
        if not storage.supports_folder_rename(root):
            return "copy", None, None
        if not has_tar and not storage.stat(destination):
            if has_tar is None and (has_tar := _contains_tar(source, budget)) is None:
                return "walk", None, None
            if not has_tar:
                with suppress(FileNotFoundError):
                    storage.move(source, destination)
        is_moved = storage.stat(destination) and not storage.stat(source)
        return (None, destination, None) if is_moved else ("merge", None, None)
    except OSError as error:
        return None, None, f"{source}: {error}"


def _contains_tar(folder: str, budget: int) -> bool | None:
    """Return whether a folder contains a tar at any depth, or None if the listing `budget` runs out."""
    stack = [folder]
    while stack:
        folder = stack.pop()
        budget = budget - listing.FOLDER_LISTING_COST
        if budget < 0:
            return None
        for entry in storage.list_entries(folder):
            if entry.is_dir:
                stack.append(f"{folder}/{entry.name}")
            elif entry.name.endswith(paths.ARCHIVE_SUFFIX):
                return True
            if (budget := budget - 1) < 0:
                return None
    return False


def _move_entry(
    run_folder: str,
    token: str,
    root: str,
    into: str,
    path: str,
    is_dir: bool,
    length: int,
    modified_us: int,
    is_recorded: bool,
    intended: str | None,
    is_copied: bool,
) -> tuple:
    """Move one entry and return its destination, whether this run created it, and any error."""
    source = f"{root}/{path}"
    destination = f"{into}/{path}"
    try:
        is_owned = ownership.is_own(run_folder, source, is_recorded)
        if is_dir:
            storage.make_folder(destination)
            return destination, is_owned, None
        # Already copied: finish the move by deleting the source, if this run owns it and it is unchanged.
        if (
            is_copied
            and is_owned
            and ownership.state_of(source) == (False, length, modified_us)
        ):
            storage.remove_file(source, storage.parent_of(source))
            return intended, is_owned, None
        fallback_path = intended or storage.add_name_tag(destination, token + source)
        candidate_paths = [intended] if intended else [fallback_path, destination]
        final_path = intended or (
            fallback_path if storage.stat(destination) else destination
        )
        storage.make_folder(storage.parent_of(destination))
        try:
            storage.move(source, final_path)
            return final_path, is_owned, None
        except OSError:
            # An earlier attempt of this task may have moved the file already.
            for candidate in () if storage.stat(source) else candidate_paths:
                if storage.file_length(candidate) == length:
                    return candidate, is_owned, None
            raise
    except OSError as error:
        return None, False, f"{source}: {error}"

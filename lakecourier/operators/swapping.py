"""Replace folders by renaming, retaining the old content until the new content is in place.

Each swap is two renames, so a reader may briefly find the folder missing but never partially
replaced. Old content created by this run is then deleted. Any other content is kept as a backup in
`.lakecourier-replaced/<id>/` next to its table.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakecourier.functions import paths
from lakecourier.operators import cleanup
from lakecourier.runtime import ownership, scratch, tasks
from lakecourier.sources import storage


def swap_folders(swaps: DataFrame, on_error: scratch.OnError = "raise") -> DataFrame:
    """Replace `path` under `target_root` with `incoming`. An empty `path` replaces the whole table.

    A null `incoming` only removes the old folder, and a null `path` skips the row. The result adds
    `error` and `kept_at`, the backup location of any old content that was not deleted.
    """
    spark = swaps.sparkSession
    discarded = scratch.new_scratch_location(spark, "old")
    results_df = tasks.extend_rows(
        tasks.repartition_for_io(swaps, "target_root", "path"),
        partial(_swap_row, scratch.get_run_folder(spark), discarded),
        ["target_root", "path", "incoming"],
        "kept_at string, error string",
    )
    is_swapped = "path IS NOT NULL AND error IS NULL"
    is_external_swap = (
        f"{is_swapped} AND {ownership.is_outside_run_folder(spark, 'target_root')}"
    )
    results_df, counts = scratch.save_with_counts(
        results_df,
        failed="error IS NOT NULL",
        kept="kept_at IS NOT NULL",
        outside=is_external_swap,
    )
    if not counts["failed"]:
        cleanup.delete_scratch_folder(spark, discarded)
    if counts["outside"]:
        external_swaps_df = results_df.filter(is_external_swap).withColumn(
            "target", paths.location("target_root")
        )
        _finalize_swaps(external_swaps_df, bool(counts["kept"]))
        results_df = tasks.extend_rows(
            results_df, _get_backup_if_exists, ["kept_at"], "kept_at string"
        )
    scratch.check_failures(results_df, counts["failed"], "replacing", on_error)
    return results_df


def swap_table(spark: SparkSession, incoming: str, target: str) -> str | None:
    """Replace a whole table and return the backup location of its old content, if any."""
    discarded = scratch.new_scratch_location(spark, "old")
    kept_at = _swap_folder(
        scratch.get_run_folder(spark), discarded, target, "", incoming
    )
    cleanup.delete_scratch_folder(spark, discarded)
    if not scratch.is_own(spark, target):
        swap_schema = "incoming string, target string, kept_at string"
        _finalize_swaps(
            tasks.create_config_df(spark, swap_schema, [(incoming, target, kept_at)]),
            bool(kept_at),
        )
        (kept_at,) = _get_backup_if_exists(kept_at)
    return kept_at


def _finalize_swaps(swaps: DataFrame, has_backups: bool) -> None:
    """Record both renames in the ownership ledger and delete backup content created by this run."""
    renames_expr = "stack(2, incoming, target, target, kept_at) AS (source, root)"
    ownership.record_moves(swaps.selectExpr(renames_expr).dropna())
    if has_backups:
        cleanup.delete_owned_backups(swaps.selectExpr("kept_at AS root").dropna())


def _get_backup_if_exists(kept_at: str | None) -> tuple:
    return (kept_at if kept_at and storage.stat(kept_at) else None,)


def _swap_row(
    run_folder: str, discarded: str, root: str, path: str | None, incoming: str | None
) -> tuple:
    try:
        return (
            None
            if path is None
            else _swap_folder(run_folder, discarded, root, path, incoming)
        ), None
    except OSError as error:
        return None, f"{root}/{path}: {error}"


def _swap_folder(
    run_folder: str, discarded: str, root: str, path: str, incoming: str | None
) -> str | None:
    """Swap one folder idempotently, inferring an earlier attempt's progress from storage."""
    target = f"{root}/{path}" if path else root
    parent = storage.parent_of(root)
    storage.require_folder_renames(target)
    if incoming:
        storage.check_move(incoming, target, run_folder)
    is_in_run_folder = storage.is_within(target, run_folder)
    if is_in_run_folder:
        backup_location = f"{discarded}/{hashlib.sha256(target.encode()).hexdigest()}"
    else:
        backup_root = f"{parent}/{storage.REPLACED_FOLDER}/{storage.name_of(discarded)}"
        backup_location = backup_root + target.removeprefix(parent)

    if incoming is None or storage.stat(incoming):
        _move_if_present(target, backup_location)
        try:
            if incoming:
                storage.make_folder(storage.parent_of(target))
                storage.move(incoming, target)
        except OSError:
            _move_if_present(backup_location, target)
            raise
    elif not storage.stat(target):
        raise FileNotFoundError(f"{incoming} is missing")
    return (
        backup_location
        if not is_in_run_folder and storage.stat(backup_location)
        else None
    )


def _move_if_present(source: str, destination: str) -> None:
    if storage.stat(source):
        storage.make_folder(storage.parent_of(destination))
        storage.move(source, destination)

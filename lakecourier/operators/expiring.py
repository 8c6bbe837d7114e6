"""Expire old table versions to free storage, retaining recent ones for readers and rollbacks.

Unlike `versions.vacuum_tables`, this does not list the table and only touches files referenced by
an expired manifest. A release can therefore be prepared or activated concurrently, but a rollback
must not run at the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.operators import object_swap, skew
from lakecourier.runtime import ownership, scratch, tasks
from lakecourier.sources import listing, manifests

_FILE_KEY = ["root", "path"]


def expire_versions(
    roots: DataFrame, keep: int = 1, on_error: scratch.OnError = "raise"
) -> DataFrame:
    """Retain each root's current and `keep` previous versions; remove files only older ones use.

    Versions are first marked as expired, so that a rollback cannot target one with missing files.
    Their data files, version records and manifests are then removed in that order, so an
    interrupted run can be completed by rerunning it. If a step fails for a table, the remaining
    steps skip that table.

    Returns one row per table with expired versions: `n_versions`, the `n_files` and `n_bytes` of
    data removed, and its first `error`. Files not created by this run are moved to a backup at
    `kept_at` instead of being deleted.
    """
    if keep < 0:
        raise ValueError("keep must not be negative")
    history = manifests.list_version_history(roots.select("root").distinct())
    is_expired = F.col("age") > keep
    input_cols = ["root", "version", "shards"]
    expired = tasks.extend_rows(
        tasks.repartition_for_io(history.filter(is_expired), "root", "version"),
        _mark_version_expired,
        input_cols,
        "location string, record string, manifest array<string>, error string",
    )
    expired = scratch.save(expired)
    ownership.record(expired.filter("error IS NULL"))

    retained = history.filter(~is_expired).join(expired, "root", "left_semi")
    expired_files, retained_files = (
        manifests.list_version_files(df.select(input_cols))
        for df in (expired, retained)
    )
    all_files = skew.union_by_name(
        expired_files.select(_FILE_KEY),
        retained_files.selectExpr(*_FILE_KEY, "true AS is_needed"),
    )
    unreferenced = (
        all_files.groupBy(_FILE_KEY)
        .agg(F.expr("count(is_needed) = 0 AS is_data"))
        .filter("is_data")
    )
    results = expired.select("root", "version", "error")
    files_by_step = (
        unreferenced,
        expired.selectExpr("root", "record AS path"),
        expired.selectExpr("root", "explode(manifest) AS path"),
    )
    # The ownership ledger covers everything this run has created, so read it once for all steps.
    to_remove = skew.union_by_name(
        *(files.withColumn("step", F.lit(n)) for n, files in enumerate(files_by_step))
    )
    existing_files = listing.walk(_exclude_failed_roots(to_remove, results)).filter(
        "NOT is_dir"
    )
    existing_files = scratch.save(ownership.mark(existing_files))
    for step in range(len(files_by_step)):
        files = _exclude_failed_roots(existing_files.filter(f"step = {step}"), results)
        results = skew.union_by_name(
            results,
            object_swap.delete_or_back_up_files(files, "record", is_marked=True),
        )

    is_removed_data = "is_data AND error IS NULL"
    summary = results.groupBy("root").agg(
        F.expr("count(version) AS n_versions"),
        F.expr(f"count_if({is_removed_data}) AS n_files"),
        F.expr(f"sum(if({is_removed_data}, length, 0)) AS n_bytes"),
        F.expr("max(if(is_data, kept_at, NULL)) AS kept_at"),
        F.expr("min(error) AS error"),
    )
    return scratch.save_results(summary, "expiring", on_error)


def _exclude_failed_roots(files: DataFrame, results: DataFrame) -> DataFrame:
    failed_roots = results.filter("error IS NOT NULL").select("root").distinct()
    return skew.lookup_join(files, failed_roots, ["root"], "left_anti")


def _mark_version_expired(root: str, version_id: str, shards: list[int]) -> tuple:
    """Write an expiry marker; return its location, the record path, other metadata paths, error."""
    try:
        marker_path = manifests.mark_expired(root, version_id)
    except OSError as error:
        return None, None, None, f"{root}: {error}"
    record_path, *manifest_paths = manifests.metadata_paths(version_id, shards)
    return f"{root}/{marker_path}", record_path, [*manifest_paths, marker_path], None

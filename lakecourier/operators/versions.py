"""Publish versioned tables with atomic commits and rollback.

Readers see either the old version or the new one. No renames are required, so this also works on
object stores. A release has four steps:

1. `plan_release` compares staging with each table's current version, without modifying either.
2. `prepare_release` copies the new files into the table and writes their manifest. The files are
   not yet visible to readers.
3. `commit_release` makes the new version current, with a single write per table.
4. `delete_staged_files` deletes the staged files included in a current version, provided this run
   created them.

A version ID is a hash of the parent version and the staged files, and the copied files are named
after it. Retries are therefore idempotent: they produce the same names and no duplicates. Each
manifest also records the staged source of every file, so files left in staging after a commit are
not published again.

A table should have only one writer at a time. As a safeguard, commits and rollbacks use
compare-and-set against the version they were planned on, so a stale writer fails instead of
overwriting another release. See `storage.update` for where this is atomic, and `sources.manifests`
for the storage layout and read path.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.functions import paths
from lakecourier.operators import cleanup, object_swap, partitions, skew
from lakecourier.runtime import ownership, scratch, tasks
from lakecourier.sources import listing, manifests, storage

# Version ID assigned to a table's existing files on its first versioned release.
BASE_VERSION = "base"

# Files up to this size cost about one request each to copy, so hash partitioning balances them.
SMALL_FILE_BYTES = 1 << 20

_IS_PENDING_EXPR = "version IS NOT NULL AND error IS NULL"


@dataclass(frozen=True)
class Release:
    """Materialized DataFrames that hold the state of a release between steps.

    Attributes:
        tables: One row per staging `root`, with `target_root`, `mode`, the `parent` version, the
            new `version` (null if there is nothing to release), `has_data`, `is_prepared`,
            `has_manifest` and `error`.
        staged: The staged data files.
        held: The files in each `target_root`'s parent version.
    """

    tables: DataFrame
    staged: DataFrame
    held: DataFrame

    def due(self) -> DataFrame:
        """Return the tables that have a pending version and no error."""
        return self.tables.filter(_IS_PENDING_EXPR)

    def without_failed(self, results: DataFrame, key: str = "root") -> Release:
        """Mark tables with an `error` in `results` as failed, so that later steps skip them."""
        errors = (
            results.filter("error IS NOT NULL")
            .groupBy(key)
            .agg(F.min("error").alias("why"))
        )
        tables = self.tables.join(errors, key, "left")
        tables = tables.withColumn("error", F.coalesce("error", "why")).drop("why")
        return replace(self, tables=scratch.save(tables))


def publish(entries: DataFrame, allow_empty: bool = False) -> DataFrame:
    """Run all four release steps on a recursive listing of the staging roots.

    `entries` must include the `target_root` and `mode` columns. Returns `Release.tables`, in which
    rows with a `version` and no `error` were committed.
    """
    release = commit_release(prepare_release(plan_release(entries, allow_empty)))
    delete_staged_files(release)
    return release.tables


def plan_release(entries: DataFrame, allow_empty: bool = False) -> Release:
    """Compute each table's next version from a recursive listing of the staging folders.

    The contents depend on `mode`: 'overwrite' includes only the staged data, 'replace' also retains
    partitions that are not staged, and 'append' retains all existing files. Tables that cannot be
    published get an `error`. Tables without staged data get no version unless `allow_empty` is set.
    """
    listing_error = (
        F.min("error") if "error" in entries.columns else F.lit(None).cast("string")
    )
    root_pairs = entries.groupBy("root", "target_root", "mode").agg(
        listing_error.alias("error")
    )
    root_pairs = root_pairs.selectExpr(
        "*", "count(*) OVER (PARTITION BY target_root) AS n_claims"
    )
    validated = tasks.extend_rows(
        tasks.repartition_for_io(root_pairs, "root"),
        _validate_target,
        ["root", "target_root", "n_claims", "error"],
        "parent string, error string",
        drops=["n_claims"],
    )
    validated = scratch.save(validated)
    targets = validated.filter("error IS NULL").selectExpr("target_root AS root")
    current_files = (
        manifests.list_current_files(targets)
        .drop("version")
        .withColumnRenamed("root", "target_root")
    )
    current_files = scratch.save(current_files)

    fingerprint = F.concat_ws(
        "\n", paths.location(), "length", F.unix_micros("modified_at")
    )
    staged = entries.filter(
        partitions.is_partition_entry() & partitions.is_data_file()
    ).select(
        *("root", "target_root", "path", "is_dir", "length", "modified_at"),
        F.sha2(fingerprint, 256).alias("origin"),
    )
    released = current_files.selectExpr(
        "target_root", "origin", "true AS is_released"
    ).dropna()
    staged = staged.join(released, ["target_root", "origin"], "left").fillna(
        False, ["is_released"]
    )
    staged = scratch.save(staged)

    summary = staged.groupBy("root").agg(
        F.expr("NOT bool_and(is_released) AS has_news"),
        F.expr("sum(CAST(conv(left(origin, 16), 16, 10) AS DECIMAL(28))) AS content"),
    )
    version_expr = f"left(sha2(concat_ws(' ', coalesce(parent, '{BASE_VERSION}'), mode, content), 256), 24)"
    tables = validated.join(summary, "root", "left").selectExpr(
        *validated.columns,
        "has_news IS NOT NULL AS has_data",
        f"if(error IS NULL AND coalesce(has_news, {allow_empty}), {version_expr}, NULL) AS version",
    )
    result_schema = "is_prepared boolean, has_manifest boolean"
    tables = tasks.extend_rows(
        tasks.repartition_for_io(tables, "root"),
        _check_version_stored,
        ["target_root", "version"],
        result_schema,
    )
    return Release(scratch.save(tables), staged, current_files)


def prepare_release(release: Release) -> Release:
    """Write the data files and manifests of all pending versions.

    The existing files of an unversioned table are first committed as its `BASE_VERSION`.
    """
    unversioned = release.due().filter("parent IS NULL")
    if not unversioned.isEmpty():
        base_versions = unversioned.selectExpr(
            "target_root AS root", f"'{BASE_VERSION}' AS version", "parent"
        )
        write_results = manifests.write_manifests(
            base_versions, _key_by_target(release.held)
        )
        write_results = write_results.selectExpr(
            "root AS target_root", f"'{BASE_VERSION}' AS version", "error"
        )
        release = release.without_failed(_commit_tables(write_results), "target_root")

    pending = release.due().select("target_root", "mode", "version")
    new_files = skew.lookup_join(release.staged, pending, ["target_root"])
    new_files = new_files.filter("mode <> 'append' OR NOT is_released")
    copy_results, n_failed = _copy_files(
        new_files.drop("is_dir", "modified_at", "is_released")
    )
    copied_files = copy_results.filter("error IS NULL")
    if n_failed:
        release = release.without_failed(copy_results)

    # A version ID determines its files, so a manifest completed by an interrupted run is reused.
    versions = release.due().filter("NOT has_manifest")
    if versions.isEmpty():
        return release
    join_keys = ["target_root", "partition_name"]
    existing_files = skew.lookup_join(
        release.held,
        pending.filter("mode <> 'overwrite'"),
        ["target_root"],
        "left_semi",
    )
    existing_files, replacements = (
        df.withColumn("partition_name", paths.first_segment())
        for df in (existing_files, copied_files.filter("mode = 'replace'"))
    )
    retained_files = skew.lookup_join(
        existing_files,
        replacements.select(join_keys).distinct(),
        join_keys,
        "left_anti",
    )
    manifest_files = retained_files.select(release.held.columns).union(
        copied_files.select(release.held.columns)
    )
    versions = versions.withColumn("parent", F.coalesce("parent", F.lit(BASE_VERSION)))
    write_results = manifests.write_manifests(
        _key_by_target(versions), _key_by_target(manifest_files)
    )
    return release.without_failed(
        write_results.withColumnRenamed("root", "target_root"), "target_root"
    )


def commit_release(release: Release) -> Release:
    """Commit each prepared version, making it visible to readers."""
    return release.without_failed(_commit_tables(release.due()))


def delete_staged_files(release: Release) -> DataFrame:
    """Delete the staged files of successfully published tables and return the deletion results.

    Call this only after `commit_release`.
    """
    published_roots = release.tables.filter("error IS NULL").select("root")
    return cleanup.delete_files(
        skew.lookup_join(release.staged, published_roots, ["root"], "left_semi"),
        "record",
    )


def roll_back(roots: DataFrame, on_error: scratch.OnError = "raise") -> DataFrame:
    """Roll each `root` back to its previous version without modifying any data files.

    Adds the columns `undone` (the reverted version), `version` (the restored version) and `error`.
    Both versions are null if there is no previous version.
    """
    result_schema = "undone string, version string, error string"
    # Materialize the plan before writing; otherwise a task retry would roll back two versions.
    rollback_plan = scratch.save(
        tasks.extend_rows(
            tasks.repartition_for_io(roots, "root"),
            _get_rollback_target,
            ["root"],
            result_schema,
        )
    )
    input_cols = ["root", "undone", "version", "error"]
    restored = tasks.extend_rows(
        tasks.repartition_for_io(rollback_plan, "root"),
        _restore_version,
        input_cols,
        "error string",
    )
    return scratch.save_results(restored, "rolling back", on_error)


def vacuum_tables(roots: DataFrame, on_error: scratch.OnError = "raise") -> DataFrame:
    """Remove all files that the current version of each versioned `root` does not reference.

    Afterwards, readers that ignore manifests also see the current version, and rollback is no
    longer possible. Returns the results of `object_swap.delete_or_back_up_files`, which deletes
    only files created by this run. To retain recent versions, use `expiring.expire_versions`.
    """
    current_versions = tasks.extend_rows(
        tasks.repartition_for_io(roots, "root"),
        _truncate_history,
        ["root"],
        "version string",
    )
    current_versions = scratch.save(current_versions.filter("version IS NOT NULL"))
    referenced_files = manifests.list_current_files(
        current_versions.select("root")
    ).select("root", "path")
    is_current_metadata = f"""path = '{manifests.CURRENT_POINTER_PATH}'
        OR startswith(path, '{manifests.FOLDER}/' || version || '/')"""
    files = listing.list_files(current_versions).filter(
        f"NOT is_dir AND NOT ({is_current_metadata})"
    )
    return object_swap.delete_or_back_up_files(
        files.join(referenced_files, ["root", "path"], "left_anti"), on_error
    )


def _copy_files(staged: DataFrame) -> tuple[DataFrame, int]:
    """Copy staged files to their targets, skipping any that an interrupted run already copied.

    Only newly copied files are recorded as owned by this run. Returns the files with their new
    `path` and any `error`, along with the number of failures.
    """
    destinations = tasks.extend_rows(
        tasks.repartition_for_io(
            staged.withColumn("staged_as", F.col("path")), "root", "path"
        ),
        _place,
        ["target_root", "version", "path", "length"],
        "path string, is_there boolean",
        drops=["version"],
    )
    is_large = f"length > {SMALL_FILE_BYTES}"
    destinations, counts = scratch.save_with_counts(
        destinations, missing="NOT is_there", large=f"NOT is_there AND {is_large}"
    )
    already_copied = destinations.filter("is_there").withColumn(
        "error", F.lit(None).cast("string")
    )
    if not counts["missing"]:
        return already_copied, 0
    missing = destinations.filter("NOT is_there")
    repartitioned = tasks.repartition_for_io(
        missing.filter(f"({is_large}) IS NOT TRUE"), "root", "path"
    )
    if counts["large"]:
        repartitioned = tasks.balance(
            missing.filter(is_large), "length", "root", "path"
        ).union(repartitioned)
    input_cols = ["root", "staged_as", "target_root", "path", "length"]
    copy_results = tasks.extend_rows(
        repartitioned,
        _copy_staged_file,
        input_cols,
        f"{ownership.STATE_SCHEMA}, error string",
    )
    copy_results, counts = scratch.save_with_counts(
        copy_results, failed="error IS NOT NULL"
    )
    created_files = copy_results.filter("error IS NULL").withColumn(
        "location", paths.location("target_root")
    )
    ownership.record_states(created_files)
    return skew.union_by_name(copy_results, already_copied), counts["failed"]


def _key_by_target(df: DataFrame) -> DataFrame:
    return df.drop("root").withColumnRenamed("target_root", "root")


def _commit_tables(tables: DataFrame) -> DataFrame:
    input_cols = ["target_root", "version", "error"]
    return tasks.extend_rows(
        tasks.repartition_for_io(tables, "target_root"),
        _commit_version,
        input_cols,
        "error string",
    )


def _validate_target(
    root: str, target_root: str, n_claims: int, error: str | None
) -> tuple:
    try:
        if storage.overlap(root, target_root):
            raise OSError("it overlaps its staging folder")
        if n_claims > 1:
            raise OSError("several staging folders would be published into it")
        if storage.file_length(target_root) is not None:
            raise OSError("a file is in its place")
        version = manifests.current(target_root)
        return version and version.id, error
    except OSError as exc:
        return None, f"{target_root}: {exc}"


def _check_version_stored(target_root: str, version: str | None) -> tuple:
    stored_version = version and manifests.stored(target_root, version)
    return bool(stored_version), bool(
        stored_version and manifests.has_all_shards(target_root, stored_version)
    )


def _place(target_root: str, version: str, path: str, length: int) -> tuple:
    versioned_path = storage.add_name_tag(path, f"{version} {path}")
    return (
        versioned_path,
        storage.file_length(f"{target_root}/{versioned_path}") == length,
    )


def _copy_staged_file(
    root: str, staged_as: str, target_root: str, path: str, length: int
) -> tuple:
    """Copy one staged file and return the destination's file state and any error."""
    source = f"{root}/{staged_as}"
    destination = f"{target_root}/{path}"
    try:
        storage.copy(source, destination)
        if (state := ownership.state_of(destination))[:2] != (False, length):
            raise OSError("it has changed since it was listed")
    except OSError as exc:
        return None, None, None, f"{source}: {exc}"
    return *state, None


def _commit_version(target_root: str, version_id: str, error: str | None) -> tuple:
    if error:
        return (error,)
    try:
        if (version := manifests.stored(target_root, version_id)) is None:
            raise OSError(f"version {version_id} is not prepared")
        manifests.compare_and_set_version(target_root, version.parent, version)
    except OSError as exc:
        return (f"{target_root}: {exc}",)
    return (None,)


def _get_rollback_target(root: str) -> tuple:
    try:
        current = manifests.current(root)
    except OSError as exc:
        return None, None, str(exc)
    return (
        (current.id, current.parent, None)
        if current and current.parent
        else (None, None, None)
    )


def _restore_version(
    root: str, undone: str | None, version_id: str | None, error: str | None
) -> tuple:
    try:
        if version_id:
            manifests.compare_and_set_version(
                root, undone, manifests.load_usable_version(root, version_id)
            )
    except OSError as exc:
        return (f"{root}: {exc}",)
    return (error,)


def _truncate_history(root: str) -> tuple:
    if version := manifests.current(root):
        manifests.compare_and_set_version(
            root, version.id, version._replace(parent=None)
        )
    return (version and version.id,)

"""Identify deletion candidates in a data lake for its owners to review and delete."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecourier.functions import paths, times
from lakecourier.operators import cleanup, objects, partitions, skew
from lakecourier.operators.partitions import PARTITION_KEY
from lakecourier.runtime import scratch
from lakecourier.sources import storage

ARCHIVE_RETENTION = timedelta(days=30)


def find_backups(listing: DataFrame) -> DataFrame:
    """Find the backups left by overwrites, merges and compactions under the listed roots.

    Returns one row per `root` and backup, with `path`, `n_files`, `n_bytes` and `last_modified`.
    """
    backup_pattern = rf"^((?:.*?/)?\Q{storage.REPLACED_FOLDER}\E/[^/]+/[^/]+)/"
    files = listing.filter("NOT is_dir").withColumn(
        "path", F.regexp_extract("path", backup_pattern, 1)
    )
    return (
        files.filter("path <> ''")
        .groupBy("root", "path")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("length").alias("n_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def find_prunable_entries(
    listing: DataFrame, keep_nested_archives: bool = False
) -> DataFrame:
    """Return exactly the entries that pruning the listed roots would remove."""
    entries = listing.filter("path <> ''")
    is_prunable = cleanup.is_prunable(keep_nested_archives)
    retained_folders = _get_ancestor_folders(
        entries.filter(~is_prunable & ~F.col("is_dir"))
    ).distinct()
    return (
        entries.filter(is_prunable)
        .join(retained_folders, ["root", "path"], "left_anti")
        .distinct()
    )


def find_prunable_partitions(
    listing: DataFrame, datasets: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Flag the staged partitions that are safe to prune and report the bytes each would free.

    A partition is safe to prune if it directly contains a tar archive, no data file is newer than
    that archive, and the dataset's bucket has an object with the same key and size.
    """
    entries = partitions.get_partition_entries(
        partitions.filter_to_datasets(listing, datasets, "staging_root")
    )
    partition_stats = partitions.aggregate_by_partition(
        entries.distinct(),
        total_bytes=F.expr("sum(if(is_dir, 0, length))"),
        changed_at=F.max(F.when(partitions.is_data_file(), F.col("modified_at"))),
    )
    archives = objects.get_staged_archives(listing, datasets).withColumn(
        "is_dir", F.lit(False)
    )
    partition_archives = partitions.get_partition_entries(archives).filter(
        partitions.is_partition_archive()
    )
    bucket_objects = inventory.selectExpr(*objects.OBJECT_KEY, "size_bytes AS length")
    uploaded_archives = partition_archives.join(
        bucket_objects, bucket_objects.columns, "left_semi"
    )
    latest_archives = uploaded_archives.groupBy(*PARTITION_KEY).agg(
        F.expr("max(struct(modified_at, path, object_key)) AS proof")
    )
    is_safe = (
        "proof IS NOT NULL AND (changed_at IS NULL OR changed_at <= proof.modified_at)"
    )
    return partition_stats.join(
        latest_archives, list(PARTITION_KEY), "left"
    ).selectExpr(
        *PARTITION_KEY,
        f"{is_safe} AS is_safe",
        f"if({is_safe}, proof.object_key, NULL) AS proof_key",
        f"if({is_safe}, total_bytes, 0) AS freed_bytes",
    )


def find_expired_archives(
    listing: DataFrame,
    run_at: datetime | None = None,
    retention: timedelta = ARCHIVE_RETENTION,
) -> DataFrame:
    """Rank each folder's archives from newest to oldest and flag those older than `retention`.

    The latest archive in a folder never expires.
    """
    archives = listing.filter(~F.col("is_dir") & paths.is_archive())
    archives = archives.select("root", "path", "length", "modified_at").distinct()
    newest_first = [F.desc("modified_at"), F.desc("path")]
    with_folder = archives.withColumn("folder", paths.parent())
    ranked = skew.with_rank(with_folder, ["root", "folder"], newest_first)
    is_past_retention = F.col("modified_at") < F.lit(times.as_utc(run_at) - retention)
    return ranked.select(
        "root",
        "path",
        "length",
        F.expr("int(rank) AS generation"),
        (F.expr("rank > 1") & is_past_retention).alias("is_expired"),
    )


def plan_empty_folder_cleanup(listing: DataFrame) -> DataFrame:
    """Return the folders with no files at any depth, and the deletion pass (`round_no`) of each.

    A folder is deleted one pass after its last subfolder, so its pass number is the length of the
    longest chain of empty folders starting at it. This requires no iteration, regardless of depth.
    """
    non_empty_folders = _get_ancestor_folders(listing.filter("NOT is_dir")).withColumn(
        "is_used", F.lit(True)
    )
    folders = skew.union_by_name(
        listing.filter("is_dir").select("root", "path"), non_empty_folders
    )
    usage_counts = folders.groupBy("root", "path").agg(
        F.count("is_used").alias("n_uses")
    )
    empty_folders = scratch.save(usage_counts.filter("n_uses = 0").drop("n_uses"))
    ancestors = paths.explode_ancestors(
        empty_folders.withColumn("deepest", F.col("path")), "path"
    )
    bottom_up_window = Window.partitionBy("root", "deepest").orderBy(
        F.desc(F.length("path"))
    )
    ranked = skew.lookup_join(
        ancestors, empty_folders, ["root", "path"], "left_semi"
    ).withColumn("step", F.row_number().over(bottom_up_window))
    return ranked.groupBy("root", "path").agg(F.max("step").alias("round_no"))


def _get_ancestor_folders(files: DataFrame) -> DataFrame:
    """Return all ancestor folders of `files`, repeated for each distinct parent they lead to."""
    parents = files.select("root", paths.parent().alias("path")).distinct()
    return paths.explode_ancestors(parents, "path")

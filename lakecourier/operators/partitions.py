"""Derive partitions and their files from a file listing.

Only the top-level folder is treated as the partition: in `day=1/kind=a/x` the partition is `day=1`
and the member name is `kind=a/x`. Listings may contain duplicate rows; results count them once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecourier.functions import hive, paths
from lakecourier.operators import skew

PARTITION_KEY = ("root", "partition_name")


def with_entry_and_partition_names(listing: DataFrame) -> DataFrame:
    """Add `entry_name` and `partition_name`, which is null for files directly under the root."""
    is_top_level_file = F.expr("NOT is_dir AND NOT contains(path, '/')")
    partition_name = F.when(~is_top_level_file, paths.first_segment())
    return listing.withColumns(
        {"entry_name": paths.last_segment(), "partition_name": partition_name}
    )


def get_partition_entries(listing: DataFrame, hive_only: bool = True) -> DataFrame:
    """Return partition folders and all files under them, with `partition_name` and `member_name`.

    Folder rows have a null `member_name` and are included to preserve empty partitions. With
    `hive_only`, only folders with `=` in their name count as partitions.
    """
    entries = listing.filter(
        "path <> '' AND is_dir <> contains(path, '/')"
    ).withColumns(
        {
            "partition_name": paths.first_segment(),
            "member_name": paths.strip_first_segment(),
        }
    )
    return entries.filter("contains(partition_name, '=')") if hive_only else entries


def is_partition_entry() -> Column:
    """Return whether an entry is a Hive-style partition folder or is located under one."""
    return paths.first_segment().contains("=") & F.expr("is_dir OR contains(path, '/')")


def is_data_file() -> Column:
    """Return whether an entry is a file to archive and publish, i.e. any file except a tar."""
    return F.expr(f"NOT is_dir AND NOT endswith(path, '{paths.ARCHIVE_SUFFIX}')")


def is_partition_archive() -> Column:
    """Return whether a `get_partition_entries` row is a tar directly under its partition folder."""
    return paths.is_archive("member_name") & F.expr("NOT contains(member_name, '/')")


def aggregate_by_partition(entries: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate `get_partition_entries` rows by partition, dropping partitions with no folder row."""
    agg_columns = (column.alias(name) for name, column in aggregates.items())
    grouped = entries.groupBy(*PARTITION_KEY).agg(
        F.expr("bool_or(is_dir) AS is_listed"), *agg_columns
    )
    return grouped.filter("is_listed").drop("is_listed")


def get_partition_sizes(listing: DataFrame) -> DataFrame:
    """Return each partition's `total_bytes` and its `data_bytes`, which excludes tars."""
    entries = get_partition_entries(
        listing.select("root", "path", "is_dir", "length")
    ).distinct()
    return aggregate_by_partition(
        entries,
        data_bytes=F.sum(F.when(is_data_file(), F.col("length")).otherwise(0)),
        total_bytes=F.expr("sum(if(is_dir, 0, length))"),
    )


def get_last_archive_times(entries: DataFrame) -> DataFrame:
    """Return each partition's latest top-level tar timestamp, if any, from `get_partition_entries` rows."""
    archives = entries.filter(is_partition_archive())
    return archives.groupBy(*PARTITION_KEY).agg(
        F.expr("max(modified_at) AS last_archived_at")
    )


def latest_folder_agg(hive_only: bool = False) -> Column:
    """Return an aggregate expression for the `modified_at` and `path` of a root's latest child folder.

    Folders are ranked by their own modification time, not by their files' timestamps. Ties are
    broken by the greatest name, so the result does not depend on listing order.
    """
    name_filter = "contains(path, '=')" if hive_only else "path <> ''"
    is_child = f"is_dir AND {name_filter} AND NOT contains(path, '/')"
    return F.expr(f"max(struct(modified_at, path)) FILTER (WHERE {is_child})")


def get_latest_partition(listing: DataFrame) -> DataFrame:
    """Return each root's most recently modified child folder and its number of child folders."""
    folders = listing.filter("is_dir").filter(paths.is_top_level())
    latest = folders.groupBy("root").agg(
        latest_folder_agg().alias("newest"),
        F.expr("count(DISTINCT path) AS n_partitions"),
    )
    return latest.selectExpr(
        "root", "newest.path AS partition_name", "newest.modified_at", "n_partitions"
    )


def get_archive_members(listing: DataFrame) -> DataFrame:
    """Return the files for each root's next archive, named relative to its latest partition."""
    latest_partitions = get_latest_partition(listing).select(*PARTITION_KEY)
    files = get_partition_entries(listing.filter(is_data_file()), hive_only=False)
    members = skew.lookup_join(files, latest_partitions, PARTITION_KEY, "left_semi")
    return members.select(*PARTITION_KEY, "member_name", "length").distinct()


def partition_values(listing: DataFrame) -> DataFrame:
    """Parse the partition column and value from each `column=value` folder, at any depth."""
    folders = listing.filter("is_dir").select(
        "root", "path", paths.last_segment().alias("name")
    )
    return (
        folders.filter("contains(name, '=')")
        .distinct()
        .select(
            "root",
            "path",
            paths.depth().alias("depth"),
            hive.partition_column_name("name").alias("column_name"),
            hive.partition_column_value("name").alias("column_value"),
        )
    )


def filter_to_datasets(
    listing: DataFrame, datasets: DataFrame, root_column: str
) -> DataFrame:
    """Filter a lake listing to roots in the datasets' `root_column` (`staging_root` or `target_root`)."""
    return skew.lookup_join(
        listing, datasets.selectExpr(f"{root_column} AS root"), ["root"], "left_semi"
    )

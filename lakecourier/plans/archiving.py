"""Compute the archive backlog and the expected size of each tar archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.operators import packing, partitions, skew
from lakecourier.operators.partitions import PARTITION_KEY
from lakecourier.sources import tar


def get_archive_backlog(listing: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the count and size of files modified since each staged partition was last archived.

    The `state` column is 'empty' (no data files), 'never' (never archived), 'stale' or 'current'.
    """
    entries = partitions.get_partition_entries(
        partitions.filter_to_datasets(listing, datasets, "staging_root")
    )
    data_entries = (
        entries.filter(F.col("is_dir") | partitions.is_data_file())
        .drop("path")
        .distinct()
    )
    with_archive_times = skew.lookup_join(
        data_entries, partitions.get_last_archive_times(entries), PARTITION_KEY, "left"
    )
    is_pending = (
        "NOT is_dir AND (last_archived_at IS NULL OR modified_at > last_archived_at)"
    )
    summary = partitions.aggregate_by_partition(
        with_archive_times,
        last_archived_at=F.max("last_archived_at"),
        n_pending=F.expr(f"count_if({is_pending})"),
        pending_bytes=F.expr(f"sum(if({is_pending}, length, 0))"),
        has_data=F.expr("bool_or(NOT is_dir)"),
    )
    state_expr = """CASE WHEN NOT has_data THEN 'empty' WHEN last_archived_at IS NULL THEN 'never'
                    WHEN n_pending > 0 THEN 'stale' ELSE 'current' END"""
    return summary.withColumn("state", F.expr(state_expr)).drop("has_data")


def compute_archive_sizes(
    listing: DataFrame, datasets: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Compute the exact size of the tar archive that each staged partition would produce.

    `too_large` flags archives that exceed the object size limit of the dataset's bucket. It is null
    if the dataset has no bucket.
    """
    staged = partitions.filter_to_datasets(listing, datasets, "staging_root")
    entries = partitions.get_partition_entries(
        staged.filter(F.col("is_dir") | partitions.is_data_file())
    )
    sizes = partitions.aggregate_by_partition(
        entries.select(*PARTITION_KEY, "member_name", "is_dir", "length").distinct(),
        n_members=F.count("member_name"),
        payload_bytes=F.expr("sum(if(is_dir, 0, length))"),
        tar_bytes=F.sum(packing.entry_bytes()) + len(tar.END_OF_ARCHIVE),
    )
    limits = skew.lookup_join(
        datasets.selectExpr("staging_root AS root", "bucket_name"),
        buckets.selectExpr("bucket_name", "max_object_bytes", "true AS has_bucket"),
        ["bucket_name"],
    )
    too_large = F.expr(
        "if(has_bucket, coalesce(tar_bytes > max_object_bytes, false), NULL)"
    )
    return skew.lookup_join(sizes, limits, ["root"], "left").select(
        *sizes.columns, too_large.alias("too_large")
    )

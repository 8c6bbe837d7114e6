"""Recurring full refresh of a table, on any file system or object store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakecourier.functions import paths
from lakecourier.jobs.archive import stage_and_archive
from lakecourier.operators import cleanup, publishing
from lakecourier.operators.archiving import Placement
from lakecourier.sources import listing


def republish(
    df: DataFrame,
    staging_root: str,
    target_root: str,
    by: Sequence[str],
    archive_name: str | None = None,
) -> DataFrame:
    """Stage `df`, archive each partition inside staging, overwrite the target, and clean up.

    Returns the manifest of this run's tars, which are the only files left in staging. Empty input
    is rejected before the target is modified. Object stores are accessed using the session's
    `fs.s3a.*` settings.
    """
    spark = df.sparkSession
    publishing.require_non_overlapping(spark, staging_root, target_root)
    archives = stage_and_archive(
        df, staging_root, by, "all", Placement.inside(archive_name)
    )
    publishing.publish_table(spark, staging_root, target_root, "overwrite")
    # Delete files directly: pruning would skip any partition whose value ends in `.tar`.
    staged = listing.list_files(listing.create_roots_df(spark, staging_root))
    cleanup.delete_files(staged.filter(~paths.is_archive()))
    return archives

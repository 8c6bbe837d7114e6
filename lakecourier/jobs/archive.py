"""Jobs that stage a DataFrame, archive its partitions, and optionally upload the archives."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.functions import hive
from lakecourier.operators import archiving, objects, staging, uploading
from lakecourier.operators.archiving import Placement
from lakecourier.runtime import scratch
from lakecourier.sources import listing, storage
from lakecourier.sources.http import HttpTransport, Transport

Selection = Literal["latest", "all"]


def stage_and_archive(
    df: DataFrame,
    staging_root: str,
    by: Sequence[str],
    select: Selection = "all",
    placement: Placement | None = None,
    *,
    time_column: str | None = None,
    max_volume_bytes: int | None = None,
) -> DataFrame:
    """Overwrite the staging directory with `df`, then archive all partitions or only the latest.

    Returns the manifest with each archive's `partition_value`, which is not stored in the tar or
    its Parquet files. By default, each tar gets a timestamped name inside its partition directory.
    The latest partition is determined by `time_column` if given, otherwise by write time.
    Does not publish or clean up. Raises ValueError if the table is empty.
    """
    if select not in get_args(Selection):
        raise ValueError(f"select must be one of {get_args(Selection)}")
    if select == "latest" and max_volume_bytes is not None:
        raise ValueError("volumes can only be made when all partitions are archived")
    placement = placement or Placement.inside()
    root = staging.stage_partitioned(df, staging_root, by, time_column)
    if not any(entry.is_dir for entry in storage.list_entries(root)):
        raise ValueError(f"the table is empty, so {root} has no partition to archive")
    roots_df = listing.create_roots_df(df.sparkSession, root)
    if select == "latest":
        manifest_df = archiving.archive_latest(roots_df, placement).filter(
            "status = 'archived'"
        )
    else:
        entries_df = listing.walk(roots_df)
        manifest_df = archiving.archive_from_listing(
            entries_df, placement, max_volume_bytes=max_volume_bytes
        )
    return manifest_df.drop("status", "error").withColumn(
        "partition_value", hive.partition_column_value("partition_name")
    )


def archive_and_deliver(
    df: DataFrame,
    staging_root: str,
    by: Sequence[str],
    bucket: objects.Bucket,
    transport: Transport | None = None,
    select: Selection = "all",
    *,
    archive_name: str | None = None,
    signed_at: datetime | None = None,
    lifetime_s: int = objects.URL_LIFETIME_S,
    full_path_keys: bool = False,
    time_column: str | None = None,
    max_volume_bytes: int | None = None,
) -> DataFrame:
    """Run `stage_and_archive`, then upload each archive with a presigned PUT.

    Returns the manifest with `object_key`, `get_url` and `expires_at`. The object key is the
    archive's path relative to the staging directory, or its flattened full location if
    `full_path_keys` is set. `archive_name` and `signed_at` default to the current time.

    Key collisions fail the job before any upload, and a failed upload fails it before any URL is
    returned. A partition larger than the bucket's `max_put_bytes` fails the job before archiving;
    use `max_volume_bytes` to split it into volumes.
    """
    spark = df.sparkSession
    archives_df = stage_and_archive(
        df,
        staging_root,
        by,
        select,
        replace(Placement.inside(archive_name), max_bytes=bucket.max_put_bytes),
        time_column=time_column,
        max_volume_bytes=max_volume_bytes,
    )
    base_path = (
        None if full_path_keys else scratch.qualify_location(spark, staging_root)
    )
    objects_df = objects.assign_object_keys(
        archives_df, F.col("archive_path"), base_path
    )
    objects_df = objects_df.withColumn("bucket_name", F.lit(bucket.name))
    results_df = uploading.sign_and_upload(
        objects.reject_collisions(objects_df).withColumn(
            "source", F.col("archive_path")
        ),
        bucket.as_table(spark),
        transport or HttpTransport(),
        signed_at=signed_at,
        lifetime_s=lifetime_s,
    )
    return results_df.select(*objects_df.columns, "expires_at", "get_url")

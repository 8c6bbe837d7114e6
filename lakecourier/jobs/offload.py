"""Offload cold partitions to an object store and delete their files once the copies are verified.

Each partition is archived, uploaded, read back and compared byte by byte. Its files are then added
to a persistent offload record, with their object's bucket, key and checksum. A file is deleted only
if it is recorded, has not changed since, and (as throughout the library) was created by this run.
For older files, the record is a verified list of what their owner can safely delete.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecourier.functions import times
from lakecourier.operators import (
    archiving,
    cleanup,
    downloading,
    objects,
    partitions,
    skew,
    staging,
    uploading,
)
from lakecourier.operators.archiving import Placement
from lakecourier.operators.objects import OBJECT_KEY
from lakecourier.runtime import scratch
from lakecourier.sources import listing, manifests, storage
from lakecourier.sources.http import HttpTransport, Transport

RECORD_SCHEMA = """root string, partition_name string, path string, length bigint, modified_at timestamp,
    bucket_name string, object_key string, checksum string"""

_PARTITION_COLUMNS = list(partitions.PARTITION_KEY)
_FILE_COLUMNS = [*_PARTITION_COLUMNS, "path", "length", "modified_at"]


def offload_cold_partitions(
    target_area: str,
    cutoff: datetime,
    settings: DataFrame,
    buckets: DataFrame,
    record_path: str,
    transport: Transport | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Offload each partition whose data files were all last modified before `cutoff`.

    `settings` maps each table's folder name, `root`, to a `bucket_name`. The object key is
    `<table>~<partition>~<yyyyMMddHHmmss>.tar`, timestamped with `run_at`; keys already recorded at
    `record_path` are never overwritten. Tar files and versioned tables are skipped.

    Returns `table`, `partition_name`, its first `error` and an `outcome`: 'kept', 'undelivered',
    'corrupt', 'offloaded', or 'copied' if the object is verified but source files remain. Failures
    are isolated per partition, and an interrupted run can be resumed by rerunning it.
    """
    spark = settings.sparkSession
    record_path = scratch.qualify_location(spark, record_path)
    all_entries = listing.walk(listing.list_tables(spark, target_area))
    entries = partitions.get_partition_entries(all_entries)
    is_data = partitions.is_data_file() & ~F.col("path").rlike(
        storage.PARTIAL_FILE_PATTERN
    )
    last_modified = F.max(F.when(is_data, F.col("modified_at")))
    partition_mtimes = entries.groupBy("table", *_PARTITION_COLUMNS).agg(
        last_modified.alias("newest")
    )
    versioned_roots = all_entries.filter(
        F.col("path") == manifests.CURRENT_POINTER_PATH
    ).select("root")
    cold_partitions = partition_mtimes.filter(
        F.col("newest") < F.lit(times.as_utc(cutoff))
    ).select(_PARTITION_COLUMNS)
    cold_partitions = scratch.save(
        skew.lookup_join(cold_partitions, versioned_roots, ["root"], "left_anti")
    )

    recorded_files = read_offload_record(spark, record_path)
    cold_files = skew.lookup_join(
        entries.filter(is_data), cold_partitions, _PARTITION_COLUMNS, "left_semi"
    )
    bucket_lookup = settings.selectExpr("root AS table", "bucket_name")
    new_files = skew.lookup_join(
        cold_files.join(recorded_files, _FILE_COLUMNS, "left_anti"),
        bucket_lookup,
        ["table"],
        "left",
    )
    new_files = scratch.save(new_files.select(*_FILE_COLUMNS, "is_dir", "bucket_name"))
    uploads = _upload_partitions(
        new_files, recorded_files, buckets, transport or HttpTransport(), run_at
    )
    verified_files = skew.lookup_join(
        new_files.drop("bucket_name"),
        uploads.filter("error IS NULL"),
        _PARTITION_COLUMNS,
    )
    verified_files.select(recorded_files.columns).write.mode("append").parquet(
        record_path
    )

    # List the partitions again so that files written during the upload are not deleted.
    current_entries = listing.walk(
        cold_partitions.withColumn("path", F.col("partition_name"))
    )
    deletable_files = current_entries.join(
        read_offload_record(spark, record_path), _FILE_COLUMNS, "left_semi"
    )
    deletions = cleanup.delete_files(deletable_files, "record")
    remaining_files = current_entries.filter(is_data).join(
        deletions.filter("is_deleted"), _FILE_COLUMNS, "left_anti"
    )

    step_results = skew.union_by_name(
        partition_mtimes.drop("newest"),
        cold_partitions.selectExpr("*", "true AS is_cold"),
        uploads.select(*_PARTITION_COLUMNS, "fault", "error"),
        deletions.select(*_PARTITION_COLUMNS, "error"),
        remaining_files.selectExpr(*_PARTITION_COLUMNS, "true AS is_left"),
    )
    outcome_expr = """CASE WHEN count(is_cold) = 0 THEN 'kept' WHEN count(fault) > 0 THEN max(fault)
                      WHEN count(is_left) > 0 THEN 'copied' ELSE 'offloaded' END AS outcome"""
    report = step_results.groupBy(_PARTITION_COLUMNS).agg(
        F.max("table").alias("table"),
        F.expr(outcome_expr),
        F.min("error").alias("error"),
    )
    return report.select("table", "partition_name", "outcome", "error")


def read_offload_record(spark: SparkSession, record_path: str) -> DataFrame:
    """Return every file with a verified copy in the object store, and that copy's location."""
    return staging.read_table(spark, record_path, StructType.fromDDL(RECORD_SCHEMA))


def _upload_partitions(
    files: DataFrame,
    recorded_files: DataFrame,
    buckets: DataFrame,
    transport: Transport,
    run_at: datetime | None,
) -> DataFrame:
    """Upload and verify each partition; return its object and `checksum`, or `fault` and `error`."""
    spark = files.sparkSession
    archive_dir = scratch.new_scratch_location(spark, "archives")
    placement = Placement.in_area(archive_dir, times.archive_name(run_at))
    archives = archiving.archive_from_listing(
        files, placement, hive_only=True, on_error="record"
    )
    keyed_archives = objects.assign_object_keys(
        archives, F.col("archive_path"), archive_dir
    )
    existing_keys = recorded_files.select(
        *OBJECT_KEY, F.lit(True).alias("is_taken")
    ).distinct()
    keyed_archives = skew.lookup_join(
        objects.with_collision_flag(keyed_archives), existing_keys, OBJECT_KEY, "left"
    ).withColumns(
        {
            "collides": F.expr("collides OR is_taken IS TRUE"),
            "source": F.expr("if(error IS NULL, archive_path, NULL)"),
            "pack_error": F.col("error"),
        }
    )
    uploads = uploading.sign_and_upload(
        keyed_archives, buckets, transport, on_error="record"
    )
    successful_uploads = uploads.filter("error IS NULL").withColumnRenamed(
        "archive_bytes", "n_bytes"
    )
    comparisons = downloading.compare_with_sources(
        successful_uploads, _PARTITION_COLUMNS, transport
    )
    cleanup.delete_scratch_folder(spark, archive_dir)
    return uploads.join(
        comparisons.withColumnRenamed("error", "why"), _PARTITION_COLUMNS, "left"
    ).selectExpr(
        *(*_PARTITION_COLUMNS, *OBJECT_KEY, "checksum"),
        """CASE WHEN differs OR outcome = 'corrupt' THEN 'corrupt'
                WHEN coalesce(error, why) IS NOT NULL THEN 'undelivered' END AS fault""",
        "coalesce(pack_error, error, why) AS error",
    )

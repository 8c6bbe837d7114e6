"""End-to-end release jobs: archive, deliver, announce, publish and clean up, in that order.

Archiving runs first because publishing moves the files out of staging, and data is published only
after it is delivered to the consumer. A staging folder must not be written to during its release.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecourier.functions import paths, times
from lakecourier.jobs.consumer import Consumer
from lakecourier.operators import (
    announcing,
    archiving,
    cleanup,
    objects,
    partitions,
    publishing,
    skew,
    staging,
    uploading,
)
from lakecourier.operators.archiving import Placement
from lakecourier.runtime import scratch, tasks
from lakecourier.sources import listing, storage
from lakecourier.sources.http import HttpTransport, Transport

# Maps each load date (`yyyyMMdd`) to its staging folder.
LoadPaths = dict[str, str]

_LOAD_COLUMN = "load_day"


def release_folders(
    spark: SparkSession,
    staging_area: str,
    archive_area: str,
    target_area: str,
    consumer: Consumer,
    run_at: datetime | None = None,
    *,
    overwrite: bool = False,
    include_empty: bool = False,
    max_volume_bytes: int | None = None,
) -> DataFrame:
    """Release each table folder in the staging area to the target folder of the same name.

    Partitions are appended, or replace the whole table if `overwrite` is set. Partitions without
    data files are skipped unless `include_empty` is set, so empty folders left by one release are
    ignored by the next. A table whose listing, archive, upload or notice fails is left untouched
    and does not block other tables. `run_at` is used in the tar names and must be unique per run.

    Returns one row per `table` with `n_partitions`, `n_delivered`, `n_notices`, `n_not_cleaned`,
    its first `error`, and `status`: 'released', 'held', 'no_partition', or 'failed' if a file move
    failed.
    """
    archive_area = scratch.qualify_location(spark, archive_area)
    target_root = F.concat(
        F.lit(f"{scratch.qualify_location(spark, target_area)}/"), "table"
    )
    tables = listing.list_tables(spark, staging_area).withColumn(
        "target_root", target_root
    )
    all_entries = listing.walk(tables, on_error="record")
    listing_errors = all_entries.filter("error IS NOT NULL")
    entries = (
        all_entries
        if listing_errors.isEmpty()
        else _drop_failed_roots(all_entries, listing_errors)
    ).drop("error")
    if not include_empty:
        entries = scratch.save(_drop_empty_partitions(entries))
    partition_dirs = (
        partitions.get_partition_entries(entries).filter("is_dir").select("root")
    )

    placement = Placement.in_area(archive_area, times.archive_name(run_at))
    archives = archiving.archive_from_listing(
        entries,
        placement,
        hive_only=True,
        max_volume_bytes=max_volume_bytes,
        on_error="record",
    )
    keyed_archives = objects.assign_object_keys(
        archives, F.col("archive_path"), archive_area
    )
    uploads = consumer.upload(keyed_archives, "record")
    notices = consumer.announce(_drop_failed_roots(uploads, uploads), "record")

    publishable = _drop_failed_roots(entries, uploads, notices)
    if overwrite:
        moves = publishing.overwrite_from_listing(publishable, "record")
    else:
        moves = publishing.append_from_listing(
            publishable.filter(partitions.is_partition_entry()), "record"
        )
    non_partition_entries = _drop_failed_roots(
        entries.filter(~partitions.is_partition_entry()), uploads, notices, moves
    )
    non_partition_entries = skew.lookup_join(
        non_partition_entries, partition_dirs.distinct(), ["root"], "left_semi"
    )
    deletions = cleanup.prune_from_listing(
        non_partition_entries, keep_nested_archives=True, on_error="record"
    )

    step_results = skew.union_by_name(
        entries.filter("path = ''").select("root", "table"),
        listing_errors.selectExpr("root", "table", "error AS hold_error"),
        partition_dirs.selectExpr("root", "1 AS n_partitions"),
        archives.selectExpr("root", "error AS pack_error"),
        uploads.selectExpr(
            "root", "int(error IS NULL) AS n_delivered", "error AS hold_error"
        ),
        notices.selectExpr(
            "root", "int(error IS NULL) AS n_notices", "error AS hold_error"
        ),
        moves.selectExpr("root", "error AS move_error"),
        deletions.selectExpr("root", "int(error IS NOT NULL) AS n_not_cleaned"),
    )
    status = """CASE WHEN count(hold_error) > 0 THEN 'held'
                     WHEN count(n_partitions) = 0 THEN 'no_partition'
                     WHEN count(move_error) > 0 THEN 'failed' ELSE 'released' END"""
    count_columns = ("n_partitions", "n_delivered", "n_notices", "n_not_cleaned")
    return step_results.groupBy("root").agg(
        F.max("table").alias("table"),
        F.expr(status).alias("status"),
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns),
        F.expr("coalesce(min(pack_error), min(hold_error), min(move_error)) AS error"),
    )


def release_datasets(
    settings: DataFrame,
    buckets: DataFrame,
    producers: DataFrame,
    api: announcing.Api,
    staging_area: str,
    archive_area: str,
    target_area: str,
    transport: Transport | None = None,
    run_at: datetime | None = None,
    *,
    signed_at: datetime | None = None,
) -> DataFrame:
    """Release each table folder listed in `settings`, using its configured bucket and producer.

    `settings` has one row per `root` (the folder name) with `bucket_name`, `producer_id` and
    `publish_mode`: 'overwrite' replaces the whole target and any other value appends. Every
    partition is archived, including empty ones. A table stops at its first failure, keeping its
    staging folder and target, and does not block other tables. A released table has no staged data
    left, so a rerun sends nothing.

    Returns one row per `table` with `n_objects`, `n_notices`, `n_not_cleaned`, its first `error`,
    and `status`: 'no_data', 'undelivered', 'unannounced', 'unpublished' or 'released'.
    """
    spark = settings.sparkSession
    staging_area, archive_area, target_area = (
        scratch.qualify_location(spark, area)
        for area in (staging_area, archive_area, target_area)
    )
    tables = settings.select(
        F.col("root").alias("table"),
        F.concat(F.lit(f"{staging_area}/"), "root").alias("root"),
        F.concat(F.lit(f"{target_area}/"), "root").alias("target_root"),
        "bucket_name",
        "producer_id",
        F.col("publish_mode").eqNullSafe("overwrite").alias("overwrites"),
    )
    all_entries = listing.walk(tables, on_error="record")
    is_data = partitions.is_partition_entry() & partitions.is_data_file()
    roots_with_data = all_entries.filter(is_data).select("root").distinct()
    entries = skew.lookup_join(
        _drop_failed_roots(all_entries, all_entries),
        roots_with_data,
        ["root"],
        "left_semi",
    )
    entries = scratch.save(entries.drop("error"))

    placement = Placement.in_area(archive_area, times.archive_name(run_at))
    archives = archiving.archive_from_listing(
        entries, placement, hive_only=True, on_error="record"
    )
    keyed_archives = objects.assign_object_keys(
        archives, F.col("archive_path"), archive_area
    )
    keyed_archives = keyed_archives.withColumn(
        "source", F.expr("if(error IS NULL, archive_path, NULL)")
    )
    uploads = uploading.sign_and_upload(
        keyed_archives,
        buckets,
        transport or HttpTransport(),
        signed_at=signed_at,
        on_error="record",
    )
    presigned = objects.presign(
        _drop_failed_roots(uploads, uploads), buckets, objects.GET_ONLY, signed_at
    )
    notices = announcing.announce(presigned, producers, api, "record")

    publishable = scratch.save(_drop_failed_roots(entries, uploads, notices))
    appended = publishing.append_from_listing(
        publishable.filter("NOT overwrites"), "record"
    )
    overwritten = publishing.overwrite_from_listing(
        publishable.filter("overwrites"), "record"
    )
    non_partition_entries = _drop_failed_roots(
        publishable.filter(~partitions.is_partition_entry()), appended, overwritten
    )
    deletions = cleanup.prune_from_listing(
        non_partition_entries, keep_nested_archives=True, on_error="record"
    )

    step_results = skew.union_by_name(
        tables.select("root", "table"),
        roots_with_data.selectExpr("root", "true AS has_data"),
        all_entries.filter("error IS NOT NULL").selectExpr(
            "root", "error AS undelivered"
        ),
        uploads.selectExpr(
            "root", "int(error IS NULL) AS n_objects", "error AS undelivered"
        ),
        notices.selectExpr(
            "root", "int(error IS NULL) AS n_notices", "error AS unannounced"
        ),
        *(
            moves.selectExpr("root", "error AS unpublished")
            for moves in (appended, overwritten)
        ),
        deletions.selectExpr("root", "int(error IS NOT NULL) AS n_not_cleaned"),
    )
    error_columns = ("undelivered", "unannounced", "unpublished")
    failure_cases = " ".join(
        f"WHEN count({name}) > 0 THEN '{name}'" for name in error_columns
    )
    status = f"CASE {failure_cases} WHEN count(has_data) > 0 THEN 'released' ELSE 'no_data' END"
    count_columns = ("n_objects", "n_notices", "n_not_cleaned")
    return step_results.groupBy("root").agg(
        F.max("table").alias("table"),
        F.expr(status).alias("status"),
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns),
        F.coalesce(*map(F.min, error_columns)).alias("error"),
    )


def release_loads(
    df: DataFrame,
    load_column: str,
    partition_by: Sequence[str],
    staging_area: str,
    target_root: str,
    ledger_dir: str,
    consumer: Consumer,
) -> list[str]:
    """Release each load in `df` that is not yet in `ledger_dir`, and return the released dates.

    A load is the set of rows with the same date in `load_column`. Its partitions are uploaded as
    `<folder>~<yyyyMMdd>000000.tar` and then appended to the target. All pending loads go through
    each step as one batch. One JSON file is written to the ledger when a load is delivered and
    another when it is published, so a run interrupted in between can be resumed without duplicate
    deliveries or appends.
    """
    spark = df.sparkSession
    target_root = scratch.qualify_location(spark, target_root)
    ledger_dir = scratch.qualify_location(spark, ledger_dir)
    delivered = _read_ledger(ledger_dir, "delivered")
    published = _read_ledger(ledger_dir, "published")
    interrupted_loads = {
        day: root for day, root in delivered.items() if day not in published
    }

    load_date = F.col(load_column)
    is_delivered = load_date.isin(
        [datetime.strptime(day, "%Y%m%d").date() for day in delivered]
    )
    day = F.coalesce(
        F.date_format(load_date, "yyyyMMdd"), F.raise_error(f"{load_column} is null")
    )
    pending = df.filter(load_date.isNull() | ~is_delivered).withColumn(
        _LOAD_COLUMN, day
    )
    staging_dir = (
        f"{scratch.qualify_location(spark, staging_area)}/release-{uuid.uuid4().hex}"
    )

    with scratch.scope(spark):
        if interrupted_loads:
            _resume_interrupted_loads(spark, interrupted_loads, target_root, ledger_dir)
        try:
            new_loads = _stage_loads(pending, staging_dir, partition_by)
            if new_loads:
                entries = _list_loads(spark, new_loads, target_root)
                _deliver_loads(entries, consumer)
        except Exception:
            storage.delete_temp(staging_dir)
            raise
        # A failure after this point keeps the staging folder so that the next run can resume.
        if new_loads:
            _write_ledger(ledger_dir, "delivered", new_loads)
            publishing.append_from_listing(entries)
            _write_ledger(ledger_dir, "published", new_loads)
        storage.delete_temp(staging_dir)
    return sorted([*interrupted_loads, *new_loads])


def _drop_failed_roots(df: DataFrame, *results: DataFrame) -> DataFrame:
    """Drop the rows whose `root` has an error in any of `results`."""
    failed_roots = skew.union_by_name(
        *(r.filter("error IS NOT NULL").select("root") for r in results)
    )
    return skew.lookup_join(df, failed_roots.distinct(), ["root"], "left_anti")


def _drop_empty_partitions(entries: DataFrame) -> DataFrame:
    has_data = F.bool_or(partitions.is_data_file())
    partition_stats = partitions.aggregate_by_partition(
        partitions.get_partition_entries(entries), has_data=has_data
    )
    with_partition_name = entries.withColumn("partition_name", paths.first_segment())
    filtered = skew.lookup_join(
        with_partition_name,
        partition_stats.filter("NOT has_data"),
        partitions.PARTITION_KEY,
        "left_anti",
    )
    return filtered.drop("partition_name")


def _stage_loads(
    df: DataFrame, staging_dir: str, partition_by: Sequence[str]
) -> LoadPaths:
    staging.write_partitioned(df, staging_dir, [_LOAD_COLUMN, *partition_by])
    dir_names = [
        entry.name for entry in storage.list_entries(staging_dir) if entry.is_dir
    ]
    return {name.partition("=")[2]: f"{staging_dir}/{name}" for name in dir_names}


def _list_loads(spark: SparkSession, loads: LoadPaths, target_root: str) -> DataFrame:
    rows = [(day, root, target_root) for day, root in loads.items()]
    return listing.walk(
        tasks.create_config_df(
            spark, "day string, root string, target_root string", rows
        )
    )


def _deliver_loads(entries: DataFrame, consumer: Consumer) -> None:
    placement = Placement.in_area(
        scratch.new_scratch_location(entries.sparkSession, "archives")
    )
    archives = archiving.archive_from_listing(entries, placement, hive_only=True)
    object_key = F.expr("concat(partition_name, '~', day, '000000.tar')")
    consumer.announce(consumer.upload(archives.withColumn("object_key", object_key)))


def _resume_interrupted_loads(
    spark: SparkSession, loads: LoadPaths, target_root: str, ledger_dir: str
) -> None:
    """Finish publishing delivered loads. Emptied folders owned by another run are not deleted."""
    publishing.append_from_listing(_list_loads(spark, loads, target_root))
    _write_ledger(ledger_dir, "published", loads)
    staging_dirs = {storage.parent_of(root) for root in loads.values()}
    if owned_dirs := [
        staging_dir
        for staging_dir in staging_dirs
        if scratch.is_own(spark, staging_dir)
    ]:
        cleanup.drop_datasets(listing.create_roots_df(spark, *owned_dirs))


def _write_ledger(ledger_dir: str, state: str, loads: LoadPaths) -> None:
    for day, root in loads.items():
        with storage.write_atomically(f"{ledger_dir}/{day}.{state}.json") as out:
            out.write(json.dumps({"day": day, "state": state, "root": root}).encode())


def _read_ledger(ledger_dir: str, state: str) -> LoadPaths:
    """Return the loads that have reached `state`, at most one per calendar day."""
    loads = {}
    for entry in storage.list_entries(ledger_dir):
        if entry.name.endswith(f".{state}.json"):
            with storage.open_file(f"{ledger_dir}/{entry.name}") as source:
                record = json.load(source)
            loads[record["day"]] = record["root"]
    return loads

"""Write and read partitioned Parquet tables."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lakecourier.functions import hive, times
from lakecourier.operators import cleanup, object_swap, object_writing, swapping
from lakecourier.runtime import ownership, scratch
from lakecourier.sources import file_tree, listing, manifests, storage

_log = logging.getLogger(__name__)


def stage_partitioned(
    rows: DataFrame, location: str, by: Sequence[str], time_column: str | None = None
) -> str:
    """Overwrite `location` with `rows` in Hive-style partitions and return the qualified location.

    Existing content is replaced only once the new table is complete; see `swapping`. With
    `time_column`, each partition folder's modification time is set to that of its latest row, so
    partition recency depends on the data rather than on task completion order. This requires a
    mounted file system. For object stores, see `object_writing`; if a store has no
    `storage.object_client`, the table is written to the run folder first and then copied.
    """
    spark = rows.sparkSession
    location = scratch.qualify_location(spark, location)
    if time_column and storage.mounted_path(location) is None:
        raise ValueError(f"folder times cannot be set at {location}")
    replace_fn = (
        _replace_folder
        if storage.supports_folder_rename(location)
        else _replace_objects
    )
    if backup_location := replace_fn(rows, location, by):
        _log.warning(
            "replaced %s; its old content is kept at %s", location, backup_location
        )
    if time_column:
        latest_times = read_table(spark, location, rows.schema).groupBy(by[0])
        latest_times = latest_times.agg(F.max(time_column).alias("newest"))
        folders_df = latest_times.select(
            F.concat(F.lit(f"{location}/"), hive.partition_path(by[:1])).alias(
                "location"
            ),
            times.truncate_to_seconds("timestamp(newest)").alias("modified_at"),
        )
        file_tree.set_modification_times(folders_df)
    return location


def write_partitioned(rows: DataFrame, location: str, by: Sequence[str]) -> None:
    """Write a new table in evenly sized files, coalescing small partitions and splitting skewed ones."""
    normalize_partition_values(rows, by).hint("rebalance", *by).write.partitionBy(
        *by
    ).parquet(location)


def normalize_partition_values(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replace strings that map to the default partition with null, matching how they are read back.

    Otherwise Spark's writer would open two files with the same name in that folder and fail.
    """
    string_columns = [
        name for name in by if isinstance(rows.schema[name].dataType, StringType)
    ]
    return rows.withColumns({name: hive.stored_value(name) for name in string_columns})


def read_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    version_id: str | None = None,
) -> DataFrame:
    """Read a partitioned table in schema column order. A missing table is read as empty.

    The explicit schema preserves partition values such as `0042` as strings. Tar archives and
    marker files are ignored. For a versioned table, one complete version is read: `version_id` if
    given, otherwise the current one. Its files are passed to Spark explicitly instead of relying on
    Spark's file listing.
    """
    location = scratch.qualify_location(spark, location)
    df = None
    if storage.stat(location) and not manifests.is_versioned(location):
        df = _create_reader(spark, schema).parquet(location).select(*schema.names)
    # Check again: the first release may have started writing files while Spark was listing them.
    version = (
        manifests.load_usable_version(location, version_id)
        if version_id
        else manifests.current(location)
    )
    if version:
        return read_files(
            spark, location, schema, manifests.iter_file_locations(location, version)
        )
    return read_files(spark, location, schema, ()) if df is None else df


def read_files(
    spark: SparkSession, root: str, schema: StructType, locations: Iterable[str]
) -> DataFrame:
    """Read the given files, with partition values, from the table at the fully qualified `root`."""
    escaped_paths = [
        re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", file)
        for file in locations
        if _is_visible_to_spark(file[len(root) :])
    ]
    if not escaped_paths:
        return spark.createDataFrame([], schema).limit(0)
    return (
        _create_reader(spark, schema)
        .option("basePath", root)
        .parquet(*escaped_paths)
        .select(*schema.names)
    )


def _create_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    return spark.read.schema(schema).option("pathGlobFilter", "*.parquet")


def _is_visible_to_spark(path: str) -> bool:
    """Return whether Spark's own listing of the table would include this file."""
    return path.endswith(".parquet") and not re.search(r"/(\.|_[^/=]*(/|$))", path)


def _replace_folder(rows: DataFrame, location: str, by: Sequence[str]) -> str | None:
    if storage.stat(location) is None:
        write_partitioned(rows, location, by)
        ownership.record_tree(rows.sparkSession, location)
        return None
    with scratch.work_folder(location) as work_folder:
        write_partitioned(rows, work_folder, by)
        ownership.record_tree(rows.sparkSession, work_folder)
        return swapping.swap_table(rows.sparkSession, work_folder, location)


def _replace_objects(rows: DataFrame, location: str, by: Sequence[str]) -> str | None:
    spark = rows.sparkSession
    if storage.object_client(location):
        return object_swap.remove_stale_objects(
            object_writing.write_objects(rows, location, by), location
        )
    write_partitioned(
        rows, scratch_folder := scratch.new_scratch_location(spark, "staging"), by
    )
    files_df = listing.list_files(
        listing.create_roots_df(spark, scratch_folder)
    ).filter("endswith(path, '.parquet')")
    copied_df = object_swap.copy_objects(files_df.filter("NOT is_dir"), location)
    cleanup.delete_scratch_folder(spark, scratch_folder)
    return object_swap.remove_stale_objects(copied_df, location)

"""Modify a published Parquet table by rewriting only the affected partitions.

Concurrent writers are not supported. A rewrite that would lose data is rejected: the schema must
include all of the table's fields, including nested ones, and partitions may contain only Parquet
files. Partitions are swapped one at a time, so an interrupted run may leave some old, some new, and
some missing between their two renames. To allow recovery, all new partitions and a commit record
are first moved into the table in one step, and the next rewrite starts by completing those swaps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecourier.functions import hive, paths
from lakecourier.operators import skew, staging, swapping
from lakecourier.runtime import ownership, scratch, tasks
from lakecourier.sources import listing, manifests, storage

ROWS_PER_FILE = 1_000_000
# Maximum number of partitions to list explicitly in an IN filter.
MAX_NAMED_PARTITIONS = 10_000
# Folder inside the table that holds rewritten partitions until they are swapped in.
REWRITE_TEMP_FOLDER = "_rewritten"
# Table inside that folder listing every partition that the rewrite replaces or removes.
COMMIT_RECORD = "_swaps"

_IS_VISIBLE_FILE_EXPR = (
    "NOT is_dir AND left(substring_index(path, '/', -1), 1) NOT IN ('_', '.')"
)
_IS_PARQUET_EXPR = "endswith(path, '.parquet')"


def get_latest_records(
    df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `version` for each key, using map-side aggregation."""
    latest_row = F.max_by(F.struct(*df.columns), F.struct(*version))
    return df.groupBy(*key).agg(latest_row.alias("_row")).select("_row.*")


def upsert(
    changes_df: DataFrame,
    target: str,
    by: Sequence[str],
    key: Sequence[str],
    version: Sequence[str],
) -> DataFrame:
    """Merge rows into a table that holds one current row per key across all partitions.

    A change replaces a row only if its version is higher, so the merge is idempotent and rerunning
    it completes an interrupted one. Returns the rewritten partitions, identified by `path`.
    """
    spark = changes_df.sparkSession
    target = scratch.qualify_location(spark, target)
    _recover_interrupted_rewrite(spark, target)
    existing_df = _read_all_columns(spark, target, changes_df.schema)
    incoming_df = get_latest_records(
        staging.normalize_partition_values(changes_df, by), key, version
    )
    versions_df = existing_df.select(
        *key, F.struct(*version).alias("_held"), F.struct(*by).alias("_from")
    )
    # One row per change and existing version of its key. Materialized, as it is read three times.
    compared_df = scratch.save(
        skew.lookup_join(incoming_df, versions_df, key, "left").withColumn(
            "_wins", F.col("_held").isNull() | (F.struct(*version) > F.col("_held"))
        )
    )
    updates_df = compared_df.filter("_wins AND _held IS NOT NULL")
    upserts_df = skew.lookup_join(
        compared_df, compared_df.filter("NOT _wins").select(*key), key, "left_anti"
    )
    upserts_df = upserts_df.select(*changes_df.columns).dropDuplicates(list(key))
    affected_df = scratch.save(
        upserts_df.select(*by).union(updates_df.select("_from.*")).distinct()
    )

    superseded_df = updates_df.select(*key, "_held")
    unchanged_df = _filter_to_partitions(existing_df, affected_df, by).withColumn(
        "_held", F.struct(*version)
    )
    unchanged_df = skew.lookup_join(
        unchanged_df, superseded_df, [*key, "_held"], "left_anti"
    ).drop("_held")
    with scratch.work_folder(target) as work_folder:
        staging.write_partitioned(unchanged_df.unionByName(upserts_df), work_folder, by)
        return _replace_partitions(
            work_folder,
            target,
            affected_df.select(hive.partition_path(by).alias("path")),
        )


def compact(
    spark: SparkSession,
    target: str,
    schema: StructType,
    by: Sequence[str],
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Rewrite each partition of n rows into exactly ceil(n / rows_per_file) files.

    Partitions that already have that many files are skipped. Returns one row per partition: its
    partition values, `path`, `n_rows`, `files_before` and `files_after`.
    """
    target = scratch.qualify_location(spark, target)
    if storage.stat(target) is None:
        raise FileNotFoundError(f"table {target} does not exist")
    _recover_interrupted_rewrite(spark, target)
    df = _read_all_columns(spark, target, schema).select(
        "*",
        F.expr("_metadata.file_path AS _file"),
        F.expr("_metadata.row_index AS _index"),
    )
    # Per-file row counts give each row an offset within its partition, without sorting the rows.
    row_counts_df = scratch.save(df.groupBy(*by, "_file").agg(F.count("*").alias("_n")))
    files_df = listing.list_files(listing.create_roots_df(spark, target))
    files_df = files_df.filter(f"{_IS_VISIBLE_FILE_EXPR} AND {_IS_PARQUET_EXPR}")
    file_counts_df = files_df.groupBy(paths.parent().alias("path")).agg(
        F.count("*").alias("files_before")
    )
    report_df = row_counts_df.groupBy(*by).agg(F.sum("_n").alias("n_rows"))
    report_df = report_df.withColumn("path", hive.partition_path(by)).join(
        file_counts_df, "path"
    )
    report_df, counts = scratch.save_with_counts(
        report_df.withColumn(
            "files_after", F.expr(f"(n_rows - 1) DIV {rows_per_file} + 1")
        ),
        to_rewrite="files_before <> files_after",
    )
    if not counts["to_rewrite"]:
        return report_df

    to_compact_df = report_df.filter("files_before <> files_after")
    offsets_df = skew.with_running_totals(
        row_counts_df, by, ["_file"], {"_end": F.col("_n")}
    )
    offsets_df = offsets_df.selectExpr("_file", "_end - _n AS _start")
    indexed_df = skew.lookup_join(
        _filter_to_partitions(df, to_compact_df.select(*by), by), offsets_df, ["_file"]
    )
    file_index = F.expr(f"(_start + _index) DIV {rows_per_file}")
    # For each table partition, a task receives only full files plus at most the one partial file.
    repartitioned_df = indexed_df.repartition(*by, file_index).select(*schema.names)
    with scratch.work_folder(target) as work_folder:
        repartitioned_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
            *by
        ).parquet(work_folder)
        _replace_partitions(work_folder, target, to_compact_df.select("path"))
    return report_df


def _read_all_columns(
    spark: SparkSession, target: str, schema: StructType
) -> DataFrame:
    """Read a table after validating that `schema` covers the fields in every Parquet footer."""
    if manifests.is_versioned(target):
        raise ValueError(
            f"{target} is published as versions, whose files must stay as they are"
        )
    files_df = listing.list_files(listing.create_roots_df(spark, target))
    files_df = files_df.filter(f"{_IS_VISIBLE_FILE_EXPR} AND {_IS_PARQUET_EXPR}")
    unknown_fields_df = tasks.explode_rows(
        tasks.repartition_for_io(
            files_df.select(paths.location().alias("location")), "location"
        ),
        partial(
            _find_unknown_fields, frozenset(_field_paths(tasks.arrow_schema(schema)))
        ),
        ["location"],
        "name string",
        drops=["location"],
    )
    if unknown_fields := unknown_fields_df.distinct().collect():
        field_names = sorted(row.name for row in unknown_fields)
        raise ValueError(f"rewriting {target} would lose the columns {field_names}")
    return staging.read_table(spark, target, schema)


def _find_unknown_fields(known: frozenset[tuple], location: str) -> list[tuple]:
    with storage.open_file(location) as source:
        unknown_paths = set(_field_paths(pq.read_schema(source))) - known
    return [
        (".".join(path),) for path in unknown_paths if path[:-1] not in unknown_paths
    ]


def _field_paths(fields: Iterable[pa.Field], prefix: tuple = ()) -> Iterator[tuple]:
    """Yield each field's path, normalizing list and map child names, which vary between writers."""
    for field in fields:
        yield (path := (*prefix, field.name))
        if pa.types.is_map(field_type := field.type):
            children = [
                pa.field("key", field_type.key_type),
                pa.field("value", field_type.item_type),
            ]
        elif hasattr(field_type, "value_field"):
            children = [pa.field("element", field_type.value_type)]
        else:
            children = field_type if pa.types.is_struct(field_type) else ()
        yield from _field_paths(children, path)


def _filter_to_partitions(
    df: DataFrame, partitions_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Filter to the given partitions with a predicate that allows partition pruning.

    If there are too many for an IN filter, use a range filter followed by a semi join.
    """
    folders_df = partitions_df.select(hive.partition_path(by).alias("_folder"))
    if (
        len(folder_rows := folders_df.take(MAX_NAMED_PARTITIONS + 1))
        <= MAX_NAMED_PARTITIONS
    ):
        return df.filter(
            hive.partition_path(by).isin([folder for (folder,) in folder_rows])
        )
    is_in_range = F.col("_folder").between(
        *folders_df.agg(F.min("_folder"), F.max("_folder")).first()
    )
    candidates_df = df.withColumn("_folder", hive.partition_path(by)).filter(
        is_in_range
    )
    return skew.lookup_join(candidates_df, folders_df, ["_folder"], "left_semi").drop(
        "_folder"
    )


def _replace_partitions(
    work_folder: str, target: str, affected_df: DataFrame
) -> DataFrame:
    """Replace the affected partitions, removing any for which no new data was written."""
    spark = affected_df.sparkSession
    root_col = F.explode(F.array(F.lit(work_folder), F.lit(target))).alias("root")
    entries_df = listing.walk(
        affected_df.select(root_col, "path", F.col("path").alias("partition"))
    )
    if non_parquet_file := entries_df.filter(
        f"{_IS_VISIBLE_FILE_EXPR} AND NOT {_IS_PARQUET_EXPR}"
    ).first():
        raise ValueError(
            f"rewriting {target} would lose {non_parquet_file.path}, which is not Parquet"
        )

    folders_df = entries_df.filter(
        (F.col("root") == work_folder) & F.expr("path = partition")
    )
    folders_df = folders_df.select("path", "is_dir")
    folders_df.write.parquet(f"{work_folder}/{COMMIT_RECORD}")
    temp_folder = f"{target}/{REWRITE_TEMP_FOLDER}"
    storage.make_folder(target)
    storage.move(work_folder, temp_folder)
    ownership.record_tree(spark, temp_folder)
    results_df = _apply_partition_swaps(temp_folder, target, folders_df)
    storage.delete_temp(temp_folder)
    return results_df


def _apply_partition_swaps(
    temp_folder: str, target: str, folders_df: DataFrame
) -> DataFrame:
    incoming_col = F.when(
        F.col("is_dir"), F.concat(F.lit(f"{temp_folder}/"), "path")
    ).alias("incoming")
    swaps_df = folders_df.select(
        F.lit(target).alias("target_root"), "path", incoming_col
    )
    return swapping.swap_folders(swaps_df).drop("incoming")


def _recover_interrupted_rewrite(spark: SparkSession, target: str) -> None:
    """Roll an interrupted rewrite forward. Swaps that already completed are no-ops."""
    temp_folder = f"{target}/{REWRITE_TEMP_FOLDER}"
    if storage.stat(temp_folder) is None:
        return
    if storage.stat(commit_location := f"{temp_folder}/{COMMIT_RECORD}"):
        folders_df = spark.read.schema("path string, is_dir boolean").parquet(
            commit_location
        )
        _apply_partition_swaps(temp_folder, target, folders_df)
    swap_schema = "target_root string, path string, incoming string"
    swapping.swap_folders(
        tasks.create_config_df(
            spark, swap_schema, [(target, REWRITE_TEMP_FOLDER, None)]
        )
    )

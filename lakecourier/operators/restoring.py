"""Restore files and table rows from tar archives. Work is distributed per member, not per archive.

As in `inspecting`, the column named by `source` holds an archive's location or its bytes.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from lakecourier.functions import hive, paths
from lakecourier.operators import inspecting
from lakecourier.operators.inspecting import MEMBER_RANGE_COLUMNS, ArchiveSource
from lakecourier.runtime import scratch, tasks
from lakecourier.sources import file_tree, storage

IS_PARQUET_EXPR = "endswith(member_name, '.parquet')"


def extract_archives(
    archives: DataFrame, source: str, archive_column: str, destination: str
) -> DataFrame:
    """Extract each valid archive into its own folder, named by a hash of `archive_column`.

    Returns one row per member name, whose `outcome` is 'extracted' (with the `location`, `length`
    and `sha256` of the written file), 'refused' if the name would escape the folder (path
    traversal), or 'failed' with an `error`. A corrupt archive yields one 'unsound' row and no files.
    """
    destination = scratch.qualify_location(archives.sparkSession, destination)
    members = inspecting.list_members(archives, source)
    members = members.filter("member_no IS NOT NULL OR status <> 'ok'")
    folder = F.concat(F.lit(f"{destination}/"), F.sha2(archive_column, 256))
    results = tasks.extend_rows(
        inspecting.deduplicate_members(members, archive_column).withColumn(
            "folder", folder
        ),
        _extract_member,
        ["folder", "member_name", *MEMBER_RANGE_COLUMNS],
        "outcome string, location string, length bigint, sha256 string, error string",
        drops=["member_source", "read_offset", "data_offset", "member_no"],
    )
    return scratch.save(results)


def read_archives(
    archives: DataFrame,
    schema: StructType,
    partition_by: Sequence[str],
    source: str = "archive_path",
    keeps: Sequence[str] = (),
) -> DataFrame:
    """Read the rows of a table partitioned by `partition_by` from its partition archives.

    The first partition column is parsed from the archive's `partition_name`, and nested ones from
    the folders in the member name. Only the columns in `schema` are read. `keeps` lists passthrough
    columns, which may be `member_name` or any column of `archives`. A corrupt archive fails the job.
    """
    extra_columns = [
        name for name in keeps if name not in ("partition_name", "member_name", source)
    ]
    members = inspecting.list_members(
        archives.select(source, "partition_name", *extra_columns), source
    )
    error_expr = "raise_error(concat('cannot read the archive of ', partition_name, ': ', status))"
    folders = [
        "partition_name",
        *(f"split(member_name, '/')[{n}]" for n in range(len(partition_by) - 1)),
    ]
    partition_values = {
        column: hive.partition_column_value(folder).cast(schema[column].dataType)
        for column, folder in zip(partition_by, folders)
    }
    members = members.filter(
        f"if(status = 'ok', {IS_PARQUET_EXPR}, {error_expr})"
    ).withColumns(partition_values)
    data_schema = StructType(
        [field for field in schema if field.name not in partition_by]
    )
    repartitioned = tasks.repartition_for_io(
        members, "partition_name", "member_name", "data_offset"
    )
    return read_members(repartitioned, data_schema, [*keeps, *partition_by]).select(
        *keeps, *schema.names
    )


def restore_from_latest_archives(
    archives: DataFrame,
    source: str,
    partition_column: str,
    schema: StructType,
    location: str,
) -> tuple[DataFrame, DataFrame]:
    """Restore rows from the latest valid archive in each `<partition_column>=<value>` folder.

    `archives` must have `path` and `created_at`. The rows are written as Parquet to
    `<location>/record=row`, with their archive's `path` and `partition_column` as a string.
    Members that are not readable Parquet are skipped. Returns the rows and a per-archive report
    with `status`, `is_chosen` and, for selected archives, `n_members` and `n_unreadable`.
    """
    spark = archives.sparkSession
    candidates = archives.select(
        "path", "created_at", source, paths.parent().alias("folder")
    )
    candidates = candidates.filter(
        paths.last_segment("folder").startswith(f"{partition_column}=")
    )
    verification_results = scratch.save(inspecting.verify_archives(candidates, source))
    valid_archives = verification_results.filter("status = 'ok'")
    latest_archives = valid_archives.groupBy("folder").agg(
        F.expr("max(struct(created_at, path)).path AS path")
    )

    members = inspecting.list_members(
        candidates.join(latest_archives, "path", "left_semi"), source
    )
    members = members.filter(f"member_no IS NULL OR {IS_PARQUET_EXPR}")
    partition_value = hive.partition_column_value("substring_index(folder, '/', -1)")
    members = inspecting.deduplicate_members(members, "path").withColumn(
        partition_column, partition_value
    )
    records = read_members(
        members, schema, ["path", partition_column, "member_name"], tolerant=True
    )
    # Write the data rows and the per-member status rows in a single pass.
    records = records.withColumn(
        "record", F.expr("if(is_readable IS NULL, 'row', 'member')")
    )
    records.write.partitionBy("record").parquet(location)
    records = spark.read.schema(records.schema).parquet(location)

    counts = records.filter("record = 'member'").groupBy("path", partition_column)
    counts = counts.agg(
        F.expr("count(member_name) AS n_members"),
        F.expr("count_if(NOT is_readable) AS n_unreadable"),
    )
    report = verification_results.select("path", "status").join(counts, "path", "left")
    rows = records.filter("record = 'row'").select(
        "path", partition_column, *schema.names
    )
    return rows, report.withColumn("is_chosen", F.expr("n_members IS NOT NULL"))


def read_members(
    members: DataFrame,
    schema: StructType,
    keeps: Sequence[str],
    tolerant: bool = False,
    exact: bool = False,
) -> DataFrame:
    """Read Parquet members, returning the passthrough columns `keeps` followed by those in `schema`.

    If `tolerant`, unreadable members are skipped instead of failing the job, and every member
    yields one extra status row with a non-null `is_readable`. If `exact`, a member with a missing
    column or a type mismatch is also treated as unreadable.
    """
    fields = [StructField(field.name, field.dataType) for field in schema]
    read_schema = StructType(
        fields + [StructField("is_readable", BooleanType())] * tolerant
    )
    reader = _read_parquet_or_skip if tolerant else _read_parquet
    read_fn = partial(
        reader, tasks.arrow_schema(read_schema), required=schema.names if exact else ()
    )
    return tasks.explode_batches(
        members.select(*keeps, *MEMBER_RANGE_COLUMNS),
        read_fn,
        MEMBER_RANGE_COLUMNS,
        read_schema,
    )


def _extract_member(
    folder: str, name: str | None, source: ArchiveSource, offset: int, length: int
) -> tuple:
    if name is None:
        return "unsound", None, None, None, None
    if name.startswith("/") or ".." in name.split("/"):
        return "refused", None, None, None, None
    location = f"{folder}/{name}"
    try:
        with inspecting.open_source(source) as archive, storage.write_atomically(
            location
        ) as out:
            for chunk in storage.read_range(archive, offset, length):
                out.write(chunk)
        return "extracted", location, *file_tree.digest(location), None
    except OSError as error:
        return "failed", None, None, None, f"{location}: {error}"


@contextmanager
def _propagate_storage_errors() -> Iterator[None]:
    """Re-raise storage errors so they fail the task, since Arrow also uses `OSError` for corrupt data."""
    try:
        yield
    except OSError as error:
        raise RuntimeError(f"storage failed: {error}") from error


class _MemberReader(storage.FileSlice):
    def read(self, size: int = -1) -> bytes:
        with _propagate_storage_errors():
            return super().read(size)


def _read_parquet(
    schema: pa.Schema,
    source: str | bytes,
    offset: int,
    length: int,
    required: Sequence[str] = (),
) -> Iterator[pa.RecordBatch]:
    """Yield a Parquet member's record batches, filling missing columns with nulls.

    For large members, only the requested columns are fetched.
    """
    with _propagate_storage_errors():
        archive = inspecting.open_source(source)
    with archive:
        member = _MemberReader(archive, offset, length)
        is_small = length <= storage.COPY_BUFFER_BYTES
        parquet_file = pq.ParquetFile(
            pa.BufferReader(member.read()) if is_small else member,
            coerce_int96_timestamp_unit="us",
        )
        actual_types = (
            {field.name: field.type for field in parquet_file.schema_arrow}
            if required
            else {}
        )
        if any(actual_types.get(name) != schema.field(name).type for name in required):
            raise pa.ArrowInvalid("a column is missing or of another type")
        for batch in parquet_file.iter_batches(
            tasks.BATCH_ROWS, columns=schema.names, use_threads=False
        ):
            columns_by_name = dict(zip(batch.schema.names, batch.columns))
            columns = [
                columns_by_name.get(name, pa.nulls(batch.num_rows))
                for name in schema.names
            ]
            cast_columns = [
                column if column.type == field.type else column.cast(field.type)
                for column, field in zip(columns, schema)
            ]
            yield pa.RecordBatch.from_arrays(cast_columns, schema=schema)


def _read_parquet_or_skip(
    schema: pa.Schema,
    source: ArchiveSource,
    offset: int,
    length: int,
    required: Sequence[str] = (),
) -> Iterator[pa.RecordBatch]:
    """Yield a member's record batches if it is readable, followed by an `is_readable` status row.

    The member is validated in a full first pass so its rows never need to be buffered in memory.
    """
    is_readable = True
    try:
        if source is not None:
            deque(_read_parquet(schema, source, offset, length, required), maxlen=0)
    except (pa.ArrowException, OSError):
        is_readable = False
    if source is not None and is_readable:
        yield from _read_parquet(schema, source, offset, length)
    yield pa.RecordBatch.from_pylist([{"is_readable": is_readable}], schema)

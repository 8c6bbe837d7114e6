"""Run small Python I/O functions over the rows of a DataFrame, in Arrow batches.

Timestamps are passed to these functions as epoch microseconds and may be returned in the same form.
"""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema as arrow_schema
from pyspark.sql.types import StructType

from lakecourier.runtime import scratch
from lakecourier.sources import storage
from lakecourier.sources.stores import StoreSettings

BatchIterator = Iterator[pa.RecordBatch]

# A task flushes its results to Spark once it has buffered this many rows or bytes.
BATCH_ROWS = 4096
BATCH_BYTES = 32 << 20
TASKS_PER_CORE = 4
# Files are hashed to groups of up to this many tasks, then balanced by size within each group.
LANE_TASKS = 16

_shipped_app_ids: set[str] = set()


def task_count(spark: SparkSession) -> int:
    """Tasks per I/O stage: `spark.lakecourier.tasks`, or else what suits the cores.

    A cluster gets several per core, so that a task with large files does not hold up the rest. One
    that grows on demand may have few cores at first, so it gets at least as many tasks as a shuffle
    has partitions.
    """
    if configured := spark.conf.get("spark.lakecourier.tasks", None):
        return int(configured)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return sc.defaultParallelism
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(TASKS_PER_CORE * sc.defaultParallelism, n_partitions)


def repartition_for_io(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Hash-partition rows across I/O tasks by `keys`.

    The partition count is explicit because a row that references a file is tiny compared with the
    I/O it triggers, and AQE would coalesce all rows into one partition. The keys are hashed an
    extra time because Spark would optimize away a shuffle that repeats the previous one.
    """
    return rows.repartition(task_count(rows.sparkSession), F.xxhash64(*keys))


def balance(rows: DataFrame, size: str, *keys: str) -> DataFrame:
    """Repartition files so each I/O task gets roughly equal bytes. A null `size` counts as small.

    Rows are hashed by `keys` to a task group, so no task sorts more than one group's rows. Within a
    group, files are assigned in snake order, largest first. Identical rows go to the same task,
    which keeps the assignment deterministic across retries.
    """
    n_tasks = task_count(rows.sparkSession)
    n_groups = -(-n_tasks // LANE_TASKS)
    group_size = n_tasks // n_groups
    group_id = F.pmod(F.xxhash64(*keys), F.lit(n_groups))
    size_rank = (
        F.rank().over(Window.partitionBy(group_id).orderBy(F.desc(size), *keys)) - 1
    )
    cycle_offset = size_rank % (2 * group_size)
    task_id = (
        group_id * group_size + F.least(cycle_offset, 2 * group_size - 1 - cycle_offset)
    ).cast("int")
    return (
        rows.withColumn("_task", task_id)
        .repartitionById(n_groups * group_size, "_task")
        .drop("_task")
    )


def create_config_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame of settings. Unlike literals, they never appear in a query plan."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(_to_batch(list(rows), arrow_schema(spark_schema))), spark_schema
    )


def run(rows: DataFrame) -> None:
    """Evaluate `rows` for side effects only, discarding the output."""
    rows.write.format("noop").mode("append").save()


def map_rows(
    rows: DataFrame,
    work: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Apply `work` to each partition as an ordered iterator of tuples and return the rows it yields."""
    result_schema = arrow_schema(schema)

    def process_batches(batches: BatchIterator) -> BatchIterator:
        results = iter(work(row for batch in batches for row in _to_tuples(batch)))
        while chunk := list(islice(results, BATCH_ROWS)):
            yield _to_batch(chunk, result_schema)

    return map_in_arrow(rows, process_batches, schema)


def explode_rows(
    rows: DataFrame,
    work: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    result_ddl: str,
    *,
    drops: Sequence[str] = (),
    resource: AbstractContextManager | None = None,
) -> DataFrame:
    """Call `work` with each row's `input_cols` and emit one row per tuple it yields.

    The tuples populate the columns declared in `result_ddl`. All other columns except `drops` are
    passed through, which avoids joining the results back. `resource` stays open for the whole task.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_schema = StructType(
        [f for f in rows.schema if f.name not in {*drops, *result_schema.names}]
    )
    result_arrow_schema = arrow_schema(result_schema)
    passthrough_cols = passthrough_schema.names
    has_binary = pa.binary() in result_arrow_schema.types

    def get_size(result: tuple) -> tuple[int, int]:
        return 1, (
            sum(len(value) for value in result if type(value) is bytes)
            if has_binary
            else 0
        )

    def process_batches(batches: BatchIterator) -> BatchIterator:
        with resource or nullcontext():
            for batch in batches:
                for row_indices, results in _iter_output_chunks(
                    batch, work, input_cols, get_size
                ):
                    passthrough = batch.select(passthrough_cols)
                    yield _concat_columns(
                        passthrough,
                        row_indices,
                        _to_batch(results, result_arrow_schema),
                    )

    return map_in_arrow(
        rows,
        process_batches,
        StructType(passthrough_schema.fields + result_schema.fields),
    )


def extend_rows(
    rows: DataFrame,
    work: Callable[..., tuple],
    input_cols: Sequence[str],
    result_ddl: str,
    *,
    drops: Sequence[str] = (),
    resource: AbstractContextManager | None = None,
) -> DataFrame:
    """Like `explode_rows`, but `work` returns exactly one tuple per row."""
    return explode_rows(
        rows,
        lambda *values: (work(*values),),
        input_cols,
        result_ddl,
        drops=drops,
        resource=resource,
    )


def explode_batches(
    rows: DataFrame,
    work: Callable[..., Iterable[pa.RecordBatch]],
    input_cols: Sequence[str],
    result_schema: StructType,
) -> DataFrame:
    """Like `explode_rows`, but `work` yields Arrow batches and `input_cols` are dropped."""
    passthrough_schema = StructType(
        [field for field in rows.schema if field.name not in input_cols]
    )
    passthrough_cols = passthrough_schema.names

    def process_batches(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            for row_indices, results in _iter_output_chunks(
                batch, work, input_cols, lambda b: (len(b), b.nbytes)
            ):
                repeated_indices = np.repeat(
                    row_indices, [len(result) for result in results]
                )
                yield _concat_columns(
                    batch.select(passthrough_cols),
                    repeated_indices,
                    pa.concat_batches(results),
                )

    return map_in_arrow(
        rows,
        process_batches,
        StructType(passthrough_schema.fields + result_schema.fields),
    )


def _iter_output_chunks(
    batch: pa.RecordBatch,
    work: Callable[..., Iterable],
    input_cols: Sequence[str],
    size: Callable[..., tuple[int, int]],
) -> Iterator[tuple[list[int], list]]:
    """Apply `work` to each row and yield size-bounded chunks of (input row indices, results)."""
    row_indices = []
    results = []
    n_rows = 0
    n_bytes = 0
    for row_index, values in enumerate(_to_tuples(batch.select(list(input_cols)))):
        for result in work(*values):
            row_indices.append(row_index)
            results.append(result)
            result_rows, result_bytes = size(result)
            n_rows = n_rows + result_rows
            n_bytes = n_bytes + result_bytes
            if n_rows >= BATCH_ROWS or n_bytes >= BATCH_BYTES:
                yield row_indices, results
                row_indices = []
                results = []
                n_rows = 0
                n_bytes = 0
    if results:
        yield row_indices, results


def _concat_columns(
    left: pa.RecordBatch, row_indices: Sequence[int], right: pa.RecordBatch
) -> pa.RecordBatch:
    indices = pa.array(row_indices, pa.int64())
    columns = [column.take(indices) for column in left.columns] + right.columns
    return pa.RecordBatch.from_arrays(columns, left.schema.names + right.schema.names)


def _to_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in batch.columns
    )
    return zip(*(column.to_pylist() for column in columns))


def _to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema.names)


def map_in_arrow(
    rows: DataFrame,
    work: Callable[[BatchIterator], BatchIterator],
    schema: StructType | str,
) -> DataFrame:
    """Call `mapInArrow` with this package and the session's storage settings available to tasks."""
    ship_package(rows.sparkSession)
    settings = StoreSettings.of(rows.sparkSession)

    def run_with_settings(batches: BatchIterator) -> BatchIterator:
        storage.configure(settings)
        return work(batches)

    return rows.mapInArrow(run_with_settings, schema)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per application, so they do not need it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not package_dir.is_dir():
        return
    folder = scratch.get_run_folder(spark)
    location = f"{folder}/{storage.name_of(folder)}.zip"
    with storage.write_atomically(location) as out, zipfile.ZipFile(
        out, "w"
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    spark.sparkContext.addPyFile(storage.mounted_path(location) or location)
    _shipped_app_ids.add(app_id)

"""Write partitioned Parquet directly to an object store, without a staging copy.

Tasks stream their files to the final keys as multipart uploads and leave them pending. Nothing is
visible until all tasks succeed and a commit stage completes the uploads, which transfers no data.
Uploads from failed task attempts or a failed job are aborted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.functions import hive
from lakecourier.runtime import scratch, tasks
from lakecourier.sources import s3, storage

# Approximate number of bytes a task buffers before flushing a row group.
ROW_GROUP_BYTES = 64 << 20

_PARTITION_VALUES_COLUMN = "_partition_values"


def write_objects(rows: DataFrame, location: str, by: Sequence[str]) -> DataFrame:
    """Append `rows` to `location`, partitioned by `by`, and return the new files' `path`s.

    The location must have a `storage.object_client`.
    """
    write_id = str(uuid.uuid4())
    keyed = rows.withColumn(
        _PARTITION_VALUES_COLUMN, F.to_json(F.array(*map(hive.stored_value, by)))
    ).drop(*by)
    sorted_df = keyed.hint("rebalance", _PARTITION_VALUES_COLUMN).sortWithinPartitions(
        _PARTITION_VALUES_COLUMN
    )
    # Make every field nullable, as Spark's own Parquet writer does.
    file_schema = tasks.arrow_schema(rows.drop(*by).schema.toNullable())
    write = partial(_write_files, location, list(by), file_schema, write_id)
    upload_schema = "path string, upload_id string, etags array<string>, length bigint"
    try:
        uploads = scratch.save(tasks.map_in_arrow(sorted_df, write, upload_schema))
        repartitioned = tasks.repartition_for_io(uploads, "path")
        complete = partial(_complete, location)
        completed = tasks.extend_rows(
            repartitioned, complete, uploads.columns, "error string"
        )
        return scratch.save_results(completed, "committing", "raise").select("path")
    finally:
        _abort_pending_uploads(location, write_id)


def _write_files(
    location: str,
    by: list[str],
    schema: pa.Schema,
    write_id: str,
    rows: tasks.BatchIterator,
) -> tasks.BatchIterator:
    file_name = (
        f"part-{TaskContext.get().partitionId():05d}-{write_id}.c000.snappy.parquet"
    )
    for partition_values, group in groupby(_split_by_partition(rows), itemgetter(0)):
        path = "/".join(
            [*map(hive.folder_name, by, json.loads(partition_values)), file_name]
        )
        out = s3.ObjectWriter(*storage.object_client(f"{location}/{path}"))
        _write_parquet(out, schema, map(itemgetter(1), group))
        upload = dict(zip(("upload_id", "etags"), out.suspend()))
        yield pa.RecordBatch.from_pylist(
            [{"path": path, **upload, "length": out.tell()}]
        )


def _split_by_partition(
    rows: tasks.BatchIterator,
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in rows:
        runs = pc.run_end_encode(batch[_PARTITION_VALUES_COLUMN])
        data = batch.drop_columns(_PARTITION_VALUES_COLUMN)
        for partition_values, (start, stop) in zip(
            runs.values, pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield partition_values.as_py(), data[start:stop]


def _write_parquet(
    out: BinaryIO, schema: pa.Schema, batches: tasks.BatchIterator
) -> None:
    with pq.ParquetWriter(out, schema, store_schema=False) as writer:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            if buffered_bytes >= ROW_GROUP_BYTES:
                writer.write_table(pa.Table.from_batches(buffer))
                buffer, buffered_bytes = [], 0
            buffer.append(batch.cast(schema))
            buffered_bytes += batch.nbytes
        writer.write_table(pa.Table.from_batches(buffer))


def _complete(
    location: str, path: str, upload_id: str, etags: list[str], length: int
) -> tuple:
    try:
        s3.Upload(*storage.object_client(f"{location}/{path}"), upload_id).complete(
            etags, length
        )
    except OSError as error:
        return (f"{location}/{path}: {error}",)
    return (None,)


def _abort_pending_uploads(location: str, write_id: str) -> None:
    """Abort this write's pending uploads, identified by the unique `write_id` in their keys."""
    client, prefix = storage.object_client(location)
    with suppress(OSError):
        for upload in client.unfinished(prefix):
            if write_id in upload.key:
                upload.abort()

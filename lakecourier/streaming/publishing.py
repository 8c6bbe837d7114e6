"""Append a stream of rows to a partitioned table, exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lakecourier.operators import publishing, staging
from lakecourier.runtime import scratch
from lakecourier.sources import storage
from lakecourier.streaming.tables import for_each_batch, checkpoint_location, skip_batch


def append_writer(
    df: DataFrame,
    staging_area: str,
    target_root: str,
    partition_columns: Sequence[str],
    location: str,
) -> DataStreamWriter:
    """Stage each micro-batch and move it into the target. The checkpoint is stored under `location`.

    A batch's staging folder appears atomically, and each of its files is either still staged or
    already in the target. A replayed batch is therefore not staged again: its move is resumed, or
    skipped if the batch is marked as published.
    """
    spark = df.sparkSession
    staging_area = scratch.qualify_location(spark, staging_area)
    # Batch IDs are only meaningful within a checkpoint, so the commit markers are stored inside it.
    marker_folder = f"{checkpoint_location(spark, location)}/published"
    stream_id = _stream_id(marker_folder)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        marker_path = f"{marker_folder}/{batch_id}"
        staging_path = f"{staging_area}/{stream_id}-{batch_id}"
        is_new_batch = not storage.stat(marker_path) and not storage.stat(staging_path)
        if is_new_batch:
            with scratch.work_folder(staging_path) as temp_folder:
                staging.write_partitioned(batch_df, temp_folder, partition_columns)
                storage.move(temp_folder, staging_path)
        else:
            skip_batch(batch_df)
        if not storage.stat(marker_path):
            publishing.publish_table(spark, staging_path, target_root)
            with storage.write_atomically(marker_path):
                pass
        # Only empty folders remain. Those created by an earlier run are not deleted.
        if is_new_batch or scratch.is_own(spark, staging_path):
            storage.delete_temp(staging_path)

    return for_each_batch(df, location, publish_batch)


def _stream_id(marker_folder: str) -> str:
    """Get or create an ID that separates this stream's staged batches from other checkpoints'."""
    id_path = f"{marker_folder}/stream-id"
    if not storage.stat(id_path):
        with storage.write_atomically(id_path) as out:
            out.write(uuid.uuid4().hex.encode())
    with storage.open_file(id_path) as source:
        return source.read().decode()

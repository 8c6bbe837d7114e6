"""Parquet tables with idempotent micro-batch writes, and the stream writer that populates them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lakecourier.operators import rewriting
from lakecourier.runtime import scratch, tasks
from lakecourier.sources import storage

# Batches between full snapshots of a keyed table. This bounds how much readers have to merge.
SNAPSHOT_EVERY = 32


class BatchTable:
    """A table stored as one folder per micro-batch. With a `key`, writes act as upserts.

    Each batch writes only its changed rows, so its cost does not grow with the table. The folder
    is committed with a single rename, and a replayed batch whose folder exists is a no-op.
    Folders older than the latest snapshot are no longer read. Those written by this instance are
    deleted one snapshot later, which gives in-flight readers time to finish.
    """

    def __init__(self, spark: SparkSession, location: str, key: Sequence[str] = ()):
        self.spark = spark
        self.location = scratch.qualify_location(spark, location)
        self.key = tuple(key)
        self._schema, self._written = None, []

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is already committed. Raise if a later batch exists."""
        if any(_parse_batch_id(folder) > batch_id for folder in self._live_folders()):
            raise RuntimeError(
                f"{self.location} is ahead of its stream, whose progress was lost"
            )
        return storage.stat(self._folder("batch", batch_id)) is not None

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch unless it is already committed, and return its stored rows."""
        versioned_df = df.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        self._schema = versioned_df.schema
        if self.has(batch_id):
            skip_batch(df)
        else:
            self._commit(versioned_df, self._folder("batch", batch_id))
            if self.key and batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
                self._commit(
                    self._latest(self._all()), self._folder("snapshot", batch_id)
                )
                while _parse_batch_id(self._written[0]) < batch_id - SNAPSHOT_EVERY:
                    storage.delete_temp(self._written.pop(0))
        return self._scan([self._folder("batch", batch_id)]).drop("_batch")

    def is_empty(self) -> bool:
        """Return whether no batch has been written. If so, there is no schema and reads fail."""
        return not self._live_folders()

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows, applying `key_filter` before row versions are merged."""
        df = key_filter(self._all())
        return (self._latest(df) if self.key else df).drop("_batch")

    def _all(self) -> DataFrame:
        if not (folders := self._live_folders()):
            raise FileNotFoundError(f"no batch has been written to {self.location}")
        return self._scan(folders)

    def _latest(self, df: DataFrame) -> DataFrame:
        return rewriting.get_latest_records(df, self.key, ["_batch"])

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*folders)

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.location}/{kind}-{batch_id:012d}"

    def _live_folders(self) -> list[str]:
        names = [entry.name for entry in storage.list_entries(self.location)]
        snapshot = max(
            (name for name in names if name.startswith("snapshot-")), default=""
        )
        last_merged_batch = snapshot.replace("snapshot", "batch")
        newer_batches = [
            name
            for name in names
            if name.startswith("batch-") and name > last_merged_batch
        ]
        return [
            f"{self.location}/{name}"
            for name in filter(None, [snapshot, *newer_batches])
        ]

    def _commit(self, df: DataFrame, folder: str) -> None:
        with scratch.work_folder(folder) as staging_folder:
            df.write.parquet(staging_folder)
            storage.move(staging_folder, folder)
        self._written.append(folder)


def _parse_batch_id(folder: str) -> int:
    return int(folder.rpartition("-")[2])


def deduplicate_log(
    log_df: DataFrame, id_column: str, horizon: timedelta | None
) -> DataFrame:
    """Deduplicate a log on `id_column`.

    Without a `horizon`, the result is exact however late a row arrives, but every ID stays in
    state indefinitely. With one, a watermark bounds the state, but rows whose `logged_at` is more
    than `horizon` behind the latest event time are dropped.
    """
    if horizon is None:
        return log_df.dropDuplicates([id_column])
    watermarked_df = log_df.withWatermark(
        "logged_at", f"{int(horizon.total_seconds())} seconds"
    )
    return watermarked_df.dropDuplicatesWithinWatermark([id_column])


def checkpoint_location(spark: SparkSession, location: str) -> str:
    return f"{scratch.qualify_location(spark, location)}/progress"


def skip_batch(batch_df: DataFrame) -> None:
    """Consume and discard a replayed batch. Spark commits its state only if its rows are read."""
    tasks.run(batch_df)


def for_each_batch(
    stream: DataFrame,
    location: str,
    process_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer checkpointed at `<location>/progress`. Callers set a trigger and start it."""

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    checkpoint_dir = checkpoint_location(stream.sparkSession, location)
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(process_in_scratch_scope)

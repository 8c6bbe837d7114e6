"""Upload and announce archives as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lakecourier.operators import announcing, objects, rewriting, skew, uploading
from lakecourier.operators.objects import OBJECT_KEY
from lakecourier.runtime import tasks
from lakecourier.sources import storage
from lakecourier.sources.http import HttpTransport, Transport
from lakecourier.streaming.tables import BatchTable, for_each_batch, skip_batch

_VERSION_COLUMNS = ("created_at", "path")


class ArchiveDelivery:
    """Delivers a stream of archives: `path`, `bucket_name`, `created_at` and `source` location.

    The latest archive for each key is stored, regardless of arrival order. A batch is committed to
    the ledger only after its uploads and notices. A failed batch stops the stream and is retried
    on restart; committed batches are never resent. Undeliverable archives are recorded with a
    `reason` and do not stop the stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        buckets: DataFrame,
        producers: DataFrame | announcing.Producer,
        api: announcing.Api,
        transport: Transport | None = None,
    ):
        self.location = location
        self.buckets = buckets
        self.producers = producers
        self.api = api
        self.transport = transport or HttpTransport()
        self.arrivals = BatchTable(spark, f"{location}/arrivals")
        self.ledger = BatchTable(spark, f"{location}/ledger", OBJECT_KEY)

    def writer(self, archives: DataFrame) -> DataStreamWriter:
        keyed_archives = objects.assign_object_keys(archives, F.col("path"))
        return for_each_batch(keyed_archives, self.location, self._deliver)

    def result(self) -> DataFrame:
        """Return the ledger, with the archive `path` and `created_at` for each stored object."""
        return self.ledger.read()

    def set_aside(self) -> DataFrame:
        """Return the skipped archives with their `reason`: 'no_bucket' or 'missing_source'."""
        return self.arrivals.read().filter("reason IS NOT NULL")

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.ledger.has(batch_id):
            skip_batch(batch_df)
            return
        known_buckets = self.buckets.selectExpr("bucket_name", "true AS has_bucket")
        with_skip_reason = tasks.extend_rows(
            tasks.repartition_for_io(
                skew.lookup_join(batch_df, known_buckets, ["bucket_name"], "left"),
                "path",
            ),
            _get_skip_reason,
            ["source", "has_bucket"],
            "reason string",
            drops=["has_bucket"],
        )
        valid_archives = (
            self.arrivals.write(with_skip_reason, batch_id)
            .filter("reason IS NULL")
            .drop("reason")
        )
        latest = rewriting.get_latest_records(
            valid_archives, OBJECT_KEY, _VERSION_COLUMNS
        )
        if not self.ledger.is_empty():
            keys = valid_archives.select(*OBJECT_KEY)
            delivered = self.ledger.read(
                lambda df: df.join(keys, list(OBJECT_KEY), "left_semi")
            )
            delivered = delivered.select(
                *OBJECT_KEY, F.struct(*_VERSION_COLUMNS).alias("held")
            )
            is_newer = F.col("held").isNull() | (
                F.struct(*_VERSION_COLUMNS) > F.col("held")
            )
            latest = (
                latest.join(delivered, list(OBJECT_KEY), "left")
                .filter(is_newer)
                .drop("held")
            )
        uploads = uploading.sign_and_upload(latest, self.buckets, self.transport)
        uploads = uploads.withColumn(
            "version", F.struct(F.unix_micros("created_at"), "path")
        )
        notices = announcing.announce(uploads, self.producers, self.api)
        self.ledger.write(
            notices.select(*OBJECT_KEY, *_VERSION_COLUMNS, "bytes_sent"), batch_id
        )


def _get_skip_reason(source: str | None, has_bucket: bool | None) -> tuple:
    if not has_bucket:
        return ("no_bucket",)
    return (
        (
            "missing_source"
            if source is None or storage.file_length(source) is None
            else None
        ),
    )

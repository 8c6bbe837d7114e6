"""Stream the storage change log to determine what to archive and when.

By default late changes are never dropped; see `deduplicate_log` for the effect of a `horizon`.
Each job's `writer` builds its stream writer, and `result` reads the output written so far.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lakecourier.operators import partitions, skew
from lakecourier.operators.partitions import PARTITION_KEY
from lakecourier.streaming.tables import BatchTable, for_each_batch, deduplicate_log


class LatestPartitions:
    """Tracks each table's latest partition, falling back to the previous one if it is deleted."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.entries = BatchTable(spark, f"{location}/entries", ["root", "path"])
        self.newest = BatchTable(spark, f"{location}/newest", ["root"])

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        top_level = changes.filter(
            "NOT contains(path, '/') AND change_type IN ('write', 'delete')"
        )
        change_expr = (
            "struct(changed_at, change_id, change_type = 'write' AND is_dir AS is_dir)"
        )
        latest_changes = top_level.groupBy("root", "path").agg(
            F.expr(f"max({change_expr}) AS last")
        )
        entries = latest_changes.selectExpr(
            "root", "path", "last.is_dir", "last.changed_at AS modified_at"
        )
        return for_each_batch(entries, self.location, self._merge, "update")

    def result(self) -> DataFrame:
        return self.newest.read().filter("n_partitions > 0")

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        roots = self.entries.write(batch_df, batch_id).select("root").distinct()
        entries = self.entries.read(
            lambda df: skew.lookup_join(df, roots, ["root"], "left_semi")
        )
        latest_partitions = entries.groupBy("root").agg(
            partitions.latest_folder_agg().alias("newest"),
            F.expr("count_if(is_dir) AS n_partitions"),
        )
        latest_partitions = latest_partitions.selectExpr(
            "root",
            "newest.path AS partition_name",
            "newest.modified_at",
            "n_partitions",
        )
        self.newest.write(latest_partitions, batch_id)


class IdlePartitions:
    """Sessionizes each partition's writes into bursts to find when it is idle and can be archived.

    Writes are aggregated into tumbling windows (slots) as long as the inactivity gap. A slot cannot
    contain a gap, so bursts are runs of slots: a hot partition has few, and a late write updates one.
    """

    def __init__(self, spark: SparkSession, location: str, gap_s: int = 30 * 60):
        self.location, self.gap_s = location, gap_s
        self.slots = BatchTable(spark, f"{location}/slots", [*PARTITION_KEY, "slot"])

    def writer(
        self, changes: DataFrame, horizon: timedelta | None = None
    ) -> DataStreamWriter:
        writes = changes.filter("change_type = 'write'").filter(
            partitions.is_data_file()
        )
        writes = partitions.get_partition_entries(writes).selectExpr(
            "change_id",
            *PARTITION_KEY,
            f"floor(unix_seconds(changed_at) / {self.gap_s}) AS slot",
            "changed_at",
            "coalesce(length, 0) AS length",
            "logged_at",
        )
        deduplicated = deduplicate_log(writes, "change_id", horizon)
        slots = deduplicated.groupBy(*self.slots.key).agg(
            F.min("changed_at").alias("first_write_at"),
            F.max("changed_at").alias("last_write_at"),
            F.count("*").alias("n_writes"),
            F.sum("length").alias("written_bytes"),
        )
        return for_each_batch(slots, self.location, self.slots.write, "update")

    def result(self) -> DataFrame:
        window_spec = Window.partitionBy(*PARTITION_KEY).orderBy("slot")
        quiet_at = F.timestamp_micros(
            F.unix_micros("last_write_at") + self.gap_s * 1_000_000
        )
        starts_burst = F.col("first_write_at") > F.lag("quiet_at").over(window_spec)
        slots = (
            self.slots.read()
            .withColumn("quiet_at", quiet_at)
            .withColumn("starts_burst", starts_burst)
            .withColumn("burst", F.count_if("starts_burst").over(window_spec))
        )
        bursts = slots.groupBy(*PARTITION_KEY, "burst").agg(
            F.min("first_write_at").alias("first_write_at"),
            F.max("quiet_at").alias("quiet_at"),
            F.sum("n_writes").alias("n_writes"),
            F.sum("written_bytes").alias("written_bytes"),
        )
        return bursts.drop("burst")

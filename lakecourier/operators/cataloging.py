"""Sync the session catalog with partition folders that were published directly to storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecourier.runtime import scratch


def sync_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Sync a table's partition metadata with its folders and report the action per partition.

    Spark lists the folders, in parallel if there are many, and ignores loose files and
    non-partition folders. The operation is idempotent and does not modify data files. Returns each
    `partition` as its folder path, with `action` set to 'added', 'dropped' or 'kept'.
    """

    def run_sql(statement: str) -> DataFrame:
        return spark.sql(statement, args={"table": table})

    before = run_sql("SHOW PARTITIONS IDENTIFIER(:table)").withColumn(
        "was_listed", F.lit(True)
    )
    run_sql("REPAIR TABLE IDENTIFIER(:table) SYNC PARTITIONS")
    spark.catalog.refreshTable(table)
    after = run_sql("SHOW PARTITIONS IDENTIFIER(:table)").withColumn(
        "is_listed", F.lit(True)
    )
    action = "if(is_listed, if(was_listed, 'kept', 'added'), 'dropped')"
    joined = before.join(after, "partition", "full")
    return scratch.save(joined.select("partition", F.expr(action).alias("action")))

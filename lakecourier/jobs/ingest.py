"""Consumer-side ingestion: load the archives named in upload notices into a table exactly once.

Each run with new outcomes commits one `batch=<id>` folder to the table with a single rename. The
folder contains the new rows and, hidden from readers, each object's status, so the rows and their
archive's load status are committed atomically. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakecourier.functions import hive
from lakecourier.functions import notices as parsing
from lakecourier.operators import (
    cleanup,
    downloading,
    inspecting,
    restoring,
    skew,
    staging,
)
from lakecourier.runtime import scratch
from lakecourier.sources import storage
from lakecourier.sources.http import HttpTransport, Transport

_OBJECT_KEY_COLUMNS = ["bucket_name", "object_key"]
_OUTCOMES_DIR = "_objects"
_OUTCOME_SCHEMA = "bucket_name string, object_key string, status string, batch bigint"


def ingest_archives(
    notices: DataFrame,
    producers: DataFrame,
    table_path: str,
    schema: StructType,
    partition_column: str,
    transport: Transport | None = None,
) -> DataFrame:
    """Load the archives announced in `notices` (`request_url`, `body`) that are not yet loaded.

    An object is downloaded using only its URL, and only if one of its notices has the ID and
    signature of one of the `producers`. Its `*.parquet` members must have the columns of `schema`
    with exactly matching types; for duplicate member names, the last is used. `partition_column`
    is not one of those columns: it is parsed as a string from `~<column>=<value>~` in the object
    key. The bucket and key are also added to each row.

    Returns one row per announced object with the partition column and a `status`: 'loaded' (in this
    or an earlier run), 'unknown_producer', 'bad_signature', a `downloading.download` failure,
    'unsound' or 'unreadable'. Notices that identify no object produce a single 'bad_notice' row.
    Objects that were not loaded are retried on the next run.
    """
    spark = notices.sparkSession
    table_path = scratch.qualify_location(spark, table_path)
    storage.require_folder_renames(table_path)
    previous_outcomes = read_outcomes(spark, table_path)
    loaded = previous_outcomes.filter("status = 'loaded'")
    announced = _get_latest_verified_urls(notices, producers)
    pending = announced.join(loaded, _OBJECT_KEY_COLUMNS, "left_anti")

    download_dir = scratch.new_scratch_location(spark, "downloads")
    location = F.concat(
        F.lit(f"{download_dir}/"), F.sha2(F.to_json(F.array(*_OBJECT_KEY_COLUMNS)), 256)
    )
    urls = pending.filter("status IS NULL").select(
        *_OBJECT_KEY_COLUMNS, "get_url", location.alias("location")
    )
    downloads = downloading.download(urls, transport or HttpTransport())
    archives = downloads.filter("error IS NULL").select(
        *_OBJECT_KEY_COLUMNS, "location"
    )
    members = scratch.save(inspecting.list_members(archives, "location"))
    files = inspecting.deduplicate_members(
        members.filter(restoring.IS_PARQUET_EXPR), "location"
    )
    records = scratch.save(
        restoring.read_members(
            files, schema, _OBJECT_KEY_COLUMNS, tolerant=True, exact=True
        )
    )
    cleanup.delete_scratch_folder(spark, download_dir)

    unreadable = (
        records.filter("NOT is_readable").select(_OBJECT_KEY_COLUMNS).distinct()
    )
    step_statuses = skew.union_by_name(
        pending.select(*_OBJECT_KEY_COLUMNS, "status"),
        downloads.filter("error IS NOT NULL").selectExpr(
            *_OBJECT_KEY_COLUMNS, "outcome AS status"
        ),
        members.filter("status <> 'ok'").selectExpr(
            *_OBJECT_KEY_COLUMNS, "'unsound' AS status"
        ),
        unreadable.selectExpr("*", "'unreadable' AS status"),
    )
    status = F.expr("coalesce(max(status), 'loaded') AS status")
    outcomes = scratch.save(step_statuses.groupBy(_OBJECT_KEY_COLUMNS).agg(status))
    partition_value = _partition_value_from_key(partition_column).alias(
        partition_column
    )
    if not (new_outcomes := outcomes.subtract(previous_outcomes)).isEmpty():
        valid_records = skew.lookup_join(
            records.filter("is_readable IS NULL"),
            unreadable,
            _OBJECT_KEY_COLUMNS,
            "left_anti",
        )
        _commit(
            valid_records.select(*schema.names, partition_value, *_OBJECT_KEY_COLUMNS),
            new_outcomes,
            table_path,
        )
    return outcomes.union(
        loaded.join(announced, _OBJECT_KEY_COLUMNS, "left_semi")
    ).select("*", partition_value)


def read_ingested(
    spark: SparkSession, table_path: str, schema: StructType, partition_column: str
) -> DataFrame:
    """Read the rows loaded by `ingest_archives`, including the columns it adds."""
    added_fields = [
        StructField(name, StringType())
        for name in (partition_column, *_OBJECT_KEY_COLUMNS)
    ]
    return staging.read_table(
        spark, table_path, StructType(schema.fields + added_fields)
    )


def read_outcomes(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the latest `status` of every object ever announced for the table."""
    table_path = scratch.qualify_location(spark, table_path)
    batch_dirs = (
        entry.name
        for entry in storage.list_entries(table_path)
        if entry.name.startswith("batch=")
    )
    reader = spark.read.schema(_OUTCOME_SCHEMA).option("recursiveFileLookup", True)
    outcomes = reader.parquet(
        *(f"{table_path}/{name}/{_OUTCOMES_DIR}" for name in batch_dirs)
    )
    latest_status = F.expr("max_by(status, struct(status = 'loaded', batch)) AS status")
    return outcomes.groupBy(_OBJECT_KEY_COLUMNS).agg(latest_status)


def _get_latest_verified_urls(notices: DataFrame, producers: DataFrame) -> DataFrame:
    """Return each object's latest URL from an authenticated producer, or a failure `status`."""
    parsed = parsing.with_sender_auth(
        parsing.with_object_location(notices.select("request_url", "body"))
    )
    signatures = producers.selectExpr("producer_id", "signature AS expected")
    validated = skew.lookup_join(
        parsed, signatures, ["producer_id"], "left"
    ).selectExpr(
        *(
            *_OBJECT_KEY_COLUMNS,
            "url",
            "regexp_extract(url, '[?&]X-Amz-Date=([^&]*)') AS signed_at",
        ),
        """CASE WHEN object_key IS NULL THEN 'bad_notice'
                WHEN expected IS NULL THEN 'unknown_producer'
                WHEN NOT signature <=> expected THEN 'bad_signature' END AS fault""",
    )
    return validated.groupBy(_OBJECT_KEY_COLUMNS).agg(
        F.expr(
            "(max(struct(signed_at, url)) FILTER (WHERE fault IS NULL)).url AS get_url"
        ),
        F.expr("if(count(fault) = count(*), min(fault), NULL) AS status"),
    )


def _partition_value_from_key(column: str) -> Column:
    pattern = f"r'(?s)~{re.escape(hive.escape(column))}=(.*)~'"
    value_expr = (
        f"if(object_key RLIKE {pattern}, regexp_extract(object_key, {pattern}), NULL)"
    )
    return hive.unescape(f"nullif({value_expr}, '{hive.DEFAULT_PARTITION}')")


def _commit(df: DataFrame, outcomes: DataFrame, table_path: str) -> None:
    batch_id = time.time_ns()
    with scratch.work_folder(f"{table_path}/batch") as temp_dir:
        df.write.parquet(temp_dir)
        outcomes.withColumn("batch", F.lit(batch_id)).write.parquet(
            f"{temp_dir}/{_OUTCOMES_DIR}"
        )
        storage.move(temp_dir, f"{table_path}/batch={batch_id}")

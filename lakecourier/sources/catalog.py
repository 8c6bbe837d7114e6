"""Schemas of the input tables for the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_FILE_TREE_SCHEMA = (
    "root string, path string, is_dir boolean, content binary, modified_at timestamp"
)

SCHEMAS = {
    # Rows to stage, in weekly loads.
    "people": """id bigint, name string, age int, country string, load_date date,
        updated_at timestamp, balance decimal(12,2), tags array<string>,
        home struct<town: string, zip: string>, note string""",
    # Table folders in the staging and target areas, including file contents.
    "staged_files": _FILE_TREE_SCHEMA,
    "target_files": _FILE_TREE_SCHEMA,
    # Completed archives pending delivery.
    "stored_tars": """path string, bucket_name string, producer_id string, created_at timestamp,
        content binary""",
    # The data lake's tables, a listing snapshot, and the change log since that snapshot.
    "datasets": """staging_root string, target_root string, bucket_name string,
        producer_id string, publish_mode string""",
    "lake_entries": """root string, path string, is_dir boolean, length bigint,
        modified_at timestamp""",
    "lake_changes": """change_id bigint, root string, path string, change_type string,
        is_dir boolean, length bigint, changed_at timestamp, logged_at timestamp""",
    # Object store buckets, inventory and request log.
    "store_buckets": """bucket_name string, endpoint string, access_key string, secret_key string,
        is_present boolean, is_writable boolean, accepts_streams boolean,
        max_object_bytes bigint""",
    "bucket_objects": """bucket_name string, object_key string, size_bytes bigint,
        last_modified timestamp""",
    "store_requests": """request_id bigint, bucket_name string, object_key string,
        http_method string, route string, url string, started_at timestamp, duration_ms bigint,
        size_bytes bigint, http_status int, logged_at timestamp""",
    # Producers that notify the consumer of uploads, and the notification log.
    "producers": """producer_id string, client_id string, client_secret string,
        token_scope string, signature string, token_status int, token_reply string""",
    "upload_notices": """notice_id bigint, request_url string, body string, sent_at timestamp,
        http_status int, logged_at timestamp""",
    # Release settings per table folder, and tar archives previously built from those folders.
    "release_settings": "root string, bucket_name string, producer_id string, publish_mode string",
    "partition_tars": """path string, root string, partition_name string, created_at timestamp,
        content binary""",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def load_all(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [load(spark, data_dir, table) for table in tables]

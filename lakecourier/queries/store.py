"""Queries on object store and consumer activity, based on inventories and logs."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from lakecourier.operators import objects
from lakecourier.operators.objects import OBJECT_KEY
from lakecourier.queries import RUN_AT
from lakecourier.queries.lake import LAKE_VIEWS_SQL
from lakecourier.reports import deliveries, forecasts, requests
from lakecourier.runtime import scratch
from lakecourier.sources.catalog import load, load_all

# Training cutoff: the models train on requests before this time and score the rest.
TRAIN_BEFORE = datetime(2024, 2, 15, tzinfo=UTC)

# CTEs shared by several of the SQL statements below.
LOG_VIEWS_SQL = """
requests AS (
    SELECT DISTINCT *, coalesce(http_status BETWEEN 200 AND 299, false) AS ok FROM store_requests),
linked AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN
        if(json_type(body, '$.url') = 'VARCHAR', body ->> '$.url', NULL) END AS url
    FROM upload_notices),
notices AS (
    SELECT *, regexp_extract(url, '^https?://[^/?]+/([^/?]+)/([^?]+)', ['bucket', 'key']) AS parts,
           nullif(parts['bucket'], '') AS bucket_name,
           url_decode(nullif(parts['key'], '')) AS object_key
    FROM linked),
accepted AS (SELECT * FROM notices WHERE http_status BETWEEN 200 AND 299 AND object_key IS NOT NULL)
"""


def presign_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate presigned PUT and GET URLs for every stored object in a known bucket."""
    stored_objects = load(spark, data_dir, "bucket_objects").select(*OBJECT_KEY)
    return objects.presign_objects(
        stored_objects, load(spark, data_dir, "store_buckets"), RUN_AT
    )


def object_keys_to_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each object key to the path a consumer would restore it to."""
    return objects.restore_paths(
        load(spark, data_dir, "bucket_objects").select(*OBJECT_KEY)
    )


RESTORED_PATHS_SQL = """
SELECT bucket_name, object_key, restored_path, len(fields)::INT AS n_fields,
       fields[-1] AS file_name,
       list_filter(fields[:-2], lambda field: contains(field, '='))[1] AS partition_name,
       CASE WHEN regexp_full_match(fields[-1], '\\d{14}\\.tar')
            THEN try_strptime(fields[-1][:14], '%Y%m%d%H%M%S') AT TIME ZONE 'UTC' END
                 AS archived_at,
       NOT (starts_with(restored_path, '/') OR list_contains(fields, '..')) AS is_safe
FROM (SELECT *, replace(object_key, '~', '/') AS restored_path,
             string_split(restored_path, '/') AS fields FROM bucket_objects)
"""


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged archives with the object store inventory."""
    tables = load_all(spark, data_dir, "lake_entries", "datasets", "bucket_objects")
    return deliveries.reconcile_deliveries(*tables)


RECONCILED_DELIVERIES_SQL = f"""{LAKE_VIEWS_SQL},
keyed AS (
    SELECT bucket_name, object_key, count(*) AS n,
           if(count(*) = 1, min(length), NULL) AS archive_bytes
    FROM archives WHERE bucket_name IS NOT NULL GROUP BY ALL)
SELECT bucket_name, object_key, coalesce(n, 0) AS n_archives, archive_bytes,
       size_bytes AS stored_bytes,
       CASE WHEN n > 1 THEN 'collision' WHEN n IS NULL THEN 'orphan'
            WHEN size_bytes IS NULL THEN 'missing'
                 WHEN size_bytes <> archive_bytes THEN 'size_mismatch'
            ELSE 'ok' END AS status
FROM keyed FULL JOIN bucket_objects USING (bucket_name, object_key)
"""


def upload_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the upload outcome of each object."""
    return requests.classify_upload_outcomes(load(spark, data_dir, "store_requests"))


UPLOAD_OUTCOMES_SQL = f"""WITH {LOG_VIEWS_SQL},
objects AS (
    SELECT bucket_name, object_key,
           list({{'ok': ok, 'at': started_at, 'route': route, 'status': http_status}}
                ORDER BY started_at, request_id) AS tries
    FROM requests WHERE http_method = 'PUT' GROUP BY ALL),
classified AS (SELECT *, list_filter(tries, lambda t: t.ok) AS good FROM objects)
SELECT bucket_name, object_key, len(tries) AS n_attempts, len(tries) - len(good) AS n_failed,
       good[1]['at'] AS delivered_at, tries[-1].route AS last_route,
       tries[-1].status AS last_status,
       CASE WHEN len(good) = 0 THEN 'failed' WHEN good[1].route = 'spool' THEN 'fallback'
            WHEN tries[1].ok THEN 'first_try' ELSE 'retried' END AS outcome
FROM classified
"""


def store_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages: periods in which every upload to a bucket failed."""
    return requests.detect_outages(load(spark, data_dir, "store_requests"))


OUTAGES_SQL = f"""WITH {LOG_VIEWS_SQL},
puts AS (
    SELECT *, coalesce(http_status BETWEEN 500 AND 599, true) AS is_fault,
           row_number() OVER in_order AS position, lead(started_at) OVER in_order AS next_at
    FROM requests WHERE http_method = 'PUT'
    WINDOW in_order AS (PARTITION BY bucket_name ORDER BY started_at, request_id)),
faults AS (
    SELECT *, position - row_number() OVER (PARTITION BY bucket_name ORDER BY position) AS spell
    FROM puts WHERE is_fault)
SELECT bucket_name, arg_min(request_id, position) AS first_request_id,
       min(started_at) AS first_fault_at, max(started_at) AS last_fault_at, count(*) AS n_faults,
       count(DISTINCT object_key) AS n_objects, arg_max_null(next_at, position) AS ended_at
FROM faults GROUP BY bucket_name, spell HAVING count(*) >= 3
"""


def verify_presigned_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify every logged request that used a presigned URL."""
    request_log, buckets = load_all(spark, data_dir, "store_requests", "store_buckets")
    return requests.verify_presigned(request_log, buckets)


def parse_upload_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every notice, writing valid ones to a table and quarantining the rest."""
    notices, producers = load_all(spark, data_dir, "upload_notices", "producers")
    classified = deliveries.write_classified_notices(
        notices, producers, scratch.new_scratch_location(spark, "notices")
    )
    return classified.select("notice_id", "producer_id", *OBJECT_KEY, "verdict")


NOTICE_VERDICTS_SQL = f"""WITH {LOG_VIEWS_SQL},
sent AS (
    SELECT *, url_decode(regexp_extract_all(request_url, '[?&]producer-id=([^&]*)', 1)[1])
               AS producer_id,
           url_decode(regexp_extract_all(request_url, '[?&]signature=([^&]*)', 1)[1]) AS claimed
    FROM notices)
SELECT notice_id, producer_id, bucket_name, object_key,
       CASE WHEN url IS NULL THEN 'bad_body' WHEN object_key IS NULL THEN 'bad_url'
            WHEN signature IS NULL THEN 'unknown_producer'
            WHEN claimed IS DISTINCT FROM signature THEN 'bad_signature' ELSE 'valid' END AS verdict
FROM sent LEFT JOIN producers USING (producer_id)
"""


def reconcile_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile accepted notices with the object store inventory."""
    notices, inventory = load_all(spark, data_dir, "upload_notices", "bucket_objects")
    return deliveries.reconcile_notices(notices, inventory)


RECONCILED_NOTICES_SQL = f"""WITH {LOG_VIEWS_SQL}
SELECT bucket_name, object_key, count(notice_id) AS n_notices,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       CASE WHEN count(size_bytes) = 0 THEN 'dangling' WHEN n_notices = 0 THEN 'unannounced'
            WHEN n_notices = 1 THEN 'announced' ELSE 'repeated' END AS status
FROM accepted FULL JOIN bucket_objects USING (bucket_name, object_key)
GROUP BY bucket_name, object_key
"""


def renew_expired_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renew the links of announced objects that were not downloaded before expiry."""
    table_names = (
        "upload_notices",
        "bucket_objects",
        "store_requests",
        "store_buckets",
    )
    return deliveries.renew_expired_links(
        *load_all(spark, data_dir, *table_names), RUN_AT
    )


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upload, notice and download latency of each staged archive."""
    table_names = ("lake_entries", "datasets", "store_requests", "upload_notices")
    return deliveries.compute_delivery_latency(*load_all(spark, data_dir, *table_names))


DELIVERY_LATENCY_SQL = f"""{LAKE_VIEWS_SQL}, {LOG_VIEWS_SQL},
events AS (
    SELECT bucket_name, object_key, http_method AS kind, started_at AS happened FROM requests
    WHERE ok
    UNION ALL SELECT bucket_name, object_key, 'notice', sent_at FROM accepted),
delays AS (
    SELECT root, path, object_key, kind,
           floor((epoch_us(happened) - epoch_us(modified_at)) / 1000)::BIGINT AS ms
    FROM archives LEFT JOIN events USING (bucket_name, object_key) WHERE bucket_name IS NOT NULL)
SELECT root, path, object_key, min(ms) FILTER (kind = 'PUT') AS upload_ms,
       min(ms) FILTER (kind = 'GET') AS download_ms, min(ms) FILTER (kind = 'notice') AS notice_ms
FROM delays GROUP BY ALL
"""


def forecast_bucket_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each bucket's growth over January and February, and forecast its size 30 days ahead."""
    inventory = load(spark, data_dir, "bucket_objects")
    return forecasts.bucket_growth(
        inventory, date(2024, 1, 1), n_days=60, days_ahead=30
    )


BUCKET_GROWTH_SQL = """
WITH sizes AS (
    SELECT bucket_name, day, count(*) AS n_objects, coalesce(sum(size_bytes) FILTER (
        epoch(last_modified) < epoch(DATE '2024-01-02') + day * 86400), 0) AS size
    FROM bucket_objects, range(60) days(day) GROUP BY ALL)
SELECT bucket_name, n_objects, max(size)::BIGINT AS current_bytes,
       regr_slope(size, day) AS bytes_per_day,
       regr_intercept(size, day) + 89 * regr_slope(size, day) AS forecast_bytes
FROM sizes GROUP BY bucket_name, n_objects
"""


def predict_upload_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each recent upload, training on earlier uploads."""
    request_log = load(spark, data_dir, "store_requests")
    predictions = forecasts.predict_upload_duration(request_log, TRAIN_BEFORE)
    return predictions.select("request_id", "duration_ms", "predicted_ms")


def predict_stream_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of each recent streamed upload, training on earlier ones."""
    request_log = load(spark, data_dir, "store_requests")
    predictions = forecasts.predict_stream_failure(request_log, TRAIN_BEFORE)
    return predictions.select("request_id", "failed", "p_fail")

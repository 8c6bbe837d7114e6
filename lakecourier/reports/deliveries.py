"""Track archives from staging through the object store to the consumer.

Each report's inputs are unioned and grouped by object instead of joined. This needs one shuffle,
and partial aggregation reduces objects with many log rows before that shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lakecourier.functions import notices as parse
from lakecourier.functions import times
from lakecourier.operators import objects, skew
from lakecourier.operators.objects import OBJECT_KEY
from lakecourier.reports.requests import IS_SUCCESS_EXPR


def get_accepted_notices(notices: DataFrame) -> DataFrame:
    """Return the notices accepted by the API, each with the object it references (null if none)."""
    accepted = parse.with_object_location(notices.filter(IS_SUCCESS_EXPR))
    return accepted.select("notice_id", "sent_at", *OBJECT_KEY)


def classify_notices(notices: DataFrame, producers: DataFrame) -> DataFrame:
    """Deduplicate notices, and return each with its raw text, sender, object and `verdict`.

    The verdict is the first of 'bad_body', 'bad_url', 'unknown_producer' and 'bad_signature' that
    applies, otherwise 'valid'.
    """
    deduplicated = notices.select(
        "notice_id", "sent_at", "request_url", "body"
    ).distinct()
    expected_signatures = producers.selectExpr("producer_id", "signature AS expected")
    parsed = parse.with_sender_auth(parse.with_object_location(deduplicated))
    joined = skew.lookup_join(parsed, expected_signatures, ["producer_id"], "left")
    verdict_expr = """CASE WHEN url IS NULL THEN 'bad_body' WHEN object_key IS NULL THEN 'bad_url'
                      WHEN expected IS NULL THEN 'unknown_producer'
                      WHEN signature = expected THEN 'valid' ELSE 'bad_signature' END AS verdict"""
    return joined.selectExpr(
        *deduplicated.columns, "producer_id", *OBJECT_KEY, verdict_expr
    )


def write_classified_notices(
    notices: DataFrame, producers: DataFrame, location: str
) -> DataFrame:
    """Write classified notices to `area=valid` and `area=quarantine` in one pass; read them back.

    Only quarantined notices keep their raw text, because a valid notice contains a working link.
    """
    classified = classify_notices(notices, producers).withColumns(
        {
            "area": F.expr("if(verdict = 'valid', 'valid', 'quarantine')"),
            "request_url": F.expr("if(verdict = 'valid', NULL, request_url)"),
            "body": F.expr("if(verdict = 'valid', NULL, body)"),
        }
    )
    classified.write.partitionBy("area").parquet(location)
    return notices.sparkSession.read.schema(classified.schema).parquet(location)


def reconcile_deliveries(
    listing: DataFrame, datasets: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Reconcile staged archives with the object store inventory, one row per object.

    The `status` is 'collision', 'orphan', 'missing', 'size_mismatch' or 'ok'.
    """
    archives = objects.get_staged_archives(listing, datasets).filter(
        "bucket_name IS NOT NULL"
    )
    stored_objects = inventory.select(*OBJECT_KEY, "size_bytes")
    reconciled = _group_by_object(
        archives.select(*OBJECT_KEY, "length"), stored_objects
    ).agg(
        F.expr("count(length) AS n_archives"),
        F.expr("if(count(length) = 1, max(length), NULL) AS archive_bytes"),
        F.expr("max(size_bytes) AS stored_bytes"),
    )
    status_expr = """CASE WHEN n_archives > 1 THEN 'collision' WHEN n_archives = 0 THEN 'orphan'
                     WHEN stored_bytes IS NULL THEN 'missing'
                     WHEN stored_bytes <> archive_bytes THEN 'size_mismatch' ELSE 'ok' END"""
    return reconciled.withColumn("status", F.expr(status_expr))


def reconcile_notices(notices: DataFrame, inventory: DataFrame) -> DataFrame:
    """Reconcile accepted notices with the object store inventory, one row per object.

    The `status` is 'unannounced', 'dangling' (referenced, not stored), 'announced' or 'repeated'.
    """
    stored_objects = inventory.selectExpr(*OBJECT_KEY, "true AS is_stored")
    reconciled = _group_by_object(
        get_accepted_notices(notices).distinct(), stored_objects
    ).agg(
        F.expr("count(notice_id) AS n_notices"),
        F.expr("min(sent_at) AS first_sent_at"),
        F.expr("max(sent_at) AS last_sent_at"),
        F.expr(
            """CASE WHEN count(is_stored) = 0 THEN 'dangling'
                       WHEN count(notice_id) = 0 THEN 'unannounced'
                       WHEN count(notice_id) = 1 THEN 'announced' ELSE 'repeated' END AS status"""
        ),
        F.expr("count(object_key) AS n_named"),
    )
    return reconciled.filter("n_named > 0").drop("n_named")


def compute_delivery_latency(
    listing: DataFrame, datasets: DataFrame, requests: DataFrame, notices: DataFrame
) -> DataFrame:
    """Compute the milliseconds from staging each archive to its upload, download and notice."""
    successful_requests = requests.filter(IS_SUCCESS_EXPR).select(
        *OBJECT_KEY, "http_method", "started_at"
    )
    event_times = _group_by_object(
        successful_requests, get_accepted_notices(notices)
    ).agg(
        F.expr("min(started_at) FILTER (WHERE http_method = 'PUT') AS upload"),
        F.expr("min(started_at) FILTER (WHERE http_method = 'GET') AS download"),
        F.expr("min(sent_at) AS notice"),
    )
    archives = objects.get_staged_archives(listing, datasets).filter(
        "bucket_name IS NOT NULL"
    )
    latency_exprs = []
    for event in ("upload", "download", "notice"):
        micros = f"(unix_micros({event}) - unix_micros(modified_at))"
        latency_exprs.append(
            f"({micros} - pmod({micros}, 1000)) DIV 1000 AS {event}_ms"
        )
    joined = archives.join(event_times, list(OBJECT_KEY), "left")
    return joined.selectExpr("root", "path", "object_key", *latency_exprs)


def renew_expired_links(
    notices: DataFrame,
    inventory: DataFrame,
    requests: DataFrame,
    buckets: DataFrame,
    run_at: datetime | None = None,
    lifetime_s: int = objects.URL_LIFETIME_S,
) -> DataFrame:
    """Presign new download links for stored objects whose last announced link expired unused."""
    run_at = times.as_utc(run_at)
    download_requests = requests.filter("http_method = 'GET'").selectExpr(
        *OBJECT_KEY, "request_id", f"{IS_SUCCESS_EXPR} AS is_fetched"
    )
    stored_objects = inventory.selectExpr(*OBJECT_KEY, "true AS is_stored")
    history = _group_by_object(
        get_accepted_notices(notices), download_requests.distinct(), stored_objects
    ).agg(
        F.expr("max(sent_at) AS last_sent_at"),
        F.expr("count(request_id) AS n_failed_gets"),
        F.expr("count(is_stored) > 0 AND count_if(is_fetched) = 0 AS is_waiting"),
    )
    is_expired = F.col("last_sent_at") < F.lit(run_at - timedelta(seconds=lifetime_s))
    expired = history.filter(F.col("is_waiting") & is_expired).drop("is_waiting")
    renewed = objects.presign(expired, buckets, objects.GET_ONLY, run_at, lifetime_s)
    return renewed.select(*expired.columns, "expires_at", "get_url")


def _group_by_object(*dfs: DataFrame) -> GroupedData:
    return skew.union_by_name(*dfs).groupBy(*OBJECT_KEY)

"""Upload reports built from the object store's request log. Duplicate log entries count once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.functions import signing, times, urls
from lakecourier.operators import skew
from lakecourier.operators.objects import OBJECT_KEY
from lakecourier.runtime import scratch

# A connection error has a null status and counts as a failure.
IS_SUCCESS_EXPR = "coalesce(http_status BETWEEN 200 AND 299, false)"


def get_upload_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated PUT requests with `request_id` and the given columns."""
    return (
        requests.filter("http_method = 'PUT'").select("request_id", *columns).distinct()
    )


def classify_upload_outcomes(requests: DataFrame) -> DataFrame:
    """Classify each object's upload as 'first_try', 'fallback', 'retried' or 'failed'."""
    uploads = get_upload_requests(
        requests, *OBJECT_KEY, "started_at", "route", "http_status"
    )
    attempt_expr = "struct(started_at, request_id, route, http_status)"
    attempt_stats = uploads.groupBy(*OBJECT_KEY).agg(
        F.count("*").alias("n_attempts"),
        F.expr(f"count_if(NOT {IS_SUCCESS_EXPR}) AS n_failed"),
        F.expr(f"min({attempt_expr}) AS first"),
        F.expr(f"min({attempt_expr}) FILTER (WHERE {IS_SUCCESS_EXPR}) AS success"),
        F.expr(f"max({attempt_expr}) AS last"),
    )
    return attempt_stats.selectExpr(
        *OBJECT_KEY,
        "n_attempts",
        "n_failed",
        "success.started_at AS delivered_at",
        "last.route AS last_route",
        "last.http_status AS last_status",
        """CASE WHEN success IS NULL THEN 'failed' WHEN success.route = 'spool' THEN 'fallback'
                WHEN success.request_id = first.request_id THEN 'first_try'
                ELSE 'retried' END AS outcome""",
    )


def detect_outages(requests: DataFrame, min_faults: int = 3) -> DataFrame:
    """Find periods in which every upload to a bucket got a 5xx status or no response."""
    uploads = get_upload_requests(
        requests, *OBJECT_KEY, "started_at", "http_status"
    ).withColumn("is_fault", F.expr("coalesce(http_status BETWEEN 500 AND 599, true)"))
    increments = {"answers": F.expr("if(is_fault, 0, 1)")}
    totals = skew.with_running_totals(
        uploads, ["bucket_name"], ["started_at", "request_id"], increments
    )
    # Gaps and islands: consecutive faults and the response that ends them share the same count of
    # preceding non-fault responses.
    streaks = totals.groupBy(
        "bucket_name", F.expr("answers - if(is_fault, 0, 1) AS spell")
    ).agg(
        F.expr("min(struct(started_at, request_id)) AS first"),
        F.expr("max(started_at) FILTER (WHERE is_fault) AS last_fault_at"),
        F.expr("count_if(is_fault) AS n_faults"),
        F.expr("count(DISTINCT if(is_fault, object_key, NULL)) AS n_objects"),
        F.expr("max(started_at) FILTER (WHERE NOT is_fault) AS ended_at"),
    )
    return streaks.filter(f"n_faults >= {min_faults}").selectExpr(
        "bucket_name",
        "first.request_id AS first_request_id",
        "first.started_at AS first_fault_at",
        "last_fault_at",
        "n_faults",
        "n_objects",
        "ended_at",
    )


def verify_presigned(requests: DataFrame, buckets: DataFrame) -> DataFrame:
    """Validate each logged presigned URL request by recomputing its signature.

    The `verdict` is the first of 'malformed', 'unknown_bucket', 'bad_signature', 'early' and
    'expired' that applies, otherwise 'valid'.
    """
    presigned = urls.with_query_parameters(
        requests.filter("url IS NOT NULL"),
        "url",
        stamp="X-Amz-Date",
        lifetime="X-Amz-Expires",
        claimed="X-Amz-Signature",
    ).withColumn("day", F.expr("left(stamp, 8)"))

    # Derive signing keys once per bucket and day rather than once per request.
    bucket_days = scratch.save(presigned.select("bucket_name", "day").distinct())
    signers = signing.with_signing_keys(
        skew.lookup_join(bucket_days, buckets, ["bucket_name"]), F.col("day")
    )
    signers = signers.select("bucket_name", "day", *signing.SIGNER_COLUMNS)

    signing_inputs = skew.lookup_join(
        presigned, signers, ["bucket_name", "day"], "left"
    ).withColumns(
        {
            "signed_at": times.parse_signing_time("stamp"),
            "resource": signing.resource_path(),
        }
    )
    expires_at = r"""if(lifetime RLIKE r'^[0-9]{1,6}\z' AND claimed RLIKE r'^[0-9a-f]{64}\z',
                        timestamp_seconds(unix_seconds(signed_at) + int(lifetime)), NULL)"""
    expected_signature = signing.signature(
        "http_method", "resource", "stamp", "lifetime"
    )
    signed = signing_inputs.withColumns(
        {"expires_at": F.expr(expires_at), "expected": expected_signature}
    )
    return signed.selectExpr(
        "request_id",
        """CASE WHEN expires_at IS NULL THEN 'malformed' WHEN host IS NULL THEN 'unknown_bucket'
                WHEN claimed <> expected THEN 'bad_signature'
                WHEN started_at < signed_at THEN 'early' WHEN started_at > expires_at THEN 'expired'
                ELSE 'valid' END AS verdict""",
        "expires_at",
    ).distinct()

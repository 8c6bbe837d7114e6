"""Lightweight object store models, each fitted with one aggregation and applied with joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.functions import times
from lakecourier.operators import skew
from lakecourier.reports import requests as log
from lakecourier.runtime import scratch

# Prior for upload duration: 100 ms of latency plus transfer at 25 MB/s.
PRIOR_DURATION_MS_EXPR = "100 + size_bytes / 25e3"
# Smoothing weight of the parent group's estimate, as a pseudo-count of requests.
PRIOR_WEIGHT = 2


def bucket_growth(
    inventory: DataFrame, start_date: date, n_days: int, days_ahead: int
) -> DataFrame:
    """Fit a least-squares line to each bucket's size over `n_days` UTC days, and extrapolate it.

    Bucket size is a sum of step functions, one per object, and the fit of a sum is the sum of the
    fits. One aggregation over the objects is therefore enough, with no need for a row per day.
    """
    start_epoch_day = (start_date - date(1970, 1, 1)).days
    day_offset = f"least(greatest(floor(unix_seconds(last_modified) / 86400) - {start_epoch_day}, 0), {n_days})"
    size_increments = inventory.selectExpr(
        "bucket_name",
        "cast(size_bytes AS decimal(20)) AS size",
        f"int({day_offset}) AS days_before",
        f"{n_days} - int({day_offset}) AS days_held",
    )
    denominator = n_days * (n_days**2 - 1) / 6
    slope_expr = f"double(sum(size * days_before * days_held)) / {denominator}D"
    fitted = size_increments.groupBy("bucket_name").agg(
        F.count("*").alias("n_objects"),
        F.expr("bigint(sum(if(days_held > 0, size, 0))) AS current_bytes"),
        F.expr(f"{slope_expr} AS bytes_per_day"),
        F.expr(f"double(sum(size * days_held)) / {n_days} AS mean_bytes"),
    )
    days_from_midpoint = (n_days - 1) / 2 + days_ahead
    forecast = F.col("mean_bytes") + F.col("bytes_per_day") * days_from_midpoint
    return fitted.withColumn("forecast_bytes", forecast).drop("mean_bytes")


def predict_upload_duration(requests: DataFrame, train_before: datetime) -> DataFrame:
    """Train on successful uploads before `train_before`, and add `predicted_ms` to later ones.

    The model learns a multiplicative correction to a prior of latency plus transfer time.
    Small uploads are latency-bound and large ones bandwidth-bound, so each size class has its own
    factors, refined by bucket and then by route.
    """
    valid_requests = requests.filter(
        f"{log.IS_SUCCESS_EXPR} AND size_bytes > 0 AND duration_ms > 0"
    )
    uploads = log.get_upload_requests(
        valid_requests,
        "bucket_name",
        "route",
        "size_bytes",
        "started_at",
        "duration_ms",
    )
    size_class_expr = (
        "CASE WHEN size_bytes < 1e6 THEN 0 WHEN size_bytes < 1e7 THEN 1 ELSE 2 END"
    )
    predictions = _predict_mean(
        uploads.withColumn("size_class", F.expr(size_class_expr)),
        train_before,
        target=f"ln(duration_ms / ({PRIOR_DURATION_MS_EXPR}))",
        features=["size_class", "bucket_name", "route"],
        default=0.0,
    )
    return predictions.selectExpr(
        *uploads.columns, f"({PRIOR_DURATION_MS_EXPR}) * exp(mean) AS predicted_ms"
    )


def predict_stream_failure(requests: DataFrame, train_before: datetime) -> DataFrame:
    """Train on streamed uploads before `train_before`, and add `p_fail` to later ones.

    Some buckets reject all streams and long streams fail more often, so the probability is the
    bucket's failure rate, refined by the order of magnitude of the upload size.
    """
    stream_requests = requests.filter("route = 'stream'").withColumn(
        "failed", ~F.expr(log.IS_SUCCESS_EXPR)
    )
    uploads = log.get_upload_requests(
        stream_requests, "bucket_name", "size_bytes", "started_at", "failed"
    )
    predictions = _predict_mean(
        uploads.withColumn(
            "size_class", F.expr("floor(log10(greatest(size_bytes, 1e7)))")
        ),
        train_before,
        target="double(failed)",
        features=["bucket_name", "size_class"],
        default=0.5,
    )
    return predictions.selectExpr(*uploads.columns, "mean AS p_fail")


def _predict_mean(
    df: DataFrame,
    train_before: datetime,
    target: str,
    features: Sequence[str],
    default: float,
) -> DataFrame:
    """Train on rows before `train_before`, and return the rest with the predicted `target` `mean`.

    Uses hierarchical smoothing: each feature subdivides the groups, and a group's mean is shrunk
    towards its parent's. Rare values have little effect on the estimate, and unseen ones have none.
    """
    is_training = F.col("started_at") < F.lit(times.as_utc(train_before))
    group_stats = df.filter(is_training).groupBy(*features)
    group_stats = scratch.save(
        group_stats.agg(F.expr(f"sum({target}) AS total"), F.count("*").alias("n"))
    )
    sum_exprs = (F.expr("sum(total) AS total"), F.expr("sum(n) AS n"))
    global_stats = group_stats.agg(*sum_exprs).first()
    global_mean = ((global_stats.total or 0) + PRIOR_WEIGHT * default) / (
        (global_stats.n or 0) + PRIOR_WEIGHT
    )
    smoothed_mean = F.expr(
        f"coalesce((total + {PRIOR_WEIGHT} * mean) / (n + {PRIOR_WEIGHT}), mean)"
    )
    predictions = df.filter(~is_training).withColumn("mean", F.lit(global_mean))
    for depth in range(1, len(features) + 1):
        keys = features[:depth]
        predictions = skew.lookup_join(
            predictions, group_stats.groupBy(*keys).agg(*sum_exprs), keys, "left"
        )
        predictions = predictions.withColumn("mean", smoothed_mean).drop("total", "n")
    return predictions

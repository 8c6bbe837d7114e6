"""Test report guarantees not covered by the row comparisons in `test_queries`."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from lakecourier.operators import manifest
from lakecourier.queries.store import TRAIN_BEFORE
from lakecourier.reports import deliveries, estimates, forecasts
from lakecourier.sources.catalog import load, load_all
from tests.support import to_multiset


def test_apply_changes_is_idempotent(spark, odd):
    listing, changes = load_all(spark, odd, "lake_entries", "lake_changes")
    updated_df = manifest.apply_changes(listing, changes)
    assert to_multiset(manifest.apply_changes(updated_df, changes)) == to_multiset(
        updated_df
    )


def test_only_invalid_notices_are_quarantined_with_raw_body(spark, odd, tmp_path):
    notices, producers = load_all(spark, odd, "upload_notices", "producers")
    deliveries.write_classified_notices(notices, producers, f"{tmp_path}/out")
    valid_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/out/area={a}") for a in ("valid", "quarantine")
    )
    assert set(to_multiset(valid_df, "verdict", "body")) == {("valid", None)}
    assert len(to_multiset(quarantine_df, "verdict")) == 4
    raw_cols = ("notice_id", "request_url", "body")
    assert set(to_multiset(quarantine_df, *raw_cols)) <= set(
        to_multiset(notices, *raw_cols)
    )


@pytest.mark.parametrize(
    ("predict", "outcome", "prediction"),
    [
        (forecasts.predict_upload_duration, "duration_ms", "predicted_ms"),
        (forecasts.predict_stream_failure, "http_status", "p_fail"),
    ],
)
def test_predictions_avoid_label_leakage_and_handle_cold_start(
    spark, given_tables, predict, outcome, prediction
):
    requests = load(spark, given_tables, "store_requests")
    is_holdout = F.col("started_at") >= F.lit(TRAIN_BEFORE)
    perturbed_df = requests.withColumn(
        outcome, F.when(is_holdout, F.col(outcome) * 2).otherwise(F.col(outcome))
    )
    results = [
        to_multiset(predict(df, TRAIN_BEFORE), "request_id", prediction)
        for df in (requests, perturbed_df)
    ]
    assert results[0] == results[1]
    cold_start_df = predict(requests, datetime(2000, 1, 1, tzinfo=UTC))
    assert (
        cold_start_df.filter(f"{prediction} > 0").count() == cold_start_df.count() > 0
    )


def test_sketches_are_accurate_at_high_cardinality(spark):
    name_expr = "CASE WHEN id % 20 = 0 THEN NULL WHEN id % 26 = 1 THEN 'light' ELSE string(id) END"
    df = spark.range(0, 200_000, 1, 7).selectExpr("id", f"{name_expr} AS name")
    ((value, estimate, n_rows),) = estimates.find_hot_partitions(df, "name").collect()
    assert (value, estimate) == (None, pytest.approx(10_000, abs=0.002 * n_rows))
    counts = estimates.estimate_partition_counts(df, [["id"]])
    assert counts.first().est_partitions == pytest.approx(200_000, rel=0.02)

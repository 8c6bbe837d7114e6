"""Test the built-in queries against hand-computed rows rather than a reference implementation."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest

from lakecourier.queries import lake, store
from tests import tiny_tables
from tests.support import to_multiset
from tests.tiny_tables import (
    D1,
    D2,
    D3,
    D4,
    D5,
    D6,
    D7,
    D8,
    SOON_AFTER_D5,
    EDGE_CASE_KEY,
)
from tests.tiny_tables import STAGING as S
from tests.tiny_tables import TARGET as T

OLD_KEY = "s~k=1~old.tar"
NEW_KEY = "s~k=1~new.tar"
EDGE_CASE_TIME = datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC)

EXPECTED = {
    lake.latest_partition: [(S, "k=a%2Fb", D5, 3), (T, "date=2024-01-04", D2, 3)],
    lake.archive_members: [
        (S, "k=a%2Fb", "x.TAR", 5000),
        (T, "date=2024-01-04", "f", 100),
    ],
    lake.assign_object_keys: [
        (S, "k=1/old.tar", "b", OLD_KEY, False),
        (S, "k=1/new.tar", "b", NEW_KEY, False),
    ],
    lake.archive_backlog: [
        (S, "k=1", D4, 0, 0, "current"),
        (S, "k=a%2Fb", None, 1, 5000, "never"),
        (S, "k=3", None, 0, 0, "empty"),
    ],
    lake.plan_archive_sizes: [
        (S, "k=1", 1, 600, 2560, False),
        (S, "k=a%2Fb", 1, 5000, 6656, True),
        (S, "k=3", 0, 0, 1024, False),
    ],
    lake.plan_publish: [
        (S, "k=1", "replace", 600, 7),
        (S, "k=a%2Fb", "add", 5000, None),
        (S, "k=3", "add", 0, None),
        (S, "date=2024-01-01", "remove", None, 100),
        (S, "date=2024-01-04", "remove", None, 100),
    ],
    lake.plan_safe_prune: [
        (S, "k=1", True, OLD_KEY, 630),
        (S, "k=a%2Fb", False, None, 0),
        (S, "k=3", False, None, 0),
    ],
    lake.plan_archive_expiry: [
        (S, "k=1/new.tar", 20, 1, False),
        (S, "k=1/old.tar", 10, 2, True),
        (T, "k=1/k=1/z.tar", 7, 1, False),
    ],
    lake.plan_empty_folder_sweep: [(S, "k=3/e", 1), (S, "k=3", 2)],
    lake.audit_table_layout: [
        (T, "k=1/k=1", "nested_partition"),
        (T, "k=1/k=1/z.tar", "archive_inside"),
        (T, "stray", "stray_entry"),
        (T, "k=1", "mixed_keys"),
    ],
    lake.missing_date_partitions: [(T, date(2024, 1, 2), date(2024, 1, 3), 2)],
    lake.folder_sizes: [
        (S, "", 4, 5630, 30, 4, D6),
        (S, "k=1", 3, 630, 30, 3, D4),
        (S, "k=a%2Fb", 1, 5000, 0, 1, D6),
        (S, "k=3", 0, 0, 0, 0, None),
        (S, "k=3/e", 0, 0, 0, 0, None),
        (T, "", 4, 208, 7, 4, D2),
        (T, "date=2024-01-01", 1, 100, 0, 1, D1),
        (T, "date=2024-01-04", 1, 100, 0, 1, D2),
        (T, "k=1", 1, 7, 7, 1, D1),
        (T, "k=1/k=1", 1, 7, 7, 1, D1),
    ],
    lake.parse_partition_values: [
        (S, "k=1", 1, "k", "1"),
        (S, "k=a%2Fb", 1, "k", "a/b"),
        (S, "k=3", 1, "k", "3"),
        (T, "date=2024-01-01", 1, "date", "2024-01-01"),
        (T, "date=2024-01-04", 1, "date", "2024-01-04"),
        (T, "k=1", 1, "k", "1"),
        (T, "k=1/k=1", 2, "k", "1"),
    ],
    lake.refresh_manifest: [
        (S, "k=3", True, 0, D1),
        (T, "date=2024-01-04", True, 0, D2),
        (T, "date=2024-01-04/f", False, 5, D7),
        (T, "k=1/back", False, 3, D8),
        (T, "stray", False, 1, D1),
    ],
    store.reconcile_deliveries: [
        ("b", OLD_KEY, 1, 10, 10, "ok"),
        ("b", NEW_KEY, 1, 20, 19, "size_mismatch"),
        ("b", EDGE_CASE_KEY, 0, None, 1, "orphan"),
    ],
    store.object_keys_to_paths: [
        ("b", OLD_KEY, "s/k=1/old.tar", 3, "old.tar", "k=1", None, True),
        ("b", NEW_KEY, "s/k=1/new.tar", 3, "new.tar", "k=1", None, True),
        (
            "b",
            EDGE_CASE_KEY,
            "/../20240102030405.tar",
            3,
            EDGE_CASE_KEY[4:],
            None,
            EDGE_CASE_TIME,
            False,
        ),
    ],
    store.upload_outcomes: [
        ("b", "x", 3, 2, D4, "spool", 200, "fallback"),
        ("b", "y", 1, 1, None, "presigned", 500, "failed"),
        ("b", "z", 1, 0, D5, "direct", 200, "first_try"),
    ],
    store.store_outages: [("b", 1, D1, D3, 3, 2, D4)],
    store.parse_upload_notices: [
        (1, "p", "b", "z", "valid"),
        (2, "p", "b", OLD_KEY, "bad_signature"),
        (3, "p", None, None, "bad_body"),
    ],
    store.reconcile_notices: [
        ("b", "z", 1, SOON_AFTER_D5, SOON_AFTER_D5, "dangling"),
        ("b", OLD_KEY, 1, D6, D6, "announced"),
        ("b", NEW_KEY, 0, None, None, "unannounced"),
        ("b", EDGE_CASE_KEY, 0, None, None, "unannounced"),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, tiny, query):
    assert to_multiset(query(spark, tiny)) == Counter(EXPECTED[query])


def test_size_outliers_differ_from_lower_median_by_more_than_10x(spark, tmp_path):
    sizes = {"k=a": 9, "k=b": 10, "k=c": 100, "k=d": 200, "k=e": 1000, "k=f": 1001}
    entries = [(root, name, True, 0, D1) for name in sizes for root in (S, T)]
    entries += [
        (root, f"{name}/f", False, size, D1)
        for name, size in sizes.items()
        for root in (S, T)
    ]
    entries += [(T, "k=a/x.tar", False, 91, D1), (T, "k=e/f", False, 1000, D1)]
    tables = tiny_tables.write(tmp_path, tiny_tables.TABLES | {"lake_entries": entries})
    assert to_multiset(lake.partition_size_outliers(spark, tables)) == Counter(
        [(T, "k=a", 9, 100, "small"), (T, "k=f", 1001, 100, "large")]
    )


def test_delivery_latency_uses_first_success_and_rounds_down(spark, tmp_path):
    early_put_at = D4 - timedelta(microseconds=1500)
    day_ms = 86_400_000
    events = [
        (OLD_KEY, "PUT", D3, 503),
        (OLD_KEY, "PUT", D4, 200),
        (OLD_KEY, "PUT", D5, 200),
    ]
    events += [
        (OLD_KEY, "GET", D7, 206),
        (NEW_KEY, "PUT", early_put_at, 200),
        (NEW_KEY, "GET", D5, None),
    ]
    requests = [
        (request_id, "b", key, method, None, None, event_time, 1, 1, status, event_time)
        for request_id, (key, method, event_time, status) in enumerate(events)
    ]
    tables = tiny_tables.write(
        tmp_path, tiny_tables.TABLES | {"store_requests": requests}
    )
    assert to_multiset(store.delivery_latency(spark, tables)) == {
        (S, "k=1/old.tar", OLD_KEY, day_ms, 4 * day_ms, 3 * day_ms): 1,
        (S, "k=1/new.tar", NEW_KEY, -2, None, None): 1,
    }


def test_growth_forecast_for_steady_idle_and_future_buckets(spark, tmp_path):
    objects = [("steady", f"{day}", 10, D1 + timedelta(day)) for day in range(60)]
    objects += [
        ("still", "x", 7, D1 - timedelta(1)),
        ("later", "x", 7, D1 + timedelta(60)),
    ]
    tables = tiny_tables.write(tmp_path, {"bucket_objects": objects})
    assert {
        row[0]: row[1:] for row in store.forecast_bucket_growth(spark, tables).collect()
    } == {
        "steady": pytest.approx((60, 600, 10, 900)),
        "still": (1, 7, 0, 7),
        "later": (1, 0, 0, 0),
    }

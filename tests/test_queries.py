"""Test the built-in queries against reference implementations in SQL or plain Python."""

from __future__ import annotations

import io
import json
import math
import os
import re
import statistics
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from urllib.parse import parse_qs, unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakecourier.queries import RUN_AT, archives, lake, people, store
from tests.support import (
    assert_matches_sql,
    to_multiset,
    presigned_url,
    read_tar,
    run_sql,
    sha256,
    read_table_rows,
    tar_status,
)

QUERIES_WITH_SQL = [
    (lake.latest_partition, lake.LATEST_PARTITION_SQL),
    (lake.archive_members, lake.ARCHIVE_MEMBERS_SQL),
    (lake.assign_object_keys, lake.OBJECT_KEYS_SQL),
    (lake.parse_partition_values, lake.PARTITION_VALUES_SQL),
    (lake.refresh_manifest, lake.REFRESHED_MANIFEST_SQL),
    (lake.archive_backlog, lake.ARCHIVE_BACKLOG_SQL),
    (lake.plan_archive_sizes, lake.ARCHIVE_SIZES_SQL),
    (lake.plan_publish, lake.PUBLISH_EFFECTS_SQL),
    (lake.plan_safe_prune, lake.SAFE_TO_PRUNE_SQL),
    (lake.plan_archive_expiry, lake.EXPIRED_ARCHIVES_SQL),
    (lake.plan_empty_folder_sweep, lake.EMPTY_FOLDER_SWEEP_SQL),
    (lake.plan_prune, lake.PRUNABLE_ENTRIES_SQL),
    (lake.audit_table_layout, lake.LAYOUT_FINDINGS_SQL),
    (lake.missing_date_partitions, lake.MISSING_DAYS_SQL),
    (lake.folder_sizes, lake.FOLDER_SIZES_SQL),
    (lake.partition_size_outliers, lake.SIZE_OUTLIERS_SQL),
    (store.object_keys_to_paths, store.RESTORED_PATHS_SQL),
    (store.reconcile_deliveries, store.RECONCILED_DELIVERIES_SQL),
    (store.upload_outcomes, store.UPLOAD_OUTCOMES_SQL),
    (store.store_outages, store.OUTAGES_SQL),
    (store.parse_upload_notices, store.NOTICE_VERDICTS_SQL),
    (store.reconcile_notices, store.RECONCILED_NOTICES_SQL),
    (store.delivery_latency, store.DELIVERY_LATENCY_SQL),
    (store.forecast_bucket_growth, store.BUCKET_GROWTH_SQL),
    (people.stage_and_archive, people.RECOVERED_PEOPLE_SQL),
    (people.archive_two_levels, people.TWO_LEVEL_ARCHIVES_SQL),
    (people.deliver_latest_partition, people.LATEST_DELIVERY_SQL),
    (people.deliver_in_volumes, people.DELIVERED_LOADS_SQL),
    (people.release_loads, people.RELEASED_LOADS_SQL),
]
QUERIES_REJECTING_EMPTY_TABLES = [
    people.stage_and_archive,
    people.archive_two_levels,
    people.deliver_latest_partition,
    people.deliver_in_volumes,
    people.archive_and_deliver,
]
QUERIES_WITHOUT_SQL = [
    archives.verify_archives,
    archives.index_archive_members,
    archives.extract_archives,
    archives.restore_archived_rows,
    archives.diff_archives,
    archives.sample_archive_audit,
    store.presign_objects,
    store.verify_presigned_requests,
    store.renew_expired_links,
    store.predict_upload_duration,
    store.predict_stream_failure,
    lake.approx_file_size_quantiles,
    people.approx_heavy_partitions,
]
SIGNED_AT = "20240301T000000Z"
EXPIRES_AT = RUN_AT + timedelta(hours=1)


def name_of(value):
    return getattr(value, "__name__", "")


@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL, ids=name_of)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert run_sql(data_dir, statement).num_rows > 0
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


@pytest.mark.parametrize(
    "query",
    [q for q, _ in QUERIES_WITH_SQL if q not in QUERIES_REJECTING_EMPTY_TABLES]
    + QUERIES_WITHOUT_SQL,
    ids=name_of,
)
def test_empty_tables_return_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


@pytest.mark.parametrize("query", QUERIES_REJECTING_EMPTY_TABLES, ids=name_of)
def test_archiving_empty_table_raises(spark, empty_tables, query):
    with pytest.raises(ValueError, match="empty"):
        query(spark, empty_tables)


def test_presigned_urls_point_to_delivered_objects(spark, data_dir):
    result = people.archive_and_deliver(spark, data_dir).toArrow()
    expected_sql = f"""{people.PEOPLE_VIEWS_SQL}
        SELECT folder || '~20240301000000.tar', name, {people.TOTALS_SQL} FROM filed GROUP BY ALL"""
    assert to_multiset(result, *result.column_names[:5]) == to_multiset(
        run_sql(data_dir, expected_sql)
    )
    for row in result.to_pylist():
        assert (
            unquote(urlsplit(row["get_url"]).path)
            == f"/spark-bucket/{row['object_key']}"
        )
        assert row["expires_at"] == EXPIRES_AT


def read_valid_tars(data_dir):
    tars = read_table_rows(data_dir, "stored_tars")
    valid_tars = [tar for tar in tars if tar_status(tar["content"]) == "ok"]
    return sorted(valid_tars, key=lambda tar: (tar["created_at"], tar["path"]))


def test_verify_archives(spark, data_dir):
    expected = Counter()
    for tar in read_table_rows(data_dir, "stored_tars"):
        content, status = tar["content"], tar_status(tar["content"])
        size_and_checksum = (
            (None, None) if content is None else (len(content), sha256(content))
        )
        lengths = (
            [len(data) for _, data in read_tar(content)] if status == "ok" else None
        )
        totals = (None, None) if lengths is None else (len(lengths), sum(lengths))
        expected[tar["path"], status, *size_and_checksum, *totals] += 1
    assert to_multiset(archives.verify_archives(spark, data_dir)) == expected


def test_index_offsets_point_to_member_data(spark, data_dir):
    index = archives.index_archive_members(spark, data_dir)
    contents = {tar["path"]: tar["content"] for tar in read_valid_tars(data_dir)}
    assert to_multiset(index.drop("data_offset")) == Counter(
        (path, member_no, name, len(data), sha256(data))
        for path, content in contents.items()
        for member_no, (name, data) in enumerate(read_tar(content), 1)
    )
    for row in index.collect():
        assert sha256(contents[row.path][row.data_offset :][: row.length]) == row.sha256


def test_extract_archives(spark, data_dir):
    expected = Counter()
    for tar in read_table_rows(data_dir, "stored_tars"):
        if tar_status(tar["content"]) != "ok":
            expected[tar["path"], None, "unsound", None, None] += 1
            continue
        for name, data in dict(read_tar(tar["content"])).items():
            is_unsafe = name.startswith("/") or ".." in name.split("/")
            outcome = (
                ("refused", None, None)
                if is_unsafe
                else (
                    "extracted",
                    len(data),
                    sha256(data),
                )
            )
            expected[tar["path"], name, *outcome] += 1
    assert to_multiset(archives.extract_archives(spark, data_dir)) == expected


def test_restore_archived_rows(spark, data_dir):
    latest_by_folder = {
        tar["path"].rpartition("/")[0]: tar for tar in read_valid_tars(data_dir)
    }
    expected = Counter()
    for folder, tar in latest_by_folder.items():
        column, _, value = folder.rpartition("/")[2].partition("=")
        if column != "name":
            continue
        members = [
            d
            for name, d in dict(read_tar(tar["content"])).items()
            if name.endswith(".parquet")
        ]
        rows, n_unreadable = [], 0
        for data in members:
            try:
                rows += pq.read_table(io.BytesIO(data)).to_pylist()
            except (pa.ArrowException, OSError):
                n_unreadable += 1
        ids, ages = ([r[c] for r in rows if r[c] is not None] for c in ("id", "age"))
        name = (
            None if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value, "latin-1")
        )
        totals = (
            min(ids, default=None),
            max(ids, default=None),
            sum(ages) if ages else None,
        )
        expected[tar["path"], name, len(members), n_unreadable, len(rows), *totals] += 1
    assert to_multiset(archives.restore_archived_rows(spark, data_dir)) == expected


def test_diff_archives(spark, data_dir):
    previous_by_folder, expected = {}, Counter()
    for tar in read_valid_tars(data_dir):
        folder, new = tar["path"].rpartition("/")[0], dict(read_tar(tar["content"]))
        if folder in previous_by_folder:
            previous_path, old = previous_by_folder[folder]
            matches = [new[name] == old[name] for name in new.keys() & old.keys()]
            counts = (
                len(new.keys() - old.keys()),
                len(old.keys() - new.keys()),
                matches.count(False),
            )
            expected[
                tar["path"],
                previous_path,
                *counts,
                matches.count(True),
                not any(counts),
            ] += 1
        previous_by_folder[folder] = tar["path"], new
    assert to_multiset(archives.diff_archives(spark, data_dir)) == expected


def test_sample_archive_audit(spark, data_dir):
    tars_by_bucket = defaultdict(list)
    expected = Counter()
    for tar in read_table_rows(data_dir, "stored_tars"):
        tars_by_bucket[tar["bucket_name"]].append(tar)
    for bucket, tars in tars_by_bucket.items():
        tars.sort(key=lambda tar: sha256(tar["path"].encode()))
        for tar in tars[: math.ceil(len(tars) / 10)]:
            size = None if tar["content"] is None else len(tar["content"])
            expected[
                tar["path"], bucket, len(tars), tar_status(tar["content"]) == "ok", size
            ] += 1
    assert to_multiset(archives.sample_archive_audit(spark, data_dir)) == expected


def read_buckets(data_dir):
    return {
        bucket["bucket_name"]: bucket
        for bucket in read_table_rows(data_dir, "store_buckets")
    }


def read_unique_requests(data_dir):
    return list(
        {
            row["request_id"]: row
            for row in read_table_rows(data_dir, "store_requests")
        }.values()
    )


def is_successful(row):
    return 200 <= (row["http_status"] or 0) < 300


def test_presign_objects(spark, data_dir):
    buckets = read_buckets(data_dir)
    keys = [
        (row["bucket_name"], row["object_key"])
        for row in read_table_rows(data_dir, "bucket_objects")
    ]
    assert to_multiset(store.presign_objects(spark, data_dir)) == Counter(
        (
            name,
            key,
            *(presigned_url(buckets[name], m, key, SIGNED_AT) for m in ("PUT", "GET")),
            EXPIRES_AT,
        )
        for name, key in keys
        if name in buckets
    )


def expected_verdict(request, buckets):
    query = parse_qs(urlsplit(request["url"]).query, keep_blank_values=True)
    amz_date, ttl_s, signature = (
        query.get(f"X-Amz-{name}", [""])[0] for name in ("Date", "Expires", "Signature")
    )
    if not re.fullmatch(
        r"\d{8}T\d{6}Z \d{1,6} [0-9a-f]{64}", f"{amz_date} {ttl_s} {signature}"
    ):
        return "malformed", None
    try:
        signed_at = datetime.strptime(amz_date, "%Y%m%dT%H%M%SZ").replace(tzinfo=UTC)
    except ValueError:
        return "malformed", None
    expires_at = signed_at + timedelta(seconds=int(ttl_s))
    if (bucket := buckets.get(request["bucket_name"])) is None:
        return "unknown_bucket", expires_at
    url = presigned_url(
        bucket, request["http_method"], request["object_key"], amz_date, ttl_s
    )
    if not url.endswith(signature):
        return "bad_signature", expires_at
    if request["started_at"] < signed_at:
        return "early", expires_at
    return "expired" if request["started_at"] > expires_at else "valid", expires_at


def test_verify_presigned_requests(spark, data_dir):
    buckets = read_buckets(data_dir)
    assert to_multiset(store.verify_presigned_requests(spark, data_dir)) == Counter(
        (request["request_id"], *expected_verdict(request, buckets))
        for request in read_unique_requests(data_dir)
        if request["url"] is not None
    )


def test_renew_expired_links(spark, data_dir):
    last_sent = {}
    downloads = defaultdict(list)
    buckets = read_buckets(data_dir)
    for notice in sorted(
        read_table_rows(data_dir, "upload_notices"), key=lambda row: row["sent_at"]
    ):
        try:
            url_match = re.match(
                "https?://[^/]+/([^/]+)/([^?]+)", json.loads(notice["body"])["url"]
            )
        except (ValueError, TypeError, KeyError):
            continue
        if url_match and is_successful(notice):
            last_sent[url_match[1], unquote(url_match[2])] = notice["sent_at"]
    for request in read_unique_requests(data_dir):
        if request["http_method"] == "GET":
            downloads[request["bucket_name"], request["object_key"]].append(
                is_successful(request)
            )
    expected = Counter()
    for row in read_table_rows(data_dir, "bucket_objects"):
        name, key = object_id = row["bucket_name"], row["object_key"]
        is_expired = last_sent.get(object_id, RUN_AT) < RUN_AT - timedelta(hours=1)
        if name in buckets and is_expired and not any(downloads[object_id]):
            url = presigned_url(buckets[name], "GET", key, SIGNED_AT)
            expected[
                name,
                key,
                last_sent[object_id],
                len(downloads[object_id]),
                EXPIRES_AT,
                url,
            ] += 1
    assert expected
    assert to_multiset(store.renew_expired_links(spark, data_dir)) == expected


def test_file_size_quantiles_are_within_rank_tolerance(spark, data_dir):
    statement = f"""{lake.LAKE_VIEWS_SQL}
        SELECT root, list(length ORDER BY length) AS lengths FROM files WHERE NOT is_tar
        GROUP BY ALL"""
    sizes = {
        row["root"]: row["lengths"] for row in run_sql(data_dir, statement).to_pylist()
    }
    rows = lake.approx_file_size_quantiles(spark, data_dir).collect()
    assert {row.root for row in rows} == set(sizes)
    for root, n_files, max_bytes, *estimates in rows:
        assert (n_files, max_bytes) == (len(sizes[root]), sizes[root][-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank for rank, size in enumerate(sizes[root], 1) if size == estimate
            ]
            assert (
                min(abs(rank - quantile * n_files) for rank in ranks)
                <= 0.01 * n_files + 1
            )


def normalize_partition_value(value):
    return None if value in ("", "__HIVE_DEFAULT_PARTITION__") else value


def test_approx_partition_counts_are_within_tolerance(spark, data_dir):
    rows = read_table_rows(data_dir, "people")
    estimates = people.approx_partition_counts(spark, data_dir).collect()
    assert len(estimates) == 8
    for partition_by, estimate, n_rows in estimates:
        exact = len(
            {
                tuple(
                    normalize_partition_value(row[c]) for c in partition_by.split("/")
                )
                for row in rows
            }
        )
        assert abs(estimate - exact) <= max(2, 0.05 * exact)
        assert n_rows == len(rows)


def test_detects_all_heavy_partitions(spark, data_dir):
    counts = Counter(
        normalize_partition_value(row["name"])
        for row in read_table_rows(data_dir, "people")
    )
    total = counts.total()
    estimates = {
        row.name: row.est_rows
        for row in people.approx_heavy_partitions(spark, data_dir).collect()
    }
    assert {name for name, n in counts.items() if n >= 0.05 * total} <= set(estimates)
    for name, estimate in estimates.items():
        assert counts[name] >= 0.04 * total
        assert abs(estimate - counts[name]) <= 0.01 * total


def read_training_puts(data_dir):
    puts = (
        row for row in read_unique_requests(data_dir) if row["http_method"] == "PUT"
    )
    return [row for row in puts if row["started_at"] < store.TRAIN_BEFORE]


@pytest.fixture
def long_log():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


def test_duration_predictions_beat_median_baseline_on_holdout(spark, long_log):
    median_ms = statistics.median(
        row["duration_ms"]
        for row in read_training_puts(long_log)
        if is_successful(row) and row["duration_ms"]
    )
    rows = store.predict_upload_duration(spark, long_log).collect()
    error = statistics.median(
        abs(math.log(row.predicted_ms / row.duration_ms)) for row in rows
    )
    assert error <= 0.3 * statistics.median(
        abs(math.log(median_ms / row.duration_ms)) for row in rows
    )


def test_failure_predictions_beat_base_rate_on_holdout(spark, long_log):
    base_rate = statistics.mean(
        not is_successful(r)
        for r in read_training_puts(long_log)
        if r["route"] == "stream"
    )
    rows = store.predict_stream_failure(spark, long_log).collect()
    brier_score = statistics.mean((row.p_fail - row.failed) ** 2 for row in rows)
    assert brier_score <= 0.7 * statistics.mean(
        (base_rate - row.failed) ** 2 for row in rows
    )


def test_predictions_are_in_range_for_edge_case_requests(spark, odd):
    durations = [
        row.predicted_ms for row in store.predict_upload_duration(spark, odd).collect()
    ]
    probabilities = [
        row.p_fail for row in store.predict_stream_failure(spark, odd).collect()
    ]
    assert durations and all(0 < duration < math.inf for duration in durations)
    assert probabilities and all(0 <= probability <= 1 for probability in probabilities)

"""Test listing, auditing and resuming incomplete multipart uploads."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lakecourier import cli
from lakecourier.operators import direct_upload, open_uploads
from lakecourier.operators.objects import Bucket
from lakecourier.runtime import scratch, tasks
from lakecourier.sources import s3
from tests import fake_store
from tests.support import to_multiset, make_tree


def begin(store, key: str, *parts: bytes | None) -> str:
    """Start a multipart upload, upload the parts that are not None and return the upload ID."""
    upload = s3.Client(
        store, store.name, *list(fake_store.SETTINGS.values())[:3]
    ).begin(key)
    for part_number, part in enumerate(parts, 1):
        if part is not None:
            upload.put(part_number, [part].copy, len(part))
    return upload.upload_id


def make_pending_uploads_df(spark, store, folder, sources: list[tuple[str, str]]):
    rows = [(store.name, key, f"file:{folder}/{name}") for key, name in sources]
    return tasks.create_config_df(
        spark, "bucket_name string, object_key string, source string", rows
    )


def test_parallel_bucket_listing_returns_each_upload_once(spark, store):
    keys = [*(f"t~{n:03d}.tar" for n in range(60)), "a b+é%2F", *["t~011.tar"] * 9]
    expected_uploads = Counter((key, begin(store, key)) for key in keys)
    uploads_df = open_uploads.list_open_uploads(
        store.bucket.as_table(spark), store, budget=13
    )
    assert to_multiset(uploads_df, "object_key", "upload_id") == expected_uploads
    assert to_multiset(uploads_df.filter("is_first"), "object_key") == Counter(
        (key,) for key in set(keys)
    )
    assert len({page["task"] for page in store.log("uploads") if page["size"]}) > 2


def test_audit_identifies_resumable_uploads(
    spark, store, tmp_path, with_or_without_loss
):
    content = random.Random(1).randbytes(2500)
    make_tree(tmp_path, {"f": content, "g": content})
    begin(store, "half", content[:1000], None, content[2000:])
    for key in ("twice", "twice", "nobody", "vanished"):
        begin(store, key, content[:1000])
    begin(store, "shared")
    sources = [
        ("half", "f"),
        ("twice", "f"),
        ("vanished", "x"),
        ("shared", "f"),
        ("shared", "g"),
    ]
    job_args = (
        make_pending_uploads_df(spark, store, tmp_path, sources),
        store.bucket.as_table(spark),
        store,
    )
    uploads_before = store.open_uploads()

    audit_df = open_uploads.audit_open_uploads(*job_args)
    assert to_multiset(
        audit_df, "object_key", "status", "n_parts", "held_bytes", "source_bytes"
    ) == Counter(
        [
            ("half", "resumable", 2, 1500, 2500),
            ("twice", "resumable", 1, 1000, 2500),
            ("twice", "duplicate", 1, 1000, 2500),
            ("nobody", "orphaned", 1, 1000, None),
            ("vanished", "orphaned", 1, 1000, None),
            ("shared", "orphaned", 0, 0, None),
        ]
    )
    assert store.open_uploads() == uploads_before

    direct_upload.upload_objects(*job_args, 1000, "record")
    assert store.objects() == {"half": content, "twice": content}
    non_resumable_rows = audit_df.filter("status <> 'resumable'").collect()
    assert set(store.open_uploads()) == {row.upload_id for row in non_resumable_rows}


def test_audit_reports_denied_bucket_listing(spark, store, tmp_path):
    # Dummy credentials that the store does not recognize.
    unauthorized_buckets_df = Bucket(
        store.name, "https://store.invalid", "made-up", "wrong"
    ).as_table(spark)
    pending_df = make_pending_uploads_df(spark, store, tmp_path, [("k", "x")])
    with pytest.raises(scratch.StepFailed, match="403"):
        open_uploads.audit_open_uploads(pending_df, unauthorized_buckets_df, store)
    (row,) = open_uploads.audit_open_uploads(
        pending_df, unauthorized_buckets_df, store, "record"
    ).collect()
    assert (row.bucket_name, row.object_key, row.status) == (
        store.name,
        None,
        "unknown",
    )


@pytest.mark.parametrize("shows_parts", [True, False])
def test_resume_paginates_part_listing_or_reuploads_all_parts(
    spark, store, tmp_path, shows_parts
):
    parts = [random.Random(n).randbytes(1000) for n in range(20)]
    make_tree(tmp_path, {"f": b"".join(parts)})
    begin(store, "f", *parts[:9], None, *parts[10:])
    store.fail(**({} if shows_parts else {"parts": "f"}))
    pending_df = make_pending_uploads_df(spark, store, tmp_path, [("f", "f")])
    results_df = direct_upload.upload_objects(
        pending_df, store.bucket.as_table(spark), store, 1000
    )
    assert results_df.first().bytes_sent == (1000 if shows_parts else 20_000)
    assert [page["size"] for page in store.log("parts")] == (
        [7, 7, 5] if shows_parts else []
    )
    assert store.objects() == {"f": b"".join(parts)} and not store.open_uploads()


def test_cli_audits_and_resumes_interrupted_upload(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "HttpTransport", lambda timeout: store)
    make_tree(tmp_path, {"f": (content := random.Random(2).randbytes(3500))})
    make_pending_uploads_df(spark, store, tmp_path, [("f", "f")]).write.parquet(
        f"{tmp_path}/objects"
    )
    store.bucket.as_table(spark).write.parquet(f"{tmp_path}/buckets")
    table_args = [
        "--objects",
        f"{tmp_path}/objects",
        "--buckets",
        f"{tmp_path}/buckets",
    ]
    upload_args = [
        "upload-objects",
        *table_args,
        "--part-bytes",
        "1000",
        "--keep-unfinished",
    ]

    store.fail(put="#2")
    assert cli.main(upload_args) == 1
    assert (
        cli.main(["audit-open-uploads", *table_args, "--output", f"{tmp_path}/audit"])
        == 0
    )
    audit_df = spark.read.parquet(f"{tmp_path}/audit")
    assert to_multiset(audit_df, "status", "held_bytes") == Counter(
        [("resumable", 2500)]
    )
    store.fail()
    assert cli.main(upload_args) == 0
    assert [put["name"] for put in store.log("put")] == ["f#2"]
    assert store.objects() == {"f": content}

from __future__ import annotations

import random
from pathlib import Path

import pytest

from lakecourier.operators import direct_upload, uploading
from lakecourier.operators.objects import Bucket
from lakecourier.runtime import scratch, tasks
from lakecourier.sources.dry_run import BucketRules, DryRunStore
from lakecourier.sources.http import Response
from tests.support import (
    ScriptedTransport,
    SlowTransport,
    to_multiset,
    local,
    make_tree,
)

# Fake credentials for testing.
BUCKET = Bucket("b", "https://store.invalid", "made-up-key", "made-up-secret")
OBJECTS_SCHEMA = "bucket_name string, object_key string, source string"
RECEIPT_COLUMNS = (
    "object_key",
    "outcome",
    "attempts",
    "first_status",
    "route",
    "http_status",
)


def make_objects_df(spark, folder: Path, files: dict[str, bytes]):
    make_tree(folder, files)
    return tasks.create_config_df(
        spark, OBJECTS_SCHEMA, [("b", name, f"file:{folder}/{name}") for name in files]
    )


def read_stored_objects(spark, store: DryRunStore) -> dict[str, bytes]:
    rows = store.objects(spark).collect()
    return {row.object_key: Path(local(row.location)).read_bytes() for row in rows}


def test_presigned_upload_sends_single_put_with_content_length(spark, tmp_path):
    make_tree(tmp_path, {"payload.bin": b"hello"})
    sources = [f"{tmp_path}/payload.bin", f"file:{tmp_path}/payload.bin"]
    rows = [(source, "https://store.invalid/presigned") for source in sources]
    transport = ScriptedTransport(tmp_path / "log", {"presigned": [204]})
    receipts_df = uploading.upload_presigned(
        tasks.create_config_df(spark, "source string, put_url string", rows), transport
    )
    assert to_multiset(receipts_df, "outcome", "bytes_sent") == {("stored", 5): 2}
    headers = {"Content-Type": "application/octet-stream", "Content-Length": "5"}
    assert [(r["method"], r["headers"], r["body"]) for r in transport.requests()] == [
        ("PUT", headers, "hello")
    ] * 2


def test_rejected_upload_fails_job_and_has_no_download_url(spark, tmp_path):
    objects_df = make_objects_df(
        spark, tmp_path / "in", {"good": b"1", "bad": b"2", "cut": b"3"}
    )
    transport = ScriptedTransport(tmp_path / "log", {"/bad": [403], "/cut": ["drop"]})
    with pytest.raises(scratch.StepFailed, match="403") as exc_info:
        uploading.sign_and_upload(objects_df, BUCKET.as_table(spark), transport)
    receipts = {row.object_key: row for row in exc_info.value.receipts.collect()}
    assert (receipts["bad"].outcome, receipts["cut"].outcome) == ("rejected", "broken")
    assert "/b/good?" in receipts.pop("good").get_url
    assert "X-Amz" not in f"{exc_info.value} {receipts}"
    assert len(transport.requests()) == 3


def test_invalid_objects_are_not_uploaded(spark, tmp_path):
    file = f"{make_tree(tmp_path, {'f': b'1'})}/f"
    rows = [
        ("b", "twin", file),
        ("b", "twin", "/no"),
        ("b", "gone", "/no"),
        ("b", "dir", str(tmp_path)),
    ]
    rows += [(None, "k", file), (None, "k", file), ("other", "k", file)]
    transport = ScriptedTransport(tmp_path / "log")
    receipts_df = uploading.sign_and_upload(
        tasks.create_config_df(spark, OBJECTS_SCHEMA, rows),
        BUCKET.as_table(spark),
        transport,
        on_error="record",
    )
    assert to_multiset(receipts_df, "outcome") == {
        ("collision",): 2,
        ("missing_source",): 2,
        ("no_bucket",): 3,
    }
    assert transport.requests() == []


def test_failed_streaming_upload_is_retried_once_from_local_copy(spark, tmp_path):
    scripts = {"/refused": [500, 200], "/cut": ["drop", 200], "/down": [500, 503]}
    objects_df = make_objects_df(
        spark,
        tmp_path / "in",
        dict.fromkeys(["fine", "refused", "cut", "down"], b"tar"),
    )
    transport = ScriptedTransport(tmp_path / "log", scripts)
    receipts_df = uploading.sign_and_upload(
        objects_df,
        BUCKET.as_table(spark),
        transport,
        uploading.FALLBACK_ROUTES,
        on_error="record",
    )
    assert set(to_multiset(receipts_df, *RECEIPT_COLUMNS)) == {
        ("fine", "stored", 1, 200, "stream", 200),
        ("refused", "stored", 2, 500, "spool", 200),
        ("cut", "stored", 2, None, "spool", 200),
        ("down", "rejected", 2, 500, "spool", 503),
    }
    tar_headers = {"Content-Type": "application/x-tar"}
    assert [
        (r["headers"], r["body"], r["is_local_copy"])
        for r in transport.requests("/cut")
    ] == [
        (tar_headers, "tar", False),
        (tar_headers | {"Content-Length": "3"}, "tar", True),
    ]


def test_task_retry_produces_one_receipt_per_object(spark, tmp_path):
    objects_df = make_objects_df(
        spark, tmp_path / "in", {f"f{n}": b"1" for n in range(20)}
    )
    transport = ScriptedTransport(tmp_path / "log", {"/f7?": ["crash"]})
    receipts_df = uploading.sign_and_upload(
        objects_df, BUCKET.as_table(spark), transport
    )
    assert to_multiset(receipts_df, "object_key", "outcome") == {
        (f"f{n}", "stored"): 1 for n in range(20)
    }
    assert len(transport.requests("/f7?")) == 2


def test_resume_uploads_only_missing_or_incomplete_objects(spark, tmp_path):
    objects_df = make_objects_df(
        spark, tmp_path / "in", {"whole": b"12", "short": b"12", "new": b""}
    )
    schema = "bucket_name string, object_key string, size_bytes bigint"
    inventory_df = tasks.create_config_df(
        spark, schema, [("b", "whole", 2), ("b", "short", 1), ("c", "new", 0)]
    )
    store = DryRunStore(f"{tmp_path}/store")
    uploading.sign_and_upload(
        objects_df, BUCKET.as_table(spark), store, inventory=inventory_df
    )
    assert read_stored_objects(spark, store) == {"short": b"12", "new": b""}

    inventory_df = tasks.create_config_df(
        spark, schema, [("b", "whole", 2), ("b", "short", 2), ("b", "new", 0)]
    )
    receipts_df = uploading.sign_and_upload(
        objects_df, BUCKET.as_table(spark), store, inventory=inventory_df
    )
    assert to_multiset(receipts_df, "outcome") == {("skipped",): 3}
    assert store.requests(spark).count() == 2


def test_urls_expiring_mid_run_are_signed_again(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.lakecourier.tasks", "1")
    objects_df = make_objects_df(session, tmp_path / "in", {"a": b"1", "b": b"2"})
    transport = SlowTransport(tmp_path / "log")
    receipts = uploading.sign_and_upload(
        objects_df, BUCKET.as_table(session), transport
    ).collect()
    assert [row.outcome for row in receipts] == ["stored"] * 2
    assert receipts[0].expires_at != receipts[1].expires_at
    assert len(transport.requests()) == 2


def test_missing_bucket_is_created_only_if_source_file_exists(spark, tmp_path):
    store = DryRunStore(f"{tmp_path}/store", {"b": BucketRules(is_present=False)})
    missing_source_df = tasks.create_config_df(
        spark, OBJECTS_SCHEMA, [("b", "gone", "/no")]
    )
    direct_upload.upload_objects(
        missing_source_df, BUCKET.as_table(spark), store, on_error="record"
    )
    assert store.requests(spark).isEmpty()
    objects_df = make_objects_df(spark, tmp_path / "in", {"a b": b"1", "empty": b""})
    receipts_df = direct_upload.upload_objects(
        objects_df, BUCKET.as_table(spark), store
    )
    assert to_multiset(receipts_df, "outcome", "route") == {("stored", "direct"): 2}
    assert read_stored_objects(spark, store) == {"a b": b"1", "empty": b""}


def test_large_file_uses_multipart_upload_across_tasks(spark, tmp_path):
    files = {
        "large": random.Random(1).randbytes(2001),
        "even": bytes(200),
        "small": bytes(100),
    }
    store = DryRunStore(f"{tmp_path}/store")
    receipts_df = direct_upload.upload_objects(
        make_objects_df(spark, tmp_path / "in", files),
        BUCKET.as_table(spark),
        store,
        part_bytes=100,
    )
    assert read_stored_objects(spark, store) == files
    assert set(to_multiset(receipts_df, "route", "bytes_sent")) == {
        ("multipart", 2001),
        ("multipart", 200),
        ("direct", 100),
    }
    parts_df = store.requests(spark).filter("object_key = 'large' AND method = 'PUT'")
    assert (
        parts_df.count(),
        len(to_multiset(parts_df.select("_metadata.file_name"))) > 1,
    ) == (21, True)


PART_RESPONSE = Response(200, headers={"etag": '"a&b"'})


@pytest.mark.parametrize(
    ("scripts", "outcome", "last_method"),
    [
        ({"partNumber=2": [503, "drop", PART_RESPONSE]}, "stored", "POST"),
        ({"partNumber=2": [403]}, "rejected", "DELETE"),
        ({"partNumber=2": ["drop"]}, "broken", "DELETE"),
        ({"host&uploadId": [Response(200, b"<Error>")]}, "rejected", "DELETE"),
        (
            {
                "host&uploadId": [404],
                "/f?": [Response(200, b"", {"content-length": "3"})],
            },
            "stored",
            "HEAD",
        ),
    ],
)
def test_multipart_upload_is_completed_or_aborted(
    spark, tmp_path, scripts, outcome, last_method
):
    initiate_script = {"&uploads=": [Response(200, b"<UploadId>a/&amp;b</UploadId>")]}
    defaults = {"partNumber=1": [PART_RESPONSE], "partNumber=2": [PART_RESPONSE]}
    transport = ScriptedTransport(
        tmp_path / "log", initiate_script | defaults | scripts
    )
    objects_df = make_objects_df(spark, tmp_path / "in", {"f": b"abc"})
    receipts_df = direct_upload.upload_objects(
        objects_df, BUCKET.as_table(spark), transport, 2, "record"
    )
    assert (receipts_df.first().outcome, transport.requests()[-1]["method"]) == (
        outcome,
        last_method,
    )
    assert [
        r["body"] for r in transport.requests("&partNumber=1&uploadId=a%2F%26b&")
    ] == ["ab"]

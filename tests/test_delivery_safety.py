"""Test delivery signing, size limits, retries and error handling, using dummy credentials."""

from __future__ import annotations

import time
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from lakecourier.jobs.archive import archive_and_deliver
from lakecourier.operators import restoring, uploading
from lakecourier.operators.objects import Bucket
from lakecourier.queries import RUN_AT
from lakecourier.runtime import tasks
from lakecourier.sources import s3, storage
from lakecourier.sources.http import Response
from tests.support import ScriptedTransport, to_multiset, presigned_url

BUCKET = Bucket("b", "https://store.invalid:9000", "made-up", "made-up/+")


def people(spark):
    name_expr = "if(id < 2, 'a b+é', '~') AS name"
    return spark.range(4).selectExpr("id", name_expr, "DATE'2024-01-01' AS day")


def test_put_and_get_urls_are_correctly_presigned(spark, own):
    transport = ScriptedTransport(own / "log")
    people_df = people(spark)
    urls_df = archive_and_deliver(
        people_df, f"{own}/t", ["name"], BUCKET, transport, signed_at=RUN_AT
    )
    urls_by_key = dict(to_multiset(urls_df, "object_key", "get_url").keys())
    signing_config = vars(BUCKET) | {"bucket_name": BUCKET.name}
    put_urls = {request["url"] for request in transport.requests()}
    assert len(urls_by_key) == 2
    assert put_urls == {
        presigned_url(signing_config, "PUT", key, "20240301T000000Z")
        for key in urls_by_key
    }
    assert urls_by_key == {
        key: presigned_url(signing_config, "GET", key, "20240301T000000Z")
        for key in urls_by_key
    }


def test_partition_over_put_limit_is_rejected_before_packing(spark, own):
    transport = ScriptedTransport(own / "log")
    limited_bucket = replace(BUCKET, max_put_bytes=2000)
    with pytest.raises(ValueError, match="volumes"):
        archive_and_deliver(
            people(spark), f"{own}/t", ["name"], limited_bucket, transport
        )
    assert transport.requests() == [] and not list(own.rglob("*.tar"))


@pytest.mark.parametrize(
    ("limit", "expected"), [(5 << 30, ("too_large", 0)), (None, ("stored", 1))]
)
def test_upload_enforces_only_configured_size_limit(spark, own, limit, expected):
    class NoOpTransport(ScriptedTransport):
        def send(self, request):
            return Response(200)

    with open(own / "sparse", "wb") as sparse_file:
        sparse_file.truncate((5 << 30) + 1)
    schema = "bucket_name string, object_key string, source string"
    pending_df = tasks.create_config_df(spark, schema, [("b", "k", f"{own}/sparse")])
    buckets_df = replace(BUCKET, max_put_bytes=limit).as_table(spark)
    result = uploading.sign_and_upload(
        pending_df, buckets_df, NoOpTransport(own / "log"), on_error="record"
    ).first()
    assert (result.outcome, result.attempts) == expected


def test_part_upload_retries_with_exponential_backoff(tmp_path, monkeypatch):
    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)
    responses = [503, "drop", Response(200, b"", {"etag": "e"})]
    transport = ScriptedTransport(tmp_path / "log", {"": responses})
    upload = s3.Upload(
        s3.Client(transport, "b", BUCKET.endpoint, "made-up", "made-up"), "k", "id"
    )
    assert upload.put(1, lambda: [b"ab", b"c"], 3) == "e"
    assert [request["body"] for request in transport.requests()] == ["abc"] * 3
    assert 0.25 <= delays[0] <= 0.5 <= delays[1] <= 1 and len(delays) == 2


def test_storage_error_is_not_treated_as_unreadable_member(tmp_path):
    schema = pa.schema({"id": "int64", "is_readable": "bool"})
    (batch,) = restoring._read_parquet_or_skip(schema, b"no Parquet", 0, 10)
    assert batch["is_readable"].to_pylist() == [False]
    with pytest.raises(RuntimeError, match="storage failed"):
        list(
            restoring._read_parquet_or_skip(
                schema, f"{tmp_path}/unreachable.tar", 0, 10
            )
        )

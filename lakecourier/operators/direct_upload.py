"""Upload using bucket credentials, which allow more operations than a single presigned PUT.

Missing buckets are created, and large files use multipart uploads whose parts are sent by parallel
tasks. Results have the same schema as in `uploading`, with the route 'direct' or 'multipart'.

The store tracks the ID and parts of each incomplete upload. An incomplete upload found under a key
is resumed, whether it came from a lost task or an interrupted job, and only parts that are missing
or have a different checksum are sent. Concurrent uploads to the same key are therefore unsafe.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.operators import objects as keys
from lakecourier.operators import open_uploads, uploading
from lakecourier.operators.objects import OBJECT_KEY
from lakecourier.operators.uploading import UploadResult
from lakecourier.runtime import scratch, tasks
from lakecourier.sources import s3, storage
from lakecourier.sources.http import Transport

PART_BYTES = 256 << 20

_UPLOAD_COLUMNS = ("upload_id", "is_resumed", "source_bytes")
_PART_KEY = [*OBJECT_KEY, "part_no"]


def upload_objects(
    objects: DataFrame,
    buckets: DataFrame,
    transport: Transport,
    part_bytes: int = PART_BYTES,
    on_error: scratch.OnError = "raise",
    keep_unfinished: bool = False,
) -> DataFrame:
    """Upload each `source` to its `bucket_name` and `object_key`. Failures are isolated per object.

    A multipart upload that this call started but could not complete is aborted so that the store
    frees its parts, unless `keep_unfinished` keeps them for the next call. `bytes_sent` excludes
    parts that were already uploaded.
    """
    pending = keys.with_client_config(keys.with_collision_flag(objects), buckets)
    started = tasks.extend_rows(
        tasks.repartition_for_io(pending, *OBJECT_KEY, "source"),
        partial(_start_upload, transport, set(), part_bytes),
        ["access", "object_key", "source", "collides"],
        f"{uploading.UPLOAD_RESULT_SCHEMA}, upload_id string, is_resumed boolean, source_bytes bigint",
        drops=["collides", "access"],
        resource=transport,
    )
    started, counts = scratch.save_with_counts(
        started,
        begun="upload_id IS NOT NULL",
        resumed="is_resumed",
        failed="error IS NOT NULL",
    )
    results = started.filter("upload_id IS NULL")
    n_failed = counts["failed"]
    if counts["begun"]:
        multipart_uploads = keys.with_client_config(
            started.filter("upload_id IS NOT NULL"), buckets
        )
        parts = _split_into_parts(multipart_uploads, part_bytes)
        if counts["resumed"]:
            existing_parts = open_uploads.list_uploaded_parts(
                started.filter("is_resumed"), buckets, transport
            )
            parts = parts.join(
                existing_parts.select(*_PART_KEY, "held_etag"), _PART_KEY, "left"
            )
        else:
            parts = parts.withColumn("held_etag", F.lit(None).cast("string"))
        parts = scratch.save(_upload_parts(parts, transport))
        multipart_results = tasks.extend_rows(
            tasks.repartition_for_io(
                multipart_uploads.join(parts, list(OBJECT_KEY)), *OBJECT_KEY
            ),
            partial(_complete, transport, keep_unfinished),
            ["access", "object_key", "source", *_UPLOAD_COLUMNS, "parts"],
            uploading.UPLOAD_RESULT_SCHEMA,
            drops=["parts", "access"],
            resource=transport,
        )
        multipart_results, counts = scratch.save_with_counts(
            multipart_results, failed="error IS NOT NULL"
        )
        results = results.unionByName(multipart_results)
        n_failed = n_failed + counts["failed"]
    results = results.drop(*_UPLOAD_COLUMNS)
    scratch.check_failures(results, n_failed, "uploading", on_error)
    return results


def _split_into_parts(uploads: DataFrame, part_bytes: int) -> DataFrame:
    part_size_expr = (
        f"greatest({part_bytes}, source_bytes DIV {s3.MAX_PARTS} + 1) AS step"
    )
    return (
        uploads.selectExpr(
            *OBJECT_KEY, "access", "source", *_UPLOAD_COLUMNS, part_size_expr
        )
        .selectExpr(
            "*", "posexplode(sequence(0, source_bytes - 1, step)) AS (n, offset)"
        )
        .selectExpr(
            "*", "n + 1 AS part_no", "least(step, source_bytes - offset) AS length"
        )
    )


def _upload_parts(parts: DataFrame, transport: Transport) -> DataFrame:
    """Upload all parts and collect their results into one list per upload, up to `s3.MAX_PARTS`."""
    part_results = tasks.extend_rows(
        tasks.repartition_for_io(parts, *OBJECT_KEY, "part_no"),
        partial(_send_part, transport),
        [
            "access",
            "object_key",
            "source",
            "upload_id",
            "held_etag",
            "part_no",
            "offset",
            "length",
        ],
        f"etag string, receipt struct<{uploading.UPLOAD_RESULT_SCHEMA}>",
        drops=["access"],
        resource=transport,
    )
    sorted_parts = F.expr(
        "sort_array(collect_list(struct(part_no, etag, receipt))) AS parts"
    )
    return part_results.groupBy(*OBJECT_KEY).agg(sorted_parts)


def _start_upload(
    transport: Transport,
    checked_buckets: set[str],
    part_bytes: int,
    access: list[str] | None,
    key: str,
    source: str | None,
    collides: bool,
) -> tuple:
    """Upload a small file, or start or resume the multipart upload of a large one.

    Each bucket is checked once per task.
    """
    length = uploading.check_source(source, bool(access and key), collides)
    if isinstance(length, UploadResult):
        return *length, None, None, None
    client = s3.Client(transport, *access)
    try:
        if client.bucket not in checked_buckets:
            _ensure_bucket(client)
            checked_buckets.add(client.bucket)
        if length <= part_bytes:
            url = client.url("PUT", key, {}, datetime.now(UTC))
            result = uploading.put_file(
                transport, uploading.PRESIGNED_ROUTES, source, url, length
            )
            return *result._replace(route="direct"), None, None, length
        resumed = client.resume(key)
        return (
            *UploadResult("begun"),
            (resumed or client.begin(key)).upload_id,
            bool(resumed),
            length,
        )
    except OSError as error:
        return *_build_failure_result(source, error), None, None, length


def _ensure_bucket(client: s3.Client) -> None:
    """Create the bucket if missing. Errors are ignored, since another task may create it first."""
    try:
        client.call("HEAD", None)
    except s3.StoreError as error:
        if error.status == 404:
            with suppress(s3.StoreError):
                client.call("PUT", None)


def _send_part(
    transport: Transport,
    access: list[str],
    key: str,
    source: str,
    upload_id: str,
    held_etag: str | None,
    number: int,
    offset: int,
    length: int,
) -> tuple[str | None, UploadResult]:
    def read_chunks() -> Iterator[bytes]:
        with storage.open_file(source) as stream:
            yield from storage.read_range(stream, offset, length)

    upload = s3.Upload(s3.Client(transport, *access), key, upload_id)
    try:
        if held_etag and s3.matches_etag(held_etag, read_chunks):
            return held_etag, UploadResult("skipped")
        return upload.put(number, read_chunks, length), UploadResult(
            "stored", bytes_sent=length
        )
    except OSError as error:
        return None, _build_failure_result(source, error)


def _complete(
    transport: Transport,
    keep_unfinished: bool,
    access: list[str],
    key: str,
    source: str,
    upload_id: str,
    is_resumed: bool,
    length: int,
    parts: list[dict],
) -> UploadResult:
    upload = s3.Upload(s3.Client(transport, *access), key, upload_id)
    part_results = [UploadResult(**part["receipt"]) for part in parts]
    if not (failure := next((result for result in part_results if result.error), None)):
        try:
            checksum = upload.complete([part["etag"] for part in parts], length)
            bytes_sent = sum(result.bytes_sent for result in part_results)
            return UploadResult(
                "stored",
                1,
                200,
                "multipart",
                200,
                bytes_sent,
                None,
                checksum,
                bool(checksum),
            )
        except OSError as error:
            failure = _build_failure_result(source, error)
    if not (keep_unfinished or is_resumed):
        upload.abort()
    return failure


def _build_failure_result(source: str, error: OSError) -> UploadResult:
    status = getattr(error, "status", None)
    outcome = uploading.classify_error(error)
    return UploadResult(
        outcome, 1, status, "multipart", status, 0, f"{source}: {error}"
    )

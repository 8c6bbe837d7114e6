"""Upload files to an object store through presigned URLs.

Input rows have `bucket_name`, `object_key` and `source`, the file's location. Each produces one
result row with the columns of `UPLOAD_RESULT_SCHEMA`. Its `outcome` is one of:

- 'stored', or 'skipped' if the object already exists in the store,
- 'no_bucket', 'collision', 'missing_source', 'too_large' or 'expired', for which no request was
  made,
- 'rejected' if the last response was not 2xx, 'broken' if reading or sending failed, or 'corrupt'
  if the store accepted the file but reported a checksum that does not match the bytes sent.

`checksum` is the MD5 computed during the upload, and `is_verified` is whether the store confirmed
it. `error` is null only for 'stored' and 'skipped'. Signed URLs are never persisted:
`sign_and_upload` signs a stored object's `get_url` each time its result is read. PUTs are
idempotent, so lost and retried tasks are safe.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import time
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.functions import times
from lakecourier.operators import objects as keys
from lakecourier.operators import skew
from lakecourier.runtime import scratch, tasks
from lakecourier.sources import s3, storage
from lakecourier.sources.http import Request, Response, Transport

UPLOAD_RESULT_SCHEMA = (
    "outcome string, attempts int, first_status int, route string, http_status int,"
    " bytes_sent bigint, error string, checksum string, is_verified boolean"
)

# A single PUT with a Content-Length header.
PRESIGNED_ROUTES = ("presigned",)
# A chunked PUT streamed from storage, falling back to a PUT from a local copy on any failure.
FALLBACK_ROUTES = ("stream", "spool")
CONTENT_TYPES = {
    "presigned": "application/octet-stream",
    "stream": "application/x-tar",
    "spool": "application/x-tar",
}


class UploadResult(NamedTuple):
    """The result of one upload. `route` and `http_status` describe the last attempt."""

    outcome: str
    attempts: int = 0
    first_status: int | None = None
    route: str | None = None
    http_status: int | None = None
    bytes_sent: int = 0
    error: str | None = None
    checksum: str | None = None
    is_verified: bool = False


def upload_presigned(
    presigned_df: DataFrame,
    transport: Transport,
    routes: Sequence[str] = PRESIGNED_ROUTES,
    on_error: scratch.OnError = "raise",
) -> DataFrame:
    """PUT each `source` to its externally signed `put_url`, trying `routes` in order.

    There is no file size limit unless a `max_put_bytes` column specifies one.
    """
    return scratch.save_results(
        _put_all(presigned_df, transport, routes), "uploading", on_error
    )


def sign_and_upload(
    objects_df: DataFrame,
    buckets_df: DataFrame,
    transport: Transport,
    routes: Sequence[str] = PRESIGNED_ROUTES,
    *,
    inventory: DataFrame | None = None,
    signed_at: datetime | None = None,
    lifetime_s: int = keys.URL_LIFETIME_S,
    on_error: scratch.OnError = "raise",
) -> DataFrame:
    """Sign and upload objects. Those with an unknown bucket or a duplicate key are never sent.

    Given the store's `inventory` (key and `size_bytes`), objects that already exist with the same
    size are skipped, so an interrupted upload can resume. Results show that size as `held_bytes`.

    There is no file size limit unless `buckets_df` specifies one in a `max_put_bytes` column.

    URLs are signed at the current time unless `signed_at` is given. An upload that has not started
    halfway through its URL's lifetime is deferred and re-signed, so a run can outlast URL expiry.
    """
    pending_df = (
        objects_df
        if "collides" in objects_df.columns
        else keys.with_collision_flag(objects_df)
    )
    if inventory is not None:
        existing_df = inventory.selectExpr(*keys.OBJECT_KEY, "size_bytes AS held_bytes")
        pending_df = skew.lookup_join(pending_df, existing_df, keys.OBJECT_KEY, "left")
    if "max_put_bytes" in buckets_df.columns:
        limits_df = buckets_df.select("bucket_name", "max_put_bytes")
        pending_df = skew.lookup_join(pending_df, limits_df, ["bucket_name"], "left")
    input_columns = pending_df.columns
    batch_results = []
    n_failed = 0
    while True:
        start_by = None if signed_at else time.time() + lifetime_s / 2
        signing_options = {
            "signed_at": times.as_utc(signed_at),
            "lifetime_s": lifetime_s,
        }
        presigned_df = keys.presign(
            pending_df, buckets_df, keys.PUT_ONLY, **signing_options, keep_unknown=True
        )
        saved_df, counts = scratch.save_with_counts(
            _put_all(presigned_df, transport, routes, start_by),
            late="outcome = 'expired'",
            tried="attempts > 0",
            failed="error IS NOT NULL",
        )
        download_urls_df = keys.presign(
            saved_df, buckets_df, keys.GET_ONLY, **signing_options, keep_unknown=True
        )
        results_df = download_urls_df.withColumn(
            "get_url", F.expr("if(error IS NULL, get_url, NULL)")
        )
        if not counts["late"] or not counts["tried"]:
            break
        n_failed += counts["failed"] - counts["late"]
        batch_results.append(results_df.filter("outcome <> 'expired'"))
        pending_df = saved_df.filter("outcome = 'expired'").select(*input_columns)
    results_df = reduce(DataFrame.unionByName, [*batch_results, results_df]).drop(
        "collides", "max_put_bytes"
    )
    scratch.check_failures(
        results_df, n_failed + counts["failed"], "uploading", on_error
    )
    return results_df


def check_source(
    source: str | None, is_signed: bool, collides: bool
) -> UploadResult | int:
    """Return the file's size if it can be uploaded, or an `UploadResult` describing the error."""
    if not is_signed:
        return UploadResult("no_bucket", error=f"{source}: its bucket is unknown")
    if collides:
        return UploadResult(
            "collision", error=f"{source}: another file has the same object key"
        )
    try:
        length = storage.file_length(source) if source else None
    except OSError as error:
        return UploadResult("broken", error=f"{source}: {error}")
    return (
        UploadResult("missing_source", error=f"{source}: no such file")
        if length is None
        else length
    )


def put_file(
    transport: Transport, routes: Sequence[str], source: str, url: str, length: int
) -> UploadResult:
    """Try each route in order until the upload succeeds without a checksum mismatch."""
    statuses: list[int | None] = []
    for route in routes:
        try:
            response, checksum = _put(transport, route, source, url, length)
            if not response.ok:
                raise s3.StoreError(response.status)
            checksum_fields = checksum, s3.verify_checksum(response, checksum)
            statuses.append(response.status)
            attempt_fields = len(statuses), statuses[0], route, statuses[-1]
            return UploadResult(
                "stored", *attempt_fields, length, None, *checksum_fields
            )
        except OSError as error:
            statuses.append(getattr(error, "status", None))
            outcome, message = classify_error(error), str(error).replace(url, "<url>")
    return UploadResult(
        outcome,
        len(statuses),
        statuses[0],
        route,
        statuses[-1],
        0,
        f"{source}: {message}",
    )


def classify_error(error: OSError) -> str:
    if isinstance(error, s3.StoreError):
        return "corrupt" if isinstance(error, s3.ChecksumMismatchError) else "rejected"
    return "broken"


def _put_all(
    presigned_df: DataFrame,
    transport: Transport,
    routes: Sequence[str],
    start_by: float | None = None,
) -> DataFrame:
    """Upload all files, balancing manifest rows by `archive_bytes` and hash-partitioning others."""
    null_bigint = F.lit(None).cast("bigint")
    defaults = {
        "collides": F.lit(False),
        "held_bytes": null_bigint,
        "max_put_bytes": null_bigint,
    }
    missing_columns = {
        name: value
        for name, value in defaults.items()
        if name not in presigned_df.columns
    }
    if "archive_bytes" in presigned_df.columns:
        repartitioned_df = tasks.balance(presigned_df, "archive_bytes", "source")
    else:
        repartitioned_df = tasks.repartition_for_io(presigned_df, "source", "put_url")
    return tasks.extend_rows(
        repartitioned_df.withColumns(missing_columns),
        partial(_upload, transport, routes, start_by),
        ["source", "put_url", *defaults],
        UPLOAD_RESULT_SCHEMA,
        drops=["put_url", "get_url", *missing_columns],
        resource=transport,
    )


def _upload(
    transport: Transport,
    routes: Sequence[str],
    start_by: float | None,
    source: str | None,
    url: str | None,
    collides: bool,
    held_bytes: int | None,
    max_put_bytes: int | None,
) -> UploadResult:
    length = check_source(source, url is not None, collides)
    if isinstance(length, UploadResult):
        return length
    if length == held_bytes:
        return UploadResult("skipped")
    if max_put_bytes is not None and length > max_put_bytes:
        return UploadResult(
            "too_large", error=f"{source}: too large for one PUT; pack volumes"
        )
    if start_by is not None and time.time() > start_by:
        return UploadResult("expired", error=f"{source}: its URL was about to expire")
    return put_file(transport, routes, source, url, length)


def _put(
    transport: Transport, route: str, source: str, url: str, length: int
) -> tuple[Response, str]:
    """Send one PUT and return the response and the MD5 of the bytes read from `source`."""
    headers = {"Content-Type": CONTENT_TYPES[route]}
    with storage.open_file(source) as source_file, ExitStack() as stack:
        body = reader = s3.HashingReader(
            storage.FileSlice(source_file, 0, length)
            if route == "presigned"
            else source_file
        )
        if route == "spool":
            # An anonymous temp file is invisible to other uploads and cannot be left behind.
            body = stack.enter_context(tempfile.TemporaryFile(dir=_get_spill_folder()))
            shutil.copyfileobj(reader, body, storage.COPY_BUFFER_BYTES)
            length = body.tell()
            body.seek(0)
        if route != "stream":
            headers["Content-Length"] = str(length)
        return (
            transport.send(Request("PUT", url, headers, body)),
            reader.md5.hexdigest(),
        )


def _get_spill_folder() -> str | None:
    """Return the executor's shuffle directory, which has more space than the system temp directory."""
    return os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None

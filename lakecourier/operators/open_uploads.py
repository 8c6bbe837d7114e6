"""List and audit incomplete multipart uploads and their parts.

Object stores bill for these parts, but they do not appear in object listings. This module is
read-only: `direct_upload` resumes uploads whose source file is still pending, and aborting the rest
is left to whoever initiated them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.operators import skew, uploading
from lakecourier.operators.objects import (
    OBJECT_KEY,
    with_client_config,
    with_collision_flag,
)
from lakecourier.runtime import scratch, tasks
from lakecourier.sources import listing, s3
from lakecourier.sources.http import Transport

_UPLOAD_LISTING_SCHEMA = "object_key string, upload_id string, is_first boolean, error string, _keys array<string>"


def list_open_uploads(
    buckets: DataFrame,
    transport: Transport,
    budget: int = listing.WALK_BUDGET,
    on_error: scratch.OnError = "raise",
) -> DataFrame:
    """Return one row per open upload: `bucket_name`, `object_key`, `upload_id`, `is_first`, `error`.

    If a key has multiple uploads, `is_first` marks the one that a restart resumes. Each task lists
    up to `budget` keys and splits the remainder into key ranges for the next pass. A nonexistent
    bucket produces no rows, and a bucket that cannot be listed produces a row with an `error`.
    """
    key_ranges = buckets.select("bucket_name").distinct()
    key_ranges = key_ranges.withColumn("_keys", F.expr("array('', NULL)"))
    list_range = partial(_list_uploads_in_range, transport, max(budget, 1))
    upload_dfs, n_failed = [], 0
    while True:
        results = tasks.explode_rows(
            tasks.repartition_for_io(
                with_client_config(key_ranges, buckets), "bucket_name", "_keys"
            ),
            list_range,
            ["access", "_keys"],
            _UPLOAD_LISTING_SCHEMA,
            drops=["access"],
            resource=transport,
        )
        results, counts = scratch.save_with_counts(
            results, left="_keys IS NOT NULL", failed="error IS NOT NULL"
        )
        upload_dfs.append(results.filter("_keys IS NULL").drop("_keys"))
        n_failed += counts["failed"]
        if not counts["left"]:
            break
        key_ranges = results.filter("_keys IS NOT NULL").select("bucket_name", "_keys")
    uploads = reduce(DataFrame.unionByName, upload_dfs)
    scratch.check_failures(uploads, n_failed, "listing open uploads", on_error)
    return uploads


def list_uploaded_parts(
    uploads: DataFrame, buckets: DataFrame, transport: Transport
) -> DataFrame:
    """Return one row per uploaded part of `uploads`: `part_no`, `held_bytes`, `held_etag`.

    An upload whose parts cannot be fully listed produces an extra row with an `error`. The result
    is not materialized, so every action on it queries the store again.
    """
    with_config = with_client_config(uploads.select(*OBJECT_KEY, "upload_id"), buckets)
    return tasks.explode_rows(
        tasks.repartition_for_io(with_config, *OBJECT_KEY, "upload_id"),
        partial(_list_upload_parts, transport),
        ["access", "object_key", "upload_id"],
        "part_no int, held_bytes bigint, held_etag string, error string",
        drops=["access"],
        resource=transport,
    )


def audit_open_uploads(
    pending_files: DataFrame,
    buckets: DataFrame,
    transport: Transport,
    on_error: scratch.OnError = "raise",
) -> DataFrame:
    """Report each open upload's progress and whether uploading `pending_files` would complete it.

    `pending_files` has `bucket_name`, `object_key` and `source`. Each upload gets `n_parts`,
    `held_bytes`, `source_bytes` and a `status`: 'resumable'; 'duplicate' if an earlier upload with
    the same key would be resumed instead; 'orphaned' if the key has no source, a missing source
    file or multiple sources; or 'unknown' with an `error`.
    """
    uploads = list_open_uploads(buckets, transport, on_error=on_error)
    key_cols = list(OBJECT_KEY)
    parts = list_uploaded_parts(uploads.filter("error IS NULL"), buckets, transport)
    part_totals = parts.groupBy(*key_cols, "upload_id").agg(
        F.count("part_no").alias("n_parts"),
        F.sum("held_bytes").alias("held_bytes"),
        F.min("error").alias("parts_error"),
    )
    sources = with_collision_flag(pending_files.select(*key_cols, "source")).groupBy(
        key_cols
    )
    sources = sources.agg(
        F.min("source").alias("source"), F.bool_or("collides").alias("collides")
    )
    joined = skew.lookup_join(
        uploads.join(part_totals, [*key_cols, "upload_id"], "left"),
        sources,
        key_cols,
        "left",
    )
    with_sizes = tasks.extend_rows(
        tasks.repartition_for_io(joined, *key_cols, "upload_id"),
        _get_source_size,
        ["source", "collides"],
        "source_bytes bigint",
    )
    report = with_sizes.selectExpr(
        *key_cols,
        "upload_id",
        """CASE WHEN coalesce(error, parts_error) IS NOT NULL THEN 'unknown'
                WHEN source_bytes IS NULL THEN 'orphaned'
                WHEN is_first THEN 'resumable' ELSE 'duplicate' END AS status""",
        "coalesce(n_parts, 0) AS n_parts",
        "coalesce(held_bytes, 0) AS held_bytes",
        "source_bytes",
        "coalesce(error, parts_error) AS error",
    )
    return scratch.save_results(report, "auditing open uploads", on_error)


def _list_uploads_in_range(
    transport: Transport, budget: int, access: list[str], keys: listing.KeyRange
) -> Iterator[tuple]:
    """Yield the uploads for up to `budget` keys in a range, then subranges for the remainder."""
    (start_after, end_key), seen_keys = keys, []
    try:
        for upload in s3.Client(transport, *access).unfinished(after=start_after):
            if end_key is not None and upload.key > end_key:
                return
            if is_first := upload.key not in seen_keys[-1:]:
                if len(seen_keys) == budget:
                    yield from (
                        (*[None] * 4, subrange)
                        for subrange in listing.split_key_range(seen_keys, end_key)
                    )
                    return
                seen_keys.append(upload.key)
            yield upload.key, upload.upload_id, is_first, None, None
    except OSError as error:
        if getattr(error, "status", None) != 404:
            yield None, None, None, f"{access[0]}: {error}", None


def _list_upload_parts(
    transport: Transport, access: list[str], key: str, upload_id: str
) -> Iterator[tuple]:
    try:
        for part in s3.Upload(s3.Client(transport, *access), key, upload_id).parts():
            yield *part, None
    except OSError as error:
        yield None, None, None, f"{key}: {error}"


def _get_source_size(source: str | None, collides: bool | None) -> tuple[int | None]:
    length = uploading.check_source(source, True, bool(collides))
    return (length if isinstance(length, int) else None,)

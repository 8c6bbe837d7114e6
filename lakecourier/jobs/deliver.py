"""Jobs that upload archives and notify the consumer of their download URLs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from lakecourier.operators import announcing, objects, outbox, skew, uploading
from lakecourier.runtime import scratch, tasks
from lakecourier.sources import storage
from lakecourier.sources.http import HttpTransport, Transport


def register_uploads(
    uploaded_df: DataFrame,
    buckets_df: DataFrame,
    producers: DataFrame | announcing.Producer,
    api: announcing.Api,
    signed_at: datetime | None = None,
    lifetime_s: int = objects.URL_LIFETIME_S,
    on_error: scratch.OnError = "record",
) -> DataFrame:
    """Presign a download URL for each uploaded object in a known bucket and notify the consumer.

    Returns the results of `announcing.announce`.
    """
    presigned_df = objects.presign(
        uploaded_df, buckets_df, objects.GET_ONLY, signed_at, lifetime_s
    )
    return announcing.announce(presigned_df, producers, api, on_error)


def register_through_outbox(
    uploaded_df: DataFrame,
    buckets_df: DataFrame,
    producers: DataFrame,
    api: announcing.Api,
    outbox_dir: str,
    lifetime_s: int = objects.URL_LIFETIME_S,
) -> DataFrame:
    """Like `register_uploads`, but send notifications through the durable outbox in `outbox_dir`.

    A rerun skips notifications that already have a terminal API response and refreshes the URLs
    of pending ones. Returns each upload joined with its state columns from `outbox.drain`.
    """
    presigned_df = objects.presign(
        uploaded_df, buckets_df, objects.GET_ONLY, None, lifetime_s
    )
    notifications_df = announcing.with_notices(presigned_df, producers, api)
    outbox.enqueue(notifications_df.filter("request_url IS NOT NULL"), outbox_dir)
    states_df = outbox.drain(outbox_dir, producers, api)
    results_df = notifications_df.select(*uploaded_df.columns, "key").join(
        states_df, "key", "left"
    )
    return results_df.fillna({"status": "no_producer", "attempts": 0})


def deliver_and_notify(
    archives_df: DataFrame,
    buckets_df: DataFrame,
    producers: DataFrame | announcing.Producer,
    api: announcing.Api,
    transport: Transport | None = None,
    *,
    inventory: DataFrame | None = None,
    lifetime_s: int = objects.URL_LIFETIME_S,
) -> DataFrame:
    """Stream archives from any file system to their buckets and notify for each successful upload.

    `archives_df` must have `source`, `bucket_name`, `object_key` and `producer_id`. Returns one
    row per archive with the results of both steps and the first `error`; one failure does not stop
    the other archives. Download URLs are signed only after all uploads finish, so the consumer
    gets their full lifetime. Objects already in `inventory` skip the upload but still trigger a
    notification. A notification's idempotency key is stable as long as the size and modification
    time of its source are unchanged.
    """
    uploads_df = uploading.sign_and_upload(
        archives_df,
        buckets_df,
        transport or HttpTransport(),
        uploading.FALLBACK_ROUTES,
        inventory=inventory,
        lifetime_s=lifetime_s,
        on_error="record",
    ).drop("get_url", "expires_at")
    succeeded_df = uploads_df.filter("error IS NULL")
    if "version" not in succeeded_df.columns:
        succeeded_df = tasks.extend_rows(
            succeeded_df, _get_source_version, ["source"], "version string"
        )
    notified_df = register_uploads(
        succeeded_df, buckets_df, producers, api, lifetime_s=lifetime_s
    )
    return skew.union_by_name(notified_df, uploads_df.filter("error IS NOT NULL"))


def _get_source_version(source: str) -> tuple:
    entry = storage.stat(source)
    return (entry and f"{entry.length}@{entry.modified_us}",)

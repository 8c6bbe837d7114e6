"""A durable outbox that delivers notifications despite API errors, throttling and invalid tokens.

The outbox folder contains `messages/`, a Parquet table, and `attempts/`, JSON Lines logs that the
sending tasks flush every few seconds. A message's state is its latest attempt, so a failed task or
interrupted job resends at most the last few seconds of requests, with the same idempotency keys.
Messages contain signatures and URLs, so keep the folder private. Only one job may drain an outbox
at a time.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import islice

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecourier.functions import urls
from lakecourier.operators import announcing, rewriting, skew
from lakecourier.runtime import scratch, tasks
from lakecourier.sources import storage

# A task flushes its attempt log after this many attempts or seconds, whichever comes first.
LOG_ATTEMPTS = 1000
LOG_SECONDS = 10

_MESSAGE_SCHEMA = "key string, request_url string, body string, queued_at timestamp"
_ATTEMPT_SCHEMA = "key string, status string, attempts int, http_status int, reply string, retry_at double"


def content_key() -> Column:
    """Return a key that hashes `request_url` and `body`, treating a null body as empty."""
    return F.expr("sha2(to_json(array(request_url, coalesce(body, ''))), 256)")


def enqueue(messages: DataFrame, outbox: str) -> None:
    """Enqueue messages with `request_url`, `body` and an optional `key` (default: `content_key`).

    Messages are deduplicated by key. Enqueuing an existing key with a different body, such as a
    refreshed URL, updates what later attempts send but does not requeue a finished message.
    """
    spark = messages.sparkSession
    outbox = scratch.qualify_location(spark, outbox)
    key = F.col("key") if "key" in messages.columns else content_key().alias("key")
    incoming = messages.select(key, "request_url", F.expr("coalesce(body, '') AS body"))
    new_messages = incoming.dropDuplicates(["key"]).join(
        _read_messages(spark, outbox), incoming.columns, "left_anti"
    )
    new_messages.withColumn("queued_at", F.now()).write.mode("append").parquet(
        f"{outbox}/messages"
    )


def drain(
    outbox: str,
    producers: DataFrame,
    api: announcing.Api,
    max_passes: int | None = None,
) -> DataFrame:
    """POST every pending message using the token of the producer identified in its URL.

    Each pass attempts each pending message once, so a failing message does not block the others.
    `api` sets the token URL, the maximum attempts per message and the job-wide rate limit.
    `max_passes` limits the number of passes.

    Returns each message's `key`, `attempts`, latest `http_status` and `reply`, and its `status`:
    'accepted', 'rejected', 'exhausted', 'no_producer', or 'pending' if a later drain will retry it.
    """
    spark = producers.sparkSession
    outbox = scratch.qualify_location(spark, outbox)
    for _ in range(max_passes or api.max_attempts):
        due_messages = _get_message_states(outbox, producers, api).filter(
            f"status = 'pending' AND retry_at < {time.time() + announcing.MAX_WAIT_S}"
        )
        repartitioned, sender = announcing.in_lanes(due_messages, api, "key")
        columns = ("key", "attempts", "retry_at", "request_url", "body", "client")
        send = partial(
            _send_partition, sender, api, f"{outbox}/attempts/{uuid.uuid4().hex}"
        )
        sorted_messages = repartitioned.sortWithinPartitions("retry_at", "key").select(
            *columns
        )
        results = tasks.map_rows(
            sorted_messages, send, StructType.fromDDL("is_open boolean")
        )
        if not results.agg(F.bool_or("is_open")).first()[0]:
            break
    states = _get_message_states(outbox, producers, api)
    return scratch.save(
        states.select("key", "status", "attempts", "http_status", "reply")
    )


def _read_messages(spark: SparkSession, outbox: str) -> DataFrame:
    messages = _read_folder(spark, f"{outbox}/messages", "parquet", _MESSAGE_SCHEMA)
    return rewriting.get_latest_records(messages, ["key"], ["queued_at"])


def _get_message_states(
    outbox: str, producers: DataFrame, api: announcing.Api
) -> DataFrame:
    spark = producers.sparkSession
    attempts = _read_folder(spark, f"{outbox}/attempts", "json", _ATTEMPT_SCHEMA)
    latest_attempts = rewriting.get_latest_records(
        attempts, ["key"], ["attempts", "retry_at"]
    )
    messages = _read_messages(spark, outbox).join(latest_attempts, "key", "left")
    messages = messages.fillna(0, ["attempts", "retry_at"])
    with_producer_id = urls.with_query_parameters(
        messages, "request_url", strict=True, producer_id="producer-id"
    )
    clients = announcing.with_client(producers, api).select("producer_id", "client")
    status_expr = (
        "coalesce(nullif(status, 'pending'), nvl2(client, 'pending', 'no_producer'))"
    )
    return skew.lookup_join(
        with_producer_id, clients, ["producer_id"], "left"
    ).withColumn("status", F.expr(status_expr))


def _read_folder(
    spark: SparkSession, folder: str, file_format: str, schema: str
) -> DataFrame:
    if storage.stat(folder) is None:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.load(folder, file_format, schema, recursiveFileLookup=True)


def _send_partition(
    sender: announcing.Sender,
    api: announcing.Api,
    folder: str,
    messages: Iterator[tuple],
) -> Iterator[tuple]:
    """Send a partition's messages and yield one row indicating whether another pass may be needed.

    Log files double as checkpoints: each is named after the number of messages processed so far,
    and a retried task resumes from that offset.
    """
    log_dir = f"{folder}/{TaskContext.get().partitionId()}"
    stems = (
        entry.name.removesuffix(".json") for entry in storage.list_entries(log_dir)
    )
    n_processed = max(map(int, filter(str.isdigit, stems)), default=0)
    log_lines = []
    flushed_at = time.monotonic()
    has_pending = n_processed > 0

    def flush_log() -> None:
        if log_lines:
            with storage.write_atomically(f"{log_dir}/{n_processed}.json") as out:
                out.write("\n".join(log_lines).encode())
            log_lines.clear()

    try:
        with api.transport:
            for key, attempts, retry_at, *request in islice(
                messages, n_processed, None
            ):
                time.sleep(max(retry_at - time.time(), 0))
                if response := sender.post(key, *request):
                    state = _get_next_state(response, attempts + 1, api)
                    log_lines.append(json.dumps({"key": key, **state}))
                    has_pending |= state["status"] == "pending"
                n_processed += 1
                if (
                    len(log_lines) >= LOG_ATTEMPTS
                    or time.monotonic() - flushed_at >= LOG_SECONDS
                ):
                    flush_log()
                    flushed_at = time.monotonic()
    finally:
        flush_log()
    yield (has_pending,)


def _get_next_state(
    response: announcing.Answer, attempts: int, api: announcing.Api
) -> dict:
    if response.is_final:
        status = "rejected" if response.error else "accepted"
    else:
        status = "pending" if attempts < api.max_attempts else "exhausted"
    return {
        "status": status,
        "attempts": attempts,
        "http_status": response.status,
        "reply": response.reply,
        "retry_at": time.time() + response.pause_s(attempts, api),
    }

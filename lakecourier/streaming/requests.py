"""Streaming jobs over the object store's request log and the notice log.

By default late rows are never dropped and duplicates are removed however late they arrive; see
`deduplicate_log` for the effect of a `horizon`. Each job's `writer` builds its stream writer, and
`result` reads the output written so far.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lakecourier.operators import skew
from lakecourier.operators.objects import OBJECT_KEY, URL_LIFETIME_S
from lakecourier.reports import deliveries
from lakecourier.reports.requests import IS_SUCCESS_EXPR
from lakecourier.streaming.tables import BatchTable, for_each_batch, deduplicate_log

# Maximum number of slots to list in an IN filter.
MAX_NAMED_SLOTS = 10_000

_SLOT_KEY = (*OBJECT_KEY, "slot")


class UploadHealth:
    """Aggregates upload volume, failures and fallback usage per bucket and UTC hour."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.hours = BatchTable(
            spark, f"{location}/hours", ["bucket_name", "hour_start"]
        )

    def writer(
        self, requests: DataFrame, horizon: timedelta | None = None
    ) -> DataStreamWriter:
        put_requests = requests.filter("http_method = 'PUT'").selectExpr(
            "request_id",
            "bucket_name",
            "timestamp_seconds(floor(unix_seconds(started_at) / 3600) * 3600) AS hour_start",
            "route",
            "http_status",
            "size_bytes",
            "logged_at",
        )
        deduplicated = deduplicate_log(put_requests, "request_id", horizon)
        hourly_stats = deduplicated.groupBy(*self.hours.key).agg(
            F.count("*").alias("n_puts"),
            F.expr(f"count_if({IS_SUCCESS_EXPR}) AS n_ok"),
            F.expr("count_if(http_status IS NULL) AS n_broken"),
            F.expr("count_if(http_status NOT BETWEEN 200 AND 299) AS n_rejected"),
            F.expr("count_if(route = 'spool') AS n_spooled"),
            F.expr(
                f"sum(if({IS_SUCCESS_EXPR}, coalesce(size_bytes, 0), 0)) AS ok_bytes"
            ),
        )
        return for_each_batch(hourly_stats, self.location, self.hours.write, "update")

    def result(self) -> DataFrame:
        return self.hours.read()


class DeliveryLedger:
    """Maintains one row per object with its latest upload time, download count and latest request."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.ledger = BatchTable(spark, f"{location}/ledger", OBJECT_KEY)

    def writer(
        self, requests: DataFrame, horizon: timedelta | None = None
    ) -> DataStreamWriter:
        deduplicated = deduplicate_log(
            requests.drop("route", "url", "duration_ms"), "request_id", horizon
        )
        is_successful_put = f"http_method = 'PUT' AND {IS_SUCCESS_EXPR}"
        object_stats = deduplicated.groupBy(*OBJECT_KEY).agg(
            F.count("*").alias("n_requests"),
            F.expr(
                f"max(if({is_successful_put}, struct(started_at, request_id, size_bytes), NULL)) AS put"
            ),
            F.expr(
                f"count_if(http_method = 'GET' AND {IS_SUCCESS_EXPR}) AS n_downloads"
            ),
            F.expr(
                "max(struct(started_at, request_id, http_method, http_status)) AS last"
            ),
        )
        ledger_updates = object_stats.selectExpr(
            *OBJECT_KEY,
            "n_requests",
            "put.started_at AS stored_at",
            "put.size_bytes",
            "n_downloads",
            "last.request_id AS last_request_id",
            "last.http_method AS last_method",
            "last.http_status AS last_status",
        )
        return for_each_batch(
            ledger_updates, self.location, self.ledger.write, "update"
        )

    def result(self) -> DataFrame:
        return self.ledger.read()


class NoticeMatcher:
    """Matches each successful upload to its object's accepted notices within the URL lifetime.

    A stream-stream join would pair every upload of a hot object with every notice, and could emit
    unmatched uploads only after the watermark. Instead, both streams are stored in one event table,
    binned into slots of one URL lifetime, and each micro-batch recomputes the slots it affects.
    """

    def __init__(
        self, spark: SparkSession, location: str, lifetime_s: int = URL_LIFETIME_S
    ):
        self.location = location
        self.lifetime_us = lifetime_s * 1_000_000
        self.events = BatchTable(
            spark, f"{location}/events", [*_SLOT_KEY, "is_upload", "id"]
        )
        self.matches = BatchTable(spark, f"{location}/matches", ["request_id"])

    def writer(self, requests: DataFrame, notices: DataFrame) -> DataStreamWriter:
        uploads = requests.filter(
            f"http_method = 'PUT' AND {IS_SUCCESS_EXPR}"
        ).selectExpr(
            *OBJECT_KEY, "true AS is_upload", "request_id AS id", "started_at AS at"
        )
        accepted_notices = deliveries.get_accepted_notices(notices).selectExpr(
            *OBJECT_KEY, "false AS is_upload", "notice_id AS id", "sent_at AS at"
        )
        event_slot = f"bigint(floor(unix_micros(at) / {self.lifetime_us}BD))"
        # A notice can match uploads in its own slot or the previous one. Notices with a null
        # object key get no slot.
        slots_expr = f"""CASE WHEN is_upload THEN array({event_slot})
                         WHEN object_key IS NOT NULL THEN array({event_slot}, {event_slot} - 1) END"""
        events = uploads.union(accepted_notices).withColumn(
            "slot", F.explode(F.expr(slots_expr))
        )
        return for_each_batch(events, self.location, self._merge)

    def result(self) -> DataFrame:
        return self.matches.read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_slots = (
            self.events.write(batch_df, batch_id).select(*_SLOT_KEY).distinct()
        )
        slot_filter = _build_slot_filter(affected_slots)
        events = self.events.read(
            lambda df: skew.lookup_join(
                df.filter(slot_filter), affected_slots, _SLOT_KEY, "left_semi"
            )
        )
        # Sweep backward in time: a notice enters the window when sent and exits one lifetime earlier.
        sweep_points = events.selectExpr(
            "*", "explode(if(is_upload, array(0), array(1, -1))) AS step"
        )
        sweep_time = F.expr(f"unix_micros(at) - if(step = -1, {self.lifetime_us}, 0)")
        running_totals = skew.with_running_totals(
            sweep_points,
            _SLOT_KEY,
            [sweep_time.desc(), F.desc("step"), F.desc("id")],
            {"n_notices": F.col("step"), "n_entered": F.expr("int(step = 1)")},
        )
        # The nearest notice is the last one to have entered the window.
        join_key = [*_SLOT_KEY, "n_entered"]
        notice_lookup = running_totals.filter("step = 1").select(
            *join_key, F.struct("at", "id").alias("nearest")
        )
        matches = skew.lookup_join(
            running_totals.filter("is_upload"), notice_lookup, join_key, "left"
        ).selectExpr(
            "id AS request_id",
            *OBJECT_KEY,
            "n_notices",
            "if(n_notices > 0, nearest.id, NULL) AS notice_id",
            "if(n_notices > 0, nearest.at, NULL) AS sent_at",
        )
        self.matches.write(matches, batch_id)


def _build_slot_filter(affected_slots: DataFrame) -> Column:
    """Build a pushdown filter on the affected slots: an IN list, or a range if there are too many."""
    slots = affected_slots.select("slot").distinct()
    if len(slot_rows := slots.take(MAX_NAMED_SLOTS + 1)) <= MAX_NAMED_SLOTS:
        return F.col("slot").isin([slot for (slot,) in slot_rows])
    return F.col("slot").between(*slots.agg(F.min("slot"), F.max("slot")).first())

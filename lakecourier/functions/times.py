"""Timestamp helpers for archive names and signatures. All use UTC, not the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakecourier.functions.paths import ARCHIVE_SUFFIX

# Timestamp formats for archive names and presigned URLs.
ARCHIVE_TIME_FORMAT = "%Y%m%d%H%M%S"
SIGNING_TIME_FORMAT = "%Y%m%dT%H%M%SZ"


def as_utc(dt: datetime | None) -> datetime:
    """Convert a datetime to UTC. Naive values are assumed to be UTC, and None defaults to now."""
    if dt is None:
        return datetime.now(UTC)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def archive_name(run_at: datetime | None = None) -> str:
    """The name of the tars that a run writes, such as `20240301000000.tar`."""
    return as_utc(run_at).strftime(ARCHIVE_TIME_FORMAT) + ARCHIVE_SUFFIX


def parse_archive_time(file_name: str) -> Column:
    """Parse the timestamp in an archive name. Returns null if it is malformed or invalid."""
    return _parse_timestamp(
        file_name, r"[0-9]{14}[.]tar", f"substr({file_name}, 1, 14)"
    )


def parse_signing_time(text: str) -> Column:
    """The time in `20240301T000000Z`; null if it has another form or is no real time."""
    return _parse_timestamp(text, "[0-9]{8}T[0-9]{6}Z", f"translate({text}, 'TZ', '')")


def truncate_to_seconds(timestamp: str) -> Column:
    return F.expr(f"timestamp_seconds(unix_seconds({timestamp}))")


def _parse_timestamp(text: str, pattern: str, digits: str) -> Column:
    return F.expr(rf"""
        if({text} RLIKE r'^(?!0000){pattern}\z',
           try_to_timestamp(concat({digits}, 'Z'), 'yyyyMMddHHmmssX'), NULL)""")

"""Test tables small enough to compute expected results by hand. All values are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.odd_tables import COLUMNS, GOOD_TOKEN

D1, D2, D3, D4, D5, D6, D7, D8 = (
    datetime(2024, 1, day, tzinfo=UTC) for day in range(1, 9)
)
SOON_AFTER_D5 = D5 + timedelta(minutes=30)
FIRST_LOAD = date(2024, 1, 1)
LAST_LOAD = date(2024, 1, 8)
STAGING, TARGET = "file:/s", "file:/t"
EDGE_CASE_KEY = "~..~20240102030405.tar"
API_URL = "https://api.invalid/upload?producer-id=p"

# Rows may omit trailing columns, which default to null.
TABLES = {
    "people": [
        (1, "ann", 30, None, FIRST_LOAD, D1),
        (2, "a/b", 40, None, FIRST_LOAD, D1),
        (3, "", None, None, FIRST_LOAD, D3),
        *[(1, "bob", 31, None, LAST_LOAD, D8)] * 2,
        (3, None, 50, None, LAST_LOAD, D2),
        (4, "ann", 20, None, LAST_LOAD, D8),
    ],
    "staged_files": [
        ("r", "k=1", True, None, D2),
        ("r", "k=1/f", False, b"abc", D1),
        ("r", "k=1/old.tar", False, b"t", D1),
        ("r", "k=2", True, None, D1),
        ("r", "k=2/a", False, bytes(3000), D3),
        ("r", "k=2/b", False, bytes(2000), D3),
        ("r", "loose", False, b"12", D1),
        ("r", "top.tar", False, b"1234", D1),
    ],
    "target_files": [
        ("r", "k=1", True, None, D1),
        ("r", "k=1/f", False, b"12345", D1),
        ("r", "k=9", True, None, D1),
        ("only", "x", False, b"1", D1),
    ],
    "release_settings": [("r", "b", "p", "overwrite"), ("only", "b", "p", "append")],
    "stored_tars": [
        ("file:/a/x.tar", "b", "p", D1, b"abc"),
        ("file:/big", "b", "q", D1, bytes(5000)),
        ("file:/gone", "b", "p", D1, None),
        ("hdfs://h:1/y", None, "p", D1, b"1"),
    ],
    "datasets": [(STAGING, TARGET, "b", "p", "overwrite")],
    "lake_entries": [
        (STAGING, "k=1", True, 0, D5),
        (STAGING, "k=1/a", False, 600, D2),
        (STAGING, "k=1/old.tar", False, 10, D3),
        (STAGING, "k=1/new.tar", False, 20, D4),
        (STAGING, "k=a%2Fb", True, 0, D5),
        *[(STAGING, "k=a%2Fb/x.TAR", False, 5000, D6)] * 2,
        (STAGING, "k=3", True, 0, D1),
        (STAGING, "k=3/e", True, 0, D1),
        (TARGET, "date=2024-01-01", True, 0, D1),
        (TARGET, "date=2024-01-01/f", False, 100, D1),
        (TARGET, "date=2024-01-04", True, 0, D2),
        (TARGET, "date=2024-01-04/f", False, 100, D2),
        (TARGET, "k=1", True, 0, D1),
        (TARGET, "k=1/k=1", True, 0, D1),
        (TARGET, "k=1/k=1/z.tar", False, 7, D1),
        (TARGET, "stray", False, 1, D1),
    ],
    "lake_changes": [
        (1, TARGET, "k=1/back", "write", False, 3, D8, D8),
        (2, TARGET, "k=1", "delete", True, None, D7, D8),
        (3, TARGET, "date=2024-01-01", "delete", True, None, D7, D7),
        (4, TARGET, "date=2024-01-04/f", "write", False, 5, D7, D7),
        (5, STAGING, "k=1", "delete", True, None, D7, D7),
        (6, STAGING, "k=a%2Fb", "delete", True, None, D7, D7),
        (7, STAGING, "k=3/e", "delete", True, None, D7, D7),
    ],
    "store_buckets": [
        ("b", "https://h.invalid", "made-up", "made-up", True, True, False, 4096)
    ],
    "bucket_objects": [
        ("b", "s~k=1~old.tar", 10, D3),
        ("b", "s~k=1~new.tar", 19, D4),
        ("b", EDGE_CASE_KEY, 1, D1),
    ],
    "store_requests": [
        (1, "b", "x", "PUT", "stream", None, D1, 1, 1, 503, D1),
        (2, "b", "x", "PUT", "spool", None, D2, 1, 1, None, D2),
        (3, "b", "y", "PUT", "presigned", None, D3, 1, 1, 500, D8),
        (4, "b", "x", "PUT", "spool", None, D4, 1, 1, 200, D4),
        *[(5, "b", "z", "PUT", "direct", None, D5, 1, 1, 200, D5)] * 2,
        (6, "b", "y", "GET", None, None, D6, 1, 1, 200, D6),
    ],
    "producers": [("p", "made-up", "made-up", None, "sig", 200, GOOD_TOKEN + "}")],
    "upload_notices": [
        (
            1,
            f"{API_URL}&signature=sig",
            '{"url":"https://h/b/z?x"}',
            SOON_AFTER_D5,
            200,
            D6,
        ),
        (
            2,
            f"{API_URL}&signature=no",
            '{"url":"https://h/b/s~k%3D1~old.tar"}',
            D6,
            200,
            D6,
        ),
        (3, API_URL, "{", D6, 500, D6),
    ],
}


def write(folder: Path, tables: dict[str, list[tuple]] = TABLES) -> str:
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)

"""Generate small test tables with edge cases: nulls, duplicates, ties, unusual names, corrupt data.

All credentials, tokens and malformed payloads in this module are synthetic.
"""

from __future__ import annotations

import io
import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_tar, presigned_url

TIME = pa.timestamp("us", "UTC")
TEXT = pa.string()
FLAG = pa.bool_()
INT = pa.int32()
LONG = pa.int64()
BYTES = pa.binary()
TREE = {
    "root": TEXT,
    "path": TEXT,
    "is_dir": FLAG,
    "content": BYTES,
    "modified_at": TIME,
}
COLUMNS = {
    "people": {
        "id": LONG,
        "name": TEXT,
        "age": INT,
        "country": TEXT,
        "load_date": pa.date32(),
        "updated_at": TIME,
        "balance": pa.decimal128(12, 2),
        "tags": pa.list_(TEXT),
        "home": pa.struct({"town": TEXT, "zip": TEXT}),
        "note": TEXT,
    },
    "staged_files": TREE,
    "target_files": TREE,
    "stored_tars": {
        "path": TEXT,
        "bucket_name": TEXT,
        "producer_id": TEXT,
        "created_at": TIME,
        "content": BYTES,
    },
    "datasets": {
        "staging_root": TEXT,
        "target_root": TEXT,
        "bucket_name": TEXT,
        "producer_id": TEXT,
        "publish_mode": TEXT,
    },
    "lake_entries": {
        "root": TEXT,
        "path": TEXT,
        "is_dir": FLAG,
        "length": LONG,
        "modified_at": TIME,
    },
    "lake_changes": {
        "change_id": LONG,
        "root": TEXT,
        "path": TEXT,
        "change_type": TEXT,
        "is_dir": FLAG,
        "length": LONG,
        "changed_at": TIME,
        "logged_at": TIME,
    },
    "store_buckets": {
        "bucket_name": TEXT,
        "endpoint": TEXT,
        "access_key": TEXT,
        "secret_key": TEXT,
        "is_present": FLAG,
        "is_writable": FLAG,
        "accepts_streams": FLAG,
        "max_object_bytes": LONG,
    },
    "bucket_objects": {
        "bucket_name": TEXT,
        "object_key": TEXT,
        "size_bytes": LONG,
        "last_modified": TIME,
    },
    "store_requests": {
        "request_id": LONG,
        "bucket_name": TEXT,
        "object_key": TEXT,
        "http_method": TEXT,
        "route": TEXT,
        "url": TEXT,
        "started_at": TIME,
        "duration_ms": LONG,
        "size_bytes": LONG,
        "http_status": INT,
        "logged_at": TIME,
    },
    "producers": {
        "producer_id": TEXT,
        "client_id": TEXT,
        "client_secret": TEXT,
        "token_scope": TEXT,
        "signature": TEXT,
        "token_status": INT,
        "token_reply": TEXT,
    },
    "upload_notices": {
        "notice_id": LONG,
        "request_url": TEXT,
        "body": TEXT,
        "sent_at": TIME,
        "http_status": INT,
        "logged_at": TIME,
    },
    "release_settings": {
        "root": TEXT,
        "bucket_name": TEXT,
        "producer_id": TEXT,
        "publish_mode": TEXT,
    },
    "partition_tars": {
        "path": TEXT,
        "root": TEXT,
        "partition_name": TEXT,
        "created_at": TIME,
        "content": BYTES,
    },
}

NAMES = [
    None,
    "",
    "__HIVE_DEFAULT_PARTITION__",
    "ann",
    "Ann",
    "ann ",
    "0042",
    "a/b",
    "a%2Fb",
    "a=b",
    "50%",
    "a+b",
    "a~b",
    "x.tar",
    "é",
    "é",
    "\U0001d4b3",
    "two\nlines",
    "[*]{?}",
]
FOLDERS = [
    "k=1",
    "k=10",
    "k=a%2Fb",
    "k=%zz%E9",
    "k=",
    "j=é",
    "j=\U0001d4b3",
    "j=～",
    "k=x.tar",
    "k=__HIVE_DEFAULT_PARTITION__",
    "_temporary",
    "plain dir",
    "kept.tar",
    "date=2024-01-01",
    "date=2024-01-05",
    "date=2024-01-06",
    "date=2024-03-01",
    "date=2024-02-30",
    "date=2024-1-7",
]
FILES = [
    "a",
    "a b+%.csv",
    "_SUCCESS",
    ".hidden",
    "old.tar",
    "new.tar",
    "a.TAR",
    "a.tar.gz",
    "m=1.txt",
    "n" * 99,
    "n" * 100,
    "é" * 70,
    "back\\slash",
    "c:lon",
]
STATUSES = [200, 200, 200, 204, 403, 500, 503, 503, None]
BUCKETS = [
    ("open", "https://a.invalid", "made-up", "made-up/+", True, True, True, None),
    (
        "small",
        "http://b.invalid:9000",
        "made up/é",
        "made-up" * 20,
        True,
        True,
        False,
        2048,
    ),
    ("absent", "https://c.invalid:8443", "made-up", "made-up", False, True, True, None),
    ("locked", "https://a.invalid", "made-up", "", True, False, True, None),
]
BUCKET_NAMES = ["open", "open", "open", "small", "small", "absent", "locked", "unknown"]
GOOD_TOKEN = '{"access_token": "made-up", "token_type": "Bearer"'
PRODUCERS = [
    ("one", "made-up", "made-up&=", None, "made-up+/=", 200, GOOD_TOKEN + "}"),
    (
        "r&d ø",
        "made-up",
        "made-up&=",
        "a b",
        "",
        201,
        GOOD_TOKEN + ', "expires_in": 0.5}',
    ),
    (
        "mistyped",
        "made-up",
        "made-up",
        None,
        "made-up",
        200,
        GOOD_TOKEN + ', "expires_in": true}',
    ),
    ("refused", "made-up", "made-up", None, "made-up", 401, GOOD_TOKEN + "}"),
    ("silent", "made-up", "made-up", None, "made-up", None, None),
]
RELEASE_SETTINGS = [
    ("t", "open", "one", "overwrite"),
    ("t 2", "small", "r&d ø", "Overwrite"),
    ("50%", "open", "silent", "append"),
    ("only files", "open", "one", "overwrite"),
    ("u", "locked", "one", "overwrite"),
    ("v", None, None, "append"),
    ("w", "open", "one", "append"),
    ("target only", "open", "one", "overwrite"),
    ("nowhere", "open", "one", "append"),
]
PRODUCER_IDS = [
    "one",
    "one",
    "r&d ø",
    "mistyped",
    "refused",
    "silent",
    "stranger",
    None,
]


def write(output_dir: Path, seed: int = 7, empty: bool = False) -> str:
    """Write all tables as Parquet. If `empty`, populate only `store_buckets` and `producers`."""
    tables = {"store_buckets": BUCKETS, "producers": PRODUCERS}
    if not empty:
        tables |= _RowGenerator(seed).tables()
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[tuple]]:
        datasets = self.datasets()
        lake_entries = self.lake(
            [root for row in datasets for root in row[:2]] + ["file:/no dataset"]
        )
        tars = self.tars()
        inventory = self.inventory(datasets, lake_entries, tars)
        tables = {
            "people": self.repeated(self.people()),
            "staged_files": self.trees(
                ["t", "t 2", "t~2", "50%", "only files", "u", "v", "w"]
            ),
            "target_files": self.trees(
                ["t", "t 2", "50%", "only files", "u", "target only"]
            ),
            "stored_tars": tars,
            "datasets": datasets,
            "lake_entries": self.repeated(lake_entries),
            "lake_changes": self.repeated(self.changes(lake_entries)),
            "bucket_objects": inventory,
            "store_requests": self.repeated(self.requests(inventory)),
            "upload_notices": self.repeated(self.notices(inventory)),
            "release_settings": RELEASE_SETTINGS,
        }
        return tables | {"partition_tars": self.partition_tars(tables["staged_files"])}

    def partition_tars(self, staged_files: list[tuple]) -> list[tuple]:
        rows = []
        for root, name in [
            *(row[:2] for row in staged_files if "/" not in row[1]),
            ("t", "gone"),
        ]:
            members = [
                (path.removeprefix(f"{name}/"), content or b"")
                for entry_root, path, is_dir, content, _ in staged_files
                if entry_root == root and path.startswith(f"{name}/") and not is_dir
            ]
            variants = [
                members,
                members[1:],
                [*members, *((n, b"?") for n, _ in members[:1])],
            ]
            content = self.pick(
                [*map(make_tar, variants), make_tar(members)[:700], None]
            )
            rows.append((f"{root}/{name}/a.tar", root, name, self.time(), content))
        return rows

    def repeated(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 4) + rows[:1] * 20
        self.random.shuffle(rows)
        return rows

    def time(self) -> datetime:
        """Sample a timestamp from a few days in 30-minute steps, so ties and exact gaps are common."""
        day = self.pick([date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29)])
        start = datetime(day.year, day.month, day.day, 22, tzinfo=UTC)
        return start + timedelta(
            minutes=30 * self.random.randrange(6), seconds=self.pick([0, 0, 1])
        )

    def people(self) -> list[tuple]:
        return [
            (
                person_id,
                self.pick(
                    NAMES[: 14 + 2 * batch] if batch < 2 else NAMES[:5] + NAMES[10:]
                ),
                self.pick([None, -1, 30, 999]),
                self.pick([None, "", "XA", "X/B"]),
                date(2024, 1, 1 + 7 * batch),
                self.time() + timedelta(microseconds=self.pick([0, 999_999])),
                self.pick([None, Decimal("-0.01"), Decimal("9999999999.99")]),
                self.pick([None, [], [None], ["a", None, ""]]),
                self.pick(
                    [None, {"town": None, "zip": "007"}, {"town": "é", "zip": None}]
                ),
                self.pick([None, "", "long " * 500]),
            )
            for batch in range(3)
            for person_id in self.random.sample(range(60), 40)
        ]

    def entries(self, n_folders: int) -> dict[str, bool]:
        """Generate a random directory tree as a mapping of path to `is_dir`."""
        is_dir_by_path = {name: False for name in self.random.sample(FILES, 2)}
        for folder in self.random.sample(FOLDERS, n_folders):
            for _ in range(self.pick([1, 1, 2, 3])):
                is_dir_by_path[folder] = True
                for name in self.random.sample(FILES, self.pick([0, 0, 2, 5])):
                    is_dir_by_path[f"{folder}/{name}"] = False
                folder += "/" + self.pick(["d.tar", "k=1", folder.split("/")[-1]])
        return is_dir_by_path

    def trees(self, roots: list[str]) -> list[tuple]:
        def generate_content(is_dir: bool) -> bytes | None:
            length = self.pick([None, 0, 1, 512, 2048, 2048, 5000])
            return None if is_dir or length is None else self.random.randbytes(length)

        return [
            (root, path, is_dir, generate_content(is_dir), self.time())
            for root in roots
            for path, is_dir in self.entries(0 if root == "only files" else 6).items()
        ]

    def datasets(self) -> list[tuple]:
        staging_roots = [
            "file:/s/a~b",
            "file:/s/a/b",
            "hdfs://nn:1/s é",
            "file:/s/d",
            "file:/s/e",
        ]
        target_roots = ["file:/t/a", "file:/t/a", "file:/s/d", "file:/t/d", "file:/t/e"]
        buckets = ["small", "small", "open", None, "unknown"]
        publish_modes = ["overwrite", "append", "Overwrite", "overwrite", "overwrite"]
        return list(
            zip(staging_roots, target_roots, buckets, PRODUCER_IDS, publish_modes)
        )

    def lake(self, roots: list[str]) -> list[tuple]:
        """Generate `lake_entries` rows, omitting some directories and one entire staging root."""
        return [
            (
                root,
                path,
                is_dir,
                0 if is_dir else self.pick([0, 9, 512, 1 << 20, 7 << 30]),
                self.time(),
            )
            for root in sorted(set(roots) - {"file:/s/e"})
            for path, is_dir in self.entries(16).items()
            if not is_dir or self.random.random() < 0.9
        ]

    def changes(self, lake_entries: list[tuple]) -> list[tuple]:
        entries = self.random.sample(lake_entries, 90) + [("file:/new", "k=1/a", False)]
        change_types = ["write", "write", "write", "delete", "rename"]
        return [
            (
                change_id,
                *entry[:2],
                self.pick(change_types),
                entry[2],
                self.pick([None, 5]),
                self.time(),
                self.time(),
            )
            for change_id, entry in enumerate(self.random.choices(entries, k=400))
        ]

    def tars(self) -> list[tuple]:
        folders = [
            "a/name=x%252Fy",
            "a/name=__HIVE_DEFAULT_PARTITION__",
            "a~b/name=007",
            "a/b/name=007",
        ]
        return [
            (
                f"{self.pick(['file:', 'file:', 'hdfs://nn:1'])}/{folder}/{n}.tar",
                self.pick([*BUCKET_NAMES, None]) if n else "open",
                self.pick(PRODUCER_IDS),
                self.time(),
                self.tar(),
            )
            for folder in [*folders, "a/Name=x", "a"]
            for n in range(9)
        ]

    def tar(self) -> bytes | None:
        names = [
            "p.parquet",
            "q.parquet",
            "s/" + "é" * 60 + ".parquet",
            "/abs",
            "../up",
            "..a",
        ]
        members = [
            (self.pick(names), self.member()) for _ in range(self.pick([0, 1, 3, 5]))
        ]
        valid_tar = make_tar(members)
        corrupt_tars = [
            None,
            b"",
            b"<html>" * 100,
            valid_tar[:-512],
            valid_tar[:-1024],
            valid_tar[:700],
            b"X" + valid_tar[1:],
            valid_tar[:-512] + valid_tar,
        ]
        return self.pick([valid_tar] * 9 + [valid_tar + b"trailing"] + corrupt_tars)

    def member(self) -> bytes:
        buffer = io.BytesIO()
        ids = [self.pick([None, 1, 2]) for _ in range(self.pick([0, 1, 3]))]
        pq.write_table(
            pa.table({"id": pa.array(ids, LONG), "age": pa.array(ids, INT)}), buffer
        )
        return self.pick([buffer.getvalue()] * 4 + [b"", b"PAR1 but not really"])

    def inventory(
        self, datasets: list[tuple], lake_entries: list[tuple], tars: list[tuple]
    ) -> list[tuple]:
        bucket_by_root = {row[0]: row[2] for row in datasets}
        files = [
            (bucket_by_root.get(r[0]), f"{r[0]}/{r[1]}", r[3])
            for r in lake_entries
            if r[1][-4:] == ".tar"
        ]
        files += [
            (bucket, path, len(content or b"")) for path, bucket, _, _, content in tars
        ]
        object_sizes = {
            (bucket, path.removeprefix("file:/").replace("/", "~")): size
            + self.pick([0, 0, 1])
            for bucket, path, size in files
            if bucket and self.random.random() < 0.7
        }
        keys = ["a/../b", "~abs", "a~..", "a//b *", "k=1", "k=1~20240230000000.tar"]
        keys += [
            "x~k=1~j=2~20240229235959.tar",
            "20240101240000.tar",
            "20240101000060.tar",
        ]
        object_sizes |= {(self.pick(BUCKET_NAMES), key): 1 for key in keys}
        return [(*key, size, self.time()) for key, size in object_sizes.items()]

    def url(self, bucket: str, key: str, method: str, signed_at: datetime) -> str:
        bucket_config = dict(
            zip(COLUMNS["store_buckets"], BUCKETS[0]), bucket_name=bucket
        )
        for row in BUCKETS:
            if row[0] == bucket:
                bucket_config = dict(zip(COLUMNS["store_buckets"], row))
        return presigned_url(bucket_config, method, key, f"{signed_at:%Y%m%dT%H%M%SZ}")

    def requests(self, inventory: list[tuple]) -> list[tuple]:
        objects = [row[:2] for row in self.random.sample(inventory, 50)] + [
            ("open", "lost")
        ] * 20
        rows = []
        for request_id in range(500):
            (bucket, key), started_at = self.pick(objects), self.time()
            method = self.pick(["PUT", "PUT", "PUT", "PUT", "GET", "put"])
            signed_at = started_at - timedelta(seconds=self.pick([0, 3600, 3601, -1]))
            url = self.url(bucket, key, self.pick([method] * 5 + ["GET"]), signed_at)
            url_variants = [
                None,
                url[:-1],
                url.replace("Expires=3600", "Expires=7200"),
                url.replace("Expires=3600", "Expires=1234567"),
                url.replace("Date=2024", "Date=20241"),
                url.replace("T22", "T25"),
                url.replace("?", "/"),
                url + "&X-Amz-Expires=1",
            ]
            route = self.pick([None, "direct", "stream", "stream", "spool"])
            metrics = self.pick([None, 0, 80, 9000]), self.pick([None, 0, 1, 5 << 30])
            url = self.pick([url] * 10 + url_variants)
            status = self.pick(STATUSES)
            rows.append(
                (
                    request_id,
                    bucket,
                    key,
                    method,
                    route,
                    url,
                    started_at,
                    *metrics,
                    status,
                    self.time(),
                )
            )
        return rows

    def notices(self, inventory: list[tuple]) -> list[tuple]:
        objects = [row[:2] for row in inventory] + [("open", "lost")] * 30
        signatures = {row[0]: row[4] for row in PRODUCERS}
        rows = []
        for notice_id in range(300):
            url = self.url(*self.pick(objects), "GET", self.time())
            body = json.dumps({"url": url})
            body_variants = [
                None,
                "",
                body[:-2],
                body + " x",
                f"[{body}]",
                body.replace('"', "'"),
                body.replace("/", "\\/"),
                json.dumps({"n": {"url": 1}, "url": url}, indent=1),
                json.dumps({"URL": url}),
                '{"url": 7}',
                '{"url": null}',
                '{"url": "https://a.invalid/open/"}',
                '{"url": "ftp://a.invalid/open/k"}',
            ]
            producer_id = self.pick(PRODUCER_IDS[:-1])
            producer_param = f"producer-id={quote(producer_id)}"
            signature_param = (
                f"signature={quote(signatures.get(producer_id, ''), safe='')}"
            )
            query_strings = [f"{producer_param}&{signature_param}"] * 4 + [
                f"{signature_param}&{producer_param}&producer-id=one",
                f"{producer_param}&signature=x&{signature_param}",
                f"co-{producer_param}&{signature_param}",
                producer_param,
            ]
            request_url = f"https://api.invalid/upload?{self.pick(query_strings)}"
            body = self.pick([body] * 20 + body_variants)
            status = self.pick([200, 200, 204, 500, None])
            rows.append(
                (notice_id, request_url, body, self.time(), status, self.time())
            )
        return rows

"""Test helpers, including pure-Python reference implementations of the library's logic."""

from __future__ import annotations

import hashlib
import hmac
import io
import json
import os
import tarfile
import time
import uuid
from collections import Counter
from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import quote, urlsplit

import duckdb
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark import TaskContext

from lakecourier.operators import uploading
from lakecourier.runtime import tasks
from lakecourier.sources import file_tree, listing
from lakecourier.sources.http import Response


def make_tree(folder: Path, entries: dict[str, bytes | None]) -> Path:
    """Create a directory tree from a path-to-content mapping, where None denotes a directory."""
    folder.mkdir(parents=True, exist_ok=True)
    for path, content in entries.items():
        if content is None:
            (folder / path).mkdir(parents=True, exist_ok=True)
        else:
            (folder / path).parent.mkdir(parents=True, exist_ok=True)
            (folder / path).write_bytes(content)
    return folder


def write_owned_files(
    spark, folder: Path, files: dict[str, bytes], modified_s: int | None = None
) -> Path:
    """Write files through the library so that they are owned by the current run."""
    modified_us = modified_s and modified_s * 1_000_000
    rows = [
        (f"file:{folder}/{path}", False, data, modified_us)
        for path, data in files.items()
    ]
    schema = "location string, is_dir boolean, content binary, modified_at timestamp"
    file_tree.write_files(tasks.create_config_df(spark, schema, rows))
    return folder


def read_tree(folder: Path) -> dict[str, bytes | None]:
    """Return the files and empty directories under `folder` in the `make_tree` input format."""
    return {
        str(path.relative_to(folder)): path.read_bytes() if path.is_file() else None
        for path in folder.rglob("*")
        if not path.name.endswith(".crc")
        and (path.is_file() or not any(path.iterdir()))
    }


def set_mtime(path: Path, seconds: float) -> None:
    os.utime(path, (seconds, seconds))


def make_tar(
    members: list[tuple[str, bytes]], tar_format: int = tarfile.GNU_FORMAT
) -> bytes:
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w", format=tar_format) as archive:
        for name, content in members:
            info = tarfile.TarInfo(name)
            info.size = len(content)
            archive.addfile(info, io.BytesIO(content))
        end_offset = buffer.tell() + 1024
    return buffer.getvalue()[:end_offset]


def read_tar(source: bytes | str | Path) -> list[tuple[str, bytes]]:
    """Read a tar with `tarfile` and return (name, content) for each regular file."""
    content = source if isinstance(source, bytes) else Path(local(source)).read_bytes()
    with tarfile.open(fileobj=io.BytesIO(content), mode="r:") as archive:
        return [(m.name, archive.extractfile(m).read()) for m in archive if m.isfile()]


def tar_status(content: bytes | None) -> str:
    if content is None:
        return "missing"
    offset, zero_blocks = 0, 0
    while zero_blocks < 2:
        block = content[offset : offset + 512]
        offset += 512
        if len(block) < 512:
            return "truncated"
        if not any(block):
            zero_blocks += 1
            continue
        try:
            size = tarfile.TarInfo.frombuf(block, "utf-8", "replace").size
        except tarfile.HeaderError:
            return "bad_header"
        if zero_blocks:
            return "bad_header"
        offset += -(-size // 512) * 512
    return "ok"


def local(location: str | Path) -> str:
    return str(location).removeprefix("file:")


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def roots(spark, *folders: Path):
    return listing.create_roots_df(spark, *map(str, folders))


def make_root_pairs_df(spark, *folders: tuple[Path, Path]):
    rows = [(f"file:{staging}", f"file:{target}") for staging, target in folders]
    return tasks.create_config_df(spark, "root string, target_root string", rows)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def to_multiset(data, *columns: str) -> Counter:
    """Convert a DataFrame or Arrow table to a row multiset, rounding floats to 9 significant digits."""
    table = data.toArrow() if hasattr(data, "toArrow") else data
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return Counter(tuple(map(_hashable, row)) for row in zip(*column_values))


def _hashable(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return repr(value) if isinstance(value, list | dict) else value


def run_sql(data_dir: str, query: str):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual_df, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert actual_df.columns == expected.column_names
    assert to_multiset(actual_df) == to_multiset(expected)


def presigned_url(
    bucket: dict, method: str, key: str, stamp: str, lifetime: object = 3600
) -> str:
    """Build an AWS Signature Version 4 presigned URL using only the standard library."""
    scope = f"{stamp[:8]}/us-east-1/s3/aws4_request"
    path = f"/{bucket['bucket_name']}/{quote(key, safe='/')}"
    credential = quote(f"{bucket['access_key']}/{scope}", safe="")
    query = (
        f"X-Amz-Algorithm=AWS4-HMAC-SHA256&X-Amz-Credential={credential}&X-Amz-Date={stamp}"
        f"&X-Amz-Expires={lifetime}&X-Amz-SignedHeaders=host"
    )
    host = urlsplit(bucket["endpoint"]).netloc
    canonical_request = "\n".join(
        [method, path, query, f"host:{host}", "", "host", "UNSIGNED-PAYLOAD"]
    )
    string_to_sign = "\n".join(
        ["AWS4-HMAC-SHA256", stamp, scope, sha256(canonical_request.encode())]
    )
    digest = f"AWS4{bucket['secret_key']}".encode()
    for part in [*scope.split("/"), string_to_sign]:
        digest = hmac.digest(digest, part.encode(), "sha256")
    return f"{bucket['endpoint']}{path}?{query}&X-Amz-Signature={digest.hex()}"


def folder_as_store(folder: str, **options: str) -> arrow_fs.FileSystem:
    """Return a fake `S3FileSystem` backed by `folder`, and record the options passed to it."""
    (Path(folder) / f"options-{uuid.uuid4().hex}.json").write_text(json.dumps(options))
    return arrow_fs.PyFileSystem(FolderBackedObjectStore(folder))


class FolderBackedObjectStore(arrow_fs.FileSystemHandler):
    """Fake object store on local disk: no explicit directory creation, single-object moves only."""

    def __init__(self, folder: str):
        self.folder = Path(folder)
        self.disk = arrow_fs.SubTreeFileSystem(folder, arrow_fs.LocalFileSystem())

    def get_type_name(self):
        return "keys"

    def normalize_path(self, path):
        return path

    def get_file_info(self, paths):
        return self.disk.get_file_info(paths)

    def get_file_info_selector(self, selector):
        return self.disk.get_file_info(selector)

    def open_input_file(self, path):
        return self.disk.open_input_file(path)

    def open_output_stream(self, path, metadata):
        (self.folder / path).parent.mkdir(parents=True, exist_ok=True)
        return self.disk.open_output_stream(path, compression=None)

    def copy_file(self, source, destination):
        content = (self.folder / source).read_bytes()
        with self.open_output_stream(destination, None) as stream:
            stream.write(content)

    def move(self, source, destination):
        self.copy_file(source, destination)
        self.delete_file(source)

    def delete_file(self, path):
        (self.folder / path).unlink()
        with suppress(OSError):
            os.removedirs((self.folder / path).parent)

    def delete_dir(self, path):
        self.disk.delete_dir(path)

    open_input_stream = open_input_file
    create_dir = delete_dir_contents = delete_root_dir_contents = open_append_stream = (
        None
    )


class ScriptedTransport:
    """Fake HTTP transport that records requests in a directory and returns scripted responses.

    `scripts` maps URL substrings to the responses for a task's successive requests. The first
    matching script is used, and its last response repeats. A response is a status code, a
    `Response`, "drop" to raise a connection error, or "crash" to fail the task's first attempt.
    """

    def __init__(self, folder: Path, scripts: dict[str, list] | None = None):
        self.folder, self.scripts = folder, scripts or {}
        self._seen = Counter()
        folder.mkdir(parents=True, exist_ok=True)

    def __enter__(self):
        return self

    def __exit__(self, *exc_info):
        pass

    def send(self, request):
        body = request.body.read() if hasattr(request.body, "read") else request.body
        record = {
            "at": time.time(),
            "method": request.method,
            "url": request.url,
            "headers": dict(request.headers),
            "body": (body or b"").decode("latin-1"),
            "is_local_copy": isinstance(getattr(request.body, "name", None), int),
        }
        (self.folder / uuid.uuid4().hex).write_text(json.dumps(record))
        pattern = next(
            (pattern for pattern in self.scripts if pattern in request.url), None
        )
        responses = self.scripts.get(pattern, [200])
        response = responses[min(self._seen[pattern], len(responses) - 1)]
        self._seen[pattern] += 1
        if response == "drop":
            raise ConnectionError(f"no answer from {request.url}")
        if response == "crash":
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("the executor is lost")
            response = 200
        return response if isinstance(response, Response) else Response(response)

    def requests(self, text: str = "") -> list[dict]:
        records = (json.loads(file.read_text()) for file in self.folder.iterdir())
        return sorted(
            (r for r in records if text in r["url"]), key=lambda record: record["at"]
        )


class SlowTransport(ScriptedTransport):
    """Transport that sleeps one second per request and sets the upload task's clock an hour ahead."""

    def __exit__(self, *exc_info):
        uploading.time = time

    def send(self, request):
        time.sleep(1)
        uploading.time = SimpleNamespace(time=lambda: time.time() + 3600)
        return super().send(request)


def fail_first_task_attempts(monkeypatch) -> None:
    """Fail each Python task's first attempt after all its side effects, forcing a Spark retry."""
    original_map_in_arrow = tasks.map_in_arrow

    def map_with_failure(df, func, schema):
        def fail_first_attempt(batches):
            if TaskContext.get().attemptNumber() == 0:
                list(func(batches))
                raise RuntimeError("the executor is lost")
            yield from func(batches)

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(tasks, "map_in_arrow", map_with_failure)

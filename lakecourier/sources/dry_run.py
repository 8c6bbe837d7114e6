"""Dry-run transports that record requests in a shared folder instead of sending them."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator, Mapping
from functools import partial
from typing import BinaryIO, NamedTuple, Self
from urllib.parse import parse_qsl, unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecourier.sources import storage
from lakecourier.sources.http import Request, Response

_DUMMY_TOKEN_RESPONSE = Response(
    200, b'{"access_token": "dry-run", "token_type": "Bearer"}'
)


class BucketRules(NamedTuple):
    """Simulated behavior of a bucket in the dry-run store."""

    is_present: bool = True
    is_writable: bool = True
    accepts_streams: bool = True
    max_object_bytes: int | None = None
    refuses_keys_with: str | None = None


class _RequestRecorder:
    """Logs requests as JSON Lines, writing one file per `with` block."""

    def __init__(self, folder: str):
        self.folder = storage.normalize(folder)
        self._lines: list[str] = []
        storage.make_folder(f"{self.folder}/log")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._lines:
            with storage.write_atomically(
                f"{self.folder}/log/{uuid.uuid4().hex}.json"
            ) as out:
                out.write("\n".join(self._lines).encode())
            self._lines = []

    def _record(self, **fields: object) -> None:
        self._lines.append(json.dumps(fields))

    def _read_log(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.schema(schema).json(f"{self.folder}/log")


class DryRunStore(_RequestRecorder):
    """Simulates an S3-compatible store. Buckets not listed in `rules` accept all requests."""

    def __init__(self, folder: str, rules: Mapping[str, BucketRules] | None = None):
        super().__init__(folder)
        self.rules = {} if rules is None else rules

    def send(self, request: Request) -> Response:
        url = urlsplit(request.url)
        bucket, _, key = unquote(url.path[1:]).partition("/")
        query = dict(parse_qsl(url.query, keep_blank_values=True))
        response = self._answer(request, bucket, key, query)
        completes_upload = request.method == ("POST" if "uploadId" in query else "PUT")
        self._record(
            bucket_name=bucket,
            object_key=key or None,
            method=request.method,
            content_type=request.headers.get("Content-Type"),
            has_length="Content-Length" in request.headers,
            status=response.status,
            is_stored=bool(key) and completes_upload and response.ok,
        )
        return response

    def requests(self, spark: SparkSession) -> DataFrame:
        """Return all recorded requests. URLs are not included."""
        return self._read_log(
            spark,
            "bucket_name string, object_key string, method string, content_type string,"
            " has_length boolean, status int, is_stored boolean",
        )

    def objects(self, spark: SparkSession) -> DataFrame:
        """Return each stored object's `bucket_name`, `object_key` and backing file `location`."""
        stored = (
            self.requests(spark).filter("is_stored").select("bucket_name", "object_key")
        )
        return stored.distinct().withColumn("location", self.location())

    def location(self) -> Column:
        """Return the backing file location for `bucket_name` and `object_key`. It may not exist."""
        file_name = F.expr("sha2(concat(bucket_name, '/', object_key), 256)")
        return F.concat(F.lit(f"{self.folder}/objects/"), file_name)

    def _answer(
        self, request: Request, bucket: str, key: str, query: dict[str, str]
    ) -> Response:
        rules = self.rules.get(bucket, BucketRules())
        bucket_marker = f"{self.folder}/buckets/{bucket}"
        if request.method == "PUT" and not key:
            storage.make_folder(bucket_marker)
        if not rules.is_present and not storage.stat(bucket_marker):
            return Response(404)
        if not key or request.method == "DELETE":
            return Response(200)
        if request.method == "GET":
            return _serve_object(self._place(bucket, key), request.headers["Range"])
        if not rules.is_writable or (
            rules.refuses_keys_with and rules.refuses_keys_with in key
        ):
            return Response(403)
        if "uploads" in query:
            return Response(200, f"<UploadId>{uuid.uuid4().hex}</UploadId>".encode())
        if request.method == "PUT" and "Content-Length" not in request.headers:
            if not rules.accepts_streams:
                return Response(411)

        parts_folder = f"{self.folder}/parts/{query.get('uploadId')}"
        if "partNumber" in query:
            return _write_with_size_limit(
                f"{parts_folder}/{query['partNumber']}", _pieces(request.body), None
            )
        chunks = (
            _concat_parts(parts_folder, request.body)
            if "uploadId" in query
            else _pieces(request.body)
        )
        return _write_with_size_limit(
            self._place(bucket, key), chunks, rules.max_object_bytes
        )

    def _place(self, bucket: str, key: str) -> str:
        return f"{self.folder}/objects/{hashlib.sha256(f'{bucket}/{key}'.encode()).hexdigest()}"


class DryRunApi(_RequestRecorder):
    """Simulates the auth server and a consumer API that accepts every notification.

    `token_replies` overrides the response for specific token URLs; None simulates a connection error.
    """

    def __init__(
        self, folder: str, token_replies: Mapping[str, Response | None] | None = None
    ):
        super().__init__(folder)
        self.token_replies = {} if token_replies is None else token_replies

    def send(self, request: Request) -> Response:
        if request.headers.get("Content-Type") == "application/x-www-form-urlencoded":
            if (
                response := self.token_replies.get(request.url, _DUMMY_TOKEN_RESPONSE)
            ) is None:
                raise ConnectionError("the auth server does not answer")
            return response
        if not request.headers.get("Authorization", "").startswith("Bearer "):
            return Response(401)
        idempotency_key = request.headers.get("Idempotency-Key") or uuid.uuid4().hex
        self._record(
            key=idempotency_key, request_url=request.url, body=request.body.decode()
        )
        return Response(200, b'{"accepted": true}')

    def notices(self, spark: SparkSession) -> DataFrame:
        """Return each notification's `request_url` and `body`, deduplicated by idempotency key."""
        log = self._read_log(spark, "key string, request_url string, body string")
        return log.dropDuplicates(["key"]).drop("key")


def _pieces(body: BinaryIO) -> Iterator[bytes]:
    return iter(partial(body.read, storage.COPY_BUFFER_BYTES), b"")


def _concat_parts(parts_folder: str, part_list_xml: bytes) -> Iterator[bytes]:
    for part_number in re.findall(r"<PartNumber>(\d+)<", part_list_xml.decode()):
        with storage.open_file(f"{parts_folder}/{part_number}") as part:
            yield from _pieces(part)


def _write_with_size_limit(
    location: str, chunks: Iterator[bytes], max_bytes: int | None
) -> Response:
    """Write a file atomically, or return a 413 response if it exceeds `max_bytes`."""
    md5 = hashlib.md5(usedforsecurity=False)
    try:
        with storage.write_atomically(location) as out:
            for chunk in chunks:
                md5.update(chunk)
                out.write(chunk)
                if max_bytes is not None and out.tell() > max_bytes:
                    raise OverflowError
    except OverflowError:
        return Response(413)
    return Response(200, headers={"etag": f'"{md5.hexdigest()}"'})


def _serve_object(location: str, byte_range: str) -> Response:
    start, end = map(int, re.findall(r"\d+", byte_range))
    if (length := storage.file_length(location)) is None or start >= length:
        return Response(404 if length is None else 416)
    with storage.open_file(location) as source:
        body = storage.FileSlice(source, start, min(end + 1, length) - start).read()
    return Response(
        206, body, {"content-range": f"bytes {start}-{start + len(body) - 1}/{length}"}
    )

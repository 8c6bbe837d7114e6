"""S3-compatible API operations that `pyarrow.fs` does not provide, for use inside tasks.

Covers multipart uploads that are shared between tasks or outlive a task, conditional writes,
and paginated listings starting from any key. Uploaded data is hashed as it is sent and
verified against the checksum that the store reports.
"""

from __future__ import annotations

import hashlib
import hmac
import io
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import lru_cache
from itertools import starmap
from typing import BinaryIO
from urllib.parse import quote, unquote_plus, urlencode, urlsplit
from xml.etree import ElementTree
from xml.sax.saxutils import escape

from lakecourier.functions import signing, times
from lakecourier.sources.http import Request, Response, Transport, with_retries

# S3's maximum number of parts per multipart upload.
MAX_PARTS = 10_000
PART_BYTES = 32 << 20
# S3's maximum number of keys per listing page.
PAGE_KEYS = 1000
# Maximum number of attempts for an update that conflicts with concurrent writers.
UPDATE_ATTEMPTS = 5

# Returns the chunks to send. Called again for each attempt.
ChunkSupplier = Callable[[], Iterable[bytes]]
# Maps a file's current content (None if it does not exist yet) to its new content.
UpdateFn = Callable[[bytes | None], bytes]


class StoreError(OSError):
    """The store responded, but the operation failed."""

    def __init__(self, status: int, message: str | None = None):
        super().__init__(message or f"the store answered {status}")
        self.status = status


class ChecksumMismatchError(StoreError):
    def __init__(self, status: int):
        super().__init__(
            status, "the store's checksum differs from that of the bytes sent"
        )


class HashingReader(io.RawIOBase):
    """A stream wrapper that computes the MD5 of the bytes read, which stores use as the ETag."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self.md5 = hashlib.md5(usedforsecurity=False)

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        self.md5.update(
            data := self._source.read() if size < 0 else self._source.read(size)
        )
        return data


def verify_checksum(response: Response, checksum: str, etag: str | None = None) -> bool:
    """Verify a checksum against the ETag. Raise on mismatch; return False if not comparable.

    The ETag of an object encrypted with SSE-KMS or SSE-C looks like an MD5 digest but is not one.
    """
    etag = (etag or response.headers.get("etag", "")).strip('"').lower()
    sse_header = "x-amz-server-side-encryption"
    if (
        not re.fullmatch("[0-9a-f]{32}" + checksum[32:], etag)
        or response.headers.get(sse_header, "").startswith("aws:kms")
        or f"{sse_header}-customer-algorithm" in response.headers
    ):
        return False
    if etag != checksum:
        raise ChecksumMismatchError(response.status)
    return True


def matches_etag(etag: str, get_chunks: ChunkSupplier) -> bool:
    """Return whether a part's ETag matches the MD5 of the supplied bytes."""
    return etag.strip('"') == _md5(get_chunks())


@dataclass(frozen=True)
class Client:
    """A client for one bucket, using path-style URLs and Signature Version 4."""

    transport: Transport
    bucket: str
    endpoint: str
    access_key: str
    secret_key: str = field(repr=False)
    region: str = signing.DEFAULT_REGION
    session_token: str | None = field(default=None, repr=False)
    part_bytes: int = PART_BYTES

    def url(
        self,
        method: str,
        key: str | None,
        query: Mapping[str, object],
        signed_at: datetime,
    ) -> str:
        """Return a presigned URL valid for one hour. If `key` is None, it targets the bucket."""
        timestamp = signed_at.strftime(times.SIGNING_TIME_FORMAT)
        scope = f"{timestamp[:8]}/{self.region}/s3/aws4_request"
        endpoint = self.endpoint.rstrip("/")
        auth_params = {
            "X-Amz-Algorithm": signing.ALGORITHM,
            "X-Amz-Credential": f"{self.access_key}/{scope}",
            "X-Amz-Date": timestamp,
            "X-Amz-Expires": 3600,
            "X-Amz-SignedHeaders": "host",
            **(
                {"X-Amz-Security-Token": self.session_token}
                if self.session_token
                else {}
            ),
        }
        path = f"/{self.bucket}" + ("" if key is None else f"/{quote(key)}")
        query_string = "&".join(
            starmap(_encode_query_param, sorted((auth_params | dict(query)).items()))
        )
        host = urlsplit(endpoint).netloc
        canonical_request = (
            f"{method}\n{path}\n{query_string}\nhost:{host}\n\nhost\nUNSIGNED-PAYLOAD"
        )
        digest = hashlib.sha256(canonical_request.encode()).hexdigest()
        string_to_sign = f"{signing.ALGORITHM}\n{timestamp}\n{scope}\n{digest}".encode()
        signature = hmac.digest(
            _signing_key(self.secret_key, scope), string_to_sign, "sha256"
        )
        return f"{endpoint}{path}?{query_string}&X-Amz-Signature={signature.hex()}"

    def call(
        self,
        method: str,
        key: str | None,
        query: Mapping | None = None,
        body: bytes | None = None,
        headers: Mapping[str, str] | None = None,
    ) -> Response:
        url = self.url(method, key, query or {}, datetime.now(UTC))
        request = Request(method, url, dict(headers or {}), body)
        return _check_response(with_retries(lambda: self.transport.send(request)))

    def put(
        self,
        key: str,
        get_chunks: ChunkSupplier,
        length: int,
        query: Mapping | None = None,
        condition: Mapping[str, str] | None = None,
    ) -> str:
        """Upload `length` bytes, verify the checksum, and return the ETag."""
        url = self.url("PUT", key, query or {}, datetime.now(UTC))
        bodies = []
        headers = {"Content-Length": str(length), **(condition or {})}

        def send_request() -> Response:
            bodies.append(body := HashingReader(_ChunkReader(get_chunks())))
            return self.transport.send(Request("PUT", url, headers, body))

        response = _check_response(with_retries(send_request))
        verify_checksum(response, bodies[-1].md5.hexdigest())
        return response.headers.get("etag", "")

    def update(self, key: str, update_fn: UpdateFn) -> None:
        """Apply `update_fn` to a small object, using optimistic concurrency control if supported."""
        for _ in range(UPDATE_ATTEMPTS):
            old_content, condition = self._read_for_update(key)
            if (new_content := update_fn(old_content)) == old_content:
                return
            try:
                self.put(
                    key, lambda: [new_content], len(new_content), condition=condition
                )
            except StoreError as error:
                if error.status in (409, 412):
                    continue
                # 501 means the store does not support conditional writes.
                if error.status != 501:
                    raise
                self.put(key, lambda: [new_content], len(new_content))
            return
        raise StoreError(412, "other writers keep changing the object")

    def _read_for_update(self, key: str) -> tuple[bytes | None, dict[str, str]]:
        try:
            response = self.call("GET", key, headers={"Range": f"bytes=0-{PART_BYTES}"})
        except StoreError as error:
            if error.status != 404:
                raise
            return None, {"If-None-Match": "*"}
        if len(response.body) > PART_BYTES:
            raise OSError("the object is too large to be updated")
        return response.body, (
            {"If-Match": etag} if (etag := response.headers.get("etag")) else {}
        )

    def begin(self, key: str) -> Upload:
        response = self.call("POST", key, {"uploads": ""})
        if not (upload_id := _element_to_dict(_parse_xml(response)).get("UploadId")):
            raise StoreError(response.status, "the store began no upload")
        return Upload(self, key, upload_id)

    def resume(self, key: str) -> Upload | None:
        """Return the key's in-progress multipart upload, if one exists and can be listed."""
        with suppress(StoreError):
            return next(
                (upload for upload in self.unfinished(key) if upload.key == key), None
            )
        return None

    def unfinished(self, prefix: str = "", after: str = "") -> Iterator[Upload]:
        """Yield in-progress uploads for keys greater than `after`, by key and then oldest first."""
        query = {"uploads": "", "prefix": prefix, "encoding-type": "url"}
        query |= {"key-marker": after} if after else {}
        while True:
            page = _parse_xml(self.call("GET", None, query))
            for upload in _iter_records(page, "Upload"):
                yield Upload(self, unquote_plus(upload["Key"]), upload["UploadId"])
            if (page_info := _element_to_dict(page)).get("IsTruncated") != "true":
                return
            query["key-marker"] = unquote_plus(page_info["NextKeyMarker"])
            query["upload-id-marker"] = page_info["NextUploadIdMarker"]

    def list(
        self,
        prefix: str,
        after: str = "",
        per_page: int = PAGE_KEYS,
        deep: bool = False,
    ) -> Iterator[tuple[str, int, int]]:
        """Yield (relative name, size, mtime in epoch seconds) for keys under a prefix, in order.

        Unless `deep`, a name ending in a slash is a common prefix. Only one page is in memory at
        a time. The page size starts at `per_page` and doubles, so stopping early overfetches little.
        """
        query = {"list-type": 2, "prefix": prefix, "encoding-type": "url"}
        query |= {} if deep else {"delimiter": "/"}
        query |= {"start-after": prefix + after} if after else {}
        while True:
            page = _parse_xml(self.call("GET", None, query | {"max-keys": per_page}))
            entries = [
                (group["Prefix"], 0, 0)
                for group in _iter_records(page, "CommonPrefixes")
            ]
            for obj in _iter_records(page, "Contents"):
                mtime = int(datetime.fromisoformat(obj["LastModified"]).timestamp())
                entries.append((obj["Key"], int(obj["Size"]), mtime))
            relative_entries = sorted(
                (unquote_plus(key)[len(prefix) :], *rest) for key, *rest in entries
            )
            yield from (entry for entry in relative_entries if entry[0] > after)
            if not (token := page.findtext("{*}NextContinuationToken")):
                return
            query["continuation-token"], per_page = token, min(2 * per_page, PAGE_KEYS)


@dataclass(frozen=True)
class Upload:
    """A multipart upload. Any task may add parts, which are invisible to readers until `complete`."""

    client: Client
    key: str
    upload_id: str

    def put(self, number: int, get_chunks: ChunkSupplier, length: int) -> str:
        query = {"partNumber": number, "uploadId": self.upload_id}
        return self.client.put(self.key, get_chunks, length, query)

    def parts(
        self, after: int = 0, per_page: int = 1000
    ) -> Iterator[tuple[int, int, str]]:
        """Yield the part number, size and ETag of each uploaded part, in order."""
        query = {
            "uploadId": self.upload_id,
            "part-number-marker": after,
            "max-parts": per_page,
        }
        while True:
            page = _parse_xml(self.client.call("GET", self.key, query))
            for part in _iter_records(page, "Part"):
                yield int(part["PartNumber"]), int(part["Size"]), part["ETag"]
            if (page_info := _element_to_dict(page)).get("IsTruncated") != "true":
                return
            query["part-number-marker"] = page_info["NextPartNumberMarker"]

    def etag_if_held(self, number: int, get_chunks: ChunkSupplier) -> str | None:
        """Return the part's ETag if it was already uploaded with identical content."""
        with suppress(StoreError):
            for part_number, _, etag in self.parts(after=number - 1, per_page=1):
                return (
                    etag
                    if part_number == number and matches_etag(etag, get_chunks)
                    else None
                )
        return None

    def complete(self, etags: Sequence[str], length: int) -> str | None:
        """Complete the multipart upload. Return the object's checksum if the store confirms it."""
        part_template = "<Part><PartNumber>{}</PartNumber><ETag>{}</ETag></Part>"
        parts_xml = "".join(
            part_template.format(n, escape(etag)) for n, etag in enumerate(etags, 1)
        )
        body = (
            f"<CompleteMultipartUpload>{parts_xml}</CompleteMultipartUpload>".encode()
        )
        try:
            response = self.client.call(
                "POST", self.key, {"uploadId": self.upload_id}, body
            )
        except StoreError as error:
            # The store returns 404 if an earlier attempt already completed the upload.
            if error.status != 404:
                raise
            response = self.client.call("HEAD", self.key)
            if response.headers.get("content-length") != str(length):
                raise
        # A store may return 200 immediately and report an error in the response body.
        if b"<Error>" in response.body:
            raise StoreError(response.status, "the store could not join the parts")
        if not all(re.fullmatch('"?[0-9a-f]{32}"?', etag) for etag in etags):
            return None
        checksum = (
            f"{_md5(bytes.fromhex(etag.strip('"')) for etag in etags)}-{len(etags)}"
        )
        reported_etag = (
            _element_to_dict(_parse_xml(response)).get("ETag")
            if response.body.strip()
            else None
        )
        return checksum if verify_checksum(response, checksum, reported_etag) else None

    def abort(self) -> None:
        """Abort the upload (best effort). On failure, parts remain until the store expires them."""
        with suppress(OSError):
            self.client.call("DELETE", self.key, {"uploadId": self.upload_id})


class ObjectWriter(io.RawIOBase):
    """Streams an object directly to its key, buffering at most one part. Visible after `commit`."""

    def __init__(self, client: Client, key: str):
        self._client = client
        self._key = key
        self._buffer = bytearray()
        self._length = 0
        self._upload: Upload | None = None
        self._etags: list[str] = []

    def writable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._length

    def write(self, data: bytes) -> int:
        if data and len(self._buffer) >= self._client.part_bytes:
            self._send_part()
        self._buffer += data
        self._length += len(data)
        return len(data)

    def commit(self) -> None:
        if self._upload:
            self._send_part()
            self._upload.complete(self._etags, self._length)
        else:
            self._client.put(self._key, lambda: [self._buffer], self._length)

    def suspend(self) -> tuple[str, list[str]]:
        """Flush the buffer and return the upload ID and ETags needed to complete it elsewhere."""
        self._send_part()
        return self._upload.upload_id, self._etags

    def abort(self) -> None:
        if self._upload:
            self._upload.abort()

    def _send_part(self) -> None:
        self._upload = self._upload or self._client.begin(self._key)
        part, self._buffer = self._buffer, bytearray()
        self._etags.append(
            self._upload.put(len(self._etags) + 1, lambda: [part], len(part))
        )


class _ChunkReader(io.RawIOBase):
    """A file-like reader over an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._pieces, b""))
        n_bytes = min(len(buffer), len(remaining))
        buffer[:n_bytes], self._rest = remaining[:n_bytes], remaining[n_bytes:]
        return n_bytes


@lru_cache(typed=True)
def _encode_query_param(name: str, value: object) -> str:
    return urlencode([(name, value)], quote_via=quote)


@lru_cache
def _signing_key(secret_key: str, scope: str) -> bytes:
    """Derive the SigV4 signing key. Cached because all requests on the same day share it."""
    key = f"AWS4{secret_key}".encode()
    for component in scope.split("/"):
        key = hmac.digest(key, component.encode(), "sha256")
    return key


def _md5(chunks: Iterable[bytes]) -> str:
    md5 = hashlib.md5(usedforsecurity=False)
    for chunk in chunks:
        md5.update(chunk)
    return md5.hexdigest()


def _check_response(response: Response) -> Response:
    if not response.ok:
        raise StoreError(response.status)
    return response


def _parse_xml(response: Response) -> ElementTree.Element:
    try:
        return ElementTree.fromstring(response.body.strip())
    except ElementTree.ParseError:
        raise StoreError(response.status, "the store's answer is not XML") from None


def _element_to_dict(element: ElementTree.Element) -> dict[str, str]:
    return {node.tag.rpartition("}")[2]: node.text or "" for node in element.iter()}


def _iter_records(page: ElementTree.Element, name: str) -> Iterator[dict[str, str]]:
    return map(_element_to_dict, page.iterfind(f"{{*}}{name}"))

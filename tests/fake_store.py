"""An in-process S3-compatible object store backed by a local folder, with dummy credentials."""

from __future__ import annotations

import hashlib
import hmac
import json
import re
import uuid
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import parse_qsl, quote_plus, unquote, unquote_plus, urlsplit

from pyarrow import fs as arrow_fs
from pyspark import TaskContext

from lakecourier.operators.objects import Bucket
from lakecourier.sources.http import Request, Response
from tests.support import FolderBackedObjectStore, read_tree, sha256

PAGE_SIZE = 7
MIN_PART_BYTES = 1000
SETTINGS = {
    "endpoint": "https://store.invalid",
    "access.key": "made-up",
    "secret.key": "made-up/+secret",
    "multipart.size": str(MIN_PART_BYTES),
}


class FakeStore(FolderBackedObjectStore):
    """Serves `pyarrow.fs` and HTTP requests, verifies signatures, and logs requests per task."""

    def __init__(self, folder: Path):
        super().__init__(str(folder))
        self.name = f"bucket-{folder.name}"
        self.location, self.keys = f"s3a://{self.name}", folder / self.name
        self.bucket = Bucket(self.name, *list(SETTINGS.values())[:3])
        for subfolder in (self.name, "uploads"):
            (folder / subfolder).mkdir()
        self.fail()

    def connect(self, **options: str) -> arrow_fs.FileSystem:
        return arrow_fs.PyFileSystem(self)

    def fail(self, **patterns: str) -> None:
        """Inject faults (e.g. `put`, `delete`, `alter`) for matching keys and clear the log."""
        (self.folder / "faults").write_text(json.dumps(patterns))
        (self.folder / "log").write_text("")

    def objects(self, prefix: str = "") -> dict[str, bytes]:
        return {k: v for k, v in read_tree(self.keys / prefix).items() if v is not None}

    def open_uploads(self) -> dict[str, str]:
        return {
            file.parent.name: file.read_text()
            for file in self.folder.glob("uploads/*/key")
        }

    def log(self, *kinds: str) -> list[dict]:
        records = map(json.loads, (self.folder / "log").read_text().splitlines())
        return [record for record in records if record["kind"] in kinds]

    def __enter__(self):
        return self

    def __exit__(self, *exc_info):
        pass

    def copy_file(self, source, destination):
        if self._is_hit("put", destination):
            raise PermissionError("the store refuses the copy")
        super().copy_file(source, destination)
        self._note("copy", destination)

    def delete_file(self, path):
        if self._is_hit("crash", path) and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is lost")
        if self._is_hit("delete", path):
            raise PermissionError("the store refuses the delete")
        super().delete_file(path)

    def send(self, request: Request) -> Response:
        url = urlsplit(request.url)
        key = unquote(url.path).removeprefix(f"/{self.name}").removeprefix("/")
        query = dict(parse_qsl(url.query, keep_blank_values=True))
        if query["X-Amz-Signature"] != _signature(request.method, request.url):
            return Response(403)
        upload_dir = self.folder / "uploads" / query.get("uploadId", uuid.uuid4().hex)
        if "uploadId" in query and not (upload_dir / "key").exists():
            return Response(404)
        match request.method, sorted({"list-type", "uploads", "uploadId"} & set(query)):
            case "GET", ["list-type"]:
                return self._list(query)
            case "GET", ["uploads"]:
                return self._list_uploads(query)
            case "POST", ["uploads"]:
                upload_dir.mkdir()
                (upload_dir / "key").write_text(key)
                return _xml_response([f"<UploadId>{upload_dir.name}</UploadId>"])
            case "GET", ["uploadId"]:
                return self._list_parts(
                    key, upload_dir, int(query.get("part-number-marker", 0))
                )
            case "POST", ["uploadId"]:
                return self._complete(key, upload_dir, request.body.decode())
            case "DELETE", ["uploadId"]:
                (upload_dir / "key").unlink()
                return Response(204)
            case "PUT", _ if key:
                file = (
                    upload_dir / query["partNumber"]
                    if "uploadId" in query
                    else self.keys / key
                )
                if not _meets_conditions(file, request.headers):
                    return Response(412)
                return self._put(
                    f"{key}#{query.get('partNumber', '')}", file, request.body.read()
                )
        return self._get(key, request.headers) if key else Response(200)

    def _put(self, name: str, file: Path, body: bytes) -> Response:
        if self._is_hit("put", name):
            return Response(403)
        if self._is_hit("alter", name):
            body = bytes([body[0] ^ 1]) + body[1:]
        etag = _etag(body)
        if self._is_hit("alter_silently", name):
            body = body[:-1] + bytes([body[-1] ^ 1])
        self._write(file, body)
        self._note("put", name, len(body))
        return Response(200, headers={"etag": etag})

    def _complete(self, key: str, upload_dir: Path, parts_xml: str) -> Response:
        part_numbers, etags = zip(
            *re.findall(r"<PartNumber>(\d+)</PartNumber><ETag>(.*?)<", parts_xml)
        )
        parts = [(upload_dir / number).read_bytes() for number in part_numbers]
        if tuple(map(_etag, parts)) != etags or any(
            len(p) < MIN_PART_BYTES for p in parts[:-1]
        ):
            return Response(400)
        self._write(self.keys / key, b"".join(parts))
        (upload_dir / "key").unlink()
        digest = hashlib.md5(
            b"".join(hashlib.md5(part).digest() for part in parts)
        ).hexdigest()
        return _xml_response([f'<ETag>"{digest}-{len(parts)}"</ETag>'])

    def _get(self, key: str, headers: dict[str, str]) -> Response:
        if not (self.keys / key).is_file():
            return Response(404)
        body = (self.keys / key).read_bytes()
        response_headers = {"content-length": str(len(body)), "etag": _etag(body)}
        if "Range" not in headers:
            return Response(200, headers=response_headers)
        first, last = map(int, re.findall(r"\d+", headers["Range"]))
        self._note("get", key, len(chunk := body[first : last + 1]))
        response_headers["content-range"] = (
            f"bytes {first}-{first + len(chunk) - 1}/{len(body)}"
        )
        return Response(206 if chunk else 416, chunk, response_headers)

    def _list(self, query: dict[str, str]) -> Response:
        prefix, entries = query["prefix"], {}
        for file in (self.keys / prefix).glob("*" if "delimiter" in query else "**/*"):
            key, file_stat = (
                f"{file.relative_to(self.keys)}" + "/" * file.is_dir(),
                file.stat(),
            )
            last_modified = datetime.fromtimestamp(file_stat.st_mtime, UTC).isoformat()
            entries[key] = (
                f"<CommonPrefixes><Prefix>{quote_plus(key)}</Prefix></CommonPrefixes>"
                if file.is_dir() and "delimiter" in query
                else f"<Contents><Key>{quote_plus(key)}</Key><Size>{file_stat.st_size}</Size>"
                f"<LastModified>{last_modified}</LastModified></Contents>"
            )
        after = unquote_plus(query.get("continuation-token", "")) or query.get(
            "start-after", ""
        )
        keys = sorted(key for key in entries if key > after)
        self._note("list", prefix, len(keys[:PAGE_SIZE]))
        self._note("asked", after, int(query.get("max-keys", 1000)))
        token_template = "<NextContinuationToken>{}</NextContinuationToken>"
        continuation = (
            [token_template.format(quote_plus(keys[PAGE_SIZE - 1]))]
            if keys[PAGE_SIZE:]
            else []
        )
        return _xml_response([*map(entries.get, keys[:PAGE_SIZE]), *continuation])

    def _list_uploads(self, query: dict[str, str]) -> Response:
        after = query.get("key-marker", ""), query.get("upload-id-marker", "~")
        uploads = sorted(
            (key, upload_id) for upload_id, key in self.open_uploads().items()
        )
        uploads = [
            pair
            for pair in uploads
            if pair > after and pair[0].startswith(query["prefix"])
        ]
        page = [(quote_plus(key), upload_id) for key, upload_id in uploads[:PAGE_SIZE]]
        self._note("uploads", query["prefix"], len(page))
        entries = [
            _xml_elements(Upload=_xml_elements(Key=key, UploadId=upload_id))
            for key, upload_id in page
        ]
        if uploads[PAGE_SIZE:]:
            key, last_upload_id = page[-1]
            entries.append(
                _xml_elements(
                    IsTruncated="true",
                    NextKeyMarker=key,
                    NextUploadIdMarker=last_upload_id,
                )
            )
        return _xml_response(entries)

    def _list_parts(self, key: str, upload_dir: Path, after: int) -> Response:
        if self._is_hit("parts", key):
            return Response(403)
        parts = sorted(
            (int(part.name), part.read_bytes()) for part in upload_dir.glob("[0-9]*")
        )
        parts = [(number, body) for number, body in parts if number > after]
        self._note("parts", key, len(page := parts[:PAGE_SIZE]))
        entries = [
            _xml_elements(Part=_xml_elements(PartNumber=n, Size=len(b), ETag=_etag(b)))
            for n, b in page
        ]
        if parts[PAGE_SIZE:]:
            entries.append(
                _xml_elements(IsTruncated="true", NextPartNumberMarker=page[-1][0])
            )
        return _xml_response(entries)

    def _write(self, file: Path, body: bytes) -> None:
        (temp_file := self.folder / uuid.uuid4().hex).write_bytes(body)
        file.parent.mkdir(parents=True, exist_ok=True)
        temp_file.replace(file)

    def _is_hit(self, fault: str, name: str) -> bool:
        pattern = json.loads((self.folder / "faults").read_text()).get(fault)
        return pattern is not None and re.search(pattern, name) is not None

    def _note(self, kind: str, name: str, size: int = 0) -> None:
        attempt_id = TaskContext.get() and TaskContext.get().taskAttemptId()
        with open(self.folder / "log", "a") as log:
            log.write(
                json.dumps(
                    {"kind": kind, "name": name, "size": size, "task": attempt_id}
                )
                + "\n"
            )


def _etag(body: bytes) -> str:
    return f'"{hashlib.md5(body).hexdigest()}"'


def _meets_conditions(file: Path, headers: dict[str, str]) -> bool:
    if "If-Match" in headers:
        return file.is_file() and headers["If-Match"] == _etag(file.read_bytes())
    return "If-None-Match" not in headers or not file.exists()


def _xml_elements(**values: object) -> str:
    return "".join(f"<{name}>{value}</{name}>" for name, value in values.items())


def _xml_response(elements) -> Response:
    return Response(
        200, f'<Result xmlns="urn:made-up">{"".join(elements)}</Result>'.encode()
    )


def _signature(method: str, url: str) -> str:
    _, host, path, query, _ = urlsplit(url.partition("&X-Amz-Signature=")[0])
    params = dict(parse_qsl(query))
    canonical_query = "&".join(
        sorted(query.split("&"), key=lambda param: param.partition("="))
    )
    canonical_request = "\n".join(
        [method, path, canonical_query, f"host:{host}", "", "host", "UNSIGNED-PAYLOAD"]
    )
    scope = params["X-Amz-Credential"].partition("/")[2]
    string_to_sign = "\n".join(
        [
            "AWS4-HMAC-SHA256",
            params["X-Amz-Date"],
            scope,
            sha256(canonical_request.encode()),
        ]
    )
    secret = f"AWS4{SETTINGS['secret.key']}".encode()
    for part in [*scope.split("/"), string_to_sign]:
        secret = hmac.digest(secret, part.encode(), "sha256")
    return secret.hex()

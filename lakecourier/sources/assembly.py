"""Assemble a file from byte ranges written by different tasks, for each storage backend.

`begin` is called once and returns a handle that any task can use to write ranges. The file only
becomes visible at its final location on `finish`. Every step is idempotent.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Sequence
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from lakecourier.sources import s3, storage, stores


class FileAssembler(Protocol):
    # Minimum size of every range except the last.
    least_bytes: int

    def begin(self, token: uuid.UUID, length: int) -> str:
        """Start the assembly and return its handle."""

    def put(
        self,
        handle: str,
        number: int,
        offset: int,
        length: int,
        get_chunks: s3.ChunkSupplier,
    ) -> str:
        """Write one byte range and return its tag. Part numbers start at 1."""

    def finish(self, handle: str, tags: Sequence[str], length: int) -> None: ...

    def abandon(self, handle: str) -> None: ...


def of(location: str) -> FileAssembler:
    if storage.mounted_path(location) is not None:
        return _InPlaceAssembler(location)
    if client_and_key := storage.object_client(location):
        return _MultipartAssembler(*client_and_key)
    return _PartFileAssembler(location)


def concat_part_files(spark: SparkSession, folder: str) -> bool:
    """Concatenate a folder's part files through Hadoop and return whether it succeeded.

    HDFS only reassigns the other files' blocks to the first file, so no data is copied. This runs
    on the driver because Python tasks cannot make the call.
    """
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    target, *sources = map(path_class, _list_part_files(folder))
    source_array = spark.sparkContext._gateway.new_array(path_class, len(sources))
    for index, path in enumerate(sources):
        source_array[index] = path
    try:
        if sources:
            target.getFileSystem(stores.hadoop_configuration(spark)).concat(
                target, source_array
            )
    except (Py4JJavaError, PySparkException):
        return False
    return True


class _TempFileAssembler:
    """Base class for assemblers whose handle is a hidden temporary path next to the target file."""

    least_bytes = 1

    def __init__(self, location: str):
        self._location = location

    def begin(self, token: uuid.UUID, length: int) -> str:
        storage.make_folder(storage.parent_of(self._location))
        return storage.partial_file_path(
            self._location, uuid.uuid5(token, self._location).hex
        )

    def abandon(self, handle: str) -> None:
        storage.delete_temp(handle)

    def _require_finished(self, length: int) -> None:
        if storage.file_length(self._location) != length:
            raise FileNotFoundError("the partial file has vanished")


class _InPlaceAssembler(_TempFileAssembler):
    """Writes ranges in place into a pre-sized file on a mounted file system."""

    def begin(self, token: uuid.UUID, length: int) -> str:
        handle = super().begin(token, length)
        with open(storage.mounted_path(handle), "ab") as out:
            out.truncate(length)
        return handle

    def put(
        self,
        handle: str,
        number: int,
        offset: int,
        length: int,
        get_chunks: s3.ChunkSupplier,
    ) -> str:
        with open(storage.mounted_path(handle), "r+b") as out:
            out.seek(offset)
            out.writelines(get_chunks())
            out.flush()
            os.fsync(out.fileno())
        return ""

    def finish(self, handle: str, tags: Sequence[str], length: int) -> None:
        if storage.stat(handle):
            storage.move(handle, self._location)
        self._require_finished(length)


class _PartFileAssembler(_TempFileAssembler):
    """Writes one part file per range. A task merges them unless `concat_part_files` already has."""

    def put(
        self,
        handle: str,
        number: int,
        offset: int,
        length: int,
        get_chunks: s3.ChunkSupplier,
    ) -> str:
        with storage.write_atomically(f"{handle}/{number:06d}") as out:
            for chunk in get_chunks():
                out.write(chunk)
        return ""

    def finish(self, handle: str, tags: Sequence[str], length: int) -> None:
        parts = _list_part_files(handle)
        if (lengths := list(map(storage.file_length, parts)))[:1] == [length]:
            storage.move(parts[0], self._location)
        elif sum(lengths) != length:
            self._require_finished(length)
        else:
            with storage.write_atomically(self._location) as out:
                for part in parts:
                    with storage.open_file(part) as source:
                        shutil.copyfileobj(source, out, storage.COPY_BUFFER_BYTES)
        storage.delete_temp(handle)


class _MultipartAssembler:
    """Writes ranges to an object store as a multipart upload. The handle holds the upload ID."""

    def __init__(self, client: s3.Client, key: str):
        self._client = client
        self._key = key
        self.least_bytes = client.part_bytes

    def begin(self, token: uuid.UUID, length: int) -> str:
        """Resume an earlier attempt's upload or start a new one. Resumed uploads are never aborted."""
        if resumed := self._client.resume(self._key):
            return f"old:{resumed.upload_id}"
        return f"new:{self._client.begin(self._key).upload_id}"

    def put(
        self,
        handle: str,
        number: int,
        offset: int,
        length: int,
        get_chunks: s3.ChunkSupplier,
    ) -> str:
        upload = self._upload(handle)
        existing_etag = handle.startswith("old:") and upload.etag_if_held(
            number, get_chunks
        )
        return existing_etag or upload.put(number, get_chunks, length)

    def finish(self, handle: str, tags: Sequence[str], length: int) -> None:
        self._upload(handle).complete(tags, length)

    def abandon(self, handle: str) -> None:
        if handle.startswith("new:"):
            self._upload(handle).abort()

    def _upload(self, handle: str) -> s3.Upload:
        return s3.Upload(self._client, self._key, handle.partition(":")[2])


def _list_part_files(folder: str) -> list[str]:
    names = sorted(
        entry.name for entry in storage.list_entries(folder) if entry.name.isdigit()
    )
    return [f"{folder}/{name}" for name in names]

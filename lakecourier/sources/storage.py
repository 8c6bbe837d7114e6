"""File operations on one location, for use inside tasks.

A location is written as Hadoop prints it: `file:/data/a b` or `hdfs://host:8020/data/a b`, never
URL-encoded. Mounted file systems are reached through `os`, all others through `pyarrow.fs`. Where
the settings allow an `s3.Client`, objects are listed and written whole through that.
"""

from __future__ import annotations

import errno
import fcntl
import hashlib
import io
import os
import re
import shutil
import stat as stat_modes
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cache
from typing import BinaryIO, NamedTuple

from pyarrow import fs as arrow_fs

from lakecourier.sources import s3
from lakecourier.sources.stores import StoreSettings

COPY_BUFFER_BYTES = 1 << 20

# Starts the name of everything that the library keeps next to a user's files.
HIDDEN_PREFIX = ".lakecourier-"
# Replaced content that the run may not delete is kept in a folder of this name, next to its table.
REPLACED_FOLDER = f"{HIDDEN_PREFIX}replaced"
# Matches the name that a file has while it is still being written, and the parts of such a file.
PARTIAL_FILE_PATTERN = r"(^|/)\.lakecourier-[0-9a-f]{32}\.partial(/|$)"

_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:/")
_REMOTE = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*)://([^/]*)(.*)", re.DOTALL)
OBJECT_STORES = {"s3": "s3", "s3a": "s3", "gs": "gs"}

_settings = StoreSettings()


class Entry(NamedTuple):
    """A file or folder. A folder's length is 0, and times are microseconds since 1970."""

    name: str
    is_dir: bool
    length: int
    modified_us: int


class NotOwnedError(PermissionError):
    """This run did not make what is at the location, and so must not delete it."""


class FileSlice(io.RawIOBase):
    """A byte range of an open file, as a file of its own."""

    def __init__(self, whole: BinaryIO, offset: int, length: int):
        self._whole = whole
        self._offset = offset
        self._length = length
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, position: int, whence: int = io.SEEK_SET) -> int:
        self._position = position + (0, self._position, self._length)[whence]
        return self._position

    def read(self, size: int = -1) -> bytes:
        left = max(self._length - self._position, 0)
        self._whole.seek(self._offset + self._position)
        data = self._whole.read(left if size < 0 else min(size, left))
        self._position += len(data)
        return data


def configure(settings: StoreSettings) -> None:
    """Use these settings for object stores in this process."""
    global _settings
    if settings != _settings:
        _settings = settings
        _connect.cache_clear()
        _client.cache_clear()


def has_scheme(location: str) -> bool:
    return _SCHEME.match(location) is not None


def mounted_path(location: str) -> str | None:
    """The operating system's path for a `file:` or plain location, and None for any other."""
    if location.startswith("file:/"):
        return "/" + location.removeprefix("file:").lstrip("/")
    return None if has_scheme(location) else location


def normalize(location: str) -> str:
    """One spelling per folder: with a scheme, absolute, and without a closing slash."""
    if not location:
        raise ValueError("a location must not be empty")
    path = mounted_path(location)
    return location.rstrip("/") if path is None else f"file:{os.path.abspath(path)}"


def parent_of(location: str) -> str:
    return location.rpartition("/")[0]


def name_of(location: str) -> str:
    return location.rpartition("/")[2]


def supports_folder_rename(location: str) -> bool:
    """Object stores have no folders to rename."""
    return location.partition(":")[0] not in OBJECT_STORES


def require_folder_renames(location: str) -> None:
    if not supports_folder_rename(location):
        raise OSError(
            f"{location} is in an object store, where no folder can be replaced"
        )


def object_client(location: str) -> tuple[s3.Client, str] | None:
    """The client of the location's bucket and its key there, if the bucket has a client."""
    if OBJECT_STORES.get(location.partition(":")[0]) != "s3":
        return None
    _, bucket, path = _REMOTE.fullmatch(location).groups()
    return (client, path.removeprefix("/")) if (client := _client(bucket)) else None


def overlap(one: str, other: str) -> bool:
    """Whether two folders are the same, or one holds the other."""
    return f"{one}/".startswith(f"{other}/") or other.startswith(f"{one}/")


def is_within(location: str, folder: str) -> bool:
    """Whether a location really lies below a folder, whatever `..` or links lead to it."""
    path = mounted_path(location)
    base = mounted_path(folder)
    if path is None or base is None:
        return location.startswith(folder + "/") and ".." not in location.split("/")
    parent, name = os.path.split(path)
    inside = (os.path.realpath(parent) + "/").startswith(os.path.realpath(base) + "/")
    return inside and name not in ("", ".", "..")


def check_move(source: str, destination: str, own_folder: str) -> None:
    """Refuse to move what others made into this run's folder, where it could be deleted."""
    if is_within(destination, own_folder) and not is_within(source, own_folder):
        raise NotOwnedError(
            f"{source} was not made by this run and is not moved into the run folder"
        )


def stat(location: str) -> Entry | None:
    """A location's entry, or None if nothing is there."""
    if (path := mounted_path(location)) is None:
        filesystem, path = _resolve_remote(location)
        info = filesystem.get_file_info(path)
        return (
            None
            if info.type == arrow_fs.FileType.NotFound
            else _remote_entry(location, info)
        )
    try:
        status = os.stat(path)
    except (FileNotFoundError, NotADirectoryError):
        return None
    return _mounted_entry(name_of(path), stat_modes.S_ISDIR(status.st_mode), status)


def file_length(location: str) -> int | None:
    """A file's length, or None if there is no such file."""
    entry = stat(location)
    return entry.length if entry and not entry.is_dir else None


def list_entries(location: str) -> Iterator[Entry]:
    """A folder's direct entries, without checksum sidecars. A link to a folder is no folder."""
    if object_client(location):
        yield from (entry for _, entry in list_entries_after(location, ""))
        return
    if (path := mounted_path(location)) is None:
        filesystem, path = _resolve_remote(location)
        selector = arrow_fs.FileSelector(path, allow_not_found=True)
        yield from (
            _remote_entry(location, info) for info in filesystem.get_file_info(selector)
        )
        return
    with suppress(FileNotFoundError), os.scandir(path) as found:
        for child in found:
            if not (child.name.startswith(".") and child.name.endswith(".crc")):
                with suppress(FileNotFoundError):
                    is_dir = child.is_dir(follow_symlinks=False)
                    yield _mounted_entry(child.name, is_dir, child.stat())


def list_entries_after(
    location: str, after: str, per_page: int = s3.PAGE_KEYS, deep: bool = False
) -> Iterator[tuple[str, Entry]]:
    """Page through a folder that has an `object_client`, in order of key, from after a key.

    An entry's key is its name, with a closing slash for a folder. With `deep` the objects at all
    depths come instead, named by their paths, and a folder only if it is an object of its own.
    """
    client, folder = object_client(location)
    for key, length, seconds in client.list(
        f"{folder}/" if folder else "", after, per_page, deep
    ):
        if key != "/":
            yield key, Entry(
                key.removesuffix("/"), key.endswith("/"), length, seconds * 1_000_000
            )


def open_file(location: str) -> BinaryIO:
    """Open a file for reading and seeking."""
    if (path := mounted_path(location)) is not None:
        return open(path, "rb")
    filesystem, path = _resolve_remote(location)
    return filesystem.open_input_file(path)


def read_range(source: BinaryIO, offset: int, length: int) -> Iterator[bytes]:
    """Exactly `length` bytes from `offset`, in pieces of bounded size."""
    source.seek(offset)
    while length:
        piece = source.read(min(length, COPY_BUFFER_BYTES))
        if not piece:
            raise OSError(f"file ends {length} byte(s) early")
        length -= len(piece)
        yield piece


def read_lines(location: str) -> Iterator[bytes]:
    """A file's lines without their ends, a piece of the file at a time."""
    with open_file(location) as source:
        rest = b""
        while piece := source.read(COPY_BUFFER_BYTES):
            *lines, rest = (rest + piece).split(b"\n")
            yield from lines
    yield from filter(None, [rest])


def add_name_tag(location: str, tag: str) -> str:
    """Another name with the same start and extension, by which readers choose their files."""
    name = name_of(location)
    stem, _, extension = name.rpartition(".")
    stem, extension = (
        (stem, f".{extension}") if stem and len(extension) <= 16 else (name, "")
    )
    start = stem.encode()[:160].decode(errors="ignore")
    digest = hashlib.sha256(tag.encode()).hexdigest()[:16]
    return f"{parent_of(location)}/{start}-{digest}{extension}"


def partial_file_path(location: str, token: str | None = None) -> str:
    """A hidden name in the same folder, for a file that is not finished yet."""
    return f"{parent_of(location)}/{HIDDEN_PREFIX}{token or uuid.uuid4().hex}.partial"


@contextmanager
def create_file(location: str) -> Iterator[BinaryIO]:
    """Write a file in place, making its folder if need be."""
    if (path := mounted_path(location)) is None:
        make_folder(parent_of(location))
        filesystem, path = _resolve_remote(location)
        out = filesystem.open_output_stream(
            path, compression=None, buffer_size=COPY_BUFFER_BYTES
        )
    else:
        try:
            out = open(path, "wb")
        except FileNotFoundError:
            make_folder(parent_of(location))
            out = open(path, "wb")
    with out:
        yield out


@contextmanager
def write_atomically(location: str) -> Iterator[BinaryIO]:
    """Write a file that appears under its name only when whole, replacing one of that name.

    Each attempt has its own partial file, or in an object store its own upload, so retried and
    speculative tasks never mix bytes.
    """
    if stored := object_client(location):
        writer = s3.ObjectWriter(*stored)
        try:
            yield writer
            writer.commit()
        except BaseException:
            writer.abort()
            raise
        return
    partial = partial_file_path(location)
    try:
        with create_file(partial) as out:
            yield out
        move(partial, location)
    except BaseException:
        with suppress(OSError):
            delete_temp(partial)
        raise


def update(location: str, change: s3.UpdateFn) -> None:
    """Replace a small file by `change` of its content, which may raise and may be called again.

    No other update comes between the read and the write where storage can ensure that: by a
    conditional PUT through an `object_client`, or by a lock on a mounted folder.
    """
    if stored := object_client(location):
        client, key = stored
        client.update(key, change)
        return
    with _lock_folder(parent_of(location)):
        old = None
        if stat(location):
            with open_file(location) as source:
                old = source.read()
        if (new := change(old)) != old:
            with write_atomically(location) as out:
                out.write(new)


@contextmanager
def _lock_folder(folder: str) -> Iterator[None]:
    """Hold a mounted folder's lock, if its file system has locks. It ends with a lost process."""
    if (path := mounted_path(folder)) is None:
        yield
        return
    make_folder(folder)
    descriptor = os.open(path, os.O_RDONLY)
    try:
        with suppress(OSError):
            fcntl.flock(descriptor, fcntl.LOCK_EX)
        yield
    finally:
        os.close(descriptor)


def make_folder(location: str) -> None:
    if (path := mounted_path(location)) is not None:
        os.makedirs(path, exist_ok=True)
    elif supports_folder_rename(location):
        filesystem, path = _resolve_remote(location)
        filesystem.create_dir(path)


def move(source: str, destination: str) -> None:
    """Rename a file or folder within one file system. A file replaces a file of that name."""
    old = mounted_path(source)
    new = mounted_path(destination)
    if old is not None and new is not None:
        os.rename(old, new)
        with suppress(OSError):
            os.rename(_checksum_sidecar_path(old), _checksum_sidecar_path(new))
        return
    if (
        old is not None
        or new is not None
        or _resolve_remote(source)[0] is not _resolve_remote(destination)[0]
    ):
        raise OSError(f"cannot move {source} to another file system")
    filesystem, old = _resolve_remote(source)
    filesystem.move(old, _resolve_remote(destination)[1])


def copy(source: str, destination: str) -> None:
    """Copy a file to any file system. Within one store the bytes do not pass through the task."""
    is_remote = mounted_path(source) is None and mounted_path(destination) is None
    if is_remote and not supports_folder_rename(source):
        (filesystem, old), (other, new) = _resolve_remote(source), _resolve_remote(
            destination
        )
        if filesystem is other:
            filesystem.copy_file(old, new)
            return
    with open_file(source) as data, write_atomically(destination) as out:
        shutil.copyfileobj(data, out, COPY_BUFFER_BYTES)


def set_modified_time(location: str, modified_us: int) -> None:
    """Set a modification time, which only mounted file systems allow."""
    if (path := mounted_path(location)) is None:
        raise OSError(f"cannot set the time of {location}")
    os.utime(path, ns=(modified_us * 1000, modified_us * 1000))


def remove_file(location: str, own_folder: str) -> None:
    """Delete a file, if it lies in a folder of this run. One that is already gone is no error."""
    _require_within(location, own_folder)
    with suppress(FileNotFoundError):
        _unlink(location)


def remove_if_empty(location: str, own_folder: str) -> bool:
    """Delete an empty folder, if it lies in a folder of this run, and say whether it is gone."""
    _require_within(location, own_folder)
    if (path := mounted_path(location)) is None:
        if next(list_entries(location), None):
            return False
        delete_temp(location)
        return True
    try:
        os.rmdir(path)
    except OSError as error:
        if error.errno == errno.ENOTEMPTY:
            return False
        if error.errno != errno.ENOENT:
            raise
    return True


def delete_temp(location: str) -> None:
    """Delete a temporary file or folder that the caller has made itself, under a fresh name."""
    if (entry := stat(location)) is None:
        return
    if not entry.is_dir:
        _unlink(location)
    elif (path := mounted_path(location)) is not None:
        shutil.rmtree(path)
    else:
        filesystem, path = _resolve_remote(location)
        filesystem.delete_dir(path)


def _require_within(location: str, own_folder: str) -> None:
    if not is_within(location, own_folder):
        raise NotOwnedError(f"{location} was not made by this run and is left in place")


def _unlink(location: str) -> None:
    if (path := mounted_path(location)) is None:
        filesystem, path = _resolve_remote(location)
        filesystem.delete_file(path)
        return
    with suppress(OSError):
        os.unlink(_checksum_sidecar_path(path))
    os.unlink(path)


def _checksum_sidecar_path(path: str) -> str:
    """Where Hadoop's local file system keeps a file's checksums."""
    return f"{parent_of(path)}/.{name_of(path)}.crc"


def _mounted_entry(name: str, is_dir: bool, status: os.stat_result) -> Entry:
    return Entry(
        name, is_dir, 0 if is_dir else status.st_size, status.st_mtime_ns // 1000
    )


def _remote_entry(location: str, info: arrow_fs.FileInfo) -> Entry:
    """A store tells an object's time in whole seconds when asked, and finer only in listings."""
    modified_us = (info.mtime_ns or 0) // 1000
    if not supports_folder_rename(location):
        modified_us -= modified_us % 1_000_000
    return Entry(info.base_name, not info.is_file, info.size or 0, modified_us)


def _resolve_remote(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Only the scheme and host go through URI parsing, which would decode `%2F` in a path."""
    scheme, authority, path = _REMOTE.fullmatch(location).groups()
    filesystem, base = _connect(f"{OBJECT_STORES.get(scheme, scheme)}://{authority}")
    return filesystem, base.rstrip("/") + path


@cache
def _connect(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    if uri.startswith("s3://"):
        bucket = uri.removeprefix("s3://")
        return _settings.connect(bucket), bucket
    if uri.startswith("hdfs://"):
        return _settings.connect_hdfs(uri.removeprefix("hdfs://")), ""
    return arrow_fs.FileSystem.from_uri(uri)


@cache
def _client(bucket: str) -> s3.Client | None:
    return _settings.client(bucket)

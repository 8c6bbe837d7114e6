"""Manifest-based tables, where one small write atomically replaces the set of visible files.

Data files are stored in their partition folders as usual. Alongside them, `_versions/` contains

- `<id>/files-<n>.parquet`: a version's file list, sharded for parallel reads and writes,
- `<id>/version.json`: its parent and its shards, written once all its files are stored,
- `<id>/expired`: a marker indicating that its files are being removed,
- `current.json`: a copy of `version.json` for the version visible to readers.

A table without `current.json` consists of all its files outside that folder.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecourier.functions import paths
from lakecourier.operators import skew
from lakecourier.runtime import ownership, scratch, tasks
from lakecourier.sources import listing, storage

FOLDER = "_versions"
CURRENT_POINTER_PATH = f"{FOLDER}/current.json"
FILES_PER_SHARD = 50_000

# `origin` identifies the staged file that a data file was copied from.
_FILE_DDL = "path string, length bigint, origin string"
_FILE_SCHEMA = pa.schema(
    {"path": pa.string(), "length": pa.int64(), "origin": pa.string()}
)


class Version(NamedTuple):
    id: str
    parent: str | None
    shards: list[int]


def is_versioned(root: str) -> bool:
    return storage.stat(f"{root}/{CURRENT_POINTER_PATH}") is not None


def current(root: str) -> Version | None:
    return _read_record(f"{root}/{CURRENT_POINTER_PATH}")


def stored(root: str, version_id: str) -> Version | None:
    """Load a version whose files and manifest are fully written, whether or not it is current."""
    return _read_record(f"{root}/{_record_path(version_id)}")


def has_all_shards(root: str, version: Version) -> bool:
    """Return whether every shard referenced by the version record exists."""
    return all(
        storage.stat(f"{root}/{_shard_path(version.id, n)}") for n in version.shards
    )


def load_usable_version(root: str, version_id: str) -> Version:
    """Load a version for reading or rollback, raising if it is missing or expired."""
    version = stored(root, version_id)
    if not version or storage.stat(f"{root}/{_expiry_marker_path(version_id)}"):
        raise FileNotFoundError(f"version {version_id} is gone, or {root} never had it")
    return version


def mark_expired(root: str, version_id: str) -> str:
    """Write the expiry marker that `load_usable_version` checks, and return its path."""
    with storage.write_atomically(f"{root}/{_expiry_marker_path(version_id)}") as out:
        out.write(version_id.encode())
    return _expiry_marker_path(version_id)


def metadata_paths(version_id: str, shards: list[int]) -> list[str]:
    """Return the path of the version record, followed by the paths of its shards."""
    return [
        _record_path(version_id),
        *(_shard_path(version_id, shard) for shard in shards),
    ]


def set_current_version(root: str, version: Version) -> None:
    _write_record(f"{root}/{CURRENT_POINTER_PATH}", version)


def compare_and_set_version(root: str, expected: str | None, version: Version) -> None:
    """Like `set_current_version`, but only if the current version is `expected`. Idempotent."""
    pointer = f"{root}/{CURRENT_POINTER_PATH}"

    def swap_if_expected(content: bytes | None) -> bytes:
        current_id = None if content is None else _decode_version(pointer, content).id
        if current_id not in (expected, version.id):
            raise OSError("someone else has published it meanwhile")
        return _encode_version(version)

    storage.update(pointer, swap_if_expected)


def is_metadata_path() -> Column:
    return paths.first_segment() == FOLDER


def list_current_files(roots: DataFrame) -> DataFrame:
    """List the files visible to readers of each `root`: `path`, `length`, `origin` and `version`.

    The files come from one consistent version, even during a concurrent publish. An unversioned
    table is listed recursively, then rechecked in case its first version was published meanwhile.
    """
    unversioned = _with_current_version(tasks.repartition_for_io(roots, "root")).filter(
        "version IS NULL"
    )
    listed_files = listing.list_files(unversioned.select("root")).filter(
        ~F.col("is_dir")
    )
    versions = scratch.save(
        _with_current_version(tasks.repartition_for_io(roots, "root"))
    )
    unversioned_files = listed_files.filter(~is_metadata_path()).select(
        "root", "path", "length"
    )
    unversioned_files = skew.lookup_join(
        unversioned_files, versions.filter("version IS NULL").drop("shards"), ["root"]
    )
    return skew.union_by_name(list_version_files(versions), unversioned_files)


def list_version_history(roots: DataFrame) -> DataFrame:
    """List each `root`'s current `version` (`age` 0) and its ancestors, with `parent` and `shards`."""
    schema = "age int, version string, parent string, shards array<bigint>"
    return scratch.save(
        tasks.explode_rows(
            tasks.repartition_for_io(roots, "root"), _iter_lineage, ["root"], schema
        )
    )


def list_version_files(versions: DataFrame) -> DataFrame:
    """List the files of each `root`'s `version`, reading its `shards` in parallel."""
    shards = versions.withColumn("shard", F.explode("shards")).drop("shards")
    key_cols = ["root", "version", "shard"]
    return tasks.explode_rows(
        tasks.repartition_for_io(shards, *key_cols), _read_shard, key_cols, _FILE_DDL
    ).drop("shard")


def iter_file_locations(root: str, version: Version) -> Iterator[str]:
    for shard in version.shards:
        yield from (
            f"{root}/{path}" for path, *_ in _read_shard(root, version.id, shard)
        )


def write_manifests(versions: DataFrame, files: DataFrame) -> DataFrame:
    """Write a manifest of each `root`'s `files`, using its `version` and `parent`.

    The manifest is not yet visible to readers. Returns `root` and `error`.
    """
    shard_counts = files.groupBy("root").agg(
        F.expr(f"count(*) DIV {FILES_PER_SHARD} + 1 AS n_shards")
    )
    versions = versions.select("root", "version", "parent")
    sharded_files = skew.lookup_join(
        files.drop("version"), versions.join(shard_counts, "root"), ["root"]
    ).selectExpr(
        "root",
        "version",
        "pmod(xxhash64(path), n_shards) AS shard",
        *_FILE_SCHEMA.names,
    )
    shards = tasks.map_rows(
        tasks.repartition_for_io(sharded_files, "root", "shard").sortWithinPartitions(
            "root", "shard", "path"
        ),
        _write_shards,
        StructType.fromDDL("root string, shard bigint, error string"),
    )
    shards = shards.groupBy("root").agg(
        F.expr("sort_array(collect_list(shard)) AS shards"),
        F.expr("min(error) AS error"),
    )
    finalized = tasks.extend_rows(
        tasks.repartition_for_io(versions.join(shards, "root", "left"), "root"),
        _finalize_manifest,
        ["root", "version", "parent", "shards", "error"],
        "written array<string>, error string",
    )
    finalized = scratch.save(finalized)
    ownership.record(finalized.selectExpr("explode(written) AS location"))
    return finalized.select("root", "error")


def _with_current_version(roots: DataFrame) -> DataFrame:
    return tasks.extend_rows(
        roots,
        _get_current_version_row,
        ["root"],
        "version string, shards array<bigint>",
    )


def _get_current_version_row(root: str) -> tuple:
    return (version.id, version.shards) if (version := current(root)) else (None, None)


def _iter_lineage(root: str) -> Iterator[tuple]:
    version, seen_ids = current(root), set()
    while version and version.id not in seen_ids:
        yield len(seen_ids), *version
        seen_ids.add(version.id)
        version = version.parent and stored(root, version.parent)


def _record_path(version_id: str) -> str:
    return f"{FOLDER}/{version_id}/version.json"


def _expiry_marker_path(version_id: str) -> str:
    return f"{FOLDER}/{version_id}/expired"


def _shard_path(version_id: str, shard: int) -> str:
    return f"{FOLDER}/{version_id}/files-{shard}.parquet"


def _read_record(location: str) -> Version | None:
    if storage.stat(location) is None:
        return None
    with storage.open_file(location) as source:
        return _decode_version(location, source.read())


def _encode_version(version: Version) -> bytes:
    return json.dumps(version._asdict()).encode()


def _decode_version(location: str, content: bytes) -> Version:
    try:
        return Version(**json.loads(content))
    except (ValueError, TypeError):
        raise OSError(f"{location} is damaged") from None


def _write_record(location: str, version: Version) -> None:
    with storage.write_atomically(location) as out:
        out.write(_encode_version(version))


def _read_shard(root: str, version_id: str, shard: int) -> Iterator[tuple]:
    with storage.open_file(f"{root}/{_shard_path(version_id, shard)}") as source:
        files = pq.ParquetFile(pa.BufferReader(source.read())).read(use_threads=False)
    return zip(*(column.to_pylist() for column in files.columns))


def _write_shards(files: Iterator[tuple]) -> Iterator[tuple]:
    for (root, version_id, shard), rows in groupby(files, itemgetter(0, 1, 2)):
        table = pa.table(
            [list(column) for column in zip(*rows)][3:], schema=_FILE_SCHEMA
        )
        # Shards are read in full and values rarely repeat, so skip statistics and dictionary encoding.
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer, use_dictionary=False, write_statistics=False)
        try:
            with storage.write_atomically(
                f"{root}/{_shard_path(version_id, shard)}"
            ) as out:
                out.write(buffer.getvalue().to_pybytes())
            yield root, shard, None
        except OSError as error:
            yield root, shard, f"{root}: {error}"


def _finalize_manifest(
    root: str,
    version_id: str,
    parent: str | None,
    shards: list[int] | None,
    error: str | None,
) -> tuple:
    if error:
        return [], error
    version = Version(version_id, parent, shards or [])
    written_paths = metadata_paths(version_id, version.shards)
    try:
        _write_record(f"{root}/{written_paths[0]}", version)
    except OSError as write_error:
        return [], f"{root}: {write_error}"
    return [f"{root}/{path}" for path in written_paths], None

"""Test table version expiry and row-level diffs between retained versions."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from lakecourier import cli
from lakecourier.operators import expiring, staging, versions
from lakecourier.reports import releases
from lakecourier.runtime import ownership
from lakecourier.sources import listing, manifests, storage
from lakecourier.sources.manifests import Version
from tests.support import to_multiset, make_tree, roots

SCHEMA = StructType().add("id", "long").add("k", "string")


def write_version(
    root, version_id: str, parent: str | None, ids_by_file: dict[str, list]
) -> Version:
    """Write one Parquet file of IDs per name, and a manifest with one shard per file."""
    entries = []
    for shard, (name, ids) in enumerate(ids_by_file.items()):
        (file := root / f"{name}.parquet").parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table({"id": pa.array(ids, pa.int64())}), file)
        entries.append(
            (str(root), version_id, shard, f"{name}.parquet", file.stat().st_size, None)
        )
    shards = [shard for _, shard, _ in manifests._write_shards(iter(entries))]
    manifests._finalize_manifest(str(root), version_id, parent, shards, None)
    return Version(version_id, parent, shards)


def release_versions(root, *snapshots: dict[str, list]) -> None:
    """Release the given snapshots in order as versions v1, v2 and so on."""
    for i, ids_by_file in enumerate(snapshots):
        manifests.set_current_version(
            str(root),
            write_version(root, f"v{i + 1}", f"v{i}" if i else None, ids_by_file),
        )


def list_data_files(root) -> set[str]:
    return {f"{file.parent.name}/{file.stem}" for file in root.glob("k=*/*")}


def test_expiry_removes_only_files_exclusive_to_expired_versions(spark, own, with_loss):
    table, unexpired_table = own / "t", own / "young"
    a, b, c, d, e = ({f"k=1/{name}": [i]} for i, name in enumerate("abcde"))
    release_versions(table, a | b, b | c | d, a | d, e)
    release_versions(unexpired_table, a, b)
    write_version(table, "prepared", "v4", e | {"k=2/new": [9]})
    make_tree(own, {"t/k=1/theirs": b"x", "plain/k=1/f": b"y"})
    expired_bytes = sum((table / f"k=1/{name}.parquet").stat().st_size for name in "bc")

    report_df = expiring.expire_versions(
        roots(spark, table, unexpired_table, own / "plain"), keep=1
    )
    assert report_df.collect() == [(f"file:{table}", 2, 2, expired_bytes, None, None)]
    assert list_data_files(table) == {
        "k=1/a",
        "k=1/d",
        "k=1/e",
        "k=2/new",
        "k=1/theirs",
    }
    assert list_data_files(unexpired_table) == {*a, *b}
    assert {file.parent.name for file in table.glob("_versions/*/*")} == {
        "v3",
        "v4",
        "prepared",
    }
    versions.roll_back(roots(spark, table))
    assert sorted(staging.read_table(spark, str(table), SCHEMA).collect()) == [
        (0, "1"),
        (3, "1"),
    ]


def test_expiry_reads_ownership_ledger_once(spark, store, monkeypatch):
    table = store.keys / "area/t"
    roots_df = listing.create_roots_df(spark, f"{store.location}/area/t")
    release_versions(table, {"k=1/a": [1]}, {"k=1/b": [2]})
    mark_calls, original_mark = [], ownership.mark
    monkeypatch.setattr(
        ownership,
        "mark",
        lambda entries: mark_calls.append(entries) or original_mark(entries),
    )
    assert (
        expiring.expire_versions(roots_df, 0).first().n_files == 1
        and len(mark_calls) == 1
    )
    assert list_data_files(table) == {"k=1/b"} and not store.objects(
        "area/t/_versions/v1"
    )
    backup_objects = store.objects(f"area/{storage.REPLACED_FOLDER}")
    backup_names = {path.rpartition("/")[2] for path in backup_objects}
    assert backup_names == {
        "a.parquet",
        "version.json",
        "files-0.parquet",
    }, "the run made only the mark"


def test_interrupted_expiry_blocks_rollback_and_completes_on_rerun(spark, store):
    table = store.keys / "area/t"
    roots_df = listing.create_roots_df(spark, f"{store.location}/area/t")
    release_versions(table, {"k=1/a": [1], "k=1/stuck": [2]}, {"k=1/c": [3]})
    store.fail(put="stuck")
    partial_result = expiring.expire_versions(roots_df, 0, "record").first()
    assert partial_result.n_files == 1 and "stuck" in partial_result.error
    assert "is gone" in versions.roll_back(roots_df, "record").first().error

    store.fail()
    assert (
        cli.main(["expire-versions", f"--target={store.location}/area", "--keep=0"])
        == 0
    )
    assert list_data_files(table) == {"k=1/c"} and not store.objects(
        "area/t/_versions/v1"
    )
    backup_objects = store.objects(f"area/{storage.REPLACED_FOLDER}")
    assert {"a.parquet", "stuck.parquet"} <= {
        path.rpartition("/")[2] for path in backup_objects
    }


def test_current_version_cannot_be_expired(spark, own):
    with pytest.raises(ValueError):
        expiring.expire_versions(roots(spark, own), keep=-1)


def test_row_diff_returns_net_changes_and_skips_unchanged_files(spark, tmp_path):
    unchanged_files = {"k=007/same": [1]}
    old_files = {"k=007/old": [2, 3, 3, 3, None, 4]}
    new_files = {"k=007/new": [2, 3, None, None], "k=b/f": [4]}
    release_versions(
        tmp_path,
        unchanged_files | old_files,
        unchanged_files | {"k=b/between": [8]},
        unchanged_files | new_files,
    )
    # Corrupt the unchanged file so that the test fails if the diff reads it.
    (tmp_path / "k=007/same.parquet").write_bytes(b"not Parquet")

    assert to_multiset(
        releases.diff_version_rows(spark, str(tmp_path), SCHEMA, "v1")
    ) == Counter(
        [
            (3, "007", "removed", 2),
            (None, "007", "added", 1),
            (4, "007", "removed", 1),
            (4, "b", "added", 1),
        ]
    )
    assert releases.diff_version_rows(
        spark, str(tmp_path), SCHEMA, "v2", "v2"
    ).isEmpty()
    with pytest.raises(FileNotFoundError):
        releases.diff_version_rows(spark, str(tmp_path), SCHEMA, "v0")

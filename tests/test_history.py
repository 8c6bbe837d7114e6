"""Test concurrent version commits, release history and time travel reads."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from lakecourier import cli
from lakecourier.operators import staging, versions
from lakecourier.reports import releases
from lakecourier.sources import listing, manifests, s3, storage
from lakecourier.sources.manifests import Version
from tests.support import to_multiset, roots


@pytest.mark.parametrize("parent", [None, "base"])
def test_compare_and_set_fails_on_concurrent_commit(store, monkeypatch, parent):
    root = f"{store.location}/t"
    concurrent_version = Version("theirs", parent, [])
    original_put = s3.Client.put
    if parent:
        manifests.set_current_version(root, Version(parent, None, []))

    def put_after_concurrent_commit(*args, **kwargs):
        monkeypatch.setattr(s3.Client, "put", original_put)
        manifests.compare_and_set_version(root, parent, concurrent_version)
        return original_put(*args, **kwargs)

    monkeypatch.setattr(s3.Client, "put", put_after_concurrent_commit)
    with pytest.raises(OSError, match="someone else"):
        manifests.compare_and_set_version(root, parent, Version("ours", parent, []))
    manifests.compare_and_set_version(root, parent, concurrent_version)
    assert manifests.current(root) == concurrent_version and len(
        store.log("put")
    ) == 1 + bool(parent)


def test_concurrent_updates_to_mounted_file_are_serialized(tmp_path):
    def append_byte(content: bytes | None) -> bytes:
        time.sleep(0.01)
        return (content or b"") + b"1"

    with ThreadPoolExecutor(8) as pool:
        list(
            pool.map(storage.update, [f"file:{tmp_path}/new/f"] * 8, [append_byte] * 8)
        )
    assert (tmp_path / "new/f").read_bytes() == b"1" * 8


def release_manually(root, version_id: str, parent: str | None, ids: list[int]) -> None:
    """Write and commit a version with one data file and one manifest shard per ID."""
    entries = []
    for shard, row_id in enumerate(ids):
        (file := root / f"k={row_id}/f.parquet").parent.mkdir(
            parents=True, exist_ok=True
        )
        pq.write_table(pa.table({"id": [row_id]}), file)
        file_metadata = f"k={row_id}/f.parquet", file.stat().st_size, None
        entries.append((str(root), version_id, shard, *file_metadata))
    shards = [shard for _, shard, _ in manifests._write_shards(iter(entries))]
    manifests._finalize_manifest(str(root), version_id, parent, shards, None)
    manifests.compare_and_set_version(
        str(root), parent, Version(version_id, parent, shards)
    )


def test_stale_rollback_does_not_revert_newer_release(tmp_path):
    for version_id, parent in ("a", None), ("b", "a"), ("c", "b"):
        release_manually(tmp_path, version_id, parent, [])
    assert "someone else" in versions._restore_version(str(tmp_path), "b", "a", None)[0]
    assert manifests.current(str(tmp_path)).id == "c"


def test_release_history_and_time_travel(spark, tmp_path):
    root = tmp_path / "t"
    schema = StructType.fromDDL("id bigint, k string")
    for release in ("a", None, [1, 2]), ("b", "a", [2, 3, 4]), ("c", "b", []):
        release_manually(root, *release)
    (root / "k=1/f.parquet").write_bytes(b"cut")
    history_df = releases.get_release_history(
        roots(spark, root, tmp_path / "unversioned")
    )
    assert to_multiset(
        history_df, "age", "version", "n_files", "n_added", "n_removed", "n_lost"
    ) == {
        (0, "c", 0, 0, 3, 0): 1,
        (1, "b", 3, 2, 1, 0): 1,
        (2, "a", 2, 2, 0, 1): 1,
    }
    snapshot_df = staging.read_table(spark, str(root), schema, version_id="b")
    assert to_multiset(snapshot_df) == {(2, "2"): 1, (3, "3"): 1, (4, "4"): 1}
    with pytest.raises(FileNotFoundError):
        staging.read_table(spark, str(root), schema, version_id="unknown")


def test_cli_writes_release_history(spark, tmp_path):
    release_manually(table := tmp_path / "area/t", "v1", None, [1, 2])
    release_manually(table, "v2", "v1", [2, 3])
    assert (
        cli.main(
            ["release-history", f"--target={tmp_path}/area", f"--output={tmp_path}/o"]
        )
        == 0
    )
    output_rows = to_multiset(spark.read.parquet(f"{tmp_path}/o").drop("table"))
    assert output_rows.total() == 2 and output_rows == to_multiset(
        releases.get_release_history(roots(spark, table))
    )


def test_history_lists_each_table_once_and_detects_lost_files(spark, store):
    release_manually(store.keys / "t", "v1", None, [1, 2, 3])
    release_manually(store.keys / "t", "v2", "v1", [3, 4])
    (store.keys / "t/k=1/f.parquet").write_bytes(b"cut")
    history_df = releases.get_release_history(
        listing.create_roots_df(spark, f"{store.location}/t")
    )
    counts = to_multiset(
        history_df, "version", "n_files", "n_added", "n_removed", "n_lost"
    )
    assert counts == {("v2", 2, 1, 2, 0): 1, ("v1", 3, 3, 0, 1): 1}
    assert {page["name"] for page in store.log("list")} == {"t/"}

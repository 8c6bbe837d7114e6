"""Test cold partition offloading and cleanup based on a persisted record of written files."""

from __future__ import annotations

import hashlib
from datetime import UTC, datetime

import pytest

from lakecourier.jobs import housekeeping, offload
from lakecourier.operators import downloading
from lakecourier.runtime import scratch, tasks
from tests.support import (
    to_multiset,
    make_tree,
    read_tar,
    read_tree,
    roots,
    set_mtime,
    write_owned_files,
)

CUTOFF = datetime.fromtimestamp(100, UTC)
TAR = "19700101000140.tar"


def run_offload(spark, store, base) -> dict[str, str]:
    settings = tasks.create_config_df(
        spark, "root string, bucket_name string", [("t", store.name)]
    )
    config_dfs = settings, store.bucket.as_table(spark)
    report = offload.offload_cold_partitions(
        f"{base}/area", CUTOFF, *config_dfs, f"{base}/record", store, CUTOFF
    )
    return {
        f"{row.table}/{row.partition_name}": row.outcome for row in report.collect()
    }


def test_offload_deletes_files_only_from_verified_partitions(
    spark, store, tmp_path, with_loss
):
    cold_files = {"t/k=cold/a": b"a", "t/k=cold/s/.b": b""}
    other_paths = [
        "t/k=cold/x.tar",
        "t/k=warm/a",
        "t/k=bad/a",
        "t/k=denied/a",
        "t/plain/a",
        "u/k=1/a",
    ]
    retained_files = dict.fromkeys([*other_paths, "t/k=tars/x.tar"], b"1")
    lake_root = write_owned_files(
        spark, tmp_path / "area", cold_files | retained_files, modified_s=99
    )
    set_mtime(lake_root / "t/k=warm/a", 100)
    set_mtime(
        make_tree(lake_root, unowned_files := {"t/k=theirs/a": b"2"}) / "t/k=theirs/a",
        1,
    )
    store.fail(alter_silently="k=bad", put="k=denied")
    assert run_offload(spark, store, tmp_path) == {
        "t/k=cold": "offloaded",
        "t/k=warm": "kept",
        "t/k=tars": "kept",
        "t/k=bad": "corrupt",
        "t/k=denied": "undelivered",
        "u/k=1": "undelivered",
        "t/k=theirs": "copied",
    }
    assert read_tree(lake_root) == retained_files | unowned_files | {"t/k=cold/s": None}
    stored_tar = store.objects()[f"t~k=cold~{TAR}"]
    assert read_tar(stored_tar) == [("a", b"a"), ("s/.b", b"")]
    record_df = offload.read_offload_record(spark, f"{tmp_path}/record")
    assert to_multiset(record_df, "partition_name") == {
        ("k=cold",): 2,
        ("k=theirs",): 1,
    }
    assert (f"t~k=cold~{TAR}", hashlib.md5(stored_tar).hexdigest()) in to_multiset(
        record_df, *record_df.columns[-2:]
    )


def test_offload_retains_concurrently_modified_file_and_never_overwrites_object(
    spark, store, own, monkeypatch
):
    lake_root = write_owned_files(
        spark, own / "area", {"t/k=1/a": b"a", "t/k=1/b": b"b"}, modified_s=1
    )
    original_compare = downloading.compare_with_sources

    def rewrite_and_compare(*args):
        set_mtime(make_tree(lake_root, {"t/k=1/b": b"B"}) / "t/k=1/b", 2)
        return original_compare(*args)

    monkeypatch.setattr(downloading, "compare_with_sources", rewrite_and_compare)
    assert run_offload(spark, store, own) == {"t/k=1": "copied"}
    assert run_offload(spark, store, own) == {"t/k=1": "undelivered"}
    assert read_tree(lake_root) == {"t/k=1/b": b"B"} and len(store.log("put")) == 1


OWNED_FILES = {"k=1/.a": b"", "k=2/s/b": b"b", "k=3/c": b"c", "d.tar/x": b"x"}
UNOWNED_ENTRIES = {"k=3/c": b"C", "k=1/theirs": b"t", "empty": None}


def test_cleanup_deletes_only_unchanged_recorded_files(spark, tmp_path, with_loss):
    root = write_owned_files(spark, tmp_path / "t", OWNED_FILES)
    record_path = f"{tmp_path}/record"
    housekeeping.record_written_files(roots(spark, root), record_path)
    make_tree(root, UNOWNED_ENTRIES)
    retained = {("k=3/c", "changed"), ("k=1/theirs", "foreign"), ("d.tar/x", "spared")}
    for deleted in ({("k=1/.a", "deleted"), ("k=2/s/b", "deleted")}, set()):
        report = housekeeping.delete_recorded_files(roots(spark, root), record_path)
        assert set(to_multiset(report, "path", "outcome")) == retained | deleted
        assert read_tree(root) == UNOWNED_ENTRIES | {"d.tar/x": b"x"}
    with pytest.raises(ValueError, match="outside"):
        housekeeping.delete_recorded_files(roots(spark, tmp_path), record_path)


def test_later_application_verifies_recorded_files_without_deleting(
    spark, tmp_path, monkeypatch
):
    root = write_owned_files(spark, tmp_path / "t", OWNED_FILES)
    record_path = f"{tmp_path}/record"
    housekeeping.record_written_files(roots(spark, root), record_path)
    monkeypatch.setattr(scratch, "_run_folders", {})
    report = housekeeping.delete_recorded_files(roots(spark, root), record_path)
    assert (
        to_multiset(report, "outcome") == {("left",): 3, ("spared",): 1}
        and read_tree(root) == OWNED_FILES
    )

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from lakecourier.runtime import tasks
from lakecourier.sources import file_tree, listing
from tests.support import to_multiset, make_tree, read_tree, roots, set_mtime

TREE = {
    "k=a%2Fb/sub dir/é.txt": b"123",
    "k=a%2Fb/_meta": b"",
    "k=2/.hidden": b"1",
    "k=2/a/b/c/deep": b"12",
    "empty": None,
    "m=1.txt": b"",
}


@pytest.mark.parametrize("budget", [1, 45, listing.WALK_BUDGET])
def test_each_entry_is_listed_once_regardless_of_pass_count(spark, tmp_path, budget):
    root = make_tree(tmp_path / "t", {**TREE, "k=2/..hidden.crc": b"sum"})
    entries_df = listing.list_files(roots(spark, root, tmp_path / "missing"), budget)
    assert to_multiset(entries_df, "root", "path", "is_dir", "length") == {
        (
            f"file:{root}",
            str(p.relative_to(root)),
            p.is_dir(),
            p.stat().st_size * p.is_file(),
        ): 1
        for p in root.rglob("*")
        if p.suffix != ".crc"
    }


def test_walk_distinguishes_missing_from_empty_folders(spark, tmp_path):
    entries_df = listing.walk(
        roots(spark, make_tree(tmp_path / "t", {}), tmp_path / "missing")
    )
    assert to_multiset(entries_df, "path", "is_dir") == {("", True): 1, ("", None): 1}


def test_unreadable_folder_raises_instead_of_returning_partial_listing(spark, tmp_path):
    (tmp_path / "loop").symlink_to(tmp_path / "loop")
    with pytest.raises(Exception, match="symbolic links"):
        listing.list_files(roots(spark, tmp_path))


def test_list_partitions_returns_direct_child_folders(spark, tmp_path):
    make_tree(tmp_path, TREE)
    for mtime, name in enumerate(["k=a%2Fb", "k=2", "empty"]):
        set_mtime(tmp_path / name, mtime)
    partitions_df = listing.list_partitions(roots(spark, tmp_path))
    assert set(
        to_multiset(partitions_df, "partition_name", "is_hive", "modified_at")
    ) == {
        ("k=a%2Fb", True, datetime.fromtimestamp(0, UTC)),
        ("k=2", True, datetime.fromtimestamp(1, UTC)),
        ("empty", False, datetime.fromtimestamp(2, UTC)),
    }


def test_list_tables_excludes_internal_folders(spark, tmp_path):
    make_tree(
        tmp_path, {"t": None, ".t": None, ".lakecourier-replaced": None, "file": b""}
    )
    assert set(to_multiset(listing.list_tables(spark, str(tmp_path)), "table")) == {
        ("t",),
        (".t",),
    }


def test_write_files_sets_file_and_folder_mtimes(spark, tmp_path):
    rows = [("d", True, None, 5), ("d/f", False, b"1", 6), ("d/empty", False, None, 7)]
    entries_df = tasks.create_config_df(
        spark,
        "location string, is_dir boolean, content binary, modified_at timestamp",
        [
            (f"file:{tmp_path}/{path}", *rest, mtime * 10**6)
            for path, *rest, mtime in rows
        ],
    )
    file_tree.write_files(entries_df)
    assert read_tree(tmp_path) == {"d/f": b"1", "d/empty": b""}
    assert [(tmp_path / path).stat().st_mtime for path, *_ in rows] == [5, 6, 7]

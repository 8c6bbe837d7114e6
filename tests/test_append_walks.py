"""Tests that appending lists individual files only for partitions that cannot be renamed."""

from __future__ import annotations

from collections import Counter

import pytest

from lakecourier.operators import publishing
from lakecourier.runtime import tasks
from lakecourier.sources import listing
from tests.support import to_multiset, make_tree, read_tree


@pytest.fixture
def walked(monkeypatch) -> set[str]:
    """Record the path of every file listed by `listing.walk`."""
    listed_paths, original_walk = set(), listing.walk

    def spy_walk(*args, **kwargs):
        entries_df = original_walk(*args, **kwargs)
        listed_paths.update(
            row.path for row in entries_df.filter("NOT is_dir").collect()
        )
        return entries_df

    monkeypatch.setattr(listing, "walk", spy_walk)
    return listed_paths


def append(spark, base_dir, *staging_dirs: str):
    rows = [(f"file:{base_dir}/{name}", f"file:{base_dir}/t") for name in staging_dirs]
    return publishing.append_partitions(
        tasks.create_config_df(spark, "root string, target_root string", rows)
    )


def read_files(folder) -> dict[str, bytes]:
    return {
        path: content
        for path, content in read_tree(folder).items()
        if content is not None
    }


def test_lists_only_partitions_that_require_merging(
    spark, own, walked, with_or_without_loss
):
    data_files = {
        "k=new/a": b"1",
        "k=new/d.tar/b": b"2",
        "k=old/c": b"3",
        "k=packed/d": b"4",
    }
    make_tree(own / "s", data_files | {"k=packed/deep/e.tar": b"5", "loose/f": b"6"})
    make_tree(own / "t", {"k=old/g": b"7"})
    result_df = append(spark, own, "s")
    assert walked == {"k=old/c", "k=packed/d", "k=packed/deep/e.tar"}
    assert to_multiset(
        result_df.filter("startswith(path, 'k=new')"), "path"
    ) == Counter([("k=new",)])
    assert read_files(own / "t") == data_files | {"k=old/g": b"7"}
    assert read_files(own / "s") == {"k=packed/deep/e.tar": b"5", "loose/f": b"6"}


def test_renames_partition_that_exceeds_walk_budget(spark, own, walked, monkeypatch):
    monkeypatch.setattr(listing, "WALK_BUDGET", listing.FOLDER_LISTING_COST + 5)
    data_files = {
        f"k={name}/d={n}/f": b"x" for name in ("plain", "packed") for n in range(9)
    }
    make_tree(own / "s", data_files | {"k=packed/d=4/a.tar": b"tar", "k=small/f": b"y"})
    result_df = append(spark, own, "s")
    assert walked == {*data_files, "k=packed/d=4/a.tar"}
    assert to_multiset(
        result_df.filter("startswith(path, 'k=plain')"), "path"
    ) == Counter([("k=plain",)])
    assert read_files(own / "t") == data_files | {"k=small/f": b"y"}
    assert read_files(own / "s") == {"k=packed/d=4/a.tar": b"tar"}


def test_merges_same_new_partition_from_two_staging_dirs(spark, own, walked):
    make_tree(own, {"s1/k=1/f": b"1", "s1/k=1/g": b"2", "s2/k=1/f": b"3"})
    append(spark, own, "s1", "s2")
    assert walked == {"k=1/f"}
    assert sorted(read_files(own / "t").values()) == [b"1", b"2", b"3"]

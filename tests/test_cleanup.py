from __future__ import annotations

import pytest

from lakecourier.operators import cleanup
from lakecourier.plans import cleanup as plans
from lakecourier.runtime import scratch
from lakecourier.sources import listing
from tests.support import to_multiset, make_tree, read_tree, roots

TOP_LEVEL_TARS = {"a.tar": b"1", "kept.tar/f": b"2", "kept.tar/empty": None}
NESTED_TARS = {"k=1/s/b.tar": b"3"}
OTHER_ENTRIES = {
    "k=1/s/f": b"4",
    "k=1/d.tar/x": b"5",
    "k=2/e/e": None,
    "copy.TAR": b"",
    "_SUCCESS": b"",
}
STAGING = TOP_LEVEL_TARS | NESTED_TARS | OTHER_ENTRIES


@pytest.mark.parametrize("keep_nested", [False, True])
def test_prune_matches_plan_and_is_idempotent(spark, own, keep_nested):
    root = make_tree(own / "t", STAGING)
    sibling_root = make_tree(own / "t2", OTHER_ENTRIES)
    roots_df = roots(spark, root, own / "missing")
    planned_paths = to_multiset(
        plans.find_prunable_entries(listing.walk(roots_df), keep_nested), "path"
    )
    assert (
        to_multiset(
            cleanup.prune_staging(roots_df, keep_nested).filter("is_deleted"), "path"
        )
        == planned_paths
    )
    assert read_tree(root) == TOP_LEVEL_TARS | (NESTED_TARS if keep_nested else {})
    assert read_tree(sibling_root) == OTHER_ENTRIES
    assert cleanup.prune_staging(roots_df, keep_nested).filter("is_deleted").isEmpty()


def test_prune_preserves_file_created_after_listing(spark, own):
    entries_df = listing.walk(roots(spark, make_tree(own, {"k=1/old": b""})))
    make_tree(own, {"k=1/new": b""})
    cleanup.prune_from_listing(entries_df)
    assert read_tree(own) == {"k=1/new": b""}


def test_drop_datasets_deletes_roots_and_ignores_missing(spark, own):
    make_tree(own / "t*", STAGING)
    make_tree(own / "t2", {"f": b""})
    roots_df = roots(spark, own / "t*", own / "missing")
    results_df = cleanup.drop_datasets(roots_df)
    assert set(to_multiset(results_df, "root", "is_deleted")) == {
        (f"file:{own}/t*", True)
    }
    assert read_tree(own) == {"t2/f": b""}
    assert cleanup.drop_datasets(roots_df).isEmpty()


@pytest.mark.parametrize("remove", [cleanup.prune_staging, cleanup.drop_datasets])
def test_unowned_paths_are_reported_and_not_deleted(spark, own, tmp_path, remove):
    make_tree(tmp_path, STAGING)
    make_tree(own / "t", OTHER_ENTRIES)
    with pytest.raises(scratch.StepFailed, match="not made by this run"):
        remove(roots(spark, tmp_path, own / "t"))
    assert read_tree(tmp_path) == STAGING
    assert not list(own.glob("t/*"))


def test_prune_deletes_symlink_without_following_it(spark, own, tmp_path):
    make_tree(tmp_path, {"f": b"1"})
    (own / "link").symlink_to(tmp_path)
    cleanup.prune_staging(roots(spark, own))
    assert (read_tree(own), read_tree(tmp_path)) == ({}, {"f": b"1"})


def test_scratch_deletion_is_limited_to_run_folder(spark, own, tmp_path):
    make_tree(tmp_path, unowned_files := {"d/f": b"1"})
    make_tree(own, STAGING)
    for link in ("link", "k=1/link", "k=1/s/link"):
        (own / link).symlink_to(tmp_path)
    cleanup.delete_scratch_folder(spark, f"file:{own}")
    with pytest.raises(PermissionError):
        cleanup.delete_scratch_folder(spark, f"file:{tmp_path}")
    assert not own.exists() and read_tree(tmp_path) == unowned_files

from __future__ import annotations

from collections import Counter
from contextlib import suppress

import pytest

from lakecourier.operators import publishing, staging, swapping
from lakecourier.runtime import scratch, tasks
from lakecourier.sources import listing, storage
from tests.support import to_multiset, local, make_tree, make_root_pairs_df, read_tree

STAGED = {"date=2025-10-25": None, "country=FR": None, "non_partition_file.txt": b""}
PEOPLE_SCHEMA = "id int, name string, age int"


def publish(spark, base, mode="append", **options):
    return publishing.publish_table(
        spark, f"{base}/staging", f"{base}/target", mode, **options
    )


@pytest.mark.parametrize("mode", ["append", "overwrite", "replace"])
def test_publishes_only_partition_folders_to_new_target(spark, own, mode):
    make_tree(own / "staging", STAGED | {"m=1.txt": b"", "plain/k=1/f": b""})
    publish(spark, own, mode)
    assert read_tree(own / "target") == {"date=2025-10-25": None, "country=FR": None}
    assert set(read_tree(own / "staging")) == {
        "non_partition_file.txt",
        "m=1.txt",
        "plain/k=1/f",
    }


def test_append_merges_and_keeps_both_files_on_name_collision(
    spark, own, with_or_without_loss
):
    long_name = "é" * 125 + ".csv"
    make_tree(
        own / "target", {"k=1/a.csv": b"old", f"k=1/{long_name}": b"old", "k=0/f": b"0"}
    )
    staged = {
        "k=1/a.csv": b"new",
        f"k=1/{long_name}": b"new",
        "k=1/s/b": b"b",
        "k=1/e": None,
    }
    make_tree(own / "staging", staged)
    publish(spark, own)
    target = read_tree(own / "target")
    assert target.pop("k=1/a.csv") == target.pop(f"k=1/{long_name}") == b"old"
    assert (target.pop("k=0/f"), target.pop("k=1/s/b"), target.pop("k=1/e")) == (
        b"0",
        b"b",
        None,
    )
    assert [(path[-4:], content) for path, content in target.items()] == [
        (".csv", b"new")
    ] * 2
    assert read_tree(own / "staging") == {}


@pytest.mark.parametrize("mode", ["append", "overwrite", "replace"])
def test_tars_stay_in_staging(spark, own, mode, with_or_without_loss):
    tars = {"k=1/a.tar": b"t", "k=1/s/b.tar": b"t"}
    data_files = {"k=1/s/f": b"f", "k=1/d.tar/x": b"x", "k=1/a.TAR": b"y"}
    make_tree(own / "staging", tars | data_files)
    publish(spark, own, mode)
    assert (read_tree(own / "staging"), read_tree(own / "target")) == (tars, data_files)


def test_append_to_shared_target_preserves_all_files(spark, own, with_or_without_loss):
    folders = [make_tree(own / f"s{n}", {"k=1/part": bytes([n])}) for n in range(8)]
    publishing.append_partitions(
        make_root_pairs_df(spark, *((folder, own / "target") for folder in folders))
    )
    assert sorted(read_tree(own / "target").values()) == [bytes([n]) for n in range(8)]


def test_failed_move_raises_and_rerun_completes_publish(spark, own, tmp_path):
    make_tree(own / "staging", {"k=1/s/a": b"a", "k=1/b": b"b"})
    make_tree(own / "target", {"k=1/s": b"a file in the way"})
    with pytest.raises(scratch.StepFailed, match="k=1/s"):
        publish(spark, own)
    assert read_tree(own / "staging") == {"k=1/s/a": b"a"}
    (own / "target/k=1/s").rename(own / "target/k=1/t")
    publish(spark, own)
    assert set(read_tree(own / "target")) == {"k=1/s/a", "k=1/b", "k=1/t"}


def test_append_from_listing_is_idempotent(spark, own):
    """Tasks retried after executor loss replay the same listing."""
    make_tree(
        own / "staging",
        {"k=1/a": b"new", "k=1/b": b"b", "k=1/x.tar": b"", "k=2/c": b"c"},
    )
    make_tree(own / "target", {"k=1/c": b"old"})
    entries = listing.walk(make_root_pairs_df(spark, (own / "staging", own / "target")))
    publishing.append_from_listing(entries)
    after_first_run = read_tree(own)
    publishing.append_from_listing(entries)
    assert read_tree(own) == after_first_run


def test_overwrite_replaces_whole_tables_and_rejects_empty_staging(spark, own):
    old_tree = {"old_data": None, "k=0/f": b"old", "k=1/f": b"old"}
    for table in ("a", "b", "c"):
        make_tree(own / "target" / table, old_tree)
    make_tree(own / "staging", {"a/k=1/g": b"new", "b/plain/f": b""})
    root_pairs = [(own / "staging" / table, own / "target" / table) for table in "abc"]
    report = publishing.overwrite_tables(make_root_pairs_df(spark, *root_pairs))
    assert {row.root[-1]: row.status for row in report.collect()} == {
        "a": "replaced",
        "b": "refused",
        "c": "refused",
    }
    assert [read_tree(target) for _, target in root_pairs] == [
        {"k=1/g": b"new"},
        old_tree,
        old_tree,
    ]
    assert sorted(path.name for path in (own / "target").iterdir()) == ["a", "b", "c"]


def test_overwrite_from_empty_staging_requires_allow_empty(spark, own):
    make_tree(own / "target", {"k=1/f": b"old"})
    with pytest.raises(FileNotFoundError):
        publish(spark, own, "overwrite")
    make_tree(own / "staging", {"_SUCCESS": b""})
    with pytest.raises(ValueError, match="nothing is staged"):
        publish(spark, own, "overwrite")
    assert read_tree(own / "target") == {"k=1/f": b"old"}
    publish(spark, own, "overwrite", allow_empty=True)
    assert read_tree(own) == {"staging/_SUCCESS": b"", "target": None}


@pytest.mark.parametrize("mode", ["overwrite", "replace"])
def test_republish_with_only_leftover_tars_preserves_target(spark, own, mode):
    make_tree(own / "staging", {"k=1/f": b"1", "k=1/a.tar": b"t"})
    publish(spark, own, mode)
    with suppress(ValueError):
        publish(spark, own, mode)
    assert read_tree(own / "target") == {"k=1/f": b"1"}


def test_interrupted_overwrite_resumes_with_all_partitions(spark, own):
    make_tree(
        own / "staging",
        {f"{publishing.PUBLISH_TEMP_FOLDER}/k=1/f": b"1", "k=2/f": b"2"},
    )
    make_tree(own / "target", {"k=0/f": b"old"})
    publish(spark, own, "overwrite")
    assert read_tree(own) == {
        "staging": None,
        "target/k=1/f": b"1",
        "target/k=2/f": b"2",
    }


@pytest.mark.parametrize(
    ("mode", "kept"), [("overwrite", "k=0/f k=1/f"), ("replace", "k=1/f")]
)
def test_unowned_files_are_backed_up_when_replaced(spark, tmp_path, mode, kept):
    make_tree(
        tmp_path,
        {"staging/k=1/g": b"new", "target/k=0/f": b"old", "target/k=1/f": b"old"},
    )
    backup_path = local(publish(spark, tmp_path, mode).first().kept_at)
    assert read_tree(tmp_path / "target/k=1") == {"g": b"new"}
    (backup_root,) = (tmp_path / storage.REPLACED_FOLDER).iterdir()
    assert backup_path.startswith(f"{backup_root}/target")
    assert read_tree(backup_root / "target") == dict.fromkeys(kept.split(), b"old")


def test_unowned_files_are_not_moved_into_run_folder(spark, own, tmp_path):
    make_tree(tmp_path, {"k=1/f": b"1"})
    with pytest.raises(scratch.StepFailed, match="run folder"):
        publishing.publish_table(spark, str(tmp_path), f"{own}/target")
    with pytest.raises(storage.NotOwnedError):
        swapping.swap_table(spark, f"file:{tmp_path}", f"file:{own}/target")
    assert read_tree(tmp_path) == {"k=1/f": b"1"}


@pytest.mark.parametrize("target", ["", "/k=1", "/.."])
def test_rejects_overlapping_staging_and_target(spark, tmp_path, target):
    with pytest.raises(ValueError, match="overlap"):
        publishing.publish_table(
            spark, str(tmp_path), f"{tmp_path}{target}", "overwrite"
        )


def test_overwrite_fails_when_staging_equals_target(spark, own):
    make_tree(own, {"k=1/f": b"1"})
    assert (
        publishing.overwrite_tables(make_root_pairs_df(spark, (own, own)), "record")
        .first()
        .status
        == "failed"
    )
    assert read_tree(own) == {"k=1/f": b"1"}


@pytest.mark.parametrize("by_writing", [False, True])
@pytest.mark.parametrize(
    ("mode", "ids"),
    [("append", [1, 2, 3, 4]), ("overwrite", [3, 4]), ("replace", [1, 3, 4])],
)
def test_parquet_tables_are_readable_after_publish(
    spark, tmp_path, mode, ids, by_writing
):
    old_df = tasks.create_config_df(
        spark, PEOPLE_SCHEMA, [(1, "alice", 30), (2, "bob", 40)]
    )
    new_df = tasks.create_config_df(
        spark, PEOPLE_SCHEMA, [(3, "bob", 41), (4, "carol", 50)]
    )
    target = staging.stage_partitioned(old_df, f"{tmp_path}/target", ["name"])
    staged = staging.stage_partitioned(new_df, f"{tmp_path}/staging", ["name"])
    if by_writing:
        publishing.publish_across_filesystems(
            spark, staged, target, new_df.schema, ["name"], mode
        )
    else:
        publishing.publish_table(spark, staged, target, mode)
    assert to_multiset(spark.read.parquet(target), "id") == Counter((n,) for n in ids)
    assert staging.read_table(spark, staged, new_df.schema).count() == 2 * by_writing

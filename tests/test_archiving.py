from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakecourier.operators import archiving, inspecting, packing
from lakecourier.operators.archiving import Placement
from lakecourier.runtime import scratch, tasks
from lakecourier.sources import listing, storage
from tests.support import (
    to_multiset,
    local,
    make_tree,
    read_tar,
    read_tree,
    roots,
    set_mtime,
    sha256,
)

MEMBERS = {
    "a.txt": b"a" * 513,
    "sub/b.txt": b"b",
    "zero.txt": b"",
    "_meta": b"m",
    ".hid": b"h",
    "n" * 150: b"long",
    "a.TAR": b"1",
    "a.tar.gz": b"2",
    "d.tar/x": b"3",
    "back\\slash é": b"4",
}
EXCLUDED_ENTRIES = {"old.tar": b"tar", "sub/old.tar": b"tar", "empty": None}
NAME = "20240301000000.tar"


@pytest.fixture
def table(tmp_path) -> Path:
    entries = {
        f"p=1/{path}": content for path, content in (MEMBERS | EXCLUDED_ENTRIES).items()
    }
    root = make_tree(
        tmp_path / "t", entries | {"p=2": None, "_temporary/x": b"", "loose": b""}
    )
    for mtime, name in enumerate(["p=2", "_temporary", "p=1"]):
        set_mtime(root / name, mtime)
    return root


def make_members_df(spark, source_dir: Path, archive_path: Path):
    files_df = listing.list_files(roots(spark, source_dir)).filter("NOT is_dir")
    return files_df.select(
        F.lit(f"file:{archive_path}").alias("archive_path"),
        F.expr("path AS member_name"),
        F.expr("concat(root, '/', path) AS source"),
        "length",
        "modified_at",
    )


def test_archives_data_files_of_each_partition(spark, table, tmp_path):
    original_tree = read_tree(table)
    manifest_df = archiving.archive_partitions(
        roots(spark, table), Placement.in_area(str(tmp_path / "area"), NAME)
    )
    tars = read_tree(tmp_path / "area")
    assert set(tars) == {f"t/{name}/{NAME}" for name in ("p=1", "p=2", "_temporary")}
    assert read_tar(tars[f"t/p=1/{NAME}"]) == sorted(MEMBERS.items())
    assert tars[f"t/p=2/{NAME}"] == bytes(1024)
    assert read_tree(table) == original_tree
    for row in manifest_df.collect():
        lengths = [len(data) for _, data in read_tar(row.archive_path)]
        assert (row.n_members, row.payload_bytes) == (len(lengths), sum(lengths))
        assert row.archive_bytes == Path(local(row.archive_path)).stat().st_size


@pytest.mark.parametrize(
    ("placement", "path"),
    [(Placement.inside(NAME), f"p=1/{NAME}"), (Placement.beside(NAME), NAME)],
)
def test_archiving_latest_partition_overwrites_existing_archive(
    spark, table, placement, path
):
    (table / path).write_bytes(b"stale")
    original_tree = read_tree(table)
    assert (
        archiving.archive_folder(spark, str(table), placement) == f"file:{table}/{path}"
    )
    first_run_tree = read_tree(table)
    assert read_tar(first_run_tree[path]) == sorted(MEMBERS.items())
    assert first_run_tree | {path: b"stale"} == original_tree
    archiving.archive_folder(spark, str(table), placement)
    assert read_tree(table) == first_run_tree


def test_archive_latest_breaks_ties_by_max_name_and_can_skip_hidden_dirs(spark, table):
    for name, mtime in {"p=1": 9, "p=2": 9, "_temporary": 10}.items():
        set_mtime(table / name, mtime)
    latest_rows = [
        archiving.archive_latest(
            roots(spark, table), Placement.beside(), hive_only=hive_only
        ).first()
        for hive_only in (False, True)
    ]
    assert [(row.partition_name, row.n_members) for row in latest_rows] == [
        ("_temporary", 1),
        ("p=2", 0),
    ]


def test_invalid_roots_report_distinct_errors_without_blocking_others(
    spark, table, tmp_path
):
    unpartitioned_root = make_tree(tmp_path / "flat", {"k=1": b""})
    missing_root = tmp_path / "missing"
    report_df = archiving.archive_latest(
        roots(spark, table, unpartitioned_root, missing_root), Placement.beside()
    )
    assert {row.root: row.status for row in report_df.collect()} == {
        f"file:{table}": "archived",
        f"file:{unpartitioned_root}": "no_partition",
        f"file:{missing_root}": "missing_root",
    }
    with pytest.raises(FileNotFoundError):
        archiving.archive_folder(spark, str(missing_root))
    with pytest.raises(ValueError, match="no partition"):
        archiving.archive_folder(spark, str(unpartitioned_root))


def test_rejects_archive_path_collisions_between_partitions(spark, table, tmp_path):
    same_name_table = make_tree(tmp_path / "other/t", {"p=1/f": b""})
    with pytest.raises(ValueError, match="several partitions"):
        archiving.archive_partitions(roots(spark, table), Placement.beside())
    with pytest.raises(ValueError, match="several partitions"):
        archiving.archive_partitions(
            roots(spark, table, same_name_table), Placement.in_area(f"{tmp_path}/a")
        )


def test_parallel_packing_matches_single_task_output(
    spark, tmp_path, with_or_without_loss
):
    rng = random.Random(3)
    files = {f"{'é' * n}{n}": rng.randbytes(rng.randrange(2000)) for n in range(90)}
    members_df = make_members_df(
        spark, make_tree(tmp_path / "in", files), tmp_path / "out/big.tar"
    )
    single_member_df = members_df.limit(1).withColumn(
        "archive_path", F.lit(f"file:{tmp_path}/out/small.tar")
    )
    expected_row = packing.pack_archives(members_df).first()
    expected_tar = (
        (tmp_path / "out/big.tar").rename(tmp_path / "whole.tar").read_bytes()
    )

    manifest_df = packing.pack_archives(
        members_df.union(single_member_df), segment_bytes=100_000
    )
    tars = read_tree(tmp_path / "out")
    assert set(tars) == {"big.tar", "small.tar"}
    assert tars["big.tar"] == expected_tar
    assert read_tar(expected_tar) == sorted(files.items())
    large_archive_df = manifest_df.filter("n_members > 1")
    assert large_archive_df.first() == expected_row
    payload = b"".join(data for _, data in sorted(files.items()))
    assert inspecting.with_payload_digest(large_archive_df, "archive_path").first()[
        -1
    ] == sha256(payload)


@pytest.mark.parametrize("segment_bytes", [40_000, packing.SEGMENT_BYTES])
@pytest.mark.parametrize("new_content", [b"", b"longer", None])
def test_packing_fails_without_output_when_source_file_changes(
    spark, tmp_path, segment_bytes, new_content
):
    source_dir = make_tree(tmp_path / "in", {"a": b"abc", "b": b"abc", "c": b"abc"})
    members_df = make_members_df(spark, source_dir, tmp_path / "out/a.tar")
    if new_content is None:
        (source_dir / "b").rename(tmp_path / "elsewhere")
    else:
        (source_dir / "b").write_bytes(new_content)
    with pytest.raises(scratch.StepFailed, match="packing"):
        packing.pack_archives(members_df, segment_bytes=segment_bytes)
    assert read_tree(tmp_path / "out") == {}


def test_incremental_archive_includes_only_changed_files(spark, tmp_path):
    mtimes = {
        "k=1/a.tar": 10,
        "k=1/s/b.tar": 99,
        "k=1/same": 10.9,
        "k=1/s/new": 11,
        "k=2/f": 1,
    }
    mtimes |= {"k=3/a.tar": 10, "k=3/old": 9}
    root = make_tree(tmp_path / "t", dict.fromkeys(mtimes, b"x"))
    for path, mtime in mtimes.items():
        set_mtime(root / path, mtime)
    archiving.archive_incremental(
        roots(spark, root), Placement.in_area(f"{tmp_path}/area", NAME)
    )
    assert {
        path: read_tar(tar) for path, tar in read_tree(tmp_path / "area").items()
    } == {
        f"t/k=1/{NAME}": [("s/new", b"x")],
        f"t/k=2/{NAME}": [("f", b"x")],
    }


def test_splits_archive_into_volumes_by_payload_size(spark, tmp_path):
    lengths = {"a": 6, "b": 4, "c": 0, "d": 11, "e": 0, "f": 10, "g": 1}
    root = make_tree(
        tmp_path / "t", {f"k=1/{name}": bytes(size) for name, size in lengths.items()}
    )
    placement = Placement.in_area(f"{tmp_path}/area", "v.tar")
    archiving.archive_from_listing(
        listing.walk(roots(spark, root)), placement, max_volume_bytes=10
    )
    volumes = read_tree(tmp_path / "area/t/k=1")
    assert {name: "".join(dict(read_tar(tar))) for name, tar in volumes.items()} == {
        "v-00001.tar": "abc",
        "v-00002.tar": "d",
        "v-00003.tar": "ef",
        "v-00004.tar": "g",
    }


def test_volume_numbers_stay_sequential_in_skewed_partition(spark):
    rng, rows, expected = random.Random(5), [], {}
    for partition, n_members in {"k=hot": 9000, "k=1": 3}.items():
        volume_no, payload_bytes = 1, 0
        for n in range(n_members):
            length = rng.choice([0, 1, 40, 70, 130])
            if n and payload_bytes + length > 100:
                volume_no, payload_bytes = volume_no + 1, 0
            payload_bytes += length
            rows.append(("t", partition, f"{n:05d}", length))
            expected[(*rows[-1], volume_no)] = 1
    schema = "root string, partition_name string, member_name string, length bigint"
    numbered_df = archiving.with_volume_numbers(
        tasks.create_config_df(spark, schema, rows), 100
    )
    assert to_multiset(numbered_df) == expected


def test_resume_rebuilds_only_missing_or_truncated_archives(spark, own):
    root = make_tree(own / "t", {f"k={n}/f": bytes(n) for n in range(3)})
    placement = Placement.in_area(f"{own}/area", NAME)
    archive_dir = own / "area/t"
    archiving.archive_partitions(roots(spark, root), placement)
    expected_tars = read_tree(archive_dir)
    set_mtime(archive_dir / f"k=0/{NAME}", 1)
    (archive_dir / f"k=1/{NAME}").write_bytes(expected_tars[f"k=1/{NAME}"][:600])
    (archive_dir / f"k=2/{NAME}").rename(
        storage.partial_file_path(f"{archive_dir}/k=2/{NAME}")
    )

    resumed_df = archiving.resume_archiving(roots(spark, root), placement)
    assert set(
        to_multiset(resumed_df, "partition_name", "is_new", "payload_bytes")
    ) == {
        ("k=0", False, 0),
        ("k=1", True, 1),
        ("k=2", True, 2),
    }
    assert read_tree(archive_dir) == expected_tars
    assert (archive_dir / f"k=0/{NAME}").stat().st_mtime == 1
    assert to_multiset(
        archiving.resume_archiving(roots(spark, root), placement), "is_new"
    ) == {(False,): 3}

"""Tests for publishing versioned tables."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from lakecourier.jobs.release import release_folders
from lakecourier.operators import publishing, rewriting, staging, versions
from lakecourier.runtime import tasks
from lakecourier.sources import listing, manifests, storage
from tests.support import to_multiset, make_tree, make_root_pairs_df, roots

OLD_FILES = {"k=0/f": b"0", "k=1/f": b"1", "_SUCCESS": b"s"}


def read_visible_contents(spark, store) -> dict[str, list[bytes]]:
    tables_df = listing.list_tables(spark, f"{store.location}/target")
    contents = defaultdict(list)
    for file in manifests.list_current_files(
        tables_df.filter("table <> 'damaged'")
    ).collect():
        contents[file.table].append(
            (store.keys / "target" / file.table / file.path).read_bytes()
        )
    return {table: sorted(files) for table, files in contents.items()}


def test_reader_sees_consistent_snapshot_after_each_release_step(
    spark, own, monkeypatch
):
    monkeypatch.setattr(manifests, "FILES_PER_SHARD", 2)
    df = spark.range(8).selectExpr("id", "concat('{a*}', id % 3) AS k")
    target = staging.stage_partitioned(df.filter("id < 3"), f"{own}/target", ["k"])
    staging.stage_partitioned(df.filter("id >= 3"), f"{own}/staging", ["k"])
    entries_df = listing.walk(
        make_root_pairs_df(spark, (own / "staging", own / "target"))
    )

    def read_ids() -> list[int]:
        return sorted(
            row.id for row in staging.read_table(spark, target, df.schema).collect()
        )

    release = versions.prepare_release(
        versions.plan_release(entries_df.withColumn("mode", F.lit("overwrite")))
    )
    assert read_ids() == [0, 1, 2] and spark.read.parquet(target).count() == 8
    release = versions.commit_release(release)
    assert to_multiset(staging.read_table(spark, target, df.schema)) == to_multiset(
        df.filter("id >= 3")
    )
    assert len(list(own.glob("staging/*/*.parquet"))) == 3
    versions.delete_staged_files(release)
    assert not list(own.glob("staging/*/*.parquet"))
    with pytest.raises(ValueError, match="versions"):
        rewriting.compact(spark, target, df.schema, ["k"])
    for _ in range(2):
        versions.roll_back(roots(spark, own / "target"))
        assert read_ids() == [0, 1, 2]


def test_restart_writes_only_files_missing_from_prepared_version(
    spark, store, monkeypatch
):
    monkeypatch.setattr(versions, "SMALL_FILE_BYTES", 1)
    make_tree(
        store.keys, {f"s/{t}/k=1/{n}": n.encode() for t in "ab" for n in ("f", "gg")}
    )
    rows = [
        (f"{store.location}/s/{t}", f"{store.location}/target/{t}", "append")
        for t in "ab"
    ]
    schema = "root string, target_root string, mode string"
    entries_df = listing.walk(tasks.create_config_df(spark, schema, rows))
    versions.prepare_release(versions.plan_release(entries_df))
    for pattern in ("a/k=1/gg*", "b/_versions/*/files-0.parquet"):
        next((store.keys / "target").glob(pattern)).unlink()
    store.fail()
    release = versions.prepare_release(versions.plan_release(entries_df))
    assert {put["name"].split("/")[1] for put in store.log("put")} == {"b"}
    assert len(store.log("copy")) == 1
    versions.commit_release(release)
    assert read_visible_contents(spark, store) == dict.fromkeys("ab", [b"f", b"gg"])


def test_publishers_use_versions_in_object_store(spark, store):
    for table in "abc":
        make_tree(store.keys / "target" / table, OLD_FILES)
    schema = "root string, target_root string"

    def stage_files(prefix: str, files: dict[str, bytes]):
        make_tree(store.keys / prefix, files)
        root_pairs = [
            (f"{store.location}/{prefix}/{t}", f"{store.location}/target/{t}")
            for t in "abc"
        ]
        return tasks.create_config_df(spark, schema, root_pairs)

    report_df = publishing.overwrite_tables(
        stage_files("s1", {"a/k=1/f": b"a", "b/k=1/x.tar": b""})
    )
    assert sorted(row.status for row in report_df.collect()) == [
        "refused",
        "refused",
        "replaced",
    ]
    replaced_df = publishing.replace_partitions(stage_files("s2", {"b/k=1/g": b"b"}))
    assert to_multiset(replaced_df, "path") == {("k=1",): 1}
    publishing.append_partitions(
        stage_files("s3", {f"{table}/k=1/f": b"+" for table in "abc"})
    )
    assert read_visible_contents(spark, store) == {
        "a": [b"+", b"a"],
        "b": [b"+", b"0", b"b", b"s"],
        "c": [b"+", b"0", b"1", b"s"],
    }
    backup_objects = store.objects(f"target/{storage.REPLACED_FOLDER}")
    assert sorted(backup_objects.values()) == [b"0", b"1", b"1", b"s"]


def test_commit_does_not_overwrite_concurrent_version(spark, own):
    make_tree(own, {"one/k=1/f": b"1", "two/k=1/f": b"2"})
    entries_df = listing.walk(
        make_root_pairs_df(spark, (own / "one", own / "t"), (own / "two", own / "t"))
    )
    entries_df = entries_df.withColumn("mode", F.lit("append"))
    assert versions.plan_release(entries_df).due().isEmpty()
    stale_release = versions.prepare_release(
        versions.plan_release(entries_df.filter("endswith(root, 'one')"))
    )
    manifests.set_current_version(
        f"{own}/t",
        concurrent_version := manifests.Version("theirs", versions.BASE_VERSION, []),
    )
    assert "someone else" in versions.commit_release(stale_release).tables.first().error
    assert manifests.current(f"{own}/t") == concurrent_version

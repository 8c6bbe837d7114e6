"""Test jobs against an in-process object store with a dummy endpoint and credentials."""

from __future__ import annotations

import json

import pytest

from lakecourier.jobs.republish import republish
from lakecourier.operators import packing, publishing, staging
from lakecourier.runtime import scratch, tasks
from lakecourier.sources import manifests, storage
from lakecourier.sources.stores import StoreSettings
from tests.support import to_multiset, make_tree, read_tar, read_tree, tar_status

SIBLING_FILES = {"staging-2/k=0/f": b"1", "target.old": b"2"}


def make_df(spark, n_rows: int):
    return spark.range(n_rows).selectExpr("id", "int(id % 2) AS k")


def read_objects(folder) -> dict[str, bytes]:
    return {
        key: content
        for key, content in read_tree(folder).items()
        if content is not None
    }


def test_per_bucket_settings_override_global_settings():
    hadoop_conf = {"fs.s3a.endpoint": "all", "fs.s3a.bucket.b.endpoint": "own"}
    hadoop_conf["fs.s3a.secret.key"] = "S3"
    settings = StoreSettings(
        hadoop_conf | {"fs.s3a.bucket.b.connection.ssl.enabled": "false"}
    )
    assert settings.s3_options("a") == {"endpoint_override": "all", "secret_key": "S3"}
    assert settings.s3_options("b") == {
        "endpoint_override": "own",
        "secret_key": "S3",
        "scheme": "http",
    }
    assert "S3" not in repr(settings)


def test_republish_twice_with_session_settings(spark, bucket, with_or_without_loss):
    location, folder = bucket
    make_tree(folder, SIBLING_FILES | {"target/k=9/foreign": b"3"})
    session = spark.newSession()
    session.conf.set("fs.s3a.endpoint", "https://store.invalid")
    session.conf.set(f"fs.s3a.bucket.{folder.name}.access.key", "made-up")
    for n_rows in (6, 1):
        republish(
            make_df(session, n_rows),
            f"{location}/staging",
            f"{location}/target",
            ["k"],
            f"{n_rows}.tar",
        )
    assert list(read_objects(folder / "staging")) == ["k=0/1.tar"]
    assert to_multiset(
        staging.read_table(spark, f"{folder}/target", make_df(spark, 0).schema)
    ) == {(0, 0): 1}
    assert list(read_objects(folder / storage.REPLACED_FOLDER).values()) == [b"3"]
    assert read_objects(folder).items() >= SIBLING_FILES.items()
    actual_options = {file.read_text() for file in folder.parent.glob("options-*.json")}
    expected_options = {
        "endpoint_override": "https://store.invalid",
        "access_key": "made-up",
    }
    assert actual_options == {json.dumps(expected_options)}


def test_failed_overwrite_preserves_target(spark, bucket):
    location, folder = bucket
    original_objects = {"k=0/old": b"old", "k=1": b"in the way of the new objects"}
    make_tree(folder, {"tars/k=0/a.tar": b"", "full/k=1/new": b"new"})
    make_tree(folder / "target", original_objects)
    expected_errors = {
        "none": FileNotFoundError,
        "tars": ValueError,
        "full": scratch.StepFailed,
    }
    for name, error_type in expected_errors.items():
        with pytest.raises(error_type):
            publishing.publish_table(
                spark, f"{location}/{name}", f"{location}/target", "overwrite"
            )
        objects = read_objects(folder / "target")
        assert {
            key: objects[key] for key in objects if not key.startswith(manifests.FOLDER)
        } == original_objects


def test_skewed_partition_is_packed_by_multiple_tasks(
    spark, bucket, tmp_path, monkeypatch
):
    location, folder = bucket
    files = {f"f{n:02d}": bytes([n]) * 700 * n for n in range(40)}
    make_tree(tmp_path, files)
    schema = """archive_path string, member_name string, source string, length bigint,
        modified_at timestamp"""
    archive_path = f"{location}/a.tar"
    members = [
        (archive_path, name, f"file:{tmp_path}/{name}", len(data), 0)
        for name, data in files.items()
    ]
    writer_partition_ids = []
    original_map_rows = tasks.map_rows

    def spy_map_rows(segments_df, func, schema):
        if "range_no" in segments_df.columns:
            writer_partition_ids.extend(
                to_multiset(segments_df.selectExpr("spark_partition_id()"))
            )
        return original_map_rows(segments_df, func, schema)

    monkeypatch.setattr(tasks, "map_rows", spy_map_rows)
    manifest_df = packing.pack_archives(
        tasks.create_config_df(spark, schema, members), segment_bytes=200_000
    )
    ((name, content),) = read_objects(folder).items()
    assert len(writer_partition_ids) == 4 and (name, len(content)) == (
        "a.tar",
        manifest_df.first().archive_bytes,
    )
    assert tar_status(content) == "ok" and read_tar(content) == list(files.items())

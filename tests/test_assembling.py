"""Tests for assembling large files from byte ranges written by parallel tasks."""

from __future__ import annotations

import io
import random
import uuid
from itertools import pairwise

import pytest
from pyarrow import fs as arrow_fs

from lakecourier.operators import downloading, packing
from lakecourier.runtime import scratch, tasks
from lakecourier.sources import assembly, storage
from tests.support import to_multiset, make_tree, presigned_url, read_tree

MEMBERS_SCHEMA = """archive_path string, member_name string, source string, length bigint,
    modified_at timestamp"""
FILES = {
    "a": b"",
    "huge": random.Random(1).randbytes(900_000),
    "é" * 90: b"long",
    "z": bytes(512),
}


def make_members_df(spark, source_dir, archive_path: str):
    rows = [
        (archive_path, name, f"file:{source_dir}/{name}", len(data), 0)
        for name, data in FILES.items()
    ]
    return tasks.create_config_df(spark, MEMBERS_SCHEMA, rows)


@pytest.mark.parametrize("length", [0, 1, 512, 700])
@pytest.mark.parametrize("step", [1, 100, 512, 1500])
def test_tar_entry_can_be_split_at_any_offset(tmp_path, length, step):
    source = make_tree(tmp_path, {"f": random.Random(2).randbytes(length)}) / "f"
    member = ("n" * 120, str(source), length, 5_000_000)
    buffer = io.BytesIO()
    packing._write_members(buffer, [member])
    offsets = [*range(0, buffer.tell(), step), buffer.tell()]
    chunks = [
        b"".join(packing._read_entry_range(*bounds, *member))
        for bounds in pairwise(offsets)
    ]
    assert chunks == [buffer.getvalue()[start:end] for start, end in pairwise(offsets)]


def test_assembles_large_member_with_multipart_upload(
    spark, store, tmp_path, with_loss
):
    source_dir = make_tree(tmp_path / "in", FILES)
    packing.pack_archives(
        make_members_df(spark, source_dir, f"file:{tmp_path}/whole.tar")
    )
    packing.pack_archives(
        make_members_df(spark, source_dir, f"{store.location}/a.tar"),
        segment_bytes=100_000,
    )
    assert store.objects() == {"a.tar": (tmp_path / "whole.tar").read_bytes()}
    parts = store.log("put")
    assert (
        max(part["size"] for part in parts) <= 100_000
        and len({p["task"] for p in parts}) >= 4
    )
    assert not store.log("copy", "get") and not store.open_uploads()


def test_expands_ranges_to_minimum_part_size(spark, store, tmp_path):
    members_df = make_members_df(
        spark, make_tree(tmp_path, FILES), f"{store.location}/a.tar"
    )
    manifest_row = packing.pack_archives(
        members_df.filter("length < 999"), segment_bytes=2000
    ).first()
    assert (
        len(store.objects()["a.tar"]) == manifest_row.archive_bytes
        and len(store.log("put")) > 2
    )


def test_rejected_part_aborts_multipart_upload(spark, store, tmp_path):
    store.fail(put="#3")
    members_df = make_members_df(
        spark, make_tree(tmp_path, FILES), f"{store.location}/a.tar"
    )
    with pytest.raises(scratch.StepFailed, match="403"):
        packing.pack_archives(members_df, segment_bytes=100_000)
    assert store.objects() == store.open_uploads() == {}


@pytest.mark.parametrize("can_concatenate", [False, True])
def test_uses_hadoop_concat_for_part_files_when_supported(
    spark, tmp_path, monkeypatch, can_concatenate
):
    """Hadoop's `RawLocalFileSystem` supports `concat`; the checksummed `LocalFileSystem` does not.

    Unlike HDFS, the raw file system may not preserve the first file's contents, so the first
    part is left empty.
    """
    session = spark.newSession()
    local_fs = arrow_fs.LocalFileSystem()
    if can_concatenate:
        session.conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        session.conf.set("fs.file.impl.disable.cache", "true")
        monkeypatch.setattr(storage, "open_file", None)
    monkeypatch.setattr(storage, "_connect", lambda uri: (local_fs, ""))
    assembler = assembly.of(f"hdfs://host{tmp_path}/f")
    handle = assembler.begin(uuid.uuid4(), 12)
    for part_number, part in enumerate([b"", *(bytes([n]) for n in range(12))], 1):
        assembler.put(
            handle, part_number, max(part_number - 2, 0), len(part), lambda: [part]
        )
    assert (
        assembly.concat_part_files(session, handle.replace("hdfs://host", "file:"))
        == can_concatenate
    )
    for _ in range(2):
        assembler.finish(handle, [], 12)
    assert read_tree(tmp_path) == {"f": bytes(range(12))}


def test_downloads_use_range_requests(spark, store, own, with_loss):
    objects = {
        "large": random.Random(3).randbytes(10_500),
        "small": bytes(1000),
        "empty": b"",
    }
    make_tree(store.keys, objects)
    bucket_config = vars(store.bucket) | {"bucket_name": store.name}
    urls = {
        key: presigned_url(bucket_config, "GET", key, "20240301T000000Z")
        for key in [*objects, "gone"]
    }
    urls["forged"] = urls["small"] + "0"
    rows = [(key, url, f"file:{own}/{key}") for key, url in urls.items()]
    urls_df = tasks.create_config_df(
        spark, "key string, get_url string, location string", rows
    )
    result_df = downloading.download(urls_df, store, range_bytes=1000)
    expected_failures = {"gone": "not_found", "forged": "rejected"}
    assert (
        dict(to_multiset(result_df, "key", "outcome").keys())
        == dict.fromkeys(objects, "fetched") | expected_failures
    )
    assert read_tree(own) == objects and "X-Amz" not in str(result_df.collect())
    get_requests = [req for req in store.log("get") if req["name"] == "large"]
    assert (
        max(req["size"] for req in get_requests) == 1000
        and len({req["task"] for req in get_requests}) > 4
    )

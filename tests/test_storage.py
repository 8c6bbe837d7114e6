from __future__ import annotations

import random
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs as arrow_fs

from lakecourier.operators import inspecting, packing, restoring, uploading
from lakecourier.sources import storage
from tests.support import ScriptedTransport, make_tree, read_tree


@pytest.fixture(params=["mounted", "remote"])
def base(request, tmp_path, monkeypatch) -> str:
    """Return `tmp_path` as a URI. The remote variant uses `pyarrow.fs`, as HDFS and S3 do."""
    if request.param == "mounted":
        return f"file://{tmp_path}"
    filesystem = arrow_fs.LocalFileSystem()
    monkeypatch.setattr(storage, "_connect", lambda uri: (filesystem, ""))
    return f"hdfs://host:8020{tmp_path}"


def test_paths_are_not_url_decoded(base, tmp_path):
    with storage.write_atomically(f"{base}/k=a%2Fb/c d+é.gz") as out:
        out.write(b"12345")
    assert read_tree(tmp_path) == {"k=a%2Fb/c d+é.gz": b"12345"}
    assert [entry[:3] for entry in storage.list_entries(base)] == [("k=a%2Fb", True, 0)]
    with storage.open_file(f"{base}/k=a%2Fb/c d+é.gz") as source:
        assert storage.FileSlice(source, 1, 3).read() == b"234"
        with pytest.raises(OSError, match="early"):
            list(storage.read_range(source, 3, 3))


def test_task_code_archives_reads_and_uploads_on_mounted_and_remote_storage(
    base, tmp_path
):
    table = pa.table({"noise": [random.Random(n).randbytes(200) for n in range(9000)]})
    pq.write_table(table, tmp_path / "part")
    length = (tmp_path / "part").stat().st_size
    archive_path = f"{base}/k=1/a.tar"
    members = iter([(archive_path, "part", f"{base}/part", length, 0)])
    ((_, *totals, error),) = packing._write_archives(1, members)
    assert (inspecting._verify_archive(archive_path), error) == (
        ("ok", totals[2], *totals[:2]),
        None,
    )
    assert (
        pa.Table.from_batches(
            restoring._read_parquet(table.schema, archive_path, 512, length)
        )
        == table
    )

    transport = ScriptedTransport(tmp_path / "log", {"": [500, 500, 200]})
    routes = (*uploading.FALLBACK_ROUTES, *uploading.PRESIGNED_ROUTES)
    assert (
        uploading.put_file(transport, routes, archive_path, "url", totals[2]).attempts
        == 3
    )
    request_bodies = {
        request["body"].encode("latin-1") for request in transport.requests()
    }
    assert request_bodies == {(tmp_path / "k=1/a.tar").read_bytes()}


def test_zip_can_be_written_without_seeking(base, tmp_path):
    with storage.write_atomically(f"{base}/a.zip") as out, zipfile.ZipFile(
        out, "w"
    ) as zip_file:
        zip_file.writestr("module.py", "x = 1")
    assert zipfile.ZipFile(tmp_path / "a.zip").read("module.py") == b"x = 1"


def test_missing_locations(base):
    assert storage.stat(f"{base}/no") is None
    assert storage.file_length(base) is None
    assert list(storage.list_entries(f"{base}/no")) == []
    storage.remove_file(f"{base}/no", base)


def test_failed_write_preserves_original_and_leaves_no_temp_files(base, tmp_path):
    make_tree(tmp_path, {"f": b"old"})
    with pytest.raises(ZeroDivisionError), storage.write_atomically(f"{base}/f") as out:
        out.write(b"new")
        raise ZeroDivisionError
    assert read_tree(tmp_path) == {"f": b"old"}


def test_only_empty_folders_are_removed(base, tmp_path):
    make_tree(tmp_path, {"full/f": b"", "empty": None})
    storage.move(f"{base}/full", f"{base}/moved")
    assert not storage.remove_if_empty(f"{base}/moved", base)
    assert storage.remove_if_empty(f"{base}/empty", base)
    assert read_tree(tmp_path) == {"moved/f": b""}


@pytest.mark.parametrize("path", ["other/f", "own-not/f", "own/../other/f", "own"])
def test_rejects_deletes_outside_owned_folder(base, tmp_path, path):
    original_tree = {"own": None, "own-not/f": b"1", "other/f": b"2"}
    make_tree(tmp_path, original_tree)
    for remove in (storage.remove_file, storage.remove_if_empty):
        with pytest.raises(storage.NotOwnedError):
            remove(f"{base}/{path}", f"{base}/own")
    assert read_tree(tmp_path) == original_tree


def test_symlink_cannot_escape_owned_folder(tmp_path):
    make_tree(tmp_path, {"own": None, "other/f": b"1"})
    (tmp_path / "own/link").symlink_to(tmp_path / "other")
    with pytest.raises(storage.NotOwnedError):
        storage.remove_file(f"{tmp_path}/own/link/f", f"{tmp_path}/own")
    assert not next(storage.list_entries(f"{tmp_path}/own")).is_dir


def test_checksum_sidecars_are_hidden_and_moved_with_their_file(tmp_path):
    make_tree(tmp_path, {"a": b"1", ".a.crc": b"sum"})
    assert [entry.name for entry in storage.list_entries(str(tmp_path))] == ["a"]
    storage.move(f"{tmp_path}/a", f"{tmp_path}/b")
    assert sorted(path.name for path in tmp_path.iterdir()) == [".b.crc", "b"]


def test_rejects_moves_across_filesystems(tmp_path):
    with pytest.raises(OSError, match="another file system"):
        storage.move(f"file:{tmp_path}", "hdfs://host/a")

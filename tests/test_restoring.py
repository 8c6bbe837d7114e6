from __future__ import annotations

import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from lakecourier.jobs import archive
from lakecourier.operators import inspecting, restoring
from lakecourier.runtime import tasks
from lakecourier.sources import storage
from tests.support import to_multiset, local, make_tar, make_tree, read_tree, sha256

ALL_TYPE_EXPRS = (
    "id",
    "if(id = 0, NULL, date'2024-02-29') AS day",
    "int(id % 2) AS level",
    "tinyint(id) AS tiny",
    "float(id / 4) AS ratio",
    "id > 1 AS flag",
    "unhex('00ff') AS raw",
    "cast(id / 3 AS decimal(38, 10)) AS wide",
    "timestamp'1500-01-01 00:00:00.000001Z' AS ancient",
    "timestamp_ntz'2024-03-10 02:30:00' AS wall_time",
    "interval '1 02:03' day to minute AS span",
    "map('k', array(1, NULL)) AS lookup",
    "array(named_struct('at', timestamp'2024-01-01 00:00:00Z', 'note', string(NULL))) AS nested",
)


def parquet(**columns) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def write_archives(spark, folder, tars: dict[str, bytes | None]):
    make_tree(folder, {name: tar for name, tar in tars.items() if tar is not None})
    rows = [(name, f"file:{folder}/{name}", "k=1", n) for n, name in enumerate(tars)]
    schema = (
        "path string, archive_path string, partition_name string, created_at timestamp"
    )
    return tasks.create_config_df(spark, schema, rows)


def test_all_data_types_round_trip_through_archives(spark, tmp_path):
    source_df = spark.range(4).selectExpr(*ALL_TYPE_EXPRS)
    partition_cols = ["day", "level"]
    manifest = archive.stage_and_archive(
        source_df, f"{tmp_path}/staging", partition_cols
    )
    assert set(to_multiset(manifest, "partition_value")) == {(None,), ("2024-02-29",)}
    restored_df = restoring.read_archives(manifest, source_df.schema, partition_cols)
    assert restored_df.dtypes == source_df.dtypes
    assert to_multiset(restored_df) == to_multiset(source_df)


def test_large_member_is_read_by_range_and_missing_columns_are_null(spark, tmp_path):
    noise = [random.Random(n).randbytes(200) for n in range(9000)]
    member = parquet(id=list(range(9000)), noise=noise)
    assert len(member) > storage.COPY_BUFFER_BYTES
    tars = {"a.tar": make_tar([("_SUCCESS", b"x"), ("p.parquet", member)])}
    schema = StructType.fromDDL("k int, id bigint, added string")
    restored_df = restoring.read_archives(
        write_archives(spark, tmp_path, tars), schema, ["k"]
    )
    assert to_multiset(restored_df) == {(1, n, None): 1 for n in range(9000)}


def test_reading_truncated_archive_raises(spark, tmp_path):
    tars = {"a.tar": make_tar([("p.parquet", parquet(id=[1]))])[:-1024]}
    schema = StructType.fromDDL("k int, id bigint")
    with pytest.raises(Exception, match="k=1: truncated"):
        restoring.read_archives(
            write_archives(spark, tmp_path, tars), schema, ["k"]
        ).collect()


def test_archives_on_storage_are_verified_and_indexed(spark, tmp_path):
    valid_tar = make_tar([("a", b"1"), ("a", b"22")])
    archives = write_archives(
        spark, tmp_path / "in", {"ok": valid_tar, "cut": valid_tar[:-1], "gone": None}
    )
    assert set(
        to_multiset(
            inspecting.verify_archives(archives, "archive_path"), "path", "status"
        )
    ) == {
        ("ok", "ok"),
        ("cut", "truncated"),
        ("gone", "missing"),
    }
    inspecting.index_members(archives, "archive_path", f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    assert set(to_multiset(index, "member_no", "data_offset", "sha256")) == {
        (1, 512, sha256(b"1")),
        (2, 1536, sha256(b"22")),
    }


def test_extraction_rejects_path_traversal(spark, tmp_path):
    unsafe_members = [
        (f"{tmp_path}/absolute", b"!"),
        ("../../up", b"!"),
        ("s/../../up", b"!"),
    ]
    members = [
        ("s/a", b"old"),
        ("s/a", b"new"),
        ("..b", b""),
        ("n" * 300, b""),
        *unsafe_members,
    ]
    tars = {"ok": make_tar(members), "cut": make_tar(members)[:-512]}
    archives = write_archives(spark, tmp_path / "in", tars)
    report = restoring.extract_archives(
        archives, "archive_path", "path", f"{tmp_path}/out"
    )
    assert to_multiset(report, "outcome") == {
        ("extracted",): 2,
        ("refused",): 3,
        ("failed",): 1,
        ("unsound",): 1,
    }
    folder = f"out/{sha256(b'ok')}"
    extracted = {
        path: data for path, data in read_tree(tmp_path).items() if path[:3] != "in/"
    }
    assert extracted == {f"{folder}/s/a": b"new", f"{folder}/..b": b""}


def test_restore_writes_table_and_reports_errors(spark, tmp_path):
    members = [
        ("a.parquet", parquet(id=[1, 1], age=[None, 5])),
        ("b.parquet", b"not parquet"),
    ]
    tars = {
        "t/name=a%2Fb/1.tar": make_tar([("a.parquet", parquet(id=[9], age=[9]))]),
        "t/name=a%2Fb/2.tar": make_tar(members),
        "t/name=a%2Fb/3.tar": b"",
    }
    archives = write_archives(spark, tmp_path, tars)
    schema = StructType.fromDDL("id bigint, age int")
    _, report = restoring.restore_from_latest_archives(
        archives, "archive_path", "name", schema, f"{tmp_path}/out"
    )
    table = pq.read_table(local(f"{tmp_path}/out/record=row"))
    assert set(to_multiset(table, "path", "name", "id", "age")) == {
        ("t/name=a%2Fb/2.tar", "a/b", 1, None),
        ("t/name=a%2Fb/2.tar", "a/b", 1, 5),
    }
    assert set(
        to_multiset(report, "status", "is_chosen", "n_members", "n_unreadable")
    ) == {
        ("ok", False, None, None),
        ("ok", True, 2, 1),
        ("truncated", False, None, None),
    }

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecourier.operators import rewriting, staging, swapping
from lakecourier.runtime import tasks
from lakecourier.sources import storage
from tests.odd_tables import NAMES
from tests.support import to_multiset, make_tree, read_tree

VERSIONED_SCHEMA = "id int, name string, version int"


def list_files_by_partition(table_path: Path) -> dict[str, list[str]]:
    return {
        str(folder.relative_to(table_path)): sorted(
            file.name for file in folder.glob("*.parquet")
        )
        for folder in {file.parent for file in table_path.rglob("*.parquet")}
    }


def test_edge_case_partition_values_are_read_as_strings(spark, tmp_path):
    df = tasks.create_config_df(
        spark, "name string, id int", [(name, n) for n, name in enumerate(NAMES)]
    )
    root = staging.stage_partitioned(df, f"{tmp_path}/t", ["name"])
    make_tree(
        tmp_path / "t",
        {"name=ann/a.tar": b"tar", "name=ann/_marker": b"", "b.tar": b"tar"},
    )
    expected = [(name if n > 2 else None, n) for n, name in enumerate(NAMES)]
    assert to_multiset(staging.read_table(spark, root, df.schema)) == Counter(expected)
    assert pq.read_schema(next((tmp_path / "t/name=0042").glob("*.parquet"))).names == [
        "id"
    ]


def test_staging_replaces_the_whole_folder(spark, own, tmp_path):
    old_files = {"stray.txt": b"1", "stale=1/f": b"2"}
    for base in (own, tmp_path):
        make_tree(base / "t", old_files)
        staging.stage_partitioned(
            spark.range(1).selectExpr("id", "1 AS k"), f"{base}/t", ["k"]
        )
        assert {path.name for path in (base / "t").glob("[!.]*")} == {"k=1", "_SUCCESS"}
    assert [path.name for path in own.iterdir()] == ["t"]
    assert not list(own.parent.glob("old-*"))
    assert (
        read_tree(next((tmp_path / storage.REPLACED_FOLDER).glob("*/t"))) == old_files
    )


def test_failed_swap_restores_original_table(spark, own, monkeypatch):
    make_tree(own, {"t/old": b"old", "incoming/new": b"new"})
    original_move = storage.move

    def move_then_remove_incoming(source, destination):
        original_move(source, destination)
        if source.endswith("/t"):
            (own / "incoming").rename(own / "taken")

    monkeypatch.setattr(storage, "move", move_then_remove_incoming)
    with pytest.raises(FileNotFoundError):
        swapping.swap_table(spark, f"file:{own}/incoming", f"file:{own}/t")
    assert read_tree(own / "t") == {"old": b"old"}


def test_failed_write_leaves_staging_unchanged(spark, tmp_path):
    make_tree(tmp_path, {"t/k=1/f": b"old"})
    df = spark.range(1).selectExpr("string(raise_error('no luck')) AS v", "id AS k")
    with pytest.raises(Exception, match="no luck"):
        staging.stage_partitioned(df, f"{tmp_path}/t", ["k"])
    assert read_tree(tmp_path) == {"t/k=1/f": b"old"}


def upsert(spark, target, *rows):
    changes_df = tasks.create_config_df(spark, VERSIONED_SCHEMA, rows)
    affected_partitions_df = rewriting.upsert(
        changes_df, str(target), ["name"], ["id"], ["version"]
    )
    return {row.path for row in affected_partitions_df.collect()}, to_multiset(
        staging.read_table(spark, str(target), changes_df.schema)
    )


def test_upsert_rewrites_only_changed_partitions(spark, own):
    target = own / "t"
    upsert(
        spark,
        target,
        (1, "a/b", 5),
        (2, "c", 5),
        (3, None, 5),
        (4, "d", 5),
        (5, "c", 5),
    )
    unchanged_files = list_files_by_partition(target)["name=d"]
    changes = [
        (1, "", 6),
        (1, "", 6),
        (2, "c", 7),
        (2, "x", 6),
        (4, "x", 4),
        (6, "e", 1),
    ]
    expected = Counter(
        [(1, None, 6), (2, "c", 7), (3, None, 5), (4, "d", 5), (5, "c", 5), (6, "e", 1)]
    )
    null_partition = "name=__HIVE_DEFAULT_PARTITION__"
    assert upsert(spark, target, *changes) == (
        {"name=a%2Fb", "name=c", "name=e", null_partition},
        expected,
    )
    assert not (target / "name=a%2Fb").exists()
    assert list_files_by_partition(target)["name=d"] == unchanged_files
    assert upsert(spark, target, *changes) == (set(), expected)
    assert [path.name for path in own.iterdir()] == ["t"]


def test_upsert_repairs_merge_interrupted_between_partitions(spark, own):
    partially_merged_df = tasks.create_config_df(
        spark, VERSIONED_SCHEMA, [(1, "old", 1), (1, "new", 2)]
    )
    staging.stage_partitioned(partially_merged_df, f"{own}/t", ["name"])
    assert upsert(spark, own / "t", (1, "new", 2)) == ({"name=old"}, {(1, "new", 2): 1})


@pytest.mark.parametrize("place", ["own", "tmp_path"])
def test_upsert_loses_no_rows_after_crash_between_renames(
    spark, request, monkeypatch, place
):
    base = request.getfixturevalue(place)
    upsert(spark, base / "t", (1, "a", 1), (2, "a", 1), (3, "b", 1), (4, "b", 1))
    changes = [(1, "a", 2), (3, "c", 2)]

    def crash_after_first_rename(swaps_df):
        (base / "t/name=a").rename(base / "aside")
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(swapping, "swap_folders", crash_after_first_rename)
        upsert(spark, base / "t", *changes)
    _, rows = upsert(spark, base / "t", *changes)
    assert rows == Counter([*changes, (2, "a", 1), (4, "b", 1)])
    assert not (base / "t" / rewriting.REWRITE_TEMP_FOLDER).exists()


@pytest.mark.parametrize("swapped", ["name=a", "name=b"])
def test_rewrite_keeps_one_row_per_id_after_interrupted_partition_change(
    spark, own, monkeypatch, swapped
):
    upsert(spark, own / "t", (1, "a", 1), (2, "a", 1), (3, "b", 1))
    original_swap_folders = swapping.swap_folders

    def crash_after_one_swap(swaps_df):
        original_swap_folders(swaps_df.filter(F.col("path") == swapped))
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(swapping, "swap_folders", crash_after_one_swap)
        upsert(spark, own / "t", (1, "b", 2))
    schema = StructType.fromDDL(VERSIONED_SCHEMA)
    rewriting.compact(spark, f"{own}/t", schema, ["name"])
    rows = to_multiset(staging.read_table(spark, f"{own}/t", schema))
    assert rows == Counter([(1, "b", 2), (2, "a", 1), (3, "b", 1)])


def test_compaction_refuses_to_drop_column_present_in_only_one_file(spark, own):
    upsert(spark, own / "t", *((n, name, 1) for n, name in enumerate("abcdz")))
    extra_column_table = pa.table(
        {"id": pa.array([9], pa.int32()), "comment": ["kept"]}
    )
    for name in "az":
        pq.write_table(
            extra_column_table, file := own / f"t/name={name}/zz-late.parquet"
        )
        with pytest.raises(ValueError, match="comment"):
            rewriting.compact(
                spark, f"{own}/t", StructType.fromDDL(VERSIONED_SCHEMA), ["name"]
            )
        file.unlink()


def test_compaction_produces_minimum_file_count(spark, own):
    name_expr = (
        "CASE WHEN id < 41 THEN 'hot/' WHEN id < 51 THEN NULL ELSE 'one' END AS name"
    )
    df = spark.range(0, 52, 1, 13).selectExpr("id DIV 2 AS id", name_expr, "7 AS level")
    df.write.partitionBy("name", "level").parquet(f"{own}/t")
    before = list_files_by_partition(own / "t")
    report_df = rewriting.compact(
        spark, f"{own}/t", df.schema, ["name", "level"], rows_per_file=10
    )
    after = list_files_by_partition(own / "t")
    assert to_multiset(report_df, "path", "files_before", "files_after") == Counter(
        (path, len(before[path]), len(after[path])) for path in before
    )
    assert sorted(map(len, after.values())) == [1, 1, 5]
    assert after["name=one/level=7"] == before["name=one/level=7"]
    compacted_df = staging.read_table(spark, f"{own}/t", df.schema)
    assert to_multiset(compacted_df) == to_multiset(df)
    assert max(to_multiset(compacted_df.select(F.input_file_name())).values()) == 10


def test_rewrite_refuses_to_drop_files_or_columns(spark, own):
    upsert(spark, own / "t", (1, "a", 1))
    make_tree(own, {"t/name=a/000000_0": b"rows in a file of another name"})
    before = read_tree(own)
    with pytest.raises(ValueError, match="name=a/000000_0"):
        upsert(spark, own / "t", (1, "a", 2))
    with pytest.raises(ValueError, match="version"):
        rewriting.compact(
            spark, f"{own}/t", StructType.fromDDL("id int, name string"), ["name"]
        )
    assert read_tree(own) == before


@pytest.mark.parametrize("wrap", ["{}", "array({})", "map('k', {})"])
def test_rewrite_refuses_to_drop_nested_field(spark, own, wrap):
    def make_nested_df(fields: str):
        home_expr = wrap.format(f"named_struct({fields})")
        return spark.range(4).selectExpr("id", "0 AS k", f"{home_expr} AS home")

    full_df = make_nested_df("'town', 't', 'street', 's'")
    pruned_df = make_nested_df("'town', 't'")
    target = staging.stage_partitioned(full_df, f"{own}/t", ["k"])
    with pytest.raises(ValueError, match="street"):
        rewriting.compact(spark, target, pruned_df.schema, ["k"], rows_per_file=2)
    with pytest.raises(ValueError, match="street"):
        rewriting.upsert(pruned_df, target, ["k"], ["id"], ["id"])
    rewriting.compact(spark, target, full_df.schema, ["k"])


@pytest.mark.parametrize("most_named", [2, 3])
def test_partition_filter_returns_same_rows_by_predicate_and_by_join(
    spark, monkeypatch, most_named
):
    monkeypatch.setattr(rewriting, "MAX_NAMED_PARTITIONS", most_named)
    df = spark.sql(
        "SELECT * FROM VALUES ('a/b'), ('b'), ('é'), ('é'), ('😀'), (NULL) t(k)"
    )
    partitions_df = spark.sql("SELECT * FROM VALUES ('a/b'), ('é'), (NULL) t(k)")
    assert to_multiset(rewriting._filter_to_partitions(df, partitions_df, ["k"])) == {
        ("a/b",): 1,
        ("é",): 2,
        (None,): 1,
    }

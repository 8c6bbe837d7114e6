from __future__ import annotations

from collections import Counter

from lakecourier.operators import cataloging, publishing, staging, verifying
from lakecourier.runtime import tasks
from tests.support import to_multiset, make_tar, make_tree, read_tree


def test_verifies_tars_against_source_partitions(spark, tmp_path):
    tree = {
        "k=1/a": b"1",
        "k=1/s/.b": b"",
        "k=1/old.tar": b"",
        "k=2": None,
        "file": b"",
    }
    make_tree(tmp_path, tree)
    all_members = [("s/.b", b""), ("a", b"1")]
    cases = {
        "same": (
            "k=1",
            make_tar([("a", b"0"), *all_members]),
            (2, 0, 0, 0, "identical"),
        ),
        "altered": (
            "k=1",
            make_tar([*all_members, ("a", b"2")]),
            (1, 1, 0, 0, "incomplete"),
        ),
        "renamed": ("k=1", make_tar([("A", b"1")]), (0, 0, 2, 1, "incomplete")),
        "more": (
            "k=1",
            make_tar([*all_members, ("old.tar", b"")]),
            (2, 0, 0, 1, "superset"),
        ),
        "empty": ("k=2", make_tar([]), (0, 0, 0, 0, "identical")),
        "gone": ("k=3", make_tar(all_members), (None, None, None, None, "no_source")),
        "no folder": ("file", make_tar([]), (None, None, None, None, "no_source")),
        "cut": (
            "k=3",
            make_tar(all_members)[:600],
            (None, None, None, None, "unsound"),
        ),
        "vanished": ("k=1", None, (None, None, None, None, "unsound")),
    }
    schema = "path string, root string, partition_name string, content binary"
    tars_df = tasks.create_config_df(
        spark, schema, [(p, f"file:{tmp_path}", *c[:2]) for p, c in cases.items()]
    )
    actual = to_multiset(verifying.verify_against_source(tars_df, "content"))
    assert actual == Counter((path, *case[2]) for path, case in cases.items())
    assert read_tree(tmp_path) == tree


def test_sync_partitions_updates_catalog_after_publish(spark, own):
    def stage(folder: str, *names: str | None) -> str:
        df = tasks.create_config_df(
            spark, "id int, name string", list(enumerate(names))
        )
        return staging.stage_partitioned(df, f"{own}/{folder}", ["name"])

    target = stage("target", "old", "0042", "a/b")
    table_clauses = f"USING parquet PARTITIONED BY (name) LOCATION '{target}'"
    spark.sql(f"CREATE TABLE t (id int, name string) {table_clauses}")
    cataloging.sync_partitions(spark, "t")
    assert spark.table("t").count() == 3
    publishing.publish_table(
        spark, stage("staging", "0042", None, "Old"), target, "overwrite"
    )
    make_tree(own / "target", {"loose": b"", "_temporary/0": None, "other=1": None})
    assert dict(cataloging.sync_partitions(spark, "t").collect()) == {
        "name=old": "dropped",
        "name=a%2Fb": "dropped",
        "name=0042": "kept",
        "name=Old": "added",
        "name=__HIVE_DEFAULT_PARTITION__": "added",
    }
    assert to_multiset(spark.table("t")) == Counter(
        [(0, "0042"), (1, None), (2, "Old")]
    )
    assert to_multiset(cataloging.sync_partitions(spark, "t"), "action") == {
        ("kept",): 3
    }
    spark.sql("DROP TABLE t")

"""Test the physical plan properties that scalability depends on."""

from __future__ import annotations

import re

import pytest

from lakecourier.cli import QUERIES
from lakecourier.queries import archives, lake, store

JVM_ONLY_QUERIES = [
    q for q in QUERIES.values() if q.__module__ in (lake.__name__, store.__name__)
]


def explain_plan(df) -> str:
    parse_mode = (
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString
    )
    return df._jdf.queryExecution().explainString(parse_mode("formatted"))


def scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", scan))
        for scan in re.findall(r"ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES, ids=lambda query: query.__name__)
def test_reports_avoid_python_udfs_cross_joins_and_single_partitions(spark, odd, query):
    plan = explain_plan(query(spark, odd))
    assert not re.search(
        "Python|MapInArrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_predicate_pushdown_and_column_pruning(spark, odd):
    plan = explain_plan(lake.latest_partition(spark, odd))
    assert re.search(r"PushedFilters: .*EqualTo\(is_dir,true\)", plan)
    assert scanned_columns(plan) == [{"root", "path", "is_dir", "modified_at"}]

    plan = explain_plan(store.upload_outcomes(spark, odd))
    assert re.search(r"PushedFilters: .*EqualTo\(http_method,PUT\)", plan)
    assert "url" not in scanned_columns(plan)[0]


def test_presigning_and_verification_do_not_shuffle(spark, odd):
    for query in (store.presign_objects, archives.verify_archives):
        assert not re.search(r"\bExchange\b", explain_plan(query(spark, odd)))


def test_archive_audit_scans_content_once_without_shuffle(spark, odd):
    plan = explain_plan(archives.sample_archive_audit(spark, odd))
    assert sorted(scanned_columns(plan), key=sorted) == [
        {"bucket_name", "content", "path"},
        {"bucket_name", "cut_off", "group_size"},
    ]
    assert not re.search(r"\bExchange\b", plan)

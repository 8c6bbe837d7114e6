from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakecourier.runtime import scratch, tasks
from tests.support import to_multiset, local


def test_run_folder_is_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(local(scratch.get_run_folder(spark))).parent == Path(checkpoint_dir)


def test_cluster_never_falls_back_to_local_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch._get_local_mode_folder("yarn")


@pytest.mark.parametrize("n_tasks, tolerance", [(4, 1.02), (32, 1.3)])
def test_files_are_balanced_across_tasks_by_size(
    spark, monkeypatch, n_tasks, tolerance
):
    monkeypatch.setattr(tasks, "task_count", lambda _: n_tasks)
    size_expr = F.expr(
        f"CASE WHEN id < {4 * n_tasks} THEN 9000 + id WHEN id % 7 > 0 THEN id % 5 END"
    )
    files = spark.range(2000).select("id", size_expr.alias("size"))
    balanced_df = tasks.balance(files.union(files.filter("id = 999")), "size", "id")
    assert balanced_df.columns == ["id", "size"]
    task_stats = (
        balanced_df.groupBy(F.spark_partition_id())
        .agg(F.sum("size"), F.count("*"))
        .collect()
    )
    _, task_bytes, counts = zip(*task_stats)
    assert (len(task_bytes), sum(counts)) == (n_tasks, 2001)
    assert max(task_bytes) <= tolerance * sum(task_bytes) / n_tasks


def test_saved_step_is_not_recomputed_on_read(spark, tmp_path):
    def record_call_and_double(number):
        (tmp_path / uuid.uuid4().hex).touch()
        return (number * 2,)

    saved_df = scratch.save(
        tasks.extend_rows(
            spark.range(5), record_call_and_double, ["id"], "twice bigint"
        )
    )
    assert (
        to_multiset(saved_df)
        == to_multiset(saved_df)
        == {(n, 2 * n): 1 for n in range(5)}
    )
    assert len(list(tmp_path.iterdir())) == 5


def test_scope_deletes_only_its_own_tables(spark):
    unscoped_df = scratch.save(spark.range(2))
    with scratch.scope(spark):
        scoped_files = scratch.save(spark.range(2)).inputFiles()
    assert unscoped_df.count() == 2
    assert not any(Path(file.removeprefix("file://")).exists() for file in scoped_files)


def test_step_failed_error_retains_all_results_after_scope_exit(spark):
    results = spark.range(4).selectExpr("id", "if(id = 1, 'no luck', NULL) AS error")
    assert scratch.save_results(results, "trying", "record").count() == 4
    with pytest.raises(
        scratch.StepFailed, match="trying failed for 1 .* no luck"
    ) as exc_info:
        with scratch.scope(spark):
            scratch.save_results(results, "trying", "raise")
    assert exc_info.value.receipts.count() == 4


def test_explode_rows_aligns_results_with_input_rows_across_batches(spark):
    n_results = 2 * tasks.BATCH_ROWS + 1
    exploded_df = tasks.explode_rows(
        spark.range(3).coalesce(1),
        lambda row_id: ((row_id, n) for n in range(n_results * row_id)),
        ["id"],
        "echo bigint, n int",
    )
    counts = exploded_df.groupBy("id", "echo").agg(F.count_distinct("n"))
    assert set(to_multiset(counts)) == {(1, 1, n_results), (2, 2, 2 * n_results)}


def test_repartition_for_io_distributes_small_table_across_all_tasks(spark):
    grouped_df = spark.range(100).groupBy((F.col("id") % 50).alias("key")).count()
    partition_ids = tasks.repartition_for_io(grouped_df, "key").select(
        F.spark_partition_id()
    )
    assert len(to_multiset(partition_ids)) == tasks.task_count(spark)


def test_qualify_location_matches_spark_path_resolution(spark):
    assert scratch.qualify_location(spark, "/a b/c%2F/") == "file:/a b/c%2F"
    assert scratch.qualify_location(spark, "s3a://bucket/a/") == "s3a://bucket/a"
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.defaultFS", "hdfs://localhost:8020")
    try:
        for location in ("/a b/c%2F/", "hdfs:///a b/c%2F"):
            assert (
                scratch.qualify_location(spark, location)
                == "hdfs://localhost:8020/a b/c%2F"
            )
        assert scratch.qualify_location(spark, "a").startswith(
            "hdfs://localhost:8020/user/"
        )
        assert scratch.qualify_location(spark, "file:///a") == "file:/a"
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)

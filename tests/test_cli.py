from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from lakecourier import cli
from lakecourier.operators.objects import Bucket
from tests.support import make_tree, read_tree

STORE_ARGS = "--bucket b --endpoint https://store.invalid"
API_ARGS = "--token-url https://auth.invalid --notice-url https://api.invalid"
CONSUMER_ARGS = f"{STORE_ARGS} {API_ARGS} --producer-id p --client-id c --dry-run sent"


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    """Return a function that runs a CLI command in `tmp_path` with dummy secrets."""
    for env_var in (
        "AWS_ACCESS_KEY_ID",
        "AWS_SECRET_ACCESS_KEY",
        "LAKECOURIER_CLIENT_SECRET",
        "LAKECOURIER_SIGNATURE",
    ):
        monkeypatch.setenv(env_var, "made-up")
    monkeypatch.setattr(cli, "build_session", lambda **_: spark)
    monkeypatch.chdir(tmp_path)
    input_df = spark.range(3).selectExpr("id", "id % 2 AS k", "date'2024-01-01' AS day")
    input_df.write.parquet(f"{tmp_path}/rows")
    return lambda command_line: cli.main(command_line.split())


def test_presigned_urls_are_written_but_not_printed(command, capsys):
    table_args = "--input rows --staging s --by k --select all"
    command_line = f"archive-and-deliver {table_args} {STORE_ARGS} --dry-run sent"
    assert command(command_line) == 0
    stdout = capsys.readouterr().out
    assert "k=1~" in stdout and "X-Amz" not in stdout
    assert command(f"{command_line} --output links") == 0
    assert all(
        "X-Amz-Signature" in url
        for url in pq.read_table("links")["get_url"].to_pylist()
    )


def test_stage_archive_and_publish(command, tmp_path):
    assert (
        command(
            "stage-and-archive --input rows --staging s --by k --archive-name a.tar"
        )
        == 0
    )
    assert (
        command(
            "archive-folders s --select all --archive-area area --archive-name b.tar"
        )
        == 0
    )
    assert command("publish --staging s --target t") == 0
    assert set(read_tree(tmp_path / "area")) == {"s/k=0/b.tar", "s/k=1/b.tar"}
    assert len(list(tmp_path.glob("s/*/a.tar"))) == 1
    assert pq.read_table("t").num_rows == 3


def test_missing_folder_returns_nonzero_exit_code(command):
    assert command("archive-folders missing --beside") == 1


def test_failed_step_is_reported_on_stderr(command, tmp_path, capsys):
    make_tree(tmp_path, {"s/k=1/f": b"", "t/k=1": b"a file in the way"})
    assert command("publish --staging s --target t") == 1
    assert "publishing failed" in capsys.readouterr().err


def test_release_commands_publish_to_target(command, tmp_path):
    make_tree(tmp_path, {"s/t/k=1/f": b"1"})
    assert (
        command(
            f"release-folders --staging s --archive-area a --target out {CONSUMER_ARGS}"
        )
        == 0
    )
    path_args = "--staging s2 --target t2 --ledger ledger"
    assert (
        command(
            f"release-loads --input rows --by k --load-column day {path_args} {CONSUMER_ARGS}"
        )
        == 0
    )
    assert read_tree(tmp_path / "out") == {"t/k=1/f": b"1"}
    assert pq.read_table("t2").num_rows == 3


def test_query_runs_by_name(command, odd, capsys):
    assert command(f"query latest_partition --data-dir {odd}") == 0
    assert "n_partitions" in capsys.readouterr().out


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(query.__doc__ in help_text for query in cli.QUERIES.values())


def test_missing_secret_error_names_env_var(command, monkeypatch):
    monkeypatch.delenv("AWS_SECRET_ACCESS_KEY")
    with pytest.raises(SystemExit, match="AWS_SECRET_ACCESS_KEY"):
        command(f"archive-and-deliver --input rows --staging s --by k {STORE_ARGS}")


def test_version_release_ingest_and_rollback(command, spark, tmp_path):
    spark.read.parquet(f"{tmp_path}/rows").write.partitionBy("k").parquet(
        f"{tmp_path}/s/t"
    )
    spark.sql("SELECT 't' root, 'append' publish_mode").write.parquet(
        f"{tmp_path}/settings"
    )
    spark.sql("SELECT 'p' producer_id, 'made-up' signature").write.parquet(
        f"{tmp_path}/producers"
    )
    path_args = "--settings settings --staging s --archive-area a --target lake"
    assert command(f"release-versions {path_args} {CONSUMER_ARGS} --rate 100") == 0

    spark.read.json(f"{tmp_path}/sent/api/log").write.parquet(f"{tmp_path}/notices")
    ingest_args = "--notices notices --producers producers --schema id:bigint --partition-column k"
    assert command(f"ingest-archives {ingest_args} --table loaded --dry-run sent") == 0
    assert pq.read_table("loaded").num_rows == pq.read_table("lake/t").num_rows == 3

    assert command("roll-back --target lake --output undone") == 0
    assert pq.read_table("undone")["version"].to_pylist() == ["base"]

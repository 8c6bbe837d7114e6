from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from lakecourier.operators import staging
from lakecourier.runtime import tasks
from lakecourier.sources.catalog import SCHEMAS
from lakecourier.streaming import changes, publishing, requests, tables
from tests.support import to_multiset, make_tree, read_tree

START = datetime(2024, 3, 1, tzinfo=UTC)


def at_minute(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


class StreamSource:
    def __init__(self, spark, folder: Path, schema: str):
        self.spark = spark
        self.folder = str(make_tree(folder, {}))
        self.schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self.folder)

    def add(self, *rows: tuple):
        batch_df = tasks.create_config_df(self.spark, self.schema, rows)
        batch_df.coalesce(1).write.mode("append").parquet(self.folder)
        return self.stream


def run_one_batch(writer) -> None:
    """Start a streaming query, process all available data as one micro-batch, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def delete_last_commit(job_folder: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before the batch commits."""
    commits_folder = job_folder / "progress/commits"
    last_batch_id = max(
        int(path.name) for path in commits_folder.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_folder / name).unlink(missing_ok=True)


def request(
    request_id, minutes, status=200, method="PUT", route="stream", key="k", size=10
):
    return (
        request_id,
        "b",
        key,
        method,
        route,
        None,
        at_minute(minutes),
        1,
        size,
        status,
        START,
    )


def make_change_row(change_id, path, minutes, kind="write", is_dir=False, length=1):
    return change_id, "t", path, kind, is_dir, length, at_minute(minutes), START


def make_notice_row(notice_id, minutes, key="k", status=200):
    return (
        notice_id,
        "",
        f'{{"url": "https://h/b/{key}?x"}}',
        at_minute(minutes),
        status,
        START,
    )


def test_keyed_table_keeps_latest_row_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 2)
    table = tables.BatchTable(spark, str(tmp_path), ["k"])
    for batch_id, rows in [
        (0, [(1, "a"), (2, "a")]),
        (1, [(1, "b")]),
        (2, [(None, "c")]),
        (2, [(1, "x")]),
    ]:
        table.write(tasks.create_config_df(spark, "k int, v string", rows), batch_id)
    current_df = tables.BatchTable(spark, str(tmp_path), ["k"]).read()
    assert set(to_multiset(current_df)) == {(1, "b"), (2, "a"), (None, "c")}
    assert not any("batch-000000000000" in file for file in current_df.inputFiles())
    with pytest.raises(RuntimeError, match="progress was lost"):
        table.write(current_df, 0)


def test_upload_health_counts_late_rows_and_ignores_duplicates(spark, tmp_path):
    source = StreamSource(spark, tmp_path / "in", SCHEMAS["store_requests"])
    job = requests.UploadHealth(spark, f"{tmp_path}/job")
    run_one_batch(
        job.writer(
            source.add(
                request(1, 0), request(2, 60_000, 503), request(3, 1, method="GET")
            )
        )
    )
    run_one_batch(
        job.writer(
            source.add(
                request(1, 0),
                request(4, 59, None),
                request(5, 2, 204, route="spool", size=None),
            )
        )
    )
    assert set(to_multiset(job.result())) == {
        ("b", at_minute(0), 3, 2, 1, 0, 1, 10),
        ("b", at_minute(60_000), 1, 0, 0, 1, 0, 0),
    }


def test_watermark_bounds_deduplication_state(spark, tmp_path):
    source = StreamSource(spark, tmp_path / "in", SCHEMAS["store_requests"])
    job = requests.UploadHealth(spark, f"{tmp_path}/job")
    for day in range(3):
        rows = [
            (*request(10 * day + n, 0)[:-1], START + timedelta(days=day))
            for n in range(5)
        ]
        writer = job.writer(source.add(*rows, *rows), horizon=timedelta(hours=1))
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    state_row_counts = {
        op.operatorName: op.numRowsTotal for op in query.lastProgress.stateOperators
    }
    assert (job.result().first().n_puts, state_row_counts["dedupeWithinWatermark"]) == (
        15,
        5,
    )


def test_ledger_ignores_stale_values_and_replayed_batch(spark, tmp_path):
    source = StreamSource(spark, tmp_path / "in", SCHEMAS["store_requests"])
    job = requests.DeliveryLedger(spark, f"{tmp_path}/job")
    run_one_batch(
        job.writer(source.add(request(5, 10, size=None), request(6, 10, None, "GET")))
    )
    run_one_batch(
        job.writer(
            source.add(
                request(1, 0), request(2, 1, method="GET"), request(5, 10, size=None)
            )
        )
    )
    delete_last_commit(tmp_path / "job")
    run_one_batch(job.writer(source.stream))
    run_one_batch(
        job.writer(source.add(request(2, 1, method="GET"), request(3, 2, 500)))
    )
    assert list(to_multiset(job.result())) == [
        ("b", "k", 5, at_minute(10), None, 1, 6, "GET", None)
    ]


@pytest.mark.parametrize("named", [1, requests.MAX_NAMED_SLOTS])
def test_notices_match_within_url_lifetime_after_upload(
    spark, tmp_path, monkeypatch, named
):
    monkeypatch.setattr(requests, "MAX_NAMED_SLOTS", named)
    uploads = StreamSource(spark, tmp_path / "uploads", SCHEMAS["store_requests"])
    notices = StreamSource(spark, tmp_path / "notices", SCHEMAS["upload_notices"])
    job = requests.NoticeMatcher(spark, f"{tmp_path}/job")
    run_one_batch(
        job.writer(
            uploads.add(request(1, 50), request(2, 50, key="other")),
            notices.add(make_notice_row(9, 110)),
        )
    )
    late_notices = [
        make_notice_row(7, 50),
        make_notice_row(6, 50),
        make_notice_row(9, 110),
        make_notice_row(1, 49.99),
        make_notice_row(2, 110.01),
        make_notice_row(3, 60, status=500),
    ]
    run_one_batch(
        job.writer(
            uploads.add(request(3, 110), request(4, 111), request(1, 50)),
            notices.add(*late_notices),
        )
    )
    assert to_multiset(job.result()) == Counter(
        [
            (1, "b", "k", 3, 6, at_minute(50)),
            (2, "b", "other", 0, None, None),
            (3, "b", "k", 2, 9, at_minute(110)),
            (4, "b", "k", 0, None, None),
        ]
    )


def test_deleting_latest_partition_falls_back_to_previous(spark, tmp_path):
    source = StreamSource(spark, tmp_path / "in", SCHEMAS["lake_changes"])
    job = changes.LatestPartitions(spark, f"{tmp_path}/job")
    run_one_batch(
        job.writer(
            source.add(
                make_change_row(1, "a", 1, is_dir=True),
                make_change_row(3, "b", 5, is_dir=True),
                make_change_row(4, "f", 9),
            )
        )
    )
    assert list(to_multiset(job.result())) == [("t", "b", at_minute(5), 2)]
    run_one_batch(
        job.writer(
            source.add(
                make_change_row(5, "b", 5, "delete"),
                make_change_row(2, "a", 0, "delete"),
            )
        )
    )
    assert list(to_multiset(job.result())) == [("t", "a", at_minute(1), 1)]
    run_one_batch(job.writer(source.add(make_change_row(6, "a", 2))))
    assert job.result().isEmpty()


def test_late_write_merges_two_session_windows(spark, tmp_path):
    source = StreamSource(spark, tmp_path / "in", SCHEMAS["lake_changes"])
    job = changes.IdlePartitions(spark, f"{tmp_path}/job")
    run_one_batch(
        job.writer(
            source.add(
                make_change_row(1, "k=1/a", 0),
                make_change_row(2, "k=1/a", 60),
                make_change_row(3, "k=1/b", 90.01),
            )
        )
    )
    assert job.result().count() == 3
    run_one_batch(
        job.writer(
            source.add(
                make_change_row(4, "k=1/c", 30, length=None),
                make_change_row(1, "k=1/a", 0),
                make_change_row(5, "k=1/x.tar", 80),
            )
        )
    )
    assert set(to_multiset(job.result())) == {
        ("t", "k=1", at_minute(0), at_minute(90), 3, 2),
        ("t", "k=1", at_minute(90.01), at_minute(120.01), 1, 1),
    }


def test_rows_are_appended_exactly_once_across_failures(spark, tmp_path):
    source = StreamSource(spark, tmp_path / "in", "id int, name string")
    target = tmp_path / "target"

    def publish():
        run_one_batch(
            publishing.append_writer(
                source.stream,
                f"{tmp_path}/staging",
                str(target),
                ["name"],
                f"{tmp_path}/job",
            )
        )

    source.add((1, "a"), (1, "a"))
    publish()
    delete_last_commit(tmp_path / "job")
    publish()
    assert read_tree(tmp_path / "staging") == {}

    source.add((2, "a"), (3, "b"))
    make_tree(target, {"name=b": b"a file in the way"})
    with pytest.raises(StreamingQueryException):
        publish()
    (target / "name=b").rename(tmp_path / "out of the way")
    publish()
    published_df = staging.read_table(spark, str(target), source.stream.schema)
    assert to_multiset(published_df) == {(1, "a"): 2, (2, "a"): 1, (3, "b"): 1}
    assert not any(read_tree(tmp_path / "staging").values())


def test_only_superseded_folders_from_current_run_are_deleted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 2)
    previous_run, current_run = (
        tables.BatchTable(spark, f"{tmp_path}/t", ["id"]) for _ in range(2)
    )
    for batch_id in range(6):
        (current_run if batch_id else previous_run).write(
            spark.range(batch_id, batch_id + 2), batch_id
        )
    remaining_folders = sorted(
        (path.name[0], int(path.name[-2:])) for path in (tmp_path / "t").iterdir()
    )
    assert remaining_folders == [
        ("b", 0),
        ("b", 3),
        ("b", 4),
        ("b", 5),
        ("s", 3),
        ("s", 5),
    ]
    assert current_run.read().count() == 7
    with pytest.raises(RuntimeError, match="progress was lost"):
        current_run.has(0)

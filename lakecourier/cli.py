"""The command line: one command per job.

Secrets come from the environment and never from arguments, which other users can see. Results
are written to `--output`, or shown without their download links.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakecourier.jobs import (
    archive,
    deliver,
    ingest,
    offload,
    recall,
    release,
    versioned_release,
)
from lakecourier.jobs import republish as cycle
from lakecourier.jobs.consumer import Consumer
from lakecourier.operators import (
    archiving,
    cataloging,
    direct_upload,
    expiring,
    open_uploads,
    outbox,
    publishing,
)
from lakecourier.operators.announcing import Api, Producer
from lakecourier.operators.archiving import Placement
from lakecourier.operators.objects import Bucket
from lakecourier.queries import archives, lake, people, store
from lakecourier.reports import releases
from lakecourier.runtime import scratch, tasks
from lakecourier.runtime.session import build_session
from lakecourier.sources import listing
from lakecourier.sources.dry_run import DryRunApi, DryRunStore
from lakecourier.sources.http import HttpTransport, Transport

Arguments = argparse.Namespace

QUERIES = {
    name: query
    for module in (archives, lake, people, store)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
    and name[0] != "_"
}

# Columns that hold a working link, or may quote one.
_URL_COLUMNS = ("get_url", "put_url", "api_reply")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a step failed or any row reports an error."""
    args = _build_parser().parse_args(argv)
    spark = build_session(local_cores=args.local_cores)
    try:
        return _run_command(spark, args)
    except scratch.StepFailed as failure:
        print(failure, file=sys.stderr)
        return 1


def _run_command(spark: SparkSession, args: Arguments) -> int:
    with scratch.scope(spark):
        result = args.command(spark, args)
        if args.output:
            result = scratch.save(result, args.output)
        else:
            result.drop(*_URL_COLUMNS).show(args.show, truncate=False)
        has_errors = (
            "error" in result.columns
            and not result.filter("error IS NOT NULL").isEmpty()
        )
    return int(has_errors)


def stage_and_archive(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage a Parquet table by some columns and pack its partitions into tars."""
    return archive.stage_and_archive(
        _read_parquet(spark, args.input),
        args.staging,
        args.by,
        args.select,
        _build_placement(args),
        time_column=args.time_column,
        max_volume_bytes=args.max_volume_bytes,
    )


def archive_and_deliver(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage and archive a Parquet table, upload the tars, and give their download links."""
    return archive.archive_and_deliver(
        _read_parquet(spark, args.input),
        args.staging,
        args.by,
        _build_bucket(args),
        _build_store_transport(spark, args),
        args.select,
        time_column=args.time_column,
        max_volume_bytes=args.max_volume_bytes,
    )


def archive_folders(spark: SparkSession, args: Arguments) -> DataFrame:
    """Pack the newest partition, or all, of existing table folders."""
    pack = (
        archiving.archive_latest
        if args.select == "latest"
        else archiving.archive_partitions
    )
    return pack(
        listing.create_roots_df(spark, *args.roots),
        _build_placement(args),
        on_error="record",
    )


def publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Move a staging folder's partitions into a target table."""
    return publishing.publish_table(spark, args.staging, args.target, args.mode)


def republish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage and archive a Parquet table, replace the target by it, and clean up."""
    return cycle.republish(
        _read_parquet(spark, args.input), args.staging, args.target, args.by
    )


def sync_catalog(spark: SparkSession, args: Arguments) -> DataFrame:
    """Make a catalog table's partitions match its folders."""
    return cataloging.sync_partitions(spark, args.table)


def upload_objects(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upload files with their buckets' credentials, in parts, and resume what was begun."""
    tables = (_read_parquet(spark, path) for path in (args.objects, args.buckets))
    return direct_upload.upload_objects(
        *tables,
        _build_store_transport(spark, args),
        args.part_bytes,
        "record",
        args.keep_unfinished,
    )


def audit_open_uploads(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the unfinished uploads of all buckets, and which of them a restart would finish."""
    tables = (_read_parquet(spark, path) for path in (args.objects, args.buckets))
    return open_uploads.audit_open_uploads(
        *tables, HttpTransport(args.timeout), "record"
    )


def register_uploads(spark: SparkSession, args: Arguments) -> DataFrame:
    """Tell the consumer's API the download link of each uploaded object."""
    tables = (
        _read_parquet(spark, path)
        for path in (args.objects, args.buckets, args.producers)
    )
    if args.outbox:
        states = deliver.register_through_outbox(
            *tables, _build_api(spark, args), args.outbox
        )
        return _with_status_error(states, "accepted")
    return deliver.register_uploads(*tables, _build_api(spark, args))


def drain_outbox(spark: SparkSession, args: Arguments) -> DataFrame:
    """Send the notices that are still pending in an outbox."""
    states = outbox.drain(
        args.outbox, _read_parquet(spark, args.producers), _build_api(spark, args)
    )
    return _with_status_error(states, "accepted")


def deliver_and_announce(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stream finished archives to their buckets and announce them."""
    tables = (
        _read_parquet(spark, path)
        for path in (args.objects, args.buckets, args.producers)
    )
    inventory = _read_parquet(spark, args.inventory) if args.inventory else None
    return deliver.deliver_and_notify(
        *tables,
        _build_api(spark, args),
        _build_store_transport(spark, args),
        inventory=inventory,
    )


def release_folders(spark: SparkSession, args: Arguments) -> DataFrame:
    """Archive, deliver, announce and publish every table folder of a staging area."""
    areas = (args.staging, args.archive_area, args.target)
    options = {"overwrite": args.overwrite, "max_volume_bytes": args.max_volume_bytes}
    return release.release_folders(
        spark, *areas, _build_consumer(spark, args), **options
    )


def release_datasets(spark: SparkSession, args: Arguments) -> DataFrame:
    """Release each table folder to its own bucket, by its own producer and publish mode."""
    tables = (
        _read_parquet(spark, path)
        for path in (args.settings, args.buckets, args.producers)
    )
    areas = (args.staging, args.archive_area, args.target)
    return release.release_datasets(
        *tables, _build_api(spark, args), *areas, _build_store_transport(spark, args)
    )


def release_loads(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage, deliver, announce and append each load of a table that is not released yet."""
    rows = _read_parquet(spark, args.input)
    folders = (args.staging, args.target, args.ledger)
    days = release.release_loads(
        rows, args.load_column, args.by, *folders, _build_consumer(spark, args)
    )
    return tasks.create_config_df(
        spark, "released_load string", [(day,) for day in days]
    )


def release_versions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Deliver and announce each table folder, and publish it as a version that can be undone."""
    settings = _read_parquet(spark, args.settings)
    areas = (args.staging, args.archive_area, args.target)
    return versioned_release.release_versions(
        settings, _build_consumer(spark, args), *areas, switch=not args.prepare_only
    )


def roll_back(spark: SparkSession, args: Arguments) -> DataFrame:
    """Undo the last versioned release of every table in a target area."""
    return versioned_release.roll_back(spark, args.target)


def release_history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show what each versioned release in a target area changed, and whether its files are whole."""
    return releases.get_release_history(listing.list_tables(spark, args.target))


def release_changes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Give the rows that were added to a versioned table, and removed from it, since a version."""
    schema = StructType.fromDDL(args.schema)
    return releases.diff_version_rows(spark, args.table, schema, args.since, args.until)


def expire_versions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Take the files of old versions out of every table in a target area."""
    return expiring.expire_versions(
        listing.list_tables(spark, args.target), args.keep, "record"
    )


def offload_partitions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy cold partitions to their buckets, prove the copies, and record which files may go."""
    tables = (_read_parquet(spark, path) for path in (args.settings, args.buckets))
    return offload.offload_cold_partitions(
        args.target,
        args.before,
        *tables,
        args.record,
        _build_store_transport(spark, args),
    )


def recall_table(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bring a table's offloaded files back from their buckets, checked against the record."""
    wanted = listing.create_roots_df(spark, args.table)
    buckets = _read_parquet(spark, args.buckets)
    receipts = recall.recall_partitions(
        wanted, buckets, args.record, _build_store_transport(spark, args)
    )
    return scratch.save_results(receipts, "recalling", "raise")


def ingest_archives(spark: SparkSession, args: Arguments) -> DataFrame:
    """Download the announced archives and load their rows into a table, each archive once."""
    tables = (_read_parquet(spark, path) for path in (args.notices, args.producers))
    layout = (StructType.fromDDL(args.schema), args.partition_column)
    outcomes = ingest.ingest_archives(
        *tables, args.table, *layout, _build_store_transport(spark, args)
    )
    return _with_status_error(outcomes, "loaded")


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query over a folder of Parquet tables."""
    return QUERIES[args.name](spark, scratch.qualify_location(spark, args.data_dir))


def _with_status_error(rows: DataFrame, status: str) -> DataFrame:
    return rows.selectExpr("*", f"nullif(status, '{status}') AS error")


def _read_parquet(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(scratch.qualify_location(spark, location))


def _get_secret(variable: str) -> str:
    if variable not in os.environ:
        raise SystemExit(f"set the environment variable {variable}")
    return os.environ[variable]


def _build_placement(args: Arguments) -> Placement:
    if args.archive_area:
        return Placement.in_area(args.archive_area, args.archive_name)
    return (Placement.beside if args.beside else Placement.inside)(args.archive_name)


def _build_bucket(args: Arguments) -> Bucket:
    keys = _get_secret("AWS_ACCESS_KEY_ID"), _get_secret("AWS_SECRET_ACCESS_KEY")
    bucket = Bucket(args.bucket, args.endpoint, *keys, max_put_bytes=args.max_put_bytes)
    return replace(bucket, region=args.region) if args.region else bucket


def _build_store_transport(spark: SparkSession, args: Arguments) -> Transport:
    if args.dry_run:
        return DryRunStore(f"{scratch.qualify_location(spark, args.dry_run)}/store")
    return HttpTransport(args.timeout)


def _build_api(spark: SparkSession, args: Arguments) -> Api:
    transport = HttpTransport(args.timeout)
    if args.dry_run:
        transport = DryRunApi(f"{scratch.qualify_location(spark, args.dry_run)}/api")
    return Api(args.token_url, args.notice_url, transport, args.max_attempts, args.rate)


def _build_consumer(spark: SparkSession, args: Arguments) -> Consumer:
    secrets = _get_secret("LAKECOURIER_CLIENT_SECRET"), _get_secret(
        "LAKECOURIER_SIGNATURE"
    )
    producer = Producer(args.producer_id, args.client_id, *secrets, args.scope)
    return Consumer(
        _build_bucket(args),
        producer,
        _build_api(spark, args),
        _build_store_transport(spark, args),
    )


def _build_option_group(*required: str, **optional: dict) -> argparse.ArgumentParser:
    """A group of options that several commands share."""
    group = argparse.ArgumentParser(add_help=False)
    for flag in required:
        group.add_argument(f"--{flag}", required=True)
    for name, settings in optional.items():
        group.add_argument(f"--{name.replace('_', '-')}", **settings)
    return group


def _build_parser() -> argparse.ArgumentParser:
    common = _build_option_group(
        local_cores={
            "type": int,
            "help": "run Spark on this machine, with so many cores",
        },
        output={"help": "a new folder for the result, as Parquet"},
        show={
            "type": int,
            "default": 50,
            "help": "how many rows to show without --output",
        },
    )
    table = _build_option_group("input", "staging", by={"nargs": "+", "required": True})
    select = _build_option_group(
        select={"choices": ["latest", "all"], "default": "latest"}
    )
    timed = _build_option_group(
        time_column={"help": "the column whose greatest value dates a partition"}
    )
    volumes = _build_option_group(
        max_volume_bytes={"type": int, "help": "cut partitions into volumes"}
    )
    placement = _build_option_group(
        archive_area={"help": "keep tars here, not inside their partitions"},
        beside={"action": "store_true", "help": "write the tar next to its partition"},
        archive_name={"help": "by default yyyyMMddHHmmss.tar"},
    )
    patience = {
        "type": float,
        "default": 120.0,
        "help": "seconds to wait for a silent server",
    }
    network = _build_option_group(
        timeout=patience,
        dry_run={
            "metavar": "FOLDER",
            "help": "keep uploads and notices here instead of sending",
        },
    )
    limit = {"type": int, "help": "what the store takes in one PUT"}
    bucket = _build_option_group("bucket", "endpoint", region={}, max_put_bytes=limit)
    pressure = {
        "max_attempts": {"type": int, "default": 3, "help": "tries per notice"},
        "rate": {"type": float, "help": "notices per second, over all tasks"},
    }
    api = _build_option_group("token-url", "notice-url", **pressure)
    consumer = [
        bucket,
        api,
        network,
        _build_option_group("producer-id", "client-id", scope={}),
    ]
    uploads = [_build_option_group("objects", "buckets", "producers"), api, network]

    parser = argparse.ArgumentParser(prog="lakecourier", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *groups: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        about = command.__doc__
        added = commands.add_parser(
            name, help=about, description=about, parents=[*groups, common]
        )
        added.set_defaults(command=command)
        return added

    add(stage_and_archive, table, select, timed, volumes, placement)
    add(archive_and_deliver, table, select, timed, volumes, bucket, network)
    add(archive_folders, select, placement).add_argument(
        "roots", nargs="+", metavar="ROOT"
    )
    modes = {"choices": ["append", "overwrite", "replace"], "default": "append"}
    add(publish, _build_option_group("staging", "target", mode=modes))
    add(republish, table, _build_option_group("target"))
    add(sync_catalog, _build_option_group("table"))
    in_parts = _build_option_group(
        part_bytes={
            "type": int,
            "default": direct_upload.PART_BYTES,
            "help": "the size of a part",
        },
        keep_unfinished={
            "action": "store_true",
            "help": "keep a failed upload's parts for a rerun",
        },
    )
    add(upload_objects, _build_option_group("objects", "buckets"), in_parts, network)
    add(audit_open_uploads, _build_option_group("objects", "buckets", timeout=patience))
    add(
        register_uploads,
        *uploads,
        _build_option_group(outbox={"help": "keep the notices in this folder"}),
    )
    pending = _build_option_group("outbox", "producers", "token-url", **pressure)
    add(drain_outbox, pending, network).set_defaults(notice_url="")
    add(
        deliver_and_announce,
        *uploads,
        _build_option_group(inventory={"help": "what the store holds"}),
    )
    overwrite = {
        "action": "store_true",
        "help": "replace each table instead of appending",
    }
    areas = _build_option_group(
        "staging", "archive-area", "target", overwrite=overwrite
    )
    add(release_folders, areas, volumes, *consumer)
    by_table = _build_option_group(
        "settings", "buckets", "producers", "staging", "archive-area", "target"
    )
    add(release_datasets, by_table, api, network)
    add(
        release_loads,
        table,
        _build_option_group("load-column", "target", "ledger"),
        *consumer,
    )
    early = {
        "action": "store_true",
        "help": "store the versions, and switch in a later run",
    }
    versioned = _build_option_group(
        "settings", "staging", "archive-area", "target", prepare_only=early
    )
    add(release_versions, versioned, *consumer)
    add(roll_back, _build_option_group("target"))
    add(release_history, _build_option_group("target"))
    until = {"help": "a later version; by default the current one"}
    add(release_changes, _build_option_group("table", "schema", "since", until=until))
    earlier = {
        "type": int,
        "default": 1,
        "help": "how many versions before the current one stay",
    }
    add(expire_versions, _build_option_group("target", keep=earlier))
    cutoff = {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "an ISO time, in UTC",
    }
    cold = _build_option_group("target", "settings", "buckets", "record", before=cutoff)
    add(offload_partitions, cold, network)
    add(recall_table, _build_option_group("table", "buckets", "record"), network)
    loading = _build_option_group(
        "notices", "producers", "table", "schema", "partition-column"
    )
    add(ingest_archives, loading, network)
    by_name = add(query, _build_option_group("data-dir"))
    by_name.add_argument("name", choices=sorted(QUERIES), metavar="NAME")
    by_name.formatter_class = argparse.RawDescriptionHelpFormatter
    by_name.epilog = "\n".join(
        f"{name}\n    {QUERIES[name].__doc__}" for name in sorted(QUERIES)
    )
    return parser

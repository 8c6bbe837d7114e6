"""Manage the run folder: shared scratch space owned by a single Spark application.

It serves two purposes. Steps with side effects checkpoint their results there, so neither a second
action nor a lost executor re-executes them. It also contains only data created by this run, so the
library can safely delete its contents; see `ownership` for other locations.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakecourier.sources import storage
from lakecourier.sources.stores import StoreSettings

OnError = Literal["raise", "record"]

_run_folders: dict[tuple[str, str | None], str] = {}
_run_folders_lock = threading.Lock()
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class StepFailed(RuntimeError):
    """Raised when a step fails for one or more rows. `receipts` holds the outcome of every row."""

    def __init__(self, message: str, receipts: DataFrame):
        super().__init__(message)
        self.receipts = receipts


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return a fully qualified location, so Spark and Python tasks resolve it identically."""
    location = _with_scheme(spark, location)
    if storage.mounted_path(location) is None:
        storage.configure(StoreSettings.of(spark))
    return location


def _with_scheme(spark: SparkSession, location: str) -> str:
    if (
        not location
        or location.startswith("file:")
        or re.match(r"\w+://[^/]", location)
    ):
        return storage.normalize(location)
    sc = spark.sparkContext
    hadoop_conf = sc._jsc.hadoopConfiguration()
    if not storage.has_scheme(location) and hadoop_conf.get("fs.defaultFS").startswith(
        "file:"
    ):
        return storage.normalize(location)
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(hadoop_conf).makeQualified(path).toString()


def get_run_folder(spark: SparkSession) -> str:
    """This application's own folder below `spark.checkpoint.dir`, made on first use."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    cache_key = (sc.applicationId, checkpoint_dir)
    with _run_folders_lock:
        if cache_key not in _run_folders:
            parent = (
                qualify_location(spark, checkpoint_dir)
                if checkpoint_dir
                else _get_local_mode_folder(sc.master)
            )
            folder = f"{parent}/lakecourier-{uuid.uuid4().hex}"
            storage.make_folder(folder)
            _run_folders[cache_key] = folder
        return _run_folders[cache_key]


def _get_local_mode_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="lakecourier-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return storage.normalize(folder)


def is_own(spark: SparkSession, location: str) -> bool:
    """Return whether a location is inside the run folder."""
    return storage.is_within(location, get_run_folder(spark))


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique location inside the run folder without creating it."""
    return f"{_current_scope.get() or get_run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the locations that `new_scratch_location` returned inside the block.

    Long-running jobs need this cleanup. It is skipped on failure so the receipts remain readable.
    """
    folder = new_scratch_location(spark, "scope")
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
    storage.delete_temp(folder)


@contextmanager
def work_folder(beside: str) -> Iterator[str]:
    """Yield a unique hidden folder next to a table, for staging files to be renamed into the table.

    The folder is created by the first write. Anything left in it is deleted on exit.
    """
    folder = (
        f"{storage.parent_of(beside)}/{storage.HIDDEN_PREFIX}work-{uuid.uuid4().hex}"
    )
    try:
        yield folder
    finally:
        storage.delete_temp(folder)


def save(df: DataFrame, location: str | None = None) -> DataFrame:
    """Materialize `df` as a new Parquet table, in scratch space by default, and read it back."""
    spark = df.sparkSession
    location = (
        qualify_location(spark, location)
        if location
        else new_scratch_location(spark, "table")
    )
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def save_with_counts(
    df: DataFrame, **conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Like `save`, but also count the rows matching each SQL condition in the same pass."""
    observation = Observation()
    count_exprs = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    saved = save(df.observe(observation, *count_exprs))
    return saved, observation.get


def save_results(receipts: DataFrame, step_name: str, on_error: OnError) -> DataFrame:
    """Materialize a step's results and check `error`. All rows are attempted before raising."""
    saved, counts = save_with_counts(receipts, failed="error IS NOT NULL")
    check_failures(saved, counts["failed"], step_name, on_error)
    return saved


def check_failures(
    receipts: DataFrame, n_failed: int, step_name: str, on_error: OnError
) -> None:
    """Raise `StepFailed` with sample errors if any row failed, unless `on_error` is 'record'."""
    if n_failed and on_error != "record":
        sample_errors = receipts.filter("error IS NOT NULL").select("error").take(3)
        details = "; ".join(row.error for row in sample_errors)
        raise StepFailed(
            f"{step_name} failed for {n_failed} row(s), such as: {details}", receipts
        )

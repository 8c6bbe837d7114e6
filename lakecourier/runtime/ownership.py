"""Track the files and folders created by this run. The library never deletes anything else.

The run owns everything in the run folder. Anything it writes elsewhere, in any format, is recorded
in a ledger: a Parquet table in the run folder with each entry's location, length and modification
time. Joining the ledger to a listing separates the run's entries from those that other writers have
since added, copied or modified. A caller-supplied folder is never deleted, only emptied.
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecourier.functions import paths
from lakecourier.runtime import scratch, tasks
from lakecourier.sources import listing, storage

STATE_SCHEMA = "is_dir boolean, length bigint, modified_at timestamp"
_STATE_COLUMNS = ("is_dir", "length", "modified_at")
# The latest row per location is its current state. A null `is_dir` is a tombstone.
_LEDGER_SCHEMA = f"location string, {STATE_SCHEMA}, step bigint"

# Spark cannot append to the same table from multiple threads concurrently.
_ledger_lock = threading.Lock()


def is_outside_run_folder(spark: SparkSession, location: str) -> str:
    """Return a SQL predicate for locations outside the run folder, which need ledger tracking."""
    prefix_hex = f"{scratch.get_run_folder(spark)}/".encode().hex()
    return f"NOT startswith({location}, string(X'{prefix_hex}'))"


def has_ledger(spark: SparkSession) -> bool:
    return storage.stat(_get_ledger_location(spark)) is not None


def mark(entries: DataFrame, root: str = "root") -> DataFrame:
    """Add `is_recorded` to a listing: true if the entry matches its latest state in the ledger."""
    spark = entries.sparkSession
    if not has_ledger(spark):
        return entries.withColumn("is_recorded", F.lit(False))
    ledger = spark.read.schema(_LEDGER_SCHEMA).parquet(_get_ledger_location(spark))
    # Primitive columns allow hash aggregation, whereas max() over a struct requires two sorts.
    order_expr = "2 * step + int(is_dir IS NOT NULL)"
    state_aggs = ", ".join(
        f"max_by({name}, {order_expr}) AS {name}" for name in _STATE_COLUMNS
    )
    # Locations share long prefixes and are slow to sort, so the join compares their hashes first.
    latest = ledger.groupBy(
        F.xxhash64("location").alias("_hash"), F.col("location").alias("_at")
    )
    latest = latest.agg(F.expr(f"struct({state_aggs}) AS _then"))
    is_unchanged = """is_dir = _then.is_dir
        AND (is_dir OR length = _then.length AND modified_at = _then.modified_at)"""
    location = paths.location(root)
    join_condition = (F.xxhash64(location) == F.col("_hash")) & (
        location == F.col("_at")
    )
    joined = entries.join(latest, join_condition, "left")
    return joined.withColumn("is_recorded", F.expr(f"({is_unchanged}) IS TRUE")).drop(
        *latest.columns
    )


def is_own(run_folder: str, location: str, is_recorded: bool) -> bool:
    return is_recorded or storage.is_within(location, run_folder)


def record(created: DataFrame) -> None:
    """Record the files and folders this run just created, given in the `location` column."""
    locations = tasks.repartition_for_io(created.select("location"), "location")
    _append_to_ledger(
        tasks.extend_rows(locations, state_of, ["location"], STATE_SCHEMA)
    )


def record_states(created: DataFrame) -> None:
    """Like `record`, for materialized rows that already have `STATE_SCHEMA` columns from `state_of`."""
    _append_to_ledger(created)


def state_of(location: str) -> tuple:
    return entry[1:] if (entry := storage.stat(location)) else (None, None, None)


def record_tree(spark: SparkSession, folder: str) -> None:
    """Recursively record a folder this run just created, including its contents."""
    if not scratch.is_own(spark, folder):
        entries = listing.walk(listing.create_roots_df(spark, folder))
        _append_to_ledger(entries.withColumn("location", paths.location()))


def find_missing_folders(targets: DataFrame) -> DataFrame:
    """Return the missing folders at or above each `location`, to pass to `record` once created."""
    folders = targets.selectExpr("location AS path").distinct()
    ancestors = (
        paths.explode_ancestors(folders, "location").select("location").distinct()
    )
    # Skip ancestors that consist of only a scheme and a host.
    ancestors = tasks.repartition_for_io(
        ancestors.filter("location RLIKE '^(file:|[^/]+://[^/]*)/[^/]'"), "location"
    )
    states = tasks.extend_rows(ancestors, state_of, ["location"], STATE_SCHEMA)
    return scratch.save(states.filter("is_dir IS NULL").select("location"))


def record_moves(moves: DataFrame) -> None:
    """Update the ledger for this run's entries in folders renamed from `source` to `root`."""
    entries = mark(listing.walk(moves.select("source", "root")), root="source")
    owned = entries.filter(
        f"is_recorded OR NOT {is_outside_run_folder(moves.sparkSession, 'source')}"
    )
    tombstones = owned.filter("is_recorded").select(
        paths.location("source").alias("location")
    )
    moved = owned.withColumn("location", paths.location())
    _append_to_ledger(moved.unionByName(tombstones, allowMissingColumns=True))


def record_deletions(deleted: DataFrame) -> None:
    """Tombstone each `location`, so a folder recreated by another writer is not treated as owned."""
    null_state = {
        field.name: F.lit(None).cast(field.dataType)
        for field in StructType.fromDDL(STATE_SCHEMA)
    }
    _append_to_ledger(deleted.withColumns(null_state))


def _get_ledger_location(spark: SparkSession) -> str:
    return f"{scratch.get_run_folder(spark)}/ledger"


def _append_to_ledger(states: DataFrame) -> None:
    rows = states.filter(
        is_outside_run_folder(states.sparkSession, "location")
    ).selectExpr("location", *_STATE_COLUMNS, f"{time.monotonic_ns()}L AS step")
    with _ledger_lock:
        rows.hint("rebalance").write.mode("append").parquet(
            _get_ledger_location(states.sparkSession)
        )

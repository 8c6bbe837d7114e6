"""Incrementally update a stored listing from the storage change log, avoiding a full relisting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.functions import paths
from lakecourier.operators import skew

_ENTRY_KEY = ["root", "path"]


def apply_changes(listing: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the listing with `changes` applied in order of `changed_at`, then `change_id`.

    A 'write' upserts one entry and a 'delete' removes an entry and its descendants. No sequential
    replay is needed: an entry exists if and only if its latest write is newer than the latest
    delete of the entry and of each ancestor folder. All changes count as newer than the listing.
    """
    sequenced = changes.withColumn("stamp", F.expr("struct(changed_at, change_id)"))
    writes = sequenced.filter("change_type = 'write'").groupBy(*_ENTRY_KEY)
    writes = writes.agg(
        F.expr("max(struct(stamp, is_dir, length)) AS last")
    ).selectExpr(
        *_ENTRY_KEY,
        "last.is_dir",
        "last.length",
        "last.stamp.changed_at AS modified_at",
        "last.stamp",
    )
    deletes = sequenced.filter("change_type = 'delete'").groupBy(*_ENTRY_KEY)
    deletes = deletes.agg(F.max("stamp").alias("deleted")).withColumnRenamed(
        "path", "above"
    )

    def join_ancestor_deletes(entries: DataFrame, how: str) -> DataFrame:
        return skew.lookup_join(
            paths.explode_ancestors(entries, "above"), deletes, ["root", "above"], how
        )

    superseded_keys = (
        join_ancestor_deletes(writes, "inner")
        .filter("deleted > stamp")
        .select(*_ENTRY_KEY)
    )
    upserts = writes.join(superseded_keys, _ENTRY_KEY, "left_anti").drop("stamp")

    deleted_keys = join_ancestor_deletes(
        listing.select(*_ENTRY_KEY), "left_semi"
    ).select(*_ENTRY_KEY)
    stale_keys = deleted_keys.union(
        sequenced.filter("change_type = 'write'").select(*_ENTRY_KEY)
    )
    # Union and group so that a single shuffle both deduplicates the listing and drops stale entries.
    entries = skew.union_by_name(
        listing, stale_keys.withColumn("is_outdated", F.lit(True))
    ).groupBy(*_ENTRY_KEY)
    agg_exprs = (
        F.max(name).alias(name) for name in ("is_dir", "length", "modified_at")
    )
    unchanged = (
        entries.agg(*agg_exprs, F.count("is_outdated").alias("n"))
        .filter("n = 0")
        .drop("n")
    )
    return unchanged.unionByName(upserts)

"""Record the files a job wrote in a persistent manifest, and use it to clean up the job's folders.

The manifest stores content hashes, so even a later application can verify which files still belong
to the job. It does not relax the library's rule of deleting only what the running application
created. Verified files from an earlier application are reported as 'left' and are safe to delete
by other means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecourier.functions import paths
from lakecourier.operators import cleanup, skew, staging
from lakecourier.runtime import ownership, scratch
from lakecourier.sources import file_tree, listing

# `sha256` is null for directories.
RECORD_SCHEMA = "location string, is_dir boolean, sha256 string"


def record_written_files(roots: DataFrame, record_path: str) -> None:
    """Append this run's output under each `root` to `record_path`, a folder outside the roots."""
    spark = roots.sparkSession
    record_path = _validate_record_location(roots, record_path)
    entries = ownership.mark(listing.list_files(roots)).withColumn(
        "location", paths.location()
    )
    owned = entries.filter(
        f"is_recorded OR NOT {ownership.is_outside_run_folder(spark, 'location')}"
    )
    hashed = file_tree.with_file_digest(owned.select("location", "is_dir"), "location")
    hashed.drop("file_bytes").write.mode("append").parquet(record_path)


def delete_recorded_files(roots: DataFrame, record_path: str) -> DataFrame:
    """Delete the recorded files under each `root` whose content still matches the recorded hash.

    Recorded folders that become empty are also deleted; the roots are kept. Returns one row per
    file found, with its `sha256` if it is recorded, any `error`, and an `outcome`: 'foreign',
    'changed', 'spared' (see `cleanup.prune_staging`), 'deleted', or 'left' if deletion was not
    allowed or failed.
    """
    spark = roots.sparkSession
    recorded = staging.read_table(
        spark,
        _validate_record_location(roots, record_path),
        StructType.fromDDL(RECORD_SCHEMA),
    )
    entries = listing.list_files(roots).withColumn("location", paths.location())
    recorded_paths = recorded.selectExpr(
        "location", "is_dir", "location AS to_hash"
    ).distinct()
    current = entries.join(recorded_paths, ["location", "is_dir"], "left")
    current = file_tree.with_file_digest(current, "to_hash")
    recorded_hashes = recorded.distinct().withColumn("is_same", F.lit(True))
    outcome = (
        F.when(F.col("to_hash").isNull(), "foreign")
        .when(F.col("is_same").isNull(), "changed")
        .when(~cleanup.is_prunable(keep_nested_archives=False), "spared")
    )
    classified = skew.lookup_join(
        current, recorded_hashes, recorded.columns, "left"
    ).withColumn("outcome", outcome)
    classified = scratch.save(
        classified.drop("location", "to_hash", "is_same", "file_bytes")
    )

    pruned = cleanup.prune_from_listing(
        classified.filter("outcome IS NULL"), on_error="record"
    )
    pruned = pruned.withColumn("outcome", F.expr("if(is_deleted, 'deleted', 'left')"))
    files = skew.union_by_name(classified.filter("outcome IS NOT NULL"), pruned).filter(
        "NOT is_dir"
    )
    return files.select(*roots.columns, "path", "outcome", "sha256", "error")


def _validate_record_location(roots: DataFrame, record_path: str) -> str:
    record_path = scratch.qualify_location(roots.sparkSession, record_path)
    if enclosing_root := roots.filter(
        F.lit(f"{record_path}/").startswith(F.concat("root", F.lit("/")))
    ).first():
        raise ValueError(f"the record must be kept outside {enclosing_root.root}")
    return record_path

"""Report the changes in each release of a versioned table, and whether rollback is possible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecourier.operators import staging
from lakecourier.runtime import scratch, tasks
from lakecourier.sources import listing, manifests


def diff_version_files(history: DataFrame) -> DataFrame:
    """Diff consecutive versions from `manifests.list_version_history`, using only their manifests.

    Returns one row per `root`, `age` and `path`, with its `length` and `change`: 'added', 'kept' or
    'removed'. All files in the oldest version count as added. Each manifest is read once.
    """
    files = manifests.list_version_files(
        history.select("root", "age", "version", "shards")
    )
    # Emit each file for its own version, and again as the baseline for the next version.
    diff_sides = files.selectExpr("*", "explode(array(0, 1)) AS step").filter(
        "age >= step"
    )
    change_expr = "CASE WHEN max(step) = 0 THEN 'added' WHEN min(step) = 1 THEN 'removed' ELSE 'kept' END"
    return diff_sides.groupBy(
        "root", F.expr("age - step").alias("age"), "path", "length"
    ).agg(F.expr(change_expr).alias("change"))


def diff_version_rows(
    spark: SparkSession,
    location: str,
    schema: StructType,
    from_version: str,
    to_version: str | None = None,
) -> DataFrame:
    """Return the row-level changes between `from_version` and `to_version`.

    `to_version` defaults to the current version. Each distinct row whose count differs is returned
    once, with its `change` ('added' or 'removed') and the difference as `n_copies`. Rows rewritten
    unchanged are omitted. Files shared by both versions are not read, and only the paths of the
    remaining files are sent to the driver, to set up Spark's scan.
    """
    root = scratch.qualify_location(spark, location)
    old = manifests.load_usable_version(root, from_version)
    new = (
        manifests.load_usable_version(root, to_version)
        if to_version
        else manifests.current(root) or old
    )
    version_rows = [
        (root, version.id, version.shards, sign)
        for version, sign in ((old, -1), (new, 1))
    ]
    version_schema = "root string, version string, shards array<bigint>, sign int"
    files = manifests.list_version_files(
        tasks.create_config_df(spark, version_schema, version_rows)
    )
    changed_files = scratch.save(
        files.groupBy("path").agg(F.sum("sign").alias("n")).filter("n <> 0")
    )

    def read_signed_rows(sign: int) -> DataFrame:
        file_paths = (
            f"{root}/{file.path}"
            for file in changed_files.filter(f"n = {sign}").toLocalIterator()
        )
        df = staging.read_files(spark, root, schema, file_paths)
        return df.select(F.struct("*").alias("row"), F.lit(sign).alias("sign"))

    net_counts = (
        read_signed_rows(1)
        .union(read_signed_rows(-1))
        .groupBy("row")
        .agg(F.sum("sign").alias("n"))
    )
    change_expr = "if(n > 0, 'added', 'removed') AS change"
    return net_counts.filter("n <> 0").selectExpr(
        "row.*", change_expr, "abs(n) AS n_copies"
    )


def get_release_history(roots: DataFrame) -> DataFrame:
    """Return one row per `root` and `version`, from the current version (`age` 0) to the oldest.

    Includes `n_files`, `total_bytes`, the file counts `n_added` and `n_removed`, and `n_lost`: the
    number of files that are missing from storage or have a different length. A version can only be
    read or rolled back to if `n_lost` is 0. Unversioned tables produce no rows.
    """
    history = manifests.list_version_history(roots)
    stored_files = listing.list_files(history.filter("age = 0").select("root")).filter(
        "NOT is_dir"
    )
    stored_files = stored_files.selectExpr(
        "root", "path", "length", "true AS is_stored"
    )
    # Common prefixes make roots and paths slow to sort, so use their hash as the first join key.
    changes, stored_files = (
        df.withColumn("hash", F.xxhash64("root", "path"))
        for df in (diff_version_files(history), stored_files)
    )
    files = changes.join(stored_files, ["hash", "root", "path", "length"], "left")
    metrics = {
        "n_files": "count_if(change <> 'removed')",
        "total_bytes": "sum(if(change <> 'removed', length, 0))",
        "n_added": "count_if(change = 'added')",
        "n_removed": "count_if(change = 'removed')",
        "n_lost": "count_if(change <> 'removed' AND is_stored IS NULL)",
    }
    totals = files.groupBy("root", "age").agg(
        *(F.expr(v).alias(k) for k, v in metrics.items())
    )
    return (
        history.drop("shards")
        .join(totals, ["root", "age"], "left")
        .fillna(0, list(metrics))
    )

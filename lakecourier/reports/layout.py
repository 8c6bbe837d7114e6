"""Data lake layout reports from a file listing: sizes, date gaps, outliers and layout issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecourier.functions import paths
from lakecourier.operators import partitions, skew
from lakecourier.runtime import scratch

SMALL_FILE_BYTES = 1 << 20


def compute_folder_sizes(listing: DataFrame) -> DataFrame:
    """Compute recursive file counts and sizes for each folder and each root (empty path)."""
    files = (
        listing.filter("NOT is_dir")
        .select("root", "path", "length", "modified_at")
        .distinct()
    )
    # Pre-aggregate by parent so that only folders, not files, are exploded to their ancestors.
    parent_totals = files.groupBy("root", paths.parent().alias("path")).agg(
        F.count("*").alias("n_files"),
        F.sum("length").alias("total_bytes"),
        F.sum(F.when(paths.is_archive(), F.col("length"))).alias("archive_bytes"),
        F.expr(f"count_if(length < {SMALL_FILE_BYTES}) AS n_small_files"),
        F.max("modified_at").alias("newest_file_at"),
    )
    folders = listing.filter("is_dir").selectExpr(
        "root", "explode(array(path, '')) AS path", "true AS is_listed"
    )
    subtotals = skew.union_by_name(
        paths.explode_ancestors(parent_totals, "path", from_root=True), folders
    )
    sum_cols = ("n_files", "total_bytes", "archive_bytes", "n_small_files")
    totals = subtotals.groupBy("root", "path").agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_cols),
        F.expr("max(newest_file_at) AS newest_file_at"),
        F.expr("bool_or(is_listed) AS is_listed"),
    )
    return totals.filter("is_listed OR path = ''").drop("is_listed")


def compute_child_sizes(listing: DataFrame) -> DataFrame:
    """Compute recursive file counts and sizes per direct child of a root. A file counts as one."""
    entries = (
        listing.filter("path <> ''")
        .select("root", "path", "is_dir", "length")
        .distinct()
    )
    return entries.groupBy("root", paths.first_segment().alias("entry_name")).agg(
        F.expr("bool_or(is_dir OR contains(path, '/')) AS is_dir"),
        F.expr("count_if(NOT is_dir) AS n_files"),
        F.expr("sum(if(is_dir, 0, length)) AS total_bytes"),
    )


def find_layout_issues(listing: DataFrame, datasets: DataFrame) -> DataFrame:
    """Find layout issues left in target tables by faulty publishing, one row per entry and finding.

    The findings are 'nested_partition' (`k=1/k=1`), 'archive_inside', 'stray_entry',
    'empty_partition' and 'mixed_keys' (a partition column other than the table's most common one).
    """
    entries = partitions.filter_to_datasets(listing, datasets, "target_root")
    path_findings = entries.selectExpr(
        "root",
        "path",
        rf"""explode(array(
            if(is_dir AND path RLIKE r'(?:^|/)([^/=]*=[^/]*)/\1\z', 'nested_partition', NULL),
            if(NOT is_dir AND endswith(path, '{paths.ARCHIVE_SUFFIX}'), 'archive_inside', NULL),
            if(NOT contains(path, '/') AND NOT (is_dir AND contains(path, '='))
               AND left(path, 1) NOT IN ('_', '.'), 'stray_entry', NULL))) AS finding""",
    )
    partition_dirs = _summarize_partitions(entries)
    partition_dirs = partition_dirs.withColumn(
        "key", F.expr("substring_index(partition_name, '=', 1)")
    )
    key_counts = partition_dirs.groupBy("root", "key").count()
    most_common_keys = key_counts.groupBy("root").agg(
        F.expr("min(struct(-count, key)).key AS usual_key")
    )
    partition_findings = skew.lookup_join(
        partition_dirs, most_common_keys, ["root"]
    ).selectExpr(
        "root",
        "partition_name AS path",
        """explode(array(if(is_empty, 'empty_partition', NULL),
                         if(key <> usual_key, 'mixed_keys', NULL))) AS finding""",
    )
    has_finding = "finding IS NOT NULL"
    return (
        path_findings.filter(has_finding)
        .distinct()
        .unionByName(partition_findings.filter(has_finding))
    )


def find_missing_days(
    listing: DataFrame, datasets: DataFrame, date_col: str = "date"
) -> DataFrame:
    """Find ranges of missing or empty date partitions between each target's first and last day."""
    date_entries = listing.filter(F.col("path").startswith(f"{date_col}="))
    partition_dirs = _summarize_partitions(
        partitions.filter_to_datasets(date_entries, datasets, "target_root")
    )
    partition_value = f"substr(partition_name, {len(date_col) + 2})"
    is_date = rf"{partition_value} RLIKE r'^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z'"
    days = partition_dirs.filter(f"NOT is_empty AND {is_date}").selectExpr(
        "root", f"try_cast({partition_value} AS date) AS day"
    )
    # Each root has at most one row per calendar day, so the window stays small even under skew.
    previous_day = F.lag("day").over(Window.partitionBy("root").orderBy("day"))
    return (
        days.filter("day IS NOT NULL")
        .withColumn("previous", previous_day)
        .filter("datediff(day, previous) > 1")
        .selectExpr(
            "root",
            "previous + 1 AS first_missing",
            "day - 1 AS last_missing",
            "datediff(day, previous) - 1 AS n_days",
        )
    )


def find_size_outliers(
    listing: DataFrame, datasets: DataFrame, factor: int = 10, min_partitions: int = 5
) -> DataFrame:
    """Find published partitions over `factor` times larger or smaller than their table's median."""
    sizes = partitions.get_partition_sizes(
        partitions.filter_to_datasets(listing, datasets, "target_root")
    )
    sizes = scratch.save(sizes.drop("total_bytes"))
    ranked = skew.with_rank(sizes, ["root"], ["data_bytes", "partition_name"])
    medians = ranked.filter(
        f"group_size >= {min_partitions} AND rank = (group_size + 1) DIV 2"
    )
    medians = medians.selectExpr("root", "data_bytes AS median_bytes")
    joined = skew.lookup_join(sizes, medians, ["root"])
    verdict_expr = f"""CASE WHEN data_bytes > {factor}BD * median_bytes THEN 'large'
                       WHEN {factor}BD * data_bytes < median_bytes THEN 'small' END"""
    return joined.withColumn("verdict", F.expr(verdict_expr)).filter(
        "verdict IS NOT NULL"
    )


def _summarize_partitions(listing: DataFrame) -> DataFrame:
    """Return one row per partition, with `is_empty` set if it contains no files."""
    entries = partitions.get_partition_entries(listing)
    return partitions.aggregate_by_partition(entries, is_empty=F.bool_and("is_dir"))

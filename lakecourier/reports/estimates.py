"""One-pass estimates for choosing partition columns and volume sizes, using mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.functions import hive
from lakecourier.operators import partitions

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2^16 HyperLogLog registers give distinct counts a standard error of about 0.4%.
HLL_BITS = 16
# Tracking this many values keeps each top-k count's error within 0.2% of the total row count.
TRACKED_VALUES = 2048


def estimate_file_size_quantiles(
    listing: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each root's data file count, maximum size and approximate `p<percentile>_bytes`."""
    files = (
        listing.filter(partitions.is_data_file())
        .select("root", "path", "length")
        .distinct()
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = files.groupBy("root").agg(
        F.count("*").alias("n_files"),
        F.max("length").alias("max_bytes"),
        F.percentile_approx("length", probabilities, QUANTILE_ACCURACY).alias("sizes"),
    )
    quantile_exprs = (
        f"sizes[{i}] AS p{percentile}_bytes" for i, percentile in enumerate(percentiles)
    )
    return summary.selectExpr("root", "n_files", "max_bytes", *quantile_exprs)


def estimate_partition_counts(
    df: DataFrame, candidates: Sequence[Sequence[str]]
) -> DataFrame:
    """Estimate the partition count for each candidate list of partition columns."""
    estimates = []
    for partition_cols in candidates:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        values = [hive.stored_value(column) for column in partition_cols]
        partition_hash = F.xxhash64(*values, *(value.isNull() for value in values))
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(partition_hash, HLL_BITS))
        label = F.lit("/".join(partition_cols))
        estimates.append(
            F.struct(label.alias("partition_by"), estimate.alias("est_partitions"))
        )
    summary = df.agg(
        F.array(*estimates).alias("estimates"), F.count("*").alias("n_rows")
    )
    return summary.selectExpr("inline(estimates)", "n_rows")


def find_hot_partitions(
    df: DataFrame, partition_col: str, min_fraction: float = 0.05
) -> DataFrame:
    """Return, as strings, the partition values that account for at least `min_fraction` of rows.

    The threshold is set 10% below `min_fraction` so that sketch error causes no false negatives.
    """
    threshold = 0.9 * min_fraction
    values = df.select(
        F.coalesce(hive.stored_value(partition_col), F.lit("")).alias("value")
    )
    summary = values.agg(
        F.expr(
            f"approx_top_k(value, {int(1 / threshold) + 1}, {TRACKED_VALUES}) AS top"
        ),
        F.count("*").alias("n_rows"),
    )
    heavy_hitters = summary.selectExpr("inline(top)", "n_rows").filter(
        f"count >= {threshold} * n_rows"
    )
    return heavy_hitters.selectExpr(
        f"nullif(item, '') AS `{partition_col}`", "count AS est_rows", "n_rows"
    )

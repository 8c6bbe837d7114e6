"""Skew-tolerant joins and ordered window aggregations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecourier.runtime import scratch


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join of a possibly skewed `df` to a `lookup_df` with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    hot keys. However, AQE does not split a join whose partitioning is reused by a later
    aggregation, leaving both to one task. Joining on a struct of the keys prevents that reuse.
    """
    join_key = F.expr(f"struct({', '.join(f'`{key}`' for key in keys)})")
    right_df = lookup_df.withColumn("_key", join_key).drop(*keys)
    return df.withColumn("_key", join_key).join(right_df, "_key", how).drop("_key")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Grouping the union replaces an outer join and its aggregation with a single shuffle, and hot
    keys are partially aggregated before that shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add `rank`, the 1-based row number within each group, and `group_size`."""
    ranked_df = with_running_totals(df, keys, order, {"rank": F.lit(1)})
    return ranked_df.withColumnRenamed("rank_in_group", "group_size")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's inclusive running total as `<name>` and group total as `<name>_in_group`.

    Rows are range-partitioned into evenly sized blocks, summed within each block, and offset by
    the sums of the group's other blocks. This avoids sorting a large group in a single task.
    """
    # Range bounds are sampled, so the blocks must be materialized before they are read twice.
    partitioned_df = df.repartitionByRange(_get_block_count(df), *keys, *order)
    blocks_df = scratch.save(
        partitioned_df.withColumn("_block", F.spark_partition_id())
    )
    block_keys = [*keys, "_block"]
    block_sums_df = blocks_df.groupBy(*block_keys).agg(
        *(F.sum(v).alias(k) for k, v in measures.items())
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = block_sums_df.select(
        *block_keys,
        F.count("*").over(group_window).alias("_n_blocks"),
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"_all_{name}") for name in measures),
    )
    # Only a block's first and last groups can span blocks: at most two rows per block to broadcast.
    offsets_df = F.broadcast(offsets_df.filter("_n_blocks > 1").drop("_n_blocks"))
    summed_df = _with_window_sums(blocks_df, block_keys, order, measures)
    return lookup_join(summed_df, offsets_df, block_keys, "left").selectExpr(
        *(f"`{column}`" for column in df.columns),
        *(f"{name} + coalesce(_before_{name}, 0) AS {name}" for name in measures),
        *(
            f"coalesce(_all_{name}, {name}_in_group) AS {name}_in_group"
            for name in measures
        ),
    )


def _get_block_count(df: DataFrame) -> int:
    """Use several blocks per shuffle partition so that hash partitioning spreads them evenly."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_window_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(*order)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = {
        name: F.sum(measure).over(running_window) for name, measure in measures.items()
    }
    group_totals = {
        f"{name}_in_group": F.sum(measure).over(full_window)
        for name, measure in measures.items()
    }
    return df.withColumns(running_totals | group_totals)

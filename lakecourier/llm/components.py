"""Distributed connected components for graphs that do not fit on one machine.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Each step is a partially aggregated minimum and a join
that adaptive query execution can split, so high-degree nodes do not become hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.llm import tables
from lakecourier.runtime import scratch


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given edges `(a, b)`, return each `node` with its smallest reachable node as `component`.

    The smallest node of each component is omitted. Edges are checkpointed after every iteration,
    so losing an executor costs at most one iteration.
    """
    edges = edge_list.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = tables.save(edges.filter("high > low"))
    n_changed = 1
    while n_changed:
        with tables.lean(edge_list.sparkSession):
            edges, counts = scratch.save_with_counts(
                _small_star(_large_star(edges)), moved="moved"
            )
        n_changed = counts["moved"]
    return edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges), F.col("low") == F.col("node"), "left")
    return joined.select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined = edges.join(_min_neighbours(edges), F.col("high") == F.col("node"))
    is_above_min = F.col("low") > F.col("lowest")
    high = F.when(is_above_min, F.col("low")).otherwise(F.col("high"))
    new_edges = joined.groupBy(high.alias("high"), F.col("lowest").alias("low"))
    return new_edges.agg(F.max(is_above_min | F.col("moved")).alias("moved"))

"""Preview the effect of publishing on each table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.operators import partitions, skew


def preview_publish(listing: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the `effect` that publishing would have on each dataset's staged or target partitions.

    The effect is 'add', 'merge' or 'keep' in append mode, and 'add', 'replace' or 'remove' in
    overwrite mode. A dataset without staged partitions is never overwritten.
    """
    staged_roots = partitions.get_partition_entries(
        listing.filter("is_dir")
    ).selectExpr("root AS staging_root", "true AS has_staged")
    dataset_roots = datasets.join(
        staged_roots.distinct(), "staging_root", "left"
    ).selectExpr(
        "staging_root",
        "publish_mode = 'overwrite' AND has_staged IS NOT NULL AS overwrites",
        "stack(2, staging_root, true, target_root, false) AS (root, is_staged)",
    )
    partition_sizes = skew.lookup_join(
        partitions.get_partition_sizes(listing), dataset_roots, ["root"]
    )
    comparison = partition_sizes.groupBy(
        "staging_root", "overwrites", "partition_name"
    ).agg(
        F.expr("max(data_bytes) FILTER (WHERE is_staged) AS staged_bytes"),
        F.expr("max(total_bytes) FILTER (WHERE NOT is_staged) AS target_bytes"),
    )
    effect_expr = """CASE WHEN target_bytes IS NULL THEN 'add'
                     WHEN staged_bytes IS NULL THEN if(overwrites, 'remove', 'keep')
                     ELSE if(overwrites, 'replace', 'merge') END AS effect"""
    return comparison.selectExpr(
        "staging_root", "partition_name", effect_expr, "staged_bytes", "target_bytes"
    )

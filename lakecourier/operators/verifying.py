"""Verify by checksum that a tar contains its partition's files before the partition is pruned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.functions import paths
from lakecourier.operators import inspecting, partitions, skew
from lakecourier.operators.partitions import PARTITION_KEY
from lakecourier.runtime import scratch
from lakecourier.sources import file_tree, listing

COUNT_CONDITIONS = {
    "n_same": "archived = staged",
    "n_changed": "archived <> staged",
    "n_unarchived": "archived IS NULL AND staged IS NOT NULL",
    "n_extra": "archived IS NOT NULL AND staged IS NULL",
}


def verify_against_source(archives_df: DataFrame, source_column: str) -> DataFrame:
    """Compare each tar's members with the files in the folder `partition_name` under `root`.

    `archives_df` has a unique `path`, and the tar's location or bytes in `source_column`. Both
    sides are hashed in place and only the hashes are shuffled. Each file is hashed once, however
    many tars it is compared with. Tar files in the folder are excluded, and if a member name is
    duplicated, the last occurrence is used.

    Returns `path`, the counts in `COUNT_CONDITIONS` and a `status`: 'unsound' or 'no_source' (with
    null counts), 'incomplete' if pruning would lose data, 'superset' or 'identical'.
    """
    archive_keys_df = archives_df.select("path", *PARTITION_KEY)
    members_df = inspecting.list_members(
        archives_df.select("path", source_column), source_column
    )
    members_df = inspecting.with_member_digests(members_df).drop(
        "data_offset", "length"
    )
    folders_df = archive_keys_df.selectExpr(
        "root", "partition_name", "partition_name AS path"
    ).distinct()
    is_member = partitions.is_data_file() & F.expr("path <> partition_name")
    entries_df = listing.walk(folders_df).filter(
        F.expr("is_dir AND path = partition_name") | is_member
    )
    files_df = entries_df.select(
        *PARTITION_KEY,
        F.expr(
            "if(is_dir, NULL, substr(path, length(partition_name) + 2)) AS member_name"
        ),
        F.when(~F.col("is_dir"), paths.location()).alias("location"),
        F.col("is_dir").alias("has_source"),
    )
    files_df = file_tree.with_file_digest(files_df, "location").withColumnRenamed(
        "sha256", "staged"
    )
    staged_df = skew.lookup_join(
        scratch.save(files_df.drop("location", "file_bytes")),
        archive_keys_df,
        PARTITION_KEY,
    )
    combined_df = skew.union_by_name(members_df, staged_df)
    digests_df = combined_df.groupBy("path", "member_name").agg(
        F.expr("max_by(sha256, member_no) AS archived"),
        *(F.max(name).alias(name) for name in ("staged", "status", "has_source")),
    )
    summary_df = digests_df.groupBy("path").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in COUNT_CONDITIONS.items()
        ),
        F.expr("""CASE WHEN max(status) <> 'ok' THEN 'unsound'
                    WHEN max(has_source) IS NOT TRUE THEN 'no_source' END AS fault"""),
    )
    return summary_df.selectExpr(
        "path",
        *(f"if(fault IS NULL, {name}, NULL) AS {name}" for name in COUNT_CONDITIONS),
        """coalesce(fault, CASE WHEN n_changed + n_unarchived > 0 THEN 'incomplete'
                                WHEN n_extra > 0 THEN 'superset' ELSE 'identical' END) AS status""",
    )

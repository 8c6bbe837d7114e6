"""Diff and audit stored tar archives. `source_col` holds an archive's location or its bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.functions import paths
from lakecourier.operators import inspecting, skew
from lakecourier.runtime import scratch


def diff_archives(archives: DataFrame, source_col: str) -> DataFrame:
    """Compare each valid archive with the previous one in the same folder.

    `archives` requires `path` and `created_at`. Members are matched by name and compared by hash,
    and `is_redundant` is true if nothing was added, removed or changed.
    """
    members = inspecting.list_members(
        archives.select("path", "created_at", source_col), source_col
    )
    members = scratch.save(
        inspecting.with_member_digests(members.filter("status = 'ok'"))
    )
    valid_archives = members.filter("member_no IS NULL").select("path", "created_at")
    ranked = skew.with_rank(
        valid_archives.withColumn("folder", paths.parent()),
        ["folder"],
        ["created_at", "path"],
    )
    # Each archive is the new side of the pair at its own rank, and the old side of the next.
    pair_sides = ranked.selectExpr(
        "path",
        "folder",
        "group_size",
        "stack(2, rank, true, rank + 1, false) AS (pair, is_new)",
    ).filter("pair BETWEEN 2 AND group_size")
    grouped_members = skew.lookup_join(members, pair_sides, ["path"]).groupBy(
        "folder", "pair", "member_name"
    )
    member_hashes = grouped_members.agg(
        F.expr("max(path) FILTER (WHERE is_new) AS path"),
        F.expr("max(path) FILTER (WHERE NOT is_new) AS previous_path"),
        F.expr("max_by(sha256, member_no) FILTER (WHERE is_new) AS new"),
        F.expr("max_by(sha256, member_no) FILTER (WHERE NOT is_new) AS old"),
    )
    diff_counts = member_hashes.groupBy("folder", "pair").agg(
        F.expr("max(path) AS path"),
        F.expr("max(previous_path) AS previous_path"),
        F.expr("count_if(new IS NOT NULL AND old IS NULL) AS n_added"),
        F.expr("count_if(new IS NULL AND old IS NOT NULL) AS n_removed"),
        F.expr("count_if(new <> old) AS n_changed"),
        F.expr("count_if(new = old) AS n_same"),
    )
    is_redundant = F.expr("n_added + n_removed + n_changed = 0")
    return diff_counts.drop("folder", "pair").withColumn("is_redundant", is_redundant)


def audit_sample(
    archives: DataFrame, source_col: str, sample_one_in: int = 10
) -> DataFrame:
    """Verify a deterministic sample of each bucket's archives: those with the lowest `path` hashes.

    Sampling uses only paths and yields one hash threshold per bucket. The threshold is applied in
    the scan stage, so archives outside the sample are never opened or shuffled.
    """
    path_hashes = archives.select(
        "path", "bucket_name", F.sha2("path", 256).alias("lot")
    )
    ranked = skew.with_rank(path_hashes, ["bucket_name"], ["lot"])
    sampled_paths = ranked.filter(f"(rank - 1) * {sample_one_in} < group_size")
    thresholds = sampled_paths.groupBy("bucket_name", "group_size").agg(
        F.max("lot").alias("cut_off")
    )
    # Materialize the thresholds so Spark knows their size and can broadcast before any shuffle.
    sample = skew.lookup_join(
        archives.select("path", "bucket_name", source_col),
        scratch.save(thresholds),
        ["bucket_name"],
    ).filter(F.sha2("path", 256) <= F.col("cut_off"))
    return inspecting.verify_archives(sample, source_col).selectExpr(
        "path",
        "bucket_name",
        "group_size AS n_in_bucket",
        "status = 'ok' AS is_sound",
        "archive_bytes",
    )

"""Queries that verify and restore completed archives awaiting delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecourier.operators import inspecting, restoring
from lakecourier.reports import archives
from lakecourier.runtime import scratch
from lakecourier.sources.catalog import load


def verify_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the integrity of each archive and summarize its contents."""
    tars = load(spark, data_dir, "stored_tars")
    with_checksums = tars.select(
        "path", "content", F.sha2("content", 256).alias("sha256")
    )
    return inspecting.verify_archives(with_checksums, "content").select(
        "path", "status", "archive_bytes", "sha256", "n_members", "payload_bytes"
    )


def index_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index archive members by byte offset, so a single file can be fetched with a range read."""
    tars = load(spark, data_dir, "stored_tars").select("path", "content")
    return inspecting.index_members(
        tars, "content", scratch.new_scratch_location(spark, "index")
    )


def extract_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each valid archive into its own folder."""
    tars = load(spark, data_dir, "stored_tars").select("path", "content")
    files = restoring.extract_archives(
        tars, "content", "path", scratch.new_scratch_location(spark, "files")
    )
    return files.select("path", "member_name", "outcome", "length", "sha256")


def restore_archived_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore person records from each partition's latest valid archive and aggregate by archive."""
    restored_rows, report = restoring.restore_from_latest_archives(
        load(spark, data_dir, "stored_tars"),
        "content",
        "name",
        StructType.fromDDL("id bigint, age int"),
        scratch.new_scratch_location(spark, "restored"),
    )
    totals = restored_rows.groupBy("path").agg(
        F.count("*").alias("n_rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum("age").alias("age_sum"),
    )
    selected_archives = report.filter("is_chosen").select(
        "path", "name", "n_members", "n_unreadable"
    )
    return selected_archives.join(totals, "path", "left").fillna(0, ["n_rows"])


def diff_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between consecutive archives in each folder."""
    return archives.diff_archives(load(spark, data_dir, "stored_tars"), "content")


def sample_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a deterministic 10% sample of each bucket's archives."""
    return archives.audit_sample(load(spark, data_dir, "stored_tars"), "content")

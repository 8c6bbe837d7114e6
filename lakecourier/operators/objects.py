"""Build object keys and presigned URLs. This module makes no requests to the object store.

`objects` DataFrames have the columns `bucket_name` and `object_key`. `buckets` DataFrames have one
row per `bucket_name`, with its `endpoint`, `access_key`, `secret_key` and optionally `region`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple, dataclass, field
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecourier.functions import paths, signing, times
from lakecourier.operators import skew
from lakecourier.runtime import tasks

OBJECT_KEY = ("bucket_name", "object_key")
URL_LIFETIME_S = 3600
# Object stores reject presigned URLs with a lifetime longer than seven days.
MAX_URL_LIFETIME_S = 7 * 24 * 3600


class PresignSpec(NamedTuple):
    """A request to presign. `query` is a SQL expression for extra `&`-prefixed query parameters."""

    method: str
    query: str = "''"
    on_bucket: bool = False


GET_ONLY = {"get_url": PresignSpec("GET")}
PUT_ONLY = {"put_url": PresignSpec("PUT")}
PUT_AND_GET = PUT_ONLY | GET_ONLY


@dataclass(frozen=True)
class Bucket:
    """Connection settings and credentials for a bucket in an S3-compatible store.

    `max_put_bytes` is the store's size limit for a single PUT (5 GiB on Amazon S3). If it is set,
    larger files are rejected without being uploaded.
    """

    name: str
    endpoint: str
    access_key: str
    secret_key: str = field(repr=False)
    region: str = signing.DEFAULT_REGION
    max_put_bytes: int | None = None

    def as_table(self, spark: SparkSession) -> DataFrame:
        *string_values, max_put_bytes = astuple(self)
        columns = ("bucket_name", "endpoint", "access_key", "secret_key", "region")
        df = tasks.create_config_df(
            spark, ", ".join(f"{c} string" for c in columns), [string_values]
        )
        return (
            df
            if max_put_bytes is None
            else df.withColumn("max_put_bytes", F.lit(max_put_bytes))
        )


def assign_object_keys(
    files: DataFrame, location: Column, base: str | None = None
) -> DataFrame:
    """Add a flattened `object_key` from each file's full location or its path relative to `base`."""
    if base is not None:
        location = F.substr(location, F.lit(len(base) + 2))
    return files.withColumn("object_key", paths.object_key(location))


def with_client_config(df: DataFrame, buckets: DataFrame) -> DataFrame:
    """Add `access`, the `s3.Client` arguments for each row's bucket, or null if it is unknown.

    The column contains credentials and must never be persisted.
    """
    region = (
        F.col("region")
        if "region" in buckets.columns
        else F.lit(signing.DEFAULT_REGION)
    )
    client_config = F.array(
        "bucket_name", "endpoint", "access_key", "secret_key", region
    ).alias("access")
    return skew.lookup_join(
        df, buckets.select("bucket_name", client_config), ["bucket_name"], "left"
    )


def with_collision_flag(objects: DataFrame) -> DataFrame:
    """Add `collides`, which is true if another row has the same bucket and object key.

    Flattening maps `a~b/c` and `a/b/c` to the same key, so one upload would overwrite the other.
    """
    flagged = skew.lookup_join(
        objects, _find_duplicate_keys(objects), OBJECT_KEY, "left"
    )
    return flagged.fillna(False, ["collides"])


def reject_collisions(objects: DataFrame) -> DataFrame:
    """Like `with_collision_flag`, but fail fast with a ValueError if any keys collide."""
    if duplicate := _find_duplicate_keys(objects).first():
        raise ValueError(f"several files would be stored as {duplicate.object_key}")
    return objects.withColumn("collides", F.lit(False))


def _find_duplicate_keys(objects: DataFrame) -> DataFrame:
    key_counts = objects.filter("bucket_name IS NOT NULL").groupBy(*OBJECT_KEY).count()
    return key_counts.filter("count > 1").select(
        *OBJECT_KEY, F.lit(True).alias("collides")
    )


def get_staged_archives(listing: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the archives in the datasets' staging folders, with `bucket_name` and `object_key`."""
    archives = listing.filter(~F.col("is_dir") & paths.is_archive())
    archives = archives.select("root", "path", "length", "modified_at").distinct()
    buckets = datasets.selectExpr("staging_root AS root", "bucket_name")
    return assign_object_keys(
        skew.lookup_join(archives, buckets, ["root"]), paths.location()
    )


def restore_paths(objects: DataFrame) -> DataFrame:
    """Convert flattened object keys back to paths for consumers. Best effort: flattening is lossy.

    Adds `restored_path`, `n_fields`, `file_name`, `partition_name`, `archived_at` and `is_safe`,
    which is false for a path that could escape the consumer's folder (path traversal).
    """
    restored = objects.withColumn(
        "restored_path", F.expr("replace(object_key, '~', '/')")
    )
    return restored.withColumns(
        {
            "n_fields": paths.depth("restored_path"),
            "file_name": paths.last_segment("restored_path"),
            "partition_name": F.expr(
                "nullif(regexp_extract(restored_path, '(?:^|/)([^/=]*=[^/]*)/'), '')"
            ),
            "archived_at": times.parse_archive_time(
                "substring_index(restored_path, '/', -1)"
            ),
            "is_safe": F.expr(
                "NOT startswith(restored_path, '/')"
                " AND NOT contains(concat('/', restored_path, '/'), '/../')"
            ),
        }
    )


def presign_objects(
    objects: DataFrame,
    buckets: DataFrame,
    signed_at: datetime | None = None,
    lifetime_s: int = URL_LIFETIME_S,
) -> DataFrame:
    """Add `put_url`, `get_url` and their shared `expires_at` to objects in known buckets."""
    return presign(objects, buckets, PUT_AND_GET, signed_at, lifetime_s)


def presign(
    objects: DataFrame,
    buckets: DataFrame,
    specs: Mapping[str, PresignSpec],
    signed_at: datetime | None = None,
    lifetime_s: int = URL_LIFETIME_S,
    keep_unknown: bool = False,
) -> DataFrame:
    """Add a presigned URL column for each entry in `specs`, plus `expires_at`.

    Objects in unknown buckets are dropped, or kept with null URLs if `keep_unknown` is set.
    """
    if not 0 < lifetime_s <= MAX_URL_LIFETIME_S:
        raise ValueError(
            f"a URL's lifetime must be from 1 to {MAX_URL_LIFETIME_S} seconds"
        )
    signed_at = times.as_utc(signed_at).replace(microsecond=0)
    timestamp = signed_at.strftime(times.SIGNING_TIME_FORMAT)
    signers = signing.with_signing_keys(buckets, F.lit(timestamp[:8]))
    signers = signers.select("bucket_name", *signing.SIGNER_COLUMNS)
    with_signers = skew.lookup_join(
        objects, signers, ["bucket_name"], "left" if keep_unknown else "inner"
    )
    columns = {
        name: signing.presigned_url(
            f"'{spec.method}'",
            "'/' || bucket_name" if spec.on_bucket else "_resource",
            f"'{timestamp}'",
            str(lifetime_s),
            spec.query,
        )
        for name, spec in specs.items()
    }
    columns["expires_at"] = F.lit(signed_at + timedelta(seconds=lifetime_s))
    signed = with_signers.withColumn("_resource", signing.resource_path()).withColumns(
        columns
    )
    return signed.drop("_resource", *signing.SIGNER_COLUMNS)

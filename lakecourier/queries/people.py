"""Queries that archive the `people` table and deliver it to a consumer.

Each job runs in the run's scratch directory, delivers to the dry-run services, and returns results
read back from the tar archives or the stored objects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecourier.functions import notices, times
from lakecourier.jobs import archive, release
from lakecourier.jobs.consumer import Consumer
from lakecourier.operators import restoring, skew, staging
from lakecourier.operators.archiving import Placement
from lakecourier.queries import RUN_AT
from lakecourier.reports import estimates
from lakecourier.runtime import scratch
from lakecourier.sources.catalog import load

BY_NAME = ("name",)
VOLUME_BYTES = 256 << 10
PARTITION_CANDIDATES = (
    ("id",),
    ("name",),
    ("age",),
    ("country",),
    ("load_date",),
    ("load_date", "country"),
    ("load_date", "name"),
    ("name", "age"),
)

# `people` as read back from a partitioned table, with each row's name and country partition paths.
PEOPLE_VIEWS_SQL = r"""
WITH stored AS (
    SELECT * REPLACE (nullif(nullif(name, ''), '__HIVE_DEFAULT_PARTITION__') AS name),
           nullif(nullif(country, ''), '__HIVE_DEFAULT_PARTITION__') AS stored_country,
           load_date = max(load_date) OVER () AS is_new
    FROM people),
filed AS (
    SELECT *, list_transform([name, stored_country], lambda value: coalesce(array_to_string(
        list_transform(regexp_extract_all(value, '(?s).'), lambda c: if(
            ascii(c) < 32 OR ascii(c) = 127 OR contains('"#%''*/:=?\{[]^', c),
            printf('%%%02X', ascii(c)), c)), ''), '__HIVE_DEFAULT_PARTITION__')) AS escaped,
        'name=' || escaped[1] AS folder, 'country=' || escaped[2] AS country_folder
    FROM stored)
"""
TOTALS_SQL = (
    "count(*) AS n_rows, count(DISTINCT id) AS n_ids, sum(age)::BIGINT AS age_sum"
)


def summary_aggregates() -> list[Column]:
    """Return the aggregates used to reconcile a copy of `people` with its source."""
    return [
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT id) AS n_ids"),
        F.expr("sum(age) AS age_sum"),
    ]


def stage_and_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and archive by name, then restore every row and column from the archives alone."""
    people = load(spark, data_dir, "people")
    archives = _stage_and_archive(people, BY_NAME)
    return restoring.read_archives(archives, people.schema, BY_NAME).selectExpr(
        "id",
        "name",
        "age",
        "country",
        "load_date",
        "updated_at",
        "balance",
        "note",
        "home.town",
        "home.zip",
        "array_join(tags, ',', '?') AS tag_list",
    )


RECOVERED_PEOPLE_SQL = f"""{PEOPLE_VIEWS_SQL}
SELECT id, name, age, country, load_date, updated_at, balance, note, home.town, home.zip,
       if(len(tags) = 0, '',
          array_to_string(list_transform(tags, lambda tag: coalesce(tag, '?')), ',')) AS tag_list
FROM stored
"""


def archive_two_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage by load date and country, and archive each load date with its country subpartitions."""
    people = load(spark, data_dir, "people")
    partition_cols = ["load_date", "country"]
    archives = _stage_and_archive(people, partition_cols)
    schema = people.select(*partition_cols, "id", "age", "name").schema
    restored = restoring.read_archives(
        archives, schema, partition_cols, keeps=["partition_name", "member_name"]
    )
    member_folder = F.expr("substring_index(member_name, '/', 1) AS member_folder")
    n_names = F.expr("count(DISTINCT name) AS n_names")
    return restored.groupBy("partition_name", member_folder, *partition_cols).agg(
        *summary_aggregates(), n_names
    )


TWO_LEVEL_ARCHIVES_SQL = f"""{PEOPLE_VIEWS_SQL},
named AS (SELECT DISTINCT id, load_date, name AS raw_name FROM people)
SELECT 'load_date=' || load_date AS partition_name, country_folder AS member_folder, load_date,
       stored_country AS country, {TOTALS_SQL}, count(DISTINCT raw_name) AS n_names
FROM filed JOIN named USING (id, load_date) GROUP BY ALL
"""


def archive_and_deliver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver one archive per name, and return each download link with its object's aggregates."""
    people = load(spark, data_dir, "people")
    links = _deliver(people)
    restored = _read_stored_rows(links, people.select("name", "id", "age"))
    summary = restored.groupBy("object_key", "name").agg(*summary_aggregates())
    return summary.join(
        links.select("object_key", "expires_at", "get_url"), "object_key"
    )


def deliver_in_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver each load as tar volumes with a payload size limit, and aggregate the stored rows."""
    people = load(spark, data_dir, "people")
    partition_cols = ["load_date", "name"]
    links = _deliver(people, partition_cols, max_volume_bytes=VOLUME_BYTES)
    restored = _read_stored_rows(
        links, people.select(*partition_cols, "id", "age"), partition_cols
    )
    return restored.groupBy(*partition_cols).agg(*summary_aggregates())


DELIVERED_LOADS_SQL = f"""{PEOPLE_VIEWS_SQL}
SELECT load_date, name, {TOTALS_SQL} FROM stored GROUP BY ALL
"""


def deliver_latest_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the most recently updated name partition, and read back the stored object's rows."""
    people = load(spark, data_dir, "people")
    links = _deliver(people, select="latest", time_column="updated_at")
    return _read_stored_rows(links, people.select("id", "name", "age", "load_date"))


LATEST_DELIVERY_SQL = f"""{PEOPLE_VIEWS_SQL}
SELECT folder || '~20240301000000.tar' AS object_key, id, name, age, load_date FROM filed
WHERE folder = (
    SELECT folder FROM filed ORDER BY floor(epoch(updated_at)) DESC, folder DESC LIMIT 1)
"""


def release_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release every load twice, then reconcile the object store, target table and notices."""
    people = load(spark, data_dir, "people")
    scratch_dir = scratch.new_scratch_location(spark, "release")
    consumer = Consumer.dry_run(f"{scratch_dir}/consumer", signed_at=RUN_AT)
    release_dirs = (
        f"{scratch_dir}/staging",
        f"{scratch_dir}/target",
        f"{scratch_dir}/ledger",
    )
    for _ in range(2):
        release.release_loads(people, "load_date", BY_NAME, *release_dirs, consumer)

    partition_name = F.expr("regexp_replace(object_key, '~[^~]*$', '')")
    stored_objects = consumer.transport.objects(spark).withColumn(
        "partition_name", partition_name
    )
    join_keys = ["load_date", "name"]
    restored = _read_stored_rows(stored_objects, people.select(*join_keys))
    delivered_counts = restored.groupBy("object_key", *join_keys).agg(
        F.count("*").alias("delivered_rows")
    )
    target = staging.read_table(spark, f"{scratch_dir}/target", people.schema)
    published_counts = target.groupBy(*join_keys).agg(
        F.count("*").alias("published_rows")
    )
    received_notices = notices.with_object_location(
        consumer.api.transport.notices(spark)
    )
    notice_counts = received_notices.groupBy("object_key").agg(
        F.count("*").alias("n_notices")
    )
    joined = skew.lookup_join(delivered_counts, published_counts, join_keys, "left")
    return joined.join(notice_counts, "object_key", "left").fillna(
        0, ["published_rows", "n_notices"]
    )


RELEASED_LOADS_SQL = f"""{PEOPLE_VIEWS_SQL}
SELECT folder || '~' || strftime(load_date, '%Y%m%d') || '000000.tar' AS object_key, load_date,
       name, count(*) AS delivered_rows, count(*) AS published_rows, 1::BIGINT AS n_notices
FROM filed GROUP BY ALL
"""


def approx_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the partition count for each candidate partitioning scheme."""
    return estimates.estimate_partition_counts(
        load(spark, data_dir, "people"), PARTITION_CANDIDATES
    )


def approx_heavy_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names that account for roughly 5% of rows or more."""
    return estimates.find_hot_partitions(load(spark, data_dir, "people"), "name")


def _stage_and_archive(people: DataFrame, by: Sequence[str]) -> DataFrame:
    staging_dir = scratch.new_scratch_location(people.sparkSession, "staging")
    placement = Placement.inside(times.archive_name(RUN_AT))
    return archive.stage_and_archive(people, staging_dir, by, "all", placement)


def _deliver(
    people: DataFrame, by: Sequence[str] = BY_NAME, **options: object
) -> DataFrame:
    """Deliver to the dry-run store, and return the links with each object's storage `location`."""
    scratch_dir = scratch.new_scratch_location(people.sparkSession, "delivery")
    consumer = Consumer.dry_run(f"{scratch_dir}/consumer")
    options |= {"archive_name": times.archive_name(RUN_AT), "signed_at": RUN_AT}
    links = archive.archive_and_deliver(
        people,
        f"{scratch_dir}/staging",
        by,
        consumer.bucket,
        consumer.transport,
        **options,
    )
    return links.withColumn("location", consumer.transport.location())


def _read_stored_rows(
    stored_objects: DataFrame, template_df: DataFrame, by: Sequence[str] = BY_NAME
) -> DataFrame:
    """Read each stored object's rows as `object_key` followed by the columns of `template_df`."""
    return restoring.read_archives(
        stored_objects, template_df.schema, by, "location", ["object_key"]
    )

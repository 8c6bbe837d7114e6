"""Queries over the data lake's stored file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecourier.operators import manifest, objects, partitions
from lakecourier.plans import archiving, cleanup, publishing
from lakecourier.queries import RUN_AT
from lakecourier.reports import estimates, layout
from lakecourier.runtime import scratch
from lakecourier.sources.catalog import load, load_all

# CTEs shared by several of the SQL statements below.
LAKE_VIEWS_SQL = """
WITH entries AS (SELECT DISTINCT * FROM lake_entries),
files AS (SELECT *, ends_with(path, '.tar') AS is_tar FROM entries WHERE NOT is_dir),
top_folders AS (SELECT * FROM entries WHERE is_dir AND NOT contains(path, '/')),
partitions AS (SELECT root, path AS partition_name FROM top_folders WHERE contains(path, '=')),
contents AS (
    SELECT p.*, f.* EXCLUDE (root), substr(f.path, length(partition_name) + 2) AS member_name
    FROM partitions p
    LEFT JOIN files f ON f.root = p.root AND starts_with(f.path, partition_name || '/')),
staged AS (SELECT * FROM contents JOIN datasets ON root = staging_root),
published AS (SELECT * FROM contents WHERE root IN (SELECT target_root FROM datasets)),
archives AS (
    SELECT files.*, bucket_name,
           replace(regexp_replace(root || '/' || path, '^file:/', ''), '/', '~') AS object_key
    FROM files JOIN datasets ON root = staging_root WHERE is_tar)
"""


def _load_listing_and_datasets(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_all(spark, data_dir, "lake_entries", "datasets")


def latest_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest partition of each table."""
    return partitions.get_latest_partition(load(spark, data_dir, "lake_entries"))


LATEST_PARTITION_SQL = f"""{LAKE_VIEWS_SQL}
SELECT root, path AS partition_name, modified_at, count(*) OVER (PARTITION BY root) AS n_partitions
FROM top_folders
QUALIFY row_number() OVER (PARTITION BY root ORDER BY modified_at DESC, path DESC) = 1
"""


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files to include in each table's next archive."""
    return partitions.get_archive_members(load(spark, data_dir, "lake_entries"))


ARCHIVE_MEMBERS_SQL = f"""
SELECT DISTINCT n.root, partition_name,
       substr(path, length(partition_name) + 2) AS member_name, length
FROM ({LATEST_PARTITION_SQL}) n
JOIN lake_entries f ON f.root = n.root AND starts_with(path, partition_name || '/')
WHERE NOT is_dir AND NOT ends_with(path, '.tar')
"""


def assign_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object key of each staged archive and flag key collisions."""
    archives = objects.get_staged_archives(*_load_listing_and_datasets(spark, data_dir))
    return objects.with_collision_flag(archives).select(
        "root", "path", *objects.OBJECT_KEY, "collides"
    )


OBJECT_KEYS_SQL = f"""{LAKE_VIEWS_SQL}
SELECT root, path, bucket_name, object_key,
       count(bucket_name) OVER (PARTITION BY bucket_name, object_key) > 1 AS collides
FROM archives
"""


def parse_partition_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the partition column and value from each Hive-style `column=value` folder."""
    return partitions.partition_values(load(spark, data_dir, "lake_entries"))


PARTITION_VALUES_SQL = """
WITH named AS (
    SELECT DISTINCT root, path, split_part(path, '/', -1) AS name FROM lake_entries WHERE is_dir),
halves AS (
    SELECT root, path, list_transform(
        [split_part(name, '=', 1),
         nullif(substr(name, strpos(name, '=') + 1), '__HIVE_DEFAULT_PARTITION__')],
        lambda half: array_to_string(list_transform(
            regexp_extract_all(half, '(?s)%[0-9A-Fa-f]{2}|.'),
            lambda piece: if(length(piece) = 3, chr(('0x' || piece[2:])::INT), piece)), '')) AS half
    FROM named WHERE contains(name, '='))
SELECT root, path, len(string_split(path, '/'))::INT AS depth,
       half[1] AS column_name, half[2] AS column_value
FROM halves
"""


def refresh_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log to the listing and write the result as a new table."""
    refreshed = manifest.apply_changes(
        *load_all(spark, data_dir, "lake_entries", "lake_changes")
    )
    return scratch.save(refreshed, scratch.new_scratch_location(spark, "listing"))


REFRESHED_MANIFEST_SQL = """
WITH log AS (
    SELECT *, row_number() OVER (ORDER BY changed_at, change_id) AS step
    FROM (SELECT DISTINCT * FROM lake_changes)),
versions AS (
    SELECT root, path, is_dir, length, modified_at, 0 AS step FROM lake_entries
    UNION SELECT root, path, is_dir, length, changed_at, step FROM log WHERE change_type = 'write'),
latest AS (
    SELECT * FROM versions QUALIFY step = max(step) OVER (PARTITION BY root, path))
SELECT * EXCLUDE (step) FROM latest e
WHERE NOT EXISTS (
    SELECT 1 FROM log d WHERE d.change_type = 'delete' AND d.root = e.root AND d.step > e.step
    AND starts_with(e.path || '/', d.path || '/'))
"""


def archive_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive state and pending bytes of each staged partition."""
    return archiving.get_archive_backlog(*_load_listing_and_datasets(spark, data_dir))


ARCHIVE_BACKLOG_SQL = f"""{LAKE_VIEWS_SQL},
dated AS (
    SELECT *, max(modified_at) FILTER (is_tar AND NOT contains(member_name, '/'))
              OVER (PARTITION BY root, partition_name) AS last_archived_at,
           NOT is_tar AND coalesce(modified_at > last_archived_at, true) AS is_pending
    FROM staged)
SELECT root, partition_name, last_archived_at, count(*) FILTER (is_pending) AS n_pending,
       coalesce(sum(length) FILTER (is_pending), 0)::BIGINT AS pending_bytes,
       CASE WHEN count(*) FILTER (NOT is_tar) = 0 THEN 'empty'
            WHEN last_archived_at IS NULL THEN 'never'
            WHEN n_pending > 0 THEN 'stale' ELSE 'current' END AS state
FROM dated GROUP BY root, partition_name, last_archived_at
"""


def plan_archive_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each staged partition's archive size and check it against the bucket's limit."""
    buckets = load(spark, data_dir, "store_buckets")
    return archiving.compute_archive_sizes(
        *_load_listing_and_datasets(spark, data_dir), buckets
    )


ARCHIVE_SIZES_SQL = f"""{LAKE_VIEWS_SQL},
sizes AS (
    SELECT root, partition_name, bucket_name, count(*) FILTER (NOT is_tar) AS n_members,
           coalesce(sum(length) FILTER (NOT is_tar), 0)::BIGINT AS payload_bytes,
           (1024 + coalesce(sum(512 + (length + 511) // 512 * 512 + if(
               strlen(member_name) >= 100, 512 + (strlen(member_name) + 512) // 512 * 512, 0))
               FILTER (NOT is_tar), 0))::BIGINT AS tar_bytes
    FROM staged GROUP BY ALL)
SELECT root, partition_name, n_members, payload_bytes, tar_bytes,
       if(b.bucket_name IS NULL, NULL, coalesce(tar_bytes > max_object_bytes, false)) AS too_large
FROM sizes LEFT JOIN store_buckets b USING (bucket_name)
"""


def plan_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the effect on each partition of publishing all datasets."""
    return publishing.preview_publish(*_load_listing_and_datasets(spark, data_dir))


PUBLISH_EFFECTS_SQL = f"""{LAKE_VIEWS_SQL},
new AS (
    SELECT staging_root, partition_name,
           coalesce(sum(length) FILTER (NOT is_tar), 0)::BIGINT AS staged_bytes
    FROM staged GROUP BY ALL),
old AS (
    SELECT staging_root, partition_name, coalesce(sum(length), 0)::BIGINT AS target_bytes
    FROM contents JOIN datasets ON root = target_root GROUP BY ALL),
modes AS (
    SELECT staging_root,
           publish_mode = 'overwrite'
                AND staging_root IN (SELECT root FROM partitions) AS overwrites
    FROM datasets)
SELECT staging_root, partition_name,
       CASE WHEN target_bytes IS NULL THEN 'add'
            WHEN staged_bytes IS NULL AND overwrites THEN 'remove'
            WHEN staged_bytes IS NULL THEN 'keep'
            WHEN overwrites THEN 'replace' ELSE 'merge' END AS effect, staged_bytes, target_bytes
FROM new FULL JOIN old USING (staging_root, partition_name) JOIN modes USING (staging_root)
"""


def plan_safe_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag staged partitions as safe to prune if the object store has an up-to-date archive."""
    inventory = load(spark, data_dir, "bucket_objects")
    return cleanup.find_prunable_partitions(
        *_load_listing_and_datasets(spark, data_dir), inventory
    )


SAFE_TO_PRUNE_SQL = f"""{LAKE_VIEWS_SQL},
proofs AS (
    SELECT t.root, t.partition_name, a.object_key
    FROM staged t JOIN archives a USING (root, path)
    JOIN bucket_objects o ON (o.bucket_name, o.object_key, o.size_bytes)
                           = (a.bucket_name, a.object_key, a.length) AND a.bucket_name IS NOT NULL
    WHERE NOT contains(t.member_name, '/') AND NOT EXISTS (
        SELECT 1 FROM staged d WHERE d.root = t.root AND d.partition_name = t.partition_name
        AND NOT d.is_tar AND d.modified_at > t.modified_at)
    QUALIFY row_number() OVER (
        PARTITION BY t.root, t.partition_name ORDER BY t.modified_at DESC, t.path DESC) = 1)
SELECT root, partition_name, object_key IS NOT NULL AS is_safe, object_key AS proof_key,
       if(object_key IS NULL, 0, sum(length))::BIGINT AS freed_bytes
FROM staged LEFT JOIN proofs USING (root, partition_name) GROUP BY root, partition_name, object_key
"""


def plan_archive_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag superseded archives that are past the retention period."""
    return cleanup.find_expired_archives(load(spark, data_dir, "lake_entries"), RUN_AT)


EXPIRED_ARCHIVES_SQL = f"""{LAKE_VIEWS_SQL}
SELECT root, path, length,
       row_number() OVER (PARTITION BY root, regexp_replace(path, '[^/]*$', '')
                          ORDER BY modified_at DESC, path DESC)::INT AS generation,
       generation > 1 AND modified_at < TIMESTAMPTZ '2024-01-31 00:00:00+00' AS is_expired
FROM files WHERE is_tar
"""


def plan_empty_folder_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the empty folders and the pass in which each can be deleted."""
    return cleanup.plan_empty_folder_cleanup(load(spark, data_dir, "lake_entries"))


EMPTY_FOLDER_SWEEP_SQL = """
WITH RECURSIVE empty AS (
    SELECT DISTINCT root, path FROM lake_entries d WHERE is_dir AND NOT EXISTS (
        SELECT 1 FROM lake_entries f
        WHERE NOT f.is_dir AND f.root = d.root AND starts_with(f.path, d.path || '/'))),
waits AS (
    SELECT root, path, 1 AS round_no FROM empty
    UNION SELECT e.root, e.path, round_no + 1
    FROM empty e JOIN waits w ON w.root = e.root AND starts_with(w.path, e.path || '/'))
SELECT root, path, max(round_no) AS round_no FROM waits GROUP BY ALL
"""


def plan_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries that pruning the staging folders would delete, retaining only archives."""
    staged = partitions.filter_to_datasets(
        *_load_listing_and_datasets(spark, data_dir), "staging_root"
    )
    return cleanup.find_prunable_entries(
        staged.drop("modified_at"), keep_nested_archives=True
    )


PRUNABLE_ENTRIES_SQL = f"""{LAKE_VIEWS_SQL}
SELECT root, path, is_dir, length FROM entries e
WHERE root IN (SELECT staging_root FROM datasets)
AND NOT ends_with(split_part(path, '/', 1), '.tar')
AND NOT EXISTS (
    SELECT 1 FROM files f
    WHERE f.is_tar AND f.root = e.root AND starts_with(f.path || '/', e.path || '/'))
"""


def audit_table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find layout issues in target tables.

    Reports nested duplicate partitions, misplaced archives, unexpected top-level entries, empty
    partitions and inconsistent partition keys.
    """
    return layout.find_layout_issues(*_load_listing_and_datasets(spark, data_dir))


LAYOUT_FINDINGS_SQL = f"""{LAKE_VIEWS_SQL},
targets AS (
    SELECT *, string_split(path, '/') AS names FROM entries
    WHERE root IN (SELECT target_root FROM datasets)),
keyed AS (SELECT DISTINCT root, partition_name, split_part(partition_name, '=', 1) AS key
    FROM published),
usual AS (
    SELECT root, key FROM keyed GROUP BY root, key
    QUALIFY row_number() OVER (PARTITION BY root ORDER BY count(*) DESC, key) = 1)
SELECT root, path, 'nested_partition' AS finding FROM targets
WHERE is_dir AND contains(names[-1], '=') AND names[-1] = names[-2]
UNION ALL SELECT root, path, 'archive_inside' FROM targets
WHERE NOT is_dir AND ends_with(path, '.tar')
UNION ALL SELECT root, path, 'stray_entry' FROM targets
WHERE len(names) = 1 AND NOT (is_dir AND contains(path, '=')) AND path[1] NOT IN ('_', '.')
UNION ALL SELECT root, partition_name, 'empty_partition' FROM published WHERE path IS NULL
UNION ALL SELECT root, partition_name, 'mixed_keys' FROM keyed ANTI JOIN usual USING (root, key)
"""


def missing_date_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each table's published date partitions, as date ranges."""
    return layout.find_missing_days(*_load_listing_and_datasets(spark, data_dir))


MISSING_DAYS_SQL = f"""{LAKE_VIEWS_SQL},
days AS (
    SELECT DISTINCT root, try_cast(partition_name[6:] AS DATE) AS day FROM published
    WHERE path IS NOT NULL AND regexp_full_match(partition_name, 'date=\\d{{4}}-\\d\\d-\\d\\d')),
steps AS (
    SELECT *, lead(day) OVER (PARTITION BY root ORDER BY day) AS next FROM days
    WHERE day IS NOT NULL)
SELECT root, day + 1 AS first_missing, next - 1 AS last_missing, (next - day - 1)::INT AS n_days
FROM steps WHERE next - day > 1
"""


def folder_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and total size of each folder and table."""
    return layout.compute_folder_sizes(load(spark, data_dir, "lake_entries"))


FOLDER_SIZES_SQL = f"""{LAKE_VIEWS_SQL},
folders AS (
    SELECT root, path, path || '/' AS prefix FROM entries WHERE is_dir
    UNION SELECT root, '', '' FROM entries)
SELECT d.root, d.path, count(f.path) AS n_files, coalesce(sum(length), 0)::BIGINT AS total_bytes,
       coalesce(sum(length) FILTER (is_tar), 0)::BIGINT AS archive_bytes,
       count(*) FILTER (length < 1048576) AS n_small_files, max(modified_at) AS newest_file_at
FROM folders d LEFT JOIN files f ON f.root = d.root AND starts_with(f.path, prefix) GROUP BY ALL
"""


def partition_size_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published partitions that are much smaller or larger than their table's median."""
    return layout.find_size_outliers(*_load_listing_and_datasets(spark, data_dir))


SIZE_OUTLIERS_SQL = f"""{LAKE_VIEWS_SQL},
sizes AS (
    SELECT root, partition_name, coalesce(sum(length) FILTER (NOT is_tar), 0)::BIGINT AS data_bytes
    FROM published GROUP BY ALL),
medians AS (
    SELECT root, list(data_bytes ORDER BY data_bytes)[(count(*) + 1) // 2] AS median_bytes
    FROM sizes GROUP BY root HAVING count(*) >= 5)
SELECT *, if(data_bytes > median_bytes, 'large', 'small') AS verdict
FROM sizes JOIN medians USING (root)
WHERE data_bytes > 10 * median_bytes OR 10 * data_bytes < median_bytes
"""


def approx_file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate file size quantiles for each table."""
    return estimates.estimate_file_size_quantiles(load(spark, data_dir, "lake_entries"))

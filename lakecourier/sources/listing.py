"""Folder listings as DataFrames, computed on the executors.

A listing has one row per file or folder: `root`, `path` relative to it, `is_dir`, `length` and
`modified_at`. Stored lake inventories share this schema, so every report runs on both.
Extra columns on the input folders are passed through to their entries.
"""

from __future__ import annotations

import os
import string
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain, pairwise, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecourier.runtime import scratch, tasks
from lakecourier.sources import s3, storage

# Number of entries a task lists under one folder before deferring the rest to the next pass.
WALK_BUDGET = 20_000
# Opening a folder takes about as long as reading this many entries.
FOLDER_LISTING_COST = 20
# The remainder of a flat object store folder is split into at most this many key ranges.
MAX_KEY_RANGES = 64
# List requests take no end key and many ranges are nearly empty, so start with a small page size.
RANGE_PAGE_KEYS = 16

# An exclusive lower bound and an inclusive upper bound, which is None for an unbounded range.
KeyRange = Sequence[str | None]

# A relative path, its entry or a remaining key range in it, and whether it was already traversed.
_ListingItem = tuple[str, storage.Entry | KeyRange, bool]

_PREFIX_ENTRY = storage.Entry("", True, 0, 0)
_ENTRY_SCHEMA = "path string, is_dir boolean, length bigint, modified_at timestamp"


def create_roots_df(spark: SparkSession, *locations: str) -> DataFrame:
    """Return the given table folders as a DataFrame with a `root` column."""
    rows = [
        (scratch.qualify_location(spark, location),)
        for location in dict.fromkeys(locations)
    ]
    return tasks.create_config_df(spark, "root string", rows)


def list_tables(spark: SparkSession, *areas: str) -> DataFrame:
    """List the table folders directly under the areas, with their `root` and `table` name."""
    folders = list_children(create_roots_df(spark, *areas)).filter(
        f"is_dir AND path <> '' AND NOT startswith(path, '{storage.HIDDEN_PREFIX}')"
    )
    return folders.selectExpr("concat(root, '/', path) AS root", "path AS table")


def list_children(roots: DataFrame) -> DataFrame:
    """List each root's direct children, plus the root itself with an empty path.

    A missing root has a null `is_dir`. Every action on the result lists storage again.
    """
    return tasks.explode_rows(
        _distribute_folders(roots), _list_top_level, ["root"], _ENTRY_SCHEMA
    )


def list_partitions(roots: DataFrame) -> DataFrame:
    """List each root's direct subfolders. Those with a `=`, flagged `is_hive`, can be published."""
    folders = list_children(roots).filter("is_dir AND path <> ''")
    partitions = folders.withColumn("is_hive", F.expr("contains(path, '=')"))
    return partitions.withColumnRenamed("path", "partition_name").drop(
        "is_dir", "length"
    )


def list_files(roots: DataFrame, budget: int = WALK_BUDGET) -> DataFrame:
    """Recursively list all files and folders under the roots. A missing root produces no rows."""
    return walk(roots, budget).filter("path <> ''")


def walk(
    folders: DataFrame, budget: int = WALK_BUDGET, on_error: scratch.OnError = "raise"
) -> DataFrame:
    """Return a materialized, recursive listing of the given folders.

    A folder is a `root`, or a `path` under it if that column exists. Each input folder also gets
    its own row, with a null `is_dir` if it is missing. A task traverses one folder until its budget
    is exhausted. Unvisited subfolders are then redistributed, so a few passes spread even a single
    huge table across the cluster. In an object store, one prefix listing covers all levels under
    a folder, and the remainder of a huge folder is redistributed as key ranges.

    An unreadable folder fails the job. With `on_error="record"` it produces a row with an
    `error` instead, and the listing of its root is incomplete.
    """
    walk_fn = _walk_subtree
    schema = f"{_ENTRY_SCHEMA}, is_unopened boolean, _keys array<string>"
    if on_error == "record":
        walk_fn = _walk_subtree_or_error
        schema = f"{schema}, error string"
    folders = _distribute_folders(folders)
    if "path" not in folders.columns:
        folders = folders.withColumn("path", F.lit(""))
    folders = folders.withColumn("_keys", F.lit(None).cast("array<string>"))
    pass_results: list[DataFrame] = []
    while True:
        task_fn = partial(walk_fn, budget=budget, with_start=not pass_results)
        listing_df = tasks.explode_rows(
            folders, task_fn, ["root", "path", "_keys"], schema
        )
        listing_df, counts = scratch.save_with_counts(
            listing_df, unopened="is_unopened"
        )
        entries = (
            listing_df.filter("_keys IS NULL") if counts["unopened"] else listing_df
        )
        pass_results.append(entries.drop("is_unopened", "_keys"))
        if not counts["unopened"]:
            return reduce(DataFrame.unionByName, pass_results)
        folders = _distribute_folders(listing_df.filter("is_unopened"))


def split_key_range(seen_keys: Sequence[str], end_key: str | None) -> list[KeyRange]:
    """Split the key space after `seen_keys`, up to `end_key`, into ranges.

    Split points are heuristic and do not affect correctness. At the position where the seen keys
    diverge, each other character may prefix a similar number of keys, and at earlier positions many
    more, so those prefixes are the split points. A large range is split again by its own task.
    """
    last_seen = seen_keys[-1]
    prefix_len = len(os.path.commonprefix([seen_keys[0], seen_keys[-1]]))
    alphabet = {char for key in seen_keys for char in key[prefix_len : prefix_len + 3]}
    candidates = set()
    for position, char in enumerate(last_seen[: prefix_len + 1]):
        next_chars = string.digits if char.isdigit() else chr(min(ord(char) + 1, 0x7F))
        split_chars = {*next_chars, *(alphabet if position >= prefix_len - 2 else ())}
        candidates |= {last_seen[:position] + split_char for split_char in split_chars}
    bounds = sorted(
        key
        for key in candidates
        if key > last_seen and (end_key is None or key < end_key)
    )
    step = len(bounds) // MAX_KEY_RANGES + 1
    return list(pairwise([last_seen, *bounds[step - 1 :: step], end_key]))


def _distribute_folders(folders: DataFrame) -> DataFrame:
    """Repartition folders for I/O. A small local DataFrame gets a task per row without a shuffle."""
    keys = [key for key in ("root", "path", "_keys") if key in folders.columns]
    return folders if folders.isLocal() else tasks.repartition_for_io(folders, *keys)


def _list_top_level(root: str) -> Iterator[tuple]:
    root_entry = storage.stat(root)
    yield _row("", root_entry)
    if root_entry and root_entry.is_dir:
        for entry in storage.list_entries(root):
            yield _row(entry.name, entry)


def _walk_subtree(
    root: str, start: str | None, keys: KeyRange | None, budget: int, with_start: bool
) -> Iterator[tuple]:
    entry = None if start is None else storage.stat(_join_path(root, start))
    if with_start:
        yield *_row(start, entry), False, None
    if not entry or not entry.is_dir:
        return
    queue = deque([(start, entry)])
    folder_limit = max(budget, 1)
    while queue:
        folder, entry = queue.popleft()
        if folder != start:
            yield *_row(folder, entry), budget <= 0, None
            if budget <= 0:
                continue
        budget -= FOLDER_LISTING_COST
        key_range = keys if folder == start else None
        for name, child, is_opened in _list_folder(
            _join_path(root, folder), key_range, folder_limit
        ):
            path = _join_path(folder, name)
            if not isinstance(child, storage.Entry):
                yield *_row(path, None), True, child
                continue
            budget -= 1
            is_unopened = child.is_dir and not is_opened
            if is_unopened and budget > 0:
                queue.append((path, child))
            else:
                yield path, *child[1:], is_unopened, None


def _list_folder(
    folder: str, keys: KeyRange | None, limit: int
) -> Iterator[_ListingItem]:
    """List a folder. With pagination, return up to `limit` entries, then the remaining key ranges."""
    if not storage.object_client(folder):
        return ((entry.name, entry, False) for entry in storage.list_entries(folder))
    return (
        _list_key_range(folder, *keys, limit)
        if keys
        else _list_by_prefix(folder, limit)
    )


def _list_key_range(
    folder: str, after: str, end_key: str | None, limit: int
) -> Iterator[_ListingItem]:
    seen_keys = []
    for key, entry in storage.list_entries_after(folder, after, RANGE_PAGE_KEYS):
        if end_key is not None and key > end_key:
            return
        if len(seen_keys) == limit:
            yield from (
                ("", key_range, False)
                for key_range in split_key_range(seen_keys, end_key)
            )
            return
        seen_keys.append(key)
        yield entry.name, entry, False


def _list_by_prefix(folder: str, limit: int) -> Iterator[_ListingItem]:
    """Infer subfolders from the keys of one recursive listing instead of listing each separately.

    Unread keys lie under the ancestors of the last key read, so each ancestor has remaining key
    ranges. As in a non-recursive listing, keys under an empty path segment are skipped.
    """
    entries = storage.list_entries_after(
        folder, "", min(limit + 1, s3.PAGE_KEYS), deep=True
    )
    folder_stack, keys_by_level = [], [[]]
    for n_read, ((key, entry), next_item) in enumerate(
        pairwise(chain(entries, [None])), 1
    ):
        if entry.is_dir and next_item and next_item[0].startswith(key):
            continue
        *parents, name = entry.name.split("/")
        if (folders := list(takewhile(bool, parents))) != folder_stack:
            common_depth = len(os.path.commonprefix([folder_stack, folders]))
            del keys_by_level[common_depth + 1 :]
            for level in range(common_depth, len(folders)):
                keys_by_level[level].append(f"{folders[level]}/")
                keys_by_level.append([])
                yield "/".join(folders[: level + 1]), _PREFIX_ENTRY, True
            folder_stack = folders
        if name and folders == parents:
            keys_by_level[-1].append(name + "/" * entry.is_dir)
            yield entry.name, _PREFIX_ENTRY if entry.is_dir else entry, False
        else:
            keys_by_level[-1].append("/")
        if n_read >= limit and next_item:
            for level, keys in enumerate(keys_by_level):
                yield from (
                    ("/".join(folder_stack[:level]), r, False)
                    for r in split_key_range(keys, None)
                )
            return


def _walk_subtree_or_error(
    root: str, *folder: object, **options: int
) -> Iterator[tuple]:
    try:
        for row in _walk_subtree(root, *folder, **options):
            yield *row, None
    except OSError as error:
        yield *_row(None, None), False, None, f"{root}: {error}"


def _row(path: str | None, entry: storage.Entry | None) -> tuple:
    return (path, *entry[1:]) if entry else (path, None, None, None)


def _join_path(head: str, tail: str) -> str:
    return f"{head}/{tail}" if head and tail else head or tail

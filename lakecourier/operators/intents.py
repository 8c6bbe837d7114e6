"""Write-ahead journal that makes object store moves (copy, then delete) idempotent.

A failure between the copy and the delete leaves a file in both locations. The store cannot
distinguish that copy from an existing file with the same name, which must not be overwritten. All
destinations are therefore resolved first and recorded in a journal in the staging folder. A retried
task or a later run reuses them, so each file is added to the table exactly once.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecourier.functions import paths
from lakecourier.operators import skew
from lakecourier.runtime import scratch, tasks
from lakecourier.sources import file_tree, listing, storage

JOURNAL_FOLDER = "_intents"
# Threshold at which a staging folder's intents are split across multiple tasks and journal files.
INTENTS_PER_FILE = 50_000

# An intent applies only to the exact file version it was recorded for.
_MOVE_KEY = ["into", "path", "length", "modified_at"]
_INTENT_SCHEMA = (
    "into string, path string, length bigint, modified_at timestamp, intended string"
)


def record_move_intents(moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve and journal the `intended` destination of each object store file moving to `into`.

    A file keeps its name if that name is available. `is_copied` is true if an interrupted run
    already copied the same content there. Intents already in the journal are not rewritten.

    Returns the moves, and the `root` and `path` of the new journal files to pass to `close`.
    """
    token = uuid.uuid4().hex
    with_intents = moves.join(
        _read_latest_intents(moves.select("root").distinct()),
        [*_MOVE_KEY, "root"],
        "left",
    )
    # Co-locate moves with the same destination, sorting those with an existing intent first.
    sort_keys = [
        F.xxhash64("into", "path"),
        "into",
        "path",
        F.col("intended").isNull(),
        "root",
    ]
    sorted_moves = tasks.repartition_for_io(
        with_intents, "into", "path"
    ).sortWithinPartitions(*sort_keys)
    input_cols = ["root", "into", "path", "is_dir", "intended"]
    output_schema = "intended string, is_copied boolean, _is_new boolean"
    planned = scratch.save(
        tasks.extend_rows(
            sorted_moves, _DestinationResolver(token), input_cols, output_schema
        )
    )

    intents = planned.filter("_is_new").select("root", *_MOVE_KEY, "intended")
    file_counts = intents.groupBy("root").agg(
        F.expr(f"count(*) DIV {INTENTS_PER_FILE} + 1 AS n_files")
    )
    with_counts = skew.lookup_join(
        intents, file_counts.filter("n_files > 1"), ["root"], "left"
    )
    repartitioned = tasks.repartition_for_io(
        with_counts, "root", F.expr("pmod(xxhash64(path), n_files)")
    ).drop("n_files")
    sorted_intents = repartitioned.sortWithinPartitions(F.xxhash64("root"), "root")
    journal_schema = StructType.fromDDL("root string, path string")
    journal = scratch.save(
        tasks.map_rows(sorted_intents, partial(_write, token), journal_schema)
    )
    return planned.drop("_is_new"), journal


def close(journal: DataFrame) -> None:
    """Delete the journal files returned by `record_move_intents`. Call after the moves complete."""
    files = tasks.repartition_for_io(
        journal.select(paths.location().alias("file")), "file"
    )
    tasks.run(
        tasks.extend_rows(files, _delete_journal_file, ["file"], "is_deleted boolean")
    )


class _DestinationResolver:
    """Resolves destinations for one partition's sorted rows without modifying storage."""

    def __init__(self, token: str):
        self._token, self._claimed = token, None

    def __call__(
        self, root: str, into: str, path: str, is_dir: bool, intended: str | None
    ) -> tuple:
        if is_dir or storage.supports_folder_rename(root):
            return None, False, False
        source = f"{root}/{path}"
        default_dest = f"{into}/{path}"
        is_copied = _is_copy_of(intended, source) if intended else False
        if is_new := is_copied is False:
            is_available = default_dest != self._claimed and not storage.stat(
                default_dest
            )
            intended = (
                default_dest
                if is_available
                else storage.add_name_tag(default_dest, self._token + source)
            )
        if intended == default_dest:
            self._claimed = default_dest
        return intended, bool(is_copied), is_new


def _is_copy_of(destination: str, source: str) -> bool | None:
    """Return whether `destination` has the same content as `source`, or None if it is missing."""
    length, digest = file_tree.digest(destination)
    return None if length is None else (length, digest) == file_tree.digest(source)


def _read_latest_intents(roots: DataFrame) -> DataFrame:
    """Return the latest intent for each file from the journals under `roots`."""
    folders = roots.selectExpr(
        "root AS staging", f"concat(root, '/{JOURNAL_FOLDER}') AS root"
    )
    files = listing.list_children(folders).filter(
        "NOT is_dir AND endswith(path, '.json')"
    )
    files = files.selectExpr(
        "staging AS root", "root || '/' || path AS file", "modified_at AS at"
    )
    intents = tasks.explode_rows(
        tasks.repartition_for_io(files, "file"), _lines, ["file"], _INTENT_SCHEMA
    )
    return intents.groupBy("root", *_MOVE_KEY).agg(
        F.max_by("intended", "at").alias("intended")
    )


def _lines(file: str) -> Iterator[tuple]:
    return (tuple(json.loads(line)) for line in storage.read_lines(file))


def _write(token: str, intents: Iterator[tuple]) -> Iterator[tuple]:
    path = f"{JOURNAL_FOLDER}/{token}-{TaskContext.get().partitionId()}.json"
    for root, rows in groupby(intents, itemgetter(0)):
        with storage.write_atomically(f"{root}/{path}") as out:
            for row in rows:
                out.write(f"{json.dumps(row[1:])}\n".encode())
        yield root, path


def _delete_journal_file(file: str) -> tuple:
    storage.delete_temp(file)
    return (True,)

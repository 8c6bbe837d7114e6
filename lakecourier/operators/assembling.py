"""Write large files in parallel by splitting them into byte ranges.

A file is described by contiguous pieces, such as the members of a tar. Ranges are equally sized and
ignore piece boundaries, so one huge piece is distributed as evenly as many small ones. Each task
reads and writes only its assigned ranges; the storage layer combines them (see `sources.assembly`).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecourier.operators import skew
from lakecourier.runtime import scratch, tasks
from lakecourier.sources import assembly, s3

# Reads a piece's bytes, given start and end offsets within the piece and its remaining columns.
RangeReader = Callable[..., Iterable[bytes]]

_SPAN_COLUMNS = ("location", "offset", "end")


def assemble_files(files: DataFrame, pieces: DataFrame, read: RangeReader) -> DataFrame:
    """Write each file of `n_bytes` to its `location`, in ranges of about `range_bytes`.

    `pieces` has `location`, `offset`, `end` and the columns that `read` needs. The range size is
    increased as needed to meet the store's minimum and to stay within `s3.MAX_PARTS` per file.
    Returns `files` with an `error` column; the next action on the result commits the files. A
    failed file never becomes visible.
    """
    spark = files.sparkSession
    started = tasks.extend_rows(
        tasks.repartition_for_io(files, "location"),
        partial(_begin_assembly, uuid.uuid4()),
        ["location", "n_bytes", "range_bytes"],
        "handle string, range_bytes bigint, error string",
    )
    on_hdfs = "startswith(location, 'hdfs:') AND error IS NULL"
    started, counts = scratch.save_with_counts(started, on_hdfs=on_hdfs)

    layout = started.filter("error IS NULL").select("location", "handle", "range_bytes")
    range_no_expr = "explode(sequence(offset DIV range_bytes, (end - 1) DIV range_bytes)) AS range_no"
    piece_ranges = skew.lookup_join(pieces, layout, ["location"]).selectExpr(
        "*", range_no_expr
    )
    # Assign adjacent ranges to different tasks, which hash partitioning would not guarantee.
    partition_id = F.expr("int(hash(location) % 65536 + range_no)")
    repartitioned = piece_ranges.repartitionById(tasks.task_count(spark), partition_id)
    sorted_ranges = repartitioned.sortWithinPartitions(
        "location", "range_no", "offset"
    ).select(
        *("location", "handle", "range_no", "range_bytes", "offset", "end"),
        *(name for name in pieces.columns if name not in _SPAN_COLUMNS),
    )
    schema = StructType.fromDDL(
        "location string, range_no bigint, tag string, why string"
    )
    range_results = scratch.save(
        tasks.map_rows(sorted_ranges, partial(_write_ranges, read), schema)
    )

    file_results = range_results.groupBy("location").agg(
        F.expr("sort_array(collect_list(struct(range_no, tag))).tag AS tags"),
        F.min("why").alias("why"),
    )
    written = started.join(file_results, "location", "left")
    written = written.withColumn("error", F.coalesce("error", "why")).drop(
        "why", "range_bytes"
    )
    if counts["on_hdfs"]:
        for (handle,) in written.filter(on_hdfs).select("handle").toLocalIterator():
            assembly.concat_part_files(spark, handle)
    input_cols = ["location", "n_bytes", "handle", "tags", "error"]
    return tasks.extend_rows(
        tasks.repartition_for_io(written, "location"),
        _finish_assembly,
        input_cols,
        "error string",
        drops=["handle", "tags"],
    )


def _begin_assembly(
    token: uuid.UUID, location: str, n_bytes: int, range_bytes: int
) -> tuple:
    try:
        assembler = assembly.of(location)
        range_size = max(
            range_bytes, assembler.least_bytes, -(-n_bytes // s3.MAX_PARTS)
        )
        return assembler.begin(token, n_bytes), range_size, None
    except OSError as error:
        return None, None, f"{location}: {error}"


def _write_ranges(read: RangeReader, rows: Iterator[tuple]) -> Iterator[tuple]:
    for (location, handle, range_no, range_size), group in groupby(
        rows, itemgetter(0, 1, 2, 3)
    ):
        # Materialize the group because retrying a failed request reads the range again.
        pieces = [row[4:] for row in group]
        low = range_no * range_size
        high = min((range_no + 1) * range_size, pieces[-1][1])
        try:
            read_chunks = partial(_read_byte_range, read, pieces, low, high)
            tag = assembly.of(location).put(
                handle, range_no + 1, low, high - low, read_chunks
            )
            yield location, range_no, tag, None
        except OSError as error:
            yield location, range_no, None, f"{location}: {error}"


def _read_byte_range(
    read: RangeReader, pieces: list[tuple], low: int, high: int
) -> Iterator[bytes]:
    for offset, end, *reader_args in pieces:
        yield from read(max(low - offset, 0), min(high, end) - offset, *reader_args)


def _finish_assembly(
    location: str, n_bytes: int, handle: str | None, tags: list[str], error: str | None
) -> tuple:
    try:
        if not error:
            assembly.of(location).finish(handle, tags, n_bytes)
    except OSError as exc:
        error = f"{location}: {exc}"
    if error and handle:
        with suppress(OSError):
            assembly.of(location).abandon(handle)
    return (error,)

"""Write a corpus as a single sequence of token ids, in files that support random access.

A token store is a directory of shards plus an index. Each shard holds a document table followed by
the token ids of consecutive documents, encoded as directly addressable codes (DACs). The index is a
Parquet table of each shard's offset in the global sequence. It is written last, so a directory
without an index is not a valid store.

Shard layout (little-endian): `MAGIC`, an 8-byte document count, one `DOCUMENT_DTYPE` record per
document, and the encoded token ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecourier.llm import addressable_codes, batches, tables
from lakecourier.llm.text_encoder import shared_encoder
from lakecourier.operators import skew
from lakecourier.runtime import scratch, tasks
from lakecourier.sources import storage

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Target shard size in tokens. Approximate, because shards end on document boundaries.
SHARD_TOKENS = 4 << 20

MAGIC = b"TOKDAC01"
# `end` is the shard's cumulative token count up to and including the document.
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])
INDEX_DIR = "index"
INDEX_SCHEMA = (
    "file string, start bigint, n_tokens bigint, n_docs bigint, file_bytes bigint"
)


class Shard:
    """Shard reader. `tokens[i]` and `tokens.read(i, n)` fetch only a few bytes per DAC level."""

    def __init__(self, source: BinaryIO):
        header = source.read(16)
        if header[:8] != MAGIC:
            raise OSError("the file is not a shard of token ids")
        self._source = source
        self._n_docs = int.from_bytes(header[8:], "little")
        self.tokens = addressable_codes.Reader(
            source, 16 + DOCUMENT_DTYPE.itemsize * self._n_docs
        )

    def documents(self) -> np.ndarray:
        self._source.seek(16)
        return np.frombuffer(
            self._source.read(DOCUMENT_DTYPE.itemsize * self._n_docs), DOCUMENT_DTYPE
        )


def write_tokens(
    docs: DataFrame,
    location: str,
    tokenizer: str | None = None,
    end_id: int = 0,
    special_as_text: bool = False,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and write the token ids in `doc_id` order.

    `tokenizer` is the path to a `tokenizers` file, by default `DEFAULT_TOKENIZER` under
    `$TOKENIZER_DIR`. If `special_as_text` is set, special token strings are encoded as plain text.
    `location` must be new or empty. Returns the shard index.

    Null and empty texts encode to just `end_id`. Texts are never truncated or split across shards.
    Rows with duplicate ids are all written, ordered by text hash, and null ids sort last. Other
    columns are not read. Empty input produces a store with no shards. The text is shuffled once,
    and task retries are idempotent.
    """
    spark = docs.sparkSession
    location = scratch.qualify_location(spark, location)
    if next(storage.list_entries(location), None):
        raise FileExistsError(f"{location} is not empty")
    path = Path(
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    definition = spark.sparkContext.broadcast(path.read_text("utf-8"))

    rows = docs.select(
        F.col("doc_id").cast("long"), batches.text_bytes("text").alias("text")
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = rows.repartitionByRange(
        tables.task_count(rows), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    write_partition = partial(
        _write_shards, definition, special_as_text, end_id, shard_tokens, location
    )
    schema = "file string, n_tokens bigint, n_docs bigint, file_bytes bigint"
    shards = tables.save(tasks.map_in_arrow(sorted_df, write_partition, schema))
    definition.unpersist()

    offsets_df = skew.with_running_totals(
        shards, [], ["file"], {"end": F.col("n_tokens")}
    )
    index = offsets_df.selectExpr(
        "file", "end - n_tokens AS start", "n_tokens", "n_docs", "file_bytes"
    )
    return scratch.save(index, f"{location}/{INDEX_DIR}")


def read_documents(
    spark: SparkSession, location: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per stored document: `doc_id`, `start` (global offset), `n_tokens` and `ids`.

    `ids` is an array, or packed little-endian uint32 values if `as_bytes` is set.
    """
    ids_type = "binary" if as_bytes else "array<bigint>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    shards = tasks.balance(_read_index(spark, location), "n_tokens", "file").select(
        "file", "start"
    )

    def read_partition(rows: tasks.BatchIterator) -> tasks.BatchIterator:
        for shard in chain.from_iterable(batch.to_pylist() for batch in rows):
            yield from _read_shard(as_bytes, **shard)

    return tasks.map_in_arrow(shards, read_partition, schema)


def read_windows(windows: DataFrame, location: str) -> DataFrame:
    """Return the `ids` of each distinct window of `length` tokens at offset `start`.

    Only the bytes of the requested tokens are read, even when a window spans documents or shards.
    Windows are clipped to the stored sequence, so a window that is out of range or has a null
    `start` or `length` has no ids.
    """
    distinct_windows = windows.select(
        F.col("start").cast("long"), F.col("length").cast("long")
    ).distinct()
    shards = _read_index(windows.sparkSession, location)
    total = shards.agg(F.sum("n_tokens")).first()[0] or 0
    shards = shards.selectExpr("file", "start AS first", "start + n_tokens AS stop")
    spans = distinct_windows.selectExpr(
        "*", "greatest(start, 0) low", f"least(start + length, {total}) high"
    )
    spans = spans.filter("start + length IS NOT NULL AND low < high")
    # Bin both sides by a fixed stride to turn the range join into an equi-join.
    joined = skew.lookup_join(
        _explode_by_stride(spans, "low", "high"),
        _explode_by_stride(shards, "first", "stop"),
        ["at"],
    )
    overlaps = joined.selectExpr(
        "*", "greatest(low, first) AS since", "least(high, stop) AS until"
    )
    overlaps = overlaps.filter(
        f"since < until AND at = since DIV {SHARD_TOKENS}"
    ).selectExpr(
        "file",
        "since - first AS offset",
        "until - since AS count",
        "start",
        "length",
        "since",
    )
    segments = tasks.map_rows(
        tasks.repartition_for_io(
            overlaps, "start", "length", "file"
        ).sortWithinPartitions("file", "offset"),
        _read_window_segments,
        StructType.fromDDL(
            "start bigint, length bigint, since bigint, ids array<bigint>"
        ),
    )
    sorted_segments_sql = (
        "sort_array(collect_list(struct(since, ids)) FILTER (WHERE ids IS NOT NULL))"
    )
    window_ids = F.expr(f"flatten({sorted_segments_sql}.ids) AS ids")
    return (
        skew.union_by_name(segments, distinct_windows)
        .groupBy("start", "length")
        .agg(window_ids)
    )


def _read_index(spark: SparkSession, location: str) -> DataFrame:
    location = scratch.qualify_location(spark, location)
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{location}/{INDEX_DIR}")
    return index.withColumn("file", F.concat(F.lit(f"{location}/"), "file"))


def _explode_by_stride(spans: DataFrame, start_col: str, end_col: str) -> DataFrame:
    strides = (
        f"sequence({start_col} DIV {SHARD_TOKENS}, ({end_col} - 1) DIV {SHARD_TOKENS})"
    )
    return spans.selectExpr("*", f"explode({strides}) AS at")


def _write_shards(
    definition: Broadcast,
    special_as_text: bool,
    end_id: int,
    shard_tokens: int,
    location: str,
    rows: tasks.BatchIterator,
) -> tasks.BatchIterator:
    encoder = shared_encoder(definition.value, special_as_text)

    def iter_shard_parts() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (shard number, documents, token ids), sharding by start offset within the task."""
        task_offset = 0
        for batch in batches.split_batches(rows, "text"):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            documents = np.empty(len(batch), DOCUMENT_DTYPE)
            documents["doc_id"] = batch["doc_id"].fill_null(0)
            documents["has_id"], documents["end"] = batch["doc_id"].is_valid(), np.diff(
                offsets
            )
            shard_numbers = (task_offset + offsets[:-1]) // shard_tokens
            bounds = [*batches.run_starts(shard_numbers), len(batch)]
            for start, stop in zip(bounds, bounds[1:]):
                yield shard_numbers[start], documents[start:stop], ids[
                    offsets[start] : offsets[stop]
                ]
            task_offset += offsets[-1]

    for shard_number, parts in groupby(iter_shard_parts(), itemgetter(0)):
        _, documents, ids = zip(*parts)
        documents, ids = np.concatenate(documents), np.concatenate(ids)
        documents["end"] = np.cumsum(documents["end"])
        file = f"tokens-{TaskContext.get().partitionId():08d}-{shard_number:08d}.dac"
        with storage.write_atomically(f"{location}/{file}") as out:
            out.write(
                MAGIC + len(documents).to_bytes(8, "little") + documents.tobytes()
            )
            out.write(addressable_codes.encode(ids))
            sizes = {
                "n_tokens": len(ids),
                "n_docs": len(documents),
                "file_bytes": out.tell(),
            }
        yield pa.RecordBatch.from_pylist([{"file": file, **sizes}])


def _read_shard(as_bytes: bool, file: str, start: int) -> tasks.BatchIterator:
    with storage.open_file(file) as source:
        shard = Shard(source)
        documents = shard.documents()
        shard_bounds = np.append(0, documents["end"])
        for doc_slice in batches.split_by_size(
            np.diff(shard_bounds), batches.SUB_BATCH_BYTES // 4
        ):
            bounds = shard_bounds[doc_slice.start : doc_slice.stop + 1]
            ids, offsets = (
                shard.tokens.read(int(bounds[0]), int(bounds[-1] - bounds[0])),
                bounds - bounds[0],
            )
            if as_bytes:
                ids_column = batches.binary_slices(
                    ids.view(np.uint8), 4 * offsets[:-1], 4 * offsets[1:]
                )
                ids_column = ids_column.cast(pa.binary())
            else:
                ids_column = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids.astype(np.int64)
                )
            doc_ids = pa.array(
                documents["doc_id"][doc_slice].copy(),
                mask=~documents["has_id"][doc_slice],
            )
            columns = [doc_ids, start + bounds[:-1], np.diff(bounds), ids_column]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _read_window_segments(overlaps: Iterator[tuple]) -> Iterator[tuple]:
    for file, group in groupby(overlaps, itemgetter(0)):
        with storage.open_file(file) as source:
            tokens = Shard(source).tokens
            for _, offset, count, *window in group:
                yield *window, tokens.read(offset, count).astype(np.int64)

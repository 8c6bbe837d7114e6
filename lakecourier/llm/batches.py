"""Pass texts to NumPy in size-bounded sub-batches and tokenize them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakecourier.llm.expressions import text_or_empty
from lakecourier.runtime import tasks

# Target sub-batch size in bytes. A single text is never split, even if it exceeds this size.
SUB_BATCH_BYTES = 2 << 20


def text_bytes(column: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the byte slices `data[start:end]` as an Arrow array. Slices may overlap."""
    # Arrow cannot gather ranges, so interleave starts and ends as offsets and take every other value.
    offsets = np.zeros(2 * len(starts) + 1, np.int64)
    offsets[:-1:2], offsets[1::2], offsets[-1] = starts, ends, len(data)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    ranges = pa.Array.from_buffers(pa.large_binary(), 2 * len(starts), buffers)
    return ranges.take(np.arange(0, len(ranges), 2))


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices whose sizes each sum to about `target_size`."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    bounds = np.append(run_starts(chunk_ids), len(sizes))
    return map(slice, bounds[:-1].tolist(), bounds[1:].tolist())


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `start, ..., start + length - 1` into one array."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers so that any subset of the output bits is usable as a hash."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches into sub-batches with about `SUB_BATCH_BYTES` of `column` each."""
    for batch in batches:
        sizes = np.diff(flatten(batch[column])[1])
        yield from (batch[chunk] for chunk in split_by_size(sizes, SUB_BATCH_BYTES))


def map_texts(
    df: DataFrame, text: Column, schema: str, worker_factory: Callable[[], Callable]
) -> Column:
    """Return a column of type `schema`, computed from the bytes in `text` by an Arrow UDF.

    Each task calls `worker_factory` once. The worker takes Arrow arrays of texts and returns one
    value per text. Only the texts are sent to Python; all other columns of `df` stay in the JVM.
    """
    tasks.ship_package(df.sparkSession)
    result_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker = worker_factory()
        for texts in batches:
            for chunk in split_by_size(np.diff(flatten(texts)[1]), SUB_BATCH_BYTES):
                yield pa.array(worker(texts[chunk]), arrow_type)

    # The UDF is deterministic. The flag only stops Catalyst from re-evaluating it for a filter.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(text)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch. Text `i` has words `bounds[i]` to `bounds[i + 1]`."""

    distinct: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace. `starts` are byte offsets into the flattened texts."""
        data, offsets = flatten(texts)
        in_word = (data != 32) & (data - np.uint8(9) > 4)
        is_start, is_end = in_word.copy(), in_word.copy()
        is_start[1:] &= ~in_word[:-1]
        is_end[:-1] &= ~in_word[1:]
        non_empty = np.diff(offsets) > 0
        first_bytes = offsets[:-1][non_empty]
        last_bytes = offsets[1:][non_empty] - 1
        is_start[first_bytes], is_end[last_bytes] = (
            in_word[first_bytes],
            in_word[last_bytes],
        )
        starts = np.flatnonzero(is_start)
        encoded = binary_slices(
            data, starts, np.flatnonzero(is_end) + 1
        ).dictionary_encode()
        ids = encoded.indices.to_numpy()
        return cls(encoded.dictionary, ids, starts, np.searchsorted(starts, offsets))

"""Remove substrings that already occur in an earlier document, using a blockwise suffix array.

A suffix array is many times larger than its corpus, so it is never built in full. Suffixes are
partitioned into buckets so that those with the same first `min_length` bytes are co-located, and
each bucket is sorted separately using a difference cover (see `suffix_sort`). Equal prefixes are
adjacent in a sorted bucket, and all occurrences outside the earliest document are removed.

A suffix's partition key is its *anchor* (a minimizer): the smallest hash of a short substring of
its first `min_length` bytes. Consecutive suffixes usually share an anchor, so they are shuffled as
one *snippet* of text, a tenth of the size of the individual suffixes. Hashes only determine
partitioning; duplicates are identified by comparing the actual bytes.

Buckets are streamed through a bounded number of tasks, and three measures limit skew. Large groups
of identical snippets are deduplicated to the earliest document's, both before the shuffle and as a
bucket fills. Suffixes with a hot anchor are partitioned individually, by a hash of all `min_length`
bytes. A bucket that still exceeds its size limit is deferred to a final pass, which partitions
every suffix that way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.llm import batches, suffix_sort, tables
from lakecourier.runtime import tasks

# Bytes hashed at a time; small enough to fit in the CPU cache.
SCAN_BYTES = 1 << 15
# Snippet bytes a task buffers before serializing them into one row per bucket.
PACK_BYTES = 16 << 20
# Number of suffixes sorted at a time.
SUFFIXES_PER_BLOCK = 100_000
# Approximate ratio of snippet size to input text size, since snippets overlap.
SNIPPET_GROWTH = 5
# Bucket size limit, as a multiple of the target bucket size.
BUCKET_HEADROOM = 4
MAX_TASKS = 100_000
# Minimum number of identical snippets for a group to count as hot.
HOT_COPIES = 16
# Document and snippet sampling rates for load estimation only. The search covers all the data.
DOC_SAMPLE_FRACTION = 1 / 8
SNIPPET_SAMPLE_FRACTION = 1 / 16
# An anchor is hot if at least this many distinct snippets share it across the whole sample.
HOT_SNIPPETS = 8
MAX_HOT_ANCHORS = 100_000

# Within a bucket, 32 of an anchor's 64 bits are enough to distinguish it.
_HEADER_DTYPE = np.dtype(
    [("anchor", "<u4"), ("doc_id", "<i8"), ("start", "<i4"), ("length", "<i4")]
)
_BUCKET_SCHEMA = "bucket bigint, heads binary, text binary"
# A row with null text is a span to remove; a row with text is a deferred snippet.
_MATCH_SCHEMA = "doc_id bigint, start bigint, end bigint, text binary"
_RESULT_SCHEMA = """doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>,
    kept binary"""


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 50,
    n_passes: int = 3,
    bucket_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every `min_length`-byte substring that also occurs under a smaller `doc_id`.

    Returns `doc_id, n_bytes, spans, kept` for every row of `docs` (doc_id, text). `spans` holds the
    removed ranges as end-exclusive offsets into the UTF-8 text, and `kept` the remaining bytes. A
    span may split a character, so `kept` is binary. Substrings are matched against the original
    input and never cross document boundaries.

    Buckets are processed in `n_passes` passes, each of which reads the texts and shuffles about
    `7 / n_passes` times their size. Each bucket receives about `bucket_bytes` of snippets, and a
    task holds one bucket in memory at a time. These settings do not affect the result.

    Null text is treated as empty, and long texts are never truncated. Duplicates within a document
    are kept. Rows with a null id are left unchanged and excluded from matching. Rows that share an
    id count as one document: they are not matched against each other, and offsets removed from one
    are removed from all. No other columns are read, and empty input produces no rows.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8")
    rows = docs.select(
        F.col("doc_id").cast("long"), batches.text_bytes("text").alias("text")
    )
    valid_df = rows.filter("doc_id IS NOT NULL")
    hot_anchors, n_bytes = _estimate_load(valid_df, min_length)
    n_tasks = min(tables.task_count(rows) * SNIPPET_GROWTH // n_passes + 1, MAX_TASKS)
    plan = _PartitionPlan(min_length, hot_anchors, bucket_bytes, n_tasks, n_passes)
    plan = plan.sized_for(n_bytes * SNIPPET_GROWTH // n_passes)
    pass_dfs = [
        _run_pass(valid_df, replace(plan, number=pass_idx))
        for pass_idx in range(n_passes)
    ]

    deferred_df = reduce(DataFrame.union, pass_dfs).filter("text IS NOT NULL")
    if n_suffixes := deferred_df.agg(F.sum(F.length("text") - min_length + 1)).first()[
        0
    ]:
        final_plan = _PartitionPlan(min_length, None, bucket_bytes, n_tasks).sized_for(
            n_suffixes * min_length
        )
        pass_dfs.append(_run_pass(deferred_df, final_plan))
    spans_df = (
        reduce(DataFrame.union, pass_dfs)
        .filter("text IS NULL")
        .groupBy("doc_id")
        .agg(
            F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
        )
    )
    return tasks.map_in_arrow(
        rows.join(spans_df, "doc_id", "left"), _remove_spans, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _PartitionPlan:
    """Settings for partitioning suffixes and selecting the subset that one pass processes.

    If `hot_anchors` is None, every anchor is treated as hot.
    """

    min_length: int
    hot_anchors: np.ndarray | None
    bucket_bytes: int = 1
    n_tasks: int = 1
    n_passes: int = 1
    number: int = 0
    n_buckets: int = 1

    def sized_for(self, n_bytes: int) -> _PartitionPlan:
        buckets_per_task = n_bytes // (self.bucket_bytes * self.n_tasks) + 1
        return replace(self, n_buckets=buckets_per_task * self.n_tasks)


@dataclass(frozen=True)
class _Snippets:
    """A columnar batch of snippets, each a run of consecutive suffixes that share an anchor."""

    anchors: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    text: pa.Array

    @classmethod
    def joined(cls, parts: list[_Snippets]) -> _Snippets:
        columns = zip(*((part.anchors, part.doc_ids, part.starts) for part in parts))
        return cls(
            *map(np.concatenate, columns),
            pa.concat_arrays([part.text for part in parts]),
        )

    def __len__(self) -> int:
        return len(self.anchors)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(batches.flatten(self.text)[1])

    @property
    def n_bytes(self) -> int:
        return len(batches.flatten(self.text)[0])

    def take(self, indices: np.ndarray) -> _Snippets:
        columns = (self.anchors, self.doc_ids, self.starts)
        return _Snippets(
            *(column[indices] for column in columns), self.text.take(indices)
        )

    def split_copies(self, min_copies: int) -> tuple[_Snippets, _Snippets]:
        """Split into snippets that still need to be searched and known duplicates.

        In each group of at least `min_copies` identical snippets, those outside the earliest
        document are duplicates.
        """
        text_ids = self.text.dictionary_encode().indices.to_numpy()
        min_doc_ids = np.full(len(self), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, text_ids, self.doc_ids)
        is_hot = np.bincount(text_ids) >= min_copies
        is_duplicate = (self.doc_ids > min_doc_ids[text_ids]) & is_hot[text_ids]
        return self.take(np.flatnonzero(~is_duplicate)), self.take(
            np.flatnonzero(is_duplicate)
        )

    def contested(self) -> _Snippets:
        """Return the snippets whose anchor occurs in multiple documents, sorted by anchor."""
        return self.take(_find_cross_document_keys(self.anchors, self.doc_ids))

    def as_cuts(self) -> pa.RecordBatch:
        return _build_match_batch(self.doc_ids, self.starts, self.lengths)

    def as_put_off(self) -> pa.RecordBatch:
        return _build_match_batch(self.doc_ids, self.starts, self.lengths, self.text)


def _find_cross_document_keys(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the indices of keys that occur in more than one document, sorted by key."""
    order = np.argsort(keys)
    run_starts = batches.run_starts(keys[order])
    doc_ids = doc_ids[order]
    is_shared = np.minimum.reduceat(doc_ids, run_starts) < np.maximum.reduceat(
        doc_ids, run_starts
    )
    return order[np.repeat(is_shared, np.diff(run_starts, append=len(order)))]


def _build_match_batch(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    text: pa.Array | None = None,
) -> pa.RecordBatch:
    starts, text = starts.astype(np.int64), (
        pa.nulls(len(starts)) if text is None else text
    )
    columns = [
        doc_ids.astype(np.int64),
        starts,
        starts + lengths,
        text.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "end", "text"])


def _estimate_load(docs: DataFrame, min_length: int) -> tuple[np.ndarray, int]:
    """Estimate the hottest anchors and the corpus size. These only affect load balancing."""
    sample_df = docs.sample(DOC_SAMPLE_FRACTION, seed=0)
    schema = "anchor bigint, version bigint, n_bytes bigint"
    stats = (
        tasks.map_in_arrow(sample_df, partial(_sample_snippets, min_length), schema)
        .groupBy("anchor")
        .agg(F.count_distinct("version").alias("n"), F.sum("n_bytes").alias("n_bytes"))
        .filter(f"anchor IS NULL OR n >= {HOT_SNIPPETS}")
        .orderBy(F.col("anchor").isNotNull(), F.desc("n"), "anchor")
        .take(MAX_HOT_ANCHORS + 1)
    )
    n_bytes = int(stats[0].n_bytes / DOC_SAMPLE_FRACTION) if stats else 0
    return (
        np.array([row.anchor for row in stats[1:]], np.int64).view(np.uint64),
        n_bytes,
    )


def _sample_snippets(min_length: int, rows: tasks.BatchIterator) -> tasks.BatchIterator:
    """Yield each batch's text size, under a null anchor, and a sample of its snippets.

    Snippets are sampled by a hash of their first and last 8 bytes.
    """
    plan = _PartitionPlan(min_length, np.zeros(0, np.uint64))
    schema = pa.schema(dict.fromkeys(["anchor", "version", "n_bytes"], pa.int64()))
    for batch in batches.split_batches(rows, "text"):
        yield pa.record_batch(
            [[None], [None], [len(batches.flatten(batch["text"])[0])]], schema
        )
        if len(snippets := _extract_snippets(batch, plan)):
            data, offsets = batches.flatten(snippets.text)
            first = _uint64_windows(data)[offsets[:-1]]
            last = _uint64_windows(data)[offsets[1:] - 8]
            hashes = batches.mix_bits(batches.mix_bits(first) + last)
            is_sampled = hashes < np.uint64(SNIPPET_SAMPLE_FRACTION * 2**64)
            columns = [
                values[is_sampled].view(np.int64)
                for values in (snippets.anchors, hashes)
            ]
            yield pa.record_batch(
                [*columns, pa.nulls(is_sampled.sum(), pa.int64())], schema
            )


def _run_pass(texts: DataFrame, plan: _PartitionPlan) -> DataFrame:
    """Partition this pass's snippets into buckets and search each task's buckets sequentially."""
    buckets_df = tasks.map_in_arrow(
        texts, partial(_partition_snippets, plan), _BUCKET_SCHEMA
    )
    partition_id = F.pmod("bucket", F.lit(plan.n_tasks)).cast("int")
    sorted_df = buckets_df.repartitionById(
        plan.n_tasks, partition_id
    ).sortWithinPartitions("bucket")
    return tables.save(
        tasks.map_in_arrow(sorted_df, partial(_search_buckets, plan), _MATCH_SCHEMA)
    )


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    return np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of every `length`-byte window, using overlapping 8-byte loads."""
    windows = _uint64_windows(data).copy()
    n = len(data) - length + 1
    hashes = np.zeros(n, np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes ^= hashes >> np.uint64(32)
        hashes += windows[offset : offset + n]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _find_anchor_runs(
    data: np.ndarray, plan: _PartitionPlan
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of suffixes that share an anchor."""
    if plan.hot_anchors is None:
        run_starts = batches.run_starts(
            anchors := _hash_substrings(data, plan.min_length)
        )
        return run_starts, anchors[run_starts]
    anchor_length = max(8, plan.min_length // 16 * 8)
    anchors = _hash_substrings(data, anchor_length)
    window_size = 1
    while step := min(window_size, plan.min_length - anchor_length + 1 - window_size):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        window_size = window_size + step
    run_starts = batches.run_starts(anchors)
    if (is_hot := np.isin(anchors[run_starts], plan.hot_anchors, kind="sort")).any():
        hot_positions = batches.expand_ranges(
            run_starts[is_hot], np.diff(run_starts, append=len(anchors))[is_hot]
        )
        anchors[hot_positions] = _hash_substrings(data, plan.min_length)[hot_positions]
        run_starts = batches.run_starts(anchors)
    return run_starts, anchors[run_starts]


def _extract_snippets(batch: pa.RecordBatch, plan: _PartitionPlan) -> _Snippets:
    """Extract this pass's snippets from documents, or from fragments with a `start` offset."""
    data, offsets = batches.flatten(batch["text"])
    start_chunks = [np.zeros(1, np.int64)]
    anchor_chunks = [np.zeros(1, np.uint64)]
    for pos in range(0, len(data) - plan.min_length + 1, SCAN_BYTES):
        run_starts, anchors = _find_anchor_runs(
            data[pos : pos + SCAN_BYTES + plan.min_length - 1], plan
        )
        start_chunks.append(run_starts + pos)
        anchor_chunks.append(anchors)
    run_starts = np.concatenate(start_chunks)
    anchors = np.concatenate(anchor_chunks)
    # Split runs at document boundaries and drop suffixes shorter than `min_length`.
    split_at = np.searchsorted(run_starts, offsets[:-1], "right")
    run_starts = np.insert(run_starts, split_at, offsets[:-1])
    anchors = np.insert(anchors, split_at, anchors[split_at - 1])
    doc_idx = np.repeat(
        np.arange(-1, len(batch)),
        np.diff([0, *(split_at + np.arange(len(batch))), len(run_starts)]),
    )
    ends = np.minimum(
        np.append(run_starts[1:], len(data)) + plan.min_length - 1, offsets[doc_idx + 1]
    )
    pass_idx = batches.mix_bits(anchors) % np.uint64(plan.n_passes)
    selected = np.flatnonzero(
        (ends - run_starts >= plan.min_length) & (pass_idx == plan.number)
    )
    run_starts = run_starts[selected]
    doc_idx = doc_idx[selected]
    starts = run_starts - offsets[doc_idx]
    text = batches.binary_slices(data, run_starts, ends[selected])
    if "start" in batch.schema.names:
        starts += batch["start"].to_numpy()[doc_idx]
    return _Snippets(
        anchors[selected], batch["doc_id"].to_numpy()[doc_idx], starts, text
    )


def _partition_snippets(
    plan: _PartitionPlan, rows: tasks.BatchIterator
) -> tasks.BatchIterator:
    """Serialize snippets by bucket. Known duplicates go to a negative bucket, without text."""
    buffer, n_bytes = [], 0
    for batch in batches.split_batches(rows, "text"):
        snippets, duplicates = _extract_snippets(batch, plan).split_copies(HOT_COPIES)
        if len(duplicates):
            bucket = -1 - int(duplicates.doc_ids[0]) % plan.n_tasks
            yield pa.record_batch(
                {
                    "bucket": [bucket],
                    "heads": [_encode_headers(duplicates).tobytes()],
                    "text": [b""],
                }
            )
        buffer.append(snippets)
        if (n_bytes := n_bytes + snippets.n_bytes) >= PACK_BYTES:
            yield _serialize_snippets(_Snippets.joined(buffer), plan)
            buffer, n_bytes = [], 0
    if n_bytes:
        yield _serialize_snippets(_Snippets.joined(buffer), plan)


def _encode_headers(snippets: _Snippets) -> np.ndarray:
    anchors = batches.mix_bits(snippets.anchors) >> np.uint64(32)
    columns = [anchors, snippets.doc_ids, snippets.starts, snippets.lengths]
    return np.asarray(np.rec.fromarrays(columns, _HEADER_DTYPE)).view(np.uint8)


def _serialize_snippets(snippets: _Snippets, plan: _PartitionPlan) -> pa.RecordBatch:
    """Serialize to one row per bucket. Only three fields, so even single-snippet rows are small."""
    buckets = batches.mix_bits(snippets.anchors) // plan.n_passes % plan.n_buckets
    order = np.argsort(buckets, kind="stable")
    snippets = snippets.take(order)
    buckets = buckets[order].astype(np.int64)
    starts = batches.run_starts(buckets)
    ends = np.append(starts[1:], len(order))
    data, offsets = batches.flatten(snippets.text)
    headers = batches.binary_slices(
        _encode_headers(snippets),
        starts * _HEADER_DTYPE.itemsize,
        ends * _HEADER_DTYPE.itemsize,
    )
    text = batches.binary_slices(data, offsets[starts], offsets[ends])
    columns = [buckets[starts], headers.cast(pa.binary()), text.cast(pa.binary())]
    return pa.record_batch(columns, ["bucket", "heads", "text"])


def _deserialize_snippets(rows: pa.RecordBatch) -> _Snippets:
    headers = batches.flatten(rows["heads"])[0].view(_HEADER_DTYPE)
    ends = np.cumsum(headers["length"], dtype=np.int64)
    text = batches.binary_slices(
        batches.flatten(rows["text"])[0], ends - headers["length"], ends
    )
    return _Snippets(
        *(headers[name].copy() for name in ("anchor", "doc_id", "start")), text
    )


def _search_buckets(
    plan: _PartitionPlan, rows: tasks.BatchIterator
) -> tasks.BatchIterator:
    parts = (
        batch[start:end]
        for batch in rows
        for start, end in pairwise(
            [*batches.run_starts(batch["bucket"].to_numpy()), len(batch)]
        )
    )
    for bucket, bucket_parts in groupby(parts, lambda part: part["bucket"][0].as_py()):
        if bucket >= 0:
            yield from _search_bucket(plan, map(_deserialize_snippets, bucket_parts))
            continue
        for headers in (
            batches.flatten(part["heads"])[0].view(_HEADER_DTYPE)
            for part in bucket_parts
        ):
            yield _build_match_batch(
                headers["doc_id"], headers["start"], headers["length"]
            )


def _search_bucket(
    plan: _PartitionPlan, parts: Iterator[_Snippets]
) -> tasks.BatchIterator:
    """Buffer and search one bucket, or defer it if it is too large even after deduplication."""
    buffer, n_bytes, max_bytes = [], 0, BUCKET_HEADROOM * plan.bucket_bytes
    for part in parts:
        buffer.append(part)
        if (n_bytes := n_bytes + part.n_bytes) <= max_bytes:
            continue
        snippets, duplicates = _Snippets.joined(buffer).split_copies(2)
        yield duplicates.as_cuts()
        buffer, n_bytes = [snippets], snippets.n_bytes
        if 2 * n_bytes > max_bytes and plan.hot_anchors is not None:
            yield from (deferred.as_put_off() for deferred in chain(buffer, parts))
            return
        # In the final pass, only duplicates within a single document can still overflow a bucket.
        max_bytes = max(max_bytes, 2 * n_bytes)
    snippets, duplicates = _Snippets.joined(buffer).contested().split_copies(HOT_COPIES)
    yield duplicates.as_cuts()
    if len(snippets):
        yield from _find_duplicate_suffixes(snippets.contested(), plan.min_length)


def _find_duplicate_suffixes(
    snippets: _Snippets, min_length: int
) -> Iterator[pa.RecordBatch]:
    """Sort suffixes a few anchors at a time and yield the spans that match an earlier document."""
    n_suffixes = snippets.lengths - min_length + 1
    bounds = np.append(batches.run_starts(snippets.anchors), len(snippets))
    sizes = np.diff(np.append(0, np.cumsum(n_suffixes))[bounds])
    for anchor_range in batches.split_by_size(sizes, SUFFIXES_PER_BLOCK):
        block_idx = np.arange(bounds[anchor_range.start], bounds[anchor_range.stop])
        block = snippets.take(block_idx)
        data, offsets = batches.flatten(block.text)
        suffixes = batches.expand_ranges(offsets[:-1], n_suffixes[block_idx])
        snippet_idx = np.repeat(np.arange(len(block)), n_suffixes[block_idx])
        # Only suffixes whose first 8 bytes match a suffix of another document need to be ranked.
        prefix_hashes = (
            batches.mix_bits(_uint64_windows(data)[suffixes])
            ^ block.anchors[snippet_idx]
        )
        candidates = np.sort(
            _find_cross_document_keys(prefix_hashes, block.doc_ids[snippet_idx])
        )
        if not len(candidates):
            continue
        suffixes = suffixes[candidates]
        snippet_idx = snippet_idx[candidates]
        ranks = suffix_sort.suffix_ranks(data, suffixes, min_length)
        is_duplicate = block.doc_ids[snippet_idx] > suffix_sort.min_value_by_rank(
            ranks, block.doc_ids[snippet_idx]
        )
        suffixes = suffixes[is_duplicate]
        snippet_idx = snippet_idx[is_duplicate]
        run_starts = batches.run_starts(suffixes - np.arange(len(suffixes)))
        lengths = np.diff(run_starts, append=len(suffixes)) + min_length - 1
        snippet_idx = snippet_idx[run_starts]
        starts = block.starts[snippet_idx] + suffixes[run_starts] - offsets[snippet_idx]
        yield _build_match_batch(block.doc_ids[snippet_idx], starts, lengths)


def _remove_spans(rows: tasks.BatchIterator) -> tasks.BatchIterator:
    for batch in batches.split_batches(rows, "text"):
        data, offsets = batches.flatten(batch["text"])
        n_bytes = np.diff(offsets)
        doc_idx = batch["starts"].value_parent_indices().to_numpy()
        # Leave a one-byte gap between documents so that spans never merge across them.
        padded_offsets = offsets + np.arange(len(offsets))
        starts, ends = (batch[name].flatten().to_numpy() for name in ("starts", "ends"))
        in_bounds = starts < n_bytes[doc_idx]
        starts = np.sort((starts + padded_offsets[doc_idx])[in_bounds])
        ends = np.sort(
            (np.minimum(ends, n_bytes[doc_idx]) + padded_offsets[doc_idx])[in_bounds]
        )
        run_starts = np.flatnonzero(starts > np.append(-1, ends[:-1]))
        starts = starts[run_starts]
        ends = ends[np.append(run_starts, len(ends))[1:] - 1]
        doc_idx = np.searchsorted(padded_offsets, starts, "right") - 1
        bounds = np.searchsorted(doc_idx, np.arange(len(offsets)))
        merged = pa.record_batch(
            {
                "start": starts - padded_offsets[doc_idx],
                "end": ends - padded_offsets[doc_idx],
            }
        )
        spans = pa.ListArray.from_arrays(bounds, merged.to_struct_array())
        starts, ends = starts - doc_idx, ends - doc_idx
        kept_slices = batches.binary_slices(
            data, np.append(0, ends), np.append(starts, len(data))
        )
        kept_offsets = offsets - np.append(0, np.cumsum(ends - starts))[bounds]
        kept_text = batches.binary_slices(
            batches.flatten(kept_slices)[0], kept_offsets[:-1], kept_offsets[1:]
        )
        columns = [batch["doc_id"], n_bytes, spans, kept_text.cast(pa.binary())]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])

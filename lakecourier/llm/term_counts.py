"""Count terms by language and source, running the tokenizer once per distinct chunk of the corpus.

A chunk is a run of characters other than ASCII whitespace, so no term spans two chunks. Tasks first
count each document's chunks, which needs no regex. The corpus's distinct chunks are then tokenized
into terms, which are joined back to the chunk counts and aggregated per term.

Document frequencies are not additive, since `Word` and `word,` may occur in the same document. Each
chunk therefore carries the ids of documents that contain it, in the `witnesses` column. Keeping the
smallest `min_docs` ids is enough to decide exactly whether a term meets that threshold, and bounds
the row size even for the most frequent words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecourier.llm import batches, tables
from lakecourier.llm.expressions import text_or_empty
from lakecourier.runtime import tasks

# A term is a run of ASCII letters and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Number of (document, chunk) pairs a task buffers before pre-aggregating its counts by chunk.
BLOCK_PAIRS = 3_000_000

# Usage statistics for one chunk or term (the `key`) in one language.
_USAGE_SCHEMA = "key binary, lang string, witnesses array<bigint>, sources array<string>, counts array<bigint>"
_USAGE_COLUMNS = ["key", "lang", "witnesses", "sources", "counts"]
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_terms(chunk: Column) -> Column:
    """Extract the terms from a text column, lowercasing only ASCII letters."""
    return F.regexp_extract_all(
        F.translate(chunk, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        F.lit(TERM_PATTERN),
        0,
    )


def count_terms(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Count occurrences of the terms that appear in at least `min_docs` documents of a language.

    Returns one row per `lang` and `term`, with a unique `term_id`, the `sources` that use the term
    and their `counts`. Null `text`, `lang` and `source` values are treated as empty, and every row
    counts as a document, including duplicates. Long texts are never truncated, no other columns are
    read, and document text is not shuffled.
    """
    if min_docs < 1:
        raise ValueError("min_docs must be at least 1")
    rows = docs.select(
        F.monotonically_increasing_id().alias("doc"),
        text_or_empty("lang").alias("lang"),
        text_or_empty("source").alias("source"),
        batches.text_bytes("text").alias("text"),
    )
    n_tasks = tables.task_count(rows)
    partial_counts_df = tasks.map_in_arrow(
        rows, partial(_count_chunks, min_docs, BLOCK_PAIRS), _USAGE_SCHEMA
    )
    chunks_df = tables.save(_aggregate_usage(partial_counts_df, min_docs, n_tasks))

    term = F.explode(extract_terms(F.col("key").cast("string"))).alias("term")
    chunk_terms_df = chunks_df.select("key").distinct().select("key", term)
    usage_df = chunks_df.join(chunk_terms_df, "key").withColumn(
        "key", F.col("term").cast("binary")
    )
    terms_df = _aggregate_usage(usage_df.select(_USAGE_COLUMNS), min_docs, n_tasks)
    return tables.save(
        terms_df.filter(F.size("witnesses") >= min_docs).select(
            "lang",
            F.col("key").cast("string").alias("term"),
            F.monotonically_increasing_id().alias("term_id"),
            "sources",
            "counts",
        )
    )


def _aggregate_usage(usage_df: DataFrame, min_docs: int, n_tasks: int) -> DataFrame:
    """Aggregate to one row per key and language, streaming over each sorted partition."""
    sorted_df = usage_df.repartition(n_tasks, "key").sortWithinPartitions("key", "lang")
    return tasks.map_in_arrow(
        sorted_df, partial(_merge_sorted_runs, min_docs), _USAGE_SCHEMA
    )


def _count_chunks(
    min_docs: int, block_pairs: int, rows: tasks.BatchIterator
) -> tasks.BatchIterator:
    block, n_docs, n_chunks, n_pairs = [], 0, 0, 0
    for batch in batches.split_batches(rows, "text"):
        words = batches.TokenizedTexts.of(batch["text"])
        doc_idx = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
        pairs, counts = np.unique(
            doc_idx * len(words.distinct) + words.ids, return_counts=True
        )
        doc_idx, chunk_ids = np.divmod(pairs, max(len(words.distinct), 1))
        pair_counts = np.stack([n_docs + doc_idx, n_chunks + chunk_ids, counts]).astype(
            np.int32
        )
        # Copy these columns, since a view would keep the text buffers in memory too.
        metadata = batch.drop_columns("text").take(np.arange(len(batch)))
        block.append((metadata, words.distinct, pair_counts))
        n_docs = n_docs + len(batch)
        n_chunks = n_chunks + len(words.distinct)
        if (n_pairs := n_pairs + len(pairs) + len(batch)) >= block_pairs:
            yield from _aggregate_block(min_docs, *zip(*block))
            block, n_docs, n_chunks, n_pairs = [], 0, 0, 0
    if block:
        yield from _aggregate_block(min_docs, *zip(*block))


def _aggregate_block(
    min_docs: int, metadata: tuple, distinct_chunks: tuple, pair_counts: tuple
) -> Iterator[pa.RecordBatch]:
    metadata = pa.concat_batches(metadata)
    chunks = pa.concat_arrays(distinct_chunks).dictionary_encode()
    doc_idx, local_chunk_ids, counts = np.concatenate(pair_counts, axis=1)
    langs = metadata["lang"].dictionary_encode()
    sources = metadata["source"].dictionary_encode()
    n_langs = len(langs.dictionary)
    keys = chunks.indices.to_numpy().astype(np.int64)[local_chunk_ids] * n_langs
    keys = pa.array(keys + langs.indices.to_numpy()[doc_idx]).dictionary_encode()
    group_ids = keys.indices.to_numpy()
    chunk_ids, lang_ids = np.divmod(keys.dictionary.to_numpy(), n_langs)
    columns = [
        chunks.dictionary.take(chunk_ids).cast(pa.binary()),
        langs.dictionary.take(lang_ids),
        _first_distinct_docs(group_ids, doc_idx, metadata["doc"].to_numpy(), min_docs),
        *_sum_by_source(group_ids, sources.take(doc_idx), counts),
    ]
    yield from pa.table(columns, _USAGE_COLUMNS).to_batches(8 * tasks.BATCH_ROWS)


def _merge_sorted_runs(min_docs: int, rows: tasks.BatchIterator) -> tasks.BatchIterator:
    pending = []
    for batch in filter(len, rows):
        batch = pa.concat_batches([*pending, batch])
        key_changes = [
            pc.not_equal(batch[name][1:], batch[name][:-1]) for name in ("key", "lang")
        ]
        is_group_start = np.append(
            True, pc.or_(*key_changes).to_numpy(zero_copy_only=False)
        )
        group_ids = np.cumsum(is_group_start) - 1

        def explode_group_ids(name: str) -> np.ndarray:
            return np.repeat(group_ids, batch[name].value_lengths())

        docs, doc_idx = np.unique(
            batch["witnesses"].flatten().to_numpy(), return_inverse=True
        )
        sources = batch["sources"].flatten().dictionary_encode()
        columns = [
            *batch.select(["key", "lang"]).filter(is_group_start).columns,
            _first_distinct_docs(
                explode_group_ids("witnesses"), doc_idx, docs, min_docs
            ),
            *_sum_by_source(
                explode_group_ids("sources"),
                sources,
                batch["counts"].flatten().to_numpy(),
            ),
        ]
        merged = pa.record_batch(columns, _USAGE_COLUMNS).cast(batch.schema)
        yield merged[:-1]
        pending = [merged[-1:]]
    yield from pending


def _first_distinct_docs(
    group_ids: np.ndarray, doc_idx: np.ndarray, docs: np.ndarray, limit: int
) -> pa.ListArray:
    """Return the first `limit` distinct `docs[doc_idx]` per group. Group ids count up from 0."""
    pairs = np.sort(group_ids.astype(np.int64) * len(docs) + doc_idx)
    group_ids, doc_idx = np.divmod(pairs[batches.run_starts(pairs)], len(docs))
    within_limit = np.ones(len(group_ids), bool)
    within_limit[limit:] = group_ids[limit:] != group_ids[:-limit]
    return _to_list_array(group_ids[within_limit], docs[doc_idx[within_limit]])


def _sum_by_source(
    group_ids: np.ndarray, sources: pa.DictionaryArray, counts: np.ndarray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each group's distinct sources and their summed counts. Group ids count up from 0."""
    pairs = (
        group_ids.astype(np.int64) * len(sources.dictionary)
        + sources.indices.to_numpy()
    )
    order = np.argsort(pairs)
    run_starts = batches.run_starts(pairs[order])
    group_ids, source_ids = np.divmod(pairs[order[run_starts]], len(sources.dictionary))
    sums = np.add.reduceat(counts[order], run_starts, dtype=np.int64)
    return _to_list_array(
        group_ids, sources.dictionary.take(source_ids)
    ), _to_list_array(group_ids, sums)


def _to_list_array(
    group_ids: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    offsets = np.append(batches.run_starts(group_ids), len(group_ids)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)

"""Detect benchmark contamination by finding question and answer passages in documents.

The word windows (n-grams) of all benchmark items are compiled into one Aho-Corasick automaton (see
`word_automaton`), so each document is scanned once regardless of the number of items, and no text
is shuffled. Matches are mapped back to offsets in the original text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecourier.llm import batches, tables
from lakecourier.llm.expressions import merge_spans, total
from lakecourier.llm.word_automaton import WordAutomaton

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else 32 for byte in range(256)
).lower()

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_MATCHES_SCHEMA = f"n_words bigint, word_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}, item_ids array<string>"

BenchmarkItem = tuple[str | None, bytes]


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: int = 5,
    max_automaton_bytes: int = 8_000_000,
    text: str = "text",
    output: str = "contamination",
) -> DataFrame:
    """Add a `struct<n_words, n_hit, item_ids, spans, contaminated>` column.

    `benchmark` has an `item_id` column and the text columns in `fields`, such as question and
    answer. A window is `window` consecutive words of a field, or the whole field if it is shorter.
    Matching is ASCII case-insensitive. Every word within a matched window counts as a hit, and a
    document is contaminated if it has at least one hit and at least `min_percent` percent of its
    words are hits. `spans` are the merged ranges of overlapping matches, as end-exclusive code
    point offsets into the original text. `item_ids` are sorted as strings.

    Each automaton is built from about `max_automaton_bytes` of items. This bounds the broadcast
    size and task memory, which are roughly 30 times that for prose. Larger benchmarks are split
    into chunks of this size, with one scan per chunk.

    Null and empty texts have no words in either input, and an empty benchmark matches nothing.
    Items with a null id produce hits but are omitted from `item_ids`. Duplicate items count once,
    duplicate documents are evaluated independently, and texts are never truncated.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"),
        F.explode(F.array(*map(batches.text_bytes, fields))),
    )
    scans_col = f"scans_{uuid.uuid4().hex}"
    docs = docs.withColumn(
        scans_col, F.array().cast(f"array<struct<{_MATCHES_SCHEMA}>>")
    )
    for i, chunk in enumerate(
        _chunk_items(items.toLocalIterator(), max_automaton_bytes)
    ):
        docs = tables.save(docs) if i else docs
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _WindowIndex.of(chunk, window)
        )
        scanner_factory = partial(_make_scanner, broadcast_index)
        matches = batches.map_texts(
            docs, batches.text_bytes(text), _MATCHES_SCHEMA, scanner_factory
        )
        docs = docs.withColumn(scans_col, F.concat(scans_col, F.array(matches)))
    return docs.withColumn(
        output, _summarise_scans(F.col(scans_col), min_percent)
    ).drop(scans_col)


def _summarise_scans(scans: Column, min_percent: int) -> Column:
    n_words = scans[0]["n_words"]
    hit_spans = merge_spans(F.flatten(scans["word_spans"]))
    n_hit = total(F.transform(hit_spans, lambda span: span["end"] - span["start"]))
    return F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(scans["item_ids"]))).alias("item_ids"),
        merge_spans(F.flatten(scans["spans"])).alias("spans"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * n_words)).alias("contaminated"),
    )


def _chunk_items(
    items: Iterable[BenchmarkItem], max_bytes: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield items in chunks of about `max_bytes`, or one empty chunk if there are no items."""
    chunk, n_bytes = [], 0
    for item_id, text in items:
        if chunk and n_bytes + len(text) > max_bytes:
            yield chunk
            chunk, n_bytes = [], 0
        chunk.append((item_id, bytes(text)))
        n_bytes += len(text) + 1
    yield chunk


def _tokenize_normalised(texts: pa.Array) -> batches.TokenizedTexts:
    """Normalise and tokenize texts. Normalisation is byte-for-byte, so offsets are preserved."""
    data, offsets = batches.flatten(texts)
    normalised = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    return batches.TokenizedTexts.of(
        batches.binary_slices(normalised, offsets[:-1], offsets[1:])
    )


@dataclass(frozen=True)
class _WindowIndex:
    """An automaton over a chunk of benchmark items, with a window-to-item mapping.

    `owners` stores the mapping as sorted `window_id * len(item_ids) + item_index` values.
    """

    vocabulary: pa.Array
    automaton: WordAutomaton
    owners: np.ndarray
    item_ids: Sequence[str | None]

    @classmethod
    def of(cls, items: list[BenchmarkItem], window: int) -> _WindowIndex:
        item_ids, texts = zip(*items or [(None, b"")])
        words = _tokenize_normalised(pa.array(texts, pa.large_binary()))
        n_words = np.diff(words.bounds)
        n_windows = np.where(n_words >= window, n_words - window + 1, n_words > 0)
        item_idx = np.repeat(np.arange(len(texts)), n_windows)
        starts = batches.expand_ranges(words.bounds[:-1], n_windows)
        automaton, window_ids = WordAutomaton.build(
            words.ids, starts, np.minimum(n_words, window)[item_idx]
        )
        return cls(
            words.distinct,
            automaton,
            np.unique(window_ids * len(texts) + item_idx),
            item_ids,
        )

    def longest_at(self, words: batches.TokenizedTexts) -> np.ndarray:
        """Return the longest window ending at each word. Matches never cross text boundaries."""
        token_ids = (
            pc.index_in(words.distinct, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        ends = words.bounds[1:]
        matches = self.automaton.scan(np.insert(token_ids, ends, -1))
        return np.delete(matches, ends + np.arange(len(ends)))

    def items_with(self, window_ids: np.ndarray) -> list[str]:
        """Return the ids of items that have one of these windows or a suffix of one as a window."""
        n_items = len(self.item_ids)
        min_keys = self.automaton.with_suffixes(window_ids).astype(np.int64) * n_items
        starts, ends = np.searchsorted(self.owners, [min_keys, min_keys + n_items])
        item_idx = np.unique(
            self.owners[batches.expand_ranges(starts, ends - starts)] % n_items
        )
        return list({self.item_ids[i] for i in item_idx.tolist()} - {None})


def _make_scanner(windows: Broadcast) -> Callable[[pa.Array], list[tuple]]:
    return partial(_scan, windows.value)


def _scan(windows: _WindowIndex, texts: pa.Array) -> list[tuple]:
    words = _tokenize_normalised(texts)
    matches = windows.longest_at(words)
    word_bytes = pc.binary_length(words.distinct).to_numpy()
    data, offsets = batches.flatten(texts)
    hits = np.flatnonzero(matches)
    results = [(n_words, [], [], []) for n_words in np.diff(words.bounds).tolist()]
    hit_bounds = np.searchsorted(hits, words.bounds)
    for i in np.flatnonzero(np.diff(hit_bounds)).tolist():
        doc_hits = hits[hit_bounds[i] : hit_bounds[i + 1]]
        first, last = _merge_windows(
            doc_hits + 1 - windows.automaton.lengths(matches[doc_hits]), doc_hits
        )
        word_spans = np.column_stack([first, last + 1]) - words.bounds[i]
        byte_offsets = [
            words.starts[first],
            words.starts[last] + word_bytes[words.ids[last]],
        ]
        code_points = (
            np.flatnonzero(data[offsets[i] : offsets[i + 1]] & 0xC0 != 0x80)
            + offsets[i]
        )
        char_spans = np.searchsorted(code_points, np.column_stack(byte_offsets))
        span_lists = (
            list(map(tuple, spans.tolist())) for spans in (word_spans, char_spans)
        )
        results[i] = (results[i][0], *span_lists, windows.items_with(matches[doc_hits]))
    return results


def _merge_windows(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping windows into inclusive word ranges. Input must be sorted by `ends`."""
    min_starts = np.minimum.accumulate(starts[::-1])[::-1]
    is_gap = min_starts[1:] > ends[:-1]
    return min_starts[np.append(True, is_gap)], ends[np.append(is_gap, True)]

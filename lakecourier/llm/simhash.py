"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Only distinct fingerprints are searched, so exact duplicates collapse to a single entry. They are
partitioned into *cells* of bounded size such that every near-duplicate pair shares a cell. Each
task builds a Gray-order index over its cells (see `gray_index`) and emits a spanning forest rather
than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecourier.llm import batches, tables
from lakecourier.llm.components import connected_components
from lakecourier.llm.gray_index import GrayIndex
from lakecourier.runtime import tasks

HASH_SEED = 42

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def with_fingerprint(
    docs: DataFrame,
    shingle_words: int = 3,
    text: str = "text",
    output: str = "fingerprint",
) -> DataFrame:
    """Add a `bigint` column with the 64-bit SimHash of each row's full text.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half of the shingles, including duplicates. A text with fewer
    than `shingle_words` words forms a single shingle, and null or blank text has fingerprint zero.
    """
    worker = partial(_compute_fingerprints, shingle_words)
    return docs.withColumn(
        output,
        batches.map_texts(docs, batches.text_bytes(text), "bigint", lambda: worker),
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_cell: int = 200_000,
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` for every row of `docs` (doc_id, text).

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. The search is exact: no such pair
    is missed. Texts without words are linked like any other. Rows that share an id are all
    returned, and may merge their groups. Rows with a null id are never linked and have a null
    `component_id`.
    """
    fingerprints_df = with_fingerprint(
        docs.select("doc_id", "text"), shingle_words
    ).drop("text")
    return group_fingerprints(tables.save(fingerprints_df), max_distance, max_cell)


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, max_cell: int = 200_000
) -> DataFrame:
    """Like `group_near_duplicates`, but for precomputed `doc_id, fingerprint` rows."""
    fingerprints_df = fingerprints_df.select(
        F.col("doc_id").cast("long"), "fingerprint"
    )
    valid_df = fingerprints_df.filter("doc_id IS NOT NULL AND fingerprint IS NOT NULL")
    distinct_df = tables.save(
        valid_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    cells_df = _assign_cells(distinct_df, max_distance, max_cell)
    sorted_df = cells_df.repartition("mask", "pattern").sortWithinPartitions(
        "mask", "pattern", _gray_rank(F.col("fingerprint"))
    )
    edges_df = tasks.map_in_arrow(
        sorted_df, partial(_link_near_duplicates, max_distance), "a bigint, b bigint"
    )
    components_df = distinct_df.join(
        connected_components(edges_df), "node", "left"
    ).select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    component_id = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return fingerprints_df.join(components_df, "fingerprint", "left").select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each group, preserving all columns.

    Rows with a null id are kept, and rows that share an id are kept or dropped together.
    """
    groups_df = group_near_duplicates(docs, shingle_words, max_distance)
    duplicates_df = groups_df.filter("doc_id > component_id").select("doc_id")
    duplicates_df = tables.save(duplicates_df)
    return docs.join(
        duplicates_df, docs["doc_id"] == duplicates_df["doc_id"], "left_anti"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> np.ndarray:
    hashes = []
    for text in texts.to_pylist():
        words = text.lower().split()
        shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        digests = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
        )
        hashes.append(np.fromiter(digests, "<u8"))
    bits = np.zeros((len(hashes), 64), bool)
    for row, doc_hashes in zip(bits, hashes):
        # Building a histogram for each of the 8 bytes is much faster than counting 64 bits.
        bins = doc_hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts = np.bincount(bins.ravel(), minlength=2048).reshape(8, 256).astype(float)
        row[:] = 2 * (counts @ _BYTE_TO_BITS).ravel() > len(doc_hashes)
    return np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()


def _gray_rank(fingerprint: Column) -> Column:
    """Return a fingerprint's Gray code rank, offset to sort correctly as a signed integer."""
    rank = fingerprint
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    return rank.bitwiseXOR(-(1 << 63))


def _refine_masks(mask: int, n_bands: int) -> Column:
    """Split the unset bits of `mask` into `n_bands` even bands and extend `mask` with each one."""
    free_bits = [
        bit for bit in [*(1 << i for i in range(63)), -(1 << 63)] if not mask & bit
    ]
    return F.lit(
        [mask | sum(free_bits[band::n_bands]) for band in range(n_bands)]
    ).cast("array<long>")


def _assign_cells(
    distinct_df: DataFrame, max_distance: int, max_cell: int
) -> DataFrame:
    """Replicate each fingerprint into `(mask, pattern)` cells of at most `max_cell` members.

    With the bits split into `max_distance + 1` bands, two near-duplicate fingerprints must match on
    at least one band. Oversized cells are split again in the same way on their remaining bits.
    """
    n_bands = max_distance + 1
    key_cols = ["mask", "pattern"]
    # A cell with fewer free bits than bands cannot be split, but it never exceeds this size.
    max_cell = max(max_cell, 1 << max_distance)
    cell_dfs, masks, pending_df = (
        [],
        [0],
        distinct_df.withColumn("mask", F.lit(0).cast("long")),
    )
    while True:
        refined_masks = F.map_from_arrays(
            F.lit(masks).cast("array<long>"),
            F.array(*(_refine_masks(m, n_bands) for m in masks)),
        )
        members_df = pending_df.withColumn(
            "mask", F.explode(refined_masks[F.col("mask")])
        )
        members_df = members_df.withColumn(
            "pattern", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized_df = tables.save(
            members_df.groupBy(*key_cols).count().filter(F.col("count") > max_cell)
        )
        cell_dfs.append(members_df.join(oversized_df, key_cols, "left_anti"))
        # The number of masks collected grows by at most a factor of `n_bands` per level.
        if not (
            masks := [
                mask for (mask,) in oversized_df.select("mask").distinct().collect()
            ]
        ):
            return reduce(DataFrame.unionByName, cell_dfs)
        pending_df = tables.save(
            members_df.join(oversized_df, key_cols, "left_semi")
            .drop("pattern")
            .distinct()
        )


def _rebatch_by_cell(
    rows: tasks.BatchIterator,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so that no cell spans batches, yielding each batch with its cell ids."""
    pending = []
    for batch in filter(len, rows):
        batch = pa.concat_batches([*pending, batch])
        mask = batch["mask"].to_numpy()
        pattern = batch["pattern"].to_numpy()
        cell_ids = np.cumsum(
            np.append(False, (np.diff(mask) != 0) | (np.diff(pattern) != 0))
        )
        last_cell_start = int(np.searchsorted(cell_ids, cell_ids[-1]))
        pending = [batch[last_cell_start:]]
        if last_cell_start:
            yield batch[:last_cell_start], cell_ids[:last_cell_start]
    for batch in pending:
        yield batch, np.zeros(len(batch), np.int64)


def _link_near_duplicates(
    max_distance: int, rows: tasks.BatchIterator
) -> tasks.BatchIterator:
    for batch, cell_ids in _rebatch_by_cell(rows):
        index = GrayIndex(batch["fingerprint"].to_numpy().view(np.uint64), cell_ids)
        roots = index.components(max_distance)
        nodes = batch["node"].to_numpy()
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, roots, nodes)
        has_edge = nodes != min_nodes[roots]
        yield pa.record_batch([nodes[has_edge], min_nodes[roots][has_edge]], ["a", "b"])

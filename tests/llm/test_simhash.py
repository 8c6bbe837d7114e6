from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from lakecourier.llm import queries, simhash
from lakecourier.llm.components import connected_components
from lakecourier.llm.gray_index import GrayIndex
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    documents,
    edge_case_texts,
    generate_text,
    read,
)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints: dict[int, int]) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        stack = [] if root in components else [root]
        while stack:
            components[node := stack.pop()] = root
            neighbours = [
                i
                for i, other in fingerprints.items()
                if (other ^ fingerprints[node]).bit_count() <= 3
            ]
            stack += [i for i in neighbours if i not in components and i not in stack]
    return components


def generate_clustered_fingerprints(rng: random.Random, n: int) -> list[int]:
    """Generate fingerprints, most within a small Hamming distance of an earlier one so they form chains."""
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < n:
        value = rng.choice(fingerprints) if rng.random() < 0.9 else rng.getrandbits(64)
        fingerprints.append(
            value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    return fingerprints


@pytest.mark.parametrize("n", [1, 2, 3, 700])
def test_gray_index_pairs_match_brute_force_per_cell(n):
    fingerprints = np.array(
        generate_clustered_fingerprints(random.Random(n), n)[:n], np.uint64
    )
    cells = np.arange(n) // 300
    pair_batches = GrayIndex(fingerprints, cells).close_pairs(3)
    is_close = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3) & (
        cells[:, None] == cells
    )
    assert sorted(p for a, b in pair_batches for p in zip(a, b)) == list(
        zip(*np.triu(is_close, 1).nonzero())
    )


@pytest.mark.parametrize("max_cell", [200_000, 30])
def test_splitting_oversized_cells_preserves_components(spark, max_cell):
    rng = random.Random(1)
    fingerprints = dict(
        zip(
            rng.sample(range(-500, 5000), 500),
            generate_clustered_fingerprints(rng, 500),
        )
    )
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc_id bigint, fingerprint bigint"
    )
    components_df = simhash.group_fingerprints(fingerprints_df, max_cell=max_cell)
    assert collect_by_id(components_df, "component_id") == reference_components(
        fingerprints
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(1000), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2300)),
        (7000, 7000),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, ["a", "b"])).collect()
    )
    expected = dict.fromkeys(sorted(chain)[1:], min(chain))
    assert actual == expected | dict.fromkeys([5000, *range(2001, 2300)], 2000)


def test_grouping_handles_edge_cases_and_near_duplicates(spark):
    texts = edge_case_texts()
    texts.append(texts[7].upper() + " one more")
    results = collect_by_id(simhash.group_near_duplicates(documents(spark, texts)))
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in results.items()
    } == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in results.items()
    } == reference_components(fingerprints)
    assert results[len(texts) - 1].component_id == 7 and results[2].component_id == 0


def test_deduplication_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs_df = documents(
        spark, [generate_text(random.Random(3), 50)] * 5, [None, 4, 4, 9, 9]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        4,
        4,
    ]
    assert simhash.group_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference(spark, given_tables):
    fingerprints = {
        d["doc_id"]: plain_fingerprint(d["text"])
        for d in read(given_tables, "documents")
    }
    components = reference_components(fingerprints)
    results = collect_by_id(queries.near_duplicates(spark, given_tables))
    assert results == {
        i: (i, f"{fingerprints[i]:016x}", components[i]) for i in fingerprints
    }

from __future__ import annotations

import hashlib
import random
from bisect import bisect_left
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakecourier.llm import queries, repeats, suffix_sort
from tests.llm.corpus import (
    collect_by_id,
    documents,
    edge_case_texts,
    generate_text,
    read,
)


def brute_force(
    texts: dict[int, str | None], length: int = 50
) -> dict[int, tuple[list, bytes]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[i : i + length] for i in range(len(data) - length + 1)]
        removal_mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                removal_mask[i : i + length] = b"\1" * length
        seen.update(windows)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = ([(run[0], run[-1] + 1) for run in runs], retained_bytes)
    return results


def run_repeat_removal(docs_df, **options) -> dict[int, tuple[list, bytes]]:
    rows = repeats.remove_duplicate_substrings(docs_df, **options).collect()
    return {
        row.doc_id: ([tuple(span) for span in row.spans], bytes(row.kept))
        for row in rows
    }


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"aaaaaaaa"]), min_size=30),
    st.data(),
)
def test_suffix_ranks_match_sorted_order(parts, data):
    text = b"".join(parts)
    depth = data.draw(st.integers(7, 30))
    starts = sorted(data.draw(st.sets(st.integers(0, len(text) - depth), min_size=1)))
    prefixes = [text[i : i + depth] for i in starts]
    ranks = suffix_sort.suffix_ranks(
        np.frombuffer(text, np.uint8), np.array(starts), depth
    )
    assert ranks.tolist() == [
        bisect_left(sorted(prefixes), prefix) for prefix in prefixes
    ]


@pytest.mark.parametrize(("length", "n_passes"), [(50, 3), (9, 1)])
def test_matches_brute_force_on_edge_cases_and_overlapping_texts(
    spark, length, n_passes
):
    rng = random.Random(2)
    source = generate_text(rng, 400, "de")
    starts = [rng.randrange(len(source)) for _ in range(120)]
    texts = [
        *edge_case_texts(),
        *(generate_text(rng, 3) + source[i : i + rng.randint(40, 90)] for i in starts),
    ]
    texts += ["x" * 49, "x" * 50, texts[7][70_000:140_000]]
    ids = rng.sample(range(-50, 500), len(texts))
    results = run_repeat_removal(
        documents(spark, texts, ids), min_length=length, n_passes=n_passes
    )
    assert results == brute_force(dict(zip(ids, texts)), length)


def test_hot_anchor_skew_is_reduced_without_losing_matches(spark):
    rng = random.Random(3)
    boilerplate = "all rights reserved by the owner"
    texts = [
        f"{generate_text(rng, 2)} {boilerplate} {generate_text(rng, 2)}"
        for _ in range(12_000)
    ]
    docs_df = documents(spark, texts)
    binary_df = docs_df.selectExpr("doc_id", "CAST(text AS binary) AS text")
    hot_keys, n_bytes = repeats._estimate_load(binary_df, 50)
    assert len(hot_keys) and n_bytes == pytest.approx(sum(map(len, texts)), rel=0.2)
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": [t.encode() for t in texts]}
    )

    def get_max_anchor_share(hot_anchors: np.ndarray) -> float:
        anchors = repeats._extract_snippets(
            batch, repeats._PartitionPlan(50, hot_anchors)
        ).anchors
        return np.unique(anchors, return_counts=True)[1].max() / len(anchors)

    assert get_max_anchor_share(hot_keys) < 0.05 < get_max_anchor_share(hot_keys[:0])
    assert run_repeat_removal(docs_df, n_passes=1) == brute_force(
        dict(enumerate(texts))
    )


def test_detects_hot_anchor_with_low_per_batch_counts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    text_expr = "concat(md5(string(id)), ' all rights reserved by the owner of it ', sha1(string(id)))"
    binary_df = session.range(16_000).selectExpr(
        "id AS doc_id", f"binary({text_expr}) AS text"
    )
    assert len(repeats._estimate_load(binary_df, 50)[0])


def test_task_memory_is_bounded_when_passage_occurs_once_per_batch(monkeypatch):
    passage = bytes(range(60))
    plan = repeats._PartitionPlan(50, np.zeros(0, np.uint64), bucket_bytes=600)
    original_joined = repeats._Snippets.joined
    sizes = []

    def spy_joined(parts):
        sizes.append(sum(part.n_bytes for part in parts))
        return original_joined(parts)

    def make_snippets(doc_id: int):
        text = pa.array([passage], pa.large_binary())
        return repeats._Snippets(
            np.zeros(1, np.uint32), np.array([doc_id]), np.array([3]), text
        )

    monkeypatch.setattr(repeats._Snippets, "joined", spy_joined)
    batches = repeats._search_bucket(
        plan, map(make_snippets, random.Random(6).sample(range(2000), 2000))
    )
    duplicate_spans = sorted(
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    )
    assert duplicate_spans == [(doc_id, 3, 63, None) for doc_id in range(1, 2000)]
    assert max(sizes) <= repeats.BUCKET_HEADROOM * 600 + len(passage)


def test_bucket_overflow_loses_no_matches(spark, monkeypatch, with_loss):
    monkeypatch.setattr(repeats, "MAX_HOT_ANCHORS", 0)
    monkeypatch.setattr(repeats, "MAX_TASKS", 3)
    original_run_pass, plans = repeats._run_pass, []

    def spy_run_pass(texts, plan):
        plans.append(plan)
        return original_run_pass(texts, plan)

    monkeypatch.setattr(repeats, "_run_pass", spy_run_pass)
    rng = random.Random(7)
    boilerplate = "all rights reserved by the owner of this page"
    texts = [
        f"{generate_text(rng, 4)} {boilerplate} {generate_text(rng, 4)}"
        for _ in range(600)
    ] + ["ab" * 3000] * 2
    results = run_repeat_removal(documents(spark, texts), n_passes=2, bucket_bytes=1000)
    assert results == brute_force(dict(enumerate(texts)))
    assert [plan.hot_anchors is None for plan in plans] == [False, False, True]
    assert all(plan.n_tasks == 3 < plan.n_buckets for plan in plans)


def test_ignores_matches_spanning_documents_and_repeats_within_a_document(spark):
    text = generate_text(random.Random(4), 30)[:60]
    texts = [text[:30], text[30:], text + text]
    assert run_repeat_removal(documents(spark, texts).coalesce(1), n_passes=1)[2] == (
        [],
        2 * text.encode(),
    )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    text = generate_text(random.Random(5), 20)
    docs_df = documents(spark, [text] * 5, [None, 1, 1, 2, 2])
    rows = (
        repeats.remove_duplicate_substrings(docs_df, n_passes=1)
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.kept) for row in rows] == [len(text)] * 3 + [0, 0]
    assert run_repeat_removal(documents(spark, []), n_passes=1) == {}


def test_query_matches_brute_force(spark, given_tables):
    texts = {row["doc_id"]: row["text"] for row in read(given_tables, "documents")}
    results = collect_by_id(queries.repeated_passages(spark, given_tables))
    for doc_id, (spans, retained_bytes) in brute_force(texts).items():
        n_bytes = len(texts[doc_id].encode())
        digest = hashlib.sha256(retained_bytes).hexdigest()
        assert results[doc_id] == (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            digest,
        )

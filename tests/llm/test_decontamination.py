from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from lakecourier.llm import queries
from lakecourier.llm.decontamination import with_contamination
from lakecourier.llm.word_automaton import SEGMENT_LENGTH, WordAutomaton
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    documents,
    edge_case_texts,
    generate_text,
    read,
)


def words_of(text: str | None) -> list[str]:
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(texts: list, items: list[tuple]) -> list[tuple]:
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := words_of(text):
            for i in range(max(len(words) - 12, 1)):
                ids_by_ngram[tuple(words[i : i + 13])].add(item_id)
    results = []
    ngram_sizes = set(map(len, ids_by_ngram))
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for i in range(len(words) - size + 1):
                if (ngram := tuple(words[i : i + size])) in ids_by_ngram:
                    hit_positions.update(range(i, i + size))
                    matched_ids |= ids_by_ngram[ngram]
        item_ids = sorted(map(str, matched_ids - {None}))
        results.append(
            (
                len(words),
                len(hit_positions),
                item_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


def make_benchmark_df(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize("max_bytes", [500_000, 400])
def test_matches_brute_force_with_single_or_multiple_automata(spark, max_bytes):
    rng = random.Random(1)
    words = generate_text(rng, 60, "de").split()
    items = [
        (10, " ".join(words[:30])),
        (9, " ".join(words[10:45])),
        (9, " ".join(words[10:45])),
    ]
    items += [(2, "Again, AGAIN"), (3, words[50]), (None, "word"), (4, None), (5, "?!")]
    texts = edge_case_texts()
    for _ in range(80):
        start = rng.randrange(50)
        passage = rng.choice([" ", "_", ",\n"]).join(
            words[start : start + rng.randint(5, 30)]
        )
        texts.append(
            f"{generate_text(rng, rng.choice([0, 3, 300]))} {passage.title()}."
        )
    docs = documents(spark, texts)
    actual = collect_by_id(
        with_contamination(
            docs, make_benchmark_df(spark, items), max_automaton_bytes=max_bytes
        )
    )
    for doc_id, expected in enumerate(brute_force(texts, items)):
        result = actual[doc_id].contamination
        assert (
            result.n_words,
            result.n_hit,
            result.item_ids,
            result.contaminated,
        ) == expected
        assert actual[doc_id].__fields__ == [
            "doc_id",
            "text",
            *CONFLICTING_COLUMNS,
            "contamination",
        ]


def test_question_and_answer_spans_index_original_text(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "what is the capital", "Paris!")], ["item_id", "q", "a"]
    )
    text = "😀 Quiz -- WHAT  is\tthe (capital)? Parisian? No: paris."
    rows = with_contamination(
        documents(spark, [text] * 2, [None] * 2), benchmark_df, ["q", "a"]
    ).collect()
    spans = [
        [text[start:end] for start, end in row.contamination.spans] for row in rows
    ]
    assert spans == [["WHAT  is\tthe (capital", "paris"]] * 2


@pytest.mark.parametrize("seed", range(20))
def test_automaton_finds_all_overlapping_matches(seed):
    rng = np.random.default_rng(seed)
    symbols = rng.integers(0, 2 + seed % 3, 200)
    starts = rng.integers(0, 187, seed * 3)
    lengths = rng.integers(1, 14, seed * 3)
    automaton, pattern_ids = WordAutomaton.build(symbols, starts, lengths)
    patterns = {
        pattern_id: symbols[i : i + n].tolist()
        for pattern_id, i, n in zip(pattern_ids, starts, lengths)
    }
    text = np.concatenate(
        [rng.integers(-1, 2, SEGMENT_LENGTH - seed), symbols, symbols[::-1]]
    )
    text = np.where(text < automaton.n_letters, text, -1)
    longest_matches = automaton.scan(text)
    for end in range(1, len(text) + 1):
        expected = {
            pattern_id: p
            for pattern_id, p in patterns.items()
            if text[:end][-len(p) :].tolist() == p
        }
        assert set(automaton.with_suffixes(longest_matches[end - 1 : end])) == set(
            expected
        )
        assert automaton.lengths(longest_matches[end - 1]) == max(
            map(len, expected.values()), default=0
        )


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs = documents(spark, ["a b", "", "c d", "a b c d"]).coalesce(1)
    actual = collect_by_id(
        with_contamination(docs, make_benchmark_df(spark, [(1, "b c")])),
        "contamination",
    )
    assert [actual[i].n_hit for i in range(4)] == [0, 0, 0, 2]


def test_large_benchmark_uses_single_scan(spark):
    rng = random.Random(2)
    items = [
        (i, " ".join(f"w{rng.randrange(9000)}" for _ in range(100)))
        for i in range(3000)
    ]
    docs = documents(
        spark, [f"so {items[2999][1]}", " ".join(items[7][1].split()[:12])]
    )
    result_df = with_contamination(docs, make_benchmark_df(spark, items))
    assert result_df.inputFiles() == docs.inputFiles()
    actual = collect_by_id(result_df, "contamination")
    assert [(actual[i].n_hit, actual[i].item_ids) for i in (0, 1)] == [
        (100, ["2999"]),
        (0, []),
    ]


def test_empty_tables(spark):
    assert (
        with_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    actual = collect_by_id(
        with_contamination(documents(spark, ["a b"]), make_benchmark_df(spark, []))
    )
    assert actual[0].contamination == (2, 0, [], [], False)


def test_benchmark_overlap_matches_brute_force(spark, given_tables):
    docs = read(given_tables, "documents")
    items = [
        (item["item_id"], item["text"]) for item in read(given_tables, "benchmark")
    ]
    actual = collect_by_id(queries.benchmark_overlap(spark, given_tables))
    assert any(row.contaminated for row in actual.values())
    for doc, (n_words, n_hit, ids, contaminated) in zip(
        docs, brute_force([d["text"] for d in docs], items)
    ):
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert actual[doc["doc_id"]][1:] == (
            n_words,
            n_hit,
            len(ids),
            digest,
            contaminated,
        )

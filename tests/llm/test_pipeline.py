"""The documents and the email address in these tests are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakecourier.llm import tables
from tests.llm.corpus import documents, edge_case_texts, generate_text, read

STAGES = dict(corpus_pipeline.STAGES)


def make_corpus_df(spark, texts: list, ids: list | None = None):
    """Build a corpus DataFrame with some nulls and extra columns that collide with operator output names."""
    conflicting_names = ["language", "contamination", "personal_data", "mix", "a`b"]
    extra_columns = dict.fromkeys(conflicting_names, ["own"] * len(texts))
    nullable_values = [[None, "en"][i % 2] for i in range(len(texts))]
    docs_df = documents(
        spark, texts, ids, lang=nullable_values, source=nullable_values, **extra_columns
    )
    return docs_df.withColumn("n_chars", F.length("text").cast("long"))


def test_each_stage_applies_and_preserves_clean_documents(spark, given_tables):
    rng = random.Random(1)
    texts = [generate_text(rng, 500) for _ in range(6)]
    benchmark_text = read(given_tables, "benchmark")[0]["text"]
    texts += ["12 34", texts[0].upper(), benchmark_text + texts[1][:200]]
    texts += [f"{generate_text(rng, 50)} write to jo@example.org"]
    docs_df, dropped_ids = make_corpus_df(spark, texts), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, tables.save(stage(spark, docs_df, given_tables))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids.append(
            [
                row.doc_id
                for row in input_df.join(docs_df, "doc_id", "left_anti").collect()
            ]
        )
    assert dropped_ids == [[6], [7], [8], []]
    rows = docs_df.orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        *texts[:6],
        texts[9].replace("jo@example.org", "<EMAIL>"),
    ]
    assert all(row.n_chars == len(row.text) and row.lang == "en" for row in rows)
    assert {
        row.language + row.contamination + row.personal_data + row.row for row in rows
    } == {"ownownownextra"}


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("language_id", 7),
        ("near_duplicates", 9),
        ("decontamination", 11),
        ("personal_data", 11),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, given_tables, name, n_rows):
    docs_df = make_corpus_df(
        spark, edge_case_texts(), [0, 1, 2, None, 4, 5, 5, 7, 8, 9, 10]
    )
    assert len(STAGES[name](spark, docs_df, given_tables).collect()) == n_rows
    assert STAGES[name](spark, make_corpus_df(spark, []), given_tables).collect() == []


def test_language_id_keeps_text_when_all_language_labels_are_null(spark, given_tables):
    docs_df = documents(spark, ["some words", "12", None], lang=[None] * 3)
    assert [
        row.doc_id
        for row in STAGES["language_id"](spark, docs_df, given_tables).collect()
    ] == [0]


def test_source_mix_handles_edge_cases_and_empty_input(spark, given_tables):
    texts = edge_case_texts()
    chunks = STAGES["source_mix"](
        spark, make_corpus_df(spark, texts), given_tables
    ).collect()
    n_words = sum(len((text or "").encode().split()) for text in texts)
    assert abs(sum(chunk.n_words for chunk in chunks) - n_words) <= 64
    assert (
        STAGES["source_mix"](spark, make_corpus_df(spark, []), given_tables).collect()
        == []
    )


def test_pipeline_produces_balanced_shards_without_emails(spark, given_tables):
    words_per_shard = Counter()
    for chunk in corpus_pipeline.run_pipeline(spark, given_tables).collect():
        assert "@" not in chunk.text
        words_per_shard[chunk.shard] += chunk.n_words
    assert len(words_per_shard) == 16 and max(words_per_shard.values()) < 1.05 * min(
        words_per_shard.values()
    )

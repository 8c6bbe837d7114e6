from __future__ import annotations

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from lakecourier.llm import language, queries
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    documents,
    edge_case_texts,
    generate_text,
    read,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    langs = [*SYLLABLES, "en"] * 20
    texts = [
        *(generate_text(rng, 60, lang) for lang in langs),
        None,
        "12 34",
        "unlabelled",
    ]
    return language.train(documents(spark, texts, lang=[*langs, "en", "xx", None]))


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(9, 3))
    offsets = np.array([0, 0, 6, 7, 7, 12, 18])
    word_ids = rng.integers(9, size=18)
    labels = language.viterbi(scores, word_ids, offsets, 0.7)
    for start, end in pairwise(offsets):

        def score_path(path, words=word_ids[start:end]):
            switches = sum(a != b for a, b in pairwise(path))
            return (
                sum(scores[word, label] for word, label in zip(words, path))
                - 0.7 * switches
            )

        assert tuple(labels[start:end]) == max(
            product(range(3), repeat=end - start), key=score_path
        )


def test_detects_language_spans_in_multilingual_text(spark, model):
    rng = random.Random(2)
    segments = [
        f"😀 {generate_text(rng, 30)} ",
        f"{generate_text(rng, 60, 'de')}\n",
        generate_text(rng, 1, "ru"),
    ]
    texts = [
        "".join(segments),
        f"{generate_text(rng, 10)} {generate_text(rng, 1, 'de')} {generate_text(rng, 10)}",
    ]
    actual = collect_by_id(
        language.with_language(documents(spark, texts), model), "language"
    )
    assert [
        (texts[0][start:end], lang) for start, end, lang in actual[0].spans
    ] == list(zip(segments, ["en", "de", "ru"]))
    assert actual[0].lang == "de" and 0.6 < actual[0].score < 0.8
    assert actual[1].spans == [(0, len(texts[1]), "en")]


def test_edge_case_texts_and_unknown_script(spark, model):
    texts = [*edge_case_texts(), "言語 の 識別"]
    actual = collect_by_id(
        language.with_language(documents(spark, texts), model), "language"
    )
    assert model.languages[0] == "en" and "xx" not in model.languages
    for doc_id, text in enumerate(texts):
        if any(map(str.isalpha, text or "")):
            assert actual[doc_id].lang in SYLLABLES and 0 <= actual[doc_id].score <= 1
            assert actual[doc_id].spans[-1].end == len(text)
        else:
            assert actual[doc_id] == ("und", 0, [])
    assert (
        actual[5] == actual[6]
        and actual[7].score == 1
        and actual[len(texts) - 1].score == 0
    )


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    empty_df = documents(spark, [], lang=[])
    model = language.train(empty_df)
    assert language.with_language(empty_df, model).collect() == []
    labelled_df = language.with_language(documents(spark, ["a"], [None]), model)
    assert labelled_df.first().language.lang == "und"


def test_held_out_accuracy(spark, given_tables):
    actual = collect_by_id(queries.languages(spark, given_tables))
    is_correct = []
    for doc in read(given_tables, "documents"):
        row = actual[doc["doc_id"]]
        assert row.held_out == (zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1)
        is_correct += [row.lang_pred == doc["lang"]] * row.held_out
    assert sum(is_correct) >= 0.97 * len(is_correct)

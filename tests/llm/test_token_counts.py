from __future__ import annotations

import os
import re
from itertools import product

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import models

from lakecourier.llm import queries, token_counts
from lakecourier.llm.token_counts import Segmenter, Vocabulary
from tests.llm.corpus import collect_by_id, documents, edge_case_texts, read

SMALL_VOCABULARY = Vocabulary(
    {"▁": -2.0, "a": -2.0, "b": -2.0, "ab": -3.0, "▁a": -1.0, "bab": -9.0}, -20.0
)


def pretokenize(text: str | None) -> list[str]:
    return (
        re.findall(r"\n|▁[^▁\n]*|[^▁\n]+", "▁" + text.replace(" ", "▁")) if text else []
    )


@pytest.fixture(scope="module")
def count_with_library():
    """Return a reference token counter using an independent unigram model with the same pieces and scores."""
    scores = list(Vocabulary.from_sentencepiece().scores.items())
    special_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    min_score = min(score for _, score in scores)
    model = models.Unigram(
        [(piece, min_score) for piece in special_tokens] + scores, 0, True
    )
    return lambda text: sum(
        len(model.tokenize(pretoken)) for pretoken in pretokenize(text)
    )


def test_count_uses_most_likely_segmentation():
    words = pa.array([word.encode() for word in ("▁abab", "▁aba", "▁ab", "▁aé", "")])
    assert Segmenter(SMALL_VOCABULARY).count(words).tolist() == [3, 3, 2, 3, 0]


def test_prefix_sharing_preserves_counts():
    segmenter = Segmenter(SMALL_VOCABULARY)
    words = [
        "".join(chars).encode() for n in range(6) for chars in product("▁abé", repeat=n)
    ]
    words += [
        b"ab" * 32,
        b"ab" * 32 + b"b",
        b"\xff\xc3",
        b"ab" * 600,
        "語ab".encode() * 600,
    ]
    assert segmenter.count(pa.array(words)).tolist() == list(
        map(segmenter.count_alone, words)
    )


def test_counts_tokens_in_edge_case_texts(spark, count_with_library):
    texts = edge_case_texts()
    vocabulary = Vocabulary.from_sentencepiece()
    counts_df = token_counts.with_token_counts(documents(spark, texts), vocabulary)
    expected = {
        i: (len(pretokenize(text)), count_with_library(text))
        for i, text in enumerate(texts)
    }
    assert collect_by_id(counts_df, "tokens") == expected
    n_tokens = sum(n for _, n in expected.values())
    assert token_counts.aggregate_token_counts(counts_df, "kind").collect() == [
        ("extra", len(texts), n_tokens)
    ]
    assert (
        token_counts.with_token_counts(documents(spark, []), SMALL_VOCABULARY).collect()
        == []
    )


def test_query_matches_unigram_reference_and_approximates_bpe(
    spark, given_tables, count_with_library
):
    texts = {doc["doc_id"]: doc["text"] for doc in read(given_tables, "documents")}
    results = collect_by_id(
        queries.document_token_counts(spark, given_tables), "n_tokens"
    )
    assert results == {
        doc_id: count_with_library(text) for doc_id, text in texts.items()
    }
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.DEFAULT_MODEL)
    bpe_token_ids = sentencepiece.SentencePieceProcessor(model_file=model_path).encode(
        list(texts.values())
    )
    assert sum(results.values()) == pytest.approx(
        sum(map(len, bpe_token_ids)), rel=0.05
    )

"""The insults in these tests are synthetic and do not target anyone."""

from __future__ import annotations

import random
import zlib

import pytest

from lakecourier.llm import queries
from lakecourier.llm.toxicity import (
    Lexicon,
    normalise_words,
    learn_lexicon,
    with_toxicity,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    edge_case_texts,
    generate_text,
    read,
)


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.mark.parametrize(
    "text",
    [
        "IDIOT!",
        "1d10t",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "id!ot$$$",
        "(𝐢𝐝𝐢𝐨𝐭)",
        "!idio7",
    ],
)
def test_normalises_obfuscated_words(text):
    assert normalise_words(text) == ["idiot"]


@pytest.mark.parametrize(
    "text",
    [
        "MORO\u039d",
        "m\xf3ron",
        "mo\u0301ron",
        "mo\ufe0fron",
        "mo\U000e0020ron",
        "m0ron1",
    ],
)
def test_normalises_known_words_with_accents_invisible_chars_or_extra_digits(text):
    assert normalise_words(text, {"moron"}) == ["moron"]


def test_preserves_numbers_and_non_latin_combining_marks():
    assert normalise_words("$455 in 2024, café 한글 हिंदी") == [
        "455",
        "in",
        "2024",
        "cafe",
        "한글",
        "हिंदी",
    ]


def test_automaton_matches_brute_force_phrase_search(spark):
    lexicon = Lexicon({"a": 1.0, "a b": 0.5, "b c a": 0.25}, ["c a", "a b b"])
    rng = random.Random(2)
    texts = [rng.choices("abc", k=rng.randrange(30)) for _ in range(100)]
    results = collect_by_id(
        with_toxicity(documents(spark, list(map(" ".join, texts))), lexicon), "toxicity"
    )
    for doc_id, words in enumerate(texts):
        spans = [
            (" ".join(words[i:j]), i, j)
            for j in range(len(words) + 1)
            for i in range(j)
        ]
        exception_spans = [
            (i, j) for phrase, i, j in spans if phrase in lexicon.exceptions
        ]
        scored_phrases = [
            p
            for p, i, j in spans
            if not any(a <= i and j <= b for a, b in exception_spans)
        ]
        weight = sum(lexicon.weights.get(phrase, 0) for phrase in scored_phrases)
        assert results[doc_id].density == weight / (len(words) + 20)


def test_qualifying_terms_are_not_silently_dropped(spark):
    rng, terms = random.Random(3), ["x" * 150, "yy"]
    texts = [
        f"{generate_text(rng, 200)} {' '.join(terms) * (i < 30)}" for i in range(200)
    ]
    training_dfs = documents(spark, texts), make_labels_df(
        spark, [(i, int(i < 30)) for i in range(200)]
    )
    assert set(terms) <= set(learn_lexicon(*training_dfs).weights)
    with pytest.raises(ValueError, match="max_terms"):
        learn_lexicon(*training_dfs, max_terms=1)
    with pytest.raises(ValueError, match="negative"):
        Lexicon({"a": -1.0})


def test_scoring_respects_word_boundaries_weights_exceptions_and_length(spark):
    lexicon = Lexicon({"jerk": 1.0, "shut up": 0.5}, ["knee jerk", "jerk chicken"])
    texts = ["J3RK, shut  up jerk", "jerky knee-jerk chicken", "knee jerk jerk"]
    texts.append("jerk" + " ok" * 999)
    results = collect_by_id(with_toxicity(documents(spark, texts), lexicon), "toxicity")
    assert [results[i].terms for i in range(4)] == [
        ["jerk", "shut up"],
        [],
        ["jerk"],
        ["jerk"],
    ]
    assert results[0].density == 2.5 / 24 and results[2].density == 1 / 23
    assert [results[i].score >= 0.5 for i in range(4)] == [True, False, True, False]


@pytest.mark.parametrize("lexicon", [Lexicon(), Lexicon({}, [])])
def test_edge_case_texts_get_minimum_score(spark, lexicon):
    texts = edge_case_texts()
    rows = with_toxicity(
        documents(spark, texts, [None] * len(texts)), lexicon
    ).collect()
    assert len(rows) == len(texts) and len({row.toxicity.score for row in rows}) == 1
    assert 0 < rows[0].toxicity.score < 0.1


def test_learns_terms_and_counts_duplicate_documents_once(spark):
    rng = random.Random(1)
    texts = [f"{generate_text(rng, 50)} {'grobnik' * (i < 30)}" for i in range(300)]
    texts += [f"{generate_text(rng, 50)} grobnik teacup"] * 50 + [None]
    labels = [(i, int("grobnik" in (text or ""))) for i, text in enumerate(texts)]
    lexicon = learn_lexicon(
        documents(spark, texts), make_labels_df(spark, [*labels, (None, 1), (40, None)])
    )
    assert "grobnik" in lexicon.weights and "teacup" not in lexicon.weights
    unseen_texts = [
        f"{generate_text(rng, 40)} GR0BN1K",
        f"{generate_text(rng, 40)} teacup",
    ]
    results = collect_by_id(
        with_toxicity(documents(spark, unseen_texts), lexicon), "toxicity"
    )
    assert results[0].score > 0.5 > results[1].score


def test_single_class_or_empty_input_returns_default_lexicon(spark):
    assert (
        learn_lexicon(documents(spark, ["a"]), make_labels_df(spark, [(0, 0)]))
        == Lexicon()
    )
    assert learn_lexicon(documents(spark, []), make_labels_df(spark, [])) == Lexicon()
    assert with_toxicity(documents(spark, []), Lexicon()).collect() == []


def test_held_out_accuracy(spark, given_tables):
    data_dir = given_tables.replace("sf0.01", "sf0.1")
    results = collect_by_id(queries.toxicity_scores(spark, data_dir))
    assert all(
        r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in results.items()
    )
    held_out_rows = [
        row for row in read(data_dir, "labels") if results[row["doc_id"]].held_out
    ]
    pairs = [(row["toxic"], results[row["doc_id"]].predicted) for row in held_out_rows]
    assert pairs.count((1, 1)) >= 5 * (pairs.count((1, 0)) + pairs.count((0, 1)))

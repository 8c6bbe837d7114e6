"""Span-level language identification for mixed-language text.

Each word is scored per language from its character n-grams, and languages that do not use the
word's script are excluded. Viterbi decoding then assigns a language to every word, with a penalty
for each switch so that a single outlier word does not start a new span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.llm import batches
from lakecourier.runtime import tasks

UNDETERMINED = "und"

# Unicode blocks of the major scripts. Letters from all other blocks share one catch-all script.
SCRIPT_RANGES = {
    "latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x137F)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x9FFF), (0x20000, 0x2FA1F)],
}
N_SCRIPTS = len(SCRIPT_RANGES) + 1
NGRAM_SIZES = (1, 2, 3, 4)
N_FEATURES = 1 << 16
MAX_LANGUAGES = 256
# Bytes of distinct words per n-gram hashing chunk, small enough to fit in the CPU cache.
CHUNK_BYTES = 1 << 16

# Lower bound on a word's score for any language that uses its script.
MIN_WORD_SCORE = -8.0
EXCLUDED_SCORE = -1000.0

RESULT_SCHEMA = """lang string, score double,
    spans array<struct<start: bigint, end: bigint, lang: string>>"""


@dataclass(frozen=True)
class LanguageModel:
    """Languages by descending frequency, with hashed n-gram log-probabilities and script usage."""

    languages: list[str]
    ngram_scores: np.ndarray
    uses_script: np.ndarray


def train(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    min_script_share: float = 0.01,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train a model on n-gram and script counts of rows with a label and at least one letter.

    Counts are pre-aggregated per task, so a dominant language does not become a hot key. The model
    takes 256 KB per language regardless of corpus size. More than `max_languages` distinct labels
    raise an error.
    """
    labelled = docs.select(
        F.col(lang).alias("lang"), batches.text_bytes(text).alias("text")
    )
    partial_counts = tasks.map_in_arrow(
        labelled.filter("lang IS NOT NULL"),
        partial(_count_features, max_languages),
        "lang string, feature int, n bigint",
    )
    by_language = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(
            F.collect_list("feature").alias("features"),
            F.collect_list("n").alias("counts"),
        )
        .limit(max_languages + 1)
        .toArrow()
    )
    _check_language_count(len(by_language), max_languages)
    languages = by_language["lang"].to_pylist()
    counts = np.zeros((N_FEATURES + N_SCRIPTS, len(languages)))
    for i, (features, values) in enumerate(
        zip(by_language["features"], by_language["counts"])
    ):
        counts[features.values.to_numpy(), i] = values.values.to_numpy()
    order = sorted(
        range(len(languages)), key=lambda i: (-counts[:, i].sum(), languages[i])
    )
    ngram_counts = counts[:N_FEATURES, order]
    script_counts = counts[N_FEATURES:, order]
    # Smooth towards the mean of all languages so that n-grams unseen in training are neutral.
    probs = ngram_counts / ngram_counts.sum(axis=0)
    smoothed = (
        probs + 0.01 * probs.sum(axis=1, keepdims=True) / max(len(order), 1) + 1e-9
    )
    return LanguageModel(
        [languages[i] for i in order],
        np.log(smoothed).T.astype(np.float32, order="C"),
        script_counts >= min_script_share * script_counts.sum(axis=0),
    )


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 20.0,
    text: str = "text",
    output: str = "language",
) -> DataFrame:
    """Add a `struct<lang, score, spans>` column with the detected languages.

    `spans` cover the whole text without gaps or overlaps, as end-exclusive code point offsets.
    `lang` is the language with the most letters; ties go to the one more frequent in training.
    `score` is its fraction of the letters times the model's confidence in it, or 0 if no trained
    language uses the text's script. Null texts, texts without letters and all texts under an empty
    model get `und`, score 0 and no spans. Duplicate rows are labelled independently.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predictions = batches.map_texts(
        docs,
        batches.text_bytes(text),
        RESULT_SCHEMA,
        lambda: partial(_detect_languages, broadcast_model.value, switch_penalty),
    )
    return docs.withColumn(output, predictions)


def viterbi(
    scores: np.ndarray, ids: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Decode the best language for each word in a batch. Word `i` has the scores `scores[ids[i]]`.

    Texts are sorted longest first and decoded in lockstep, so each step is vectorised across texts.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts = bounds[order]
    n_active = np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    ).tolist()
    path_scores = np.zeros((len(order), scores.shape[1]))
    stay_masks, backpointers = [], []
    for step, n in enumerate(n_active):
        active = path_scores[:n]
        switch_scores = active.max(axis=1, keepdims=True) - penalty
        backpointers.append(active.argmax(axis=1))
        stay_masks.append(active >= switch_scores)
        np.maximum(active, switch_scores, out=active)
        active += scores[ids[starts[:n] + step]]
    labels = np.zeros(len(ids), np.int64)
    states = path_scores.argmax(axis=1)
    rows = np.arange(len(path_scores))
    for step, n in reversed(list(enumerate(n_active))):
        labels[starts[:n] + step] = current = states[:n]
        states[:n] = np.where(
            stay_masks[step][rows[:n], current], current, backpointers[step]
        )
    return labels


@dataclass(frozen=True)
class _Features:
    """N-gram hashes and per-letter scripts of distinct words, each paired with its word index."""

    ngrams: list[tuple[np.ndarray, np.ndarray]]
    scripts: np.ndarray
    script_words: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> _Features:
        joined = b" " + b" ".join(words.to_pylist()) + b" "
        codes = np.frombuffer(
            joined.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
        )
        word_idx = np.cumsum(codes == 32) - 1
        distinct_codes = np.flatnonzero(np.bincount(codes))
        script_by_code = np.zeros(distinct_codes[-1] + 1, np.int8)
        script_by_code[distinct_codes] = [
            _get_script_index(code) for code in distinct_codes.tolist()
        ]
        script_idx = script_by_code[codes]
        is_letter = script_idx >= 0
        codes = np.where(is_letter, codes, 0).astype(np.uint64)
        ngrams = []
        hashes = np.zeros(len(codes), np.uint64)
        for size in NGRAM_SIZES:
            # A valid n-gram contains a letter; only its first and last character may be non-letters.
            n = max(len(codes) - size + 1, 0)
            hashes = batches.mix_bits(hashes[:n] + codes[size - 1 :] + np.uint64(size))
            is_valid = is_letter[:n] | is_letter[size // 2 :][:n]
            for offset in range(1, size - 1):
                is_valid &= is_letter[offset:][:n]
            features = hashes[is_valid].view(np.int64) & (N_FEATURES - 1)
            ngrams.append((features, word_idx[:n][is_valid]))
        return cls(ngrams, script_idx[is_letter].astype(np.int64), word_idx[is_letter])


@cache
def _get_script_index(code: int) -> int:
    """Return the script index of a code point, or -1 if it is not a letter."""
    if not chr(code).isalpha():
        return -1
    for script, ranges in enumerate(SCRIPT_RANGES.values()):
        if any(first <= code <= last for first, last in ranges):
            return script
    return N_SCRIPTS - 1


def _chunk_words(words: pa.Array) -> Iterator[slice]:
    return batches.split_by_size(np.diff(batches.flatten(words)[1]), CHUNK_BYTES)


def _check_language_count(n_languages: int, max_languages: int) -> None:
    if n_languages > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")


def _count_features(
    max_languages: int, rows: tasks.BatchIterator
) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches.split_batches(rows, "text"):
        langs = batch["lang"].dictionary_encode()
        for lang_idx, lang in enumerate(langs.dictionary.to_pylist()):
            words = batches.TokenizedTexts.of(
                batch["text"].filter(langs.indices.to_numpy() == lang_idx)
            )
            word_counts = np.bincount(words.ids).astype(float)
            if lang not in totals:
                totals[lang] = np.zeros(N_FEATURES + N_SCRIPTS)
                _check_language_count(len(totals), max_languages)
            for chunk in _chunk_words(words.distinct):
                features = _Features.of(words.distinct[chunk])
                script_features = (features.scripts + N_FEATURES, features.script_words)
                for feature_ids, word_idx in [*features.ngrams, script_features]:
                    np.add.at(totals[lang], feature_ids, word_counts[chunk][word_idx])
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts).astype(np.int32)
        columns = [pa.repeat(lang, len(seen)), seen, counts[seen].astype(np.int64)]
        yield pa.record_batch(columns, ["lang", "feature", "n"])


def _score_words(model: LanguageModel, words: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each word's language scores, letter count, and letter count if its script is known."""
    features, n = _Features.of(words), len(words)
    scores = np.zeros((n, len(model.languages)))
    for feature_ids, word_idx in features.ngrams:
        for lang_idx, log_probs in enumerate(model.ngram_scores):
            scores[:, lang_idx] += np.bincount(word_idx, log_probs.take(feature_ids), n)
    script_counts = np.bincount(
        features.script_words * N_SCRIPTS + features.scripts, minlength=n * N_SCRIPTS
    )
    script_counts = script_counts.reshape(n, N_SCRIPTS)
    candidates = model.uses_script[script_counts.argmax(axis=1)]
    is_known = candidates.any(axis=1) & script_counts.any(axis=1)
    scores = np.where(candidates, scores / len(NGRAM_SIZES), np.finfo(np.float32).min)
    scores = np.maximum(scores - scores.max(axis=1, keepdims=True), MIN_WORD_SCORE)
    scores = np.where(candidates, scores, EXCLUDED_SCORE) * is_known[:, None]
    n_letters = script_counts.sum(axis=1)
    return scores, n_letters, n_letters * is_known


def _detect_languages(
    model: LanguageModel, penalty: float, texts: pa.Array
) -> list[tuple]:
    undetermined = (UNDETERMINED, 0.0, [])
    words = batches.TokenizedTexts.of(texts)
    if not model.languages or not len(words.ids):
        return [undetermined] * len(texts)
    scored = [
        _score_words(model, words.distinct[chunk])
        for chunk in _chunk_words(words.distinct)
    ]
    scores, n_letters, n_known = map(np.concatenate, zip(*scored))
    labels = viterbi(scores, words.ids, words.bounds, penalty)
    data, offsets = batches.flatten(texts)
    results = []
    for i, (first, last) in enumerate(
        zip(words.bounds.tolist(), words.bounds[1:].tolist())
    ):
        ids = words.ids[first:last]
        doc_labels = labels[first:last]
        if not (total_letters := n_letters[ids].sum()):
            results.append(undetermined)
            continue
        letters_by_lang = np.bincount(doc_labels, n_known[ids])
        top_lang = letters_by_lang.argmax()
        logits = scores.take(ids[doc_labels == top_lang], axis=0).sum(axis=0)
        odds = np.exp(logits - logits.max())
        score = letters_by_lang[top_lang] / total_letters * odds[top_lang] / odds.sum()
        span_starts = batches.run_starts(doc_labels)
        byte_bounds = [
            offsets[i],
            *words.starts[first + span_starts[1:]],
            offsets[i + 1],
        ]
        spans, start = [], 0
        for left, right, lang_idx in zip(
            byte_bounds, byte_bounds[1:], doc_labels[span_starts]
        ):
            end = start + np.count_nonzero(data[left:right] & 0xC0 != 0x80)
            spans.append((start, end, model.languages[lang_idx]))
            start = end
        results.append((model.languages[top_lang], float(score), spans))
    return results

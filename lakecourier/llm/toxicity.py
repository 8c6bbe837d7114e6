"""Score toxicity by the density of weighted lexicon terms, including obfuscated spellings.

Text is normalised first, so homoglyphs and leetspeak cannot hide a term. A single Aho-Corasick
automaton then matches all terms and exception phrases, and terms inside an exception are ignored.
The term weights and the logistic curve from density to score can be learned from labelled data.
"""

from __future__ import annotations

import math
import re
import sys
import unicodedata
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecourier.llm import batches, tables

# Maps Cyrillic and Greek homoglyphs to the Latin letters they resemble.
HOMOGLYPHS = dict(
    zip("авекмнорстухіјѕԁαβεικνορτυχ", "abekmhopctyxijsdabeikvoptux", strict=True)
)
# Uppercase Greek letters that resemble a different Latin letter than their lowercase forms do.
UPPERCASE_HOMOGLYPHS = dict(zip("ΖΗΜΝΥ", "zhmny", strict=True))
# Unicode blocks of script-independent combining marks and variation selectors.
COMBINING_MARKS_PATTERN = re.compile(
    r"[\u0300-\u036F\u1AB0-\u1AFF\u1DC0-\u1DFF\u20D0-\u20FF\uFE00-\uFE2F\U000E0100-\U000E01EF]"
)
# Maps leetspeak digits and symbols to letters.
LEET_SUBSTITUTIONS = dict(zip("0134578@$!", "oieastbasi", strict=True))

# Default lexicon: common English insults, and harmless phrases that contain one of them.
COMMON_INSULTS = (
    "asshole",
    "bastard",
    "dumb",
    "idiot",
    "imbecile",
    "jerk",
    "moron",
    "stupid",
)
COMMON_EXCEPTIONS = (
    "dumb luck",
    "dumb terminal",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
)

# Smoothing added to the word count, so one ambiguous term does not flag a very short text.
PRIOR_WORDS = 20

_LEET_PATTERN = re.compile(r"[0-9@$!]+")
_LEET_TABLE = str.maketrans(LEET_SUBSTITUTIONS)
_SYMBOLS_TO_SPACES = str.maketrans("@$!", "   ")
_MATCHES_SCHEMA = "n_words bigint, weight double, terms array<string>"


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases, and logistic coefficients that map density to a score."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(COMMON_INSULTS, 1.0)
    )
    exceptions: Sequence[str] = COMMON_EXCEPTIONS
    intercept: float = -4.0
    slope: float = 60.0

    def __post_init__(self) -> None:
        if not all(0 <= weight < math.inf for weight in self.weights.values()):
            raise ValueError("weights must be finite and not negative")


def normalise_words(text: str, known: Container[str] = ()) -> list[str]:
    """Return lowercase words with homoglyphs replaced and accents and invisible characters removed.

    Digits are decoded as leetspeak when adjacent to a letter, and `@`, `$` and `!` when followed by
    one, so `1d10t` and `$tup1d` are decoded while `2024` and `idiot!` keep their meaning. Trailing
    digits are stripped if the word is in `known` only without them.
    """
    code_points = _build_normalisation_table().take(
        np.frombuffer(text.encode("utf-32-le"), "<u4")
    )
    normalised = code_points[code_points > 0].tobytes().decode("utf-32-le")
    return _LEET_PATTERN.sub(partial(_replace_leetspeak, known), normalised).split()


def with_toxicity(
    docs: DataFrame, lexicon: Lexicon, text: str = "text", output: str = "toxicity"
) -> DataFrame:
    """Add a `struct<score, density, n_words, terms>` column.

    `density` is the total match weight per word, `score` increases with it from 0 to 1, and `terms`
    lists the distinct normalised terms that contributed. Null and empty texts get the minimum
    score. Texts are never truncated, and duplicate rows are each scored. Empty input returns no
    rows. No text is shuffled.
    """
    matcher_factory = partial(
        _make_matcher, docs.sparkSession.sparkContext.broadcast(lexicon)
    )
    match_stats = F.col(output)
    density = match_stats["weight"] / (match_stats["n_words"] + PRIOR_WORDS)
    score = 1 / (1 + F.exp(-lexicon.intercept - lexicon.slope * F.sqrt(density)))
    result = F.struct(
        score.alias("score"),
        density.alias("density"),
        match_stats["n_words"],
        match_stats["terms"],
    )
    matches = batches.map_texts(
        docs, batches.text_bytes(text), _MATCHES_SCHEMA, matcher_factory
    )
    return docs.withColumn(output, matches).withColumn(output, result)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon | None = None,
    max_examples: int = 50_000,
    max_terms: int = 1_000_000,
    min_precision: float = 0.35,
) -> Lexicon:
    """Extend `base_lexicon` by training on `docs` (doc_id, text) and `labels` (doc_id, toxic: 0/1).

    Trains on a deterministic sample of at most `max_examples` labelled ids, with near-duplicates
    counted once. A word's weight is the Wilson lower bound on its precision: the fraction of texts
    containing it that are toxic. Words that reach `min_precision` become terms, and `ValueError` is
    raised if more than `max_terms` qualify. Null labels are ignored, and an id with conflicting
    labels is treated as toxic. Returns `base_lexicon` unless both classes are present.
    """
    base_lexicon = base_lexicon or Lexicon()
    examples = _sample_examples(docs, labels, max_examples)
    n_toxic, n_examples = examples.select(F.sum("toxic"), F.count("*")).first()
    if not n_toxic or n_toxic == n_examples:
        return base_lexicon
    # Precision must also exceed the base rate, or every word in a mostly toxic corpus would qualify.
    threshold = max(min_precision, (1 + 2 * n_toxic / n_examples) / 3)
    terms = (
        examples.select(
            "toxic", F.explode(F.array_distinct(F.split("text", " "))).alias("term")
        )
        .groupBy("term")
        .agg(_wilson_lower_bound(F.sum("toxic"), F.count("*")).alias("weight"))
        .filter((F.col("weight") >= threshold) & (F.col("term") != ""))
        .take(max_terms + 1)
    )
    if len(terms) > max_terms:
        raise ValueError(
            f"over {max_terms} words qualify; raise max_terms or min_precision"
        )
    lexicon = replace(base_lexicon, weights=dict(terms) | dict(base_lexicon.weights))
    scored = with_toxicity(examples, lexicon).select("toxicity.density", "toxic")
    intercept, slope = _fit_logistic_regression(
        *np.array(sorted(scored.take(max_examples))).T
    )
    return replace(lexicon, intercept=intercept, slope=slope)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled, normalised texts, keeping one per near-duplicate cluster and label."""
    sample = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    schema = "family bigint, text string"
    normalised = batches.map_texts(
        labelled, batches.text_bytes("text"), schema, lambda: _normalise_examples
    )
    return tables.save(
        labelled.select("toxic", normalised.alias("folded"))
        .groupBy("folded.family", "toxic")
        .agg(F.min("folded.text").alias("text"))
    )


def _normalise_examples(texts: pa.Array) -> list[tuple[int, str]]:
    """Return (MinHash of 5-word shingles, normalised text). Near-duplicates usually share a hash."""
    examples = []
    for text in texts.to_pylist():
        words = normalise_words(text.decode(errors="replace"))
        shingles = map(" ".join, zip(*(words[i:] for i in range(min(5, len(words))))))
        min_hash = min(
            map(xxhash.xxh64_intdigest, map(str.encode, shingles)), default=0
        )
        examples.append((min_hash >> 1, " ".join(words)))
    return examples


def _wilson_lower_bound(successes: Column, n: Column, z: float = 2.0) -> Column:
    margin = z * F.sqrt(successes * (n - successes) / n + z * z / 4)
    return (successes + z * z / 2 - margin) / (n + z * z)


def _fit_logistic_regression(
    density: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit (intercept, slope) by Newton's method. An L2 penalty keeps them finite on separable data."""
    features = np.column_stack([np.ones(len(density)), np.sqrt(density)])
    l2_penalty = np.diag([1e-3, 1e-4])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = features.T @ (features * (probs * (1 - probs))[:, None]) + l2_penalty
        coefs += np.linalg.solve(
            hessian, features.T @ (labels - probs) - l2_penalty @ coefs
        )
    return float(coefs[0]), max(float(coefs[1]), 0.0)


@cache
def _build_normalisation_table() -> np.ndarray:
    """Build a lookup from each code point to its normalised form, a space, or 0 if it is dropped."""
    table = np.full(sys.maxunicode + 1, ord(" "), "<u4")
    for code_point in range(len(table)):
        category = unicodedata.category(char := chr(code_point))
        if category == "Cf":
            table[code_point] = 0
        elif category[0] == "M":
            table[code_point] = 0 if COMBINING_MARKS_PATTERN.match(char) else code_point
        elif category[0] != "C":
            unaccented = COMBINING_MARKS_PATTERN.sub(
                "", unicodedata.normalize("NFKD", char)
            )
            base_char = unicodedata.normalize("NFC", unaccented)[:1]
            base_char = UPPERCASE_HOMOGLYPHS.get(base_char, base_char.lower()[:1])
            if base_char.isalnum() or base_char in LEET_SUBSTITUTIONS:
                table[code_point] = ord(HOMOGLYPHS.get(base_char, base_char))
    return table


def _replace_leetspeak(known: Container[str], match: re.Match) -> str:
    text, (start, end), leet_chars = match.string, match.span(), match[0]
    if text[end : end + 1].isalpha():
        # A leading exclamation mark is more likely sentence punctuation than leetspeak.
        in_word_chars = (
            leet_chars if text[start - 1 : start].isalpha() else leet_chars.lstrip("!")
        )
        return in_word_chars.translate(_LEET_TABLE).rjust(len(leet_chars))
    if text[start - 1 : start].isalpha():
        suffix = leet_chars.translate(_SYMBOLS_TO_SPACES).translate(_LEET_TABLE)
        stem = text[text.rfind(" ", 0, start) + 1 : start].translate(_LEET_TABLE)
        return (
            " "
            if stem in known and stem + suffix.partition(" ")[0] not in known
            else suffix
        )
    return leet_chars.translate(_SYMBOLS_TO_SPACES)


def _make_matcher(shared: Broadcast) -> Callable[[pa.Array], list[tuple]]:
    automaton = ahocorasick.Automaton()
    phrases = [
        *sorted(shared.value.weights.items()),
        *((p, None) for p in shared.value.exceptions),
    ]
    for phrase, weight in phrases:
        if term := " ".join(normalise_words(phrase)):
            automaton.add_word(f" {term} ", (term, weight))
    automaton.make_automaton()
    known = {word for term, _ in automaton.values() for word in term.split()}
    return lambda texts: [
        _match_lexicon(automaton, known, text) for text in texts.to_pylist()
    ]


def _match_lexicon(
    automaton: ahocorasick.Automaton, known: set[str], text: bytes
) -> tuple[int, float, list[str]]:
    words = normalise_words(text.decode(errors="replace"), known)
    raw_matches = automaton.iter(f" {' '.join(words)} ") if len(automaton) else ()
    # Sort by start, then longest first, so each exception precedes the terms it contains.
    matches = sorted(
        (end - len(term), -end, term, weight) for end, (term, weight) in raw_matches
    )
    term_matches, exception_end = [], -1
    for _, negative_end, term, weight in matches:
        if weight is None:
            exception_end = max(exception_end, -negative_end)
        elif -negative_end > exception_end:
            term_matches.append((term, weight))
    terms = sorted({term for term, _ in term_matches})
    return len(words), math.fsum(weight for _, weight in term_matches), terms

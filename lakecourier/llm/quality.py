"""Filter low-quality text with a certified false rejection rate, using only Spark SQL.

Each rule sets a nominal threshold on one signal. Within a stratum, such as a language, all
thresholds are scaled by a single factor, the *slack*. A slack is certified if an exact binomial
test on documents labelled good shows that its false rejection rate is low enough. This follows
"Learn then Test" (Angelopoulos et al., 2021): a stratum's slacks are nested, so fixed-sequence
testing from lenient to strict needs no correction, and a Bonferroni correction is applied across
strata. The thresholds are fixed in advance, so all labels serve as the holdout set. The guarantee
assumes that the labelled documents are a random sample of their stratum.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecourier.llm import tables
from lakecourier.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    let,
    inclusive_range,
    text_or_empty,
    total,
    split_words,
)

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Nominal threshold for each rule.
THRESHOLDS = {
    "symbols_per_word": 0.1,
    "duplicate_line_share": 0.3,
    "repeated_word_share": 0.2,
    "capital_share": 0.3,
    "mean_word_length": 12.0,
}
# Candidate slack factors: a geometric grid from 0.5 to 16 with four steps per doubling.
SLACK_FACTORS = [2 ** (step / 4) for step in range(-4, 17)]


@dataclass(frozen=True)
class RiskControl:
    """Calibration target: with probability `confidence`, jointly across strata, the rules reject
    at most a fraction `max_false_rejection` of the good documents that pass the base checks.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    limits: Mapping[str, float] = field(default_factory=THRESHOLDS.copy)


def with_quality_signals(
    docs: DataFrame, text_col: str = "text", output_col: str = "signals"
) -> DataFrame:
    """Add a struct column with the counts used by the quality rules. Requires no shuffle.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts
    words covered by 8-grams that occur more than once. `base_failed` flags texts with fewer than 20
    words or more than 30 percent repeated words. Null text is treated as empty, so it fails.
    """
    text = text_or_empty(text_col)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches(text, "[#*$%&|<>]"),
            "n_capitals": count_matches(text, r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def add_base_failed_flag(signals: Column) -> Column:
        n_words = signals["n_words"]
        n_repeated = signals["n_repeat_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEAT_PERCENT * n_words
        )
        return signals.withField("base_failed", failed)

    signals = let(
        split_words(text),
        lambda words: let(lines, lambda text_lines: compute_counts(words, text_lines)),
    )
    return docs.withColumn(output_col, let(signals, add_base_failed_flag))


def calibrate(
    doc_signals: DataFrame, labels: DataFrame, risk: RiskControl = RiskControl()
) -> DataFrame:
    """Select each stratum's slack from `doc_signals` (doc_id, stratum, signals) and all `labels`.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Null labels are ignored, and an ID
    with conflicting labels counts as good. The certified slack with the fewest classification
    errors is selected, breaking ties by closeness to 1. Each stratum is certified on its own labels
    only. If there are too few or no slack is certified, its slack is null and the rules reject
    nothing in that stratum.

    Returns `stratum_key, slack, n_good, n_false_rejections, p_value`.
    """
    doc_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg((F.max("quality") == 1).alias("is_good"))
    examples = doc_signals.filter(~F.col("signals.base_failed")).join(
        doc_labels, "doc_id"
    )
    required_slack = _required_slack(F.col("signals"), risk.limits)
    histogram = tables.save(
        examples.groupBy(
            _stratum_key(F.col("stratum")).alias("stratum_key"),
            F.size(
                F.filter(F.lit(SLACK_FACTORS), lambda slack: required_slack > slack)
            ).alias("n_failed"),
        ).agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("bad"),
        )
    )
    n_strata = histogram.select("stratum_key").distinct().count()
    alpha = (1 - risk.confidence) / max(n_strata, 1)
    is_rejected = F.col("n_failed") > F.col("step")
    candidates = (
        histogram.select("*", F.posexplode(F.lit(SLACK_FACTORS)).alias("step", "slack"))
        .groupBy("stratum_key", "slack")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(F.when(is_rejected, F.col("good")).otherwise(0)).alias(
                "n_false_rejections"
            ),
            F.sum(F.when(is_rejected, 0).otherwise(F.col("bad"))).alias("n_missed"),
        )
    )
    p_value = binomial_cdf(
        F.col("n_false_rejections"), F.col("n_good"), risk.max_false_rejection
    )
    is_certified = F.col("p_value") <= alpha
    n_errors = F.col("n_false_rejections") + F.col("n_missed")
    sort_key = F.struct(~is_certified, n_errors, F.abs(F.log("slack")), "slack")
    slack = F.when(is_certified, F.col("slack")).alias("slack")
    best = F.min_by(
        F.struct(slack, "n_good", "n_false_rejections", "p_value"), sort_key
    )
    with_p_values = candidates.withColumn("p_value", p_value)
    best_by_stratum = with_p_values.groupBy("stratum_key").agg(best.alias("best"))
    return tables.save(best_by_stratum.select("stratum_key", "best.*"))


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: RiskControl = RiskControl(),
) -> DataFrame:
    """Return `doc_id, stratum, signals, slack, failed_rules, kept` for every row of `docs`.

    A row is kept if it passes the base checks and no signal exceeds its threshold times the slack.
    A null stratum forms its own group. Texts are measured in full regardless of length, and
    duplicate rows are evaluated individually. Only the base checks apply in a stratum with too few
    labels. Empty input returns no rows.
    """
    projected_docs = docs.select(
        "doc_id", F.col(stratum_col).cast("string").alias("stratum"), "text"
    )
    doc_signals = tables.save(with_quality_signals(projected_docs).drop("text"))
    calibration = calibrate(doc_signals, labels, risk)
    ratios = _signal_ratios(F.col("signals"))
    failed_rules = [
        F.when(ratios[rule] / threshold > F.col("slack"), rule)
        for rule, threshold in risk.limits.items()
    ]
    return (
        doc_signals.join(
            calibration, _stratum_key(F.col("stratum")) == F.col("stratum_key"), "left"
        )
        .select("doc_id", "stratum", "signals", "slack")
        .withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
        .withColumn(
            "kept", ~F.col("signals.base_failed") & (F.size("failed_rules") == 0)
        )
    )


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Return the probability of at most `k` successes in `n` trials, to double precision.

    Terms are summed outwards from `k` along the tail away from the mean, where they decay quickly.
    """

    def sum_lower_tail(k: Column, p: float) -> Column:
        first_term = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
        first_term = F.exp(first_term + k * math.log(p) + (n - k) * math.log1p(-p))
        n_terms = F.least(k, F.ceil(10 * F.sqrt(n) + 50))

        def add_term(acc: Column, i: Column) -> Column:
            term = acc[0] * (k - i + 1) / (n - k + i) * ((1 - p) / p)
            return F.array(term, acc[1] + term)

        return F.aggregate(
            inclusive_range(1, n_terms), F.array(first_term, first_term), add_term
        )[1]

    return (
        F.when(k >= n, 1.0)
        .when(k <= n * p, sum_lower_tail(k, p))
        .otherwise(1 - sum_lower_tail(n - k - 1, 1 - p))
    )


def _log_factorial(n: Column) -> Column:
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    stirling = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + series
    return F.when(n <= 20, F.log(F.factorial(n))).otherwise(stirling)


def _stratum_key(stratum: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), stratum), F.lit("(null)"))


def _signal_ratios(signals: Column) -> dict[str, Column]:
    def safe_ratio(numerator: str, denominator: str) -> Column:
        return signals[numerator] / F.greatest(signals[denominator], F.lit(1))

    return {
        "symbols_per_word": safe_ratio("n_symbols", "n_words"),
        "duplicate_line_share": safe_ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": safe_ratio("n_repeat_words", "n_words"),
        "capital_share": safe_ratio("n_capitals", "word_chars"),
        "mean_word_length": safe_ratio("word_chars", "n_words"),
    }


def _required_slack(signals: Column, thresholds: Mapping[str, float]) -> Column:
    """Return the smallest slack at which a document passes all rules."""
    ratios = _signal_ratios(signals)
    return F.array_max(
        F.array(*(ratios[rule] / threshold for rule, threshold in thresholds.items()))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no duplicate n-gram hashes, so only the rest need an exact text comparison.
    """
    ngram_starts = inclusive_range(1, F.size(words) - WINDOW_WORDS + 1)

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, i: Column) -> Column:
            prev_text = F.get(ngrams, i - 1)["text"]
            next_text = F.get(ngrams, i + 1)["text"]
            return ngram["text"].eqNullSafe(prev_text) | ngram["text"].eqNullSafe(
                next_text
            )

        return F.sort_array(F.filter(ngrams, is_repeated)["first"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
        return total(F.transform(gaps, lambda gap: F.least(gap, F.lit(WINDOW_WORDS))))

    def build_ngram(start: Column) -> Column:
        text = F.array_join(F.slice(words, start, WINDOW_WORDS), " ")
        return F.struct(text.alias("text"), start.alias("first"))

    hashes = F.transform(
        ngram_starts, lambda start: F.xxhash64(F.slice(words, start, WINDOW_WORDS))
    )
    has_repeats = F.size(F.array_distinct(hashes)) < F.size(words) - WINDOW_WORDS + 1
    repeated_starts = let(
        F.sort_array(F.transform(ngram_starts, build_ngram)), find_repeated_starts
    )
    return F.when(has_repeats, let(repeated_starts, count_covered_words)).otherwise(0)

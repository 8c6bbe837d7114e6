"""Detect and redact personally identifiable information (PII) using only Spark SQL.

Strict rules match *seeds*: email addresses, IP addresses, card numbers and phone numbers. The words
around a seed form a context *pattern*. Patterns and identifier-like *instances* form a bipartite
graph over which confidence is propagated, as in Pantel and Pennacchiotti's Espresso (2006): a
pattern is scored by the instances it matches, and an instance by its highest-scoring pattern. For
example, `call me on <seed>` can be learned to detect phone number formats that no rule covers.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecourier.llm import tables
from lakecourier.llm.expressions import (
    let,
    merge_spans,
    inclusive_range,
    quote_identifier,
    text_or_empty,
    total,
)
from lakecourier.runtime import scratch

# Maps each seed kind to (prefilter regex, match regex). The lookbehinds and possessive quantifiers
# do not change what matches; they keep the search linear and avoid stack overflows.
SEED_RULES = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("[0-9]", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = tuple(SEED_RULES)

# Candidate identifiers: a token containing a digit or an `@`, or several groups of digits.
_TOKEN_CHAR_PATTERN = r"[\p{L}\p{N}_@%+./:-]"
_CANDIDATE_RULE = (
    "[0-9@]",
    rf"(?<!{_TOKEN_CHAR_PATTERN})(?=[\p{{L}}_%+./:-]*+[0-9@])"
    r"[\p{L}\p{N}_@+]++(?:(?:[%./:-]++|(?<=[0-9])\x20(?=[0-9]))[\p{L}\p{N}_@+]++)*+",
)
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CONTEXT_CHARS = 48
_DOC_KEY = ["doc_id", "text_hash"]
_SPANS_SCHEMA = """array<struct<
    kind: string, start: bigint, end: bigint, confidence: double, is_seed: boolean>>"""


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that limit confidence propagation from the seeds.

    A pattern's confidence is `sum(instance confidence) / (n_instances + smoothing)`. A pattern is
    trusted if it reaches `min_confidence` and matches at least `min_support` known instances.
    Instances are counted by distinct value, so duplicate documents have no effect. Scoring repeats
    until no new instance is found, with a warning if `max_iterations` stops it earlier.
    """

    max_iterations: int | None = None
    min_confidence: float = 0.7
    min_support: int = 5
    smoothing: float = 1.0
    min_length: int = 6


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    output_col: str = "personal_data",
) -> DataFrame:
    """Add an array of `struct<kind, start, end, confidence, is_seed>` to `docs` (doc_id, text).

    Offsets are in code points, end exclusive. Spans are sorted by kind in `KINDS` order, then by
    start. Rule matches have `is_seed` set; they are leftmost and do not overlap within a kind.
    Discovered spans never overlap a rule match. `seeds` (kind, value) supplies additional known
    identifiers of any kind, such as employee IDs.

    Only matches are shuffled to score the graph, with partial aggregation for frequent patterns.
    Null or empty text has no spans, and texts are searched in full regardless of length. Rows are
    keyed by ID and text, so null and duplicate IDs are supported and every row is returned. Empty
    input returns no rows.
    """
    keyed_docs = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        text_or_empty("text").alias("text"),
    )
    mentions = tables.save(_extract_mentions(keyed_docs, bootstrap.min_length))
    span_fields = ["kind", "start", "end", "confidence", "is_seed"]
    rule_matches = mentions.filter("kind IS NOT NULL").withColumns(
        {"confidence": F.lit(1.0), "is_seed": F.lit(True)}
    )
    seed_values = rule_matches.select("kind", "value")
    if seeds is not None:
        seed_values = seed_values.union(seeds.select("kind", "value").dropna())
    instances = _propagate_confidence(mentions, seed_values, bootstrap)
    discovered = mentions.filter("kind IS NULL").drop("kind").join(instances, "value")
    spans = rule_matches.unionByName(discovered.withColumn("is_seed", F.lit(False)))
    kind_order = -F.array_position(F.lit(list(reversed(KINDS))), F.col("kind"))
    sorted_spans = F.sort_array(
        F.collect_list(F.struct(kind_order, F.struct(*span_fields).alias("span")))
    )["span"]
    spans_by_doc = spans.groupBy(*_DOC_KEY).agg(sorted_spans.alias("spans"))
    # Project the hash before the join so the text is not shuffled if the caller drops it.
    column_aliases = {
        f"_{i}": name for i, name in enumerate(docs.columns) if name != output_col
    }
    aliased_docs = docs.select(
        *(
            F.col(quote_identifier(name)).alias(alias)
            for alias, name in column_aliases.items()
        ),
        F.col("doc_id").alias("row_id"),
        F.xxhash64("text").alias("row_hash"),
    )
    join_condition = F.expr("row_id <=> doc_id AND row_hash = text_hash")
    return aliased_docs.join(spans_by_doc, join_condition, "left").select(
        *(F.col(alias).alias(name) for alias, name in column_aliases.items()),
        F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)).alias(output_col),
    )


def may_contain_pii(text: Column) -> Column:
    """Check for a digit or an `@`. Every seed and instance has one, so other texts are skipped."""
    return text_or_empty(text).rlike(_CANDIDATE_RULE[0])


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as `<EMAIL>`. Null text stays null.

    Overlapping spans are merged and take the kind of the span that starts first.
    """

    def replace_spans(characters: Column, merged_spans: Column) -> Column:
        def render_segment(i: Column) -> Column:
            start = F.coalesce(F.get(merged_spans, i - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(merged_spans, i)["start"], F.size(characters))
            unredacted = F.slice(
                characters, (start + 1).cast("int"), (end - start).cast("int")
            )
            placeholder = F.concat(
                F.lit("<"), F.upper(F.get(merged_spans, i)["kind"]), F.lit(">")
            )
            return F.concat(F.array_join(unredacted, ""), text_or_empty(placeholder))

        return F.array_join(
            F.transform(inclusive_range(0, F.size(merged_spans)), render_segment), ""
        )

    # Each substring call scans from the start of the string, so repeated array slices are faster.
    char_array = F.split(text, "")
    redacted = let(
        merge_spans(spans),
        lambda merged: let(char_array, lambda chars: replace_spans(chars, merged)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _extract_matches(
    text: Column, rule: str | None, prefilter: str, regex: str
) -> Column:
    """Return each match of `regex` with the preceding gap length and its left and right context."""

    def attach_context(gaps: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(regex), 0),
            lambda value, i: F.struct(
                F.lit(rule).cast("string").alias("rule"),
                i.alias("number"),
                value.alias("value"),
                F.length(gaps[i]).alias("gap"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    return F.when(
        text.rlike(prefilter), let(F.split(text, regex), attach_context)
    ).otherwise(F.array())


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(character: Column, i: Column) -> Column:
        value = (F.ascii(character) - 48) * (1 + i % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return total(F.transform(F.split(F.reverse(digits), ""), weight_digit)) % 10 == 0


def _is_valid(rule: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(
            rule == "ip", value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$")
        )
        .when(rule == "card", F.length(digits).between(13, 19) & _passes_luhn(digits))
        .when(rule == "phone", F.length(digits).between(9, 15))
        .otherwise(rule == "email")
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the two preceding words and the adjacent words, normalizing digits."""
    before, after = (
        F.regexp_replace(F.lower(context), "[0-9]+", "0") for context in (before, after)
    )
    prev_bigram = F.regexp_replace(
        F.regexp_extract(before, r"(\S+\s+\S+)\s*$", 1), r"\s+", " "
    )
    prev_word = F.regexp_extract(before, r"(\S+)\s*$", 1)
    next_word = F.regexp_extract(after, r"\S+", 0)
    return F.array_compact(
        F.array(
            F.when(prev_bigram != "", F.concat(prev_bigram, F.lit(" _"))),
            F.when(prev_word != "", F.concat_ws(" _ ", prev_word, next_word)),
        )
    )


def _extract_mentions(keyed_docs: DataFrame, min_length: int) -> DataFrame:
    """Return seeds (non-null `kind`) and candidates that overlap no seed, with their patterns."""
    rules = [*SEED_RULES.items(), (None, _CANDIDATE_RULE)]
    matches = F.concat(
        *(_extract_matches(F.col("text"), rule, *regexes) for rule, regexes in rules)
    )
    rule_window = Window.partitionBy(*_DOC_KEY, "rule").orderBy("number")
    mentions = (
        keyed_docs.filter(may_contain_pii(F.col("text")))
        .select(*_DOC_KEY, F.inline(matches))
        .repartition(*_DOC_KEY)
        .dropDuplicates([*_DOC_KEY, "rule", "number"])
        .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(rule_window))
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn(
            "kind", F.when(_is_valid(F.col("rule"), F.col("value")), F.col("rule"))
        )
    )
    is_seed = F.col("kind").isNotNull()
    mentions = mentions.filter(
        is_seed | (F.col("rule").isNull() & (F.length("value") >= min_length))
    )
    doc_window = Window.partitionBy(*_DOC_KEY)
    max_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = (max_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    patterns = _context_patterns(F.col("before"), F.col("after")).alias("patterns")
    return (
        mentions.withColumn("overlaps", F.coalesce(overlaps_seed, F.lit(False)))
        .filter(is_seed | ~F.col("overlaps"))
        .select(*_DOC_KEY, "kind", "value", "start", "end", patterns)
    )


def _propagate_confidence(
    mentions: DataFrame, seed_values: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return `value, kind, confidence` for the seeds and all instances of trusted patterns."""
    edges = tables.save(
        mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
    )
    pattern_counts = edges.groupBy("pattern").agg(F.count("*").alias("n_instances"))
    instances = seed_values.groupBy("value").agg(F.min("kind").alias("kind"))
    instances = tables.save(instances.withColumn("confidence", F.lit(1.0)))
    # Decimal sums are order-independent, which keeps results deterministic at the threshold.
    support = F.sum(F.col("confidence").cast("decimal(10, 9)")).cast("double")
    confidence = F.col("support") / (F.col("n_instances") + bootstrap.smoothing)
    for iteration in count(1):
        trusted_patterns = (
            edges.join(instances, "value")
            .groupBy("pattern", "kind")
            .agg(support.alias("support"), F.count("*").alias("n_known"))
            .filter(F.col("n_known") >= bootstrap.min_support)
            .join(pattern_counts, "pattern")
            .withColumn("confidence", confidence)
            .filter(F.col("confidence") >= bootstrap.min_confidence)
        )
        candidates = edges.join(trusted_patterns, "pattern").select(instances.columns)
        candidates = candidates.withColumn("is_new", F.lit(True)).union(
            instances.withColumn("is_new", F.lit(False))
        )
        best = F.max(F.struct("confidence", "kind")).alias("best")
        updated = candidates.groupBy("value").agg(best, F.min("is_new").alias("is_new"))
        with tables.lean(mentions.sparkSession):
            instances, counts = scratch.save_with_counts(
                updated.select("value", "best.*", "is_new"), new="is_new"
            )
        instances = instances.select("value", "kind", "confidence")
        if not counts["new"]:
            break
        if iteration == bootstrap.max_iterations:
            warnings.warn(
                f"stopped after {iteration} iteration(s), with instances still appearing"
            )
            break
    return instances

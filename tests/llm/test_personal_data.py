"""All addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from lakecourier.llm import pii, queries
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    documents,
    edge_case_texts,
    generate_text,
    read,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
        )
        return 13 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_matches(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def values(text: str, spans: list) -> list[tuple[str, str]]:
    return [(span.kind, text[span.start : span.end]) for span in spans]


def test_seed_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    parts = [
        "a@b.c",
        "_d@e.f",
        "1.2.3.4",
        "0255.",
        "256",
        ".",
        " ",
        "-",
        "+1",
        "(0)",
        "😀",
        "é",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+44 20 7946 0000",
        "\n",
        "7",
        "@",
    ]
    texts = [
        *edge_case_texts(),
        *("".join(rng.choices(parts, k=12)) for _ in range(400)),
    ]
    results = collect_by_id(pii.detect_pii(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        seeds = [span[:3] for span in results[doc_id].personal_data if span.is_seed]
        assert seeds == reference_matches(text), text
        assert all(results[doc_id][name] == "extra" for name in CONFLICTING_COLUMNS)


def test_long_inputs_avoid_overflow_and_quadratic_runtime(spark):
    texts = [
        "1" * 400_000,
        "a" * 400_000 + " x@y.org",
        "a@" + "b." * 200_000,
        "1.2.3.4; " * 20_000,
    ]
    pii_df = pii.detect_pii(documents(spark, texts))
    redacted_df = pii_df.select(
        "doc_id", pii.redact(F.col("text"), F.col("personal_data")).alias("t")
    )
    expected = [texts[0], "a" * 400_000 + " <EMAIL>", "<EMAIL>.", "<IP>; " * 20_000]
    assert collect_by_id(redacted_df, "t") == dict(enumerate(expected))


def test_bootstrap_discovers_identifiers_over_two_iterations(spark):
    rng = random.Random(2)
    local_numbers = [f"020 7946 0{i:03d}" for i in range(8)]
    texts = [
        f"{generate_text(rng, 4)} call me on +44 20 7946 1{i:03d} today"
        for i in range(60)
    ]
    texts += [
        f"{generate_text(rng, 4)} call me on {number} today" for number in local_numbers
    ]
    texts += [
        f"{generate_text(rng, 4)} our desk line {number} rings"
        for number in local_numbers
    ]
    texts += [
        "our desk line 555-0100 rings",
        "the order 20240301-7 left",
        "pi is about 3.14159",
    ]
    docs_df = documents(spark, texts)
    results = collect_by_id(
        pii.detect_pii(docs_df, bootstrap=pii.BootstrapConfig(min_confidence=0.6))
    )
    assert values(texts[60], results[60].personal_data) == [("phone", local_numbers[0])]
    assert values(texts[76], results[76].personal_data) == [("phone", "555-0100")]
    assert not results[76].personal_data[0].is_seed
    assert results[77].personal_data == results[78].personal_data == []
    single_iteration = pii.BootstrapConfig(max_iterations=1, min_confidence=0.6)
    with pytest.warns(UserWarning, match="still appearing"):
        assert (
            collect_by_id(pii.detect_pii(docs_df, bootstrap=single_iteration))[
                76
            ].personal_data
            == []
        )


def test_bootstrap_precision_and_recall_with_default_config(spark):
    """Each context maps to counts of seeds, phone numbers no regex matches, and non-PII codes.

    Only the first two contexts have a high enough seed ratio to meet the confidence threshold.
    """
    contexts = {
        "ring me on": (90, 10, 0),
        "my mobile is": (80, 18, 2),
        "reach us under": (20, 12, 0),
        "see order number": (6, 0, 94),
    }
    templates = ("+44 20 7946 {:04d}", "020/7946-{:04d}", "SKU-{:05d}")
    rng, samples = random.Random(7), []
    for context, counts in contexts.items():
        samples += [
            (context, template)
            for template, n in zip(templates, counts)
            for _ in range(n)
        ]
    texts = [
        f"{generate_text(rng, 9)} {context} {template.format(n)} {generate_text(rng, 9)}"
        for n, (context, template) in enumerate(samples)
    ]
    results = collect_by_id(pii.detect_pii(documents(spark, texts)), "personal_data")
    discovered = [
        samples[n][1]
        for n, spans in results.items()
        for span in spans
        if not span.is_seed
    ]
    assert [discovered.count(template) for template in templates] == [0, 28, 2]


def test_bootstrap_learns_from_custom_seeds_and_ignores_duplicates(spark):
    texts = [f"staff number E-{i:05d} signed" for i in range(8)]
    texts += ["ping host 10.0.0.1 now"] * 30 + ["ping host build-4711 now"]
    seeds_df = spark.createDataFrame(
        [("staff", f"E-{i:05d}") for i in range(7)], ["kind", "value"]
    )
    results = collect_by_id(
        pii.detect_pii(documents(spark, texts), seeds_df), "personal_data"
    )
    assert values(texts[7], results[7]) == [("staff", "E-00007")]
    assert results[38] == []


def test_redaction_with_null_and_duplicate_ids(spark):
    texts = [
        "😀 a@b.de, +4111111111119.",
        "😀 a@b.de, +4111111111119.",
        "at 10.0.0.1",
        None,
        "x@y.z",
    ]
    pii_df = pii.detect_pii(documents(spark, texts, [1, 1, 1, 2, None]))
    redacted_df = pii_df.select(pii.redact(F.col("text"), F.col("personal_data")))
    assert sorted((row[0] for row in redacted_df.collect()), key=str) == [
        *("<EMAIL>", None, "at <IP>"),
        *["😀 <EMAIL>, <PHONE>."] * 2,
    ]
    assert pii.detect_pii(documents(spark, [])).collect() == []


def test_query_matches_reference(spark, given_tables):
    results = collect_by_id(queries.personal_data(spark, given_tables))
    for doc in read(given_tables, "documents"):
        row, spans = results[doc["doc_id"]], reference_matches(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans == serialized_spans

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from lakecourier.llm import divergence, queries, term_counts
from tests.llm.corpus import documents, edge_case_texts, generate_text, read
from tests.support import to_multiset


def extract_terms(text: str | None) -> list[str]:
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def smoothed_frequencies(counts: Counter, vocabulary: list[str]) -> dict[str, int]:
    total = sum(counts[term] + 2 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}


def brute_force(rows: list[tuple], min_docs: int = 10) -> Counter:
    doc_freqs = defaultdict(Counter)
    counts = defaultdict(dict)
    result = Counter()
    for text, lang, source in rows:
        doc_freqs[lang or ""].update(set(terms := extract_terms(text)))
        counts[lang or ""].setdefault(source or "", Counter()).update(terms)
    for lang, by_source in counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_docs]
        baseline = smoothed_frequencies(sum(by_source.values(), Counter()), vocabulary)
        distributions = {
            source: smoothed_frequencies(source_counts, vocabulary)
            for source, source_counts in by_source.items()
        }
        for source, p in distributions.items():
            divergences = {
                other: {
                    term: (p[term] - q[term]) ** 2 // (p[term] + q[term])
                    for term in vocabulary
                }
                for other, q in (distributions | {None: baseline}).items()
                if other != source
            }
            source_counts, baseline_divergence = by_source[source], divergences.pop(
                None
            )
            terms = [
                (-baseline_divergence[t], t.encode())
                for t in vocabulary
                if source_counts[t] and p[t] > baseline[t]
            ]
            pairs = [
                (-sum(values.values()), other.encode())
                for other, values in divergences.items()
            ]
            for part, items in ("pair", sorted(pairs)), ("term", sorted(terms)[:10]):
                for rank, (value, item) in enumerate(items, 1):
                    result[lang, source, part, item.decode(), -value, rank] += 1
    return result


def table(spark, rows: list[tuple]):
    texts, langs, sources = map(list, zip(*rows)) if rows else ([], [], [])
    return documents(spark, texts, [None] * len(rows), lang=langs, source=sources)


def test_source_divergence_matches_brute_force(spark, given_tables):
    rows = [
        (doc["text"], doc["lang"], doc["source"])
        for doc in read(given_tables, "documents")
    ]
    result_df = queries.source_divergence(spark, given_tables)
    assert result_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert to_multiset(result_df) == brute_force(rows)


def test_edge_case_rows_across_multiple_blocks_and_tiles(
    spark, monkeypatch, with_or_without_loss
):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 40)
    monkeypatch.setattr(divergence, "TILE_SOURCES", 2)
    monkeypatch.setattr(term_counts, "BLOCK_PAIRS", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(4)
    sources = ["hot", "hot", "hot", None, "", "é", "😀", "￮", "Z"]
    texts = [
        *edge_case_texts(2000) * 2,
        *(generate_text(rng, 12) + " A-a,É\xa0é x1y" for _ in range(60)),
    ]
    rows = [
        (text, rng.choice(["en", "en", None, ""]), rng.choice(sources))
        for text in texts
    ]
    rows += [(None, "en", "silent"), ("12", "no terms", "a"), ("rare", "no terms", "b")]
    rows += [("alone", "one source", "a")] * 3
    assert to_multiset(
        divergence.audit_sources(table(session, rows), 3)
    ) == brute_force(rows, 3)


def test_document_frequency_counts_term_variants_once(spark):
    rows = [("Nine nine, NINE! nine-nine", "en", "a")] * 9
    rows += [(f"ten{n}", "en", "ab"[n % 2]) for n in range(10)] + [
        ("nine ten", "de", "a")
    ]
    (row,) = term_counts.count_terms(table(spark, rows)).collect()
    assert (row.lang, row.term) == ("en", "ten")
    assert dict(zip(row.sources, row.counts)) == {"a": 5, "b": 5}


def test_shares_are_exact_beyond_64_bits(spark):
    n, total = 3 * 10**12 + 1, 7 * 10**13
    (actual,) = (
        spark.range(1).select(divergence.share(str(n), str(total), "11")).first()
    )
    assert actual == 1 + 10**9 * (n + 2) // (total + 22)


def test_empty_tables_and_blank_texts(spark):
    assert divergence.audit_sources(table(spark, [])).isEmpty()
    blank_rows = [(None, None, None), (" ", None, "a")]
    assert to_multiset(
        divergence.audit_sources(table(spark, blank_rows))
    ) == brute_force(blank_rows)

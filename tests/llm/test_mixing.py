from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakecourier.llm import mixing, queries
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    WORD,
    collect_by_id,
    documents,
    edge_case_texts,
    generate_text,
    read,
)


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: i % 3 + 1 for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        if not (
            capped := [
                s for s, weight in weights.items() if weight * scale > 3 * sizes[s]
            ]
        ):
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
    return targets


def test_block_allocation_matches_sequential_sainte_lague(spark):
    rng = random.Random(1)
    sizes = {f"s{i:02d}": rng.choice([0, 3, 90, 700, 5000]) + i for i in range(30)} | {
        None: 0
    }
    sizes_df = spark.createDataFrame(
        list(sizes.items()), "source string, source_size bigint"
    )
    plan_df = mixing.plan_mix(
        sizes_df, queries.cycling_weight(), mixing.MixConfig(min_blocks=0)
    )
    actual = {row.source: row for row in plan_df.collect()}
    targets = reference_targets(sizes)
    block_counts = Counter()
    assert {source: row.target for source, row in actual.items()} == pytest.approx(
        targets
    )
    total_blocks = round(sum(sizes.values()) / 32)
    quotas = Counter()
    for shard in range(16):
        while block_counts.total() < total_blocks * (shard + 1) // 16:
            eligible_sources = [
                source
                for source in sizes
                if 32 * block_counts[source] < 3 * sizes[source]
            ]
            next_source = max(
                eligible_sources,
                key=lambda s: actual[s].target / (2 * block_counts[s] + 1),
            )
            block_counts[next_source] += 1
            quotas[next_source, shard] += 1
    assert (
        Counter({source: row.n_blocks for source, row in actual.items()})
        == block_counts
    )
    assert (
        Counter(
            {
                row[:2]: row.n_blocks
                for row in mixing.compute_shard_quotas(plan_df).collect()
            }
        )
        == quotas
    )


def test_small_sources_fill_all_shards_and_reach_their_targets(spark):
    docs = documents(spark, ["word " * 32] * 320, source=list(map(str, range(320))))
    chunks_df = mixing.extract_mixed_texts(
        mixing.mix_sources(docs, F.lit(1), mixing.MixConfig(min_blocks=1))
    )
    assert Counter(chunk.shard for chunk in chunks_df.collect()) == dict.fromkeys(
        range(16), 20
    )
    two_source_df = mixing.mix_sources(
        documents(spark, ["word " * 15] * 2, source=["a", "b"]), F.lit(1)
    )
    assert [row.mix.taken for row in two_source_df.collect()] == [15, 15]


def test_chunks_fill_every_shard_quota(spark):
    rng = random.Random(2)
    sources = rng.choices(["hot", "hot", "hot", "b", "C", None], k=300) + ["tiny"]
    texts = [generate_text(rng, rng.randint(0, 80)) for _ in sources]
    config = mixing.MixConfig(block_words=10, n_shards=7, min_blocks=0)
    weight = queries.cycling_weight()
    mixed_df = mixing.mix_sources(
        documents(spark, texts, source=sources), weight, config
    )
    assert mixed_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS, "mix"]
    word_counts = Counter()
    reassembled_texts = defaultdict(str)
    for chunk in mixing.extract_mixed_texts(mixed_df).orderBy("first_word").collect():
        assert len(chunk.text.split()) == chunk.n_words
        word_counts[chunk.source, chunk.shard] += chunk.n_words
        reassembled_texts[chunk.doc_id, chunk.epoch] += chunk.text
    assert all(
        texts[doc_id].startswith(text)
        for (doc_id, _), text in reassembled_texts.items()
    )
    assert {epoch for doc_id, epoch in reassembled_texts if doc_id == 300} == {0, 1, 2}
    sizes_df = mixed_df.select("source", "mix.source_size").distinct()
    for row in mixing.compute_shard_quotas(
        mixing.plan_mix(sizes_df, weight, config), config
    ).collect():
        shortfall = 10 * row.n_blocks - word_counts[row.source, row.shard]
        assert shortfall == 0 or (row.source == "tiny" and 0 < shortfall < 10)


def test_sampling_depends_on_seed_not_row_order(spark):
    rng = random.Random(3)
    docs = documents(
        spark, [generate_text(rng, 20) for _ in range(100)], source=["a"] * 100
    )

    def collect_sampled_counts(docs, seed):
        mixed_df = mixing.mix_sources(
            docs, F.lit(1), mixing.MixConfig(share=0.5, seed=seed)
        )
        return collect_by_id(mixed_df.select("doc_id", "mix.taken"), "taken")

    assert (
        collect_sampled_counts(docs, 0)
        == collect_sampled_counts(docs.orderBy(F.desc("doc_id")), 0)
        != collect_sampled_counts(docs, 1)
    )


def test_edge_case_rows_zero_weights_and_empty_tables(spark):
    texts = edge_case_texts()
    sources = ["empty", "empty", *[None] * (len(texts) - 3), "unwanted"]
    docs = documents(spark, texts, [None, *[1] * (len(texts) - 1)], source=sources)
    rows = mixing.mix_sources(docs, F.when(F.col("source_rank") != 1, 1)).collect()
    assert len(rows) == len(texts)
    assert all(row.mix.size == len(WORD.findall(row.text or "")) for row in rows)
    assert all(row.mix.taken == 0 for row in rows if row.source)
    assert abs(sum(row.mix.taken - row.mix.size for row in rows)) <= 16
    assert mixing.mix_sources(documents(spark, [], source=[]), F.lit(1)).collect() == []
    null_text_df = documents(spark, [None], source=["a"])
    assert mixing.mix_sources(null_text_df, F.lit(1)).first().mix.taken == 0


def test_source_mix_matches_reference_targets(spark, given_tables):
    docs = read(given_tables, "documents")
    actual = collect_by_id(queries.source_mix(spark, given_tables))
    sizes, sampled_counts = Counter(), Counter()
    for doc in docs:
        sizes[doc["source"]] += len(WORD.findall(doc["text"]))
        sampled_counts[doc["source"]] += actual[doc["doc_id"]].taken
    targets = reference_targets(sizes)
    for doc in docs:
        row, source = actual[doc["doc_id"]], doc["source"]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            row.taken <= 3 * row.size and abs(sampled_counts[source] - row.target) <= 32
        )

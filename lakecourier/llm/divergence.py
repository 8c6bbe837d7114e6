"""Measure vocabulary divergence between sources of a language, and find the terms that drive it.

Each source, and each language as a whole, gets a smoothed term distribution that excludes rare
terms. Distributions are compared by triangular discrimination, the sum of (p - q)^2 / (p + q).
Probabilities are fixed-point integers (billionths), so results are exact and identical on any
cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecourier.llm import tables, term_counts
from lakecourier.llm.expressions import text_or_empty
from lakecourier.operators import skew
from lakecourier.runtime import tasks

RESOLUTION = 1_000_000_000
# Additive smoothing: the pseudocount added to every term count.
SMOOTHING = 2
# Distributions are compared in cells of about BLOCK_TERMS terms and 2 * TILE_SOURCES sources.
BLOCK_TERMS = 2048
TILE_SOURCES = 64

GROUP_KEY = ["lang", "source"]


def audit_sources(
    docs: DataFrame, min_docs: int = 10, top_terms: int = 10
) -> DataFrame:
    """Compare each language's sources over terms found in at least `min_docs` of its documents.

    Returns `lang`, `source`, `part`, `item`, `value` and `rank`. Rows with part 'pair' list every
    other source of the language as `item`, with its divergence from this source as `value`. Rows
    with part 'term' list the `top_terms` terms that this source uses and that are most
    overrepresented relative to the whole language. Rows are ranked by descending value, with ties
    broken by the item's UTF-8 bytes.

    Null `text`, `lang` and `source` are treated as empty. Sources with no terms are still compared,
    and all values are 0 for a language with no terms. Every row counts as a document, including
    duplicates, and texts are never truncated. Other columns are ignored, and empty input returns
    no rows.
    """
    terms = term_counts.count_terms(docs, min_docs)
    counts = terms.selectExpr(
        "lang",
        "term",
        "term_id",
        "aggregate(counts, 0L, (so_far, n) -> so_far + n) AS n_in_lang",
        "sources",
        "counts",
    ).selectExpr(
        "* EXCEPT (sources, counts)",
        "inline(arrays_zip(sources, counts)) AS (source, n)",
    )
    groups = tables.save(_build_source_groups(docs, terms, counts))
    probs = skew.lookup_join(counts, groups, GROUP_KEY).withColumn(
        "p", share("n", "total")
    )

    excess = probs.withColumn("q", share("n_in_lang", "lang_total")).filter("p > q")
    excess = excess.selectExpr(
        *GROUP_KEY, "term AS item", "(p - q) * (p - q) DIV (p + q) AS value"
    )
    distinctive_terms = _rank_items(excess, "term").filter(F.col("rank") <= top_terms)
    return _rank_items(_compute_pairwise_divergences(probs, groups), "pair").union(
        distinctive_terms
    )


def share(count: str, total: str, n_terms: str = "n_terms") -> Column:
    """Return a smoothed fixed-point probability that is never 0.

    Uses DECIMAL because the product overflows 64 bits for the most frequent words of a web crawl.
    """
    scaled = f"CAST({count} + {SMOOTHING} AS DECIMAL(20)) * {RESOLUTION}"
    return F.expr(f"1 + {scaled} DIV greatest({total} + {SMOOTHING} * {n_terms}, 1)")


def _build_source_groups(
    docs: DataFrame, terms: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return one row per language and source, with its totals, tile assignment and block count."""
    zero_counts = docs.select(
        *(text_or_empty(name).alias(name) for name in GROUP_KEY), F.lit(0)
    )
    totals = (
        counts.select(*GROUP_KEY, "n")
        .union(zero_counts)
        .groupBy(GROUP_KEY)
        .agg(F.expr("sum(n) total"))
    )
    vocab_sizes = terms.groupBy("lang").agg(F.count("*").alias("n_terms"))
    return (
        skew.lookup_join(totals, vocab_sizes, ["lang"], "left")
        .fillna(0, ["n_terms"])
        .selectExpr(
            "*",
            "sum(total) OVER (PARTITION BY lang) AS lang_total",
            f"(row_number() OVER (PARTITION BY lang ORDER BY source) - 1) DIV {TILE_SOURCES} AS tile",
            f"(count(*) OVER (PARTITION BY lang) - 1) DIV {TILE_SOURCES} AS last_tile",
            f"n_terms DIV {BLOCK_TERMS} + 1 AS n_blocks",
        )
    )


def _compute_pairwise_divergences(probs: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum divergences within cells to avoid materialising a row per term and source pair.

    A cell is one block of terms and two tiles of sources. In addition to the probabilities of a
    source's observed terms, each of its cells gets one row with a null `term_id` that holds its
    probability for any unseen term.
    """
    observed = probs.withColumn("block", F.pmod(F.xxhash64("term_id"), "n_blocks"))
    unseen = groups.withColumns(
        {
            "p": share("0", "total"),
            "block": F.expr("explode(sequence(0, n_blocks - 1))"),
        }
    )
    replicated = skew.union_by_name(observed, unseen).selectExpr(
        "*", "explode(sequence(0, last_tile)) AS other"
    )
    cells = replicated.selectExpr(
        *(*GROUP_KEY, "block", "term_id", "p", "tile", "n_terms"),
        "least(tile, other) AS low",
        "greatest(tile, other) AS high",
    )
    tasks.ship_package(probs.sparkSession)
    partial_sums = cells.groupBy("lang", "block", "low", "high").applyInArrow(
        _compute_cell_divergences,
        "lang string, source string, item string, value bigint",
    )
    pairs = partial_sums.groupBy(*GROUP_KEY, "item").agg(F.sum("value").alias("value"))
    symmetric_pairs = "stack(2, source, item, item, source) AS (source, item)"
    return pairs.selectExpr("lang", symmetric_pairs, "value")


def _compute_cell_divergences(key: tuple, cell: pa.Table) -> pa.Table:
    """Compute one block's contribution to the divergence of each source pair.

    Block 0 adds a baseline that treats every term of the language as unseen in both sources. Each
    block then corrects that baseline for the terms it contains.
    """
    lang, block, low, high = (value.as_py() for value in key)
    is_observed = cell["term_id"].is_valid()
    observed = cell.filter(is_observed)
    unseen = cell.filter(cell["term_id"].is_null())
    unseen = unseen.sort_by("source")
    sources = unseen["source"]
    tiles = unseen["tile"].to_numpy()
    unseen_probs = unseen["p"].to_numpy()
    term_ids, columns = np.unique(observed["term_id"].to_numpy(), return_inverse=True)
    probs = np.repeat(unseen_probs[:, None], len(term_ids), axis=1)
    probs[pc.index_in(observed["source"], sources).to_numpy(), columns] = observed[
        "p"
    ].to_numpy()

    n_baseline_terms = (cell["n_terms"][0].as_py() if block == 0 else 0) - len(term_ids)
    left, right = np.nonzero(np.triu(np.outer(tiles == low, tiles == high), 1))
    values = n_baseline_terms * _triangular_discrimination(
        unseen_probs[left], unseen_probs[right]
    )
    for i in np.unique(left):
        mask = left == i
        values[mask] += _triangular_discrimination(probs[i], probs[right[mask]]).sum(
            axis=1
        )
    columns = [
        pa.array([lang] * len(left), pa.string()),
        sources.take(left),
        sources.take(right),
    ]
    return pa.table([*columns, values], ["lang", "source", "item", "value"])


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(GROUP_KEY).orderBy(F.desc("value"), "item")
    )
    return items.select(
        *GROUP_KEY, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )

"""Mix sources to target weights, in blocks of equal size that are apportioned by Sainte-Laguë.

The documents of a source lie end to end in a seeded order, and that stream is cut into blocks of
`block_words`. Blocks are the seats of an election between the sources. A source with `q` seats
gives its first `q` blocks, starting over when it runs out, so no document is repeated before all
have been used. Seats fill the shards in the order in which they are won, so all shards are equally
large and each has a whole number of every source's blocks.

Blocks are never listed: a document's share follows from its place in the stream. That place comes
from sums over cells of the seeded order, so a dominant source is spread over many tasks. The plan
has one row per source, and only that table is ever sorted in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecourier.llm import tables
from lakecourier.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    inclusive_range,
    quote_identifier,
    text_or_empty,
    total,
)

# The seeded order of each source is cut into two to the power of this many cells.
CELL_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """A mix of `share` times the words of the corpus, in which no word is used over `max_epochs`
    times. Blocks are made smaller than `block_words` if some target would span fewer than
    `min_blocks` of them."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 32
    n_shards: int = 16
    seed: int = 0
    min_blocks: int = 10


def mix_sources(
    docs: DataFrame, weight: Column, mix: MixConfig = MixConfig(), output: str = "mix"
) -> DataFrame:
    """Add `struct<size, source_size, target, taken, pieces>` to every row of `docs`.

    `docs` has `doc_id`, `source` and `text`. `weight` is computed once per source, from the columns
    `source`, `source_size` and `source_rank`, which counts from 0 by code point with null last. A
    null or negative weight is 0. Targets follow the weights, but stop at `max_epochs` times a
    source's size, and the excess is shared again.

    `pieces` are the stretches of a document that the mix takes, as `struct<shard, epoch,
    first_word, n_words>`, and `taken` is their sum. A null text has size 0 and no pieces, and a
    null source is one like any other. Repeated rows are separate documents. The result does not
    depend on how the input is ordered or partitioned. A text of any length counts whole and may be
    cut between shards, and an empty table gives no rows.
    """
    # Under numbered names the input's columns clash with nothing, and unused ones are pruned.
    numbered = {f"_{i}": name for i, name in enumerate(docs.columns) if name != output}
    order = F.xxhash64("doc_id", F.lit(mix.seed))
    rows = docs.select(
        *(
            F.col(quote_identifier(name)).alias(number)
            for number, name in numbered.items()
        ),
        _source_key(F.col("source")).alias("key"),
        F.shiftrightunsigned(order, 64 - CELL_BITS).alias("cell"),
        order.alias("order"),
        F.xxhash64("text").alias("tie_break"),
        count_matches(text_or_empty("text"), WORD_PATTERN).alias("size"),
    )
    cells = tables.save(
        rows.groupBy("key", "cell").agg(F.sum("size").alias("cell_size"))
    )
    sizes = cells.groupBy("key").agg(F.sum("cell_size").alias("source_size"))
    source = F.when(F.col("key").startswith("="), F.substr("key", F.lit(2)))
    plan = plan_mix(sizes.select(source.alias("source"), "source_size"), weight, mix)
    in_source = Window.partitionBy("key").orderBy("cell")
    cells = cells.withColumn(
        "cell_start", F.sum("cell_size").over(in_source) - F.col("cell_size")
    )
    cells = tables.save(
        cells.join(plan.withColumn("key", _source_key(F.col("source"))), "key")
    )
    in_cell = Window.partitionBy("key", "cell").orderBy("order", "tie_break")
    before = F.sum("size").over(
        in_cell.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    placed = rows.join(cells, ["key", "cell"]).withColumn(
        "start", F.col("cell_start") + before
    )
    placed = placed.withColumn("pieces", _pieces(mix))
    taken = total(F.col("pieces.n_words")).alias("taken")
    result = F.struct("size", "source_size", "target", taken, "pieces")
    others = (F.col(number).alias(name) for number, name in numbered.items())
    return placed.select(*others, result.alias(output))


def plan_mix(
    sizes: DataFrame, weight: Column, mix: MixConfig = MixConfig()
) -> DataFrame:
    """From `source, source_size`, each source's `target` in words and its `n_blocks`.

    Those have `block_words` each, and `bounds` lists how many come before each shard, and in all.
    """
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = sizes.select("source", "source_size", rank.alias("source_rank"))
    sources = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    smallest = F.min(F.nullif("target", F.lit(0.0))).over(Window.partitionBy())
    fitting = F.floor(F.try_divide(smallest, F.lit(mix.min_blocks)))
    block_words = F.greatest(F.least(fitting, F.lit(mix.block_words)), F.lit(1))
    return _apportion_blocks(
        _compute_capped_targets(sources, mix).withColumn("block_words", block_words),
        mix,
    )


def compute_shard_quotas(plan: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """`source, shard, n_blocks`: how many blocks of each source every shard holds."""
    quota = F.expr("bounds[shard + 1] - bounds[shard]")
    shards = F.explode(F.sequence(F.lit(0), F.lit(mix.n_shards - 1))).alias("shard")
    return plan.select("*", shards).select("source", "shard", quota.alias("n_blocks"))


def extract_mixed_texts(mixed: DataFrame, column: str = "mix") -> DataFrame:
    """The mix itself: `doc_id, source, shard, epoch, first_word, n_words, text` for every piece.

    A piece keeps the white space after its words, so a document's pieces add up to its text.
    """
    size = F.col(column)["size"].alias("size")
    pieces = F.col(column)["pieces"]
    rows = mixed.select("doc_id", "source", "text", size, F.inline(pieces))
    words = F.regexp_extract_all(
        "text", F.lit(rf"[\x20\x09-\x0D]*+{WORD_PATTERN}[\x20\x09-\x0D]*+"), 0
    )
    part = F.slice(
        words, (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")
    )
    is_whole = F.col("n_words") == F.col("size")
    text = F.when(is_whole, F.col("text")).otherwise(F.array_join(part, ""))
    return rows.select(
        "doc_id",
        "source",
        "shard",
        "epoch",
        "first_word",
        "n_words",
        text.alias("text"),
    )


def _source_key(source: Column) -> Column:
    """A key that is never null, so that joins and windows can share one shuffle."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("(null)"))


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend.cast("long"), F.lit(divisor).cast("long"))


def _compute_capped_targets(sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Fill the sources in the order in which they reach their caps.

    If all sources before one were capped, the rest would get so many words per unit of weight.
    That level rises while it is true, and falls from then on, so its maximum is the real one.
    """
    weight = F.col("weight")
    cap = F.when(weight > 0, mix.max_epochs * F.col("source_size")).otherwise(0)
    filling = Window.orderBy(F.try_divide(cap, weight), "source_rank")
    emptying = Window.orderBy(F.try_divide(cap, weight).desc(), F.desc("source_rank"))
    budget = mix.share * F.sum("source_size").over(Window.partitionBy())
    left = budget - (F.sum(cap).over(filling) - cap)
    levels = sources.withColumn(
        "level", F.try_divide(left, F.sum(weight).over(emptying))
    )
    level = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0))
    return levels.withColumn(
        "target", F.least(cap.cast("double"), weight * level)
    ).drop("level")


def _apportion_blocks(sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Give the blocks to the highest quotients `target / (2 * seats + 1)`, ties by source.

    There is one election for the seats up to the end of each shard. A larger house takes no seat
    from anyone, so the differences are the shards' quotas. Most of a source's seats are certain,
    and only the few around its exact share are listed and compete.
    """
    house = Window.partitionBy("shard")
    shard = F.col("shard")
    all_words = F.sum("target").over(house)
    n_seats = _div(
        F.round(all_words / F.col("block_words")).cast("long") * shard, mix.n_shards
    )
    share = F.coalesce(F.try_divide("target", all_words), F.lit(0.0))
    exact = share * n_seats
    margin = share * F.count("*").over(house) + 1
    capacity = F.ceil(mix.max_epochs * F.col("source_size") / F.col("block_words"))
    elections = sources.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(mix.n_shards)))
    )
    bounded = elections.withColumns(
        {
            "n_seats": n_seats,
            "certain": F.greatest(F.floor(exact - margin), F.lit(0)),
            "most": F.least(
                F.ceil(exact + margin), F.when(exact > 0, capacity).otherwise(0)
            ),
        }
    ).withColumn("n_open", F.col("n_seats") - F.sum("certain").over(house))
    seat = F.explode_outer(inclusive_range(F.col("certain"), F.col("most") - 1)).alias(
        "seat"
    )
    quotient = F.col("target") / (2 * F.col("seat") + 1)
    place = F.row_number().over(
        house.orderBy(quotient.desc_nulls_last(), "source_rank")
    )
    source = ["source", "source_size", "weight", "target", "block_words"]
    return (
        bounded.select("*", seat)
        .withColumn("is_won", F.col("seat").isNotNull() & (place <= F.col("n_open")))
        .groupBy(*source, "shard")
        .agg((F.first("certain") + F.count_if("is_won")).alias("seats"))
        .groupBy(source)
        .agg(
            F.max("seats").alias("n_blocks"),
            F.expr("sort_array(collect_list(seats)) AS bounds"),
        )
    )


def _pieces(mix: MixConfig) -> Column:
    """Where a document's copies fall into the taken part of its source's stream, shard by shard."""
    size = F.col("size")
    source_size = F.col("source_size")
    n_blocks = F.col("n_blocks")
    bounds = F.col("bounds")
    block_words = F.col("block_words")

    def shard_of(word: Column) -> Column:
        return (
            F.size(F.filter(bounds, lambda n_before: n_before * block_words <= word))
            - 1
        )

    def shard_start(shard: Column) -> Column:
        return bounds[shard] * block_words

    def of_copy(epoch: int) -> Column:
        first = epoch * source_size + F.col("start")
        end = F.least(first + size, n_blocks * block_words)

        def piece(shard: Column) -> Column:
            start = F.greatest(first, shard_start(shard))
            return F.struct(
                shard.cast("int").alias("shard"),
                F.lit(epoch).alias("epoch"),
                (start - first).alias("first_word"),
                (F.least(end, shard_start(shard + 1)) - start).alias("n_words"),
            )

        shards = F.when(end > first, F.sequence(shard_of(first), shard_of(end - 1)))
        return F.transform(F.coalesce(shards, F.array()), piece)

    copies = map(of_copy, range(mix.max_epochs))
    return F.filter(F.concat(*copies), lambda piece: piece["n_words"] > 0)

"""Randomly assign blocks from multiple sources to shards, using only block counts.

Each tree node covers a range of shards and holds a range of block numbers per source. It assigns a
multivariate hypergeometric sample of those blocks to its left child and the rest to its right. Leaf
counts are distributed as if all blocks had been shuffled and split into equal-sized shards, but no
step handles more than one count per source.

Each node is a single row, so the number of sources per tree is capped. Slots are numbered
round-robin across the shards, and each tree fills the next contiguous range of slots.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.expressions import let
from tallyhouse.operators.running_totals import with_running_totals
from tallyhouse.sources.scratch import materialize

_SOURCES_PER_TREE = 256

# By Hoeffding's bound, for n draws less than 1e-21 of the probability mass lies further than this
# times sqrt(n) from the mean, which is far below the resolution of a 53-bit random number.
_TAIL_CUTOFF = 5

# Number of tree levels a task expands before the nodes are repartitioned.
_LEVELS_PER_STAGE = 8

# Multiplying by this prime permutes the integers modulo any smaller number.
_PRIME = 2**61 - 1


def assign_blocks_to_shards(
    quotas: DataFrame,
    num_shards: int,
    seed: int,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Return one row with ``source_number``, ``block`` and ``shard`` per block of each source.

    ``quotas`` holds the number of ``blocks`` per ``source_number``. Each block is assigned exactly
    once, and shard sizes differ by at most one block. ``store`` materializes the tree roots.
    """
    nodes = _build_root_nodes(quotas, num_shards, store)
    children = inline(_split_node(num_shards, seed))
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select("places", children)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("places", "shard")
    block_numbers = sequence("first", col("first") + col("count") - 1)
    offset = pmod(xxhash64(lit(seed), "source_number"), "blocks")
    block = pmod(col("number").cast("decimal(18)") * _PRIME + offset, "blocks").cast(
        "long"
    )
    return (
        nodes.select("shard", inline("shares"))
        .select("*", explode(block_numbers).alias("number"))
        .select("source_number", block.alias("block"), "shard")
    )


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the success count in ``draws`` draws without replacement.

    Of the ``population`` items, ``successes`` count as a success. Uses the Gumbel-max trick: one
    pass over the possible counts updates their log probability and picks the count that maximizes
    it plus Gumbel noise. The noise is derived from a hash of ``seed`` and the count.
    """

    def make_state(log_odds: Column, score: Column, count: Column) -> Column:
        best = struct(score.alias("score"), count.alias("count"))
        return struct(log_odds.alias("log_odds"), best.alias("best"))

    def update_state(acc: Column, count: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, count), 12) + 0.5) / 2.0**52
        score = acc["log_odds"] - log(-log(uniform))
        numerator = (successes - count).cast("double") * (draws - count)
        denominator = (count + 1).cast("double") * (
            population - successes - draws + count + 1
        )
        candidate = make_state(
            acc["log_odds"] + log(numerator / denominator), score, count
        )
        return candidate.withField("best", greatest(acc["best"], candidate["best"]))

    mean = draws * (successes / greatest(population, lit(1)))
    max_deviation = _TAIL_CUTOFF * sqrt(least(successes, draws))
    counts = sequence(
        greatest(lit(0), draws + successes - population, floor(mean - max_deviation)),
        least(successes, draws, ceil(mean + max_deviation)),
    )
    initial = make_state(lit(0.0), lit(float("-inf")), lit(0).cast("long"))
    return aggregate(counts, initial, update_state, lambda acc: acc["best"]["count"])


def _build_root_nodes(
    quotas: DataFrame, num_shards: int, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build each tree's root: all shards, its sources' blocks and their slot range (``places``)."""
    blocks = col("blocks").cast("long")
    zero = lit(0).cast("long")
    full_share = struct(
        "source_number",
        blocks.alias("blocks"),
        zero.alias("first"),
        blocks.alias("count"),
    )
    trees = (
        quotas.filter("blocks > 0")
        .groupBy(expr(f"source_number DIV {_SOURCES_PER_TREE}").alias("tree"))
        .agg(
            sort_array(collect_list(full_share)).alias("shares"),
            F.sum(blocks).alias("blocks"),
        )
    )
    return with_running_totals(trees, [], [col("tree")], ["blocks"], store).select(
        expr(
            "struct(running_blocks - blocks AS start, running_blocks AS end) AS places"
        ),
        zero.alias("shard"),
        lit(num_shards).cast("long").alias("width"),
        "shares",
    )


def _split_node(num_shards: int, seed: int) -> Column:
    """Return the non-empty children of each row's node. A leaf returns itself as its only child."""
    shard = col("shard")
    width = col("width")
    shares = col("shares")
    left_width = shiftright(width, 1)

    def make_node(
        first_shard: Column, shard_count: Column, node_shares: Column
    ) -> Column:
        return struct(
            first_shard.alias("shard"),
            shard_count.alias("width"),
            F.filter(node_shares, lambda share: share["count"] > 0).alias("shares"),
        )

    def take_blocks(share: Column, count: Column) -> Column:
        return share.withField("count", count)

    def skip_blocks(share: Column, count: Column) -> Column:
        return take_blocks(
            share.withField("first", share["first"] + count), share["count"] - count
        )

    def build_children(counts: Column) -> Column:
        children = array(
            make_node(shard, left_width, zip_with(shares, counts, take_blocks)),
            make_node(
                shard + left_width,
                width - left_width,
                zip_with(shares, counts, skip_blocks),
            ),
        )
        return F.filter(children, lambda child: size(child["shares"]) > 0)

    def count_left_slots(end_slot: Column) -> Column:
        rounds = call_function("div", end_slot, lit(num_shards))
        return rounds * left_width + least(
            greatest(end_slot % num_shards - shard, lit(0)), left_width
        )

    draws = count_left_slots(col("places.end")) - count_left_slots(col("places.start"))
    node_seed = xxhash64(lit(seed), "places.start", shard, width)
    return let(
        _sample_multivariate_hypergeometric(shares["count"], draws, node_seed),
        build_children,
    )


def _sample_multivariate_hypergeometric(
    counts: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number drawn from each of ``counts`` in turn, conditional on the earlier ones."""

    def make_state(population: Column, draws_left: Column, samples: Column) -> Column:
        return struct(
            population.alias("left"), draws_left.alias("wanted"), samples.alias("taken")
        )

    def sample_category(state: Column, count: Column) -> Column:
        population = state["left"]
        draws_left = state["wanted"]
        samples = state["taken"]
        return let(
            sample_hypergeometric(
                population, count, draws_left, xxhash64(seed, size(samples))
            ),
            lambda k: make_state(
                population - count, draws_left - k, array_append(samples, k)
            ),
        )

    initial = make_state(_array_sum(counts), draws, array().cast("array<long>"))
    return aggregate(counts, initial, sample_category, lambda state: state["taken"])


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, x: acc + x)

"""Mixing sources to target weights, into shuffled shards of equal size.

Each source is read as a stream: its documents in a random order, pass after pass, until its target
is reached. The stream is cut into blocks, a splitting tree deals the blocks to the shards, and
each shard is shuffled on its own. The plan is made on sizes alone; texts move only at the end.

Everything is built-in functions, and every random choice is a hash of the seed and the data.
Neither the documents of a source nor the table of sources pass through one task.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.documents import ROW_KEY, WORD_PATTERN, with_row_key
from tallyhouse.llm.splitting_tree import assign_blocks_to_shards
from tallyhouse.operators.joins import lookup_join, sized_join
from tallyhouse.operators.running_totals import with_running_totals
from tallyhouse.operators.skew import shuffle_partitions
from tallyhouse.sources.scratch import Scratch, materialize

_PLACEMENT_COLUMNS = ("shard", "position", "epoch")

# Sums of decimals do not depend on how the sources are spread over the tasks.
_WEIGHT_TYPE = "decimal(33,18)"


@dataclass(frozen=True)
class MixPlan:
    """A planned mix of ``docs``: their sizes, the sources' targets, and where each copy goes."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    copies: DataFrame
    shards: int

    def usage(self) -> DataFrame:
        """For every input row: how many words the mix takes of it, and into which shards.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target`` (of its source),
        ``taken`` (repeats counted), ``source`` and ``shards``.
        """
        placed = self.copies.groupBy("row_id").agg(
            sort_array(collect_list("shard")).alias("shards")
        )
        rows = lookup_join(self.sizes, self.sources, ["source"])
        shards = coalesce("shards", array())
        return sized_join(rows, placed, ["row_id"], "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * size(shards)).alias("taken"),
            "source",
            shards.alias("shards"),
        )

    def rows(self) -> DataFrame:
        """The mix itself: one row per copy taken, each shard in one partition and in its order.

        It has the input's columns and ``shard``, ``position`` (in the shard) and ``epoch`` (which
        pass over the source), all from 0. Input columns with these three names give way.
        """
        # Structs are equal despite nulls, so the join finds the texts where grouping left them.
        key = struct(*ROW_KEY).cast("struct<doc_id: long, variant: long>").alias("key")
        distinct = (
            _with_full_row_key(self.docs).groupBy(key).agg(first("row").alias("row"))
        )
        shuffled = Window.partitionBy("shard").orderBy("lot")
        # Dealing the shards in turn gives every task as many; a hash would not.
        tasks = min(self.shards, shuffle_partitions(self.docs))
        placed = (
            self.copies.select(key, "shard", "epoch", "lot")
            .join(distinct.hint("merge"), "key")
            .repartitionById(tasks, "shard")
            .withColumn("position", row_number().over(shuffled).cast("long") - 1)
            .withColumn("row", col("row").dropFields(*_PLACEMENT_COLUMNS))
        )
        return placed.select("row.*", *_PLACEMENT_COLUMNS)


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """The weight of each source by its name."""
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(default))


def cyclic_weights(*weights: float) -> Column:
    """These weights over and over, for the sources by code point with the null source last."""
    return lit(list(weights))[col("source_number") % len(weights)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 4096,
    shard_blocks: int = 512,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the words of ``docs``, shared by the ``weight`` of a source.

    No target exceeds ``max_epochs`` times its source's size; the excess is shared again by
    weight, and what no source can supply is left out. Documents are taken whole, at most
    ``max_epochs`` times, so a source misses its target by at most half of its longest document.
    A shard holds up to ``shard_blocks`` blocks of about ``block_words`` words.

    There may be any number of sources, and null is one of them. Weights must be below 10**15, and
    one that is null or negative is 0. A null or blank text has size 0 and is not taken. Repeated
    rows and rows with null ids each count on their own. No rows give an empty mix. The same rows
    and seed give the same mix however they are partitioned.
    """
    if volume < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "volume must not be negative, and epochs, blocks and shards need a size"
        )
    sizes = materialize(
        _with_full_row_key(docs).select(
            *ROW_KEY,
            monotonically_increasing_id().alias("row_id"),
            col("row.source").cast("string").alias("source"),
            regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size"),
        )
    )
    sources = _compute_source_targets(sizes, weight, volume, max_epochs)
    quotas = sources.select(
        "source_number", ceil(col("target") / block_words).alias("blocks")
    )
    shards = math.ceil((quotas.agg(F.sum("blocks")).first()[0] or 1) / shard_blocks)
    with Scratch() as scratch:
        dealt = scratch.store(
            assign_blocks_to_shards(quotas, shards, seed, scratch.store)
        )
        streams = _build_source_streams(sizes, sources, max_epochs, seed, scratch)
        blocks = streams.withColumn("block", expr(f"offset DIV {block_words}"))
        copies = sized_join(blocks, dealt, ["source_number", "block"]).select(
            *ROW_KEY,
            "row_id",
            "epoch",
            col("shard").cast("int"),
            xxhash64(lit(seed), "source_number", "offset").alias("lot"),
        )
        return MixPlan(docs, sizes, sources, materialize(copies), shards)


def _with_full_row_key(docs: DataFrame) -> DataFrame:
    """Like :func:`keyed`, but only rows that agree in every column share a key."""
    return with_row_key(docs).withColumn(
        "variant", xxhash64("variant", "row.source", col("row").cast("string"))
    )


def _compute_source_targets(
    sizes: DataFrame, weight: Column, volume: float, max_epochs: int
) -> DataFrame:
    """``source_number``, ``source_size`` and ``target`` of each ``source``.

    Sources reach their cap in the order of cap per weight. Supposing that all before some source
    are capped gives a number of words per weight for the rest; the greatest of these is right.
    """
    cap = col("source_size").cast("double") * max_epochs
    by_room = [try_divide(cap, "weight").asc_nulls_last(), col("source_number")]
    capped_words = max_epochs * expr("running_source_size - source_size")
    words_left = volume * col("overall_source_size") - capped_words
    rate = try_divide(
        words_left, expr("double(overall_weight - running_weight + weight)")
    )
    with Scratch() as scratch:
        sources = _number_sources(sizes, scratch)
        weighted = sources.withColumn(
            "weight", greatest(weight.cast(_WEIGHT_TYPE), lit(0))
        )
        sums = with_running_totals(
            weighted, [], by_room, ["source_size", "weight"], scratch.store
        )
        greatest_rate = sums.filter("weight > 0").agg(F.max(rate)).first()[0] or 0.0
        target = least(cap, col("weight") * greatest_rate).alias("target")
        return materialize(
            sums.select("source", "source_number", "source_size", target)
        )


def _number_sources(sizes: DataFrame, scratch: Scratch) -> DataFrame:
    """``source_size`` and ``source_number`` of each ``source``: from 0 by code point, null last."""
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), lit(1).alias("rows")
    )
    by_name = [col("source").asc_nulls_last()]
    counted = with_running_totals(totals, [], by_name, ["rows"], scratch.store)
    return counted.selectExpr(
        "source", "source_size", "running_rows - 1 AS source_number"
    )


def _build_source_streams(
    sizes: DataFrame, sources: DataFrame, max_epochs: int, seed: int, scratch: Scratch
) -> DataFrame:
    """Every copy whose middle lies before its source's target, with its ``offset`` in words."""
    order = [xxhash64(lit(seed), *ROW_KEY), col("row_id")]
    summed = with_running_totals(
        sizes.filter("size > 0"), ["source"], order, ["size"], scratch.store
    )
    return (
        lookup_join(summed, sources, ["source"])
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("offset", expr("epoch * source_size + running_size - size"))
        .filter("offset + size / 2 < target")
    )

"""Distributed top-k and ranking that never sort a whole group in one task.

A window partitioned by year would send a sixth of the history to a single task. Instead, values
are split into range buckets of about equal size, and hot values are salted into blocks. Each task
ranks one such partition and needs only counts from the others.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    dense_rank,
    desc,
    explode,
    first,
    lit,
    pmod,
    rank,
    row_number,
    sequence,
    struct,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.running_totals import with_running_totals
from tallyhouse.operators.sketches import quantile_boundaries
from tallyhouse.operators.skew import row_position_hash, shuffle_partitions
from tallyhouse.sources.scratch import Scratch, materialize

# Duplicate rows are numbered in blocks of this size, which are distributed across tasks.
COPIES_PER_BLOCK = 10_000

_BUCKETS_PER_PARTITION = 2


def deterministic_order(*leading_cols: Column, then_by: Sequence[str]) -> list[Column]:
    """Build a sort order without ties: ``leading_cols``, then ``then_by`` ascending, nulls last."""
    return [*leading_cols, *(asc_nulls_last(name) for name in then_by)]


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], value: str, places: int, name: str
) -> DataFrame:
    """Return the aggregated rows ranked in the top ``places`` per group, with the rank as ``name``.

    Each group is hashed into buckets, so ties are spread across tasks even in a period with no
    sales. Spark prunes each bucket to its top rows before the shuffle, and their counts give the
    global ranks. For unaggregated records, where duplicates share a bucket, use :func:`top_ranked`.
    """
    num_buckets = shuffle_partitions(rows)
    bucket_window = Window.partitionBy(*group_cols, "_lane").orderBy(desc(value))
    candidates = (
        rows.withColumn("_lane", pmod(F.hash(*rows.columns), lit(num_buckets)))
        .withColumn("_lane_rank", rank().over(bucket_window))
        .filter(col("_lane_rank") <= places)
        .withColumn("_level", struct(*group_cols, value))
    )
    top_values = _top_ranked_values(candidates, group_cols, value, places).select(
        struct(*group_cols, value).alias("_level"),
        explode(sequence(lit(0), lit(num_buckets - 1))).alias("_lane"),
        col("rank").cast("int").alias(name),
    )
    return candidates.join(top_values.hint("merge"), ["_level", "_lane"]).select(
        *rows.columns, name
    )


def with_ranks(rows: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Add ``rank``, ``dense_rank`` and ``row_number`` by descending ``value`` within each group.

    ``group_cols`` and the numeric ``value`` must not be null. Two column-pruned passes compute the
    partition boundaries and counts. The full rows are shuffled once, evenly, regardless of ties.
    Input not read directly from Parquet is materialized first, so all passes see the same partitions.

    The order of row numbers within a tie may differ between calls. Within one call it is based on
    each row's position in its file, so a retried task assigns the same numbers.
    """
    if row_position_hash(rows) is None:
        rows = materialize(rows)
    bucketed = _with_range_buckets(
        rows.withColumn("_position", row_position_hash(rows)), value
    )
    partition_cols = [*group_cols, "_band", "_tie", "_block"]
    partition_window = Window.partitionBy(*partition_cols).orderBy(desc(value))
    # Put the most specific ordering first, so all three window functions share one sort.
    local_ranks = {
        "row_number": row_number().over(
            partition_window.orderBy(desc(value), "_position")
        ),
        "rank": rank().over(partition_window),
        "dense_rank": dense_rank().over(partition_window),
    }
    global_ranks = {
        "rank": F.expr("rank + _greater_rows"),
        "dense_rank": F.expr("dense_rank + _greater_values"),
        "row_number": F.expr("row_number + _earlier_rows"),
    }
    # The join reuses the window's partitioning and sort order.
    return (
        bucketed.withColumns(local_ranks)
        .join(_rank_offsets(bucketed, group_cols, value), partition_cols)
        .withColumns(global_ranks)
        .select(*rows.columns, *global_ranks)
    )


def top_ranked(
    rows: DataFrame, group_cols: Sequence[str], value: str, places: int
) -> DataFrame:
    """Return the rows of :func:`with_ranks` whose ``rank`` is at most ``places``.

    The qualifying values are computed from counts, so only the matching rows are shuffled.
    Tied rows are ordered by all columns and numbered with range-partitioned running counts,
    so numbering is deterministic and parallel for a tie of any size.
    """
    with Scratch() as scratch:
        top_values = scratch.store(_top_ranked_values(rows, group_cols, value, places))
        deduplicated = (
            lookup_join(rows, top_values, [*group_cols, value])
            .groupBy(*rows.columns, "rank", "dense_rank")
            .agg(F.count("*").alias("_copies"))
        )
        order_cols = deterministic_order(desc(value), then_by=rows.columns)
        running_counts = with_running_totals(
            deduplicated, group_cols, order_cols, ["_copies"]
        )
    block_starts = (
        f"sequence(running__copies - _copies + 1, running__copies, {COPIES_PER_BLOCK})"
    )
    row_numbers = (
        f"sequence(_first, least(running__copies, _first + {COPIES_PER_BLOCK - 1}))"
    )
    return (
        running_counts.withColumn("_first", explode(F.expr(block_starts)))
        .repartition("_first")
        .withColumn("row_number", explode(F.expr(row_numbers)))
        .select(*rows.columns, "rank", col("dense_rank").cast("long"), "row_number")
    )


def _top_ranked_values(
    rows: DataFrame, group_cols: Sequence[str], value: str, places: int
) -> DataFrame:
    """Return the values ranked in the top ``places`` per group, with ``rank`` and ``dense_rank``.

    Spark applies the first limit in every task, so each shuffles at most ``places`` rows per group.
    """
    group_window = Window.partitionBy(*group_cols).orderBy(desc(value))
    return (
        rows.groupBy(*group_cols, value)
        .agg(F.count("*").alias("_rows"))
        .withColumn("dense_rank", row_number().over(group_window))
        .filter(f"dense_rank <= {places}")
        .withColumn("rank", F.sum("_rows").over(group_window) - col("_rows") + 1)
        .filter(f"rank <= {places}")
    )


def _with_range_buckets(rows: DataFrame, value: str) -> DataFrame:
    """Add the range bucket (``_band``), plus the value (``_tie``) and salt (``_block``) if hot.

    Buckets start at approximate quantiles, which affect load balancing but not the ranks. A hot
    value is one that spans several quantiles; it gets its own bucket, with one block per quantile.
    """
    quantile_counts = Counter(
        quantile_boundaries(
            rows, value, _BUCKETS_PER_PARTITION * shuffle_partitions(rows)
        )
    )
    tie_upper_bounds = (
        math.nextafter(boundary, math.inf)
        for boundary, count in quantile_counts.items()
        if count > 1
    )
    lower_bounds = sorted({-math.inf, 0.0, *quantile_counts, *tie_upper_bounds})
    num_blocks = f"array({', '.join(str(quantile_counts[bound] or 1) for bound in lower_bounds)})[int(_band)]"
    bucketizer = Bucketizer(
        splits=[*lower_bounds, math.inf], inputCol=value, outputCol="_band"
    )
    partition_exprs = {
        "_band": "int(_band)",
        # Bucketizer compares doubles, and two distinct large amounts can round to the same double.
        "_tie": f"CASE WHEN {num_blocks} > 1 THEN `{value}` END",
        "_block": f"CASE WHEN {num_blocks} > 1 THEN pmod(_position, {num_blocks}) END",
    }
    # Non-nullable join keys avoid inferred null checks, which would re-evaluate every expression.
    keys = {
        name: F.expr(f"coalesce({expr}, 0)") for name, expr in partition_exprs.items()
    }
    return bucketizer.transform(rows).withColumns(keys)


def _rank_offsets(
    bucketed: DataFrame, group_cols: Sequence[str], value: str
) -> DataFrame:
    """Count the higher-ranked rows and distinct values, and all preceding rows, per partition."""
    group_window = Window.partitionBy(*group_cols).orderBy(
        desc("_band"), desc("_tie"), "_block"
    )
    tie_window = Window.partitionBy(*group_cols, "_band", "_tie").orderBy("_block")
    preceding_rows = F.sum("_rows").over(group_window) - col("_rows")
    return (
        bucketed.groupBy(*group_cols, "_band", "_tie", "_block")
        .agg(F.count("*").alias("_rows"), count_distinct(value).alias("_values"))
        .withColumn("_earlier_rows", preceding_rows)
        .withColumn("_greater_rows", first("_earlier_rows").over(tie_window))
        .withColumn(
            "_new_values", F.expr("if(_greater_rows = _earlier_rows, _values, 0)")
        )
        .withColumn(
            "_greater_values", F.sum("_new_values").over(group_window) - col("_values")
        )
        .drop("_rows", "_values", "_new_values")
    )

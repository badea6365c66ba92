"""Running totals over groups of any size.

An ordered window sends each whole group to one task. Instead, the rows are range-partitioned
by sort order, so that each task sums one range and needs only subtotals from the others.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    lit,
    spark_partition_id,
    struct,
)

from tallyhouse.sources.scratch import materialize

_RANGE = "_range"


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    value_cols: Sequence[str],
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add ``running_<value>`` (cumulative sum) and ``overall_<value>`` (group total) columns.

    ``order_cols`` must have no ties within a group. ``rows`` is eagerly materialized with
    ``materialize_fn``, because both sides of the join must see the same range boundaries.
    """
    partitioned = materialize_fn(
        rows.repartitionByRange(*group_cols, *order_cols).withColumn(
            _RANGE, spark_partition_id()
        )
    )
    partition_cols = [*group_cols, _RANGE]
    partition_window = Window.partitionBy(*partition_cols)
    running_window = partition_window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {}
    for value in value_cols:
        offset = coalesce(f"_before_{value}", lit(0))
        totals[f"running_{value}"] = offset + F.sum(value).over(running_window)
        totals[f"overall_{value}"] = coalesce(
            f"_whole_{value}", F.sum(value).over(partition_window)
        )
    join_condition = expr(
        " AND ".join(f"`{name}` <=> `_part`.`{name}`" for name in partition_cols)
    )
    # Only a range's first and last groups can span ranges, so at most two rows each are broadcast.
    offsets = broadcast(_range_offsets_and_totals(partitioned, group_cols, value_cols))
    return (
        partitioned.join(offsets, join_condition, "left")
        .withColumns(totals)
        .select(*rows.columns, *totals)
    )


def _range_offsets_and_totals(
    partitioned: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute per-range offsets and group totals for the groups that span multiple ranges."""
    group_window = Window.partitionBy(*group_cols).orderBy(_RANGE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned.groupBy(*group_cols, _RANGE).agg(
        *(F.sum(value).alias(value) for value in value_cols)
    )
    return subtotals.select(
        struct(*group_cols, _RANGE).alias("_part"),
        count("*").over(unbounded_window).alias("_parts"),
        *(
            F.sum(value).over(preceding_window).alias(f"_before_{value}")
            for value in value_cols
        ),
        *(
            F.sum(value).over(unbounded_window).alias(f"_whole_{value}")
            for value in value_cols
        ),
    ).filter("_parts > 1")

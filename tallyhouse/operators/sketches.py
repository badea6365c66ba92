"""Mergeable, bounded-size sketches for aggregates that need a full shuffle to compute exactly."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, spark_partition_id

# Large sketches are pre-merged in this many buckets, so no task receives one per input split.
MERGE_BUCKETS = 512

_MAX_QUANTILE_SKETCH_SIZE = 65_535


def merge_bucket() -> Column:
    """Return the bucket (``lane``) in which the sketch of a row's input split is pre-merged."""
    return (spark_partition_id() % MERGE_BUCKETS).alias("lane")


def quantile_boundaries(df: DataFrame, value_col: str, num_ranges: int) -> list[float]:
    """Return the ascending lower bounds of roughly equal-sized ranges, or [] for empty input."""
    sketch_size = min(max(8 * num_ranges, 200), _MAX_QUANTILE_SKETCH_SIZE)
    probabilities = ", ".join(f"{index / num_ranges}D" for index in range(num_ranges))
    partial_sketches = (
        df.select(col(value_col).cast("double").alias("value"), merge_bucket())
        .groupBy("lane")
        .agg(expr(f"kll_sketch_agg_double(value, {sketch_size}) AS sketch"))
    )
    quantiles = f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch), array({probabilities}))"
    return partial_sketches.selectExpr(
        f"if(count(*) > 0, {quantiles}, array())"
    ).collect()[0][0]


def frequent_values(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    min_share: float,
    error: float,
) -> DataFrame:
    """Return the non-null values making up at least ``min_share`` of their group's records.

    There are no false negatives, and no value below ``min_share - error`` is returned.
    ``estimated_records`` is accurate to within ``error * total_records``. Memory use depends only
    on ``error``, not on the data.
    """
    max_tracked = ceil(10 / error)
    top_k = ceil(1 / (min_share - error)) + 1
    partial_sketches = (
        df.select(*group_cols, value_col, merge_bucket())
        .groupBy(*group_cols, "lane")
        .agg(
            count("*").alias("records"),
            expr(f"approx_top_k_accumulate({value_col}, {max_tracked})").alias(
                "sketch"
            ),
        )
    )
    merged = partial_sketches.groupBy(*group_cols).agg(
        F.sum("records").alias("total_records"),
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    is_frequent = col("estimated_records") >= col("total_records") * (
        min_share - error / 2
    )
    return merged.selectExpr(
        *group_cols,
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS ({value_col}, estimated_records)",
        "total_records",
    ).filter(isnotnull(value_col) & is_frequent)

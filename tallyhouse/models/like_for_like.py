"""A like-for-like sales index that controls for items entering or leaving the product range."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, log, struct

from tallyhouse.functions.money import exact_sum
from tallyhouse.functions.periods import (
    is_calendar_month,
    month_number,
    month_number_to_period,
)
from tallyhouse.schema import TOTAL


def like_for_like_index(sales: DataFrame) -> DataFrame:
    """Compute a sales index per period, using the period with the most items as the base (100).

    Fits item and period fixed effects to the log of positive monthly item sales by least squares.
    Spark eliminates the item effects, of which there can be billions. That leaves one equation
    per period, so the size of the system depends only on the number of periods. The index is null
    for periods that are not connected to the base by shared items, directly or transitively.
    """
    item_histories = (
        sales.filter(is_calendar_month())
        .groupBy("item_code", month_number().alias("period"))
        .agg(exact_sum(TOTAL).alias("sales"))
        .filter("sales > 0")
        .groupBy("item_code")
        .agg(
            collect_list(struct("period", log("sales").alias("log_sales"))).alias(
                "months"
            )
        )
    )
    index = sales.sparkSession.createDataFrame(
        _solve_normal_equations(_build_normal_equations(item_histories).toArrow()),
        "period bigint, items bigint, is_base boolean, sales_index double",
    )
    return index.select(
        *month_number_to_period(col("period")), "items", "is_base", "sales_index"
    )


def _build_normal_equations(item_histories: DataFrame) -> DataFrame:
    """Build the normal equations for the period effects, one row per non-zero ``coefficient``.

    Diagonal entries also hold the period's item count (``items``) and right-hand side (``target``).
    Each batch of items is pre-aggregated with one matrix product before the shuffle.
    """

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            months = batch.column("months")
            months_per_item = months.value_lengths().to_numpy()
            item_idx = np.repeat(np.arange(len(months)), months_per_item)
            period, log_sales = (
                field.to_numpy() for field in months.flatten().flatten()
            )
            periods, period_idx = np.unique(period, return_inverse=True)
            incidence = np.zeros((len(months), len(periods)))
            incidence[item_idx, period_idx] = 1
            item_counts = np.bincount(period_idx)
            coefficients = (
                np.diag(item_counts) - (incidence.T / months_per_item) @ incidence
            )
            item_means = np.bincount(item_idx, log_sales) / months_per_item
            targets = np.bincount(period_idx, log_sales - item_means[item_idx])
            row, column = np.nonzero(
                (coefficients != 0) | np.eye(len(periods), dtype=bool)
            )
            yield pa.record_batch(
                {
                    "period": periods[row],
                    "other": periods[column],
                    "coefficient": coefficients[row, column],
                    "items": np.where(row == column, item_counts[row], 0),
                    "target": np.where(row == column, targets[row], 0.0),
                }
            )

    schema = (
        "period bigint, other bigint, coefficient double, items bigint, target double"
    )
    return (
        item_histories.select("months")
        .mapInArrow(reduce_batches, schema)
        .groupBy("period", "other")
        .agg(*(F.sum(name).alias(name) for name in ("coefficient", "items", "target")))
    )


def _solve_normal_equations(equations: pa.Table) -> pa.Table:
    period, other_period, coefficient, items, target = (
        column.to_numpy() for column in equations.columns
    )
    periods, row = np.unique(period, return_inverse=True)
    matrix = np.zeros((len(periods), len(periods)))
    matrix[row, np.searchsorted(periods, other_period)] = coefficient
    item_counts = np.bincount(row, items).astype("int64")
    targets = np.bincount(row, target)

    is_base = np.arange(len(periods)) == (item_counts.argmax() if len(periods) else 0)
    is_connected = is_base
    while (
        is_reachable := is_connected | matrix[is_connected].any(axis=0)
    ).sum() > is_connected.sum():
        is_connected = is_reachable
    is_estimated = is_connected & ~is_base
    effects = np.zeros(len(periods))
    effects[is_estimated] = np.linalg.solve(
        matrix[np.ix_(is_estimated, is_estimated)], targets[is_estimated]
    )
    index = pa.array(100 * np.exp(effects), mask=~is_connected)
    return pa.table(
        {
            "period": periods,
            "items": item_counts,
            "is_base": is_base,
            "sales_index": index,
        }
    )

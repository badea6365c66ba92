"""Seasonally adjusted monthly item sales, used as input to the predictive models."""

from math import pi

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    exp,
    last,
    lit,
    log,
    map_from_entries,
    pmod,
    sin,
    struct,
    try_element_at,
    upper,
    when,
)

from tallyhouse.functions.money import exact_sum
from tallyhouse.functions.periods import is_calendar_month, month_number
from tallyhouse.operators.joins import lookup_join, materialize_if_large
from tallyhouse.schema import TOTAL
from tallyhouse.sources.scratch import materialize

# Weight of the no-seasonality prior, in months. Shrinks estimates from sparse data towards zero.
PRIOR_MONTHS = 10


def adjusted_history(sales: DataFrame, cutoff: int) -> DataFrame:
    """Return one row per item and ``period`` up to month number ``cutoff``, ignoring later data.

    Each row has the exact ``sales`` and the seasonally ``adjusted`` sales. The cutoff row also has
    the columns that :func:`season_factor` needs. Seasonality is a monthly effect per item type plus
    an annual harmonic per item, both fitted to the deviation of log sales from the item's mean.
    """
    history = sales.filter(is_calendar_month() & (month_number() <= cutoff))
    monthly_sales = materialize(_aggregate_item_months(history))
    type_patterns = (
        monthly_sales.groupBy("item_type", _month_of_year(col("period")).alias("month"))
        .agg((F.sum("lift") / (count("lift") + PRIOR_MONTHS)).alias("lift"))
        .groupBy("item_type")
        .agg(map_from_entries(collect_list(struct("month", "lift"))).alias("pattern"))
    )
    item_window = Window.partitionBy("item_code")
    period = col("period")
    residual = col("lift") - col("type_lift")
    normalizer = (count("lift").over(item_window) + PRIOR_MONTHS) / 2
    fourier_coefficients = {
        name: coalesce(
            F.sum(residual * basis_fn(_seasonal_angle(period))).over(item_window)
            / normalizer,
            lit(0),
        )
        for name, basis_fn in (("cosine", cos), ("sine", sin))
    }
    return (
        lookup_join(monthly_sales, materialize_if_large(type_patterns), ["item_type"])
        .withColumn("type_lift", _monthly_seasonal_effect(period))
        .withColumn("pattern", when(period == cutoff, col("pattern")))
        .withColumns(fourier_coefficients)
        .withColumn(
            "adjusted",
            col("sales") / exp(col("type_lift") + _harmonic_seasonal_effect(period)),
        )
    )


def season_factor(period: Column) -> Column:
    """Return the item's multiplicative seasonal factor for month number ``period``."""
    return exp(_monthly_seasonal_effect(period) + _harmonic_seasonal_effect(period))


def _aggregate_item_months(sales: DataFrame) -> DataFrame:
    """Sum monthly item sales, adding the latest known type and demeaned log sales (``lift``)."""
    item_window = Window.partitionBy("item_code").orderBy("period")
    unbounded_window = item_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        sales.groupBy("item_code", month_number().alias("period"), "item_type")
        .agg(exact_sum(TOTAL).alias("sales"))
        .repartition("item_code")
        .groupBy("item_code", "period")
        .agg(
            F.sum("sales").alias("sales"), F.max(upper("item_type")).alias("item_type")
        )
        .withColumns(
            {
                "item_type": last("item_type", ignorenulls=True).over(unbounded_window),
                "lift": log("sales") - avg(log("sales")).over(unbounded_window),
            }
        )
    )


def _month_of_year(period: Column) -> Column:
    return pmod(period, lit(12))


def _monthly_seasonal_effect(period: Column) -> Column:
    return coalesce(try_element_at("pattern", _month_of_year(period)), lit(0))


def _harmonic_seasonal_effect(period: Column) -> Column:
    return col("cosine") * cos(_seasonal_angle(period)) + col("sine") * sin(
        _seasonal_angle(period)
    )


def _seasonal_angle(period: Column) -> Column:
    return _month_of_year(period) * (pi / 6)

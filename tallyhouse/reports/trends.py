"""Sales trend reports.

All window functions run on aggregates with one row per period, so window size scales with the
number of periods rather than the number of records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    grouping,
    lag,
    lead,
    lit,
    when,
)

from tallyhouse.functions.money import growth_percent, micros_sum, rounded_sum
from tallyhouse.functions.periods import previous_year_value, year_month
from tallyhouse.schema import PERIOD, RETAIL, TOTAL, WAREHOUSE

_GRAIN = "rolled_up_by"
_AMOUNTS = (RETAIL, WAREHOUSE, TOTAL)

# Number of consecutive month values per bitmask. Out-of-range values use additional masks.
_MASK_MONTHS = 16


def period_rollup(sales: DataFrame) -> DataFrame:
    """Aggregate sales metrics by year, by month, and by year and month in a single pass.

    Reports in this module accept the result as ``sales`` unless they group by item or item type.
    """
    entries = period_entries(sales, [["year"], ["month"], PERIOD])
    metrics = _sales_metrics(count("item_code"), F.sum("records"))
    return entries.groupBy(*PERIOD, _GRAIN).agg(*metrics)


def period_entries(sales: DataFrame, grains: Sequence[Sequence[str]]) -> DataFrame:
    """Return one row of amounts and ``records``, plus one per ``item_code``, per group and grain.

    A grain is year, month or both. Each item's months are encoded as a bitmask, so tasks hold and
    shuffle one row per item and year, whereas a distinct count needs one per item and month.
    """
    bit_offset = f"coalesce(pmod(month, {_MASK_MONTHS}), 0)"
    period_exprs = ["NULL", "month", "1", "1", *_AMOUNTS]
    item_exprs = [
        "item_code",
        f"month - {bit_offset}",
        f"shiftleft(1, {bit_offset})",
        *["NULL"] * 4,
    ]
    aliases = ", ".join(["item_code", "month", "months", "records", *_AMOUNTS])
    aggregations = (
        bit_or("months").alias("months"),
        F.sum("records").alias("records"),
        *(micros_sum(name).alias(name) for name in _AMOUNTS),
    )
    grain = concat_ws(",", *(when(grouping(name) == 0, name) for name in PERIOD))
    return (
        sales.selectExpr(
            "year", f"stack(2, {', '.join(period_exprs + item_exprs)}) AS ({aliases})"
        )
        .groupBy("item_code", *PERIOD)
        .agg(*aggregations)
        .groupingSets([["item_code", *keys] for keys in grains], "item_code", *PERIOD)
        .agg(*aggregations, grain.alias(_GRAIN))
        .withColumn("bit", explode(lit(list(range(_MASK_MONTHS)))))
        .filter("if(month IS NULL, bit = 0, getbit(months, bit) = 1)")
        .selectExpr(
            _GRAIN, "year", "month + bit AS month", "item_code", "records", *_AMOUNTS
        )
    )


def yearly_sales(sales: DataFrame) -> DataFrame:
    """Return sales, distinct item counts and record counts per year."""
    return _aggregate_sales(sales, "year").orderBy("year")


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Return sales, distinct item counts and record counts per month, across all years."""
    return _aggregate_sales(sales, "month").orderBy("month")


def year_monthly_sales(sales: DataFrame) -> DataFrame:
    """Return sales, distinct item counts and record counts per year and month."""
    return (
        _aggregate_sales(sales, *PERIOD)
        .select(year_month().alias("year_month"), "*")
        .orderBy(*PERIOD)
    )


def month_growth(sales: DataFrame) -> DataFrame:
    """Compare each period's sales with the most recent earlier period that has records."""
    previous_sales = lag("monthly_sales").over(Window.orderBy(*PERIOD))
    return (
        monthly_totals(sales)
        .select(*PERIOD, year_month().alias("year_month"), "monthly_sales")
        .withColumn("prev_month_sales", previous_sales)
        .withColumn(
            "mom_growth", growth_percent(col("monthly_sales"), col("prev_month_sales"))
        )
        .orderBy(*PERIOD)
    )


def month_growth_lead(sales: DataFrame) -> DataFrame:
    """Extend :func:`month_growth` with the next period's sales and growth."""
    next_sales = lead("monthly_sales").over(Window.orderBy(*PERIOD))
    growth = growth_percent(col("next_month_sales"), col("monthly_sales"))
    return (
        month_growth(sales)
        .withColumn("next_month_sales", next_sales)
        .withColumn("next_growth", growth)
        .orderBy(*PERIOD)
    )


def cummulative_sales(sales: DataFrame) -> DataFrame:
    """Return monthly sales with a year-to-date running total.

    The misspelling "cummulative" is kept because consumers depend on the report and column names.
    """
    year_to_date = F.sum("monthly_sales").over(
        Window.partitionBy("year").orderBy("month")
    )
    return (
        monthly_totals(sales)
        .withColumn("cummulative_sales", year_to_date)
        .orderBy(*PERIOD)
    )


def item_month_growth(sales: DataFrame) -> DataFrame:
    """Return month-over-month growth and year-to-date sales per item."""
    item_window = Window.partitionBy("item_code").orderBy(*PERIOD)
    ytd_window = Window.partitionBy("item_code", "year").orderBy("month")
    return (
        monthly_totals(sales, "item_code")
        .withColumn("prev_month_sales", lag("monthly_sales").over(item_window))
        .withColumn(
            "mom_growth", growth_percent(col("monthly_sales"), col("prev_month_sales"))
        )
        .withColumn("year_to_date_sales", F.sum("monthly_sales").over(ytd_window))
    )


def item_type_year_over_year(sales: DataFrame) -> DataFrame:
    """Compare each item type's monthly sales year over year to control for seasonality."""
    same_month_window = Window.partitionBy("item_type", "month").orderBy("year")
    return (
        monthly_totals(sales, "item_type")
        .withColumn(
            "last_year_sales", previous_year_value("monthly_sales", same_month_window)
        )
        .withColumn(
            "yoy_growth", growth_percent(col("monthly_sales"), col("last_year_sales"))
        )
    )


def monthly_totals(sales: DataFrame, *keys: str) -> DataFrame:
    """Return rounded ``monthly_sales`` grouped by period and any additional ``keys``."""
    if _GRAIN in sales.columns:
        return _aggregate_sales(sales, *PERIOD).selectExpr(
            *keys, *PERIOD, "total_sales AS monthly_sales"
        )
    return sales.groupBy(*keys, *PERIOD).agg(rounded_sum(TOTAL).alias("monthly_sales"))


def _aggregate_sales(sales: DataFrame, *keys: str) -> DataFrame:
    if _GRAIN in sales.columns:
        # Coalesce the few period rows into one partition so they can be sorted without a shuffle.
        grain_df = sales.filter(col(_GRAIN) == ",".join(keys)).coalesce(1)
        return grain_df.drop(_GRAIN, *(name for name in PERIOD if name not in keys))
    return sales.groupBy(*keys).agg(
        *_sales_metrics(count_distinct("item_code"), count("*"))
    )


def _sales_metrics(item_count: Column, record_count: Column) -> list[Column]:
    return [
        rounded_sum(RETAIL).alias("total_retail_sales"),
        rounded_sum(WAREHOUSE).alias("total_warehouse_sales"),
        rounded_sum(TOTAL).alias("total_sales"),
        item_count.alias("distinct_items_sold"),
        record_count.alias("total_records"),
    ]

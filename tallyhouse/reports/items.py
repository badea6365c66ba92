"""Reports on items and item types."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    first,
    get,
    inline,
    lit,
    nullif,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions.money import (
    exact_sum,
    percent,
    ratio,
    rounded_sum,
    round_to_cents,
)
from tallyhouse.functions.periods import is_undated
from tallyhouse.operators.ranking import deterministic_order, top_n_per_group
from tallyhouse.operators.running_totals import with_running_totals
from tallyhouse.reports.rollup import mean_per_record
from tallyhouse.schema import ITEM, NET_RETAIL, PERIOD, RETAIL, TOTAL, WAREHOUSE


def top_items(sales: DataFrame, limit: int = 20) -> DataFrame:
    """Return the best-selling items, grouped by code, description, type and supplier."""
    return (
        sales.groupBy(*ITEM)
        .agg(
            rounded_sum(TOTAL).alias("total_sales"),
            rounded_sum(RETAIL).alias("total_retail_sales"),
            rounded_sum(WAREHOUSE).alias("total_warehouse_sales"),
            mean_per_record(sales, RETAIL).alias("avg_retail_sales"),
        )
        .orderBy(deterministic_order(desc("total_sales"), then_by=ITEM))
        .limit(limit)
    )


def bottom_items(sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return the worst-selling items; those with more returns than sales come first."""
    return (
        sales.groupBy(*ITEM)
        .agg(rounded_sum(TOTAL).alias("total_sales"))
        .orderBy(deterministic_order(asc("total_sales"), then_by=ITEM))
        .limit(limit)
    )


def item_type_sales(sales: DataFrame) -> DataFrame:
    """Return sales and distinct item and supplier counts per item type, highest sales first."""
    return (
        sales.groupBy("item_type")
        .agg(
            rounded_sum(TOTAL).alias("total_sales"),
            rounded_sum(RETAIL).alias("total_retail_sales"),
            rounded_sum(WAREHOUSE).alias("total_warehouse_sales"),
            count_distinct("item_code").alias("distinct_items"),
            count_distinct("supplier").alias("distinct_suppliers"),
        )
        .orderBy(deterministic_order(desc("total_sales"), then_by=["item_type"]))
    )


def top_items_per_year_by_item(sales: DataFrame, places: int = 10) -> DataFrame:
    """Return each year's top items by total annual sales, including ties."""
    yearly_totals = sales.groupBy("year", *ITEM).agg(
        rounded_sum(TOTAL).alias("total_sales")
    )
    return top_n_per_group(yearly_totals, ["year"], "total_sales", places, "sales_rank")


def item_pareto_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank items with positive sales and classify them as A, B or C by cumulative share.

    An item is class A if higher-ranked items account for less than ``a_percent`` of sales,
    class B if they account for less than ``b_percent``, and class C otherwise.
    """
    items = (
        sales.groupBy("item_code")
        .agg(exact_sum(TOTAL).alias("sales"), lit(1).alias("items"))
        .filter("sales > 0")
    )
    order = deterministic_order(desc("sales"), then_by=["item_code"])
    running = col("running_sales")
    overall = col("overall_sales")
    preceding_sales_x100 = (running - col("sales")) * 100
    return with_running_totals(items, [], order, ["sales", "items"]).select(
        "item_code",
        round_to_cents("sales").alias("total_sales"),
        col("running_items").alias("sales_position"),
        percent(running, overall).alias("cumulative_percent"),
        when(preceding_sales_x100 < overall * a_percent, "A")
        .when(preceding_sales_x100 < overall * b_percent, "B")
        .otherwise("C")
        .alias("pareto_class"),
    )


def item_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute yearly item retention, with cohorts defined by each item's first recorded year.

    Items that predate the history count as launched in its first year. Excludes undated records.
    """
    cohort_window = Window.partitionBy("launch_year").orderBy("year")
    return (
        sales.filter(~is_undated())
        .groupBy("item_code", "year")
        .agg(exact_sum(TOTAL).alias("sales"))
        .withColumn("launch_year", F.min("year").over(Window.partitionBy("item_code")))
        .groupBy("launch_year", "year")
        .agg(
            count("*").alias("active_items"),
            round_to_cents(F.sum("sales")).alias("total_sales"),
        )
        .withColumn("launched_items", first("active_items").over(cohort_window))
        .withColumn(
            "retention_percent", percent(col("active_items"), col("launched_items"))
        )
    )


def item_net_retail_balance(sales: DataFrame) -> DataFrame:
    """Return each item's final, max and min running balance of retail sales minus transfers.

    A negative balance means that the shops were supplied ahead of demand.
    """
    item_window = Window.partitionBy("item_code").orderBy(*PERIOD)
    lowest = F.min(struct("balance", *PERIOD))
    return (
        sales.groupBy("item_code", *PERIOD)
        .agg(exact_sum(NET_RETAIL).alias("net"))
        .withColumn("balance", F.sum("net").over(item_window))
        .groupBy("item_code")
        .agg(
            count("*").alias("periods"),
            F.sum("net").alias("final_balance"),
            F.max("balance").alias("max_balance"),
            lowest["balance"].alias("min_balance"),
            lowest["year"].alias("min_year"),
            lowest["month"].alias("min_month"),
        )
    )


def item_sales_outliers(
    sales: DataFrame, min_months: int = 12, deviations: int = 10
) -> DataFrame:
    """Find months more than ``deviations`` median absolute deviations (MAD) from the item's median.

    Medians are used because the outliers themselves would skew a mean. Each item's collected
    array holds one total per period, regardless of how many records the item has.
    """
    median = col("median_sales")
    series = (
        sales.groupBy("item_code", *PERIOD)
        .agg(exact_sum(TOTAL).alias("monthly_sales"))
        .groupBy("item_code")
        .agg(sort_array(collect_list(struct("monthly_sales", *PERIOD))).alias("months"))
        .filter(F.size("months") >= min_months)
        .withColumn("median_sales", _median(col("months.monthly_sales")))
        .withColumn(
            "distances",
            sort_array(transform("months.monthly_sales", lambda x: F.abs(x - median))),
        )
        .withColumn("median_deviation", _median(col("distances")))
    )
    residual = col("monthly_sales") - median
    mad = col("median_deviation")
    return (
        series.select("item_code", inline("months"), "median_sales", "median_deviation")
        .filter(F.abs(residual) > nullif(mad, lit(0)) * deviations)
        .select(
            "item_code", *PERIOD, "monthly_sales", "median_sales", "median_deviation"
        )
        .withColumn("score", ratio(residual, mad))
    )


def _median(sorted_amounts: Column) -> Column:
    """Return the exact median of a sorted array of amounts."""
    size = F.size(sorted_amounts)
    lower = get(sorted_amounts, shiftright(size - 1, 1))
    upper = get(sorted_amounts, shiftright(size, 1))
    return (lower + upper) * lit(Decimal("0.5"))

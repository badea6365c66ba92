"""Company-wide sales metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, count_distinct, grouping, when

from tallyhouse.functions.money import exact_sum, rounded_sum, round_to_cents
from tallyhouse.reports.rollup import (
    record_sales_extremum,
    mean_per_record,
    record_count,
)
from tallyhouse.schema import RETAIL, TOTAL, TRANSFERS, WAREHOUSE

CUBE_DIMENSIONS = ("year", "item_type", "supplier")


def overall_metrics(sales: DataFrame) -> DataFrame:
    """Return one row of channel sales, transfers, and distinct item, supplier and type counts."""
    return sales.agg(
        rounded_sum(RETAIL).alias("total_retail_sales"),
        rounded_sum(WAREHOUSE).alias("total_warehouse_sales"),
        rounded_sum(TOTAL).alias("total_sales"),
        rounded_sum(TRANSFERS).alias("total_retail_transfers"),
        count_distinct("item_code").alias("distinct_items_sold"),
        count_distinct("supplier").alias("distinct_suppliers"),
        count_distinct("item_type").alias("distinct_item_types"),
        record_count(sales).alias("total_records"),
    )


def sales_distribution(sales: DataFrame) -> DataFrame:
    """Return one row with the mean, maximum and minimum sales per record for each channel."""
    return sales.agg(
        mean_per_record(sales, RETAIL).alias("avg_retail_sales"),
        record_sales_extremum(sales, "max", RETAIL).alias("max_retail_sales"),
        record_sales_extremum(sales, "min", RETAIL).alias("min_retail_sales"),
        mean_per_record(sales, WAREHOUSE).alias("avg_warehouse_sales"),
        record_sales_extremum(sales, "max", WAREHOUSE).alias("max_warehouse_sales"),
        record_sales_extremum(sales, "min", WAREHOUSE).alias("min_warehouse"),
    )


def kpi_summary(sales: DataFrame) -> DataFrame:
    """Return one row of KPIs: unrounded total sales and distinct item and supplier counts."""
    return sales.agg(
        exact_sum(TOTAL).alias("overall_sales"),
        count_distinct("item_code").alias("distinct_items"),
        count_distinct("supplier").alias("distinct_suppliers"),
    )


def sales_subtotals(sales: DataFrame) -> DataFrame:
    """Aggregate sales and distinct items for every grouping set of year, item type and supplier.

    ``grouped_by`` identifies the grouping set, distinguishing a subtotal from a null supplier or
    type. The cube expands its input eightfold, so sums are pre-aggregated to the finest grain and
    distinct counts use deduplicated keys instead of individual records.
    """
    base_totals = sales.groupBy(*CUBE_DIMENSIONS).agg(
        exact_sum(RETAIL).alias("retail"),
        exact_sum(WAREHOUSE).alias("warehouse"),
        count("*").alias("records"),
    )
    sums = _cube(
        base_totals,
        *(F.sum(name).alias(name) for name in ("retail", "warehouse", "records"))
    )
    distinct_keys = sales.select(*CUBE_DIMENSIONS, "item_code").distinct()
    counts = _cube(distinct_keys, count_distinct("item_code").alias("items"))
    return (
        sums.unionByName(counts, allowMissingColumns=True)
        .groupBy("grouped_by", *CUBE_DIMENSIONS)
        .agg(
            round_to_cents(F.max("retail")).alias("total_retail_sales"),
            round_to_cents(F.max("warehouse")).alias("total_warehouse_sales"),
            round_to_cents(F.max("retail") + F.max("warehouse")).alias("total_sales"),
            F.max("items").alias("distinct_items"),
            F.max("records").alias("total_records"),
        )
    )


def _cube(df: DataFrame, *aggregations: Column) -> DataFrame:
    grouping_set = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in CUBE_DIMENSIONS)
    )
    grouped_by = (
        when(grouping_set == "", "all").otherwise(grouping_set).alias("grouped_by")
    )
    return df.cube(*CUBE_DIMENSIONS).agg(grouped_by, *aggregations)

"""Entry points that run reports on a data directory's sales history, with amounts as doubles."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import as_doubles
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.reports import (
    channels,
    estimates,
    items,
    overview,
    records,
    suppliers,
    trends,
)
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.sources.tables import SALES_RECORDS


def run_report(
    report: Callable[[DataFrame], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Read and clean the sales history in ``data_dir``, then apply ``report`` to it."""
    return as_doubles(report(clean_sales(SALES_RECORDS.read(spark, data_dir))))


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per channel, transfers, and distinct item, supplier and item type counts."""
    return run_report(overview.overall_metrics, spark, data_dir)


def sales_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, maximum and minimum sales per record for each channel."""
    return run_report(overview.sales_distribution, spark, data_dir)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales and distinct item and supplier counts."""
    return run_report(overview.kpi_summary, spark, data_dir)


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by year, item type and supplier, including all subtotals."""
    return run_report(overview.sales_subtotals, spark, data_dir)


def yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, distinct item counts and record counts per year."""
    return run_report(trends.yearly_sales, spark, data_dir)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, distinct item counts and record counts per month, across all years."""
    return run_report(trends.monthly_sales, spark, data_dir)


def year_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, distinct item counts and record counts per year and month."""
    return run_report(trends.year_monthly_sales, spark, data_dir)


def month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return period-over-period sales growth."""
    return run_report(trends.month_growth, spark, data_dir)


def month_growth_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales with growth from the previous period and to the next."""
    return run_report(trends.month_growth_lead, spark, data_dir)


def cummulative_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative sales within each year."""
    return run_report(trends.cummulative_sales, spark, data_dir)


def item_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month growth and year-to-date sales per item."""
    return run_report(trends.item_month_growth, spark, data_dir)


def item_type_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item type's monthly sales with the same month of the previous year."""
    return run_report(trends.item_type_year_over_year, spark, data_dir)


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 suppliers by sales."""
    return run_report(suppliers.top_suppliers, spark, data_dir)


def supplier_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 suppliers by market share."""
    return run_report(suppliers.supplier_market_share, spark, data_dir)


def item_per_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and distinct item and item type counts per supplier."""
    return run_report(suppliers.item_per_supplier, spark, data_dir)


def top_supplier_item_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (supplier, item type) pairs by sales."""
    return run_report(suppliers.top_supplier_item_combinations, spark, data_dir)


def top_suppliers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five suppliers by sales for each year."""
    return run_report(suppliers.top_suppliers_per_year, spark, data_dir)


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a yearly scorecard for each supplier."""
    return run_report(suppliers.supplier_scorecard, spark, data_dir)


def supplier_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 12-month sales and distinct item counts per supplier."""
    return run_report(suppliers.supplier_trailing_year, spark, data_dir)


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supplier concentration metrics per year and item type."""
    return run_report(suppliers.supplier_concentration, spark, data_dir)


def supplier_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each supplier's year-over-year sales change by new, retained and dropped items."""
    return run_report(suppliers.supplier_growth_bridge, spark, data_dir)


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 best-selling items."""
    return run_report(items.top_items, spark, data_dir)


def bottom_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 worst-selling items."""
    return run_report(items.bottom_items, spark, data_dir)


def item_type_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and distinct item and supplier counts per item type."""
    return run_report(items.item_type_sales, spark, data_dir)


def top_items_per_year_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling items for each year."""
    return run_report(items.top_items_per_year_by_item, spark, data_dir)


def item_pareto_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by sales and assign each a Pareto class (A, B or C)."""
    return run_report(items.item_pareto_classes, spark, data_dir)


def item_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item retention by launch-year cohort."""
    return run_report(items.item_cohort_retention, spark, data_dir)


def item_net_retail_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each item's net retail balance (retail sales minus transfers) over time."""
    return run_report(items.item_net_retail_balance, spark, data_dir)


def item_sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which an item's sales were unusually high or low."""
    return run_report(items.item_sales_outliers, spark, data_dir)


def sales_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare overall retail and warehouse sales."""
    return run_report(channels.sales_comparison, spark, data_dir)


def channel_by_item_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retail and warehouse sales per item type."""
    return run_report(channels.channel_by_item_type, spark, data_dir)


def transfer_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse-to-store transfers per item type."""
    return run_report(channels.transfer_analysis, spark, data_dir)


def returns_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare returns with gross sales per year, item type and channel."""
    return run_report(channels.returns_analysis, spark, data_dir)


def record_ranks_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record with its sales rank, dense rank and row number within its year."""
    return run_report(records.record_ranks_per_year, spark, data_dir)


def top_items_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten records by sales for each year."""
    return run_report(records.top_items_per_year, spark, data_dir)


def sales_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of sales per record, by year and item type."""
    return run_report(records.sales_percentiles, spark, data_dir)


def approx_item_per_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct item and item type counts per supplier."""
    return run_report(estimates.approx_item_per_supplier, spark, data_dir)


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate distinct item and supplier counts for any time span from stored monthly sketches.

    The sketches are written under ``folder``, which defaults to a scratch directory.
    """
    path = f"{folder or scratch_folder(spark, 'sketches')}/monthly_sketches"
    sketches = StoredTable(spark, path, estimates.MONTHLY_SKETCHES_DDL)
    sketches.overwrite(run_report(estimates.monthly_sketches, spark, data_dir))
    return estimates.distinct_rollup(sketches.read())


def approx_sales_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of each measure per item type."""
    return run_report(estimates.approx_sales_distribution, spark, data_dir)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suppliers and item codes that appear in at least 1% of all records."""
    return run_report(estimates.approx_frequent_keys, spark, data_dir)

"""Reports on the retail and warehouse channels and the transfers between them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, desc

from tallyhouse.functions.money import exact_sum, percent, rounded_sum
from tallyhouse.operators.ranking import deterministic_order
from tallyhouse.reports.rollup import mean_per_record, record_count, outbound_transfers
from tallyhouse.schema import RETAIL, TRANSFERS, WAREHOUSE


def sales_comparison(sales: DataFrame) -> DataFrame:
    """Return one row with retail sales, warehouse sales, transfers and the retail share."""
    totals = sales.agg(
        rounded_sum(RETAIL).alias("total_retail_sales"),
        rounded_sum(WAREHOUSE).alias("total_warehouse_sales"),
        rounded_sum(TRANSFERS).alias("total_transfers"),
    )
    return with_retail_percentage(totals)


def channel_by_item_type(sales: DataFrame) -> DataFrame:
    """Compare retail and warehouse sales per item type, ordered by retail sales descending."""
    totals = sales.groupBy("item_type").agg(
        rounded_sum(RETAIL).alias("total_retail_sales"),
        rounded_sum(WAREHOUSE).alias("total_warehouse_sales"),
    )
    order = deterministic_order(desc("total_retail_sales"), then_by=["item_type"])
    return with_retail_percentage(totals).orderBy(order)


def transfer_analysis(sales: DataFrame) -> DataFrame:
    """Aggregate retail transfers per item type, excluding returns and records with no transfer."""
    transfers = outbound_transfers(sales)
    return (
        transfers.groupBy("item_type")
        .agg(
            rounded_sum(TRANSFERS).alias("total_retail_transfers"),
            record_count(transfers).alias("transfer_records"),
            mean_per_record(transfers, TRANSFERS).alias("avg_transfers_per_record"),
        )
        .orderBy(
            deterministic_order(desc("total_retail_transfers"), then_by=["item_type"])
        )
    )


def returns_analysis(sales: DataFrame) -> DataFrame:
    """Aggregate returns by year, item type and channel. Other reports net them against sales.

    A record with negative sales counts as a return. ``return_percent`` is returns as a percentage
    of gross sales, the total of all other records.
    """
    unpivot_expr = (
        f"stack(2, 'retail', {RETAIL}, 'warehouse', {WAREHOUSE}) AS (channel, amount)"
    )
    gross = "gross_micros"
    returned = "returned_micros"
    return (
        sales.selectExpr("year", "item_type", unpivot_expr)
        .selectExpr(
            "*",
            f"greatest(amount, 0) AS {gross}",
            f"greatest(-amount, 0) AS {returned}",
        )
        .groupBy("year", "item_type", "channel")
        .agg(
            rounded_sum(gross).alias("gross_sales"),
            rounded_sum(returned).alias("returned_sales"),
            count_if(col("amount") < 0).alias("return_records"),
            percent(exact_sum(returned), exact_sum(gross)).alias("return_percent"),
        )
    )


def with_retail_percentage(totals: DataFrame) -> DataFrame:
    """Add the retail share of the two rounded channel totals; returns can push it above 100%."""
    retail = col("total_retail_sales")
    share = percent(retail, retail + col("total_warehouse_sales"))
    return totals.withColumn("retail_percentage", share)

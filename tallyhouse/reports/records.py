"""Record-level ranking and distribution reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tallyhouse.functions.money import from_micros
from tallyhouse.operators.ranking import top_ranked, with_ranks
from tallyhouse.operators.running_totals import with_running_totals
from tallyhouse.schema import TOTAL

RANK_NAMES = {
    "rank": "sales_rank",
    "dense_rank": "sales_dense_rank",
    "row_number": "sales_row_number",
}


def record_ranks_per_year(sales: DataFrame) -> DataFrame:
    """Add each record's rank, dense rank and row number by total sales within its year."""
    return with_ranks(sales, ["year"], TOTAL).withColumnsRenamed(RANK_NAMES)


def top_items_per_year(sales: DataFrame, places: int = 10) -> DataFrame:
    """Return each year's top records by sales, including ties, without aggregating by item."""
    return (
        top_ranked(sales, ["year"], TOTAL, places)
        .withColumns({name: col(name).cast("int") for name in RANK_NAMES})
        .withColumnsRenamed(RANK_NAMES)
        .orderBy("year", "sales_row_number")
    )


def sales_percentiles(
    sales: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of sales per record, by year and item type.

    The p-th percentile is the smallest total whose cumulative count reaches p% of the group's
    records, so only running counts over the distinct totals are needed.
    """
    group_keys = ["year", "item_type"]
    counts = sales.groupBy(*group_keys, TOTAL).agg(count("*").alias("records"))

    def build_percentile(pct: int) -> Column:
        meets_threshold = expr(f"running_records * 100 >= overall_records * {pct}")
        return from_micros(F.min(when(meets_threshold, col(TOTAL)))).alias(f"p{pct}")

    return (
        with_running_totals(counts, group_keys, [col(TOTAL)], ["records"])
        .groupBy(*group_keys)
        .agg(
            F.sum("records").alias("total_records"), *map(build_percentile, percentiles)
        )
    )

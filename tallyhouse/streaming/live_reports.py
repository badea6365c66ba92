"""Reports updated incrementally from the postings feed.

Each is a streaming aggregation without a watermark, since a posting may revise any month. The
state holds exact sums; only the rows changed by a micro-batch are written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    size,
    struct,
    to_date,
    when,
    year,
)

from tallyhouse.functions.money import exact_sum, percent, rounded_sum, round_to_cents
from tallyhouse.functions.periods import year_month
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.reports.channels import with_retail_percentage
from tallyhouse.schema import NET_RETAIL, PERIOD, RETAIL, TOTAL, WAREHOUSE
from tallyhouse.sources.journal import JournaledTable
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.streaming.postings import clean_postings
from tallyhouse.streaming.runner import (
    LiveTable,
    deduplicate_stream,
    start_foreach_batch,
    start_journaled_upserts,
    start_upserts,
)

_YEAR_MONTHLY_DDL = """
    year_month string, year int, month int, total_retail_sales decimal(26,2),
    total_warehouse_sales decimal(26,2), total_sales decimal(26,2), distinct_items_sold bigint,
    total_records bigint
"""
_SUPPLIER_SALES_DDL = "year int, month int, supplier string, sales decimal(29,6)"
_LEADERBOARD_DDL = """
    year int, month int, supplier string, supplier_sales decimal(26,2),
    market_share_percent decimal(35,2), supplier_rank int
"""
_DAILY_CHANNELS_DDL = """
    posting_day date, item_type string, on_time_records bigint, late_records bigint,
    total_retail_sales decimal(26,2), total_warehouse_sales decimal(26,2),
    retail_percentage decimal(35,2), posting_year int
"""
_ITEM_YEARS_DDL = """
    item_code string, year int, year_to_date_sales decimal(26,2), net_retail_sales decimal(26,2),
    total_records bigint, active_months int, latest_supplier string
"""


def start_year_monthly_sales(
    feed: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain sales totals, exact distinct item counts and posting counts per period.

    Distinct items are counted by deduplicating on period and item, which keeps one small state
    entry per item rather than one large set per period.
    """
    distinct_items = deduplicate_stream(
        clean_sales(feed).select(*PERIOD, "item_code"), *PERIOD, "item_code"
    )
    report = (
        clean_postings(feed, *PERIOD, RETAIL, WAREHOUSE, TOTAL)
        .unionByName(distinct_items, allowMissingColumns=True)
        .groupBy(*PERIOD)
        .agg(
            rounded_sum(RETAIL).alias("total_retail_sales"),
            rounded_sum(WAREHOUSE).alias("total_warehouse_sales"),
            rounded_sum(TOTAL).alias("total_sales"),
            count("item_code").alias("distinct_items_sold"),
            count("record_id").alias("total_records"),
        )
        .withColumn("year_month", year_month())
    )
    table = StoredTable(
        feed.sparkSession, f"{folder}/report", _YEAR_MONTHLY_DDL, ["year"]
    )
    return start_upserts(report, table, PERIOD, folder, interval)


def start_supplier_leaderboard(
    feed: DataFrame, folder: str, interval: str | None = None, places: int = 5
) -> LiveTable:
    """Maintain each period's top suppliers and their market shares.

    Returns can drop a supplier off the leaderboard, so totals are stored for all suppliers and
    the leaderboard is recomputed from them for every changed period.
    """
    spark = feed.sparkSession
    totals = StoredTable(spark, f"{folder}/supplier_sales", _SUPPLIER_SALES_DDL, PERIOD)
    leaderboard = StoredTable(spark, f"{folder}/leaderboard", _LEADERBOARD_DDL, PERIOD)

    def update_leaderboard(batch_df: DataFrame, _batch_id: int) -> None:
        totals.merge(batch_df, [*PERIOD, "supplier"])
        leaderboard.replace_partitions(
            _leaderboard(totals.read_partitions_of(batch_df), places)
        )

    supplier_sales = (
        clean_postings(feed, *PERIOD, "supplier", TOTAL)
        .groupBy(*PERIOD, "supplier")
        .agg(exact_sum(TOTAL).alias("sales"))
    )
    return LiveTable(
        start_foreach_batch(supplier_sales, update_leaderboard, folder, interval),
        leaderboard,
    )


def start_daily_channel_sales(
    feed: DataFrame, folder: str, interval: str | None = None, grace_hours: int = 48
) -> LiveTable:
    """Maintain retail and warehouse sales per posting day and item type.

    A posting received more than ``grace_hours`` after it was posted is counted as late and excluded
    from sales. Lateness uses the posting's own timestamps rather than a watermark, so the result
    does not depend on micro-batch boundaries.
    """
    columns = ("posted_at", "received_at", "item_type", RETAIL, WAREHOUSE)
    is_late = expr(f"received_at > posted_at + INTERVAL {grace_hours} HOURS")
    on_time_sales = {
        name: when(is_late, 0).otherwise(col(name)) for name in (RETAIL, WAREHOUSE)
    }
    daily_sales = (
        clean_postings(feed.filter("posted_at IS NOT NULL"), *columns)
        .withColumns(on_time_sales)
        .groupBy(to_date("posted_at").alias("posting_day"), "item_type")
        .agg(
            count_if(~is_late).alias("on_time_records"),
            count_if(is_late).alias("late_records"),
            rounded_sum(RETAIL).alias("total_retail_sales"),
            rounded_sum(WAREHOUSE).alias("total_warehouse_sales"),
        )
        .transform(with_retail_percentage)
        .withColumn("posting_year", year("posting_day"))
    )
    table = StoredTable(
        feed.sparkSession, f"{folder}/days", _DAILY_CHANNELS_DDL, ["posting_year"]
    )
    return start_upserts(
        daily_sales, table, ["posting_day", "item_type"], folder, interval
    )


def start_item_year_to_date(
    feed: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain year-to-date sales and the latest posting's supplier for each item and year."""
    columns = ("item_code", *PERIOD, "received_at", "supplier", TOTAL, NET_RETAIL)
    latest_posting = F.max(struct("month", "received_at", "record_id", "supplier"))
    ytd_sales = (
        clean_postings(feed, *columns)
        .groupBy("item_code", "year")
        .agg(
            rounded_sum(TOTAL).alias("year_to_date_sales"),
            rounded_sum(NET_RETAIL).alias("net_retail_sales"),
            count("*").alias("total_records"),
            size(collect_set("month")).alias("active_months"),
            latest_posting["supplier"].alias("latest_supplier"),
        )
    )
    table = StoredTable(feed.sparkSession, f"{folder}/items", _ITEM_YEARS_DDL, ["year"])
    journaled_table = JournaledTable(table, ["item_code", "year"])
    return start_journaled_upserts(ytd_sales, journaled_table, folder, interval)


def _leaderboard(totals: DataFrame, places: int) -> DataFrame:
    market_totals = totals.groupBy(*PERIOD).agg(F.sum("sales").alias("market"))
    rounded_totals = totals.withColumn("supplier_sales", round_to_cents("sales"))
    return (
        top_n_per_group(
            rounded_totals, PERIOD, "supplier_sales", places, "supplier_rank"
        )
        .join(market_totals, list(PERIOD))
        .withColumn(
            "market_share_percent", percent(col("supplier_sales"), col("market"))
        )
    )

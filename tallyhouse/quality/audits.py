"""Data quality audits for issues that affect report accuracy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lit,
    to_date,
    when,
)

from tallyhouse.functions.money import exact_sum, from_micros, to_micros
from tallyhouse.functions.periods import is_calendar_month, is_undated, month_number
from tallyhouse.operators.cleaning import (
    missing_field_reason,
    is_complete,
    with_exact_amounts,
)
from tallyhouse.schema import (
    ITEM,
    MEASURES,
    PERIOD,
    RECORD_KEY,
    RETAIL,
    TOTAL,
    TRANSFERS,
    WAREHOUSE,
)


def repeated_key_audit(sales: DataFrame) -> DataFrame:
    """Return duplicate keys and the amount of their sales that comes from exact duplicate rows."""
    total = from_micros(col(RETAIL) + col(WAREHOUSE))
    copies = col("copies")
    return (
        sales.groupBy(*PERIOD, *ITEM, RETAIL, TRANSFERS, WAREHOUSE)
        .agg(count("*").alias("copies"))
        .groupBy(*RECORD_KEY)
        .agg(
            F.sum(copies).alias("total_records"),
            count("*").alias("distinct_records"),
            F.sum(total * copies).alias("total_sales"),
            F.sum(total * (copies - 1)).alias("repeated_sales"),
        )
        .filter("total_records > 1")
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Return the raw record count and total sales for each cleaning ``outcome``.

    The outcome is either ``kept`` or a drop reason; the drop reasons show sales excluded from
    every report. ``unusable_measures`` counts the values that default to 0.
    """
    invalid_count = sum(isnull(to_micros(name)).cast("int") for name in MEASURES)
    return (
        with_exact_amounts(raw.withColumn("unusable", invalid_count))
        .groupBy(coalesce(missing_field_reason(), lit("kept")).alias("outcome"))
        .agg(
            count("*").alias("total_records"),
            F.sum("unusable").alias("unusable_measures"),
            exact_sum(TOTAL).alias("total_sales"),
        )
    )


def period_coverage_audit(sales: DataFrame) -> DataFrame:
    """Check each period for coverage issues that make its growth metrics unreliable.

    Growth reports compare each period with the previous available one, regardless of gaps.
    ``finding`` flags undated records, non-calendar accounting periods, months without sales,
    months after a gap, and months with fewer than half the records of the previous month.
    """
    in_calendar = is_calendar_month() & ~is_undated()
    calendar_window = Window.partitionBy(in_calendar).orderBy(*PERIOD)
    missing_months = month_number() - lag(month_number()).over(calendar_window) - 1
    finding = (
        when(is_undated(), "undated")
        .when(~is_calendar_month(), "not a calendar month")
        .when(col("selling_records") == 0, "no sales")
        .when(col("missing_months_before") > 0, "after a gap")
        .when(
            col("total_records") * 2 < lag("total_records").over(calendar_window),
            "thin",
        )
        .otherwise("ok")
    )
    return (
        sales.groupBy(*PERIOD)
        .agg(
            count("*").alias("total_records"),
            count_if(col(TOTAL) != 0).alias("selling_records"),
        )
        .withColumn("missing_months_before", when(in_calendar, missing_months))
        .withColumn("finding", finding)
        .orderBy(*PERIOD)
    )


def feed_arrival_audit(feed: DataFrame, grace_hours: int = 48) -> DataFrame:
    """Return posting counts, redeliveries and latency metrics by date of first arrival.

    Use this to decide how long to wait for late data before treating a day's live metrics as
    final. A posting received before it was posted indicates clock skew at the depot.
    """
    postings = feed.groupBy(
        "record_id", "posted_at", "received_at", is_complete().alias("whole")
    )
    delay = "timestampdiff(MINUTE, posted_at, received_at)"
    is_late = f"received_at > posted_at + INTERVAL {grace_hours} HOURS"
    return (
        postings.agg(count("*").alias("deliveries"))
        .groupBy(to_date("received_at").alias("arrival_day"))
        .agg(
            expr("count(*) AS postings"),
            expr("sum(deliveries - 1) AS redeliveries"),
            expr("count_if(NOT whole) AS incomplete_postings"),
            expr("count_if(posted_at IS NULL) AS untimed_postings"),
            expr("count_if(received_at < posted_at) AS early_postings"),
            expr(f"count_if({is_late}) AS late_postings"),
            expr(f"max({delay}) AS longest_delay_minutes"),
        )
    )

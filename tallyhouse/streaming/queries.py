"""Streaming jobs that process all available input in a data directory and then stop.

Each job stores its checkpoint and tables under ``folder`` and resumes from there on the next
call. Without a folder, it starts in a new temporary directory that is deleted on application exit.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import as_doubles
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.tables import (
    SALES_CORRECTIONS,
    SALES_CSV_FILES,
    SALES_FEED,
    SALES_RECORDS,
)
from tallyhouse.streaming import corrections, deliveries, live_reports, postings
from tallyhouse.streaming.runner import LiveTable


def stream_clean_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the cleaned, deduplicated postings from the sales feed."""
    feed = SALES_FEED.stream(spark, data_dir)
    return as_doubles(_run_to_completion(postings.start_clean_feed, feed, folder))


def stream_sales_spike_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return postings whose sales exceed twice the item's historical mean."""
    history = clean_sales(SALES_RECORDS.read(spark, data_dir))
    start = partial(postings.start_spike_alerts, history=history)
    return as_doubles(
        _run_to_completion(start, SALES_FEED.stream(spark, data_dir), folder).drop(
            "batch_id"
        )
    )


def stream_year_monthly_sales(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the feed's total sales, distinct item count and posting count per period."""
    feed = SALES_FEED.stream(spark, data_dir)
    return as_doubles(
        _run_to_completion(live_reports.start_year_monthly_sales, feed, folder)
    )


def stream_supplier_leaderboard(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the top five suppliers for each period in the feed."""
    feed = SALES_FEED.stream(spark, data_dir)
    return as_doubles(
        _run_to_completion(live_reports.start_supplier_leaderboard, feed, folder)
    )


def stream_daily_channel_sales(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compare retail and warehouse sales by posting day and item type, separating late postings."""
    feed = SALES_FEED.stream(spark, data_dir)
    daily_sales = _run_to_completion(
        live_reports.start_daily_channel_sales, feed, folder
    )
    return as_doubles(daily_sales.drop("posting_year"))


def stream_item_year_to_date(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the year-to-date sales and latest supplier for each item in the feed."""
    feed = SALES_FEED.stream(spark, data_dir)
    return as_doubles(
        _run_to_completion(live_reports.start_item_year_to_date, feed, folder)
    )


def stream_corrections_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the latest correction for each key."""
    stream = SALES_CORRECTIONS.stream(spark, data_dir)
    return as_doubles(
        _run_to_completion(corrections.start_latest_corrections, stream, folder)
    )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the delivered CSV files and aggregate the stored table by period."""
    sales = _run_to_completion(
        deliveries.start_csv_ingest, SALES_CSV_FILES.stream(spark, data_dir), folder
    )
    return as_doubles(deliveries.ingested_by_period(sales))


def _run_to_completion(
    start: Callable[..., LiveTable], stream: DataFrame, folder: str | None
) -> DataFrame:
    return start(
        stream, folder=folder or scratch_folder(stream.sparkSession, "stream")
    ).result()

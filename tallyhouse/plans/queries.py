"""Entry points that run the batch jobs on the tables in a data directory.

Each job writes its tables under ``folder``. If none is given, it uses scratch space that is
deleted when the application ends.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.csv_text import Dialect
from tallyhouse.functions.money import as_doubles
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.plans.csv_load import load_csv_to_table
from tallyhouse.plans.evolving_table import load_with_extra_columns
from tallyhouse.plans.ledger import Ledger
from tallyhouse.plans.monthly_report import MonthlyReport
from tallyhouse.plans.report_run import run_reports
from tallyhouse.plans.resends import LatestDeliveries
from tallyhouse.plans.restatements import SalesHistory, report_impact
from tallyhouse.plans.star_schema import StarSchema
from tallyhouse.plans.vintages import VersionedSales, month_end
from tallyhouse.schema import SALES_COLUMNS
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.queries import delivered_files
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.tables import (
    SALES_CORRECTIONS,
    SALES_CSV_FILES,
    SALES_FEED,
    SALES_RECORDS,
)


def sales_report_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all standard reports from the delivered files and summarize the written exports."""
    output_dir = folder or scratch_folder(spark, "reports")
    run = run_reports(spark, SALES_CSV_FILES.path(data_dir), output_dir, "deliveries")
    return as_doubles(run.read_back().drop("data_files"))


def csv_clean_to_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the delivered files' clean rows, quarantine the rest, and return a per-file audit."""
    folder = folder or scratch_folder(spark, "csv-load")
    return as_doubles(load_csv_to_table(delivered_files(spark, data_dir), folder))


def csv_resend_replace(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    split_at: str = "2023-01-01",
) -> DataFrame:
    """Load the files delivered before ``split_at``, then the rest, and list the current files."""
    store = LatestDeliveries(spark, folder or scratch_folder(spark, "deliveries"))
    deliveries = SALES_CSV_FILES.read(spark, data_dir)
    is_before_split = col("delivered_at") < lit(split_at).cast("timestamp_ntz")
    store.load(deliveries.filter(is_before_split))
    store.load(deliveries.filter(~is_before_split))
    return as_doubles(store.summary())


def corrections_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the clean history, merge the corrections into it, and return the resulting table."""
    history = SalesHistory(spark, folder or scratch_folder(spark, "history"))
    history.rebuild(clean_sales(SALES_RECORDS.read(spark, data_dir)))
    history.merge(SALES_CORRECTIONS.read(spark, data_dir))
    return as_doubles(
        history.sales.read().select(*SALES_COLUMNS, "total_sales", "correction_id")
    )


def corrections_report_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly supplier totals and ranks that the corrections change."""
    sales = clean_sales(SALES_RECORDS.read(spark, data_dir))
    return as_doubles(report_impact(sales, SALES_CORRECTIONS.read(spark, data_dir)))


def monthly_report_refresh(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    split_at: str = "2025-01-01",
) -> DataFrame:
    """Build the report from history, add postings received before ``split_at``, then the rest."""
    monthly = MonthlyReport(spark, folder or scratch_folder(spark, "monthly-report"))
    monthly.add_history(clean_sales(SALES_RECORDS.read(spark, data_dir)))
    feed = SALES_FEED.read(spark, data_dir)
    is_before_split = col("received_at") < lit(split_at).cast("timestamp_ntz")
    monthly.add_postings(feed.filter(is_before_split))
    monthly.add_postings(feed.filter(~is_before_split))
    return as_doubles(monthly.report.read())


def sales_ledger_close(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Close the ledger, export all reports from it, and return the per-period reconciliation."""
    ledger = Ledger(spark, folder or scratch_folder(spark, "ledger"))
    ledger.close(*_read_ledger_sources(spark, data_dir))
    return as_doubles(ledger.reconciliation.read())


def sales_report_vintages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store every row version and return each period's metrics as of each past month end."""
    sales = VersionedSales(spark, folder or scratch_folder(spark, "versions"))
    records, corrections, feed = _read_ledger_sources(spark, data_dir)
    sales.rebuild(records, corrections, feed)
    changes = corrections.select("issued_at").union(feed.select("received_at"))
    return as_doubles(
        sales.monthly_vintages(changes.select(month_end("issued_at").alias("as_of")))
    )


def sales_star_schema(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the history as facts and dimensions, add the postings, and return the facts."""
    star = StarSchema(spark, folder or scratch_folder(spark, "star"))
    star.add_history(clean_sales(SALES_RECORDS.read(spark, data_dir)))
    star.add_postings(SALES_FEED.read(spark, data_dir))
    star.validate()
    return as_doubles(star.described_facts())


def csv_schema_evolution(
    spark: SparkSession, data_dir: str, folder: str | None = None, separator: str = ","
) -> DataFrame:
    """Load the delivered files' clean rows with all extra columns, and flag the top records."""
    csv = CsvFiles.from_deliveries(
        SALES_CSV_FILES.read(spark, data_dir), Dialect(separator)
    )
    return as_doubles(
        load_with_extra_columns(csv, folder or scratch_folder(spark, "csv-extras"))
    )


def _read_ledger_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        table.read(spark, data_dir)
        for table in (SALES_RECORDS, SALES_CORRECTIONS, SALES_FEED)
    ]

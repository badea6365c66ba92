"""Cleaning, profiling, sampling and audit queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import as_doubles
from tallyhouse.operators import cleaning
from tallyhouse.operators.sampling import stratified_sample
from tallyhouse.quality import audits, profiles
from tallyhouse.reports.queries import run_report
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.queries import delivered_files
from tallyhouse.sources.tables import SALES_CSV_FILES, SALES_FEED, SALES_RECORDS


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales history used by every report."""
    return as_doubles(cleaning.clean_sales(SALES_RECORDS.read(spark, data_dir)))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of each column in the raw history."""
    return profiles.null_profile(SALES_RECORDS.read(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five raw records as a preview."""
    return SALES_RECORDS.read(spark, data_dir).limit(profiles.PREVIEW_ROWS)


def stratified_record_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 1% sample of complete records, covering every year and item type."""
    complete = SALES_RECORDS.read(spark, data_dir).filter(cleaning.is_complete())
    return stratified_sample(complete, ["year", "item_type"], one_in=100)


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys and how much exact duplicate rows inflate reported sales."""
    return run_report(audits.repeated_key_audit, spark, data_dir)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records and sales that cleaning keeps or drops, by drop reason."""
    return as_doubles(audits.cleaning_audit(SALES_RECORDS.read(spark, data_dir)))


def period_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag gaps, empty months and non-calendar accounting periods that distort growth reports."""
    return run_report(audits.period_coverage_audit, spark, data_dir)


def feed_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily latency and redelivery metrics for the live postings."""
    return audits.feed_arrival_audit(SALES_FEED.read(spark, data_dir))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's header and whether the file can be loaded."""
    return profiles.csv_header_check(delivered_files(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each valid delivered file."""
    return profiles.csv_schema_inference(delivered_files(spark, data_dir))


def csv_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the schema and five delivered records; count empty and unparseable values."""
    deliveries = SALES_CSV_FILES.read(spark, data_dir)
    preview_records = CsvFiles.from_deliveries(deliveries, deal_out=False).records()
    profiles.show_preview(as_doubles(preview_records))
    return profiles.csv_load_profile(CsvFiles.from_deliveries(deliveries))

"""CSV load and export queries over the tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import as_doubles
from tallyhouse.sources.csv_export import export_sales, import_sales
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.filesystem import check_replaceable
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.tables import SALES_CSV_FILES, SALES_RECORDS

logger = logging.getLogger(__name__)


def delivered_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    """Load the depot CSV extracts from a data directory."""
    return CsvFiles.from_deliveries(SALES_CSV_FILES.read(spark, data_dir))


def csv_load_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return typed, uncleaned records from the delivered files.

    A list of rejected files and their rejection reasons is written under ``folder``, which
    defaults to a scratch directory.
    """
    csv_files = delivered_files(spark, data_dir)
    rejected_path = f"{folder or scratch_folder(spark, 'csv-load')}/rejected_files"
    check_replaceable(spark, rejected_path)
    csv_files.rejected().write.mode("overwrite").parquet(rejected_path)
    logger.info("Rejected files are listed in %s", rejected_path)
    return as_doubles(csv_files.records())


def csv_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the raw history as CSV under ``folder`` (default: scratch space) and read it back."""
    export_path = f"{folder or scratch_folder(spark, 'csv-export')}/sales_csv"
    export_sales(SALES_RECORDS.read(spark, data_dir), export_path)
    return as_doubles(import_sales(spark, export_path))

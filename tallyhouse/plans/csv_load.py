"""Load CSV files into stored tables, with an audit that accounts for every line."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when

from tallyhouse.operators.cleaning import clean_sales, missing_field_reason, is_complete
from tallyhouse.schema import CLEAN_SALES_DDL, MEASURES, PERIOD
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.scratch import Scratch, materialize
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.sources.tables import SALES_RECORDS

LOADED_SALES_DDL = f"file_id bigint, {CLEAN_SALES_DDL}"

# One row per dropped line, plus one row with a null line per rejected file.
QUARANTINE_DDL = "file_id bigint, line string, reason string"


def import_history(csv: CsvFiles, data_dir: str) -> DataFrame:
    """Write the typed, uncleaned records as the history table, which must not exist yet."""
    csv.records().to(SALES_RECORDS.schema).write.parquet(SALES_RECORDS.path(data_dir))
    return SALES_RECORDS.read(csv.files.sparkSession, data_dir)


def load_csv_to_table(csv: CsvFiles, folder: str) -> DataFrame:
    """Overwrite the ``sales`` and ``quarantine`` tables in ``folder`` and return a per-file audit.

    ``rows_read`` is counted from the input, and ``rows_kept`` and ``rows_dropped`` from the
    written tables, so the counts reconcile only if no line was lost.
    """
    spark = csv.files.sparkSession
    sales = StoredTable(spark, f"{folder}/sales", LOADED_SALES_DDL, PERIOD)
    quarantine = StoredTable(spark, f"{folder}/quarantine", QUARANTINE_DDL)
    with Scratch() as scratch:
        files = scratch.store(csv.files.select("file_id", "reason"))
        records = scratch.store(parsed_records(csv))
        sales.overwrite(clean_sales(records))
        quarantine.overwrite(_build_quarantine(files, records))
        return materialize(
            _build_load_audit(files, records, sales.read(), quarantine.read())
        )


def parsed_records(csv: CsvFiles) -> DataFrame:
    """Return the typed records, keeping the raw line only for those to be quarantined."""
    return csv.records("line").withColumn("line", when(~is_complete(), col("line")))


def _build_load_audit(
    files: DataFrame, records: DataFrame, sales: DataFrame, quarantine: DataFrame
) -> DataFrame:
    null_measure_count = expr(" + ".join(f"int({name} IS NULL)" for name in MEASURES))
    audit_inputs = (
        files.select("file_id", isnull("reason").alias("accepted")),
        records.select(
            "file_id",
            when(is_complete(), null_measure_count).otherwise(0).alias("filled"),
        ),
        sales.select("file_id", "total_sales"),
        quarantine.select("file_id", "line"),
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), audit_inputs)
        .groupBy("file_id")
        .agg(
            expr("max(accepted) AS accepted"),
            expr("count(filled) AS rows_read"),
            expr("count(total_sales) AS rows_kept"),
            expr("count(line) AS rows_dropped"),
            expr("coalesce(sum(filled), 0) AS measures_filled"),
            expr("coalesce(sum(total_sales), 0) AS total_sales"),
        )
    )


def _build_quarantine(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return the rejected files and incomplete records, each with its rejection reason."""
    rejected_files = files.select(
        "file_id", lit(None).cast("string").alias("line"), "reason"
    )
    dropped_records = records.select(
        "file_id", "line", missing_field_reason().alias("reason")
    )
    return rejected_files.union(dropped_records).filter("reason IS NOT NULL")

"""Streaming ingestion of delivered CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from tallyhouse.functions.money import round_to_cents
from tallyhouse.operators.cleaning import missing_field_reason, with_exact_amounts
from tallyhouse.operators.joins import sized_join
from tallyhouse.plans.csv_load import LOADED_SALES_DDL, parsed_records
from tallyhouse.schema import PERIOD
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.streaming.runner import LiveTable, start_query

_FILES_DDL = "file_id bigint, batch_id bigint"
_SALES_DDL = f"{LOADED_SALES_DDL}, batch_id bigint"
_LINES_DDL = f"{_SALES_DDL}, line string, reason string, outcome string"


def start_csv_ingest(
    deliveries: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Append each file's clean rows to a table exactly once; quarantine rejected rows and files.

    The outputs are ``lines/outcome=sales`` and ``lines/outcome=quarantine``. One write produces
    both, so the parsed rows are neither cached nor shuffled. ``files`` tracks the ingested file
    IDs. Each micro-batch writes its own partitions, which a replay overwrites.
    """
    spark = deliveries.sparkSession
    files = StoredTable(spark, f"{folder}/files", _FILES_DDL, ["batch_id"])
    lines = StoredTable(spark, f"{folder}/lines", _LINES_DDL, ["outcome", "batch_id"])
    sales = StoredTable(spark, f"{lines.path}/outcome=sales", _SALES_DDL, ["batch_id"])
    outcome = when(isnull("reason"), "sales").otherwise("quarantine")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingested_files = files.read().filter(col("batch_id") < batch_id)
        file_counts = (
            CsvFiles.from_deliveries(batch_df)
            .files.groupBy("file_id", "reason")
            .count()
        )
        with Scratch() as scratch:
            joined = sized_join(file_counts, ingested_files, ["file_id"], "left")
            batch_files = scratch.store(joined.withColumn("is_new", isnull("batch_id")))
            records = parsed_records(
                CsvFiles.from_deliveries(_deduplicate_new_files(batch_df, batch_files))
            )
            rejected_files = batch_files.filter("is_new AND reason IS NOT NULL").select(
                "file_id", "reason"
            )
            output_df = (
                with_exact_amounts(records.withColumn("reason", missing_field_reason()))
                .unionByName(rejected_files, allowMissingColumns=True)
                .withColumns({"outcome": outcome, "batch_id": lit(batch_id)})
            )
            lines.replace_partitions(output_df, shuffle=False)
            files.write_partition(batch_files.filter("is_new"), batch_id=batch_id)

    writer = deliveries.writeStream.foreachBatch(ingest_batch)
    return LiveTable(start_query(writer, spark, folder, interval), sales)


def ingested_by_period(sales: DataFrame) -> DataFrame:
    """Return file, record and distinct item counts and total sales for each ingested period."""
    return sales.groupBy(*PERIOD).agg(
        count_distinct("file_id").alias("files"),
        count("*").alias("total_records"),
        count_distinct("item_code").alias("distinct_items_sold"),
        round_to_cents(F.sum("total_sales")).alias("total_sales"),
    )


def _deduplicate_new_files(batch_df: DataFrame, batch_files: DataFrame) -> DataFrame:
    """Drop previously ingested files and deduplicate the rest by ``file_id``.

    Only files duplicated within the batch have their content shuffled.
    """
    duplicates = batch_files.filter("count > 1 OR NOT is_new")
    if duplicates.isEmpty():
        return batch_df
    unique_files = sized_join(
        batch_df, duplicates.select("file_id"), ["file_id"], "left_anti"
    )
    new_duplicates = sized_join(
        batch_df,
        duplicates.filter("is_new").select("file_id"),
        ["file_id"],
        "left_semi",
    )
    return unique_files.unionByName(new_duplicates.dropDuplicates(["file_id"]))

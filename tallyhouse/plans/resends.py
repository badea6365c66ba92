"""A persisted sales table in which a redelivered file replaces its previous version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.operators.joins import lookup_join, sized_join
from tallyhouse.plans.csv_load import LOADED_SALES_DDL
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.journal import JournaledTable, CommitLog
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.stored_table import StoredTable

_SALES_DDL = f"{LOADED_SALES_DDL}, load int, delivery_month int"
_FILES_DDL = """
    file_id bigint, file_name string, delivered_at timestamp_ntz, reason string,
    delivery_month int, load int
"""

# Selects the latest file in a group, along with the partition values that locate its rows.
_LATEST_DELIVERY_EXPR = "max(struct(delivered_at, file_id, load, delivery_month))"


class LatestDeliveries:
    """Cleaned rows from the latest valid file per file name, plus a registry of all files seen.

    Each load writes its latest files once, to its own partitions, and records the superseded
    files in the table's journal. Loads are idempotent and can run in any order; to recover from
    an interrupted load, rerun it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        base_table = StoredTable(
            spark, f"{folder}/sales", _SALES_DDL, ["load", "delivery_month"]
        )
        self.sales = JournaledTable(base_table, ["file_id"])
        self.files = StoredTable(spark, f"{folder}/files", _FILES_DDL, ["load"])
        self.loads = CommitLog(spark, f"{folder}/loads")

    def load(self, deliveries: DataFrame) -> None:
        """Ingest delivered files. Invalid files are registered with their rejection reason."""
        load_id = self.loads.count()
        registered = self.loads.finished(self.files)
        month = expr("year(delivered_at) * 100 + month(delivered_at)")
        deliveries = deliveries.withColumns(
            {"delivery_month": month, "load": lit(load_id)}
        )
        with Scratch() as scratch:
            incoming = scratch.store(
                self.files.conform(CsvFiles.from_deliveries(deliveries).files)
            )
            new_files = scratch.store(_exclude_files(incoming, registered))
            if new_files.isEmpty():
                return
            superseding = scratch.store(_find_superseding_files(new_files, registered))
            skipped_files = scratch.store(
                _exclude_files(incoming, superseding.select("latest.*"))
            )
            latest_files = CsvFiles.from_deliveries(
                _exclude_files(deliveries, skipped_files)
            )
            rows = clean_sales(latest_files.records("delivery_month"))
            self.sales.base.write_partition(rows, load=load_id)
            superseded = superseding.filter("ousted IS NOT NULL").select("ousted.*")
            if not superseded.isEmpty():
                self.sales.delete(superseded)
            self.files.write_partition(new_files, load=load_id)
            self.loads.add()

    def summary(self) -> DataFrame:
        """Return the current file, replaced file count, row count and sales per file name."""
        file_totals = (
            self.sales.read()
            .groupBy("file_id")
            .agg(
                count("*").alias("total_records"),
                F.sum("total_sales").alias("total_sales"),
            )
        )
        current_files = (
            self.loads.finished(self.files)
            .filter("reason IS NULL")
            .groupBy("file_name")
            .agg(
                expr(f"{_LATEST_DELIVERY_EXPR}.file_id AS file_id"),
                expr("count(*) - 1 AS replaced_files"),
            )
        )
        joined = current_files.join(file_totals, "file_id", "left").fillna(0)
        return joined.select(*current_files.columns, "total_records", "total_sales")


def _exclude_files(files: DataFrame, excluded: DataFrame) -> DataFrame:
    return sized_join(files, excluded.select("file_id"), ["file_id"], "left_anti")


def _find_superseding_files(new_files: DataFrame, registered: DataFrame) -> DataFrame:
    """Return file names whose ``latest`` file is new, with any file it supersedes (``ousted``)."""
    file_names = new_files.select("file_name").distinct()
    existing_versions = lookup_join(registered, file_names, ["file_name"], "left_semi")
    return (
        existing_versions.selectExpr("*", "false AS is_new")
        .union(new_files.selectExpr("*", "true"))
        .filter("reason IS NULL")
        .groupBy("file_name")
        .agg(
            expr(f"{_LATEST_DELIVERY_EXPR} FILTER (WHERE is_new) AS latest"),
            expr(f"{_LATEST_DELIVERY_EXPR} FILTER (WHERE NOT is_new) AS ousted"),
        )
        .filter("ousted IS NULL OR latest > ousted")
    )

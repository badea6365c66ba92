"""A stored monthly report that is refreshed incrementally with each load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tallyhouse.functions.money import exact_sum, from_micros, round_to_cents
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.operators.joins import sized_join
from tallyhouse.schema import PERIOD, TOTAL
from tallyhouse.sources import filesystem
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.stored_table import StoredTable

HISTORY_LOAD = "history"

_ENTRIES_DDL = """
    record_id bigint, item_code string, sales decimal(29,6), records bigint,
    year int, month int, load string
"""
_REPORT_DDL = """
    year int, month int, total_sales decimal(35,2), distinct_items_sold bigint,
    total_records bigint, feed_records bigint, cummulative_sales decimal(38,2)
"""


class MonthlyReport:
    """Sales, distinct items and records per period, from the history and incremental postings.

    Distinct counts are not additive, so the narrow ``entries`` table keeps the data needed to
    recompute them: the history aggregated by item and period, and the deduplicated postings. A
    load reads only the entries of the affected periods and writes to partitions keyed by its load
    ID. A rerun overwrites those partitions, so loads are idempotent, and a load is marked as
    applied only in its final step. The ID is a digest of the load's postings, so a feed that has
    grown counts as a new load.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.entries = StoredTable(
            spark, f"{folder}/entries", _ENTRIES_DDL, [*PERIOD, "load"]
        )
        self.report = StoredTable(spark, f"{folder}/report", _REPORT_DDL, ["year"])

    def add_history(self, sales: DataFrame) -> None:
        """Build the initial report from clean sales, unless the history is already loaded."""
        if filesystem.exists(self.spark, self._receipt(HISTORY_LOAD)):
            return
        entries = sales.groupBy(*PERIOD, "item_code").agg(
            exact_sum(TOTAL).alias("sales"), count("*").alias("records")
        )
        self.entries.replace_partitions(
            entries.withColumns({"record_id": lit(None), "load": lit(HISTORY_LOAD)})
        )
        self._refresh(self.entries.read(), HISTORY_LOAD)

    def add_postings(self, feed: DataFrame) -> None:
        """Add postings, deduplicated against other loads, unless this load is already applied."""
        load_id = _load_name(feed)
        if filesystem.exists(self.spark, self._receipt(load_id)):
            return
        entry_cols = {
            "sales": from_micros(col(TOTAL)),
            "records": lit(1),
            "load": lit(load_id),
        }
        with Scratch() as scratch:
            postings = scratch.store(
                clean_sales(feed)
                .select("record_id", *PERIOD, "item_code", TOTAL)
                .distinct()
            )
            # A redelivery is an exact duplicate, so only its own period needs to be checked.
            partition_filter = self.entries.partitions_of(postings)
            existing = self.entries.read().filter(
                partition_filter & ~col("load").isin(HISTORY_LOAD, load_id)
            )
            new_postings = sized_join(
                postings, existing.select("record_id"), ["record_id"], "left_anti"
            )
            self.entries.replace_partitions(new_postings.withColumns(entry_cols))
        self._refresh(self.entries.read().filter(partition_filter), load_id)

    def is_applied(self, feed: DataFrame) -> bool:
        """Return whether a load of exactly these postings has completed."""
        return filesystem.exists(self.spark, self._receipt(_load_name(feed)))

    def _refresh(self, entries: DataFrame, load_id: str) -> None:
        """Upsert the periods in ``entries`` and the running totals for the rest of their years."""
        recomputed = entries.groupBy(*PERIOD).agg(
            round_to_cents(F.sum("sales")).alias("total_sales"),
            count_distinct("item_code").alias("distinct_items_sold"),
            F.sum("records").alias("total_records"),
            count("record_id").alias("feed_records"),
            lit(True).alias("is_new"),
        )
        existing = (
            self.report.read()
            .drop("cummulative_sales")
            .withColumn("is_new", lit(False))
        )
        year_window = Window.partitionBy("year")
        period_window = Window.partitionBy(*PERIOD)
        updates = (
            existing.unionByName(recomputed)
            .withColumn("is_moved", F.max("is_new").over(year_window.orderBy("month")))
            .withColumn("is_recounted", F.max("is_new").over(period_window))
            .filter("is_new = is_recounted")
            .withColumn(
                "cummulative_sales",
                F.sum("total_sales").over(year_window.orderBy("month")),
            )
            .filter("is_moved")
        )
        with Scratch() as scratch:
            self.report.merge(scratch.store(updates), PERIOD)
        filesystem.write_metadata(
            self.spark, self._receipt(load_id), {"applied": load_id}
        )

    def _receipt(self, load_id: str) -> str:
        return f"{self.folder}/applied_loads/{load_id}"


def _load_name(feed: DataFrame) -> str:
    num_postings, digest = feed.selectExpr(
        "count(*)", "sum(xxhash64(record_id)::decimal(28))"
    ).first()
    return f"postings-{num_postings}-{int(digest or 0) % 2**64:016x}"

"""A versioned sales table for point-in-time queries and revision history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnull,
    last_day,
    lead,
    lit,
    max_by,
    struct,
    to_date,
)

from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.operators.corrections import valid_corrections
from tallyhouse.operators.joins import lookup_join, sparse_join
from tallyhouse.plans.ledger import LINEAGE_DDL, union_with_lineage
from tallyhouse.schema import CLEAN_SALES_DDL, CLEAN_SALES_DERIVED, PERIOD, RECORD_KEY
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.stored_table import StoredTable

_VERSIONS_DDL = f"{CLEAN_SALES_DDL}, {LINEAGE_DDL}, valid_from timestamp_ntz, valid_to timestamp_ntz"


class VersionedSales:
    """Every version of every row, with its validity interval (SCD Type 2).

    A version is valid from ``valid_from`` (exclusive) to ``valid_to`` (inclusive). ``valid_from``
    is null for the original history, and ``valid_to`` is null for current versions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.versions = StoredTable(
            spark, f"{folder}/versions", _VERSIONS_DDL, PERIOD, CLEAN_SALES_DERIVED
        )

    def rebuild(
        self, records: DataFrame, corrections: DataFrame, feed: DataFrame
    ) -> None:
        """Rebuild the table from the raw tables. Corrections apply to history, not to postings."""
        null_timestamp = lit(None).cast("timestamp_ntz")
        with Scratch() as scratch:
            intervals = scratch.store(
                _correction_validity_intervals(valid_corrections(corrections), scratch)
            )
            first_corrected = intervals.groupBy(*RECORD_KEY).agg(
                F.min("valid_from").alias("valid_to")
            )
            history = sparse_join(
                clean_sales(records), scratch.store(first_corrected), RECORD_KEY, "left"
            )
            postings = (
                clean_sales(feed)
                .distinct()
                .withColumnRenamed("received_at", "valid_from")
            )
            self.versions.overwrite(
                union_with_lineage(
                    self.versions,
                    history.withColumn("valid_from", null_timestamp),
                    intervals.filter("NOT is_deleted"),
                    postings.withColumn("valid_to", null_timestamp),
                )
            )

    def books_at(self, as_of: datetime | str) -> DataFrame:
        """Return a snapshot of cleaned sales with changes issued or received before ``as_of``."""
        cutoff = lit(str(as_of)).cast("timestamp_ntz")
        has_started = isnull("valid_from") | (col("valid_from") < cutoff)
        return self.versions.read().filter(
            has_started & (isnull("valid_to") | (col("valid_to") >= cutoff))
        )

    def monthly_vintages(self, month_ends: DataFrame) -> DataFrame:
        """Return metrics per period and ``as_of``, with the sales revision since the previous date.

        ``month_ends`` must include the :func:`month_end` of every change. To avoid one scan per
        date, each version is added to running totals when it starts and subtracted when it ends.
        """
        dates = month_ends.agg(collect_set("as_of")).scalar()
        deltas = _period_deltas(self.versions.read())
        period_window = Window.partitionBy(*PERIOD).orderBy("at")
        metrics = {
            "total_records": F.sum("records").over(period_window),
            "distinct_items_sold": F.sum("items").over(period_window),
            "total_sales": F.sum("sales").over(period_window),
        }
        # Forward-fill the metrics from each change until the period's next change.
        valid_dates = "filter(dates, day -> coalesce(day >= at, true) AND coalesce(day < next_at, true))"
        return (
            deltas.withColumns(metrics | {"next_at": lead("at").over(period_window)})
            .withColumn("dates", dates)
            .withColumn("as_of", explode(expr(valid_dates)))
            .selectExpr(
                "as_of", *PERIOD, *metrics, "if(as_of = at, sales, 0) AS revision"
            )
        )


def month_end(timestamp_col: str) -> Column:
    """Return the exclusive month end of ``timestamp_col``: the first day of the next month."""
    return last_day(col(timestamp_col).cast("date")) + 1


def _correction_validity_intervals(
    corrections: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the highest-ID correction per key and timestamp, valid until the key's next one.

    Corrections are windowed by key and day so that a hot key does not overload a single task.
    """
    value_cols = [
        name for name in corrections.columns if name not in (*RECORD_KEY, "issued_at")
    ]
    latest_values = max_by(struct(*value_cols), "correction_id").alias("winner")
    deduplicated = scratch.store(
        corrections.groupBy(*RECORD_KEY, col("issued_at").alias("valid_from"))
        .agg(latest_values)
        .select(
            *RECORD_KEY, "valid_from", to_date("valid_from").alias("day"), "winner.*"
        )
    )
    key_window = Window.partitionBy(*RECORD_KEY)
    day_window = Window.partitionBy(*RECORD_KEY, "day")
    next_day_starts = deduplicated.groupBy(*RECORD_KEY, "day").agg(
        lead(F.min("valid_from"))
        .over(key_window.orderBy("day"))
        .alias("first_of_next_day")
    )
    next_in_day = lead("valid_from").over(day_window.orderBy("valid_from"))
    return lookup_join(deduplicated, next_day_starts, [*RECORD_KEY, "day"]).withColumn(
        "valid_to", coalesce(next_in_day, "first_of_next_day")
    )


def _period_deltas(versions: DataFrame) -> DataFrame:
    """Return the change in each period's records, distinct items and sales per month end (``at``).

    The original history has a null ``at`` and sorts first. Versions that start and end in the same
    month are excluded.
    """
    item_keys = (*PERIOD, "item_code")
    running_count = F.sum("records").over(Window.partitionBy(*item_keys).orderBy("at"))
    item_delta = (running_count > 0).cast("int") - (
        running_count > col("records")
    ).cast("int")
    return (
        versions.withColumns(
            {"enters": month_end("valid_from"), "leaves": month_end("valid_to")}
        )
        .filter("coalesce(enters != leaves, true)")
        .selectExpr(
            *item_keys,
            "stack(2, enters, 1, total_sales, leaves, -1, -total_sales) AS (at, records, sales)",
        )
        .filter("records = 1 OR at IS NOT NULL")
        .groupBy(*item_keys, "at")
        .agg(F.sum("records").alias("records"), F.sum("sales").alias("sales"))
        .withColumn("items", item_delta)
        .groupBy(*PERIOD, "at")
        .agg(*(F.sum(name).alias(name) for name in ("records", "items", "sales")))
    )

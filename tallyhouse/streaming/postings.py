"""Append-only streaming jobs over the postings feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.functions.money import exact_sum, from_micros, ratio
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schema import CLEAN_SALES_DDL, TOTAL
from tallyhouse.sources import filesystem
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.streaming.runner import (
    LiveTable,
    deduplicate_stream,
    start_foreach_batch,
    start_query,
)

_BASELINES_DDL = "item_code string, history_sales decimal(29,6), history_records bigint"
_ALERTS_DDL = """
    record_id bigint, item_code string, supplier string, total_sales decimal(19,6),
    baseline_sales double, ratio double, batch_id bigint
"""


def clean_postings(feed: DataFrame, *columns: str) -> DataFrame:
    """Return ``record_id`` and ``columns`` of the clean postings, deduplicated by ``record_id``."""
    return deduplicate_stream(
        clean_sales(feed).select("record_id", *columns), "record_id"
    )


def start_clean_feed(
    feed: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Append each clean posting exactly once, using Spark's transactional file sink."""
    spark = feed.sparkSession
    table = StoredTable(
        spark, f"{folder}/postings", f"record_id bigint, {CLEAN_SALES_DDL}"
    )
    postings = deduplicate_stream(
        clean_sales(feed.drop("posted_at", "received_at")), "record_id"
    )
    writer = (
        table.conform(postings).writeStream.format("parquet").option("path", table.path)
    )
    return LiveTable(start_query(writer, spark, folder, interval), table)


def start_spike_alerts(
    feed: DataFrame,
    history: DataFrame,
    folder: str,
    interval: str | None = None,
    min_records: int = 12,
    factor: int = 2,
) -> LiveTable:
    """Append an alert for each posting above ``factor`` times its item's mean sales in ``history``.

    Items with fewer than ``min_records`` clean records, or without a positive mean, have no
    baseline. Baselines are persisted on the first run and reused on restart.
    """
    spark = feed.sparkSession
    baselines = StoredTable(spark, f"{folder}/baselines", _BASELINES_DDL)
    alerts = StoredTable(spark, f"{folder}/alerts", _ALERTS_DDL, ["batch_id"])
    if not filesystem.exists(spark, f"{baselines.path}/_SUCCESS"):
        baselines.overwrite(
            history.groupBy("item_code")
            .agg(
                exact_sum(TOTAL).alias("history_sales"),
                count("*").alias("history_records"),
            )
            .filter(
                (col("history_records") >= min_records) & (col("history_sales") > 0)
            )
        )
    baselines_df = baselines.read()
    history_sales = col("history_sales")
    history_count = col("history_records")
    # Multiplying by the count, rather than dividing, keeps the comparison exact.
    scaled_sales = from_micros(col(TOTAL)) * history_count

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        spikes = lookup_join(batch_df, baselines_df, ["item_code"]).filter(
            scaled_sales > history_sales * factor
        )
        metrics = {
            "baseline_sales": ratio(history_sales, history_count),
            "ratio": ratio(scaled_sales, history_sales),
        }
        alerts.write_partition(spikes.withColumns(metrics), batch_id=batch_id)

    postings = clean_postings(feed, "item_code", "supplier", TOTAL)
    return LiveTable(
        start_foreach_batch(postings, write_alerts, folder, interval), alerts
    )

"""Streaming job that maintains the latest correction for each key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from tallyhouse.operators.corrections import (
    PRECEDENCE_COLUMNS,
    latest_per_key,
    valid_corrections,
)
from tallyhouse.schema import PERIOD, RECORD_KEY, TOTAL
from tallyhouse.sources.journal import JournaledTable
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.streaming.runner import (
    LiveTable,
    deduplicate_stream,
    start_journaled_upserts,
)

_LATEST_CORRECTIONS_DDL = """
    year int, month int, supplier string, item_code string, correction_id bigint,
    is_deleted boolean, total_sales decimal(19,6), corrections bigint
"""


def start_latest_corrections(
    corrections: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain the latest correction and the correction count for each key.

    Deletes are kept as tombstones, so an older upsert that arrives late cannot restore the key.
    """
    valid_df = valid_corrections(corrections).select(
        *RECORD_KEY, *PRECEDENCE_COLUMNS, "is_deleted", TOTAL
    )
    latest_df = latest_per_key(
        deduplicate_stream(valid_df, "correction_id"), count("*").alias("corrections")
    ).withColumn(TOTAL, when(~col("is_deleted"), col(TOTAL)))
    table = StoredTable(
        corrections.sparkSession, f"{folder}/winners", _LATEST_CORRECTIONS_DDL, PERIOD
    )
    return start_journaled_upserts(
        latest_df, JournaledTable(table, RECORD_KEY), folder, interval
    )

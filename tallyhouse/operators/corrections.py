"""Validation of corrections and deduplication to the latest correction per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lower, struct, trim, when

from tallyhouse.operators.cleaning import clean_sales, missing_field_reason
from tallyhouse.schema import RECORD_KEY

CHANGE_TYPES = ("upsert", "delete")

# The latest correction takes precedence; the id breaks ties within the same minute.
PRECEDENCE_COLUMNS = ("issued_at", "correction_id")


def valid_corrections(corrections: DataFrame) -> DataFrame:
    """Clean the complete upserts and deletes, replacing ``change_type`` with ``is_deleted``."""
    supported = corrections.filter(_change_type().isin(*CHANGE_TYPES))
    flagged = supported.withColumn("is_deleted", _change_type() == "delete")
    return clean_sales(flagged.drop("change_type"))


def invalid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the corrections that cannot be applied, unchanged, with a rejection ``reason``."""
    is_supported = coalesce(_change_type().isin(*CHANGE_TYPES), lit(False))
    reason = coalesce(
        missing_field_reason(), when(~is_supported, "unknown change type")
    )
    return corrections.withColumn("reason", reason).filter("reason IS NOT NULL")


def latest_per_key(corrections: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest of the valid ``corrections`` per key, plus any per-key ``extra_aggs``.

    Uses an aggregation, so it reduces rows before the shuffle and also works on a stream.
    """
    payload_cols = [
        name
        for name in corrections.columns
        if name not in RECORD_KEY + PRECEDENCE_COLUMNS
    ]
    latest = corrections.groupBy(*RECORD_KEY).agg(
        F.max(struct(*PRECEDENCE_COLUMNS, *payload_cols)).alias("winner"), *extra_aggs
    )
    return latest.select("*", "winner.*").drop("winner")


def _change_type() -> Column:
    return lower(trim("change_type"))

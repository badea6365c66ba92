"""A slowly changing item dimension (SCD Type 2) derived from the sales records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, lead, row_number, struct

from tallyhouse.operators.ranking import deterministic_order
from tallyhouse.schema import PERIOD

TRACKED_COLUMNS = ("supplier", "item_description", "item_type")


def item_attribute_history(sales: DataFrame) -> DataFrame:
    """Build item history, with a new version whenever the supplier, description or type changes.

    If records within a period conflict, the most frequent combination of attributes is used.
    A version ends at the last observed period before the next one starts; gaps do not split it.
    """
    frequency_window = Window.partitionBy("item_code", *PERIOD).orderBy(
        deterministic_order(desc("count"), then_by=TRACKED_COLUMNS)
    )
    item_window = Window.partitionBy("item_code").orderBy("period")
    unbounded_window = item_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts_df = (
        sales.groupBy("item_code", *PERIOD, *TRACKED_COLUMNS)
        .count()
        .withColumn("place", row_number().over(frequency_window))
        .filter("place = 1")
        .select(
            "item_code",
            struct(*PERIOD).alias("period"),
            struct(*TRACKED_COLUMNS).alias("state"),
        )
        .withColumns(
            {
                "previous_state": lag("state").over(item_window),
                "previous_period": lag("period").over(item_window),
                "last_period": F.max("period").over(unbounded_window),
            }
        )
        .filter("state IS DISTINCT FROM previous_state")
    )
    superseded_after = lead("previous_period").over(item_window)
    end_period = coalesce(superseded_after, "last_period")
    return version_starts_df.select(
        "item_code",
        row_number().over(item_window).alias("version"),
        "state.*",
        col("period.year").alias("from_year"),
        col("period.month").alias("from_month"),
        end_period["year"].alias("to_year"),
        end_period["month"].alias("to_month"),
        superseded_after.isNull().alias("is_current"),
    )

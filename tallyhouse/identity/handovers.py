"""Detection of items that move from one firm to another."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, isnotnull, lag

from tallyhouse.functions.periods import is_undated
from tallyhouse.identity.firms import resolve_firms, restate_by_firm
from tallyhouse.schema import PERIOD


def supplier_handovers(sales: DataFrame) -> DataFrame:
    """Count the items handed over from one firm to another, per year and pair of firms.

    A handover occurs when an item's sole firm in a period differs from that of its previous
    single-firm period. Spellings are resolved to firms first, so typos do not count as handovers.
    Undated records are ignored, as are periods in which several firms share an item code, such as
    a catch-all code.
    """
    eligible_df = sales.filter(isnotnull("supplier") & ~is_undated())
    firm_sales_df = restate_by_firm(eligible_df, resolve_firms(sales))
    item_window = Window.partitionBy("item_code").orderBy(*PERIOD)
    return (
        firm_sales_df.groupBy("item_code", *PERIOD)
        .agg(F.min("supplier").alias("to_firm"), F.max("supplier").alias("last_firm"))
        .filter("to_firm = last_firm")
        .withColumn("from_firm", lag("to_firm").over(item_window))
        .filter("from_firm != to_firm")
        .groupBy("year", "from_firm", "to_firm")
        .agg(count_distinct("item_code").alias("items"))
    )

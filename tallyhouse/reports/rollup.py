"""Pre-aggregated tables shared by most reports to avoid repeated scans of the sales records."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.money import (
    exact_sum,
    from_micros,
    micros_sum,
    rounded_quotient,
    round_to_cents,
)
from tallyhouse.schema import ITEM, RETAIL, TOTAL, TRANSFERS, WAREHOUSE

RECORD_COUNT_COLUMN = "rolled_up_records"

_SENT = "sent_micros"
_SENDING_RECORDS = "sending_records"
_EXTREMA = ("min", "max")


def item_rollup(sales: DataFrame, keys: Sequence[str] = ITEM) -> DataFrame:
    """Aggregate cleaned sales to one row per item, including the source record count.

    Reports that group by a subset of ``keys`` and need only sums, counts and this module's
    aggregates return the same result from the rollup as from the individual records.
    """
    sum_columns = (RETAIL, TRANSFERS, WAREHOUSE, TOTAL, _SENT)
    min_max_exprs = (
        f"{func}({name}) AS {func}_{name}"
        for name in (RETAIL, WAREHOUSE)
        for func in _EXTREMA
    )
    return (
        sales.selectExpr("*", f"greatest({TRANSFERS}, 0) AS {_SENT}")
        .groupBy(*keys)
        .agg(
            *(micros_sum(name).alias(name) for name in sum_columns),
            *map(expr, min_max_exprs),
            expr(f"count(*) AS {RECORD_COUNT_COLUMN}"),
            expr(f"count_if({TRANSFERS} > 0) AS {_SENDING_RECORDS}"),
        )
    )


def supplier_rollup(sales: DataFrame) -> DataFrame:
    """Apply :func:`item_rollup` by year, supplier and type, for reports without item counts."""
    return item_rollup(sales, ("year", "supplier", "item_type"))


def outbound_transfers(sales: DataFrame) -> DataFrame:
    """Select the item type and amount of positive store transfers from records or a rollup."""
    if RECORD_COUNT_COLUMN not in sales.columns:
        return sales.filter(col(TRANSFERS) > 0).select("item_type", TRANSFERS)
    return sales.filter(col(_SENDING_RECORDS) > 0).selectExpr(
        "item_type",
        f"{_SENT} AS {TRANSFERS}",
        f"{_SENDING_RECORDS} AS {RECORD_COUNT_COLUMN}",
    )


def record_sales_extremum(
    sales: DataFrame, func: Literal["min", "max"], micros_column: str
) -> Column:
    """Build an aggregate for a channel's min or max sales per record, rounded to two decimals."""
    source_column = (
        f"{func}_{micros_column}"
        if RECORD_COUNT_COLUMN in sales.columns
        else micros_column
    )
    return round_to_cents(from_micros(expr(f"{func}({source_column})")))


def record_count(sales: DataFrame) -> Column:
    """Build an aggregate that counts source records, whether or not ``sales`` is a rollup."""
    return expr(
        f"coalesce(sum({RECORD_COUNT_COLUMN}), 0)"
        if RECORD_COUNT_COLUMN in sales.columns
        else "count(*)"
    )


def mean_per_record(sales: DataFrame, micros_column: str) -> Column:
    """Build an aggregate for the exact mean amount per record, rounded to two decimals."""
    return rounded_quotient(exact_sum(micros_column), record_count(sales))

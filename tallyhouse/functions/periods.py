"""Expressions over the ``year`` and ``month`` columns."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import col, concat_ws, floor, lag, lit, pmod, when


def year_month() -> Column:
    """Return the period label, such as ``2020-1``. It is not zero-padded, so do not sort by it."""
    return concat_ws("-", "year", "month")


def is_calendar_month() -> Column:
    """Return true for months 1-12 and false for accounting periods such as month 13."""
    return col("month").between(1, 12)


def is_undated() -> Column:
    """Return true for 1900-1, the sentinel period for records without a date.

    Totals and standard reports include it like any other period. Analyses that depend on period
    order, such as launches, handovers and gaps, must not treat it as the earliest period.
    """
    return (col("year") == 1900) & (col("month") == 1)


def month_number() -> Column:
    """Return the number of months since January of year 0, so that periods can be subtracted."""
    return col("year").cast("long") * 12 + col("month") - 1


def month_number_of(year: int, month: int) -> int:
    """Return the :func:`month_number` for the given year and month."""
    return year * 12 + month - 1


def month_number_to_period(month_index: Column) -> tuple[Column, Column]:
    """Convert a :func:`month_number` back to ``year`` and ``month`` columns."""
    year = floor(month_index / 12)
    month = pmod(month_index, lit(12)) + 1
    return year.cast("int").alias("year"), month.cast("int").alias("month")


def previous_year_value(value_col: str, year_window: WindowSpec) -> Column:
    """Return the prior year's ``value_col`` over a year-ordered window, or null after a gap."""
    is_consecutive_year = lag("year").over(year_window) + 1 == col("year")
    return when(is_consecutive_year, lag(value_col).over(year_window))

"""Schema validation and cleaning of raw sales records for all reports."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.money import MICROS_SUFFIX, to_micros
from tallyhouse.functions.periods import year_month
from tallyhouse.schema import (
    ITEM,
    MEASURES,
    NET_RETAIL,
    PERIOD,
    REQUIRED_COLUMNS,
    RETAIL,
    SALES_COLUMNS,
    TOTAL,
    TRANSFERS,
    WAREHOUSE,
)


class SalesSchemaError(ValueError):
    """Raised when the input does not conform to the sales schema."""


def conform_columns(raw: DataFrame) -> DataFrame:
    """Select the nine sales columns by name, normalizing case, padding, spacing and order.

    Periods are cast to int and item attributes to string; other columns are dropped.
    Raises :class:`SalesSchemaError` if two normalized names collide or a sales column is missing.
    """
    normalized_names = [name.strip().replace(" ", "_").lower() for name in raw.columns]
    if duplicates := [
        name for name, count in Counter(normalized_names).items() if count > 1
    ]:
        raise SalesSchemaError(f"colliding columns: {', '.join(duplicates)}")
    if missing := [name for name in SALES_COLUMNS if name not in normalized_names]:
        raise SalesSchemaError(f"missing columns: {', '.join(missing)}")
    dtypes = dict.fromkeys(PERIOD, "int") | dict.fromkeys(ITEM, "string")
    sales = raw.toDF(*normalized_names).select(*SALES_COLUMNS)
    return sales.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in dtypes.items()}
    )


def is_complete() -> Column:
    """Return whether a record has a non-null item code, year and month."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS))


def missing_field_reason() -> Column:
    """Return a record's rejection reason, such as ``missing year``, or null if it is complete."""
    missing_fields = [when(isnull(name), name) for name in REQUIRED_COLUMNS]
    return when(
        ~is_complete(), concat(lit("missing "), concat_ws(", ", *missing_fields))
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Drop incomplete records and apply :func:`with_exact_amounts`. Keep duplicates and returns."""
    return with_exact_amounts(raw.filter(is_complete()))


def with_exact_amounts(raw: DataFrame) -> DataFrame:
    """Convert the measures to micros, and add total sales, the period label and net retail sales.

    Null, NaN, infinite and out-of-range measures become 0. Total sales are retail plus warehouse
    sales; net retail sales are retail sales minus transfers. All five amounts are in micros
    (millionths), such as ``total_sales_micros``; ``as_doubles`` and ``as_decimals`` convert them
    back to the original units. Other columns, and measures already in micros, are unchanged.
    """
    unconverted_cols = [
        name for name in MEASURES if name + MICROS_SUFFIX not in raw.columns
    ]
    derived_cols = {
        TOTAL: expr(f"{RETAIL} + {WAREHOUSE}"),
        "year_month": year_month(),
        NET_RETAIL: expr(f"{RETAIL} - {TRANSFERS}"),
    }
    return (
        raw.drop("total_sales", "year_month", "net_retail_sales", TOTAL, NET_RETAIL)
        .withColumns(
            {name: coalesce(to_micros(name), lit(0)) for name in unconverted_cols}
        )
        .withColumnsRenamed({name: name + MICROS_SUFFIX for name in unconverted_cols})
        .withColumns(derived_cols)
    )

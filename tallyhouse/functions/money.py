"""Exact arithmetic on sales amounts.

Results must not depend on the order in which partitions are aggregated, so amounts are never summed
as doubles. Spark's high-precision decimals are exact but several times slower. Records therefore
store amounts as integer micros (millionths) in bigint columns with a ``_micros`` suffix, and only
sums are converted to decimals. Rounding is half away from zero, and division by zero returns null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = "decimal(18,6)"
MICROS_SUFFIX = "_micros"


def to_amount(value: Column) -> Column:
    """Cast to a decimal amount; return null for NaN, infinity and out-of-range values."""
    return value.try_cast(AMOUNT_TYPE)


def to_micros(col_name: str) -> Column:
    """Convert a column to integer micros, with the same semantics as :func:`to_amount`.

    Doubles of up to 15 digits that round-trip through scaling skip the intermediate decimal cast.
    The optimizer prunes branches that do not apply to the column's type.
    """
    double_expr = f"try_cast(`{col_name}` AS double)"
    scaled_expr = f"rint({double_expr} * 1e6)"
    via_decimal_expr = f"bigint(try_cast(`{col_name}` AS {AMOUNT_TYPE}) * 1000000)"
    return expr(f"""CASE
            WHEN typeof(`{col_name}`) LIKE 'decimal%' THEN {via_decimal_expr}
            WHEN abs({double_expr}) < 1e9 AND {scaled_expr} / 1e6 = {double_expr} THEN bigint({scaled_expr})
            WHEN abs({double_expr}) <= 1e12 THEN {via_decimal_expr}
        END""")


def from_micros(micros: Column) -> Column:
    """Convert micros to a decimal amount."""
    return (micros * expr("0.000001")).cast("decimal(19,6)")


def exact_sum(micros_col: str) -> Column:
    """Aggregate: the sum of a column of millionths, as a decimal amount.

    Whole units and their fractions are added up apart. That leaves room for 9e18 in sales and
    9e12 records, where one plain bigint sum would overflow at 9e12 in sales. A :func:`micros_sum`
    is a wide decimal, which is far cheaper to add than to divide, so it is summed as it is. The
    optimizer keeps only the branch for the column's type.
    """
    if not micros_col.endswith(MICROS_SUFFIX):
        raise ValueError(
            f"{micros_col} is not a column of millionths; add up decimals with F.sum"
        )
    split_sum = f"sum({micros_col} div 1000000) + sum(bigint({micros_col} % 1000000)) * 0.000001"
    direct_sum = f"cast(sum({micros_col}) * 0.000001 AS decimal(28,6))"
    return expr(f"if(typeof(sum({micros_col})) = 'bigint', {split_sum}, {direct_sum})")


def micros_sum(micros_col: str) -> Column:
    """Return the :func:`exact_sum` in micros, for further aggregation."""
    return (exact_sum(micros_col) * 1_000_000).cast("decimal(26,0)")


def rounded_sum(micros_col: str) -> Column:
    """Return the :func:`exact_sum` rounded to two decimal places."""
    return round_to_cents(exact_sum(micros_col))


def round_to_cents(amount: Column | str) -> Column:
    """Round a decimal amount to two decimal places."""
    return F.round(amount, 2)


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide two decimals, rounding the exact quotient once to two decimal places.

    Division at maximum precision rounds to six places, so double rounding would turn 0.0049996
    into 0.01. Shifting by four places ensures that only the division itself rounds.
    """
    max_precision_type = "decimal(38,6)"
    scaled_quotient = try_divide(
        dividend.cast(max_precision_type), divisor.cast(max_precision_type) * 10_000
    )
    return round_to_cents(scaled_quotient * 10_000)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_quotient(part * 100, total)


def growth_percent(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``; a negative denominator keeps its sign."""
    return percent(current - previous, previous)


def ratio(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient as a double."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def as_decimals(df: DataFrame) -> DataFrame:
    """Convert each ``<amount>_micros`` column to the decimal ``<amount>`` used for storage."""
    column_mapping = _get_amount_column_mapping(df)
    decimal_cols = {name: from_micros(col(name)) for name in column_mapping}
    return (
        df.withColumns(decimal_cols).withColumnsRenamed(column_mapping)
        if column_mapping
        else df
    )


def as_doubles(df: DataFrame) -> DataFrame:
    """Convert micros and decimal columns to doubles, as the final step before output."""
    column_mapping = _get_amount_column_mapping(df)
    # Division yields the nearest double as long as the micros are exactly representable as one.
    double_cols = {
        name: expr(f"if(abs({name}) < 9e15, {name} / 1e6, double({name} * 0.000001))")
        for name in column_mapping
    }
    for field in df.schema:
        if isinstance(field.dataType, DecimalType):
            double_cols.setdefault(field.name, expr(f"double(`{field.name}`)"))
    return df.withColumns(double_cols).withColumnsRenamed(column_mapping)


def _get_amount_column_mapping(df: DataFrame) -> dict[str, str]:
    micros_cols = (name for name in df.columns if name.endswith(MICROS_SUFFIX))
    return {name: name.removesuffix(MICROS_SUFFIX) for name in micros_cols}

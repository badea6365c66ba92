"""Export tables and reports as CSV files with headers, and read them back.

An export overwrites any previous export in its directory and has a header even when empty. Line
breaks in strings are replaced with spaces, keeping the files splittable for parallel reads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructType

from tallyhouse.functions.csv_text import STANDARD_DIALECT
from tallyhouse.functions.money import from_micros, to_micros
from tallyhouse.operators.cleaning import conform_columns
from tallyhouse.schema import MEASURES
from tallyhouse.sources.csv_files import parsed_numbers
from tallyhouse.sources.filesystem import check_replaceable

# Fail the read if headers differ between files, rather than silently misreading columns.
_SALES_OPTIONS = STANDARD_DIALECT.options() | {
    "header": "true",
    "enforceSchema": "false",
}

# Disable trimming: reports treat names that differ only in surrounding whitespace as distinct.
_REPORT_OPTIONS = _SALES_OPTIONS | {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_sales(records: DataFrame, path: str) -> None:
    """Write raw sales records in parallel, trimming strings and leaving invalid amounts empty."""
    amounts = {name: from_micros(to_micros(name)) for name in MEASURES}
    _overwrite(records.withColumns(amounts), path, _SALES_OPTIONS)


def import_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`export_sales`, resolving columns by header name."""
    raw_df = spark.read.options(**_SALES_OPTIONS).csv(path)
    return conform_columns(raw_df.withColumns(parsed_numbers()))


def export_report(report: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a report in row order, to one file or, for large reports, to several in parallel.

    The report is always computed in parallel; ``single_file`` only moves the result to one task.
    """
    if single_file:
        indexed_df = report.selectExpr(
            "monotonically_increasing_id() AS place", "struct(*) AS row"
        )
        report = indexed_df.repartition(1).sortWithinPartitions("place").select("row.*")
    _overwrite(report, path, _REPORT_OPTIONS)


def import_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`export_report`."""
    return spark.read.options(**_REPORT_OPTIONS).csv(path, schema)


def import_fields(
    spark: SparkSession, paths: Sequence[str], num_columns: int
) -> DataFrame:
    """Read different reports in one scan into positional string columns (``field_0``, ...)."""
    schema = ", ".join(f"field_{index} string" for index in range(num_columns))
    return spark.read.options(**_REPORT_OPTIONS).csv(
        list(paths), schema, enforceSchema=True
    )


def _overwrite(df: DataFrame, path: str, options: dict[str, str]) -> None:
    check_replaceable(df.sparkSession, path)
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    single_line_df = df.withColumns(
        {name: _replace_line_breaks(name) for name in string_columns}
    )
    single_line_df.write.mode("overwrite").options(**options).csv(path)


def _replace_line_breaks(name: str) -> Column:
    return expr(
        f"replace(replace(`{name.replace('`', '``')}`, char(13), ' '), char(10), ' ')"
    )

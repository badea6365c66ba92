"""Profiling of raw sales data: columns, data types and missing values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.csv_text import infer_common_type, infer_type_index
from tallyhouse.schema import SALES_COLUMNS, SALES_SCHEMA
from tallyhouse.sources.csv_files import CsvFiles, parsed_numbers

PREVIEW_ROWS = 5


def show_preview(records: DataFrame, rows: int = PREVIEW_ROWS) -> None:
    """Print the schema and a few records."""
    records.printSchema()
    records.show(rows)


def null_profile(raw: DataFrame) -> DataFrame:
    """Return each column's type, null count and record count. NaN and blanks are not null."""
    null_counts = {name: count_if(isnull(f"`{name}`")) for name in raw.columns}
    counts = _profile_columns(raw, raw.schema, null_count=null_counts)
    return counts.select("column_name", "data_type", "null_count", "total_records")


def csv_load_profile(csv: CsvFiles) -> DataFrame:
    """Count the empty and unparseable values in each sales column."""
    parsed = parsed_numbers()
    null_counts = {name: count_if(isnull(name)) for name in SALES_COLUMNS}
    unparsed = {
        name: count(name) - count(parsed.get(name, name)) for name in SALES_COLUMNS
    }
    metrics = {"null_count": null_counts, "unparsed_count": unparsed}
    counts = _profile_columns(csv.text_records(), SALES_SCHEMA, **metrics)
    return counts.select("column_name", "data_type", "total_records", *metrics)


def csv_header_check(csv: CsvFiles) -> DataFrame:
    """Return each file's normalised column names, missing sales columns and status."""
    return csv.files.select(
        "file_id",
        when(size("column_names") > 0, array_join("column_names", ",")).alias(
            "column_names"
        ),
        size("column_names").alias("column_count"),
        array_join("missing_columns", ",").alias("missing_columns"),
        "status",
    )


def csv_schema_inference(csv: CsvFiles) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each valid file.

    Loading never relies on this. It reveals schema drift by depot and columns with unexpected text.
    """
    inferred_types = (
        csv.values()
        .withColumn("narrowest", infer_type_index(col("text")))
        .groupBy("file_id", "index")
        .agg(infer_common_type(col("narrowest")).alias("fitting"))
    )
    columns = csv.files.filter("status = 'ok'").select(
        "file_id", posexplode("column_names").alias("index", "column_name")
    )
    return columns.join(inferred_types, ["file_id", "index"], "left").select(
        "file_id",
        (col("index") + 1).alias("column_position"),
        "column_name",
        coalesce("fitting", lit("string")).alias("inferred_type"),
    )


def _profile_columns(
    rows: DataFrame, schema: StructType, **metrics: Mapping[str, Column]
) -> DataFrame:
    """Compute all metrics in a single pass, returning one row per column of ``schema``."""
    entries = (
        struct(
            lit(field.name.upper()).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            *(
                column_exprs[field.name].alias(metric)
                for metric, column_exprs in metrics.items()
            ),
        )
        for field in schema
    )
    totals = rows.agg(
        array(*entries).alias("entries"), count("*").alias("total_records")
    )
    return totals.select(inline("entries"), "total_records")

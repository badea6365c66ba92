"""Column groups and declared schemas of the input tables."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PERIOD = ("year", "month")
ITEM = ("item_code", "item_description", "item_type", "supplier")
MEASURES = ("retail_sales", "retail_transfers", "warehouse_sales")

# Cleaned amount columns, in integer micros (millionths): the measures plus two derived amounts.
RETAIL = "retail_sales_micros"
TRANSFERS = "retail_transfers_micros"
WAREHOUSE = "warehouse_sales_micros"
TOTAL = "total_sales_micros"
NET_RETAIL = "net_retail_sales_micros"

# Records missing any of these values cannot be used in any report.
REQUIRED_COLUMNS = ("item_code", "year", "month")

# Business key used to match restatements to records. Usually, but not always, unique.
RECORD_KEY = ("year", "month", "supplier", "item_code")

SALES_SCHEMA = StructType(
    [
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("supplier", StringType()),
        StructField("item_code", StringType()),
        StructField("item_description", StringType()),
        StructField("item_type", StringType()),
        StructField("retail_sales", DoubleType()),
        StructField("retail_transfers", DoubleType()),
        StructField("warehouse_sales", DoubleType()),
    ]
)
SALES_COLUMNS = tuple(SALES_SCHEMA.fieldNames())

# Storage schema for cleaned records, with amounts as decimals.
CLEAN_SALES_DDL = """
    year int, month int, supplier string, item_code string, item_description string,
    item_type string, retail_sales decimal(18,6), retail_transfers decimal(18,6),
    warehouse_sales decimal(18,6), total_sales decimal(19,6), year_month string,
    net_retail_sales decimal(19,6)
"""

# SQL expressions for the derived columns in CLEAN_SALES_DDL.
CLEAN_SALES_DERIVED = {
    "total_sales": "retail_sales + warehouse_sales",
    "year_month": "concat_ws('-', year, month)",
    "net_retail_sales": "retail_sales - retail_transfers",
}

DELIVERY_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("delivered_at", TimestampNTZType()),
        StructField("content", StringType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("posted_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *SALES_SCHEMA,
    ]
)

CORRECTION_SCHEMA = StructType(
    [
        StructField("correction_id", LongType()),
        StructField("issued_at", TimestampNTZType()),
        StructField("change_type", StringType()),
        *SALES_SCHEMA,
    ]
)

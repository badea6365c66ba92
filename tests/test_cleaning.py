"""Tests for column name normalization and sales record cleaning."""

import pytest

from tallyhouse.functions.money import as_doubles
from tallyhouse.operators.cleaning import (
    SalesSchemaError,
    clean_sales,
    conform_columns,
    missing_field_reason,
)
from tallyhouse.schema import SALES_COLUMNS
from tallyhouse.sources.tables import SALES_RECORDS
from tests.helpers import assert_same_rows, raw_frame, rows_of, sale, sales_frame


def test_cleaning_drops_only_incomplete_records_and_fills_measures(spark):
    records = [
        sale(
            2021,
            13,
            None,
            "007",
            " d ",
            None,
            retail=1.1,
            transfers=None,
            warehouse=2.2,
        ),
        sale(retail=float("nan"), transfers=0.5, warehouse=-3),
        sale(year=None),
        sale(month=None),
        sale(code=None),
    ]
    assert rows_of(sales_frame(spark, records)) == [
        (2021, 13, None, "007", " d ", None, 1.1, 0.0, 2.2, 3.3, "2021-13", 1.1),
        (2020, 1, "S", "1", "D", "T", 0.0, 0.5, -3.0, -3.0, "2020-1", -0.5),
    ]


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = clean_sales(SALES_RECORDS.read(spark, awkward_dir))
    assert_same_rows(rows_of(clean_sales(as_doubles(cleaned_df))), rows_of(cleaned_df))
    assert_same_rows(rows_of(clean_sales(cleaned_df)), rows_of(cleaned_df))


def test_rejection_reason_lists_missing_fields(spark):
    raw_df = raw_frame(spark, [sale(), sale(month=None), sale(year=None, code=None)])
    reasons = [reason for (reason,) in raw_df.select(missing_field_reason()).collect()]
    assert reasons == [None, "missing month", "missing item_code, year"]


def test_conform_columns_normalizes_names_and_order(spark):
    names = [
        "note.1",
        *(f" {name.replace('_', ' ').title()} " for name in SALES_COLUMNS[::-1]),
    ]
    raw_df = spark.createDataFrame(
        [("x", 3, "n/a", "1.5", "T", "D", 7, "S", "Mar", "2020")], names
    )
    conformed_df = conform_columns(raw_df)
    assert tuple(conformed_df.columns) == SALES_COLUMNS
    assert tuple(conformed_df.first())[:4] == (2020, None, "S", "7")


@pytest.mark.parametrize(
    "names, complaint",
    [
        ([*SALES_COLUMNS, "ITEM CODE"], "colliding columns: item_code"),
        (SALES_COLUMNS[2:], "missing columns: year, month"),
    ],
)
def test_duplicate_or_missing_columns_raise_schema_error(spark, names, complaint):
    with pytest.raises(SalesSchemaError, match=complaint):
        conform_columns(spark.createDataFrame([("1",) * len(names)], list(names)))

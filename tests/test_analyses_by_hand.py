"""Tests for audits, history tables and detailed reports against hand-calculated results."""

from datetime import date, datetime

import pytest

from tallyhouse.identity.history import item_attribute_history
from tallyhouse.models.transfers import transfer_demand_fit
from tallyhouse.plans.restatements import report_impact
from tallyhouse.quality import audits, profiles
from tallyhouse.reports import items, overview, records, suppliers, trends
from tallyhouse.schema import CORRECTION_SCHEMA, FEED_SCHEMA
from tallyhouse.sources.scratch import materialize
from tests.awkward_data import HEADER
from tests.helpers import assert_same_rows, raw_frame, rows_of, sale, sales_frame
from tests.test_csv import delivered

RECORDS = [
    *[sale(2020, 1, "A", "1", retail=10, transfers=25)] * 2,
    sale(2020, 1, "B", "2", retail=20, transfers=45, warehouse=30),
    sale(2020, 3, "A", "1", retail=5, transfers=15, warehouse=25),
    sale(2021, 1, "B", "1", retail=40, transfers=85, warehouse=20),
    sale(2021, 1, "A", "3", retail=-10, transfers=-15, warehouse=30),
]
UNDATED = sale(1900, 1, "A", "3", retail=1)


@pytest.fixture(scope="module")
def sales(spark):
    """Return sales records with totals of 10, 10, 50 and 30 in 2020, and 60 and 20 in 2021."""
    return materialize(sales_frame(spark, RECORDS))


def assert_rows(df, *expected):
    assert_same_rows(rows_of(df), expected)


def test_undated_record_does_not_create_cohort(spark):
    assert_rows(
        items.item_cohort_retention(sales_frame(spark, [*RECORDS, UNDATED])),
        (2020, 2020, 2, 100.0, 2, 100.0),
        (2020, 2021, 1, 60.0, 2, 50.0),
        (2021, 2021, 1, 20.0, 1, 100.0),
    )


def test_undated_records_are_flagged_without_creating_gap(spark):
    assert_rows(
        audits.period_coverage_audit(sales_frame(spark, [*RECORDS, UNDATED])),
        (1900, 1, 1, 1, None, "undated"),
        (2020, 1, 3, 3, None, "ok"),
        (2020, 3, 1, 1, 1, "after a gap"),
        (2021, 1, 2, 2, 9, "after a gap"),
    )


def test_cleaning_audit(spark):
    raw_records = [
        sale(retail=1, transfers=None, warehouse=float("nan")),
        sale(retail=2, warehouse=3),
        sale(None, retail=7),
        sale(month=None, code=None, retail=None, warehouse=9),
    ]
    assert_rows(
        audits.cleaning_audit(raw_frame(spark, raw_records)),
        ("kept", 2, 2, 6.0),
        ("missing year", 1, 0, 7.0),
        ("missing item_code, month", 1, 1, 9.0),
    )


def test_feed_arrival_audit(spark):
    arrival_time = datetime(2025, 1, 5, 12)
    feed = [
        *[(1, datetime(2025, 1, 3, 12), arrival_time, *sale())] * 3,
        (2, datetime(2025, 1, 3, 11), arrival_time, *sale(code=None)),
        (3, datetime(2025, 1, 5, 13), arrival_time, *sale()),
        (4, None, datetime(2025, 1, 6), *sale()),
    ]
    assert_rows(
        audits.feed_arrival_audit(spark.createDataFrame(feed, FEED_SCHEMA)),
        (date(2025, 1, 5), 3, 2, 1, 0, 1, 1, 49 * 60),
        (date(2025, 1, 6), 1, 0, 0, 1, 0, 0, None),
    )


def test_repeated_key_audit(spark):
    sales_df = sales_frame(spark, [*RECORDS, sale(2020, 1, "A", "1", retail=3)])
    assert_rows(
        audits.repeated_key_audit(sales_df), (2020, 1, "A", "1", 3, 2, 23.0, 10.0)
    )


def test_item_attribute_history(sales):
    assert_rows(
        item_attribute_history(sales),
        ("1", 1, "A", "D", "T", 2020, 1, 2020, 3, False),
        ("1", 2, "B", "D", "T", 2021, 1, 2021, 1, True),
        ("2", 1, "B", "D", "T", 2020, 1, 2020, 1, True),
        ("3", 1, "A", "D", "T", 2021, 1, 2021, 1, True),
    )


def test_item_net_retail_balance(sales):
    assert_rows(
        items.item_net_retail_balance(sales),
        ("1", 3, -85.0, -30.0, -85.0, 2021, 1),
        ("2", 1, -25.0, -25.0, -25.0, 2020, 1),
        ("3", 1, 5.0, 5.0, 5.0, 2021, 1),
    )


def test_item_month_growth(sales):
    assert_rows(
        trends.item_month_growth(sales).filter("item_code = '1'"),
        ("1", 2020, 1, 20.0, None, None, 20.0),
        ("1", 2020, 3, 30.0, 20.0, 50.0, 50.0),
        ("1", 2021, 1, 60.0, 30.0, 100.0, 60.0),
    )


def test_item_type_year_over_year(sales):
    assert_rows(
        trends.item_type_year_over_year(sales),
        ("T", 2020, 1, 70.0, None, None),
        ("T", 2020, 3, 30.0, None, None),
        ("T", 2021, 1, 80.0, 70.0, 14.29),
    )


def test_supplier_scorecard(sales):
    assert_rows(
        suppliers.supplier_scorecard(sales),
        (2020, "A", 50.0, 1, 1, 50.0, 50.0, None, None),
        (2020, "B", 50.0, 1, 1, 50.0, 40.0, None, None),
        (2021, "A", 20.0, 2, 1, 25.0, -50.0, 50.0, -60.0),
        (2021, "B", 60.0, 1, 1, 75.0, 66.67, 50.0, 20.0),
    )


def test_supplier_concentration(sales):
    assert_rows(
        suppliers.supplier_concentration(sales),
        (2020, "T", 2, 50.0, 100.0, 5000.0),
        (2021, "T", 2, 75.0, 100.0, 6250.0),
    )


def test_sales_subtotals(sales):
    assert_rows(
        overview.sales_subtotals(sales).filter(
            "grouped_by IN ('all', 'year', 'supplier')"
        ),
        ("all", None, None, None, 75.0, 105.0, 180.0, 3, 6),
        ("year", 2020, None, None, 45.0, 55.0, 100.0, 2, 4),
        ("year", 2021, None, None, 30.0, 50.0, 80.0, 2, 2),
        ("supplier", None, None, "A", 15.0, 55.0, 70.0, 2, 4),
        ("supplier", None, None, "B", 60.0, 50.0, 110.0, 2, 2),
    )


def test_sales_percentiles(sales):
    assert_rows(
        records.sales_percentiles(sales),
        (2020, "T", 4, 10.0, 10.0, 30.0, 50.0, 50.0),
        (2021, "T", 2, 20.0, 20.0, 60.0, 60.0, 60.0),
    )


def test_transfer_demand_fit(sales):
    assert_rows(transfer_demand_fit(sales), ("T", 6, 2.0, 5.0, 1.0))


def test_corrections_report_impact(spark, sales):
    corrections = [
        (1, datetime(2025, 1, 1), "upsert", *sale(2020, 1, "A", "1", retail=99)),
        (2, datetime(2025, 1, 2), "upsert", *sale(2020, 1, "A", "1", retail=25)),
        (3, datetime(2025, 1, 1), "delete", *sale(2021, 1, "A", "3")),
    ]
    assert_rows(
        report_impact(sales, spark.createDataFrame(corrections, CORRECTION_SCHEMA)),
        (2020, "A", 50.0, 55.0, 1, 1),
        (2020, "B", 50.0, 50.0, 1, 2),
        (2021, "A", 20.0, None, 2, None),
    )


def test_csv_schema_inference(spark):
    lines = [
        HEADER,
        "2020,03,2024-02-29,1,2023-02-29,,1,1,2024-01-01",
        "2021,+4,,3000000000,2023-02-28,,NaN,n/a,1",
    ]
    inferred_df = profiles.csv_schema_inference(delivered(spark, "\n".join(lines)))
    types = [
        row.inferred_type for row in inferred_df.orderBy("column_position").collect()
    ]
    assert types == "int int date bigint string string double string string".split()

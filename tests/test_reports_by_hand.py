"""Test reports on small datasets against hand-calculated results."""

import pytest

from tallyhouse.plans.report_run import STANDARD_REPORTS
from tallyhouse.quality import audits
from tallyhouse.reports import channels, items, overview, records, suppliers, trends
from tests.helpers import assert_same_rows, rows_of, sale, sales_frame


@pytest.fixture(scope="module")
def sales(spark):
    """Sales with a null supplier and type, a zero-sales month, a gap, returns and a duplicate."""
    return sales_frame(
        spark,
        [
            sale(
                2020, 1, "A", "1", "COLA", "SODA", retail=10, transfers=4, warehouse=30
            ),
            sale(
                2020, 1, "A", "1", "COLA", "SODA", retail=10, transfers=4, warehouse=30
            ),
            sale(2020, 1, "B", "2", "TEA", "TEA", retail=20, transfers=-1),
            sale(2020, 2, "B", "3", "BAG", None, transfers=1.005),
            sale(2020, 10, None, "2", "TEA", "TEA", retail=5, warehouse=-25),
            sale(2021, 1, "A", "4", "FIZZ", "SODA", retail=0.01, warehouse=19.99),
        ],
    )


EXPECTED_REPORT_ROWS = {
    overview.overall_metrics: [(45.01, 54.99, 100.0, 8.01, 4, 2, 2, 6)],
    overview.sales_distribution: [(7.5, 20.0, 0.0, 9.17, 30.0, -25.0)],
    overview.kpi_summary: [(100.0, 4, 2)],
    trends.yearly_sales: [
        (2020, 45.0, 35.0, 80.0, 3, 5),
        (2021, 0.01, 19.99, 20.0, 1, 1),
    ],
    trends.monthly_sales: [
        (1, 40.01, 79.99, 120.0, 3, 4),
        (2, 0.0, 0.0, 0.0, 1, 1),
        (10, 5.0, -25.0, -20.0, 1, 1),
    ],
    trends.month_growth_lead: [
        (2020, 1, "2020-1", 100.0, None, None, 0.0, -100.0),
        (2020, 2, "2020-2", 0.0, 100.0, -100.0, -20.0, None),
        (2020, 10, "2020-10", -20.0, 0.0, None, 20.0, -200.0),
        (2021, 1, "2021-1", 20.0, -20.0, -200.0, None, None),
    ],
    trends.cummulative_sales: [
        (2020, 1, 100.0, 100.0),
        (2020, 2, 0.0, 100.0),
        (2020, 10, -20.0, 80.0),
        (2021, 1, 20.0, 20.0),
    ],
    suppliers.top_suppliers: [
        ("A", 100.0, 20.01, 79.99, 2, 3),
        ("B", 20.0, 20.0, 0.0, 2, 2),
        (None, -20.0, 5.0, -25.0, 1, 1),
    ],
    suppliers.supplier_market_share: [
        ("A", 100.0, 100.0),
        ("B", 20.0, 20.0),
        (None, -20.0, -20.0),
    ],
    suppliers.item_per_supplier: [
        ("A", 2, 1, 100.0),
        ("B", 2, 1, 20.0),
        (None, 1, 1, -20.0),
    ],
    suppliers.top_supplier_item_combinations: [
        ("A", "SODA", 100.0, 2, 33.33),
        ("B", "TEA", 20.0, 1, 20.0),
        ("B", None, 0.0, 1, 0.0),
        (None, "TEA", -20.0, 1, -20.0),
    ],
    suppliers.top_suppliers_per_year: [
        (2020, "A", 80.0, 1),
        (2020, "B", 20.0, 2),
        (2020, None, -20.0, 3),
        (2021, "A", 20.0, 1),
    ],
    items.item_type_sales: [
        ("SODA", 100.0, 20.01, 79.99, 2, 1),
        ("TEA", 0.0, 25.0, -25.0, 1, 1),
        (None, 0.0, 0.0, 0.0, 1, 1),
    ],
    items.bottom_items: [
        ("2", "TEA", "TEA", None, -20.0),
        ("3", "BAG", None, "B", 0.0),
        ("2", "TEA", "TEA", "B", 20.0),
        ("4", "FIZZ", "SODA", "A", 20.0),
        ("1", "COLA", "SODA", "A", 80.0),
    ],
    channels.sales_comparison: [(45.01, 54.99, 8.01, 45.01)],
    channels.channel_by_item_type: [
        ("TEA", 25.0, -25.0, None),
        ("SODA", 20.01, 79.99, 20.01),
        (None, 0.0, 0.0, None),
    ],
    channels.transfer_analysis: [("SODA", 8.0, 2, 4.0), (None, 1.01, 1, 1.01)],
}


@pytest.mark.parametrize("report", EXPECTED_REPORT_ROWS)
def test_report_returns_expected_rows(sales, report):
    assert rows_of(report(sales)) == EXPECTED_REPORT_ROWS[report]


@pytest.mark.parametrize(
    "name", [name for name, report in STANDARD_REPORTS.items() if report.rollup]
)
def test_report_from_rollup_matches_report_from_records(sales, name):
    report = STANDARD_REPORTS[name]
    from_rollup_df = report.compute(report.rollup(sales))
    from_records_df = report.compute(sales)
    assert from_rollup_df.columns == from_records_df.columns
    assert rows_of(from_rollup_df) == rows_of(from_records_df)


def test_return_rate_is_relative_to_channel_gross_sales(sales):
    result_df = channels.returns_analysis(sales).filter("item_type = 'TEA'")
    assert sorted(rows_of(result_df)) == [
        (2020, "TEA", "retail", 25.0, 0.0, 0, 0.0),
        (2020, "TEA", "warehouse", 0.0, 25.0, 1, None),
    ]


def test_period_coverage_audit_flags_each_anomaly_type(spark):
    months = [1, 1, 1, 2, 5, 13]
    history = [*(sale(month=month, retail=1) for month in months), sale(month=3)]
    assert rows_of(audits.period_coverage_audit(sales_frame(spark, history))) == [
        (2020, 1, 3, 3, None, "ok"),
        (2020, 2, 1, 1, 0, "thin"),
        (2020, 3, 1, 0, 0, "no sales"),
        (2020, 5, 1, 1, 1, "after a gap"),
        (2020, 13, 1, 1, None, "not a calendar month"),
    ]


def test_top_items_breaks_ties_at_limit_by_ascending_key(sales):
    assert rows_of(items.top_items(sales, limit=2)) == [
        ("1", "COLA", "SODA", "A", 80.0, 20.0, 60.0, 10.0),
        ("2", "TEA", "TEA", "B", 20.0, 20.0, 0.0, 20.0),
    ]


def test_top_items_per_year_keeps_all_ties_at_rank_cutoff(sales):
    ranks = [
        (row[0], *row[-3:])
        for row in rows_of(records.top_items_per_year(sales, places=1))
    ]
    assert ranks == [(2020, 1, 1, 1), (2020, 1, 1, 2), (2021, 1, 1, 1)]


def test_growth_bridge_splits_change_by_new_continuing_and_lost_items(sales):
    assert_same_rows(
        rows_of(suppliers.supplier_growth_bridge(sales)),
        [
            (2021, "A", 1, 0, 1, 20.0, 0.0, -80.0, -60.0),
            (2021, "B", 0, 0, 2, 0.0, 0.0, -20.0, -20.0),
            (2021, None, 0, 0, 1, 0.0, 0.0, 20.0, 20.0),
        ],
    )


def test_largest_loss_has_largest_market_share_when_total_is_negative(spark):
    sales_df = sales_frame(
        spark, [sale(supplier="A", retail=10), sale(supplier="B", retail=-30)]
    )
    assert rows_of(suppliers.supplier_market_share(sales_df, limit=1)) == [
        ("B", -30.0, 150.0)
    ]


@pytest.mark.parametrize("gap, items_then", [(11, 2), (12, 1), (13, 1)])
def test_trailing_year_counts_item_for_eleven_months_after_last_record(
    spark, gap, items_then
):
    year, month = divmod(2020 * 12 + gap, 12)
    history = [sale(2020, 1, code="old"), sale(2020, 1), sale(year, month + 1)]
    df = suppliers.supplier_trailing_year(sales_frame(spark, history)).orderBy(
        "year", "month"
    )
    assert [row.trailing_items for row in df.collect()] == [2, items_then]


def test_pareto_classes_change_exactly_at_thresholds(spark):
    history = [
        sale(code=code, retail=amount)
        for code, amount in zip("abcde", [80, 15, 5, 0, -9])
    ]
    assert sorted(rows_of(items.item_pareto_classes(sales_frame(spark, history)))) == [
        ("a", 80.0, 1, 80.0, "A"),
        ("b", 15.0, 2, 95.0, "B"),
        ("c", 5.0, 3, 100.0, "C"),
    ]


def test_outlier_must_strictly_exceed_ten_deviations(spark):
    amounts = [9, 9, 9, 9, 9, 11, 11, 11, 11, 11, 0, 20.000001]
    history = [
        sale(month=month, retail=amount) for month, amount in enumerate(amounts, 1)
    ]
    outliers_df = items.item_sales_outliers(sales_frame(spark, history))
    assert rows_of(outliers_df) == [("1", 2020, 12, 20.000001, 10.0, 1.0, 10.000001)]

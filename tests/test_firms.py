"""Tests for supplier entity resolution. All firm names and typos are synthetic."""

import pytest

from tallyhouse.identity import firms, handovers, queries
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.reports.suppliers import top_suppliers
from tallyhouse.sources.tables import SALES_RECORDS
from tests.helpers import rows_of, sale, sales_frame

# Supplier spelling -> (expected firm, item codes with one character per record).
SPELLINGS = {
    "ACME FOODS INC": ("ACME FOODS INC", "aaabbbcc0"),
    "Acme Foods, Inc.": ("ACME FOODS INC", "z"),
    "ACME FOODS": ("ACME FOODS INC", "ab0"),
    "ACM FOODS INC": ("ACME FOODS INC", "bb"),
    "AC FOODS INC": ("ACME FOODS INC", "b"),
    "ACME FOODS IC": ("ACME FOODS INC", "c"),
    "ACME FOODS LLC": ("ACME FOODS LLC", "ddeeff0"),
    "ACNE FOODS INC": ("ACNE FOODS INC", "gghh0"),
    "BOLT TRADING CO": ("BOLT TRADING CO", "abc"),
    "?": ("?", "aa"),
    "!": ("!", "a"),
}


@pytest.fixture(scope="module")
def sales(spark):
    records = [
        sale(supplier=spelling, code=code, retail=1)
        for spelling, (_, codes) in SPELLINGS.items()
        for code in codes
    ]
    return sales_frame(spark, [*records, sale(supplier=None, retail=15)])


def test_resolves_typos_without_merging_similarly_named_firms(sales):
    resolved = {row.supplier: row.firm for row in firms.resolve_firms(sales).collect()}
    assert resolved == {spelling: firm for spelling, (firm, _) in SPELLINGS.items()}


def test_supplier_report_can_be_aggregated_by_firm(sales):
    report_df = top_suppliers(
        firms.restate_by_firm(sales, firms.resolve_firms(sales)), limit=2
    )
    assert rows_of(report_df) == [
        ("ACME FOODS INC", 17.0, 17.0, 0.0, 5, 17),
        (None, 15.0, 15.0, 0.0, 1, 1),
    ]


def test_each_spelling_includes_firm_level_metrics(sales, as_if_large):
    result_df = firms.supplier_identity_resolution(sales).filter(
        "supplier = 'ACM FOODS INC'"
    )
    assert rows_of(result_df) == [
        ("ACM FOODS INC", "ACME FOODS INC", 2, 2.0, 17.0, 17.0, 0.0, 5, 17, 1, 34.0)
    ]


def test_handover_requires_change_of_sole_supplying_firm(spark):
    suppliers_by_month = {
        "moved": [["ACME FOODS"], [None], ["BOLT TRADING"], ["BOLT TRADING"]],
        "moved back": [["ACME FOODS"], ["BOLT TRADING"], ["ACME FOODS"]],
        "mistyped": [["ACME FOODS"], ["ACM FOODS"], ["Acme Foods"], ["ACME FOODS"]],
        "shared": [["ACME FOODS"], ["ACME FOODS", "BOLT TRADING"], ["ACME FOODS"]],
    }
    records = [
        sale(month=month, supplier=supplier, code=code)
        for code, months in suppliers_by_month.items()
        for month, suppliers in enumerate(months, 1)
        for supplier in suppliers
    ]
    records.append(sale(1900, 1, supplier="BOLT TRADING", code="mistyped"))
    assert sorted(
        rows_of(handovers.supplier_handovers(sales_frame(spark, records)))
    ) == [
        (2020, "ACME FOODS", "BOLT TRADING", 2),
        (2020, "BOLT TRADING", "ACME FOODS", 1),
    ]


def test_resolution_does_not_drop_or_duplicate_spellings_or_records(spark, data_dir):
    sales_df = clean_sales(SALES_RECORDS.read(spark, data_dir)).filter(
        "supplier IS NOT NULL"
    )
    result = queries.supplier_identity_resolution(spark, data_dir).collect()
    spelling_counts = [(row.supplier, row.supplier_records) for row in result]
    assert sorted(spelling_counts) == sorted(
        rows_of(sales_df.groupBy("supplier").count())
    )
    assert (
        sum(row.firm_records for row in result if row.supplier == row.firm)
        == sales_df.count()
    )

"""Tests for the ledger, versioned sales table, star schema and schema evolution."""

from datetime import date, datetime

import pytest

from tallyhouse.functions.csv_text import Dialect
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.plans.evolving_table import load_with_extra_columns
from tallyhouse.plans.ledger import Ledger, ReconciliationError
from tallyhouse.plans.report_run import run_succeeded
from tallyhouse.plans.star_schema import IntegrityError, StarSchema
from tallyhouse.plans.vintages import VersionedSales
from tallyhouse.schema import CORRECTION_SCHEMA, FEED_SCHEMA, SALES_SCHEMA
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stored_table import StoredTable
from tests.awkward_data import HEADER
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    data_files,
    rows_of,
    sale,
    stopping_at,
)
from tests.test_csv import delivered

RECORDS = [*[sale(code="1", retail=10)] * 2, sale(code="2", retail=5), sale(code=None)]
CORRECTIONS = [
    (7, datetime(2025, 1, 10, 8), "upsert", *sale(code="1", retail=11)),
    (8, datetime(2025, 1, 10, 8), "upsert", *sale(code="1", retail=12)),
    (3, datetime(2025, 1, 10, 9), "delete", *sale(code="1")),
    *[(4, datetime(2025, 3, 1), "upsert", *sale(code="1", retail=13))] * 2,
    *[(5, datetime(2025, 3, 2), "hold", *sale(code="2"))] * 2,
]
POSTINGS = [
    *[(1, None, datetime(2025, 2, 1), *sale(code="1", retail=100))] * 2,
    (
        2,
        None,
        datetime(2025, 3, 5),
        *sale(month=2, supplier=None, code="0", retail=200),
    ),
    (3, None, datetime(2025, 3, 5), *sale(None)),
]


@pytest.fixture(scope="module")
def books(spark):
    tables = (
        (RECORDS, SALES_SCHEMA),
        (CORRECTIONS, CORRECTION_SCHEMA),
        (POSTINGS, FEED_SCHEMA),
    )
    return [materialize(spark.createDataFrame(*table).coalesce(1)) for table in tables]


def test_ledger_close_writes_reconciles_quarantines_and_reports(spark, books, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    ledger.close(*books)
    assert_same_rows(
        rows_of(ledger.rows.read().select("source", "source_id", "total_sales")),
        [
            ("history", None, 5.0),
            ("correction", 4, 13.0),
            ("posting", 1, 1e2),
            ("posting", 2, 2e2),
        ],
    )
    assert sorted(rows_of(ledger.reconciliation.read())) == [
        (2020, 1, 3, 25.0, 2, 20.0, 1, 13.0, 1, 100.0, 3, 118.0, 2),
        (2020, 2, 0, 0.0, 0, 0.0, 0, 0.0, 1, 200.0, 1, 200.0, 1),
    ]
    assert sorted(
        rows_of(ledger.quarantine.read().select("source", "source_id", "reason"))
    ) == [
        ("correction", 5, "unknown change type"),
        ("history", None, "missing item_code"),
        ("posting", 3, "missing year"),
    ]
    assert run_succeeded(spark, ledger.reports)
    assert len(list(tmp_path.glob("reports/*/*.csv"))) == 19
    (yearly_csv,) = tmp_path.glob("reports/Yearly_Sales/*.csv")
    assert yearly_csv.read_text().splitlines()[1:] == ["2020,318.00,0.00,318.00,3,4"]


def test_missing_file_fails_reconciliation_and_skips_reports(
    spark, books, tmp_path, monkeypatch
):
    original_overwrite = StoredTable.overwrite

    def overwrite_and_delete_february(table, df):
        original_overwrite(table, df)
        for path in data_files(f"{table.path}/year=2020/month=2"):
            path.unlink()

    monkeypatch.setattr(StoredTable, "overwrite", overwrite_and_delete_february)
    with pytest.raises(ReconciliationError, match="'month': 2"):
        Ledger(spark, str(tmp_path)).close(*books)
    assert not list(tmp_path.rglob("*.csv"))


def test_point_in_time_and_month_end_snapshots(spark, books, tmp_path):
    sales = VersionedSales(spark, str(tmp_path))
    sales.rebuild(*books)
    expected_totals = {
        "2025-01-10 08:00:00": [5, 10, 10],
        "2025-01-10 08:00:01": [5, 12],
        "2025-02-01": [5],
        datetime(2025, 3, 1): [5, 100],
        "2030-01-01": [5, 13, 100, 200],
    }
    for as_of, expected in expected_totals.items():
        assert (
            sorted(row.total_sales for row in sales.books_at(as_of).collect())
            == expected
        )
    february, march, april = (date(2025, month, 1) for month in (2, 3, 4))
    month_ends_df = spark.createDataFrame(
        [(february,), (march,), (april,)], "as_of date"
    )
    assert sorted(rows_of(sales.monthly_vintages(month_ends_df))) == [
        (february, 2020, 1, 1, 1, 5.0, -20.0),
        (march, 2020, 1, 2, 2, 105.0, 100.0),
        (april, 2020, 1, 3, 2, 118.0, 13.0),
        (april, 2020, 2, 1, 1, 200.0, 200.0),
    ]


@pytest.mark.parametrize("write_number", [2, 4, 5])
def test_retried_load_preserves_keys_and_is_idempotent(
    spark, books, tmp_path, write_number
):
    history_df, _, feed_df = books
    star = StarSchema(spark, str(tmp_path))
    star.add_history(clean_sales(history_df))
    with stopping_at(write_number), pytest.raises(SimulatedCrash):
        star.add_postings(feed_df)
    star.add_history(clean_sales(history_df))
    for postings_df in (feed_df.filter("record_id = 1"), feed_df, feed_df):
        star.add_postings(postings_df)
    facts_df = star.described_facts().select(
        "month",
        "supplier_key",
        "item_key",
        "supplier",
        "item_code",
        "total_sales",
        "total_records",
    )
    assert sorted(rows_of(facts_df)) == [
        (1, 1, 1, "S", "1", 120.0, 3),
        (1, 1, 2, "S", "2", 5.0, 1),
        (2, 2, 3, None, "0", 200.0, 1),
    ]


def test_fact_with_missing_dimension_row_fails_validation(spark, books, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    star.add_history(clean_sales(books[0]))
    for path in data_files(tmp_path / "items"):
        path.unlink()
    with pytest.raises(IntegrityError, match="item_key . has 0 members"):
        star.validate()


def test_extra_columns_of_any_name_are_typed_stored_and_exported(spark, tmp_path):
    contents = [
        f"{HEADER},a.b`c,Rank,Total Sales,Day\n2020,1,S,1,D,T,1,,,007,1,x,2020-04-01\n,,,,,,,,,,z",
        f"Blank,{HEADER},,A.B`C" + "\n,2020,1,S,2,D,T,5,0,0,ignored,+3000000000" * 10,
        "YEAR,LOST\n2020,1",
    ]
    csv = delivered(
        spark, *(text.replace(",", "\t") for text in contents), dialect=Dialect("\t")
    )
    loaded_df = load_with_extra_columns(csv, str(tmp_path))
    assert sorted(rows_of(loaded_df.select("is_top_record", "extras"))) == [
        (
            False,
            "A.B`C:bigint=7;DAY:date=2020-04-01;RANK:string=1;TOTAL_SALES:string=x",
        ),
        *[(True, "A.B`C:bigint=3000000000")] * 10,
    ]
    assert spark.read.parquet(str(tmp_path / "sales")).dtypes[13:] == [
        ("A.B`C", "bigint"),
        ("BLANK", "string"),
        ("DAY", "date"),
        ("RANK", "string"),
        ("EXTRA_TOTAL_SALES", "string"),
    ]
    (export_path,) = tmp_path.glob("Top_Items_Per_Year/*.csv")
    header, first_row, *other_rows = export_path.read_text().splitlines()
    assert header.endswith("sales_row_number,A.B`C,BLANK,DAY,RANK,EXTRA_TOTAL_SALES")
    assert first_row.endswith(",1,1,1,3000000000,,,,") and len(other_rows) == 9
    assert any(
        "missing columns" in path.read_text()
        for path in tmp_path.glob("_rejected/*/*.csv")
    )

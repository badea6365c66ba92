"""Tests for the shuffle volume of large jobs when no table can be broadcast."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.operators.joins import lookup_join, sparse_join
from tallyhouse.plans import star_schema
from tallyhouse.plans.ledger import Ledger
from tallyhouse.plans.vintages import VersionedSales
from tallyhouse.reports import trends
from tallyhouse.schema import CORRECTION_SCHEMA, FEED_SCHEMA
from tallyhouse.sources.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    executed_plans,
    raw_frame,
    rows_of,
    sale,
    sales_frame,
    shuffled_rows,
)
from tests.test_plans import shuffled_columns

SALES_RECORDS = [
    sale(month=month, code=str(code), retail=3, transfers=1, warehouse=4)
    for month in range(1, 13)
    for code in range(100)
]


@pytest.fixture(autouse=True)
def full_splits(configure):
    """Read small files in one task so partial aggregate rows do not scale with the core count."""
    configure({"spark.sql.files.minPartitionNum": "1"})


@pytest.fixture(scope="module")
def records(spark):
    return materialize(raw_frame(spark, SALES_RECORDS).coalesce(1))


def count_large_shuffle_stages(row_counts):
    """Count the stages that shuffled at least half as many rows as SALES_RECORDS contains."""
    return sum(2 * row_count >= len(SALES_RECORDS) for row_count in row_counts)


def test_period_rollup_avoids_shuffle_at_item_month_grain(spark, records):
    with shuffled_rows(spark) as row_counts:
        rollup_rows = trends.period_rollup(clean_sales(records)).collect()
    assert [row.distinct_items_sold for row in rollup_rows] == [100] * 25
    assert any(row_counts) and count_large_shuffle_stages(row_counts) == 0


def test_period_rollup_counts_items_in_out_of_range_months(spark):
    months = (-(2**31), -17, -16, -1, 0, 1, 12, 13, 15, 16, 17, 65, 2**31 - 1)
    periods = [(year, month) for year in (2020, 2021) for month in months]
    rows = [
        sale(*period, code=str(code), retail=0.004 * index, warehouse=9e11)
        for index, period in enumerate(periods)
        for code in (index % 3, index % 5, index)
    ]
    sales_df = materialize(sales_frame(spark, rows))
    rollup_df = materialize(trends.period_rollup(sales_df))
    for report in (
        trends.yearly_sales,
        trends.monthly_sales,
        trends.year_monthly_sales,
    ):
        assert report(rollup_df).dtypes == report(sales_df).dtypes
        assert report(rollup_df).collect() == report(sales_df).collect()


@pytest.fixture(scope="module")
def books(spark, records):
    corrections = [
        (1, datetime(2025, 1, 1), "delete", *sale(code="1")),
        (2, datetime(2025, 1, 1), "upsert", *sale(code="2", retail=10)),
    ]
    postings = [(1, None, datetime(2025, 2, 1), *sale(code="3", retail=100))]
    tables = ((corrections, CORRECTION_SCHEMA), (postings, FEED_SCHEMA))
    return records, *(
        materialize(spark.createDataFrame(*table).coalesce(1)) for table in tables
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_is_exact_despite_filter_false_positives(
    spark, as_if_large, monkeypatch, how
):
    monkeypatch.setattr("tallyhouse.operators.joins._MOST_WORDS", 1)
    df = spark.range(400).selectExpr("nullif(id % 200, 0) AS key", "id % 3 AS own")
    lookup_df = spark.range(30).selectExpr(
        "int(nullif(id % 25 * 9, 0)) AS key", "id AS other"
    )
    result_df, expected_df = (
        join(df, lookup_df, ["key"], how) for join in (sparse_join, lookup_join)
    )
    assert result_df.dtypes == expected_df.dtypes
    assert_same_rows(rows_of(result_df), rows_of(expected_df))


def test_ledger_close_shuffles_history_once(
    spark, books, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr("tallyhouse.plans.ledger.export_reports", lambda *_: None)
    ledger = Ledger(spark, str(tmp_path))
    with shuffled_rows(spark) as row_counts:
        ledger.close(*books)
    assert count_large_shuffle_stages(row_counts) == 1
    assert rows_of(ledger.reconciliation.read().filter("month = 1")) == [
        (2020, 1, 100, 700.0, 2, 14.0, 1, 10.0, 1, 100.0, 100, 796.0, 99)
    ]
    december_df = ledger.rows.read().filter("month = 12")
    derived_df = december_df.select("total_sales", "year_month", "net_retail_sales")
    assert rows_of(derived_df) == [(7.0, "2020-12", 2.0)] * 100


def test_facts_load_without_text_and_validate_without_large_shuffle(
    spark, books, tmp_path, as_if_large
):
    star = star_schema.StarSchema(spark, str(tmp_path))
    with executed_plans(spark) as plans:
        star.add_history(clean_sales(books[0]))
    fact_shuffles = [cols for cols in shuffled_columns(plans) if "month" in cols]
    assert fact_shuffles and not any(
        {"supplier", "item_description"} & cols for cols in fact_shuffles
    )
    star.add_postings(books[2])
    with shuffled_rows(spark) as row_counts:
        star.validate()
    assert any(row_counts) and count_large_shuffle_stages(row_counts) == 0
    facts_df = star.described_facts().filter("total_records > 1")
    assert rows_of(facts_df.select("month", "item_code", "total_sales")) == [
        (1, "3", 107.0)
    ]


def test_product_hash_collision_does_not_merge_facts(spark, tmp_path, monkeypatch):
    real_hash = star_schema._product_hash
    monkeypatch.setattr(
        star_schema,
        "_product_hash",
        lambda seed: real_hash(seed) if seed else F.hash("item_code"),
    )
    rows = [
        sale(description="X", kind=None, retail=1),
        sale(description=None, kind="X", retail=2),
    ]
    star = star_schema.StarSchema(spark, str(tmp_path))
    star.add_history(materialize(sales_frame(spark, rows)))
    facts_df = star.described_facts().select(
        "item_description", "item_type", "total_sales"
    )
    assert_same_rows(rows_of(facts_df), [("X", None, 1.0), (None, "X", 2.0)])


def test_versioned_sales_rebuild_shuffles_history_once(
    spark, books, tmp_path, as_if_large
):
    sales = VersionedSales(spark, str(tmp_path))
    with shuffled_rows(spark) as row_counts:
        sales.rebuild(*books)
    assert count_large_shuffle_stages(row_counts) == 1
    for as_of, total in (
        ("2025-01-01", 8400.0),
        ("2025-01-02", 8396.0),
        ("2025-03-01", 8496.0),
    ):
        assert rows_of(
            sales.books_at(as_of).agg(F.sum("total_sales").alias("sum"))
        ) == [(total,)]

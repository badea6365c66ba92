"""Tests for batch jobs with interrupted, repeated or out-of-order loads."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.plans import queries
from tallyhouse.plans.monthly_report import MonthlyReport
from tallyhouse.plans.resends import LatestDeliveries
from tallyhouse.plans.restatements import SalesHistory
from tallyhouse.schema import CORRECTION_SCHEMA, FEED_SCHEMA
from tallyhouse.sources.tables import SALES_CSV_FILES
from tests.helpers import (
    SimulatedCrash,
    assert_matches_definition,
    data_files,
    rows_of,
    sale,
    sales_frame,
    stopping_at,
)


def test_csv_load_is_idempotent_after_crash(spark, awkward_dir, tmp_path):
    with stopping_at(1), pytest.raises(SimulatedCrash):
        queries.csv_clean_to_table(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        summary_df = queries.csv_clean_to_table(spark, awkward_dir, str(tmp_path))
        assert_matches_definition(summary_df, "csv_clean_to_table", awkward_dir)
    quarantined_rows = rows_of(
        spark.read.parquet(str(tmp_path / "quarantine")).drop("file_id")
    )
    assert {("2020", "missing item_code, month"), (None, "no header")} <= set(
        quarantined_rows
    )


@pytest.mark.parametrize("first, write_number", [(0, 1), (1, 1), (1, 2)])
def test_resends_recover_from_crash_in_any_order(
    spark, awkward_dir, tmp_path, first, write_number
):
    files_df = SALES_CSV_FILES.read(spark, awkward_dir)
    first_df, second_df = (
        files_df.filter(col("file_id") % 2 == parity) for parity in (first, 1 - first)
    )
    store = LatestDeliveries(spark, str(tmp_path))
    store.load(first_df)
    initial_files = data_files(tmp_path)
    with stopping_at(write_number), pytest.raises(SimulatedCrash):
        store.load(second_df)
    store.load(second_df)
    store.load(first_df)
    assert initial_files <= data_files(tmp_path)
    summary_df = store.summary()
    assert_matches_definition(summary_df, "csv_resend_replace", awkward_dir)
    assert (
        store.sales.read().count() == summary_df.agg(F.sum("total_records")).first()[0]
    )


def test_corrections_do_not_rewrite_data_files_and_are_cleared_by_rebuild(
    spark, tmp_path
):
    def upsert(correction_id, retail):
        correction = (
            correction_id,
            datetime(2025, 1, 1),
            "upsert",
            *sale(month=2, retail=retail),
        )
        history.merge(spark.createDataFrame([correction], CORRECTION_SCHEMA))
        return sorted(
            rows_of(
                history.sales.read().select("month", "total_sales", "correction_id")
            )
        )

    sales_df = sales_frame(
        spark, [sale(month=1, retail=1), *[sale(month=2, retail=2)] * 2]
    )
    history = SalesHistory(spark, str(tmp_path))
    history.rebuild(sales_df)
    initial_files = data_files(tmp_path / "sales/year=2020")
    assert (
        upsert(8, 80)
        == upsert(8, 80)
        == upsert(7, 70)
        == [(1, 1.0, None), (2, 80.0, 8)]
    )
    assert data_files(tmp_path / "sales/year=2020") == initial_files
    history.rebuild(sales_df)
    assert upsert(7, 70) == [(1, 1.0, None), (2, 70.0, 7)]


def test_late_posting_updates_running_totals_without_reading_later_partitions(
    spark, tmp_path
):
    monthly = MonthlyReport(spark, str(tmp_path))
    monthly.add_history(
        sales_frame(spark, [sale(month=1, retail=1), sale(month=2, retail=2)])
    )
    for path in data_files(tmp_path / "entries/year=2020/month=2"):
        path.write_text("Made up for the test: not Parquet.")
    posting = (1, None, datetime(2025, 1, 1), *sale(month=1, retail=10))
    monthly.add_postings(spark.createDataFrame([posting] * 2, FEED_SCHEMA))
    assert sorted(rows_of(monthly.report.read())) == [
        (2020, 1, 11.0, 1, 2, 1, 11.0),
        (2020, 2, 2.0, 1, 1, 0, 13.0),
    ]

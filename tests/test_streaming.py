"""Tests for streaming jobs across micro-batches, with redeliveries, a crash and restarts."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.queries import csv_clean_to_table
from tallyhouse.sources.tables import (
    SALES_CORRECTIONS,
    SALES_CSV_FILES,
    SALES_FEED,
    SALES_RECORDS,
)
from tallyhouse.streaming import live_reports, queries
from tallyhouse.streaming.runner import STATE_SETTINGS
from tests.helpers import assert_matches_definition, assert_same_rows, rows_of, sale

JOBS_WITH_BATCH_SINKS = [
    (queries.stream_sales_spike_alerts, SALES_FEED),
    (queries.stream_year_monthly_sales, SALES_FEED),
    (queries.stream_supplier_leaderboard, SALES_FEED),
    (queries.stream_daily_channel_sales, SALES_FEED),
    (queries.stream_item_year_to_date, SALES_FEED),
    (queries.stream_corrections_upsert, SALES_CORRECTIONS),
    (queries.stream_csv_ingest, SALES_CSV_FILES),
]


class StreamingFileSource:
    """A file source that delivers a table as three Parquet files with overlapping rows.

    To simulate a backfill, the modification time is set to ten days ago for the second file
    delivered and to the Unix epoch for the third.
    """

    def __init__(self, table, source_dir, folder):
        self.data_dir = str(folder)
        self.rows = pq.read_table(table.path(source_dir))
        self.arrivals = Path(table.path(folder))
        self.arrivals.mkdir(parents=True)
        self.dates = iter([time.time(), time.time() - 10 * 86400, 0])
        pq.write_table(
            pq.read_table(SALES_RECORDS.path(source_dir)), SALES_RECORDS.path(folder)
        )

    def deliver(self, file_index):
        row_mask = [
            row_index % 3 == file_index or row_index % 7 == 0
            for row_index in range(len(self.rows))
        ]
        path = self.arrivals / f"{file_index}.parquet"
        pq.write_table(self.rows.filter(row_mask), path)
        os.utime(path, (0, next(self.dates)))


def test_rejected_files_and_dropped_lines_are_quarantined_once(
    spark, awkward_dir, tmp_path
):
    source = StreamingFileSource(SALES_CSV_FILES, awkward_dir, tmp_path / "in")
    for file_index in range(3):
        source.deliver(file_index)
    ingested_df = queries.stream_csv_ingest(
        spark, source.data_dir, str(tmp_path / "job")
    )
    assert_matches_definition(ingested_df, "stream_csv_ingest", awkward_dir)
    csv_clean_to_table(spark, awkward_dir, str(tmp_path / "batch"))
    quarantine_dfs = (
        spark.read.parquet(str(tmp_path / folder)).select("file_id", "line", "reason")
        for folder in ("job/lines/outcome=quarantine", "batch/quarantine")
    )
    assert_same_rows(*map(rows_of, quarantine_dfs))


def append_to_sales_feed(spark, data_dir, *records):
    rows = [(record_id, None, None, *record) for record_id, record in records]
    feed_df = spark.createDataFrame(rows, SALES_FEED.schema).repartition(1)
    feed_df.write.mode("append").parquet(SALES_FEED.path(data_dir))


def test_sales_returns_remove_top_supplier_from_live_leaderboard(spark, tmp_path):
    data_dir = str(tmp_path / "in")
    append_to_sales_feed(
        spark,
        data_dir,
        (1, sale(supplier="A", retail=30)),
        (2, sale(supplier=None, retail=10)),
    )
    feed_df = SALES_FEED.stream(spark, data_dir)
    leaderboard = live_reports.start_supplier_leaderboard(
        feed_df, str(tmp_path / "job"), "0 seconds", 1
    )
    try:
        leaderboard.query.processAllAvailable()
        assert rows_of(leaderboard.table.read()) == [(2020, 1, "A", 30.0, 75.0, 1)]
        append_to_sales_feed(spark, data_dir, (3, sale(supplier="A", retail=-24)))
        time.sleep(0.5)
        leaderboard.query.processAllAvailable()
        assert rows_of(leaderboard.table.read()) == [(2020, 1, None, 10.0, 62.5, 1)]
    finally:
        leaderboard.query.stop()


def test_starting_job_leaves_session_config_unchanged(spark, empty_dir):
    queries.stream_clean_feed(spark, empty_dir)
    assert [spark.conf.get(key, None) for key in STATE_SETTINGS] == [None] * len(
        STATE_SETTINGS
    )

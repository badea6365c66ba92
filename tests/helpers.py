"""Test helpers for building small inputs, comparing results and injecting failures."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Event
from uuid import uuid4

import duckdb
import pytest

from tallyhouse.definitions import get_sql_definition
from tallyhouse.functions.money import as_doubles
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.schema import SALES_SCHEMA
from tallyhouse.sources.stored_table import StoredTable
from tests.awkward_data import TABLES

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "DOUBLE[]": "array<double>"}

# Disable auto-broadcast and partition coalescing so small inputs get the same plans as large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def session_settings(spark, settings):
    """Override session settings and restore the original values on exit."""
    original = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def sale(
    year=2020, month=1, supplier="S", code="1", description="D", kind="T", **measures
):
    """Build a raw sales record; ``retail``, ``transfers`` and ``warehouse`` default to 0."""
    amounts = (measures.get(name, 0) for name in ("retail", "transfers", "warehouse"))
    doubles = (None if amount is None else float(amount) for amount in amounts)
    return (year, month, supplier, code, description, kind, *doubles)


def raw_frame(spark, records):
    return spark.createDataFrame(records, SALES_SCHEMA)


def sales_frame(spark, records):
    return clean_sales(raw_frame(spark, records))


def rows_of(frame):
    """Collect a DataFrame as tuples, preserving row order and converting amounts to floats."""
    return [tuple(row) for row in as_doubles(frame).collect()]


def executed_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark):
    """Yield a list populated on exit with the final plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).collect()
    plans, baseline_id = [], get_latest_execution_id()
    yield plans
    for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1):
        plans.append(
            status_store.execution(execution_id).get().physicalPlanDescription()
        )


@contextmanager
def shuffled_rows(spark):
    """Yield a list populated on exit with the block's shuffle write record counts per stage."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    counts.extend(
        status_store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )


def run_sql(statement, data_dir):
    """Run a DuckDB statement and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(table.path(data_dir)).create_view(table.name)
        result = connection.sql(statement)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_definition(frame, name, data_dir, ordered=False):
    """Assert that the DataFrame's schema and rows match the named SQL definition."""
    expected_dtypes, expected_rows = run_sql(get_sql_definition(name), data_dir)
    assert as_doubles(frame).dtypes == expected_dtypes
    assert_same_rows(rows_of(frame), expected_rows, ordered)


def assert_same_rows(actual, expected, ordered=False):
    """Assert that rows match, including duplicate counts, within a floating-point tolerance."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(found, wanted):
    if isinstance(found, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return found == wanted


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6f}" if isinstance(value, float) else "" for value in row
    ]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(write_number):
    """Simulate a partial write and a crash on the n-th ``StoredTable`` write in the block."""
    written_paths = []

    def inject_crash(write):
        def write_or_crash(table, *args):
            existing_files = set(Path(table.path).rglob("*.parquet"))
            write(table, *args)
            written_paths.append(table.path)
            if len(written_paths) == write_number:
                for path in sorted(
                    set(Path(table.path).rglob("*.parquet")) - existing_files
                )[::2]:
                    path.unlink()
                raise SimulatedCrash

        return write_or_crash

    with pytest.MonkeyPatch.context() as patch:
        for name in ("_write", "_write_folder"):
            patch.setattr(StoredTable, name, inject_crash(getattr(StoredTable, name)))
        yield


def assert_survives_lost_shuffles(spark, query, data_dir):
    """Assert that the query returns the same rows after fetch failures force stage retries."""
    expected = rows_of(query(spark, data_dir))
    # With more tasks than cores, some read the original shuffle output and some the recomputed one.
    partitions = {
        "spark.sql.shuffle.partitions": 3 * spark.sparkContext.defaultParallelism
    }
    with session_settings(
        spark, LARGE_DATA_SETTINGS | partitions
    ), _simulate_shuffle_loss(spark) as job_ids:
        actual = rows_of(query(spark, data_dir))
    status_store = spark.sparkContext._jsc.sc().statusStore()
    assert any(status_store.job(job_id).numFailedStages() for job_id in job_ids)
    assert_same_rows(actual, expected)


@contextmanager
def _simulate_shuffle_loss(spark):
    """Simulate executor loss by unregistering all of its shuffle output.

    Triggers once per job, while its final stage is partly complete. Yields the affected job IDs.
    """
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event, affected_job_ids = Event(), []

    def is_mid_final_stage(job_id):
        stage_ids = tracker.getJobInfo(job_id).stageIds
        stage = len(stage_ids) > 1 and tracker.getStageInfo(max(stage_ids))
        return (
            stage
            and 0 < stage.numCompletedTasks < stage.numTasks - stage.numActiveTasks
        )

    def drop_shuffle_outputs():
        while not stop_event.wait(0.01):
            for job_id in tracker.getActiveJobsIds():
                if job_id not in affected_job_ids and is_mid_final_stage(job_id):
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )
                    affected_job_ids.append(job_id)

    with ThreadPoolExecutor(1) as pool:
        watcher = pool.submit(drop_shuffle_outputs)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
            watcher.result()


def data_files(table_dir):
    """Return a table's Parquet file paths. Rewritten files get new names."""
    return {
        path
        for path in Path(table_dir).rglob("*.parquet")
        if "_merge" not in path.parts
    }

"""End-to-end tests for the report job."""

from decimal import Decimal
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from tallyhouse.definitions import get_sql_definition
from tallyhouse.operators.cleaning import SalesSchemaError
from tallyhouse.plans import queries
from tallyhouse.plans.report_run import (
    STANDARD_REPORTS,
    Report,
    run_reports,
    run_succeeded,
)
from tallyhouse.schema import SALES_COLUMNS
from tallyhouse.sources.tables import SALES_RECORDS
from tests.awkward_data import HEADER
from tests.helpers import run_sql


def control_totals(data_dir):
    for name in STANDARD_REPORTS:
        _, rows = run_sql(get_sql_definition(name), data_dir)
        amounts = [value for row in rows for value in row if isinstance(value, float)]
        yield name, len(rows), float(sum(Decimal(repr(amount)) for amount in amounts))


def test_summary_counts_all_records_before_cleaning(spark, data_dir, tmp_path):
    reports = {"sales_comparison": STANDARD_REPORTS["sales_comparison"]}
    run = run_reports(
        spark, SALES_RECORDS.path(data_dir), str(tmp_path), "parquet", reports
    )
    raw = pq.read_table(SALES_RECORDS.path(data_dir))
    assert run.summary["input"]["records"] == len(raw)
    assert run.summary["input"]["nulls"] == {
        name: raw[name].null_count for name in SALES_COLUMNS
    }


def failing_in_its_last_task(sales):
    sleep_expr = "java_method('java.lang.Thread', 'sleep', 2000L)"
    return sales.sparkSession.range(0, 100, numPartitions=2).selectExpr(
        f"if(id < 75, id, raise_error('writer lost ' || {sleep_expr})) AS id"
    )


def test_rerun_after_failure_matches_uninterrupted_run(
    spark, small_dir, tmp_path, configure
):
    source = SALES_RECORDS.path(small_dir)
    output = str(tmp_path)

    def read_exports():
        return sorted(
            (path.parent, path.read_text()) for path in tmp_path.rglob("*.csv")
        )

    run_reports(spark, source, output, "parquet")
    expected_exports = read_exports()
    # The v2 committer leaves the output of completed tasks in place when the job fails.
    configure({"mapreduce.fileoutputcommitter.algorithm.version": "2"})
    failing_reports = {"top_items": Report(failing_in_its_last_task)}
    with pytest.raises(SparkRuntimeException, match="writer lost"):
        run_reports(
            spark, source, output, "parquet", failing_reports, single_file=False
        )
    partial_output = {
        path.suffix or path.name for path in (tmp_path / "Top_Items").iterdir()
    }
    assert ".csv" in partial_output and "_SUCCESS" not in partial_output
    assert not run_succeeded(spark, output)
    run_reports(spark, source, output, "parquet")
    assert run_succeeded(spark, output)
    assert read_exports() == expected_exports


def test_reports_inherit_caller_local_properties_and_isolate_their_own(
    spark, empty_dir, tmp_path
):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)
    observed = {}

    def make_labelled_report(name):
        def compute(sales):
            sc.setLocalProperty("label", name)
            barrier.wait()
            observed[name] = (
                sc.getLocalProperty("caller"),
                sc.getLocalProperty("label"),
            )
            return sales

        return Report(compute)

    reports = {name: make_labelled_report(name) for name in ("one", "other")}
    sc.setLocalProperty("caller", "nightly")
    try:
        run_reports(
            spark, SALES_RECORDS.path(empty_dir), str(tmp_path), "parquet", reports
        )
    finally:
        sc.setLocalProperty("caller", None)
    assert observed == {"one": ("nightly", "one"), "other": ("nightly", "other")}


def test_run_fails_on_load_error(spark, tmp_path):
    source = str(tmp_path / "in")
    output = str(tmp_path / "out")
    with pytest.raises(AnalysisException):
        run_reports(spark, source, output)
    spark.range(1).toDF("year").write.parquet(source)
    with pytest.raises(SalesSchemaError, match="missing columns: month"):
        run_reports(spark, source, output, "parquet")
    assert not run_succeeded(spark, output)


def test_source_inside_report_directory_is_not_overwritten(spark, tmp_path):
    source = tmp_path / "Monthly_Sales/extract.csv"
    source.parent.mkdir()
    source.write_text(HEADER)
    with pytest.raises(FileExistsError, match="Monthly_Sales holds other files"):
        run_reports(spark, source.as_uri(), f"{tmp_path}/")
    assert source.read_text() == HEADER
    assert not run_succeeded(spark, str(tmp_path))

"""Tests for the physical plan properties that keep queries fast on large inputs."""

import re

import pytest

from tallyhouse.cli import QUERIES
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.plans.csv_load import parsed_records
from tallyhouse.plans.report_run import STANDARD_REPORTS
from tallyhouse.sources.queries import delivered_files
from tallyhouse.sources.tables import SALES_RECORDS
from tests.helpers import executed_plans, executed_plan

# The JVM does not JIT-compile methods larger than this many bytes; they stay interpreted.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.mark.parametrize("name", STANDARD_REPORTS)
def test_standard_report_pushes_down_filters_and_avoids_python_udfs(
    spark, small_dir, name
):
    with executed_plans(spark) as plans:
        plans.append(executed_plan(QUERIES[name](spark, small_dir)))
    scan_plans = [plan for plan in plans if "sales_records" in plan]
    assert scan_plans and all(
        "PushedFilters: [IsNotNull(" in plan for plan in scan_plans
    )
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", "".join(plans))


def test_report_prunes_unused_columns(spark, small_dir):
    plan = executed_plan(QUERIES["transfer_analysis"](spark, small_dir))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    read_columns = {field.partition(":")[0] for field in schema.split(",")}
    assert read_columns == {
        "year",
        "month",
        "item_code",
        "item_type",
        "retail_transfers",
    }


@pytest.mark.parametrize(
    "name", ["top_suppliers", "supplier_market_share", "bottom_items"]
)
def test_top_n_report_avoids_global_sort(spark, small_dir, name):
    plan = executed_plan(QUERIES[name](spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_top_n_per_group_applies_limit_before_shuffle(spark, small_dir):
    plan = executed_plan(QUERIES["top_items_per_year_by_item"](spark, small_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_ranking_shuffles_records_once_and_counts_separately(
    spark, small_dir, as_if_large
):
    plan = executed_plan(QUERIES["record_ranks_per_year"](spark, small_dir))
    pattern = (
        r"Exchange hashpartitioning\(year#\w+, _band#\w+, _tie#\w+, _block#\w+, \d+\)"
    )
    records_plan, counts_plan = plan.split("FileScan", 1)
    assert records_plan.count("Exchange") == len(re.findall(pattern, records_plan)) == 1
    assert "item_description" not in counts_plan.partition("\n")[2]


def test_csv_parsing_and_cleaning_codegen_fits_jit_limit(
    spark, small_dir, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    csv = delivered_files(spark, small_dir)
    for df in (clean_sales(csv.records()), parsed_records(csv), csv.values()):
        assert re.search(r"\*\(\d+\) Generate .*split\(", executed_plan(df))
        df.explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert 0 < max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT


def shuffled_columns(plans):
    """Return the set of input column names for each shuffle in the plans."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", "\n".join(plans))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.mark.parametrize("name", ["stream_csv_ingest", "csv_resend_replace"])
def test_normal_sized_files_and_their_lines_are_not_shuffled(
    spark, medium_dir, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    with executed_plans(spark) as plans:
        QUERIES[name](spark, medium_dir)
    shuffles = shuffled_columns(plans)
    assert shuffles and not any(
        {"content", "item_code"} & columns for columns in shuffles
    )
    for plan in plans:
        if any("line" in columns for columns in shuffled_columns([plan])):
            assert re.search(r"octet_length\(content#\d+\) > ", plan)


def test_stratified_sample_shuffles_only_candidate_rows(spark, medium_dir):
    with executed_plans(spark) as plans:
        QUERIES["stratified_record_sample"](spark, medium_dir).collect()
    shuffles = shuffled_columns(plan for plan in plans if "sales_records" in plan)
    assert shuffles and not any("item_code" in columns for columns in shuffles)


def test_report_job_scans_materialized_records_five_times(spark, small_dir, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    with executed_plans(spark) as plans:
        QUERIES["sales_report_run"](spark, small_dir)
    scans = re.findall(
        r"Location: .*(step-\w+).*\n(?:.+\n)*?ReadSchema: (.*)", "\n".join(plans)
    )
    (sales_table,) = {
        table for table, schema in scans if "net_" in schema and "rank" not in schema
    }
    assert sum(table == sales_table for table, _ in scans) == 5


@pytest.mark.parametrize(
    "name", [name for name, report in STANDARD_REPORTS.items() if report.short]
)
def test_short_report_always_outputs_single_partition(
    spark, small_dir, configure, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    report = STANDARD_REPORTS[name]
    sales_df = clean_sales(SALES_RECORDS.read(spark, small_dir))
    plan = report.compute(report.rollup(sales_df))._jdf.queryExecution().executedPlan()
    assert plan.outputPartitioning().numPartitions() == 1


def test_top_suppliers_per_year_uses_single_scan(spark, small_dir):
    top_n_df = QUERIES["top_suppliers_per_year"](spark, small_dir)
    top_n_df.collect()
    assert (
        executed_plan(top_n_df).partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )

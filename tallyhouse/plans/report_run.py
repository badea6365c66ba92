"""The report job: load, profile and clean sales, then export every report as a CSV file."""

import logging
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType, StructType

from tallyhouse.functions.csv_text import STANDARD_DIALECT, Dialect
from tallyhouse.functions.money import MICROS_SUFFIX, as_decimals
from tallyhouse.operators.cleaning import clean_sales, conform_columns
from tallyhouse.reports import channels, items, overview, records, suppliers, trends
from tallyhouse.reports.rollup import item_rollup, supplier_rollup
from tallyhouse.schema import DELIVERY_SCHEMA, SALES_COLUMNS
from tallyhouse.sources import filesystem
from tallyhouse.sources.csv_export import export_report, import_fields, import_report
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.scratch import Scratch

logger = logging.getLogger(__name__)

SOURCE_FORMATS = ("csv", "deliveries", "parquet")
SUMMARY_FILE = "_run.json"
REJECTED_FILES = "_rejected/files"

# Run reports concurrently so that their low-parallelism final stages do not idle the cluster.
CONCURRENT_EXPORTS = 16


@dataclass(frozen=True)
class Report:
    """A report definition: a function of clean sales and an optional ``rollup`` to run it on.

    A ``short`` report, such as a top-N list, already ends in a single partition, so it is written
    as one file without a shuffle.
    """

    compute: Callable[[DataFrame], DataFrame]
    rollup: Callable[[DataFrame], DataFrame] | None = None
    short: bool = False


STANDARD_REPORTS: Mapping[str, Report] = {
    "overall_metrics": Report(overview.overall_metrics, item_rollup, short=True),
    "sales_distribution": Report(
        overview.sales_distribution, supplier_rollup, short=True
    ),
    "yearly_sales": Report(trends.yearly_sales, trends.period_rollup, short=True),
    "monthly_sales": Report(trends.monthly_sales, trends.period_rollup, short=True),
    "year_monthly_sales": Report(
        trends.year_monthly_sales, trends.period_rollup, short=True
    ),
    "top_suppliers": Report(suppliers.top_suppliers, item_rollup, short=True),
    "supplier_market_share": Report(
        suppliers.supplier_market_share, supplier_rollup, short=True
    ),
    "top_items": Report(items.top_items, item_rollup, short=True),
    "item_type_sales": Report(items.item_type_sales, item_rollup),
    "bottom_items": Report(items.bottom_items, item_rollup, short=True),
    "top_items_per_year": Report(records.top_items_per_year),
    "top_suppliers_per_year": Report(suppliers.top_suppliers_per_year, supplier_rollup),
    "month_growth": Report(trends.month_growth, trends.period_rollup, short=True),
    "cummulative_sales": Report(
        trends.cummulative_sales, trends.period_rollup, short=True
    ),
    "sales_comparison": Report(channels.sales_comparison, supplier_rollup, short=True),
    "channel_by_item_type": Report(channels.channel_by_item_type, supplier_rollup),
    "transfer_analysis": Report(channels.transfer_analysis, supplier_rollup),
    "item_per_supplier": Report(suppliers.item_per_supplier, item_rollup),
    "top_supplier_item_combinations": Report(
        suppliers.top_supplier_item_combinations, item_rollup, short=True
    ),
}


@dataclass(frozen=True)
class ReportRun:
    """A completed run: its ``output`` directory, its ``summary`` and the schema of each report."""

    spark: SparkSession
    output: str
    summary: dict[str, Any]
    schemas: dict[str, StructType]

    def exported(self, report: str) -> DataFrame:
        """Read a report back from its export."""
        return import_report(
            self.spark, report_folder(self.output, report), self.schemas[report]
        )

    def read_back(self) -> DataFrame:
        """Return each export's file count, row count and control total (sum of all amounts)."""
        folders = [report_folder(self.output, report) for report in self.schemas]
        fields = import_fields(
            self.spark, folders, max(map(len, self.schemas.values()))
        )
        file_counts = Counter(path.split("/")[-2] for path in fields.inputFiles())
        # Add a zero-count placeholder row per report so that empty reports are still listed.
        placeholders = ", ".join(
            f"('{name}', {file_counts[name.title()]}, 0, 0)" for name in self.schemas
        )
        entries = self.spark.sql(
            f"VALUES {placeholders} AS entries(report, files, records, amount)"
        )
        entries = entries.union(_control_entries(fields, self.schemas))
        return entries.groupBy("report").agg(
            F.max("files").alias("data_files"),
            F.sum("records").alias("data_rows"),
            F.sum("amount").alias("control_total"),
        )


def run_reports(
    spark: SparkSession,
    source: str,
    output_dir: str,
    source_format: str = "csv",
    reports: Mapping[str, Report] = STANDARD_REPORTS,
    *,
    dialect: Dialect = STANDARD_DIALECT,
    single_file: bool = True,
    capitalised: bool = False,
) -> ReportRun:
    """Export each report to its own folder under ``output_dir``, such as ``Overall_Metrics``.

    ``source`` is a CSV file or folder (``csv``), a Parquet table with one whole CSV file per
    row (``deliveries``) or a Parquet table of sales records (``parquet``). It is read, cleaned
    and rolled up once for all reports. Without ``single_file`` a folder may hold several files.
    With ``capitalised`` the headers look like ``YEAR`` and ``Total_Sales`` instead of lower case.

    Any failure is raised. The summary status becomes ``succeeded`` only after the last export. A
    rerun overwrites every folder, including partial output from an interrupted run. A folder
    that contains anything other than an export is never overwritten.
    """
    if source_format not in SOURCE_FORMATS:
        raise ValueError(f"source format must be one of {', '.join(SOURCE_FORMATS)}")
    mark_started(spark, output_dir)
    with Scratch() as scratch:
        sales, profile = _load(
            spark, source, source_format, dialect, output_dir, scratch
        )
        logger.info("Input: %s", profile)
        return export_reports(
            sales,
            output_dir,
            profile,
            reports,
            single_file=single_file,
            capitalised=capitalised,
        )


def export_reports(
    sales: DataFrame,
    output_dir: str,
    profile: Mapping[str, Any],
    reports: Mapping[str, Report] = STANDARD_REPORTS,
    *,
    single_file: bool = True,
    capitalised: bool = False,
) -> ReportRun:
    """Run the export phase of :func:`run_reports` on clean, already materialized ``sales``.

    ``profile`` describes the input in the run summary. The standard reports scan ``sales`` five
    times: once for each of the three rollups, and twice for the top records.
    """
    if not reports or not all(name.isidentifier() for name in reports):
        raise ValueError(
            "give at least one report, each named with letters, digits and '_'"
        )
    spark = sales.sparkSession
    mark_started(spark, output_dir)

    def export(name: str, rollup: Future[DataFrame] | None) -> StructType:
        report = reports[name]
        report_df = report.compute(rollup.result() if rollup else sales)
        result = as_decimals(report_df)
        if capitalised:
            result = result.toDF(*map(_capitalise_column_name, report_df.columns))
        export_report(
            result, report_folder(output_dir, name), single_file and not report.short
        )
        logger.info("Exported %s", name)
        return result.schema

    with Scratch() as scratch, _concurrent_runner(spark) as submit:
        rollup_fns = {
            item_rollup,
            *(report.rollup for report in reports.values() if report.rollup),
        }
        rollups = {
            rollup: submit(scratch.store, rollup(sales)) for rollup in rollup_fns
        }
        export_order = sorted(
            reports, key=lambda name: reports[name].rollup is not None
        )
        exports = {
            name: submit(export, name, rollups.get(reports[name].rollup))
            for name in export_order
        }
        kpis = overview.kpi_summary(rollups[item_rollup].result()).first().asDict()
        schemas = {name: exports[name].result() for name in reports}

    logger.info("Key figures: %s", kpis)
    summary = {"status": "succeeded", "input": profile, "key_figures": kpis}
    _write_summary(spark, output_dir, summary)
    return ReportRun(spark, output_dir, summary, schemas)


def mark_started(spark: SparkSession, output_dir: str) -> None:
    """Mark the reports in ``output_dir`` as stale until a run succeeds."""
    _write_summary(spark, output_dir, {"status": "started"})


def run_succeeded(spark: SparkSession, output_dir: str) -> bool:
    """Return whether the latest run in ``output_dir`` succeeded, so its reports are consistent."""
    summary = filesystem.read_metadata(spark, f"{output_dir}/{SUMMARY_FILE}")
    return summary is not None and summary["status"] == "succeeded"


def report_folder(output_dir: str, report: str) -> str:
    """Return a report's export path: its title-cased name under ``output_dir``."""
    return f"{output_dir}/{report.title()}"


@contextmanager
def _concurrent_runner(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits steps to a thread pool; cancel pending steps on failure."""
    pool = ThreadPoolExecutor(CONCURRENT_EXPORTS)

    def submit(step: Callable[..., Any], *args: Any) -> Future:
        # Wrap each step separately, or steps would overwrite each other's job properties.
        return pool.submit(inheritable_thread_target(spark)(step), *args)

    try:
        yield submit
    finally:
        pool.shutdown(cancel_futures=True)


def _load(
    spark: SparkSession,
    source: str,
    source_format: str,
    dialect: Dialect,
    output_dir: str,
    scratch: Scratch,
) -> tuple[DataFrame, dict[str, Any]]:
    """Profile and clean the source, concurrently listing its rejected files in ``output_dir``."""
    if source_format == "parquet":
        return _profile_and_clean(conform_columns(spark.read.parquet(source)), scratch)
    if source_format == "csv":
        csv = CsvFiles.from_path(spark, source, dialect)
    else:
        deliveries = spark.read.parquet(source).select(*DELIVERY_SCHEMA.names)
        csv = CsvFiles.from_deliveries(deliveries, dialect)
    with _concurrent_runner(spark) as submit:
        load_future = submit(
            _profile_and_clean, csv.records().select(*SALES_COLUMNS), scratch
        )
        export_report(
            csv.rejected(), f"{output_dir}/{REJECTED_FILES}", single_file=False
        )
        return load_future.result()


def _profile_and_clean(
    raw: DataFrame, scratch: Scratch
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the clean sales and a profile of the raw records, from one pass over the source.

    Records are counted by the tasks that write them, so task retries do not double-count.
    """
    observation = Observation()
    null_counts = (expr(f"count_if({name} IS NULL) AS {name}") for name in raw.columns)
    observed = raw.observe(observation, expr("count(*) AS records"), *null_counts)
    sales = scratch.store(clean_sales(observed))
    counts = observation.get
    return sales, {
        "schema": dict(raw.dtypes),
        "records": counts.pop("records"),
        "nulls": counts,
    }


def _capitalise_column_name(column: str) -> str:
    """Convert record column names to upper case and computed metric names to title case."""
    if column in (*SALES_COLUMNS, "year_month") or column.endswith(MICROS_SUFFIX):
        return column.removesuffix(MICROS_SUFFIX).upper()
    return column.title().replace("Mom_", "MoM_")


def _control_entries(fields: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Return one entry per exported record, using its folder to identify the amount fields."""

    def build_when_clause(report: str, schema: StructType) -> str:
        amounts = (
            f"coalesce(cast(field_{index} AS {field.dataType.simpleString()}), 0)"
            for index, field in enumerate(schema)
            if isinstance(field.dataType, DecimalType)
        )
        total = " + ".join(["0", *amounts])
        return f"WHEN '{report.title()}' THEN ('{report}', 0, 1, cast({total} AS decimal(38,6)))"

    folder_expr = "split_part(_metadata.file_path, '/', -2)"
    when_clauses = " ".join(
        build_when_clause(report, schema) for report, schema in schemas.items()
    )
    return fields.selectExpr(f"inline(array(CASE {folder_expr} {when_clauses} END))")


def _write_summary(
    spark: SparkSession, output_dir: str, summary: dict[str, Any]
) -> None:
    filesystem.write_metadata(spark, f"{output_dir}/{SUMMARY_FILE}", summary)

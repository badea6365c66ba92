"""Command-line interface: ``python -m tallyhouse report|load|query|list``.

The master URL, memory settings and checkpoint directory come from the Spark configuration.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.csv_text import STANDARD_DIALECT, Dialect
from tallyhouse.identity import queries as identity
from tallyhouse.models import queries as models
from tallyhouse.plans import queries as plans
from tallyhouse.plans.csv_load import import_history
from tallyhouse.plans.report_run import SOURCE_FORMATS, run_reports
from tallyhouse.quality import queries as quality
from tallyhouse.quality.profiles import null_profile, show_preview
from tallyhouse.reports import queries as reports
from tallyhouse.sources import queries as sources
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.streaming import queries as streaming

# Register each function in these modules with the signature (spark, data_dir, ...) -> DataFrame.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (sources, quality, reports, identity, models, plans, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    and inspect.signature(function).return_annotation is DataFrame
}

_TRUNCATE_WIDTH = 60


class UsageError(ValueError):
    """Raised when command-line arguments are invalid or incompatible."""


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except UsageError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    report_parser = subparsers.add_parser(
        "report", help="export the standard reports as CSV"
    )
    report_parser.set_defaults(run=_report)
    report_parser.add_argument("source", help="where the sales are")
    report_parser.add_argument("output", help="gets one folder per report")
    report_parser.add_argument(
        "--format", choices=SOURCE_FORMATS, default="csv", help="default: csv"
    )
    report_parser.add_argument(
        "--many-files", action="store_true", help="write each report in parallel"
    )
    report_parser.add_argument(
        "--capitalised", action="store_true", help="headers like Total_Sales"
    )
    report_parser.add_argument(
        "--show", type=int, metavar="ROWS", help="print the top of each report"
    )

    load_parser = subparsers.add_parser(
        "load", help="profile CSV files and store them as a sales history"
    )
    load_parser.set_defaults(run=_load)
    load_parser.add_argument("source", help="a CSV file, folder or glob")
    load_parser.add_argument("data_dir", help="a data folder that has no history yet")

    for subparser in (report_parser, load_parser):
        for option, default in asdict(STANDARD_DIALECT).items():
            subparser.add_argument(
                f"--{option}", default=default, help=f"of the source, or {default}"
            )

    query_parser = subparsers.add_parser("query", help="run one query on a data folder")
    query_parser.set_defaults(run=_query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument("data_dir", help="the folder with the input tables")
    query_parser.add_argument(
        "options", nargs="*", metavar="option=value", help="see the list command"
    )
    query_parser.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show if it is not saved"
    )

    subparsers.add_parser(
        "list", help="list the queries and their options"
    ).set_defaults(run=_list)
    return parser


def _report(arguments: argparse.Namespace) -> None:
    dialect = _build_dialect(arguments)
    report_run = run_reports(
        _get_spark_session(),
        arguments.source,
        arguments.output,
        arguments.format,
        dialect=dialect,
        single_file=not arguments.many_files,
        capitalised=arguments.capitalised,
    )
    if arguments.show:
        for name in report_run.schemas:
            print(name)
            report_run.exported(name).show(arguments.show, truncate=_TRUNCATE_WIDTH)


def _load(arguments: argparse.Namespace) -> None:
    dialect = _build_dialect(arguments)
    csv_files = CsvFiles.from_path(_get_spark_session(), arguments.source, dialect)
    history_df = import_history(csv_files, arguments.data_dir)
    show_preview(history_df)
    null_profile(history_df).show()
    print(f"Rejected files: {csv_files.rejected().count()}")
    csv_files.rejected().drop("file_id").show(truncate=False)


def _query(arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.name]
    options = dict(_parse_option(query, raw_option) for raw_option in arguments.options)
    result_df = query(_get_spark_session(), arguments.data_dir, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.rows, truncate=_TRUNCATE_WIDTH)


def _list(_arguments: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        options = (
            f" [{option}={value or '...'}]"
            for option, value in _get_option_defaults(query).items()
        )
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}{''.join(options)}")


def _build_dialect(arguments: argparse.Namespace) -> Dialect:
    try:
        return Dialect(arguments.separator, arguments.quote, arguments.escape)
    except ValueError as error:
        raise UsageError(error) from error


def _get_option_defaults(
    query: Callable[..., DataFrame],
) -> dict[str, int | str | None]:
    """Return the defaults of the query's parameters after ``spark`` and ``data_dir``."""
    params = list(inspect.signature(query).parameters.values())[2:]
    return {param.name: param.default for param in params}


def _parse_option(
    query: Callable[..., DataFrame], raw_option: str
) -> tuple[str, int | str]:
    name, _, value = raw_option.partition("=")
    defaults = _get_option_defaults(query)
    if name not in defaults or not value:
        valid_options = (
            ", ".join(f"{option}=..." for option in defaults) or "no options"
        )
        raise UsageError(f"{query.__name__} takes {valid_options}, not {raw_option}")
    if not isinstance(defaults[name], int):
        return name, value
    if not value.isdecimal():
        raise UsageError(f"{name} must be a whole number, not {value}")
    return name, int(value)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("tallyhouse").getOrCreate()

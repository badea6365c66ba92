"""Command-line interface: ``python -m tallyhouse.llm REPORT DATA_DIR OUTPUT``.

The master URL, memory settings and checkpoint directory come from the Spark configuration.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import queries

REPORTS = (
    queries.repeated_substrings,
    queries.repeated_passages,
    queries.simhash_components,
    queries.compression_quality,
    queries.quality_verdicts,
    queries.benchmark_contamination,
    queries.personal_data_scan,
    queries.secret_scan,
    queries.licence_scan,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected report on the documents in a data directory and write it as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse.llm", description="Reports on a corpus."
    )
    subparsers = parser.add_subparsers(metavar="report", required=True)
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "data_dir", help="the folder with documents, labels and benchmark"
        )
        subparser.add_argument(
            "output", help="a new Parquet folder, with one row per document"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tallyhouse-llm").getOrCreate()
    args.report(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

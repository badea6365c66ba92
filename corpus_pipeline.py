"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. All stages process texts without truncation, pass through null
ids and arbitrary extra columns, and return empty output for empty input.

``python corpus_pipeline.py corpus/ runs/first`` persists every stage and resumes interrupted runs.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.documents import read_quality_labels, read_table
from tallyhouse.llm.pii import fit_pii_model, redact_pii
from tallyhouse.llm.pii_examples import generate_synthetic_examples
from tallyhouse.llm.quality_rules import drop_low_quality, fit_quality_rules
from tallyhouse.llm.queries import plan_standard_mix
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.stages import run_stages
from tallyhouse.sources.scratch import Scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the fixed rules or by decision trees fitted on the labels.

    Null and empty texts are dropped. Duplicate rows get the same result. Without labels, only the
    fixed rules apply.
    """
    return drop_low_quality(
        docs, fit_quality_rules(docs, read_quality_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of at most 2.

    Null and empty texts form one cluster. Duplicate rows collapse to one, null ids sort last, and
    ties between equal ids are broken by a hash.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept, and nothing is dropped if the benchmark is empty. Duplicate rows
    get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return redact_pii(docs, fit_pii_model(generate_synthetic_examples()))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the sources by weight into shuffled shards.

    Null and empty texts are excluded, null is treated as its own source, and duplicate rows count
    separately. Adds ``shard``, ``position`` and ``epoch``, overwriting columns with those names.
    """
    return plan_standard_mix(docs).rows()


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in a data directory.

    Each stage's output is written as Parquet to the checkpoint directory for the next stage to
    read, and is deleted once that stage's own output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with Scratch() as scratch:
        for _, stage in STAGES:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.free(*previous_outputs)
            previous_outputs = [docs]
        return scratch.keep(docs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print each stage's row count, text size and output path."""
    parser = argparse.ArgumentParser(
        description="Make a training mix from raw documents."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("folder", help="gets a table and a receipt for each stage")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    for result in run_stages(spark, STAGES, args.data_dir, args.folder):
        print(
            f"{result.stage:26}{result.rows:>15,} rows{result.text_bytes:>21,} bytes  {result.path}"
        )


if __name__ == "__main__":
    main()

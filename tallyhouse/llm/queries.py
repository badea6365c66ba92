"""Queries that run each operator on a data directory's ``documents``, with one row per document.

For operators that return text, the report contains counts and digests instead.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tallyhouse.llm.compression import fit_compression_classifier, score_by_compression
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.documents import read_quality_labels, read_table
from tallyhouse.llm.expressions import format_spans
from tallyhouse.llm.licences import scan_licences
from tallyhouse.llm.mixing import MixPlan, plan_mix, cyclic_weights
from tallyhouse.llm.passages import remove_repeated_passages
from tallyhouse.llm.pii import find_pii, fit_pii_model
from tallyhouse.llm.pii_candidates import BASE_KINDS
from tallyhouse.llm.pii_examples import generate_synthetic_examples
from tallyhouse.llm.quality_rules import fit_quality_rules, evaluate_quality
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.secret_scan import BASE_PATTERNS, scan_secrets
from tallyhouse.llm.simhash import find_near_duplicates

# Dropping a good document costs more than keeping a bad one, so the threshold is below 0.5.
MIN_QUALITY_SCORE = 0.3


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing duplicated substrings of at least 200 bytes."""
    return remove_repeats(_read_documents(spark, data_dir), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing exact and near duplicates of earlier passages."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_shared",
        (col("n_bytes") - octet_length("text")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("text", 256).alias("kept_sha256"),
        "keeper_ids",
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out 20% of labels to test on."""
    docs = _read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    classifier = fit_compression_classifier(
        docs, read_quality_labels(spark, data_dir).filter(~held_out)
    )
    return score_by_compression(docs, classifier).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the fixed and learned rules."""
    docs = _read_documents(spark, data_dir)
    results = evaluate_quality(
        docs, fit_quality_rules(docs, read_quality_labels(spark, data_dir))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *count_columns, "base_failed", "kept", "score")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences declared in each document."""
    return scan_licences(_read_documents(spark, data_dir))


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, plus counts and a digest of the strict-pattern matches."""
    findings = col("findings")
    base_spans = F.filter(findings, lambda span: span["score"].isNull())
    results = find_pii(
        _read_documents(spark, data_dir), fit_pii_model(generate_synthetic_examples())
    )
    return results.select(
        "doc_id", *_span_report_columns(findings, base_spans, BASE_KINDS)
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and the first document in its near-duplicate cluster."""
    components = find_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, radius=2
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains ``benchmark`` passages, and from which items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words each document contributes to the standard mix."""
    return plan_standard_mix(_read_documents(spark, data_dir)).usage()


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, plus counts and a digest of fixed-format matches."""
    secrets = col("secrets")
    base_spans = F.filter(secrets, lambda span: span["kind"].isin(*BASE_PATTERNS))
    results = scan_secrets(_read_documents(spark, data_dir))
    return results.select(
        "doc_id", *_span_report_columns(secrets, base_spans, BASE_PATTERNS)
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, with cyclic weights 5, 2, 1 and at most two epochs."""
    return plan_mix(docs, cyclic_weights(5, 2, 1), volume=1.5, max_epochs=2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _span_report_columns(
    spans: Column, base_spans: Column, kinds: Iterable[str]
) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]

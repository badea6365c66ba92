"""Tests for quality metrics against a Python reference, and predictions against held-out labels."""

import re

import pytest

from tallyhouse.llm.documents import read_quality_labels, read_table
from tallyhouse.llm.quality_rules import (
    drop_low_quality,
    fit_quality_rules,
    evaluate_quality,
)
from tallyhouse.llm.queries import quality_verdicts
from tests.helpers import executed_plan
from tests.llm.samples import documents, sort_rows, edge_case_rows, prose

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
ROWS = [
    (1, prose(19, 1)),
    (2, prose(20, 2)),
    (3, f"{prose(15, 3)} {prose(70, 4)} {prose(15, 3)}"),
    (4, f"{prose(15, 3)} {prose(69, 4)} {prose(15, 3)}"),
    (5, f"{prose(7, 5)} and {prose(7, 5)} or {prose(30, 6)}"),
    (6, "la " * 9),
    (7, "la " * 8),
    (8, "same\nsame\nsame\r\n \n \n\nSame\nsame"),
    (9, "#*$%&|<> @!é"),
    *edge_case_rows(),
]


def reference_quality_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngram_positions = {}
    for i in range(len(words) - 7):
        ngram_positions.setdefault(tuple(words[i : i + 8]), []).append(i)
    starts = [
        i
        for positions in ngram_positions.values()
        if len(positions) > 1
        for i in positions
    ]
    n_repeat_words = len({start + offset for start in starts for offset in range(8)})
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


@pytest.fixture(scope="module")
def untrained(spark):
    invalid_labels = [(1, None), (None, 1), (2, 7), (12345, 0)]
    labels = spark.createDataFrame(invalid_labels, "doc_id long, label int")
    return fit_quality_rules(documents(spark, ROWS), labels)


def test_metrics_and_base_rules_match_reference(spark, untrained):
    actual = evaluate_quality(documents(spark, ROWS), untrained).select(
        *BASE_COLUMNS, "base_failed"
    )
    assert sort_rows(actual.collect()) == sort_rows(
        reference_quality_metrics(*row) for row in ROWS
    )


def test_applies_only_base_rules_without_valid_labels(spark, untrained):
    docs = documents(spark, ROWS)
    filtered = drop_low_quality(docs, untrained)
    assert filtered.collect() == [
        row for row in docs.collect() if not reference_quality_metrics(*row[:2])[-1]
    ]
    assert "Exchange" not in executed_plan(filtered)


def test_empty_input_returns_no_rows(spark, untrained):
    assert evaluate_quality(documents(spark, []), untrained).collect() == []


def test_forest_is_accurate_on_held_out_labels(spark, large_dir):
    docs = read_table(spark, large_dir, "documents")
    labels = read_quality_labels(spark, large_dir)
    forest = fit_quality_rules(docs, labels.filter("doc_id % 4 != 0"), max_rows=1000)
    holdout = labels.filter("doc_id % 4 = 0")
    scored = (
        evaluate_quality(docs.join(holdout, "doc_id"), forest)
        .join(holdout, "doc_id")
        .collect()
    )
    assert sum((row.score >= 0.5) == row.label for row in scored) >= 0.99 * len(scored)
    assert all(row.kept == (not row.base_failed and row.score >= 0.5) for row in scored)
    assert any(not row.kept and not row.base_failed for row in scored)


def test_quality_verdicts_end_to_end(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").collect()
    actual = (
        quality_verdicts(spark, small_dir)
        .select(*BASE_COLUMNS, "base_failed")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        reference_quality_metrics(doc.doc_id, doc.text) for doc in docs
    )

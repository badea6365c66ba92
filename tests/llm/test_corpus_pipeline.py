"""Per-stage and end-to-end tests of the five-stage corpus pipeline, using synthetic test cases."""

import pytest

import corpus_pipeline
from tallyhouse.llm.documents import read_table
from tallyhouse.sources.scratch import materialize
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    prose,
    write_data_dir,
)

BENCHMARK_ITEM = prose(30, "item")
CLEAN = [(i, prose(60 + i, i), "ab"[i % 2]) for i in range(40)]
LOW_QUALITY = [(i, prose(60, i).replace(" ", "$$$ "), "a") for i in range(100, 120)]
DUPLICATES = [(200, CLEAN[0][1], "b"), (201, CLEAN[1][1].replace("a", "A", 3), None)]
CONTAMINATED = [(300, f"{prose(60, 300)} {BENCHMARK_ITEM}", "a")]
PII_ROW = (400, f"{prose(60, 400)} jo@example.org", "b")
REDACTED_ROW = (400, f"{prose(60, 400)} [EMAIL]", "b")
EDGE_CASES = [(*row, None) for row in edge_case_rows()]
LONG_EDGE_CASES = [row for row in EDGE_CASES if len((row[1] or "").split()) >= 20]
DISTINCT_EDGE_CASES = list(dict.fromkeys(LONG_EDGE_CASES))


def test_each_stage_affects_only_targeted_rows(spark, tmp_path):
    labels = (
        [(row[0], 1) for row in CLEAN[::2]]
        + [(row[0], 0) for row in LOW_QUALITY[::2]]
        + [(906, 1)]
    )
    rows = [*CLEAN, *LOW_QUALITY, *DUPLICATES, *CONTAMINATED, PII_ROW, *EDGE_CASES]
    data_dir = write_data_dir(spark, tmp_path, rows, labels, [(1, BENCHMARK_ITEM)])
    docs = original = read_table(spark, data_dir, "documents")
    expected_by_stage = [
        [*CLEAN, *DUPLICATES, *CONTAMINATED, PII_ROW, *LONG_EDGE_CASES],
        [*CLEAN, *CONTAMINATED, PII_ROW, *DISTINCT_EDGE_CASES],
        [*CLEAN, PII_ROW, *DISTINCT_EDGE_CASES],
        [*CLEAN, REDACTED_ROW, *DISTINCT_EDGE_CASES],
    ]
    *cleaning_stages, (_, mix) = corpus_pipeline.STAGES
    for (name, stage), expected in zip(cleaning_stages, expected_by_stage, strict=True):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == original.dtypes, name
        assert sort_rows(docs.collect()) == sort_rows(
            documents(spark, expected).collect()
        )
    mixed = (
        mix(spark, docs, data_dir)
        .filter("source IS NOT NULL")
        .select("doc_id", "text", "source")
    )
    assert sort_rows(mixed.collect()) == sort_rows([*CLEAN, REDACTED_ROW] * 2)


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_dir(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )


def test_pipeline_removes_duplicates_contamination_and_emails(spark, medium_dir):
    rows = corpus_pipeline.run(spark, medium_dir).collect()
    texts = {row.doc_id: row.text for row in rows}
    item_texts = [
        item.text for item in read_table(spark, medium_dir, "benchmark").collect()
    ]
    assert len(set(texts.values())) == len(texts) > 600
    assert not any(
        banned in text
        for text in texts.values()
        for banned in ["@", "$$$", *item_texts]
    )
    assert all(row.n_chars == len(row.text) for row in rows)
    assert len(rows) / len(texts) == pytest.approx(1.55, abs=0.15)

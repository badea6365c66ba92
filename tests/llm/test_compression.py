"""Tests for the compression classifier, evaluated against held-out labels."""

import zlib

import pytest
from pyspark.sql.functions import expr, length

from tallyhouse.llm.compression import fit_compression_classifier, score_by_compression
from tallyhouse.llm.documents import (
    collect_labelled_sample,
    read_quality_labels,
    read_table,
)
from tallyhouse.llm.queries import compression_quality
from tests.llm.samples import documents, edge_case_rows, prose


def shouted(count, seed):
    return prose(count, seed).upper().replace(" ", "!! ")


def labels_frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_dir):
    scores = compression_quality(spark, large_dir).filter("held_out")
    rows = scores.join(read_quality_labels(spark, large_dir), "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows)
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert sum(row.predicted == row.label for row in rows) >= 0.98 * len(rows)
    assert sum(row.score - row.label for row in rows) == pytest.approx(
        0, abs=0.02 * len(rows)
    )


def test_scores_are_independent_of_held_out_labels_and_extra_columns(
    spark, small_dir, tmp_path
):
    flipped_quality = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels = read_table(spark, small_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = (
        read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    original, modified = (
        compression_quality(spark, f"{path}") for path in (small_dir, tmp_path)
    )
    assert sorted(original.collect()) == sorted(modified.collect())


def test_scores_edge_cases_and_uses_full_text_of_long_documents(spark):
    examples = [(i, (prose if i % 2 else shouted)(80, i)) for i in range(60)]
    docs = documents(
        spark,
        [*examples, (70, f"{prose(300, 0)} {shouted(9000, 1)}"), *edge_case_rows()],
    )
    labels = labels_frame(
        spark, [(i, i % 2) for i in range(60)] + [(901, 1), (1, 1), (2, None)]
    )
    classifier = fit_compression_classifier(docs, labels)
    scored_rows = score_by_compression(docs, classifier).collect()
    scores = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == docs.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert (
        scores[901][1:] == scores[902][1:]
        and scores[901].advantage == classifier.typical
    )
    assert scores[70].score < 0.3 < 0.7 < scores[906].score


def test_builds_dictionary_for_class_with_mostly_null_texts(spark):
    docs = documents(
        spark, [(i, None if i % 500 else prose(200, i)) for i in range(2000)]
    )
    labels = labels_frame(spark, [(i, 1) for i in range(2000)])
    dictionaries = fit_compression_classifier(
        docs, labels, dictionary_bytes=1000
    ).dictionaries
    assert 0 < len(dictionaries.good) <= 1000 and dictionaries.bad == b""


def test_empty_tables(spark):
    classifier = fit_compression_classifier(
        documents(spark, []), labels_frame(spark, [])
    )
    assert score_by_compression(documents(spark, []), classifier).collect() == []
    assert (
        score_by_compression(documents(spark, [(1, "text")]), classifier).first().score
        == 0.5
    )


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    docs = documents(spark, [(i % 400, "x" * (i % 400)) for i in range(800)])
    labels = labels_frame(spark, [(i, label) for i in range(5000) for label in (0, 1)])
    sample = collect_labelled_sample(docs, labels, length("text"), 50)
    assert len({row.value for row in sample}) == len(sample) == 50
    assert {row.label for row in sample} == {0}

"""Tests for stage checkpointing and recovery, and for the pipeline and report CLIs."""

import json

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

import corpus_pipeline
from tallyhouse.llm.__main__ import main
from tallyhouse.llm.stages import run_stages
from tests.llm.samples import documents, sort_rows, write_data_dir

ROWS = [(1, "één"), (2, None), (3, "three"), (4, "four")]


def make_filter_stage(condition):
    return lambda _spark, docs, _data_dir: docs.filter(condition)


STAGES = [
    ("texts", make_filter_stage("text IS NOT NULL")),
    ("odd", make_filter_stage("doc_id % 2 = 1")),
]


@pytest.fixture
def corpus(spark, tmp_path):
    return write_data_dir(spark, tmp_path / "corpus", ROWS, [], [])


@pytest.fixture
def run(spark, corpus, tmp_path):
    return lambda stages=STAGES: list(
        run_stages(spark, stages, corpus, str(tmp_path / "run"))
    )


def test_failed_run_resumes_after_last_completed_stage(spark, run, tmp_path):
    with pytest.raises(SparkRuntimeException, match="writer lost"):
        run(
            [
                STAGES[0],
                (
                    "odd",
                    make_filter_stage(
                        "if(doc_id < 4, true, raise_error('writer lost'))"
                    ),
                ),
            ]
        )
    (completed_path,) = tmp_path.glob("run/texts-*")
    checkpoints = run()
    assert checkpoints[0].path == str(completed_path)
    assert [(ckpt.rows, ckpt.text_bytes) for ckpt in checkpoints] == [(3, 14), (2, 10)]
    assert {
        row.doc_id for row in spark.read.parquet(checkpoints[1].path).collect()
    } == {1, 3}
    assert run() == checkpoints


def test_new_documents_or_benchmark_items_rerun_all_stages(spark, run, corpus):
    first_run = run()
    documents(spark, [(5, "five")]).write.parquet(
        f"{corpus}/documents.parquet", mode="append"
    )
    second_run = run()
    item = spark.createDataFrame([(1, "item")], "item_id long, text string")
    item.write.parquet(f"{corpus}/benchmark.parquet", mode="append")
    assert [ckpt.rows for ckpt in second_run] == [4, 3]
    assert len({ckpt.path for ckpt in (*first_run, *second_run, *run())}) == 6


def test_corrupt_checkpoint_reruns_its_stage_and_downstream_stages(run, tmp_path):
    first_run = run()
    (tmp_path / "run/texts.json").write_text("")
    assert not {ckpt.path for ckpt in first_run} & {ckpt.path for ckpt in run()}


def test_handles_empty_stage_output(run):
    checkpoints = run([("none", make_filter_stage("false")), *STAGES])
    assert {(ckpt.rows, ckpt.text_bytes) for ckpt in checkpoints} == {(0, 0)}


def test_pipeline_cli_output_matches_direct_run(spark, small_dir, tmp_path, capsys):
    corpus_pipeline.main([small_dir, str(tmp_path)])
    printed_stages = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert printed_stages == [name for name, _ in corpus_pipeline.STAGES]
    actual = spark.read.parquet(
        json.loads((tmp_path / "source_mixing.json").read_text())["path"]
    )
    expected = corpus_pipeline.run(spark, small_dir)
    assert sort_rows(actual.collect()) == sort_rows(expected.collect())


def test_report_cli_writes_output_and_refuses_to_overwrite(spark, corpus, tmp_path):
    output = str(tmp_path / "report")
    main(["secret_scan", corpus, output])
    assert spark.read.parquet(output).count() == len(ROWS)
    with pytest.raises(AnalysisException, match="already exists"):
        main(["secret_scan", corpus, output])

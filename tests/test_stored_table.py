"""Tests for stored table merges and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tallyhouse.sources import scratch
from tallyhouse.sources.journal import JournaledTable
from tallyhouse.sources.stored_table import StoredTable
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    data_files,
    rows_of,
    stopping_at,
)

SCHEMA_DDL = "part int, key string, value int"
INITIAL_ROWS = [(1, "a", 1), (1, None, 2), (1, "b", 3), (2, "c", 4), (-3, "d", 5)]
EXPECTED_MERGED_ROWS = [
    (1, "a", 1),
    (1, None, 20),
    (1, "b", 3),
    (2, "c", 4),
    (4, "e", 6),
]


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "table"), SCHEMA_DDL, ["part"])
    stored_table.overwrite(spark.createDataFrame(INITIAL_ROWS, SCHEMA_DDL))
    return stored_table


def create_merge_inputs(spark):
    """Return the rows to upsert and the rows to replace (the upserts plus a key to delete)."""
    upserts_df = spark.createDataFrame([(1, None, 20), (4, "e", 6)], SCHEMA_DDL)
    return upserts_df, upserts_df.union(
        spark.createDataFrame([(-3, "d", None)], SCHEMA_DDL)
    )


def merge_upserts_and_deletes(table):
    upserts_df, affected_keys_df = create_merge_inputs(table.spark)
    table.merge(upserts_df, ["key"], affected_keys_df)


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = StoredTable(spark, str(tmp_path / "none"), SCHEMA_DDL, ["part"]).read()
    assert (df.columns, df.collect()) == (["part", "key", "value"], [])


def test_skewed_partition_of_duplicates_is_written_by_multiple_tasks(
    spark, tmp_path, as_if_large
):
    skewed_df = spark.range(0, 9000, numPartitions=1).selectExpr(
        "if(id < 3000, 0, id % 30) AS part"
    )
    duplicates_df = scratch.materialize(
        skewed_df.selectExpr("part", "'a' AS key", "1 AS value")
    )
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA_DDL, ["part"])
    stored_table.overwrite(duplicates_df)
    assert_same_rows(rows_of(stored_table.read()), rows_of(duplicates_df))
    assert len(data_files(tmp_path / "part=0")) >= 6
    assert len(data_files(tmp_path / "part=1")) == 1


def test_merge_writes_plain_parquet_and_skips_unaffected_partitions(spark, table):
    unaffected_files = data_files(f"{table.path}/part=2")
    merge_upserts_and_deletes(table)
    assert_same_rows(
        rows_of(spark.read.parquet(table.path).select("part", "key", "value")),
        EXPECTED_MERGED_ROWS,
    )
    assert data_files(f"{table.path}/part=2") == unaffected_files
    assert not list(Path(table.path, "_merge").rglob("*.parquet"))


def test_merge_with_truncated_pending_marker_is_ignored(table):
    # Simulate a partially written marker left by a killed writer.
    Path(table.path, "_merge").mkdir()
    Path(table.path, "_merge/pending.json").write_text('{"staged": "stag')
    assert_same_rows(rows_of(table.read()), INITIAL_ROWS)


@pytest.mark.parametrize("target", ["notes [1]", "notes [1]/todo.txt"])
def test_overwrite_rejects_path_with_unrelated_files(spark, tmp_path, target):
    unrelated_file = tmp_path / "notes [1]/todo.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    with pytest.raises(FileExistsError):
        StoredTable(spark, str(tmp_path / target), "id bigint").overwrite(
            spark.range(1)
        )
    assert unrelated_file.read_text() == "keep"


def test_overwrite_rejects_input_with_missing_column(spark, table):
    with pytest.raises(AnalysisException, match="value"):
        table.overwrite(spark.sql("SELECT 1 AS part, 'a' AS key"))
    assert_same_rows(rows_of(table.read()), INITIAL_ROWS)


@pytest.mark.parametrize("write_number", [1, 2])
def test_merge_recovers_from_crash_during_overwrite(table, write_number):
    with stopping_at(write_number), pytest.raises(SimulatedCrash):
        merge_upserts_and_deletes(table)
    assert_same_rows(rows_of(table.read()), EXPECTED_MERGED_ROWS)
    merge_upserts_and_deletes(table)
    assert_same_rows(rows_of(table.read()), EXPECTED_MERGED_ROWS)


def test_merge_failure_before_overwrite_leaves_table_unchanged(spark, table):
    failing_df = spark.sql(
        "SELECT 1 AS part, 'a' AS key, int(raise_error('bad')) AS value"
    )
    with pytest.raises(Exception, match="bad"):
        table.merge(failing_df, ["key"])
    assert_same_rows(rows_of(table.read()), INITIAL_ROWS)


def test_partition_read_prunes_other_partitions(spark, table):
    for path in data_files(f"{table.path}/part=1"):
        path.write_text("Made up for the test: not Parquet.")
    partitions_df = spark.createDataFrame([(2,), (9,)], "part int")
    assert rows_of(table.read_partitions_of(partitions_df)) == [(2, "c", 4)]


def test_journaled_merge_writes_only_changed_rows(spark, table):
    initial_files = data_files(table.path)
    journaled_table = JournaledTable(table, ["key"])
    journaled_table.merge(*create_merge_inputs(spark))
    assert_same_rows(rows_of(journaled_table.read()), EXPECTED_MERGED_ROWS)
    assert initial_files < data_files(table.path)
    written_row_counts = (
        pq.read_metadata(path).num_rows
        for path in data_files(table.path) - initial_files
    )
    assert sum(written_row_counts) == sum(
        df.count() for df in create_merge_inputs(spark)
    )


@pytest.mark.parametrize("write_number", range(1, 6))
def test_full_journal_is_compacted_to_plain_parquet_after_crash(
    spark, table, write_number
):
    journaled_table = JournaledTable(table, ["key"], max_entries=2)
    journaled_table.merge(
        spark.createDataFrame([(1, None, 10), (-3, "d", 50)], SCHEMA_DDL)
    )
    with stopping_at(write_number), pytest.raises(SimulatedCrash):
        journaled_table.merge(*create_merge_inputs(spark))
    journaled_table.merge(*create_merge_inputs(spark))
    assert_same_rows(rows_of(journaled_table.read()), EXPECTED_MERGED_ROWS)
    assert_same_rows(
        rows_of(spark.read.parquet(table.path).select("part", "key", "value")),
        EXPECTED_MERGED_ROWS,
    )


def test_scratch_scope_frees_only_its_own_tables(spark):
    external_df = scratch.materialize(spark.range(1))
    with scratch.Scratch() as scope:
        freed_df = scope.store(spark.range(2))
        retained_df = scope.keep(scope.store(spark.range(3)))
        with pytest.raises(KeyError):
            scope.free(external_df)
    assert not any(
        Path(uri.removeprefix("file://")).exists() for uri in freed_df.inputFiles()
    )
    assert (external_df.count(), retained_df.count()) == (1, 3)


def create_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_intermediate_results_are_stored_in_checkpoint_dir(spark):
    configured_dir = spark.conf.get(scratch.CHECKPOINT_SETTING, None)
    checkpoint_dir = configured_dir or spark.sparkContext.getCheckpointDir()
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        str(Path(checkpoint_dir.removeprefix("file:"))) in uri for uri in files
    )


def test_cluster_without_checkpoint_dir_raises_error():
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_folder(create_stub_session("yarn", {}), "step")

"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory that all executors can access, deleted on application exit."""
    return _new_folder(spark, prefix).path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a temporary Parquet table and read it back.

    This truncates the lineage. Unlike a checkpoint, the table gives the planner accurate size
    statistics and supports column pruning.
    """
    return _write(rows, _new_folder(rows.sparkSession, "step"))


class Scratch:
    """Context manager for the temporary tables of a job step, which are deleted on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.free(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as in :func:`materialize`, scoped to this context."""
        folder = _new_folder(rows.sparkSession, "step")
        table = _write(rows, folder)
        self._folders[table] = folder
        return table

    def free(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. Call this only after their last use."""
        for table in tables:
            self._folders.pop(table).remove()

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from this context's cleanup when the step's result depends on it."""
        del self._folders[table]
        return table


def _write(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _new_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    return TemporaryFolder(spark, _shared_folder(spark), prefix)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"

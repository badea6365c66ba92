"""Merge-on-read tables that write only changed rows, and the commit log for their updates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup_join, sparse_join
from tallyhouse.sources import filesystem
from tallyhouse.sources.stored_table import StoredTable


@dataclass(frozen=True)
class CommitLog:
    """Tracks committed updates with one marker file per commit.

    An update writes to partitions numbered with the current commit count and adds its marker last.
    Until then readers ignore those partitions, and after a failure the next update overwrites them.
    """

    spark: SparkSession
    folder: str

    def count(self) -> int:
        """Return the number of commits, which is also the ID of the next one."""
        return filesystem.count_files(self.spark, self.folder)

    def add(self) -> None:
        """Commit the current update."""
        filesystem.write_text(self.spark, f"{self.folder}/{self.count()}", "")

    def finished(self, table: StoredTable) -> DataFrame:
        """Return the committed rows of a table whose first partition column is the commit ID."""
        return table.read().filter(col(table.partition_by[0]) < self.count())


class JournaledTable:
    """A merge-on-read table: a base table plus uncompacted merges in its ``_journal`` directory.

    A merge writes only the changed rows and keys, without rewriting ``base``. Reads apply the
    journal. Every ``max_entries`` merges, the journal is compacted into the affected partitions.
    Call :meth:`fold` to compact it before other tools read the directory as plain Parquet.
    """

    def __init__(self, base: StoredTable, keys: Sequence[str], max_entries: int = 16):
        self.base = base
        self.keys = keys
        self.max_entries = max_entries
        spark = base.spark
        entries_path = f"{base.path}/_journal/entries"
        schema = StructType.fromDDL(base.ddl)
        key_schema = StructType(
            [field for field in schema if field.name in (*keys, *base.partition_by)]
        )
        self._rows, self._replaced = (
            StoredTable(
                spark, f"{entries_path}/part={part}", f"{ddl}, entry int", ["entry"]
            )
            for part, ddl in (("rows", base.ddl), ("replaced", key_schema.toDDL()))
        )
        self._entries = StoredTable(spark, entries_path, "entry int")
        self._receipts = CommitLog(spark, f"{entries_path}/_receipts")
        self._folded_note = f"{base.path}/_journal/folded.json"

    def read(self) -> DataFrame:
        """Return all rows as of the last committed merge."""
        if not self._open_entries():
            return self.base.read()
        replaced_keys = self._receipts.finished(self._replaced).select(*self.keys)
        unchanged_rows = sparse_join(
            self.base.read(), replaced_keys, self.keys, "left_anti"
        )
        return unchanged_rows.unionByName(self._latest_rows())

    def merge(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Merge ``df`` as in :meth:`StoredTable.merge`. An interrupted merge is safe to retry."""
        if not filesystem.exists(self.base.spark, self.base.path):
            self.base.replace_partitions(df)
            return
        entry_id = self._open_entries()
        self._rows.write_partition(df, entry=entry_id)
        self._replaced.write_partition(
            df if replacing is None else replacing, entry=entry_id
        )
        self._receipts.add()
        if entry_id + 1 >= self.max_entries:
            self.fold()

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows matching ``keys_df``, which must have the key and partition columns."""
        self.merge(self.base.read().limit(0), replacing=keys_df)

    def fold(self) -> None:
        """Compact the journal into the base table, then clear the journal."""
        if self._open_entries():
            replaced_keys = self._receipts.finished(self._replaced)
            self.base.merge(self._latest_rows(), self.keys, replacing=replaced_keys)
            filesystem.write_metadata(
                self.base.spark, self._folded_note, {"folded": True}
            )
            self._empty_if_folded()

    def _open_entries(self) -> int:
        self._empty_if_folded()
        return self._receipts.count()

    def _empty_if_folded(self) -> None:
        """Clear the journal if it has been compacted.

        Replaying the whole journal is idempotent, but replaying a partially deleted one is unsafe.
        """
        if filesystem.read_metadata(self.base.spark, self._folded_note):
            self._entries.clear()
            filesystem.write_metadata(self.base.spark, self._folded_note, {})

    def _latest_rows(self) -> DataFrame:
        committed_rows = self._receipts.finished(self._rows)
        if self._receipts.count() == 1:
            return committed_rows.drop("entry")
        replaced_keys = self._receipts.finished(self._replaced)
        latest_entries = replaced_keys.groupBy(*self.keys).agg(
            F.max("entry").alias("entry")
        )
        return lookup_join(
            committed_rows, latest_entries, [*self.keys, "entry"], "left_semi"
        ).drop("entry")

"""Partitioned Parquet tables with idempotent updates that can be retried after a failure."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, expr, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.money import as_decimals
from tallyhouse.operators.joins import estimate_fits_broadcast, lookup_join
from tallyhouse.operators.skew import salt_buckets_per_key, salt
from tallyhouse.sources import filesystem

# A partition with this share of the rows is salted across tasks, regardless of its size in bytes.
HOT_PARTITION_SHARE = 0.1


@dataclass(frozen=True)
class StoredTable:
    """A plain Parquet directory with the schema in ``ddl``, readable by any tool.

    Partition values must be non-null numbers or simple names. Only one job at a time may access a
    table through this class, and a DataFrame read from it is valid only until the next update.

    ``derived`` maps derived columns to their SQL expressions. They are stored like any other
    column, but are excluded from the pre-write shuffle and recomputed after it.
    """

    spark: SparkSession
    path: str
    ddl: str
    partition_by: Sequence[str] = ()
    derived: Mapping[str, str] = field(default_factory=dict, hash=False)

    def read(self) -> DataFrame:
        """Read the table, completing any interrupted merge first. A missing table is empty."""
        if not filesystem.exists(self.spark, self.path):
            return self._no_rows()
        self._publish()
        return self.conform(self.spark.read.schema(self.ddl).parquet(self.path))

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that ``df`` touches; see :meth:`partitions_of`."""
        return self.read().filter(self.partitions_of(df))

    def partitions_of(self, df: DataFrame) -> Column:
        """Build a filter for the partitions ``df`` touches, using the partition columns it has."""
        columns = [name for name in self.partition_by if name in df.columns]
        return _partition_path(columns).isin(_distinct_partition_paths(df, columns))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast columns to match the schema. All table columns are required."""
        schema = StructType.fromDDL(self.ddl)
        return as_decimals(df).selectExpr(*schema.names).to(schema)

    def overwrite(self, df: DataFrame, same_keys: DataFrame | None = None) -> None:
        """Overwrite the table with ``df``. Large inputs take an extra pass to find hot partitions.

        If ``df`` is expensive to compute, supply a cheaper DataFrame with the same partition keys
        as ``same_keys`` for that pass.
        """
        filesystem.check_replaceable(self.spark, self.path)
        conformed = self.conform(df)
        if self.partition_by and not estimate_fits_broadcast(conformed):
            # Rebalancing is size-based, so it misses hot partitions of highly compressible rows.
            keys_df = conformed if same_keys is None else same_keys
            salt_buckets = salt_buckets_per_key(
                keys_df, self.partition_by, HOT_PARTITION_SHARE
            )
            salted = conformed.withColumn("_piece", salt(conformed, salt_buckets))
            self._write(self._clustered(salted, "_piece").drop("_piece"), "static")
        else:
            self._write(self._clustered(conformed), "static")

    def clear(self) -> None:
        """Truncate the table."""
        if filesystem.exists(self.spark, self.path):
            self.overwrite(self._no_rows())

    def replace_partitions(self, df: DataFrame, shuffle: bool = True) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        With ``shuffle=False``, every task writes a file to each partition it has rows for.
        """
        self._publish()
        conformed = self.conform(df)
        self._write(self._clustered(conformed) if shuffle else conformed, "dynamic")

    def write_partition(self, df: DataFrame, **partition_spec: int | str) -> None:
        """Overwrite one partition with ``df``, which may be empty, without a shuffle.

        ``partition_spec`` gives values for all partition columns, or for the leading ones.
        """
        partition_df = df.withColumns(
            {name: lit(value) for name, value in partition_spec.items()}
        )
        leading_columns = self.partition_by[: len(partition_spec)]
        self._write_folder(
            partition_df,
            "/".join(f"{name}={partition_spec[name]}" for name in leading_columns),
        )

    def merge(
        self, df: DataFrame, keys: Sequence[str], replacing: DataFrame | None = None
    ) -> None:
        """Delete the existing rows that match ``replacing`` on ``keys``, then insert ``df``.

        ``replacing`` must have the key and partition columns and cover every row of ``df``. It
        defaults to ``df``, which makes this an upsert. Only the affected partitions are rewritten,
        and existing rows are not shuffled as long as the replaced keys can be broadcast.

        Partition overwrites are not atomic, so the new data is first staged and marked as pending.
        Whenever the job fails, either the old rows or the complete new ones are on disk. This
        writes the data twice, so large tables buffer small changes in a journal first.
        """
        if not filesystem.exists(self.spark, self.path):
            self.replace_partitions(df)
            return
        is_upsert = replacing is None
        replacing = df if is_upsert else replacing
        affected_paths = _distinct_partition_paths(replacing, self.partition_by)
        if not affected_paths:
            return
        existing_rows = self.read().filter(
            _partition_path(self.partition_by).isin(affected_paths)
        )
        replaced_keys = replacing.select(*keys)
        new_rows = self.conform(df)
        unchanged_rows = lookup_join(existing_rows, replaced_keys, keys, "left_anti")
        if estimate_fits_broadcast(replaced_keys):
            merged = unchanged_rows.union(self._clustered(new_rows))
        else:
            merged = self._clustered(unchanged_rows.union(new_rows))

        with filesystem.folder_until_done(
            self.spark, f"{self.path}/_merge", "staged"
        ) as staging_dir:
            merged.write.parquet(f"{self.path}/_merge/{staging_dir}/rows")
            manifest = {
                "staged": staging_dir,
                "may_be_emptied": [] if is_upsert else affected_paths,
            }
            filesystem.write_metadata(self.spark, self._pending_note, manifest)
            self._publish()

    @property
    def _pending_note(self) -> str:
        return f"{self.path}/_merge/pending.json"

    def _publish(self) -> None:
        """Complete the pending merge, if any, by writing its staged partitions to the table."""
        manifest = filesystem.read_metadata(self.spark, self._pending_note)
        if not manifest:
            return
        reader = self.spark.read.schema(self.ddl)
        staged = reader.parquet(f"{self.path}/_merge/{manifest['staged']}/rows")
        self._write(staged, "dynamic")
        if possibly_empty := set(manifest["may_be_emptied"]):
            for partition_path in possibly_empty - set(
                _distinct_partition_paths(staged, self.partition_by)
            ):
                self._write_folder(self._no_rows(), partition_path)
        filesystem.write_metadata(self.spark, self._pending_note, {})

    def _clustered(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Rebalance so that a small partition gets one file and a large one spans many tasks."""
        dtypes = dict(df.dtypes)
        derived = {
            name: expr(sql).cast(dtypes[name]) for name, sql in self.derived.items()
        }
        return df.hint("rebalance", *self.partition_by, *extra_keys).withColumns(
            derived
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*self.partition_by).parquet(self.path)

    def _write_folder(self, df: DataFrame, partition_path: str) -> None:
        depth = partition_path.count("=")
        writer = (
            self.conform(df).drop(*self.partition_by[:depth]).write.mode("overwrite")
        )
        writer = writer.option("partitionOverwriteMode", "static")
        writer.partitionBy(*self.partition_by[depth:]).parquet(
            f"{self.path}/{partition_path}"
        )

    def _no_rows(self) -> DataFrame:
        return self.spark.range(0).select().limit(0).to(StructType.fromDDL(self.ddl))


def _partition_path(columns: Sequence[str]) -> Column:
    """Build a row's partition path, such as ``year=2024/month=9``."""
    return concat_ws("/", *(concat(lit(f"{name}="), name) for name in columns))


def _distinct_partition_paths(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Collect one path per partition; the result is no larger than a listing of the table."""
    partitions = df.select(*columns).distinct()
    return [path for (path,) in partitions.select(_partition_path(columns)).collect()]

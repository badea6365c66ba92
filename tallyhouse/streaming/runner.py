"""Shared streaming utilities: deduplication, state store settings and idempotent sinks.

Each job stores its checkpoint and tables in one directory. When a job restarts from that
directory, Spark replays the unfinished micro-batch. Every sink here is idempotent, so writing
a batch again produces the same table.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.sources.journal import JournaledTable
from tallyhouse.sources.stored_table import StoredTable

# Duplicates can arrive arbitrarily late, so IDs are never evicted and state is stored on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Serialize query startup so one thread cannot unset session settings that another still needs.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: StoredTable | JournaledTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table. Raises if the query failed."""
        self.query.awaitTermination()
        return self.table.read()


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row for each key, regardless of how late duplicates arrive.

    Stateful deduplication shuffles all rows with the same key to one task. Deduplicating within
    each Arrow batch first limits the skew caused by hot keys or bursts of redeliveries.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", pa.arange(0, len(batch))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def start_query(
    writer: DataStreamWriter, spark: SparkSession, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or uses ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _QUERY_START_LOCK, _session_defaults(spark, STATE_SETTINGS):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/checkpoint"
        )


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch and its ID to ``write_batch``."""

    def write_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _cached(batch_df):
            write_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(write_cached_batch)
    return start_query(writer, stream.sparkSession, folder, interval)


def start_upserts(
    aggregate_df: DataFrame,
    table: StoredTable,
    keys: Sequence[str],
    folder: str,
    interval: str | None,
) -> LiveTable:
    """Start upserting the changed rows of a streaming aggregate into a small ``table``."""

    def upsert(updates_df: DataFrame, _batch_id: int) -> None:
        table.merge(updates_df, keys)

    return LiveTable(start_foreach_batch(aggregate_df, upsert, folder, interval), table)


def start_journaled_upserts(
    aggregate_df: DataFrame, table: JournaledTable, folder: str, interval: str | None
) -> LiveTable:
    """Like :func:`start_upserts`, for tables where each micro-batch updates relatively few rows."""

    def upsert(updates_df: DataFrame, _batch_id: int) -> None:
        table.merge(updates_df)

    return LiveTable(start_foreach_batch(aggregate_df, upsert, folder, interval), table)


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block to avoid recomputation on repeated reads."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _session_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings. A query copies them at startup."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)

"""Hot key detection and salting to mitigate data skew.

Salting is deterministic, so a task that is retried after an executor loss sends each row to the
same partition as before.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.operators.sketches import frequent_values

# A key is hot if it fills half a shuffle partition. Regardless of the partition count, it must
# also hold this share of the rows, which keeps the number of hot keys below 20,000.
MIN_HOT_KEY_SHARE = 0.0001

# A hot key gets enough salt buckets that at least this many of them fit into one partition.
_SALT_BUCKETS_PER_PARTITION = 8


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_position_hash(df: DataFrame) -> Column | None:
    """Return a hash of each row's Parquet file path and row index, or None for other sources.

    The hash distinguishes exact duplicates and is stable across reads.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return None
    if "row_index" not in df.select(metadata).schema[0].dataType.names:
        return None
    return xxhash64(metadata["file_path"], metadata["row_index"])


def salt_buckets_per_key(
    df: DataFrame, keys: Sequence[str], min_share: float = MIN_HOT_KEY_SHARE
) -> Column:
    """Return the number of salt buckets per key: scaled by row count for hot keys, otherwise 1.

    Scans ``df`` once. The expression can be applied to any DataFrame with the same key types.
    """
    num_partitions = shuffle_partitions(df)
    hot_share = max(0.5 / num_partitions, min_share)
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    # Group by a constant so that empty input yields no group; merging zero sketches would fail.
    hashed = df.selectExpr(f"{key_hash} AS key", "0 AS whole")
    hot_keys = frequent_values(hashed, ["whole"], "key", hot_share, hot_share / 2)
    hashes_by_bucket_count = defaultdict(list)
    # The final merge produces a single sketch, so additional tasks would be idle.
    for row in hot_keys.coalesce(1).collect():
        min_buckets = (
            _SALT_BUCKETS_PER_PARTITION
            * num_partitions
            * row.estimated_records
            / row.total_records
        )
        hashes_by_bucket_count[2 ** math.ceil(math.log2(min_buckets))].append(
            f"{row.key}L"
        )
    cases = (
        f"CASE WHEN {key_hash} IN ({', '.join(hashes)}) THEN {num_buckets} END"
        for num_buckets, hashes in hashes_by_bucket_count.items()
    )
    return coalesce(*map(expr, cases), lit(1))


def salt(df: DataFrame, num_buckets: Column) -> Column:
    """Return a deterministic salt in ``[0, num_buckets)`` for each row."""
    row_hash = row_position_hash(df)
    if row_hash is None:
        # Without file metadata, only the input partition can distinguish exact duplicates.
        row_hash = xxhash64(*df.columns, spark_partition_id())
    return when(num_buckets > 1, pmod(row_hash, num_buckets).cast("int")).otherwise(0)

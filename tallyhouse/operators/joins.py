"""Joins that keep partitions balanced when the join keys are skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, lit, sequence
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from tallyhouse.operators.skew import salt_buckets_per_key, salt
from tallyhouse.sources.scratch import materialize

_SALT = "_salt"

# In memory, each field of a row takes one slot, and one more holds the row's null bitmap.
_SLOT_BYTES = 8
_FIXED_WIDTH_TYPES = (BooleanType, DatetimeType, NumericType)

# Bloom filter sizing, in 64-bit words. Once the size is capped, the false positive rate rises.
_KEYS_PER_WORD = 4
_MOST_WORDS = 2**20


def estimate_fits_broadcast(table: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _broadcast_threshold(table)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the decoded size of ``table`` is within the session's broadcast threshold.

    The planner estimates from compressed file sizes, and a small file can hold many millions of
    rows, so a table with a small estimate is also scanned and measured.
    """
    return estimate_fits_broadcast(table) and _decoded_bytes(
        table
    ) <= _broadcast_threshold(table)


def materialize_if_large(
    table: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Materialize ``table`` to get its actual size if its estimate is too large to broadcast.

    The planner assumes that an aggregate is about as large as its input, even if it has one
    row per year.
    """
    return table if estimate_fits_broadcast(table) else materialize_fn(table)


def sized_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`lookup_join` but skip hot key detection. Use for nearly unique keys."""
    return _null_safe_join(
        rows, table.hint("broadcast" if fits_broadcast(table) else "merge"), keys, how
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, with a ``table`` that has few rows per key.

    The join is null-safe. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    The table is broadcast if it is within the session's broadcast threshold. Otherwise, an extra
    pass over ``rows`` detects the hot keys; their rows are salted, and the matching table rows
    are replicated to each salt bucket. If ``rows`` is expensive to compute, provide a cheaper
    DataFrame with the same keys as ``same_keys`` for that pass.
    """
    if fits_broadcast(table):
        return _null_safe_join(rows, broadcast(table), keys, how)
    num_buckets = salt_buckets_per_key(rows if same_keys is None else same_keys, keys)
    salt_values = explode(sequence(lit(0), num_buckets - 1))
    return _null_safe_join(
        rows.withColumn(_SALT, salt(rows, num_buckets)),
        _align_key_types(table, rows, keys)
        .withColumn(_SALT, salt_values)
        .hint("merge"),
        [*keys, _SALT],
        how,
    )


def sparse_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run :func:`lookup_join` with a materialized ``table`` that matches few of the ``rows``.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only the rows that pass it are shuffled. Left and anti joins read the rest in a second scan.
    """
    if fits_broadcast(table):
        return _null_safe_join(rows, broadcast(table), keys, how)
    num_words = min(table.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_idx = expr(f"pmod({key_hash} >> 24, {num_words})")
    bitmask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in range(0, 24, 6)
    )
    bloom = _align_key_types(table, rows, keys).groupBy(word_idx.alias("_word"))
    bloom = bloom.agg(expr(f"bit_or({bitmask}) AS _bits"))
    probed = rows.join(broadcast(bloom), word_idx == col("_word"), "left")
    might_match = expr(f"(~_bits & ({bitmask})) <=> 0")
    joined = lookup_join(
        probed.filter(might_match).drop(*bloom.columns), table, keys, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        probed.filter(~might_match).drop(*bloom.columns), allowMissingColumns=True
    )


def _broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _decoded_bytes(table: DataFrame) -> int:
    size_exprs = [f"{_SLOT_BYTES * (len(table.columns) + 1)}L"] + [
        f"ifnull(octet_length(string(`{field.name}`)), 0)"
        for field in table.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    return table.selectExpr(f"ifnull(sum({' + '.join(size_exprs)}), 0)").first()[0]


def _null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_table_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    joined = rows.join(table.withColumnsRenamed(aliases), join_condition, how)
    return joined.drop(*aliases.values(), _SALT)


def _align_key_types(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the join keys of ``table`` to their types in ``rows``, so equal keys hash the same."""
    return table.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    )

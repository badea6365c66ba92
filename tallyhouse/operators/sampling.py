"""Reproducible stratified sampling with an exact sample size per stratum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.running_totals import with_running_totals
from tallyhouse.operators.skew import row_position_hash
from tallyhouse.sources.scratch import Scratch

# The probability that a stratum has too few candidates is below exp(-70), about 4e-31.
_OVERSAMPLING_MARGIN = 70


def stratified_sample(
    rows: DataFrame, strata_cols: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of the ``n`` rows of each stratum, without replacement.

    Adds ``stratum_records`` (``n``) and the sampling ``weight``. Each row is hashed from ``seed``,
    its content and its position in its Parquet file, so the same files give the same sample
    regardless of their location or input splits. Other inputs are materialized first. The rows
    with the lowest hashes are selected, and only a candidate set slightly larger than the sample
    passes the scan's filter (Meng, "Scalable Simple Random Sampling", 2013).
    """
    with Scratch() as scratch:
        if row_position_hash(rows) is None:
            rows = scratch.store(rows)
        stratum_sizes = (
            rows.groupBy(*strata_cols)
            .agg(count("*").alias("stratum_records"))
            .withColumn(
                "_wanted", expr(f"(stratum_records + {one_in - 1}) div {one_in}")
            )
        )
        oversample_size = expr(
            f"_wanted + {_OVERSAMPLING_MARGIN} + sqrt({_OVERSAMPLING_MARGIN**2} + {2 * _OVERSAMPLING_MARGIN} * _wanted)"
        )
        candidates = scratch.store(
            lookup_join(
                rows.withColumn("_lot", _sampling_hash(rows, seed)),
                scratch.store(stratum_sizes),
                strata_cols,
            )
            .filter(
                col("_lot") / 2.0**64 + 0.5 <= oversample_size / col("stratum_records")
            )
            .withColumn("_drawn", lit(1))
        )
        order_cols = [col(name) for name in ("_lot", *rows.columns)]
        ranked = with_running_totals(candidates, strata_cols, order_cols, ["_drawn"])
    return ranked.filter("running__drawn <= _wanted").select(
        *rows.columns, "stratum_records", expr("stratum_records / _wanted AS weight")
    )


def _sampling_hash(rows: DataFrame, seed: int) -> Column:
    """Return a seeded 64-bit row hash. Files are identified by size, so moves do not change it."""
    file_metadata = rows.metadataColumn("_metadata")
    return xxhash64(
        lit(seed), file_metadata["file_size"], file_metadata["row_index"], *rows.columns
    )

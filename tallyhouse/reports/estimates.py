"""Approximate aggregates from bounded, mergeable sketches, for when exact ones are too costly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
    xxhash64,
)

from tallyhouse.functions.money import as_doubles, rounded_sum
from tallyhouse.operators.sketches import frequent_values, merge_bucket
from tallyhouse.schema import MEASURES, PERIOD, TOTAL

# 2^14 HyperLogLog registers give a 0.8% standard error, so a 5% error is six standard deviations.
DISTINCT_SKETCH_BITS = 14

# KLL sketches of this size have a normalised rank error of at most about 0.03%.
QUANTILE_SKETCH_SIZE = 8192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

MONTHLY_SKETCHES_DDL = (
    "year int, month int, records bigint, items binary, suppliers binary"
)


def approx_item_per_supplier(sales: DataFrame) -> DataFrame:
    """Estimate distinct items and types per supplier in one shuffle. Other metrics are exact."""
    return sales.groupBy("supplier").agg(
        hll_sketch_estimate(_distinct_sketch("item_code")).alias(
            "distinct_items_supplied"
        ),
        hll_sketch_estimate(_distinct_sketch("item_type")).alias("distinct_item_types"),
        count("*").alias("total_records"),
        rounded_sum(TOTAL).alias("total_sales_by_supplier"),
    )


def monthly_sketches(sales: DataFrame) -> DataFrame:
    """Build per-period sketches of a few kilobytes to store and pass to :func:`distinct_rollup`."""
    return sales.groupBy(*PERIOD).agg(
        count("*").alias("records"),
        _distinct_sketch("item_code").alias("items"),
        _distinct_sketch("supplier").alias("suppliers"),
    )


def distinct_rollup(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct items and suppliers per month, per year and overall."""
    level = get(lit(["month", "year", "all"]), grouping("year") + grouping("month"))
    rolled_up = sketches.rollup(*PERIOD).agg(
        level.alias("level"),
        F.sum("records").alias("total_records"),
        hll_sketch_estimate(hll_union_agg("items")).alias("distinct_items"),
        hll_sketch_estimate(hll_union_agg("suppliers")).alias("distinct_suppliers"),
    )
    return rolled_up.select("level", *rolled_up.drop("level").columns)


def approx_sales_distribution(sales: DataFrame) -> DataFrame:
    """Return approximate quantiles and the exact min and max of each measure per item type."""
    measures = as_doubles(sales).select("item_type", merge_bucket(), *MEASURES)
    values = measures.unpivot(["item_type", "lane"], list(MEASURES), "measure", "value")
    partial_aggs = values.groupBy("item_type", "measure", "lane").agg(
        count("*").alias("records"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged = partial_aggs.groupBy("item_type", "measure").agg(
        F.sum("records").alias("total_records"),
        F.min("least").alias("min_value"),
        F.max("greatest").alias("max_value"),
        kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = {
        name: kll_sketch_get_quantile_double("sketch", lit(probability))
        for name, probability in QUANTILES.items()
    }
    return merged.withColumns(quantiles).drop("sketch")


def approx_frequent_keys(
    sales: DataFrame, share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find suppliers and item codes in at least ``share`` of all records, to within ``error``."""
    keys = sales.unpivot([], ["supplier", "item_code"], "dimension", "key_value")
    return frequent_values(keys, ["dimension"], "key_value", share, error)


def _distinct_sketch(name: str) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return hll_sketch_agg(when(isnotnull(name), xxhash64(name)), DISTINCT_SKETCH_BITS)

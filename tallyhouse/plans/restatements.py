"""Apply restatements to the persisted sales history and preview their impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, year

from tallyhouse.functions.money import as_decimals, exact_sum
from tallyhouse.operators.corrections import (
    invalid_corrections,
    latest_per_key,
    valid_corrections,
)
from tallyhouse.operators.joins import lookup_join, materialize_if_large
from tallyhouse.operators.ranking import with_ranks
from tallyhouse.schema import (
    CLEAN_SALES_DDL,
    CORRECTION_SCHEMA,
    PERIOD,
    RECORD_KEY,
    TOTAL,
)
from tallyhouse.sources.journal import JournaledTable
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.stored_table import StoredTable

_SALES_DDL = f"{CLEAN_SALES_DDL}, correction_id bigint"
_APPLIED_DDL = f"{_SALES_DDL}, issued_at timestamp_ntz, is_deleted boolean"


class SalesHistory:
    """Cleaned sales history partitioned by period, with its applied and quarantined corrections.

    ``applied`` stores the latest correction per key, including deletes. An older correction in a
    later merge therefore has no effect, so merges are idempotent and can run in any order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        quarantine_ddl = f"{CORRECTION_SCHEMA.toDDL()}, reason string, issue_year int"
        sales = StoredTable(spark, f"{folder}/sales", _SALES_DDL, PERIOD)
        applied = StoredTable(spark, f"{folder}/applied", _APPLIED_DDL, ["year"])
        self.sales = JournaledTable(sales, RECORD_KEY)
        self.applied = JournaledTable(applied, RECORD_KEY)
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", quarantine_ddl, ["issue_year"]
        )

    def rebuild(self, sales: DataFrame) -> None:
        """Overwrite the history with cleaned, uncorrected sales and clear applied corrections."""
        self.applied.base.clear()
        self.sales.base.overwrite(sales.withColumn("correction_id", lit(None)))

    def merge(self, corrections: DataFrame) -> None:
        """Upsert and delete rows by key. Only the corrections themselves are written."""
        rejected = invalid_corrections(corrections).withColumn(
            "issue_year", year("issued_at")
        )
        self.quarantine.merge(
            rejected.dropDuplicates(["correction_id"]), ["correction_id"]
        )

        with Scratch() as scratch:
            incoming = scratch.store(
                as_decimals(latest_per_key(valid_corrections(corrections)))
            )
            existing = self.applied.read().filter(
                self.applied.base.partitions_of(incoming)
            )
            matched = lookup_join(
                existing, incoming.select(*RECORD_KEY), RECORD_KEY, "left_semi"
            )
            latest = scratch.store(latest_per_key(incoming.unionByName(matched)))
            self.applied.merge(latest)
            self.sales.merge(latest.filter("NOT is_deleted"), replacing=latest)


def report_impact(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the yearly supplier totals and ranks that corrections change, before and after."""
    latest = materialize_if_large(
        latest_per_key(valid_corrections(corrections)).select(
            *RECORD_KEY, "is_deleted", TOTAL
        )
    )
    history = lookup_join(
        sales.select(*RECORD_KEY, TOTAL), latest.drop(TOTAL), RECORD_KEY, "left"
    ).selectExpr(
        "year",
        "supplier",
        TOTAL,
        f"if(is_deleted IS NULL, {TOTAL}, NULL) AS after_micros",
    )
    upserts = latest.filter("NOT is_deleted").selectExpr(
        "year", "supplier", "NULL", TOTAL
    )
    totals = (
        history.union(upserts)
        .groupBy("year", "supplier")
        .agg(exact_sum(TOTAL).alias("before"), exact_sum("after_micros").alias("after"))
        .unpivot(["year", "supplier"], ["before", "after"], "side", "sales")
        .filter("sales IS NOT NULL")
    )
    metrics = {"sales": col("sales"), "rank": col("rank").cast("int")}
    pivot_exprs = (
        F.max(when(col("side") == side, value)).alias(f"{metric}_{side}")
        for metric, value in metrics.items()
        for side in ("before", "after")
    )
    return (
        with_ranks(totals, ["year", "side"], "sales")
        .groupBy("year", "supplier")
        .agg(*pivot_exprs)
        .filter("NOT (sales_before <=> sales_after AND rank_before <=> rank_after)")
    )

"""Ledger close: combine history, corrections and postings into one reconciled ledger."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.functions.money import exact_sum
from tallyhouse.operators.cleaning import clean_sales, missing_field_reason, is_complete
from tallyhouse.operators.corrections import (
    invalid_corrections,
    latest_per_key,
    valid_corrections,
)
from tallyhouse.operators.joins import sparse_join
from tallyhouse.plans.report_run import export_reports, mark_started
from tallyhouse.reports.trends import period_entries
from tallyhouse.schema import (
    CLEAN_SALES_DDL,
    CLEAN_SALES_DERIVED,
    PERIOD,
    RECORD_KEY,
    SALES_SCHEMA,
    TOTAL,
)
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.stored_table import StoredTable

# Row lineage: the source is ``history``, or a ``correction`` or ``posting`` with its id.
LINEAGE_DDL = "source string, source_id bigint"

_RECONCILIATION_COMPONENTS = ("history", "removed", "restated", "posted", "closing")
_RECONCILIATION_DDL = "year int, month int, {}, closing_items bigint".format(
    ", ".join(
        f"{name}_records bigint, {name}_sales decimal(29,6)"
        for name in _RECONCILIATION_COMPONENTS
    )
)


class ReconciliationError(RuntimeError):
    """Raised when the stored ledger does not reconcile with its sources."""


class Ledger:
    """A folder of ledger outputs: ``ledger``, ``quarantine``, ``reconciliation``, ``reports``."""

    def __init__(self, spark: SparkSession, folder: str):
        quarantine_ddl = f"{LINEAGE_DDL}, {SALES_SCHEMA.toDDL()}, reason string"
        ledger_ddl = f"{CLEAN_SALES_DDL}, {LINEAGE_DDL}"
        self.rows = StoredTable(
            spark, f"{folder}/ledger", ledger_ddl, PERIOD, CLEAN_SALES_DERIVED
        )
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", quarantine_ddl)
        self.reconciliation = StoredTable(
            spark, f"{folder}/reconciliation", _RECONCILIATION_DDL
        )
        self.reports = f"{folder}/reports"

    def close(
        self, records: DataFrame, corrections: DataFrame, feed: DataFrame
    ) -> None:
        """Rebuild all four outputs from the raw tables.

        Corrections apply to the history only, never to postings. For each period, the ledger as
        read back must equal the history, minus the rows removed by corrections, plus the restated
        rows, plus the postings. Otherwise :class:`ReconciliationError` is raised and no report is
        exported.
        """
        mark_started(self.rows.spark, self.reports)
        self.quarantine.overwrite(self._refused(records, corrections, feed))
        history = clean_sales(records)
        with Scratch() as scratch:
            latest_corrections = scratch.store(
                latest_per_key(valid_corrections(corrections))
            )
            restated = latest_corrections.filter("NOT is_deleted")
            postings = scratch.store(clean_sales(feed).distinct())
            corrected_keys = latest_corrections.selectExpr(
                *RECORD_KEY, "true AS is_removed"
            )
            flagged_history = sparse_join(history, corrected_keys, RECORD_KEY, "left")
            unchanged = flagged_history.filter("is_removed IS NULL")
            self.rows.overwrite(
                union_with_lineage(self.rows, unchanged, restated, postings)
            )
            closing = clean_sales(self.rows.read().drop("source", "source_id"))
            self.reconciliation.overwrite(
                _build_reconciliation(flagged_history, restated, postings, closing)
            )
        self._check_balance()
        profile = {"ledger": self.rows.path, "reconciliation": self.reconciliation.path}
        export_reports(closing, self.reports, profile)

    def _refused(
        self, records: DataFrame, corrections: DataFrame, feed: DataFrame
    ) -> DataFrame:
        def select_incomplete(df: DataFrame) -> DataFrame:
            return df.filter(~is_complete()).withColumn(
                "reason", missing_field_reason()
            )

        invalid = invalid_corrections(corrections).distinct()
        return union_with_lineage(
            self.quarantine,
            select_incomplete(records),
            invalid,
            select_incomplete(feed).distinct(),
        )

    def _check_balance(self) -> None:
        is_unbalanced = " OR ".join(
            f"closing_{metric} != history_{metric} - removed_{metric} + restated_{metric} + posted_{metric}"
            for metric in ("records", "sales")
        )
        if period := self.reconciliation.read().filter(is_unbalanced).first():
            raise ReconciliationError(
                f"the ledger differs from its sources: {period.asDict()}"
            )


def union_with_lineage(
    table: StoredTable, history: DataFrame, corrections: DataFrame, postings: DataFrame
) -> DataFrame:
    """Union the three sources with lineage columns, conformed to the schema of ``table``."""

    def add_lineage(df: DataFrame, source: str, source_id: Column) -> DataFrame:
        return table.conform(
            df.withColumns({"source": lit(source), "source_id": source_id})
        )

    return (
        add_lineage(history, "history", lit(None))
        .union(add_lineage(corrections, "correction", col("correction_id")))
        .union(add_lineage(postings, "posting", col("record_id")))
    )


def _build_reconciliation(
    flagged_history: DataFrame,
    restated: DataFrame,
    postings: DataFrame,
    closing: DataFrame,
) -> DataFrame:
    """Return record counts and sales per period and component, aggregating sources separately."""

    def build_aggs(component: str, amount_col: str = TOTAL) -> tuple[Column, Column]:
        return count(amount_col).alias(f"{component}_records"), exact_sum(
            amount_col
        ).alias(f"{component}_sales")

    history = flagged_history.withColumn(
        "removed_micros", when(col("is_removed"), col(TOTAL))
    )
    closing_aggs = (
        F.sum("records").alias("closing_records"),
        exact_sum(TOTAL).alias("closing_sales"),
        count("item_code").alias("closing_items"),
    )
    period_totals = (
        history.groupBy(*PERIOD).agg(
            *build_aggs("history"), *build_aggs("removed", "removed_micros")
        ),
        restated.groupBy(*PERIOD).agg(*build_aggs("restated")),
        postings.groupBy(*PERIOD).agg(*build_aggs("posted")),
        period_entries(closing, [PERIOD]).groupBy(*PERIOD).agg(*closing_aggs),
    )
    return reduce(
        lambda left, right: left.join(right, list(PERIOD), "full"), period_totals
    ).fillna(0)

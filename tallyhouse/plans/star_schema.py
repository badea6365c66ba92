"""A star schema of cleaned sales for reporting, loaded incrementally with stable surrogate keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, xxhash64

from tallyhouse.functions.money import exact_sum
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.operators.joins import (
    fits_broadcast,
    lookup_join,
    sized_join,
    sparse_join,
)
from tallyhouse.operators.ranking import deterministic_order
from tallyhouse.operators.running_totals import with_running_totals
from tallyhouse.schema import CLEAN_SALES_DERIVED, ITEM, MEASURES, PERIOD
from tallyhouse.sources.journal import JournaledTable, CommitLog
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.stored_table import StoredTable

_GRAIN = (*PERIOD, "supplier_key", "item_key")
_AMOUNTS = (*MEASURES, "total_sales")
_FIGURES = (*_AMOUNTS, "total_records")
_FACTS_DDL = """
    year int, month int, supplier_key bigint, item_key bigint, retail_sales decimal(29,6),
    retail_transfers decimal(29,6), warehouse_sales decimal(29,6), total_sales decimal(29,6),
    total_records bigint
"""
_FACTS_DERIVED = {"total_sales": CLEAN_SALES_DERIVED["total_sales"]}


class IntegrityError(RuntimeError):
    """Raised when a surrogate key does not map to exactly one dimension member."""


@dataclass(frozen=True)
class Dimension:
    """A dimension with one surrogate ``key`` per combination of ``attributes``, including nulls."""

    table: StoredTable
    key: str
    attributes: Sequence[str]


class StarSchema:
    """The ``suppliers``, ``items`` and ``facts`` tables in a folder; facts have no string columns.

    Dimensions are append-only with sequential surrogate keys, so existing keys never change. Each
    load writes its new members, its posting IDs and the updated values of the affected facts, and
    then commits. Those values are merged into the fact table afterwards, in an idempotent step.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def make_table(name: str, ddl: str) -> StoredTable:
            return StoredTable(spark, f"{folder}/{name}", f"{ddl}, load int", ["load"])

        def make_dimension(name: str, key: str, *attributes: str) -> Dimension:
            columns = ", ".join(f"{attribute} string" for attribute in attributes)
            return Dimension(
                make_table(name, f"{key} bigint, {columns}"), key, attributes
            )

        self.dimensions = (
            make_dimension("suppliers", "supplier_key", "supplier"),
            make_dimension(
                "items", "item_key", "item_code", "item_description", "item_type"
            ),
        )
        facts = StoredTable(
            spark, f"{folder}/facts", _FACTS_DDL, PERIOD, _FACTS_DERIVED
        )
        self.facts = JournaledTable(facts, _GRAIN)
        self._postings = make_table("postings", "record_id bigint")
        self._revisions = make_table("revisions", _FACTS_DDL)
        self._loads = CommitLog(spark, f"{folder}/loads")
        self._merges = CommitLog(spark, f"{folder}/merges")

    def add_history(self, sales: DataFrame) -> None:
        """Run the initial load unless already committed. Reads the cleaned ``sales`` repeatedly."""
        if self._loads.count():
            return
        with Scratch() as scratch:
            self.facts.base.overwrite(self._keyed_sums(sales, scratch), same_keys=sales)
        self._loads.add()

    def add_postings(self, feed: DataFrame) -> None:
        """Load postings incrementally, skipping those ingested by a previous load."""
        load_id = self._loads.count()
        if not load_id:
            raise ValueError("the history has to be loaded first")
        self._merge_revisions()
        loaded_ids = self._loads.finished(self._postings).select("record_id")
        new_postings = sized_join(
            clean_sales(feed), loaded_ids, ["record_id"], "left_anti"
        )
        with Scratch() as scratch:
            postings = scratch.store(new_postings.distinct())
            if postings.isEmpty():
                return
            deltas = scratch.store(
                self.facts.base.conform(self._keyed_sums(postings, scratch))
            )
            existing = self.facts.read().filter(self.facts.base.partitions_of(deltas))
            combined = sparse_join(
                existing, deltas.select(*_GRAIN), _GRAIN, "left_semi"
            ).union(deltas)
            revised = combined.groupBy(*_GRAIN).agg(
                *(F.sum(name).alias(name) for name in _FIGURES)
            )
            self._revisions.write_partition(revised, load=load_id)
            self._postings.write_partition(postings, load=load_id)
        self._loads.add()
        self._merge_revisions()

    def members(self, dimension: Dimension) -> DataFrame:
        """Return the surrogate key and attributes of every committed member of a dimension."""
        return self._loads.finished(dimension.table).drop("load")

    def validate(self) -> None:
        """Raise :class:`IntegrityError` unless each fact has exactly one member per dimension."""
        facts = self.facts.read()
        for dimension in self.dimensions:
            fact_keys = facts.selectExpr(dimension.key, "0 AS members")
            all_keys = fact_keys.union(
                self.members(dimension).selectExpr(dimension.key, "1")
            )
            member_counts = all_keys.groupBy(dimension.key).agg(
                F.sum("members").alias("members")
            )
            if invalid := member_counts.filter("members != 1").first():
                raise IntegrityError(
                    f"{dimension.key} {invalid[0]} has {invalid.members} members"
                )

    def described_facts(self) -> DataFrame:
        """Return all facts joined with their dimension attributes."""
        facts = enriched = self.facts.read()
        # Join broadcastable dimensions last to keep their string columns out of the shuffles.
        for dimension in sorted(
            self.dimensions, key=lambda d: fits_broadcast(self.members(d))
        ):
            members = self.members(dimension)
            enriched = lookup_join(enriched, members, [dimension.key], same_keys=facts)
        attributes = (
            name for dimension in self.dimensions for name in dimension.attributes
        )
        return enriched.select(*_GRAIN, *attributes, *_FIGURES)

    def _keyed_sums(self, sales: DataFrame, scratch: Scratch) -> DataFrame:
        """Aggregate sales to the fact grain, writing new dimension members as a side effect.

        Surrogate keys are looked up once per product (an item and supplier pair). Records join to
        them on a numeric hash, so the records' string columns are never shuffled.
        """
        products = keyed = scratch.store(sales.select(*ITEM).distinct())
        for dimension in self.dimensions:
            self._add_members(dimension, products, scratch)
            members = dimension.table.read().drop("load")
            keyed = lookup_join(
                keyed, members, dimension.attributes, same_keys=products
            )
        product_hash = _product_number(products).alias("product")
        key_lookup = scratch.store(
            keyed.select(product_hash, "supplier_key", "item_key")
        )
        records = sales.select(
            product_hash, *PERIOD, *(f"{name}_micros" for name in _AMOUNTS)
        )
        amounts = (exact_sum(f"{name}_micros").alias(name) for name in _AMOUNTS)
        return (
            lookup_join(records, key_lookup, ["product"])
            .groupBy(*_GRAIN)
            .agg(*amounts, count("*").alias("total_records"))
        )

    def _add_members(
        self, dimension: Dimension, products: DataFrame, scratch: Scratch
    ) -> None:
        existing = self.members(dimension)
        attributes = dimension.attributes
        new = sized_join(
            products.select(*attributes).distinct(), existing, attributes, "left_anti"
        )
        flagged = scratch.store(new.withColumn("new", lit(1)))
        order = deterministic_order(then_by=attributes)
        numbered = with_running_totals(flagged, [], order, ["new"], scratch.store)
        members = numbered.withColumn(
            dimension.key, col("running_new") + existing.count()
        )
        dimension.table.write_partition(members, load=self._loads.count())

    def _merge_revisions(self) -> None:
        for load_id in range(self._merges.count() + 1, self._loads.count()):
            self.facts.merge(self._revisions.read().filter(col("load") == load_id))
            self._merges.add()


def _product_number(products: DataFrame) -> Column:
    """Hash the item attributes using the first seed with no collisions among ``products``."""
    seed = 0
    while (
        not products.groupBy(_product_hash(seed)).count().filter("count > 1").isEmpty()
    ):
        seed += 1
    return _product_hash(seed)


def _product_hash(seed: int) -> Column:
    """Hash the item attributes together with their null flags, since ``xxhash64`` skips nulls."""
    return xxhash64(lit(seed), *ITEM, *map(isnull, ITEM))

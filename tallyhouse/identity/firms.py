"""Entity resolution that maps misspelled supplier names to canonical firms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, struct

from tallyhouse.functions.money import exact_sum, percent, round_to_cents
from tallyhouse.functions.names import normalize_name, normalize_trading_name
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join, materialize_if_large
from tallyhouse.operators.ranking import with_ranks
from tallyhouse.operators.similarity import within_one_edit
from tallyhouse.reports.rollup import item_rollup, record_count
from tallyhouse.reports.suppliers import supplier_totals
from tallyhouse.schema import TOTAL
from tallyhouse.sources.scratch import Scratch, materialize

# Minimum fraction of a name's items also sold under another name for it to count as a misspelling.
MIN_OVERLAP = 0.5


def supplier_name_matches(sales: DataFrame) -> DataFrame:
    """Return spelling pairs within edit distance 1 after normalization, with record counts."""
    spellings_df = materialize(
        sales.groupBy("supplier")
        .agg(count("*").alias("records"))
        .withColumn("form", normalize_name("supplier"))
    )
    return within_one_edit(spellings_df.filter("form != ''"), "form").selectExpr(
        "a.supplier AS supplier_a",
        "b.supplier AS supplier_b",
        "distance",
        "a.records AS records_a",
        "b.records AS records_b",
    )


def resolve_firms(sales: DataFrame, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """Map each ``supplier`` spelling to its ``firm``, named after the most frequent spelling.

    Spellings that differ only in case, spacing or punctuation normalize to the same name. A name
    is treated as a misspelling of a more frequent one if they differ by one character or a legal
    suffix and at least ``min_overlap`` of its items are also sold under the other name. This keeps
    similarly named firms with different products separate. Each name links only to its best match,
    so an ambiguous misspelling never merges two firms. The result includes each spelling's
    ``records`` and exact ``sales``.
    """
    with Scratch() as scratch:
        return _resolve_firms_from_items(
            scratch.store(_aggregate_supplier_items(sales)), min_overlap, scratch
        )


def restate_by_firm(sales: DataFrame, firms_df: DataFrame) -> DataFrame:
    """Replace ``supplier`` in cleaned sales with its firm, for use in any supplier report."""
    joined_df = lookup_join(
        sales, firms_df.select("supplier", "firm"), ["supplier"], "left"
    )
    return joined_df.withColumn("supplier", coalesce("firm", "supplier")).drop("firm")


def supplier_identity_resolution(sales: DataFrame) -> DataFrame:
    """Return each spelling with its firm and the firm's sales, item count, rank and market share.

    Records with a null supplier produce no output row, but count toward rank and market share as
    in the other reports.
    """
    with Scratch() as scratch:
        supplier_items_df = scratch.store(_aggregate_supplier_items(sales))
        firms_df = _resolve_firms_from_items(supplier_items_df, MIN_OVERLAP, scratch)
        totals_df = materialize(
            supplier_totals(restate_by_firm(supplier_items_df, firms_df))
        )
    market_total = totals_df.agg(F.sum("total_sales")).scalar()
    firm_metrics_df = with_ranks(totals_df, [], "total_sales").select(
        col("supplier").alias("firm"),
        col("total_sales").alias("firm_sales"),
        col("total_retail_sales").alias("firm_retail_sales"),
        col("total_warehouse_sales").alias("firm_warehouse_sales"),
        col("distinct_items_sold").alias("firm_items"),
        col("total_records").alias("firm_records"),
        col("rank").alias("firm_rank"),
        percent(col("total_sales"), market_total).alias("firm_market_share_percent"),
    )
    spellings_df = firms_df.select(
        "supplier",
        "firm",
        col("records").alias("supplier_records"),
        round_to_cents("sales").alias("supplier_sales"),
    )
    return lookup_join(spellings_df, materialize_if_large(firm_metrics_df), ["firm"])


def _aggregate_supplier_items(sales: DataFrame) -> DataFrame:
    """Aggregate sales by supplier spelling and item code. This is the only scan of the records."""
    return item_rollup(sales, ["supplier", "item_code"])


def _resolve_firms_from_items(
    supplier_items_df: DataFrame, min_overlap: float, scratch: Scratch
) -> DataFrame:
    normalized_df = supplier_items_df.filter("supplier IS NOT NULL").withColumn(
        "name", _name_key()
    )
    spellings_df = scratch.store(
        normalized_df.groupBy("supplier", "name").agg(
            record_count(normalized_df).alias("records"),
            exact_sum(TOTAL).alias("sales"),
        )
    )
    candidates_df = scratch.store(_find_similar_names(spellings_df, scratch))
    best_matches_df = scratch.store(
        _select_best_matches(candidates_df, normalized_df, min_overlap)
    )
    links_df = best_matches_df.selectExpr(
        "name AS link", "explode(array(name, match)) AS name"
    )
    components_df = connected_components(links_df, "name", ["link"])
    clustered_df = lookup_join(spellings_df, components_df, ["name"], "left")
    clustered_df = scratch.store(
        clustered_df.withColumn("root", coalesce("root", "name"))
    )
    canonical_name = F.min(struct(-col("records"), "supplier"))["supplier"]
    firms_df = materialize_if_large(
        clustered_df.groupBy("root").agg(canonical_name.alias("firm")), scratch.store
    )
    resolved_df = lookup_join(clustered_df, firms_df, ["root"]).select(
        "supplier", "firm", "records", "sales"
    )
    return materialize(resolved_df)


def _name_key() -> Column:
    """Return the normalized supplier name, or the original if it has no letters or digits."""
    return coalesce(nullif(normalize_name("supplier"), lit("")), "supplier")


def _find_similar_names(spellings_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Pair each ``name`` with every more frequent ``match`` that it could be a misspelling of."""
    name_variants_df = scratch.store(
        spellings_df.filter(normalize_name("name") != "")
        .groupBy("name")
        .agg(
            F.sum("records").alias("records"),
            F.min(normalize_trading_name("supplier")).alias("trading"),
        )
        .selectExpr(
            "records", "name", "explode(array_distinct(array(name, trading))) AS form"
        )
        .filter("form != ''")
    )
    return (
        within_one_edit(name_variants_df, "form")
        .selectExpr("a.name AS name", "b.name AS match", "b.records AS match_records")
        .filter("name != match")
        .distinct()
    )


def _select_best_matches(
    candidates_df: DataFrame, supplier_items_df: DataFrame, min_overlap: float
) -> DataFrame:
    """Select each name's candidate with the highest item overlap, if it meets ``min_overlap``."""
    name_items_df = supplier_items_df.select("name", "item_code").distinct()
    match_items_df = name_items_df.toDF("match", "item_code").withColumn(
        "shared", lit(True)
    )
    return (
        lookup_join(name_items_df, candidates_df, ["name"])
        .join(match_items_df, ["match", "item_code"], "left")
        .groupBy("name", "match", "match_records")
        .agg((count("shared") / count("*")).alias("overlap"))
        .filter(col("overlap") >= min_overlap)
        .groupBy("name")
        .agg(F.max(struct("overlap", "match_records", "match"))["match"].alias("match"))
    )

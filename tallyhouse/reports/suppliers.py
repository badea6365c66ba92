"""Supplier reports. Records with a null supplier are grouped as one additional supplier."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    lag,
    lead,
    when,
)

from tallyhouse.functions.money import (
    exact_sum,
    growth_percent,
    percent,
    ratio,
    rounded_sum,
    round_to_cents,
)
from tallyhouse.functions.periods import (
    is_calendar_month,
    month_number,
    month_number_to_period,
    previous_year_value,
)
from tallyhouse.operators.joins import lookup_join, materialize_if_large
from tallyhouse.operators.ranking import (
    deterministic_order,
    top_n_per_group,
    with_ranks,
)
from tallyhouse.reports.rollup import mean_per_record, record_count
from tallyhouse.schema import RETAIL, TOTAL, WAREHOUSE
from tallyhouse.sources.scratch import materialize

TRAILING_MONTHS = 12


def top_suppliers(sales: DataFrame, limit: int = 20) -> DataFrame:
    """Return the suppliers with the highest sales."""
    order = deterministic_order(desc("total_sales"), then_by=["supplier"])
    return supplier_totals(sales).orderBy(order).limit(limit)


def supplier_totals(sales: DataFrame) -> DataFrame:
    """Return sales, distinct item counts and record counts per supplier."""
    return sales.groupBy("supplier").agg(
        rounded_sum(TOTAL).alias("total_sales"),
        rounded_sum(RETAIL).alias("total_retail_sales"),
        rounded_sum(WAREHOUSE).alias("total_warehouse_sales"),
        count_distinct("item_code").alias("distinct_items_sold"),
        record_count(sales).alias("total_records"),
    )


def supplier_market_share(sales: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top suppliers by market share (rounded supplier sales / unrounded total)."""
    supplier_sales = sales.groupBy("supplier").agg(exact_sum(TOTAL).alias("sales"))
    market_total = supplier_sales.agg(F.sum("sales")).scalar()
    order = deterministic_order(
        desc("market_share_percent"), desc("supplier_sales"), then_by=["supplier"]
    )
    return (
        supplier_sales.select(
            "supplier", round_to_cents("sales").alias("supplier_sales")
        )
        .withColumn(
            "market_share_percent", percent(col("supplier_sales"), market_total)
        )
        .orderBy(order)
        .limit(limit)
    )


def item_per_supplier(sales: DataFrame) -> DataFrame:
    """Return sales and distinct item and type counts per supplier, by descending item count."""
    return (
        sales.groupBy("supplier")
        .agg(
            count_distinct("item_code").alias("distinct_items_supplied"),
            count_distinct("item_type").alias("distinct_item_types"),
            rounded_sum(TOTAL).alias("total_sales_by_supplier"),
        )
        .orderBy(
            deterministic_order(desc("distinct_items_supplied"), then_by=["supplier"])
        )
    )


def top_supplier_item_combinations(sales: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top (supplier, item type) pairs by sales.

    Despite its name, ``avg_sales_per_item`` is the mean per record.
    """
    return (
        sales.groupBy("supplier", "item_type")
        .agg(
            rounded_sum(TOTAL).alias("total_sales"),
            count_distinct("item_code").alias("distinct_items"),
            mean_per_record(sales, TOTAL).alias("avg_sales_per_item"),
        )
        .orderBy(
            deterministic_order(desc("total_sales"), then_by=["supplier", "item_type"])
        )
        .limit(limit)
    )


def top_suppliers_per_year(sales: DataFrame, places: int = 5) -> DataFrame:
    """Return the top suppliers by sales for each year, including ties."""
    yearly = sales.groupBy("year", "supplier").agg(
        rounded_sum(TOTAL).alias("total_sales")
    )
    ranked = top_n_per_group(yearly, ["year"], "total_sales", places, "supplier_rank")
    return ranked.orderBy(
        deterministic_order(then_by=["year", "supplier_rank", "supplier"])
    )


def supplier_scorecard(sales: DataFrame) -> DataFrame:
    """Return yearly sales, rank, item count, market share, retail share and growth per supplier."""
    supplier_window = Window.partitionBy("supplier").orderBy("year")
    yearly = materialize(
        sales.groupBy("year", "supplier")
        .agg(
            exact_sum(TOTAL).alias("sales"),
            exact_sum(RETAIL).alias("retail"),
            count_distinct("item_code").alias("distinct_items"),
        )
        .withColumns(
            {
                "total_sales": round_to_cents("sales"),
                "before": previous_year_value("sales", supplier_window),
            }
        )
    )
    market_totals = materialize_if_large(
        yearly.groupBy("year").agg(F.sum("sales").alias("market"))
    )
    supplier_sales = col("sales")
    return lookup_join(
        with_ranks(yearly, ["year"], "total_sales"), market_totals, ["year"]
    ).select(
        "year",
        "supplier",
        "total_sales",
        col("rank").cast("int").alias("supplier_rank"),
        "distinct_items",
        percent(supplier_sales, col("market")).alias("market_share_percent"),
        percent(col("retail"), supplier_sales).alias("retail_percentage"),
        round_to_cents("before").alias("prev_year_sales"),
        growth_percent(supplier_sales, col("before")).alias("yoy_growth"),
    )


def supplier_trailing_year(sales: DataFrame) -> DataFrame:
    """Return sales and distinct items per supplier and month over the trailing 12 calendar months.

    The distinct count is a running sum of +1/-1 deltas, which avoids collecting sets of items.
    """
    dated_sales = sales.filter(is_calendar_month()).withColumn("now", month_number())
    monthly = dated_sales.groupBy("supplier", "now").agg(
        exact_sum(TOTAL).alias("sales")
    )
    supplier_window = Window.partitionBy("supplier").orderBy("now")
    trailing_window = supplier_window.rangeBetween(
        1 - TRAILING_MONTHS, Window.currentRow
    )
    metrics = {
        "monthly_sales": round_to_cents("sales"),
        "trailing_sales": round_to_cents(F.sum("sales").over(trailing_window)),
        "trailing_items": F.sum("item_change").over(supplier_window),
        "active_months": count("sales").over(trailing_window).cast("int"),
    }
    return (
        monthly.unionByName(
            _trailing_item_deltas(dated_sales), allowMissingColumns=True
        )
        .groupBy("supplier", "now")
        .agg(F.sum("sales").alias("sales"), F.sum("item_change").alias("item_change"))
        .withColumns(metrics)
        .filter("sales IS NOT NULL")
        .select("supplier", *month_number_to_period(col("now")), *metrics)
    )


def supplier_concentration(sales: DataFrame) -> DataFrame:
    """Return supplier concentration metrics per year and item type.

    Only suppliers with positive sales are included. ``concentration_index`` is the
    Herfindahl-Hirschman index: the sum of squared percentage shares, 10,000 for a sole supplier.
    """
    market_keys = ["year", "item_type"]
    supplier_sales = (
        sales.groupBy(*market_keys, "supplier")
        .agg(exact_sum(TOTAL).alias("sales"))
        .filter("sales > 0")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*market_keys).orderBy(desc("sales"))
    )
    top_five = supplier_sales.withColumn("place", row_number).filter("place <= 5")
    market_total = F.sum("sales")
    return (
        supplier_sales.unionByName(
            top_five.withColumnRenamed("sales", "top_sales"), allowMissingColumns=True
        )
        .groupBy(*market_keys)
        .agg(
            count("sales").alias("suppliers"),
            (ratio(F.max("sales"), market_total) * 100).alias("leader_percent"),
            (ratio(F.sum("top_sales"), market_total) * 100).alias("top5_percent"),
            (F.sum(F.pow("sales", 2)) / F.pow(market_total, 2) * 10_000).alias(
                "concentration_index"
            ),
        )
    )


def supplier_growth_bridge(sales: DataFrame) -> DataFrame:
    """Split each supplier's year-over-year sales change by new, retained and dropped items."""
    item_changes = (
        _year_over_year_sales(sales, "supplier", "item_code")
        .withColumn("change", expr("coalesce(later, 0) - coalesce(earlier, 0)"))
        .withColumn(
            "kind",
            when(isnull("earlier"), "new")
            .when(isnull("later"), "dropped")
            .otherwise("kept"),
        )
    )
    kind_conditions = {kind: col("kind") == kind for kind in ("new", "kept", "dropped")}
    bridge = item_changes.groupBy("year", "supplier").agg(
        *(
            count_if(condition).alias(f"{kind}_items")
            for kind, condition in kind_conditions.items()
        ),
        *(
            F.sum(when(condition, col("change")).otherwise(0)).alias(f"{kind}_change")
            for kind, condition in kind_conditions.items()
        ),
        F.sum("change").alias("sales_change"),
    )
    materialized = materialize(bridge)
    active_years = (
        materialized.filter("new_items + kept_items > 0")
        .agg(collect_set("year"))
        .scalar()
    )
    year = col("year")
    is_comparable = array_contains(active_years, year) & array_contains(
        active_years, year - 1
    )
    return materialized.filter(is_comparable).withColumn("year", year.cast("int"))


def _trailing_item_deltas(dated_sales: DataFrame) -> DataFrame:
    """Return the months in which an item enters (+1) or leaves (-1) its supplier's trailing window.

    An item enters on its first record or after a gap of more than 12 months, and leaves 12 months
    after its last record. Such a gap cannot occur within one calendar year, so only the item's
    first and last month of each year are needed.
    """
    item_window = Window.partitionBy("supplier", "item_code").orderBy("year")
    deltas_expr = f"""stack(2,
        first, if(first - previous <= {TRAILING_MONTHS}, 0, 1),
        last + {TRAILING_MONTHS}, if(next - last <= {TRAILING_MONTHS}, 0, -1)
    ) AS (now, item_change)"""
    return (
        dated_sales.groupBy("supplier", "item_code", "year")
        .agg(F.min("now").alias("first"), F.max("now").alias("last"))
        .withColumn("previous", lag("last").over(item_window))
        .withColumn("next", lead("first").over(item_window))
        .selectExpr("supplier", deltas_expr)
        .filter("item_change != 0")
    )


def _year_over_year_sales(sales: DataFrame, *keys: str) -> DataFrame:
    """Return current-year (``later``) and previous-year (``earlier``) sales per key and year."""
    return (
        sales.groupBy(*keys, "year")
        .agg(exact_sum(TOTAL).alias("sales"))
        .selectExpr(
            *keys,
            "stack(2, bigint(year), sales, NULL, bigint(year) + 1, NULL, sales)"
            " AS (year, later, earlier)",
        )
        .groupBy(*keys, "year")
        .agg(F.max("later").alias("later"), F.max("earlier").alias("earlier"))
    )

"""Sales aggregated over connected components of suppliers and item codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tallyhouse.functions.money import exact_sum, round_to_cents
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join, materialize_if_large
from tallyhouse.schema import TOTAL
from tallyhouse.sources.scratch import Scratch, materialize


def supplier_networks(sales: DataFrame) -> DataFrame:
    """Group suppliers linked by shared or transferred item codes, labeled by the minimum name."""
    networks_df = _aggregate_component_sales(
        sales.filter("supplier IS NOT NULL"), "supplier", ["item_code"]
    )
    return networks_df.toDF(
        "supplier", "network", "network_suppliers", "supplier_sales", "network_sales"
    )


def item_code_families(sales: DataFrame) -> DataFrame:
    """Group item codes linked by the same supplier and description, labeled by the minimum code.

    This tracks a product across code and description changes, as long as only one changes at a
    time.
    """
    families_df = _aggregate_component_sales(
        sales, "item_code", ["supplier", "item_description"]
    )
    return families_df.toDF(
        "item_code", "family", "family_codes", "item_sales", "family_sales"
    )


def _aggregate_component_sales(
    sales: DataFrame, member_col: str, link_cols: Sequence[str]
) -> DataFrame:
    """Return each member with its component, component size, own sales and component sales."""
    with Scratch() as scratch:
        links_df = scratch.store(
            sales.groupBy(member_col, *link_cols).agg(exact_sum(TOTAL).alias("sales"))
        )
        members_df = materialize(
            links_df.groupBy(member_col)
            .agg(F.sum("sales").alias("sales"))
            .join(
                connected_components(links_df, member_col, link_cols),
                member_col,
                "left",
            )
            .withColumn("root", coalesce("root", member_col))
        )
    components_df = members_df.groupBy("root").agg(
        count("*").alias("members"), round_to_cents(F.sum("sales")).alias("joint_sales")
    )
    return lookup_join(
        members_df, materialize_if_large(components_df), ["root"]
    ).select(member_col, "root", "members", round_to_cents("sales"), "joint_sales")

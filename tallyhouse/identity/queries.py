"""Entity resolution queries over the sales history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.identity import firms, handovers, history, networks
from tallyhouse.reports.queries import run_report


def item_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes to each item code's supplier, description and type."""
    return run_report(history.item_attribute_history, spark, data_dir)


def item_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track products across code and description changes, with their combined sales."""
    return run_report(networks.item_code_families, spark, data_dir)


def supplier_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group suppliers into networks by shared items, with each network's sales."""
    return run_report(networks.supplier_networks, spark, data_dir)


def supplier_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate supplier spellings."""
    return run_report(firms.supplier_name_matches, spark, data_dir)


def supplier_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each supplier spelling to a firm and aggregate supplier metrics by firm."""
    return run_report(firms.supplier_identity_resolution, spark, data_dir)


def supplier_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items handed over from one firm to another, per year and pair of firms."""
    return run_report(handovers.supplier_handovers, spark, data_dir)

"""Entry points that fit each model to the sales history in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    dropout,
    forecast,
    item_types,
    like_for_like,
    season_clusters,
    transfers,
)
from tallyhouse.reports.queries import run_report


def like_for_like_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly sales index that separates growth from changes in the product range."""
    return run_report(like_for_like.like_for_like_index, spark, data_dir)


def item_season_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into five clusters by seasonal sales profile."""
    return run_report(season_clusters.item_season_clusters, spark, data_dir)


def transfer_demand_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress shop transfers on retail sales for each item type."""
    return run_report(transfers.transfer_demand_fit, spark, data_dir)


def item_type_from_description(
    spark: SparkSession, data_dir: str, test_from_year: int = 2023
) -> DataFrame:
    """Return the predicted and recorded item type for each description."""
    model = partial(
        item_types.item_type_from_description, test_from_year=test_from_year
    )
    return run_report(model, spark, data_dir)


def item_sales_forecast(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 6
) -> DataFrame:
    """Return a three-month sales forecast per item as of the given period, with actuals."""
    model = partial(forecast.item_sales_forecast, year=year, month=month)
    return run_report(model, spark, data_dir)


def item_dropout_risk(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    month: int = 3,
    training_cutoffs: int = 12,
) -> DataFrame:
    """Return each item's discontinuation risk as of the given period, with the actual outcome."""
    model = partial(
        dropout.item_dropout_risk,
        year=year,
        month=month,
        training_cutoffs=training_cutoffs,
    )
    return run_report(model, spark, data_dir)

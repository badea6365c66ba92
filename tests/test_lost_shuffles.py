"""Tests that jobs using salting, range partitioning or sampling are stable across stage retries."""

import pytest

from tallyhouse.plans.queries import corrections_merge
from tallyhouse.quality.queries import stratified_record_sample
from tallyhouse.reports.queries import item_pareto_classes, record_ranks_per_year
from tests.helpers import assert_survives_lost_shuffles


def ranks_of_totals(spark, data_dir):
    """Return yearly ranks without the columns that distinguish tied records.

    Tied records may be numbered in any order, but row numbers must be unique within a year.
    """
    df = record_ranks_per_year(spark, data_dir)
    return df.select(
        "year", "total_sales", "sales_rank", "sales_dense_rank", "sales_row_number"
    )


@pytest.mark.parametrize(
    "query",
    [corrections_merge, item_pareto_classes, ranks_of_totals, stratified_record_sample],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, query):
    assert_survives_lost_shuffles(spark, query, small_dir)

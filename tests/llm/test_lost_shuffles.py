"""Tests that operators with a shuffle return the same rows when stages are retried."""

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.documents import read_table
from tests.helpers import assert_survives_lost_shuffles


def mixed_shards(spark, data_dir):
    return queries.plan_standard_mix(read_table(spark, data_dir, "documents")).rows()


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_substrings,
        queries.repeated_passages,
        queries.simhash_components,
        mixed_shards,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, query):
    assert_survives_lost_shuffles(spark, query, small_dir)

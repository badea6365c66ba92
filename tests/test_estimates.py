"""Tests that compare sketch estimates and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tallyhouse.functions.money import as_doubles
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.quality import queries as quality
from tallyhouse.reports import queries
from tallyhouse.schema import MEASURES
from tallyhouse.sources.tables import SALES_RECORDS
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def many_items_dir(spark, tmp_path_factory):
    """Write a dataset with more distinct keys than any of the sketches can count exactly.

    Includes one supplier at the 1% frequency threshold and one just below the 0.9% lower bound.
    """
    folder = str(tmp_path_factory.mktemp("many-items"))
    spark.range(0, 200_000, numPartitions=6).selectExpr(
        "int(2020 + id % 2) AS year",
        "int(1 + id % 3) AS month",
        "CASE WHEN id < 2000 THEN 'at' WHEN id < 3799 THEN 'below' WHEN id % 3 = 0 THEN 'hot'"
        " ELSE string(id % 40000) END AS supplier",
        "if(id % 50 = 0, 'hot', string(id % 150000)) AS item_code",
        "'D' AS item_description",
        "string(id % 2) AS item_type",
        *(
            f"double(pmod(hash(id, '{name}'), 1000000) - 1000) / 100 AS {name}"
            for name in MEASURES
        ),
    ).write.parquet(SALES_RECORDS.path(folder))
    return folder


@pytest.fixture(scope="module", params=["medium", "awkward", "empty", "many_items"])
def history(request, spark):
    """Return a data directory and its cleaned sales records."""
    folder = request.getfixturevalue(f"{request.param}_dir")
    return (
        folder,
        as_doubles(clean_sales(SALES_RECORDS.read(spark, folder)))
        .toArrow()
        .to_pylist(),
    )


def group_records(records, *keys):
    groups = defaultdict(list)
    for record in records:
        groups[tuple(record[key] for key in keys)].append(record)
    return groups


def approx_expected_distinct(records, column):
    exact_count = len({record[column] for record in records} - {None})
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_items_per_supplier_are_within_five_percent(spark, history):
    folder, records = history
    exact_sales = {
        row[0]: row[-1] for row in rows_of(queries.item_per_supplier(spark, folder))
    }
    estimates = rows_of(queries.approx_item_per_supplier(spark, folder))
    assert {row[0]: row[1:] for row in estimates} == {
        supplier: (
            approx_expected_distinct(group, "item_code"),
            approx_expected_distinct(group, "item_type"),
            len(group),
            exact_sales[supplier],
        )
        for (supplier,), group in group_records(records, "supplier").items()
    }


def test_rollup_is_within_five_percent_at_every_level(spark, history):
    folder, records = history
    levels = {"month": ("year", "month"), "year": ("year",), "all": ()}
    assert {
        row[:3]: row[3:]
        for row in rows_of(queries.approx_distinct_rollup(spark, folder))
    } == {
        (level, *period, None, None)[:3]: (
            len(group),
            approx_expected_distinct(group, "item_code"),
            approx_expected_distinct(group, "supplier"),
        )
        for level, keys in levels.items()
        for period, group in group_records(records, *keys).items()
    }


def test_quantiles_are_observed_values_within_rank_error(spark, history):
    folder, records = history
    groups = group_records(records, "item_type")
    result = queries.approx_sales_distribution(spark, folder).collect()
    assert Counter((row.item_type,) for row in result) == dict.fromkeys(
        groups, len(MEASURES)
    )
    for row in result:
        values = sorted(
            float(record[row.measure]) for record in groups[(row.item_type,)]
        )
        n = len(values)
        assert (row.total_records, row.min_value, row.max_value) == (
            n,
            values[0],
            values[-1],
        )
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.002 * n + 1) <= quantile * n <= max_rank + (0.002 * n + 1)
            )


def test_all_frequent_keys_are_found_with_counts_within_tolerance(spark, history):
    folder, records = history
    n = len(records)
    exact_counts = Counter(
        (column, record[column])
        for record in records
        for column in ("supplier", "item_code")
        if record[column] is not None
    )
    estimates = {
        row[:2]: row[2:] for row in rows_of(queries.approx_frequent_keys(spark, folder))
    }
    assert {key for key, count in exact_counts.items() if count * 100 >= n} <= set(
        estimates
    )
    for key, metrics in estimates.items():
        assert exact_counts[key] >= 0.009 * n
        assert metrics == (pytest.approx(exact_counts[key], abs=0.001 * n), n)


def test_stratified_sample_draws_one_percent_of_each_stratum(spark, history):
    folder, records = history
    sample = quality.stratified_record_sample(spark, folder)
    strata = group_records(records, "year", "item_type")
    assert Counter(
        (row.year, row.item_type, row.stratum_records) for row in sample.collect()
    ) == {
        (*stratum, len(group)): math.ceil(len(group) / 100)
        for stratum, group in strata.items()
    }
    sampled_records_df = sample.drop("stratum_records", "weight")
    assert sampled_records_df.exceptAll(SALES_RECORDS.read(spark, folder)).isEmpty()


def test_preview_returns_up_to_five_raw_records(spark, history):
    folder, _ = history
    raw_df = SALES_RECORDS.read(spark, folder)
    preview_df = quality.sample_rows(spark, folder)
    assert preview_df.count() == min(5, raw_df.count())
    assert preview_df.exceptAll(raw_df).isEmpty()

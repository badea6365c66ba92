"""Tests that validate the models against brute-force results and held-out data."""

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tallyhouse.functions.money import as_decimals
from tallyhouse.models import (
    dropout,
    forecast,
    item_types,
    like_for_like,
    queries,
    season_clusters,
)
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.sources.tables import SALES_RECORDS
from tests.helpers import assert_same_rows, rows_of, sale, sales_frame


def read_clean_history(spark, folder):
    return clean_sales(SALES_RECORDS.read(spark, folder))


def monthly_sums(spark, folder):
    sales_df = as_decimals(read_clean_history(spark, folder))
    totals_df = sales_df.groupBy("item_code", "year", "month").sum("total_sales")
    return {row[:3]: row[3] for row in rows_of(totals_df) if 1 <= row[2] <= 12}


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_index_matches_full_least_squares_fit(spark, request, configure, folder):
    folder = request.getfixturevalue(folder)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    observed = {
        key: total for key, total in monthly_sums(spark, folder).items() if total > 0
    }
    effects = sorted({key[0] for key in observed}) + sorted(
        {key[1:] for key in observed}
    )
    design = [
        [float(effect in (key[0], key[1:])) for effect in effects] for key in observed
    ]
    fitted = dict(
        zip(effects, np.linalg.lstsq(design, np.log(list(observed.values())))[0])
    )

    result = queries.like_for_like_index(spark, folder).collect()
    base = min(result, key=lambda row: (-row.items, row.year, row.month))
    assert sum(row.items for row in result) == len(observed)
    assert [row for row in result if row.is_base] == [base]
    connected = {(base.year, base.month)}
    for _ in result:
        items = {key[0] for key in observed if key[1:] in connected}
        connected = {key[1:] for key in observed if key[0] in items}
    assert len(connected) > 40
    for row in result:
        index = 100 * np.exp(
            fitted[row.year, row.month] - fitted[base.year, base.month]
        )
        assert row.sales_index == (
            pytest.approx(index, rel=1e-9) if row[:2] in connected else None
        )


def test_index_links_months_by_shared_items_and_is_null_when_disconnected(spark):
    sales = [
        ("a", 1, 10),
        ("a", 2, 20),
        ("b", 2, 500),
        ("b", 3, 750),
        ("c", 5, 1),
        ("c", 6, 2),
    ]
    records = [
        sale(month=month, code=code, retail=amount) for code, month, amount in sales
    ]
    records += [sale(month=13, code="a", retail=9), sale(month=5, code="a", retail=-1)]
    assert_same_rows(
        rows_of(like_for_like.like_for_like_index(sales_frame(spark, records))),
        [
            (2020, 1, 1, False, 50.0),
            (2020, 2, 2, True, 100.0),
            (2020, 3, 1, False, 150.0),
            (2020, 5, 1, False, None),
            (2020, 6, 1, False, None),
        ],
    )


def test_clustering_converges_on_expected_profiles(spark, medium_dir):
    by_item = {}
    for (code, _, month), total in monthly_sums(spark, medium_dir).items():
        by_item.setdefault(code, [[] for _ in range(12)])[month - 1].append(total)
    means = {
        code: np.array([*map(np.mean, sums)])
        for code, sums in by_item.items()
        if all(sums)
    }
    expected = {
        code: m / m.sum() for code, m in means.items() if m.min() >= 0 and m.max() > 0
    }

    result = queries.item_season_clusters(spark, medium_dir).collect()
    assert sorted(row.item_code for row in result) == sorted(expected)
    profiles = np.array([row.profile for row in result])
    assert profiles == pytest.approx(
        np.array([expected[row.item_code] for row in result])
    )
    clusters = np.array([row.cluster for row in result])
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert [row.distance for row in result] == pytest.approx(
        np.choose(clusters, distances.T)
    )
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.99


def test_clusters_do_not_depend_on_partitioning(spark, medium_dir, configure):
    sales_df = read_clean_history(spark, medium_dir)
    expected = rows_of(season_clusters.item_season_clusters(sales_df).drop("profile"))
    configure({"spark.sql.shuffle.partitions": "3"})
    result_df = season_clusters.item_season_clusters(sales_df.repartition(5)).drop(
        "profile"
    )
    assert_same_rows(rows_of(result_df), expected)


@pytest.mark.parametrize("shapes", [1, 3, 5])
def test_rare_distinct_profiles_get_their_own_clusters(spark, shapes):
    peaks = [0] * 300 + [10**6, 0.01, 0.02, 0.03][: shapes - 1]
    records = [
        sale(month=month, code=str(code), retail=7 + peak * (month == 6))
        for code, peak in enumerate(peaks)
        for month in range(1, 13)
    ]
    result = season_clusters.item_season_clusters(sales_frame(spark, records)).collect()
    assert {row.cluster for row in result} == set(range(shapes))
    assert max(row.distance for row in result) < 1e-12


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_type_classifier_meets_accuracy_threshold_on_test_split(spark, request, folder):
    result_df = queries.item_type_from_description(
        spark, request.getfixturevalue(folder)
    )
    test_rows = result_df.filter("split = 'test'").collect()
    assert np.mean([row.predicted_type == row.known_type for row in test_rows]) >= 0.9


def test_type_classifier_trains_only_on_older_descriptions_and_ignores_case(spark):
    records = [
        *[
            sale(description="FIZZY COLA", kind=label)
            for label in ("soda", "SODA", "JUICE", None)
        ],
        *[sale(description="WEISS LEAF", kind=label) for label in ("TEA", "WATER")],
        sale(2023, description="cola", kind="TOYS"),
        sale(2023, description="weiß", kind=None),
        sale(description=None),
    ]
    result_df = item_types.item_type_from_description(sales_frame(spark, records), 2023)
    assert sorted(rows_of(result_df)) == [
        ("FIZZY COLA", "SODA", "train", "SODA"),
        ("WEISS LEAF", "TEA", "train", "TEA"),
        ("cola", "TOYS", "test", "SODA"),
        ("weiß", None, "unlabelled", "TEA"),
    ]


def test_type_classifier_uses_single_occurrence_tokens_in_large_vocabulary(spark):
    sales_df = spark.range(300_000).selectExpr(
        "2020 AS year",
        "'PACK W' || id AS item_description",
        "'T' || id % 2 AS item_type",
    )
    result_df = item_types.item_type_from_description(sales_df, 2023)
    assert result_df.filter("predicted_type = known_type").count() == 300_000


def test_dropout_risk_is_constant_without_training_data(spark, small_dir):
    risks_df = queries.item_dropout_risk(spark, small_dir, training_cutoffs=0).select(
        "risk"
    )
    assert rows_of(risks_df.distinct()) == [(0.5,)]


@pytest.mark.parametrize("year, predicted", [(2020, "T"), (2024, None)])
def test_type_classifier_handles_minimal_or_no_training_data(spark, year, predicted):
    sales_df = sales_frame(spark, [sale(year, description="")])
    result_df = item_types.item_type_from_description(sales_df, 2023)
    assert result_df.first().predicted_type == predicted


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_forecast_outperforms_naive_baseline(spark, request, folder):
    result_df = queries.item_sales_forecast(spark, request.getfixturevalue(folder))
    actual = col("actual_sales")
    mae_exprs = (
        avg(F.abs(col(name) - actual)) for name in ("forecast_sales", "last_sales")
    )
    model_mae, naive_mae = result_df.agg(*mae_exprs).first()
    assert model_mae < naive_mae


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_dropout_risk_meets_auc_threshold(spark, request, folder):
    result = queries.item_dropout_risk(spark, request.getfixturevalue(folder)).collect()
    dropped = np.array([row.risk for row in result if row.dropped])[:, None]
    retained = np.array([row.risk for row in result if not row.dropped])
    assert np.mean(dropped > retained) + np.mean(dropped == retained) / 2 >= 0.6


@pytest.mark.parametrize(
    "query",
    [
        queries.item_dropout_risk,
        queries.item_season_clusters,
        queries.item_type_from_description,
    ],
)
def test_models_run_in_session_with_observed_metrics(spark, small_dir, query):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert query(spark, small_dir).collect()


def test_forecast_includes_actual_sales(spark, data_dir):
    totals = monthly_sums(spark, data_dir)
    result = rows_of(queries.item_sales_forecast(spark, data_dir))
    expected = [
        (code, 2024, month, total, totals.get((code, 2024, month), 0.0))
        for (code, *period), total in totals.items()
        for month in (7, 8, 9)
        if period == [2024, 6]
    ]
    assert_same_rows([row[:-1] for row in result], expected)
    assert all(np.isfinite(row[-1]) for row in result)


def test_dropout_risk_includes_actual_outcome(spark, data_dir):
    totals = monthly_sums(spark, data_dir)
    result = rows_of(queries.item_dropout_risk(spark, data_dir))
    expected = [
        (code, total, all((code, 2024, month) not in totals for month in (7, 8, 9)))
        for (code, *period), total in totals.items()
        if period == [2024, 3]
    ]
    assert_same_rows([row[:-1] for row in result], expected)
    assert all(0 <= row[-1] <= 1 for row in result)


@pytest.mark.parametrize(
    "model, outcome",
    [
        (forecast.item_sales_forecast, "actual_sales"),
        (dropout.item_dropout_risk, "dropped"),
    ],
)
def test_records_after_the_cutoff_do_not_affect_predictions(
    spark, small_dir, model, outcome
):
    df = read_clean_history(spark, small_dir)
    full_df = model(df, 2022, 12)
    truncated_df = model(df.filter("year <= 2022"), 2022, 12)
    assert_same_rows(
        rows_of(full_df.drop(outcome)), rows_of(truncated_df.drop(outcome))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.like_for_like_index,
        queries.item_season_clusters,
        queries.item_type_from_description,
    ],
)
def test_empty_history_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []

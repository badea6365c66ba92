"""Test skew-resistant operators against reference implementations with hot keys, ties and nulls."""

import itertools
import random
import shutil
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallyhouse.operators import components, ranking, sampling
from tallyhouse.operators.joins import estimate_fits_broadcast, lookup_join, sized_join
from tallyhouse.operators.running_totals import with_running_totals
from tallyhouse.operators.similarity import within_one_edit
from tallyhouse.operators.sketches import quantile_boundaries
from tallyhouse.operators.skew import row_position_hash, salt_buckets_per_key
from tallyhouse.sources.scratch import Scratch, materialize
from tests.helpers import assert_same_rows, executed_plan, rows_of


def largest_partition_share(df):
    sizes = Counter(row[-1] for row in df.select("*", spark_partition_id()).collect())
    return max(sizes.values()) / sum(sizes.values())


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half the rows are identical and some group keys are null."""
    return materialize(
        spark.range(0, 12_000, numPartitions=4).selectExpr(
            "if(id % 2 = 0, 1, nullif(id % 5, 0)) AS group",
            "if(id % 2 = 0, 50, pmod(hash(id), 100)) AS value",
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    tags = [(1, "a"), (1, "b"), (None, "c"), (9, "d")]
    lookup_df = spark.createDataFrame(tags, "group int, tag string")
    plain_df = skewed.join(
        lookup_df.toDF("key", "tag"), expr("group <=> key"), how
    ).drop("key")
    assert_same_rows(
        rows_of(lookup_join(skewed, lookup_df, ["group"], how)), rows_of(plain_df)
    )


def test_salted_lookup_distributes_duplicates_across_partitions(spark, as_if_large):
    df = spark.range(0, 20_000, numPartitions=40).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(df, spark.range(20_000).toDF("key"), ["key"])
    assert largest_partition_share(joined_df) < 0.3
    assert "Broadcast" not in executed_plan(joined_df)


def test_salted_lookup_distributes_duplicates_from_single_file(spark, as_if_large):
    df = spark.range(0, 20_000, numPartitions=1).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(materialize(df), spark.range(20_000).toDF("key"), ["key"])
    assert joined_df.columns == ["key"]
    assert largest_partition_share(joined_df) < 0.35


def test_only_hot_keys_are_salted_and_buckets_scale_with_frequency(spark, configure):
    configure({"spark.sql.shuffle.partitions": "100"})
    df = spark.range(100_000).selectExpr(
        "CASE WHEN id < 33000 THEN NULL WHEN id < 34000 THEN 'warm' ELSE string(id) END AS key"
    )
    hot_df = df.withColumn("pieces", salt_buckets_per_key(df, ["key"])).filter(
        "pieces != 1"
    )
    # A key with 1% of the rows needs exactly 8 buckets, so any sketch overestimate rounds up to 16.
    assert dict(hot_df.distinct().collect()) in (
        {None: 512, "warm": 8},
        {None: 512, "warm": 16},
    )


def test_quantile_boundaries_repeat_value_for_each_bucket_it_spans(skewed):
    boundaries = quantile_boundaries(skewed, "value", 20)
    assert boundaries == sorted(boundaries) and len(boundaries) == 20
    assert boundaries.count(50) == pytest.approx(10, abs=1)
    assert quantile_boundaries(skewed.filter("value < 0"), "value", 20) == []


def test_small_lookup_table_is_broadcast(spark, skewed):
    joined_df = lookup_join(skewed, spark.range(3).toDF("group"), ["group"])
    assert "BroadcastHashJoin" in executed_plan(joined_df)


@pytest.mark.parametrize("join", [lookup_join, sized_join])
@pytest.mark.parametrize(
    "rows, note", [(20_000_000, "0"), (300, "repeat('a', 100000)")]
)
def test_large_highly_compressed_table_is_not_broadcast(
    spark, skewed, join, rows, note
):
    df = materialize(
        spark.range(rows).selectExpr("id div 1000000 AS group", f"{note} AS note")
    )
    assert estimate_fits_broadcast(df)
    assert "Broadcast" not in executed_plan(join(skewed, df, ["group"], "left"))


def test_salted_lookup_handles_empty_input(spark, skewed, as_if_large):
    assert lookup_join(
        skewed.filter("value < 0"), spark.range(3).toDF("group"), ["group"]
    ).isEmpty()


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_totals_match_window_functions(spark, as_if_large, by):
    df = spark.range(3000).selectExpr(
        "id", "nullif(id % 3, 0) AS group", "hash(id) % 9 AS value"
    )
    order_by = [desc("value"), asc("id")]
    window = Window.partitionBy(*by)
    total = F.sum("value")
    expected_df = df.select(
        "*", total.over(window.orderBy(order_by)), total.over(window)
    )
    result_df = with_running_totals(df, by, order_by, ["value"])
    assert_same_rows(rows_of(result_df), rows_of(expected_df))


@pytest.mark.parametrize("block", [100, 1_000_000])
@pytest.mark.parametrize("places", [None, 1, 700])
def test_ranks_match_window_functions(skewed, as_if_large, monkeypatch, block, places):
    monkeypatch.setattr(ranking, "COPIES_PER_BLOCK", block)
    df = skewed.dropna()
    window = Window.partitionBy("group").orderBy(desc("value"))
    rank_cols = (rank_fn().over(window) for rank_fn in (F.rank, dense_rank, row_number))
    expected = rows_of(df.select("*", *rank_cols))
    if places is None:
        result_df = ranking.with_ranks(df, ["group"], "value")
    else:
        result_df = ranking.top_ranked(df, ["group"], "value", places)
        expected = [row for row in expected if row[2] <= places]
    assert_same_rows(rows_of(result_df), expected)


@pytest.mark.parametrize(
    "value", ["0", "-id", "1000000000000000000 + id % 3", "id % 7 * -0.01"]
)
def test_ranks_are_exact_for_equal_distinct_and_very_large_values(spark, value):
    df = spark.range(500).selectExpr(f"{value} AS value")
    window = Window.orderBy(desc("value"))
    rank_cols = (rank_fn().over(window) for rank_fn in (F.rank, dense_rank, row_number))
    expected = rows_of(df.select("*", *rank_cols))
    assert_same_rows(rows_of(ranking.with_ranks(df, [], "value")), expected)


def test_ranks_are_correct_with_many_shuffle_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "4000"})
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS value")
    ranked_rows = rows_of(ranking.with_ranks(df, [], "value"))
    assert sorted(row[3] for row in ranked_rows) == list(range(1, 30_001))
    assert {row[1:3] for row in ranked_rows if row[0] == 0} == {(20_001, 20_001)}


def test_row_number_breaks_ties_by_position_hash_not_arrival_order(spark):
    df = materialize(
        spark.range(0, 6000, numPartitions=3).selectExpr("id", "id % 2000 AS value")
    )
    window = Window.orderBy(desc("value"), "position")
    hashed_df = df.withColumn("position", row_position_hash(df))
    ranked_df = ranking.with_ranks(df, [], "value").select("id", "row_number")
    assert_same_rows(
        rows_of(ranked_df), rows_of(hashed_df.select("id", row_number().over(window)))
    )


def test_ranking_distributes_large_tie_across_partitions(skewed, as_if_large):
    assert (
        largest_partition_share(ranking.with_ranks(skewed.dropna(), ["group"], "value"))
        < 0.3
    )


@pytest.mark.parametrize("size", [30, 1_200_000])
def test_top_ranked_breaks_ties_by_column_values_across_partitions(
    spark, as_if_large, size
):
    df = spark.range(size).selectExpr("7 AS value", f"greatest(id, {size // 3}) AS n")
    ranked_df = ranking.top_ranked(
        df.withColumn("group", lit(0)), ["group"], "value", 10
    )
    partition_stats_df = ranked_df.groupBy(spark_partition_id()).agg(
        count("*"), count_if(expr(f"n != greatest(row_number - 1, {size // 3})"))
    )
    _, row_counts, mismatch_counts = zip(*partition_stats_df.collect())
    assert (sum(row_counts), sum(mismatch_counts)) == (size, 0)
    assert max(row_counts) < max(0.25 * size, 30)


def test_top_n_per_group_matches_window_rank_and_avoids_skew(skewed, as_if_large):
    df = materialize(skewed.withColumn("supplier", monotonically_increasing_id()))
    rank = F.rank().over(Window.partitionBy("group").orderBy(desc("value")))
    expected_df = df.withColumn("place", rank).filter("place <= 700")
    top_n_df = ranking.top_n_per_group(df, ["group"], "value", 700, "place")
    assert_same_rows(rows_of(top_n_df), rows_of(expected_df))
    assert largest_partition_share(top_n_df) < 0.3


def reference_components(pairs):
    groups = []
    for key in {key for _, key in pairs if key is not None}:
        members = {
            member
            for member, pair_key in pairs
            if pair_key == key and member is not None
        }
        overlapping = [group for group in groups if group & members]
        groups = [group for group in groups if not group & members] + [
            members.union(*overlapping)
        ]
    return [
        (member, min(group))
        for group in groups
        for member in group
        if member != min(group)
    ]


@pytest.mark.parametrize("seed", range(3))
def test_connected_components_match_brute_force(spark, as_if_large, seed):
    rng = random.Random(seed)
    pairs = [(rng.randrange(400), rng.randrange(300)) for _ in range(350 + 100 * seed)]
    pairs += [(member, -1) for member in range(300, 600)] + [
        (1, None),
        (2, None),
        (None, 5),
    ]
    df = spark.createDataFrame(pairs, "member int, key int")
    result_df = components.connected_components(df, "member", ["key"])
    assert_same_rows(rows_of(result_df), reference_components(pairs))


@pytest.mark.parametrize("label", ["place", "-place", "hash(place)"])
def test_long_chain_converges_in_few_iterations_with_at_most_two_scratch_tables(
    spark, monkeypatch, tmp_path, label
):
    table_counts, original_store = [], Scratch.store

    def store_spy(scratch, df):
        stored_df = original_store(scratch, df)
        table_counts.append(len(list(tmp_path.iterdir())))
        return stored_df

    monkeypatch.setattr(Scratch, "store", store_spy)
    monkeypatch.setattr(
        "tallyhouse.sources.scratch._shared_folder", lambda _spark: str(tmp_path)
    )
    chain_df = spark.range(4096).selectExpr(
        "id AS key", "explode(array(id, id + 1)) AS place"
    )
    edges_df = chain_df.withColumn("member", expr(label))
    result_df = components.connected_components(edges_df, "member", ["key"])
    assert tuple(result_df.agg(count("*"), count_distinct("root")).first()) == (4096, 1)
    assert 5 < len(table_counts) <= 20
    assert (max(table_counts), len(list(tmp_path.iterdir()))) == (2, 1)


def edit_distance(source, target):
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            substitution_cost = previous_row[j] + (source_char != target_char)
            row.append(min(row[-1] + 1, previous_row[j + 1] + 1, substitution_cost))
    return row[-1]


def test_within_one_edit_matches_brute_force(spark, as_if_large):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("ABÉ\U00020000", k=rng.randint(1, 5))) for _ in range(250)
    ]
    rows = list(enumerate(texts))
    distances = (
        (a, b, edit_distance(a[1], b[1])) for a, b in itertools.combinations(rows, 2)
    )
    result_df = within_one_edit(
        spark.createDataFrame(rows, "id int, text string"), "text"
    )
    actual = sorted(
        (tuple(a), tuple(b), distance) for a, b, distance in result_df.collect()
    )
    assert actual == [pair for pair in distances if pair[2] <= 1]


def test_sample_has_exact_size_and_weight_per_stratum(spark, as_if_large):
    sizes = {None: 1, "a": 100, "b": 101, "c": 30_000}
    population = [
        (stratum, n % 7) for stratum, size in sizes.items() for n in range(size)
    ]
    df = spark.createDataFrame(population, "stratum string, value int")
    sample = sampling.stratified_sample(df, ["stratum"], one_in=100).collect()
    assert Counter(
        (row.stratum, row.stratum_records, row.weight) for row in sample
    ) == {
        (None, 1, 1.0): 1,
        ("a", 100, 100.0): 1,
        ("b", 101, 50.5): 2,
        ("c", 30_000, 100.0): 300,
    }
    assert Counter(tuple(row)[:2] for row in sample) <= Counter(population)


def test_sample_is_deterministic_across_file_locations_and_splits(
    spark, skewed, configure, tmp_path
):
    def collect_sample(directory):
        df = spark.read.parquet(str(tmp_path / directory))
        return rows_of(sampling.stratified_sample(df, ["group"], 100))

    skewed.write.option("parquet.block.size", 1000).parquet(str(tmp_path / "here"))
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    expected = collect_sample("here")
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    assert_same_rows(collect_sample("there"), expected)


def test_sample_is_not_biased_by_duplicates_or_row_position(spark):
    df = spark.range(200_000).selectExpr(
        "0 AS stratum", "if(id % 4 = 0, -1, id) AS value"
    )
    values = [
        row.value for row in sampling.stratified_sample(df, ["stratum"], 100).collect()
    ]
    unique_values = [value for value in values if value >= 0]
    assert len(unique_values) / len(values) == pytest.approx(0.75, abs=0.04)
    assert sum(unique_values) / len(unique_values) == pytest.approx(100_000, rel=0.06)

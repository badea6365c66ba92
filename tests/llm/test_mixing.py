"""Tests for source mixing: targets, splitting tree distribution and consistency with the plan."""

import math
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import avg, col, count_distinct, lit, spark_partition_id

from tallyhouse.llm.mixing import named_weights, plan_mix, cyclic_weights
from tallyhouse.llm.queries import source_mix
from tallyhouse.llm.splitting_tree import assign_blocks_to_shards, sample_hypergeometric
from tests.helpers import executed_plan
from tests.llm.samples import documents, sort_rows, edge_case_rows, prose

ROWS = [
    *((doc_id, prose(10, doc_id), "B") for doc_id in range(10)),
    *((doc_id, prose(20, doc_id), "a") for doc_id in range(100, 130)),
    *((doc_id, prose(doc_id % 39 + 1, doc_id), "é") for doc_id in range(200, 395)),
    (400, "", "😀"),
    *((doc_id, prose(10, doc_id), None) for doc_id in range(500, 540)),
]


def plan_small_mix(docs, **options):
    weights = cyclic_weights(5, 2, 1)
    return plan_mix(docs, weights, 1.5, 2, block_words=64, shard_blocks=10, **options)


def assert_near_targets(usage, max_epochs=2):
    for source in {row.source for row in usage}:
        rows = [row for row in usage if row.source == source]
        deviation = abs(sum(row.taken for row in rows) - rows[0].target)
        assert deviation <= max(row.size for row in rows) / 2
        assert rows[0].source_size == sum(row.size for row in rows)
        epochs = {row.taken / row.size for row in rows if row.size} or {0}
        assert epochs <= set(range(max_epochs + 1)) and max(epochs) - min(epochs) <= 1


def reference_targets(usage, weight_cycle):
    """Compute targets for a 150% word budget, iteratively capping sources at two epochs."""
    caps = dict(sorted({row.source: 2 * row.source_size for row in usage}.items()))
    weights = dict(zip(caps, cycle(weight_cycle)))
    capped, targets = {}, {}
    while not targets or any(targets[source] > caps[source] for source in caps):
        capped |= {
            source: caps[source] for source in targets if targets[source] > caps[source]
        }
        remaining_words = 0.75 * sum(caps.values()) - sum(capped.values())
        rate = remaining_words / sum(
            weights[source] for source in caps if source not in capped
        )
        targets = {source: rate * weight for source, weight in weights.items()} | capped
    assert capped
    return targets


@pytest.fixture(scope="module")
def mix(spark):
    return plan_small_mix(documents(spark, ROWS))


def test_redistributes_excess_from_capped_sources(mix):
    usage = mix.usage().collect()
    targets = {"B": 200, "a": 1200, "é": 5300, "😀": 0, None: 800}
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert_near_targets(usage)


def test_shards_match_plan_and_are_balanced_and_shuffled(mix):
    rows = mix.rows().collect()
    planned = [
        (row.doc_id, shard) for row in mix.usage().collect() for shard in row.shards
    ]
    assert sorted((row.doc_id, row.shard) for row in rows) == sorted(planned)
    assert {tuple(row[:3]) for row in rows} <= set(ROWS)
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    for shard in range(12):
        shard_rows = [row for row in rows if row.shard == shard]
        assert [row.position for row in shard_rows] == list(range(len(shard_rows)))
        assert 450 < sum(len(row.text.split()) for row in shard_rows) < 800
        assert [row.doc_id for row in shard_rows] != sorted(
            row.doc_id for row in shard_rows
        )


def test_shuffles_plan_once_and_texts_twice(mix):
    assert executed_plan(mix.rows()).count("Exchange") == 3


def test_assigns_shards_to_partitions_round_robin(mix, configure):
    configure({"spark.sql.shuffle.partitions": "5"})
    assignments = mix.rows().select("shard", spark_partition_id()).collect()
    assert set(map(tuple, assignments)) == {(shard, shard % 5) for shard in range(12)}


def test_mix_depends_on_seed_not_row_order_or_partitioning(spark, mix, as_if_large):
    repartitioned = documents(spark, ROWS[::-1]).repartition(5)
    rows = sort_rows(mix.rows().collect())
    assert sort_rows(plan_small_mix(repartitioned).rows().collect()) == rows
    assert sort_rows(plan_small_mix(repartitioned, seed=1).rows().collect()) != rows


def test_counts_edge_case_rows_and_skips_sources_without_positive_weight(spark):
    rows = [
        *((*row, None) for row in edge_case_rows()),
        (1, "left out", "unnamed"),
        (2, "too", "minus"),
    ]
    plan = plan_mix(
        documents(spark, rows), named_weights({None: 1, "minus": -3}), 5, max_epochs=2
    )
    sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    assert sort_rows(
        plan.usage().select("doc_id", "size", "taken").collect()
    ) == sort_rows(
        (doc_id, size, 0 if source else 2 * size) for doc_id, size, source in sizes
    )
    expected = [
        (doc_id, text) for doc_id, text in edge_case_rows() if text and text.strip()
    ] * 2
    assert sort_rows(plan.rows().select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_empty_mix(spark):
    empty_mix = plan_small_mix(documents(spark, []))
    assert empty_mix.usage().collect() == empty_mix.rows().collect() == []


def test_assigns_each_block_once_with_random_shuffle_variance(spark):
    blocks = {0: 9000, 1: 2990, 2: 11, 3: 0}
    num_shards = 601
    quotas = spark.createDataFrame(
        list(blocks.items()), "source_number int, blocks long"
    )
    assignments = assign_blocks_to_shards(quotas, num_shards, seed=3).collect()
    assert sorted(row[:2] for row in assignments) == [
        (source, block) for source, count in blocks.items() for block in range(count)
    ]
    sizes = Counter(row.shard for row in assignments)
    assert sorted(sizes) == list(range(num_shards)) and set(sizes.values()) == {19, 20}
    source0_counts = Counter(row.shard for row in assignments if row.source_number == 0)
    variance = (
        sum((source0_counts[shard] - 9000 / num_shards) ** 2 for shard in sizes)
        / num_shards
    )
    assert variance == pytest.approx(20 * 0.75 * 0.25, rel=0.2)


def test_distributes_many_sources_evenly_without_order_bias(spark):
    num_sources = 256 * 400
    quotas = spark.range(num_sources).selectExpr(
        "int(id) AS source_number", "1 AS blocks"
    )
    by_shard = assign_blocks_to_shards(quotas, 4, seed=0).groupBy("shard")
    shard_stats = by_shard.agg(
        count_distinct("source_number"), avg("source_number")
    ).collect()
    assert [count for _, count, _ in shard_stats] == [num_sources // 4] * 4
    assert [mean for _, _, mean in shard_stats] == pytest.approx(
        [num_sources / 2] * 4, rel=0.015
    )


def test_shards_are_balanced_when_trees_have_fewer_blocks_than_shards(
    spark, as_if_large
):
    blocks = {source * 100: source % 7 for source in range(600)}
    num_shards = 37
    quotas = spark.createDataFrame(
        list(blocks.items()), "source_number long, blocks long"
    )
    assignments = assign_blocks_to_shards(quotas, num_shards, seed=1).collect()
    assert sorted(row[:2] for row in assignments) == [
        (source, block) for source, count in blocks.items() for block in range(count)
    ]
    sizes = Counter(row.shard for row in assignments)
    assert sorted(sizes) == list(range(num_shards)) and set(sizes.values()) == {48, 49}


def test_targets_for_many_sources_match_iterative_redistribution(spark, as_if_large):
    rows = [
        (doc_id, prose(doc_id % 23, doc_id), f"site {doc_id % 700}")
        for doc_id in range(1500)
    ]
    weights = (0.7, 0.2, 1 / 3, 0.05)
    plan = plan_mix(
        documents(spark, rows), cyclic_weights(*weights), 1.5, 2, block_words=16
    )
    usage = plan.usage().collect()
    assert {row.source: row.target for row in usage} == pytest.approx(
        reference_targets(usage, weights)
    )
    assert_near_targets(usage)


@pytest.mark.parametrize(
    "total, marked, drawn", [(20, 7, 12), (10, 9, 8), (10**9, 10**8, 30)]
)
def test_draws_follow_the_hypergeometric_distribution(spark, total, marked, drawn):
    arguments = (lit(value).cast("long") for value in (total, marked, drawn))
    draws = (
        spark.range(20_000)
        .groupBy(sample_hypergeometric(*arguments, col("id")))
        .count()
    )
    observed = dict(draws.collect())
    for count in range(drawn + 1):
        outcomes = math.comb(marked, count) * math.comb(total - marked, drawn - count)
        expected = 20_000 * outcomes / math.comb(total, drawn)
        assert abs(observed.get(count, 0) - expected) <= 4 * math.sqrt(expected) + bool(
            outcomes
        )


def test_source_mix_end_to_end(spark, medium_dir):
    usage = source_mix(spark, medium_dir).collect()
    assert {row.source: row.target for row in usage} == pytest.approx(
        reference_targets(usage, (5, 2, 1))
    )
    assert_near_targets(usage)

"""Test the q-gram filter against a full alignment, and decontamination on synthetic examples."""

from random import Random

import pytest

from tallyhouse.llm import qgrams
from tallyhouse.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tallyhouse.llm.documents import read_table
from tallyhouse.llm.queries import benchmark_contamination
from tests.helpers import executed_plan
from tests.llm.samples import documents, sort_rows, edge_case_rows, prose

BENCHMARK_ITEM = prose(45, "item")
SHORT_BENCHMARK_ITEM = "which of these fifty characters make up a question"
BENCHMARK_ROWS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, SHORT_BENCHMARK_ITEM),
    (3, "one"),
    (4, None),
    (5, ""),
    (None, "z" * 90),
]
ROWS = [
    (1, f"{prose(50, 1)} {BENCHMARK_ITEM} {prose(50, 2)}"),
    (2, BENCHMARK_ITEM.title().replace(" ", ",\n ")),
    (3, f"{prose(50, 3)} {BENCHMARK_ITEM[60:215]}"),
    (4, "whXch of thesX fiXty charactrs make up a queXstion"),
    (5, "whXch of thesX fiXty charactrs maXe up a queXstion"),
    (6, SHORT_BENCHMARK_ITEM[:25]),
    (7, SHORT_BENCHMARK_ITEM[25:]),
    (8, f"{prose(60_000, 8)} {SHORT_BENCHMARK_ITEM}? {BENCHMARK_ITEM}"),
    (9, prose(500, 9)),
    *edge_case_rows(),
]
EXPECTED_MATCHES = {1: [1], 2: [1], 3: [1], 4: [2], 8: [1, 2], 907: [None]}


def benchmark_frame(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def fewest_edits(pattern, text):
    costs = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev[j] + (pattern_char != text_char), prev[j + 1] + 1, costs[j] + 1
                )
            )
    return min(costs)


def apply_random_edits(pattern, num_edits, rng):
    for _ in range(num_edits):
        position = rng.randrange(len(pattern))
        pattern = (
            pattern[:position]
            + rng.choice(["", "a", "ba", "cd"])
            + pattern[position + 1 :]
        )
    return pattern


@pytest.mark.parametrize(
    "q, error_rate, hits", [(3, 0.2, 2**20), (8, 0.1, 2**20), (4, 0.15, 50)]
)
def test_qgram_filter_matches_full_alignment(monkeypatch, q, error_rate, hits):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits)
    rng = Random(q)

    def generate_text(min_length, max_length):
        return "".join(rng.choices("abcd", k=rng.randint(min_length, max_length)))

    patterns = [*(generate_text(32, 60) for _ in range(4)), "ab" * 20]
    texts = [
        generate_text(0, 15)
        + apply_random_edits(pattern, num_edits, rng)
        + generate_text(0, 15)
        for pattern in patterns
        for num_edits in [*range(12), *range(2, 8)]
    ]
    distances = [
        [fewest_edits(pattern, text) for pattern in patterns] for text in texts
    ]
    expected = [
        {
            i: cost
            for i, cost in enumerate(costs)
            if cost <= len(patterns[i]) * error_rate
        }
        for costs in distances
    ]
    index = qgrams.QGramIndex(patterns, q, error_rate)
    assert index.find([text.encode() for text in texts]) == expected
    assert 20 < sum(map(bool, expected)) < len(texts)


@pytest.mark.parametrize("shard_passages", [1000, 3])
def test_detects_exact_partial_and_fuzzy_matches_among_edge_cases(
    spark, shard_passages
):
    docs = documents(spark, ROWS)
    benchmark = benchmark_frame(spark, BENCHMARK_ROWS)
    results = find_contamination(
        docs, benchmark, shard_passages=shard_passages
    ).collect()
    assert sort_rows(
        (row.doc_id, row.contaminated, row.item_ids) for row in results
    ) == (
        sort_rows(
            (doc_id, doc_id in EXPECTED_MATCHES, EXPECTED_MATCHES.get(doc_id, []))
            for doc_id, _ in ROWS
        )
    )
    counts = {row.doc_id: (row.n_passages, row.fewest_edits) for row in results}
    total_passages = len(OverlapConfig().passages(BENCHMARK_ITEM))
    assert (counts[1], counts[4], counts[9]) == ((total_passages, 0), (1, 5), (0, None))


@pytest.mark.parametrize("length", [100, 64])
def test_detects_excerpt_at_every_offset(spark, length):
    item = "".join(Random(0).choices("abcdefghijklmnop", k=330))
    excerpts = [item[start : start + length] for start in range(len(item) - length + 1)]
    # Inject substitutions up to the maximum allowed edit distance.
    edited = [
        "".join("x" if i % 10 == 5 else c for i, c in enumerate(text))
        for text in excerpts
    ]
    docs = documents(spark, list(enumerate(excerpts + edited)))
    args = benchmark_frame(spark, [(1, item)]), OverlapConfig(passage_chars=length)
    distances = [row.fewest_edits for row in find_contamination(docs, *args).collect()]
    assert distances == [0] * len(excerpts) + [length // 10] * len(excerpts)
    assert drop_contaminated(docs, *args).isEmpty()


def test_sliding_window_filter_matches_full_alignment():
    rng = Random(2)
    patterns = ["".join(rng.choices("abcd", k=length)) for length in (70, 33, 55)]
    passages = [
        passage
        for pattern in patterns
        for passage in OverlapConfig(passage_chars=40).passages(pattern)
    ]
    texts = [
        apply_random_edits(pattern[n:], n, rng)
        for pattern in patterns
        for n in range(10)
    ]
    distances = [
        [fewest_edits(passage, text) for passage in passages] for text in texts
    ]
    assert qgrams.QGramIndex(patterns, 4, 0.1, 40).find(
        [text.encode() for text in texts]
    ) == [
        {i: cost for i, cost in enumerate(costs) if cost <= len(passages[i]) // 10}
        for costs in distances
    ]


def test_repeated_passage_in_item_is_counted_once(spark):
    rows = [(1, "ab" * 200)]
    assert (
        find_contamination(
            documents(spark, rows), benchmark_frame(spark, rows)
        ).first()[2]
        == 2
    )


def test_preserves_clean_rows_without_shuffle(spark):
    docs = documents(spark, ROWS)
    clean_docs = drop_contaminated(docs, benchmark_frame(spark, BENCHMARK_ROWS))
    assert clean_docs.collect() == [
        row for row in docs.collect() if row.doc_id not in EXPECTED_MATCHES
    ]
    assert clean_docs.columns == docs.columns and "Exchange" not in executed_plan(
        clean_docs
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark_frame(spark, BENCHMARK_ROWS)
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, ROWS), benchmark_frame(spark, [])
    ).count() == len(ROWS)


def test_rejects_config_that_allows_false_negatives():
    with pytest.raises(ValueError, match="every q-gram"):
        OverlapConfig(q=12)


def test_report_includes_all_exact_matches(spark, medium_dir):
    items = read_table(spark, medium_dir, "benchmark").collect()
    exact_matches = {
        doc.doc_id: [item.item_id for item in items if item.text in doc.text]
        for doc in read_table(spark, medium_dir, "documents").collect()
    }
    results = benchmark_contamination(spark, medium_dir).collect()
    assert all(set(exact_matches[row.doc_id]) <= set(row.item_ids) for row in results)
    assert (
        0
        < sum(row.contaminated for row in results)
        <= 1.2 * sum(map(bool, exact_matches.values()))
    )

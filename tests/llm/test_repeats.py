"""Tests for repeated substring removal and suffix ordering against brute-force references."""

import hashlib
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.prefix_free import Parser
from tallyhouse.llm.queries import repeated_substrings
from tallyhouse.llm.repeats import remove_repeats
from tests.llm.samples import documents, replace_words, sort_rows, edge_case_rows, prose

small_alphabet_bytes = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=60).map(bytes)
parsers = st.builds(Parser, window=st.integers(1, 4), modulus=st.integers(1, 9))


def flatten_texts(texts):
    return np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(
        [len(text) for text in texts]
    )


def reference_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        mask = np.zeros(len(text), bool)
        for i, window in enumerate(doc_windows):
            mask[i : i + length] |= window_counts[window] > 1
        runs = [
            list(run)
            for repeated, run in groupby(range(len(text)), mask.__getitem__)
            if repeated
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~mask].tobytes()
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], kept_bytes


def assert_matches_reference(spark, rows, length, **options):
    results = remove_repeats(documents(spark, rows), length, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
        for r in results
    ]
    assert sort_rows(actual) == sort_rows(reference_repeats(rows, length))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(small_alphabet_bytes, min_size=1, max_size=4).filter(any),
    st.integers(1, 3),
    parsers,
)
def test_suffix_keys_match_lexicographic_order(texts, copies, parser):
    texts = [text * copies for text in texts]
    suffixes = [text[i:] for text in texts for i in range(len(text))]
    ranks = {suffix: rank for rank, suffix in enumerate(sorted(set(suffixes)))}
    _, actual = np.unique(
        parser.suffix_keys(*flatten_texts(texts)), return_inverse=True
    )
    assert actual.tolist() == [ranks[suffix] for suffix in suffixes]


@settings(deadline=None)
@given(
    st.lists(small_alphabet_bytes, min_size=1, max_size=4), st.integers(1, 8), parsers
)
def test_suffix_array_finds_all_repeated_windows(texts, length, parser):
    windows = [text[i : i + length] for text in texts for i in range(len(text))]
    expected = [
        len(window) == length and windows.count(window) > 1 for window in windows
    ]
    assert parser.repeated_windows(*flatten_texts(texts), length).tolist() == expected


def test_handles_near_duplicates_shared_passages_periodic_text_and_edge_cases(spark):
    passage = prose(70, "passage")
    original = prose(400, "original")
    at_threshold = Random(1).randbytes(100).hex()
    below_threshold = Random(2).randbytes(100).hex()[:199]
    rows = [
        (1, original),
        (2, replace_words(original, 50, 60, 200)),
        (3, f"{prose(50, 3)} {passage} {prose(50, 4)}"),
        (4, f"{passage} é{prose(20, 5)} {passage} è"),
        (5, f"<{at_threshold}>{below_threshold}<"),
        (6, f"[{at_threshold}]{below_threshold}["),
        (7, "abc" * 67),
        (8, "abd" * 68),
        (9, at_threshold[:100]),
        (10, at_threshold[100:]),
        *edge_case_rows(),
    ]
    assert_matches_reference(spark, rows, 200)


def test_splitting_skewed_cells_preserves_results(spark, as_if_large):
    rng = Random(3)

    def random_padding():
        return "".join(rng.choices("ab", k=rng.randint(0, 40)))

    rows = [
        (i, f"{random_padding()}one common line of text{random_padding()}")
        for i in range(150)
    ]
    assert_matches_reference(spark, rows, 28, parser=Parser(3, 4), cell_pieces=4)


@pytest.mark.parametrize(
    "length, parser", [(1, Parser()), (12, Parser(2, 2)), (40, Parser(4, 6))]
)
def test_random_excerpts_match_reference(spark, length, parser):
    rng = Random(length)
    source = "".join(rng.choices("abcé😀 ", k=20_000))

    def random_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(80)]

    rows = [(i // 2, random_excerpt() + random_excerpt()) for i in range(300)]
    assert_matches_reference(spark, rows, length, parser=parser)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_rejects_zero_window_length(spark):
    with pytest.raises(ValueError, match="positive"):
        remove_repeats(documents(spark, []), 0)


def test_repeated_substrings_end_to_end(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_repeats(
            list(zip(table["doc_id"], table["text"])), 200
        )
    ]
    assert sort_rows(repeated_substrings(spark, small_dir).collect()) == sort_rows(
        expected
    )

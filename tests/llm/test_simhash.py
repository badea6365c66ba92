"""Tests for SimHash fingerprints, BK-trees and connected components against brute-force results."""

import re
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tallyhouse.llm.bk_tree import BKTree
from tallyhouse.llm.queries import simhash_components
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicates,
)
from tallyhouse.sources.scratch import Scratch
from tests.helpers import executed_plan
from tests.llm.samples import documents, replace_words, sort_rows, edge_case_rows, prose

ORIGINAL = prose(400, "original")
ROWS = [
    *(
        (doc_id, replace_words(ORIGINAL, *range(7, 400, 400 // doc_id)))
        for doc_id in range(1, 30)
    ),
    (40, "Two WORDS"),
    (41, "two\twords"),
    (42, "ÉTÉ two words"),
    (43, "été two words"),
    (44, "an even number of"),
    (None, ORIGINAL),
    *edge_case_rows(),
]


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return sum(1 << bit for bit in bits)


def near_pairs(values, radius):
    return {
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    }


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_clusters(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    components = reference_components(values, near_pairs(values, 2))
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, fp in fingerprints
            if fp in components[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


def clustered_fingerprints(count):
    """Generate fingerprints that vary in only 20 bit positions, plus about as many random ones."""
    rng = Random(count)
    varying_bits = rng.sample(range(64), 20)
    centre = rng.getrandbits(64)
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(varying_bits, 4))
        for _ in range(count)
    ]
    values = {*cluster, *(rng.getrandbits(64) for _ in range(count))}
    return np.array(sorted(values), np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = clustered_fingerprints(100)
    probes, nodes = BKTree.build(np.tile(values, 2)).search(values, radius)
    assert sorted(zip(probes, nodes)) == sorted(near_pairs(values.tolist(), radius))


def test_components_match_brute_force(spark):
    actual = find_near_duplicates(documents(spark, ROWS)).collect()
    expected = list(brute_force_clusters(ROWS))
    unsigned = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ]
    assert sort_rows(unsigned) == sort_rows(expected)
    assert (
        len(
            {
                (fp, component_id)
                for _, fp, component_id in expected
                if component_id == 1
            }
        )
        > 1
    )


def test_skewed_cells_preserve_components_and_large_trees_are_not_broadcast(
    spark, as_if_large
):
    values = clustered_fingerprints(300).tolist()
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    with Scratch() as scratch:
        edges = link_fingerprints(df, 2, 16, scratch)
        actual = reference_components(values, edges.collect())
        assert "Broadcast" not in executed_plan(edges)
    assert actual == reference_components(values, near_pairs(values, 2))


def test_deduplication_keeps_one_original_row_per_component(spark):
    docs = documents(spark, ROWS)
    deduplicated = drop_near_duplicates(docs).collect()
    min_doc_ids = {
        value: min_doc_id for _, value, min_doc_id in brute_force_clusters(ROWS)
    }
    components = set(
        reference_components(min_doc_ids, near_pairs(min_doc_ids, 2)).values()
    )
    expected = [min_doc_ids[min(component)] for component in components]
    assert sorted((row.doc_id for row in deduplicated), key=repr) == sorted(
        expected, key=repr
    )
    assert set(deduplicated) <= set(docs.collect())


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_simhash_components_end_to_end(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = brute_force_clusters(list(zip(table["doc_id"], table["text"])))
    assert sort_rows(simhash_components(spark, small_dir).collect()) == sort_rows(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    )

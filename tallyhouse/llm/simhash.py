"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Only distinct fingerprints are searched, so exact duplicates count once. Fingerprints are
partitioned into *cells* using the pigeonhole principle: if the bits are split into radius + 1
bands, two fingerprints within the radius match on at least one band. Oversized cells are split
again on their remaining bits, which bounds the cell size without losing any links. Cells are
grouped into shards with one BK-tree each, and a fingerprint probes only the trees of its shards.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_get,
    call_function,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyhouse.llm.arrays import iter_bytes
from tallyhouse.llm.bk_tree import BKTree
from tallyhouse.llm.documents import ROW_KEY, with_row_key
from tallyhouse.llm.expressions import let
from tallyhouse.llm.steps import (
    LINK_SCHEMA,
    assign_clusters,
    partition_into_bounded_cells,
    spanning_links,
    stored_steps,
)
from tallyhouse.operators.joins import lookup_join, sized_join
from tallyhouse.sources.scratch import Scratch, materialize

_HASH_SEED = 42
_MAX_RADIUS = 12


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a signed long.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` consecutive words is joined
    with spaces and hashed with XXH64. A bit is set if it is set in more than half of the hashes,
    counting duplicates. A text with fewer words is a single shingle. Null or blank text gives 0.
    """

    def compute_fingerprint(data: bytes) -> int:
        words = data.lower().split()
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(votes > len(hashes) // 2).view(np.int64).item()

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(compute_fingerprint, iter_bytes(texts)), pa.int64())

    return fingerprint_udf(text)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, shard_size: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the smallest
    id in the connected component. ``shard_size`` is the target number of fingerprints per tree and
    does not affect the result.

    Null and blank texts have fingerprint 0, which is linked normally. Duplicate rows each produce
    one result. Rows with null ids are also linked normally, and a component with only such rows has
    a null id. Empty input gives empty output. Other columns are ignored. Texts are never truncated.
    """
    fingerprints, canonical = _find_fingerprint_components(
        docs, shingle_words, radius, shard_size
    )
    components = canonical.selectExpr("fingerprint", "first.doc_id AS component_id")
    return lookup_join(
        fingerprints.select("doc_id", "fingerprint"), components, ["fingerprint"]
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, shard_size: int = 2048
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`find_near_duplicates`.

    The row with the smallest id is kept, with nulls ordered last. Ties between rows with the same
    id are broken deterministically by hash.
    """
    _, canonical = _find_fingerprint_components(docs, shingle_words, radius, shard_size)
    canonical_keys = canonical.filter("fingerprint = first.fingerprint").select(
        "first.*"
    )
    rows = with_row_key(docs).select(*ROW_KEY, "row")

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        return sized_join(rows, keys.select(*ROW_KEY), ROW_KEY, "left_semi")

    deduped = filter_by_keys(canonical_keys.filter("copies = 1"))
    duplicate_keys = canonical_keys.filter("copies > 1")
    if not duplicate_keys.isEmpty():
        min_hash_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        deduped = deduped.union(
            filter_by_keys(duplicate_keys).groupBy(*ROW_KEY).agg(min_hash_row)
        )
    return deduped.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, radius: int, shard_size: int, scratch: Scratch
) -> DataFrame:
    """Return enough links to connect every pair of distinct fingerprints within ``radius`` bits.

    The trees are broadcast if their total size is within the session's broadcast threshold.
    Otherwise each tree is shuffled to the task that holds the probes for its shard.
    """
    initial = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("fixed_bits")
    )
    # A cell with at most ``radius`` free bits cannot be split further, and does not need to be.
    max_cell_rows = max(shard_size, 2**radius)
    partitioned = partition_into_bounded_cells(
        initial, repeat(partial(_split, radius=radius)), max_cell_rows, scratch
    )
    num_shards = math.ceil(max(partitioned.count(), 1) / shard_size)
    shards = partitioned.groupBy(pmod("cell", lit(num_shards)).alias("shard")).agg(
        collect_set("fingerprint").alias("fingerprints")
    )

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, values in zip(batch["shard"], batch["fingerprints"]):
                tree = BKTree.build(values.values.to_numpy())
                yield pa.record_batch(
                    {
                        "shard": [shard.as_py()],
                        "nodes": [tree.nodes],
                        "edges": [tree.edges],
                    }
                )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(batch["fingerprints"], batch["nodes"], batch["edges"]):
                probes, nodes, edges = (values.values.to_numpy() for values in row)
                yield spanning_links(*BKTree(nodes, edges).search(probes, radius))

    tree_schema = "shard long, nodes array<long>, edges array<long>"
    trees = scratch.store(shards.mapInArrow(build_trees, tree_schema))
    return sized_join(shards, trees, ["shard"]).mapInArrow(search_trees, LINK_SCHEMA)


def _find_fingerprint_components(
    docs: DataFrame, shingle_words: int, radius: int, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return row fingerprints and, per fingerprint, its component's canonical row (``first``)."""
    if shingle_words < 1 or not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(
            f"shingles need a word, and the radius is from 0 to {_MAX_RADIUS} bits"
        )
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(with_row_key(docs).select(*ROW_KEY, fingerprint))
    sort_key = struct(
        isnull("doc_id").alias("nameless"), *ROW_KEY, "fingerprint", "copies"
    )
    with stored_steps(docs.sparkSession) as scratch:
        distinct = scratch.store(
            fingerprints.groupBy(*ROW_KEY, "fingerprint")
            .agg(count("*").alias("copies"))
            .groupBy("fingerprint")
            .agg(F.min(sort_key).alias("first"))
        )
        clusters = assign_clusters(
            link_fingerprints(distinct, radius, shard_size, scratch), "fingerprint"
        )
        singletons = sized_join(distinct, clusters, ["fingerprint"], "left_anti")
        members = scratch.store(sized_join(distinct, clusters, ["fingerprint"]))
        canonical = members.groupBy("cluster").agg(F.min("first").alias("first"))
        clustered = lookup_join(members.drop("first"), canonical, ["cluster"]).drop(
            "cluster"
        )
        return fingerprints, materialize(singletons.unionByName(clustered))


def _split(placed: DataFrame, radius: int) -> DataFrame:
    """Split the free bits into ``radius + 1`` bands and assign each fingerprint a cell per band."""
    fixed_bits = col("fixed_bits")
    one = lit(1).cast("long")

    def build_mask(bits: Column, band: Column) -> Column:
        return aggregate(
            F.filter(bits, lambda _bit, i: i % (radius + 1) == band),
            fixed_bits,
            lambda mask, bit: mask.bitwiseOR(call_function("shiftleft", one, bit)),
        )

    free_bits = F.filter(
        lit(list(range(64))), lambda bit: bit_get(fixed_bits, bit) == 0
    )
    bands = sequence(lit(0), lit(radius))
    masks = let(
        free_bits, lambda bits: transform(bands, lambda band: build_mask(bits, band))
    )
    cell = xxhash64(fixed_bits, col("fingerprint").bitwiseAND(fixed_bits))
    exploded = placed.select("fingerprint", explode(masks).alias("fixed_bits"))
    return exploded.distinct().withColumn("cell", cell)

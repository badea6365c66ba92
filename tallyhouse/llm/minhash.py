"""Near-duplicate paragraph detection with MinHash LSH, verified by exact Jaccard similarity.

Paragraphs whose signatures match in a band share a *bucket*. Candidates are verified in *tiles*:
groups of bounded size, for which a task emits only enough links to connect the similar members.
A small bucket is a single tile. An oversized bucket is split without losing any links:

1. Every member is compared with the bucket's centre, which connects a group of near-duplicates.
2. Members that share a shingle missing from the centre form a sub-bucket, processed recursively.
3. Any other pair shares only shingles found in the centre. A member that is not similar to the
   centre can then match only a shorter one, up to a size bound derived from the comparison. Only
   these pairs are tiled, and paragraphs that merely share a template produce none.

Members that share many shingles missing from the centre would collide again in as many
sub-buckets. When that costs more than comparing all of a centre's members pairwise, they are tiled
as one bucket instead.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyhouse.llm.arrays import lengths_to_offsets, iter_bytes, mix64
from tallyhouse.llm.steps import LINK_SCHEMA
from tallyhouse.operators.joins import lookup_join, sized_join, sparse_join
from tallyhouse.sources.scratch import Scratch

_LINK_SCHEMA = pa.schema({"one": pa.int64(), "other": pa.int64()})
_COMPARISON_TYPE = pa.struct(
    {
        "centrality": pa.float64(),
        **dict.fromkeys(("size", "reach", "common"), pa.int64()),
        "novel": pa.list_(pa.int64()),
    }
)

# Encoding shingles as bitsets only pays off for tiles with more members than this.
_SMALL_GROUP_SIZE = 16


@dataclass(frozen=True)
class Similarity:
    """Jaccard threshold and word shingle size that define near-duplicate paragraphs."""

    threshold: float = 0.8
    shingle_words: int = 5

    def shingles(self, content: bytes) -> set[bytes]:
        """Return the set of ``shingle_words``-word shingles, with ASCII letters lowercased."""
        words = content.lower().split()
        return set(map(b" ".join, zip(*(words[i:] for i in range(self.shingle_words)))))

    def holds(self, overlap: int, left_size: int, right_size: int) -> bool:
        """Return whether two shingle sets with these sizes and ``overlap`` meet the threshold."""
        return overlap / (left_size + right_size - overlap) >= self.threshold

    def compare(self, content: bytes, centre: bytes) -> dict:
        """Compare a paragraph with a bucket centre.

        ``centrality`` is their Jaccard similarity, ``common`` is a hash of their shared shingles,
        and ``novel`` holds the hashes of the paragraph's remaining shingles. A paragraph with more
        than ``reach`` shingles can be similar to this one only if they share a novel shingle.
        """
        shingles = self.shingles(content)
        centre_shingles = self.shingles(centre)
        common = shingles & centre_shingles
        novel = shingles - centre_shingles
        return {
            "centrality": len(common) / (len(centre_shingles) + len(novel)),
            "size": len(shingles),
            "reach": math.floor(round(len(common) / self.threshold, 6)) - len(novel),
            "common": xxh64_intdigest(b"\n".join(sorted(common))) >> 1,
            "novel": [xxh64_intdigest(shingle) >> 1 for shingle in novel],
        }


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme for a signature of ``bands`` times ``rows`` MinHash values."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, recall: float = 0.999, max_hashes: int = 64
    ) -> Self:
        """Return the most selective banding that achieves ``recall`` for pairs at the threshold."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity shares a bucket."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute one bucket key per band for each paragraph.

        ``shingles`` holds the concatenated shingle hashes, and ``counts`` the number per paragraph.
        """
        offsets = lengths_to_offsets(counts)[:-1]
        values = shingles.astype(np.uint32)
        seeds = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        keys = np.tile(seeds[: self.bands, None], len(counts))
        for i, (factor, shift) in enumerate(seeds.view(np.uint32).reshape(-1, 2)):
            min_hashes = np.minimum.reduceat(values * (factor | 1) + shift, offsets)
            keys[i // self.rows] = mix64(keys[i // self.rows] + min_hashes)
        return keys.T.view(np.int64)


def find_bucket_collisions(
    paragraphs: DataFrame, scratch: Scratch, *aggs: Column
) -> DataFrame:
    """Return one row per paragraph and shared ``bucket``, with the bucket's ``load`` and ``aggs``.

    ``paragraphs`` must be distinct and have ``digest``, ``buckets`` and ``weight`` (cost in a tile)
    columns. A bucket is dropped if all its members are ``settled``, i.e. known to be connected.
    """
    members = paragraphs.withColumn("bucket", explode("buckets")).drop("buckets")
    is_unresolved = expr("count(*) > 1 AND NOT every(settled) AS is_open")
    stats = members.groupBy("bucket").agg(
        F.sum("weight").alias("load"), is_unresolved, *aggs
    )
    unresolved_buckets = scratch.store(stats.filter("is_open").drop("is_open"))
    return scratch.store(lookup_join(members, unresolved_buckets, ["bucket"]))


@dataclass(frozen=True)
class CandidateVerifier:
    """Verifies LSH candidates and links the similar members of each bucket.

    ``contents`` maps each ``digest`` to its ``content``. A bucket that is still oversized after
    ``max_splits`` splits falls back to a blockwise all-pairs comparison.
    """

    contents: DataFrame
    similarity: Similarity
    block_weight: int
    max_splits: int
    scratch: Scratch

    def links(self, candidates: DataFrame) -> DataFrame:
        """Return enough links to connect every similar pair from :func:`find_bucket_collisions`."""
        fits_block = col("load") <= self.block_weight
        small = candidates.filter(fits_block)
        large = candidates.filter(~fits_block)
        comparisons, unsplit = [], []
        while len(comparisons) < self.max_splits and not large.isEmpty():
            if not comparisons:
                contents = self._contents_of(large)
                large = self._with_first_centres(large)
            comparisons.append(self._against_centres(large, contents))
            sub_buckets, dense_buckets = self._split(comparisons[-1], len(comparisons))
            unsplit.append(dense_buckets)
            small = small.unionByName(
                sub_buckets.filter(fits_block).select(*small.columns)
            )
            large = sub_buckets.filter(~fits_block)
        large = reduce(
            DataFrame.union, unsplit, large.select("bucket", "digest", "weight")
        )
        both_sides = explode(lit([True, False])).alias("seeks")
        grid_members = large.select("bucket", "digest", "weight", both_sides)
        centre_links = []
        if comparisons:
            compared = reduce(DataFrame.union, comparisons)
            grid_members = grid_members.unionByName(self._by_size(compared))
            centre_links = [compared.filter("settled").select("digest", "centre")]
        tiles = _buckets_to_tiles(small).union(self._grid_tiles(grid_members))
        return reduce(DataFrame.union, centre_links, self._links_in(tiles))

    def _contents_of(self, members: DataFrame) -> DataFrame:
        """Filter the contents to ``members``, so that comparing them does not shuffle the rest."""
        digests = self.scratch.store(members.select("digest").distinct())
        return self.scratch.store(
            sparse_join(self.contents, digests, ["digest"], "left_semi")
        )

    def _split(self, compared: DataFrame, depth: int) -> tuple[DataFrame, DataFrame]:
        """Return the sub-buckets, and a single bucket instead for each centre where that is cheaper.

        Cost is the total weight sent to tiles: a member is replicated once per block of its bucket.
        """
        sub_buckets = find_bucket_collisions(
            _rebucket_by_novel_shingles(compared), self.scratch, _bucket_centre()
        )
        num_blocks = ceil(col("load") / self.block_weight)
        split_costs = sub_buckets.select(
            "parent", (col("weight") * num_blocks).alias("work")
        )
        members = compared.selectExpr("centre AS parent", "digest", "weight")
        dense_centres = self.scratch.store(
            members.unionByName(split_costs, allowMissingColumns=True)
            .groupBy("parent")
            .agg(F.sum("weight").alias("load"), F.sum("work").alias("work"))
            .filter(col("work") > col("load") * num_blocks)
            .select("parent")
        )
        unsplit = lookup_join(members, dense_centres, ["parent"], "left_semi")
        return (
            lookup_join(sub_buckets, dense_centres, ["parent"], "left_anti"),
            unsplit.selectExpr(
                f"xxhash64(parent, -{depth}) AS bucket", "digest", "weight"
            ),
        )

    def _with_first_centres(self, members: DataFrame) -> DataFrame:
        """Add each bucket's initial ``centre``: the member with the highest total bucket load.

        The original of a group of near-duplicates tends to be in the large bucket of every band.
        """
        ranked = members.withColumn(
            "centrality", F.sum("load").over(Window.partitionBy("digest"))
        )
        centres = ranked.groupBy("bucket").agg(_bucket_centre())
        return self.scratch.store(lookup_join(members, centres, ["bucket"]))

    def _against_centres(self, members: DataFrame, contents: DataFrame) -> DataFrame:
        """Compare each ``digest`` with the ``centre`` of each of its buckets."""
        similarity = self.similarity

        @arrow_udf(
            "centrality double, size long, reach long, common long, novel array<long>"
        )
        def compare(contents: pa.Array, centres: pa.Array) -> pa.Array:
            comparisons = map(
                similarity.compare, iter_bytes(contents), iter_bytes(centres)
            )
            return pa.array(comparisons, _COMPARISON_TYPE)

        pairs = members.select("digest", "weight", "centre").distinct()
        with_content = sized_join(pairs, contents, ["digest"])
        centre_cols = ("centre", "central")
        return self.scratch.store(
            lookup_join(
                with_content, contents.toDF(*centre_cols), ["centre"], same_keys=pairs
            )
            .withColumn("comparison", compare("content", "central"))
            .select(*pairs.columns, "comparison.*")
            .withColumn("settled", col("centrality") >= similarity.threshold)
        )

    def _by_size(self, compared: DataFrame) -> DataFrame:
        """Build a bucket per centre and size: targets of that size and their probes (``seeks``).

        Settled members that share the same shingles with the centre match the same probes, so one
        representative is enough.
        """
        min_size = floor(col("size") * self.similarity.threshold)
        probes = compared.filter(~col("settled") & (col("reach") >= min_size)).select(
            "centre",
            explode(sequence(min_size, "reach")).alias("size"),
            "digest",
            "weight",
        )
        targets = (
            compared.groupBy("centre", "size", expr("if(settled, common, digest)"))
            .agg(F.min("digest").alias("digest"), F.max("weight").alias("weight"))
            .select(*probes.columns)
        )
        members = probes.selectExpr("*", "true AS seeks").union(
            targets.selectExpr("*", "false")
        )
        return members.selectExpr(
            "xxhash64(centre, size) AS bucket", "digest", "weight", "seeks"
        )

    def _grid_tiles(self, members: DataFrame) -> DataFrame:
        """Split both sides of each bucket into blocks, with a tile per probe/target block pair."""

        def num_blocks(side: Column) -> Column:
            return ceil(F.sum(col("weight") * side.cast("int")) / self.block_weight)

        grids = members.groupBy("bucket").agg(
            num_blocks(col("seeks")).alias("height"),
            num_blocks(~col("seeks")).alias("width"),
        )
        block = "pmod(xxhash64(digest), if(seeks, height, width))"
        tile = f"xxhash64(bucket, if(seeks, array({block}, facing), array(facing, {block})))"
        return (
            lookup_join(
                members,
                self.scratch.store(grids.filter("height * width > 0")),
                ["bucket"],
            )
            .selectExpr(
                "*", "explode(sequence(0, if(seeks, width, height) - 1)) AS facing"
            )
            .selectExpr(f"{tile} AS tile", "digest", "seeks")
        )

    def _links_in(self, tiles: DataFrame) -> DataFrame:
        similarity = self.similarity

        def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                links = [
                    {"one": src, "other": dst}
                    for members in batch["members"]
                    for src, dst in _build_spanning_forest(members.as_py(), similarity)
                ]
                yield pa.RecordBatch.from_pylist(links, _LINK_SCHEMA)

        joined = lookup_join(self.scratch.store(tiles), self.contents, ["digest"])
        # The spanning forest depends on member order, so sort to keep task retries deterministic.
        members = sort_array(collect_list(struct("digest", "seeks", "content")))
        return (
            joined.groupBy("tile")
            .agg(members.alias("members"))
            .mapInArrow(verify, LINK_SCHEMA)
        )


def _bucket_centre() -> Column:
    """Return an aggregate that selects the bucket member with the highest centrality."""
    return F.max(struct("centrality", "digest"))["digest"].alias("centre")


def _rebucket_by_novel_shingles(compared: DataFrame) -> DataFrame:
    """Assign each member a bucket per shingle missing from its centre, renamed to ``parent``."""
    buckets = transform("novel", lambda shingle: xxhash64("centre", shingle))
    member_cols = ("digest", "weight", "settled", "centrality")
    return compared.select(
        *member_cols, col("centre").alias("parent"), buckets.alias("buckets")
    )


def _buckets_to_tiles(candidates: DataFrame) -> DataFrame:
    """Create one tile per bucket, deduplicating buckets with identical members.

    Similar paragraphs collide in many buckets and would otherwise be verified repeatedly.
    """
    return (
        candidates.groupBy("bucket")
        .agg(sort_array(collect_list("digest")).alias("digests"))
        .select("digests")
        .distinct()
        .selectExpr(
            "xxhash64(digests) AS tile",
            "explode(digests) AS digest",
            "boolean(NULL) AS seeks",
        )
    )


def _build_spanning_forest(
    members: Sequence[dict], similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest of a tile's similarity graph.

    In a two-sided tile, only members on opposite sides are compared. Once a member matches one
    member of a connected component, the rest of that component is skipped.
    """
    shingles = [similarity.shingles(member["content"]) for member in members]
    sizes = list(map(len, shingles))
    count_overlap = _make_overlap_counter(shingles)
    components: dict[int, list[tuple[bool | None, int]]] = {}
    for i, member in enumerate(members):
        digest, is_probe = member["digest"], member["seeks"]
        opposite, matches = None if is_probe is None else not is_probe, []
        for root, component in components.items():
            for side, j in component:
                if side is opposite and similarity.holds(
                    count_overlap(i, j), sizes[i], sizes[j]
                ):
                    matches.append(root)
                    break
        yield from ((root, digest) for root in matches)
        components[digest] = [
            *(x for root in matches for x in components.pop(root)),
            (is_probe, i),
        ]


def _make_overlap_counter(
    shingle_sets: Sequence[set[bytes]],
) -> Callable[[int, int], int]:
    """Return a function that counts the shingles shared by two sets, given their indices.

    Large groups are compared as bitsets, with one bit per repeated shingle.
    """
    if len(shingle_sets) <= _SMALL_GROUP_SIZE:
        return lambda i, j: len(shingle_sets[i] & shingle_sets[j])
    seen, repeated = set(), set()
    for shingles in shingle_sets:
        repeated |= shingles & seen
        seen |= shingles
    bit_positions = {shingle: position for position, shingle in enumerate(repeated)}
    masks = []
    for shingles in shingle_sets:
        bits = np.zeros(len(bit_positions), bool)
        bits[[bit_positions[shingle] for shingle in shingles & repeated]] = True
        masks.append(int.from_bytes(np.packbits(bits).tobytes()))
    return lambda i, j: (masks[i] & masks[j]).bit_count()

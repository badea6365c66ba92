"""Deduplication of exact and near-duplicate paragraphs, and of passages repeated inside others.

A *passage* is a paragraph (a long line, or merged short lines) or a sliding window of words.
Identical and similar passages are clustered, and the first passage of each cluster is kept as the
canonical one. Paragraphs are matched with MinHash LSH.

LSH cannot detect a quotation inside an otherwise different paragraph, so the window starting at
each word is also matched exactly. Only a few windows need to be shuffled for this. The *seed* of a
window is its minimizer, the smallest hash of its word n-grams, as in winnowing (Schleimer,
Wilkerson and Aiken, 2003). A *chunk* (``piece`` in column names) is a run of windows that share one
seed. Identical windows have identical seeds, so a chunk with a unique seed contains no duplicates.
Later copies of a chunk are removed entirely, and only distinct chunks with the same seed are
compared window by window.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    first,
    flatten,
    inline,
    isnull,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.documents import ROW_KEY, to_keyed_bytes
from tallyhouse.llm.expressions import merge_spans, with_span_contents, remove_spans
from tallyhouse.llm.minhash import (
    Banding,
    Similarity,
    CandidateVerifier,
    find_bucket_collisions,
)
from tallyhouse.llm.paragraphs import paragraph_spans
from tallyhouse.llm.steps import assign_clusters, stored_steps
from tallyhouse.operators.joins import lookup_join, sized_join
from tallyhouse.sources.scratch import Scratch, materialize

_SPAN_DIGEST_SCHEMA = "doc_id long, variant long, start int, end int, digest long"
_PASSAGE_SCHEMA = f"{_SPAN_DIGEST_SCHEMA}, buckets array<long>, seed long"
_WINDOW_SCHEMA = f"piece long, piece_start int, copied boolean, {_SPAN_DIGEST_SCHEMA}"

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])

# A paragraph's weight in a block is 1, plus 1 per this many bytes, up to a quarter of a block.
_WEIGHT_BYTES = 1024


@dataclass(frozen=True)
class PassageSizes:
    """Passage length thresholds. A passage has at least ``min_words`` words.

    An exact duplicate of at least ``sure_words`` words (default: ``min_words``) is removed in full
    wherever it occurs.
    """

    min_words: int = 30
    sure_words: int | None = None

    @property
    def window_words(self) -> int:
        """Length in words of the sliding windows used for exact matching."""
        return self.min_words if self.sure_words is None else self.sure_words


def remove_repeated_passages(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    sizes: PassageSizes = PassageSizes(),
    recall: float = 0.999,
    block_weight: int = 256,
    max_splits: int = 4,
) -> DataFrame:
    """Remove every passage that is identical or transitively similar to an earlier one.

    Passages are ordered by document id (nulls last), then by position in the text. They are
    identical if the 64-bit digests of their ASCII-lowercased words match. A pair of paragraphs at
    the threshold is found with probability ``recall``, and every link is verified against the
    texts. A task compares about ``block_weight`` paragraphs with as many others at a time; larger
    buckets are split, up to ``max_splits`` times. Neither limit causes links to be missed.

    Each input row produces ``doc_id``, ``n_bytes``, ``n_shared`` (the number of its paragraphs and
    maximal runs of windows that also occur elsewhere, kept or not), ``keeper_ids`` (the documents
    that hold their canonical copies, which may include itself), ``removed`` (byte spans) and
    ``text`` (the remaining text). Null text is treated as empty, and null ids are never listed.
    Rows with the same id and text count as one document, and each receives its result; ties between
    different texts with the same id are broken by hash. Empty input produces empty output. Other
    columns are ignored. A task needs about 50 bytes of memory per byte of its longest text.
    """
    if not 0 < similarity.shingle_words <= sizes.min_words <= sizes.window_words:
        raise ValueError(
            "a shingle must fit into a passage, and a passage into a sure repeat"
        )
    texts = to_keyed_bytes(docs)
    banding = Banding.tuned(similarity.threshold, recall)
    with stored_steps(docs.sparkSession) as scratch:
        passages = scratch.store(_extract_passages(texts, sizes, similarity, banding))
        banded = passages.filter("seed IS NULL").drop("seed")
        chunks = passages.filter("seed IS NOT NULL").drop("buckets")
        with Scratch() as chunk_scratch:
            chunk_repeats = scratch.store(
                _find_chunk_repeats(texts, chunks, sizes.window_words, chunk_scratch)
            )
        deduped = scratch.store(
            _aggregate_by_digest(banded, first("buckets").alias("buckets"))
        )
        paragraphs = scratch.store(banded.drop("buckets"))
        # Free the largest table before verification, the step with the largest shuffles.
        scratch.free(passages)
        clusters = _cluster_paragraphs(
            texts, deduped, similarity, block_weight, max_splits
        )
        canonical = _select_canonical_locations(
            deduped.drop("buckets"), clusters, scratch
        )
        paragraph_repeats = lookup_join(paragraphs, canonical, ["digest"]).select(
            *ROW_KEY,
            _span_struct().alias("paragraph"),
            when(
                _is_after_canonical(_location_struct(), col("keeper")),
                array(_span_struct()),
            ).alias("later"),
            array("keeper.doc_id").alias("keeper_ids"),
        )
        shared_spans = concat(
            collect_set("paragraph"), merge_spans(_collect_flattened("shared"))
        )
        canonical_ids = array_compact(array_distinct(_collect_flattened("keeper_ids")))
        repeats_by_doc = materialize(
            paragraph_repeats.unionByName(chunk_repeats, allowMissingColumns=True)
            .groupBy(*ROW_KEY)
            .agg(
                size(array_distinct(shared_spans.cast("array<string>"))).alias(
                    "n_shared"
                ),
                sort_array(canonical_ids).alias("keeper_ids"),
                merge_spans(_collect_flattened("later")).alias("removed"),
            )
        )
    removed = coalesce("removed", array())
    return sized_join(texts, repeats_by_doc, ROW_KEY, "left").select(
        "doc_id",
        length("data").cast("long").alias("n_bytes"),
        coalesce("n_shared", lit(0)).cast("long").alias("n_shared"),
        coalesce("keeper_ids", array()).alias("keeper_ids"),
        removed.alias("removed"),
        remove_spans(col("data"), removed).cast("string").alias("text"),
    )


def _location_struct() -> Column:
    return struct(isnull("doc_id").alias("nameless"), *ROW_KEY, "start", "end")


def _is_after_canonical(location: Column, canonical: Column) -> Column:
    """Check whether a location lies entirely after its canonical location.

    Overlapping paragraphs do not count as duplicates.
    """
    is_same_doc = struct(*(location[key].alias(key) for key in ROW_KEY)) == struct(
        *(canonical[key].alias(key) for key in ROW_KEY)
    )
    return ~is_same_doc | (location["start"] >= canonical["end"])


def _span_struct() -> Column:
    return struct("start", "end")


def _collect_flattened(column: str) -> Column:
    """Return an aggregate that collects the elements of an array column into one array."""
    return flatten(collect_list(column))


def _aggregate_by_digest(passages: DataFrame, *aggs: Column) -> DataFrame:
    """Compute the ``first`` and ``last`` location of each ``digest``, plus any extra ``aggs``."""
    return passages.groupBy("digest").agg(
        F.min(_location_struct()).alias("first"),
        F.max(_location_struct()).alias("last"),
        *aggs,
    )


def _find_chunk_repeats(
    texts: DataFrame, chunks: DataFrame, width: int, scratch: Scratch
) -> DataFrame:
    """Find each chunk's ``shared`` window spans, ``later`` spans to remove, and ``keeper_ids``."""
    seed_stats = chunks.groupBy("seed").agg(
        count("*").alias("copies"), expr("min(digest) != max(digest) AS contested")
    )
    repeated_seeds = scratch.store(seed_stats.filter("copies > 1").drop("copies"))
    candidates = scratch.store(
        lookup_join(chunks, repeated_seeds, ["seed"]).drop("seed")
    )
    deduped = scratch.store(
        _aggregate_by_digest(
            candidates, F.max("contested").alias("contested")
        ).selectExpr("first.*", "digest", "contested", "first != last AS copied")
    )
    full_repeats = deduped.filter("copied AND NOT contested").select(
        "digest",
        struct(*ROW_KEY, "start").alias("first"),
        array(_span_struct()).alias("shared"),
        array("doc_id").alias("keeper_ids"),
    )
    window_repeats = _find_window_repeats(
        texts, deduped.filter("contested"), width, scratch
    )
    repeats = scratch.store(
        window_repeats.unionByName(full_repeats, allowMissingColumns=True)
    )
    is_duplicate = struct(*ROW_KEY, "start") != col("first")
    later = (
        when(is_duplicate, array(_span_struct())).otherwise(col("later")).alias("later")
    )
    return lookup_join(candidates, repeats, ["digest"]).select(
        *ROW_KEY, "shared", later, "keeper_ids"
    )


def _find_window_repeats(
    texts: DataFrame, chunks: DataFrame, width: int, scratch: Scratch
) -> DataFrame:
    """Compare all windows of distinct ``chunks`` to find repeats in each ``first`` occurrence."""

    def extract_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = _TokenizedTexts(batch["content"], batch["piece_start"].to_numpy())
        metadata = batch.select(["piece", "piece_start", "copied", *ROW_KEY])
        yield words.placed(metadata, words.window_starts(width), width)

    spans = chunks.groupBy(*ROW_KEY).agg(
        collect_list(struct("start", "end", "digest", "copied")).alias("spans")
    )
    contents = (
        sized_join(texts, scratch.store(spans), ROW_KEY)
        .select(*ROW_KEY, inline(with_span_contents(col("data"), col("spans"))))
        .withColumnsRenamed({"digest": "piece", "start": "piece_start"})
    )
    windows = scratch.store(
        _map_in_batches(contents, "content", extract_windows, _WINDOW_SCHEMA)
    )
    canonical = scratch.store(
        _aggregate_by_digest(windows, F.max("copied").alias("copied"))
        .filter("first != last OR copied")
        .selectExpr("digest", "first AS keeper")
    )
    first_location = struct(*ROW_KEY, col("piece_start").alias("start")).alias("first")
    duplicate_span = when(_location_struct() != col("keeper"), _span_struct())
    return (
        lookup_join(windows, canonical, ["digest"])
        .groupBy(col("piece").alias("digest"), first_location)
        .agg(
            merge_spans(collect_list(_span_struct())).alias("shared"),
            merge_spans(collect_list(duplicate_span)).alias("later"),
            sort_array(collect_set("keeper.doc_id")).alias("keeper_ids"),
        )
    )


def _cluster_paragraphs(
    texts: DataFrame,
    deduped: DataFrame,
    similarity: Similarity,
    block_weight: int,
    max_splits: int,
) -> DataFrame:
    """Return the ``digest`` and ``cluster`` of each paragraph that has a near-duplicate."""
    size_weight = expr(f"(first.end - first.start) DIV {_WEIGHT_BYTES}")
    weight = (1 + least(size_weight, lit(block_weight // 4))).alias("weight")
    paragraphs = deduped.select(
        "digest", "buckets", weight, lit(False).alias("settled")
    )
    with Scratch() as scratch:
        candidates = find_bucket_collisions(paragraphs, scratch)
        locations = sized_join(
            deduped, candidates.select("digest").distinct(), ["digest"]
        )
        spans = scratch.store(
            locations.select("first.*", "digest")
            .groupBy(*ROW_KEY)
            .agg(collect_list(struct("start", "end", "digest")).alias("spans"))
        )
        contents = scratch.store(
            sized_join(texts, spans, ROW_KEY)
            .select(inline(with_span_contents(col("data"), col("spans"))))
            .select("digest", "content")
            .distinct()
        )
        verifier = CandidateVerifier(
            contents, similarity, block_weight, max_splits, scratch
        )
        return assign_clusters(verifier.links(candidates), "digest")


def _select_canonical_locations(
    deduped: DataFrame, clusters: DataFrame, scratch: Scratch
) -> DataFrame:
    """Select the location to keep for each ``digest`` that has an exact or near-duplicate."""
    duplicates = scratch.store(
        sized_join(deduped, clusters, ["digest"], "left")
        .filter("first != last OR cluster IS NOT NULL")
        .selectExpr("digest", "first", "last", "coalesce(cluster, digest) AS cluster")
    )
    bounds = duplicates.groupBy("cluster").agg(
        F.min("first").alias("keeper"), F.max("last").alias("last")
    )
    canonical = bounds.filter(_is_after_canonical(col("last"), col("keeper"))).drop(
        "last"
    )
    return scratch.store(
        lookup_join(duplicates, canonical, ["cluster"]).select("digest", "keeper")
    )


def _extract_passages(
    texts: DataFrame, sizes: PassageSizes, similarity: Similarity, banding: Banding
) -> DataFrame:
    """Extract spans and digests of paragraphs (with ``buckets``) and chunks (with a ``seed``)."""

    def extract_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = _TokenizedTexts(batch["data"])
        keys = batch.select(ROW_KEY)
        buckets_type = pa.list_(pa.int64())

        shingles = words.hashes.windows(similarity.shingle_words)
        starts, counts = paragraph_spans(
            words.rows, words.lines(), shingles, sizes.min_words, similarity
        )
        shingle_counts = counts - similarity.shingle_words + 1
        shingles = shingles[arrays.concat_ranges(starts, shingle_counts)]
        buckets = banding.buckets(shingles, shingle_counts).ravel()
        yield arrays.with_columns(
            words.placed(keys, starts, counts),
            buckets=pa.FixedSizeListArray.from_arrays(buckets, banding.bands).cast(
                buckets_type
            ),
            seed=pa.nulls(len(starts), pa.int64()),
        )

        starts, counts, seeds = _split_into_chunks(words, sizes.window_words)
        yield arrays.with_columns(
            words.placed(keys, starts, counts),
            buckets=pa.nulls(len(starts), buckets_type),
            seed=pa.array(seeds.view(np.int64)),
        )

    return _map_in_batches(texts, "data", extract_batch, _PASSAGE_SCHEMA)


def _map_in_batches(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of rows that hold a bounded amount of text in ``column``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.text_batch_slices(batch[column]):
                yield from func(batch[row_slice])

    return df.mapInArrow(process_batches, schema)


class _TokenizedTexts:
    """Concatenated words of a batch of texts. ``offsets`` locates each text in its document."""

    def __init__(self, texts: pa.Array, offsets: np.ndarray | int = 0):
        self._data, bounds = arrays.flatten_bytes(texts)
        self._starts, self._ends = _word_spans(self._data, bounds)
        self._origins = bounds[:-1] - offsets
        self.rows = np.searchsorted(bounds, self._starts, "right") - 1
        byte_hashes = arrays.RollingHash(_LOWER_CASE[self._data])
        self.hashes = arrays.RollingHash(byte_hashes.between(self._starts, self._ends))

    def lines(self) -> np.ndarray:
        """Return the number of newlines before each word."""
        return np.searchsorted(np.flatnonzero(self._data == ord("\n")), self._starts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        last_rows = self.rows[width - 1 :]
        return np.flatnonzero(self.rows[: len(last_rows)] == last_rows)

    def placed(
        self, metadata: pa.RecordBatch, starts: np.ndarray, counts: np.ndarray | int
    ) -> pa.RecordBatch:
        """Build a row per word range with its text's ``metadata``, byte span and ``digest``."""
        rows = self.rows[starts]
        return arrays.with_columns(
            metadata.take(rows),
            start=pa.array(self._starts[starts] - self._origins[rows], pa.int32()),
            end=pa.array(
                self._ends[starts + counts - 1] - self._origins[rows], pa.int32()
            ),
            digest=pa.array(
                self.hashes.between(starts, starts + counts).view(np.int64)
            ),
        )


def _word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_word = ~_IS_SPACE[data]
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = in_word[:-1] & in_word[1:]
    mid_word[bounds] = False
    return (
        np.flatnonzero(in_word & ~mid_word[:-1]),
        np.flatnonzero(in_word & ~mid_word[1:]) + 1,
    )


def _split_into_chunks(
    words: _TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starting word index, word count and seed of each chunk.

    Every window belongs to one chunk. Ties between equal seeds go to the leftmost, so the windows
    of a chunk are distinct even in periodic text.
    """
    seed_words = max(width // 3, 1)
    windows = words.window_starts(width)
    hashes = words.hashes.windows(seed_words)
    seeds = arrays.sliding_extreme(np.minimum, hashes, width - seed_words + 1)[windows]
    is_chunk_start = arrays.run_starts(words.rows[windows], seeds)
    is_chunk_start[1:] |= (hashes[windows] == seeds)[:-1]
    starts = np.flatnonzero(is_chunk_start)
    return (
        windows[starts],
        np.diff(starts, append=len(seeds)) + width - 1,
        seeds[starts],
    )

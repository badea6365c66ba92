"""Remove long repeated substrings using suffix arrays built by prefix-free parsing.

A *window* is a substring of ``min_bytes`` bytes at a given offset in a text. The job prunes
candidate windows until only the repeated ones remain:

1. Parse every text into phrases and count each phrase across the corpus. A window containing a
   unique phrase cannot repeat. This leaves the highly repetitive *candidate spans* between unique
   phrases (the ``stretches`` column).
2. Split candidate spans into overlapping *chunks*: runs of windows with the same minimizer (minimum
   rolling hash). The minimizer is the chunk's cell key, so identical windows land in the same
   cell. Identical chunks are deduplicated and counted.
3. Build suffix arrays over whole cells and emit the windows that have no identical neighbour.

Both the phrase and window passes emit only unique items, which have a single known location, so no
join on a frequent phrase or chunk is needed. Hashes only determine where bytes are compared:
collisions cost time but do not affect the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, lit, size, struct

from tallyhouse.llm import arrays
from tallyhouse.llm.documents import ROW_KEY, to_keyed_bytes
from tallyhouse.llm.expressions import (
    merge_spans,
    pair_spans,
    with_span_contents,
    remove_spans,
)
from tallyhouse.llm.prefix_free import Parser
from tallyhouse.llm.steps import partition_into_bounded_cells, stored_steps
from tallyhouse.operators.joins import sized_join
from tallyhouse.sources.scratch import materialize

# A break marks unique content in a text: the preceding candidate span must stop at ``end``, and
# the next one can begin at ``start``.
_BREAK_SCHEMA = "doc_id long, variant long, start int, end int"
_CHUNK_SCHEMA = (
    "doc_id long, variant long, copies long, start int, content binary, cell long"
)

# Caps the chunk size when the minimizer never changes, as in "ababab".
_WINDOWS_PER_CHUNK = 512


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    parser: Parser = Parser(),
    cell_pieces: int = 2048,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Matches never cross text boundaries, but may overlap or occur
    within one text. All occurrences are removed, including the first, so no tie-breaking is needed.
    Cells with more than ``cell_pieces`` distinct chunks are split further; neither that limit nor
    ``parser`` affects the result.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``removed`` (maximal removed byte
    spans) and ``kept`` (the remaining bytes; a span may split a character). Null text is treated as
    empty. Rows with the same text count as repeats regardless of id, and null ids are preserved.
    Empty input gives empty output. Other columns are ignored. A task needs about 50 bytes of memory
    per byte of its longest text.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = to_keyed_bytes(docs)
    # Hashing more bytes of each window leaves fewer distinct windows per cell.
    partitioners = [
        partial(
            _count_distinct_chunks, length=min_bytes, hashed_bytes=max(hashed_bytes, 1)
        )
        for hashed_bytes in (min_bytes // 6, min_bytes * 4 // 5, min_bytes)
    ]
    with stored_steps(docs.sparkSession) as scratch:
        full_spans = texts.select(
            *ROW_KEY, lit(0).alias("start"), F.length("data").alias("end")
        )
        breaks = _find_unique_phrase_breaks(texts, parser, min_bytes)
        candidates = scratch.store(
            _split_spans_at_breaks(full_spans.distinct(), breaks, min_bytes)
        )
        contents = sized_join(texts, candidates, ROW_KEY).select(
            *ROW_KEY,
            lit(1).cast("long").alias("copies"),
            inline(with_span_contents(col("data"), col("stretches"))),
        )
        chunks = partition_into_bounded_cells(
            contents, partitioners, cell_pieces, scratch
        )
        spans = candidates.select(*ROW_KEY, inline("stretches"))
        breaks = _find_unique_window_breaks(chunks, parser, min_bytes)
        repeated_spans = materialize(_split_spans_at_breaks(spans, breaks, min_bytes))
    return (
        sized_join(texts, repeated_spans, ROW_KEY, "left")
        .withColumn("removed", merge_spans(col("stretches")))
        .select(
            "doc_id",
            F.length("data").cast("long").alias("n_bytes"),
            "removed",
            remove_spans(col("data"), col("removed")).alias("kept"),
        )
    )


def _split_spans_at_breaks(
    spans: DataFrame, breaks: DataFrame, length: int
) -> DataFrame:
    """Split each text's ``spans`` at ``breaks``, keeping segments of at least ``length`` bytes."""

    def has_min_length(span: Column) -> Column:
        return span["end"] - span["start"] >= length

    # A text's breaks are spread across the cluster, so map-side aggregation would save nothing.
    endpoints = spans.unionByName(breaks).repartition(*ROW_KEY)
    segments = pair_spans(collect_list("start"), collect_list("end"))
    grouped = endpoints.groupBy(*ROW_KEY).agg(
        F.filter(segments, has_min_length).alias("stretches")
    )
    return grouped.filter(size("stretches") > 0)


def _find_unique_phrase_breaks(
    texts: DataFrame, parser: Parser, length: int
) -> DataFrame:
    """Return a break for each phrase that occurs exactly once in the corpus.

    Only phrases bounded by two triggers parse identically wherever they occur; a phrase truncated
    by a text boundary may be part of a longer one elsewhere. Phrases shorter than the mean are
    numerous and rarely unique. Both kinds are assumed to repeat.
    """

    def parse_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = arrays.flatten_bytes(batch["data"])
        hashes = arrays.RollingHash(data)
        rows, starts, ends = parser.phrases(hashes, bounds)
        eligible = (ends - starts >= parser.window + parser.modulus) & (
            ends - starts <= length
        )
        edges = np.stack([starts[eligible], ends[eligible] - parser.window])
        eligible[eligible] = parser.is_trigger(
            hashes.between(edges, edges + parser.window)
        ).all(0)
        rows = rows[eligible]
        starts = starts[eligible]
        ends = ends[eligible]
        return arrays.with_columns(
            batch.select(ROW_KEY).take(rows),
            start=pa.array(starts - bounds[rows] + 1, pa.int32()),
            end=pa.array(ends - bounds[rows] - 1, pa.int32()),
            phrase=pa.array(hashes.between(starts, ends).view(np.int64)),
        )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                parse_batch(batch[rows])
                for rows in arrays.text_batch_slices(batch["data"])
            )

    location_cols = (*ROW_KEY, "start", "end")
    return (
        texts.mapInArrow(parse_partition, f"{_BREAK_SCHEMA}, phrase long")
        .groupBy("phrase")
        .agg(
            count("*").alias("copies"),
            *(F.min(name).alias(name) for name in location_cols),
        )
        .filter("copies = 1")
        .select(*location_cols)
    )


def _count_distinct_chunks(
    contents: DataFrame, length: int, hashed_bytes: int
) -> DataFrame:
    """Split each ``content`` into chunks and count the ``copies`` of each distinct chunk.

    Every window belongs to exactly one chunk. A chunk's location is only valid if it has one copy.
    """

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = arrays.flatten_bytes(batch["content"])
        hashes = arrays.RollingHash(data).windows(hashed_bytes)
        counts = np.diff(bounds) - length + 1
        windows = arrays.concat_ranges(bounds[:-1], counts)
        rows = arrays.range_indices(counts)
        cells = arrays.sliding_extreme(np.minimum, hashes, length - hashed_bytes + 1)[
            windows
        ]
        run_lengths = np.diff(
            np.flatnonzero(arrays.run_starts(rows, cells)), append=len(cells)
        )
        first_idx = np.flatnonzero(
            arrays.concat_ranges(0, run_lengths) % _WINDOWS_PER_CHUNK == 0
        )
        sizes = np.diff(first_idx, append=len(cells)) + length - 1
        starts, rows = windows[first_idx], rows[first_idx]
        return arrays.with_columns(
            batch.select([*ROW_KEY, "copies"]).take(rows),
            start=pa.array(
                starts - bounds[rows] + batch["start"].to_numpy()[rows], pa.int32()
            ),
            content=arrays.substrings(data, starts, sizes).cast(batch["content"].type),
            cell=pa.array(cells[first_idx].view(np.int64)),
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                chunk_batch(batch[rows])
                for rows in arrays.text_batch_slices(batch["content"])
            )

    location_aggs = (F.min(name).alias(name) for name in (*ROW_KEY, "start"))
    chunks = contents.mapInArrow(chunk_partition, _CHUNK_SCHEMA)
    return chunks.groupBy("cell", "content").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def _find_unique_window_breaks(
    chunks: DataFrame, parser: Parser, length: int
) -> DataFrame:
    """Return a break for each run of windows that occur exactly once in the corpus."""

    def search_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = arrays.flatten_bytes(shard["content"])
        counts = (np.diff(bounds) - length + 1) * (shard["copies"].to_numpy() == 1)
        windows = arrays.concat_ranges(bounds[:-1], counts)
        rows = arrays.range_indices(counts)
        is_unique = ~parser.repeated_windows(data, bounds, length)[windows]
        rows = rows[is_unique]
        offsets = windows[is_unique] - bounds[rows] + shard["start"].to_numpy()[rows]
        is_run_start = arrays.run_starts(rows, offsets - np.arange(len(offsets)))
        return arrays.with_columns(
            shard.select(ROW_KEY).take(rows[is_run_start]),
            start=pa.array(offsets[np.roll(is_run_start, -1)] + 1, pa.int32()),
            end=pa.array(offsets[is_run_start] + length - 1, pa.int32()),
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.batch_slices(batch["bytes"].to_numpy()):
                yield search_shard(
                    pa.RecordBatch.from_struct_array(batch["pieces"][rows].flatten())
                )

    cells = chunks.groupBy("cell").agg(
        collect_list(struct(*ROW_KEY, "copies", "start", "content")).alias("pieces"),
        F.sum(F.length("content")).alias("bytes"),
        F.min("copies").alias("fewest_copies"),
    )
    return cells.filter("fewest_copies = 1").mapInArrow(search_partition, _BREAK_SCHEMA)

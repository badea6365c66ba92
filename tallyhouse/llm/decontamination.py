"""Benchmark decontamination: find documents containing exact or fuzzy benchmark passage matches.

A passage starts at every character of a benchmark item, so excerpts are detected at any offset.
Items are split into overlapping *sections*, with each passage fully contained in one. Sections are
sent to the tasks in bounded-size shards, with one pass over the documents per shard. If the
benchmark fits in a single shard, the documents are not shuffled.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from tallyhouse.llm.arrays import iter_bytes, text_batch_slices
from tallyhouse.llm.documents import ROW_KEY, with_row_key, text_or_empty
from tallyhouse.llm.qgrams import Normaliser, QGramIndex, min_intact_qgrams
from tallyhouse.operators.joins import sized_join
from tallyhouse.sources.scratch import Scratch, materialize

_HITS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "number": pa.int64(),
            "start": pa.int32(),
            "edits": pa.int32(),
        }
    )
)


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: ``passage_chars`` of an item, with up to ``error_rate`` edits per character.

    Case, punctuation and whitespace are ignored. Passages can start at any offset. A shorter item
    is a single passage, but items under ``min_chars`` are skipped because they could match by
    chance. ``q`` is the q-gram length used for filtering and does not affect the results.
    """

    passage_chars: int = 100
    min_chars: int = 32
    error_rate: float = 0.1
    q: int = 8

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if self.q < 1 or self.error_rate < 0 or not len(lengths):
            raise ValueError(
                "expected q > 0, error_rate >= 0 and min_chars <= passage_chars"
            )
        if min_intact_qgrams(lengths, self.q, self.error_rate).min() < 1:
            raise ValueError(
                "so many edits could destroy every q-gram; lower q or the error rate"
            )

    def passages(self, item: str) -> list[str]:
        """Return the sliding-window passages of a normalised item."""
        return [
            item[start : start + self.passage_chars] for start in self._starts(item)
        ]

    def sections(self, item: str) -> list[str]:
        """Split a normalised item into sections of up to ``passage_chars`` consecutive passages."""
        step = self.passage_chars
        return [
            item[start : start + 2 * step - 1] for start in self._starts(item)[::step]
        ]

    def _starts(self, item: str) -> range:
        if len(item) < self.min_chars:
            return range(0)
        return range(max(len(item) - self.passage_chars, 0) + 1)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    shard_passages: int = 20_000,
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) that overlap each row's full text.

    Returns ``doc_id``, ``contaminated``, ``n_passages`` (distinct matches), ``fewest_edits``
    (minimum over those matches) and ``item_ids``. If items share a passage, all are listed.
    A shard covers as much of the benchmark as ``shard_passages`` non-overlapping passages.

    Duplicate rows and null ids each produce one result, and empty input produces none. Null or
    empty text is never flagged, and an empty benchmark flags nothing. Null or empty items match
    nothing, duplicate items count once, and a null ``item_id`` is listed as null. Other columns
    are ignored.
    """
    hits = col("hits")
    return _with_hits(docs, benchmark, config, shard_passages).select(
        "doc_id",
        (F.size(hits) > 0).alias("contaminated"),
        F.size(hits).cast("long").alias("n_passages"),
        array_min(hits["edits"]).alias("fewest_edits"),
        sort_array(array_distinct(hits["item_id"])).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    shard_passages: int = 20_000,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all input columns."""
    rows = _with_hits(docs, benchmark, config, shard_passages)
    return rows.filter(F.size("hits") == 0).select("row.*")


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig, shard_passages: int
) -> DataFrame:
    """Add ``hits`` to :func:`with_row_key` rows, materialising hits for all but the last shard."""
    rows = with_row_key(docs)
    shard_hits = []
    shard = []
    for next_shard in _iter_benchmark_shards(benchmark, config, shard_passages):
        if shard:
            hit = explode(_find_hits(shard, config)).alias("hit")
            shard_hits.append(materialize(rows.select(*ROW_KEY, hit)))
        shard = next_shard
    rows = rows.withColumn("hits", _find_hits(shard, config))
    if not shard_hits:
        return rows
    grouped = reduce(DataFrame.union, shard_hits).groupBy(*ROW_KEY)
    joined = sized_join(
        rows, grouped.agg(collect_set("hit").alias("earlier")), ROW_KEY, "left"
    )
    return joined.withColumn("hits", concat("hits", coalesce("earlier", array())))


def _iter_benchmark_shards(
    benchmark: DataFrame, config: OverlapConfig, size: int
) -> Iterator[list[Row]]:
    """Yield shards of at most ``size`` sections, each with its ``item_id`` and a unique ``number``.

    Each section lists its passage offsets in ``starts``. Passages are deduplicated per item.
    """

    @arrow_udf("array<string>")
    def extract_sections(items: pa.Array) -> pa.Array:
        normalised = map(Normaliser().text, iter_bytes(items))
        return pa.array(map(config.sections, normalised), pa.list_(pa.string()))

    @arrow_udf("array<string>")
    def extract_passages(sections: pa.Array) -> pa.Array:
        return pa.array(
            map(config.passages, sections.to_pylist()), pa.list_(pa.string())
        )

    sections = benchmark.select(
        col("item_id").cast("long"),
        explode(extract_sections(text_or_empty())).alias("section"),
    )
    deduped = (
        sections.select(
            "*", posexplode(extract_passages("section")).alias("start", "passage")
        )
        .groupBy("item_id", "passage")
        .agg(F.min(struct("section", "start")).alias("first"))
        .groupBy("item_id", "first.section")
        .agg(collect_list("first.start").alias("starts"))
    )
    with Scratch() as scratch:
        table = scratch.store(
            deduped.withColumn("number", monotonically_increasing_id())
        )
        last_number = -1
        while (
            shard := table.filter(col("number") > last_number)
            .orderBy("number")
            .take(size)
        ):
            yield shard
            last_number = shard[-1].number


def _find_hits(shard: Sequence[Row], config: OverlapConfig) -> Column:
    sections = [row.section for row in shard]
    section_keys = [(row.item_id, row.number) for row in shard]
    start_masks = [sum(1 << start for start in row.starts) for row in shard]

    def resolve_hits(matches: dict[int, int], bounds: list[int]) -> Iterator[tuple]:
        for passage_idx, edits in matches.items():
            section_idx = bisect_right(bounds, passage_idx) - 1
            start = passage_idx - bounds[section_idx]
            if start_masks[section_idx] >> start & 1:
                yield *section_keys[section_idx], start, edits

    @arrow_udf("array<struct<item_id: long, number: long, start: int, edits: int>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = QGramIndex(sections, config.q, config.error_rate, config.passage_chars)
        bounds = index.passage_bounds.tolist()
        for texts in batches:
            hits = (
                list(resolve_hits(matches, bounds))
                for batch_slice in text_batch_slices(texts)
                for matches in index.find(list(iter_bytes(texts[batch_slice])))
            )
            yield pa.array(hits, _HITS_TYPE)

    return search("text")
